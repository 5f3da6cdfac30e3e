"""Articles that index pages link to but that no table holds yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.operators import extract
from marketmill.session import materialized
from marketmill.sources.tables import is_usable


def crawl_backlog(captures: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """Every linked article missing from ``stored_urls``, why it is missing, and when it was linked to.

    Urls are equal up to the first ``?``. Only pages of missing articles are read for their titles.
    """
    key = F.substring_index("url", "?", 1).alias("key")
    linked = extract.article_links(captures).select("page_id", "key").distinct().join(captures.select("page_id", "fetched_at"), "page_id")
    seen = linked.groupBy("key").agg(
        F.count_distinct("page_id").alias("index_pages"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
    missing = materialized(seen.join(stored_urls.select(key).distinct(), "key", "left_anti"), "missing-articles")
    pages = extract.article_pages(captures).select("*", key).join(missing.select("key"), "key", "left_semi")
    fetched = pages.groupBy("key").agg(F.max(F.coalesce(is_usable(), F.lit(False))).alias("readable"))
    titled = extract.article_records(pages.drop("key")).where("title <> ''").select(key, F.lit(True).alias("titled")).distinct()
    state = (
        F.when(F.col("readable").isNull(), "never fetched").when(~F.col("readable"), "fetch failed")
        .when(F.col("titled").isNull(), "no title").otherwise("left out")
    )
    return missing.join(fetched, "key", "left").join(titled, "key", "left").select(
        "key", state.alias("state"), "index_pages", "first_seen", "last_seen"
    )
