"""Extraction health: pages that gave no records, and records that cannot be read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions import cell_rules as R
from marketmill.operators import extract
from marketmill.sources.tables import normalized_site, usable_pages

SITES = (extract.NEWS_SITE, extract.QUOTE_SITE, extract.DIVIDEND_SITE)


def _records(captures: DataFrame) -> DataFrame:
    """``page_id, damaged`` of every record; each page is parsed once, by the reader of its site."""
    unnamed = F.col("ticker").isin("", extract.MISSING)
    return reduce(DataFrame.unionByName, [
        extract.extract_quote_rows(captures).select("page_id", (unnamed | (R.strict_number("price") == 0)).alias("damaged")),
        extract.extract_dividend_rows(captures).select("page_id", (R.ticker_from_link("link") == "").alias("damaged")),
        extract.article_frontier(captures).select("page_id", F.lit(False).alias("damaged")),
        extract.article_records(captures).where("title <> ''").select("page_id", (F.col("text") == "").alias("damaged")),
    ])


def page_health(captures: DataFrame) -> DataFrame:
    """``site, day, pages, empty_pages, records, damaged_records`` of the usable pages of known sites.

    A quote is damaged without a ticker or a readable price, a dividend without a ticker, an article
    without text. Links of a news index page are never damaged.
    """
    pages = usable_pages(captures).select("page_id", normalized_site().alias("site"), F.to_date("fetched_at").alias("day"))
    found = _records(captures).groupBy("page_id").agg(F.count(F.lit(1)).alias("records"), F.count_if("damaged").alias("damaged"))
    none = F.lit(0).cast("long")
    return pages.where(F.col("site").isin(*SITES)).join(found, "page_id", "left").groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("records").isNull()).alias("empty_pages"),
        F.coalesce(F.sum("records"), none).alias("records"), F.coalesce(F.sum("damaged"), none).alias("damaged_records"),
    )
