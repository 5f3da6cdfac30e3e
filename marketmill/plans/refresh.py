"""Jobs over all known sites: one ingest of everything captured, and the dashboard after it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.operators import backlog, views
from marketmill.operators import ingest as ops
from marketmill.operators.extract import NEWS_SITE
from marketmill.operators.health import page_health
from marketmill.plans.current import current_table
from marketmill.plans.ingest import KNOWN_SITES, IngestResult, recorded_ingest
from marketmill.session import fresh_dir, materialized
from marketmill.sources.tables import normalized_site, read_table

CONTENT_TABLES = ("quotes", "dividends", "news")


def _ingest_known_sites(spark: SparkSession, root: str, out: str) -> tuple[dict[str, IngestResult], DataFrame]:
    """Ingest one site after another; an error ends only the site it occurs in."""
    results = {site: recorded_ingest(spark, root, site, out) for site in KNOWN_SITES}
    runs = [result.runs.withColumn("site", F.lit(site)) for site, result in results.items()]
    return results, reduce(DataFrame.unionByName, runs)


def ingest_all_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the captures of every known site; one run record per crawl task.

    A site that fails gets FAIL records, and the others are ingested all the same.
    """
    _, runs = _ingest_known_sites(spark, root, out or fresh_dir(spark, "ingest-all"))
    return runs.select("site", "task_id", "run_id", "source_id", "status", "items_parsed", "started_at", "finished_at")


def _newest_status(runs: DataFrame, captures: DataFrame) -> DataFrame:
    """``source_id, new_status``: the outcome of the task that fetched each source's latest page."""
    fetched = captures.groupBy(normalized_site().alias("site"), "task_id").agg(F.max("fetched_at").alias("fetched_at"))
    newest = F.max_by("status", F.struct("fetched_at", "task_id")).alias("new_status")
    return runs.join(fetched, ["site", "task_id"]).groupBy("source_id").agg(newest)


def refresh_dashboard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest everything captured, then each source's health and row counts as they stand afterwards."""
    out = out or fresh_dir(spark, "refresh")
    before = views.source_status(read_table(spark, root, "sources"), current_table(spark, root, "runs", out))
    before = materialized(before.select("source_id", "name", "url", "status"), "status-before")
    results, runs = _ingest_known_sites(spark, root, out)
    nothing = spark.createDataFrame([], "source_id long")
    added = reduce(DataFrame.unionByName, [r.appended.select("source_id") for r in results.values() if r.appended is not None], nothing)
    rows = reduce(DataFrame.unionByName, [current_table(spark, root, t, out).select("source_id", "parsed_at") for t in CONTENT_TABLES])
    counts = [
        added.groupBy("source_id").agg(F.count(F.lit(1)).alias("rows_added")),
        rows.groupBy("source_id").agg(F.count(F.lit(1)).alias("rows_total"), F.max("parsed_at").alias("newest_at")),
        current_table(spark, root, "runs", out).groupBy("source_id").agg(F.count(F.lit(1)).alias("runs_total")),
        _newest_status(runs, read_table(spark, root, "captures")),
    ]
    board = reduce(lambda left, right: left.join(right, "source_id", "left"), counts, before)
    zero = F.lit(0).cast("long")
    return board.select(
        "source_id", "name", "url", F.coalesce("new_status", "status").alias("status"),
        *(F.coalesce(c, zero).alias(c) for c in ("runs_total", "rows_added", "rows_total")), "newest_at",
    )


def extraction_health(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day, how many fetched pages gave no records or unreadable ones."""
    return page_health(read_table(spark, root, "captures"))


def crawl_backlog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Articles that index pages link to but that are neither stored nor about to be ingested, and why."""
    captures, stored = read_table(spark, root, "captures"), current_table(spark, root, "news", out)
    pages = captures.where(normalized_site() == NEWS_SITE)
    source_id = ops.source_id_value(read_table(spark, root, "sources"), NEWS_SITE)
    incoming = ops.unstored_articles(pages, [stored]).where(source_id.isNotNull())
    return backlog.crawl_backlog(captures, stored.select("url").unionByName(incoming.select("url")))
