"""Ingest jobs: captured pages of one site → rows appended to its table, with run records.

``out`` is the folder where this library's appended rows live, one sub-folder per
table (``quotes``, ``dividends``, ``news``, ``sources``, ``run_events``, ``rejected``).
The stored tables under ``root`` are read-only inputs; the current content of a table
is its stored rows plus the rows appended under ``out``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from marketmill import schemas
from marketmill.operators import ingest as ops
from marketmill.operators import runs as run_ops
from marketmill.operators.extract import NEWS_SITE, QUOTE_SITE, DIVIDEND_SITE
from marketmill.session import fresh_dir, materialized
from marketmill.sources.sinks import NO_STREAM, STREAM_BATCH, append_new_pages, read_appended
from marketmill.sources.tables import normalized_site, read_table

KNOWN_SITES = (NEWS_SITE, QUOTE_SITE, DIVIDEND_SITE)
QUOTE_ROWS = StructType([StructField("page_id", LongType()), StructField("row_pos", IntegerType()), *schemas.QUOTES.fields])
DIVIDEND_ROWS = StructType([StructField("page_id", LongType()), StructField("row_pos", IntegerType()), *schemas.DIVIDENDS.fields])
NEWS_ROWS = StructType([
    StructField("url", StringType()), *[f for f in schemas.NEWS.fields if f.name != "url"],
    StructField("page_id", LongType()), StructField("pos", IntegerType()),
    StructField("task_id", StringType()),
])
SOURCE_ROWS = StructType([StructField("url", StringType()), StructField("id", LongType()), StructField("name", StringType())])
REJECTED = StructType([*schemas.VIOLATIONS.fields, StructField("task_id", StringType())])


class IngestFailed(RuntimeError):
    """Raised after a run in which some crawl task failed; ``runs`` holds every task's record."""

    def __init__(self, message: str, runs: DataFrame):
        super().__init__(message)
        self.runs = runs


@dataclass
class IngestResult:
    """Appended rows, rejected pages and run records; after failed work only the records and the ``error``."""

    appended: DataFrame | None
    rejected: DataFrame | None
    runs: DataFrame
    error: Exception | None = None


def normalize_site_name(name: str) -> str:
    """Lower-cased, stripped site name; unknown names are an error before any work."""
    site = (name or "").strip().lower()
    if site not in KNOWN_SITES:
        raise ValueError(f"unknown source {name!r}; expected one of {', '.join(KNOWN_SITES)}")
    return site


def _table(spark: SparkSession, root: str, out: str, name: str, schema: StructType) -> list[DataFrame]:
    stored = read_table(spark, root, name)
    appended = read_appended(spark, os.path.join(out, name), schema).select(*stored.columns)
    return [stored, appended]


def _top_id(spark: SparkSession, root: str, out: str, name: str) -> int:
    """The largest id stored or appended so far, by streams too, above which all new ids lie."""
    appended = [read_appended(spark, os.path.join(out, sink), schemas.TABLES[name]) for sink in (name, f"{name}_log")]
    return ops.top_id([read_table(spark, root, name), *appended])


def _run_events(out: str) -> str:
    return os.path.join(out, "run_events")


def _record(events: DataFrame, out: str) -> None:
    """Append run events in the layout that ingest streams share."""
    tagged = events.select(*schemas.RUN_EVENTS.fieldNames(), F.lit(NO_STREAM).cast("long").alias(STREAM_BATCH))
    tagged.write.mode("append").partitionBy(STREAM_BATCH).parquet(_run_events(out))


def _start_runs(spark: SparkSession, root: str, out: str, pages: DataFrame, source_id) -> DataFrame:
    """Write one STARTED event per crawl task of ``pages``; return the task → run id map.

    Run ids continue those of stored runs and earlier batch ingests; the runs of streams
    have a range of their own.
    """
    tasks = pages.select("task_id").distinct().where(F.col("task_id").isNotNull())
    tagged = StructType(list(schemas.RUN_EVENTS.fields)).add(STREAM_BATCH, LongType())
    earlier = read_appended(spark, _run_events(out), tagged).where(F.col(STREAM_BATCH) == NO_STREAM)
    stored = [read_table(spark, root, "runs"), read_table(spark, root, "run_events"), earlier]
    top = max((t.agg(F.max("id")).first()[0] or 0) for t in stored)
    numbered = ops.number_within_groups(tasks, [], ["task_id"], name="_seq")
    starts = run_ops.start_events(numbered.select(
        (F.lit(top) + F.col("_seq")).cast("long").alias("id"), F.lit(source_id).cast("long").alias("source_id"), "task_id"
    ))
    _record(starts, out)
    return starts.select("task_id", "id", F.col("event_at").alias("started_at"), "source_id")


def _finish_runs(out: str, started: DataFrame, pages: DataFrame, appended: DataFrame, rejected: DataFrame) -> DataFrame:
    """Write one finish event per task (SUCCESS or FAIL with a reason) and return the runs."""
    finishes = materialized(run_ops.finish_events(started, pages, appended, rejected), "finished-runs")
    _record(finishes, out)
    return _run_records(finishes)


def _run_records(finishes: DataFrame) -> DataFrame:
    """Finish events, with the start they belong to, as run records."""
    return finishes.select(
        "task_id", "source_id", "status", "items_parsed", "error_code", "started_at",
        F.col("event_at").alias("finished_at"), F.col("id").alias("run_id"),
    )


def run_ingest(spark: SparkSession, root: str, source_name: str, out: str) -> IngestResult:
    """Ingest every capture of one site: start records, validated appends, finish records.

    If the work fails, every started task is recorded as FAIL and the error is raised.
    """
    result = recorded_ingest(spark, root, source_name, out)
    if result.error is not None:
        raise result.error
    return result


def recorded_ingest(spark: SparkSession, root: str, source_name: str, out: str) -> IngestResult:
    """``run_ingest`` that returns the error of failed work, with the FAIL records, instead of raising it."""
    site = normalize_site_name(source_name)
    captures = read_table(spark, root, "captures")
    sources = read_table(spark, root, "sources")
    pages = captures.where(normalized_site() == site)
    source_id = ops.source_id_of(sources, site).first()["source_id"]
    started = _start_runs(spark, root, out, pages, source_id)
    try:
        return _append_site(spark, root, out, site, pages, sources, started)
    except Exception as error:
        failures = materialized(run_ops.failure_events(started, error).withColumn("started_at", run_ops.utc_now()), "failed-runs")
        _record(failures, out)
        failures = failures.drop("started_at").join(started.select("id", "started_at"), "id")
        return IngestResult(None, None, _run_records(failures), error)


def _append_site(spark: SparkSession, root: str, out: str, site: str, pages: DataFrame, sources: DataFrame,
                 started: DataFrame) -> IngestResult:
    """Stage, validate and append the rows of one site's pages; finish its runs."""
    site_pages = pages.select("page_id", "task_id", "site", "url", "status_code", "fetched_at", "html")
    cached = []
    if site == QUOTE_SITE:
        staged = ops.stage_quotes(site_pages, sources).persist()
        cached.append(staged)
        violations = ops.quote_violations(staged)
        rows = ops.accepted(staged, ops.quote_checks())
        rows = ops.next_ids(rows, [], top=_top_id(spark, root, out, "quotes"), pages=site_pages).select(*QUOTE_ROWS.fieldNames())
        appended = append_new_pages(rows, os.path.join(out, "quotes"))
    elif site == DIVIDEND_SITE:
        staged = ops.stage_dividends(site_pages, sources).persist()
        cached.append(staged)
        violations = ops.dividend_violations(staged)
        rows = ops.accepted(staged, ops.dividend_checks())
        rows = ops.next_ids(rows, [], top=_top_id(spark, root, out, "dividends"), pages=site_pages).select(*DIVIDEND_ROWS.fieldNames())
        appended = append_new_pages(rows, os.path.join(out, "dividends"))
    else:
        stored = _table(spark, root, out, "news", NEWS_ROWS)
        rows = ops.news_rows(site_pages, sources, stored, top=_top_id(spark, root, out, "news")).where("source_id IS NOT NULL")
        violations = spark.createDataFrame([], schemas.VIOLATIONS)
        appended = append_new_pages(rows.select(*NEWS_ROWS.fieldNames()), os.path.join(out, "news"), key="url")
    page_tasks = site_pages.select("page_id", "task_id")
    violations = violations.join(page_tasks, "page_id")
    rejected = append_new_pages(violations.select(*REJECTED.fieldNames()), os.path.join(out, "rejected"))
    appended_with_task = appended if "task_id" in appended.columns else appended.join(page_tasks, "page_id")
    runs = _finish_runs(out, started, pages, appended_with_task, violations)
    for frame in cached:
        frame.unpersist()
    return IngestResult(appended, rejected, runs)


def ingest_source_run(spark: SparkSession, root: str, source_name: str = "QuoteBoard", out: str | None = None,
                      raise_on_failure: bool = False) -> DataFrame:
    """Run the ingest of one source by name and return one run record per crawl task.

    Every task gets a start and a finish event; a task without a readable page or with a
    rejected page is recorded as FAIL. With ``raise_on_failure`` such a run raises
    ``IngestFailed`` after the records are written.
    """
    site = normalize_site_name(source_name)
    result = run_ingest(spark, root, site, out or fresh_dir(spark, f"ingest-{site}"))
    if raise_on_failure and result.runs.where(F.col("status") == "FAIL").limit(1).count():
        raise IngestFailed(f"some crawl tasks of {site} failed", result.runs)
    return result.runs.drop("run_id")


def ingest_quotes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quote board pages → validated quote rows appended to the quotes table."""
    return run_ingest(spark, root, QUOTE_SITE, out or fresh_dir(spark, "ingest-quotes")).appended


def ingest_dividends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dividend table pages → validated dividend rows appended to the dividends table."""
    return run_ingest(spark, root, DIVIDEND_SITE, out or fresh_dir(spark, "ingest-dividends")).appended


def ingest_news(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """News pages → articles inserted where their url is not stored yet."""
    appended = run_ingest(spark, root, NEWS_SITE, out or fresh_dir(spark, "ingest-news")).appended
    return appended.select("url", "id", "source_id", "title", "text", "parsed_at")


def validate_quote_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every staged quote value the quotes table cannot hold."""
    captures = read_table(spark, root, "captures")
    return ops.quote_violations(ops.stage_quotes(captures, read_table(spark, root, "sources")))


def validate_dividend_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every staged dividend value the dividends table cannot hold."""
    captures = read_table(spark, root, "captures")
    return ops.dividend_violations(ops.stage_dividends(captures, read_table(spark, root, "sources")))


def resolve_source_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each captured site with the source id its ingest writes."""
    return ops.resolve_source_ids(read_table(spark, root, "captures"), read_table(spark, root, "sources"))


def register_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append a source for every captured site root not registered yet (idempotent)."""
    return add_new_sources(read_table(spark, root, "captures"), root, out or fresh_dir(spark, "register-sources"))


def add_new_sources(captures: DataFrame, root: str, out: str) -> DataFrame:
    """Append the site roots of ``captures`` that neither ``root`` nor ``out`` knows; return them."""
    spark, path = captures.sparkSession, os.path.join(out, "sources")
    added = read_appended(spark, path, SOURCE_ROWS)
    known = read_table(spark, root, "sources").select("url", "id").unionByName(added.select("url", "id"))
    return append_new_pages(ops.new_site_roots(captures, known, [known]), path, key="url")


def price_change_from_captures(spark: SparkSession, root: str) -> DataFrame:
    """24-hour price change over the stored quotes plus the rows the captures would add."""
    from marketmill.operators.series import price_change, price_points

    captures = read_table(spark, root, "captures")
    sources = read_table(spark, root, "sources")
    staged = ops.stage_quotes(captures.where(normalized_site() == QUOTE_SITE), sources)
    new = materialized(ops.accepted(staged, ops.quote_checks()), "captured-quotes")
    stored = price_points(read_table(spark, root, "quotes")).select(
        "ticker", "parsed_at", F.lit(0).alias("_src"), F.col("id").alias("_a"), F.lit(0).alias("_b"), "price"
    )
    added = price_points(new, ["page_id", "row_pos"]).select(
        "ticker", "parsed_at", F.lit(1).alias("_src"), F.col("page_id").alias("_a"),
        F.col("row_pos").alias("_b"), "price"
    )
    return price_change(stored.unionByName(added), order=("parsed_at", "_src", "_a", "_b"))


def export_news_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored news as JSON records (non-ASCII kept), also written as text files."""
    from marketmill.sources.sinks import export_json

    out = out or fresh_dir(spark, "news-json")
    export_json(read_table(spark, root, "news"), out)
    return export_json(read_table(spark, root, "news"))


SITE_SOURCE_IDS_SQL = """
WITH sites AS (SELECT DISTINCT lower(regexp_replace(site, '^\\s+|\\s+$', '', 'g')) AS site FROM captures),
names AS (SELECT * FROM (VALUES ('newsline', 'Newsline'), ('quoteboard', 'QuoteBoard'),
                                 ('divtable', 'DivTable'), ('divtable', 'divtable.example')) t(site, name)),
ids AS (SELECT n.site, min(s.id) AS source_id FROM names n JOIN sources s ON s.name = n.name GROUP BY n.site)
SELECT sites.site, ids.source_id FROM sites LEFT JOIN ids USING (site)
"""

NEW_SITE_ROOTS_SQL = """
WITH roots AS (
  SELECT DISTINCT 'https://' || lower(regexp_extract(url, '://([^/]*)', 1)) || '/' AS url,
                  lower(regexp_extract(url, '://([^/]*)', 1)) AS name
  FROM captures WHERE contains(url, '://')),
fresh AS (SELECT * FROM roots WHERE url NOT IN (SELECT url FROM sources))
SELECT url, (SELECT max(id) FROM sources) + row_number() OVER (ORDER BY url) AS id, name FROM fresh
"""
