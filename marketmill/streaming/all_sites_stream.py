"""Streaming ingest of all known sites, with one run record per crawl task.

A task's pages may arrive in many micro-batches. Each micro-batch logs what its pages gave, once per
task; the record of a task is the sum of its log. Articles are found by the news stream, whose state
joins index pages with the pages they link to; its log says which task each article counts for.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketmill import schemas
from marketmill.operators import extract
from marketmill.operators import ingest as ops
from marketmill.operators import runs as run_ops
from marketmill.sources.sinks import read_appended
from marketmill.sources.tables import normalized_site, read_table
from marketmill.streaming.common import STREAM_BATCH, read_stream, run_available, write_batch
from marketmill.streaming.ingest_stream import BOARD_TABLES, NEWS_LOG, STREAM_RUN_IDS, append_boards, appended_top, stream_ingest_news

SITES = (*BOARD_TABLES, extract.NEWS_SITE)
TASK_LOG = StructType([
    StructField("site", StringType()), *[f for f in schemas.RUN_EVENTS.fields if f.name != "status"],
    StructField("started_at", schemas.RUN_EVENTS["event_at"].dataType), StructField(STREAM_BATCH, LongType()),
])


def task_runs(spark: SparkSession, out: str, batch_id: int | None = None) -> DataFrame:
    """One run record per site and crawl task seen so far; with ``batch_id``, only tasks with pages in that micro-batch.

    A task failed if its site has no source, validation rejected one of its pages, or none could be read.
    """
    log = read_appended(spark, os.path.join(out, "task_log"), TASK_LOG)
    if batch_id is not None:
        touched = log.where(F.col(STREAM_BATCH) == batch_id).select("site", "task_id")
        log = log.join(touched, ["site", "task_id"], "left_semi")
    unread = F.coalesce(F.col("error_code") == "NO_PAGES", F.lit(False))
    tasks = log.groupBy("site", "task_id").agg(
        F.min("id").alias("run_id"), F.max("source_id").alias("source_id"), F.sum("items_parsed").alias("rows"),
        F.min("started_at").alias("started_at"), F.max("event_at").alias("finished_at"),
        F.max(F.when(~unread, F.col("error_code"))).alias("fault"), F.every(unread).alias("unread"),
    )
    versions = read_appended(spark, os.path.join(out, "news_log"), NEWS_LOG)
    moves = versions.select(F.stack(F.lit(2), "task_id", F.lit(1), "former_task_id", F.lit(-1)).alias("task_id", "n"))
    articles = moves.groupBy("task_id").agg(F.sum("n").alias("articles")).withColumn("site", F.lit(extract.NEWS_SITE))
    code = F.coalesce("fault", F.when(F.col("unread"), F.lit("NO_PAGES")))
    return tasks.join(articles, ["site", "task_id"], "left").select(
        "site", "task_id", "run_id", "source_id", F.when(code.isNull(), F.lit("SUCCESS")).otherwise(F.lit("FAIL")).alias("status"),
        (F.col("rows") + F.coalesce("articles", F.lit(0))).cast("int").alias("items_parsed"), "started_at", "finished_at",
        code.alias("error_code"),
    )


def _record(runs: DataFrame, out: str, batch_id: int) -> None:
    """Bring the run events up to date with ``runs``; of a run's finishes the latest counts."""
    common = [F.col("run_id").alias("id"), "source_id", "task_id"]
    no_text = F.lit(None).cast("string")
    starts = runs.select(
        *common, F.lit(run_ops.START).alias("status"), F.col("started_at").alias("event_at"), no_text.alias("error_code"), F.lit(0).alias("items_parsed")
    )
    finishes = runs.select(*common, "status", F.col("finished_at").alias("event_at"), "error_code", "items_parsed")
    events = starts.unionByName(finishes).withColumn("error_message", no_text).select(*schemas.RUN_EVENTS.fieldNames())
    write_batch(events, os.path.join(out, "run_events"), batch_id, key=["id", "status"])


def stream_ingest_all_sources(spark: SparkSession, captures_path: str, root: str, out: str, checkpoint: str,
                              max_files: int | None = None, once: bool = True) -> list:
    """Keep the quotes, dividends and news tables and the run log current from one stream of captures.

    Returns the streaming queries. A micro-batch that is repeated after a stop writes nothing twice. News
    pages stay unread while no source is registered for their site. In the run events, an article that
    turns up after its task's last page is missing from the task's count; ``task_runs`` has it.
    """
    sources = read_table(spark, root, "sources")
    source_ids = {site: ops.source_id_value(sources, site) for site in SITES}
    tops = {site: ops.top_id([read_table(spark, root, table)]) for site, table in BOARD_TABLES.items()}
    top_run = max(read_table(spark, root, name).agg(F.max("id")).first()[0] or 0 for name in ("runs", "run_events"))

    def finished(site: str, pages: DataFrame, batch_id: int) -> DataFrame:
        first_page = pages.where(F.col("task_id").isNotNull()).groupBy("task_id").agg(F.min("page_id").alias("page_id"))
        runs = first_page.select(
            (F.lit(top_run + STREAM_RUN_IDS) + F.col("page_id")).alias("id"), source_ids[site].alias("source_id"), "task_id",
            run_ops.utc_now().alias("started_at"),
        )
        if site in BOARD_TABLES:
            tops[site] = appended_top(spark, os.path.join(out, BOARD_TABLES[site]), tops[site])
            return append_boards(site, pages, runs, sources, out, batch_id, tops[site])
        nothing = pages.select("task_id", "page_id").limit(0)
        return run_ops.finish_events(runs, pages, nothing, nothing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.withColumn("site", normalized_site()).where(F.col("site").isin(*SITES)).persist()
        parts = [finished(site, pages.where(F.col("site") == site), batch_id).withColumn("site", F.lit(site)) for site in SITES]
        log = reduce(DataFrame.unionByName, parts).select(*(name for name in TASK_LOG.fieldNames() if name != STREAM_BATCH))
        write_batch(log, os.path.join(out, "task_log"), batch_id, key=["site", "task_id"])
        _record(task_runs(spark, out, batch_id), out, batch_id)
        pages.unpersist()

    queries = []
    if sources.where(F.col("name").isin(ops.SITE_SOURCE_NAMES[extract.NEWS_SITE])).count():
        queries.append(stream_ingest_news(spark, captures_path, root, out, os.path.join(checkpoint, "news"), max_files, once))
    stream = read_stream(spark, captures_path, schemas.CAPTURES, max_files)
    return [*queries, run_available(stream, handle, os.path.join(checkpoint, "tasks"), once=once, name="ingest-all")]
