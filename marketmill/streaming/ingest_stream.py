"""Streaming ingest of captured pages into the quotes, dividends and news tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from marketmill import schemas
from marketmill.operators import extract
from marketmill.operators import ingest as ops
from marketmill.operators import runs as run_ops
from marketmill.session import materialized
from marketmill.sources.sinks import read_appended
from marketmill.sources.tables import normalized_site, read_table
from marketmill.streaming.common import STREAM_BATCH, read_stream, run_available, write_batch

QUOTE_ROWS = StructType([StructField("page_id", LongType()), StructField("row_pos", IntegerType()), *schemas.QUOTES.fields])
DIVIDEND_ROWS = StructType([StructField("page_id", LongType()), StructField("row_pos", IntegerType()), *schemas.DIVIDENDS.fields])
#: Ids between the stored runs and those of streams, left to batch ingests.
STREAM_RUN_IDS = 1 << 40
BOARD_TABLES = {extract.QUOTE_SITE: "quotes", extract.DIVIDEND_SITE: "dividends"}


def appended_top(spark: SparkSession, path: str, above: int) -> int:
    """The largest id in a sink folder, at least ``above``."""
    return ops.top_id([read_appended(spark, path, StructType([StructField("id", LongType())]))], above)


def append_boards(site: str, pages: DataFrame, runs: DataFrame, sources: DataFrame, out: str, batch_id: int, top: int) -> DataFrame:
    """Write the rows and violations of a micro-batch's ``pages`` of one site; return the finish events of ``runs``.

    New ids lie above ``top``.
    """
    table = BOARD_TABLES[site]
    if table == "quotes":
        staged, checks, columns = ops.stage_quotes(pages, sources), ops.quote_checks(), QUOTE_ROWS.fieldNames()
    else:
        staged, checks, columns = ops.stage_dividends(pages, sources), ops.dividend_checks(), DIVIDEND_ROWS.fieldNames()
    staged = staged.persist()
    kept = ops.accepted(staged, checks)
    violations = materialized(ops.explode_violations(staged, checks), "violations")
    write_batch(violations, os.path.join(out, f"rejected_{table}"), batch_id, key=["page_id", "row_pos", "column", "rule"])
    write_batch(ops.next_ids(kept, [], top=top, pages=pages).select(*columns), os.path.join(out, table), batch_id, key=["page_id", "row_pos"], pages=pages)
    rejected = violations.join(pages.select("page_id", "task_id"), "page_id")
    finishes = materialized(run_ops.finish_events(runs, pages, kept, rejected), "finished-runs")
    staged.unpersist()
    return finishes


def _stream_rows(spark: SparkSession, site: str, captures_path: str, root: str, out: str, checkpoint: str,
                 max_files: int | None, once: bool):
    """Append the rows of a site's new pages, and record a run for each crawl task of a micro-batch.

    A run's id follows from the task's first page in the micro-batch, so a repeated
    micro-batch records the same runs.
    """
    sources = read_table(spark, root, "sources")
    table = BOARD_TABLES[site]
    top = ops.top_id([read_table(spark, root, table)])
    source_id = ops.source_id_value(sources, site)
    top_run = max(read_table(spark, root, name).agg(F.max("id")).first()[0] or 0 for name in ("runs", "run_events"))

    def record(events: DataFrame, batch_id: int) -> None:
        events = events.select(*schemas.RUN_EVENTS.fieldNames())
        write_batch(events, os.path.join(out, "run_events"), batch_id, key=["id", "status"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal top
        pages = batch.where(normalized_site() == site).persist()
        first_page = pages.where(F.col("task_id").isNotNull()).groupBy("task_id").agg(F.min("page_id").alias("page_id"))
        runs = first_page.select(
            (F.lit(top_run + STREAM_RUN_IDS) + F.col("page_id")).alias("id"), source_id.alias("source_id"), "task_id"
        )
        record(run_ops.start_events(runs), batch_id)
        try:
            top = appended_top(spark, os.path.join(out, table), top)
            record(append_boards(site, pages, runs, sources, out, batch_id, top), batch_id)
        except Exception as error:
            record(run_ops.failure_events(runs, error), batch_id)
            raise
        finally:
            pages.unpersist()

    stream = read_stream(spark, captures_path, schemas.CAPTURES, max_files)
    return run_available(stream, handle, checkpoint, once=once, name=f"ingest-{table}")


def stream_ingest_quotes(spark: SparkSession, captures_path: str, root: str, out: str, checkpoint: str,
                         max_files: int | None = None, once: bool = True):
    """Keep appending validated quote rows from a stream of captures."""
    return _stream_rows(spark, extract.QUOTE_SITE, captures_path, root, out, checkpoint, max_files, once)


def stream_ingest_dividends(spark: SparkSession, captures_path: str, root: str, out: str, checkpoint: str,
                            max_files: int | None = None, once: bool = True):
    """Keep appending validated dividend rows from a stream of captures."""
    return _stream_rows(spark, extract.DIVIDEND_SITE, captures_path, root, out, checkpoint, max_files, once)


# ---------------------------------------------------------------------------------- news
NEWS_EVENT = StructType([
    StructField("url", StringType()), StructField("kind", IntegerType()),
    StructField("page_id", LongType()), StructField("pos", IntegerType()), StructField("task_id", StringType()),
    StructField("fetched_at", schemas.CAPTURES["fetched_at"].dataType),
    StructField("title", StringType()), StructField("text", StringType()),
])
NEWS_CHANGE = StructType([
    StructField("url", StringType()), StructField("title", StringType()), StructField("text", StringType()),
    StructField("parsed_at", schemas.NEWS["parsed_at"].dataType), StructField("page_id", LongType()),
    StructField("pos", IntegerType()), StructField("deleted", BooleanType()), StructField("is_new", BooleanType()),
    StructField("task_id", StringType()), StructField("former_task_id", StringType()),
])
URL_STATE = StructType([
    StructField("links", StringType()), StructField("pages", StringType()),
    StructField("shown", StringType()), StructField("has_id", BooleanType()),
])
NEWS_LOG = StructType([
    StructField("url", StringType()), StructField("id", LongType()), StructField("source_id", LongType()),
    StructField("title", StringType()), StructField("text", StringType()),
    StructField("parsed_at", schemas.NEWS["parsed_at"].dataType),
    StructField("deleted", BooleanType()),
    StructField("task_id", StringType()), StructField("former_task_id", StringType()),
])
LINK_EVENT, PAGE_EVENT = 0, 1


def news_events(captures: DataFrame) -> DataFrame:
    """Per-url events of news captures: followed links of index pages and article pages
    (with title and text; '' for pages that could not be read). Works on a stream."""
    pages = captures.where(normalized_site() == extract.NEWS_SITE)
    links = extract.article_frontier(pages).select(
        "url", F.lit(LINK_EVENT).alias("kind"), "page_id", "pos", "task_id",
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("text"),
    )
    articles = extract.article_records(pages, unusable=True).select(
        "url", F.lit(PAGE_EVENT).alias("kind"), "page_id", F.lit(None).cast("int").alias("pos"), "task_id",
        "fetched_at", "title", "text",
    )
    return links.unionByName(articles)


def track_url(key, batches, state):
    """Keyed state of one url: the index links that follow it and, per crawl task, the
    latest capture of it. Emits the url's winning article whenever it changes, with the
    crawl task it now counts for and the one it counted for before."""
    import json

    import pandas as pd

    (url,) = key
    if state.exists:
        links_json, pages_json, shown, has_id = state.get
        links = {tuple(x) for x in json.loads(links_json)}
        pages = json.loads(pages_json)
    else:
        links, pages, shown, has_id = set(), {}, "", False
    for frame in batches:
        for row in frame.itertuples(index=False):
            if row.kind == LINK_EVENT:
                links.add((int(row.page_id), int(row.pos), row.task_id))
            else:
                at = pd.Timestamp(row.fetched_at).value // 1000
                seen = pages.get(row.task_id)
                if seen is None or (at, int(row.page_id)) > (seen[0], seen[1]):
                    pages[row.task_id] = [at, int(row.page_id), row.title, row.text]
    titled = [(p, q, t) for p, q, t in links if t in pages and pages[t][2]]
    winner = min(titled) if titled else None
    if winner is None:
        now = ""
    else:
        page = pages[winner[2]]
        now = json.dumps([page[2], page[3], page[0], *winner])
    out = []
    if now != shown and (winner is not None or shown):
        former = json.loads(shown)[-1] if shown else None
        if winner is None:
            out.append((url, None, None, None, None, None, True, False, None, former))
        else:
            title, text, at, page_id, pos, task = json.loads(now)
            stamp = pd.Timestamp(at * 1000)
            out.append((url, title, text, stamp, page_id, pos, False, not has_id, task, former))
            has_id = True
    state.update((json.dumps(sorted(links)), json.dumps(pages), now, has_id))
    if out:
        yield pd.DataFrame(out, columns=[f.name for f in NEWS_CHANGE.fields])


def current_news(spark: SparkSession, out: str) -> DataFrame:
    """Articles the news stream has inserted so far: per url, the id given at its first
    insert and the values of its latest version, unless that version removed it."""
    log = read_appended(spark, os.path.join(out, "news_log"), StructType(list(NEWS_LOG.fields)).add(STREAM_BATCH, LongType()))
    latest = log.groupBy("url").agg(
        F.min("id").alias("id"),
        F.max(F.struct(STREAM_BATCH, "source_id", "title", "text", "parsed_at", "deleted")).alias("v"),
    )
    rows = latest.select("url", "id", "v.*").where(~F.col("deleted"))
    return rows.select("url", "id", "source_id", "title", "text", "parsed_at")


def stream_ingest_news(spark: SparkSession, captures_path: str, root: str, out: str, checkpoint: str,
                       max_files: int | None = None, once: bool = True):
    """Insert articles with new urls from a stream of captures.

    Captures become per-url events (followed links, article pages); urls already stored
    drop out; Spark's keyed state (``applyInPandasWithState``, kept in the checkpoint)
    holds each url's links until its article page arrives and emits the winning article
    whenever it changes. The stored urls are cached once for the life of the stream
    instead of being re-read by every micro-batch; the largest stored id comes from the same scan. Each
    micro-batch appends those versions, tagged with the batch id; ids are given at a url's first insert,
    above every stored id.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    sources = read_table(spark, root, "sources")
    stored = read_table(spark, root, "news")
    source_id = ops.source_id_value(sources, extract.NEWS_SITE)
    stored_urls = stored.groupBy("url").agg(F.max("id").alias("id")).persist()
    top = ops.top_id([stored_urls])
    log_path = os.path.join(out, "news_log")

    events = news_events(read_stream(spark, captures_path, schemas.CAPTURES, max_files))
    fresh = events.join(stored_urls.select("url"), "url", "left_anti")
    changes = fresh.groupBy("url").applyInPandasWithState(
        track_url, NEWS_CHANGE, URL_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal top
        batch = batch.persist()
        for sink in ("news", "news_log"):
            top = appended_top(spark, os.path.join(out, sink), top)
        ids = ops.next_ids(batch.where("is_new").select("url", "page_id", "pos"), [], ("page_id", "pos"), top=top)
        ids = ids.select("url", "id")
        versions = batch.join(ids, "url", "left").select(
            "url", "id", source_id.alias("source_id"), "title", "text", "parsed_at", "deleted",
            "task_id", "former_task_id",
        )
        write_batch(versions, log_path, batch_id, key=["url"])
        batch.unpersist()

    query = run_available(changes, handle, checkpoint, output_mode="update", once=once, name="ingest-news")
    if once:
        stored_urls.unpersist()
    return query
