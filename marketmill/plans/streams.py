"""The streaming jobs run over a table root until its tables are consumed.

Each job watches the stored table as a file stream, processes everything available
(``trigger(availableNow=True)``) with its progress in a checkpoint under the shared work
folder, and returns the table it maintains.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketmill.plans.ingest import SOURCE_ROWS
from marketmill.session import fresh_dir
from marketmill.sources.sinks import read_appended
from marketmill.streaming import all_sites_stream, ingest_stream, prices_stream, runs_stream, sources_stream
from marketmill.streaming.common import table_stream_path


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = fresh_dir(spark, purpose)
    return os.path.join(base, "tables"), os.path.join(base, "checkpoint")


def stream_ingest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote rows appended by the incremental quote ingest over all captures."""
    out, checkpoint = _folders(spark, "stream-quotes")
    ingest_stream.stream_ingest_quotes(spark, table_stream_path(root, "captures"), root, out, checkpoint)
    return read_appended(spark, os.path.join(out, "quotes"), ingest_stream.QUOTE_ROWS)


def stream_ingest_dividends(spark: SparkSession, root: str) -> DataFrame:
    """Dividend rows appended by the incremental dividend ingest over all captures."""
    out, checkpoint = _folders(spark, "stream-dividends")
    ingest_stream.stream_ingest_dividends(spark, table_stream_path(root, "captures"), root, out, checkpoint)
    return read_appended(spark, os.path.join(out, "dividends"), ingest_stream.DIVIDEND_ROWS)


def stream_ingest_news(spark: SparkSession, root: str) -> DataFrame:
    """Articles inserted by the incremental news ingest over all captures."""
    out, checkpoint = _folders(spark, "stream-news")
    ingest_stream.stream_ingest_news(spark, table_stream_path(root, "captures"), root, out, checkpoint)
    return ingest_stream.current_news(spark, out)


def stream_ingest_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """One run record per site and crawl task after the stream of all captures is ingested."""
    out, checkpoint = _folders(spark, "stream-all")
    all_sites_stream.stream_ingest_all_sources(spark, table_stream_path(root, "captures"), root, out, checkpoint)
    return all_sites_stream.task_runs(spark, out).drop("error_code")


def stream_register_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sources added by the stream of captures, one for each new site root."""
    out, checkpoint = _folders(spark, "stream-sources")
    sources_stream.stream_register_sources(spark, table_stream_path(root, "captures"), root, out, checkpoint)
    return read_appended(spark, os.path.join(out, "sources"), SOURCE_ROWS)


def stream_fold_runs(spark: SparkSession, root: str) -> DataFrame:
    """The run log kept current from the stream of run events."""
    out, checkpoint = _folders(spark, "stream-runs")
    runs_stream.stream_fold_runs(spark, table_stream_path(root, "run_events"), root, out, checkpoint)
    return runs_stream.current_runs(spark, root, out)


def stream_price_change_24h(spark: SparkSession, root: str) -> DataFrame:
    """The live price board after the stream of quote rows is consumed."""
    out, checkpoint = _folders(spark, "stream-prices")
    prices_stream.stream_price_change_24h(spark, table_stream_path(root, "quotes"), out, checkpoint)
    return prices_stream.current_board(spark, out)
