"""Ingests that stop halfway, fail, or share a folder with a stream."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketmill import schemas
from marketmill.operators import ingest as operators
from marketmill.plans import ingest, streams
from marketmill.plans.current import current_table
from marketmill.sources.tables import read_table
from marketmill.streaming import ingest_stream


@pytest.fixture()
def small_root(spark, data_dir, scratch):
    """The smallest tables in a folder of their own, with captures that a test can replace."""
    root = os.path.join(scratch, "root")
    for name in ("sources", "quotes", "runs", "run_events", "captures"):
        read_table(spark, os.path.join(data_dir, "sf0.001"), name).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_stream_and_batch_share_a_folder_and_every_row_is_there_once(spark, small_root, scratch):
    out = os.path.join(scratch, "out")
    rows = ingest.ingest_quotes(spark, small_root, out=out).count()
    assert rows
    more = read_table(spark, small_root, "captures").withColumn("page_id", F.col("page_id") + 10**6)
    more.write.mode("append").parquet(os.path.join(small_root, "captures.parquet"))
    captures = os.path.join(small_root, "captures.parquet")
    ingest_stream.stream_ingest_quotes(spark, captures, small_root, out, os.path.join(scratch, "progress"))
    ingest_stream.stream_ingest_quotes(spark, captures, small_root, out, os.path.join(scratch, "progress-lost"))
    written = spark.read.parquet(os.path.join(out, "quotes"))
    assert written.count() == written.select("page_id", "row_pos").distinct().count() == written.select("id").distinct().count() == 2 * rows


def test_a_crash_is_recorded_and_raised_and_the_next_run_uses_new_run_ids(spark, small_root, scratch, monkeypatch):
    out = os.path.join(scratch, "out")

    def broken(*_):
        raise OSError("disk lost")

    with monkeypatch.context() as patch:
        patch.setattr(operators, "quote_violations", broken)
        with pytest.raises(OSError, match="disk lost"):
            ingest.ingest_quotes(spark, small_root, out=out)
    events = spark.read.schema(schemas.RUN_EVENTS).parquet(os.path.join(out, "run_events"))
    crashed = events.collect()
    assert {r.id for r in crashed if r.status == "STARTED"} == {r.id for r in crashed if r.status == "FAIL"}
    first = ingest.ingest_source_run(spark, small_root, "QuoteBoard", out=out)
    second = ingest.ingest_source_run(spark, small_root, "QuoteBoard", out=out)
    assert sorted(r.status for r in first.collect()) == sorted(r.status for r in second.collect())
    stored = {r.id for name in ("runs", "run_events") for r in read_table(spark, small_root, name).select("id").collect()}
    started = [r.id for r in events.sparkSession.read.parquet(os.path.join(out, "run_events")).collect() if r.status == "STARTED"]
    assert len(set(started)) == len(started) and stored.isdisjoint(started)


def test_a_stream_records_the_runs_of_its_tasks(spark, small_root, scratch, monkeypatch):
    captures = os.path.join(small_root, "captures.parquet")
    out, progress = os.path.join(scratch, "out"), os.path.join(scratch, "progress")
    batch = ingest.ingest_source_run(spark, small_root, "QuoteBoard", out=os.path.join(scratch, "batch")).collect()

    def broken(*_):
        raise OSError("disk lost")

    with monkeypatch.context() as patch:
        patch.setattr(operators, "explode_violations", broken)
        with pytest.raises(Exception, match="disk lost"):
            ingest_stream.stream_ingest_quotes(spark, captures, small_root, out, progress)
    stored = {r.id for name in ("runs", "run_events") for r in read_table(spark, small_root, name).select("id").collect()}

    def runs():
        return [r for r in current_table(spark, small_root, "runs", out).collect() if r.id not in stored]

    assert {r.status for r in runs()} == {"FAIL"} and all(r.error_code == "OSError" for r in runs())
    ingest_stream.stream_ingest_quotes(spark, captures, small_root, out, progress)
    expected = sorted((r.task_id, r.status, r.items_parsed) for r in batch)
    assert sorted((r.task_id, r.status, r.items_parsed) for r in runs()) == expected
    ingest.ingest_source_run(spark, small_root, "QuoteBoard", out=out)
    assert len(runs()) == 2 * len(batch)


#: Jobs that ingest pages, batch and stream.
PAGE_JOBS = [
    ingest.ingest_dividends,
    ingest.ingest_news,
    ingest.ingest_source_run,
    ingest.ingest_quotes,
    streams.stream_ingest_all_sources,
    streams.stream_ingest_dividends,
    streams.stream_ingest_news,
    streams.stream_ingest_quotes,
]


@pytest.fixture(scope="module")
def root_with_large_ids(spark, data_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="marketmill-case-"), "root")
    for name in ("sources", "quotes", "dividends", "news", "runs", "run_events", "captures"):
        table = read_table(spark, os.path.join(data_dir, "sf0.001"), name)
        if name == "captures":
            table = table.withColumn("page_id", F.col("page_id") * 10**12 + 10**17)
        table.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("job", PAGE_JOBS, ids=lambda job: job.__name__)
def test_pages_may_have_very_large_ids(spark, root_with_large_ids, job):
    rows = job(spark, root_with_large_ids).collect()
    assert rows
    if hasattr(rows[0], "id"):
        assert len({r.id for r in rows}) == len(rows) and min(r.id for r in rows) > 0
    else:
        assert sum(r.items_parsed for r in rows) > 0
