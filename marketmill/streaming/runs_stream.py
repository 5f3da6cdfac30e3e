"""Streaming run log: start and finish events folded with Spark's stateful aggregation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from marketmill import schemas
from marketmill.operators import runs as run_ops
from marketmill.sources.sinks import read_appended
from marketmill.sources.tables import read_table
from marketmill.streaming.common import STREAM_BATCH, publish, published, read_stream, run_available, write_batch, written_in_batch


def _summary_schema(spark: SparkSession) -> StructType:
    empty = spark.createDataFrame([], schemas.RUN_EVENTS)
    return StructType(list(run_ops.event_summary(empty).schema.fields))


def _folded_runs(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Stored runs merged with the latest summary of every run the stream has seen."""
    schema = StructType(list(_summary_schema(spark).fields)).add(STREAM_BATCH, LongType())
    log = read_appended(spark, os.path.join(out, "run_summaries"), schema).withColumnRenamed(STREAM_BATCH, "version")
    latest = log.groupBy("id").agg(F.max(F.struct("version", "start", "finish")).alias("v")).select(
        "id", F.col("v.start").alias("start"), F.col("v.finish").alias("finish")
    )
    return run_ops.merge_summary(read_table(spark, root, "runs"), latest)


def current_runs(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The runs table as the last finished micro-batch left it; the stored runs before the first one."""
    folded = _folded_runs(spark, root, out)
    table = published(spark, os.path.join(out, "runs"), folded.schema)
    return folded if table.isEmpty() else table


def stream_fold_runs(spark: SparkSession, events_path: str, root: str, out: str, checkpoint: str,
                     max_files: int | None = None, once: bool = True):
    """Keep the run log current from a stream of run events.

    The per-run earliest start and latest finish are a streaming aggregation whose
    state lives in the checkpoint, so duplicates, late events and finishes that come
    before their start need no ordering: a finish waits in the state until its start
    arrives. Each micro-batch appends the updated summaries as the partition of its batch
    id, so a replayed batch is recognised without scanning the log, and then replaces the
    runs table under ``<out>/runs`` as a whole.
    """
    events = read_stream(spark, events_path, schemas.RUN_EVENTS, max_files)
    summaries = run_ops.event_summary(events)
    path = os.path.join(out, "run_summaries")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if written_in_batch(spark, path, _summary_schema(spark), batch_id):
            batch.write.mode("overwrite").format("noop").save()
        else:
            write_batch(batch, path, batch_id)
        publish(_folded_runs(spark, root, out), os.path.join(out, "runs"), batch_id)

    return run_available(summaries, handle, checkpoint, output_mode="update", once=once, name="fold-runs")
