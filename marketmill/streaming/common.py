"""Stream sources and the run helper shared by the streaming jobs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketmill.sources.sinks import STREAM_BATCH, read_appended

VERSIONS = StructType([StructField("version", LongType()), StructField("folder", StringType())])


def table_stream_path(root: str, name: str) -> str:
    """A path that a file stream can watch for a stored table: its folder, or a glob that
    matches the single file when the table is one Parquet file."""
    path = os.path.join(root, f"{name}.parquet")
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """An append-only stream of Parquet files under ``path`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", once: bool = True, name: str | None = None):
    """Process the stream with ``handle`` per micro-batch; with ``once``, process what is
    available now and stop (``trigger(availableNow=True)``); else return the running query."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if name:
        writer = writer.queryName(name)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def written_in_batch(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> bool:
    """Whether micro-batch ``batch_id`` already committed its rows to a sink partitioned by
    stream batch (a partition-pruned lookup, not a scan of the sink)."""
    tagged = StructType(list(schema.fields)).add(STREAM_BATCH, LongType())
    rows = read_appended(spark, path, tagged).where(F.col(STREAM_BATCH) == batch_id)
    return bool(rows.limit(1).count())


def write_batch(rows: DataFrame, path: str, batch_id: int, key: list[str] | None = None, pages: DataFrame | None = None) -> None:
    """Append a micro-batch's rows as the partition of that batch.

    With ``key``, rows that an interrupted earlier attempt already wrote are left out; with
    ``pages``, so are rows that any other batch or a batch ingest wrote. ``pages`` holds at least
    the numbers of the first key column, which then limit the scan of the sink.
    """
    if key:
        tagged = StructType(list(rows.schema.fields)).add(STREAM_BATCH, LongType())
        present = read_appended(rows.sparkSession, path, tagged)
        if pages is not None:
            low, high = pages.agg(F.min(key[0]), F.max(key[0])).first()
            present = present.where(F.col(key[0]).between(low, high))
        else:
            present = present.where(F.col(STREAM_BATCH) == batch_id)
        rows = rows.join(present.select(*key), key, "left_anti").select(*rows.columns)
    rows.withColumn(STREAM_BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(STREAM_BATCH).parquet(path)


def publish(rows: DataFrame, path: str, version: int) -> None:
    """Replace the table at ``path`` by ``rows``; readers see the new version once it is complete.

    Every call writes a folder of its own and lists it afterwards. A repeated micro-batch or a
    stop halfway therefore never touches a version that somebody reads.
    """
    folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(os.path.join(path, folder))
    listed = rows.sparkSession.createDataFrame([(version, folder)], VERSIONS).coalesce(1)
    listed.write.mode("append").parquet(f"{path}_versions")


def published(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest version of a published table (below ``before`` if given); empty if there is none."""
    versions = read_appended(spark, f"{path}_versions", VERSIONS)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    newest = versions.orderBy(F.desc("version"), "folder").first()
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(path, newest["folder"]))
