"""Table sinks: idempotent appends of page batches, JSON export and reading back.

A sink folder holds the rows this library appended to one table, with the
``page_id``/``row_pos`` they came from. Spark's file commit protocol publishes a write
job's files only when the job commits, so a failed write leaves nothing visible; a
replayed page is recognised by its ``page_id`` and appended nothing the second time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

BATCH = "_batch"
#: Partition column of every sink: the micro-batch of a stream, or ``NO_STREAM``.
STREAM_BATCH = "_stream_batch"
NO_STREAM = -1


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows appended to a sink folder so far (empty if nothing was written yet)."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def append_new_pages(rows: DataFrame, path: str, key: str = "page_id") -> DataFrame:
    """Append ``rows`` whose ``key`` is not in the sink yet; return what was appended.

    The anti-join makes a replay of the same pages a no-op; for integer keys the sink scan
    is limited to the batch's key range, which Parquet statistics use to skip row groups
    of older batches. Each call writes one batch,
    tagged with its own id; the returned DataFrame is that batch read back from the
    sink, so callers see exactly what was stored.
    """
    spark = rows.sparkSession
    present = read_appended(spark, path, rows.schema).select(key)
    if isinstance(rows.schema[key].dataType, (IntegerType, LongType)):
        low, high = rows.agg(F.min(key), F.max(key)).first()
        if low is None:
            return rows.limit(0)
        present = present.where(F.col(key).between(low, high))
    fresh = rows.join(present.distinct(), key, "left_anti").select(*rows.columns)
    batch_id = uuid.uuid4().hex
    tagged = fresh.withColumn(BATCH, F.lit(batch_id)).withColumn(STREAM_BATCH, F.lit(NO_STREAM).cast("long"))
    tagged.write.mode("append").partitionBy(STREAM_BATCH).parquet(path)
    written = read_appended(spark, path, StructType(list(rows.schema.fields)).add(BATCH, "string"))
    return written.where(F.col(BATCH) == batch_id).drop(BATCH)


def export_json(df: DataFrame, path: str | None = None) -> DataFrame:
    """``id`` and one JSON object per row: every column, NULLs as ``null``, non-ASCII kept,
    timestamps as ISO-8601 with microseconds. With ``path``, also written as text files."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    records = df.select("id", F.to_json(F.struct(*df.columns), options).alias("json"))
    if path is not None:
        records.select("json").write.mode("errorifexists").text(path)
    return records
