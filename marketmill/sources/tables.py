"""Typed scans: the five stored tables, the source dimension and captured pages.

Every scan declares its schema, so a file with drifted types fails loudly instead of
being inferred, and a table that does not exist yet reads as empty.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill import schemas


def table_path(root: str, name: str) -> str:
    """Location of a stored table under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table with its declared schema; a missing table is empty, not an error."""
    schema = schemas.TABLES[name]
    try:
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def normalized_site(column: str | Column = "site") -> Column:
    """Site name lower-cased and stripped of (Unicode) white space at both ends."""
    col = F.col(column) if isinstance(column, str) else column
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def is_usable(status: str = "status_code", html: str = "html") -> Column:
    """A page can yield records when it came back with status 200 and non-empty html."""
    return (F.col(status) == 200) & F.col(html).isNotNull() & (F.col(html) != "")


def usable_pages(captures: DataFrame, site: str | None = None) -> DataFrame:
    """Captured pages that can yield records, optionally of one (normalised) site."""
    pages = captures.where(is_usable())
    if site is not None:
        pages = pages.where(normalized_site() == site)
    return pages


def scan_captures(captures: DataFrame) -> DataFrame:
    """Usable captures with the site name normalised; failed and empty pages drop out."""
    return usable_pages(captures).select(
        "page_id", "task_id", normalized_site().alias("site"), "url", "fetched_at"
    )


def failed_captures(captures: DataFrame) -> DataFrame:
    """Pages that can yield nothing, counted per normalised site and status code."""
    return (
        captures.where(~F.coalesce(is_usable(), F.lit(False)))
        .groupBy(normalized_site().alias("site"), "status_code")
        .agg(F.count(F.lit(1)).alias("pages"), F.countDistinct("task_id").alias("tasks"))
    )
