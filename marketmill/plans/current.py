"""The current content of a table: its stored rows plus what ingest jobs have added.

Ingests leave the stored tables as they are and write to an output folder. A view given that
folder as ``out`` shows the new rows, sources and runs as well.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketmill import schemas
from marketmill.operators.runs import upsert_runs
from marketmill.sources.sinks import read_appended
from marketmill.sources.tables import read_table
from marketmill.streaming.ingest_stream import current_news


def current_table(spark: SparkSession, root: str, name: str, out: str | None = None) -> DataFrame:
    """Table ``name`` under ``root`` with the additions under ``out`` (none when ``None``).

    Runs are the stored log with the ingests' start and finish events merged into it. News
    holds the articles of batch ingests, and those of the news stream with other urls.
    """
    stored = read_table(spark, root, name)
    if out is None:
        return stored
    if name == "runs":
        return upsert_runs(stored, read_appended(spark, os.path.join(out, "run_events"), schemas.RUN_EVENTS))
    added = read_appended(spark, os.path.join(out, name), schemas.TABLES[name])
    if name == "news":
        added = added.unionByName(current_news(spark, out).join(added.select("url"), "url", "left_anti"))
    return stored.unionByName(added)
