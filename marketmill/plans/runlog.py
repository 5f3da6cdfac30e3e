"""Run-log jobs: folding events, merging them into the stored log and the health view."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketmill import schemas
from marketmill.operators import runs as run_ops
from marketmill.operators import views
from marketmill.session import fresh_dir
from marketmill.sources.tables import read_table


def fold_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One run record per started run, folded from start and finish events.

    Finish events of runs that never started are errors: they are written apart to
    ``<out>/orphan_finishes`` and left out of the result.
    """
    events = read_table(spark, root, "run_events")
    out = out or fresh_dir(spark, "fold-runs")
    run_ops.orphan_finishes(events).write.mode("overwrite").parquet(os.path.join(out, "orphan_finishes"))
    return run_ops.fold_runs(events)


def upsert_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored run log after merging the run events into it, written to ``<out>/runs``.

    The merged table replaces the previous version in ``out`` (the input root is never
    modified); finish events of unknown runs go to ``<out>/orphan_finishes``. Merging the
    same events again writes the same table.
    """
    runs = read_table(spark, root, "runs")
    events = read_table(spark, root, "run_events")
    out = out or fresh_dir(spark, "upsert-runs")
    run_ops.orphan_finishes(events, runs).write.mode("overwrite").parquet(os.path.join(out, "orphan_finishes"))
    run_ops.upsert_runs(runs, events).write.mode("overwrite").parquet(os.path.join(out, "runs"))
    return spark.read.schema(schemas.RUNS).parquet(os.path.join(out, "runs"))


def orphan_run_finishes(spark: SparkSession, root: str) -> DataFrame:
    """Finish events of runs that have no start event and no stored run: errors of the feed."""
    return run_ops.orphan_finishes(read_table(spark, root, "run_events"), read_table(spark, root, "runs"))


def source_status_current(spark: SparkSession, root: str) -> DataFrame:
    """Source health over the run log merged with the newest run events."""
    merged = run_ops.upsert_runs(read_table(spark, root, "runs"), read_table(spark, root, "run_events"))
    return views.source_status(read_table(spark, root, "sources"), merged)


_SUMMARY = """
summary AS (
  SELECT id,
         min(CASE WHEN status = 'STARTED' THEN event_at END) AS start_at,
         arg_min(CASE WHEN status = 'STARTED' THEN source_id END, CASE WHEN status = 'STARTED' THEN event_at END) AS s_source,
         arg_min(CASE WHEN status = 'STARTED' THEN task_id END, CASE WHEN status = 'STARTED' THEN event_at END) AS s_task,
         count(*) FILTER (WHERE status = 'STARTED') AS starts,
         max(CASE WHEN status IN ('SUCCESS', 'FAIL') THEN event_at END) AS fin_at,
         arg_max(CASE WHEN status IN ('SUCCESS', 'FAIL') THEN status END, CASE WHEN status IN ('SUCCESS', 'FAIL') THEN event_at END) AS f_status,
         arg_max(CASE WHEN status IN ('SUCCESS', 'FAIL') THEN error_code END, CASE WHEN status IN ('SUCCESS', 'FAIL') THEN event_at END) AS f_code,
         arg_max(CASE WHEN status IN ('SUCCESS', 'FAIL') THEN error_message END, CASE WHEN status IN ('SUCCESS', 'FAIL') THEN event_at END) AS f_msg,
         arg_max(CASE WHEN status IN ('SUCCESS', 'FAIL') THEN items_parsed END, CASE WHEN status IN ('SUCCESS', 'FAIL') THEN event_at END) AS f_items
  FROM (SELECT DISTINCT * FROM run_events) GROUP BY id)
"""

_FOLDED = """
folded AS (
  SELECT id, s_source AS source_id, s_task AS task_id, coalesce(f_status, 'STARTED') AS status,
         f_code AS error_code, f_msg AS error_message,
         CAST(CASE WHEN fin_at IS NULL THEN 0 ELSE f_items END AS INTEGER) AS items_parsed,
         start_at AS started_at, fin_at AS finished_at,
         CAST(trunc(date_diff('microsecond', start_at, fin_at) / 1000000.0) AS INTEGER) AS duration_seconds
  FROM summary WHERE starts > 0)
"""

FOLDED_RUNS_SQL = "WITH " + _SUMMARY + "," + _FOLDED + "SELECT * FROM folded"

MERGED_RUNS = "WITH " + _SUMMARY + "," + _FOLDED + """,
merged AS (
  SELECT r.id, r.source_id, r.task_id,
         CASE WHEN s.fin_at IS NULL THEN r.status ELSE s.f_status END AS status,
         CASE WHEN s.fin_at IS NULL THEN r.error_code ELSE s.f_code END AS error_code,
         CASE WHEN s.fin_at IS NULL THEN r.error_message ELSE s.f_msg END AS error_message,
         CASE WHEN s.fin_at IS NULL THEN r.items_parsed ELSE s.f_items END AS items_parsed,
         r.started_at,
         CASE WHEN s.fin_at IS NULL THEN r.finished_at ELSE s.fin_at END AS finished_at,
         CASE WHEN s.fin_at IS NULL THEN r.duration_seconds
              ELSE CAST(trunc(date_diff('microsecond', r.started_at, s.fin_at) / 1000000.0) AS INTEGER) END AS duration_seconds
  FROM runs r LEFT JOIN summary s USING (id)
  UNION ALL
  SELECT * FROM folded WHERE id NOT IN (SELECT id FROM runs))
"""

MERGED_RUN_LOG_SQL = MERGED_RUNS + "SELECT * FROM merged"

SOURCE_STATUS_AFTER_EVENTS_SQL = MERGED_RUNS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY started_at DESC NULLS LAST, id DESC) AS rn
  FROM merged)
SELECT s.id AS source_id, s.name, s.url,
       CASE WHEN r.id IS NULL THEN 'NO_RUNS' ELSE r.status END AS status,
       r.started_at, r.finished_at, r.duration_seconds, r.error_message
FROM sources s LEFT JOIN ranked r ON r.source_id = s.id AND r.rn = 1
"""

ORPHAN_FINISHES_SQL = """
SELECT e.* FROM run_events e
WHERE e.status IN ('SUCCESS', 'FAIL')
  AND e.id NOT IN (SELECT id FROM run_events WHERE status = 'STARTED')
  AND e.id NOT IN (SELECT id FROM runs)
"""
