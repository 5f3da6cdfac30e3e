"""The run log: folding start/finish events into runs and merging them into the stored log.

Every step is one aggregation keyed by run id (combined map-side) and at most one join
on that unique key, so duplicates, late and out-of-order events need no ordering pass.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.sources.tables import is_usable

START = "STARTED"
FINISHES = ("SUCCESS", "FAIL")
RUN_COLUMNS = [
    "id", "source_id", "task_id", "status", "error_code", "error_message",
    "items_parsed", "started_at", "finished_at", "duration_seconds",
]


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero (NULL if either is)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e).cast("int")


def utc_now() -> Column:
    """The current UTC wall-clock time as a TIMESTAMP_NTZ literal.

    Fixed on the driver, so a frame written once and returned again is the same frame
    when Spark evaluates it a second time.
    """
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def _events(runs: DataFrame, status: str, code: str | None, message: str | None) -> DataFrame:
    return runs.select(
        "id", "source_id", "task_id", F.lit(status).alias("status"), utc_now().alias("event_at"),
        F.lit(code).cast("string").alias("error_code"), F.lit(message).cast("string").alias("error_message"),
        F.lit(0).alias("items_parsed"),
    )


def start_events(runs: DataFrame) -> DataFrame:
    """A start event for each of ``runs`` (``id, source_id, task_id``)."""
    return _events(runs, START, None, None)


def failure_events(runs: DataFrame, error: Exception) -> DataFrame:
    """A FAIL finish with the text of ``error`` for each of ``runs``."""
    return _events(runs, "FAIL", type(error).__name__, str(error)[:1000])


def finish_events(runs: DataFrame, pages: DataFrame, written: DataFrame, violations: DataFrame) -> DataFrame:
    """A finish for each of ``runs``: FAIL with a reason if its site has no source, no page of the
    task could be read or one was rejected, else SUCCESS, with the number of its ``written`` rows.

    The columns of ``runs`` come along; the other three tables name their ``task_id``.
    """
    usable = pages.groupBy("task_id").agg(F.count(F.when(is_usable(), 1)).alias("usable"))
    items = written.groupBy("task_id").agg(F.count(F.lit(1)).alias("items"))
    bad = violations.groupBy("task_id").agg(F.countDistinct("page_id").alias("rejected_pages"))
    outcome = runs.join(usable, "task_id", "left").join(items, "task_id", "left").join(bad, "task_id", "left")
    code = (
        F.when(F.col("source_id").isNull(), F.lit("NO_SOURCE"))
        .when(F.coalesce(F.col("usable"), F.lit(0)) == 0, F.lit("NO_PAGES"))
        .when(F.coalesce(F.col("rejected_pages"), F.lit(0)) > 0, F.lit("REJECTED"))
    )
    message = (
        F.when(code == "NO_SOURCE", F.lit("no source is registered for the site"))
        .when(code == "NO_PAGES", F.lit("no page of the task could be read"))
        .when(code == "REJECTED", F.concat(F.col("rejected_pages").cast("string"), F.lit(" page(s) rejected by validation")))
    )
    return outcome.select(
        *runs.columns,
        F.when(code.isNull(), F.lit("SUCCESS")).otherwise(F.lit("FAIL")).alias("status"),
        utc_now().alias("event_at"),
        code.alias("error_code"),
        message.alias("error_message"),
        F.coalesce(F.col("items"), F.lit(0)).cast("int").alias("items_parsed"),
    )


def event_summary(events: DataFrame) -> DataFrame:
    """Per run id: its earliest start event and its latest finish event (either may be NULL).

    Exact duplicate events change neither a minimum nor a maximum, so they count once
    without a separate de-duplication shuffle.
    """
    start = F.when(
        F.col("status") == START, F.struct("event_at", "source_id", "task_id")
    )
    finish = F.when(
        F.col("status").isin(*FINISHES),
        F.struct("event_at", "status", "error_code", "error_message", "items_parsed"),
    )
    return events.groupBy("id").agg(F.min(start).alias("start"), F.max(finish).alias("finish"))


def _folded(summary: DataFrame) -> DataFrame:
    finished = F.col("finish").isNotNull()
    started_at = F.col("start.event_at")
    finished_at = F.col("finish.event_at")
    return summary.select(
        "id",
        F.col("start.source_id").alias("source_id"),
        F.col("start.task_id").alias("task_id"),
        F.when(finished, F.col("finish.status")).otherwise(F.lit(START)).alias("status"),
        F.col("finish.error_code").alias("error_code"),
        F.col("finish.error_message").alias("error_message"),
        F.when(finished, F.col("finish.items_parsed")).otherwise(F.lit(0)).cast("int").alias("items_parsed"),
        started_at.alias("started_at"),
        finished_at.alias("finished_at"),
        whole_seconds(started_at, finished_at).alias("duration_seconds"),
    )


def fold_runs(events: DataFrame) -> DataFrame:
    """One run record per run id that has a start event."""
    return _folded(event_summary(events).where(F.col("start").isNotNull()))


def orphan_finishes(events: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Finish events of runs that have no start event (and, if given, no stored run)."""
    summary = event_summary(events).where(F.col("start").isNull() & F.col("finish").isNotNull())
    if runs is not None:
        summary = summary.join(runs.select("id"), "id", "left_anti")
    orphan_ids = summary.select("id")
    return events.where(F.col("status").isin(*FINISHES)).join(orphan_ids, "id", "left_semi")


def upsert_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """The whole run log after merging ``events`` into the stored ``runs``.

    Stored runs with a finish event take the latest finish's outcome and keep their own
    source, task and start; new runs with a start event are added as folded; the rest
    is unchanged. Re-merging the same events gives the same table.
    """
    return merge_summary(runs, event_summary(events))


def merge_summary(runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Merge per-run event summaries (``id, start, finish``) into the stored run log."""
    stored = runs.select(*RUN_COLUMNS).alias("r")
    merged = stored.join(summary.alias("e"), "id", "full_outer")
    in_runs = F.col("r.source_id").isNotNull()
    finished = F.col("finish").isNotNull()
    new = _folded(merged.where(~in_runs & F.col("start").isNotNull()).select("id", "start", "finish"))

    def pick(name: str, from_finish: Column) -> Column:
        return F.when(finished, from_finish).otherwise(F.col(f"r.{name}")).alias(name)

    kept = merged.where(in_runs).select(
        "id",
        F.col("r.source_id").alias("source_id"),
        F.col("r.task_id").alias("task_id"),
        pick("status", F.col("finish.status")),
        pick("error_code", F.col("finish.error_code")),
        pick("error_message", F.col("finish.error_message")),
        pick("items_parsed", F.col("finish.items_parsed")),
        F.col("r.started_at").alias("started_at"),
        pick("finished_at", F.col("finish.event_at")),
        pick("duration_seconds", whole_seconds(F.col("r.started_at"), F.col("finish.event_at"))),
    )
    return kept.unionByName(new)
