"""Change histories: repeated observations of one thing folded into its versions.

A version is an unbroken series of observations with equal values. A series is folded in two
steps, so that no task holds every observation of a thing that was seen very often: first
within each month, which leaves one row per change, then over those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _folded(rows: DataFrame, group: Sequence[str], inner: Sequence[str], values: Sequence[str], first: Sequence[str]) -> DataFrame:
    """One row per unbroken series of equal values within ``(group, inner)``, in order of ``valid_from, tie``."""
    order = Window.partitionBy(*group, *inner).orderBy("valid_from", "tie")
    same = F.struct(*values)
    changed = ~F.lag(same).over(order).eqNullSafe(same)
    numbered = rows.withColumn("_changed", changed.cast("long")).withColumn("version", F.sum("_changed").over(order))
    start = F.struct("valid_from", "tie", *values, *first)
    folded = numbered.groupBy(*group, *inner, "version").agg(F.min_by(start, F.struct("valid_from", "tie")).alias("start"), F.sum("seen").alias("seen"))
    return folded.select(*group, "version", "start.*", "seen")


def versions(observations: DataFrame, keys: Sequence[str], at: str, tie: str, values: Sequence[str], first: Sequence[str] = ()) -> DataFrame:
    """``keys, version, values, first, valid_from, valid_to, tie, seen`` of every version.

    Observations are ordered by ``at``, then ``tie``. NULL equals NULL, and going back to earlier values
    starts a new version. ``first`` columns come from a version's first observation, ``seen`` counts
    its observations, and ``valid_to`` is the start of the next version (NULL for the last).
    """
    rows = observations.select(
        *keys, *values, *first, F.col(at).alias("valid_from"), F.col(tie).alias("tie"), F.lit(1).cast("long").alias("seen"),
        F.trunc(at, "month").alias("_month"),
    )
    changes = _folded(rows, keys, ["_month"], values, first).drop("version")
    whole = _folded(changes, keys, [], values, first)
    following = Window.partitionBy(*keys).orderBy("version")
    return whole.withColumn("valid_to", F.lead("valid_from").over(following)).withColumn("version", F.col("version").cast("int"))


def dividend_forecasts(dividends: DataFrame) -> DataFrame:
    """Every version of the payment, currency and record date forecast for a ticker and period.

    Of rows loaded for the same moment, the one with the highest id counts.
    """
    values = ["payment_per_share", "currency", "record_date_estimate"]
    known = dividends.where("ticker <> '' AND period IS NOT NULL AND parsed_at IS NOT NULL")
    newest = known.groupBy("ticker", "period", "parsed_at").agg(F.max("id").alias("id"), F.max_by(F.struct(*values), "id").alias("v"))
    found = versions(newest.select("ticker", "period", "parsed_at", "id", "v.*"), ["ticker", "period"], "parsed_at", "id", values)
    return found.select("ticker", "period", "version", *values, "valid_from", "valid_to", F.col("seen").alias("snapshots"))


def article_revisions(articles: DataFrame) -> DataFrame:
    """Every revision of articles whose captures differ in title or text.

    ``articles`` has ``page_id, url, fetched_at, title, text``; urls are equal up to the first ``?``.
    """
    keyed = articles.where("title <> ''").withColumn("key", F.substring_index("url", "?", 1))
    found = versions(keyed, ["key"], "fetched_at", "page_id", ["title", "text"])
    order = Window.partitionBy("key").orderBy("version")

    def differs(column: str) -> Column:
        return F.coalesce(F.lag(column).over(order) != F.col(column), F.lit(False)).alias(f"{column}_changed")

    marked = found.where((F.col("version") > 1) | F.col("valid_to").isNotNull())
    return marked.select(
        "key", F.col("version").alias("revision"), F.col("tie").alias("page_id"), F.col("valid_from").alias("seen_at"),
        "title", "text", differs("title"), differs("text"),
    )


def outages(runs: DataFrame) -> DataFrame:
    """Every unbroken series of failed runs of a source, and the start of the success after it."""
    finished = runs.where(F.col("started_at").isNotNull() & F.col("status").isin("SUCCESS", "FAIL", "FAILED"))
    failed = finished.withColumn("failed", F.col("status") != "SUCCESS")
    return versions(failed, ["source_id"], "started_at", "id", ["failed"], ["error_message"]).where("failed").select(
        "source_id", F.col("tie").alias("first_run_id"), F.col("valid_from").alias("began_at"), F.col("valid_to").alias("recovered_at"),
        F.col("seen").alias("failed_runs"), F.col("error_message").alias("first_error"),
    )
