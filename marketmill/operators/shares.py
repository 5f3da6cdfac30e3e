"""Measures that compare shares with each other and with their own past."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.operators.series import daily_bars, time_id_key


def _month_after(at: str) -> Column:
    """The first day of the first month that begins after ``at``."""
    return F.add_months(F.trunc(at, "month"), 1)


def expected_yields(dividends: DataFrame, points: DataFrame, until: datetime.datetime | None) -> DataFrame:
    """Per ticker and month, the dividends then forecast for the next twelve months against the price of that time.

    Only what was stored before a month began counts for it, so later snapshots never change earlier
    months; the last month begins at or before ``until``. Snapshots and points are first reduced to the
    newest of each month, so the windows hold a ticker's months, never its whole history.
    """
    values = F.struct("currency", "payment_per_share", F.trunc("record_date_estimate", "month").alias("due"))
    known = dividends.where("ticker <> '' AND period IS NOT NULL AND parsed_at IS NOT NULL").withColumn("month", _month_after("parsed_at"))
    newest = known.groupBy("ticker", "period", "month").agg(F.max_by(values, F.struct("parsed_at", "id")).alias("v"))
    replaced = F.lead("month").over(Window.partitionBy("ticker", "period").orderBy("month"))
    forecasts = newest.withColumn("replaced", replaced).select("*", "v.*").where("currency = 'RUB' AND payment_per_share > 0 AND due IS NOT NULL")
    first = F.greatest("month", F.add_months("due", -11))
    last = F.least("due", F.add_months("replaced", -1), F.trunc(F.lit(until).cast("timestamp_ntz"), "month"))
    counted = F.when(first <= last, F.sequence(first, last, F.make_ym_interval(months=F.lit(1))))
    expected = forecasts.where(F.lit(until is not None)).select("ticker", "payment_per_share", F.explode(counted).alias("month")).groupBy("ticker", "month").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_per_share").cast("double").alias("expected_rub")
    )
    closes = points.where("price > 0").withColumn("month", _month_after("parsed_at")).groupBy("ticker", "month").agg(
        F.max_by("price", time_id_key()).alias("close")
    )
    so_far = Window.partitionBy("ticker").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    priced = expected.unionByName(closes, allowMissingColumns=True).withColumn("price", F.last("close", ignorenulls=True).over(so_far))
    return priced.where("payments IS NOT NULL").select(
        "ticker", "month", "payments", "expected_rub", "price", (F.col("expected_rub") / F.col("price") * 100).alias("yield_pct")
    )


def return_correlations(points: DataFrame) -> DataFrame:
    """Pearson correlation of the daily returns of every two shares with at least two days in common.

    A return compares a day's last price with that of the latest earlier day with a price; two returns
    go together if both days are the same. Points become one price per share and day before shares
    meet, and each task sums up its pairs before they are shuffled. NULL if a share's returns are all equal.
    """
    named = points.where("price > 0 AND ticker NOT IN ('', 'No information!')")
    order = Window.partitionBy("ticker").orderBy("day")
    returns = daily_bars(named).select(
        "ticker", "day", F.lag("day").over(order).alias("since"), (F.col("close") / F.lag("close").over(order) - 1).alias("change")
    ).where("since IS NOT NULL")
    a = returns.select("day", "since", F.col("ticker").alias("ticker_a"), F.col("change").alias("a"))
    b = returns.select("day", "since", F.col("ticker").alias("ticker_b"), F.col("change").alias("b"))
    pairs = a.join(b, ["day", "since"]).where("ticker_a < ticker_b").groupBy("ticker_a", "ticker_b")
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    together = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    bounded = F.when(varied & together.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together)))
    return pairs.agg(F.count(F.lit(1)).alias("days"), bounded.alias("correlation")).where("days >= 2")
