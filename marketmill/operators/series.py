"""Price series: cleaning, numbering, as-of lookup and the 24-hour change.

Every per-ticker result is an aggregation (``min``/``max`` of a struct whose leading
fields are the ordering key), never a window over a whole ticker: aggregations combine
map-side, so a ticker holding a third of all rows costs one partial row per task, not
one task holding the whole ticker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.session import ensure_checkpoint_dir, materialized

DAY_HOURS = 24


def price_points(quotes: DataFrame, order: Sequence[str] = ("id",)) -> DataFrame:
    """Chartable points: non-NULL ticker, time and price; zeros kept; price as double."""
    return quotes.where(
        F.col("ticker").isNotNull() & F.col("parsed_at").isNotNull() & F.col("last_price_rub").isNotNull()
    ).select("ticker", "parsed_at", *order, F.col("last_price_rub").cast("double").alias("price"))


def number_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "seq") -> DataFrame:
    """Number the rows of every group from 1 in ``order``, without one task per group.

    ``order`` must be a total order within a group. Rows are range-partitioned on
    ``(keys, order)`` and sorted, so a hot group spreads over many tasks. Each task's
    rows get their in-task position; a small table of per-(task, group) counts gives
    every task the number of rows of its groups in earlier tasks. The sorted rows are
    checkpointed once (reliably, in the shared checkpoint folder), so both uses of the
    sorted rows read the same partitions even if executors are lost.
    """
    cols = [*keys, *order]
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    firsts = sorted_rows.groupBy("_task", *keys).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = sorted_rows.join(offsets.select("_task", *keys, "_first", "_before"), ["_task", *keys])
    return numbered.withColumn(
        name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long")
    ).drop("_task", "_pos", "_first", "_before")


def clean_price_series(quotes: DataFrame) -> DataFrame:
    """Every ticker's chartable points, numbered from 1 by (parsed_at, id)."""
    points = price_points(quotes)
    numbered = number_within_groups(points, ["ticker"], ["parsed_at", "id"])
    return numbered.select("id", "ticker", "parsed_at", "price", "seq")


def _point(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order], F.col("price"))


EPOCH = "1970-01-01 00:00:00"
ID_SPAN = 10**19


def time_id_key(time_col: str = "parsed_at", id_col: str = "id") -> Column:
    """One ``DECIMAL(38,0)`` that orders like ``(time, id)`` for non-negative ids.

    Wall-clock microseconds since 1970 (no time zone involved) times 10^19 plus the id.
    ``max``/``max_by`` over a decimal keep a fixed-width buffer, so Spark aggregates with
    a hash table (``HashAggregate``) instead of sorting every task's rows as it must for a
    struct-valued maximum.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(time_col))
    return micros.cast("decimal(38,0)") * F.lit(str(ID_SPAN)).cast("decimal(38,0)") + F.col(id_col).cast("decimal(38,0)")


def null_time_key(id_col: Column) -> Column:
    """The key of a row without a time: below every real time, still ordered by id."""
    return F.lit(str(-(10**36))).cast("decimal(38,0)") + id_col.cast("decimal(38,0)")


def key_id(key: Column) -> Column:
    """The id encoded in a ``time_id_key``."""
    span = F.lit(str(ID_SPAN)).cast("decimal(38,0)")
    return (key - F.floor(key / span).cast("decimal(38,0)") * span).cast("long")


def key_time(key: Column) -> Column:
    """The timestamp encoded in a ``time_id_key``."""
    micros = F.floor(key / F.lit(str(ID_SPAN)).cast("decimal(38,0)")).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH).cast("timestamp_ntz"))


def price_as_of(quotes: DataFrame, at) -> DataFrame:
    """Each ticker's last point at or before ``at`` (inclusive), else its earliest point."""
    points = price_points(quotes).withColumn("k", time_id_key())
    cutoff = F.lit(at).cast("timestamp_ntz")
    before = F.when(F.col("parsed_at") <= cutoff, F.col("k"))
    per_ticker = points.groupBy("ticker").agg(
        F.max(before).alias("asof_k"),
        F.max_by("price", before).alias("asof_price"),
        F.min("k").alias("first_k"),
        F.min_by("price", "k").alias("first_price"),
    )
    found = F.col("asof_k").isNotNull()
    return per_ticker.select(
        "ticker",
        F.when(found, F.col("asof_price")).otherwise(F.col("first_price")).alias("price"),
        key_time(F.when(found, F.col("asof_k")).otherwise(F.col("first_k"))).alias("price_at"),
        found.alias("found"),
    )


def change_columns(current: Column, base: Column, has_base: Column) -> list[Column]:
    """The columns of a price change from a current and a base price."""
    delta = current - base
    return [
        current.alias("current_price"),
        base.alias("base_price"),
        has_base.alias("has_24h"),
        delta.alias("delta_rub"),
        F.when(base != 0, delta / base * 100).alias("delta_pct"),
    ]


def price_change(points: DataFrame, order: Sequence[str] = ("parsed_at", "id"), hours: int = DAY_HOURS) -> DataFrame:
    """Per ticker, the change from the base price (as of last time − 24 h) to the last price.

    ``points`` has ``ticker``, ``price`` and the ``order`` columns (``parsed_at`` first).
    Two aggregations over the points: the last point per ticker, then, after attaching
    each ticker's cutoff and last price, the last point at or before the cutoff and the
    first point as the fallback base. The cutoffs (one row per ticker) are stored first, so
    Spark joins by their true size and leaves the points where they are. With the
    default ``(parsed_at, id)`` order both are hash aggregations over a decimal key.
    """
    span = F.make_dt_interval(hours=F.lit(hours))
    if tuple(order) == ("parsed_at", "id"):
        keyed = points.withColumn("k", time_id_key())
        last = keyed.groupBy("ticker").agg(
            F.max("parsed_at").alias("last_at"), F.max_by("price", "k").alias("current_price")
        )
        cutoffs = materialized(last.select("ticker", "current_price", (F.col("last_at") - span).alias("cutoff")), "price-cutoffs")
        old = F.when(F.col("parsed_at") <= F.col("cutoff"), F.col("k"))
        bases = keyed.join(cutoffs, "ticker").groupBy("ticker").agg(
            F.first("current_price").alias("current"),
            F.max(old).alias("base_k"),
            F.max_by("price", old).alias("base"),
            F.min_by("price", "k").alias("first"),
        )
        base = F.when(F.col("base_k").isNotNull(), F.col("base")).otherwise(F.col("first"))
        return bases.select("ticker", *change_columns(F.col("current"), base, F.col("base_k").isNotNull()))
    last = points.groupBy("ticker").agg(F.max(_point(order)).alias("current"))
    cutoffs = materialized(last.select("ticker", "current", (F.col("current.parsed_at") - span).alias("cutoff")), "price-cutoffs")
    bases = (
        points.join(cutoffs, "ticker")
        .groupBy("ticker")
        .agg(
            F.first("current").alias("current"),
            F.max(F.when(F.col("parsed_at") <= F.col("cutoff"), _point(order))).alias("base"),
            F.min(_point(order)).alias("first"),
        )
    )
    base = F.coalesce(F.col("base.price"), F.col("first.price"))
    return bases.select("ticker", *change_columns(F.col("current.price"), base, F.col("base").isNotNull()))


def price_change_24h(quotes: DataFrame) -> DataFrame:
    """The 24-hour change of every ticker over its whole stored series."""
    return price_change(price_points(quotes))


def daily_bars(points: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price of every ticker and day with a point."""
    keyed = points.withColumn("_k", time_id_key()).withColumn("day", F.to_date("parsed_at"))
    return keyed.groupBy("ticker", "day").agg(
        F.min_by("price", "_k").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "_k").alias("close"), F.count(F.lit(1)).alias("points"),
    )


def record_date_moves(forecasts: DataFrame, points: DataFrame) -> DataFrame:
    """Prices before and after the record date of each rouble dividend, and what the price lost.

    ``forecasts`` has one row per ticker and period. The points become one bar per ticker and day first,
    so the as-of lookups in both directions sort a ticker's days and record dates, never all its points.
    A price of 0 marks an unreadable one and does not count.
    """
    wanted = forecasts.where("currency = 'RUB' AND payment_per_share > 0 AND record_date_estimate IS NOT NULL").select(
        "ticker", "period", F.col("record_date_estimate").alias("day"), F.col("payment_per_share").cast("double").alias("payment"),
        F.lit(None).cast("double").alias("open"), F.lit(None).cast("double").alias("close"), F.lit(True).alias("is_forecast"),
    )
    bars = daily_bars(points.where("price > 0")).select(
        "ticker", F.lit(None).cast("string").alias("period"), "day", F.lit(None).cast("double").alias("payment"), "open", "close",
        F.lit(False).alias("is_forecast"),
    )
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    earlier = Window.partitionBy("ticker").orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("ticker").orderBy((-number)).rangeBetween(Window.unboundedPreceding, -1)
    looked_up = wanted.unionByName(bars).select(
        "*", F.last("close", ignorenulls=True).over(earlier).alias("price_before"), F.last("open", ignorenulls=True).over(later).alias("price_after")
    )
    lost = F.col("price_before") - F.col("price_after")
    return looked_up.where("is_forecast").select(
        "ticker", "period", F.col("day").alias("record_date"), "payment", "price_before", "price_after",
        lost.alias("drop_rub"), (lost / F.col("payment")).alias("drop_share"), (F.col("payment") / F.col("price_before") * 100).alias("yield_pct"),
    )
