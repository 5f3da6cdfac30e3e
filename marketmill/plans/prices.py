"""Price series jobs over the stored quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.operators import series
from marketmill.plans.current import current_table


def clean_price_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every ticker's chartable points numbered by time."""
    return series.clean_price_series(current_table(spark, root, "quotes", out))


def price_as_of(spark: SparkSession, root: str, at: str = "2026-01-01 00:00:00", out: str | None = None) -> DataFrame:
    """Each ticker's price as of ``at``: last point at or before it, else the earliest."""
    return series.price_as_of(current_table(spark, root, "quotes", out), at)


def price_change_24h(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every ticker's change over the 24 hours before its own latest quote."""
    return series.price_change_24h(current_table(spark, root, "quotes", out))


_POINTS = """
points AS (SELECT id, ticker, parsed_at, CAST(last_price_rub AS DOUBLE) AS price FROM quotes
           WHERE ticker IS NOT NULL AND parsed_at IS NOT NULL AND last_price_rub IS NOT NULL)
"""

NUMBERED_PRICE_POINTS_SQL = "WITH " + _POINTS + """
SELECT id, ticker, parsed_at, price, row_number() OVER (PARTITION BY ticker ORDER BY parsed_at, id) AS seq
FROM points
"""

PRICE_AS_OF_NEW_YEAR_SQL = "WITH " + _POINTS + """,
as_of AS (SELECT ticker, arg_max(price, (parsed_at, id)) AS price, max((parsed_at, id)) AS k FROM points
         WHERE parsed_at <= TIMESTAMP '2026-01-01 00:00:00' GROUP BY ticker),
first AS (SELECT ticker, arg_min(price, (parsed_at, id)) AS price, min(parsed_at) AS at FROM points GROUP BY ticker)
SELECT f.ticker, coalesce(a.price, f.price) AS price,
       CASE WHEN a.ticker IS NULL THEN f.at ELSE a.k[1] END AS price_at, a.ticker IS NOT NULL AS found
FROM first f LEFT JOIN as_of a USING (ticker)
"""

PRICE_CHANGE_24H_SQL = "WITH " + _POINTS + """,
cur AS (SELECT ticker, arg_max(price, (parsed_at, id)) AS price, max(parsed_at) AS last_at FROM points GROUP BY ticker),
base AS (SELECT p.ticker, arg_max(p.price, (p.parsed_at, p.id)) AS price FROM points p JOIN cur c USING (ticker)
         WHERE p.parsed_at <= c.last_at - INTERVAL 24 HOURS GROUP BY p.ticker),
first AS (SELECT ticker, arg_min(price, (parsed_at, id)) AS price FROM points GROUP BY ticker)
SELECT c.ticker, c.price AS current_price, coalesce(b.price, f.price) AS base_price,
       b.ticker IS NOT NULL AS has_24h, c.price - coalesce(b.price, f.price) AS delta_rub,
       CASE WHEN coalesce(b.price, f.price) = 0 THEN NULL
            ELSE (c.price - coalesce(b.price, f.price)) / coalesce(b.price, f.price) * 100 END AS delta_pct
FROM cur c JOIN first f USING (ticker) LEFT JOIN base b USING (ticker)
"""
