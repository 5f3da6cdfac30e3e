"""Jobs over the whole history of forecasts, articles, prices and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.operators import extract, history, series, shares, views
from marketmill.operators.runs import upsert_runs
from marketmill.plans.current import current_table
from marketmill.plans.runlog import MERGED_RUNS
from marketmill.sources.tables import read_table


def dividend_forecast_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each version of every dividend forecast and how long it held."""
    return history.dividend_forecasts(current_table(spark, root, "dividends", out))


def article_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every change of title or text between captures of one article."""
    return history.article_revisions(extract.article_records(read_table(spark, root, "captures")))


def source_outages(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a source's runs kept failing, over the run log with its newest events."""
    return history.outages(upsert_runs(read_table(spark, root, "runs"), read_table(spark, root, "run_events")))


def daily_price_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One price bar per ticker and day over the whole quote history."""
    return series.daily_bars(series.price_points(current_table(spark, root, "quotes", out)))


def record_date_price_moves(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each share's price lost around the record date of its current dividend forecasts."""
    forecasts = views.latest_dividend_per_ticker_period(current_table(spark, root, "dividends", out))
    points = series.price_points(current_table(spark, root, "quotes", out))
    return series.record_date_moves(forecasts, points)


def expected_yield_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """For every share and month, the yield then expected of the next twelve months' dividends."""
    quotes = current_table(spark, root, "quotes", out)
    until = quotes.agg(F.max("parsed_at")).first()[0]
    return shares.expected_yields(current_table(spark, root, "dividends", out), series.price_points(quotes), until)


def share_correlations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How closely the daily returns of every two shares move together."""
    return shares.return_correlations(series.price_points(current_table(spark, root, "quotes", out)))


DIVIDEND_FORECAST_HISTORY_SQL = """
WITH newest AS (
  SELECT * FROM dividends WHERE ticker <> '' AND period IS NOT NULL AND parsed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, period, parsed_at ORDER BY id DESC) = 1),
marked AS (
  SELECT *, CASE WHEN lag(id) OVER w IS NOT NULL
                  AND payment_per_share IS NOT DISTINCT FROM lag(payment_per_share) OVER w
                  AND currency IS NOT DISTINCT FROM lag(currency) OVER w
                  AND record_date_estimate IS NOT DISTINCT FROM lag(record_date_estimate) OVER w THEN 0 ELSE 1 END AS starts
  FROM newest WINDOW w AS (PARTITION BY ticker, period ORDER BY parsed_at)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY ticker, period ORDER BY parsed_at) AS version FROM marked),
folded AS (
  SELECT ticker, period, version, arg_min(payment_per_share, parsed_at) FILTER (WHERE starts = 1) AS payment_per_share,
         max(CASE WHEN starts = 1 THEN currency END) AS currency,
         max(CASE WHEN starts = 1 THEN record_date_estimate END) AS record_date_estimate,
         min(parsed_at) AS valid_from, count(*) AS snapshots
  FROM numbered GROUP BY ticker, period, version)
SELECT ticker, period, CAST(version AS INTEGER) AS version, payment_per_share, currency, record_date_estimate, valid_from,
       lead(valid_from) OVER (PARTITION BY ticker, period ORDER BY version) AS valid_to, snapshots
FROM folded
"""

DAILY_PRICE_BARS_SQL = """
SELECT ticker, CAST(parsed_at AS DATE) AS day, CAST(arg_min(last_price_rub, (parsed_at, id)) AS DOUBLE) AS open,
       CAST(max(last_price_rub) AS DOUBLE) AS high, CAST(min(last_price_rub) AS DOUBLE) AS low,
       CAST(arg_max(last_price_rub, (parsed_at, id)) AS DOUBLE) AS close, count(*) AS points
FROM quotes WHERE ticker IS NOT NULL AND parsed_at IS NOT NULL AND last_price_rub IS NOT NULL GROUP BY 1, 2
"""

RECORD_DATE_PRICE_MOVES_SQL = """
WITH forecasts AS (
  SELECT * FROM dividends WHERE ticker IS NOT NULL AND period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, period ORDER BY parsed_at DESC NULLS LAST, id DESC) = 1),
wanted AS (
  SELECT ticker, period, record_date_estimate AS record_date, CAST(payment_per_share AS DOUBLE) AS payment FROM forecasts
  WHERE currency = 'RUB' AND payment_per_share > 0 AND record_date_estimate IS NOT NULL),
points AS (SELECT ticker, parsed_at, id, CAST(last_price_rub AS DOUBLE) AS price FROM quotes WHERE parsed_at IS NOT NULL AND last_price_rub > 0),
moves AS (
  SELECT w.ticker, w.period, w.record_date, w.payment,
         arg_max(p.price, (p.parsed_at, p.id)) FILTER (WHERE p.parsed_at < w.record_date) AS price_before,
         arg_min(p.price, (p.parsed_at, p.id)) FILTER (WHERE p.parsed_at >= w.record_date + INTERVAL 1 DAY) AS price_after
  FROM wanted w LEFT JOIN points p ON p.ticker = w.ticker GROUP BY ALL)
SELECT *, price_before - price_after AS drop_rub, (price_before - price_after) / payment AS drop_share, payment / price_before * 100 AS yield_pct
FROM moves
"""

SOURCE_OUTAGES_SQL = MERGED_RUNS + """,
finished AS (
  SELECT *, status <> 'SUCCESS' AS failed FROM merged WHERE started_at IS NOT NULL AND status IN ('SUCCESS', 'FAIL', 'FAILED')),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT failed) OVER (PARTITION BY source_id ORDER BY started_at, id) AS successes,
         min(CASE WHEN NOT failed THEN started_at END) OVER (
           PARTITION BY source_id ORDER BY started_at, id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovery
  FROM finished)
SELECT source_id, arg_min(id, (started_at, id)) AS first_run_id, min(started_at) AS began_at, any_value(recovery) AS recovered_at,
       count(*) AS failed_runs, arg_min({'m': error_message}, (started_at, id)).m AS first_error
FROM numbered WHERE failed GROUP BY source_id, successes
"""

EXPECTED_YIELD_HISTORY_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(parsed_at) FROM dividends)), (SELECT max(parsed_at) FROM quotes), INTERVAL 1 MONTH)) AS DATE) AS month),
known AS (
  SELECT m.month, d.* FROM months m JOIN dividends d ON d.parsed_at < m.month WHERE d.ticker <> '' AND d.period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.month, d.ticker, d.period ORDER BY d.parsed_at DESC, d.id DESC) = 1),
expected AS (
  SELECT ticker, month, count(*) AS payments, CAST(sum(payment_per_share) AS DOUBLE) AS expected_rub FROM known
  WHERE currency = 'RUB' AND payment_per_share > 0 AND record_date_estimate >= month AND record_date_estimate < month + INTERVAL 1 YEAR GROUP BY 1, 2),
priced AS (
  SELECT e.*, CAST(arg_max(q.last_price_rub, (q.parsed_at, q.id)) AS DOUBLE) AS price
  FROM expected e LEFT JOIN quotes q ON q.ticker = e.ticker AND q.parsed_at < e.month AND q.last_price_rub > 0 GROUP BY ALL)
SELECT *, expected_rub / price * 100 AS yield_pct FROM priced
"""

SHARE_CORRELATIONS_SQL = """
WITH closes AS (
  SELECT ticker, CAST(parsed_at AS DATE) AS day, CAST(arg_max(last_price_rub, (parsed_at, id)) AS DOUBLE) AS close
  FROM quotes WHERE parsed_at IS NOT NULL AND last_price_rub > 0 AND ticker NOT IN ('', 'No information!') GROUP BY 1, 2),
returns AS (
  SELECT ticker, day, lag(day) OVER w AS since, close / lag(close) OVER w - 1 AS change FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY day))
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS days,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.day = b.day AND a.since = b.since AND a.ticker < b.ticker GROUP BY 1, 2 HAVING count(*) >= 2
"""
