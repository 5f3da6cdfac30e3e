"""The API reads: newest rows, one article, price history, run log, health and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.operators import views
from marketmill.plans.current import current_table


def latest_quotes(spark: SparkSession, root: str, limit: int = 200, out: str | None = None) -> DataFrame:
    """Newest stored quote rows, all tickers mixed."""
    return views.latest_quotes(current_table(spark, root, "quotes", out), limit)


def latest_news(spark: SparkSession, root: str, limit: int = 50, out: str | None = None) -> DataFrame:
    """Newest stored news articles without their text."""
    return views.latest_news(current_table(spark, root, "news", out), limit)


def latest_dividends(spark: SparkSession, root: str, limit: int = 200, out: str | None = None) -> DataFrame:
    """Newest stored dividend rows, decimals as doubles."""
    return views.latest_dividends(current_table(spark, root, "dividends", out), limit)


def news_by_id(spark: SparkSession, root: str, news_id: int | None = None, out: str | None = None) -> DataFrame:
    """One stored article by id; by default the newest article (as the news page opens)."""
    news = current_table(spark, root, "news", out)
    if news_id is not None:
        return views.news_by_id(news, news_id)
    newest = views.latest_news(news, 1).select(F.col("id").alias("wanted"))
    picked = news.join(newest, news["id"] == newest["wanted"], "left_semi")
    return picked.select("id", "title", "url", "text", "parsed_at")


def price_history(spark: SparkSession, root: str, ticker: str | None = None, limit: int = 50000, out: str | None = None) -> DataFrame:
    """Oldest-first prices of one ticker; by default the ticker with the most rows."""
    quotes = current_table(spark, root, "quotes", out)
    if ticker is None:
        ticker = views.most_frequent(quotes, "ticker").first()["ticker"]
    return views.price_history(quotes, ticker, limit)


def run_log(spark: SparkSession, root: str, limit: int = 200, out: str | None = None) -> DataFrame:
    """Newest runs with their source's name and url."""
    return views.run_log(current_table(spark, root, "runs", out), current_table(spark, root, "sources", out), limit)


def source_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each source with the status of its latest run."""
    return views.source_status(current_table(spark, root, "sources", out), current_table(spark, root, "runs", out))


def label_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each source's latest status with a colour label."""
    return views.label_status(current_table(spark, root, "sources", out), current_table(spark, root, "runs", out))


def table_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Row counts of quotes, news and dividends in one row."""
    return views.table_stats(
        current_table(spark, root, "quotes", out), current_table(spark, root, "news", out), current_table(spark, root, "dividends", out)
    )


def search_tickers(spark: SparkSession, root: str, q: str = "x", out: str | None = None) -> DataFrame:
    """Distinct tickers containing ``q``, ignoring case, for the chart picker."""
    return views.search_tickers(current_table(spark, root, "quotes", out), q)


LATEST_QUOTES_SQL = """
SELECT id, name, ticker, CAST(last_price_rub AS DOUBLE) AS last_price_rub,
       CAST(price_change_percent AS DOUBLE) AS price_change_percent,
       CAST(volume_mln_rub AS DOUBLE) AS volume_mln_rub, parsed_at,
       CAST(row_number() OVER (ORDER BY parsed_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
FROM quotes ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 200
"""

LATEST_NEWS_SQL = """
SELECT id, title, url, parsed_at,
       CAST(row_number() OVER (ORDER BY parsed_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
FROM news ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 50
"""

LATEST_DIVIDENDS_SQL = """
SELECT id, ticker, company_name, sector, period, CAST(payment_per_share AS DOUBLE) AS payment_per_share,
       currency, CAST(yield_percent AS DOUBLE) AS yield_percent, record_date_estimate,
       CAST(capitalization_mln_rub AS DOUBLE) AS capitalization_mln_rub, CAST(dsi AS DOUBLE) AS dsi, parsed_at,
       CAST(row_number() OVER (ORDER BY parsed_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
FROM dividends ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 200
"""

NEWEST_ARTICLE_SQL = """
SELECT id, title, url, text, parsed_at FROM news
WHERE id = (SELECT id FROM news ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 1)
"""

MOST_FREQUENT_TICKER_HISTORY_SQL = """
WITH t AS (SELECT ticker FROM quotes WHERE ticker IS NOT NULL
           GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY parsed_at ASC NULLS LAST, id) AS INTEGER) AS seq,
       parsed_at, CAST(last_price_rub AS DOUBLE) AS last_price_rub
FROM quotes WHERE ticker = (SELECT ticker FROM t) AND last_price_rub IS NOT NULL
ORDER BY parsed_at ASC NULLS LAST, id LIMIT 50000
"""

RUN_LOG_SQL = """
SELECT r.id, s.name AS source_name, s.url AS source_url, r.task_id, r.status, r.items_parsed,
       r.started_at, r.finished_at, r.duration_seconds, r.error_code, r.error_message,
       CAST(row_number() OVER (ORDER BY r.started_at DESC NULLS LAST, r.id DESC) AS INTEGER) AS rank
FROM runs r JOIN sources s ON r.source_id = s.id
ORDER BY r.started_at DESC NULLS LAST, r.id DESC LIMIT 200
"""

SOURCE_STATUS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY started_at DESC NULLS LAST, id DESC) AS rn
  FROM runs)
SELECT s.id AS source_id, s.name, s.url,
       CASE WHEN r.id IS NULL THEN 'NO_RUNS' ELSE r.status END AS status,
       r.started_at, r.finished_at, r.duration_seconds, r.error_message
FROM sources s LEFT JOIN ranked r ON r.source_id = s.id AND r.rn = 1
"""

LABEL_STATUS_SQL = """
WITH st AS (""" + SOURCE_STATUS_SQL + """)
SELECT source_id, name, url,
       CASE status WHEN 'SUCCESS' THEN '🟢 SUCCESS' WHEN 'FAILED' THEN '🔴 FAILED'
                   WHEN 'FAIL' THEN '🔴 FAIL' WHEN 'RUNNING' THEN '🟡 RUNNING'
                   WHEN 'STARTED' THEN '🟡 STARTED'
                   ELSE '⚪ ' || coalesce(status, 'None') END AS label,
       started_at, duration_seconds
FROM st
"""

TABLE_STATS_SQL = """
SELECT (SELECT count(id) FROM quotes) AS quotes_total, (SELECT count(id) FROM news) AS news_total,
       (SELECT count(id) FROM dividends) AS dividends_total
"""

SEARCH_TICKERS_SQL = """
SELECT ticker, CAST(row_number() OVER (ORDER BY ticker) AS INTEGER) AS pos
FROM (SELECT DISTINCT ticker FROM quotes WHERE ticker IS NOT NULL AND contains(lower(ticker), 'x'))
"""
