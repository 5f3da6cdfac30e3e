"""The dashboard's views: filters, searches, facets, default ranges and browse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketmill.operators import views
from marketmill.plans.current import current_table


def _runs_with_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return views.runs_with_sources(current_table(spark, root, "runs", out), current_table(spark, root, "sources", out))


def filter_runs_in(
    spark: SparkSession, root: str, names: Sequence[str] = ("QuoteBoard",), statuses: Sequence[str] = ("FAIL", "FAILED"),
    out: str | None = None,
) -> DataFrame:
    """Runs whose source name and status are in the chosen lists (empty list: no filter)."""
    rows = views.filter_in(views.filter_in(_runs_with_sources(spark, root, out), "source_name", names), "status", statuses)
    return rows.select("id", "source_name", "status", "started_at", "error_message")


def filter_dividends_by_date(spark: SparkSession, root: str, start="2025-06-01", end="2025-12-31", out: str | None = None) -> DataFrame:
    """Dividend rows whose estimated record date lies in an inclusive day range."""
    rows = views.filter_dates(current_table(spark, root, "dividends", out), "record_date_estimate", start, end)
    return rows.select("id", "ticker", "period", "record_date_estimate", "parsed_at")


def search_news_titles(spark: SparkSession, root: str, q: str = "нефть", out: str | None = None) -> DataFrame:
    """News whose title matches a regular expression, ignoring case."""
    news = current_table(spark, root, "news", out)
    return news.where(views.regex_search("title", q)).select("id", "title", "parsed_at")


def search_run_errors(spark: SparkSession, root: str, q: str = "timeout", out: str | None = None) -> DataFrame:
    """Runs whose error message matches a regular expression, ignoring case."""
    runs = current_table(spark, root, "runs", out)
    return runs.where(views.regex_search("error_message", q, null_as_empty=True)).select("id", "status", "error_message")


def search_quote_names(spark: SparkSession, root: str, q: str = "банк", out: str | None = None) -> DataFrame:
    """Quote rows whose company name matches a regular expression, ignoring case."""
    quotes = current_table(spark, root, "quotes", out)
    return quotes.where(views.regex_search("name", q)).select("id", "name", "ticker")


def facet_run_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sorted distinct source names of all runs."""
    return views.facet_values(_runs_with_sources(spark, root, out), "source_name")


def facet_run_statuses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sorted distinct statuses of all runs."""
    return views.facet_values(current_table(spark, root, "runs", out), "status")


def facet_dividend_tickers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sorted distinct tickers of all dividend rows."""
    return views.facet_values(current_table(spark, root, "dividends", out), "ticker")


def facet_dividend_sectors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sorted distinct sectors of all dividend rows."""
    return views.facet_values(current_table(spark, root, "dividends", out), "sector")


def facet_quote_tickers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sorted distinct tickers of all quote rows."""
    return views.facet_values(current_table(spark, root, "quotes", out), "ticker")


def dividend_date_bounds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Earliest and latest estimated record date of all dividend rows."""
    return views.date_bounds(current_table(spark, root, "dividends", out), "record_date_estimate")


def news_date_bounds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Earliest and latest calendar day of stored news."""
    return views.date_bounds(current_table(spark, root, "news", out), "parsed_at")


def latest_quote_per_ticker(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The newest stored quote row of every ticker."""
    return views.latest_quote_per_ticker(current_table(spark, root, "quotes", out))


def latest_dividend_per_ticker_period(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The newest stored dividend row of every ticker and period."""
    return views.latest_dividend_per_ticker_period(current_table(spark, root, "dividends", out))


def news_query_duplicates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored articles whose urls differ only in the query string."""
    return views.news_query_duplicates(current_table(spark, root, "news", out))


def browse_runs(spark: SparkSession, root: str, limit: int = 2000, names=(), statuses=(), q: str = "", out: str | None = None) -> DataFrame:
    """The run log view with its cut and filters."""
    return views.browse_runs(
        current_table(spark, root, "runs", out), current_table(spark, root, "sources", out), limit, names, statuses, q
    )


def browse_dividends(spark: SparkSession, root: str, limit: int = 2000, tickers=(), sectors=(), start=None, end=None, out: str | None = None) -> DataFrame:
    """The dividend view with its cut and filters."""
    return views.browse_dividends(current_table(spark, root, "dividends", out), limit, tickers, sectors, start, end)


def browse_news(spark: SparkSession, root: str, start=None, end=None, q: str = "", limit: int = 100, out: str | None = None) -> DataFrame:
    """The news view: newest 500, day range, title search, newest ``limit``."""
    return views.browse_news(current_table(spark, root, "news", out), start, end, q, limit)


def browse_quotes(spark: SparkSession, root: str, limit: int = 2000, tickers=(), q: str = "", out: str | None = None) -> DataFrame:
    """The quote view with its cut and filters."""
    return views.browse_quotes(current_table(spark, root, "quotes", out), limit, tickers, q)


RUNS_IN_SOURCES_AND_STATUSES_SQL = """
SELECT r.id, s.name AS source_name, r.status, r.started_at, r.error_message
FROM runs r JOIN sources s ON r.source_id = s.id
WHERE s.name IN ('QuoteBoard') AND r.status IN ('FAIL', 'FAILED')
"""

DIVIDENDS_IN_DATE_RANGE_SQL = """
SELECT id, ticker, period, record_date_estimate, parsed_at FROM dividends
WHERE record_date_estimate BETWEEN DATE '2025-06-01' AND DATE '2025-12-31'
"""

NEWS_TITLES_MATCHING_SQL = """
SELECT id, title, parsed_at FROM news WHERE regexp_matches(title, '(?i)нефть')
"""

RUN_ERRORS_MATCHING_SQL = """
SELECT id, status, error_message FROM runs WHERE regexp_matches(coalesce(error_message, ''), '(?i)timeout')
"""

QUOTE_NAMES_MATCHING_SQL = """
SELECT id, name, ticker FROM quotes WHERE regexp_matches(name, '(?i)банк')
"""


def _facet_sql(column: str, source: str) -> str:
    return (
        f"SELECT {column}, CAST(row_number() OVER (ORDER BY {column}) AS INTEGER) AS pos "
        f"FROM (SELECT DISTINCT {column} FROM {source} WHERE {column} IS NOT NULL)"
    )


RUN_SOURCE_NAMES_SQL = _facet_sql(
    "source_name", "(SELECT s.name AS source_name FROM runs r JOIN sources s ON r.source_id = s.id)"
)
RUN_STATUSES_SQL = _facet_sql("status", "runs")
DIVIDEND_TICKERS_SQL = _facet_sql("ticker", "dividends")
DIVIDEND_SECTORS_SQL = _facet_sql("sector", "dividends")
QUOTE_TICKERS_SQL = _facet_sql("ticker", "quotes")

DIVIDEND_RECORD_DATE_BOUNDS_SQL = """
SELECT min(record_date_estimate) AS first_day, max(record_date_estimate) AS last_day FROM dividends
"""

NEWS_DAY_BOUNDS_SQL = """
SELECT CAST(min(parsed_at) AS DATE) AS first_day, CAST(max(parsed_at) AS DATE) AS last_day FROM news
"""

NEWEST_QUOTE_PER_TICKER_SQL = """
SELECT ticker, id, name, last_price_rub, parsed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY parsed_at DESC NULLS LAST, id DESC) AS rn
  FROM quotes WHERE ticker IS NOT NULL) WHERE rn = 1
"""

NEWEST_DIVIDEND_PER_TICKER_PERIOD_SQL = """
SELECT ticker, period, id, payment_per_share, currency, yield_percent, record_date_estimate, parsed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, period ORDER BY parsed_at DESC NULLS LAST, id DESC) AS rn
  FROM dividends WHERE ticker IS NOT NULL AND period IS NOT NULL) WHERE rn = 1
"""

NEWS_URLS_DIFFERING_IN_QUERY_SQL = """
SELECT key, count(DISTINCT url) AS urls, list_sort(list(id)) AS ids FROM (
  SELECT id, url, split_part(url, '?', 1) AS key FROM news WHERE url IS NOT NULL)
GROUP BY key HAVING count(DISTINCT url) >= 2
"""

RUN_LOG_VIEW_SQL = """
WITH log AS (
  SELECT r.id, s.name AS source_name, r.status, r.started_at, r.error_message,
         CAST(row_number() OVER (ORDER BY r.started_at DESC NULLS LAST, r.id DESC) AS INTEGER) AS rank
  FROM runs r JOIN sources s ON r.source_id = s.id
  ORDER BY r.started_at DESC NULLS LAST, r.id DESC LIMIT 2000)
SELECT * FROM log WHERE rank <= 2000
"""

DIVIDEND_VIEW_SQL = """
WITH loaded AS (
  SELECT id, ticker, sector, record_date_estimate,
         CAST(row_number() OVER (ORDER BY parsed_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
  FROM dividends ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 2000),
b AS (SELECT min(record_date_estimate) AS lo, max(record_date_estimate) AS hi FROM loaded)
SELECT id, ticker, sector, record_date_estimate, rank FROM loaded, b
WHERE rank <= 2000 AND (b.lo IS NULL OR record_date_estimate BETWEEN b.lo AND b.hi)
"""

NEWS_VIEW_SQL = """
WITH loaded AS (
  SELECT id, title, parsed_at FROM news ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 500),
b AS (SELECT CAST(min(parsed_at) AS DATE) AS lo, CAST(max(parsed_at) AS DATE) AS hi FROM loaded)
SELECT id, parsed_at, title,
       CAST(row_number() OVER (ORDER BY parsed_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
FROM loaded, b WHERE CAST(parsed_at AS DATE) BETWEEN b.lo AND b.hi
ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 100
"""

QUOTE_VIEW_SQL = """
WITH loaded AS (
  SELECT id, name, ticker, CAST(last_price_rub AS DOUBLE) AS last_price_rub, parsed_at,
         CAST(row_number() OVER (ORDER BY parsed_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
  FROM quotes ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 2000)
SELECT * FROM loaded WHERE rank <= 2000
"""
