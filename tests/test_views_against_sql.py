"""Every view, series and run-log job equals its SQL statement over the same tables."""

import pytest

from marketmill.plans import api, dashboard, extraction, ingest, prices, runlog
from tests.helpers import rows_of, sql_rows

CASES = [
    (api.latest_quotes, api.LATEST_QUOTES_SQL),
    (api.latest_news, api.LATEST_NEWS_SQL),
    (api.latest_dividends, api.LATEST_DIVIDENDS_SQL),
    (api.news_by_id, api.NEWEST_ARTICLE_SQL),
    (api.price_history, api.MOST_FREQUENT_TICKER_HISTORY_SQL),
    (api.run_log, api.RUN_LOG_SQL),
    (api.source_status, api.SOURCE_STATUS_SQL),
    (api.label_status, api.LABEL_STATUS_SQL),
    (api.table_stats, api.TABLE_STATS_SQL),
    (api.search_tickers, api.SEARCH_TICKERS_SQL),
    (dashboard.filter_runs_in, dashboard.RUNS_IN_SOURCES_AND_STATUSES_SQL),
    (dashboard.filter_dividends_by_date, dashboard.DIVIDENDS_IN_DATE_RANGE_SQL),
    (dashboard.search_news_titles, dashboard.NEWS_TITLES_MATCHING_SQL),
    (dashboard.search_run_errors, dashboard.RUN_ERRORS_MATCHING_SQL),
    (dashboard.search_quote_names, dashboard.QUOTE_NAMES_MATCHING_SQL),
    (dashboard.facet_run_sources, dashboard.RUN_SOURCE_NAMES_SQL),
    (dashboard.facet_run_statuses, dashboard.RUN_STATUSES_SQL),
    (dashboard.facet_dividend_tickers, dashboard.DIVIDEND_TICKERS_SQL),
    (dashboard.facet_dividend_sectors, dashboard.DIVIDEND_SECTORS_SQL),
    (dashboard.facet_quote_tickers, dashboard.QUOTE_TICKERS_SQL),
    (dashboard.dividend_date_bounds, dashboard.DIVIDEND_RECORD_DATE_BOUNDS_SQL),
    (dashboard.news_date_bounds, dashboard.NEWS_DAY_BOUNDS_SQL),
    (dashboard.latest_quote_per_ticker, dashboard.NEWEST_QUOTE_PER_TICKER_SQL),
    (dashboard.latest_dividend_per_ticker_period, dashboard.NEWEST_DIVIDEND_PER_TICKER_PERIOD_SQL),
    (dashboard.news_query_duplicates, dashboard.NEWS_URLS_DIFFERING_IN_QUERY_SQL),
    (dashboard.browse_runs, dashboard.RUN_LOG_VIEW_SQL),
    (dashboard.browse_dividends, dashboard.DIVIDEND_VIEW_SQL),
    (dashboard.browse_news, dashboard.NEWS_VIEW_SQL),
    (dashboard.browse_quotes, dashboard.QUOTE_VIEW_SQL),
    (prices.clean_price_series, prices.NUMBERED_PRICE_POINTS_SQL),
    (prices.price_as_of, prices.PRICE_AS_OF_NEW_YEAR_SQL),
    (prices.price_change_24h, prices.PRICE_CHANGE_24H_SQL),
    (runlog.fold_runs, runlog.FOLDED_RUNS_SQL),
    (runlog.upsert_runs, runlog.MERGED_RUN_LOG_SQL),
    (runlog.source_status_current, runlog.SOURCE_STATUS_AFTER_EVENTS_SQL),
    (runlog.orphan_run_finishes, runlog.ORPHAN_FINISHES_SQL),
    (extraction.scan_captures, extraction.SCAN_CAPTURES_SQL),
    (extraction.failed_captures, extraction.FAILED_CAPTURES_SQL),
    (ingest.resolve_source_ids, ingest.SITE_SOURCE_IDS_SQL),
    (ingest.register_sources, ingest.NEW_SITE_ROOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_sql(spark, data_dir, job, sql, scale):
    root = f"{data_dir}/{scale}"
    assert rows_of(job(spark, root)) == sql_rows(root, sql)


def test_browse_views_with_filters(spark, sf01):
    from marketmill.operators import views
    from marketmill.sources.tables import read_table

    runs = read_table(spark, sf01, "runs")
    sources = read_table(spark, sf01, "sources")
    got = rows_of(views.browse_runs(runs, sources, 500, ["QuoteBoard"], [], "timeout"))
    want = sql_rows(sf01, """
        WITH log AS (
          SELECT r.id, s.name AS source_name, r.status, r.started_at, r.error_message,
                 CAST(row_number() OVER (ORDER BY r.started_at DESC NULLS LAST, r.id DESC) AS INTEGER) AS rank
          FROM runs r JOIN sources s ON r.source_id = s.id
          ORDER BY r.started_at DESC NULLS LAST, r.id DESC LIMIT 2000)
        SELECT * FROM log WHERE rank <= 500 AND source_name = 'QuoteBoard'
          AND regexp_matches(coalesce(error_message, ''), '(?i)timeout')""")
    assert got == want
    quotes = read_table(spark, sf01, "quotes")
    top = views.most_frequent(quotes, "ticker").first()["ticker"]
    got = rows_of(views.browse_quotes(quotes, 2000, [top], "пао"))
    want = sql_rows(sf01, f"""
        WITH loaded AS (
          SELECT id, name, ticker, CAST(last_price_rub AS DOUBLE) AS last_price_rub, parsed_at,
                 CAST(row_number() OVER (ORDER BY parsed_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
          FROM quotes ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 2000)
        SELECT * FROM loaded WHERE ticker = '{top}' AND regexp_matches(name, '(?i)пао')""")
    assert got == want


def test_search_is_case_blind_for_cyrillic(spark, sf01):
    lower = dashboard.search_news_titles(spark, sf01, "рост|снижение")
    upper = dashboard.search_news_titles(spark, sf01, "РОСТ|СНИЖЕНИЕ")
    assert rows_of(lower) == rows_of(upper)
    assert dashboard.search_news_titles(spark, sf01, "").count() == spark.read.parquet(f"{sf01}/news.parquet").count()


def test_news_by_id_missing_gives_no_row(spark, sf01):
    assert api.news_by_id(spark, sf01, -1).count() == 0
    assert api.news_by_id(spark, sf01, 1).count() == 1


def test_browse_dividends_and_news_with_parameters(spark, sf01):
    from marketmill.operators import views
    from marketmill.sources.tables import read_table

    dividends = read_table(spark, sf01, "dividends")
    top = [r.ticker for r in dividends.where("ticker IS NOT NULL").groupBy("ticker").count()
           .orderBy("count", "ticker", ascending=[False, True]).limit(2).collect()]
    got = rows_of(views.browse_dividends(dividends, 300, top, []))
    want = sql_rows(sf01, f"""
        WITH loaded AS (
          SELECT id, ticker, sector, record_date_estimate,
                 CAST(row_number() OVER (ORDER BY parsed_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
          FROM dividends ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 2000),
        b AS (SELECT min(record_date_estimate) AS lo, max(record_date_estimate) AS hi FROM loaded)
        SELECT id, ticker, sector, record_date_estimate, rank FROM loaded, b
        WHERE rank <= 300 AND ticker IN ('{top[0]}', '{top[1]}')
          AND (b.lo IS NULL OR record_date_estimate BETWEEN b.lo AND b.hi)""")
    assert got == want
    news = read_table(spark, sf01, "news")
    got = rows_of(views.browse_news(news, "2025-06-01", "2026-06-30", "рост|снижение", 20))
    want = sql_rows(sf01, """
        WITH loaded AS (
          SELECT id, title, parsed_at FROM news ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 500)
        SELECT id, parsed_at, title,
               CAST(row_number() OVER (ORDER BY parsed_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
        FROM loaded WHERE CAST(parsed_at AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2026-06-30'
          AND regexp_matches(title, '(?i)рост|снижение')
        ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 20""")
    assert got == want


def test_ranges_without_a_start_or_an_end_are_open_there(spark, sf01):
    for start, end, test in (
        ("2026-01-01", None, ">= DATE '2026-01-01'"), (None, "2026-01-01", "<= DATE '2026-01-01'")
    ):
        got = rows_of(dashboard.browse_dividends(spark, sf01, start=start, end=end).select("id"))
        assert got == sql_rows(sf01, f"""
            SELECT id FROM (SELECT * FROM dividends ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 2000)
            WHERE record_date_estimate {test}""")
        got = rows_of(dashboard.browse_news(spark, sf01, start, end, limit=500).select("id"))
        assert got == sql_rows(sf01, f"""
            SELECT id FROM (SELECT * FROM news ORDER BY parsed_at DESC NULLS FIRST, id DESC LIMIT 500)
            WHERE CAST(parsed_at AS DATE) {test}""")
