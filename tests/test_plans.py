"""Plan checks: table views run without Python, filters and projections reach the scan,
and per-group work is aggregated rather than windowed over whole groups."""

import pytest

from marketmill.plans import api, dashboard, prices, runlog
from marketmill.plans.extraction import extract_quote_rows

PYTHON_NODES = ("PythonUDF", "MapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas")

JOBS = [
    api.latest_quotes, api.latest_news, api.latest_dividends, api.run_log, api.source_status, api.label_status,
    api.table_stats, api.search_tickers, dashboard.filter_runs_in, dashboard.filter_dividends_by_date,
    dashboard.search_news_titles, dashboard.search_run_errors, dashboard.search_quote_names,
    dashboard.facet_quote_tickers, dashboard.latest_quote_per_ticker, dashboard.latest_dividend_per_ticker_period,
    dashboard.news_query_duplicates, dashboard.browse_quotes, prices.price_as_of, prices.price_change_24h,
    runlog.fold_runs, runlog.source_status_current,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_views_have_no_python_stage(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES)


def test_price_series_aggregate_by_hash_not_window(spark, sf01):
    plan = plan_of(prices.price_change_24h(spark, sf01))
    assert "HashAggregate" in plan and "Window" not in plan and "SortAggregate" not in plan
    plan = plan_of(dashboard.latest_quote_per_ticker(spark, sf01))
    assert "Window" not in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("job", [
    prices.price_change_24h, dashboard.latest_quote_per_ticker, dashboard.latest_dividend_per_ticker_period,
    api.source_status,
], ids=lambda job: job.__name__)
def test_large_tables_stay_in_place_when_one_row_per_group_is_joined(spark, sf01, job):
    """A lower broadcast limit makes the small test tables count as large ones."""
    key, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(key, "30000")
    try:
        plan = plan_of(job(spark, sf01))
    finally:
        spark.conf.set(key, before)
    wide = [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftOuter" not in line]
    assert "BroadcastHashJoin" in plan and not wide


def test_ticker_filter_and_columns_reach_the_scan(spark, sf01):
    plan = plan_of(api.price_history(spark, sf01, ticker="QTLG"))
    assert "EqualTo(ticker,QTLG)" in plan
    assert "ReadSchema: struct<id:bigint,ticker:string,last_price_rub:decimal(10,2),parsed_at:timestamp_ntz>" in plan


def test_html_parse_reads_only_page_id_and_html(spark, sf01):
    plan = plan_of(extract_quote_rows(spark, sf01))
    assert "MapInArrow" in plan
    assert "ReadSchema: struct<page_id:bigint,site:string,status_code:int,html:string>" in plan
