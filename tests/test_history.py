"""Histories of forecasts, articles, prices and runs against SQL and small made-up series."""

import datetime

import pytest

from marketmill.operators import history, series
from marketmill.plans import history as jobs
from tests.helpers import rows_of, sql_rows

CASES = [
    (jobs.dividend_forecast_history, jobs.DIVIDEND_FORECAST_HISTORY_SQL),
    (jobs.daily_price_bars, jobs.DAILY_PRICE_BARS_SQL),
    (jobs.record_date_price_moves, jobs.RECORD_DATE_PRICE_MOVES_SQL),
    (jobs.source_outages, jobs.SOURCE_OUTAGES_SQL),
    (jobs.expected_yield_history, jobs.EXPECTED_YIELD_HISTORY_SQL),
    (jobs.share_correlations, jobs.SHARE_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_sql(spark, data_dir, job, sql, scale):
    root = f"{data_dir}/{scale}"
    assert rows_of(job(spark, root)) == sql_rows(root, sql)


def at(day, hour=0):
    return datetime.datetime(2026, 1, 1) + datetime.timedelta(days=day, hours=hour)


def test_returning_to_old_values_starts_a_version_and_months_do_not(spark):
    seen = [(0, 1, "a"), (20, 2, "a"), (40, 3, "a"), (70, 4, None), (71, 5, None), (100, 6, "a")]
    rows = spark.createDataFrame([("k", at(day), i, value) for day, i, value in seen], "k string, t timestamp_ntz, id long, v string")
    found = history.versions(rows, ["k"], "t", "id", ["v"]).orderBy("version").collect()
    assert [(r.version, r.v, r.valid_from, r.valid_to, r.tie, r.seen) for r in found] == [
        (1, "a", at(0), at(70), 1, 3), (2, None, at(70), at(100), 4, 2), (3, "a", at(100), None, 6, 1)
    ]


def test_revisions_tell_what_changed_and_skip_unchanged_captures(spark):
    pages = [
        (1, "/x?from=a", at(0), "one", "text"), (2, "/x", at(1), "one", "text"), (3, "/x?b", at(40), "two", "text"),
        (4, "/x", at(40), "two", "more"), (5, "/x", at(41), "", "lost"), (6, "/y", at(0), "still", ""), (7, "/y", at(9), "still", ""),
    ]
    found = history.article_revisions(spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp_ntz, title string, text string"))
    assert sorted((r.key, r.revision, r.page_id, r.title, r.text, r.title_changed, r.text_changed) for r in found.collect()) == [
        ("/x", 1, 1, "one", "text", False, False), ("/x", 2, 3, "two", "text", True, False), ("/x", 3, 4, "two", "more", False, True)
    ]


def test_points_on_the_record_date_do_not_count(spark):
    points = spark.createDataFrame(
        [("A", at(4, 23), 1, 10.0), ("A", at(5), 2, 99.0), ("A", at(5, 23), 3, 98.0), ("A", at(6), 4, 7.0), ("A", at(7), 5, 1.0)],
        "ticker string, parsed_at timestamp_ntz, id long, price double",
    )
    forecasts = spark.createDataFrame(
        [("A", "y", "2", "RUB", at(5).date()), ("A", "z", "2", "RUB", at(0).date()), ("B", "y", "1", "RUB", at(5).date()), ("A", "w", "1", "USD", at(5).date())],
        "ticker string, period string, payment_per_share string, currency string, record_date_estimate date",
    )
    found = {(r.ticker, r.period): (r.price_before, r.price_after, r.drop_share) for r in series.record_date_moves(forecasts, points).collect()}
    assert found == {("A", "y"): (10.0, 7.0, 1.5), ("A", "z"): (None, 10.0, None), ("B", "y"): (None, None, None)}
