"""Number, date, currency and identity rules on value vectors."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from marketmill.functions import cell_rules as R

NBSP, NNBSP, MINUS = " ", " ", "−"


def apply(spark, rule, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("v"))).collect()]


def test_strict_number(spark):
    cases = {
        "1 234.56": 1234.56, "+10%": 10.0, "20 %": 20.0, "1,25": 1.25, "- 50.5": -50.5, "+1 234.56%": 1234.56,
        "1,234": 1.234, "1,234.5": 0.0, "abc": 0.0, "---": 0.0, "-": 0.0, "": 0.0, None: 0.0,
        "No information!": 0.0, f"1{NBSP}234": 0.0, f"{MINUS}5": 0.0, "nan": 0.0, "inf": 0.0, "1_000": 0.0,
        "١٢": 0.0, "1e3": 1000.0, "0x10": 0.0, "1d": 0.0,
    }
    assert apply(spark, R.strict_number, list(cases)) == list(cases.values())


def test_first_amount(spark):
    cases = {
        "123,45": 123.45, "1 234,56": 1234.56, f"1{NBSP}234{NNBSP}567,5": 1234567.5, "-50.5": -50.5,
        f"{MINUS}7,5": -7.5, "~ 48,18 руб. (прогноз 12,5)": 48.18, "abc": 0.0, "": 0.0, None: 0.0,
        "n/a": 0.0, "N/A": 0.0, "—": 0.0, "1 23": 1.0, "12 345 678": 12345678.0,
    }
    assert apply(spark, R.first_amount, list(cases)) == list(cases.values())


def test_first_percent(spark):
    cases = {"15,5%": 15.5, "20 %": 20.0, "-": 0.0, "1 234,5%": 1.0, "—": 0.0, None: 0.0, "abc": 0.0, f"{MINUS}3%": -3.0}
    assert apply(spark, R.first_percent, list(cases)) == list(cases.values())


def test_first_date(spark):
    cases = {
        "25.12.2025": datetime.date(2025, 12, 25),
        "около 07.02.2025 (оценка)": datetime.date(2025, 2, 7),
        "2025-12-25": None, "invalid": None, "": None, None: None, "—": None,
        "31.02.2025": None, "01.13.2025": None, "01.02.0000": None,
        "31.02.2025 или 01.03.2025": None, "125.12.2025": None,
    }
    assert apply(spark, R.first_date, list(cases)) == list(cases.values())


def test_currency_and_ticker(spark):
    assert apply(spark, R.currency_code, ["rub", "USD", "EURO", "руб", "", None, "cny"]) == [
        "RUB", "USD", "", "", "", "", "CNY"]
    assert apply(spark, R.ticker_from_link, [
        "/ik/analytics/dividend/lkoh/", "/ik/analytics/dividend/qwbh//", "sber", "", None]) == [
        "LKOH", "QWBH", "SBER", "", ""]


@pytest.mark.parametrize("value,expected", [
    (1.005, "1.01"), (-0.125, "-0.13"), (0.004, "0.00"), (99999999.994, "99999999.99"), (99999999.995, None),
    (1e20, None), (2.5, "2.50"),
])
def test_fixed_point(spark, value, expected):
    got = apply(spark, lambda c: R.fixed_point(c, 10, 2), [value], "double")[0]
    assert got == (decimal.Decimal(expected) if expected else None)


def test_coerce_series(spark):
    from marketmill.operators.normalize import coerce_series

    raw = spark.createDataFrame(
        [("A", "2026-01-02 03:04:05", "12.5"), ("B", "not a time", "3"), ("C", "2026-01-02", "abc"), ("D", None, "1")],
        "ticker string, parsed_at string, price string",
    )
    rows = coerce_series(raw, ["parsed_at"], ["price"], ["parsed_at", "price"]).orderBy("ticker").collect()
    assert [(r.ticker, r.parsed_at, r.price) for r in rows] == [
        ("A", datetime.datetime(2026, 1, 2, 3, 4, 5), 12.5)
    ]
    kept = coerce_series(raw, ["parsed_at"], ["price"]).orderBy("ticker").collect()
    assert [r.price for r in kept] == [12.5, 3.0, None, 1.0]


def test_fixed_point_rounds_half_away_from_zero_and_reads_its_value_once(spark):
    values = [0.125, -0.125, 1.005, 99999999.994, 99999999.995, -99999999.995, 1e8, 1e21, 5e-324, -0.0, float("nan"), float("inf"), None]
    want = ["0.13", "-0.13", "1.01", "99999999.99", None, None, None, None, "0.00", "0.00", None, None, None]
    rule = R.fixed_point("v", 10, 2)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").select("i", rule.cast("string").alias("d"))
    assert [r.d for r in rows.orderBy("i").collect()] == want
    plan = spark.range(1).select(F.rand(1).alias("v")).select(rule)._jdf.queryExecution().analyzed().toString()
    assert plan.splitlines()[0].count("try_cast(cast(v#") == 1
