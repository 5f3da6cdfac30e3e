"""Declared schemas of the stored tables and of the captured-page input."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOURCES = _schema(
    ("id", LongType()),
    ("url", StringType()),
    ("name", StringType()),
    ("created_at", TimestampNTZType()),
)

CAPTURES = _schema(
    ("page_id", LongType()),
    ("task_id", StringType()),
    ("site", StringType()),
    ("url", StringType()),
    ("status_code", IntegerType()),
    ("fetched_at", TimestampNTZType()),
    ("html", StringType()),
)

RUNS = _schema(
    ("id", LongType()),
    ("source_id", LongType()),
    ("task_id", StringType()),
    ("status", StringType()),
    ("error_code", StringType()),
    ("error_message", StringType()),
    ("items_parsed", IntegerType()),
    ("started_at", TimestampNTZType()),
    ("finished_at", TimestampNTZType()),
    ("duration_seconds", IntegerType()),
)

RUN_EVENTS = _schema(
    ("id", LongType()),
    ("source_id", LongType()),
    ("task_id", StringType()),
    ("status", StringType()),
    ("event_at", TimestampNTZType()),
    ("error_code", StringType()),
    ("error_message", StringType()),
    ("items_parsed", IntegerType()),
)

NEWS = _schema(
    ("id", LongType()),
    ("source_id", LongType()),
    ("title", StringType()),
    ("url", StringType()),
    ("text", StringType()),
    ("parsed_at", TimestampNTZType()),
)

# The nine quote measures: (stored column, decimal type, raw cell suffix).
QUOTE_MEASURES = [
    ("last_price_rub", DecimalType(10, 2), "price"),
    ("price_change_percent", DecimalType(10, 2), "change_per"),
    ("volume_mln_rub", DecimalType(20, 2), "volume"),
    ("change_week_percent", DecimalType(10, 2), "week"),
    ("change_month_percent", DecimalType(10, 2), "month"),
    ("change_ytd_percent", DecimalType(10, 2), "first"),
    ("change_year_percent", DecimalType(10, 2), "year"),
    ("capitalization_bln_rub", DecimalType(20, 2), "rub"),
    ("capitalization_bln_usd", DecimalType(20, 2), "usd"),
]

QUOTES = _schema(
    ("id", LongType()),
    ("source_id", LongType()),
    ("name", StringType()),
    ("ticker", StringType()),
    *[(column, dtype) for column, dtype, _ in QUOTE_MEASURES],
    ("parsed_at", TimestampNTZType()),
)

DIVIDENDS = _schema(
    ("id", LongType()),
    ("source_id", LongType()),
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("period", StringType()),
    ("payment_per_share", DecimalType(10, 4)),
    ("currency", StringType()),
    ("yield_percent", DecimalType(10, 2)),
    ("record_date_estimate", DateType()),
    ("capitalization_mln_rub", DecimalType(20, 2)),
    ("dsi", DecimalType(10, 2)),
    ("parsed_at", TimestampNTZType()),
)

TABLES = {
    "sources": SOURCES,
    "captures": CAPTURES,
    "runs": RUNS,
    "run_events": RUN_EVENTS,
    "news": NEWS,
    "quotes": QUOTES,
    "dividends": DIVIDENDS,
}

# Column length limits of the stored tables, counted in code points.
LENGTH_LIMITS = {
    "quotes": {"ticker": 20, "name": 255},
    "dividends": {"ticker": 20, "currency": 10, "sector": 100, "period": 100, "company_name": 255},
}

VIOLATIONS = _schema(
    ("page_id", LongType()),
    ("row_pos", IntegerType()),
    ("column", StringType()),
    ("rule", StringType()),
)

LINKS = _schema(
    ("page_id", LongType()),
    ("pos", IntegerType()),
    ("href", StringType()),
    ("anchor", StringType()),
)
