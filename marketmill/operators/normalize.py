"""Normalisation jobs: raw cell strings of extracted rows → typed values.

Each job is one projection of built-in expressions over the rows (see
``functions.cell_rules``), so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions import cell_rules as R
from marketmill.schemas import QUOTE_MEASURES

RAW_MEASURES = [raw for _, _, raw in QUOTE_MEASURES]


def clean_quote_numbers(rows: DataFrame) -> DataFrame:
    """The nine measure strings of every quote row as doubles by the strict rule."""
    return rows.select("page_id", "row_pos", *[R.strict_number(c).alias(c) for c in RAW_MEASURES])


def quote_fixed_point(cleaned: DataFrame) -> DataFrame:
    """Cleaned measures rounded to the stored decimal columns; ``overflow`` flags misfits."""
    fixed = [
        R.fixed_point(raw, dtype.precision, dtype.scale).alias(column) for column, dtype, raw in QUOTE_MEASURES
    ]
    misfit = F.lit(False)
    for column, _, _ in QUOTE_MEASURES:
        misfit = misfit | F.col(column).isNull()
    return cleaned.select("page_id", "row_pos", *fixed).withColumn("overflow", misfit)


def cell(index: int) -> Column:
    """Text of cell ``index`` of a dividend row (NULL when the row is shorter)."""
    return F.get(F.col("cells"), index)


def dividend_amounts(rows: DataFrame) -> DataFrame:
    """Payment (cell 4), capitalisation (cell 9) and DSI (cell 10) as the first number."""
    return rows.select(
        "page_id", "row_pos",
        R.first_amount(cell(4)).alias("payment"),
        R.first_amount(cell(9)).alias("capitalization"),
        R.first_amount(cell(10)).alias("dsi"),
    )


def dividend_yields(rows: DataFrame) -> DataFrame:
    """Yield percent (cell 6) as the first ungrouped number."""
    return rows.select("page_id", "row_pos", R.first_percent(cell(6)).alias("yield_percent"))


def dividend_record_dates(rows: DataFrame) -> DataFrame:
    """Estimated record date (cell 8) from the first dd.mm.yyyy in the cell."""
    return rows.select("page_id", "row_pos", R.first_date(cell(8)).alias("record_date"))


def dividend_currencies(rows: DataFrame) -> DataFrame:
    """Currency (cell 5) as one of six codes or ''."""
    return rows.select("page_id", "row_pos", R.currency_code(cell(5)).alias("currency"))


def dividend_identity(rows: DataFrame) -> DataFrame:
    """Ticker from the identity link and company name from cell 1, else cell 0."""
    name = F.when(F.coalesce(cell(1), F.lit("")) != "", cell(1)).otherwise(cell(0))
    return rows.select("page_id", "row_pos", R.ticker_from_link("link").alias("ticker"), name.alias("company_name"))


def coerce_series(df: DataFrame, times: Sequence[str] = (), numbers: Sequence[str] = (),
                  required: Sequence[str] = ()) -> DataFrame:
    """Loosely typed columns to typed ones: unreadable times and numbers become NULL
    (``try_cast``), and rows with a NULL in any ``required`` column are dropped, as a
    chart's series needs them."""
    out = df
    for column in times:
        out = out.withColumn(column, F.col(column).cast("string").try_cast("timestamp_ntz"))
    for column in numbers:
        out = out.withColumn(column, F.col(column).cast("string").try_cast("double"))
    return out.dropna(subset=list(required)) if required else out
