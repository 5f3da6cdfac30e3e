"""Number, date and code rules for raw cell strings, as Column expressions.

Each rule reads the *whole* column in one projection (no Python): ``translate`` and
``regexp_*`` for clean-up, a regular-expression guard so that only plain ASCII decimal
text is cast, and ``try_cast`` / ``try_to_date`` so that junk becomes a value, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "No information!"
# Cell texts that mean "no value" in the dividend table.
EMPTY_MARKS = ["n/a", "na", "-", "—"]
# Currency codes kept as they are; anything else becomes ''.
CURRENCIES = ["RUB", "USD", "EUR", "CNY", "HKD", "GBP"]
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?$|^-?\.[0-9]+([eE][-+]?[0-9]+)?$"
GROUP_SEPARATORS = " \u00a0\u202f"
GROUPED_NUMBER = "-?[0-9]+(?:[" + GROUP_SEPARATORS + "][0-9]{3})*(?:[.,][0-9]+)?"
UNGROUPED_NUMBER = "-?[0-9]+(?:[.,][0-9]+)?"
DAY_MONTH_YEAR = r"(?U)\b([0-9]{2})\.([0-9]{2})\.([0-9]{4})\b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_number(raw: str | Column) -> Column:
    """Quote-board rule: drop spaces, '%' and '+', comma → dot; the whole rest must be a
    plain ASCII decimal number, else 0. NULL, '' and the missing marker give 0."""
    cleaned = F.translate(F.translate(_col(raw), " %+", ""), ",", ".")
    value = F.when(cleaned.rlike(PLAIN_DECIMAL), cleaned.try_cast("double"))
    return F.coalesce(value, F.lit(0.0))


def _no_value(text: Column) -> Column:
    return (text == "") | F.lower(text).isin(EMPTY_MARKS)


def strip_ws(raw: str | Column) -> Column:
    """Strip Unicode white space at both ends."""
    return F.regexp_replace(_col(raw), r"(?U)^\s+|\s+$", "")


def first_amount(raw: str | Column) -> Column:
    """Dividend amount rule: the first number, with digit groups split by a space, U+00A0
    or U+202F; U+2212 is a minus; '.' or ',' is the decimal mark; none gives 0."""
    text = F.translate(strip_ws(raw), "\u2212", "-")
    found = F.regexp_extract(text, GROUPED_NUMBER, 0)
    number = F.translate(F.translate(found, GROUP_SEPARATORS, ""), ",", ".")
    value = F.when(~_no_value(text) & (found != ""), number.try_cast("double"))
    return F.coalesce(value, F.lit(0.0))


def first_percent(raw: str | Column) -> Column:
    """Dividend yield rule: delete '%', the first number with no digit grouping; else 0."""
    text = F.translate(F.translate(strip_ws(raw), "%", ""), "\u2212", "-")
    found = F.regexp_extract(text, UNGROUPED_NUMBER, 0)
    value = F.when(~_no_value(text) & (found != ""), F.translate(found, ",", ".").try_cast("double"))
    return F.coalesce(value, F.lit(0.0))


def first_date(raw: str | Column) -> Column:
    """The first word-bounded dd.mm.yyyy in the text as a date; NULL when absent or not a
    real calendar date (later matches are not tried)."""
    text = strip_ws(raw)
    found = F.regexp_extract(text, DAY_MONTH_YEAR, 0)
    year = F.regexp_extract(text, DAY_MONTH_YEAR, 3)
    parsed = F.try_to_date(found, "dd.MM.yyyy")
    return F.when(
        text.isNotNull() & ~_no_value(F.lower(text)) & (found != "") & (year != "0000"), parsed
    )


def currency_code(raw: str | Column) -> Column:
    """Upper-cased cell text if it is one of the six codes, else ''."""
    upper = F.upper(_col(raw))
    return F.when(upper.isin(CURRENCIES), upper).otherwise(F.lit(""))


def ticker_from_link(link: str | Column) -> Column:
    """Upper-cased last path segment of the link after trailing slashes go; '' without a link."""
    col = _col(link)
    segment = F.substring_index(F.regexp_replace(col, "/+$", ""), "/", -1)
    return F.when(col.isNotNull() & (col != ""), F.upper(segment)).otherwise(F.lit(""))


def fixed_point(value: str | Column, precision: int, scale: int) -> Column:
    """A double as DECIMAL(precision, scale): its shortest decimal text rounded half away
    from zero; NULL when the rounded value does not fit."""
    exact = _col(value).cast("string").try_cast(f"decimal(38,{min(18, 38 - precision + scale)})")
    return exact.try_cast(f"decimal({precision},{scale})")
