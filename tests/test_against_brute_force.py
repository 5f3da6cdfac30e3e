"""Spark extraction jobs equal plain-Python versions of the same rules on every capture."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketmill.operators import extract, normalize
from marketmill.sources.tables import read_table


def _pages(data_dir, scale, site, index=None):
    frame = pd.read_parquet(f"{data_dir}/{scale}/captures.parquet")
    frame = frame[frame.site.str.strip().str.lower() == site]
    if index is True:
        frame = frame[frame.url == extract.NEWS_INDEX]
    elif index is False:
        frame = frame[frame.url != extract.NEWS_INDEX]
    return frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fixed_point_rounding(spark, data_dir, scale):
    from decimal import ROUND_HALF_UP, Decimal

    from marketmill.schemas import QUOTE_MEASURES

    captures = read_table(spark, f"{data_dir}/{scale}", "captures")
    cleaned = normalize.clean_quote_numbers(extract.extract_quote_rows(captures)).cache()
    fixed = {(r.page_id, r.row_pos): r for r in normalize.quote_fixed_point(cleaned).collect()}
    for row in cleaned.collect():
        got = fixed[(row.page_id, row.row_pos)]
        for column, dtype, raw in QUOTE_MEASURES:
            exact = Decimal(repr(row[raw])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            limit = Decimal(10) ** (dtype.precision - dtype.scale)
            assert got[column] == (exact if abs(exact) < limit else None), (column, row[raw])
