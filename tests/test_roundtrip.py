"""Round trips: stored rows rendered to pages with Spark, then extracted back.

Spark renders each stored snapshot as one board (or dividend table) page; extraction,
cleaning and rounding must give back the stored values exactly, whatever the rows hold.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketmill.functions import cell_rules as R
from marketmill.operators import extract, normalize
from marketmill.schemas import QUOTE_MEASURES
from marketmill.sources.tables import read_table

SUFFIX = {"change_per": "change-per"}


def _escape(col):
    return F.replace(F.replace(F.replace(col, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def test_quote_board_round_trip(spark, sf01):
    quotes = read_table(spark, sf01, "quotes").where(
        F.col("name").isNotNull() & F.col("ticker").isNotNull() & (F.trim("name") == F.col("name"))
        & (F.col("name") != "") & (F.col("ticker") != "") & (F.col("ticker") != "No information!")
        & (F.col("name") != "No information!")
    )
    for column, _, _ in QUOTE_MEASURES:
        quotes = quotes.where(F.col(column).isNotNull())
    cells = [F.concat(F.lit('<td class="trades-table__name"><a href="/f">'), _escape(F.col("name")), F.lit("</a></td>")),
             F.concat(F.lit('<td class="trades-table__ticker">'), _escape(F.col("ticker")), F.lit("</td>"))]
    for column, _, raw in QUOTE_MEASURES:
        cells.append(F.concat(F.lit(f'<td class="trades-table__{SUFFIX.get(raw, raw)}">'), F.col(column).cast("string"), F.lit("</td>")))
    rows = quotes.select("parsed_at", "id", F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("tr"))
    pages = rows.groupBy("parsed_at").agg(
        F.concat(F.lit('<div class="main__table"><table><tr><th>h</th></tr>'),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("id", "tr"))), lambda s: s["tr"]), ""),
                 F.lit("</table></div>")).alias("html"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    ).withColumn("page_id", F.row_number().over(Window.orderBy("parsed_at")).cast("long"))
    captures = pages.select("page_id", F.lit("t").alias("task_id"), F.lit("QuoteBoard").alias("site"),
                            F.lit("u").alias("url"), F.lit(200).alias("status_code"),
                            F.col("parsed_at").alias("fetched_at"), "html")
    extracted = extract.extract_quote_rows(captures)
    fixed = normalize.quote_fixed_point(normalize.clean_quote_numbers(extracted))
    back = extracted.join(fixed, ["page_id", "row_pos"]).join(pages.select("page_id", "ids"), "page_id").select(
        F.get("ids", F.col("row_pos")).alias("id"), "name", "ticker", *[c for c, _, _ in QUOTE_MEASURES]
    )
    expected = quotes.select("id", "name", "ticker", *[c for c, _, _ in QUOTE_MEASURES])
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0


def test_dividend_cells_round_trip(spark, sf01):
    dividends = read_table(spark, sf01, "dividends").where(F.col("dsi").isNotNull())
    rendered = dividends.select(
        "id",
        F.translate(F.format_number(F.col("payment_per_share"), 4), ",.", " ,").alias("payment"),
        F.concat(F.translate(F.col("yield_percent").cast("string"), ".", ","), F.lit("%")).alias("yield"),
        F.date_format("record_date_estimate", "dd.MM.yyyy").alias("date"),
        F.lower("currency").alias("cur"),
    )
    back = rendered.select(
        "id",
        R.fixed_point(R.first_amount("payment"), 10, 4).alias("payment_per_share"),
        R.fixed_point(R.first_percent("yield"), 10, 2).alias("yield_percent"),
        R.first_date("date").alias("record_date_estimate"),
        R.currency_code("cur").alias("currency"),
    )
    expected = dividends.select("id", "payment_per_share", "yield_percent", "record_date_estimate", "currency")
    assert back.exceptAll(expected).count() == 0
