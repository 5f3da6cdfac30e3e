"""Ingest jobs: staged page rows → validated, id-stamped rows appended to the tables.

One page is one all-or-nothing batch: a page with any violation contributes no row.
Source ids, row ids and the news url check are joins and aggregations, so every step
is distributed; nothing but a single maximum id reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions import cell_rules as R
from marketmill.operators import extract, normalize
from marketmill.operators.series import number_within_groups
from marketmill.schemas import DIVIDENDS, LENGTH_LIMITS, QUOTE_MEASURES, QUOTES
from marketmill.session import materialized
from marketmill.sources.tables import normalized_site

# Normalised site name → the source names its rows are written under (lowest id wins).
SITE_SOURCE_NAMES = {
    "newsline": ["Newsline"],
    "quoteboard": ["QuoteBoard"],
    "divtable": ["DivTable", "divtable.example"],
}


#: Ids set aside for the rows of one page.
PAGE_IDS = 1 << 20
#: What staged rows carry along from their page.
PAGE_COLUMNS = ("page_id", "task_id", "fetched_at")


def source_id_of(sources: DataFrame, site: str) -> DataFrame:
    """One row (``source_id``) for the site's accepted source names; NULL if none exists."""
    names = SITE_SOURCE_NAMES.get(site, [])
    return sources.where(F.col("name").isin(names)).agg(F.min("id").alias("source_id"))


def source_id_value(sources: DataFrame, site: str) -> Column:
    """The site's source id as a literal (a single value read from the small dimension)."""
    return F.lit(source_id_of(sources, site).first()["source_id"]).cast("long")


def resolve_source_ids(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Each distinct normalised capture site with the source id its ingest writes."""
    sites = captures.select(normalized_site().alias("site")).distinct()
    per_site = None
    for site in SITE_SOURCE_NAMES:
        one = source_id_of(sources, site).select(F.lit(site).alias("site"), "source_id")
        per_site = one if per_site is None else per_site.unionByName(one)
    return sites.join(per_site, "site", "left")


def top_id(tables: Sequence[DataFrame], above: int = 0) -> int:
    """The largest id of ``tables``, at least ``above``; files whose ids all lie below it are skipped."""
    return max([above, *(t.where(F.col("id") > above).agg(F.max("id")).first()[0] or 0 for t in tables)])


def next_ids(rows: DataFrame, existing: Sequence[DataFrame], order: Sequence[str] = ("page_id", "row_pos"),
             top: int | None = None, pages: DataFrame | None = None) -> DataFrame:
    """Stamp ``id`` from the number of the page and the position of the row in it (the columns of ``order``).

    Ids start above ``top``, or above every id of the ``existing`` tables. The pages are numbered
    from 0 in the order of their own ids, which may be any numbers; no rows need sorting or
    counting. ``pages``, if given, holds at least the pages of ``rows`` and is cheaper to read.
    """
    if top is None:
        top = top_id(existing)
    page, position = order
    found = (rows if pages is None else pages).select(F.col(page).alias("_page")).where("_page IS NOT NULL").distinct()
    numbers = materialized(number_within_groups(found, [], ["_page"], name="_number"), "page-numbers")
    numbered = rows.join(numbers, F.col(page) == F.col("_page"), "left")
    first = F.lit(top) + (F.col("_number") - 1) * PAGE_IDS
    return numbered.withColumn("id", first + F.col(position) + 1).drop("_page", "_number")


def _length_violations(columns: dict[str, int]) -> list[Column]:
    return [
        F.when(F.length(F.col(c)) > limit, F.struct(F.lit(c).alias("column"), F.lit("length").alias("rule")))
        for c, limit in columns.items()
    ]


def explode_violations(staged: DataFrame, checks: list[Column]) -> DataFrame:
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return staged.select("page_id", "row_pos", F.explode(found).alias("v")).select(
        "page_id", "row_pos", F.col("v.column").alias("column"), F.col("v.rule").alias("rule")
    )


def _source_violation() -> Column:
    return F.when(
        F.col("source_id").isNull(), F.struct(F.lit("source_id").alias("column"), F.lit("source").alias("rule"))
    )


# ------------------------------------------------------------------------------- quotes
def stage_quotes(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Typed quote rows of every usable quote board page, before validation.

    Cleaning and rounding are one projection over the extracted rows, so every page is
    parsed once.
    """
    rows = extract.extract_quote_rows(captures, PAGE_COLUMNS)
    measures = [
        R.fixed_point(R.strict_number(raw), dtype.precision, dtype.scale).alias(column)
        for column, dtype, raw in QUOTE_MEASURES
    ]
    typed = rows.select(
        "page_id", "row_pos", "name", "ticker", *measures, "task_id", F.col("fetched_at").alias("parsed_at")
    )
    return typed.withColumn("source_id", source_id_value(sources, extract.QUOTE_SITE))


def _precision_violations(columns: Sequence[str]) -> list[Column]:
    return [
        F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column"), F.lit("precision").alias("rule")))
        for c in columns
    ]


def quote_checks() -> list[Column]:
    """One nullable (column, rule) struct per limit of the quotes table."""
    measures = [c for c, _, _ in QUOTE_MEASURES]
    return _length_violations(LENGTH_LIMITS["quotes"]) + _precision_violations(measures) + [_source_violation()]


def quote_violations(staged: DataFrame) -> DataFrame:
    """(page_id, row_pos, column, rule) for every value the quotes table cannot hold."""
    return explode_violations(staged, quote_checks())


def accepted(staged: DataFrame, checks: list[Column]) -> DataFrame:
    """Staged rows of pages without any violation.

    A row's violations are an array expression; a page is rejected when any of its rows
    has one, decided by a window over the page (a bounded group: one page's rows).
    """
    bad = F.exists(F.array(*checks), lambda v: v.isNotNull())
    page_bad = F.max(bad.cast("int")).over(Window.partitionBy("page_id"))
    return staged.withColumn("_bad", page_bad).where(F.col("_bad") == 0).drop("_bad")


def quote_rows(staged: DataFrame, existing: Sequence[DataFrame]) -> DataFrame:
    """Accepted quote rows with new ids, in the ingest output shape."""
    kept = accepted(staged, quote_checks())
    return next_ids(kept, existing).select("page_id", "row_pos", *QUOTES.fieldNames())


# ---------------------------------------------------------------------------- dividends
DIVIDEND_SCALES = {
    "payment_per_share": (10, 4),
    "yield_percent": (10, 2),
    "capitalization_mln_rub": (20, 2),
    "dsi": (10, 2),
}


def stage_dividends(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Typed dividend rows of every usable dividend page, before validation.

    Decimal columns are NULL where the rounded value does not fit; ``_misfit`` lists them.
    """
    rows = extract.extract_dividend_rows(captures, PAGE_COLUMNS)
    cell = normalize.cell
    raw = {
        "payment_per_share": R.first_amount(cell(4)),
        "yield_percent": R.first_percent(cell(6)),
        "capitalization_mln_rub": R.first_amount(cell(9)),
        "dsi": R.first_amount(cell(10)),
    }
    name = F.when(F.coalesce(cell(1), F.lit("")) != "", cell(1)).otherwise(cell(0))
    typed = rows.select(
        "page_id", "row_pos",
        R.ticker_from_link("link").alias("ticker"),
        name.alias("company_name"),
        cell(2).alias("sector"),
        cell(3).alias("period"),
        *[R.fixed_point(expr, p, s).alias(c) for c, expr in raw.items() for p, s in [DIVIDEND_SCALES[c]]],
        R.currency_code(cell(5)).alias("currency"),
        R.first_date(cell(8)).alias("record_date_estimate"),
        "task_id",
        F.col("fetched_at").alias("parsed_at"),
    )
    return typed.withColumn("source_id", source_id_value(sources, extract.DIVIDEND_SITE))


def dividend_checks() -> list[Column]:
    """One nullable (column, rule) struct per limit of the dividends table."""
    return (
        _length_violations(LENGTH_LIMITS["dividends"]) + _precision_violations(list(DIVIDEND_SCALES))
        + [_source_violation()]
    )


def dividend_violations(staged: DataFrame) -> DataFrame:
    """(page_id, row_pos, column, rule) for every value the dividends table cannot hold."""
    return explode_violations(staged, dividend_checks())


def dividend_rows(staged: DataFrame, existing: Sequence[DataFrame]) -> DataFrame:
    """Accepted dividend rows with new ids, in the ingest output shape."""
    kept = accepted(staged, dividend_checks())
    return next_ids(kept, existing).select("page_id", "row_pos", *DIVIDENDS.fieldNames())


# --------------------------------------------------------------------------------- news
def new_articles(candidates: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """Candidates whose url is new: first by (index page_id, pos) per url, none stored.

    The first-per-url choice is a hash ``min`` of one decimal rank (combined map-side)
    and a semi-join back; the stored check is an anti-join on the url.
    """
    rank = F.col("page_id").cast("decimal(38,0)") * F.lit(2**31) + F.col("pos")
    keyed = candidates.withColumn("_r", rank)
    best = keyed.groupBy("url").agg(F.min("_r").alias("_r"))
    first = keyed.join(best, ["url", "_r"], "left_semi").select(
        "url", "page_id", "pos", "task_id", "title", "text", "fetched_at"
    )
    known = stored_urls.where(F.col("url").isNotNull()).select("url").distinct()
    return first.join(known, "url", "left_anti")


def unstored_articles(captures: DataFrame, stored: Sequence[DataFrame]) -> DataFrame:
    """The articles of ``captures`` whose url no ``stored`` table has.

    The read articles are stored before the first one of each url is chosen, so every page
    is parsed once.
    """
    frontier = extract.article_frontier(captures)
    candidates = materialized(extract.assemble_news(frontier, captures), "read-articles")
    urls = None
    for table in stored:
        part = table.select("url")
        urls = part if urls is None else urls.unionByName(part)
    return new_articles(candidates, urls)


def news_rows(captures: DataFrame, sources: DataFrame, stored: Sequence[DataFrame], top: int | None = None) -> DataFrame:
    """New article rows with ids, source and capture time (plus page_id and task_id)."""
    fresh = unstored_articles(captures, stored)
    with_ids = next_ids(fresh, stored, order=("page_id", "pos"), top=top, pages=extract.index_pages(captures))
    return with_ids.withColumn("source_id", source_id_value(sources, extract.NEWS_SITE)).select(
        "url", "id", "source_id", "title", "text", F.col("fetched_at").alias("parsed_at"), "page_id", "pos", "task_id"
    )


# ---------------------------------------------------------------------------- sources
def new_site_roots(captures: DataFrame, sources: DataFrame, stored_ids: Sequence[DataFrame]) -> DataFrame:
    """A source row for every captured site root not registered yet."""
    host = F.lower(F.regexp_extract("url", "://([^/]*)", 1))
    roots = captures.where(F.col("url").contains("://") & (host != "")).select(
        F.concat(F.lit("https://"), host, F.lit("/")).alias("url"), host.alias("name")
    ).distinct()
    fresh = roots.join(sources.select("url"), "url", "left_anti")
    top = 0
    for table in stored_ids:
        top = max(top, table.agg(F.max("id")).first()[0] or 0)
    numbered = number_within_groups(fresh, [], ["url"], name="_seq")
    return numbered.select("url", (F.lit(top) + F.col("_seq")).cast("long").alias("id"), "name")
