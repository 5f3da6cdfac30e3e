"""Extraction and normalisation jobs over the captured pages of a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField

from marketmill.operators import extract, normalize
from marketmill.sources import tables
from marketmill.sources.tables import read_table


def _captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "captures")


def scan_captures(spark: SparkSession, root: str) -> DataFrame:
    """Usable captured pages with the site name normalised."""
    return tables.scan_captures(_captures(spark, root))


def failed_captures(spark: SparkSession, root: str) -> DataFrame:
    """Pages that can yield no records, counted per site and status code."""
    return tables.failed_captures(_captures(spark, root))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every hyperlink of every usable page."""
    return extract.extract_links(_captures(spark, root))


def article_links(spark: SparkSession, root: str) -> DataFrame:
    """Article links of the news index pages with their dedup key."""
    return extract.article_links(_captures(spark, root)).select("page_id", "pos", "url", "key")


def article_frontier(spark: SparkSession, root: str) -> DataFrame:
    """The article urls each news index page leads to (at most 30)."""
    return extract.article_frontier(_captures(spark, root))


def extract_titles(spark: SparkSession, root: str) -> DataFrame:
    """The headline of every news article page."""
    return extract.extract_titles(_captures(spark, root))


def extract_article_body(spark: SparkSession, root: str) -> DataFrame:
    """The body text of every news article page."""
    return extract.extract_article_body(_captures(spark, root))


def strip_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every news article page from all of its paragraphs."""
    return extract.strip_boilerplate(_captures(spark, root))


def assemble_news(spark: SparkSession, root: str) -> DataFrame:
    """Followed article urls with the title and text of the page their task captured."""
    captures = _captures(spark, root)
    return extract.assemble_news(extract.article_frontier(captures), captures)


def extract_quote_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every quote board as eleven raw strings."""
    return extract.extract_quote_rows(_captures(spark, root))


def extract_dividend_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of every dividend table as cell texts plus the identity link."""
    return extract.extract_dividend_rows(_captures(spark, root))


def clean_quote_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Quote measures as doubles by the strict whole-string rule."""
    return normalize.clean_quote_numbers(extract.extract_quote_rows(_captures(spark, root)))


def quote_fixed_point(spark: SparkSession, root: str) -> DataFrame:
    """Quote measures rounded to the stored decimal columns, with an overflow flag."""
    rows = extract.extract_quote_rows(_captures(spark, root))
    return normalize.quote_fixed_point(normalize.clean_quote_numbers(rows))


def _dividend_rows(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_dividend_rows(_captures(spark, root))


def dividend_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Payment, capitalisation and DSI of every dividend row."""
    return normalize.dividend_amounts(_dividend_rows(spark, root))


def dividend_yields(spark: SparkSession, root: str) -> DataFrame:
    """Yield percent of every dividend row."""
    return normalize.dividend_yields(_dividend_rows(spark, root))


def dividend_record_dates(spark: SparkSession, root: str) -> DataFrame:
    """Estimated record date of every dividend row."""
    return normalize.dividend_record_dates(_dividend_rows(spark, root))


def dividend_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Currency code of every dividend row."""
    return normalize.dividend_currencies(_dividend_rows(spark, root))


def dividend_identity(spark: SparkSession, root: str) -> DataFrame:
    """Ticker and company name of every dividend row."""
    return normalize.dividend_identity(_dividend_rows(spark, root))


def headline_and_size(html: str) -> list[dict]:
    """An example page function: the first ``h1`` text and the page length in characters.

    It raises on a page without html or without any ``<``, so failed captures show up as
    error rows.
    """
    from marketmill.functions.html_tree import parse

    if html is None or "<" not in html:
        raise ValueError("not an HTML document")
    _, elements = parse(html)
    h1 = next((n.text("") for n in elements if n.tag == "h1"), None)
    return [{"headline": h1, "chars": len(html)}]


def extract_with_errors(spark: SparkSession, root: str) -> DataFrame:
    """Apply a page function to every captured page; failures become error rows."""
    pages = _captures(spark, root)
    fields = [StructField("headline", StringType()), StructField("chars", IntegerType())]
    return extract.extract_with(pages, headline_and_size, fields)


SCAN_CAPTURES_SQL = """
SELECT page_id, task_id, lower(regexp_replace(site, '^\\s+|\\s+$', '', 'g')) AS site, url, fetched_at
FROM captures WHERE status_code = 200 AND html IS NOT NULL AND html <> ''
"""

FAILED_CAPTURES_SQL = """
SELECT lower(regexp_replace(site, '^\\s+|\\s+$', '', 'g')) AS site, status_code,
       count(*) AS pages, count(DISTINCT task_id) AS tasks
FROM captures WHERE status_code IS NULL OR status_code <> 200 OR html IS NULL OR html = ''
GROUP BY 1, 2
"""
