"""Extraction jobs: captured pages → element facts (Python) → records (Column rules).

Python tasks only parse HTML and find elements (``functions.page_facts``); which link,
headline, paragraph or cell is kept is decided by Spark expressions on the returned
arrays. The parse runs in ``mapInArrow`` over just the columns it needs, so pages cross
the JVM/Python boundary once, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from marketmill.session import materialized, ship_package
from marketmill.sources.tables import is_usable, normalized_site, usable_pages

STRINGS = ArrayType(StringType())
HEADING = StructType([
    StructField("tag", StringType()), StructField("classes", STRINGS), StructField("text", StringType())
])
PARAGRAPH = StructType([
    StructField("text", StringType()), StructField("in_article", BooleanType()),
    StructField("boxes", ArrayType(IntegerType())),
])
BOX = StructType([StructField("idx", IntegerType()), StructField("classes", STRINGS)])
ARTICLE_FACTS = StructType([
    StructField("headings", ArrayType(HEADING)),
    StructField("og_title", StringType()),
    StructField("title", StringType()),
    StructField("paragraphs", ArrayType(PARAGRAPH)),
    StructField("boxes", ArrayType(BOX)),
])
BOARD_CELL = StructType([
    StructField("classes", STRINGS), StructField("text", StringType()), StructField("link_text", StringType())
])
BOARD_ROWS = ArrayType(StructType([StructField("cells", ArrayType(BOARD_CELL))]))
DIVIDEND_CELL = StructType([StructField("text", StringType()), StructField("href", StringType())])
DIVIDEND_ROWS = ArrayType(StructType([
    StructField("classes", STRINGS), StructField("has_th", BooleanType()),
    StructField("cells", ArrayType(DIVIDEND_CELL)),
]))
LINK_FIELDS = [StructField("pos", IntegerType()), StructField("href", StringType()), StructField("anchor", StringType())]

NEWS_SITE = "newsline"
NEWS_ROOT = "https://www.newsline.example"
NEWS_INDEX = NEWS_ROOT + "/"
QUOTE_SITE = "quoteboard"
DIVIDEND_SITE = "divtable"
#: Records are handed on after this many rows, or after pages with this many characters.
OUT_ROWS = 256
OUT_CHARACTERS = 1 << 20
#: Session setting: number of tasks that parse pages. Unset, each input split is parsed where it is read.
PAGE_TASKS = "spark.marketmill.pageTasks"


def _found(batches: Iterator[pa.RecordBatch], finder: Callable[[str], object], keep: Sequence[str], names: Sequence[str],
           schema: pa.Schema, explode: bool, on_error: str | None) -> Iterator[pa.RecordBatch]:
    """The records of a task's pages, read one page at a time and handed on in small batches."""
    out: list[dict] = []
    characters = 0
    for batch in batches:
        for at in range(batch.num_rows):
            base = {k: batch[k][at].as_py() for k in keep}
            html = batch["html"][at].as_py()
            try:
                found = finder(html)
                records = [{**base, **{n: record.get(n) for n in names}} for record in (found if explode else [found])]
                if on_error:
                    pa.RecordBatch.from_pylist(records, schema=schema)
            except Exception as error:
                if not on_error:
                    raise
                records = [{**base, on_error: f"{type(error).__name__}: {error}"}]
            out.extend(records)
            characters += len(html or "")
            if len(out) >= OUT_ROWS or characters >= OUT_CHARACTERS:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
                out, characters = [], 0
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def map_pages(
    pages: DataFrame,
    finder: Callable[[str], object],
    fields: Sequence[StructField],
    keep: Sequence[str] = ("page_id",),
    explode: bool = False,
    on_error: str | None = None,
) -> DataFrame:
    """Run ``finder`` on the ``html`` of every page in Arrow batches.

    ``finder`` returns a dict of ``fields`` (or, with ``explode``, a list of such dicts,
    one output row each). ``keep`` columns are carried through. With ``on_error`` set to
    a column name, a page whose finder raises, while it is called or while its records are
    read, or returns records that do not fit ``fields`` yields one row with the error text
    there instead of failing the task.

    A table stored in few row groups gives few input splits; ``PAGE_TASKS`` then spreads its pages.
    """
    spark = pages.sparkSession
    ship_package(spark)
    tasks = spark.conf.get(PAGE_TASKS, None)
    pages = pages.select(*keep, "html")
    if tasks:
        pages = pages.repartition(int(tasks))
    out_fields = [f for f in pages.select(*keep).schema.fields] + list(fields)
    if on_error:
        out_fields.append(StructField(on_error, StringType()))
    schema = StructType(out_fields)
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    keep = list(keep)
    names = [f.name for f in fields]

    return pages.mapInArrow(lambda batches: _found(batches, finder, keep, names, arrow_schema, explode, on_error), schema)


# ---------------------------------------------------------------------------------- links
def _find_links(html: str):
    from marketmill.functions.page_facts import links

    return links(html)


def extract_links(captures: DataFrame) -> DataFrame:
    """Every hyperlink of every usable page, in document order, with its anchor text."""
    return map_pages(usable_pages(captures), _find_links, LINK_FIELDS, explode=True)


# Substrings that mark a link as an article section (any one must occur in the href).
ARTICLE_SECTIONS = [
    "/article/", "/news/", "/story/", "/politics/", "/economics/", "/business/", "/society/",
    "/technology/", "/finance/", "/freenews/", "/life/", "/style/", "/books/", "/person/",
    "/designs/", "pro.newsline.example/demo/", "pro.newsline.example/books/", "style.newsline.example/",
]
# Substrings that exclude a link: section fronts with a query, partner tracking, the pinned story.
ARTICLE_EXCLUSIONS = [
    "/politics/?", "/economics/?", "/business/?", "/society/?", "/technology/?", "/finance/?",
    "?utm_source=", "story/5f0c1d2e3a4b5c6d7e8f9a0b",
]
ARTICLE_ID = r"/\d\d/\d\d/\d\d\d\d/[0-9a-f]|/[0-9a-f]{24}"
SITE_HOST = "newsline.example"


def _any_contains(col: Column, parts: Sequence[str]) -> Column:
    test = F.lit(False)
    for part in parts:
        test = test | col.contains(part)
    return test


def article_link_rule(href: Column, anchor: Column) -> Column:
    """On-site, non-front, non-tracking links that carry an article id or a long anchor."""
    return (
        _any_contains(href, ARTICLE_SECTIONS)
        & (href.contains(SITE_HOST) | href.startswith("/"))
        & ~_any_contains(href, ARTICLE_EXCLUSIONS)
        & (href.rlike(ARTICLE_ID) | (F.length(anchor) > 15))
    )


def index_pages(captures: DataFrame) -> DataFrame:
    """Usable news index pages."""
    return usable_pages(captures, NEWS_SITE).where(F.col("url") == NEWS_INDEX)


def _find_link_list(html: str):
    from marketmill.functions.page_facts import links

    return {"links": links(html)}


LINK = StructType(LINK_FIELDS)


def resolved_article_links(captures: DataFrame) -> DataFrame:
    """Per news index page: its article links in document order, each with the absolute
    ``url`` and the dedup ``key`` (an array per page, so no shuffle is needed)."""
    pages = map_pages(
        index_pages(captures), _find_link_list, [StructField("links", ArrayType(LINK))], keep=("page_id", "task_id")
    )
    kept = F.filter("links", lambda link: article_link_rule(link["href"], link["anchor"]))

    def resolve(link: Column) -> Column:
        href = link["href"]
        url = F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(NEWS_ROOT), href))
        return F.struct(link["pos"].alias("pos"), url.alias("url"), F.substring_index(url, "?", 1).alias("key"))

    return pages.select("page_id", "task_id", F.transform(kept, resolve).alias("links"))


def article_links(captures: DataFrame) -> DataFrame:
    """Article links of the news index pages, as absolute urls with a dedup key."""
    pages = resolved_article_links(captures)
    return pages.select("page_id", "task_id", F.explode("links").alias("l")).select(
        "page_id", F.col("l.pos").alias("pos"), "task_id", F.col("l.url").alias("url"), F.col("l.key").alias("key")
    )


def article_frontier(captures: DataFrame, cap: int = 30) -> DataFrame:
    """Per index page: the first link of each key, then the first ``cap`` by position.

    Computed on each page's own link array (first-per-key by looking back within the
    page, then ``slice``), so the frontier needs no shuffle and also runs on a stream.
    """
    pages = resolved_article_links(captures)
    first = F.filter(
        "links", lambda link, i: ~F.exists(F.slice("links", 1, i), lambda prev: prev["key"] == link["key"])
    )
    chosen = pages.select("page_id", "task_id", F.posexplode(F.slice(first, 1, cap)).alias("r", "l"))
    return chosen.select(
        "page_id", F.col("l.pos").alias("pos"), "task_id", F.col("l.url").alias("url"),
        F.col("l.key").alias("key"), (F.col("r") + 1).cast("int").alias("rank"),
    )


# ------------------------------------------------------------------------------ articles
def _find_article(html: str):
    from marketmill.functions.page_facts import article

    return article(html)


def article_pages(captures: DataFrame) -> DataFrame:
    """News pages other than the index page, usable or not (unusable ones give '')."""
    return captures.where((normalized_site() == NEWS_SITE) & (F.col("url") != NEWS_INDEX))


def article_facts(captures: DataFrame, keep: Sequence[str] = ("page_id",), unusable: bool = False) -> DataFrame:
    """Parsed headline candidates and paragraphs of every usable article page; with ``unusable``,
    also of the others, as of empty pages."""
    pages = article_pages(captures)
    if unusable:
        pages = pages.withColumn("html", F.when(is_usable(), F.col("html")).otherwise(F.lit("")))
    else:
        pages = pages.where((F.col("status_code") == 200) & (F.coalesce(F.length("html"), F.lit(0)) > 0))
    return map_pages(pages, _find_article, ARTICLE_FACTS.fields, keep=keep)


TITLE_SUFFIX = r"\s*::\s*Newsline.*$"
CONTAINER_WORDS = r"article|text|content|body|story"


def strip_ws(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def title_rule() -> Column:
    """First candidate longer than 10 characters: h1, og:title, <title> without the site
    suffix, then the first h1/h2 with 'title' in a class name; else ''."""
    h1 = F.get(F.filter("headings", lambda h: h["tag"] == "h1"), 0)["text"]
    og = strip_ws(F.col("og_title"))
    title = F.regexp_replace(F.col("title"), "(?U)" + TITLE_SUFFIX, "")
    classed = F.get(
        F.filter("headings", lambda h: F.exists(h["classes"], lambda c: F.lower(c).contains("title"))), 0
    )["text"]
    chosen = F.lit("")
    for candidate in reversed([h1, og, title, classed]):
        chosen = F.when(F.length(candidate) > 10, candidate).otherwise(chosen)
    return chosen


def _texts(paragraphs: Column, keep: Callable[[Column], Column]) -> Column:
    return F.transform(F.filter(paragraphs, keep), lambda p: p["text"])


# Lower-case words that mark a paragraph as service text (subscription, adverts, cookies...).
SKIP_WORDS = [
    "подписка", "реклама", "cookie", "политика конфиденциальности", "читайте также",
    "подробнее", "источник", "фото",
]
# Lower-case phrases of promotional blocks that are dropped from the kept paragraphs.
PROMO_PHRASES = [
    "читайте newsline", "какое вино подать", "как приготовить", "чем занять детей",
    "как легко завести разговор", "из каких сыров", "что делать, если пролил", "какие есть правила",
    "какие игры можно", "как легко запомнить", "попробуйте новую функцию", "ньюсбот",
    "пао «примербанк»", "18+",
]
CLOCK_PREFIX = r"^\d{1,2}:\d{2}"


def boilerplate_rule(paragraphs: Column) -> Column:
    """Main text from all paragraphs: long, non-service, non-promo; 15 long ones, else 10."""
    def kept(p: Column) -> Column:
        text = p["text"]
        low = F.lower(text)
        return (
            (F.length(text) > 50)
            & ~_any_contains(low, SKIP_WORDS)
            & ~text.startswith("©")
            & ~text.rlike(CLOCK_PREFIX)
            & ~_any_contains(low, PROMO_PHRASES)
            & ~low.startswith("фото")
            & ~low.startswith("видео")
        )

    texts = _texts(paragraphs, kept)
    long_texts = F.filter(texts, lambda t: F.length(t) > 100)
    return F.when(F.size(long_texts) > 0, F.array_join(F.slice(long_texts, 1, 15), " ")).otherwise(
        F.array_join(F.slice(texts, 1, 10), " ")
    )


def body_rule() -> Column:
    """Article paragraphs, else the first matching content container's, else boilerplate-free text."""
    def long_p(p: Column) -> Column:
        return F.length(p["text"]) > 20

    tier1 = _texts("paragraphs", lambda p: p["in_article"] & long_p(p))
    box = F.get(
        F.filter(
            "boxes",
            lambda b: F.exists(b["classes"], lambda c: F.lower(c).rlike(CONTAINER_WORDS))
            & F.exists("paragraphs", lambda p: F.array_contains(p["boxes"], b["idx"]) & long_p(p)),
        ),
        0,
    )
    tier2 = _texts("paragraphs", lambda p: F.array_contains(p["boxes"], box["idx"]) & long_p(p))
    return (
        F.when(F.size(tier1) > 0, F.array_join(tier1, " "))
        .when(box.isNotNull(), F.array_join(tier2, " "))
        .otherwise(boilerplate_rule(F.col("paragraphs")))
    )


def _of_every_article_page(captures: DataFrame, value: Column, name: str) -> DataFrame:
    """``value`` of each article page; an unusable page is parsed as an empty one and gives ''."""
    return article_facts(captures, unusable=True).select("page_id", value.alias(name))


def extract_titles(captures: DataFrame) -> DataFrame:
    """The headline of every news article page ('' when unusable or none qualifies)."""
    return _of_every_article_page(captures, title_rule(), "title")


def extract_article_body(captures: DataFrame) -> DataFrame:
    """The body text of every news article page by the three tiers."""
    return _of_every_article_page(captures, body_rule(), "text")


def strip_boilerplate(captures: DataFrame) -> DataFrame:
    """Main text of every news article page from all of its paragraphs."""
    return _of_every_article_page(captures, boilerplate_rule(F.col("paragraphs")), "text")


def article_records(captures: DataFrame, unusable: bool = False) -> DataFrame:
    """Title and body of every usable article page in one parse; with ``unusable``, '' for the others."""
    facts = article_facts(captures, ("page_id", "task_id", "url", "fetched_at"), unusable)
    return facts.select("page_id", "task_id", "url", "fetched_at", title_rule().alias("title"), body_rule().alias("text"))


def assemble_news(frontier: DataFrame, captures: DataFrame) -> DataFrame:
    """Join followed urls to the page their crawl task captured; drop untitled articles.

    If a task captured a url more than once, its latest capture (then highest page_id)
    is the article page, whether or not it is usable; an unusable one has no title. Only
    the chosen pages are handed to the HTML parse. The followed links are stored, as they
    first choose the pages and then receive their articles.
    """
    from marketmill.operators.series import key_id, time_id_key

    keyed = captures.select("task_id", "url", time_id_key("fetched_at", "page_id").alias("_k"))
    chosen = keyed.groupBy("task_id", "url").agg(F.max("_k").alias("_k")).select(
        "task_id", "url", key_id(F.col("_k")).alias("article_page_id")
    )
    followed = materialized(frontier.join(chosen, ["task_id", "url"]), "followed-links")
    wanted = captures.join(
        followed.select(F.col("article_page_id").alias("page_id")).distinct(), "page_id", "left_semi"
    )
    records = article_records(wanted).select(
        F.col("page_id").alias("article_page_id"), "title", "text", "fetched_at"
    )
    joined = followed.join(records, "article_page_id")
    return joined.where(F.col("title") != "").select(
        "page_id", "pos", "task_id", "url", "article_page_id", "title", "text", "fetched_at"
    )


# ------------------------------------------------------------------------- quote boards
def _find_board(html: str):
    from marketmill.functions.page_facts import board

    return {"rows": board(html)}


# Quote board cell-class suffixes in page order, with the raw column each one fills.
BOARD_FIELDS = [
    ("ticker", "ticker"), ("price", "price"), ("change-per", "change_per"), ("volume", "volume"),
    ("week", "week"), ("month", "month"), ("first", "first"), ("year", "year"), ("rub", "rub"), ("usd", "usd"),
]
CELL_CLASS_PREFIX = "trades-table__"
MISSING = "No information!"


def extract_quote_rows(captures: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Rows of every quote board as eleven raw strings addressed by cell class, after the
    ``keep`` columns of their page."""
    pages = usable_pages(captures, QUOTE_SITE)
    boards = map_pages(pages, _find_board, [StructField("rows", BOARD_ROWS)], keep=keep)
    rows = boards.select(*keep, F.posexplode(F.filter("rows", lambda r, i: i > 0)))

    def cell(suffix: str) -> Column:
        return F.get(F.filter("col.cells", lambda c: F.array_contains(c["classes"], CELL_CLASS_PREFIX + suffix)), 0)

    name_cell = cell("name")
    return rows.select(
        *keep,
        F.col("pos").cast("int").alias("row_pos"),
        F.coalesce(name_cell["link_text"], F.lit(MISSING)).alias("name"),
        *[F.coalesce(cell(suffix)["text"], F.lit(MISSING)).alias(column) for suffix, column in BOARD_FIELDS],
    )


# ---------------------------------------------------------------------- dividend tables
def _find_dividend_rows(html: str):
    from marketmill.functions.page_facts import dividend_table

    return {"rows": dividend_table(html)}


MIN_DIVIDEND_CELLS = 11
FILTER_ROW_CLASS = "filter-row"


def extract_dividend_rows(captures: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Data rows of every dividend table as cell texts plus the identity link, after the
    ``keep`` columns of their page."""
    pages = usable_pages(captures, DIVIDEND_SITE)
    tables = map_pages(pages, _find_dividend_rows, [StructField("rows", DIVIDEND_ROWS)], keep=keep)
    data_rows = F.filter(
        "rows",
        lambda r, i: ~((i == 0) & r["has_th"])
        & ~F.array_contains(r["classes"], FILTER_ROW_CLASS)
        & (F.size(r["cells"]) >= MIN_DIVIDEND_CELLS),
    )
    rows = tables.select(*keep, F.posexplode(data_rows))
    return rows.select(
        *keep,
        F.col("pos").cast("int").alias("row_pos"),
        F.transform("col.cells", lambda c: c["text"]).alias("cells"),
        F.coalesce(F.get("col.cells", 0)["href"], F.get("col.cells", 1)["href"]).alias("link"),
    )


# ------------------------------------------------------------------------- user function
def extract_with(pages: DataFrame, fn: Callable[[str], list[dict]], fields: Sequence[StructField]) -> DataFrame:
    """Apply a user's page → records function to every page; a failing page gives one row
    with its ``error`` text (and NULL fields) instead of failing the job."""
    return map_pages(pages, fn, fields, keep=("page_id",), explode=True, on_error="error")
