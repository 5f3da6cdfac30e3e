"""Read-side views: newest rows, filters, searches, facets and the run/health tables.

All of them are lazy DataFrame plans. Top-k reads (``orderBy().limit()``) become
``TakeOrderedAndProject``: every task keeps its own top rows, so only ``limit`` rows per
task cross the network. A cut followed by filters keeps that order, since the order of
cut and filter is part of what a view shows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.session import materialized


def newest_first() -> list[Column]:
    """The API order of stored rows: parsed_at descending with NULLs first, then id descending."""
    return [F.col("parsed_at").desc_nulls_first(), F.col("id").desc()]


def runs_newest_first() -> list[Column]:
    """The run log order: started_at descending with NULLs last, then id descending."""
    return [F.col("started_at").desc_nulls_last(), F.col("id").desc()]


def top_rows(df: DataFrame, order: Sequence[Column], limit: int | None, rank: str = "rank") -> DataFrame:
    """The first ``limit`` rows in ``order`` (all when ``None``), numbered from 1 in ``rank``."""
    cut = df.orderBy(*order)
    if limit is not None:
        cut = cut.limit(limit)
    return cut.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def regex_search(column: str | Column, q: str | None, null_as_empty: bool = False) -> Column:
    """Case-insensitive (Unicode-aware) regular-expression search anywhere in a column.

    An empty pattern keeps every row. A NULL value never matches, unless
    ``null_as_empty`` treats it as the empty string.
    """
    col = F.col(column) if isinstance(column, str) else column
    if not q:
        return F.lit(True)
    if null_as_empty:
        col = F.coalesce(col, F.lit(""))
    return F.coalesce(col.rlike("(?iU)" + q), F.lit(False))


def filter_in(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Keep rows whose column equals one of ``values``; an empty list means no filter."""
    if not values:
        return df
    return df.where(F.col(column).isin(list(values)))


def filter_dates(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Inclusive range of calendar days on a date or timestamp column; NULLs drop.

    A range without a start or an end is open on that side.
    """
    day = F.to_date(F.col(column))
    rows = df.where(day.isNotNull())
    if start is not None:
        rows = rows.where(day >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(day <= F.lit(end).cast("date"))
    return rows


def facet_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Sorted distinct non-NULL values of a column with their 1-based position.

    The distinct step is a partial (map-side) aggregate, so only one row per value and
    task is shuffled; the numbering runs as one small sort for a small set of values and
    range-partitioned for a large one.
    """
    from marketmill.operators.series import number_within_groups

    name = alias or column
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias(name)).distinct()
    numbered = number_within_groups(values, [], [name], name="pos")
    return numbered.select(name, F.col("pos").cast("int").alias("pos"))


def date_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row: the first and last calendar day of a column (both NULL when none)."""
    day = F.to_date(F.col(column))
    return df.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def latest_quotes(quotes: DataFrame, limit: int | None = 200) -> DataFrame:
    """Newest quote rows, all tickers mixed, decimals served as doubles."""
    cols = quotes.select(
        "id", "name", "ticker",
        F.col("last_price_rub").cast("double").alias("last_price_rub"),
        F.col("price_change_percent").cast("double").alias("price_change_percent"),
        F.col("volume_mln_rub").cast("double").alias("volume_mln_rub"),
        "parsed_at",
    )
    return top_rows(cols, newest_first(), limit)


def latest_news(news: DataFrame, limit: int | None = 50) -> DataFrame:
    """Newest news articles without their text."""
    return top_rows(news.select("id", "title", "url", "parsed_at"), newest_first(), limit)


def latest_dividends(dividends: DataFrame, limit: int | None = 200) -> DataFrame:
    """Newest dividend rows, every column but ``source_id``, decimals as doubles."""
    cols = dividends.select(
        "id", "ticker", "company_name", "sector", "period",
        F.col("payment_per_share").cast("double").alias("payment_per_share"),
        "currency",
        F.col("yield_percent").cast("double").alias("yield_percent"),
        "record_date_estimate",
        F.col("capitalization_mln_rub").cast("double").alias("capitalization_mln_rub"),
        F.col("dsi").cast("double").alias("dsi"),
        "parsed_at",
    )
    return top_rows(cols, newest_first(), limit)


def price_history(quotes: DataFrame, ticker: str, limit: int | None = 50000) -> DataFrame:
    """Oldest-first price points of one exact ticker, capped at ``limit`` points.

    The ticker test is pushed into the Parquet scan; only matching rows are sorted.
    """
    points = quotes.where((F.col("ticker") == ticker) & F.col("last_price_rub").isNotNull()).select(
        "id", "parsed_at", F.col("last_price_rub").cast("double").alias("last_price_rub")
    )
    order = [F.col("parsed_at").asc_nulls_last(), F.col("id").asc()]
    return top_rows(points, order, limit, rank="seq").select("seq", "parsed_at", "last_price_rub")


def most_frequent(df: DataFrame, column: str) -> DataFrame:
    """One row holding the most frequent non-NULL value of a column (ties: smallest value)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return counts.orderBy(F.col("count").desc(), F.col(column).asc()).limit(1).select(column)


def news_by_id(news: DataFrame, news_id) -> DataFrame:
    """One stored article by id; an absent id gives no row."""
    return news.where(F.col("id") == news_id).select("id", "title", "url", "text", "parsed_at")


def runs_with_sources(runs: DataFrame, sources: DataFrame) -> DataFrame:
    """Runs with their source's name and url (runs of unknown sources drop out).

    ``sources`` is a small dimension: Spark broadcasts it by its measured size, so the
    runs table is never shuffled for this join.
    """
    joined = runs.alias("r").join(
        sources.select(
            F.col("id").alias("sid"),
            F.col("name").alias("source_name"),
            F.col("url").alias("source_url"),
        ),
        F.col("r.source_id") == F.col("sid"),
        "inner",
    )
    return joined.select(
        "id", "source_name", "source_url", "task_id", "status", "items_parsed",
        "started_at", "finished_at", "duration_seconds", "error_code", "error_message",
    )


def run_log(runs: DataFrame, sources: DataFrame, limit: int | None = 200) -> DataFrame:
    """The newest runs of known sources, ranked."""
    return top_rows(runs_with_sources(runs, sources), runs_newest_first(), limit)


def latest_per_group(df: DataFrame, keys: Sequence[str], time_col: str, values: Sequence[str]) -> DataFrame:
    """The row with the greatest ``(time_col, id)`` per group (NULL times least).

    The order is packed into one decimal key, whose per-group maximum is a hash
    aggregation combined map-side, so a group holding a large share of all rows is
    reduced inside every task before the shuffle (a window would send the whole group
    to one task). The winning rows are then fetched with a join on (group, key); the
    key is unique because ids are. The maxima are stored first, so Spark joins by their
    true size and does not shuffle ``df`` to pick a few rows of it.
    """
    from marketmill.operators.series import null_time_key, time_id_key

    keyed = df.withColumn("_k", F.coalesce(time_id_key(time_col, "id"), null_time_key(F.col("id"))))
    best = materialized(keyed.groupBy(*keys).agg(F.max("_k").alias("_k")), "latest-keys")
    picked = keyed.join(best, [*keys, "_k"], "left_semi")
    return picked.select(*keys, *values)


def latest_quote_per_ticker(quotes: DataFrame) -> DataFrame:
    """The current board: the newest row of every non-NULL ticker."""
    rows = quotes.where(F.col("ticker").isNotNull())
    return latest_per_group(rows, ["ticker"], "parsed_at", ["id", "name", "last_price_rub", "parsed_at"])


def latest_dividend_per_ticker_period(dividends: DataFrame) -> DataFrame:
    """The current dividend table: the newest row for every (ticker, period)."""
    rows = dividends.where(F.col("ticker").isNotNull() & F.col("period").isNotNull())
    return latest_per_group(
        rows,
        ["ticker", "period"],
        "parsed_at",
        ["id", "payment_per_share", "currency", "yield_percent", "record_date_estimate", "parsed_at"],
    )


def source_status(sources: DataFrame, runs: DataFrame) -> DataFrame:
    """Each source with its latest run (greatest started_at, NULLs last, then id).

    ``NO_RUNS`` marks a source without any run; a latest run whose status is NULL keeps
    NULL. Runs are reduced to one row per source before the join.
    """
    latest = latest_per_group(
        runs,
        ["source_id"],
        "started_at",
        ["id", "status", "started_at", "finished_at", "duration_seconds", "error_message"],
    ).withColumnRenamed("id", "run_id")
    joined = sources.select(F.col("id").alias("source_id"), "name", "url").join(latest, "source_id", "left")
    return joined.select(
        "source_id", "name", "url",
        F.when(F.col("run_id").isNull(), F.lit("NO_RUNS")).otherwise(F.col("status")).alias("status"),
        "started_at", "finished_at", "duration_seconds", "error_message",
    )


# Status words and their dashboard colour circles; both spellings of each state count.
STATUS_CIRCLES = [
    ("SUCCESS", "\U0001F7E2"),
    ("FAILED", "\U0001F534"),
    ("FAIL", "\U0001F534"),
    ("RUNNING", "\U0001F7E1"),
    ("STARTED", "\U0001F7E1"),
]
OTHER_CIRCLE = "⚪"


def status_label(status: str | Column = "status") -> Column:
    """Coloured circle, a space and the status word; NULL is written as ``None``."""
    col = F.col(status) if isinstance(status, str) else status
    label = F.concat(F.lit(OTHER_CIRCLE + " "), F.coalesce(col, F.lit("None")))
    for word, circle in reversed(STATUS_CIRCLES):
        label = F.when(col == word, F.lit(f"{circle} {word}")).otherwise(label)
    return label


def label_status(sources: DataFrame, runs: DataFrame) -> DataFrame:
    """The dashboard status table: source_status with a colour label."""
    return source_status(sources, runs).select(
        "source_id", "name", "url", status_label("status").alias("label"), "started_at", "duration_seconds"
    )


def table_stats(quotes: DataFrame, news: DataFrame, dividends: DataFrame) -> DataFrame:
    """One row of non-NULL id counts of the three content tables (0 when empty).

    The three scans are unioned and counted in one aggregate, so the result is a single
    partial-aggregated job instead of three jobs joined together.
    """
    tagged = (
        quotes.select(F.lit(0).alias("t"), "id")
        .unionByName(news.select(F.lit(1).alias("t"), "id"))
        .unionByName(dividends.select(F.lit(2).alias("t"), "id"))
    )
    return tagged.agg(
        *[F.count(F.when(F.col("t") == i, F.col("id"))).alias(n)
          for i, n in enumerate(["quotes_total", "news_total", "dividends_total"])]
    )


def search_tickers(quotes: DataFrame, q: str = "") -> DataFrame:
    """Sorted distinct tickers containing ``q`` literally, both sides lower-cased."""
    rows = quotes.where(F.col("ticker").isNotNull())
    if q:
        rows = rows.where(F.lower("ticker").contains(q.lower()))
    return facet_values(rows, "ticker")


def news_query_duplicates(news: DataFrame) -> DataFrame:
    """Keys (url before the first ``?``) shared by stored articles with different urls.

    Distinct urls are counted per key first (a hash aggregation); id lists are collected
    only for the keys that have several urls.
    """
    keyed = news.where(F.col("url").isNotNull()).select(
        "id", "url", F.substring_index("url", "?", 1).alias("key")
    )
    shared = keyed.groupBy("key").agg(F.countDistinct("url").alias("urls")).where(F.col("urls") >= 2)
    ids = keyed.join(shared.select("key"), "key", "left_semi").groupBy("key").agg(
        F.array_sort(F.collect_list("id")).alias("ids")
    )
    return shared.join(ids, "key").select("key", "urls", "ids")


def browse_runs(
    runs: DataFrame,
    sources: DataFrame,
    limit: int | None = 2000,
    names: Sequence[str] = (),
    statuses: Sequence[str] = (),
    q: str = "",
    loaded: int | None = 2000,
) -> DataFrame:
    """The run log view: newest ``loaded`` runs, cut to ``limit``, then filtered."""
    rows = run_log(runs, sources, loaded)
    if limit is not None:
        rows = rows.where(F.col("rank") <= limit)
    rows = filter_in(filter_in(rows, "source_name", names), "status", statuses)
    rows = rows.where(regex_search("error_message", q, null_as_empty=True))
    return rows.select("id", "source_name", "status", "started_at", "error_message", "rank")


def browse_dividends(
    dividends: DataFrame,
    limit: int | None = 2000,
    tickers: Sequence[str] = (),
    sectors: Sequence[str] = (),
    start=None,
    end=None,
    loaded: int | None = 2000,
) -> DataFrame:
    """The dividend view: newest ``loaded`` rows, cut, filtered by ticker, sector and dates.

    Without an explicit range the bounds are those of the loaded rows (two dates read
    to the driver); if none of them has a record date there is no date filter.
    """
    rows = latest_dividends(dividends, loaded)
    shown = rows.where(F.col("rank") <= limit) if limit is not None else rows
    shown = filter_in(filter_in(shown, "ticker", tickers), "sector", sectors)
    if start is not None or end is not None:
        shown = filter_dates(shown, "record_date_estimate", start, end)
    else:
        first_day, last_day = date_bounds(rows, "record_date_estimate").first()
        if first_day is not None:
            shown = filter_dates(shown, "record_date_estimate", first_day, last_day)
    return shown.select("id", "ticker", "sector", "record_date_estimate", "rank")


def browse_news(news: DataFrame, start=None, end=None, q: str = "", limit: int | None = 100, loaded: int | None = 500) -> DataFrame:
    """The news view: newest ``loaded`` articles, day range, title search, newest ``limit``."""
    rows = latest_news(news, loaded)
    if start is not None or end is not None:
        rows = filter_dates(rows, "parsed_at", start, end)
    else:
        first_day, last_day = date_bounds(rows, "parsed_at").first()
        rows = filter_dates(rows, "parsed_at", first_day, last_day)
    rows = rows.where(regex_search("title", q)).select("id", "parsed_at", "title")
    return top_rows(rows, newest_first(), limit)


def browse_quotes(quotes: DataFrame, limit: int | None = 2000, tickers: Sequence[str] = (), q: str = "", loaded: int | None = 2000) -> DataFrame:
    """The quote view: newest ``loaded`` rows, cut to ``limit``, ticker list, name search."""
    rows = latest_quotes(quotes, loaded)
    if limit is not None:
        rows = rows.where(F.col("rank") <= limit)
    rows = filter_in(rows, "ticker", tickers).where(regex_search("name", q))
    return rows.select("id", "name", "ticker", "last_price_rub", "parsed_at", "rank")
