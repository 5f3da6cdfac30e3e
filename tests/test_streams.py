"""Streams consume a table in several files and stages and end equal to the batch jobs.

A crash after a micro-batch wrote its rows but before it was committed is simulated
by removing that batch's commit marker: the restarted stream runs the batch again and
must not write anything twice.
"""

import datetime
import decimal
import glob
import os

from pyspark.sql import functions as F

from marketmill import schemas
from marketmill.plans import ingest, refresh
from marketmill.plans.current import current_table
from marketmill.operators import runs as run_ops
from marketmill.operators import series
from marketmill.sources.sinks import read_appended
from marketmill.sources.tables import read_table
from marketmill.streaming import all_sites_stream, ingest_stream, prices_stream, runs_stream
from marketmill.streaming.common import write_batch
from tests import pages
from tests.helpers import rows_of


def _stage(spark, df, order, folder, parts, start, stop):
    """Write chunks [start, stop) of ``df`` (split by ``order`` into ``parts``) into ``folder``."""
    ranked = df.withColumn("_chunk", F.ntile(parts).over(_order_window(order)))
    for chunk in range(start, stop):
        ranked.where(F.col("_chunk") == chunk + 1).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


def _order_window(order):
    from pyspark.sql import Window

    return Window.orderBy(order)


def _forget_last_commit(checkpoint):
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_quote_and_dividend_streams_equal_batch(spark, sf01, scratch):
    captures = read_table(spark, sf01, "captures")
    inbox, out, ck_q, ck_d = (os.path.join(scratch, n) for n in ("inbox", "out", "ck_q", "ck_d"))
    _stage(spark, captures, "page_id", inbox, 4, 0, 2)
    ingest_stream.stream_ingest_quotes(spark, inbox, sf01, out, ck_q, max_files=1)
    ingest_stream.stream_ingest_dividends(spark, inbox, sf01, out, ck_d, max_files=1)
    _forget_last_commit(ck_q)
    _stage(spark, captures, "page_id", inbox, 4, 2, 4)
    ingest_stream.stream_ingest_quotes(spark, inbox, sf01, out, ck_q, max_files=1)
    ingest_stream.stream_ingest_dividends(spark, inbox, sf01, out, ck_d, max_files=1)
    batch = ingest.run_ingest(spark, sf01, "quoteboard", os.path.join(scratch, "batch"))
    streamed = read_appended(spark, os.path.join(out, "quotes"), ingest_stream.QUOTE_ROWS)
    assert streamed.count() == batch.appended.count()
    assert rows_of(streamed.drop("id")) == rows_of(batch.appended.drop("id"))
    assert streamed.select("id").distinct().count() == streamed.count()
    batch_div = ingest.run_ingest(spark, sf01, "divtable", os.path.join(scratch, "batch"))
    streamed_div = read_appended(spark, os.path.join(out, "dividends"), ingest_stream.DIVIDEND_ROWS)
    assert rows_of(streamed_div.drop("id")) == rows_of(batch_div.appended.drop("id"))


def test_news_stream_equals_batch(spark, sf01, scratch):
    captures = read_table(spark, sf01, "captures")
    inbox, out, ck = (os.path.join(scratch, n) for n in ("inbox", "out", "ck"))
    _stage(spark, captures, "page_id", inbox, 5, 0, 3)
    ingest_stream.stream_ingest_news(spark, inbox, sf01, out, ck, max_files=1)
    _forget_last_commit(ck)
    _stage(spark, captures, "page_id", inbox, 5, 3, 5)
    ingest_stream.stream_ingest_news(spark, inbox, sf01, out, ck, max_files=1)
    streamed = ingest_stream.current_news(spark, out)
    batch = ingest.ingest_news(spark, sf01, out=os.path.join(scratch, "batch"))
    assert rows_of(streamed.drop("id")) == rows_of(batch.drop("id"))
    assert streamed.select("id").distinct().count() == streamed.count()


def test_run_log_stream_equals_upsert(spark, sf01, scratch):
    events = read_table(spark, sf01, "run_events")
    inbox, out, ck = (os.path.join(scratch, n) for n in ("inbox", "out", "ck"))
    _stage(spark, events, F.rand(7), inbox, 3, 0, 2)
    assert rows_of(runs_stream.current_runs(spark, sf01, out)) == rows_of(read_table(spark, sf01, "runs").select(*run_ops.RUN_COLUMNS))
    runs_stream.stream_fold_runs(spark, inbox, sf01, out, ck, max_files=1)
    seen = spark.read.schema(schemas.RUN_EVENTS).parquet(inbox)
    middle, stored = runs_stream.current_runs(spark, sf01, out), read_table(spark, sf01, "runs")
    half_way = rows_of(run_ops.upsert_runs(stored, seen))
    assert rows_of(middle) == half_way
    _forget_last_commit(ck)
    _stage(spark, events, F.rand(7), inbox, 3, 2, 3)
    runs_stream.stream_fold_runs(spark, inbox, sf01, out, ck, max_files=1)
    want = run_ops.upsert_runs(read_table(spark, sf01, "runs"), events)
    assert rows_of(runs_stream.current_runs(spark, sf01, out)) == rows_of(want)
    assert rows_of(middle) == half_way, "a version that is being read stays as it was"


def test_price_board_stream_equals_batch(spark, sf01, scratch):
    quotes = read_table(spark, sf01, "quotes")
    inbox, out, ck = (os.path.join(scratch, n) for n in ("inbox", "out", "ck"))
    _stage(spark, quotes, "id", inbox, 4, 0, 2)
    prices_stream.stream_price_change_24h(spark, inbox, out, ck, max_files=1)
    middle = prices_stream.current_board(spark, out)
    seen = spark.read.schema(schemas.QUOTES).parquet(inbox)
    assert rows_of(middle) == rows_of(series.price_change_24h(seen))
    _forget_last_commit(ck)
    _stage(spark, quotes, "id", inbox, 4, 2, 4)
    prices_stream.stream_price_change_24h(spark, inbox, out, ck, max_files=1)
    assert rows_of(prices_stream.current_board(spark, out)) == rows_of(series.price_change_24h(quotes))


def test_late_prices_and_a_lost_board_are_made_good_from_the_checkpoint(spark, scratch):
    day = datetime.datetime(2026, 1, 10)
    rows = [("A", 0, "5"), ("A", -30, "1"), ("A", -50, "9"), ("B", 0, "0"), ("A", -26, "2"), ("A", -23, "3"), ("B", 25, "4"), ("A", 2, "8"), ("A", 2, "7")]
    quotes = spark.createDataFrame(
        [(i, t, day + datetime.timedelta(hours=h), decimal.Decimal(p)) for i, (t, h, p) in enumerate(rows)], "id long, ticker string, parsed_at timestamp_ntz, last_price_rub decimal(20,6)"
    )
    quotes = quotes.select(*(F.col(f.name).cast(f.dataType) if f.name in quotes.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.QUOTES))
    inbox, ck = os.path.join(scratch, "inbox"), os.path.join(scratch, "ck")
    for last in range(len(rows)):
        quotes.where(F.col("id") == last).coalesce(1).write.mode("append").parquet(inbox)
        if last % 3 == 2:
            out = os.path.join(scratch, "out" if last < 8 else "new")
            prices_stream.stream_price_change_24h(spark, inbox, out, ck, max_files=2)
            seen = series.price_change_24h(quotes.where(F.col("id") <= last))
            assert rows_of(prices_stream.current_board(spark, out)) == rows_of(seen)


def test_news_stream_with_articles_before_their_index_pages(spark, sf01, scratch):
    captures = read_table(spark, sf01, "captures")
    inbox, out, ck = (os.path.join(scratch, n) for n in ("inbox", "out", "ck"))
    is_index = F.col("url") == "https://www.newsline.example/"
    captures.where(~is_index).coalesce(1).write.mode("append").parquet(inbox)
    ingest_stream.stream_ingest_news(spark, inbox, sf01, out, ck, max_files=1)
    assert ingest_stream.current_news(spark, out).count() == 0
    captures.where(is_index).coalesce(1).write.mode("append").parquet(inbox)
    ingest_stream.stream_ingest_news(spark, inbox, sf01, out, ck, max_files=1)
    batch = ingest.ingest_news(spark, sf01, out=os.path.join(scratch, "batch"))
    assert rows_of(ingest_stream.current_news(spark, out).drop("id")) == rows_of(batch.drop("id"))


def test_news_events_read_the_captures_once_for_links_and_once_for_articles(spark, scratch):
    """Made-up pages: unreadable articles give an event without a title, from the same read as the others."""
    article = "https://www.newsline.example/news/{}"
    head = pages.article_page("<h1>A headline of some length</h1><article><p>A paragraph of more than twenty characters.</p></article>")
    rows = [(1, "t", "newsline", pages.INDEX, 200, f'<a href="{article.format("a" * 24)}">A</a>'), (2, "t", " NewsLine ", article.format(2), 200, head)]
    rows += [(i, "t", "newsline", article.format(i), status, html) for i, status, html in [(3, 500, head), (4, 200, ""), (5, 200, None), (6, None, head)]]
    pages.captures(spark, [*rows, (7, "t", "quoteboard", article.format(7), 200, head)]).write.parquet(os.path.join(scratch, "captures"))
    events = ingest_stream.news_events(spark.read.schema(schemas.CAPTURES).parquet(os.path.join(scratch, "captures")))
    assert events._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2
    found = {r.page_id: (r.kind, r.title, r.text) for r in events.collect()}
    page = ingest_stream.PAGE_EVENT
    read = {1: (ingest_stream.LINK_EVENT, None, None), 2: (page, "A headline of some length", "A paragraph of more than twenty characters.")}
    assert found == read | dict.fromkeys((3, 4, 5, 6), (page, "", ""))


def test_rows_of_a_micro_batch_are_computed_once_and_written_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    found = spark.range(12).select(F.col("id").alias("page_id"), F.lit(1).alias("row_pos"))
    out, key = os.path.join(scratch, "out"), ["page_id", "row_pos"]
    write_batch(found.where("page_id < 5"), out, 0, key=key, pages=found)
    write_batch(found.mapInArrow(counted, found.schema), out, 1, key=key, pages=found)
    write_batch(found.limit(0), out, 2, key=key, pages=found.limit(0))
    assert computed.value == 12
    assert rows_of(read_appended(spark, out, found.schema)) == rows_of(found)


def test_all_sites_stream_equals_batch(spark, data_dir, scratch):
    """Every task's pages are spread over several micro-batches; a stop and a repeat change no record."""
    root = os.path.join(data_dir, "sf0.001")
    captures = read_table(spark, root, "captures")
    inbox, out, ck = (os.path.join(scratch, n) for n in ("inbox", "out", "ck"))

    def run():
        all_sites_stream.stream_ingest_all_sources(spark, inbox, root, out, ck, max_files=1)
        return {(r.site, r.task_id): r for r in all_sites_stream.task_runs(spark, out).collect()}

    _stage(spark, captures, "page_id", inbox, 3, 0, 2)
    early = run()
    _forget_last_commit(os.path.join(ck, "tasks"))
    _forget_last_commit(os.path.join(ck, "news"))
    _stage(spark, captures, "page_id", inbox, 3, 2, 3)
    found = run()
    batch = os.path.join(scratch, "batch")
    want = {(r.site, r.task_id): (r.source_id, r.status, r.items_parsed) for r in refresh.ingest_all_sources(spark, root, batch).collect()}
    assert {k: (r.source_id, r.status, r.items_parsed) for k, r in found.items()} == want
    assert {k: r.run_id for k, r in early.items()} == {k: found[k].run_id for k in early}
    assert len({r.run_id for r in found.values()}) == len(found)
    for table in ("quotes", "dividends"):
        assert rows_of(current_table(spark, root, table, out).drop("id")) == rows_of(current_table(spark, root, table, batch).drop("id"))
    logged = {r.id: (r.status, r.task_id) for r in run_ops.fold_runs(spark.read.schema(schemas.RUN_EVENTS).parquet(os.path.join(out, "run_events"))).collect()}
    assert logged == {r.run_id: (r.status, r.task_id) for r in found.values()}
