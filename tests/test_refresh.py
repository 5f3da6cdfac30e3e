"""One ingest over all sites, the dashboard after it, extraction health and new sources."""

import os

import pytest
from pyspark.sql import functions as F

from marketmill.operators import extract, normalize
from marketmill.operators import ingest as operators
from marketmill.plans import ingest, refresh
from marketmill.plans.current import current_table
from marketmill.sources.tables import normalized_site, read_table, usable_pages
from marketmill.streaming import sources_stream
from tests.helpers import rows_of, sql_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def outcomes(runs):
    return sorted((r.site, r.task_id, r.source_id, r.status, r.items_parsed) for r in runs.collect())


def test_one_run_covers_every_site_and_a_replay_adds_nothing(spark, root, scratch):
    out = os.path.join(scratch, "all")
    runs = refresh.ingest_all_sources(spark, root, out)
    expected = []
    for site in ingest.KNOWN_SITES:
        alone = ingest.ingest_source_run(spark, root, site, out=os.path.join(scratch, site))
        expected += outcomes(alone.withColumn("site", F.lit(site)))
    assert outcomes(runs) == sorted(expected)
    tasks = read_table(spark, root, "captures").select(normalized_site().alias("site"), "task_id").where(F.col("site").isin(*ingest.KNOWN_SITES))
    assert runs.count() == runs.select("run_id").distinct().count() == tasks.distinct().count()
    written = {t: current_table(spark, root, t, out).count() for t in refresh.CONTENT_TABLES}
    again = refresh.ingest_all_sources(spark, root, out)
    assert [r[:4] for r in outcomes(again)] == [r[:4] for r in outcomes(runs)]
    assert written == {t: current_table(spark, root, t, out).count() for t in refresh.CONTENT_TABLES}


def test_a_failing_site_leaves_the_others_complete(spark, root, scratch, monkeypatch):
    def broken(*_):
        raise OSError("disk lost")

    whole = outcomes(refresh.ingest_all_sources(spark, root, os.path.join(scratch, "whole")))
    monkeypatch.setattr(operators, "quote_violations", broken)
    found = outcomes(refresh.ingest_all_sources(spark, root, os.path.join(scratch, "broken")))
    assert [r for r in found if r[0] != "quoteboard"] == [r for r in whole if r[0] != "quoteboard"]
    assert {(r[3], r[4]) for r in found if r[0] == "quoteboard"} == {("FAIL", 0)}
    assert [r[:3] for r in found] == [r[:3] for r in whole]


def test_a_site_without_a_source_writes_nothing_and_fails(spark, root, scratch):
    own = os.path.join(scratch, "root")
    for name in ("captures", "news", "runs", "run_events"):
        read_table(spark, root, name).write.parquet(os.path.join(own, f"{name}.parquet"))
    runs = refresh.ingest_all_sources(spark, own, os.path.join(scratch, "out"))
    assert {(r[2], r[3], r[4]) for r in outcomes(runs)} == {(None, "FAIL", 0)}
    assert current_table(spark, own, "quotes", os.path.join(scratch, "out")).count() == 0


def test_dashboard_shows_the_tables_after_the_ingest(spark, root, scratch):
    out = os.path.join(scratch, "out")
    board = {r.source_id: r for r in refresh.refresh_dashboard(spark, root, out).collect()}
    stored = dict(sql_rows(root, """
        SELECT s.id, (SELECT count(*) FROM quotes WHERE source_id = s.id) + (SELECT count(*) FROM news WHERE source_id = s.id)
                     + (SELECT count(*) FROM dividends WHERE source_id = s.id) FROM sources s"""))
    assert {i: r.rows_total - r.rows_added for i, r in board.items()} == stored
    everything = [current_table(spark, root, t, out) for t in refresh.CONTENT_TABLES]
    assert sum(r.rows_total for r in board.values()) == sum(t.count() for t in everything)
    events = spark.read.parquet(os.path.join(out, "run_events")).where("status <> 'STARTED'").select("source_id", "task_id", "status")
    newest = read_table(spark, root, "captures").groupBy("task_id").agg(F.max("fetched_at").alias("at")).join(events, "task_id")
    last = {}
    for run in sorted(newest.collect(), key=lambda r: (r["at"], r.task_id)):
        last[run.source_id] = run.status
    assert last and {i: board[i].status for i in last} == last
    assert next(r for r in board.values() if r.name == "Legacy feed").status == "NO_RUNS"


def test_health_counts_pages_and_records_of_the_extraction_jobs(spark, root):
    captures = read_table(spark, root, "captures")
    found = refresh.extraction_health(spark, root).groupBy("site").agg(*(F.sum(c).alias(c) for c in ("pages", "empty_pages", "records", "damaged_records")))
    found = {r.site: r for r in found.collect()}
    quotes = extract.extract_quote_rows(captures)
    damaged = quotes.join(normalize.clean_quote_numbers(quotes).select("page_id", "row_pos", F.col("price").alias("number")), ["page_id", "row_pos"])
    damaged = damaged.where("ticker IN ('', 'No information!') OR number = 0")
    pages = usable_pages(captures, "quoteboard").count()
    board = found["quoteboard"]
    assert (board.pages, board.records, board.damaged_records) == (pages, quotes.count(), damaged.count())
    assert board.empty_pages == pages - quotes.select("page_id").distinct().count()
    news = extract.article_frontier(captures).count() + extract.article_records(captures).where("title <> ''").count()
    assert found["newsline"].records == news and found["divtable"].records == extract.extract_dividend_rows(captures).count()


def test_sources_of_a_stream_keep_their_first_id(spark, root, scratch):
    captures, out = os.path.join(scratch, "captures"), os.path.join(scratch, "out")

    def run(progress):
        sources_stream.stream_register_sources(spark, captures, root, out, os.path.join(scratch, progress), max_files=1)
        return rows_of(spark.read.parquet(os.path.join(out, "sources")).select("url", "id", "name"))

    pages = read_table(spark, root, "captures")
    pages.where("page_id % 2 = 0").write.parquet(captures)
    first = run("progress")
    more = pages.limit(2).withColumn("url", F.lit("HTTP://New.example?x")).unionByName(pages.limit(1).withColumn("url", F.lit("http:///empty")))
    pages.unionByName(more).write.mode("append").parquet(captures)
    second = run("progress")
    assert second == run("progress") == run("progress-lost")
    assert set(first) <= set(second) and len({r[1] for r in second}) == len(second)
    expected = {(r.url, r.name) for r in ingest.register_sources(spark, root).collect()}
    assert {(r[0], r[2]) for r in second} == expected | {("https://new.example?x/", "new.example?x")}


def test_backlog_lists_linked_articles_that_no_ingest_stores(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    captures = read_table(spark, root, "captures")
    pages = {r.page_id: r for r in captures.select("page_id", "url", "fetched_at", "status_code", F.length("html").alias("size")).collect()}
    stored = {r.url.split("?")[0] for t in (read_table(spark, root, "news"), ingest.ingest_news(spark, root)) for r in t.select("url").collect() if r.url}
    links, articles = {}, {}
    for r in extract.article_links(captures).collect():
        links.setdefault(r.key, set()).add(r.page_id)
    for r in extract.extract_titles(captures).collect():
        page = pages[r.page_id]
        articles.setdefault(page.url.split("?")[0], []).append((page.status_code == 200 and bool(page["size"]), r.title != ""))
    want = []
    for key in links.keys() - stored:
        found = articles.get(key, [])
        state = "never fetched" if not found else "fetch failed" if not any(a for a, _ in found) else "left out" if any(t for _, t in found) else "no title"
        seen = [pages[p].fetched_at for p in links[key]]
        want.append((key, state, len(seen), min(seen), max(seen)))
    got = sorted(tuple(r) for r in refresh.crawl_backlog(spark, root).collect())
    assert got == sorted(want) and len({r[1] for r in got}) > 1


def test_the_dashboard_is_shown_when_every_site_fails(spark, root, scratch, monkeypatch):
    def broken(*_):
        raise OSError("disk lost")

    monkeypatch.setattr(ingest, "append_new_pages", broken)
    board = refresh.refresh_dashboard(spark, root, scratch).collect()
    assert len(board) == read_table(spark, root, "sources").count()
    assert {r.rows_added for r in board} == {0} and "FAIL" in {r.status for r in board}
