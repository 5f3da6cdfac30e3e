"""Ingest: page batches are all-or-nothing, replays append nothing, runs are recorded."""

import os
import uuid

from pyspark.sql import functions as F

from marketmill.plans import api, ingest, prices
from marketmill.sources.tables import read_table, usable_pages


def test_quote_ingest_matches_staging_and_replays_to_nothing(spark, sf01, scratch):
    first = ingest.run_ingest(spark, sf01, "QuoteBoard", scratch)
    rows = first.appended.collect()
    assert rows, "the quote boards should give rows"
    stored_max = read_table(spark, sf01, "quotes").agg(F.max("id")).first()[0]
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > stored_max
    rejected_pages = {r["page_id"] for r in first.rejected.collect()}
    assert rejected_pages.isdisjoint({r["page_id"] for r in rows})
    violations = ingest.validate_quote_batch(spark, sf01)
    assert {r["page_id"] for r in violations.collect()} == rejected_pages
    replay = ingest.run_ingest(spark, sf01, "quoteboard ", scratch)
    assert replay.appended.count() == 0
    stored = spark.read.parquet(os.path.join(scratch, "quotes"))
    assert stored.count() == len(rows)


def test_runs_are_recorded_per_task(spark, sf01, scratch):
    runs = ingest.ingest_source_run(spark, sf01, " DivTable", out=scratch).collect()
    captures = read_table(spark, sf01, "captures")
    tasks = captures.where(F.lower(F.trim("site")) == "divtable").select("task_id").distinct().count()
    assert len(runs) == tasks
    written = spark.read.parquet(os.path.join(scratch, "dividends"))
    assert sum(r["items_parsed"] for r in runs) == written.count()
    assert all(r["status"] in ("SUCCESS", "FAIL") for r in runs)
    events = spark.read.parquet(os.path.join(scratch, "run_events"))
    assert events.where(F.col("status") == "STARTED").count() == tasks
    assert events.where(F.col("status") != "STARTED").count() == tasks


def test_unknown_source_is_rejected_before_any_work(spark, sf01, scratch):
    import pytest

    with pytest.raises(ValueError):
        ingest.ingest_source_run(spark, sf01, "mirror", out=scratch)
    assert not os.path.exists(os.path.join(scratch, "run_events"))


def test_news_insert_only_new_urls(spark, sf01, scratch):
    first = ingest.ingest_news(spark, sf01, out=scratch).collect()
    urls = [r["url"] for r in first]
    assert len(urls) == len(set(urls))
    stored = {r["url"] for r in read_table(spark, sf01, "news").select("url").collect()}
    assert stored.isdisjoint(urls)
    assert all(r["title"] for r in first)
    assert ingest.ingest_news(spark, sf01, out=scratch).count() == 0


def test_news_ingest_parses_each_page_at_most_once(spark, sf01, scratch, monkeypatch):
    from marketmill.operators import extract

    parsed = os.path.join(scratch, "parsed")
    os.makedirs(parsed)

    def noting(find):
        def found(html):
            open(os.path.join(parsed, uuid.uuid4().hex), "w").close()
            return find(html)
        return found

    monkeypatch.setattr(extract, "_find_link_list", noting(extract._find_link_list))
    monkeypatch.setattr(extract, "_find_article", noting(extract._find_article))
    assert ingest.ingest_news(spark, sf01, out=os.path.join(scratch, "out")).count()
    pages = usable_pages(read_table(spark, sf01, "captures"), extract.NEWS_SITE).count()
    assert 0 < len(os.listdir(parsed)) <= pages


def test_views_show_what_ingests_added(spark, sf01, scratch):
    quotes = ingest.run_ingest(spark, sf01, "QuoteBoard", scratch)
    news = ingest.ingest_news(spark, sf01, out=scratch)
    added = quotes.appended.count()
    before, after = (api.table_stats(spark, sf01, out=out).first() for out in (None, scratch))
    assert after["quotes_total"] == before["quotes_total"] + added
    assert after["news_total"] == before["news_total"] + news.count()
    shown = {r["id"] for r in api.latest_quotes(spark, sf01, limit=10**6, out=scratch).collect()}
    assert {r["id"] for r in quotes.appended.collect()} <= shown
    runs = {(r["task_id"], r["status"]) for r in quotes.runs.collect()}
    logged = api.run_log(spark, sf01, limit=10**6, out=scratch)
    assert runs <= {(r["task_id"], r["status"]) for r in logged.collect()}
    source = quotes.runs.first()["source_id"]
    status = {r["source_id"]: r["started_at"] for r in api.source_status(spark, sf01, out=scratch).collect()}
    assert status[source] == max(r["started_at"] for r in quotes.runs.collect())
    prices_now = {r["ticker"] for r in prices.price_change_24h(spark, sf01, out=scratch).collect()}
    assert {r["ticker"] for r in quotes.appended.where("last_price_rub IS NOT NULL").collect()} <= prices_now


def test_register_sources_is_idempotent(spark, sf01, scratch):
    added = ingest.register_sources(spark, sf01, out=scratch).collect()
    known = {r["url"] for r in read_table(spark, sf01, "sources").collect()}
    assert added and all(r["url"] not in known and r["url"].endswith("/") for r in added)
    assert ingest.register_sources(spark, sf01, out=scratch).count() == 0


def test_export_news_json_reads_back(spark, sf01, scratch):
    import json

    out = os.path.join(scratch, "json")
    records = ingest.export_news_json(spark, sf01, out=out)
    news = {r["id"]: r for r in read_table(spark, sf01, "news").collect()}
    for row in records.collect():
        obj = json.loads(row["json"])
        assert set(obj) == {"id", "source_id", "title", "url", "text", "parsed_at"}
        stored = news[row["id"]]
        assert obj["title"] == stored["title"] and obj["text"] == stored["text"]
        if stored["parsed_at"] is not None:
            assert obj["parsed_at"] == stored["parsed_at"].isoformat(timespec="microseconds")
        if stored["title"] and any(ord(ch) > 127 for ch in stored["title"]):
            assert "\\u" not in row["json"]
    assert spark.read.text(out).count() == len(news)


def test_price_change_from_captures_adds_new_points(spark, sf01):
    from marketmill.operators.series import price_change_24h

    combined = {r["ticker"]: r for r in ingest.price_change_from_captures(spark, sf01).collect()}
    stored = {r["ticker"]: r for r in price_change_24h(read_table(spark, sf01, "quotes")).collect()}
    assert set(stored) <= set(combined)


def test_price_change_from_captures_equals_sql_over_combined_series(spark, sf01, scratch):
    import duckdb

    from tests.helpers import rows_of

    appended = ingest.run_ingest(spark, sf01, "quoteboard", scratch).appended
    new_rows = os.path.join(scratch, "new_rows.parquet")
    appended.select("page_id", "row_pos", "ticker", "last_price_rub", "parsed_at").write.parquet(new_rows)
    con = duckdb.connect()
    want = con.execute(f"""
        WITH pts AS (
          SELECT ticker, parsed_at, 0 AS src, id AS a, 0 AS b, CAST(last_price_rub AS DOUBLE) AS price
          FROM read_parquet('{sf01}/quotes.parquet')
          WHERE ticker IS NOT NULL AND parsed_at IS NOT NULL AND last_price_rub IS NOT NULL
          UNION ALL
          SELECT ticker, parsed_at, 1, page_id, row_pos, CAST(last_price_rub AS DOUBLE)
          FROM read_parquet('{new_rows}/*.parquet')
          WHERE ticker IS NOT NULL AND parsed_at IS NOT NULL AND last_price_rub IS NOT NULL),
        cur AS (SELECT ticker, arg_max(price, (parsed_at, src, a, b)) AS price, max(parsed_at) AS last_at
                FROM pts GROUP BY ticker),
        base AS (SELECT p.ticker, arg_max(p.price, (p.parsed_at, p.src, p.a, p.b)) AS price
                 FROM pts p JOIN cur c USING (ticker) WHERE p.parsed_at <= c.last_at - INTERVAL 24 HOURS
                 GROUP BY p.ticker),
        first AS (SELECT ticker, arg_min(price, (parsed_at, src, a, b)) AS price FROM pts GROUP BY ticker)
        SELECT c.ticker, c.price, coalesce(b.price, f.price), b.ticker IS NOT NULL,
               c.price - coalesce(b.price, f.price),
               CASE WHEN coalesce(b.price, f.price) = 0 THEN NULL
                    ELSE (c.price - coalesce(b.price, f.price)) / coalesce(b.price, f.price) * 100 END
        FROM cur c JOIN first f USING (ticker) LEFT JOIN base b USING (ticker)""").fetchall()
    got = rows_of(ingest.price_change_from_captures(spark, sf01))
    norm = sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in want), key=lambda r: str(r))
    assert sorted(got, key=lambda r: str(r)) == norm


def test_later_ingest_continues_ids_above_earlier_appends(spark, sf01, scratch):
    root = os.path.join(scratch, "root")
    for name in ("sources", "quotes"):
        read_table(spark, sf01, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    captures = read_table(spark, sf01, "captures")
    middle = captures.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY page_id)")).first()[0]
    out = os.path.join(scratch, "out")
    captures.where(F.col("page_id") <= middle).write.parquet(os.path.join(root, "captures.parquet"))
    first = ingest.run_ingest(spark, root, "quoteboard", out).appended.collect()
    captures.where(F.col("page_id") > middle).write.mode("append").parquet(os.path.join(root, "captures.parquet"))
    second = ingest.run_ingest(spark, root, "quoteboard", out).appended.collect()
    assert first and second
    assert min(r["id"] for r in second) > max(r["id"] for r in first)
    assert {r["page_id"] for r in first}.isdisjoint({r["page_id"] for r in second})


def test_failed_task_is_recorded_and_raised(spark, sf01, scratch):
    import pytest

    with pytest.raises(ingest.IngestFailed) as failure:
        ingest.ingest_source_run(spark, sf01, "QuoteBoard", out=scratch, raise_on_failure=True)
    runs = failure.value.runs.collect()
    assert any(r["status"] == "FAIL" and r["error_code"] == "REJECTED" for r in runs)
    events = spark.read.parquet(os.path.join(scratch, "run_events"))
    assert events.where(F.col("status") == "FAIL").count() == sum(r["status"] == "FAIL" for r in runs)
    assert events.where(F.col("status") == "SUCCESS").count() == sum(r["status"] == "SUCCESS" for r in runs)
