"""Price series and run-log folding on small hand-made rows, plus partition independence."""

import datetime
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketmill import schemas
from marketmill.operators import runs as run_ops
from marketmill.operators import series

T0 = datetime.datetime(2026, 1, 10, 12, 0, 0)


def quotes(spark, rows):
    """rows: (id, ticker, hours after T0, price or None)."""
    data = [
        (i, 2, "n", t, None if p is None else decimal.Decimal(str(p)), *([None] * 8),
         None if h is None else T0 + datetime.timedelta(hours=h))
        for i, t, h, p in rows
    ]
    return spark.createDataFrame(data, schemas.QUOTES)


def by_ticker(df):
    return {r["ticker"]: r.asDict() for r in df.collect()}


def test_price_change_edges(spark):
    rows = [
        (1, "ONE", 0, 10.0),
        (2, "EXACT", 0, 50.0), (3, "EXACT", 24, 55.0),
        (4, "SHORT", 0, 0.0), (5, "SHORT", 5, 3.0),
        (6, "TIE", 0, 20.0), (7, "TIE", 30, 21.0), (8, "TIE", 30, 22.0),
        (9, "LATE", 48, 40.0), (10, "LATE", 1, 30.0), (11, "LATE", 23, 35.0), (12, "LATE", 25, None),
        (13, None, 3, 1.0),
    ]
    got = by_ticker(series.price_change_24h(quotes(spark, rows)))
    assert set(got) == {"ONE", "EXACT", "SHORT", "TIE", "LATE"}
    assert got["ONE"]["delta_rub"] == 0 and not got["ONE"]["has_24h"] and got["ONE"]["delta_pct"] == 0
    assert got["EXACT"]["base_price"] == 50.0 and got["EXACT"]["has_24h"]
    assert got["SHORT"]["base_price"] == 0.0 and got["SHORT"]["delta_pct"] is None and not got["SHORT"]["has_24h"]
    assert got["TIE"]["current_price"] == 22.0 and got["TIE"]["base_price"] == 20.0
    assert got["LATE"]["current_price"] == 40.0 and got["LATE"]["base_price"] == 35.0


def test_price_as_of(spark):
    rows = [(1, "A", 0, 1.0), (2, "A", 10, 2.0), (3, "B", 20, 3.0), (4, "B", 30, 4.0)]
    got = by_ticker(series.price_as_of(quotes(spark, rows), T0 + datetime.timedelta(hours=10)))
    assert got["A"]["price"] == 2.0 and got["A"]["found"]
    assert got["B"]["price"] == 3.0 and not got["B"]["found"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["H", "H", "H", "a", "b"]), st.integers(0, 50)), min_size=1, max_size=60),
       st.integers(1, 7))
def test_numbering_does_not_depend_on_partitioning(spark, points, parts):
    rows = [(i + 1, t, h, float(h)) for i, (t, h) in enumerate(points)]
    df = series.price_points(quotes(spark, rows).repartition(parts))
    numbered = series.number_within_groups(df, ["ticker"], ["parsed_at", "id"])
    got = {r["id"]: r["seq"] for r in numbered.collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    want, last, n = {}, None, 0
    for i, t, _, _ in ordered:
        n = n + 1 if t == last else 1
        last = t
        want[i] = n
    assert got == want


def events(spark, rows):
    """rows: (id, status, minutes after T0, items) → run events of source 2."""
    data = [(i, 2, f"task-{i}", s, T0 + datetime.timedelta(minutes=m, seconds=0.5), None, None, n) for i, s, m, n in rows]
    return spark.createDataFrame(data, schemas.RUN_EVENTS)


def test_fold_runs(spark):
    ev = events(spark, [
        (1, "STARTED", 0, 0), (1, "STARTED", 0, 0), (1, "SUCCESS", 2, 7), (1, "FAIL", 1, 0),
        (2, "STARTED", 5, 0),
        (3, "SUCCESS", 9, 3),
    ])
    got = {r["id"]: r for r in run_ops.fold_runs(ev).collect()}
    assert set(got) == {1, 2}
    assert got[1]["status"] == "SUCCESS" and got[1]["items_parsed"] == 7 and got[1]["duration_seconds"] == 120
    assert got[2]["status"] == "STARTED" and got[2]["items_parsed"] == 0 and got[2]["finished_at"] is None
    assert [r["id"] for r in run_ops.orphan_finishes(ev).collect()] == [3]


def test_upsert_runs_is_idempotent(spark):
    stored = spark.createDataFrame(
        [(1, 2, "task-1", "STARTED", None, None, 0, None, None, None),
         (5, 2, "task-5", "SUCCESS", None, None, 4, T0, T0, 0)], schemas.RUNS)
    ev = events(spark, [(1, "FAIL", 3, 0), (2, "STARTED", 1, 0), (9, "SUCCESS", 1, 1)])
    once = run_ops.upsert_runs(stored, ev)
    twice = run_ops.upsert_runs(once, ev)
    got = {r["id"]: r for r in once.collect()}
    assert set(got) == {1, 2, 5}
    assert got[1]["status"] == "FAIL" and got[1]["duration_seconds"] is None
    assert got[5]["status"] == "SUCCESS"
    assert sorted(once.collect()) == sorted(twice.collect())
    assert [r["id"] for r in run_ops.orphan_finishes(ev, stored).collect()] == [9]
    assert once.where(F.col("id") == 9).count() == 0


@settings(max_examples=4, deadline=None)
@given(st.integers(1, 9), st.integers(0, 1000))
def test_price_results_do_not_depend_on_partitioning(spark, sf01, parts, seed):
    from marketmill.operators import views
    from marketmill.sources.tables import read_table

    quotes = read_table(spark, sf01, "quotes")
    shuffled = quotes.repartition(parts, F.rand(seed))
    for job in (series.price_change_24h, views.latest_quote_per_ticker,
                lambda q: series.price_as_of(q, T0)):
        assert sorted(job(quotes).collect()) == sorted(job(shuffled).collect())
