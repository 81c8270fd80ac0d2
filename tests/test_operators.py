"""The closed-form replays against applying the same batches one at a time.

Inputs are small random tables the test builds, with NULL keys, NULL
values, repeated keys within a batch, deletes and updates.
"""

import datetime as dt
import random
from collections import Counter

import pytest

from landfall.operators import cdc_merge, scd2
from landfall.plans import orders as od

T0 = dt.datetime(2026, 6, 1)
CHANGE_SCHEMA = "batch_minute timestamp_ntz, k bigint, a string, b bigint, action string, is_update boolean, p bigint"
ROWS_SCHEMA = "batch_minute timestamp_ntz, k bigint, s string, n bigint, x string, ts timestamp_ntz"


def _changes(seed, n_batches=6, n_rows=60):
    rnd = random.Random(seed)
    out = []
    for i in range(n_rows):
        b = T0 + dt.timedelta(minutes=rnd.randrange(n_batches))
        k = rnd.choice([None, 1, 2, 3, 4])
        action, upd = rnd.choice([("INSERT", False), ("INSERT", True), ("DELETE", True), ("DELETE", False)])
        out.append((b, k, rnd.choice(["u", "v", None]), rnd.choice([1, 2, None]), action, upd, i))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_merge_replay_equals_batch_by_batch(spark, seed):
    rows = _changes(seed)
    changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    got = Counter(tuple(r) for r in cdc_merge.replay(changes, ["k"], ["a", "b"], ["p"]).collect())
    table = spark.createDataFrame([], "k bigint, a string, b bigint")
    for b in sorted({r[0] for r in rows}):
        batch = spark.createDataFrame([r for r in rows if r[0] == b], CHANGE_SCHEMA)
        table = spark.createDataFrame(cdc_merge.merge_batch(table, batch, ["k"], ["a", "b"], ["p"]).collect(), "k bigint, a string, b bigint")
    assert got == Counter(tuple(r) for r in table.collect())


@pytest.mark.parametrize("seed", range(6))
def test_row_counts_follow_each_batch(spark, seed):
    rows = _changes(seed)
    changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    counts = {r["batch_minute"]: r["rows_after"] for r in cdc_merge.row_counts_by_batch(changes, ["k"], ["a", "b"], ["p"]).collect()}
    table = spark.createDataFrame([], "k bigint, a string, b bigint")
    for b in sorted({r[0] for r in rows}):
        batch = spark.createDataFrame([r for r in rows if r[0] == b], CHANGE_SCHEMA)
        table = spark.createDataFrame(cdc_merge.merge_batch(table, batch, ["k"], ["a", "b"], ["p"]).collect(), "k bigint, a string, b bigint")
        assert counts[b] == table.count()


def _scd_rows(seed, n_batches=7, n_rows=40):
    rnd = random.Random(100 + seed)
    out = []
    for _ in range(n_rows):
        b = T0 + dt.timedelta(minutes=rnd.randrange(n_batches))
        ts = rnd.choice([None, b - dt.timedelta(minutes=rnd.randrange(30))])
        out.append((b, rnd.choice([None, 1, 2, 3]), rnd.choice(["A", "B", None]), rnd.choice([10, 20, None]), rnd.choice(["p", "q"]), ts))
    return out


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("seed", range(5))
def test_scd2_replay_equals_batch_by_batch(spark, seed, null_safe):
    rows = _scd_rows(seed)
    df = spark.createDataFrame(rows, ROWS_SCHEMA)
    cols = ["k", "s", "n", "x"]
    got = scd2.replay(df, "k", ["s", "n"], "batch_minute", "ts", close_time="ts", null_safe=null_safe)
    got = Counter(tuple(r) for r in got.select(*cols, "valid_from", "valid_to", "is_current").collect())
    dim_schema = "k bigint, s string, n bigint, x string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    dim = spark.createDataFrame([], dim_schema)
    for b in sorted({r[0] for r in rows}):
        batch = spark.createDataFrame([r for r in rows if r[0] == b], ROWS_SCHEMA).select(*cols, "ts")
        nxt, _ = scd2.apply_batch(dim, batch, "k", ["s", "n"], "ts", close_time="ts", null_safe=null_safe)
        dim = spark.createDataFrame(nxt.collect(), dim_schema)
    assert got == Counter(tuple(r) for r in dim.collect())


def test_scd2_batch_time_closing(spark):
    rows = [
        (T0, 1, "A", 1, "p", T0),
        (T0 + dt.timedelta(minutes=1), 1, "A", 1, "p", T0),
        (T0 + dt.timedelta(minutes=2), 1, "B", 1, "p", T0),
        (T0 + dt.timedelta(minutes=2), 1, "C", 1, "p", T0),
    ]
    df = spark.createDataFrame(rows, ROWS_SCHEMA)
    v = scd2.replay(df, "k", ["s"], "batch_minute", "batch_minute")
    got = sorted((r["s"], r["valid_from"], r["valid_to"], r["is_current"]) for r in v.collect())
    t2 = T0 + dt.timedelta(minutes=2)
    assert got == [("A", T0, t2, False), ("B", t2, None, True), ("C", t2, None, True)]


def test_integrity_report_counts_overlaps_without_pairs(spark):
    schema = "k bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    d = lambda h: T0 + dt.timedelta(hours=h)
    dim = spark.createDataFrame(
        [(1, d(0), d(2), False), (1, d(1), None, True), (1, d(3), None, True), (2, d(0), d(1), False), (2, d(1), None, True),
         (3, d(5), d(4), False), (None, d(0), None, True), (4, d(0), None, False)],
        schema,
    )
    got = {r["check"]: r["violations"] for r in scd2.integrity_report(dim, "k").collect()}
    assert got == {"multi_current": 1, "overlap": 1, "reversed": 1, "closed_open": 1, "null_key": 1}


def test_stored_documents_are_not_parsed_again(spark):
    # Documents made up for this test: odd numbers, a missing customer, and items that aren't objects or no array.
    texts = [
        '{"order_id":"7","order_date":"2026-06-01T10:00:00","status":"PENDING","customer":{"customer_id":2.5,"email":""},"items":[{"item_id":1,"qty":"2","unit_price":10.005},5,null]}',
        '{"order_id":8,"status":"PENDING","customer":3,"items":{"item_id":1}}',
        "5",
    ]
    rows = spark.createDataFrame([(T0, "f", i, "INSERT", False, t, T0) for i, t in enumerate(texts)],
        "batch_minute timestamp_ntz, source_file string, line_no int, action string, is_update boolean, raw_json string, arrived_at timestamp_ntz")
    stored = od.read_documents(rows)
    for build in (od.clean_orders, od.clean_customers, od.clean_items):
        table = build(stored)
        assert "parseJson" not in table._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(table.collect(), key=str) == sorted(build(rows).collect(), key=str)
    assert [tuple(map(str, r)) for r in od.clean_items(stored).collect()] == [("7", "1", "None", "2", "10.01")]
