"""Audits over the smallest stage tables, against the plain-Python model."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from landfall.functions import json_values as jv
from landfall.operators import json_profile
from landfall.plans import audits
from landfall.plans import queries as q
from tests import brute


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def model(small):
    return brute.clean_tables(small)


def visit(value, path, found):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    found[path, kinds.get(type(value), "number")] += 1
    for name, v in value.items() if isinstance(value, dict) else ():
        visit(v, f"{path}.{name}", found)
    for v in value if isinstance(value, list) else ():
        visit(v, f"{path}[]", found)


def test_field_profile_visits_every_value(spark, small):
    files, lines, _ = brute.load(small)
    want = defaultdict(lambda: [0, 0, dt.datetime.max, dt.datetime.min])
    for feed in ("orders", "accounts"):
        for _, _, text, arrived in brute.landed(files, lines, feed):
            found = Counter()
            visit(brute.parse(text), "$", found)
            for (path, kind), n in found.items():
                w = want[feed, path, kind]
                want[feed, path, kind] = [w[0] + 1, w[1] + n, min(w[2], arrived), max(w[3], arrived)]
    assert rows(audits.document_field_profile(spark, small)) == Counter((*k, *w) for k, w in want.items())


def test_field_profile_of_deep_and_odd_documents(spark):
    # Made-up documents: one nested deeper than a pass goes, and two ways to the same path.
    texts = ['{"a":' * 11 + "[1,null,[]]" + "}" * 11, '{"a.b":1,"a":{"b":2,"B":"x"}}', '"text"', "[]", "{}", "[true,1.5,1e400]"]
    docs = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "feed string, at int, text string").withColumn("doc", jv.parse(F.col("text")))
    found = {tuple(r)[1:5] for r in json_profile.profile_fields(docs, "feed", "at").collect()}
    assert {("$" + ".a" * 11 + "[]", "array", 1, 1), ("$" + ".a" * 11 + "[]", "null", 1, 1), ("$.a.b", "number", 1, 2), ("$.a.B", "string", 1, 1)} <= found
    assert json_profile.profile_fields(docs.limit(0), "feed", "at").count() == 0


def test_drift_and_resolution_match_the_model(spark, small, model):
    # The raw table after all edits, loaded again as one batch.
    last = {}
    for b, path, line_no, action, upd, raw, arrived in sorted(model["changes"], key=lambda c: (c[0], c[3] == "INSERT")):
        last[path, line_no] = raw if action == "INSERT" else None
    values = [brute.order_values(raw) for raw in last.values() if raw is not None]
    reload = {
        "orders": [tuple(v[c] for c in brute.COLUMNS["orders"]) for v in values if None not in (v["order_id"], v["customer_id"]) and v["status"] in brute.VALID],
        "customers": list({tuple(v[c] for c in brute.COLUMNS["customers"]) for v in values if None not in (v["customer_id"], v["email"])}),
        "order_items": [
            (v["order_id"], *(e[c] for c in brute.COLUMNS["order_items"][1:]))
            for v in values for e in map(brute.item_values, v["items"] or []) if None not in (e["qty"], e["unit_price"]) and e["qty"] > 0 and e["unit_price"] >= 0
        ],
    }
    want = Counter()
    for name, clean in (("orders", "orders"), ("customers", "customers"), ("order_items", "items")):
        n = 2 if name == "order_items" else 1
        sides = defaultdict(lambda: ([], []))
        for side, table in enumerate((model[clean].elements(), reload[name])):
            for row in table:
                sides[row[:n]][side].append(row)
        for key, (c, r) in sides.items():
            if set(c) != set(r):
                want[name, key[0], key[1] if n == 2 else None, "missing" if not c else "stale" if not r else "changed", len(c), len(r)] += 1
    assert len(want) > 3
    assert rows(audits.clean_tables_drift(spark, small)) == want

    rejects = defaultdict(list)
    for b, path, line_no, item, source, error in model["rejects"]:
        if source == "ORDERS_CUSTOMERS":
            rejects[path, line_no].append((b, error))
    clean = {r[0] for r in model["orders"]}
    want = Counter()
    for (path, line_no), found in rejects.items():
        found.sort()
        own = [c for c in model["changes"] if c[1:3] == (path, line_no)]
        text = next(c[5] for c in own if c[0] == found[-1][0] and c[3] == "INSERT")
        later = sorted((c[0], c[4]) for c in own if c[0] > found[-1][0])
        outcome = ("fixed" if later[0][1] else "deleted") if later else "open"
        order_id = brute.order_values(text)["order_id"]
        want[path, line_no, order_id, len(found), found[0][0], found[-1][0], found[-1][1], outcome, later[0][0] if later else None, order_id is not None and order_id in clean] += 1
    assert rows(audits.dead_letter_resolution(spark, small)) == want


def test_erasure_removes_one_customer_everywhere(spark, small, model, tmp_path):
    tables, changes = audits.stored_tables(spark, small)
    sizes = {name: table.count() for name, table in tables.items()}
    counts = {r[0]: r[1:] for r in audits.erase_customer(tables, changes, 1, str(tmp_path / "a")).collect()}
    assert {name: removed + kept for name, (removed, kept) in counts.items()} == sizes
    documents = [(c, brute.order_values(c[5])) for c in model["changes"]]
    orders = {v["order_id"] for _, v in documents if v["customer_id"] == 1} - {None}
    own = {c[:3] for c, v in documents if v["customer_id"] == 1}
    assert counts["orders"][0] == sum(n for r, n in model["orders"].items() if r[3] == 1) > 0
    assert counts["order_items"][0] == sum(n for r, n in model["items"].items() if r[0] in orders) > 0
    assert counts["rejected_records"][0] == sum(n for r, n in model["rejects"].items() if r[:3] in own)
    left = {name: spark.read.parquet(str(tmp_path / "a" / name)) for name in tables}
    assert {name: table.count() for name, table in left.items()} == {name: kept for name, (_, kept) in counts.items()}
    again = audits.erase_customer(left, changes, 1, str(tmp_path / "b")).collect()
    assert all(r["removed"] == 0 for r in again)


def test_newest_document_of_each_batch_and_daily_balances(spark, small, model):
    newest = {}
    for row in model["rows"]["orders"]:
        b, action, _, pos, v = row
        key = (b, v["order_id"]) if action == "INSERT" else (b, v["order_id"], pos, row[2])
        if key not in newest or newest[key][3] < pos:
            newest[key] = row
    columns = brute.COLUMNS["orders"]
    want = brute.merge(newest.values(), brute.KEY_OF["orders"], lambda v: tuple(v[c] for c in columns))
    assert rows(q.orders_scd2_dedupe_by_key(spark, small)) == want

    found = rows(q.account_balance_history(spark, small))
    want = Counter()
    versions = [r for r in q.accounts_scd2_dimension(spark, small).collect() if r["account_id"] is not None and r["valid_from"] is not None]
    for day in (dt.datetime(2026, 6, 1) + dt.timedelta(n) for n in range(28)):
        of = defaultdict(list)
        for r in versions:
            if r["valid_from"] <= day and (r["valid_to"] is None or r["valid_to"] > day):
                of[r["account_id"]].append(((r["valid_from"], r["valid_to"] or dt.datetime.max, r["balance"] is not None, r["balance"] or 0), r["balance"]))
        for account, own in of.items():
            want[day.date(), account, max(own, key=lambda x: x[0])[1], len(own)] += 1
    assert found == want


def test_only_deep_documents_are_stored_while_fields_are_counted(spark, monkeypatch):
    stored = []
    keep = json_profile.checkpoint_state
    monkeypatch.setattr(json_profile, "checkpoint_state", lambda *a: stored.append(keep(*a)) or stored[-1])
    texts = ['{"a": [1, 2]}'] * 9 + ['{"a": {"b": {"c": {"d": {"e": 1}}}}}']
    rows = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "feed string, at int, text string")
    found = json_profile.profile_fields(rows.selectExpr("feed", "at", "parse_json(text) AS doc"), "feed", "at")
    docs = {(r["path"], r["type"]): (r["docs"], r["occurrences"]) for r in found.collect()}
    assert docs["$", "object"] == (10, 10) and docs["$.a[]", "number"] == (9, 18) and docs["$.a.b.c.d.e", "number"] == (1, 1)
    assert [s.count() for s in stored] == [1, 0]
