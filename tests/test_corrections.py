"""Repairs and recalls over the smallest stage tables, against plain-Python versions."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from landfall.functions.json_damage import CUT_OFF, NOT_JSON, REPEATED_KEY, TRAILING_TEXT, examine
from landfall.operators import bitemporal
from landfall.plans import corrections
from landfall.plans.queries import ROOT
from landfall.sources import stage
from landfall.streaming import loads
from tests import brute


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def model(small):
    return brute.clean_tables(small)


def test_damage_of_every_cut_of_a_document():
    # Made-up text with every kind of token.
    text = '{"a":[1,-2.5e+3,"x\\"\\u00e9"],"id": 17 ,"b":{"id":3,"c":[]},"d":true,"e":null,"f":{}}'
    json.loads(text)
    known = text.index(" ,") + 2
    for n in range(1, len(text)):
        assert examine(text[:n], "id") == (CUT_OFF, "17" if n >= known else None), text[:n]
        # No token begins with this character.
        damage = examine(text[:n] + "\x01", "id")
        assert damage == (NOT_JSON, None), text[:n]
    assert examine(text + "}", "id") == (TRAILING_TEXT, "17")
    assert examine(text + text, "id") == (TRAILING_TEXT, "17")


@pytest.mark.parametrize("text, damage, value", [
    ('{"id":1,"a":2,"a":3}', REPEATED_KEY, "1"), ('{"id":1,"id":2}', REPEATED_KEY, None), ('{"i\\u0064":"5"}', REPEATED_KEY, '"5"'),
    ('{"id":1', CUT_OFF, None), ('{"id":{"id":2},', CUT_OFF, '{"id":2}'), ("tru", CUT_OFF, None), ("-", CUT_OFF, None), ("1.", CUT_OFF, None), ('[1.5e', CUT_OFF, None),
    ("1.x", TRAILING_TEXT, None), ("01", TRAILING_TEXT, None), ('[{"id":1}] x', TRAILING_TEXT, None), ("1,2]", TRAILING_TEXT, None),
    ('{"id":1,}', NOT_JSON, None), ("{'id':1}", NOT_JSON, None), ("[01]", NOT_JSON, None), ('{"id" 1}', NOT_JSON, None), ("id", NOT_JSON, None), ('["\t', NOT_JSON, None), ("[1 2", NOT_JSON, None),
])
def test_damage_of_odd_lines(text, damage, value):
    assert examine(text, "id") == (damage, value)


def test_every_skipped_line_is_kept_once(spark, small):
    files, lines, _ = brute.load(small)
    found = corrections.malformed_line_quarantine(spark, small).collect()
    status = stage.ingest_status(*(spark.read.parquet(f"{small}/{t}.parquet") for t in ("stage_files", "stage_lines")), ROOT)
    want = {(r["path"], r["feed"]): r["malformed"] for r in status.collect() if r["malformed"]}
    assert Counter((r["path"], r["feed"]) for r in found) == want and want
    for feed, member in corrections.RECORD_ID.items():
        there = {brute.bigint(doc.get(member)) for _, _, text, _ in brute.landed(files, lines, feed) if isinstance(doc := brute.parse(text), dict)}
        for r in found:
            if r["feed"] == feed:
                assert r["arrived"] == (None if r["record_id"] is None else r["record_id"] in there)


def test_quarantine_finds_records_that_arrived_elsewhere(spark):
    # Made-up lines, damaged on purpose.
    texts = ['{"order_id":"1"}', '{"order_id":1,"a"', '{"order_id":2,"a"', '{"order_id":"x"}}', " \t", '{"order_id":1.4,"a":1,"a":2}', "[1,", "a,b"]
    lines = spark.createDataFrame([("p", i, t) for i, t in enumerate(texts)], "path string, line_no int, line string")
    objects = lines.select("path", F.lit(dt.datetime(2026, 5, 1)).alias("last_modified")).distinct()
    found = {r["line_no"]: (r["damage"], r["record_id"], r["arrived"]) for r in corrections.quarantined(lines, objects, "orders").collect()}
    assert found == {
        1: (CUT_OFF, 1, True), 2: (CUT_OFF, 2, False), 3: (TRAILING_TEXT, None, None),
        5: (REPEATED_KEY, 1, True), 6: (CUT_OFF, None, None), 7: (NOT_JSON, None, None),
    }


def test_repaired_orders_load_once(spark, small, model):
    last = {}
    for b, path, line_no, action, upd, raw, arrived in sorted(model["changes"], key=lambda c: (c[0], c[3] == "INSERT")):
        last[path, line_no] = (raw, arrived) if action == "INSERT" else None
    known = {r[0] for r in model["orders"]}
    want, new = Counter(), Counter()
    for (path, line_no), raw in last.items():
        v = raw and brute.order_values(raw[0])
        if not v or None in (v["order_id"], v["customer_id"], v["email"], v["status"]) or v["status"] in brute.VALID:
            continue
        tidy = v["status"].strip(" ").upper()
        tidy = tidy if tidy in brute.VALID else None
        outcome = "unrepairable" if tidy is None else "known" if v["order_id"] in known else "loaded"
        want[path, line_no, v["order_id"], v["status"], tidy, outcome] += 1
        if outcome == "loaded":
            new[v["order_id"], v["order_date"], tidy, v["customer_id"]] += 1
    assert rows(corrections.dead_letter_replay(spark, small)) == want and new

    raw = spark.createDataFrame([(*k, *v) for k, v in last.items() if v], "source_file string, line_no int, raw_json string, arrived_at timestamp_ntz")
    clean = spark.createDataFrame(list(model["orders"].elements()), "order_id long, order_date timestamp_ntz, status string, customer_id long")
    _, merged = corrections.repair_statuses(raw, clean)
    assert rows(merged) == model["orders"] + new
    again, same = corrections.repair_statuses(raw, merged)
    assert again.filter("outcome = 'loaded'").isEmpty() and rows(same) == rows(merged)


def test_recall_gives_the_tables_without_the_delivery(spark, small, model, tmp_path):
    lines, edits = (pd.read_parquet(f"{small}/{t}.parquet") for t in ("stage_lines", "raw_edits"))
    files = spark.read.parquet(f"{small}/stage_files.parquet")
    bad = stage.feed_files(files, ROOT, "orders").filter("last_modified >= '2026-05-21' AND last_modified < '2026-06-04'")
    gone = {r["path"] for r in bad.collect()}
    assert gone
    table = pd.read_parquet(f"{small}/stage_files.parquet")
    table[~table["path"].isin(gone)].to_parquet(tmp_path / "stage_files.parquet")
    lines[~lines["path"].isin(gone)].to_parquet(tmp_path / "stage_lines.parquet")
    edits[~edits["path"].isin(gone)].to_parquet(tmp_path / "raw_edits.parquet")
    after = brute.clean_tables(str(tmp_path))
    want = Counter()
    for name, part in (("orders", "orders"), ("customers", "customers"), ("order_items", "items")):
        n = 2 if name == "order_items" else 1
        sides = defaultdict(lambda: (Counter(), Counter()))
        for side, found in enumerate((model[part], after[part])):
            for row, times in found.items():
                sides[row[:n]][side][row] += times
        for key, (a, b) in sides.items():
            if a != b:
                change = "removed" if not b else "added" if not a else "changed"
                want[name, key[0], key[1] if n == 2 else None, change, a.total(), b.total()] += 1
    assert rows(corrections.faulty_delivery_recall(spark, small)) == want and want
    assert corrections.faulty_delivery_recall(spark, small, bad_to="2026-05-21 00:00:00").isEmpty()


def test_withdrawn_objects_stay_out(spark, tmp_path):
    base, at = str(tmp_path), dt.datetime(2026, 5, 1)
    files = spark.createDataFrame([(f"s3://x/orders/{n}.json", at) for n in "abc"], "path string, last_modified timestamp_ntz")
    lines = files.select("path", F.lit(1).alias("line_no"), F.lit('{"order_id":1}').alias("line"))
    first = files.filter("path NOT LIKE '%c.json'")
    assert loads.backfill(first, lines, "s3://x/", "orders", "2026-06-01", base) == 2
    loads.withdraw(files.filter("path NOT LIKE '%a.json'"), base, "orders")
    assert loads.backfill(files, lines, "s3://x/", "orders", "2026-06-01", base) == 0
    assert [r["source_file"] for r in loads.raw_table(spark, base, "orders").collect()] == ["s3://x/orders/a.json"]


def test_known_versions_match_every_moment_replayed(spark):
    draw = random.Random(5)
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    data = [
        (draw.choice([1, 1, 1, 2, 3, None]), draw.choice(["a", "b", None]), draw.choice([7, 7, 8]), day(draw.randrange(12)), i, None if draw.random() < 0.05 else day(draw.randrange(15)))
        for i in range(300)
    ]
    schema = "k long, v string, w int, seen timestamp_ntz, i int, at timestamp_ntz"
    want, spans = Counter(), {}
    for moment in [*map(day, range(12)), None]:
        now = set()
        for key in (1, 2, 3) if moment else ():
            line = {}
            for r in sorted((r for r in data if r[0] == key and r[5] and r[3] <= moment), key=lambda r: (r[3], r[4])):
                line[r[5]] = r
            kept = []
            for time in sorted(line):
                i = sorted(line).index(time)
                if i == 0 or line[sorted(line)[i - 1]][1] != line[time][1]:
                    kept.append(line[time])
            now |= {(*r[:3], r[5], n[5] if n else None) for r, n in zip(kept, [*kept[1:], None])}
        if moment:
            for gone in spans.keys() - now:
                want[*gone, spans.pop(gone), moment] += 1
            spans |= {v: moment for v in now - spans.keys()}
    for v, since in spans.items():
        want[*v, since, None] += 1
    found = bitemporal.known_versions(spark.createDataFrame(data, schema), "k", ["v", "w"], ["v"], "seen", "at", ["i"])
    assert rows(found) == want
    assert bitemporal.known_versions(spark.createDataFrame([], schema), "k", ["v", "w"], ["v"], "seen", "at", ["i"]).isEmpty()
