"""Stage sources: the all-or-nothing backfill and the ingest report."""

import pytest
from pyspark.sql import functions as F

from landfall.plans import orders as od
from landfall.plans import queries as q
from landfall.sources import stage


def test_backfill_fails_whole_on_a_malformed_line(spark, small):
    files, lines, _ = od.stage_tables(spark, small)
    with pytest.raises(stage.MalformedLineError):
        stage.backfill_rows(files, lines, od.STAGE_ROOT, "orders", "2026-06-01 00:00:00")
    assert q.orders_backfill_copy(spark, small).count() == 0


def test_backfill_loads_clean_objects_like_the_ingest(spark, small):
    files, lines, _ = od.stage_tables(spark, small)
    got = stage.backfill_rows(files, lines, od.STAGE_ROOT, "accounts", "2026-06-01 00:00:00")
    want = q.accounts_raw_landing(spark, small).filter(F.col("arrived_at") < F.lit("2026-06-01").cast("timestamp_ntz"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_status_accounts_for_every_line(spark, small):
    status = q.ingest_status(spark, small)
    assert status.filter("lines != landed + blank + malformed").count() == 0
    landed = status.filter("feed = 'orders'").agg(F.sum("landed")).collect()[0][0]
    assert landed == q.orders_raw_landing(spark, small).count()
    routed = q.stage_file_routing(spark, small)
    expected = routed.filter("to_orders").count() + routed.filter("to_accounts").count()
    assert status.count() == expected


def test_text_after_a_json_value_is_refused(spark):
    from pyspark.sql import functions as F

    from landfall.functions import json_values

    good = ['{"a":1}', ' [1, {"b":2}] ', "5", '"x,y]"']
    bad = ['{"a":1},{"b":2}]', '{"a":1},0]', '{"a":1},5] junk', '{"a":1}}', '{"a":1}]', '{"a":1},"b":2', '{"a":1} {"b":2}', "", "{"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", json_values.is_single_json_value(F.col("t")).alias("one"))
    assert [r["t"] for r in rows.collect() if r["one"]] == good


def test_times_stay_without_a_zone(spark):
    from pyspark.sql import functions as F

    from landfall.functions.times import trunc_ntz

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The clock skips this hour in New York.
        row = spark.sql("select timestamp_ntz'2026-03-08 02:31:45.5' t").select(*[trunc_ntz(u, F.col("t")).alias(u) for u in ("day", "hour", "minute")])
        assert {kind for _, kind in row.dtypes} == {"timestamp_ntz"}
        assert [str(x) for x in row.first()] == ["2026-03-08 00:00:00", "2026-03-08 02:00:00", "2026-03-08 02:31:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_values_of_another_kind_are_not_read(spark):
    """``true`` is no number, and a time has a date, hours, minutes and seconds, and no zone."""
    from pyspark.sql import functions as F

    from landfall.functions import json_values as jv

    cases = [("true", None), ('"2.5"', 3), ("3.0", 3), ("null", None), ('"abc"', None)]
    rows = spark.createDataFrame([(f'{{"a": {text}}}', want) for text, want in cases], "j string, want bigint")
    read = rows.select(jv.value(jv.parse(F.col("j")), "$.a", "bigint", strict=False).alias("got"), "want")
    assert all(r["got"] == r["want"] for r in read.collect())
    times = [("2026", False), ("2026-6-3", False), ("2026-06-03T09:15:00Z", False), ("2026-06-03T09:15:00", True), ("2026-06-03 09:15:00.250", True)]
    rows = spark.createDataFrame([(f'{{"t": "{text}"}}', good) for text, good in times], "j string, good boolean")
    read = rows.select(jv.value(jv.parse(F.col("j")), "$.t", "timestamp_ntz", strict=False).alias("got"), "good")
    assert all((r["got"] is not None) == r["good"] for r in read.collect())


def test_line_numbers_do_not_depend_on_the_splits(spark, tmp_path):
    # Made-up lines of many lengths, some blank or malformed, one with a carriage return and other separators.
    lines = [f'{{"n": {i}, "pad": "{"x" * (i * 37 % 400)}"}}' if i % 7 else ["", "{", "  ", '{"a": "\u2028"}\r'][i % 4] for i in range(3000)]
    for name, part in (("a.json", lines), ("b.json", lines[:10]), ("c.json", [])):
        (tmp_path / name).write_bytes("".join(line + "\n" for line in part).encode())
    want = {("a.json", i, line) for i, line in enumerate(lines, 1)} | {("b.json", i, line) for i, line in enumerate(lines[:10], 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "16k", "1k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = stage.numbered_lines(spark, str(tmp_path))
            assert {(r["path"].rsplit("/", 1)[1], r["line_no"], r["line"]) for r in found.collect()} == want
            landed = {r["line_no"] for r in stage.land_file(spark, str(tmp_path / "a.json")).collect()}
            assert landed == {i for i, line in enumerate(lines, 1) if line.startswith('{"')}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_document_is_parsed_once_for_all_its_fields(spark):
    rows = spark.createDataFrame([('{"order_id": 1, "status": "PENDING", "customer": {"customer_id": 2}}',)], "raw_json string")
    found = od.typed_documents(rows).filter("order_id > 0 AND customer_id > 0 AND status = 'PENDING'").select("order_id", "status")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    assert found.collect() == [(1, "PENDING")]


def test_rows_without_edits_are_not_shuffled_for_the_change_stream(spark, tmp_path):
    import datetime as dt
    import json

    from landfall.sources import changes as chg

    # Made-up orders: line 1 is edited, line 2 deleted, line 3 edited in the minute of its arrival, line 9 malformed.
    path, at = od.STAGE_ROOT + "orders/a.json", lambda minute: dt.datetime(2026, 6, 2, 10, minute)
    order = lambda n: json.dumps({"order_id": n, "status": "NEW", "customer": {"customer_id": 7}, "items": [{"item_id": 1, "qty": "2"}]})
    tables = {
        "stage_files": ([(path, 1, at(0))], "path string, size_bytes bigint, last_modified timestamp_ntz"),
        "stage_lines": ([(path, n, order(n) if n < 9 else order(n) + "}") for n in range(1, 10)], "path string, line_no int, line string"),
        "raw_edits": (
            [(1, path, 1, "UPDATE", order(70), at(5)), (2, path, 2, "DELETE", None, at(6)), (3, path, 3, "UPDATE", order(71), at(0)), (4, path, 9, "DELETE", None, at(7))],
            "edit_id bigint, path string, line_no int, action string, new_line string, edited_at timestamp_ntz",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    files, lines, edits = od.stage_tables(spark, str(tmp_path))
    found = od.change_rows(od.store_landed(spark, str(tmp_path)), edits)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    wanted = od.with_texts(chg.change_stream(stage.landed_rows(files, lines, od.STAGE_ROOT, "orders"), edits))
    assert found.columns == wanted.columns
    assert found.count() == 8 + 2 + 1
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
