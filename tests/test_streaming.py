"""Streaming ingest and the scheduled orders job on small stage files the test writes."""

import os
import tempfile

from pyspark.sql import functions as F

from landfall.streaming import ingest

# Order lines made up for the test, with the usual defects: blank and padded
# lines, a stray closing brace, a duplicate key, a wrapped array.
FIRST = [
    '{"order_id": 1, "order_date": "2026-06-03T09:15:00", "status": "PENDING", "customer": {"customer_id": 7, "name": "A", "email": "a@x.test", "country": "DE"}, "items": [{"item_id": 1, "product": "P", "qty": 2, "unit_price": 1.50}]}',
    "",
    '   {"order_id": 2, "status": "SHIPPED", "customer": {"customer_id": 8, "email": null}}  ',
    '{"order_id": 3, "status": "PENDING"}}',
    '{"order_id": 4, "order_id": 5}',
    '[{"order_id": 6}]',
]
SECOND = ['{"order_id": 9, "order_date": "2026-06-04 10:00:00", "status": "COMPLETED", "customer": {"customer_id": 7, "name": "A", "email": "a@x.test", "country": "DE"}, "items": []}']


def _write(folder, rel, lines):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_ingest_lands_lines_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="landfall-stream-")
    stage_dir, raw, ckpt = (os.path.join(base, p) for p in ("stage", "raw", "ckpt"))
    _write(stage_dir, "orders/2026/06/03/orders_1.json", FIRST)
    _write(stage_dir, "orders/2026/06/03/orders_1.json.tmp", FIRST)
    ingest.start_ingest(spark, stage_dir, raw, ckpt, "orders", available_now=True).awaitTermination()
    got = spark.read.parquet(raw)
    assert sorted(r["line_no"] for r in got.collect()) == [1, 3, 6]
    assert got.filter(F.col("line_no") == 3).first()["raw_json"].startswith('{"order_id": 2')

    _write(stage_dir, "orders/2026/06/04/orders_2.json", SECOND)
    ingest.start_ingest(spark, stage_dir, raw, ckpt, "orders", available_now=True).awaitTermination()
    got = spark.read.parquet(raw)
    assert got.count() == 4
    assert got.select("source_file", "line_no").distinct().count() == 4


def test_large_objects_are_ingested_in_splits(spark):
    base = tempfile.mkdtemp(prefix="landfall-stream-")
    stage_dir, raw, ckpt = (os.path.join(base, p) for p in ("stage", "raw", "ckpt"))
    lines = ["" if i % 7 == 0 else f'{{"order_id": {i}, "note": "{"x" * (i % 50)}"}}' for i in range(1, 3001)]
    _write(stage_dir, "orders/orders_1.json", lines)
    _write(stage_dir, "orders/orders_2.json", lines[:5])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        ingest.start_ingest(spark, stage_dir, raw, ckpt, "orders", available_now=True).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = spark.read.parquet(raw).select("source_file", "line_no", F.get_json_object("raw_json", "$.order_id").cast("int")).collect()
    assert all(line_no == order_id for _, line_no, order_id in got)
    assert len(got) == len(set(got)) == sum(map(bool, lines)) + 5


def test_hourly_report_stream_equals_batch_and_survives_restart(spark, small):
    from landfall.plans import queries as q
    from landfall.streaming import reports

    base = tempfile.mkdtemp(prefix="landfall-hourly-")
    raw, state, ckpt = (os.path.join(base, p) for p in ("raw", "state", "ckpt"))
    landed = q.orders_raw_landing(spark, small)
    early = landed.filter(F.col("arrived_at") < F.lit("2026-06-10").cast("timestamp_ntz"))
    late = landed.filter(F.col("arrived_at") >= F.lit("2026-06-10").cast("timestamp_ntz"))
    early.write.parquet(os.path.join(raw, "part=1"))
    reports.start_hourly_landing_report(spark, raw, state, ckpt, available_now=True).awaitTermination()
    late.write.parquet(os.path.join(raw, "part=2"))
    reports.start_hourly_landing_report(spark, raw, state, ckpt, available_now=True).awaitTermination()
    got = sorted(map(tuple, reports.hourly_landing_report(spark, state).collect()))
    want = sorted(map(tuple, q.landed_orders_per_hour(spark, small).collect()))
    assert got == want
