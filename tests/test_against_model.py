"""The Spark queries against the plain-Python model on the smallest test tables."""

from collections import Counter

import pytest

from landfall.plans import queries as q
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def model(small):
    return brute.clean_tables(small)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_raw_landing_matches_model(spark, small, model):
    got = _rows(q.orders_raw_landing(spark, small))
    assert got == Counter(model["landed"])


def test_change_stream_matches_model(spark, small, model):
    got = _rows(q.orders_change_stream(spark, small))
    want = Counter(c[:6] for c in model["changes"])
    assert got == want


def test_clean_orders_match_model(spark, small, model):
    assert _rows(q.orders_clean_orders(spark, small)) == model["orders"]


def test_clean_customers_match_model(spark, small, model):
    assert _rows(q.orders_clean_customers(spark, small)) == model["customers"]


def test_clean_items_match_model(spark, small, model):
    assert _rows(q.orders_clean_items(spark, small)) == model["items"]


def test_dead_letters_match_model(spark, small, model):
    got = _rows(q.orders_dead_letters(spark, small).drop("raw_row"))
    assert got == model["rejects"]


def test_account_dimension_matches_model(spark, small):
    files, lines, _ = brute.load(small)
    rows = []
    for path, line_no, raw, arrived in brute.landed(files, lines, "accounts"):
        d = brute.parse(raw)
        rows.append(
            {
                "batch": brute.minute(arrived),
                "key": brute.bigint(brute.get(d, "account_id")),
                "customer_id": brute.bigint(brute.get(d, "customer_id")),
                "account_type": brute.text(brute.get(d, "account_type")),
                "status": brute.text(brute.get(d, "status")),
                "balance": brute.money(brute.get(d, "balance")),
                "branch": brute.text(brute.get(d, "branch")),
                "ts": brute.timestamp(brute.get(d, "updated_at")),
            }
        )
    want = Counter(
        (v["key"], v["customer_id"], v["account_type"], v["status"], v["balance"], v["branch"], v["valid_from"], v["valid_to"], v["is_current"])
        for v in brute.scd2(rows, ["status", "balance", "branch"])
    )
    assert _rows(q.accounts_scd2_dimension(spark, small)) == want


def test_batch_runs_match_model(spark, small, model):
    got = sorted(tuple(r)[:6] for r in q.orders_batch_runs(spark, small).collect())
    assert got == brute.batch_runs(model)


def test_daily_merge_matches_model(spark, small):
    import datetime as dt

    daily = brute.clean_tables(small, unit=brute.day, last_batch=dt.datetime(2026, 6, 28))
    assert _rows(q.orders_daily_merge(spark, small)) == daily["orders"]


def test_upsert_option_matches_model(spark, small):
    want = brute.upsert(
        brute.qualifying_orders(small),
        lambda v: (v["order_id"],),
        lambda v: (v["order_id"], v["order_date"], v["status"], v["customer_id"]),
    )
    assert _rows(q.orders_upsert_latest(spark, small)) == want


def test_order_status_versions_match_model(spark, small):
    rows = [
        {"batch": b, "key": v["order_id"], "ts": b, "status": v["status"], "customer_id": v["customer_id"], "order_date": v["order_date"]}
        for b, action, upd, pos, v in brute.qualifying_orders(small)
        if action == "INSERT"
    ]
    want = Counter(
        (v["key"], v["status"], v["customer_id"], v["order_date"], v["valid_from"], v["valid_to"], v["is_current"])
        for v in brute.scd2(rows, ["status"])
    )
    assert _rows(q.order_status_versions(spark, small)) == want
