"""The reports against SQL over tables that the plain-Python model builds, on the tables with odd rows."""

from collections import Counter
from decimal import Decimal

import duckdb
import pyarrow as pa
import pytest

from landfall.plans import queries as q
from landfall.plans import report_sql
from tests import brute

REPORTS = [name for name in vars(report_sql) if name.isupper() and not name.startswith("_")]

TEXT, LONG, TIME, FLAG = pa.string(), pa.int64(), pa.timestamp("us"), pa.bool_()
MONEY = pa.decimal128(18, 2)
DOCUMENT = {"source_file": TEXT, "line_no": LONG, "raw_json": TEXT, "arrived_at": TIME}
ORDER = {"order_id": LONG, "order_date": TIME, "status": TEXT, "customer_id": LONG}
CUSTOMER = {"customer_id": LONG, "name": TEXT, "email": TEXT, "country": TEXT}
ITEM = {"order_id": LONG, "item_id": LONG, "product": TEXT, "qty": LONG, "unit_price": MONEY}
ACCOUNT = {"account_id": LONG, "customer_id": LONG, "account_type": TEXT, "status": TEXT, "balance": MONEY, "branch": TEXT}


def _account(raw):
    d = brute.parse(raw)
    kinds = {"account_id": brute.bigint, "customer_id": brute.bigint, "balance": brute.money}
    return {c: kinds.get(c, brute.text)(brute.get(d, c)) for c in ACCOUNT} | {"updated_at": brute.timestamp(brute.get(d, "updated_at"))}


def model_tables(folder):
    """Rows (dictionaries) and columns of every view that the SQL reads."""
    files, lines, edits = brute.load(folder)
    model = brute.clean_tables(folder)
    documents, elements, accounts = [], [], []
    for place in model["landed"]:
        values = brute.order_values(place[2])
        items = values.pop("items")
        documents.append(dict(zip(DOCUMENT, place)) | values | {"n_items": -1 if items is None else len(items)})
        for i, e in enumerate(items or [], start=1):
            elements.append({"source_file": place[0], "line_no": place[1], "item_no": i, "order_id": values["order_id"]} | brute.item_values(e))
    for place in brute.landed(files, lines, "accounts"):
        accounts.append(dict(zip(DOCUMENT, place)) | _account(place[2]))
    versions = brute.scd2([{**a, "batch": brute.minute(a["arrived_at"]), "key": a["account_id"], "ts": a["updated_at"]} for a in accounts], ["status", "balance", "branch"])

    def rows(counted, columns):
        return [dict(zip(columns, r)) for r in counted.elements()], columns

    reject = {"rejected_at": TIME, "source_file": TEXT, "line_no": LONG, "item_no": LONG, "source_table": TEXT, "error_message": TEXT}
    change = {"batch_minute": TIME, "source_file": TEXT, "line_no": LONG, "action": TEXT, "is_update": FLAG}
    return {
        "clean_orders": rows(model["orders"], ORDER),
        "clean_customers": rows(model["customers"], CUSTOMER),
        "clean_items": rows(model["items"], ITEM),
        "dead_letters": rows(model["rejects"], reject),
        "changes": ([dict(zip(change, c)) for c in model["changes"]], change),
        "documents": (documents, DOCUMENT | ORDER | CUSTOMER | {"n_items": LONG}),
        "elements": (elements, {"source_file": TEXT, "line_no": LONG, "item_no": LONG} | ITEM),
        "raw_edits": (edits, {"edit_id": LONG, "path": TEXT, "line_no": LONG, "action": TEXT, "new_line": TEXT, "edited_at": TIME}),
        "accounts": (accounts, DOCUMENT | ACCOUNT | {"updated_at": TIME}),
        "versions": (versions, ACCOUNT | {"valid_from": TIME, "valid_to": TIME, "is_current": FLAG}),
    }


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as db:
        for name, (rows, columns) in model_tables(folder).items():
            db.register(name, pa.Table.from_pylist([{c: r[c] for c in columns} for r in rows], pa.schema(list(columns.items()))))
        yield db


@pytest.fixture(scope="module", autouse=True)
def staged_once(spark, folder):
    """The reports share one copy of the change and account rows here."""
    with pytest.MonkeyPatch.context() as patch:
        for name in ("_changes", "_account_rows"):
            staged = getattr(q, name)(spark, folder)
            patch.setattr(q, name, lambda *_, staged=staged: staged)
        yield


def _plain(value):
    return round(float(value), 6) if isinstance(value, (float, Decimal)) else value


def _counted(rows):
    return Counter(tuple(map(_plain, r)) for r in rows)


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_its_sql(spark, folder, database, name):
    want = _counted(database.execute(getattr(report_sql, name)).fetchall())
    got = _counted(getattr(q, name.lower())(spark, folder).collect())
    assert got == want


def _batches(database):
    found = database.execute("SELECT * FROM accounts").to_arrow_table().to_pylist()
    return [{**a, "batch": brute.minute(a["arrived_at"]), "key": a["account_id"], "ts": a["updated_at"]} for a in found]


def test_newest_record_of_each_batch_makes_the_dimension(spark, folder, database):
    newest = {}
    for a in sorted(_batches(database), key=lambda a: (a["ts"] is not None, a["ts"] or 0, a["source_file"], a["line_no"])):
        newest[a["batch"], a["key"]] = a
    versions = brute.scd2([a for (_, key), a in newest.items() if key is not None], ["status", "balance", "branch"])
    want = _counted([v[c] for c in (*ACCOUNT, "valid_from", "valid_to", "is_current")] for v in versions)
    assert _counted(q.scd2_dedupe_dimension(spark, folder).collect()) == want


def test_late_records_are_refused_batch_by_batch(spark, folder, database):
    """Accounts replayed one row at a time, with all current versions kept."""
    tracked, current, want, batches = ("status", "balance", "branch"), {}, Counter(), {}
    for a in _batches(database):
        batches.setdefault((a["batch"], a["key"]), []).append(a)
    for (batch, key), rows in sorted(batches.items(), key=lambda b: b[0][0]):
        held = current.get(key, []) if key is not None else []
        newest = max((v["ts"] for v in held), default=None)
        late = [a for a in rows if a["ts"] is None or (newest is not None and a["ts"] < newest)]
        want.update((batch, a["source_file"], a["line_no"], key, a["ts"], newest) for a in late)
        good = [a for a in rows if a not in late]
        kept = [v for v in held if not any(None not in (v[c], a[c]) and v[c] != a[c] for a in good for c in tracked)]
        current[key] = kept or good
    assert want
    assert _counted(q.scd2_late_rows(spark, folder).collect()) == want


def test_customer_history_follows_the_documents(spark, folder):
    seen = set()
    for batch, action, _, _, v in brute.clean_tables(folder)["rows"]["customers"]:
        if action == "INSERT":
            seen.add((batch, action, _, *v.values()))
    rows = [{"batch": r[0], "key": r[3], "ts": r[0], "name": r[4], "email": r[5], "country": r[6]} for r in seen]
    versions = brute.scd2(rows, ["name", "email", "country"])
    want = _counted([v[c] for c in ("key", "name", "email", "country", "valid_from", "valid_to", "is_current")] for v in versions)
    assert _counted(q.customer_scd2_from_orders(spark, folder).collect()) == want
