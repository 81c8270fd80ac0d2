"""A plain-Python model of the landing zone, used as an independent check.

It replays the rules literally: lines are judged with Python's own JSON
reader, outside edits are applied one by one, and every batch is merged
into dictionaries in minute order.  It is slow and only meant for the small
test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

ROOT = "s3://ridgeway-landing-01/stage/"
VALID = {"COMPLETED", "PENDING", "CANCELLED"}


class CastError(ValueError):
    pass


def load(folder: str):
    def rows(name):
        return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

    return rows("stage_files"), rows("stage_lines"), rows("raw_edits")


def routed(path: str, pattern: str) -> bool:
    rel = path[len(ROOT):] if path.startswith(ROOT) else path
    return re.fullmatch(pattern, rel) is not None


def strict_json(text: str):
    def pairs(kv):
        keys = [k for k, _ in kv]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(kv)

    def constant(_):
        raise ValueError("not JSON")

    return json.loads(text, object_pairs_hook=pairs, parse_constant=constant, parse_float=Decimal)


def parse(text):
    if text is None:
        return None
    try:
        return strict_json(text)
    except ValueError:
        return None


def lands(line: str) -> bool:
    t = line.strip(" \t\r")
    if t == "":
        return False
    try:
        strict_json(t)
    except ValueError:
        return False
    return True


def landed(files, lines, feed):
    pattern = {"orders": r".*orders.*[.]json", "accounts": r".*accounts.*[.]json"}[feed]
    arrival = {f["path"]: f["last_modified"] for f in files if routed(f["path"], pattern)}
    out = []
    for r in lines:
        if r["path"] in arrival and lands(r["line"]):
            out.append((r["path"], r["line_no"], r["line"].strip(" \t\r"), arrival[r["path"]]))
    return out


def minute(t: dt.datetime) -> dt.datetime:
    return t.replace(second=0, microsecond=0)


def day(t: dt.datetime) -> dt.datetime:
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def change_stream(land, edits, unit=minute):
    """``(batch_minute, source_file, line_no, action, is_update, raw_json, arrived_at)`` rows.

    Edits before the row's arrival minute never apply; ``unit`` groups rows
    and edits into batches (a minute, or a day).
    """
    by_row = defaultdict(list)
    for e in edits:
        by_row[(e["path"], e["line_no"])].append(e)
    out = []
    for path, line_no, text, arrived in land:
        m0 = minute(arrived)
        effective = []
        for e in sorted(by_row.get((path, line_no), []), key=lambda e: (e["edited_at"], e["edit_id"])):
            if minute(e["edited_at"]) < m0:
                continue
            effective.append(e)
            if e["action"] == "DELETE":
                break
        per_minute = defaultdict(list)
        for e in effective:
            per_minute[unit(e["edited_at"])].append(e)
        m0 = unit(arrived)
        current = text
        if m0 not in per_minute:
            out.append((m0, path, line_no, "INSERT", False, text, arrived))
        for m in sorted(per_minute):
            start = current
            deleted = False
            for e in per_minute[m]:
                if e["action"] == "DELETE":
                    deleted = True
                else:
                    current = e["new_line"]
            if m == m0:
                if not deleted:
                    out.append((m, path, line_no, "INSERT", False, current, arrived))
            elif deleted:
                out.append((m, path, line_no, "DELETE", False, start, arrived))
            else:
                out.append((m, path, line_no, "DELETE", True, start, arrived))
                out.append((m, path, line_no, "INSERT", True, current, arrived))
    return out


def get(doc, *path):
    for p in path:
        if not isinstance(doc, dict) or p not in doc:
            return None
        doc = doc[p]
    return doc


def to_number(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return Decimal(int(v))
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, str):
        try:
            return Decimal(v.strip())
        except InvalidOperation as exc:
            raise CastError(v) from exc
    raise CastError(repr(v))


def bigint(v):
    n = to_number(v)
    return None if n is None else int(n.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def money(v):
    n = to_number(v)
    return None if n is None else n.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def timestamp(v):
    if v is None:
        return None
    s = str(v)
    for fmt in ("%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(s, fmt)
        except ValueError:
            pass
    raise CastError(s)


def order_values(raw):
    d = parse(raw)
    c = get(d, "customer")
    return {
        "order_id": bigint(get(d, "order_id")),
        "order_date": timestamp(get(d, "order_date")),
        "status": text(get(d, "status")),
        "customer_id": bigint(get(c, "customer_id")),
        "name": text(get(c, "name")),
        "email": text(get(c, "email")),
        "country": text(get(c, "country")),
        "items": get(d, "items") if isinstance(get(d, "items"), list) else None,
    }


def item_values(e):
    return {
        "item_id": bigint(get(e, "item_id")),
        "product": text(get(e, "product")),
        "qty": bigint(get(e, "qty")),
        "unit_price": money(get(e, "unit_price")),
    }


def merge(changes, key_of, values_of, sizes=None):
    """Apply change rows batch by batch; ``changes`` rows are ``(batch, action, is_update, pos, row)``.

    When ``sizes`` is a dict it receives the table's row count after each batch.
    """
    table: dict = {}
    loose = []
    batches = defaultdict(list)
    for c in changes:
        batches[c[0]].append(c)
    for b in sorted(batches):
        per_key = defaultdict(list)
        for c in batches[b]:
            k = key_of(c[4])
            if any(x is None for x in k):
                if c[1] == "INSERT":
                    loose.append(values_of(c[4]))
                continue
            per_key[k].append(c)
        for k, cs in per_key.items():
            if k in table:
                if any(c[1] == "DELETE" and not c[2] for c in cs):
                    del table[k]
                else:
                    ups = [c for c in cs if c[1] == "INSERT" and c[2]]
                    if ups:
                        best = max(ups, key=lambda c: c[3])
                        table[k] = [values_of(best[4])] * len(table[k])
            else:
                ins = [values_of(c[4]) for c in cs if c[1] == "INSERT"]
                if ins:
                    table[k] = ins
        if sizes is not None:
            sizes[b] = sum(len(vs) for vs in table.values()) + len(loose)
    out = [v for vs in table.values() for v in vs]
    return Counter(out + loose)


def clean_tables(folder, unit=minute, last_batch=None):
    files, lines, edits = load(folder)
    land = landed(files, lines, "orders")
    ch = change_stream(land, edits, unit)
    if last_batch is not None:
        ch = [c for c in ch if c[0] <= last_batch]
    orders, customers, items, rejects = [], [], [], []
    cust_seen = {}
    for b, path, line_no, action, upd, raw, arrived in ch:
        v = order_values(raw)
        pos = (arrived, path, line_no)
        if v["order_id"] is not None and v["customer_id"] is not None and v["status"] in VALID:
            orders.append((b, action, upd, pos, v))
        if v["customer_id"] is not None and v["email"] is not None:
            ck = (b, v["customer_id"], v["name"], v["email"], v["country"], action, upd)
            cust_seen[ck] = max(cust_seen.get(ck, pos), pos)
        for i, e in enumerate(v["items"] or [], start=1):
            iv = item_values(e)
            iv["order_id"] = v["order_id"]
            if iv["qty"] is not None and iv["unit_price"] is not None and iv["qty"] > 0 and iv["unit_price"] >= 0:
                items.append((b, action, upd, pos + (i,), iv))
            if action == "INSERT":
                if iv["qty"] is not None and iv["qty"] <= 0:
                    rejects.append((b, path, line_no, i, "ORDER_ITEMS", "Invalid quantity"))
                elif iv["unit_price"] is not None and iv["unit_price"] < 0:
                    rejects.append((b, path, line_no, i, "ORDER_ITEMS", "Negative unit_price"))
        if action == "INSERT":
            reason = None
            if v["order_id"] is None:
                reason = "Missing order_id"
            elif v["customer_id"] is None:
                reason = "Missing customer_id"
            elif v["email"] is None:
                reason = "Missing email"
            elif v["status"] is not None and v["status"] not in VALID:
                reason = "Invalid status value"
            if reason:
                rejects.append((b, path, line_no, 0, "ORDERS_CUSTOMERS", reason))
    for (b, cid, name, email, country, action, upd), pos in cust_seen.items():
        customers.append((b, action, upd, pos, {"customer_id": cid, "name": name, "email": email, "country": country}))
    sizes = {"orders": {}, "customers": {}, "items": {}}
    return {
        "landed": land,
        "changes": ch,
        "orders": merge(orders, lambda v: (v["order_id"],), lambda v: (v["order_id"], v["order_date"], v["status"], v["customer_id"]), sizes["orders"]),
        "customers": merge(customers, lambda v: (v["customer_id"],), lambda v: (v["customer_id"], v["name"], v["email"], v["country"]), sizes["customers"]),
        "items": merge(
            items,
            lambda v: (v["order_id"], v["item_id"]),
            lambda v: (v["order_id"], v["item_id"], v["product"], v["qty"], v["unit_price"]),
            sizes["items"],
        ),
        "rejects": Counter(rejects),
        "sizes": sizes,
        "rows": {"orders": orders, "customers": customers, "order_items": items},
    }


KEY_OF = {
    "orders": lambda v: (v["order_id"],),
    "customers": lambda v: (v["customer_id"],),
    "order_items": lambda v: (v["order_id"], v["item_id"]),
}
COLUMNS = {
    "orders": ("order_id", "order_date", "status", "customer_id"),
    "customers": ("customer_id", "name", "email", "country"),
    "order_items": ("order_id", "item_id", "product", "qty", "unit_price"),
}


def follow_merge(model, name):
    """Merge one clean table minute by minute.

    Returns, per minute, the rows inserted, updated and deleted and the size
    left behind, and the rows ``(minute, action, is_update, *values)`` that a
    reader has to apply to follow the table.
    """
    table, loose, log, feed = {}, 0, {}, Counter()
    batches = defaultdict(lambda: defaultdict(list))
    for b, action, upd, pos, v in model["rows"][name]:
        batches[b][KEY_OF[name](v)].append((action, upd, pos, tuple(v[c] for c in COLUMNS[name])))
    for b in sorted({c[0] for c in model["changes"]}):
        counts = [0, 0, 0]
        for k, cs in batches[b].items():
            old = [] if None in k else table.get(k, [])
            new = old
            if not old:
                new = [c[3] for c in cs if c[0] == "INSERT"]
                counts[0] += len(new)
            elif ("DELETE", False) in {c[:2] for c in cs}:
                new = []
                counts[2] += len(old)
            elif any(c[:2] == ("INSERT", True) for c in cs):
                new = [max((c for c in cs if c[:2] == ("INSERT", True)), key=lambda c: c[2])[3]] * len(old)
                counts[1] += len(old)
            if None in k:
                loose += len(new)
            else:
                table[k] = new
            gone, came = Counter(old) - Counter(new), Counter(new) - Counter(old)
            for action, rows in (("DELETE", gone), ("INSERT", came)):
                for row, n in rows.items():
                    feed[(b, action, bool(gone and came), *row)] += n
        log[b] = (*counts, loose + sum(map(len, table.values())))
    return log, feed


def batch_runs(model):
    """``(batch_minute, change_rows, orders_after, customers_after, items_after, rejects_added)`` per minute."""
    batches = sorted({c[0] for c in model["changes"]})
    rows = []
    last = {"orders": 0, "customers": 0, "items": 0}
    for b in batches:
        for t in last:
            last[t] = model["sizes"][t].get(b, last[t])
        n = sum(1 for c in model["changes"] if c[0] == b)
        rej = sum(k for r, k in model["rejects"].items() if r[0] == b)
        rows.append((b, n, last["orders"], last["customers"], last["items"], rej))
    return rows


def scd2(rows, tracked, null_safe=False):
    """Rows are dicts with ``batch``, ``key``, ``ts`` and the values; returns version tuples."""
    versions = []
    batches = defaultdict(list)
    for r in rows:
        batches[r["batch"]].append(r)

    def differs(v, r):
        for f in tracked:
            a, b = v[f], r[f]
            if null_safe:
                if a != b:
                    return True
            elif a is not None and b is not None and a != b:
                return True
        return False

    for b in sorted(batches):
        rs = batches[b]
        for v in versions:
            if not v["is_current"] or v["key"] is None:
                continue
            diff = [r for r in rs if r["key"] == v["key"] and differs(v, r)]
            if diff:
                ts = [r["ts"] for r in diff if r["ts"] is not None]
                v["valid_to"] = min(ts) if ts else None
                v["is_current"] = False
        live = {v["key"] for v in versions if v["is_current"] and v["key"] is not None}
        for r in rs:
            if r["key"] is None or r["key"] not in live:
                versions.append({**r, "valid_from": r["ts"], "valid_to": None, "is_current": True})
    return versions


def upsert(changes, key_of, values_of):
    """The upsert option: per batch a key's newest INSERT row replaces or inserts; a delete wins."""
    table: dict = {}
    batches = defaultdict(list)
    for c in changes:
        batches[c[0]].append(c)
    for b in sorted(batches):
        per_key = defaultdict(list)
        for c in batches[b]:
            per_key[key_of(c[4])].append(c)
        for k, cs in per_key.items():
            if any(c[1] == "DELETE" and not c[2] for c in cs):
                table.pop(k, None)
                continue
            ins = [c for c in cs if c[1] == "INSERT"]
            if ins:
                table[k] = values_of(max(ins, key=lambda c: c[3])[4])
    return Counter(table.values())


def qualifying_orders(folder):
    files, lines, edits = load(folder)
    out = []
    for b, path, line_no, action, upd, raw, arrived in change_stream(landed(files, lines, "orders"), edits):
        v = order_values(raw)
        if v["order_id"] is not None and v["customer_id"] is not None and v["status"] in VALID:
            out.append((b, action, upd, (arrived, path, line_no), v))
    return out
