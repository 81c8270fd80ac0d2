from collections import Counter

import pytest

from landfall.llm import mixing
from tests.llm.corpora import frame, odd_rows


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets by repeated sharing: sources over their limit stop there and the rest goes round again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if each * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: each * weight[s] for s in open_}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def check(rows, mixed):
    assert len(mixed) == len(rows)
    by_source, of = Counter(), {}
    for row in mixed:
        by_source[row["source"]] += row["size"]
        assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
    want = targets(by_source)
    for row in mixed:
        assert row["source_size"] == by_source[row["source"]]
        assert row["target"] == pytest.approx(want[row["source"]])
        of.setdefault(row["source"], []).append(row)
    for source, own in of.items():
        assert abs(sum(r["taken"] for r in own) - want[source]) <= 2 * max(r["size"] for r in own) + 1


def test_odd_rows(spark):
    rows = odd_rows()
    mixed = mixing.mix_sources(frame(spark, rows)).collect()
    check(rows, mixed)
    words = {r[0]: len([w for w in (r[1] or "").replace("\r", " ").replace("\t", " ").replace("\n", " ").split(" ") if w]) for r in rows}
    assert {r["doc_id"]: r["size"] for r in mixed} == words


def test_hot_source_reaches_its_target_and_reruns_agree(spark):
    rows = [(i, "w " * (i % 37 + 1), None, "hot" if i % 3 else f"s{i % 7}", 0, None, None) for i in range(3000)]
    first = mixing.mix_sources(frame(spark, rows)).collect()
    check(rows, first)
    again = mixing.mix_sources(frame(spark, rows[::-1]).repartition(7)).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in first) == sorted((r["doc_id"], r["copies"]) for r in again)


def test_emit_copies_repeats_rows(spark):
    docs = frame(spark, odd_rows())
    mixed = mixing.mix_sources(docs)
    want = Counter()
    for r in mixed.collect():
        want[r["doc_id"]] = max(want[r["doc_id"]], r["copies"])
    rows = Counter(r[0] for r in odd_rows())
    out = mixing.emit_copies(docs, mixed)
    assert out.columns == docs.columns
    assert Counter(r["doc_id"] for r in out.collect()) == Counter({i: n * rows[i] for i, n in want.items() if n})


def test_empty_table(spark):
    assert mixing.mix_sources(frame(spark, odd_rows()).limit(0)).count() == 0
