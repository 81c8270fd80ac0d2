import pytest
from pyspark.sql import functions as F

from landfall.llm import merkle
from tests.llm.corpora import frame, odd_rows


def check(rows, compared):
    """Edited texts are right, and fingerprints are equal for equal texts only."""
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0), reverse=True)
    texts = [text or "" for _, text in order]
    want = []
    for i, (doc_id, _) in enumerate(order):
        half = len(texts[i]) // 2
        want.append((doc_id, len(texts[i]), texts[i][: len(texts[i]) - half] + texts[(i + 1) % len(texts)][:half]))
    assert sorted(((r["doc_id"], r["n_chars"], r["edited"]) for r in compared), key=str) == sorted(want, key=str)
    prints = {r["fingerprint"] for r in compared}
    assert len(prints) == len(set(texts))
    assert all(0 <= r[c] <= 1 for r in compared for c in ("near_edited", "near_next"))


@pytest.mark.parametrize("group_rows", [2, 2000])
def test_odd_rows(spark, group_rows, monkeypatch):
    # One row per id here, as the order of rows with equal ids is free.
    rows = list({r[0]: r for r in odd_rows()}.values())
    monkeypatch.setattr(merkle.with_next, "__defaults__", (group_rows,))
    check([r[:2] for r in rows], merkle.compare_with_next(frame(spark, rows)).collect())


def test_repeated_rows_and_small_tables(spark):
    docs = frame(spark, odd_rows())
    assert merkle.compare_with_next(docs).count() == len(odd_rows())
    assert merkle.compare_with_next(docs.limit(0)).count() == 0
    alone = merkle.compare_with_next(docs.filter("doc_id = 6")).first()
    assert alone["near_next"] == 1


def test_documents_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    compared = merkle.compare_with_next(docs).collect()
    check([(r["doc_id"], r["text"]) for r in docs.collect()], compared)
    long = [r for r in compared if r["n_chars"] > 500]
    assert sum(0.3 < r["near_edited"] < 0.7 for r in long) > 0.95 * len(long)


def test_differing_branches_locate_the_edit(spark):
    lines = [f"line number {i} has its own words {i * 7919 % 1000}" for i in range(200)]
    edited = [*lines[:120], "an inserted line of other words", *lines[120:]]
    rows = spark.createDataFrame([("\n".join(lines), "\n".join(edited))], "a string, b string")
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    found = rows.select(merkle.likeness(a, b).alias("near"), merkle.changed_sections(b, a).alias("changed"), F.size(F.split(b, "/")).alias("parts"), merkle.changed_sections(a, a).alias("none")).first()
    assert 0.97 < found["near"] < 1
    assert 1 <= len(found["changed"]) <= 2 < found["parts"]
    assert found["none"] == []
