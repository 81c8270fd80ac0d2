import random
import re

import pytest

from landfall.llm import jaccard_join
from tests.llm.corpora import frame, odd_rows


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4)) or frozenset([tuple(words)])


def brute(rows):
    sets = [shingles(text) for _, text in rows]
    holders = {}
    for i, own in enumerate(sets):
        for s in own:
            holders.setdefault(s, []).append(i)
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in enumerate(sets):
        for j in {j for s in own for j in holders[s] if j < i}:
            if 100 * len(own & sets[j]) >= 80 * len(own | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted(((doc_id, len(sets[i]), least.get(root(i))) for i, (doc_id, _) in enumerate(rows)), key=str)


def check(rows, joined):
    assert sorted(map(tuple, joined.collect()), key=str) == brute(rows)


def test_odd_rows(spark):
    rows = odd_rows()
    check([r[:2] for r in rows], jaccard_join.join_similar(frame(spark, rows), filter_mb=1))
    assert jaccard_join.join_similar(frame(spark, rows).limit(0), filter_mb=1).count() == 0


@pytest.mark.parametrize("seed, pairs", [(1, jaccard_join.PAIRS_PER_DOCUMENT), (2, 0)])
def test_families_near_the_limit(spark, monkeypatch, seed, pairs):
    """Copies of copies with edits around the limit, and a passage that unrelated texts share, in one turn and in several."""
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_DOCUMENT", pairs)
    make = random.Random(seed)
    words = [f"w{i}" for i in range(4000)]
    passage = make.choices(words, k=30)
    texts = []
    for family in range(12):
        own = [make.choices(words, k=make.choice([7, 40, 150]))]
        for _ in range(make.choice([1, 6, 25])):
            copy = list(make.choice(own))
            for _ in range(make.randint(0, max(1, len(copy) // 40))):
                copy[make.randrange(len(copy))] = make.choice(words)
            own.append(copy + make.choices(words, k=make.choice([0, 0, 1, len(copy) // 8])))
        texts += own
    texts += [make.choices(words, k=25) + passage + make.choices(words, k=25) for _ in range(60)]
    make.shuffle(texts)
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    check(rows, jaccard_join.join_similar(frame(spark, [(*r, None, None, 0, None, None) for r in rows]), filter_mb=1))


def test_documents_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    check([(r["doc_id"], r["text"]) for r in docs.collect()], jaccard_join.join_similar(docs, filter_mb=1))


def test_one_of_each_keeps_columns(spark):
    docs = frame(spark, odd_rows())
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns
    firsts = {component for _, _, component in brute([r[:2] for r in odd_rows()])}
    assert {r["doc_id"] for r in kept.collect()} - {None} == firsts - {None}


def test_a_filter_of_few_keys_reaches_the_driver_packed(spark):
    import numpy as np

    from landfall.llm import bloom

    keys = lambda batch: iter([np.asarray(batch.column(0)).astype(np.uint64)])
    table = spark.range(100).union(spark.range(40))
    assert sum(len(row["bits"]) for row in bloom.merged_slices(table, keys, 8).collect()) < 100_000
    twice = bloom.seen(table, keys, 8)
    assert bloom.contains(twice, bloom.probes(np.arange(100, dtype=np.uint64), 8 << 20)).tolist() == [i < 40 for i in range(100)]
