"""Ranked search against a plain score of every document for every query, on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from landfall.llm import ranked_search as rs
from tests.llm import corpora

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def score_all(documents, items, best=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    counts = [(d, c) for d, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id] |= set(terms(text))
    found = set()
    for item_id, query in queries.items():
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in query if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        found |= {(item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scored)[:best], 1)}
    return found


def searched(spark, documents, items):
    docs = spark.createDataFrame([(d, t, "r") for d, t in documents], "doc_id long, text string, rank string").repartition(3)
    got = [tuple(r) for r in rs.search(docs, spark.createDataFrame([(*i, "s") for i in items], "item_id int, text string, score string")).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_finds_the_best_documents_with_ties(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Émile", "naïve", "ÉMILE", "漢字", "x\u00a0y", "A1"]
    documents = [(i, " ".join(pick.choices(words, k=pick.choice([3, 3, 8, 40])))) for i in range(300)]
    documents += [(1000 + i, documents[i][1].upper() + "!") for i in range(40)]
    documents += [(2000, None), (2001, ""), (2002, " -- "), (None, documents[3][1])]
    items = [(i, ", ".join(pick.choices(words, k=6))) for i in range(130)]
    items += [(900, None), (901, "unknown only"), (None, "w1 w2"), (3, "W7\tw8"), items[5]]
    want = score_all(documents, items)
    assert len(want) > 1000
    assert searched(spark, documents, items) == want


def test_odd_rows(spark):
    documents = [(r[0], r[1]) for r in corpora.odd_rows()]
    items = [(i, t) for i, (_, t) in enumerate(documents[:14])]
    found = searched(spark, documents, items)
    want = score_all(documents, items)
    assert {r[:2] + r[3:] for r in found} == {r[:2] + r[3:] for r in want}
    assert searched(spark, [], items) == searched(spark, documents, []) == searched(spark, documents, [(1, None)]) == set()


def test_long_texts_are_cut_between_terms():
    text = ("aé " * 50 + "b" * 300 + "-" + "c" * 10).encode()
    for size in (1, 7, 64, 1000):
        parts = [part for _, part in rs.pieces([text, None], size)]
        assert b" ".join(parts).split() == text.replace(b"-", b" ").split()


def test_sums_stay_exact_in_small_steps():
    pick = np.random.default_rng(1)
    weights = pick.integers(1, 2**31, 50)
    tile = rs.Tile([np.arange(50), np.arange(0, 50, 3)], weights)
    assert tile.step < 50
    impact = pick.integers(1, 10**6, 50)
    exact = [sum(int(w) * int(i) for w, i in zip(weights[::s], impact[::s])) for s in (1, 3)]
    assert tile.scores(np.zeros(50, int), np.arange(50), impact, 1).tolist() == [exact]
