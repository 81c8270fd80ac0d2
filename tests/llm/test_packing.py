import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import packing, tokens
from tests.llm.corpora import frame, odd_rows

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(FILE)
WORDS = tokens.WordTokenizer(FILE)


def check(rows, packed, most_padding=0.05):
    """Every id lies in one piece, and sequences have no gaps and little padding."""
    ids = [[*e.ids, 1] for e in TOKENIZER.encode_batch([text or "" for _, text in rows], add_special_tokens=False)]
    want = Counter((doc_id, len(own)) for (doc_id, _), own in zip(rows, ids))
    assert Counter((r["doc_id"], r["doc_tokens"]) for r in packed if r["start"] == 0) == want
    crcs = {(doc_id, s, min(2048, len(own) - s)): zlib.crc32(np.array(own[s : s + 2048], "<u4").tobytes()) for (doc_id, _), own in zip(rows, ids) for s in range(0, len(own), 2048)}
    assert {(r["doc_id"], r["start"], r["length"]): r["ids_crc32"] for r in packed} == crcs
    assert sum(r["length"] for r in packed) == sum(map(len, ids))
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["padded_length"]))
    padding = 0
    for own in sequences.values():
        at = 0
        for offset, length, _ in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048 and {p for *_, p in own} == {at if at & (at - 1) == 0 else 2048}
        padding += own[0][2] - at
    assert padding <= most_padding * sum(map(len, ids)) + 2048


def test_odd_rows(spark):
    rows = odd_rows()
    check([r[:2] for r in rows], packing.pack_documents(frame(spark, rows), FILE).collect())


def test_documents_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").repartition(5)
    check([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()], packing.pack_documents(docs, FILE).collect(), 0.01)


def test_pieces_hold_their_ids(spark):
    for r in packing.token_pieces(frame(spark, odd_rows()), FILE, with_ids=True).collect():
        assert len(r["ids"]) == r["length"]
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]


def test_empty_table(spark):
    assert packing.pack_documents(frame(spark, odd_rows()).limit(0), FILE).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("'stmdrevlaZ1½ \n\t\r 　\x1c\x85!é漢😀"), max_size=14), max_size=6))
def test_ids_equal_the_tokenizer(texts):
    ids, edges = WORDS.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [e.ids for e in TOKENIZER.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["<|endoftext|>", "<|endof", "text|>", " ", "\n", "'s", "a", "é1"]), max_size=8).map("".join), max_size=5))
def test_added_tokens_have_their_own_ids(texts):
    texts = [*texts, "one<|endoftext|> two"]
    ids, edges = WORDS.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [e.ids for e in TOKENIZER.encode_batch(texts, add_special_tokens=False)]
    assert 50256 in ids


def test_pieces_of_texts_with_added_tokens(spark):
    texts = ["<|endoftext|>", "one <|endoftext|><|endoftext|>\ntwo" * 700, "three"]
    rows = [(i, text, None, None, 0, None, None) for i, text in enumerate(texts)]
    check([r[:2] for r in rows], packing.pack_documents(frame(spark, rows), FILE).collect())


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), max_size=20))
def test_histogram_packing_is_sound(histogram):
    places, filled = packing.pack_histogram(histogram, 64)
    held = Counter()
    for length in histogram:
        own = [p for p in places.tolist() if p[0] == length]
        ends = [p[1] for p in own[1:]] + [histogram[length]]
        for (_, rank, first, offset), end in zip(own, ends):
            for sequence in range(first, first + end - rank):
                held[sequence] += length
                assert offset + length <= 64
    assert sum(held.values()) == sum(k * n for k, n in histogram.items())
    assert all(0 < n <= 64 for n in held.values())
