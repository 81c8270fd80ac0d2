"""Quality rules: word and line counts, and bands of compression ratios.

Text that repeats itself compresses too well and noise hardly at all.  The
ratio of plain prose rises with its length, so the bands that a document or
a chunk of it may lie in are given per length and interpolated between
lengths.  Every chunk is judged by itself: chunks catch a long document whose
faulty stretches a good whole would hide, and the other way round.

The bands hold for one byte per letter.  UTF-8 takes two or three for most
alphabets, which compress to little more, so texts in those are judged with
one byte for each character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from landfall.llm.words import SHINGLE, SPACES, Words, chunks

SYMBOLS = b"#*$%&|<>"
LEVEL = 3
CHUNK = 1024

#: Length in bytes, least and greatest ratio of length to compressed length of a whole document.
DOCUMENT_BANDS = (
    (32, 0.60, 1.10),
    (64, 0.70, 1.20),
    (128, 0.80, 1.38),
    (256, 0.95, 1.68),
    (512, 1.15, 1.82),
    (1024, 1.30, 2.01),
    (2048, 1.40, 2.16),
    (4096, 1.45, 2.26),
    (8192, 1.50, 2.37),
    (16384, 1.50, 2.47),
    (32768, 1.50, 2.57),
    (131072, 1.50, 2.75),
)
#: The same for a chunk. The least ratios lie just above those of base64, which short documents may come near.
CHUNK_BANDS = (
    (32, 0.60, 1.10),
    (64, 0.80, 1.38),
    (128, 0.97, 1.60),
    (256, 1.10, 1.80),
    (512, 1.22, 1.95),
    (1024, 1.30, 2.06),
)
#: Least and greatest median ratio of a document's chunks, which varies less than single ones.
MEDIAN_BAND = (1.25, 2.00)
#: Kinds of characters outside ASCII that a text in an alphabet has, at most.
ALPHABET = 128
#: Greatest share of a document's chunks that may lie outside their bands.
MAX_BAD_CHUNKS = 0.1

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside five-word windows that the text holds twice or more."""
    value, whole = words.windows()
    # Windows that cross texts get values of their own, so they never match.
    value = np.where(whole, value + words.owner[: len(value)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.arange(len(value), dtype=np.uint64))
    order = np.argsort(value, kind="stable")
    same = value[order[1:]] == value[order[:-1]]
    twice = np.zeros(len(value), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    twice &= whole
    covered = np.zeros(len(words.start), bool)
    for k in range(SHINGLE):
        covered[k : k + len(twice)] |= twice
    return np.bincount(words.owner[covered], minlength=words.n_texts)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def text_counts(texts: list[bytes]) -> np.ndarray:
    """One row per text with the columns of :data:`COUNTS`."""
    words = Words(texts)
    # A character is a byte that doesn't continue another; white space is no word.
    in_word = ((words.bytes & 0xC0) != 0x80) & ~np.isin(words.bytes, np.frombuffer(SPACES, np.uint8))
    return np.stack(
        [words.count, words.per_text(in_word), words.per_text(_SYMBOL[words.bytes]), np.fromiter(map(repeated_lines, texts), np.int64, len(texts)), repeated_words(words)],
        axis=1,
    )


def one_byte_each(text: bytes) -> bytes:
    """A text in another alphabet than the Latin one with one byte per character; any other text as it is.

    Texts with more kinds of characters than an alphabet has, as in Chinese,
    say more with each, and fit the bands with all their bytes.
    """
    if text.isascii():
        return text
    marks = np.frombuffer(text, np.uint8)
    # More than one character in three takes several bytes, which no language in Latin letters comes near.
    if 3 * np.count_nonzero(marks >= 0xC0) <= np.count_nonzero((marks & 0xC0) != 0x80):
        return text
    letters = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    kinds, which = np.unique(np.maximum(letters, 127), return_inverse=True)
    return text if len(kinds) > ALPHABET else np.where(letters < 128, letters, 127 + which).astype(np.uint8).tobytes()


def cut_chunks(text: bytes) -> list[bytes]:
    """All of a text in chunks; a last one too short for any band stays with the chunk before it."""
    edges = [*range(0, len(text), CHUNK), len(text)]
    if len(edges) > 2 and edges[-1] - edges[-2] < CHUNK_BANDS[0][0]:
        del edges[-2]
    return [text[a:b] for a, b in zip(edges, edges[1:])]


def in_bands(bands: tuple, size: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Whether ratios of texts of ``size`` bytes look like plain prose."""
    lengths, least, most = np.array(bands).T
    at = np.log2(np.maximum(size, 1))
    return (ratio >= np.interp(at, np.log2(lengths), least)) & (ratio <= np.interp(at, np.log2(lengths), most))


def compression(texts: list[bytes], pack: zstandard.ZstdCompressor) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the ratio of the whole, the median ratio of its full chunks, and whether all of it looks like plain prose."""

    def ratios(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        size = np.fromiter(map(len, parts), np.int64, len(parts))
        return size, size / np.fromiter((len(pack.compress(part)) for part in parts), np.int64, len(parts))

    size, whole = ratios(texts)
    middle, good = whole.copy(), in_bands(DOCUMENT_BANDS, size, whole)
    for i in np.flatnonzero(size >= CHUNK):
        sizes, own = ratios(cut_chunks(texts[i]))
        middle[i] = np.median(own[sizes >= CHUNK])
        good[i] &= MEDIAN_BAND[0] <= middle[i] <= MEDIAN_BAND[1] and np.mean(~in_bands(CHUNK_BANDS, sizes, own)) <= MAX_BAD_CHUNKS
    return whole, middle, good


def judge_quality(docs: DataFrame, min_words: int = 10, max_repeated: int = 20) -> DataFrame:
    """Counts, compression ratios and a verdict for every document.

    Returns ``doc_id``, the columns of :data:`COUNTS`, ``ratio`` and
    ``chunk_ratio`` (the median), ``base_failed`` (fewer than ``min_words`` words, or over
    ``max_repeated`` percent of them repeated) and ``kept`` (not
    ``base_failed``, the ratio and the median in their bands, and at most
    :data:`MAX_BAD_CHUNKS` of the chunks outside theirs), one row per row of
    ``docs``.  Null and empty texts have no words and are not kept.  Other
    columns of ``docs`` are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            texts = [text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()]
            for start, end in chunks(texts):
                own = texts[start:end]
                counts = text_counts(own)
                whole, middle, good = compression([one_byte_each(text) for text in own], pack)
                failed = (counts[:, 0] < min_words) | (100 * counts[:, 4] > max_repeated * counts[:, 0])
                kept = ~failed & good
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), *[pa.array(c) for c in counts.T], pa.array(whole), pa.array(middle), pa.array(failed), pa.array(kept)],
                    ["doc_id", *COUNTS, "ratio", "chunk_ratio", "base_failed", "kept"],
                )

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, {counts}, ratio double, chunk_ratio double, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their columns.

    Rows that share a ``doc_id`` are judged one by one, and stay together if
    any of them is kept.
    """
    from pyspark.sql import functions as F

    good = judge_quality(docs).filter("kept").select(F.col("doc_id").alias("of")).distinct()
    return docs.select(F.struct("*").alias("doc")).join(good, F.col("doc.doc_id").eqNullSafe(F.col("of")), "left_semi").select("doc.*")
