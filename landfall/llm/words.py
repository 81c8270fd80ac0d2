"""Words, shingles and their hashes for many texts at once.

The functions work on the UTF-8 bytes of a few megabytes of text with numpy
and know where each text begins, so tasks never loop over words in Python.
A word is a longest run of characters other than space, tab, newline,
vertical tab, form feed and carriage return.  All of those are single bytes
in UTF-8, so splitting bytes equals splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
SHINGLE = 5
CHUNK_BYTES = 2 << 20
CHUNK_TEXTS = 1 << 12
#: Bits of a shingle's hash. With the number of its text in a chunk it fills 64, so that one sort orders all sets of a chunk.
SHINGLE_BITS = 52

_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[_IS_SPACE] = 0
_PLACE = _random.integers(1, 2**63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _random.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def places(n: int) -> np.ndarray:
    """Odd random multipliers for the first ``n`` byte places of a word."""
    if n <= len(_PLACE):
        return _PLACE
    return np.concatenate([_PLACE, mix(np.arange(len(_PLACE), n, dtype=np.uint64)) | np.uint64(1)])


def chunks(texts: Sequence[bytes], size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of at most 4096 consecutive texts of about ``size`` bytes together; a longer text stands alone."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if i - start == CHUNK_TEXTS or (held and held + len(text) > size):
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


class Words:
    """The words of some texts, in order, with the text each belongs to.

    ``bytes`` are the texts, each followed by a newline, beginning at
    ``text_start``.  Word ``i`` spans ``start[i]:end[i]`` of them and belongs
    to text ``owner[i]``; text ``t`` owns words ``first[t]:first[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], lower: bool = False):
        self.n_texts = len(texts)
        joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.bytes = _LOWER[joined] if lower else joined
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.text_start = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        inside = np.zeros(len(joined) + 1, bool)
        np.logical_not(_IS_SPACE[joined], out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.first = np.append(np.searchsorted(self.start, self.text_start), len(self.start))
        self.count = np.diff(self.first)
        self.owner = np.repeat(np.arange(self.n_texts), self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        # Sum of (random value of the byte) x (random value of its place).
        begin = self.start[0]
        spans = np.diff(np.append(self.start, len(self.bytes)))
        place = np.arange(begin, len(self.bytes)) - np.repeat(self.start, spans)
        factors = places(int((self.end - self.start).max()))
        value = _BYTE[self.bytes[begin:]] * factors[np.minimum(place, len(factors) - 1)]
        return mix(np.add.reduceat(value, self.start - begin))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the five words from each word on, and whether all five lie in one text."""
        h = self.hashes()
        n = max(0, len(h) - SHINGLE + 1)
        total = np.zeros(n, np.uint64)
        for k in range(SHINGLE):
            total += h[k : k + n] * _STEP[k]
        return mix(total), self.owner[:n] == self.owner[SHINGLE - 1 :]

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        return np.add.reduceat(marks, self.text_start, dtype=np.int64) if self.n_texts else np.zeros(0, np.int64)


def shingle_sets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct five-word shingles of each text, lower-cased in A to Z.

    Returns the hashes of all texts, sorted within each text, and the
    position where each text's begin (one more entry than texts).  A text of
    one to four words has its whole word sequence as its only shingle; a text
    without words has none.  ``texts`` are at most 4096, as :func:`chunks` gives.
    """
    words = Words(texts, lower=True)
    value, whole = words.windows()
    owner = words.owner[: len(value)][whole]
    value = value[whole]
    few = np.flatnonzero((words.count > 0) & (words.count < SHINGLE))
    if len(few):
        h = words.hashes()
        extra = np.zeros(len(few), np.uint64)
        for k in range(SHINGLE - 1):
            has = words.count[few] > k
            extra[has] += h[words.first[few[has]] + k] * _STEP[k]
        value = np.concatenate([value, mix(extra + words.count[few].astype(np.uint64))])
        owner = np.concatenate([owner, few])
    keyed = np.sort((owner.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (value >> np.uint64(64 - SHINGLE_BITS)))
    keep = np.ones(len(keyed), bool)
    keep[1:] = keyed[1:] != keyed[:-1]
    keyed = keyed[keep]
    edges = np.searchsorted(keyed, np.arange(len(texts), dtype=np.uint64) << np.uint64(SHINGLE_BITS))
    return keyed & np.uint64((1 << SHINGLE_BITS) - 1), np.append(edges, len(keyed))
