"""Token ids of many texts, with each distinct word tokenized once.

Byte-level BPE tokenizers first split a text into words and then merge bytes
inside each word, so a word's ids don't depend on its neighbours.  The split
is done here for megabytes at a time with numpy; the tokenizer itself sees
only words that this worker hasn't met before.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from functools import cache

import numpy as np
import tiktoken

from landfall.llm.words import mix, places

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Words whose ids are remembered; beyond that the memory starts afresh.
MEMORY = 1_500_000


@cache
def char_classes() -> np.ndarray:
    """Class of every code point, as the split pattern sees it."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for point in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(point))[0]
        if kind == "L":
            classes[point] = LETTER
        elif kind == "N":
            classes[point] = NUMBER
    # White space as Unicode defines it; str.isspace() counts four control characters more.
    classes[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return classes


def word_starts(points: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Where words start in the code points of texts that begin at ``begin``.

    A word is a run of letters, of numbers or of other signs, with one blank
    before it if there is one; an English ending such as 's or 'll; or what
    remains of a run of white space.
    """
    n = len(points)
    kind = char_classes()[points]
    new_text = np.zeros(n + 1, bool)
    new_text[begin] = True
    new_text[n] = True
    start = new_text[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    # The last white space before a sign leaves its run, and a blank joins that sign.
    last = space & ~new_text[1:]
    last[:-1] &= ~space[1:]
    last[-1:] = False
    start |= last
    after_blank = np.zeros(n, bool)
    after_blank[1:] = (last & (points == 32))[:-1]
    start &= ~after_blank
    # Endings: an apostrophe that starts a word, then s, t, m, d, re, ve or ll.
    quote = np.flatnonzero((points == 39) & start)
    if len(quote):
        ahead = np.concatenate([points, [0, 0]])
        ends = np.concatenate([new_text, [True]])
        one, two = ahead[quote + 1], ahead[quote + 2]
        short = ~ends[quote + 1] & np.isin(one, [ord(c) for c in "stmd"])
        long = ~ends[quote + 1] & ~ends[quote + 2] & (((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l"))))
        start[quote[short | long] + 1] = False
        for found, size in ((quote[short], 2), (quote[long & ~short], 3)):
            rest = found + size
            start[rest[rest < n]] = True
    return np.flatnonzero(start)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary of a byte-level tokenizer.

    Printable bytes of Latin-1 stand for themselves, the others for the code
    points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(path: str) -> tuple[tiktoken.Encoding, dict[str, int]]:
    """The byte-level BPE of a tokenizer file, for single words, and its added tokens.

    Such vocabularies number their tokens in the order in which they were
    merged, so the ids serve as merge ranks; a file that doesn't is refused.
    So is one whose added tokens take in white space or only match whole words.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], content.get("added_tokens") or []
    for token in added:
        if token.get("single_word") or token.get("lstrip") or token.get("rstrip"):
            raise ValueError(f"the added token {token['content']} in {path} matches by its surroundings")
    letters, vocab = byte_letters(), model["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids in {path} don't follow its merges")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if i < 256 or i <= merged[-1]}
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}), {token["content"]: token["id"] for token in added}


class WordTokenizer:
    """Ids of texts under one tokenizer file, remembering the ids of words.

    Ids equal those of the ``tokenizers`` library for the same file.  Where a
    text holds the string of an added token, it gets that token's id.
    """

    def __init__(self, path: str):
        self.encoding, self.added = load_encoding(path)
        # The longest of several that start at one place counts.
        self.find_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of words, sorted
        self.slot = np.zeros(0, np.int64)  # the slot of each
        self.hashes = np.zeros(0, np.uint64)  # hash of the word in each slot
        self.begin = np.zeros(1, np.int64)  # its ids are ids[begin[slot]:begin[slot + 1]]
        self.ids = np.zeros(0, np.uint32)
        self.near = np.zeros(1 << 22, np.int32)  # a slot for the top bits of a hash

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenize new words, given in hash order, and remember their ids."""
        ids = [self.encoding.encode_ordinary(word) for word in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        slots = len(self.hashes) + np.arange(len(ids))
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for own in ids for i in own), np.uint32, int(sizes.sum()))])
        self.hashes = np.concatenate([self.hashes, hashes])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.slot = np.insert(self.slot, at, slots)
        self.near[(hashes >> np.uint64(42)).astype(np.int64)] = slots

    def slots(self, hashes: np.ndarray, word) -> np.ndarray:
        """The slot of each hash; ``word(i)`` is the i-th word, asked for if it is new."""
        if not len(self.hashes):
            slot, missed = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        else:
            slot = self.near[(hashes >> np.uint64(42)).astype(np.int64)].astype(np.int64)
            missed = np.flatnonzero(self.hashes[slot] != hashes)
        if len(missed):
            distinct, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
            new = ~np.isin(distinct, self.known, assume_unique=True)
            if new.any():
                self.learn(distinct[new], [word(i) for i in missed[first[new]].tolist()])
            slot[missed] = self.slot[np.searchsorted(self.known, distinct)][which]
        return slot

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin (one more entry than texts)."""
        if self.find_added is None or not any(map(self.find_added.search, texts)):
            return self.encode_words(texts)
        # Every second part of a text is an added token; the others are texts of their own.
        parts = [self.find_added.split(text) for text in texts]
        is_added = np.array([i % 2 == 1 for own in parts for i in range(len(own))])
        flat = [part for own in parts for part in own]
        ids, edges = self.encode_words(["" if added else part for part, added in zip(flat, is_added)])
        own_ids = np.array([self.added[flat[i]] for i in np.flatnonzero(is_added)], np.uint32)
        ids = np.insert(ids, edges[:-1][is_added], own_ids)
        edges = edges + np.concatenate([[0], np.cumsum(is_added)])
        return ids, edges[np.concatenate([[0], np.cumsum([len(own) for own in parts])])]

    def encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`encode` for texts without added tokens."""
        joined = "".join(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        edges = np.concatenate([[0], np.cumsum(sizes)])
        if not joined:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if len(self.hashes) > MEMORY:
            self.forget()
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        start = word_starts(points, edges[:-1][sizes > 0])
        spans = np.diff(np.append(start, len(points)))
        factors = places(int(spans.max()))
        value = (points + np.uint64(1)) * factors[np.arange(len(points)) - np.repeat(start, spans)]
        slot = self.slots(mix(np.add.reduceat(value, start)), lambda i: joined[start[i] : start[i] + spans[i]])
        begin = self.begin[slot]
        count = self.begin[slot + 1] - begin
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, edges)]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process for one file."""
    return WordTokenizer(path)
