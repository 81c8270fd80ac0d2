"""Language identification from averaged subword embeddings.

Every window of two to four bytes of a text is hashed to an embedding, the
embeddings are averaged, and a linear softmax gives the languages' chances.
The model is trained here by stochastic gradient descent on a bounded sample
of labelled documents.  Rows set aside from that sample calibrate the scores
and give the score under which a prediction is better rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.words import chunks

BUCKETS = 1 << 14
WIDTH = 16
GRAMS = (2, 3, 4)
UNKNOWN = "und"
PAD = b"    "

# Letters count in lower case, and every other ASCII character as a blank.
_CLASS = np.full(256, 32, np.uint32)
_CLASS[97:123] = np.arange(97, 123)
_CLASS[65:91] = np.arange(97, 123)
_CLASS[128:] = np.arange(128, 256)


class Model(NamedTuple):
    """Logits per subword bucket; the last bucket is for no subword and stays zero."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    scale: float  # what the averaged logits are multiplied by for calibrated chances
    accept: float  # predictions with lower scores are better rejected


def subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords, one row per size, and where each text starts."""
    padded = PAD.join([b"", *texts, b""])
    letters = _CLASS[np.frombuffer(padded, np.uint8)]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    start = np.cumsum(np.append(0, sizes[:-1] + len(PAD))) + len(PAD)
    n = len(letters) - max(GRAMS) + 1
    own = np.zeros(len(letters), bool)
    for at, size in zip(start.tolist(), sizes.tolist()):
        own[at - 1 : at + size] = True  # with the blank before the text
    value, rows = np.zeros(n, np.uint32), []
    for k in range(max(GRAMS)):
        value = value * np.uint32(0x01000193) ^ letters[k : k + n]
        if k + 1 in GRAMS:
            rows.append(np.where(own[:n], (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14), BUCKETS))
    return np.stack(rows), start - 1


def averages(texts: list[bytes], logits: np.ndarray) -> np.ndarray:
    """Mean logits over the subwords of each text."""
    buckets, start = subwords(texts)
    total = sum(np.add.reduceat(logits[row], start, axis=0) for row in buckets)
    counts = np.array([len(GRAMS) * (len(text) + 1) for text in texts])
    return total / counts[:, None]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[bytes], langs: list[str], epochs: int = 3, batch: int = 32, rate: float = 60.0, error: float = 0.01, seed: int = 7) -> Model:
    """Fit a model to labelled texts.

    Each text also serves through one short stretch of it, so that short
    texts are learnt too.  One text in ten is set aside: the scale of the
    scores is the one that suits those best, and ``accept`` is the lowest
    score whose predictions and all above are wrong at most ``error`` of the
    time.
    """
    draw = np.random.default_rng(seed)
    languages = sorted(set(langs))
    target = np.array([languages.index(x) for x in langs])

    def stretch(text: bytes) -> bytes:
        size = int(draw.integers(10, 120))
        at = int(draw.integers(0, max(1, len(text) - size)))
        return text[at : at + size]

    aside = np.arange(len(texts)) % 10 == 9
    if aside.sum() < 20:
        aside[:] = False
    fit = np.flatnonzero(~aside)
    embed = draw.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    weight = draw.normal(0, 0.5, (WIDTH, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = draw.permutation(np.concatenate([fit, fit + len(texts)]))
        for i in range(0, len(order), batch):
            rows = order[i : i + batch]
            own = [stretch(texts[r - len(texts)]) if r >= len(texts) else texts[r] for r in rows]
            buckets, start = subwords(own)
            ends = np.append(start[1:], buckets.shape[1])
            share = np.stack([np.bincount(buckets[:, a:b].ravel(), minlength=BUCKETS + 1)[:BUCKETS] for a, b in zip(start, ends)]).astype(np.float32)
            share /= np.maximum(share.sum(axis=1, keepdims=True), 1)
            hidden = share @ embed
            wrong = softmax(hidden @ weight + bias)
            wrong[np.arange(len(rows)), target[rows % len(texts)]] -= 1
            wrong /= len(rows)
            to_embed = share.T @ (wrong @ weight.T)
            weight -= 0.02 * step * hidden.T @ wrong
            bias -= 0.002 * step * wrong.sum(axis=0)
            embed -= step * to_embed
    logits = np.vstack([embed @ weight, np.zeros((1, len(languages)), np.float32)]).astype(np.float32)

    scale, accept = 1.0, 0.0
    if aside.any():
        held = [t for i in np.flatnonzero(aside) for t in (texts[i], stretch(texts[i]))]
        truth = np.repeat(target[aside], 2)
        raw = averages(held, logits) + bias
        scales = 2.0 ** np.arange(-3, 4, 0.25)
        loss = [-np.log(np.maximum(softmax(raw * s)[np.arange(len(truth)), truth], 1e-9)).mean() for s in scales]
        scale = float(scales[int(np.argmin(loss))])
        chance = softmax(raw * scale)
        score, wrong = chance.max(axis=1), chance.argmax(axis=1) != truth
        order = np.argsort(-score)
        fine = np.flatnonzero(np.cumsum(wrong[order]) <= error * np.arange(1, len(order) + 1))
        accept = float(score[order[fine[-1]]]) if len(fine) else 1.0
    return Model(languages, logits, bias, scale, accept)


def sample_labelled(docs: DataFrame, rows: int) -> tuple[list[bytes], list[str]]:
    """Texts and languages of up to ``rows`` documents, drawn by the hash of their id."""
    known = docs.filter("lang is not null and length(text) > 0").select("text", "lang", F.xxhash64("doc_id", "text").alias("draw"))
    # The greatest hash that is drawn comes first, so that only the texts of the sample move.
    last = known.select("draw").orderBy("draw").limit(rows).agg(F.max("draw")).first()[0]
    drawn = sorted(known.filter(F.col("draw") <= last).collect(), key=lambda r: (r["draw"], r["lang"]))[:rows] if last is not None else []
    return [r["text"].encode() for r in drawn], [r["lang"] for r in drawn]


def predict_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """Language of every text under ``model``.

    Returns ``doc_id, lang_pred, score, accepted``, one row per row of
    ``docs``.  ``score`` is the calibrated chance of ``lang_pred``, and
    ``accepted`` is false where that is too low to rely on.  Null texts,
    texts without a letter and all texts without a model are ``und`` with
    score 0.  Only ``text`` is used for the prediction.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for first, last in chunks(texts, 1 << 20):
                own = texts[first:last]
                lang, score = [UNKNOWN] * len(own), np.zeros(len(own))
                spoken = [i for i, text in enumerate(own) if model and any(map(str.isalpha, text))]
                if spoken:
                    chance = softmax((averages([own[i].encode() for i in spoken], model.logits) + model.bias) * model.scale)
                    score[spoken] = np.minimum(chance.max(axis=1), 1)
                    for i, k in zip(spoken, chance.argmax(axis=1)):
                        lang[i] = model.languages[k]
                accepted = (score > 0) & (score >= (model.accept if model else 1))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(lang), pa.array(score), pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double, accepted boolean")


def identify_languages(docs: DataFrame, learn_from: DataFrame, sample: int = 3000) -> DataFrame:
    """Train on up to ``sample`` labelled rows of ``learn_from`` and predict all of ``docs``."""
    texts, langs = sample_labelled(learn_from, sample)
    return predict_language(docs, train(texts, langs) if texts else None)
