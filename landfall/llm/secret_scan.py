"""Finding credentials in texts, with column expressions only.

Three patterns find named secrets, access key ids and long hexadecimal
strings.  Other long tokens are compared with two sources: random characters
of the alphabet they appear to be encoded in, and ordinary text, whose letters
follow each other as in the whole corpus.  The ratio of the two likelihoods
bounds the chance that ordinary text looks so random.  Benjamini and
Hochberg's procedure, applied over all tokens of a length band, keeps the
expected share of ordinary text among the reported tokens under a limit.
Tokens that are neither, such as repeated patterns, fail a battery of
randomness tests: chi-squared uniformity of the characters, runs above and
below the middle of the alphabet, and correlation of neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.streaming.state import checkpoint_state

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"

#: In the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings with letters, narrowest first: pattern and alphabet.
ENCODINGS = (
    (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[a-z]+$", LOWER),
    (r"^[A-Z]+$", UPPER),
    (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"^[a-z0-9]+$", DIGITS + LOWER),
    (r"^[A-Z0-9]+$", DIGITS + UPPER),
    (r"^[A-Za-z]+$", UPPER + LOWER),
    (r"^[A-Za-z0-9]+$", DIGITS + UPPER + LOWER),
    (r"^[A-Za-z0-9+/_-]+$", DIGITS + UPPER + LOWER + "+/-_"),
)
#: Share of places in ordinary names where the next character is of the same kind: digit, capital, small letter or sign.
STAY = 0.75
#: Greatest sum of the squared scores of the three randomness tests; about one random token in a thousand has more.
MAX_SCORE = 25
#: Shortest tokens of the length bands.
BANDS = (20, 32, 64)
#: Steps per power of ten in which p-values are counted, and the last step.
STEPS, LAST = 10, 300
SPANS = "array<struct<start:int,end:int,value:string>>"


def hold(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, though lambdas in ``use`` read it for each element."""
    return F.transform(F.array(value), use)[0]


def in_blocks(values: Column) -> Column:
    """An array cut into about as many arrays as each of them has elements."""

    def cut(held: Column) -> Column:
        n = F.greatest(F.size(held), F.lit(1))
        width = F.ceil(F.sqrt(n)).cast("int")
        return F.transform(F.sequence(F.lit(0), F.ceil(n / width).cast("int") - 1), lambda i: F.slice(held, i * width + 1, width))

    return hold(values, cut)


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as ``start, end, value``, in code points, end exclusive.

    The text between matches gives their places, since matches themselves
    come without any.  Places are summed up within blocks of matches first and
    then over the blocks, as each sum copies the spans before it.
    """
    p = F.lit(pattern)
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(between.alias("gap"), F.transform(F.regexp_extract_all(text, p, F.lit(0)), F.length).alias("size"), F.regexp_extract_all(text, p, F.lit(group)).alias("value"))
    found = F.filter(found, lambda m: m["size"].isNotNull())

    def add(done: Column, m: Column) -> Column:
        begin = done["at"] + m["gap"]
        span = F.struct(begin.alias("start"), (begin + m["size"]).alias("end"), m["value"].alias("value"))
        return F.struct((begin + m["size"]).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct((done["at"] + s["start"]).alias("start"), (done["at"] + s["end"]).alias("end"), s["value"].alias("value")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["blocks"], F.array(moved)).alias("blocks"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    blocks = F.transform(in_blocks(found), lambda block: F.aggregate(block, none, add))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    spans = F.aggregate(blocks, start, add_block, lambda done: F.flatten(done["blocks"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def apart(tokens: Column, fixed: Column) -> Column:
    """The ``tokens`` that overlap none of the ``fixed`` spans.

    Spans of one kind don't overlap each other, so only the last that begins
    before a token's end can reach into it, and that is in the last such block.
    """

    def reached(t: Column, blocks: Column) -> Column:
        last = F.try_element_at(F.filter(blocks, lambda b: F.get(b, 0)["start"] < t["end"]), F.lit(-1))
        return F.coalesce(F.exists(last, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])), F.lit(False))

    kinds = F.array(*[in_blocks(F.filter(fixed, lambda s: s["kind"] == kind)) for kind in range(3)])
    return hold(kinds, lambda held: F.filter(tokens, lambda t: ~F.exists(held, lambda blocks: reached(t, blocks))))


def letter_table(docs: DataFrame) -> Column:
    """Logarithms of the chance of each letter after each other in all texts of ``docs``, case ignored.

    The entry for letter ``b`` after letter ``a``, counted from 1, is at
    ``27 * a + b``; 0 stands for anything else, which has no cost here.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{2,}"), F.lit(0))).alias("word"))
    pairs = words.select(F.explode(F.regexp_extract_all("word", F.lit("(?=(..))"), F.lit(1))).alias("pair"))
    # At most 676 rows.
    counts = {r["pair"]: r["count"] for r in pairs.groupBy("pair").count().collect()}
    total = sum(counts.values())
    single = {b: (sum(counts.get(a + b, 0) for a in LOWER) + 1) / (total + 26) for b in LOWER}
    table = [0.0, *[math.log10(single[b]) for b in LOWER]]
    for a in LOWER:
        after = sum(counts.get(a + b, 0) for b in LOWER)
        chances = [(counts.get(a + b, 0) + 26 * single[b]) / (after + 26) for b in LOWER]
        # Names and foreign words hold pairs that the corpus hardly has.
        table += [0.0, *[math.log10(0.95 * chance + 0.05 / 26) for chance in chances]]
    return F.split(F.lit(" ".join(map(repr, table))), " ").cast("array<double>")


def text_likelihood(token: Column, letters: Column) -> Column:
    """Logarithm of the likelihood of ``token`` as ordinary text, with the :func:`letter_table` ``letters``."""
    kinds = F.translate(token, DIGITS + UPPER + LOWER + "+/-_", "0" * 10 + "A" * 26 + "a" * 26 + "-" * 4)
    n, n_kinds = F.length(token), F.size(F.array_distinct(F.split(kinds, "")))
    changes = F.length(F.regexp_replace(kinds, r"(.)\1*", "x")) - 1
    stays = n - 1 - changes
    shape = F.when(n_kinds > 1, stays * math.log10(STAY) + changes * F.log10((1 - STAY) / (n_kinds - 1))).otherwise(0.0)
    digits, signs = (n - F.length(F.replace(kinds, F.lit(kind), F.lit(""))) for kind in "0-")
    start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("sum"))

    def step(done: Column, c: Column) -> Column:
        here = F.instr(F.lit(LOWER), c)
        return F.struct(here.alias("before"), (done["sum"] + F.get(letters, done["before"] * 27 + here)).alias("sum"))

    return shape - digits - signs * math.log10(4) + F.aggregate(F.split(F.lower(token), ""), start, step, lambda done: done["sum"])


def random_score(token: Column, alphabet: str) -> Column:
    """Sum of the squared scores of three tests whether the characters of ``token`` are drawn evenly from ``alphabet``."""
    k, n = len(alphabet), F.length(token)
    counts = F.transform(F.array(*map(F.lit, alphabet)), lambda c: n - F.length(F.replace(token, c, F.lit(""))))
    chi = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c) * k / n - n
    uneven = (chi - (k - 1)) / math.sqrt(2 * (k - 1))

    place = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - (k + 1) / 2)
    pairs = F.arrays_zip(F.slice(place, F.lit(1), n - 1).alias("a"), F.slice(place, F.lit(2), n - 1).alias("b"))
    changes = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0)))
    runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1.0) / 2)
    spread = (k * k - 1) / 12
    serial = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["a"] * p["b"]) / spread / F.sqrt(n - 1.0)
    return uneven * uneven + runs * runs + serial * serial


def token_chance(token: Column, letters: Column) -> Column:
    """Greatest chance that ordinary text looks as random as ``token`` in its narrowest encoding.

    It is 1 for tokens that fail the randomness tests, and null for tokens
    without letters.  By Markov's inequality, text is at most this likely to
    reach such a ratio of likelihoods.
    """
    size, score = F.when(~token.rlike("[A-Za-z]"), F.lit(None).cast("int")), F.when(~token.rlike("[A-Za-z]"), F.lit(None).cast("double"))
    for pattern, alphabet in ENCODINGS:
        size = size.when(token.rlike(pattern), F.lit(len(alphabet)))
        score = score.when(token.rlike(pattern), random_score(token, alphabet))
    ratio = text_likelihood(token, letters) + F.length(token) * F.log10(size)
    return F.when(score > MAX_SCORE, F.lit(1.0)).otherwise(F.pow(F.lit(10.0), F.least(F.lit(0.0), ratio)))


def band(size: Column) -> Column:
    """The length band of a token: its shortest length."""
    return F.element_at(F.filter(F.array(*map(F.lit, BANDS)), lambda b: b <= size), -1)


def step_of(chance: Column) -> Column:
    """The power of ten of a chance, in whole steps."""
    return F.least(F.lit(LAST), F.floor(-F.log10(F.greatest(chance, F.lit(1e-30))) * STEPS)).cast("int")


def first_steps(tokens: DataFrame, rate: float) -> dict[int, int]:
    """Per length band, the step of chance from which on tokens are reported.

    ``tokens`` has ``band`` and ``step``.  A step passes if the tokens that
    text alone would bring there or beyond, out of all, are at most ``rate``
    of those found there.
    """
    by_band = Window.partitionBy("band")
    beyond = by_band.orderBy(F.col("step").desc())
    counts = tokens.groupBy("band", "step").agg(F.count(F.lit(1)).alias("n"))
    expected = F.sum("n").over(by_band) * F.pow(F.lit(10.0), -F.col("step") / STEPS)
    passed = counts.select("band", "step", (expected <= rate * F.sum("n").over(beyond)).alias("passed")).filter("passed")
    # At most one row per band.
    return {r["band"]: r["first"] for r in passed.groupBy("band").agg(F.min("step").alias("first")).collect()}


def of_kind(spans: Column, kind: int) -> Column:
    """Spans as ``start, kind, end``, which sort as they are to be listed."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def scan_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Spans of likely credentials in every text of ``docs``.

    Returns ``doc_id`` and ``spans``, an array of ``start, kind, end`` in code
    points with ``end`` exclusive, ordered by start and then by
    :data:`KINDS` (``kind`` is the index there), one row per row of ``docs``.
    A named secret needs a value of 6 characters or more.  Random tokens that
    overlap a span of the three patterns are not repeated.  ``rate`` bounds
    the expected share of ordinary text among the random tokens.  Null text
    has no spans; other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = F.filter(find_spans(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= 6)
    fixed = F.concat(of_kind(named, 0), of_kind(find_spans(text, ACCESS), 1), of_kind(find_spans(text, HEX), 2))
    found = docs.select("doc_id", fixed.alias("fixed"), find_spans(text, TOKEN).alias("tokens"))
    found = checkpoint_state(docs.sparkSession, found)
    letters = letter_table(docs)
    tokens = F.transform(
        apart(F.col("tokens"), F.col("fixed")),
        lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), band(t["end"] - t["start"]).alias("band"), token_chance(t["value"], letters).alias("chance")),
    )
    found = found.select("doc_id", "fixed", F.filter(tokens, lambda t: t["chance"].isNotNull()).alias("tokens"))
    each = found.select(F.explode("tokens").alias("t")).select(F.col("t.band").alias("band"), step_of(F.col("t.chance")).alias("step"))
    firsts = first_steps(each, rate)

    def limit(t: Column) -> Column:
        return F.coalesce(*[F.when(t["band"] == b, F.lit(firsts.get(b, LAST + 1))) for b in BANDS])

    reported = F.filter(F.col("tokens"), lambda t: step_of(t["chance"]) >= limit(t))
    return found.select("doc_id", F.array_sort(F.concat("fixed", of_kind(reported, 3))).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
