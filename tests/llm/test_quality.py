import base64
import random
import re

from pyspark.sql import functions as F

from landfall.llm import quality
from tests.llm.corpora import frame, odd_rows


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    where = {}
    for i, w in enumerate(windows):
        where.setdefault(w, []).append(i)
    repeated = {i + k for places in where.values() if len(places) > 1 for i in places for k in range(5)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), failed)


def check(rows, judged):
    got = sorted(((r["doc_id"], *[r[c] for c in quality.COUNTS], r["base_failed"]) for r in judged), key=str)
    assert got == sorted(((i, *brute(text)) for i, text in rows), key=str)


def test_counts_of_odd_rows(spark):
    rows = odd_rows() + [(90, "a b c d e " * 9 + "#<|> é\n\né\né", None, None, 0, None, None)]
    judged = quality.judge_quality(frame(spark, rows)).collect()
    check([r[:2] for r in rows], judged)
    assert not any(r["kept"] and r["base_failed"] for r in judged)


def test_verdicts_follow_the_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    judged = quality.judge_quality(docs)
    shares = judged.filter("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    kept = {r["quality"]: r["share"] for r in shares.collect()}
    assert kept[1] > 0.99
    assert kept[0] < 0.3


def test_faulty_stretches_of_long_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    good = quality.keep_good(docs).filter("lang = 'en'").orderBy("doc_id").select("text").collect()
    prose = "\n".join(dict.fromkeys(line for r in good for line in r["text"].split("\n")))[:32768]
    assert len(prose) == 32768
    # Made-up noise, as of a file pasted into a text.
    noise = base64.b64encode(random.Random(3).randbytes(32768)).decode()
    texts = [prose, prose[:18432] + noise[:14336], prose[:27648] + noise[:5120], prose[:3072] + noise[:900], prose[:3072] + prose[3072:3972]]
    judged = quality.judge_quality(frame(spark, [(i, text, None, None, 0, None, None) for i, text in enumerate(texts)])).collect()
    assert {r["doc_id"]: r["kept"] for r in judged} == {0: True, 1: False, 2: False, 3: False, 4: True}


def test_counts_of_the_documents_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    check([(r["doc_id"], r["text"]) for r in docs.collect()], quality.judge_quality(docs).collect())


def test_keep_good_returns_whole_rows(spark):
    docs = frame(spark, odd_rows())
    good = quality.keep_good(docs)
    assert good.columns == docs.columns
    assert {r["doc_id"] for r in good.collect()} == {r["doc_id"] for r in quality.judge_quality(docs).filter("kept").collect()}
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_all_alphabets_are_judged_alike(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    latin = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    texts = docs.filter("lang = 'en' and quality = 1")
    noise = base64.b64encode(random.Random(4).randbytes(6000)).decode()
    # Letters of one, two and three bytes: Latin, Cyrillic, Devanagari.
    for first in (None, 0x410, 0x905):
        other = latin if first is None else "".join(chr(first + i) for i in range(52))
        judged = quality.judge_quality(texts.withColumn("text", F.translate("text", latin, other))).filter("not base_failed")
        assert judged.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.95
        # Made-up noise in the same letters.
        odd = " ".join(noise[i : i + 70] for i in range(0, len(noise), 70)).translate(str.maketrans(latin, other))
        assert not quality.judge_quality(frame(spark, [(1, odd, None, None, 0, None, None)])).first()["kept"]


def test_texts_with_many_kinds_of_characters():
    # Made-up words of one to three ideographs, frequent ones first.
    pick = random.Random(8)
    words = ["".join(chr(0x4E00 + int(3000 * pick.random() ** 3)) for _ in range(pick.choice([1, 2, 2, 3]))) for _ in range(4000)]
    text = "".join(words[int(4000 * pick.random() ** 4)] + ("，" if i % 9 == 0 else "") for i in range(3000)).encode()
    assert quality.one_byte_each(text) == text
    assert quality.compression([text], quality.zstandard.ZstdCompressor(level=quality.LEVEL))[2].all()
