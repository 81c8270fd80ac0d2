import pytest

from landfall.llm import line_dedup
from tests.llm.corpora import frame, odd_rows

SPACES = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute(rows, min_chars=40, min_docs=5):
    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            key = lower(line.strip(SPACES))
            if len(key) >= min_chars:
                holders.setdefault(key, set()).add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            ids = holders.get(lower(line.strip(SPACES)), ())
            if len(ids) < min_docs or doc_id == max(i for i in ids if i is not None):
                kept.append(line)
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("filter_mb", [1, 8])
def test_odd_rows(spark, filter_mb):
    rows = odd_rows()
    out = line_dedup.dedup_lines(frame(spark, rows), filter_mb=filter_mb)
    assert out.columns[:7] == ["doc_id", "text", "lang", "source", "n_chars", "size", "copies"]
    got = sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in out.collect()), key=str)
    assert got == brute(rows)
    assert sum(r[3] for r in got) > 0


def test_documents_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.dedup_lines(docs).collect()]
    assert sorted(got, key=str) == brute([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_empty_table(spark):
    assert line_dedup.dedup_lines(frame(spark, odd_rows()).limit(0)).count() == 0
