import base64
import hashlib
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import warc

SCHEMA = "page_id long, url string, html string, run string"
# Made-up pages, one of which holds what looks like a record.
TRAP = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\n</p>"
PAGES = [
    (5, "http://www.Example.com:8080/b?x=1", "<p>same</p>"), (2, "https://example.com/a", "<p>same</p>"), (9, "https://example.com/a", "<p>same</p>"),
    (-3, "not a url", None), (4, None, ""), (7, "http://[bad", TRAP), (8, "http://a.b/\r\nWARC-Type: x", TRAP), (None, "http://a.b/", TRAP), (2, "https://example.com/a", "<p>same</p>"),
    (None, None, None),
]


def brute(pages):
    firsts = {}
    for page_id, _, html in pages:
        if page_id is not None:
            firsts[html or ""] = min(firsts.get(html or "", page_id), page_id)
    out = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = firsts.get(html or "")
        again = first is not None and first != page_id
        out.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if again else "response", first if again else None))
    return sorted(out, key=str)


def archive(spark, pages, tmp_path):
    return warc.archive_pages(pages, f"file://{tmp_path}/{uuid.uuid4()}").collect()


def check(pages, index):
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in index), key=str) == brute(pages)
    keys = [warc.sort_key(r) for r in index]
    assert keys == sorted(keys)


def test_odd_pages(spark, tmp_path):
    check(PAGES, archive(spark, spark.createDataFrame([(*p, "x") for p in PAGES], SCHEMA).repartition(4), tmp_path))
    assert archive(spark, spark.createDataFrame([], SCHEMA), tmp_path) == []


def test_pages_table(spark, data_dir, tmp_path):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").repartition(5)
    check([(r["page_id"], r["url"], r["html"]) for r in pages.collect()], archive(spark, pages, tmp_path))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from("abc"), st.sampled_from("12"), st.none() | st.integers(-2, 2))), max_size=9))
def test_merge_equals_sorting(runs):
    runs = [sorted(run, key=warc.sort_key) for run in runs]
    assert list(warc.merge_sorted(runs)) == sorted((row for run in runs for row in run), key=warc.sort_key)


def test_url_keys_group_hosts():
    assert warc.url_key("https://www.Example.com/A?b=1#c") == "com,example)/a?b=1"
    assert warc.url_key("http://example.com:81") == "com,example:81)/"
    assert warc.page_of(warc.record_id(-(2**63))) == -(2**63) and warc.page_of(warc.record_id(None)) is None
