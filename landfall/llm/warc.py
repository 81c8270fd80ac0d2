"""Web archives: writing WARC records, reading them back, and merging their index.

Archives are written with Spark's text writer: a record is text and the
writer's line separator is the blank line pair that ends every record.  Each
archive file gives one index run, sorted by URL key and time.  The runs are
cut at common range boundaries and every range merges its stretch of all runs
with a loser tree, so the index comes out in global order and a URL with any
number of captures spreads over several ranges.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.streaming.state import checkpoint_state

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Number that stands for a missing page id in a record id.
NO_PAGE = 1 << 64
CAPTURE = "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def record_id(page_id: int | None) -> str:
    """A record id that holds the page id."""
    return f"<urn:uuid:{uuid.UUID(int=NO_PAGE if page_id is None else page_id % NO_PAGE)}>"


def page_of(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    return None if number == NO_PAGE else number - NO_PAGE if number >= NO_PAGE // 2 else number


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str) -> str:
    """Sort key of a URL: host names from the last to the first, then path and query, in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def build_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> str:
    """A response record with its page, or a revisit that refers to another page's record.

    Both hold the HTTP header; its length field counts the page, so a revisit
    tells the length of the page it leaves out.
    """
    page = html or ""
    payload = page.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}{END}"
    revisit = refers_to is not None
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        # A line break would end the field.
        f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', url or '')}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        *([f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else len(payload))}",
    ]
    return "\r\n".join(fields) + END + http + ("" if revisit else page)


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 0, records: int = 2000) -> None:
    """Write one WARC record per row of ``pages`` (``page_id, url, html``) to gzip files in a new ``folder``.

    Among equal pages of at least ``min_bytes`` bytes, those with the least
    ``page_id`` are written in full and the others as revisits of it.  Null
    html is an empty page.  A file holds ``records`` records at most.  The
    pages have no fetch time of their own, so all get ``date``.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.filter(F.length(payload) >= min_bytes).select("page_id", F.sha2(payload, 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    again = digests.join(firsts, "digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    again = again.select(F.col("page_id").alias("of"), F.col("digest").alias("of_digest"), "refers_to").distinct()
    own = F.sha2(F.coalesce(F.col("html"), F.lit("")).cast("binary"), 256)
    planned = pages.withColumn("digest", own).join(again, F.col("page_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest")), "left")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([build_record(*row, date) for row in zip(*[c.to_pylist() for c in batch.columns])], pa.string())], ["value"])

    built = planned.select("page_id", "url", "html", "refers_to").mapInArrow(build, "value string")
    built.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records).text(folder)


def read_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive, one at a time."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        fields = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name.lower()] = value
        size = int(fields["content-length"])
        block = file.read(size)
        if len(block) < size:
            raise ValueError("the archive ends inside a record")
        yield fields, block


def capture(fields: dict[str, str], block: bytes) -> tuple:
    """Index row of a record, with length and digest taken from its page where it has one."""
    header, _, page = block.partition(END.encode())
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and digest(page) != stated:
        raise ValueError(f"{fields['warc-record-id']} is damaged")
    size = int(re.search(rb"(?i)^content-length: (\d+)", header, re.M)[1]) if revisit else len(page)
    url = fields["warc-target-uri"]
    refers_to = page_of(fields["warc-refers-to"]) if revisit else None
    return url_key(url), fields["warc-date"], page_of(fields["warc-record-id"]), url, fields["warc-type"], refers_to, size, stated


def sort_key(row: Sequence) -> tuple:
    """Order of captures: URL key, time, page id with null first."""
    return row[0], row[1], row[2] is not None, row[2] or 0


def index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all archives in ``folder``, sorted within each file; ``run`` names the file."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*[c.to_pylist() for c in batch.columns]):
                with gzip.open(io.BytesIO(content)) as file:
                    rows = sorted((capture(*record) for record in read_records(file)), key=sort_key)
                yield to_batch([(*row, path) for row in rows], with_run=True)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    return files.mapInArrow(index, f"{CAPTURE}, run string")


def to_batch(rows: list[tuple], with_run: bool = False) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [pa.field(name, kinds[kind]) for name, kind in (f.split() for f in CAPTURE.split(", "))]
    fields += [pa.field("run", pa.string())] * with_run
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def merge_sorted(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match.

    The next row then needs one match per level, against the losers on the
    way from its run to the top.  Equal rows come in the order of their runs.
    """
    sources = [iter(run) for run in runs]
    count = len(sources)
    if not count:
        return
    heads = [next(source, None) for source in sources]
    keys = [head and sort_key(head) for head in heads]

    def wins(a: int, b: int) -> bool:
        if keys[a] is None or keys[b] is None:
            return keys[a] is not None
        return (keys[a], a) < (keys[b], b)

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    top = winners[1]
    while heads[top] is not None:
        yield heads[top]
        heads[top] = next(sources[top], None)
        keys[top] = heads[top] and sort_key(heads[top])
        node = (top + count) // 2
        while node:
            if wins(losers[node], top):
                losers[node], top = top, losers[node]
            node //= 2


def merge_index(runs: DataFrame) -> DataFrame:
    """One index in global order of URL key, time and page id, from sorted runs.

    The partitions of the result follow each other in that order.
    """
    spark = runs.sparkSession
    # Saved first: finding the range boundaries reads the runs once more.
    runs = checkpoint_state(spark, runs)
    order = ["url_key", "captured_at", "page_id"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns])]
        # Sorting what is already in order is one pass; it also covers a run that came in pieces.
        rows.sort(key=itemgetter(-1))
        own = [sorted((row[:-1] for row in run), key=sort_key) for _, run in groupby(rows, key=itemgetter(-1))]
        held = []
        for row in merge_sorted(own):
            held.append(row)
            if len(held) == 5000:
                yield to_batch(held)
                held = []
        if held:
            yield to_batch(held)

    return runs.repartitionByRange(ranges, *order).mapInArrow(merge, CAPTURE)


def archive_pages(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` to archives in ``folder``, read them back and return the merged index.

    One row per row of ``pages``; see :func:`write_archives` and
    :func:`merge_index`.  An empty table gives an empty index.
    """
    write_archives(pages, folder, date)
    return merge_index(index_runs(pages.sparkSession, folder))
