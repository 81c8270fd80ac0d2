"""Allow and block rules for URLs.

A rule is a host with the beginning of a path, such as ``example.com/en/``.
It fits the URLs of that host and of all its subdomains whose path begins so.
The longest rule that fits decides.

Blocklists hold millions of rules, too many to test one by one and too many
for a Python dictionary in each worker.  They are kept in one file: the 64-bit
digests of all rules in sorted order, then the rules as text.  Spark gives
every executor a copy, which its workers map into memory and share.  A batch
of URLs is looked up by one binary search over all the rules that could fit
them.  A match of digests counts only if the stored text is equal.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.streaming.state import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WRITE_BYTES = 1 << 23


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A to Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digests(texts: Iterable[bytes], digest: Callable[[bytes], int]) -> np.ndarray:
    return np.fromiter(map(digest, texts), np.uint64)


class DigestArray:
    """Texts with a flag each, found by binary search over their sorted digests.

    The bytes hold four numbers (texts, lengths of paths, bytes of text, spare),
    the digests, where each text begins, the distinct lengths of the rules'
    paths, the flags and the texts.
    """

    def __init__(self, data: np.ndarray, digest: Callable[[bytes], int] = xxhash.xxh64_intdigest):
        self.digest = digest
        n, n_lengths, _, _ = (int(x) for x in data[:32].view(np.int64))
        edges = np.cumsum([32, 8 * n, 8 * (n + 1), 8 * n_lengths, n])
        self.keys = data[edges[0] : edges[1]].view(np.uint64)
        self.starts = data[edges[1] : edges[2]].view(np.int64)
        self.path_lengths = data[edges[2] : edges[3]].view(np.int64)
        self.flags = data[edges[3] : edges[4]]
        self.texts = data[edges[4] :]

    @staticmethod
    def pack(flags: dict[bytes, int], path_lengths: Iterable[int], digest: Callable[[bytes], int] = xxhash.xxh64_intdigest) -> bytes:
        """The bytes for texts with their flags."""
        texts = list(flags)
        keys = _digests(texts, digest)
        order = np.argsort(keys, kind="stable")
        texts = [texts[i] for i in order]
        starts = np.cumsum([0, *map(len, texts)], dtype=np.int64)
        lengths = np.array(sorted(set(path_lengths)), np.int64)
        head = np.array([len(texts), len(lengths), starts[-1], 0], np.int64)
        marks = np.array([flags[t] for t in texts], np.uint8)
        return b"".join([x.tobytes() for x in (head, keys[order], starts, lengths, marks)] + texts)

    def text(self, i: int) -> bytes:
        """The text at place ``i``."""
        return self.texts[self.starts[i] : self.starts[i + 1]].tobytes()

    def find(self, texts: Sequence[bytes]) -> np.ndarray:
        """The place of each text, or -1."""
        keys = _digests(texts, self.digest)
        first, end = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        found = np.full(len(texts), -1)
        for i in np.flatnonzero(first < end):
            found[i] = next((k for k in range(first[i], end[i]) if self.text(k) == texts[i]), -1)
        return found


#: Flags of a stored text: it is the host of a rule, and the verdict of the rule that it is.
_HOST, _ALLOWS, _BLOCKS = 1, 2, 4


def pack_rules(rules: Iterable[tuple[str, str]], digest: Callable[[bytes], int] = xxhash.xxh64_intdigest) -> bytes:
    """The digest array of ``(verdict, rule)`` pairs.

    Hosts are stored too, behind a space, so that paths are tried only below
    hosts that have rules.  Of equal rules with both verdicts, block holds.
    """
    flags: dict[bytes, int] = {}
    lengths = set()
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{verdict!r} is neither {ALLOW!r} nor {BLOCK!r}")
        host, slash, path = rule.partition("/")
        host = host.translate(str.maketrans(UPPER, LOWER))
        lengths.add(len(slash + path))
        key = (host + slash + path).encode()
        flags[key] = flags.get(key, 0) | (_ALLOWS if verdict == ALLOW else _BLOCKS)
        flags[b" " + host.encode()] = _HOST
    return DigestArray.pack(flags, lengths, digest)


def match_rules(array: DigestArray, hosts: Sequence[str], paths: Sequence[str]) -> tuple[list[str | None], list[str | None]]:
    """The longest rule that fits each host and path, and its verdict; None where there is none."""
    # Every host with the domains above it, each once.
    domains: dict[str, int] = {}
    above = {}
    for host in set(hosts):
        labels = host.split(".") if host else []
        above[host] = [".".join(labels[i:]) for i in range(len(labels))]
        for domain in above[host]:
            domains.setdefault(domain, len(domains))
    known = array.find([b" " + d.encode() for d in domains]) >= 0
    with_rules = {host: [d for d in all_domains if known[domains[d]]] for host, all_domains in above.items()}

    lengths = array.path_lengths.tolist()
    owners, tried = [], []
    for i, (host, path) in enumerate(zip(hosts, paths)):
        for domain in with_rules[host]:
            fitting = [domain + path[:n] for n in lengths if n <= len(path)]
            owners += [i] * len(fitting)
            tried += fitting
    rules: list[str | None] = [None] * len(hosts)
    verdicts: list[str | None] = [None] * len(hosts)
    at = array.find([t.encode() for t in tried])
    # Longer domains come first, so of two rules of equal length the one with the longer host stays.
    for k in np.flatnonzero(at >= 0):
        i, rule = owners[k], tried[k]
        if rules[i] is None or len(rule) > len(rules[i]):
            rules[i], verdicts[i] = rule, BLOCK if array.flags[at[k]] & _BLOCKS else ALLOW
    return rules, verdicts


def share_file(spark: SparkSession, data: bytes) -> str:
    """Give every executor a copy of ``data``; returns the name by which ``SparkFiles`` finds it.

    The file goes through the folder that all machines share.
    """
    name = f"url-rules-{uuid.uuid4()}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(f"{ensure_checkpoint_dir(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    for start in range(0, len(data), _WRITE_BYTES):
        out.write(bytearray(data[start : start + _WRITE_BYTES]))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = ALLOW, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` are pairs of a verdict, ``allow`` or ``block``, and a host with
    the beginning of a path; without a path, a rule fits the whole host.  The
    longest rule that fits gives the verdict, and of equally long ones the one
    with the longer host.  A URL that no rule fits has a NULL rule and the
    verdict ``default``.  So has a NULL URL or one without ``://``, whose host
    and path are empty.  Repeated rows are judged each; an empty table gives
    no rows, and other columns are ignored.
    """
    name = share_file(pages.sparkSession, pack_rules(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = DigestArray(np.memmap(SparkFiles.get(name), np.uint8, "r"))
        for b in batches:
            found, verdicts = match_rules(array, b["host"].to_pylist(), b["path"].to_pylist())
            verdict = pa.array([v or default for v in verdicts], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, pa.string()), verdict], [*b.schema.names, "rule", "verdict"])

    parts = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    kind = pages.schema[page_id].dataType.simpleString()
    judged = parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("page_id", page_id)
