"""The corpus operators over the tables of one folder, one function per query."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import jaccard_join, language_id, license_scan, line_dedup, merkle, mixing, packing, quality, ranked_search, secret_scan, url_filter, warc
from landfall.streaming.state import ensure_checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of each document, by source weight."""
    taken = mixing.mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because five or more documents share them."""
    kept = line_dedup.dedup_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "padded_length")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, compression ratios and verdict for every document."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states, with the sentences that state them."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Likely credentials in every document, counted by kind and listed by place."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))

    def number(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    fixed = secret_scan.span_list(F.filter("spans", lambda s: s["kind"] < 3))
    return found.select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(fixed, 256).alias("base_sha256"), secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edit of it, and their likeness."""
    found = merkle.compare_with_next(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language_id.identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Capture index of web archives written from all pages, in URL and time order."""
    # A new folder beside the session's checkpoints, which all executors share.
    archives = f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    index = warc.archive_pages(_table(spark, folder, "pages"), archives)
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document."""
    return jaccard_join.join_similar(_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to every benchmark item, to see which repeat it or its subject."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: Hosts with the beginning of a path whose pages a crawl keeps or drops; the longest that fits decides.
CRAWL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl rules allow or block every page, and which rule decides."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), CRAWL_RULES)
