"""Document fingerprints as Merkle trees, with column expressions only.

A text is a tree: sections hold paragraphs (lines), and paragraphs hold
phrases of up to four words.  Phrases are hashed; a section's node hashes its
phrases and the root hashes the nodes.  A section ends after a paragraph
whose hash says so, hence an edit moves no later boundary.  Equal roots mean
equal texts.  Where roots differ, only sections with differing nodes are
compared phrase by phrase, which locates the edit.

A fingerprint is ``root`` and, after each ``/``, one section: its node, ``=``,
and five hexadecimal digits per phrase with a dot after each paragraph.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Up to four words with the blank after each, or what ends a line. Every character is in one phrase.
PHRASE = r"(?:[^ \n]*+ ){1,4}+|[^ \n]*+\n|[^ \n]++"
#: A paragraph's end whose hash begins with 0 or 1 ends its section, so one in eight does.
SECTION_END = r"(?<=\b[01][0-9A-F]{15}\.)"
LEAST = -(2**63)


def fingerprint(text: Column) -> Column:
    """Merkle fingerprint of a text; null counts as empty."""
    phrases = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PHRASE), F.lit(0))
    leaves = F.transform(phrases, lambda p: F.concat(F.lit(" "), F.lpad(F.hex(F.xxhash64(p)), 16, "0"), F.when(F.endswith(p, F.lit("\n")), ".").otherwise("")))
    sections = F.split(F.array_join(leaves, ""), SECTION_END)
    # A node keeps the full hash of all its phrases; the phrases themselves are kept short.
    nodes = F.transform(sections, lambda s: F.concat(F.lpad(F.hex(F.xxhash64(s)), 16, "0"), F.lit("="), F.regexp_replace(s, r" ([0-9A-F]{5})[0-9A-F]{11}", "$1")))
    tree = F.array_join(nodes, "/")
    return F.concat(F.md5(F.regexp_replace(tree, "=[^/]*", "")), F.lit("/"), tree)


def _sections(tree: Column) -> Column:
    parts = F.split(tree, "/")
    return F.slice(parts, F.lit(2), F.size(parts))


def _phrases(sections: Column) -> Column:
    bare = F.transform(sections, lambda s: F.replace(F.substring_index(s, "=", -1), F.lit("."), F.lit("")))
    return F.array_distinct(F.regexp_extract_all(F.array_join(bare, ""), F.lit("[0-9A-F]{5}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases, 0 to 1, that two fingerprints have in common; 1 for equal texts only."""
    of_a, of_b = _sections(a), _sections(b)
    same = F.size(_phrases(F.array_intersect(of_a, of_b)))
    rest_a, rest_b = _phrases(F.array_except(of_a, of_b)), _phrases(F.array_except(of_b, of_a))
    total = 2 * same + F.size(rest_a) + F.size(rest_b)
    share = (2 * (same + F.size(F.array_intersect(rest_a, rest_b)))) / F.greatest(total, F.lit(1))
    return F.when(F.substring_index(a, "/", 1) == F.substring_index(b, "/", 1), F.lit(1.0)).otherwise(F.least(share, F.lit(1 - 1e-9)))


def changed_sections(a: Column, b: Column) -> Column:
    """Places (from 1) of the sections of ``a`` that ``b`` doesn't have; empty for equal texts."""
    places = F.transform(_sections(a), lambda s, i: F.when(~F.array_contains(_sections(b), s), i + 1))
    return F.array_compact(places)


def _group(key: Column, cuts: list[int]) -> Column:
    """Number of ``cuts``, which are sorted, below ``key``: first among every n-th, then in that stretch."""
    step = max(1, math.isqrt(len(cuts)))
    rows = [cuts[i : i + step] for i in range(0, len(cuts), step)]

    def numbers(values: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")

    if not cuts:
        return F.lit(0)
    row = F.size(F.filter(numbers([r[0] for r in rows]), lambda c: c < key))
    table = F.transform(F.split(F.lit(";".join(",".join(map(str, r)) for r in rows)), ";"), lambda r: F.split(r, ",").cast("array<bigint>"))
    inside = F.size(F.filter(F.element_at(table, F.greatest(row, F.lit(1))), lambda c: c < key))
    return F.when(row == 0, 0).otherwise((row - 1) * step + inside).cast("int")


def with_next(docs: DataFrame, group_rows: int = 2000) -> DataFrame:
    """``doc_id, text`` of every document and ``next_text`` of the one after it, by falling ``doc_id``.

    The first document follows the last.  Documents are dealt by ranges of
    ids; the first of each range also goes to the range before, so each text
    moves once.  Rows with equal ids follow each other by the hash of their
    text, and a null id comes after all others.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LEAST)).alias("key"))
    groups = min(40_000, keyed.count() // group_rows)
    cuts = keyed.select(F.percentile_approx("key", [i / groups for i in range(1, groups)], 10 * groups + 10_000)).first()[0] if groups > 1 else []
    cuts = sorted(set(cuts or []))
    # One row per range, 40,000 at most.
    tops = sorted((r["group"], r["top"]) for r in keyed.groupBy(_group(F.col("key"), cuts).alias("group")).agg(F.max("key").alias("top")).collect())
    if not tops:
        return keyed.select("doc_id", "text", F.col("text").alias("next_text"))
    after = {top: group for (_, top), (group, _) in zip(tops, tops[1:])}
    largest = tops[-1][1]
    guest_of = F.lit(None).cast("int")
    if after:
        at = _group(F.col("key"), [top for _, top in tops[:-1]])
        names = F.split(F.lit(",".join(str(top) for _, top in tops[:-1])), ",").cast("array<bigint>")
        groups_after = F.split(F.lit(",".join(str(group) for group, _ in tops[1:])), ",").cast("array<int>")
        guest_of = F.when(F.try_element_at(names, at + 1) == F.col("key"), F.try_element_at(groups_after, at + 1))
    homes = F.array(
        F.struct(_group(F.col("key"), cuts).alias("group"), F.lit(0).alias("guest")),
        F.struct(guest_of.alias("group"), F.lit(1).alias("guest")),
        F.struct(F.when(F.col("key") == largest, F.lit(tops[0][0])).alias("group"), F.lit(2).alias("guest")),
    )
    dealt = keyed.withColumn("home", F.explode(F.filter(homes, lambda h: h["group"].isNotNull()))).select("doc_id", "text", "key", "home.*").repartition("group")
    order = Window.partitionBy("group").orderBy((F.col("guest") == 2).cast("int"), F.col("key").desc(), F.xxhash64("text"))
    return dealt.withColumn("next_text", F.lead("text").over(order)).filter("guest = 0").select("doc_id", "text", "next_text")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edit of it, and how alike they are.

    The edit replaces the last half of a text's characters by as many from
    the start of the next document (see :func:`with_next`), or by all of it.
    Returns ``doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited, near_next``, one row per row of ``docs``.  Null text is empty;
    a lone document is its own next.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    trees = with_next(docs).withColumn("edited", edited)
    trees = trees.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), "edited", fingerprint(F.col("text")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"), fingerprint(F.col("next_text")).alias("next"))
    return trees.select(
        "doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )
