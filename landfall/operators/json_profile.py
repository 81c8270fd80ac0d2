"""Which fields JSON documents have, at any depth, and of which types.

A document is walked level by level inside its own row, so nothing is shuffled
before the counts per path.  A pass takes several levels; only documents with
deeper ones go on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json_values import once
from landfall.streaming.state import checkpoint_state

#: Levels that one pass visits.
LEVELS = 4
_NODES = "array<struct<path:string,value:variant,kind:string>>"
_SEEN = "array<struct<path:string,type:string>>"


def _node(path: Column, value: Column) -> Column:
    """A value with its path and its schema, which takes a walk through all of it and is asked for several times."""
    return F.struct(path.alias("path"), value.alias("value"), F.schema_of_variant(value).alias("kind"))


def json_type(kind: Column) -> Column:
    """``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null`` for the schema of a VARIANT."""
    out = F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
    return out.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number")


def _children(node: Column) -> Column:
    """The members of an object or the elements of an array, with their paths; none for any other value."""
    v, path, kind = node["value"], node["path"], node["kind"]
    members = F.transform(
        F.map_entries(F.variant_get(v, "$", "map<string,variant>")),
        lambda m: _node(F.concat(path, F.lit("."), m["key"]), m["value"]),
    )
    elements = F.transform(F.variant_get(v, "$", "array<variant>"), lambda e: _node(F.concat(path, F.lit("[]")), e))
    return F.when(kind.startswith("OBJECT"), members).when(kind.startswith("ARRAY"), elements).otherwise(F.array().cast(_NODES))


def profile_fields(documents: DataFrame, group: str, time: str, doc: str = "doc") -> DataFrame:
    """One row per ``group``, path and type that occurs in the VARIANT column ``doc``.

    ``docs`` counts the rows with such a value and ``occurrences`` the values;
    ``first_seen`` and ``last_seen`` are the least and greatest ``time`` of
    those rows.  The path of a document is ``$``; a member adds ``.`` and its
    name, an element adds ``[]``.  A NULL ``doc`` has no fields.
    """
    spark = documents.sparkSession
    root = F.array(_node(F.lit("$"), F.col(doc)))
    rows = documents.filter(F.col(doc).isNotNull()).select(group, time, root.alias("open"), F.array().cast(_SEEN).alias("seen"))
    done = None
    while True:
        for _ in range(LEVELS):
            types = F.transform("open", lambda n: F.struct(n["path"].alias("path"), json_type(n["kind"]).alias("type")))
            rows = rows.select(group, time, F.flatten(F.transform("open", _children)).alias("open"), F.concat("seen", types).alias("seen"))
        # A document's fields take many times its size, so those that are complete go straight to the counts.
        deeper = F.size("open") > 0
        finished = rows.select(group, time, once(F.when(deeper, F.array().cast(_SEEN)).otherwise(F.col("seen"))).alias("seen"))
        done = finished if done is None else done.unionByName(finished)
        rows = checkpoint_state(spark, rows.filter(deeper))
        if rows.isEmpty():
            break
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    counted = F.concat(
        F.transform("seen", lambda s: F.struct(s["path"].alias("path"), s["type"].alias("type"), none.alias("docs"), one.alias("occurrences"))),
        F.transform(F.array_distinct("seen"), lambda s: F.struct(s["path"].alias("path"), s["type"].alias("type"), one.alias("docs"), none.alias("occurrences"))),
    )
    return done.select(group, time, F.inline(counted)).groupBy(group, "path", "type").agg(
        F.sum("docs").alias("docs"), F.sum("occurrences").alias("occurrences"), F.min(time).alias("first_seen"), F.max(time).alias("last_seen")
    )
