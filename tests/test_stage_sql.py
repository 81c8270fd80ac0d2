"""Queries that plain SQL can state, compared with DuckDB over the same tables."""

from collections import Counter

import duckdb
import pytest

from landfall.plans import queries as q
from landfall.plans import stage_sql


@pytest.mark.parametrize("name", sorted(stage_sql.QUERIES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_stage_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for table in ("stage_files", "stage_lines", "raw_edits"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = Counter(tuple(r) for r in con.execute(stage_sql.QUERIES[name]).fetchall())
    got = Counter(tuple(r) for r in getattr(q, name)(spark, folder).collect())
    assert got == want
