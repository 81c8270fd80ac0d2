"""Lineage cuts and the shared checkpoint folder.

Iterative jobs materialise their state with ``DataFrame.checkpoint()`` into
the folder the cluster names in ``spark.checkpoint.dir``, which must be on
storage every executor shares, so a lost executor costs a recomputation of
one step rather than the whole chain.  Only a local session (tests, a
laptop) without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this session, taken from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder; a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-checkpoint-"))
    return sc.getCheckpointDir()


def checkpoint_state(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(spark)
    # Persist first: the checkpoint write then reads the computed blocks
    # instead of running the whole plan a second time.
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def store_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder beside the checkpoints and read it from there.

    Cuts the lineage like :func:`checkpoint_state`.  Columns are stored apart,
    so that each later use reads only those it needs.
    """
    path = f"{ensure_checkpoint_dir(spark)}/rows-{uuid.uuid4()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def query_id(batch: DataFrame) -> str:
    """The id of the streaming query that gives ``batch``, which its checkpoint keeps."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
