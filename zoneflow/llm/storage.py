"""Intermediate tables on storage that every executor can reach."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.settings import checkpoint_root, run_folder

BROADCAST_ROWS = 2_000_000
_TEXTS_PER_BATCH = 1000


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a temporary one only where Spark runs on one machine."""
    root = checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zoneflow-"))
    return checkpoint_root(spark)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet to the shared folder and read it back.

    Later steps then survive lost executors without recomputing, and the
    written files stay until the checkpoint folder is cleaned.
    """
    spark = df.sparkSession
    path = run_folder(shared_folder(spark), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_with_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` occurs in ``ids``.

    Up to ``BROADCAST_ROWS`` distinct ids (16 MB of numbers) go to every
    executor, which spares the wide rows a shuffle; more are joined by one.
    """
    few = ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(ids) if few else ids, column, "left_semi")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same frame, after limiting how many rows Python gets at a time in this session.

    Rows that carry whole texts are large; Spark's usual 10,000 at a time take
    memory from every running task, in the executor and in Python.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    docs.sparkSession.conf.set(key, min(_TEXTS_PER_BATCH, int(docs.sparkSession.conf.get(key))))
    return docs
