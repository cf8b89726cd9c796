"""The curated and summary zones: Parquet locations.

The curated table is append-only Parquet partitioned by ``region``; the
summary is replaced whole on each run. ``region`` round-trips through
directory names, so it is always read back as text (``'01'`` and ``'1'`` stay
distinct, an empty region comes back null).

Readers treat a missing location, or one with no data files, as empty input:
jobs then finish without writing and earlier output stays in place. Any
other error is raised.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.sources.versions import current_folder, replace_table

log = logging.getLogger(__name__)

PARTITION = "region"
_EMPTY_INPUT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_INFERENCE = "spark.sql.sources.partitionColumnTypeInference.enabled"


def is_empty_input_error(err: Exception) -> bool:
    """True for the errors Spark raises on a missing location or one without files."""
    return isinstance(err, AnalysisException) and (err.getCondition() or "") in _EMPTY_INPUT


def read_or_none(read) -> DataFrame | None:
    """Run ``read()``; None when its input is missing or empty."""
    try:
        df = read()
    except AnalysisException as err:
        if is_empty_input_error(err):
            log.info("input is missing or empty: %s", err.getCondition())
            return None
        raise
    return None if df.isEmpty() else df


def read_curated(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """The current rows of the curated table, with partition values kept as text.

    Partition type inference is switched off only while the location is
    listed; the relation keeps the text types it was resolved with.
    """
    previous = spark.conf.get(_INFERENCE, "true")
    spark.conf.set(_INFERENCE, "false")
    try:
        return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(current_folder(spark, path))
    finally:
        spark.conf.set(_INFERENCE, previous)


def write_curated(df: DataFrame, path: str, partition: str = PARTITION) -> None:
    """Append Parquet partitioned by ``region``; never overwrites.

    Rows are rebalanced on the partition column first, so each region is
    written by few tasks in well-sized files, while adaptive execution splits
    a region that is too large for one task.
    """
    if partition not in df.columns:
        raise ValueError(f"cannot write the curated table: no '{partition}' column (have {df.columns})")
    target = current_folder(df.sparkSession, path)
    df.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(target)


def replace_curated(df: DataFrame, path: str, partition: str = PARTITION, rebalance: bool = True) -> str:
    """Make ``df`` the rows of the curated table in one step; see ``versions.replace_table``.

    ``df`` may read the table itself. The earlier rows stay on storage, unread.
    """
    rows = df.hint("rebalance", partition) if rebalance else df
    return replace_table(df.sparkSession, path, lambda folder: rows.write.partitionBy(partition).parquet(folder))


def write_summary(df: DataFrame, path: str) -> None:
    """Replace the whole summary location with ``df`` as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def write_quarantine(failed: DataFrame, path: str) -> None:
    """Append failed records, original data untouched, to their own location."""
    failed.write.mode("append").parquet(path)


def quarantine_rows(normalized: DataFrame) -> DataFrame:
    """Rows the transformer marked ``ProcessingFailed``, with the reason, data as received."""
    return normalized.where(F.col("result") == "ProcessingFailed").select(
        "record_id", "arrival_ts", "data", "error"
    )
