"""Structured Streaming: the pushed-record stream, ingest and incremental curation.

Sources are file streams with declared schemas, so nothing is inferred per
batch and a record with null data still flows through. Each batch is written to
the checkpoint folder and its finished files are moved into the zone, exactly
once; so a re-run or a restart lands nothing twice and loses nothing, and the
zones stay plain folders that other tools may add files to. Running totals are
idempotent overwrites of a complete aggregate.

``trigger`` defaults to every 60 seconds, the ingest buffer interval; pass
``{"availableNow": True}`` to consume what is there and stop.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zoneflow.layout import Layout
from zoneflow.operators.records import normalize_records, ok_fields, rejected_records
from zoneflow.operators.standardize import standardize_sales
from zoneflow.sources.curated import PARTITION, quarantine_rows
from zoneflow.sources.files import UNREAD_FOLDER, write_once, written_by_stream_sink
from zoneflow.sources.raw import CURATED_KEYS, curated_keys, landing_rows, normalized_rows, write_landed
from zoneflow.sources.versions import current_folder

log = logging.getLogger(__name__)

INBOX_SCHEMA = "record_id string, arrival_ts timestamp, source_id string, data string"
RAW_TEXT_SCHEMA = "value string"
DEFAULT_TRIGGER = {"processingTime": "60 seconds"}

# Read files anywhere below the root, however old they are: by default Spark
# skips files more than a week older than the newest one. The names of files
# already read stay in the checkpoint, so consumed files are worth archiving.
_EVERY_FILE = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    fmt: str = "parquet",
    schema: str = INBOX_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The pushed-record stream as an unbounded DataFrame with a declared schema.

    Files are picked up anywhere below ``inbox_path``, oldest first.
    """
    reader = spark.readStream.schema(schema).format(fmt).options(**_EVERY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(inbox_path)


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def _transform(stream: DataFrame, transform: Callable[[DataFrame], DataFrame] | None) -> DataFrame:
    if transform is not None:
        return transform(stream)
    keep = tuple(c for c in ("arrival_ts", "source_id") if c in stream.columns)
    return normalize_records(stream, keep=keep, with_error=True)


def _refuse_owned(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if written_by_stream_sink(spark, path):
            raise ValueError(f"{path} belongs to a streaming file sink, whose log would hide files added here")


def ingest(
    stream: DataFrame,
    layout: Layout,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Normalize the record stream; land ``Ok`` lines by UTC arrival hour, quarantine failures.

    ``transform`` maps the record stream to ``record_id, arrival_ts, result,
    data, error`` and defaults to the record transformer. Every batch lands
    uncompressed JSON lines under ``year=/month=/day=/hour=`` of the raw root, one
    file for each hour unless Spark splits an hour that is too large for a task.
    Failed records go to the quarantine outside the raw root with their original
    data. Every dropped or failed record is also logged by ID with the reason,
    and the number of records processed is reported. Each record is parsed once,
    and the records of a few large files are spread over all cores first.
    """
    _refuse_owned(stream.sparkSession, layout.raw, layout.quarantine, layout.rejected)
    state = layout.checkpoint("ingest")

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            counts = {row["result"]: row["count"] for row in batch.groupBy("result").count().collect()}
            log.info("ingest: batch %d: processed %d records: %s", batch_id, sum(counts.values()), counts)
            outputs = (
                ("raw", layout.raw, lambda folder: write_landed(landing_rows(batch), folder, **UNREAD_FOLDER)),
                ("quarantine", layout.quarantine, lambda folder: quarantine_rows(batch).hint("rebalance").write.parquet(folder)),
                ("rejected", layout.rejected, lambda folder: rejected_records(batch).hint("rebalance").write.parquet(folder)),
            )
            for name, target, write in outputs:
                write_once(spark, f"{state}/batches/{batch_id:09d}/{name}", target, write)
        finally:
            batch.unpersist()

    spread = stream.repartition(2 * stream.sparkSession.sparkContext.defaultParallelism)
    writer = _transform(spread, transform).writeStream.foreachBatch(land).option("checkpointLocation", state)
    return [_start(writer, trigger).start()]


def read_raw_stream(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New raw-zone files as a stream of lines, descending every directory, oldest files first."""
    reader = spark.readStream.schema(RAW_TEXT_SCHEMA).options(**_EVERY_FILE).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(raw_root).withColumnRenamed("value", "line")


def curate_incremental(
    spark: SparkSession,
    raw_root: str,
    curated_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    keys: Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Curate only raw files not seen before into the curated table.

    Lines are normalized without key case, ``sales`` is taken row by row
    (``sales``, else ``amount``) and rows are appended as Parquet partitioned by
    region. Columns are the sales-event keys and every further key that a batch
    has, or just ``keys``. The checkpoint records every file consumed, so a
    re-run adds nothing and a file added later, even for an old hour or by
    another tool, adds exactly its own rows.
    """
    _refuse_owned(spark, curated_path)
    lines = read_raw_stream(spark, raw_root, max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        found = keys or [*CURATED_KEYS, *(key for key in curated_keys(batch) if key not in CURATED_KEYS)]
        rows = standardize_sales(normalized_rows(batch, keep=(), keys=found), per_row=True)
        spread = rows.hint("rebalance", PARTITION)
        target = current_folder(batch.sparkSession, curated_path)
        write_once(
            batch.sparkSession,
            f"{checkpoint}/batches/{batch_id:09d}",
            target,
            lambda folder: spread.write.options(**UNREAD_FOLDER).partitionBy(PARTITION).parquet(folder),
        )

    return _start(lines.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint), trigger).start()


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def running_status_counts(stream: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep running record counts per status; each trigger rewrites the complete counts.

    The counts live in the checkpointed state store, so a restart counts
    nothing twice, and the overwrite makes a replayed batch harmless.
    """
    counts = normalize_records(stream, keep=()).groupBy("result").agg(F.count(F.lit(1)).alias("records"))
    return _start(
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(result_path))
        .option("checkpointLocation", checkpoint),
        trigger,
    ).start()


def ok_sales_rows(records: DataFrame) -> DataFrame:
    """Region and per-row standardized sales of the records the transformer marks ``Ok``.

    Read from the same single parse the transformer does, not by decoding
    its output again.
    """
    fields = ok_fields(records, keys=("region", "amount", "sales"))
    return standardize_sales(fields, per_row=True)


def running_sales_by_region(stream: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep running sales totals and record counts per region of ``Ok`` records."""
    totals = ok_sales_rows(stream).groupBy("region").agg(
        F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("records")
    )
    return _start(
        totals.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(result_path))
        .option("checkpointLocation", checkpoint),
        trigger,
    ).start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


__all__ = [
    "INBOX_SCHEMA",
    "await_all",
    "curate_incremental",
    "ingest",
    "ok_sales_rows",
    "read_inbox",
    "read_raw_stream",
    "running_sales_by_region",
    "running_status_counts",
]
