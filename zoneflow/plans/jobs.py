"""The end-to-end jobs: curation, summary, and the whole flow in order.

Each job is a function of a session and locations, with a command-line entry
point taking the job name and the locations:

    python -m zoneflow.plans.jobs raw-to-curated --job-name curate --raw R --curated C
    python -m zoneflow.plans.jobs curated-to-summary --job-name sum --curated C --summary S
    python -m zoneflow.plans.jobs pipeline --job-name flow --root ROOT

Empty or missing input finishes successfully without writing, leaving earlier
output in place; any other error fails the run.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.payload import sales_decimal
from zoneflow.layout import Layout
from zoneflow.operators.aggregate import compute_aggregations, daily_sales
from zoneflow.operators.audit import failures_by_arrival_day
from zoneflow.operators.records import record_results
from zoneflow.operators.standardize import source_amount, standardize_sales
from zoneflow.plans import serving
from zoneflow.sources.curated import PARTITION, read_curated, read_or_none, write_curated, write_summary
from zoneflow.sources.files import written_by_stream_sink
from zoneflow.sources.raw import CURATED_KEYS, HOUR_PATTERNS, curated_keys, hour_directories, normalized_rows, read_raw_lines
from zoneflow.streaming import ingest as streams

log = logging.getLogger(__name__)


@dataclass
class JobResult:
    """What a job did: whether it wrote, and counts observed while writing."""

    job: str
    wrote: bool
    metrics: dict

    def __bool__(self) -> bool:
        return self.wrote


def curated_rows(lines: DataFrame, keys=CURATED_KEYS, per_row: bool = False) -> DataFrame:
    """Raw lines to curated rows: strict JSON objects, keys without case, exact sales."""
    return standardize_sales(normalized_rows(lines, keep=(), keys=keys), per_row=per_row)


def raw_to_curated(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    job_name: str = "raw_to_curated",
    keys: Sequence[str] | None = None,
    per_row: bool = False,
) -> JobResult:
    """Curation: scan every raw directory, standardize sales, append to the curated table.

    The curated columns are the keys that the raw lines have, or ``keys``. So
    ``amount`` becomes ``sales`` when no line has ``sales``, further keys are
    kept, and a zone without any ``region`` is refused before writing.

    One write action. This is a full load: each run appends everything it
    reads, so running it twice doubles the totals; ``curate_incremental`` is
    the repeatable form. Rows whose amount was neither zero nor used are
    counted while writing, since zeroing them hides lost money.
    """
    if written_by_stream_sink(spark, curated_path):
        raise ValueError(f"{curated_path} is written by a streaming sink; batch appends would be invisible there")
    lines = read_or_none(lambda: read_raw_lines(spark, raw_path))
    if lines is None:
        log.info("%s: no raw input under %s; nothing written", job_name, raw_path)
        return JobResult(job_name, False, {})
    keys = list(keys or curated_keys(lines))
    if not keys:
        log.info("%s: no JSON object under %s; nothing written", job_name, raw_path)
        return JobResult(job_name, False, {})
    if PARTITION not in keys:
        raise ValueError(f"no line under {raw_path} has a '{PARTITION}'")
    rows = normalized_rows(lines, keep=(), keys=keys)
    obs = Observation(f"{job_name}_metrics")
    source = "_source"
    while source in keys:
        source += "_"
    curated = standardize_sales(rows.withColumn(source, source_amount(rows)), per_row=per_row)
    lost = F.coalesce(sales_decimal(F.col(source)) != 0, F.lit(True))
    curated = curated.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(source).isNotNull() & (F.col("sales") == 0) & lost).alias("zero_with_source"),
    ).drop(source)
    write_curated(curated, curated_path)
    metrics = obs.get
    log.info("%s: appended %s", job_name, metrics)
    return JobResult(job_name, True, metrics)


def curated_to_summary(
    spark: SparkSession,
    curated_path: str,
    summary_path: str,
    job_name: str = "curated_to_summary",
    database: str | None = None,
    table: str = "daily_sales_summary",
) -> JobResult:
    """Summary: total sales by region over the whole curated table; overwrite the summary.

    The summary holds all-time totals. One shuffle, on region, after partial
    sums in every task. When the curated table lacks ``region`` or ``sales``
    the detail rows are written instead, with a warning. The summary is then
    registered anew as ``database.table``, if a database is given.
    """
    curated = read_or_none(lambda: read_curated(spark, curated_path))
    if curated is None:
        log.info("%s: curated table %s is missing or empty; nothing written", job_name, curated_path)
        return JobResult(job_name, False, {})
    write_summary(compute_aggregations(curated), summary_path)
    if database is not None:
        serving.create_database(spark, database)
        serving.register_parquet_table(spark, database, table, summary_path)
    return JobResult(job_name, True, {})


def daily_summary(spark: SparkSession, curated: DataFrame, path: str, database: str, table: str = "sales_by_day") -> JobResult:
    """Replace the summary per region and event day at ``path`` and register it as ``database.table``.

    Empty input leaves the earlier summary in place.
    """
    if curated.isEmpty():
        return JobResult("daily_summary", False, {})
    write_summary(daily_sales(curated), path)
    serving.register_parquet_table(spark, database, table, path)
    return JobResult("daily_summary", True, {})


def log_rejected(batches: DataFrame, path: str) -> JobResult:
    """Append every dropped or failed record of the batches to the log at ``path``; counts all records."""
    obs = Observation("log_rejected_metrics")
    results = record_results(batches).observe(obs, F.count(F.lit(1)).alias("processed"))
    results.where("result != 'Ok'").write.mode("append").parquet(path)
    log.info("log_rejected: %s", obs.get)
    return JobResult("log_rejected", True, obs.get)


def quarantine_backlog(spark: SparkSession, path: str) -> DataFrame:
    """Failed records per UTC arrival day in the quarantine at ``path``; no rows if there is none."""
    rows = read_or_none(lambda: spark.read.parquet(path))
    if rows is None:
        rows = spark.createDataFrame([], "record_id string, arrival_ts timestamp")
    return failures_by_arrival_day(rows)


def curate_hours(
    spark: SparkSession,
    raw_root: str,
    start: datetime,
    end: datetime,
    patterns: Sequence[str] = HOUR_PATTERNS,
) -> DataFrame:
    """Re-curate the raw files of the UTC landing hours in ``[start, end)``.

    Only the hourly directories in the range are listed and read, so the cost
    follows the range, not the zone. Rows keep their file key and line number
    and take sales row by row. An empty range gives an empty frame.
    """
    dirs = hour_directories(spark, raw_root, start, end, patterns)
    if not dirs:
        schema = "object_key string, line_no int, id string, region string, sales decimal(12,2)"
        return spark.createDataFrame([], schema)
    lines = read_raw_lines(spark, dirs, line_numbers=True, key_root=raw_root)
    rows = normalized_rows(lines, keys=("id", "region", "amount", "sales"))
    return standardize_sales(rows, per_row=True).select("object_key", "line_no", "id", "region", "sales")


AVAILABLE_NOW = {"availableNow": True}


def run_pipeline(
    spark: SparkSession,
    layout: Layout,
    database: str = "curated_db",
    query: str = "AggregateSalesByRegion",
    inbox_format: str = "parquet",
) -> DataFrame:
    """Records in, totals out: ingest, curate new files, summarize, register, query.

    Each step starts only after the previous one finished, so summarizing can
    never overtake curation. Streams run with ``availableNow`` and their
    checkpoints, so running the whole flow again on the same input changes
    nothing.
    """
    stream = streams.read_inbox(spark, layout.inbox, fmt=inbox_format)
    streams.await_all(streams.ingest(stream, layout, trigger=AVAILABLE_NOW))
    if read_or_none(lambda: read_raw_lines(spark, layout.raw)) is None:
        log.info("pipeline: nothing landed yet")
    else:
        streams.await_all(
            [streams.curate_incremental(spark, layout.raw, layout.curated, layout.checkpoint("curate"), trigger=AVAILABLE_NOW)]
        )
    if not curated_to_summary(spark, layout.curated, layout.summary, "summary"):
        log.info("pipeline: nothing curated yet; no tables to register")
        return spark.createDataFrame([], "region string, total_sales decimal(22,2)")
    serving.register_zone_tables(spark, layout.curated, layout.summary, database, layout.catalog)
    return serving.run_named(spark, query, database)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="zoneflow-jobs", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    a = sub.add_parser("raw-to-curated")
    a.add_argument("--job-name", required=True)
    a.add_argument("--raw", required=True)
    a.add_argument("--curated", required=True)
    a.add_argument("--per-row", action="store_true")
    b = sub.add_parser("curated-to-summary")
    b.add_argument("--job-name", required=True)
    b.add_argument("--curated", required=True)
    b.add_argument("--summary", required=True)
    b.add_argument("--database", default="curated_db", help="database that gets the summary table")
    c = sub.add_parser("pipeline")
    c.add_argument("--job-name", required=True)
    c.add_argument("--root", required=True)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(args.job_name).getOrCreate()
    if args.job == "raw-to-curated":
        raw_to_curated(spark, args.raw, args.curated, args.job_name, per_row=args.per_row)
    elif args.job == "curated-to-summary":
        curated_to_summary(spark, args.curated, args.summary, args.job_name, args.database)
    else:
        run_pipeline(spark, Layout(args.root)).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
