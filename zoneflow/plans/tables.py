"""Queries over a folder of tables, one function per question, each ``(spark, tables_dir)``.

The folder holds one Parquet dataset per table (``<name>.parquet``):
``inbox_records`` (pushed records), ``delivery_batches`` (transformer
invocations), ``raw_lines`` (the raw zone, one row per line of a file) and
``curated_history`` (the curated sales table). Each function reads what it
needs and returns a lazy DataFrame; Catalyst prunes the scan to the columns
used.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators import aggregate, audit, records
from zoneflow.operators.reconcile import schema_changes
from zoneflow.operators.standardize import cast_sales_decimal as _cast_sales
from zoneflow.operators.standardize import default_null_sales as _default_null
from zoneflow.operators.standardize import source_amount
from zoneflow.operators.standardize import standardize_sales as _standardize
from zoneflow.sources.raw import MOST_KEYS, discover_schema, normalized_rows, typed_raw_rows, value_kinds


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


# --- the pushed-record stream, read as a table -------------------------------


def _inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "inbox_records")


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.decode_payload(_inbox(spark, tables_dir))


def drop_empty_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.drop_empty_payloads(_inbox(spark, tables_dir))


def parse_json_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.parse_json_objects(_inbox(spark, tables_dir))


def lowercase_json_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.lowercase_json_keys(_inbox(spark, tables_dir))


def encode_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.encode_ndjson(_inbox(spark, tables_dir))


def normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.normalize_records(_inbox(spark, tables_dir))


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.status_counts(records.normalize_records(_inbox(spark, tables_dir), keep=()))


def record_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    normalized = records.normalize_records(_inbox(spark, tables_dir), keep=("source_id",))
    return audit.counts_by_source(normalized)


def record_counts_by_arrival_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.counts_by_arrival_hour(records.normalize_records(_inbox(spark, tables_dir)))


def failure_reasons_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    normalized = records.normalize_records(_inbox(spark, tables_dir), keep=("source_id",), with_error=True)
    return audit.failure_reasons(normalized)


def late_events_by_arrival_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = records.ok_fields(_inbox(spark, tables_dir), keys=("ts", "amount", "sales"), keep=("arrival_ts",))
    return audit.late_events(_standardize(fields, per_row=True))


def redelivered_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    inbox = _inbox(spark, tables_dir).select("record_id", "arrival_ts", "source_id", "data")
    return audit.redelivery_by_source(inbox)


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.objects_only(_inbox(spark, tables_dir)).select("record_id", "arrival_ts", "_object")


def payload_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.key_inventory(_objects(spark, tables_dir))


def key_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.key_case_collisions(_objects(spark, tables_dir))


# --- delivery batches -----------------------------------------------------------


def explode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.explode_envelope(load(spark, tables_dir, "delivery_batches"))


def envelope_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.envelope_transform(load(spark, tables_dir, "delivery_batches"))


def record_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.batch_counts(envelope_transform(spark, tables_dir))


# --- the raw zone, one row per line ----------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "raw_lines").select("object_key", "line_no", "line")


def scan_raw_json_normalized_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_rows(_lines(spark, tables_dir))


def cast_sales_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = scan_raw_json_normalized_keys(spark, tables_dir)
    return _cast_sales(rows.select("object_key", "line_no", "sales"))


def default_null_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _default_null(cast_sales_decimal(spark, tables_dir))


def standardize_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _standardize(scan_raw_json_normalized_keys(spark, tables_dir))


def standardize_sales_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _standardize(scan_raw_json_normalized_keys(spark, tables_dir), per_row=True)


def zeroed_sales_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = scan_raw_json_normalized_keys(spark, tables_dir)
    return audit.zeroed_by_region(rows, source_amount(rows))


def landed_rows_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.lines_by_hour(_lines(spark, tables_dir))


def total_sales_by_landing_day_and_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    day = audit.key_day(F.col("object_key"))
    hourly = lines.where(day.isNotNull()).withColumn("landing_day", day)
    rows = _standardize(normalized_rows(hourly, keep=("landing_day",), keys=("region", "amount", "sales")), per_row=True)
    return aggregate.total_sales(rows, ("landing_day", "region"), with_rows=True)


def discover_raw_schema(spark: SparkSession, tables_dir: str, view: str = "raw_zone") -> DataFrame:
    """Columns and kinds of the raw zone, which is also registered as a temporary view.

    The discovered column list is collected to name the view's columns, up to
    ``MOST_KEYS`` of them; the rows themselves stay distributed.
    """
    lines = _lines(spark, tables_dir)
    schema = discover_schema(lines)
    columns = [(r["name"], r["type"]) for r in schema.select("name", "type").limit(MOST_KEYS + 1).collect()]
    if len(columns) > MOST_KEYS:
        raise ValueError(f"the raw zone has more than {MOST_KEYS} different keys; it can't be registered as a table")
    typed_raw_rows(lines, sorted(columns)).createOrReplaceTempView(view)
    return schema


def curated_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and types of each nightly curation run, marked where a producer added or retyped one."""
    seconds = F.unix_seconds("landed_ts")
    lines = load(spark, tables_dir, "raw_lines").withColumn("append_day", F.date_from_unix_date(F.floor(seconds / 86400).cast("int")))
    return schema_changes(value_kinds(lines, keep=("append_day",)).where("type is not null"))


def silent_producers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times of more than a day in which a producer sent nothing."""
    return audit.silences(_inbox(spark, tables_dir))


# --- the curated table ---------------------------------------------------------------


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "curated_history")


def total_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.total_sales(_curated(spark, tables_dir), ("region",))


def total_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.total_sales(_curated(spark, tables_dir), ("category",))


def total_sales_by_region_and_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.total_sales(_curated(spark, tables_dir), ("region", "category"), with_rows=True)


def total_sales_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.total_sales(_curated(spark, tables_dir), ("store",), with_rows=True)


def duplicate_sale_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.duplicate_ids(_curated(spark, tables_dir))


def curated_rows_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.rows_by_region(_curated(spark, tables_dir))


def top_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products that earn most in each region."""
    return aggregate.top_products(_curated(spark, tables_dir))
