"""Physical plans: the work stays in the JVM, scans are pruned, partial sums absorb skew."""

import os

import pytest

from zoneflow.operators import records
from zoneflow.plans import tables as T
from zoneflow.sources import curated as C
from zoneflow.sources import raw as R


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_transformer_has_no_python_and_no_shuffle(spark, sf001):
    inbox = spark.read.parquet(os.path.join(sf001, "inbox_records.parquet"))
    text = plan(records.normalize_records(inbox))
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text
    assert "Exchange" not in text


def test_totals_read_two_columns_and_aggregate_partially(spark, sf001):
    df = T.total_sales_by_region(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sales:decimal(12,2),region:string>" in text
    assert text.count("HashAggregate") >= 2


def test_curated_region_filter_prunes_partitions(spark, sf001, tmp_path):
    path = str(tmp_path / "sales")
    C.write_curated(spark.read.parquet(os.path.join(sf001, "curated_history.parquet")), path)
    df = C.read_curated(spark, path).where("region = 'North'").groupBy("region").sum("sales")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(region" in text and "North" in text


@pytest.mark.parametrize("chosen", [R.landing_rows, C.quarantine_rows])
def test_choosing_records_by_status_parses_each_payload_once(spark, sf001, chosen):
    inbox = spark.read.parquet(os.path.join(sf001, "inbox_records.parquet"))
    rows = chosen(records.normalize_records(inbox, keep=("arrival_ts", "source_id"), with_error=True))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


@pytest.mark.parametrize("chosen", [ C.quarantine_rows])
def test_clean_data_is_decoded_without_matching_it_to_a_pattern_first(spark, sf001, chosen):
    inbox = spark.read.parquet(os.path.join(sf001, "inbox_records.parquet"))
    rows = chosen(records.normalize_records(inbox, keep=("arrival_ts", "source_id"), with_error=True))
    text = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "unbase64(" in text and "RLIKE" not in text


def test_decoded_text_is_stripped_only_outside_braces(spark, sf001):
    inbox = spark.read.parquet(os.path.join(sf001, "inbox_records.parquet"))
    text = C.quarantine_rows(records.normalize_records(inbox, with_error=True))._jdf.queryExecution().optimizedPlan().toString()
    assert "StartsWith(_text" in text and "EndsWith(_text" in text


def test_records_that_are_only_checked_build_no_values(spark, sf001):
    inbox = spark.read.parquet(os.path.join(sf001, "inbox_records.parquet"))
    rows = C.quarantine_rows(records.normalize_records(inbox, with_error=True, encode=False))
    text = rows._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json(") == 1 and "VariantType" not in text and "to_json" not in text.lower()
