"""Repair, merging, reconciliation and guarded curation on small tables, and streams beside other tools' files."""

import json
import os
from decimal import Decimal

import pytest
from payload_encoding import b64
from pyspark.sql import functions as F

from zoneflow.layout import Layout
from zoneflow.plans import jobs
from zoneflow.plans import tables as T
from zoneflow.sources import curated as C
from zoneflow.sources.files import write_once
from zoneflow.sources.raw import normalized_rows
from zoneflow.sources.versions import TableChanged, replace_table
from zoneflow.streaming import ingest as streams

NOW = {"availableNow": True}
SALES = "id string, region string, sales decimal(12,2), items array<double>"
ROWS = [("1", "01", Decimal("5.00"), [1.0]), ("1", "1", Decimal("5.00"), [1.0]), (None, None, Decimal("2.00"), None), ("1", "01", Decimal("5.00"), [2.0])]


def sorted_rows(frame):
    return sorted(map(str, frame.collect()))


def test_a_run_that_stops_halfway_leaves_the_earlier_rows(spark, tmp_path):
    path = str(tmp_path / "sales")
    rows = spark.createDataFrame(ROWS, SALES)
    C.write_curated(rows, path)

    def stops(folder):
        rows.limit(1).write.partitionBy("region").parquet(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        replace_table(spark, path, stops)
    assert C.read_curated(spark, path).count() == 4

    def meets_an_append(folder):
        rows.write.partitionBy("region").parquet(folder)
        C.write_curated(rows, path)

    with pytest.raises(TableChanged):
        replace_table(spark, path, meets_an_append)
    assert C.read_curated(spark, path).count() == 8


def test_a_stopped_write_is_finished_and_not_repeated(spark, tmp_path):
    staging, target = str(tmp_path / "state/1"), str(tmp_path / "zone")
    write_once(spark, staging, target, lambda folder: spark.range(5).write.parquet(folder))
    write_once(spark, staging, target, lambda folder: spark.range(5).write.parquet(folder))
    assert spark.read.parquet(target).count() == 5


def test_streams_share_their_zones_with_other_tools_and_sessions(spark, tmp_path):
    layout = Layout(str(tmp_path))
    rows = [("a", b64('{"id": "1", "region": "01", "sales": 1, "currency": "EUR"}')), ("b", b64('{"id": "2", "region": "1", "sales": 2}')), ("c", b64("[]"))]
    inbox = spark.createDataFrame(rows, "record_id string, data string").withColumn("arrival_ts", F.lit("2024-03-01T10:00:00Z").cast("timestamp"))
    inbox.select("record_id", "arrival_ts", F.lit("s").alias("source_id"), "data").write.parquet(layout.inbox)
    jobs.run_pipeline(spark, layout, database="shared_zone_db")
    beside = tmp_path / "raw/year=2024/month=03/day=01/hour=10/import.json"
    beside.write_text('{"ID": "3", "Region": "1", "Amount": 4}\n')
    for _ in range(2):
        jobs.run_pipeline(spark, layout, database="shared_zone_db")
    other = spark.newSession()
    found = {r["region"]: r["total"] for r in other.sql("SELECT region, sum(sales) total FROM shared_zone_db.sales GROUP BY region").collect()}
    assert found == {"01": 1, "1": 6}
    assert {r["id"]: r["currency"] for r in other.table("shared_zone_db.sales").collect()} == {"1": "EUR", "2": None, "3": None}
    rejected = spark.read.parquet(layout.rejected).collect()
    assert [(r["record_id"], r["source_id"], r["result"]) for r in rejected] == [("c", "s", "ProcessingFailed")]


def test_numbers_keep_their_spelling(spark, sf001):
    class Number(str):
        pass

    lines = {(r["object_key"], r["line_no"]): r["line"] for r in spark.read.parquet(f"{sf001}/raw_lines.parquet").collect()}
    compared = 0
    for row in T.scan_raw_json_normalized_keys(spark, sf001).collect():
        written = json.loads(lines[row["object_key"], row["line_no"]].strip(), parse_float=Number, parse_int=Number)
        for key, value in {k.lower(): v for k, v in written.items()}.items():
            if isinstance(value, Number) and key in row:
                assert row[key] == value
                compared += 1
    assert compared > 1000
    large = spark.createDataFrame([('{"id": 1234567890123456789012345678901234567890123}',)], "line string")
    assert normalized_rows(large, keys=("id",)).first()["id"] == "1234567890123456789012345678901234567890123"


def test_curation_keeps_a_key_of_any_name(spark, tmp_path):
    os.makedirs(tmp_path / "raw")
    (tmp_path / "raw/f").write_text('{"region": "N", "_source": "web", "amount": 2}\n')
    jobs.raw_to_curated(spark, str(tmp_path / "raw"), str(tmp_path / "sales"))
    assert C.read_curated(spark, str(tmp_path / "sales")).first()["_source"] == "web"
