"""Streams consume file sources to the end (availableNow), restart, and never count twice."""

import json
import os
from decimal import Decimal

from payload_encoding import b64
from pyspark.sql import functions as F

from zoneflow.layout import Layout
from zoneflow.operators import records
from zoneflow.plans import jobs
from zoneflow.sources import curated as C
from zoneflow.streaming import ingest as streams

NOW = {"availableNow": True}
SCHEMA = "record_id string, arrival_ts timestamp, source_id string, data string"


def inbox_rows(start):
    payloads = [
        {"ID": "a", "Region": "North", "Amount": 10},
        {"id": "b", "region": "South", "sales": "2.50"},
        {"id": "c", "region": "North", "amount": "x"},
    ]
    rows = [(f"r{start + i}", f"2024-03-0{1 + i} 0{i}:30:00", "src", b64(json.dumps(p))) for i, p in enumerate(payloads)]
    rows += [(f"r{start + 9}", "2024-03-01 00:00:00", "src", b64("  ")), (f"r{start + 10}", "2024-03-01 00:00:00", "src", b64("[1]"))]
    return rows


def write_inbox(spark, layout, rows, name):
    df = spark.createDataFrame(rows, "record_id string, ts string, source_id string, data string").select(
        "record_id", F.to_timestamp("ts").alias("arrival_ts"), "source_id", "data"
    )
    df.coalesce(1).write.mode("append").parquet(os.path.join(layout.inbox, name))


def ingest_once(spark, layout):
    stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(layout.inbox)
    streams.await_all(streams.ingest(stream, layout, trigger=NOW))


def test_ingest_restart_lands_nothing_twice(spark, tmp_path):
    layout = Layout(str(tmp_path))
    write_inbox(spark, layout, inbox_rows(0), "b1")
    ingest_once(spark, layout)
    ingest_once(spark, layout)
    landed = spark.read.text(layout.raw)
    assert landed.count() == 3
    assert set(landed.columns) == {"value", "year", "month", "day", "hour"}
    quarantined = spark.read.parquet(layout.quarantine).collect()
    assert [r["record_id"] for r in quarantined] == ["r10"] and quarantined[0]["data"] == b64("[1]")
    assert quarantined[0]["error"]
    write_inbox(spark, layout, inbox_rows(100), "b2")
    ingest_once(spark, layout)
    assert spark.read.text(layout.raw).count() == 6


def test_incremental_curation_adds_only_new_files(spark, tmp_path):
    layout = Layout(str(tmp_path))
    first = os.path.join(layout.raw, "2024/03/01/00/f1")
    os.makedirs(os.path.dirname(first))
    with open(first, "w") as fh:
        fh.write(json.dumps({"id": "1", "region": "North", "amount": "4.5"}) + "\n\n")
        fh.write(json.dumps({"id": "2", "region": "", "sales": 1, "amount": 9}) + "\n")

    def run():
        q = streams.curate_incremental(spark, layout.raw, layout.curated, layout.checkpoint("curate"), trigger=NOW)
        streams.await_all([q])
        return C.read_curated(spark, layout.curated)

    got = {r["id"]: r for r in run().collect()}
    assert got["1"]["sales"] == Decimal("4.50") and got["2"]["sales"] == Decimal("1.00")
    assert got["2"]["region"] is None
    assert run().count() == 2
    late = os.path.join(layout.raw, "2024/02/28/23/late")
    os.makedirs(os.path.dirname(late))
    with open(late, "w") as fh:
        fh.write(json.dumps({"id": "3", "region": "01", "sales": 2}) + "\n")
    after = run()
    assert after.count() == 3
    assert {r["region"] for r in after.collect()} == {"North", None, "01"}


def test_running_counts_and_totals_equal_batch(spark, tmp_path):
    layout = Layout(str(tmp_path))
    write_inbox(spark, layout, inbox_rows(0), "b1")
    write_inbox(spark, layout, inbox_rows(0), "b2")
    counts_out, totals_out = str(tmp_path / "counts"), str(tmp_path / "totals")

    def run():
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(layout.inbox)
        streams.await_all(
            [
                streams.running_status_counts(stream, counts_out, layout.checkpoint("counts"), NOW),
                streams.running_sales_by_region(stream, totals_out, layout.checkpoint("totals"), NOW),
            ]
        )

    run()
    run()
    batch = spark.read.option("recursiveFileLookup", "true").parquet(layout.inbox)
    expected = {r["result"]: r["records"] for r in records.status_counts(records.normalize_records(batch)).collect() if r["records"]}
    assert {r["result"]: r["records"] for r in spark.read.parquet(counts_out).collect()} == expected
    totals = {r["region"]: (r["total_sales"], r["records"]) for r in spark.read.parquet(totals_out).collect()}
    assert totals == {"North": (Decimal("20.00"), 4), "South": (Decimal("5.00"), 2)}


def test_pipeline_rerun_changes_nothing(spark, tmp_path):
    layout = Layout(str(tmp_path))
    write_inbox(spark, layout, inbox_rows(0), "b1")
    first = sorted(jobs.run_pipeline(spark, layout, database="pipeline_db_test").collect())
    second = sorted(jobs.run_pipeline(spark, layout, database="pipeline_db_test").collect())
    assert first == second
    assert {r["region"]: r["total_sales"] for r in first} == {"North": Decimal("10.00"), "South": Decimal("2.50")}


def test_a_file_much_older_than_others_is_still_read(spark, tmp_path):
    inbox = tmp_path / "inbox"
    rows = spark.createDataFrame([("new", None, "s", "e30=")], SCHEMA).coalesce(1)

    def read():
        stream = streams.read_inbox(spark, str(inbox))
        writer = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
        streams.await_all([writer.trigger(availableNow=True).start(str(tmp_path / "seen"))])
        return spark.read.parquet(str(tmp_path / "seen")).count()

    rows.write.parquet(str(inbox / "a"))
    assert read() == 1
    rows.write.parquet(str(inbox / "b"))
    for file in (inbox / "b").glob("*.parquet"):
        os.utime(file, (file.stat().st_mtime - 30 * 86400,) * 2)
    assert read() == 2


def test_records_of_one_file_are_spread_over_tasks(spark, tmp_path):
    layout = Layout(str(tmp_path))
    write_inbox(spark, layout, [(f"r{k}", "2024-03-01 00:00:00", "src", b64("[1]")) for k in range(200)], "b1")

    def with_task(stream):
        return records.normalize_records(stream.withColumn("source_id", F.spark_partition_id().cast("string")), keep=("arrival_ts", "source_id"), with_error=True)

    streams.await_all(streams.ingest(streams.read_inbox(spark, layout.inbox), layout, with_task, NOW))
    assert spark.read.parquet(layout.rejected).select("source_id").distinct().count() > 1


def test_many_failed_records_are_written_by_several_tasks(spark, tmp_path):
    layout, key = Layout(str(tmp_path)), "spark.sql.adaptive.coalescePartitions.enabled"
    write_inbox(spark, layout, [(f"r{k}", "2024-03-01 00:00:00", "src", b64(f"[{k}]" * 50)) for k in range(500)], "b1")
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        ingest_once(spark, layout)
    finally:
        spark.conf.set(key, previous)
    for path in (layout.quarantine, layout.rejected):
        written = spark.read.parquet(path)
        assert written.count() == 500 and len(written.inputFiles()) > 1
