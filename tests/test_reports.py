"""Daily summary, log of rejected records and quarantine backlog on rows made up for the tests."""

import base64
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from zoneflow.operators.aggregate import daily_sales, top_products
from zoneflow.plans import jobs


def test_daily_sales_sum_the_running_week_in_utc(spark):
    rows = [
        ("N", "2024-03-01T23:30:00-02:00", "1.00"),
        ("N", "2024-03-02T10:00:00.5", "2.00"),
        ("N", "2024-03-08T00:00:00Z", "4.00"),
        ("N", "2024-03-09T00:00:00Z", "8.00"),
        ("N", "2024-03-09", "16.00"),
        (None, None, "32.00"),
    ]
    df = spark.createDataFrame(rows, "region string, ts string, sales string").withColumn("sales", F.col("sales").cast("decimal(12,2)"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {(r["region"], r["event_day"]): (r["total_sales"], r["week_sales"]) for r in daily_sales(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {
        ("N", date(2024, 3, 2)): (Decimal(3), Decimal(3)),
        ("N", date(2024, 3, 8)): (Decimal(4), Decimal(7)),
        ("N", date(2024, 3, 9)): (Decimal(8), Decimal(12)),
        ("N", None): (Decimal(16), None),
        (None, None): (Decimal(32), None),
    }


def test_rejected_records_are_logged_and_all_are_counted(spark, tmp_path):
    good, blank = (base64.b64encode(text).decode() for text in (b'{"a":1}', b"  "))
    batches = [(1, "i1", [("r1", good), ("r2", blank), ("r2", None), (None, good)]), (2, "i2", None), (3, "i3", [])]
    schema = "batch_id bigint, invocation_id string, records array<struct<recordId:string,data:string>>"
    path = str(tmp_path / "log")
    assert jobs.log_rejected(spark.createDataFrame(batches, schema), path).metrics == {"processed": 4}
    rows = spark.read.parquet(path).collect()
    assert sorted((r["pos"], r["record_id"], r["result"]) for r in rows) == [
        (1, "r2", "Dropped"),
        (2, "r2", "ProcessingFailed"),
        (3, None, "ProcessingFailed"),
    ]
    assert all(r["message"] and r["invocation_id"] == "i1" for r in rows)


def test_backlog_counts_rows_and_records_per_day(spark, tmp_path):
    assert jobs.quarantine_backlog(spark, str(tmp_path / "missing")).collect() == []
    day = datetime(2024, 3, 5, 12, tzinfo=timezone.utc)
    path = str(tmp_path / "quarantine")
    spark.createDataFrame([("a", day), ("a", day), ("b", day)], "record_id string, arrival_ts timestamp").write.parquet(path)
    assert [tuple(r) for r in jobs.quarantine_backlog(spark, path).collect()] == [(date(2024, 3, 5), 3, 2)]


def test_top_products_subtract_refunds_and_share_ranks(spark):
    rows = [
        ("N", 5, [(1.005, 2, "x"), (3.0, 1, "y"), None, (None, 1, "x"), (1.0, None, "x"), (1.0, 1, None)]),
        ("N", -5, [(0.98, 1, "y"), (9.0, 1, "z")]),
        ("N", None, [(float("nan"), 1, "x"), (1e11, 1, "x")]),
        (None, 0, [(1.0, 1, "x")]),
        ("S", 1, None),
    ]
    df = spark.createDataFrame(rows, "region string, sales int, items array<struct<price:double,qty:bigint,sku:string>>")
    assert sorted(map(tuple, top_products(df, most=1).collect()), key=repr) == [
        ("N", "x", Decimal("2.02"), 1), ("N", "y", Decimal("2.02"), 1), (None, "x", Decimal("1.00"), 1)
    ]
