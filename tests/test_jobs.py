"""Jobs, zones and serving on small raw zones the tests write themselves."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from zoneflow.layout import Layout
from zoneflow.plans import jobs
from zoneflow.sources import curated as C
from zoneflow.sources import raw as R


def write_file(root, key, lines):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


HOURLY = [
    json.dumps({"id": "1", "region": "North", "amount": 10.5, "category": "toys"}),
    json.dumps({"id": "2", "region": "north", "sales": "2.005"}),
    json.dumps({"id": "3", "region": "", "amount": "abc"}),
    json.dumps({"id": "4", "region": "01", "sales": 1}),
    json.dumps({"id": "5", "region": "1", "sales": 2}),
]
IMPORTS = [
    '{"ID":"6","Region":"North","Amount":3}',
    "",
    '{"ID":"7","Region":"South","Amount":4,"amount":5}',
    '{"ID":"8","Region":"So',
    "   ",
]


@pytest.fixture()
def zone(tmp_path):
    layout = Layout(str(tmp_path / "zone"))
    write_file(layout.raw, "2024/03/10/05/part-a", HOURLY)
    write_file(layout.raw, "imports/legacy.json", IMPORTS)
    return layout


def totals(df):
    return {r["region"]: r["total_sales"] for r in df.collect()}


def test_raw_to_curated_keeps_region_text_and_appends(spark, zone):
    result = jobs.raw_to_curated(spark, zone.raw, zone.curated, "curate")
    assert result and result.metrics["rows"] == 7 and result.metrics["zero_with_source"] == 4
    rows = {r["id"]: r for r in C.read_curated(spark, zone.curated).collect()}
    assert set(rows) == {"1", "2", "3", "4", "5", "6", "7"}
    assert rows["3"]["region"] is None
    assert rows["4"]["region"] == "01" and rows["5"]["region"] == "1"
    # the frame has a sales column, so a row with only amount gets zero
    assert rows["1"]["sales"] == Decimal("0.00") and rows["2"]["sales"] == Decimal("2.01")
    assert rows["7"]["amount"] == "5"
    jobs.raw_to_curated(spark, zone.raw, zone.curated, "curate")
    assert C.read_curated(spark, zone.curated).count() == 14


def test_empty_or_missing_input_writes_nothing(spark, zone, tmp_path):
    jobs.raw_to_curated(spark, zone.raw, zone.curated, "curate")
    jobs.curated_to_summary(spark, zone.curated, zone.summary, "summary")
    before = sorted(spark.read.parquet(zone.summary).collect(), key=repr)
    empty = tmp_path / "empty"
    empty.mkdir()
    assert not jobs.raw_to_curated(spark, str(tmp_path / "missing"), zone.curated, "curate")
    assert not jobs.raw_to_curated(spark, str(empty), zone.curated, "curate")
    assert not jobs.curated_to_summary(spark, str(tmp_path / "missing"), zone.summary, "summary")
    assert sorted(spark.read.parquet(zone.summary).collect(), key=repr) == before


def test_write_curated_needs_region(spark, tmp_path):
    df = spark.createDataFrame([("1",)], "id string")
    with pytest.raises(ValueError, match="region"):
        C.write_curated(df, str(tmp_path / "c"))
    assert not (tmp_path / "c").exists()


def test_summary_overwrites_and_equals_totals(spark, zone):
    jobs.raw_to_curated(spark, zone.raw, zone.curated, "curate")
    stale = spark.createDataFrame([("stale", Decimal("1.00"))], "region string, total_sales decimal(22,2)")
    C.write_summary(stale, zone.summary)
    jobs.curated_to_summary(spark, zone.curated, zone.summary, "summary")
    got = totals(spark.read.parquet(zone.summary))
    assert "stale" not in got
    assert got == totals(C.read_curated(spark, zone.curated).groupBy("region").agg(F.sum("sales").alias("total_sales")))


def test_normalized_scan_reads_mixed_case_files(spark, zone):
    lines = R.read_raw_lines(spark, zone.raw, line_numbers=True)
    rows = {(r["object_key"], r["line_no"]): r for r in R.normalized_rows(lines).collect()}
    assert rows[("imports/legacy.json", 3)]["amount"] == "5"
    assert rows[("imports/legacy.json", 1)]["region"] == "North"
    assert ("imports/legacy.json", 4) not in rows
    assert len(rows) == 7


def test_hour_range_reads_only_its_directories(spark, zone):
    from datetime import datetime, timezone

    write_file(zone.raw, "2024/03/12/00/part-b", [json.dumps({"id": "9", "region": "x", "sales": 1})])
    start, end = datetime(2024, 3, 10, tzinfo=timezone.utc), datetime(2024, 3, 12, tzinfo=timezone.utc)
    dirs = R.hour_directories(spark, zone.raw, start, end)
    assert dirs == [os.path.join(zone.raw, "2024/03/10/05")]
    got = jobs.curate_hours(spark, zone.raw, start, end).collect()
    assert sorted(r["id"] for r in got) == ["1", "2", "3", "4", "5"]
    assert {r["line_no"] for r in got} == {1, 2, 3, 4, 5}


def test_spark_json_scan_folds_key_case(spark, zone):
    df = R.scan_raw_json(spark, zone.raw)
    assert len({c.lower() for c in df.columns}) == len(df.columns)
    assert df.count() == 7


def test_amounts_count_when_no_record_has_sales(spark, tmp_path):
    layout = Layout(str(tmp_path / "zone"))
    rows = [{"id": "1", "region": "N", "amount": 450.5, "currency": "EUR"}, {"id": "2", "region": "N", "amount": 10}]
    write_file(layout.raw, "2024/03/10/05/part-a", map(json.dumps, rows))
    result = jobs.raw_to_curated(spark, layout.raw, layout.curated, "curate")
    assert result.metrics == {"rows": 2, "zero_with_source": 0}
    got = {r["id"]: (r["sales"], r["currency"]) for r in C.read_curated(spark, layout.curated).collect()}
    assert got == {"1": (Decimal("450.50"), "EUR"), "2": (Decimal("10.00"), None)}


def test_curation_refuses_a_zone_without_region_before_writing(spark, tmp_path):
    layout = Layout(str(tmp_path / "zone"))
    write_file(layout.raw, "2024/03/10/05/part-a", ['{"id":"1","amount":1}'])
    with pytest.raises(ValueError, match="region"):
        jobs.raw_to_curated(spark, layout.raw, layout.curated, "curate")
    assert not os.path.exists(layout.curated)
