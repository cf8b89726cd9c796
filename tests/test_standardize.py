from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from zoneflow.operators import standardize as S


def amounts(spark, values):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, amount string")
    out = S.standardize_sales(df).orderBy(F.col("id").cast("int")).collect()
    return [r["sales"] for r in out]


def test_decimal_rules(spark):
    got = amounts(
        spark,
        ["1.005", "-1.005", " 7 ", "1e2", None, "", "abc", "1,200", "NaN", "Infinity", "9999999999.99", "9999999999.995", "　 12.5 "],
    )
    assert got == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("7.00"),
        Decimal("100.00"),
        *[Decimal("0.00")] * 6,
        Decimal("9999999999.99"),
        Decimal("0.00"),
        Decimal("12.50"),
    ]


def test_sales_type_is_always_decimal(spark):
    df = spark.createDataFrame([("1", 2.5)], "id string, Sales double")
    out = S.standardize_sales(df)
    assert out.schema["sales"].dataType.simpleString() == "decimal(12,2)"
    assert S.standardize_sales(spark.createDataFrame([("1",)], "id string")).schema["sales"].dataType.simpleString() == "decimal(12,2)"


def test_lowercase_columns_refuses_clashes(spark):
    df = spark.createDataFrame([(1, 2, 3)], "Amount int, x int, amount int")
    with pytest.raises(ValueError, match="Amount, amount"):
        S.lowercase_columns(df)


def test_lowercase_columns_is_idempotent_and_keeps_nested_names(spark):
    df = spark.createDataFrame([(1, (2,))], "ID int, Props struct<Channel:int>")
    once = S.lowercase_columns(df)
    assert once.columns == ["id", "props"]
    assert once.schema["props"].dataType.simpleString() == "struct<Channel:int>"
    assert S.lowercase_columns(once).columns == once.columns


def test_rename_only_without_sales(spark):
    only_amount = spark.createDataFrame([("1", "5")], "id string, amount string")
    both = spark.createDataFrame([("1", "5", None)], "id string, amount string, sales string")
    assert S.rename_amount_to_sales(only_amount).columns == ["id", "sales"]
    assert S.rename_amount_to_sales(both).columns == ["id", "amount", "sales"]


def test_frame_rule_and_row_rule_differ(spark):
    df = spark.createDataFrame(
        [("1", "5", None), ("2", None, "3"), ("3", "4", "abc")], "id string, amount string, sales string"
    )
    frame = {r["id"]: r["sales"] for r in S.standardize_sales(df).collect()}
    per_row = {r["id"]: r["sales"] for r in S.standardize_sales(df, per_row=True).collect()}
    assert frame == {"1": Decimal("0.00"), "2": Decimal("3.00"), "3": Decimal("0.00")}
    assert per_row == {"1": Decimal("5.00"), "2": Decimal("3.00"), "3": Decimal("0.00")}
    assert "amount" in S.standardize_sales(df).columns


def test_standardize_is_idempotent(spark):
    df = spark.createDataFrame([("1", "1.005", "x")], "ID string, Amount string, Region string")
    once = S.standardize_sales(df)
    twice = S.standardize_sales(once)
    assert once.collect() == twice.collect() and once.schema == twice.schema
