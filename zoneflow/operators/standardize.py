"""Curation rules that turn raw columns into an exact ``sales`` amount.

Names are lower-cased, ``amount`` stands in for a missing ``sales`` column,
and the value becomes ``decimal(12,2)`` with ``0.00`` for anything missing or
unreadable. By default the column choice is made once per frame, from its
schema; ``per_row=True`` instead takes each row's own ``sales`` value, else
its ``amount``.

Every function is a ``DataFrame -> DataFrame`` projection (no shuffle), usable
with ``df.transform`` on batch and streaming frames alike.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.payload import sales_decimal

PRECISION, SCALE = 12, 2
SALES_TYPE = f"decimal({PRECISION},{SCALE})"


def _zero() -> Column:
    return F.lit(0).cast(SALES_TYPE)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every top-level column name in one projection.

    Raises ``ValueError`` naming the columns when two names become equal.
    Nested field names are left alone.
    """
    lowered = [c.lower() for c in df.columns]
    clashes = {k: n for k, n in Counter(lowered).items() if n > 1}
    if clashes:
        names = sorted(c for c in df.columns if c.lower() in clashes)
        raise ValueError(f"columns clash once lower-cased: {', '.join(names)}")
    if lowered == df.columns:
        return df
    return df.toDF(*lowered)


def rename_amount_to_sales(df: DataFrame, target: str = "sales", alias: str = "amount") -> DataFrame:
    """Rename ``amount`` to ``sales``, but only when the frame has no ``sales`` column."""
    if alias in df.columns and target not in df.columns:
        return df.withColumnRenamed(alias, target)
    return df


def cast_sales_decimal(df: DataFrame, target: str = "sales") -> DataFrame:
    """``sales`` as ``decimal(12,2)``, null where it cannot be read or overflows."""
    return df.withColumn(target, _to_decimal(F.col(target), df.schema[target].dataType.simpleString()))


def default_null_sales(df: DataFrame, target: str = "sales") -> DataFrame:
    """Replace a null ``sales`` by a decimal zero, keeping the exact type."""
    return df.withColumn(target, F.coalesce(F.col(target).cast(SALES_TYPE), _zero()))


def add_missing_sales(df: DataFrame, target: str = "sales") -> DataFrame:
    """Add an all-zero ``decimal(12,2)`` sales column."""
    return df.withColumn(target, _zero())


def _to_decimal(value: Column, type_name: str) -> Column:
    if type_name.startswith("decimal") or type_name in ("tinyint", "smallint", "int", "bigint"):
        return value.try_cast(SALES_TYPE)
    return sales_decimal(value, PRECISION, SCALE)


def standardize_sales(
    df: DataFrame,
    target: str = "sales",
    alias: str = "amount",
    per_row: bool = False,
) -> DataFrame:
    """Lower-case names, pick the sales column, cast it to two decimals, zero the rest.

    Every row and every other column is kept. With ``per_row=False`` the frame
    either has a ``sales`` column (used as is, ``amount`` left alone) or has
    ``amount`` renamed to ``sales``; with ``per_row=True`` each row takes its
    own ``sales`` value when not null, else its ``amount``. The result is never
    null and always ``decimal(12,2)``.
    """
    df = lowercase_columns(df)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    if per_row and target in types and alias in types:
        if types[target] == types[alias]:
            source, kind = F.coalesce(F.col(target), F.col(alias)), types[target]
        else:
            source, kind = F.coalesce(F.col(target).cast("string"), F.col(alias).cast("string")), "string"
        return df.withColumn(target, F.coalesce(_to_decimal(source, kind), _zero()))
    df = rename_amount_to_sales(df, target, alias)
    if target in df.columns:
        kind = df.schema[target].dataType.simpleString()
        return df.withColumn(target, F.coalesce(_to_decimal(F.col(target), kind), _zero()))
    return add_missing_sales(df, target)


def source_amount(df: DataFrame, target: str = "sales", alias: str = "amount") -> Column:
    """The row's own amount text: ``sales`` when not null, else ``amount``."""
    present = [c for c in (target, alias) if c in df.columns]
    if not present:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.col(c).cast("string") for c in present])
