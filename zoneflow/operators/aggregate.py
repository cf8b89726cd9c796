"""Sales totals and the reports built on the curated table.

Totals are plain hash aggregates: Spark sums partially inside every task and
shuffles one row per group per task, so a region holding a third of all rows
costs no more than any other. Group values are compared exactly and null is
a group of its own. ``decimal(12,2)`` sums to ``decimal(22,2)``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.operators.audit import event_time, utc_day

log = logging.getLogger(__name__)


def total_sales(df: DataFrame, by: Sequence[str] = ("region",), value: str = "sales", with_rows: bool = False) -> DataFrame:
    """``SUM(sales)`` per group as ``total_sales`` (and ``rows`` when asked)."""
    aggs = [F.sum(value).alias("total_sales")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return df.groupBy(*by).agg(*aggs)


def compute_aggregations(df: DataFrame, by: Sequence[str] = ("region",), value: str = "sales") -> DataFrame:
    """Totals when the frame has the lower-case grouping and sales columns, else the frame itself.

    Returning detail rows means they, not totals, replace the summary, so a
    warning is logged when that happens.
    """
    if all(c in df.columns for c in (*by, value)):
        return total_sales(df, by, value)
    log.warning(
        "columns %s not all present (have %s); returning detail rows unchanged, "
        "which will replace the summary",
        [*by, value],
        df.columns,
    )
    return df


def rows_by_region(curated: DataFrame, region: str = "region", value: str = "sales") -> DataFrame:
    """Rows and zero-sales rows per region partition, to watch partition skew."""
    return curated.groupBy(region).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(value) == 0).alias("zero_rows"),
    )


def daily_sales(curated: DataFrame) -> DataFrame:
    """Sales per region and UTC event day, with the sum over that day and the six before it.

    Rows whose ``ts`` is no ISO time share the null day, which has no week. The
    window runs over one row per region and day, however many sales there are.
    """
    days = total_sales(curated.withColumn("event_day", utc_day(event_time(F.col("ts")))), ("region", "event_day"))
    week = Window.partitionBy("region").orderBy(F.unix_date("event_day")).rangeBetween(-6, 0)
    week_sales = F.when(F.col("event_day").isNotNull(), F.sum("total_sales").over(week))
    return days.withColumn("week_sales", week_sales.cast("decimal(22,2)"))


def duplicate_ids(curated: DataFrame, id_col: str = "id") -> DataFrame:
    """IDs on more than one row, with their row count and distinct full rows.

    Full rows are first counted on a shuffle keyed by every column, so even
    one ID holding a third of the table spreads over all tasks; the second
    level then moves only ``(id, count)`` pairs, summed partially per task.
    No ID's rows are ever gathered into one list or one task.
    """
    cols = curated.columns
    keyed = curated.where(F.col(id_col).isNotNull())
    per_row = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy(id_col).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_id.where(F.col("rows") > 1)


def top_products(df: DataFrame, most: int = 10) -> DataFrame:
    """Per region, the products with the highest revenue over the line items of ``df``.

    Revenue is the exact sum of ``qty`` times ``price`` in cents; items of refunds
    (rows with negative ``sales``) are subtracted. Items that lack a part, or whose
    price is no amount of up to ten digits, don't count. Equal revenues share a
    ``rank``, so ties can give more than ``most`` rows. Spark drops lower ranks
    before it gathers a region's products.
    """
    price = F.col("item.price").try_cast("decimal(12,2)")
    revenue = F.when(F.col("sales") < 0, -price).otherwise(price) * F.col("item.qty")
    items = df.select("region", "sales", F.explode("items").alias("item"))
    sold = items.select("region", "item.sku", revenue.alias("revenue")).where("sku IS NOT NULL AND revenue IS NOT NULL")
    totals = sold.groupBy("region", "sku").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    order = Window.partitionBy("region").orderBy(F.desc("revenue"))
    return totals.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= most)


TOTAL_SALES_BY_REGION_SQL = """
SELECT region, CAST(SUM(sales) AS DECIMAL(22,2)) AS total_sales
FROM curated_history GROUP BY region
"""

TOTAL_SALES_BY_CATEGORY_SQL = """
SELECT category, CAST(SUM(sales) AS DECIMAL(22,2)) AS total_sales
FROM curated_history GROUP BY category
"""

TOTAL_SALES_BY_REGION_AND_CATEGORY_SQL = """
SELECT region, category, CAST(SUM(sales) AS DECIMAL(22,2)) AS total_sales, COUNT(*) AS rows
FROM curated_history GROUP BY region, category
"""

TOTAL_SALES_BY_STORE_SQL = """
SELECT store, CAST(SUM(sales) AS DECIMAL(22,2)) AS total_sales, COUNT(*) AS rows
FROM curated_history GROUP BY store
"""

CURATED_ROWS_BY_REGION_SQL = """
SELECT region, COUNT(*) AS rows, COUNT(*) FILTER (WHERE sales = 0) AS zero_rows
FROM curated_history GROUP BY region
"""

TOP_PRODUCTS_BY_REGION_SQL = """
SELECT region, sku, revenue, rank FROM (
    SELECT region, sku, SUM(revenue) AS revenue, RANK() OVER (PARTITION BY region ORDER BY SUM(revenue) DESC) AS rank
    FROM (SELECT region, item.sku AS sku,
                 item.qty * TRY_CAST(item.price AS DECIMAL(12,2)) * CASE WHEN sales < 0 THEN -1 ELSE 1 END AS revenue
          FROM (SELECT region, sales, UNNEST(items) AS item FROM curated_history))
    WHERE sku IS NOT NULL AND revenue IS NOT NULL
    GROUP BY region, sku)
WHERE rank <= 10
"""

DUPLICATE_SALE_IDS_SQL = """
SELECT id, SUM(n) AS rows, COUNT(*) AS distinct_rows
FROM (SELECT id, sales, amount, category, customer_name, store, ts, items, props, region,
             COUNT(*) AS n
      FROM curated_history WHERE id IS NOT NULL
      GROUP BY ALL)
GROUP BY id HAVING SUM(n) > 1
"""
