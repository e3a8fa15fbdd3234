"""Stock snapshots: the latest snapshot and the units on hand per size.

The latest snapshot date is one date for the whole inventory table, taken
over rows that name a warehouse (rows without one are stock in transit).  A
product missing on that date has no stock; older rows never stand in for
it.  Stock reaches a size through products (``product_id = id``) and then
variants (``products.sku = variants.sku``); both joins are exact and every
match counts, so duplicated catalogue rows multiply units, as in the
source system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATEST_INVENTORY_DATE_SQL = """
SELECT max(date) AS max_date FROM inventory WHERE warehouse IS NOT NULL
"""

INVENTORY_LATEST_SNAPSHOT_SQL = """
SELECT product_id, warehouse, date, quantity FROM inventory
WHERE warehouse IS NOT NULL
  AND date = (SELECT max(date) FROM inventory WHERE warehouse IS NOT NULL)
"""

AVAILABLE_STOCK_SQL = """
SELECT v.base_sku AS sku, v.size, CAST(sum(i.quantity) AS BIGINT) AS available_count
FROM inventory i
JOIN products p ON i.product_id = p.id
JOIN variants v ON p.sku = v.sku
WHERE i.warehouse IS NOT NULL
  AND i.date = (SELECT max(date) FROM inventory WHERE warehouse IS NOT NULL)
GROUP BY v.base_sku, v.size
"""

STOCK_BY_WAREHOUSE_LATEST_SQL = """
SELECT i.warehouse, v.base_sku AS sku, v.size, CAST(sum(i.quantity) AS BIGINT) AS units
FROM inventory i
JOIN products p ON i.product_id = p.id
JOIN variants v ON p.sku = v.sku
WHERE i.warehouse IS NOT NULL
  AND i.date = (SELECT max(date) FROM inventory WHERE warehouse IS NOT NULL)
GROUP BY i.warehouse, v.base_sku, v.size
"""

INVENTORY_DAILY_CHANGE_SQL = """
WITH d AS (SELECT DISTINCT product_id, warehouse, date, quantity FROM inventory WHERE warehouse IS NOT NULL),
g AS (SELECT product_id, warehouse, date, CAST(sum(quantity) AS BIGINT) AS quantity FROM d GROUP BY ALL)
SELECT product_id, warehouse, date, quantity,
       lag(date) OVER w AS prev_date,
       quantity - lag(quantity) OVER w AS change
FROM g
WINDOW w AS (PARTITION BY product_id, warehouse ORDER BY date)
"""

INVENTORY_SNAPSHOT_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT product_id, warehouse, date, quantity FROM inventory)
SELECT date, warehouse, count(DISTINCT product_id) AS products,
       CAST(sum(quantity) AS BIGINT) AS units,
       count(*) FILTER (WHERE quantity < 0) AS negative_rows,
       count(*) FILTER (WHERE quantity IS NULL) AS null_rows
FROM d GROUP BY date, warehouse
"""


def latest_inventory_date(inventory: DataFrame) -> DataFrame:
    """One row, ``max_date``: the greatest date among rows naming a warehouse (NULL if none)."""
    return inventory.where(F.col("warehouse").isNotNull()).agg(F.max("date").alias("max_date"))


def inventory_latest_snapshot(inventory: DataFrame) -> DataFrame:
    """Rows dated on the table-wide latest snapshot date that name a warehouse, repeats kept.

    The date is a scalar subquery, so it is computed once and the filter is
    pushed into the Parquet scan (and prunes partitions of a date-partitioned
    table).
    """
    latest = latest_inventory_date(inventory).scalar()
    return inventory.where(F.col("warehouse").isNotNull() & (F.col("date") == latest)).select(
        "product_id", "warehouse", "date", "quantity"
    )


def product_sizes(products: DataFrame, variants: DataFrame) -> DataFrame:
    """``product_id -> (sku = base SKU, size = stored size)`` for every products/variants match.

    Both sides are catalogues, so this is a small join; it keeps every match
    (duplicates multiply) so that one broadcast of it replaces two joins on
    the fact side.
    """
    p = products.select(F.col("id").alias("product_id"), F.col("sku").alias("_full_sku"))
    v = variants.select(F.col("sku").alias("_full_sku"), F.col("base_sku").alias("sku"), "size")
    return p.join(v, "_full_sku").select("product_id", "sku", "size")


def stock_rows_latest(inventory: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """Latest-snapshot stock rows mapped to (sku, size), one row per catalogue match."""
    snapshot = inventory_latest_snapshot(inventory)
    mapping = product_sizes(products, variants)
    return snapshot.join(mapping, "product_id")


def available_stock(inventory: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """Units on hand in the latest snapshot per (base SKU, stored size), summed over warehouses."""
    return (
        stock_rows_latest(inventory, products, variants)
        .groupBy("sku", "size")
        .agg(F.sum("quantity").alias("available_count"))
    )


def stock_by_warehouse_latest(inventory: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """Units on hand in the latest snapshot per (warehouse, base SKU, stored size)."""
    return (
        stock_rows_latest(inventory, products, variants)
        .groupBy("warehouse", "sku", "size")
        .agg(F.sum("quantity").alias("units"))
    )


def inventory_daily_change(inventory: DataFrame) -> DataFrame:
    """Day-over-day change of units per (product, warehouse) over the snapshot history.

    Identical rows count once and rows without a warehouse are left out.
    Rows of one (product, warehouse, date) differ only in quantity, so the
    sum over distinct rows is the sum of distinct quantities, taken in one
    partially aggregated step (copies collapse before the shuffle).  The
    window is partitioned by (product, warehouse), whose size is bounded by
    the number of snapshot dates, never by the data volume.
    """
    daily = (
        inventory.where(F.col("warehouse").isNotNull())
        .groupBy("product_id", "warehouse", "date")
        .agg(F.sum_distinct("quantity").alias("quantity"))
    )
    w = Window.partitionBy("product_id", "warehouse").orderBy("date")
    return daily.select(
        "product_id",
        "warehouse",
        "date",
        "quantity",
        F.lag("date").over(w).alias("prev_date"),
        (F.col("quantity") - F.lag("quantity").over(w)).alias("change"),
    )


def inventory_snapshot_coverage(inventory: DataFrame) -> DataFrame:
    """Per (date, warehouse): distinct products reported, units, negative and NULL quantity rows."""
    distinct_rows = inventory.select("product_id", "warehouse", "date", "quantity").distinct()
    return distinct_rows.groupBy("date", "warehouse").agg(
        F.countDistinct("product_id").alias("products"),
        F.sum("quantity").alias("units"),
        F.count(F.when(F.col("quantity") < 0, 1)).alias("negative_rows"),
        F.count(F.when(F.col("quantity").isNull(), 1)).alias("null_rows"),
    )
