"""Reports that set the warehouses' stock snapshots against what they shipped and sold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import add_months, as_date, since_utc_day, utc_date
from shelfwise.operators.sales import DEFAULT_MONTHS
from shelfwise.operators.stock import inventory_daily_change, inventory_latest_snapshot, stock_by_warehouse_latest

_LINES = "(SELECT DISTINCT * FROM order_items)"
_SHIPPED = "(SELECT DISTINCT * FROM fulfilments)"

STOCK_SHRINKAGE_SQL = f"""
WITH d AS (SELECT DISTINCT product_id, warehouse, date, quantity FROM inventory WHERE warehouse IS NOT NULL),
g AS (SELECT product_id, warehouse, date, CAST(sum(quantity) AS BIGINT) AS quantity FROM d GROUP BY ALL),
c AS (
  SELECT product_id, warehouse, date, lag(date) OVER w AS prev_date, quantity - lag(quantity) OVER w AS change
  FROM g WINDOW w AS (PARTITION BY product_id, warehouse ORDER BY date)
),
s AS (
  SELECT DISTINCT o.id, p.id AS product_id, f.warehouse, CAST(timezone('UTC', f.shipped_at) AS DATE) AS day, o.item_quantity
  FROM {_LINES} o JOIN {_SHIPPED} f ON f.order_item_id = o.id JOIN variants v ON v.id = o.variant_id JOIN products p ON p.sku = v.sku
),
r AS (
  SELECT c.*, CAST(coalesce((SELECT sum(item_quantity) FROM s WHERE s.product_id = c.product_id AND s.warehouse = c.warehouse
                             AND s.day > c.prev_date AND s.day <= c.date), 0) AS BIGINT) AS shipped_units
  FROM c WHERE change IS NOT NULL
)
SELECT product_id, warehouse, date, prev_date, change, shipped_units, -change - shipped_units AS missing_units
FROM r WHERE -change - shipped_units > 0
"""

STOCK_VALUATION_SQL = """
WITH u AS (
  SELECT i.warehouse, v.base_sku AS sku, sum(i.quantity) AS units
  FROM inventory i JOIN products p ON i.product_id = p.id JOIN variants v ON p.sku = v.sku
  WHERE i.warehouse IS NOT NULL AND i.date = (SELECT max(date) FROM inventory WHERE warehouse IS NOT NULL)
  GROUP BY ALL HAVING sum(i.quantity) IS NOT NULL
),
c AS (SELECT base_sku, min(purchase_price) FILTER (WHERE NOT isnan(purchase_price)) AS price, min(category) AS category FROM sku_catalog GROUP BY ALL)
SELECT CASE grouping(warehouse, category) WHEN 0 THEN 'category' WHEN 1 THEN 'warehouse' ELSE 'total' END AS level,
       warehouse, category, CAST(sum(units) AS BIGINT) AS units, coalesce(sum(units * price), 0) AS value,
       CAST(coalesce(sum(units) FILTER (WHERE price IS NULL), 0) AS BIGINT) AS unpriced_units
FROM u LEFT JOIN c ON c.base_sku = u.sku GROUP BY ROLLUP (warehouse, category)
"""

STOCKOUT_LOST_SALES_SQL = f"""
WITH days AS (SELECT count(DISTINCT date) AS n FROM inventory WHERE warehouse IS NOT NULL),
held AS (
  SELECT p.sku, i.date FROM inventory i JOIN products p ON p.id = i.product_id
  WHERE i.warehouse IS NOT NULL AND p.sku IS NOT NULL GROUP BY ALL HAVING sum(i.quantity) > 0
),
sold AS (
  SELECT v.sku, CAST(timezone('UTC', o.created_at) AS DATE) AS date, sum(o.item_quantity) AS units
  FROM {_LINES} o JOIN variants v ON v.id = o.variant_id GROUP BY ALL
),
r AS (
  SELECT h.sku, count(*) AS in_stock_days, (SELECT n FROM days) - count(*) AS out_days, CAST(sum(s.units) AS BIGINT) AS sold_units
  FROM held h LEFT JOIN sold s ON s.sku = h.sku AND s.date = h.date GROUP BY h.sku
)
SELECT *, sold_units / in_stock_days * out_days AS lost_units FROM r WHERE out_days > 0 AND sold_units > 0
"""

WAREHOUSE_REBALANCING_SQL = f"""
WITH sold AS (
  SELECT f.warehouse, v.sku, CAST(sum(o.item_quantity) AS BIGINT) AS units_sold
  FROM {_LINES} o JOIN {_SHIPPED} f ON f.order_item_id = o.id JOIN variants v ON v.id = o.variant_id
  WHERE f.warehouse IS NOT NULL AND v.sku IS NOT NULL
    AND CAST(timezone('UTC', o.created_at) AS DATE) >= DATE '$as_of' - INTERVAL $months MONTH
  GROUP BY ALL HAVING sum(o.item_quantity) > 0
),
held AS (
  SELECT i.warehouse, p.sku, CAST(sum(i.quantity) AS BIGINT) AS units FROM inventory i JOIN products p ON p.id = i.product_id
  WHERE i.warehouse IS NOT NULL AND i.date = (SELECT max(date) FROM inventory WHERE warehouse IS NOT NULL)
  GROUP BY ALL HAVING sum(i.quantity) > 0
)
SELECT s.warehouse, s.sku, s.units_sold, arg_min(h.warehouse, (-h.units, h.warehouse)) AS from_warehouse,
       max(h.units) AS from_units, CAST(sum(h.units) AS BIGINT) AS other_units
FROM sold s JOIN held h ON h.sku = s.sku
WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.sku = s.sku AND o.warehouse = s.warehouse)
GROUP BY s.warehouse, s.sku, s.units_sold
"""


def shipped_lines(order_items: DataFrame, fulfilments: DataFrame) -> DataFrame:
    """Sales lines that a warehouse has shipped, each once: ``variant_id, item_quantity, warehouse, shipped_at``.

    Both tables are cleared of copies on the key they are joined by, so each
    is shuffled once.
    """
    lines = order_items.select("id", "variant_id", "item_quantity").dropDuplicates(["id"])
    shipped = fulfilments.where(F.col("warehouse").isNotNull()).dropDuplicates(["order_item_id"])
    return lines.join(shipped, F.col("id") == F.col("order_item_id")).drop("id", "order_item_id")


def stock_shrinkage(
    inventory: DataFrame, products: DataFrame, variants: DataFrame, order_items: DataFrame, fulfilments: DataFrame
) -> DataFrame:
    """Drops between two snapshots of a product in a warehouse that its shipments don't explain.

    Shipments belong to the first snapshot on or after their day.  Refunds are
    negative shipments.  A line counts for every product id with its SKU.
    """
    lines = shipped_lines(order_items, fulfilments)
    daily = lines.groupBy("variant_id", "warehouse", utc_date(lines, "shipped_at").alias("day")).agg(F.sum("item_quantity").alias("units"))
    ids = products.where(F.col("sku").isNotNull()).select(F.col("id").alias("product_id"), "sku").distinct()
    carried = variants.select(F.col("id").alias("variant_id"), "sku").join(ids, "sku").drop("sku")
    shipments = daily.join(carried, "variant_id").groupBy("product_id", "warehouse", "day").agg(F.sum("units").alias("shipped"))

    snapshots = inventory_daily_change(inventory).select("product_id", "warehouse", F.col("date").alias("day"), "date", "prev_date", "change")
    # Both in one line of days; a product's window in a warehouse holds two rows a day at most.
    line = Window.partitionBy("product_id", "warehouse").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    events = snapshots.unionByName(shipments, allowMissingColumns=True).withColumn("until", F.min("date").over(line))
    intervals = events.groupBy("product_id", "warehouse", F.col("until").alias("date")).agg(
        F.max("prev_date").alias("prev_date"), F.max("change").alias("change"), F.coalesce(F.sum("shipped"), F.lit(0)).alias("shipped_units")
    )
    return intervals.withColumn("missing_units", -F.col("change") - F.col("shipped_units")).where("missing_units > 0")


def stock_valuation(inventory: DataFrame, products: DataFrame, variants: DataFrame, catalog: DataFrame) -> DataFrame:
    """The latest stock at purchase price per warehouse and category, with subtotals and a grand total.

    A base SKU has one price, its lowest, and one category, its first, however
    often the catalogue lists it.
    """
    units = stock_by_warehouse_latest(inventory, products, variants).groupBy("warehouse", "sku").agg(F.sum("units").alias("units"))
    known = catalog.groupBy(F.col("base_sku").alias("sku")).agg(
        F.min(F.when(~F.isnan("purchase_price"), F.col("purchase_price"))).alias("price"), F.min("category").alias("category")
    )
    valued = units.where(F.col("units").isNotNull()).join(known, "sku", "left")
    levels = valued.rollup("warehouse", "category").agg(
        F.grouping_id().alias("depth"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum(F.col("units") * F.col("price")), F.lit(0.0)).alias("value"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("units"))), F.lit(0)).alias("unpriced_units"),
    )
    level = F.when(F.col("depth") == 0, "category").when(F.col("depth") == 1, "warehouse").otherwise("total")
    return levels.select(level.alias("level"), "warehouse", "category", "units", "value", "unpriced_units")


def stockout_lost_sales(inventory: DataFrame, products: DataFrame, variants: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units probably not sold because a SKU was out of stock everywhere, from its sales on days in stock.

    Only days in stock are rows here; the days out of stock are what is
    missing from the number of snapshot days.
    """
    named = inventory.where(F.col("warehouse").isNotNull())
    days = named.agg(F.countDistinct("date")).scalar()
    stock = named.groupBy("product_id", "date").agg(F.sum("quantity").alias("units"))
    skus = products.where(F.col("sku").isNotNull()).select(F.col("id").alias("product_id"), "sku")
    held = stock.join(skus, "product_id").groupBy("sku", "date").agg(F.sum("units").alias("units")).where("units > 0").select("sku", "date")

    lines = order_items.dropDuplicates(["id"])
    daily = lines.groupBy("variant_id", utc_date(lines, "created_at").alias("date")).agg(F.sum("item_quantity").alias("sold"))
    names = variants.select(F.col("id").alias("variant_id"), "sku")
    sold = daily.join(names, "variant_id").groupBy("sku", "date").agg(F.sum("sold").alias("sold"))
    found = held.join(sold, ["sku", "date"], "left").groupBy("sku").agg(F.count(F.lit(1)).alias("in_stock_days"), F.sum("sold").alias("sold_units"))
    out = found.select("sku", "in_stock_days", (days - F.col("in_stock_days")).alias("out_days"), "sold_units").where("out_days > 0 and sold_units > 0")
    return out.withColumn("lost_units", F.col("sold_units") / F.col("in_stock_days") * F.col("out_days"))


def warehouse_rebalancing(
    inventory: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    order_items: DataFrame,
    fulfilments: DataFrame,
    as_of: dt.date | str | None = None,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """SKUs that a warehouse sells but has run out of, and the other warehouse that holds most of them."""
    recent = order_items.where(since_utc_day(order_items, "created_at", add_months(as_date(as_of), -months)))
    by_variant = shipped_lines(recent, fulfilments).groupBy("warehouse", "variant_id").agg(F.sum("item_quantity").alias("units"))
    names = variants.where(F.col("sku").isNotNull()).select(F.col("id").alias("variant_id"), "sku")
    sold = by_variant.join(names, "variant_id").groupBy("warehouse", "sku").agg(F.sum("units").alias("units_sold")).where("units_sold > 0")

    skus = products.select(F.col("id").alias("product_id"), "sku")
    stock = inventory_latest_snapshot(inventory).join(skus, "product_id").groupBy("warehouse", "sku").agg(F.sum("quantity").alias("units"))
    held = stock.where("units > 0")
    # A warehouse that has run out isn't among the holders, so the best holder is another one.
    best = held.groupBy("sku").agg(F.min(F.struct((-F.col("units")).alias("units"), "warehouse")).alias("best"), F.sum("units").alias("other_units"))
    out = sold.join(held, ["warehouse", "sku"], "left_anti").join(best, "sku")
    return out.select(
        "warehouse", "sku", "units_sold", F.col("best.warehouse").alias("from_warehouse"), (-F.col("best.units")).alias("from_units"), "other_units"
    )
