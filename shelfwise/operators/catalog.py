"""The stored catalogue-wide metrics table and catalogue checks.

``sku_metrics_catalog`` joins the per-size metrics with the descriptive
attributes of each base SKU (name, category, cluster, ...).  The
attributes are inputs; the report only passes them through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.schemas import SOLD_MONTH_COLUMNS

CATALOG_COLUMNS = [
    "sku",
    "name",
    "category",
    "cluster",
    "gender",
    "imageUrl",
    "lead_time",
    "purchase_price",
    "class",
    "size",
    "available_count",
    "purchased_count",
    "sold_last_24_months",
    "open_orders_quantity",
    "has_half_sizes",
    "is_mto",
    "season",
    "product_id",
    *SOLD_MONTH_COLUMNS,
]

_ATTRIBUTES = [
    "name", "category", "cluster", "gender", "imageUrl", "lead_time", "purchase_price", "class",
    "season", "has_half_sizes", "is_mto",
]

CATALOG_ATTRIBUTE_CONFLICTS_SQL = (
    """
WITH d AS (SELECT DISTINCT * FROM sku_catalog),
g AS (
  SELECT base_sku, count(*) AS row_count,
    list_filter([
"""
    + ",\n".join(
        f"      CASE WHEN count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) > 1 "
        f"THEN '{c}' END"
        for c in _ATTRIBUTES
    )
    + """
    ], lambda x: x IS NOT NULL) AS columns
  FROM d GROUP BY base_sku
)
SELECT * FROM g WHERE row_count >= 2
"""
)


def sku_metrics_catalog(metrics: DataFrame, sku_catalog: DataFrame) -> DataFrame:
    """Per-size metrics with the attributes of every catalogue row of their base SKU (exact match).

    Several catalogue rows give one output row each; none gives NULL
    attributes.  Columns follow the stored table's order.
    """
    attrs = sku_catalog.select(F.col("base_sku").alias("sku"), *_ATTRIBUTES)
    return metrics.join(attrs, "sku", "left").select(*CATALOG_COLUMNS)


def catalog_attribute_conflicts(sku_catalog: DataFrame) -> DataFrame:
    """Base SKUs with two or more distinct catalogue rows, naming the attributes that differ.

    NULL counts as a value of its own; ``columns`` follows table order.
    """
    rows = sku_catalog.select("base_sku", *_ATTRIBUTES).distinct()

    def differs(c: str) -> F.Column:
        nulls = F.max(F.when(F.col(c).isNull(), 1).otherwise(0))
        return F.when(F.countDistinct(c) + nulls > 1, F.lit(c))

    grouped = rows.groupBy("base_sku").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_compact(F.array(*[differs(c) for c in _ATTRIBUTES])).alias("columns"),
    )
    return grouped.where(F.col("row_count") >= 2)
