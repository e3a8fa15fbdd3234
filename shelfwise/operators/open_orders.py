"""Open customer order lines from the back office.

Open orders carry a full SKU.  The report counts **rows** (lines), not
units, since a fixed cutoff date; the SKU is split literally into its first
nine characters and the rest, keeping case, spaces and hyphens, so legacy
SKUs show up under their own odd keys instead of disappearing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.sku import sku_base, sku_size_code

DEFAULT_OPEN_SINCE = dt.date(2024, 9, 1)

OPEN_ORDER_COUNTS_SQL = """
SELECT substring(product_sku, 1, 9) AS base_sku, substring(product_sku, 10) AS size, count(*) AS quantity
FROM open_orders
WHERE product_sku IS NOT NULL AND order_date >= DATE '$open_since'
GROUP BY ALL
"""


def open_order_counts(open_orders: DataFrame, open_since: dt.date | str = DEFAULT_OPEN_SINCE) -> DataFrame:
    """Number of open order rows per (base SKU, size code) dated on or after ``open_since``."""
    since = open_since if isinstance(open_since, dt.date) else dt.date.fromisoformat(open_since)
    sku = F.col("product_sku")
    return (
        open_orders.where(sku.isNotNull() & (F.col("order_date") >= F.lit(since)))
        .groupBy(sku_base(sku).alias("base_sku"), sku_size_code(sku).alias("size"))
        .agg(F.count(F.lit(1)).alias("quantity"))
    )
