"""Declared schemas of the input tables.

Readers use these instead of inferring, so a file whose columns have the
wrong type fails loudly instead of producing silently different results.
Every column is nullable; promises about keys live in the operators.
"""

from pyspark.sql import types as T

ITEM = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("quantity", T.LongType()),
    ]
)

VARIANTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("base_sku", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

SKU_CATALOG = T.StructType(
    [
        T.StructField("base_sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("cluster", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("imageUrl", T.StringType()),
        T.StructField("lead_time", T.LongType()),
        T.StructField("purchase_price", T.DoubleType()),
        T.StructField("class", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("has_half_sizes", T.BooleanType()),
        T.StructField("is_mto", T.BooleanType()),
    ]
)

INVENTORY = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantity", T.LongType()),
    ]
)

PURCHASE_ORDERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("delivery_date", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("status", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PURCHASE_ORDER_DETAILS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("purchase_order_id", T.LongType()),
        T.StructField("base_sku", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("confirmed_delivery_date", T.StringType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("variant_id", T.LongType()),
        T.StructField("item_quantity", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("synced_at", T.TimestampType()),
    ]
)

FULFILMENTS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("shipped_at", T.TimestampType()),
    ]
)

OPEN_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_sku", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("quantity", T.LongType()),
    ]
)

# Output of the per-size metrics report, in report order.
MONTHS = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]
SOLD_MONTH_COLUMNS = [f"sold_{m}" for m in MONTHS]

SKU_SIZES_METRICS = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("cluster", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("imageUrl", T.StringType()),
        T.StructField("lead_time", T.LongType()),
        T.StructField("purchase_price", T.DoubleType()),
        T.StructField("class", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("available_count", T.LongType()),
        T.StructField("purchased_count", T.LongType()),
        T.StructField("sold_last_24_months", T.LongType()),
        T.StructField("open_orders_quantity", T.LongType()),
        T.StructField("has_half_sizes", T.BooleanType()),
        T.StructField("is_mto", T.BooleanType()),
        T.StructField("season", T.StringType()),
        T.StructField("product_id", T.LongType()),
        *[T.StructField(c, T.LongType()) for c in SOLD_MONTH_COLUMNS],
    ]
)

SCHEMAS = {
    "variants": VARIANTS,
    "products": PRODUCTS,
    "sku_catalog": SKU_CATALOG,
    "inventory": INVENTORY,
    "purchase_orders": PURCHASE_ORDERS,
    "purchase_order_details": PURCHASE_ORDER_DETAILS,
    "order_items": ORDER_ITEMS,
    "fulfilments": FULFILMENTS,
    "open_orders": OPEN_ORDERS,
    "sku_sizes_metrics": SKU_SIZES_METRICS,
}
