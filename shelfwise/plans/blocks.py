"""Jobs that apply one building block of the reports to the stored tables.

They expose each step of the reports on its own -- scans, projections,
filters, joins, unions and column functions -- over the whole input, so
that a step can be inspected, reused or checked independently.  Each takes
``(spark, base_dir)``; reference SQL for DuckDB sits beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import dates as D
from shelfwise.functions import sku as K
from shelfwise.operators import metrics as M
from shelfwise.operators import relational as R
from shelfwise.operators.purchase_orders import PURCHASE_ORDERS_JSON_EXPORT_SQL, pos_with_valid_items
from shelfwise.operators.sales import DEFAULT_MONTHS, window_start
from shelfwise.operators.supply import confirmed_lines
from shelfwise.plans import jobs
from shelfwise.plans.parameters import resolve_as_of
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables, read_whole_table

ITEM_FIELDS = ["product_id", "sku", "size", "quantity"]

SCAN_TABLE_SQL = "SELECT * FROM order_items"
SCAN_NESTED_TABLE_SQL = "SELECT * FROM purchase_orders"
JSON_NESTED_RECORDS_SQL = PURCHASE_ORDERS_JSON_EXPORT_SQL
PROJECT_ALIAS_SQL = "SELECT id AS product_id, sku FROM products"
PROJECT_EXCEPT_SQL = """
SELECT * EXCLUDE (items),
       list_filter(items, lambda x: x.product_id IS NOT NULL AND x.product_id <> 0) AS items
FROM purchase_orders
"""
PROJECT_STRUCT_FIELDS_SQL = """
SELECT id, delivery_date, it.product_id, it.sku, it.size, it.quantity
FROM (SELECT id, delivery_date, unnest(items) AS it FROM purchase_orders)
"""
FILTER_SKU_SQL = "SELECT * FROM variants WHERE base_sku = '$sku_id'"
FILTER_NOT_NULL_SQL = "SELECT * FROM inventory WHERE warehouse IS NOT NULL"
FILTER_ISO_TEXT_DATE_SQL = "SELECT * FROM purchase_orders WHERE delivery_date >= '$as_of'"
FILTER_PENDING_DELIVERY_SQL = """
SELECT * FROM purchase_order_details
WHERE regexp_full_match(confirmed_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND CAST(try_strptime(confirmed_delivery_date, '%Y-%m-%d') AS DATE) >= DATE '$as_of'
"""
FILTER_TRAILING_MONTHS_SQL = """
SELECT * FROM order_items
WHERE CAST(timezone('UTC', created_at) AS DATE) >= DATE '$as_of' - INTERVAL ($months) MONTH
"""
FILTER_SINCE_CUTOFF_SQL = "SELECT * FROM open_orders WHERE order_date >= DATE '$open_since'"
FILTER_SKU_PREFIX_SQL = "SELECT * FROM open_orders WHERE substring(product_sku, 1, 9) = '$sku_id'"
FILTER_NONEMPTY_ARRAY_SQL = "SELECT * FROM purchase_orders WHERE len(items) > 0"
UNNEST_ITEMS_SQL = """
SELECT id, delivery_date, status, supplier, updated_at, unnest(items) AS item FROM purchase_orders
"""
SORT_PO_LINES_SQL = (
    "SELECT * FROM (" + PROJECT_STRUCT_FIELDS_SQL + ")\n"
    "ORDER BY delivery_date NULLS FIRST, id NULLS FIRST, product_id NULLS FIRST\n"
)
JOIN_VARIANT_STOCK_SQL = """
SELECT i.product_id, i.warehouse, i.date, i.quantity, v.base_sku AS sku, v.size
FROM inventory i JOIN products p ON i.product_id = p.id JOIN variants v ON p.sku = v.sku
"""
JOIN_SALES_VARIANT_SQL = """
SELECT o.variant_id, o.id, o.order_id, o.item_quantity, o.created_at, o.synced_at,
       CAST(timezone('UTC', o.created_at) AS DATE) AS day, v.base_sku AS sku, substring(v.sku, 10) AS size
FROM order_items o JOIN variants v ON o.variant_id = v.id
"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM products"
SKU_BASE_SQL = "SELECT id, sku, substring(sku, 1, 9) AS base FROM variants"
SKU_SIZE_CODE_SQL = "SELECT id, sku, substring(sku, 10) AS size_code FROM variants"
SKU_FULL_SQL = "SELECT id, base_sku, size, base_sku || size AS full_sku FROM variants"
SIZE_LABEL_SQL = """
SELECT id, size, CASE size WHEN '385' THEN '38.5' WHEN '395' THEN '39.5' WHEN '425' THEN '42.5'
                           WHEN '435' THEN '43.5' ELSE size END AS size_label
FROM variants
"""
CAST_DATE_SQL = """
SELECT id, confirmed_delivery_date,
       CASE WHEN regexp_full_match(confirmed_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(confirmed_delivery_date, '%Y-%m-%d') AS DATE) END AS confirmed_date
FROM purchase_order_details
"""
TIMESTAMP_DATE_SQL = "SELECT id, created_at, CAST(timezone('UTC', created_at) AS DATE) AS day FROM order_items"
MONTH_AND_YEAR_SQL = """
SELECT id, CAST(year(timezone('UTC', created_at)) AS BIGINT) AS year,
       CAST(month(timezone('UTC', created_at)) AS BIGINT) AS month
FROM order_items
"""
FORMAT_DATE_SQL = """
SELECT id, strftime(timezone('UTC', created_at), '%Y-%m-%d') AS day_text,
       strftime(timezone('UTC', created_at), '%Y%m') AS year_month,
       strftime(timezone('UTC', created_at), '%B') AS month_name
FROM order_items
"""
FILTER_ITEMS_SQL = """
SELECT id, updated_at, list_filter(items, lambda x: x.product_id IS NOT NULL AND x.product_id <> 0) AS items
FROM purchase_orders
"""
ITEM_COUNT_SQL = "SELECT id, updated_at, CAST(len(items) AS BIGINT) AS item_count FROM purchase_orders"


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales lines table read with its declared schema."""
    return _t(spark, base_dir).order_items


def scan_nested_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase orders table, items kept as an array of structs."""
    return _t(spark, base_dir).purchase_orders


def json_records(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The per-size metrics of the as-of date as one JSON object per row (NULLs kept)."""
    return sinks.json_column(jobs.sku_size_metrics_all_frame(spark, base_dir, as_of))


def json_nested_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned purchase orders as nested JSON objects, items as arrays of named objects."""
    return sinks.json_column(pos_with_valid_items(read_whole_table(spark, base_dir, "purchase_orders")))


def project_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Back-office products projected with ``id`` renamed to ``product_id``."""
    return R.project_alias(_t(spark, base_dir).products, {"product_id": "id", "sku": "sku"})


def project_except(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase orders with items replaced by their real product lines, moved last."""
    return R.project_except(read_whole_table(spark, base_dir, "purchase_orders"), "items", R.filter_items("items"))


def project_struct_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase order line with its item fields lifted to columns."""
    lines = R.unnest_items(_t(spark, base_dir).purchase_orders)
    return R.project_struct_fields(lines, "item", ITEM_FIELDS, keep=["id", "delivery_date"])


def filter_sku(spark: SparkSession, base_dir: str, sku_id: str) -> DataFrame:
    """Variants of one base SKU, matched exactly."""
    return R.filter_sku(_t(spark, base_dir).variants, "base_sku", sku_id)


def filter_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock rows that name a warehouse."""
    return R.filter_not_null(_t(spark, base_dir).inventory, ["warehouse"])


def filter_iso_text_date(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Purchase orders whose delivery date text is on or after the as-of date."""
    return R.filter_iso_text_date(
        _t(spark, base_dir).purchase_orders, "delivery_date", resolve_as_of(as_of)
    )


def filter_pending_delivery(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Supplier lines with a valid confirmed date on or after the as-of date."""
    return confirmed_lines(_t(spark, base_dir).purchase_order_details, resolve_as_of(as_of)).drop(
        "delivery"
    )


def filter_trailing_months(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Sales lines inside the trailing window."""
    return R.filter_trailing_months(
        _t(spark, base_dir).order_items, "created_at", resolve_as_of(as_of), months
    )


def filter_since_cutoff(spark: SparkSession, base_dir: str, since=M.DEFAULT_OPEN_SINCE) -> DataFrame:
    """Open order rows dated on or after the cutoff."""
    return R.filter_since_cutoff(_t(spark, base_dir).open_orders, "order_date", since)


def filter_sku_prefix(spark: SparkSession, base_dir: str, sku_id: str) -> DataFrame:
    """Open order rows whose SKU starts with one base SKU."""
    return R.filter_sku_prefix(_t(spark, base_dir).open_orders, "product_sku", sku_id)


def filter_nonempty_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase orders with at least one item line."""
    return R.filter_nonempty_array(_t(spark, base_dir).purchase_orders, "items")


def unnest_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per item line of every purchase order row."""
    return R.unnest_items(_t(spark, base_dir).purchase_orders)


def sort_po_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All purchase order lines sorted by due date, order id and product id."""
    return R.sort_po_lines(project_struct_fields(spark, base_dir))


def join_variant_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stock row with the base SKU and stored size of its variants."""
    t = _t(spark, base_dir)
    return R.join_variant_stock(t.variants, t.products, t.inventory)


def join_sales_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales line of a known variant with base SKU, size code and UTC day."""
    t = _t(spark, base_dir)
    return R.join_sales_variant(t.order_items, t.variants)


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock rows on the table-wide latest warehouse snapshot date."""
    return jobs.inventory_latest_snapshot(spark, base_dir)


def _sources(spark: SparkSession, base_dir: str, as_of=None):
    day = resolve_as_of(as_of)
    return M.metric_sources(*jobs._metric_tables(spark, base_dir), day)


def _sized_keys(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    keys = R.distinct_sizes(R.union_size_keys(*_sources(spark, base_dir, as_of)))
    return keys.where(F.col("sku").isNotNull() & (F.col("sku") != ""))


def join_metrics_to_sizes(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The per-size metrics built the list-then-join way: key list, five left joins, products."""
    stock, inbound, sales, opened = _sources(spark, base_dir, as_of)
    sizes = _sized_keys(spark, base_dir, as_of)
    joined = R.join_metrics_to_sizes(sizes, stock, inbound, sales, opened)
    with_products = R.lookup_product_id(joined, _t(spark, base_dir).products)
    filled = R.zero_fill(with_products.select(*M.OUTPUT_COLUMNS), M.MEASURES)
    cast = filled.select("sku", "product_id", "size", *[F.col(m).cast("long").alias(m) for m in M.MEASURES])
    return R.distinct_rows(R.relabel_sizes(cast))


def lookup_product_id(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Every metric key with the products whose SKU is base SKU plus raw size."""
    return R.lookup_product_id(_sized_keys(spark, base_dir, as_of), _t(spark, base_dir).products)


def distinct_sizes(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Distinct base SKU and raw size keys of the metric sources."""
    return R.distinct_sizes(R.union_size_keys(*_sources(spark, base_dir, as_of)))


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Back-office product rows without exact repeats."""
    return R.distinct_rows(_t(spark, base_dir).products)


def union_size_keys(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The bag union of the metric sources' keys, repeats kept."""
    return R.union_size_keys(*_sources(spark, base_dir, as_of))


def zero_fill(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Combined per-key measures with missing values as 0."""
    combined = M.combine_sources(_sources(spark, base_dir, as_of))
    filled = R.zero_fill(combined, M.MEASURES)
    return filled.select("sku", "size", *[F.col(m).cast("long").alias(m) for m in M.MEASURES])


def sku_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every variant SKU with its first nine characters."""
    return _t(spark, base_dir).variants.select("id", "sku", K.sku_base("sku").alias("base"))


def sku_size_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every variant SKU with its characters from the tenth on."""
    return _t(spark, base_dir).variants.select("id", "sku", K.sku_size_code("sku").alias("size_code"))


def sku_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every variant's base SKU and stored size concatenated."""
    return _t(spark, base_dir).variants.select("id", "base_sku", "size", K.sku_full("base_sku", "size").alias("full_sku"))


def size_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every variant's stored size with its display label."""
    return _t(spark, base_dir).variants.select("id", "size", K.size_label("size").alias("size_label"))


def cast_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every supplier line's confirmed date text with its date (NULL when unreadable)."""
    pod = _t(spark, base_dir).purchase_order_details
    return pod.select("id", "confirmed_delivery_date", D.iso_date("confirmed_delivery_date").alias("confirmed_date"))


def timestamp_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales line's UTC calendar day."""
    oi = _t(spark, base_dir).order_items
    return oi.select("id", "created_at", D.utc_date(oi, "created_at").alias("day"))


def month_and_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales line's UTC year and month."""
    oi = _t(spark, base_dir).order_items
    day = D.utc_date(oi, "created_at")
    return oi.select("id", F.year(day).cast("long").alias("year"), F.month(day).cast("long").alias("month"))


def format_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales line's UTC day, YYYYMM and English month name as text."""
    oi = _t(spark, base_dir).order_items
    day = D.utc_date(oi, "created_at")
    return oi.select(
        "id",
        F.date_format(day, "yyyy-MM-dd").alias("day_text"),
        D.year_month_text(F.year(day), F.month(day)).alias("year_month"),
        D.month_name(F.month(day)).alias("month_name"),
    )


def filter_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase order row's items without placeholder and unmatched lines."""
    po = _t(spark, base_dir).purchase_orders
    return po.select("id", "updated_at", R.filter_items("items").alias("items"))


def item_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of item lines of every purchase order row."""
    po = _t(spark, base_dir).purchase_orders
    return po.select("id", "updated_at", R.item_count("items").alias("item_count"))
