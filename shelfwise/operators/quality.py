"""Data quality: SKU layout checks, reference integrity and cleaned loads.

Every check works on whole tables and reports rows rather than fixing them
silently; the cleaned loads write what they reject to quarantine tables
with a reason, so that nothing disappears unaccounted for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.sku import half_size_label, size_label, sku_base, sku_full, sku_size_code
SKU_CODE_SPLIT_SQL = """
SELECT id, sku,
       substring(sku, 1, 9) AS base,
       substring(sku, 10) AS size_code,
       CASE substring(sku, 10) WHEN '385' THEN '38.5' WHEN '395' THEN '39.5' WHEN '425' THEN '42.5'
            WHEN '435' THEN '43.5' ELSE substring(sku, 10) END AS size_label,
       substring(sku, 1, 9) || substring(sku, 10) = sku AS rebuilds
FROM variants
"""

VARIANT_SKU_LAYOUT_AUDIT_SQL = """
SELECT id, sku, base_sku, reason FROM (
  SELECT id, sku, base_sku,
    CASE WHEN sku IS NULL OR sku = '' THEN 'no_sku'
         WHEN regexp_matches(sku, '\\s') THEN 'whitespace'
         WHEN regexp_matches(sku, '\\p{Ll}') THEN 'lower_case'
         WHEN base_sku IS NULL THEN 'no_base'
         WHEN substring(sku, 1, 9) <> base_sku THEN 'base_mismatch' END AS reason
  FROM variants
) WHERE reason IS NOT NULL
"""

SKU_PRODUCT_FANOUT_SQL = """
WITH v AS (SELECT DISTINCT sku FROM variants WHERE sku IS NOT NULL),
p AS (SELECT sku, list_sort(list(DISTINCT id)) AS ids FROM products WHERE sku IS NOT NULL GROUP BY sku)
SELECT v.sku, CAST(coalesce(len(p.ids), 0) AS BIGINT) AS product_count,
       coalesce(p.ids, CAST([] AS BIGINT[])) AS product_ids
FROM v LEFT JOIN p ON v.sku = p.sku
WHERE coalesce(len(p.ids), 0) <> 1
"""

SKU_REFERENCE_INTEGRITY_SQL = """
SELECT 'order_items.variant_id' AS source, count(*) AS total_refs,
       count(*) FILTER (WHERE variant_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT id FROM variants WHERE id IS NOT NULL)) AS unknown_refs
FROM order_items
UNION ALL
SELECT 'inventory.product_id', count(*), count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL))
FROM inventory
UNION ALL
SELECT 'purchase_orders.items.product_id', count(*), count(*) FILTER (WHERE pid IS NULL OR pid = 0),
       count(*) FILTER (WHERE pid IS NOT NULL AND pid <> 0 AND pid NOT IN (SELECT id FROM products WHERE id IS NOT NULL))
FROM (SELECT unnest(items).product_id AS pid FROM purchase_orders)
UNION ALL
SELECT 'open_orders.product_sku', count(*), count(*) FILTER (WHERE product_sku IS NULL),
       count(*) FILTER (WHERE product_sku IS NOT NULL AND product_sku NOT IN (SELECT sku FROM variants WHERE sku IS NOT NULL))
FROM open_orders
"""

HALF_SIZE_LABEL_CONFLICTS_SQL = """
WITH raw AS (
  SELECT base_sku, size FROM variants WHERE base_sku IS NOT NULL AND size IS NOT NULL
  UNION
  SELECT base_sku, size FROM purchase_order_details WHERE base_sku IS NOT NULL AND size IS NOT NULL
),
l AS (SELECT base_sku, size,
             CASE WHEN regexp_full_match(size, '[0-9]{2}5') THEN substring(size, 1, 2) || '.5' ELSE size END AS size_label
      FROM raw)
SELECT base_sku, size_label, list_sort(list(DISTINCT size)) AS raw_sizes
FROM l GROUP BY base_sku, size_label HAVING count(DISTINCT size) >= 2
"""

ORDER_ITEMS_CLEAN_SQL = """
SELECT DISTINCT o.* FROM order_items o WHERE o.variant_id IN (SELECT id FROM variants)
"""

INVENTORY_CLEAN_SQL = """
SELECT DISTINCT i.* FROM inventory i
WHERE i.quantity IS NOT NULL AND i.product_id IN (SELECT id FROM products WHERE id IS NOT NULL)
"""


def sku_code_split(variants: DataFrame) -> DataFrame:
    """Every variant SKU split into base, size code and display label, with a rebuild check."""
    sku = F.col("sku")
    base = sku_base(sku)
    code = sku_size_code(sku)
    return variants.select(
        "id",
        "sku",
        base.alias("base"),
        code.alias("size_code"),
        size_label(code).alias("size_label"),
        (sku_full(base, code) == sku).alias("rebuilds"),
    )


def variant_sku_layout_audit(variants: DataFrame) -> DataFrame:
    """Variants whose SKU breaks the base-plus-size layout, with the first problem found."""
    sku = F.col("sku")
    reason = (
        F.when(sku.isNull() | (sku == ""), F.lit("no_sku"))
        .when(sku.rlike(r"(?U)\s"), F.lit("whitespace"))
        .when(sku.rlike(r"\p{Ll}"), F.lit("lower_case"))
        .when(F.col("base_sku").isNull(), F.lit("no_base"))
        .when(sku_base(sku) != F.col("base_sku"), F.lit("base_mismatch"))
    )
    return variants.select("id", "sku", "base_sku", reason.alias("reason")).where(F.col("reason").isNotNull())


def sku_product_fanout(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Variant SKUs matched by no back-office product or by several (exact text match)."""
    skus = variants.select("sku").where(F.col("sku").isNotNull()).distinct()
    ids = (
        products.select("sku", "id")
        .where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.array_sort(F.collect_set("id")).alias("ids"))
    )
    joined = skus.join(ids, "sku", "left")
    count = F.coalesce(F.size("ids"), F.lit(0)).cast("long")
    return joined.select(
        "sku",
        count.alias("product_count"),
        F.coalesce(F.col("ids"), F.array().cast("array<bigint>")).alias("product_ids"),
    ).where(F.col("product_count") != 1)


def _reference_counts(source: str, refs: DataFrame, ref: F.Column, keys: DataFrame, null_ref: F.Column) -> DataFrame:
    """Count references examined, NULL ones and non-NULL ones without a match in ``keys.key``."""
    hits = keys.select(F.col("key").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    flagged = refs.select(ref.alias("_ref"), null_ref.alias("_null")).join(
        hits.withColumn("_hit", F.lit(True)), F.col("_ref") == F.col("_key"), "left"
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("total_refs"),
        F.count(F.when(F.col("_null"), 1)).alias("null_refs"),
        F.count(F.when(~F.col("_null") & F.col("_hit").isNull(), 1)).alias("unknown_refs"),
    ).select(F.lit(source).alias("source"), "total_refs", "null_refs", "unknown_refs")


def sku_reference_integrity(
    order_items: DataFrame,
    variants: DataFrame,
    inventory: DataFrame,
    products: DataFrame,
    purchase_orders: DataFrame,
    open_orders: DataFrame,
) -> DataFrame:
    """Per reference source: references examined, NULL ones and ones that point to nothing."""
    variant_ids = variants.select(F.col("id").alias("key"))
    product_ids = products.select(F.col("id").alias("key"))
    variant_skus = variants.select(F.col("sku").alias("key"))
    items = purchase_orders.select(F.explode("items").alias("it")).select(F.col("it.product_id").alias("pid"))
    parts = [
        _reference_counts(
            "order_items.variant_id", order_items, F.col("variant_id"), variant_ids, F.col("variant_id").isNull()
        ),
        _reference_counts(
            "inventory.product_id", inventory, F.col("product_id"), product_ids, F.col("product_id").isNull()
        ),
        _reference_counts(
            "purchase_orders.items.product_id",
            items,
            F.when(F.col("pid") != 0, F.col("pid")),
            product_ids,
            F.col("pid").isNull() | (F.col("pid") == 0),
        ),
        _reference_counts(
            "open_orders.product_sku", open_orders, F.col("product_sku"), variant_skus, F.col("product_sku").isNull()
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def half_size_label_conflicts(variants: DataFrame, details: DataFrame) -> DataFrame:
    """Base SKUs whose size appears in two raw spellings (``405`` and ``40.5``) across variants and supplier lines."""
    raw = (
        variants.select("base_sku", "size")
        .unionByName(details.select("base_sku", "size"))
        .where(F.col("base_sku").isNotNull() & F.col("size").isNotNull())
        .distinct()
    )
    grouped = raw.groupBy("base_sku", half_size_label(F.col("size")).alias("size_label")).agg(
        F.array_sort(F.collect_list("size")).alias("raw_sizes")
    )
    return grouped.where(F.size("raw_sizes") >= 2)


def checked_order_items(order_items: DataFrame, variants: DataFrame) -> DataFrame:
    """Sales lines once each, with the ``reason`` to quarantine them.

    Clean lines name a known variant and have a NULL reason; the others have
    ``no_variant`` (NULL id) or ``unknown_variant``.
    """
    lines = order_items.dropDuplicates(["id"])
    known = variants.select(F.col("id").alias("_vid")).distinct().withColumn("_known", F.lit(True))
    flagged = lines.join(known, F.col("variant_id") == F.col("_vid"), "left")
    reason = F.when(F.col("variant_id").isNull(), F.lit("no_variant")).when(F.col("_known").isNull(), F.lit("unknown_variant"))
    return flagged.select(*order_items.columns, reason.alias("reason"))


def checked_inventory(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct stock rows with the ``reason`` to quarantine them.

    A row is clean (NULL reason) when its product exists and it has a
    quantity; rows with a NULL warehouse and negative quantities stay.  The
    others have ``unknown_product`` (checked first) or ``no_quantity``.
    """
    cols = ["product_id", "warehouse", "date", "quantity"]
    rows = inventory.select(*cols).distinct()
    known = products.select(F.col("id").alias("_pid")).distinct().withColumn("_known", F.lit(True))
    flagged = rows.join(known, F.col("product_id") == F.col("_pid"), "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_product")).when(F.col("quantity").isNull(), F.lit("no_quantity"))
    return flagged.select(*cols, reason.alias("reason"))
