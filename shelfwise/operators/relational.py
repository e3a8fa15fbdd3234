"""Building blocks of the reports: projections, filters, joins, unions and array operations.

Each is a small DataFrame function made of built-in expressions; the
reports compose them.  They are exposed on their own so that other jobs can
reuse exactly the same semantics (for instance the text comparison of
delivery dates, or the exact prefix test on SKUs).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, since_utc_day
from shelfwise.functions.sku import size_label, sku_full, sku_has_base
def project_alias(df: DataFrame, columns: Sequence[str] | Mapping[str, str | Column]) -> DataFrame:
    """Select columns in order; a mapping renames (``{"product_id": "id"}``) or computes them."""
    if isinstance(columns, Mapping):
        return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])
    return df.select(*columns)


def project_except(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """All columns but ``name`` in their order, then ``expr`` as ``name`` in last position."""
    return df.select(*[c for c in df.columns if c != name], expr.alias(name))


def project_struct_fields(df: DataFrame, struct_col: str, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns followed by the named fields of a struct column, lifted to top level."""
    return df.select(*keep, *[F.col(f"{struct_col}.{f}").alias(f) for f in fields])


def filter_sku(df: DataFrame, column: str, sku_id: str) -> DataFrame:
    """Rows whose ``column`` equals ``sku_id`` exactly (no trimming or case folding)."""
    return df.where(F.col(column) == F.lit(sku_id))


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every one of ``columns`` is set."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def filter_iso_text_date(df: DataFrame, column: str, as_of: dt.date | str | None) -> DataFrame:
    """Rows whose text date is ``>=`` the as-of date written ``YYYY-MM-DD``, compared as text."""
    return df.where(F.col(column) >= F.lit(as_date(as_of).isoformat()))


def filter_trailing_months(df: DataFrame, ts: str, as_of: dt.date | str | None, months: int) -> DataFrame:
    """Rows whose UTC date of ``ts`` is on or after ``as_of`` minus ``months`` calendar months."""
    from shelfwise.functions.dates import add_months

    return df.where(since_utc_day(df, ts, add_months(as_date(as_of), -months)))


def filter_since_cutoff(df: DataFrame, column: str, since: dt.date | str) -> DataFrame:
    """Rows whose date ``column`` is on or after ``since`` (inclusive)."""
    return df.where(F.col(column) >= F.lit(as_date(since)))


def filter_sku_prefix(df: DataFrame, column: str, sku_id: str) -> DataFrame:
    """Rows whose first nine characters of ``column`` equal ``sku_id``."""
    return df.where(sku_has_base(F.col(column), sku_id))


def filter_nonempty_array(df: DataFrame, column: str) -> DataFrame:
    """Rows whose array ``column`` has at least one element (NULL arrays drop out)."""
    return df.where(F.array_size(column) > 0)


def filter_items(items: Column | str) -> Column:
    """The elements of an items array whose ``product_id`` is neither NULL nor 0, in order."""
    c = F.col(items) if isinstance(items, str) else items
    return F.filter(c, lambda i: i["product_id"].isNotNull() & (i["product_id"] != 0))


def item_count(items: Column | str) -> Column:
    """Number of elements of an array (NULL for a NULL array)."""
    c = F.col(items) if isinstance(items, str) else items
    return F.array_size(c).cast("long")


def unnest_items(df: DataFrame, array_col: str = "items", alias: str = "item") -> DataFrame:
    """One row per array element with the other columns repeated; empty and NULL arrays give none."""
    return df.select(*[c for c in df.columns if c != array_col], F.explode(array_col).alias(alias))


def sort_po_lines(df: DataFrame) -> DataFrame:
    """Global ascending sort by delivery date, order id and product id, NULLs first."""
    return df.orderBy(
        F.col("delivery_date").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("product_id").asc_nulls_first()
    )


def join_variant_stock(variants: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stock rows with the variant they belong to: variant -> product (full SKU) -> stock (product id)."""
    from shelfwise.operators.stock import product_sizes

    mapping = product_sizes(products, variants)
    return inventory.join(mapping, "product_id")


def join_sales_variant(order_items: DataFrame, variants: DataFrame) -> DataFrame:
    """Sales lines of known variants with their base SKU and size code."""
    from shelfwise.operators.sales import sales_lines

    return sales_lines(order_items, variants)


def lookup_product_id(df: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join every product whose SKU equals base SKU + raw size (``product_id`` NULL if none)."""
    prods = products.select(F.col("sku").alias("_full_sku"), F.col("id").alias("product_id"))
    return df.join(prods, sku_full(F.col("sku"), F.col("size")) == F.col("_full_sku"), "left").drop("_full_sku")


def union_size_keys(*frames: DataFrame) -> DataFrame:
    """Bag union of the (sku, size) keys of the frames that have a size; repeats kept."""
    keys = [f.select("sku", "size").where(F.col("size").isNotNull()) for f in frames]
    return reduce(DataFrame.unionByName, keys)


def distinct_sizes(keys: DataFrame) -> DataFrame:
    """Distinct (sku, size) pairs."""
    return keys.select("sku", "size").distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows with exact duplicates removed."""
    return df.distinct()


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULL by 0 in the named measure columns only (other columns keep their NULLs)."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c) if c in columns else F.col(c)
          for c in df.columns]
    )


def join_metrics_to_sizes(sizes: DataFrame, *metrics: DataFrame) -> DataFrame:
    """Left-join each metric frame to the size list on (sku, size); the list-then-join shape."""
    out = sizes
    for m in metrics:
        out = out.join(m, ["sku", "size"], "left")
    return out


def relabel_sizes(df: DataFrame) -> DataFrame:
    """Replace raw half-size codes by their display label in ``size``."""
    return df.withColumn("size", size_label(F.col("size")))
