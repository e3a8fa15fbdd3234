"""Jobs: one function per report, taking ``(spark, base_dir)`` plus optional parameters.

Each job reads the tables under ``base_dir`` with their declared schemas,
applies the report and returns a lazy DataFrame.  Jobs whose report is a
maintained table or an export also write it under the shared folder (see
``plans.workspace``) and return what was stored.  Omitted ``as_of`` dates
resolve to today in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import allocation as AL
from shelfwise.operators import backfill as BF
from shelfwise.operators import catalog as CAT
from shelfwise.operators import categories as CA
from shelfwise.operators import clusters as CL
from shelfwise.operators import forecast as FC
from shelfwise.operators import graph as G
from shelfwise.operators import metrics as M
from shelfwise.operators import open_orders as OO
from shelfwise.operators import purchase_orders as PO
from shelfwise.operators import sales as S
from shelfwise.operators import stock as ST
from shelfwise.operators import quality as Q
from shelfwise.operators import supply as SU
from shelfwise.operators import upserts as UP
from shelfwise.operators import warehouses as WH
from shelfwise.operators.open_orders import DEFAULT_OPEN_SINCE
from shelfwise.operators.sales import DEFAULT_MONTHS
from shelfwise.plans.parameters import resolve_as_of
from shelfwise.plans.workspace import job_dir, table_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables, read_whole_table
from shelfwise.streaming import jobs as SJ

# ---------------------------------------------------------------- stock


def latest_inventory_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single latest stock snapshot date of the inventory, over rows naming a warehouse."""
    return ST.latest_inventory_date(Tables(spark, base_dir).inventory)


def inventory_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock rows dated on the table-wide latest snapshot date that name a warehouse."""
    return ST.inventory_latest_snapshot(Tables(spark, base_dir).inventory)


def available_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units on hand in the latest snapshot per base SKU and stored size."""
    t = Tables(spark, base_dir)
    return ST.available_stock(t.inventory, t.products, t.variants)


def stock_by_warehouse_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units on hand in the latest snapshot per warehouse, base SKU and stored size."""
    t = Tables(spark, base_dir)
    return ST.stock_by_warehouse_latest(t.inventory, t.products, t.variants)


def inventory_daily_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day change of units per product and warehouse over the snapshot history."""
    return ST.inventory_daily_change(Tables(spark, base_dir).inventory)


def inventory_snapshot_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products, units, negative and missing quantities per snapshot date and warehouse."""
    return ST.inventory_snapshot_coverage(Tables(spark, base_dir).inventory)


def stock_age(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Age of the stock on hand per size, taken to be the units delivered last."""
    t = Tables(spark, base_dir)
    return AL.stock_age(t.inventory, t.products, t.variants, t.purchase_order_details, resolve_as_of(as_of))


def stock_shrinkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock that vanished between two snapshots without being shipped."""
    t = Tables(spark, base_dir)
    return WH.stock_shrinkage(t.inventory, t.products, t.variants, t.order_items, t.fulfilments)


def stock_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest stock at purchase price per warehouse and category, with subtotals."""
    t = Tables(spark, base_dir)
    return WH.stock_valuation(t.inventory, t.products, t.variants, t.sku_catalog)


def stockout_lost_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated units not sold because a SKU was out of stock everywhere."""
    t = Tables(spark, base_dir)
    return WH.stockout_lost_sales(t.inventory, t.products, t.variants, t.order_items)


def warehouse_rebalancing(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """SKUs that a warehouse sells but has run out of, and where to take them from."""
    t = Tables(spark, base_dir)
    return WH.warehouse_rebalancing(t.inventory, t.products, t.variants, t.order_items, t.fulfilments, resolve_as_of(as_of), months)


# ---------------------------------------------------------------- supply


def open_order_promise_dates(spark: SparkSession, base_dir: str, as_of=None, open_since=DEFAULT_OPEN_SINCE) -> DataFrame:
    """A promised date for each open order line, served from stock and then from confirmed deliveries."""
    t = Tables(spark, base_dir)
    tables = t.open_orders, t.inventory, t.products, t.variants, t.purchase_order_details
    return AL.open_order_promise_dates(*tables, resolve_as_of(as_of), open_since)


def po_backlog_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open purchase orders per supplier on every Monday, as known at that moment."""
    return PO.po_backlog_weekly(Tables(spark, base_dir).purchase_orders)


def inbound_units(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Supplier units confirmed for the as-of date or later, per base SKU and size."""
    day = resolve_as_of(as_of)
    return SU.inbound_units(Tables(spark, base_dir).purchase_order_details, day)


def inbound_calendar_weekly(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Confirmed inbound units and lines per base SKU and delivery week from the as-of date."""
    day = resolve_as_of(as_of)
    return SU.inbound_calendar_weekly(Tables(spark, base_dir).purchase_order_details, day)


def confirmed_date_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine supplier lines with unreadable confirmed dates into their own table."""
    bad = SU.confirmed_date_audit(Tables(spark, base_dir).purchase_order_details)
    root = out_dir or table_dir(spark, "quarantine", "purchase_order_details", base_dir)
    sinks.write_versioned(bad, root)
    return sinks.read_current(spark, root)


# ---------------------------------------------------------------- sales


def trailing_sales(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Net units sold per base SKU and size code in the trailing window."""
    t = Tables(spark, base_dir)
    return S.trailing_sales(t.order_items, t.variants, resolve_as_of(as_of), months)


def monthly_sales(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Net units sold per base SKU, size code and calendar month in the trailing window."""
    t = Tables(spark, base_dir)
    return S.monthly_sales(t.order_items, t.variants, resolve_as_of(as_of), months)


def monthly_peak_pivot(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Each calendar month's sales peak across years per base SKU and size code."""
    return S.monthly_peak_pivot(monthly_sales(spark, base_dir, as_of, months))


def sales_daily_by_base_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, net units and distinct orders per base SKU and UTC day."""
    t = Tables(spark, base_dir)
    return S.sales_daily_by_base_sku(t.order_items, t.variants)


def sales_rolling_28d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net units and lines over the 28 days ending on each sales day of a base SKU."""
    return S.sales_rolling_28d(sales_daily_by_base_sku(spark, base_dir))


def yoy_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly net units per base SKU beside the same month a year earlier."""
    t = Tables(spark, base_dir)
    return S.yoy_monthly_sales(t.order_items, t.variants)


def return_rate_by_base_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold, returned or corrected, and their ratio per base SKU."""
    t = Tables(spark, base_dir)
    return S.return_rate_by_base_sku(t.order_items, t.variants)


def peak_month_per_base_sku(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """The calendar month with the most net trailing units per base SKU."""
    t = Tables(spark, base_dir)
    return S.peak_month_per_base_sku(t.order_items, t.variants, resolve_as_of(as_of), months)


def size_curve_share(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Each display size's share of a base SKU's positive trailing units."""
    t = Tables(spark, base_dir)
    return S.size_curve_share(t.order_items, t.variants, resolve_as_of(as_of), months)


def size_curve_drift(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Size-label shares of each base SKU in the last twelve months against the twelve before."""
    t = Tables(spark, base_dir)
    return S.size_curve_drift(t.order_items, t.variants, resolve_as_of(as_of))


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of shop orders and their units by count of distinct lines."""
    return S.basket_size_distribution(Tables(spark, base_dir).order_items)


def late_sales_restatement(spark: SparkSession, base_dir: str, close_days: int = 3) -> DataFrame:
    """Per sales month, units that arrived after the month closed."""
    return S.late_sales_restatement(Tables(spark, base_dir).order_items, close_days)


# ---------------------------------------------------------------- open orders


def open_order_counts(spark: SparkSession, base_dir: str, open_since=DEFAULT_OPEN_SINCE) -> DataFrame:
    """Open customer order lines per base SKU and size code since the cutoff."""
    return OO.open_order_counts(Tables(spark, base_dir).open_orders, open_since)


# ---------------------------------------------------------------- purchase orders


def upcoming_po_lines(spark: SparkSession, base_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Upcoming purchase order lines, also exported as sorted JSON Lines (NULLs kept)."""
    day = resolve_as_of(as_of)
    lines = PO.upcoming_po_lines(Tables(spark, base_dir).purchase_orders, day)
    path = out_dir or job_dir(spark, "exports", "upcoming_po_lines", sinks.new_version())
    sinks.write_json_lines(lines, path)
    return lines


def pos_with_valid_items(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchase orders without placeholder lines, also exported as nested JSON Lines."""
    cleaned = PO.pos_with_valid_items(read_whole_table(spark, base_dir, "purchase_orders"))
    path = out_dir or job_dir(spark, "exports", "pos_with_valid_items", sinks.new_version())
    sinks.write_json_lines(cleaned, path)
    return cleaned


def purchase_orders_json_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned purchase orders as one JSON object per order, written as JSON Lines."""
    cleaned = PO.pos_with_valid_items(read_whole_table(spark, base_dir, "purchase_orders"))
    out = sinks.json_column(cleaned)
    path = out_dir or job_dir(spark, "exports", "purchase_orders_json", sinks.new_version())
    out.write.mode("errorifexists").text(path)
    return spark.read.text(path).withColumnRenamed("value", "json")


def purchase_orders_latest(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert all stored order versions into the current-orders table and return it."""
    root = table_root or table_dir(spark, "tables", "purchase_orders_current", base_dir)
    UP.upsert_latest_orders(Tables(spark, base_dir).purchase_orders, root)
    return sinks.read_current(spark, root)


def _latest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return PO.purchase_orders_latest(Tables(spark, base_dir).purchase_orders)


def po_lines_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the current purchase orders with position and placeholder flag."""
    return PO.po_lines_flat(_latest_orders(spark, base_dir))


def overdue_purchase_orders(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Current open purchase orders whose delivery date has passed."""
    day = resolve_as_of(as_of)
    return PO.overdue_purchase_orders(_latest_orders(spark, base_dir), day)


def supplier_open_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current open purchase orders, units and next delivery per supplier."""
    return PO.supplier_open_units(_latest_orders(spark, base_dir))


def po_status_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours between consecutive versions of each purchase order."""
    return PO.po_status_durations(Tables(spark, base_dir).purchase_orders)


def po_delivery_date_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine order versions with a missing or malformed delivery date into their own table."""
    bad = PO.po_delivery_date_audit(Tables(spark, base_dir).purchase_orders)
    root = out_dir or table_dir(spark, "quarantine", "purchase_orders", base_dir)
    sinks.write_versioned(bad, root)
    return sinks.read_current(spark, root)


def supplier_delivery_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between planned and supplier-confirmed delivery per supplier and planned month."""
    t = Tables(spark, base_dir)
    return PO.supplier_delivery_delay(_latest_orders(spark, base_dir), t.purchase_order_details)


def supplier_fill_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier-confirmed against ordered units of current orders, per supplier and planned month."""
    t = Tables(spark, base_dir)
    return PO.supplier_fill_rate(_latest_orders(spark, base_dir), t.purchase_order_details)


def po_detail_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered against supplier-confirmed units per order, base SKU and size label."""
    t = Tables(spark, base_dir)
    return PO.po_detail_reconciliation(_latest_orders(spark, base_dir), t.purchase_order_details)


# ---------------------------------------------------------------- per-size metrics


def _metric_tables(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return (t.inventory, t.products, t.variants, t.purchase_order_details, t.order_items, t.open_orders)


def size_universe(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS,
                  open_since=DEFAULT_OPEN_SINCE) -> DataFrame:
    """Every base SKU and raw size seen in stock, inbound supply, trailing sales or open orders."""
    day = resolve_as_of(as_of)
    return M.size_universe(M.metric_sources(*_metric_tables(spark, base_dir), day, months, open_since))


def sku_size_metrics_all_frame(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS,
                               open_since=DEFAULT_OPEN_SINCE) -> DataFrame:
    """The catalogue-wide per-size metrics as a lazy DataFrame (nothing stored)."""
    day = resolve_as_of(as_of)
    return M.sku_size_metrics_all(*_metric_tables(spark, base_dir), day, months, open_since)


def sku_size_metrics_all(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS,
                         open_since=DEFAULT_OPEN_SINCE, table_root: str | None = None) -> DataFrame:
    """Compute the per-size metrics of every SKU, store them as a new table version and return it."""
    metrics = sku_size_metrics_all_frame(spark, base_dir, as_of, months, open_since)
    root = table_root or table_dir(spark, "tables", "sku_size_metrics", base_dir)
    sinks.write_versioned(metrics, root)
    return sinks.read_current(spark, root)


def sku_metrics_change_report(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS,
                              open_since=DEFAULT_OPEN_SINCE) -> DataFrame:
    """Sizes that rebuilt metrics would add to, remove from or change in the stored metrics table."""
    rebuilt = sku_size_metrics_all_frame(spark, base_dir, as_of, months, open_since)
    return M.metrics_changes(Tables(spark, base_dir).sku_sizes_metrics, rebuilt)


def best_selling_sku(spark: SparkSession, base_dir: str) -> str | None:
    """The base SKU with the most sales lines over the whole history (ties: smallest text)."""
    t = Tables(spark, base_dir)
    lines = S.sales_lines(t.order_items, t.variants, with_day=False).where(
        F.col("sku").isNotNull() & (F.col("sku") != "")
    )
    row = lines.groupBy("sku").count().orderBy(F.desc("count"), "sku").select("sku").first()
    return row["sku"] if row else None


class SkuNotFoundError(LookupError):
    """No per-size metrics exist for the requested SKU."""


def sku_size_metrics(spark: SparkSession, base_dir: str, sku_id: str | None = None, as_of=None,
                     months: int = DEFAULT_MONTHS, open_since=DEFAULT_OPEN_SINCE) -> DataFrame:
    """The per-size metrics of one base SKU (default: the best-selling one).

    An explicitly empty ``sku_id`` raises ``ValueError`` before any table is read.
    """
    if sku_id is not None and sku_id == "":
        raise ValueError("sku_id is required")
    if sku_id is None:
        sku_id = best_selling_sku(spark, base_dir)
        if sku_id is None:
            raise SkuNotFoundError("the sales table names no SKU")
    day = resolve_as_of(as_of)
    return M.sku_size_metrics(*_metric_tables(spark, base_dir), sku_id, day, months, open_since)


def fetch_sku_size_metrics(spark: SparkSession, base_dir: str, sku_id: str, **params) -> list[dict]:
    """The single-SKU report as rows; raises ``SkuNotFoundError`` when the SKU has none.

    The result is bounded by the sizes of one SKU, so collecting it is safe.
    """
    rows = [r.asDict() for r in sku_size_metrics(spark, base_dir, sku_id, **params).collect()]
    if not rows:
        raise SkuNotFoundError(sku_id)
    return rows


def unknown_skus(spark: SparkSession, base_dir: str, requested: DataFrame | list[str] | None = None,
                 as_of=None, months: int = DEFAULT_MONTHS, open_since=DEFAULT_OPEN_SINCE) -> DataFrame:
    """Requested base SKUs without metrics (default request: every catalogue base SKU)."""
    if requested is None:
        requested = (
            Tables(spark, base_dir).sku_catalog.select(F.col("base_sku").alias("sku")).where(F.col("sku") != "")
        )
    metrics = sku_size_metrics_all_frame(spark, base_dir, as_of, months, open_since)
    return M.unknown_skus(requested, metrics)


def stockout_sizes(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Sizes that sold in the window but have no stock and nothing confirmed inbound."""
    return M.stockout_sizes(sku_size_metrics_all_frame(spark, base_dir, as_of))


def stale_stock(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Sizes holding stock without positive net sales in the trailing window."""
    return M.stale_stock(sku_size_metrics_all_frame(spark, base_dir, as_of))


def open_order_backlog_gap(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Sizes whose open order lines exceed stock plus confirmed inbound units."""
    return M.open_order_backlog_gap(sku_size_metrics_all_frame(spark, base_dir, as_of))


def weeks_of_cover(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Weeks the current stock lasts at the recent weekly sales rate, per size."""
    day = resolve_as_of(as_of)
    return M.weeks_of_cover(*_metric_tables(spark, base_dir), day)


def stock_projection_weekly(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Projected stock per size for twelve weeks from stock, inbound units and sales rate."""
    day = resolve_as_of(as_of)
    return M.stock_projection_weekly(*_metric_tables(spark, base_dir), day)


def days_of_inventory(spark: SparkSession, base_dir: str, days: int = 28) -> DataFrame:
    """Average stock over the last 28 snapshot days against average daily net sales, per base SKU."""
    t = Tables(spark, base_dir)
    return M.days_of_inventory(t.inventory, t.products, t.variants, t.order_items, days)


def reorder_suggestions(spark: SparkSession, base_dir: str, as_of=None, safety_weeks: float = 2.0) -> DataFrame:
    """Units to order per size so that stock plus inbound covers lead time plus safety weeks."""
    day = resolve_as_of(as_of)
    t = Tables(spark, base_dir)
    return M.reorder_suggestions(*_metric_tables(spark, base_dir), t.sku_catalog, day, safety_weeks=safety_weeks)


# ---------------------------------------------------------------- catalogue table and exports


def sku_metrics_catalog(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS,
                        open_since=DEFAULT_OPEN_SINCE, table_root: str | None = None) -> DataFrame:
    """Build the catalogue-wide metrics table, replace the stored table atomically and return it."""
    metrics = sku_size_metrics_all_frame(spark, base_dir, as_of, months, open_since)
    table = CAT.sku_metrics_catalog(metrics, Tables(spark, base_dir).sku_catalog)
    root = table_root or table_dir(spark, "tables", "sku_sizes_metrics", base_dir)
    sinks.write_versioned(table, root)
    return sinks.read_current(spark, root)


def stored_sku_metrics(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Every row of the table ``sku_sizes_metrics`` as it is stored; no other table is read.

    With ``table_root``, the table that ``sku_metrics_catalog`` keeps there
    is read instead; before its first build that raises ``LookupError``.
    """
    if table_root is None:
        return Tables(spark, base_dir).sku_sizes_metrics
    table = sinks.read_current(spark, table_root)
    if table is None:
        raise LookupError("the metrics table is not built yet: run sku_metrics_catalog first")
    return table


def export_stored_sku_metrics(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              table_root: str | None = None) -> DataFrame:
    """Export the stored metrics table as JSON Lines, one object per row, without rebuilding it."""
    path = out_dir or job_dir(spark, "exports", "sku_metrics_json", sinks.new_version())
    sinks.json_column(stored_sku_metrics(spark, base_dir, table_root)).write.mode("errorifexists").text(path)
    return spark.read.text(path).withColumnRenamed("value", "json")


def sku_metrics_json_export(spark: SparkSession, base_dir: str, as_of=None, out_dir: str | None = None,
                            table_root: str | None = None) -> DataFrame:
    """Bring the stored metrics table up to date, then export it as JSON Lines."""
    root = table_root or table_dir(spark, "tables", "sku_sizes_metrics", base_dir)
    sku_metrics_catalog(spark, base_dir, as_of, table_root=root)
    return export_stored_sku_metrics(spark, base_dir, out_dir, root)


def catalog_attribute_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base SKUs listed more than once in the catalogue with differing attributes."""
    return CAT.catalog_attribute_conflicts(Tables(spark, base_dir).sku_catalog)


# ---------------------------------------------------------------- data quality


def sku_code_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every variant SKU split into base, size code and label, with a rebuild check."""
    return Q.sku_code_split(Tables(spark, base_dir).variants)


def variant_sku_layout_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variants whose SKU breaks the base-plus-size layout, with the reason."""
    return Q.variant_sku_layout_audit(Tables(spark, base_dir).variants)


def sku_product_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variant SKUs matched by no back-office product or by several."""
    t = Tables(spark, base_dir)
    return Q.sku_product_fanout(t.variants, t.products)


def sku_reference_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reference source: references examined, missing and dangling."""
    t = Tables(spark, base_dir)
    return Q.sku_reference_integrity(t.order_items, t.variants, t.inventory, t.products, t.purchase_orders, t.open_orders)


def half_size_label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base SKUs whose size appears in two raw spellings."""
    t = Tables(spark, base_dir)
    return Q.half_size_label_conflicts(t.variants, t.purchase_order_details)


def _store_checked(checked: DataFrame, root: str, partition_by: list[str]) -> DataFrame:
    """Store clean and quarantined rows in one pass, as partitions ``status=clean`` and ``status=quarantine``.

    Returns the clean rows.  The rows of a partition are gathered before they
    are written, so that each gets few files.
    """
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    table = checked.withColumn("status", status)
    if partition_by:
        table = table.hint("rebalance", "status", *partition_by)
    sinks.write_versioned(table, root, partition_by=["status", *partition_by])
    stored = sinks.read_current(checked.sparkSession, root, table.schema)
    return stored.where("status = 'clean'").select(*[c for c in checked.columns if c != "reason"])


def order_items_clean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load sales lines once each; store the clean lines and the quarantined ones with their reason."""
    t = Tables(spark, base_dir)
    root = out_dir or table_dir(spark, "tables", "order_items_checked", base_dir)
    return _store_checked(Q.checked_order_items(t.order_items, t.variants), root, [])


def inventory_clean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load distinct stock rows; store them by date, the clean ones apart from the quarantined."""
    t = Tables(spark, base_dir)
    root = out_dir or table_dir(spark, "tables", "inventory_checked", base_dir)
    return _store_checked(Q.checked_inventory(t.inventory, t.products), root, ["date"])


# ---------------------------------------------------------------- categories and estimates


def top_selling_skus_per_category(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS,
                                  k: int = 10) -> DataFrame:
    """The top base SKUs by net trailing units in each category."""
    t = Tables(spark, base_dir)
    return CA.top_selling_skus_per_category(t.order_items, t.variants, t.sku_catalog, resolve_as_of(as_of), months, k)


def abc_sales_classification(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """A, B and C classes of base SKUs by cumulative share of net trailing units."""
    t = Tables(spark, base_dir)
    return CA.abc_sales_classification(t.order_items, t.variants, resolve_as_of(as_of), months)


def category_seasonality(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Each calendar month's share of a category's net trailing units."""
    t = Tables(spark, base_dir)
    return CA.category_seasonality(t.order_items, t.variants, t.sku_catalog, resolve_as_of(as_of), months)


def approx_quantity_percentiles(spark: SparkSession, base_dir: str, as_of=None,
                                months: int = DEFAULT_MONTHS) -> DataFrame:
    """Approximate median, 90th and 99th percentile of units per line by category."""
    t = Tables(spark, base_dir)
    return CA.approx_quantity_percentiles(t.order_items, t.variants, t.sku_catalog, resolve_as_of(as_of), months)


def sell_through_by_season(spark: SparkSession, base_dir: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Units sold against units sold plus units on hand, per catalogue season."""
    t = Tables(spark, base_dir)
    return CA.sell_through_by_season(
        t.order_items, t.variants, t.inventory, t.products, t.sku_catalog, resolve_as_of(as_of), months
    )


def markdown_candidates(spark: SparkSession, base_dir: str, as_of=None, max_sell_through: float = 0.3) -> DataFrame:
    """Base SKUs of ended seasons still holding stock with low sell-through."""
    t = Tables(spark, base_dir)
    return CA.markdown_candidates(
        t.order_items, t.variants, t.inventory, t.products, t.sku_catalog, resolve_as_of(as_of),
        max_sell_through=max_sell_through,
    )


def sampled_category_units(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Net units per category estimated from a reproducible sample of lines."""
    t = Tables(spark, base_dir)
    return CA.sampled_category_units(t.order_items, t.variants, t.sku_catalog, fraction, seed)


def approx_distinct_orders_per_base_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct shop orders per base SKU."""
    t = Tables(spark, base_dir)
    return CA.approx_distinct_orders_per_base_sku(t.order_items, t.variants)


def heavy_hitter_variants(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Variants holding at least one percent of all distinct sales lines."""
    return CA.heavy_hitter_variants(Tables(spark, base_dir).order_items, share)


def sku_alias_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKU spellings grouped transitively by shared product ids and normalised text."""
    t = Tables(spark, base_dir)
    return G.sku_alias_groups(t.variants, t.products)


# ---------------------------------------------------------------- streams (final table after all input)


def stream_order_items_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream sales lines into a table holding each line once; return the table."""
    return SJ.order_items_dedup_stream(spark, base_dir)


def stream_line_fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream sales lines and fulfilments into one table of lines with their shipping; return it."""
    return SJ.line_fulfilment_stream(spark, base_dir)


def stream_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream net units per base SKU, size code and month; return the current table."""
    return SJ.monthly_sales_stream(spark, base_dir)


def stream_hourly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream lines and units per base SKU and UTC hour; return the current table."""
    return SJ.hourly_sales_stream(spark, base_dir)


def stream_hourly_sales_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream hourly sales windows closed after a lateness bound; return them."""
    return SJ.hourly_sales_watermarked_stream(spark, base_dir)


def stream_inventory_current_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream stock snapshots into current units per product and warehouse."""
    return SJ.inventory_current_stock_stream(spark, base_dir)


def stream_purchase_orders_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream purchase order versions into the current-orders table; return it."""
    return SJ.purchase_orders_upsert_stream(spark, base_dir)


def stream_open_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream open order lines into counts per base SKU and size code."""
    return SJ.open_order_counts_stream(spark, base_dir)


def stream_sync_lag_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream per-day line counts and arrival lags of sales lines."""
    return SJ.sync_lag_monitor_stream(spark, base_dir)


# ---------------------------------------------------------------- history backfill


def sku_metrics_history_backfill(spark: SparkSession, base_dir: str, start=None, end=None,
                                 months: int = DEFAULT_MONTHS, open_since=DEFAULT_OPEN_SINCE,
                                 table_root: str | None = None, resume: bool = False) -> DataFrame:
    """Per-size metrics for every as-of date in ``[start, end]`` (default: the week up to today)."""
    last = resolve_as_of(end)
    first = resolve_as_of(start) if start is not None else last - dt.timedelta(days=6)
    key = f"m{months}-o{open_since}"
    root = table_root or table_dir(spark, "tables", "sku_metrics_history", base_dir) + f"/{key}"
    BF.run_backfill(*_metric_tables(spark, base_dir), root=root, start=first, end=last, months=months,
                 open_since=open_since, resume=resume)
    return BF.read_backfill(spark, root, first, last)


# ---------------------------------------------------------------- forecasts and learned profiles


def demand_forecast_next_month(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Forecast of net units per base SKU and size for the month after the as-of date."""
    t = Tables(spark, base_dir)
    return FC.demand_forecast_next_month(t.order_items, t.variants, t.sku_catalog, resolve_as_of(as_of))


def sales_anomaly_days(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Base SKU days up to the as-of date whose sales deviate strongly from the previous 28 days."""
    t = Tables(spark, base_dir)
    return FC.sales_anomaly_days(t.order_items, t.variants, resolve_as_of(as_of))


def size_curve_clusters(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Clusters of base SKUs by size-curve shape with each cluster's typical split."""
    t = Tables(spark, base_dir)
    return CL.size_curve_clusters(t.order_items, t.variants, t.sku_catalog, resolve_as_of(as_of))
