"""Per-size SKU metrics: stock, inbound, trailing sales, monthly peaks and open orders.

For each (base SKU, raw size) seen in current stock, confirmed inbound
supply, trailing sales or open orders, the report gives:

* ``available_count``: units in the table-wide latest stock snapshot;
* ``purchased_count``: supplier units confirmed for the as-of date or later;
* ``sold_last_24_months``: net units in the trailing window (no upper bound);
* ``sold_<month>``: the month's peak across years (see ``sales.month_peak_columns``);
* ``open_orders_quantity``: open customer order **lines** since the cutoff;

joined to every back-office product whose SKU is base SKU + raw size
(``product_id`` NULL if none).  Sizes are relabelled (``395`` -> ``39.5``)
only at the end, so raw spellings stay separate rows, and missing measures
become 0.

Plan: every source is aggregated on its own key first (each is unique per
key), the four are stacked with ``unionByName`` and combined by one
``groupBy`` that takes each measure's single value.  That replaces the
key-list-then-five-left-joins shape with a single shuffle of already
aggregated rows, and reads each fact table once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date
from shelfwise.functions.sku import size_label, sku_full, sku_has_base
from shelfwise.operators.open_orders import DEFAULT_OPEN_SINCE, open_order_counts
from shelfwise.operators.sales import DEFAULT_MONTHS, sales_profile
from shelfwise.operators.stock import available_stock
from shelfwise.operators.supply import confirmed_lines, inbound_units
from shelfwise.sources.schemas import SOLD_MONTH_COLUMNS

MEASURES = [
    "available_count",
    "purchased_count",
    "sold_last_24_months",
    *SOLD_MONTH_COLUMNS,
    "open_orders_quantity",
]
OUTPUT_COLUMNS = ["sku", "product_id", "size", *MEASURES]

DAYS_OF_INVENTORY_SQL = """
WITH latest AS (SELECT max(date) AS d FROM inventory WHERE warehouse IS NOT NULL),
inv AS (
  SELECT v.base_sku AS sku, i.date, i.quantity
  FROM inventory i JOIN products p ON i.product_id = p.id JOIN variants v ON p.sku = v.sku
  WHERE i.warehouse IS NOT NULL AND i.date > (SELECT d FROM latest) - INTERVAL ($days) DAY
    AND i.date <= (SELECT d FROM latest)
),
snapshot_days AS (SELECT count(DISTINCT date) AS n FROM inventory
                  WHERE warehouse IS NOT NULL AND date > (SELECT d FROM latest) - INTERVAL ($days) DAY),
stock AS (SELECT sku, sum(quantity) AS units FROM inv GROUP BY sku),
sold AS (
  SELECT v.base_sku AS sku, sum(o.item_quantity) AS units
  FROM order_items o JOIN variants v ON o.variant_id = v.id
  WHERE CAST(timezone('UTC', o.created_at) AS DATE) > (SELECT d FROM latest) - INTERVAL ($days) DAY
    AND CAST(timezone('UTC', o.created_at) AS DATE) <= (SELECT d FROM latest)
  GROUP BY ALL
),
k AS (SELECT sku FROM stock UNION SELECT sku FROM sold)
SELECT k.sku,
       coalesce(stock.units, 0) / (SELECT n FROM snapshot_days) AS avg_stock,
       coalesce(sold.units, 0) / $days.0 AS daily_sales,
       CASE WHEN coalesce(sold.units, 0) > 0
            THEN (coalesce(stock.units, 0) / (SELECT n FROM snapshot_days)) / (sold.units / $days.0) END
         AS days_of_inventory
FROM k LEFT JOIN stock ON stock.sku IS NOT DISTINCT FROM k.sku LEFT JOIN sold ON sold.sku IS NOT DISTINCT FROM k.sku
WHERE k.sku IS NOT NULL
"""


def _check_sku_id(sku_id: str | None) -> str:
    if sku_id is None or sku_id == "":
        raise ValueError("sku_id is required")
    return sku_id


def metric_sources(
    inventory: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    purchase_order_details: DataFrame,
    order_items: DataFrame,
    open_orders: DataFrame,
    as_of: dt.date | str | None = None,
    months: int = DEFAULT_MONTHS,
    open_since: dt.date | str = DEFAULT_OPEN_SINCE,
    sku_id: str | None = None,
    recent: tuple[dt.date, dt.date] | None = None,
    inbound_weeks: int | None = None,
) -> list[DataFrame]:
    """The four per-key aggregates behind the report, keyed (sku, size) on raw sizes.

    With ``sku_id`` every source is restricted to that base SKU before it is
    aggregated (the latest snapshot date stays table-wide).  ``recent`` adds
    ``recent_units`` to the sales source and ``inbound_weeks`` adds the
    weekly inbound map ``by_week`` to the supply source, each computed in
    the same aggregation as the source's own measure.
    """
    if sku_id is not None:
        variants = variants.where(F.col("base_sku") == F.lit(sku_id))
        purchase_order_details = purchase_order_details.where(F.col("base_sku") == F.lit(sku_id))
        open_orders = open_orders.where(sku_has_base(F.col("product_sku"), sku_id))
    stock = available_stock(inventory, products, variants)
    if inbound_weeks:
        inbound = weekly_inbound(purchase_order_details, as_of, inbound_weeks)
    else:
        inbound = inbound_units(purchase_order_details, as_of)
    sales = sales_profile(order_items, variants, as_of, months, recent).withColumnRenamed(
        "total_sold", "sold_last_24_months"
    )
    opened = open_order_counts(open_orders, open_since).select(
        F.col("base_sku").alias("sku"), "size", F.col("quantity").alias("open_orders_quantity")
    )
    return [stock, inbound, sales, opened]


def size_universe(sources: list[DataFrame]) -> DataFrame:
    """Distinct (sku, raw size) keys of the metric sources with a non-NULL size."""
    keys = [s.select("sku", "size").where(F.col("size").isNotNull()) for s in sources]
    return reduce(DataFrame.unionByName, keys).distinct()


def combine_sources(sources: list[DataFrame], extras: tuple[str, ...] = ()) -> DataFrame:
    """One row per (sku, raw size) with every measure; NULL where a source has no row.

    Each source has at most one row per key, so ``max`` of a measure picks
    that row's value (or NULL when the source's own sum is NULL); ``extras``
    (such as a map) take the first non-NULL value the same way.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    keyed = stacked.where(
        F.col("size").isNotNull() & F.col("sku").isNotNull() & (F.col("sku") != "")
    )
    return keyed.groupBy("sku", "size").agg(
        *[F.max(m).alias(m) for m in MEASURES], *[F.first(e, ignorenulls=True).alias(e) for e in extras]
    )


def weekly_inbound(details: DataFrame, as_of: dt.date | str | None, weeks: int) -> DataFrame:
    """Inbound units per (sku, raw size) with the first ``weeks`` weeks' units as a map ``by_week``.

    Week ``w`` covers confirmed dates in ``[as_of + 7(w-1), as_of + 7w)``.
    ``purchased_count`` is the sum over all weeks, equal to ``inbound_units``.
    """
    day = as_date(as_of)
    lines = confirmed_lines(details, day)
    week = (F.floor(F.datediff(F.col("delivery"), F.lit(day)) / 7) + 1).cast("int")
    per_week = lines.groupBy(F.col("base_sku").alias("sku"), "size", week.alias("week")).agg(
        F.sum("quantity").alias("units")
    )
    entry = F.when(F.col("week") <= weeks, F.struct("week", "units"))
    return per_week.groupBy("sku", "size").agg(
        F.sum("units").alias("purchased_count"), F.map_from_entries(F.collect_list(entry)).alias("by_week")
    )


def attach_products(combined: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join every product whose SKU is base SKU + raw size, relabel sizes, fill 0 and de-duplicate."""
    prods = products.select(F.col("sku").alias("_full_sku"), F.col("id").alias("product_id"))
    joined = combined.join(prods, sku_full(F.col("sku"), F.col("size")) == F.col("_full_sku"), "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "sku",
        "product_id",
        size_label(F.col("size")).alias("size"),
        *[F.coalesce(F.col(m).cast("long"), zero).alias(m) for m in MEASURES],
    ).distinct()


def sku_size_metrics_all(
    inventory: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    purchase_order_details: DataFrame,
    order_items: DataFrame,
    open_orders: DataFrame,
    as_of: dt.date | str | None = None,
    months: int = DEFAULT_MONTHS,
    open_since: dt.date | str = DEFAULT_OPEN_SINCE,
) -> DataFrame:
    """The per-size metrics of every base SKU (non-NULL, non-empty) in one job."""
    sources = metric_sources(
        inventory, products, variants, purchase_order_details, order_items, open_orders,
        as_of, months, open_since,
    )
    return attach_products(combine_sources(sources), products).select(*OUTPUT_COLUMNS)


def sku_size_metrics(
    inventory: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    purchase_order_details: DataFrame,
    order_items: DataFrame,
    open_orders: DataFrame,
    sku_id: str,
    as_of: dt.date | str | None = None,
    months: int = DEFAULT_MONTHS,
    open_since: dt.date | str = DEFAULT_OPEN_SINCE,
) -> DataFrame:
    """The per-size metrics of one base SKU, matched exactly.

    An empty ``sku_id`` raises ``ValueError`` before anything is read; an
    unknown one gives an empty DataFrame (see ``plans.reports`` for the
    not-found report).  Every source is filtered to the SKU before it is
    aggregated, and the result equals ``sku_size_metrics_all`` restricted to
    the SKU.
    """
    sku_id = _check_sku_id(sku_id)
    sources = metric_sources(
        inventory, products, variants, purchase_order_details, order_items, open_orders,
        as_of, months, open_since, sku_id=sku_id,
    )
    out = attach_products(combine_sources(sources), products).select(*OUTPUT_COLUMNS)
    return out.where(F.col("sku") == F.lit(sku_id))


def unknown_skus(requested: DataFrame | list[str], metrics: DataFrame) -> DataFrame:
    """Requested base SKUs (exact text) for which the metrics hold no row.

    ``requested`` is a list or a DataFrame with a ``sku`` column.  Empty
    strings are invalid requests and raise ``ValueError``; NULLs are ignored.
    """
    if isinstance(requested, list):
        if any(r == "" for r in requested):
            raise ValueError("empty SKU in request")
        spark = metrics.sparkSession
        requested = spark.createDataFrame([(r,) for r in requested], "sku string")
    else:
        if not requested.where(F.col("sku") == "").isEmpty():
            raise ValueError("empty SKU in request")
    wanted = requested.select("sku").where(F.col("sku").isNotNull()).distinct()
    return wanted.join(metrics.select("sku").distinct(), "sku", "left_anti")


def stockout_sizes(metrics: DataFrame) -> DataFrame:
    """Sizes that sold in the window but have no stock and nothing confirmed inbound."""
    return metrics.where(
        (F.col("sold_last_24_months") > 0) & (F.col("available_count") <= 0) & (F.col("purchased_count") <= 0)
    ).select(
        "sku", "size", "product_id", "sold_last_24_months", "available_count", "purchased_count",
        "open_orders_quantity",
    )


def stale_stock(metrics: DataFrame) -> DataFrame:
    """Sizes holding stock without positive net sales in the trailing window."""
    return metrics.where((F.col("available_count") > 0) & (F.col("sold_last_24_months") <= 0)).select(
        "sku", "size", "product_id", "available_count", "sold_last_24_months"
    )


def open_order_backlog_gap(metrics: DataFrame) -> DataFrame:
    """Sizes whose open order lines exceed stock on hand plus confirmed inbound units."""
    gap = F.col("open_orders_quantity") - (F.col("available_count") + F.col("purchased_count"))
    return metrics.withColumn("gap", gap).where(F.col("gap") > 0).select(
        "sku", "size", "product_id", "open_orders_quantity", "available_count", "purchased_count", "gap"
    )


def _raw_key_metrics(combined: DataFrame, products: DataFrame, extras: tuple[str, ...] = ()) -> DataFrame:
    """Metrics rows that still carry the raw size (``raw_size``) beside the display label."""
    prods = (
        products.select(F.col("sku").alias("_full_sku"), F.col("id").alias("product_id")).distinct()
    )
    joined = combined.join(prods, sku_full(F.col("sku"), F.col("size")) == F.col("_full_sku"), "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "sku",
        F.col("size").alias("raw_size"),
        size_label(F.col("size")).alias("size"),
        "product_id",
        *[F.coalesce(F.col(m).cast("long"), zero).alias(m) for m in MEASURES],
        *extras,
    )


def weeks_of_cover(
    inventory: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    purchase_order_details: DataFrame,
    order_items: DataFrame,
    open_orders: DataFrame,
    as_of: dt.date | str | None = None,
    months: int = DEFAULT_MONTHS,
    open_since: dt.date | str = DEFAULT_OPEN_SINCE,
    recent_days: int = 56,
) -> DataFrame:
    """Weeks the current stock lasts at the weekly sales rate of the last ``recent_days`` days.

    The rate uses net units of the same raw (sku, size) with UTC dates in
    ``[as_of - recent_days, as_of)``; ``cover_weeks`` is NULL when the rate
    is not positive.
    """
    return _cover(
        inventory, products, variants, purchase_order_details, order_items, open_orders,
        as_of, months, open_since, recent_days,
    ).select("sku", "size", "product_id", "available_count", "weekly_rate", "cover_weeks")


def _cover(inventory, products, variants, details, order_items, open_orders, as_of, months, open_since,
           recent_days, inbound_weeks=None):
    """Metrics rows (raw size kept) with ``weekly_rate`` and ``cover_weeks``, from one scan per fact table."""
    day = as_date(as_of)
    recent = (day - dt.timedelta(days=recent_days), day)
    sources = metric_sources(inventory, products, variants, details, order_items, open_orders,
                             day, months, open_since, recent=recent, inbound_weeks=inbound_weeks)
    extras = ("recent_units", "by_week") if inbound_weeks else ("recent_units",)
    raw_rows = _raw_key_metrics(combine_sources(sources, extras), products, extras)
    # One row per metrics row; when two raw spellings give the same row, the smaller raw size's
    # recent sales and inbound weeks are used.
    picked = raw_rows.groupBy(*OUTPUT_COLUMNS).agg(
        F.min_by(F.struct("raw_size", *extras), F.col("raw_size")).alias("_raw")
    )
    rows = picked.select(*OUTPUT_COLUMNS, *[F.col(f"_raw.{c}").alias(c) for c in ("raw_size", *extras)])
    rate = F.col("recent_units") / F.lit(recent_days / 7.0)
    return rows.withColumn("weekly_rate", rate).withColumn(
        "cover_weeks", F.when(F.col("weekly_rate") > 0, F.col("available_count") / F.col("weekly_rate"))
    )


def stock_projection_weekly(
    inventory: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    purchase_order_details: DataFrame,
    order_items: DataFrame,
    open_orders: DataFrame,
    as_of: dt.date | str | None = None,
    months: int = DEFAULT_MONTHS,
    open_since: dt.date | str = DEFAULT_OPEN_SINCE,
    weeks: int = 12,
    recent_days: int = 56,
) -> DataFrame:
    """Projected stock per size for ``weeks`` weeks from stock, confirmed inbound and the sales rate.

    ``projected(w) = max(0, projected(w-1) + inbound(w) - demand)`` with
    ``projected(0) = available_count`` and ``demand = max(0, weekly_rate)``.
    The recursion runs inside each row with ``aggregate`` over the twelve
    weekly inbound sums, so no window or loop over the data is needed.
    """
    day = as_date(as_of)
    joined = _cover(
        inventory, products, variants, purchase_order_details, order_items, open_orders,
        day, months, open_since, recent_days, inbound_weeks=weeks,
    )
    zero = F.lit(0).cast("long")
    weekly_in = F.transform(
        F.sequence(F.lit(1), F.lit(weeks)),
        lambda w: F.coalesce(F.element_at(F.col("by_week"), w), zero),
    )
    demand = F.greatest(F.coalesce(F.col("weekly_rate"), F.lit(0.0)), F.lit(0.0))
    steps = F.aggregate(
        weekly_in,
        F.array(F.col("available_count").cast("double")),
        lambda acc, inb: F.concat(
            acc, F.array(F.greatest(F.lit(0.0), F.element_at(acc, -1) + inb - demand))
        ),
    )
    with_steps = joined.withColumn("_weekly_in", weekly_in).withColumn("_steps", steps)
    exploded = with_steps.select(
        "sku",
        "size",
        "product_id",
        F.posexplode(F.slice(F.col("_steps"), 2, weeks)).alias("pos", "projected"),
        "_weekly_in",
    )
    return exploded.select(
        "sku",
        "size",
        "product_id",
        (F.col("pos") + 1).cast("int").alias("week"),
        F.element_at(F.col("_weekly_in"), F.col("pos") + 1).alias("inbound"),
        "projected",
    )


def reorder_suggestions(
    inventory: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    purchase_order_details: DataFrame,
    order_items: DataFrame,
    open_orders: DataFrame,
    sku_catalog: DataFrame,
    as_of: dt.date | str | None = None,
    months: int = DEFAULT_MONTHS,
    open_since: dt.date | str = DEFAULT_OPEN_SINCE,
    safety_weeks: float = 2.0,
    recent_days: int = 56,
) -> DataFrame:
    """Units to order per size so that stock plus confirmed inbound covers lead time plus a safety margin.

    Demand is the recent weekly sales rate (as in ``weeks_of_cover``, never
    negative); the cover target is the base SKU's catalogue lead time (the
    longest if listed twice, 0 if unknown) plus ``safety_weeks``.  Only
    sizes that need an order are returned.
    """
    rows = _cover(
        inventory, products, variants, purchase_order_details, order_items, open_orders,
        as_of, months, open_since, recent_days,
    )
    lead = (
        sku_catalog.groupBy(F.col("base_sku").alias("_lead_sku")).agg(F.max("lead_time").alias("lead_time_days"))
    )
    joined = rows.join(lead, F.col("sku") == F.col("_lead_sku"), "left")
    position = F.col("available_count") + F.col("purchased_count")
    demand = F.greatest(F.coalesce(F.col("weekly_rate"), F.lit(0.0)), F.lit(0.0))
    target = demand * (F.coalesce(F.col("lead_time_days"), F.lit(0)) / F.lit(7.0) + F.lit(float(safety_weeks)))
    units = F.greatest(F.lit(0), F.ceil(target - position)).cast("long")
    return joined.select(
        "sku", "size", "product_id", "weekly_rate", "lead_time_days", position.alias("position"),
        units.alias("reorder_units"),
    ).where(F.col("reorder_units") > 0)


def days_of_inventory(
    inventory: DataFrame, products: DataFrame, variants: DataFrame, order_items: DataFrame, days: int = 28
) -> DataFrame:
    """Average on-hand units over the last ``days`` snapshot days against average daily net sales.

    The window is the ``days`` calendar days ending on the table-wide
    latest snapshot date.  Average stock divides the units of the window's
    snapshots (rows naming a warehouse, matched to sizes as in the
    per-size report) by the number of snapshot dates in the window; daily
    sales divide the window's net units by ``days``.  ``days_of_inventory``
    is NULL without positive sales.  Stock and sales are combined with one
    union and one aggregation per base SKU.
    """
    from shelfwise.operators.sales import sales_lines
    from shelfwise.operators.stock import latest_inventory_date, product_sizes

    latest = latest_inventory_date(inventory).scalar()
    first = F.date_sub(latest, days - 1)
    in_window = F.col("date").between(first, latest)
    warehouse_rows = inventory.where(F.col("warehouse").isNotNull() & in_window)
    snapshot_days = warehouse_rows.agg(F.countDistinct("date")).scalar()
    mapping = product_sizes(products, variants)
    stock = (
        warehouse_rows.join(mapping, "product_id")
        .groupBy("sku")
        .agg(F.sum("quantity").alias("stock_units"))
    )
    sold = (
        sales_lines(order_items, variants)
        .where(F.col("day").between(first, latest))
        .groupBy("sku")
        .agg(F.sum("item_quantity").alias("sold_units"))
    )
    combined = (
        stock.unionByName(sold, allowMissingColumns=True)
        .where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.max("stock_units").alias("stock_units"), F.max("sold_units").alias("sold_units"))
    )
    avg_stock = F.coalesce(F.col("stock_units"), F.lit(0)) / snapshot_days
    daily = F.coalesce(F.col("sold_units"), F.lit(0)) / F.lit(float(days))
    return combined.select(
        "sku",
        avg_stock.alias("avg_stock"),
        daily.alias("daily_sales"),
        F.when(F.col("sold_units") > 0, avg_stock / daily).alias("days_of_inventory"),
    )


def metrics_changes(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """What replacing ``stored`` metrics by ``rebuilt`` ones would add, remove or change.

    Returns ``(sku, size, product_id, change, measures)``: ``change`` is
    ``added``, ``removed`` or ``changed``, and ``measures`` names the measures
    that differ.  Rows that share a key are summed, exact copies among the
    stored ones count once, and missing measures read as 0.  One aggregation
    over both sides compares them, so missing keys match each other.
    """
    keys = ["sku", "size", "product_id"]
    sides = stored.distinct().select(*keys, *MEASURES, F.lit(1).alias("side")).unionByName(rebuilt.select(*keys, *MEASURES, F.lit(2).alias("side")))

    def total(measure: str, side: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(measure))), F.lit(0))

    both = sides.groupBy(*keys).agg(
        F.min("side").alias("first"), F.max("side").alias("last"),
        F.array_compact(F.array(*[F.when(total(m, 1) != total(m, 2), F.lit(m)) for m in MEASURES])).alias("differing"),
    )
    change = F.when(F.col("first") == 2, "added").when(F.col("last") == 1, "removed").when(F.size("differing") > 0, "changed")
    measures = F.when(change == "changed", F.col("differing")).otherwise(F.array().cast("array<string>"))
    return both.select(*keys, change.alias("change"), measures.alias("measures")).where("change is not null")
