"""Supplier purchase orders: nested rows with an ``items`` array of lines.

Orders are versioned: each change stores a new row (``updated_at``), and
exact copies occur.  Reports that describe the stored rows (upcoming lines,
cleaned orders) keep every version; reports about the current state use
``purchase_orders_latest``.  Line-level work stays inside the row
(``filter``/``aggregate`` over the array) or uses ``explode``, which Spark
prunes to the fields actually used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import MICROS_PER_DAY, as_date, iso_date, week_start
from shelfwise.functions.sku import half_size_label

OPEN_STATUSES = ("open", "confirmed", "partially_received")

UPCOMING_PO_LINES_SQL = """
SELECT id, delivery_date, it.product_id, it.sku, it.size, it.quantity
FROM (SELECT id, delivery_date, unnest(items) AS it FROM purchase_orders
      WHERE delivery_date >= '$as_of')
ORDER BY delivery_date NULLS FIRST, id NULLS FIRST, it.product_id NULLS FIRST
"""

POS_WITH_VALID_ITEMS_SQL = """
SELECT * FROM (
  SELECT * EXCLUDE (items),
         list_filter(items, lambda x: x.product_id IS NOT NULL AND x.product_id <> 0) AS items
  FROM purchase_orders
) WHERE len(items) > 0
"""

PURCHASE_ORDERS_JSON_EXPORT_SQL = """
SELECT CAST(to_json(struct_pack(id := id, delivery_date := delivery_date, status := status, supplier := supplier,
  updated_at := strftime(timezone('UTC', updated_at), '%Y-%m-%dT%H:%M:%S.%fZ'),
  items := list_filter(items, lambda x: x.product_id IS NOT NULL AND x.product_id <> 0))) AS VARCHAR) AS json
FROM purchase_orders
WHERE len(list_filter(items, lambda x: x.product_id IS NOT NULL AND x.product_id <> 0)) > 0
"""

PURCHASE_ORDERS_LATEST_SQL = """
SELECT DISTINCT ON (id) * FROM purchase_orders ORDER BY id, updated_at DESC
"""

_LATEST_CTE = "latest AS (" + PURCHASE_ORDERS_LATEST_SQL + ")"

PO_LINES_FLAT_SQL = (
    "WITH "
    + _LATEST_CTE
    + """
SELECT id, CAST(generate_subscripts(items, 1) AS INTEGER) AS line_no, delivery_date, status, supplier,
       unnest(items).product_id AS product_id, unnest(items).sku AS sku, unnest(items).size AS size,
       unnest(items).quantity AS quantity,
       coalesce(unnest(items).product_id = 0, true) AS is_placeholder
FROM latest
"""
)

_VALID_DELIVERY = (
    "regexp_full_match(delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(delivery_date, '%Y-%m-%d') IS NOT NULL"
)

_OPEN_UNITS = (
    "coalesce(list_sum(list_transform(list_filter(items, lambda x: x.product_id IS NOT NULL "
    "AND x.product_id <> 0 AND x.quantity IS NOT NULL), lambda x: x.quantity)), 0)"
)

OVERDUE_PURCHASE_ORDERS_SQL = (
    "WITH "
    + _LATEST_CTE
    + f"""
SELECT id, delivery_date, status, supplier,
       CAST(DATE '$as_of' - CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE) AS INTEGER) AS days_overdue,
       CAST({_OPEN_UNITS} AS BIGINT) AS open_units
FROM latest
WHERE status IN ('open', 'confirmed', 'partially_received') AND {_VALID_DELIVERY}
  AND CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE) < DATE '$as_of'
"""
)

SUPPLIER_OPEN_UNITS_SQL = (
    "WITH "
    + _LATEST_CTE
    + f"""
SELECT supplier, count(*) AS orders, CAST(sum({_OPEN_UNITS}) AS BIGINT) AS units,
       min(CASE WHEN {_VALID_DELIVERY} THEN CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE) END)
         AS next_delivery
FROM latest
WHERE status IN ('open', 'confirmed', 'partially_received')
GROUP BY supplier
"""
)

PO_STATUS_DURATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchase_orders),
p AS (SELECT id, lag(updated_at) OVER w AS from_at, updated_at AS to_at,
             lag(status) OVER w AS from_status, status AS to_status
      FROM d WINDOW w AS (PARTITION BY id ORDER BY updated_at))
SELECT id, from_at, to_at, from_status, to_status,
       (epoch_us(to_at) - epoch_us(from_at)) / 3600000000.0 AS hours
FROM p WHERE from_at IS NOT NULL
"""

PO_DELIVERY_DATE_AUDIT_SQL = f"""
SELECT DISTINCT id, updated_at, delivery_date,
       CASE WHEN delivery_date IS NULL THEN 'missing'
            WHEN regexp_full_match(delivery_date, '\\s*') THEN 'empty'
            ELSE 'malformed' END AS reason
FROM purchase_orders
WHERE delivery_date IS NULL OR NOT ({_VALID_DELIVERY})
"""

_LABEL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}5') THEN substring({c}, 1, 2) || '.5' ELSE {c} END"
)

PO_DETAIL_RECONCILIATION_SQL = (
    "WITH "
    + _LATEST_CTE
    + """,
ordered AS (
  SELECT id AS purchase_order_id, it.sku AS base_sku, """
    + _LABEL.format(c="it.size")
    + """ AS size, it.quantity AS q
  FROM (SELECT id, unnest(items) AS it FROM latest) WHERE it.product_id IS NOT NULL AND it.product_id <> 0
),
o AS (SELECT purchase_order_id, base_sku, size, CAST(coalesce(sum(q), 0) AS BIGINT) AS ordered_units
      FROM ordered GROUP BY ALL),
c AS (SELECT purchase_order_id, base_sku, """
    + _LABEL.format(c="size")
    + """ AS size, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS confirmed_units
      FROM (SELECT DISTINCT * FROM purchase_order_details) GROUP BY ALL)
SELECT coalesce(o.purchase_order_id, c.purchase_order_id) AS purchase_order_id,
       coalesce(o.base_sku, c.base_sku) AS base_sku,
       CASE WHEN o.purchase_order_id IS NOT NULL THEN o.size ELSE c.size END AS size,
       coalesce(o.ordered_units, 0) AS ordered_units, coalesce(c.confirmed_units, 0) AS confirmed_units,
       coalesce(c.confirmed_units, 0) - coalesce(o.ordered_units, 0) AS diff
FROM o FULL JOIN c
  ON o.purchase_order_id IS NOT DISTINCT FROM c.purchase_order_id
 AND o.base_sku IS NOT DISTINCT FROM c.base_sku
 AND o.size IS NOT DISTINCT FROM c.size
WHERE coalesce(c.confirmed_units, 0) - coalesce(o.ordered_units, 0) <> 0
"""
)


SUPPLIER_DELIVERY_DELAY_SQL = (
    "WITH "
    + _LATEST_CTE
    + f""",
o AS (SELECT id, supplier, CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE) AS planned
      FROM latest WHERE {_VALID_DELIVERY}),
d AS (SELECT DISTINCT * FROM purchase_order_details
      WHERE regexp_full_match(confirmed_delivery_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND try_strptime(confirmed_delivery_date, '%Y-%m-%d') IS NOT NULL),
j AS (SELECT o.supplier, CAST(date_trunc('month', o.planned) AS DATE) AS month,
             CAST(CAST(try_strptime(d.confirmed_delivery_date, '%Y-%m-%d') AS DATE) - o.planned AS INTEGER) AS delay
      FROM d JOIN o ON d.purchase_order_id = o.id)
SELECT supplier, month, count(*) AS lines, count(*) FILTER (WHERE delay > 0) AS late_lines,
       avg(delay) AS avg_delay_days, max(delay) AS max_delay_days,
       (count(*) FILTER (WHERE delay > 0)) / count(*) AS late_share
FROM j GROUP BY supplier, month
"""
)


SUPPLIER_FILL_RATE_SQL = (
    "WITH "
    + _LATEST_CTE
    + f""",
o AS (SELECT id, supplier,
             CASE WHEN {_VALID_DELIVERY}
                  THEN CAST(date_trunc('month', CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE)) AS DATE) END AS month,
             {_OPEN_UNITS} AS ordered
      FROM latest),
c AS (SELECT purchase_order_id, sum(quantity) AS confirmed
      FROM (SELECT DISTINCT * FROM purchase_order_details) GROUP BY purchase_order_id)
SELECT o.supplier, o.month, count(*) AS orders, CAST(sum(o.ordered) AS BIGINT) AS ordered_units,
       CAST(coalesce(sum(c.confirmed), 0) AS BIGINT) AS confirmed_units,
       CASE WHEN sum(o.ordered) > 0 THEN coalesce(sum(c.confirmed), 0) / sum(o.ordered) END AS fill_rate
FROM o LEFT JOIN c ON c.purchase_order_id = o.id
GROUP BY o.supplier, o.month
"""
)


PO_BACKLOG_WEEKLY_SQL = """
WITH v AS (SELECT DISTINCT * FROM purchase_orders),
w AS (SELECT CAST(unnest(generate_series(date_trunc('week', min(timezone('UTC', updated_at))), max(timezone('UTC', updated_at)), INTERVAL 7 DAY)) AS DATE) AS week_start FROM v),
m AS (SELECT week_start FROM w WHERE week_start >= (SELECT min(timezone('UTC', updated_at)) FROM v)),
k AS (
  SELECT m.week_start, v.*, row_number() OVER (PARTITION BY m.week_start, v.id ORDER BY v.updated_at DESC) AS n
  FROM m JOIN v ON timezone('UTC', v.updated_at) <= m.week_start
)
SELECT week_start, supplier, count(*) AS orders,
       CAST(sum(coalesce(list_sum(list_transform(list_filter(items, lambda x: x.product_id IS NOT NULL AND x.product_id <> 0), lambda x: x.quantity)), 0)) AS BIGINT) AS units,
       count(*) FILTER (WHERE regexp_full_match(delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE) < week_start) AS overdue_orders
FROM k WHERE n = 1 AND status IN ('open', 'confirmed', 'partially_received')
GROUP BY week_start, supplier
"""


def _is_real_item(item: F.Column) -> F.Column:
    return item["product_id"].isNotNull() & (item["product_id"] != 0)


def upcoming_po_lines(purchase_orders: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every item line of orders due on or after ``as_of``, sorted by due date, order id and product id.

    ``delivery_date`` is compared as text with ``as_of`` written
    ``YYYY-MM-DD``: NULL and ``''`` never qualify, while text such as
    ``TBD`` sorts after the digits and does.  Every stored version counts
    and placeholder lines are kept.  The comparison reaches the scan.
    """
    day = as_date(as_of)
    due = purchase_orders.where(F.col("delivery_date") >= F.lit(day.isoformat()))
    lines = due.select("id", "delivery_date", F.explode("items").alias("item"))
    return lines.select(
        "id",
        "delivery_date",
        F.col("item.product_id").alias("product_id"),
        F.col("item.sku").alias("sku"),
        F.col("item.size").alias("size"),
        F.col("item.quantity").alias("quantity"),
    ).orderBy(
        F.col("delivery_date").asc_nulls_first(),
        F.col("id").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
    )


def pos_with_valid_items(purchase_orders: DataFrame) -> DataFrame:
    """Orders with placeholder (product id 0) and unmatched (NULL) lines removed from ``items``.

    Orders left without a line, and orders whose ``items`` is NULL, are
    dropped.  Other columns pass through in input order, extra ones
    included, followed by ``items``.  Works within each row: no shuffle.
    """
    others = [c for c in purchase_orders.columns if c != "items"]
    kept = F.filter(F.col("items"), _is_real_item)
    return purchase_orders.select(*others, kept.alias("items")).where(F.array_size("items") > 0)


def purchase_orders_latest(purchase_orders: DataFrame) -> DataFrame:
    """One row per order id: the version with the greatest ``updated_at``, columns unchanged.

    ``max_by`` aggregates partially on the map side, so only one candidate
    row per id and task is shuffled and no per-id sort is needed.  The
    result does not depend on how the versions are split into batches or
    how often one is applied, so it also serves as the merge rule of the
    current-orders table.
    """
    cols = purchase_orders.columns
    rest = [c for c in cols if c != "id"]
    best = purchase_orders.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("updated_at")).alias("_row")
    )
    return best.select("id", *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*cols)


def po_lines_flat(latest: DataFrame) -> DataFrame:
    """One row per item line of the current orders, with its 1-based position and a placeholder flag."""
    lines = latest.select(
        "id", "delivery_date", "status", "supplier", F.posexplode("items").alias("pos", "item")
    )
    pid = F.col("item.product_id")
    return lines.select(
        "id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "delivery_date",
        "status",
        "supplier",
        pid.alias("product_id"),
        F.col("item.sku").alias("sku"),
        F.col("item.size").alias("size"),
        F.col("item.quantity").alias("quantity"),
        F.coalesce(pid == 0, F.lit(True)).alias("is_placeholder"),
    )


def open_units(items: F.Column) -> F.Column:
    """Sum of quantities of real product lines in an ``items`` array (0 when none)."""
    real = F.filter(items, lambda x: _is_real_item(x) & x["quantity"].isNotNull())
    return F.coalesce(
        F.aggregate(real, F.lit(0).cast("long"), lambda acc, x: acc + x["quantity"]),
        F.lit(0).cast("long"),
    )


def overdue_purchase_orders(latest: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Current open orders whose valid ``YYYY-MM-DD`` delivery date lies before ``as_of``."""
    day = as_date(as_of)
    due = iso_date(F.col("delivery_date"))
    rows = latest.where(F.col("status").isin(*OPEN_STATUSES)).withColumn("_due", due)
    return rows.where(F.col("_due") < F.lit(day)).select(
        "id",
        "delivery_date",
        "status",
        "supplier",
        F.datediff(F.lit(day), F.col("_due")).alias("days_overdue"),
        open_units(F.col("items")).alias("open_units"),
    )


def supplier_open_units(latest: DataFrame) -> DataFrame:
    """Per supplier: current open orders, their real product units and the next valid delivery date."""
    rows = latest.where(F.col("status").isin(*OPEN_STATUSES))
    return rows.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(open_units(F.col("items"))).alias("units"),
        F.min(iso_date(F.col("delivery_date"))).alias("next_delivery"),
    )


def po_status_durations(purchase_orders: DataFrame) -> DataFrame:
    """Hours between consecutive versions of each order, with the status before and after.

    A window per order id holds its few versions, never a data-sized group.
    """
    from pyspark.sql import Window

    versions = purchase_orders.select("id", "updated_at", "status").distinct()
    w = Window.partitionBy("id").orderBy("updated_at")
    pairs = versions.select(
        "id",
        F.lag("updated_at").over(w).alias("from_at"),
        F.col("updated_at").alias("to_at"),
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
    ).where(F.col("from_at").isNotNull())
    hours = (F.unix_micros("to_at") - F.unix_micros("from_at")) / F.lit(3_600_000_000)
    return pairs.select("id", "from_at", "to_at", "from_status", "to_status", hours.alias("hours"))


def po_delivery_date_audit(purchase_orders: DataFrame) -> DataFrame:
    """Order versions whose delivery date is missing, empty or not a real ``YYYY-MM-DD`` date."""
    text = F.col("delivery_date")
    bad = purchase_orders.where(text.isNull() | iso_date(text).isNull())
    reason = (
        F.when(text.isNull(), F.lit("missing"))
        .when(text.rlike(r"(?U)^\s*$"), F.lit("empty"))
        .otherwise(F.lit("malformed"))
    )
    return bad.select("id", "updated_at", "delivery_date", reason.alias("reason")).dropDuplicates(
        ["id", "updated_at"]
    )


def po_detail_reconciliation(latest: DataFrame, details: DataFrame) -> DataFrame:
    """Ordered units of current orders against supplier-confirmed units per (order, base SKU, size label).

    Only keys whose difference is not zero are returned.  Both sides are
    aggregated before a single full outer join on the (null-safe) key.
    """
    items = latest.select("id", F.explode("items").alias("it")).where(_is_real_item(F.col("it")))
    ordered = items.groupBy(
        F.col("id").alias("purchase_order_id"),
        F.col("it.sku").alias("base_sku"),
        half_size_label(F.col("it.size")).alias("size"),
    ).agg(F.sum("it.quantity").alias("ordered_units"))
    confirmed = (
        details.distinct()
        .groupBy("purchase_order_id", "base_sku", half_size_label(F.col("size")).alias("size"))
        .agg(F.sum("quantity").alias("confirmed_units"))
        .select(
            F.col("purchase_order_id").alias("c_po"),
            F.col("base_sku").alias("c_sku"),
            F.col("size").alias("c_size"),
            "confirmed_units",
        )
    )
    joined = ordered.join(
        confirmed,
        F.col("purchase_order_id").eqNullSafe(F.col("c_po"))
        & F.col("base_sku").eqNullSafe(F.col("c_sku"))
        & F.col("size").eqNullSafe(F.col("c_size")),
        "full",
    )
    zero = F.lit(0).cast("long")
    o_units = F.coalesce(F.col("ordered_units"), zero)
    c_units = F.coalesce(F.col("confirmed_units"), zero)
    left_present = F.col("purchase_order_id").isNotNull() | F.col("base_sku").isNotNull()
    out = joined.select(
        F.coalesce("purchase_order_id", "c_po").alias("purchase_order_id"),
        F.coalesce("base_sku", "c_sku").alias("base_sku"),
        F.when(left_present, F.col("size")).otherwise(F.col("c_size")).alias("size"),
        o_units.alias("ordered_units"),
        c_units.alias("confirmed_units"),
        (c_units - o_units).alias("diff"),
    )
    return out.where(F.col("diff") != 0)


def supplier_delivery_delay(latest: DataFrame, details: DataFrame) -> DataFrame:
    """Days between planned and supplier-confirmed delivery, per supplier and planned month.

    Planned dates come from the current version of each order, confirmed
    dates from the distinct supplier lines; both must be real ``YYYY-MM-DD``
    dates.  The orders side is one row per order and is broadcast after a
    size check; the supplier lines are aggregated after the join.
    """
    planned = iso_date(F.col("delivery_date"))
    orders = (
        latest.select(F.col("id").alias("purchase_order_id"), "supplier", planned.alias("planned"))
        .where(F.col("planned").isNotNull())
    )
    lines = (
        details.distinct()
        .select("purchase_order_id", iso_date(F.col("confirmed_delivery_date")).alias("confirmed"))
        .where(F.col("confirmed").isNotNull())
    )
    delay = F.datediff(F.col("confirmed"), F.col("planned"))
    joined = lines.join(orders, "purchase_order_id").select(
        "supplier", F.trunc("planned", "month").alias("month"), delay.alias("delay")
    )
    late = F.col("delay") > 0
    return joined.groupBy("supplier", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.avg("delay").alias("avg_delay_days"),
        F.max("delay").alias("max_delay_days"),
        (F.count(F.when(late, 1)) / F.count(F.lit(1))).alias("late_share"),
    )


def supplier_fill_rate(latest: DataFrame, details: DataFrame) -> DataFrame:
    """Supplier-confirmed units against ordered units of the current orders, per supplier and planned month.

    Ordered units are the real product lines of each current order;
    confirmed units are the distinct supplier lines of the order.  Orders
    without a valid planned date form the NULL month.  The supplier lines
    are reduced to one row per order before the join.
    """
    orders = latest.select(
        "id",
        "supplier",
        F.trunc(iso_date(F.col("delivery_date")), "month").alias("month"),
        open_units(F.col("items")).alias("ordered"),
    )
    confirmed = (
        details.distinct()
        .groupBy(F.col("purchase_order_id").alias("id"))
        .agg(F.sum("quantity").alias("confirmed"))
    )
    joined = orders.join(confirmed, "id", "left")
    ordered_units = F.sum("ordered")
    confirmed_units = F.coalesce(F.sum("confirmed"), F.lit(0).cast("long"))
    return joined.groupBy("supplier", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        ordered_units.alias("ordered_units"),
        confirmed_units.alias("confirmed_units"),
        F.when(ordered_units > 0, confirmed_units / ordered_units).alias("fill_rate"),
    )


def _monday_from(day: F.Column) -> F.Column:
    """The first Monday on or after ``day``."""
    return week_start(F.date_add(day, 6))


def po_backlog_weekly(purchase_orders: DataFrame) -> DataFrame:
    """Open orders, their units and the overdue ones per supplier on every Monday 00:00 UTC, as then known.

    A version holds from its ``updated_at`` until the order's next one.  It
    adds to its supplier's figures on the first Monday it holds and takes
    that back on the first one after; running totals give the weeks between.
    So an order costs a few rows however long it stays open.
    """
    micros = F.unix_micros("updated_at")
    versions = purchase_orders.dropDuplicates(["id", "updated_at"]).select(
        "id", "supplier", "status", open_units("items").alias("units"), iso_date(F.col("delivery_date")).alias("due"),
        _monday_from(F.date_from_unix_date(F.ceil(micros / F.lit(MICROS_PER_DAY)).cast("int"))).alias("start"), "updated_at",
    )
    versions = versions.withColumn("end", F.lead("start").over(Window.partitionBy("id").orderBy("updated_at")))
    held = versions.where(F.col("status").isin(*OPEN_STATUSES) & (F.col("end").isNull() | (F.col("start") < F.col("end"))))
    late = F.greatest("start", _monday_from(F.date_add("due", 1)))
    late = F.when(F.col("due").isNotNull() & (F.col("end").isNull() | (late < F.col("end"))), late)

    def event(week: F.Column, orders: int, units: F.Column, overdue: int) -> F.Column:
        return F.struct(week.alias("week"), F.lit(orders).alias("orders"), units.alias("units"), F.lit(overdue).alias("overdue"))

    none, units = F.lit(0).cast("long"), F.coalesce("units", F.lit(0)).cast("long")
    ended = F.when(late.isNotNull(), F.col("end"))
    events = F.array(event(F.col("start"), 1, units, 0), event(F.col("end"), -1, -units, 0), event(late, 0, none, 1), event(ended, 0, none, -1))
    weekly = held.select("supplier", F.inline(events)).where("week is not null").groupBy("supplier", "week").agg(
        *[F.sum(c).alias(c) for c in ("orders", "units", "overdue")]
    )
    # One row per supplier and week with a change.
    line = Window.partitionBy("supplier").orderBy("week")
    totals = weekly.select("supplier", "week", F.lead("week").over(line).alias("next"), *[F.sum(c).over(line).alias(c) for c in ("orders", "units", "overdue")])
    last = purchase_orders.agg(week_start(F.date_from_unix_date(F.floor(F.max(micros) / F.lit(MICROS_PER_DAY)).cast("int")))).scalar()
    until = F.least(F.coalesce(F.date_sub("next", 7), last), last)
    shown = totals.where((F.col("orders") > 0) & (F.col("week") <= last))
    weeks = F.explode(F.sequence("week", until, F.expr("interval 7 days"))).alias("week_start")
    return shown.select(weeks, "supplier", "orders", "units", F.col("overdue").alias("overdue_orders"))
