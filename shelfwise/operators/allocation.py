"""Stock and supply matched with demand, size by size, in the order of dates.

All reports here match by (base SKU, size label), since stock, supply and
orders write half sizes in different ways.  Demand and supply are cumulative:
the n-th unit asked for is served by the n-th unit there is.  Running totals
are taken within blocks of rows, and the totals of the blocks before are
added, so a size that holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, iso_date
from shelfwise.functions.sku import half_size_label, sku_base, sku_size_code
from shelfwise.operators.open_orders import DEFAULT_OPEN_SINCE
from shelfwise.operators.stock import available_stock
from shelfwise.operators.supply import confirmed_lines

KEY = ["sku", "label"]

_LABEL = "CASE WHEN regexp_full_match({0}, '[0-9]{{2}}5') THEN substring({0}, 1, 2) || '.5' ELSE coalesce({0}, '') END"
_STOCK = f"""
SELECT v.base_sku AS sku, {_LABEL.format('v.size')} AS label, CAST(sum(i.quantity) AS BIGINT) AS units
FROM inventory i JOIN products p ON i.product_id = p.id JOIN variants v ON p.sku = v.sku
WHERE i.warehouse IS NOT NULL AND i.date = (SELECT max(date) FROM inventory WHERE warehouse IS NOT NULL)
GROUP BY ALL
"""
_CONFIRMED = """CASE WHEN regexp_full_match(confirmed_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(confirmed_delivery_date, '%Y-%m-%d') AS DATE) END"""

OPEN_ORDER_PROMISE_DATES_SQL = f"""
WITH stock AS ({_STOCK}),
supply AS (
  SELECT base_sku AS sku, {_LABEL.format('size')} AS label, {_CONFIRMED} AS day, greatest(coalesce(quantity, 0), 0) AS units
  FROM purchase_order_details WHERE {_CONFIRMED} >= DATE '$as_of'
),
demand AS (
  SELECT *, substring(product_sku, 1, 9) AS sku, {_LABEL.format('substring(product_sku, 10)')} AS label,
         greatest(coalesce(quantity, 0), 0) AS wanted, row_number() OVER () AS row
  FROM open_orders WHERE product_sku IS NOT NULL AND order_date >= DATE '$open_since'
),
needs AS (
  SELECT *, sum(wanted) OVER (PARTITION BY sku, label ORDER BY order_date, order_id, product_sku, quantity NULLS FIRST, row) AS need FROM demand
),
found AS (
  SELECT n.*, greatest(coalesce(s.units, 0), 0) AS stock,
         (SELECT min(a.day) FROM supply a WHERE a.sku = n.sku AND a.label = n.label
          AND greatest(coalesce(s.units, 0), 0) + (SELECT sum(b.units) FROM supply b WHERE b.sku = n.sku AND b.label = n.label AND b.day <= a.day) >= n.need) AS arrival
  FROM needs n LEFT JOIN stock s ON s.sku = n.sku AND s.label = n.label
)
SELECT order_id, product_sku, order_date, quantity,
       CASE WHEN need <= stock THEN 'stock' WHEN arrival IS NOT NULL THEN 'inbound' ELSE 'none' END AS source,
       CASE WHEN need <= stock THEN DATE '$as_of' ELSE arrival END AS promise_date
FROM found
"""

STOCK_AGE_SQL = f"""
WITH stock AS (SELECT * FROM ({_STOCK}) WHERE units > 0 AND sku IS NOT NULL),
lines AS (SELECT DISTINCT * FROM purchase_order_details),
supply AS (
  SELECT base_sku AS sku, {_LABEL.format('size')} AS label, {_CONFIRMED} AS day, sum(quantity) AS quantity
  FROM lines WHERE quantity > 0 AND {_CONFIRMED} < DATE '$as_of' GROUP BY ALL
),
layers AS (
  SELECT s.*, d.day, d.quantity, coalesce(sum(d.quantity) OVER (PARTITION BY s.sku, s.label ORDER BY d.day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
  FROM stock s LEFT JOIN supply d ON d.sku = s.sku AND d.label = s.label
),
used AS (SELECT *, CASE WHEN day IS NOT NULL AND newer < units THEN least(quantity, units - newer) END AS used FROM layers)
SELECT sku, label AS size, units, CAST(coalesce(sum(used), 0) AS BIGINT) AS covered_units,
       min(day) FILTER (WHERE used > 0) AS oldest_date,
       CAST(sum(used * (DATE '$as_of' - day)) AS DOUBLE) / sum(used) AS avg_age_days
FROM used GROUP BY sku, label, units
"""


def match_label(size: Column) -> Column:
    """The size label by which stock, supply and orders are matched: ``405`` reads ``40.5``, NULL reads ``''``."""
    return F.coalesce(half_size_label(size), F.lit(""))


def _stock(inventory: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """Units in the latest snapshot per key."""
    sizes = available_stock(inventory, products, variants)
    return sizes.groupBy("sku", match_label(F.col("size")).alias("label")).agg(F.sum("available_count").alias("units"))


def running_total(rows: DataFrame, value: str, keys: list[str], order: list[str], block: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and including each row, per ``keys`` in ascending ``order``.

    ``block`` cuts a key's rows into consecutive blocks: the first column of
    ``order``, or a function of it that grows with it.  Each block is summed
    in a task of its own; a second window sees one row per block.
    """
    totals = rows.groupBy(*keys, F.col(block).alias("_b")).agg(F.sum(value).alias("_total"))
    before = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_b")) - F.col("_total")
    earlier = totals.select(*[F.col(k).alias(f"_{k}") for k in keys], "_b", before.alias("_before"))
    same = F.col(block).eqNullSafe(F.col("_b"))
    for k in keys:
        same = same & (F.col(k) == F.col(f"_{k}"))
    inside = F.sum(value).over(Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    summed = rows.withColumn("_inside", inside).join(earlier, same)
    return summed.withColumn(out, F.col("_inside") + F.col("_before")).drop("_inside", "_before", "_b", *[f"_{k}" for k in keys])


def open_order_promise_dates(
    open_orders: DataFrame,
    inventory: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    details: DataFrame,
    as_of: dt.date | str | None = None,
    open_since: dt.date | str = DEFAULT_OPEN_SINCE,
) -> DataFrame:
    """A promised date for each open order line: older orders first, from stock and then from confirmed deliveries.

    ``source`` is ``stock`` (available on ``as_of``), ``inbound`` (available
    with the delivery of ``promise_date``) or ``none``.  Every row gets its
    own answer, repeated ones too.  Missing and negative quantities ask for
    nothing.
    """
    day = as_date(as_of)
    sku = F.col("product_sku")
    counted = open_orders.where(sku.isNotNull() & (F.col("order_date") >= F.lit(as_date(open_since))))
    wanted = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))
    demand = counted.select(
        "order_id", "product_sku", "order_date", "quantity",
        sku_base(sku).alias("sku"), match_label(sku_size_code(sku)).alias("label"), wanted.cast("long").alias("wanted"),
    )
    needs = running_total(demand, "wanted", KEY, ["order_date", "order_id", "product_sku", "quantity"], "order_date", "need")

    stock = _stock(inventory, products, variants).select(*KEY, F.greatest("units", F.lit(0)).alias("units"), F.lit(None).cast("date").alias("day"))
    arriving = confirmed_lines(details, day).select(
        F.col("base_sku").alias("sku"), match_label(F.col("size")).alias("label"),
        F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).alias("units"), F.col("delivery").alias("day"),
    )
    # One row per key and date: what is there from then on, and how much there was before.
    days = stock.unionByName(arriving).groupBy(*KEY, "day").agg(F.sum("units").alias("units"))
    until = F.sum("units").over(Window.partitionBy(*KEY).orderBy("day"))
    supply = days.withColumn("until", until).where("units > 0").groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("until", "day"))).alias("steps"))
    # A key has one step per delivery date, so the list is bounded by the calendar.
    served = needs.join(supply, KEY, "left")
    step = F.get(F.filter("steps", lambda s: s["until"] >= F.col("need")), F.lit(0))
    from_stock = (F.col("need") == 0) | (step.isNotNull() & step["day"].isNull())
    return served.select(
        "order_id", "product_sku", "order_date", "quantity",
        F.when(from_stock, "stock").when(step.isNotNull(), "inbound").otherwise("none").alias("source"),
        F.when(from_stock, F.lit(day)).otherwise(step["day"]).alias("promise_date"),
    )


def stock_age(
    inventory: DataFrame, products: DataFrame, variants: DataFrame, details: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """How old the stock on hand is per size, taking it to be the units delivered last.

    Deliveries are used up from the newest on until they cover the stock; the
    last one may be used in part.  ``covered_units`` is less than ``units``
    where fewer units were ever delivered.
    """
    day = as_date(as_of)
    stock = _stock(inventory, products, variants).where((F.col("units") > 0) & F.col("sku").isNotNull())
    text = F.col("confirmed_delivery_date")
    past = details.where((text < F.lit(day.isoformat())) & (F.col("quantity") > 0)).withColumn("day", iso_date(text))
    lines = past.where(F.col("day") < F.lit(day)).dropDuplicates(["id"])
    deliveries = lines.groupBy(F.col("base_sku").alias("sku"), match_label(F.col("size")).alias("label"), "day").agg(F.sum("quantity").alias("quantity"))
    # The window holds one row per delivery date of a size.
    newer = F.sum("quantity").over(Window.partitionBy(*KEY).orderBy(F.desc("day"))) - F.col("quantity")
    layers = stock.join(deliveries.withColumn("newer", newer), KEY, "left")
    used = F.when(F.col("newer") < F.col("units"), F.least("quantity", F.col("units") - F.col("newer")))
    ages = layers.withColumn("used", used).groupBy(*KEY, "units").agg(
        F.coalesce(F.sum("used"), F.lit(0)).alias("covered_units"),
        F.min(F.when(F.col("used") > 0, F.col("day"))).alias("oldest_date"),
        F.sum(F.col("used") * F.datediff(F.lit(day), "day")).alias("total"),
    )
    return ages.select(
        "sku", F.col("label").alias("size"), "units", "covered_units", "oldest_date",
        F.when(F.col("covered_units") > 0, F.col("total") / F.col("covered_units")).alias("avg_age_days"),
    )
