"""Shop sales: trailing totals, calendar months and monthly peaks.

A sales line reaches a size through its variant (``variant_id = id``).  The
size of a sale is the SKU suffix of the variant (characters from the tenth
on), while the base SKU is the variant's stored ``base_sku``.  Lines with a
NULL or unknown variant drop out; refunds and corrections are negative
lines and count as they are.

The trailing window starts ``months`` calendar months before the as-of
date (end-of-month clamped) and has no upper bound, so sales dated after
the as-of date count too.  Dates are UTC calendar dates of ``created_at``.

Plan shape: the sales table is filtered in the scan (a timestamp bound),
joined to a broadcast of the narrow variant mapping, and aggregated
partially before the only shuffle, so the shuffle carries one row per
(key, month) per task, whatever the skew of the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import (
    add_months,
    as_date,
    month_name,
    since_utc_day,
    utc_date,
    year_month_text,
)
from shelfwise.functions.sku import sku_size_code
from shelfwise.sources.schemas import MONTHS, SOLD_MONTH_COLUMNS

DEFAULT_MONTHS = 24

_SALES_CTE = """
lines AS (
  SELECT o.*, v.base_sku AS sku, substring(v.sku, 10) AS size,
         CAST(timezone('UTC', o.created_at) AS DATE) AS day
  FROM order_items o JOIN variants v ON o.variant_id = v.id
  WHERE CAST(timezone('UTC', o.created_at) AS DATE) >= DATE '$as_of' - INTERVAL ($months) MONTH
)
"""

TRAILING_SALES_SQL = (
    "WITH "
    + _SALES_CTE
    + """
SELECT sku, size, CAST(sum(item_quantity) AS BIGINT) AS total_sold FROM lines GROUP BY sku, size
"""
)

MONTHLY_SALES_SQL = (
    "WITH "
    + _SALES_CTE
    + """
SELECT sku, size, strftime(day, '%Y%m') AS year_month, strftime(day, '%B') AS month_name,
       CAST(month(day) AS BIGINT) AS month_number, CAST(year(day) AS BIGINT) AS year,
       CAST(sum(item_quantity) AS BIGINT) AS monthly_sold
FROM lines GROUP BY ALL
"""
)

MONTHLY_PEAK_PIVOT_SQL = (
    "WITH "
    + _SALES_CTE
    + """,
m AS (SELECT sku, size, month(day) AS mn, year(day) AS y, sum(item_quantity) AS s FROM lines GROUP BY ALL)
SELECT sku, size,
"""
    + ",\n".join(
        f"  CAST(max(CASE WHEN mn = {i} THEN s ELSE 0 END) AS BIGINT) AS sold_{name}"
        for i, name in enumerate(MONTHS, start=1)
    )
    + "\nFROM m GROUP BY sku, size\n"
)

SALES_DAILY_BY_BASE_SKU_SQL = """
SELECT v.base_sku AS sku, CAST(timezone('UTC', o.created_at) AS DATE) AS day,
       count(*) AS lines, CAST(sum(o.item_quantity) AS BIGINT) AS units,
       count(DISTINCT o.order_id) AS orders
FROM order_items o JOIN variants v ON o.variant_id = v.id
GROUP BY ALL
"""

SALES_ROLLING_28D_SQL = (
    "WITH d AS ("
    + SALES_DAILY_BY_BASE_SKU_SQL
    + """)
SELECT sku, day,
       CAST(sum(units) OVER w AS BIGINT) AS units_28d,
       CAST(sum(lines) OVER w AS BIGINT) AS lines_28d
FROM d
WINDOW w AS (PARTITION BY sku ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
"""
)

YOY_MONTHLY_SALES_SQL = """
WITH m AS (
  SELECT v.base_sku AS sku, CAST(year(timezone('UTC', o.created_at)) AS INTEGER) AS year,
         CAST(month(timezone('UTC', o.created_at)) AS INTEGER) AS month,
         CAST(sum(o.item_quantity) AS BIGINT) AS units
  FROM order_items o JOIN variants v ON o.variant_id = v.id
  GROUP BY ALL
)
SELECT a.sku, a.year, a.month, a.units, b.units AS prev_units,
       CASE WHEN b.units IS NULL OR b.units = 0 THEN NULL ELSE a.units / b.units - 1 END AS growth
FROM m a LEFT JOIN m b
  ON a.sku IS NOT DISTINCT FROM b.sku AND b.year = a.year - 1 AND b.month = a.month
"""

RETURN_RATE_BY_BASE_SKU_SQL = """
WITH s AS (
  SELECT v.base_sku AS sku,
         CAST(coalesce(sum(o.item_quantity) FILTER (WHERE o.item_quantity > 0), 0) AS BIGINT) AS sold_units,
         CAST(coalesce(-sum(o.item_quantity) FILTER (WHERE o.item_quantity < 0), 0) AS BIGINT) AS returned_units
  FROM order_items o JOIN variants v ON o.variant_id = v.id
  GROUP BY ALL
)
SELECT sku, sold_units, returned_units,
       CASE WHEN sold_units = 0 THEN NULL ELSE returned_units / sold_units END AS return_rate
FROM s
"""

PEAK_MONTH_PER_BASE_SKU_SQL = (
    "WITH "
    + _SALES_CTE
    + """,
m AS (SELECT sku, CAST(month(day) AS INTEGER) AS month, CAST(sum(item_quantity) AS BIGINT) AS units
      FROM lines WHERE sku IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY units DESC, month) AS rn,
             sum(units) OVER (PARTITION BY sku) AS total FROM m)
SELECT sku, month AS peak_month, units AS peak_units,
       CASE WHEN total <= 0 THEN NULL ELSE units / total END AS share
FROM r WHERE rn = 1
"""
)

SIZE_CURVE_SHARE_SQL = (
    "WITH "
    + _SALES_CTE
    + """,
l AS (SELECT sku, CASE size WHEN '385' THEN '38.5' WHEN '395' THEN '39.5' WHEN '425' THEN '42.5'
                            WHEN '435' THEN '43.5' ELSE size END AS size_label, item_quantity
      FROM lines WHERE item_quantity > 0 AND sku IS NOT NULL AND size IS NOT NULL),
g AS (SELECT sku, size_label, CAST(sum(item_quantity) AS BIGINT) AS units FROM l GROUP BY ALL)
SELECT sku, size_label, units, units / sum(units) OVER (PARTITION BY sku) AS share FROM g
"""
)

SIZE_CURVE_DRIFT_SQL = """
WITH l AS (
  SELECT v.base_sku AS sku,
         CASE substring(v.sku, 10) WHEN '385' THEN '38.5' WHEN '395' THEN '39.5' WHEN '425' THEN '42.5'
              WHEN '435' THEN '43.5' ELSE substring(v.sku, 10) END AS size_label,
         o.item_quantity AS q,
         CAST(timezone('UTC', o.created_at) AS DATE) >= DATE '$as_of' - INTERVAL 12 MONTH AS recent
  FROM order_items o JOIN variants v ON o.variant_id = v.id
  WHERE CAST(timezone('UTC', o.created_at) AS DATE) >= DATE '$as_of' - INTERVAL 24 MONTH
    AND CAST(timezone('UTC', o.created_at) AS DATE) < DATE '$as_of'
    AND o.item_quantity > 0 AND v.base_sku IS NOT NULL AND substring(v.sku, 10) IS NOT NULL
),
g AS (SELECT sku, size_label, sum(q) FILTER (WHERE NOT recent) AS prior_units,
             sum(q) FILTER (WHERE recent) AS recent_units FROM l GROUP BY ALL),
t AS (SELECT sku, sum(prior_units) AS prior_total, sum(recent_units) AS recent_total FROM g GROUP BY sku)
SELECT g.sku, g.size_label,
       CASE WHEN t.prior_total > 0 THEN coalesce(g.prior_units, 0) / t.prior_total END AS prior_share,
       CASE WHEN t.recent_total > 0 THEN coalesce(g.recent_units, 0) / t.recent_total END AS recent_share,
       CASE WHEN t.prior_total > 0 AND t.recent_total > 0
            THEN coalesce(g.recent_units, 0) / t.recent_total - coalesce(g.prior_units, 0) / t.prior_total END AS drift
FROM g JOIN t ON g.sku = t.sku
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT id, order_id, item_quantity FROM order_items),
o AS (SELECT order_id, count(*) AS line_count, sum(item_quantity) AS units FROM d GROUP BY order_id)
SELECT line_count, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units FROM o GROUP BY line_count
"""

LATE_SALES_RESTATEMENT_SQL = """
WITH d AS (SELECT DISTINCT id, item_quantity, timezone('UTC', created_at) AS c, timezone('UTC', synced_at) AS s
           FROM order_items),
m AS (SELECT *, date_trunc('month', c) + INTERVAL 1 MONTH + INTERVAL ($close_days) DAY AS close FROM d)
SELECT CAST(year(c) AS INTEGER) AS year, CAST(month(c) AS INTEGER) AS month,
       CAST(sum(item_quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(item_quantity) FILTER (WHERE s >= close), 0) AS BIGINT) AS late_units,
       count(*) FILTER (WHERE s >= close) AS late_lines
FROM m GROUP BY ALL
"""


def variant_keys(variants: DataFrame) -> DataFrame:
    """Narrow variant mapping: ``variant_id -> (sku = base SKU, size = SKU suffix)``."""
    return variants.select(
        F.col("id").alias("variant_id"),
        F.col("base_sku").alias("sku"),
        sku_size_code(F.col("sku")).alias("size"),
    )


def window_start(as_of: dt.date | str | None = None, months: int = DEFAULT_MONTHS) -> dt.date:
    """First day of the trailing window: ``as_of`` minus ``months`` calendar months."""
    return add_months(as_date(as_of), -months)


def sales_lines(
    order_items: DataFrame,
    variants: DataFrame,
    since: dt.date | None = None,
    *,
    with_day: bool = True,
) -> DataFrame:
    """Sales lines of known variants with ``sku``, ``size`` and (optionally) their UTC ``day``.

    ``since`` keeps lines whose UTC date is on or after it; the bound is a
    timestamp literal, pushed into the scan.
    """
    facts = order_items
    if since is not None:
        facts = facts.where(since_utc_day(facts, "created_at", since))
    if with_day:
        facts = facts.withColumn("day", utc_date(facts, "created_at"))
    facts = facts.where(F.col("variant_id").isNotNull())
    return facts.join(variant_keys(variants), "variant_id")


def trailing_lines(
    order_items: DataFrame, variants: DataFrame, as_of=None, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Sales lines of known variants inside the trailing window."""
    return sales_lines(order_items, variants, window_start(as_of, months))


def trailing_sales(
    order_items: DataFrame, variants: DataFrame, as_of=None, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Net units per (base SKU, size code) in the trailing window: ``total_sold``."""
    return (
        trailing_lines(order_items, variants, as_of, months)
        .groupBy("sku", "size")
        .agg(F.sum("item_quantity").alias("total_sold"))
    )


def _monthly_sums(lines: DataFrame, recent: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    extra = []
    if recent is not None:
        in_range = (F.col("day") >= F.lit(recent[0])) & (F.col("day") < F.lit(recent[1]))
        extra.append(F.sum(F.when(in_range, F.col("item_quantity"))).alias("recent_units"))
    return lines.groupBy(
        "sku",
        "size",
        F.year("day").cast("long").alias("year"),
        F.month("day").cast("long").alias("month_number"),
    ).agg(F.sum("item_quantity").alias("monthly_sold"), *extra)


def monthly_sales(
    order_items: DataFrame, variants: DataFrame, as_of=None, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Net units per (base SKU, size code, calendar month) in the trailing window.

    Text fields (``year_month``, ``month_name``) are derived after the
    aggregation, once per group instead of once per line.
    """
    sums = _monthly_sums(trailing_lines(order_items, variants, as_of, months))
    return sums.select(
        "sku",
        "size",
        year_month_text(F.col("year"), F.col("month_number")).alias("year_month"),
        month_name(F.col("month_number").cast("int")).alias("month_name"),
        "month_number",
        "year",
        "monthly_sold",
    )


def month_peak_columns(month_col: str = "month_number", value_col: str = "monthly_sold") -> list[Column]:
    """``sold_<month>`` aggregates: the maximum over a key's months of (value if that month else 0).

    A month without sales is 0 as soon as the key has another month, and a
    negative month is masked by that 0; a key with a single month keeps its
    value.  This is deliberately not ``pivot().max()``, which would keep
    negatives.
    """
    return [
        F.max(F.when(F.col(month_col) == i, F.col(value_col)).otherwise(F.lit(0).cast("long"))).alias(name)
        for i, name in enumerate(SOLD_MONTH_COLUMNS, start=1)
    ]


def monthly_peak_pivot(monthly: DataFrame) -> DataFrame:
    """Per (base SKU, size code), twelve ``sold_<month>`` columns: each month's peak across years."""
    return monthly.groupBy("sku", "size").agg(*month_peak_columns())


def profile_of_lines(lines: DataFrame, recent: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Total and monthly peaks per (sku, size) of lines (or daily sums) with ``day`` and ``item_quantity``.

    With ``recent = (start, end)`` the net units of days in ``[start, end)``
    come out of the same aggregation as ``recent_units`` (NULL without lines).
    """
    sums = _monthly_sums(lines, recent)
    extra = [F.sum("recent_units").alias("recent_units")] if recent is not None else []
    return sums.groupBy("sku", "size").agg(
        F.sum("monthly_sold").alias("total_sold"), *month_peak_columns(), *extra
    )


def sales_profile(
    order_items: DataFrame,
    variants: DataFrame,
    as_of=None,
    months: int = DEFAULT_MONTHS,
    recent: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Trailing total and monthly peaks per (base SKU, size code) from one scan of the sales.

    The total is the sum of the monthly sums, so the sales table is read
    and joined once for both measures (and for ``recent_units`` if asked).
    """
    return profile_of_lines(trailing_lines(order_items, variants, as_of, months), recent)


def daily_sales(order_items: DataFrame, variants: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Net units per (base SKU, size code, UTC day): the sales reduced to one row per key and day."""
    return (
        sales_lines(order_items, variants, since)
        .groupBy("sku", "size", "day")
        .agg(F.sum("item_quantity").alias("item_quantity"))
    )


def sales_daily_by_base_sku(order_items: DataFrame, variants: DataFrame) -> DataFrame:
    """Per (base SKU, UTC day): joined lines, net units and distinct shop orders, whole history."""
    return (
        sales_lines(order_items, variants)
        .groupBy("sku", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("item_quantity").alias("units"),
            F.countDistinct("order_id").alias("orders"),
        )
    )


def sales_rolling_28d(daily: DataFrame, days: int = 28) -> DataFrame:
    """Net units and lines over the ``days`` days ending on each (base SKU, day) with sales.

    The window runs over a SKU's sales days only (a calendar bound, not a
    data bound), using a range frame on the day number so that days without
    sales count as zero.
    """
    from pyspark.sql import Window

    w = (
        Window.partitionBy("sku")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "sku",
        "day",
        F.sum("units").over(w).alias("units_28d"),
        F.sum("lines").over(w).alias("lines_28d"),
    )


def yoy_monthly_sales(order_items: DataFrame, variants: DataFrame) -> DataFrame:
    """Monthly net units per base SKU beside the same month a year earlier and the growth ratio.

    The previous year comes from a window over (sku, calendar month), whose
    rows are the few years of history, so the sales are scanned once.
    """
    from pyspark.sql import Window

    monthly = (
        sales_lines(order_items, variants)
        .groupBy("sku", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.sum("item_quantity").alias("units"))
    )
    w = Window.partitionBy("sku", "month").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("units").over(w))
    with_prev = monthly.withColumn("prev_units", prev)
    return with_prev.select(
        "sku",
        "year",
        "month",
        "units",
        "prev_units",
        F.when(F.col("prev_units") != 0, F.col("units") / F.col("prev_units") - 1).alias("growth"),
    )


def return_rate_by_base_sku(order_items: DataFrame, variants: DataFrame) -> DataFrame:
    """Units sold, units returned or corrected (negative lines) and their ratio per base SKU."""
    q = F.col("item_quantity")
    sums = (
        sales_lines(order_items, variants, with_day=False)
        .groupBy("sku")
        .agg(
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0).cast("long")).alias("sold_units"),
            F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0).cast("long")).alias("returned_units"),
        )
    )
    return sums.withColumn(
        "return_rate",
        F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units")),
    )


def peak_month_per_base_sku(
    order_items: DataFrame, variants: DataFrame, as_of=None, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Per base SKU, the calendar month with the most net units in the window (ties: earlier month)."""
    per_month = (
        trailing_lines(order_items, variants, as_of, months)
        .where(F.col("sku").isNotNull())
        .groupBy("sku", F.month("day").alias("month"))
        .agg(F.sum("item_quantity").alias("units"))
    )
    best = per_month.groupBy("sku").agg(
        F.max(F.struct(F.col("units"), (-F.col("month")).alias("neg_month"))).alias("best"),
        F.sum("units").alias("total"),
    )
    return best.select(
        "sku",
        (-F.col("best.neg_month")).alias("peak_month"),
        F.col("best.units").alias("peak_units"),
        F.when(F.col("total") > 0, F.col("best.units") / F.col("total")).alias("share"),
    )


def size_curve_share(
    order_items: DataFrame, variants: DataFrame, as_of=None, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Each display size's share of a base SKU's positive units sold in the trailing window."""
    from pyspark.sql import Window

    from shelfwise.functions.sku import size_label

    units = (
        trailing_lines(order_items, variants, as_of, months)
        .where(
            (F.col("item_quantity") > 0) & F.col("sku").isNotNull() & F.col("size").isNotNull()
        )
        .groupBy("sku", size_label(F.col("size")).alias("size_label"))
        .agg(F.sum("item_quantity").alias("units"))
    )
    return units.withColumn("share", F.col("units") / F.sum("units").over(Window.partitionBy("sku")))


def basket_size_distribution(order_items: DataFrame) -> DataFrame:
    """Number of shop orders (and their units) by count of distinct sales lines.

    Copies of a line share its id, so each (order, line id) counts once.
    Both aggregations run partially before their shuffles, so a very large
    order never lands whole in one task.
    """
    lines = order_items.groupBy("order_id", "id").agg(F.max("item_quantity").alias("item_quantity"))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("item_quantity").alias("units")
    )
    return per_order.groupBy("line_count").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units")
    )


def late_sales_restatement(order_items: DataFrame, close_days: int = 3) -> DataFrame:
    """Per UTC sales month: units, and units and lines that arrived after the month closed.

    A month closes ``close_days`` days after 00:00 UTC on the first day of
    the next month; lines synced at or after that instant restate it.
    """
    from shelfwise.functions.dates import MICROS_PER_DAY

    lines = order_items.dropDuplicates(["id"])
    day = utc_date(lines, "created_at")
    next_month = F.add_months(F.trunc(day, "month"), 1)
    close_micros = (F.unix_date(next_month) + F.lit(close_days)).cast("long") * F.lit(MICROS_PER_DAY)
    synced = F.unix_micros(F.col("synced_at"))
    late = synced >= close_micros
    return lines.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.sum("item_quantity").alias("units"),
        F.coalesce(F.sum(F.when(late, F.col("item_quantity"))), F.lit(0).cast("long")).alias("late_units"),
        F.count(F.when(late, 1)).alias("late_lines"),
    )


def size_curve_drift(order_items: DataFrame, variants: DataFrame, as_of=None) -> DataFrame:
    """Each size label's share of a base SKU's positive units: last twelve months against the twelve before.

    Both periods end before the as-of date.  A share is NULL when the SKU
    sold nothing in that period; ``drift`` (recent minus prior share) is
    NULL unless both periods have sales.  One scan and two aggregations:
    per (SKU, label) with both periods as conditional sums, then the SKU
    totals from a window over those rows (a SKU's labels, never the data).
    """
    from pyspark.sql import Window

    from shelfwise.functions.sku import size_label

    day = as_date(as_of)
    middle = add_months(day, -12)
    lines = (
        sales_lines(order_items, variants, add_months(day, -24))
        .where(
            (F.col("day") < F.lit(day))
            & (F.col("item_quantity") > 0)
            & F.col("sku").isNotNull()
            & F.col("size").isNotNull()
        )
    )
    recent = F.col("day") >= F.lit(middle)
    per_label = lines.groupBy("sku", size_label(F.col("size")).alias("size_label")).agg(
        F.sum(F.when(~recent, F.col("item_quantity"))).alias("prior_units"),
        F.sum(F.when(recent, F.col("item_quantity"))).alias("recent_units"),
    )
    w = Window.partitionBy("sku")
    prior_total = F.sum("prior_units").over(w)
    recent_total = F.sum("recent_units").over(w)
    zero = F.lit(0)
    prior_share = F.when(prior_total > 0, F.coalesce(F.col("prior_units"), zero) / prior_total)
    recent_share = F.when(recent_total > 0, F.coalesce(F.col("recent_units"), zero) / recent_total)
    return per_label.select(
        "sku",
        "size_label",
        prior_share.alias("prior_share"),
        recent_share.alias("recent_share"),
        (recent_share - prior_share).alias("drift"),
    )
