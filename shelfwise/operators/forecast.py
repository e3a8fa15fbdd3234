"""Demand forecast for the month after the as-of date, and anomalous sales days.

Forecast: per (base SKU, size) the recent level -- mean net units of the
last three complete months -- is scaled by a seasonal index learned from
the previous year: last year's target month against last year's three
level months, pooled over the SKU's category so that sparse sizes borrow
the category's seasonality.  Everything is a handful of aggregations over
monthly sums; no model leaves the cluster.

Anomalies: each (base SKU, day) with sales is compared with the same SKU's
previous 28 days (days without sales count as zero); a day whose units lie
more than ``threshold`` standard deviations (at least one unit) from that
mean is flagged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import add_months, as_date
from shelfwise.operators.sales import sales_daily_by_base_sku, sales_lines
from shelfwise.plans.workspace import shared_dir


def _month_index(day: F.Column) -> F.Column:
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def demand_forecast_next_month(
    order_items: DataFrame,
    variants: DataFrame,
    sku_catalog: DataFrame,
    as_of: dt.date | str | None = None,
    level_months: int = 3,
) -> DataFrame:
    """Forecast net units per (base SKU, size code) for the calendar month after ``as_of``."""
    day = as_date(as_of)
    this_month = dt.date(day.year, day.month, 1)
    target = add_months(this_month, 1)
    m0 = day.year * 12 + day.month - 1
    first = add_months(this_month, -(12 + level_months))
    lines = sales_lines(order_items, variants, first).where(F.col("day") < F.lit(this_month))
    monthly = lines.groupBy("sku", "size", _month_index(F.col("day")).alias("m")).agg(
        F.sum("item_quantity").alias("units")
    )
    level_ids = [m0 - i for i in range(1, level_months + 1)]
    base_ids = [m - 12 for m in level_ids]
    last_year_target = m0 + 1 - 12

    cats = (
        sku_catalog.groupBy(F.col("base_sku").alias("_cat_sku")).agg(F.min("category").alias("category"))
    )
    m = F.col("m")
    # One row per (sku, size, category) with the three sums the forecast needs; checkpointed so
    # that the category indices and the per-key levels read it without a second scan of the sales.
    shared_dir(order_items.sparkSession)
    keyed = (
        monthly.join(cats, F.col("sku") == F.col("_cat_sku"), "left")
        .groupBy("sku", "size", "category")
        .agg(
            F.sum(F.when(m.isin(*level_ids), F.col("units"))).alias("_level_sum"),
            F.sum(F.when(m == last_year_target, F.col("units"))).alias("_t"),
            F.sum(F.when(m.isin(*base_ids), F.col("units"))).alias("_b"),
        )
        .checkpoint(eager=True)
    )
    seasonal = keyed.groupBy("category").agg(
        F.sum("_t").alias("_t"), F.sum("_b").alias("_b")
    ).select(
        F.col("category").alias("_category"),
        F.when(
            (F.col("_b") > 0) & (F.col("_t") >= 0), F.col("_t") / (F.col("_b") / F.lit(float(level_months)))
        ).otherwise(F.lit(1.0)).alias("seasonal_index"),
    )
    keys = keyed.select(
        "sku", "size", "category", (F.coalesce("_level_sum", F.lit(0)) / F.lit(float(level_months))).alias("level")
    )
    joined = keys.join(
        seasonal, F.col("category").eqNullSafe(F.col("_category")), "left"
    ).withColumn("seasonal_index", F.coalesce("seasonal_index", F.lit(1.0)))
    return joined.select(
        "sku",
        "size",
        F.lit(target).alias("month"),
        F.greatest(F.lit(0.0), F.col("level") * F.col("seasonal_index")).alias("forecast_units"),
        "level",
        "seasonal_index",
    )


def sales_anomaly_days(
    order_items: DataFrame, variants: DataFrame, as_of: dt.date, threshold: float = 4.0, history_days: int = 28
) -> DataFrame:
    """(base SKU, day) rows whose net units deviate strongly from the SKU's previous ``history_days``.

    A day without sales counts 0 units, up to ``as_of``, so a steady seller
    that stops is noticed.  Sales dated later are left out.
    """
    daily = sales_daily_by_base_sku(order_items, variants).where(F.col("sku").isNotNull())
    return anomalies_of_daily(with_idle_days(daily, as_of, history_days), threshold, history_days)


def with_idle_days(daily: DataFrame, until: dt.date, history_days: int = 28) -> DataFrame:
    """Add rows of 0 units to a (sku, day, units) series for the days without sales, and end it at ``until``.

    Only the first ``history_days`` of a gap are added: later ones have no
    sales before them to deviate from.
    """
    sold = daily.where(F.col("day") <= F.lit(until)).select("sku", "day", "units")
    following = F.lead("day").over(Window.partitionBy("sku").orderBy("day"))
    end = F.least(F.date_add("day", history_days), F.date_sub(following, 1), F.lit(until))
    gaps = sold.select("sku", "day", end.alias("end")).where("end > day")
    idle = gaps.select("sku", F.explode(F.sequence(F.date_add("day", 1), "end")).alias("day"), F.lit(0).cast("long").alias("units"))
    return sold.unionByName(idle)


def anomalies_of_daily(daily: DataFrame, threshold: float = 4.0, history_days: int = 28) -> DataFrame:
    """Flag rows of a (sku, day, units) series against the previous ``history_days`` days."""
    order = F.unix_date("day")
    w = Window.partitionBy("sku").orderBy(order).rangeBetween(-history_days, -1)
    first = Window.partitionBy("sku")
    u = F.col("units").cast("double")
    stats = daily.select(
        "sku",
        "day",
        "units",
        F.coalesce(F.sum(u).over(w), F.lit(0.0)).alias("_s"),
        F.coalesce(F.sum(u * u).over(w), F.lit(0.0)).alias("_ss"),
        F.min(order).over(first).alias("_first"),
    )
    n = float(history_days)
    mean = F.col("_s") / n
    std = F.sqrt(F.greatest(F.col("_ss") / n - mean * mean, F.lit(0.0)))
    scored = stats.select(
        "sku",
        "day",
        "units",
        mean.alias("expected"),
        ((u - mean) / F.greatest(std, F.lit(1.0))).alias("score"),
        (F.unix_date("day") - F.col("_first")).alias("_age"),
    )
    return scored.where((F.col("_age") >= history_days) & (F.abs(F.col("score")) >= threshold)).drop("_age")
