"""Per-size metrics for every as-of date of a range, one stored partition per date.

Only inbound supply and the sales window depend on the as-of date; stock
(always the table-wide latest snapshot) and open orders do not.  The job
therefore reduces the facts once -- sales to one row per (sku, size, day),
confirmed supply to one row per (sku, size, delivery date) -- checkpoints
these small tables to the shared folder, and then builds each date from
them.  Each date overwrites its own partition of one Parquet table, so a
rerun replaces its dates, and a stopped backfill can go on with those that
it missed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.dates import add_months, as_date
from shelfwise.operators.metrics import OUTPUT_COLUMNS, attach_products, combine_sources
from shelfwise.operators.open_orders import DEFAULT_OPEN_SINCE, open_order_counts
from shelfwise.operators.sales import DEFAULT_MONTHS, daily_sales, profile_of_lines
from shelfwise.operators.stock import available_stock
from shelfwise.operators.supply import confirmed_lines
from shelfwise.plans.workspace import shared_dir
from shelfwise.sources.schemas import SKU_SIZES_METRICS
from shelfwise.sources.sinks import overwrite_partitions, read_partitions

BACKFILL_COLUMNS = ["as_of", *OUTPUT_COLUMNS]
_SCHEMA = T.StructType([*(SKU_SIZES_METRICS[c] for c in OUTPUT_COLUMNS), T.StructField("as_of", T.DateType())])


def date_range(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    first, last = as_date(start), as_date(end)
    if last < first:
        raise ValueError("end is before start")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def finished_dates(spark: SparkSession, root: str) -> set[dt.date]:
    """Dates that have a partition in the history table at ``root``."""
    return {r.as_of for r in read_partitions(spark, root, _SCHEMA).select("as_of").distinct().collect()}


class BackfillInputs:
    """The date-independent, reduced inputs of a backfill, checkpointed once."""

    def __init__(self, inventory, products, variants, details, order_items, open_orders,
                 first: dt.date, months: int, open_since):
        shared_dir(inventory.sparkSession)
        self.products = products
        self.months = months
        self.stock = available_stock(inventory, products, variants).checkpoint(eager=True)
        self.opened = (
            open_order_counts(open_orders, open_since)
            .select(F.col("base_sku").alias("sku"), "size", F.col("quantity").alias("open_orders_quantity"))
            .checkpoint(eager=True)
        )
        self.daily = daily_sales(order_items, variants, add_months(first, -months)).checkpoint(eager=True)
        self.supply = (
            confirmed_lines(details, first)
            .groupBy(F.col("base_sku").alias("sku"), "size", "delivery")
            .agg(F.sum("quantity").alias("quantity"))
            .checkpoint(eager=True)
        )

    def metrics_for(self, day: dt.date) -> DataFrame:
        inbound = (
            self.supply.where(F.col("delivery") >= F.lit(day))
            .groupBy("sku", "size")
            .agg(F.sum("quantity").alias("purchased_count"))
        )
        window = self.daily.where(F.col("day") >= F.lit(add_months(day, -self.months)))
        sales = profile_of_lines(window).withColumnRenamed("total_sold", "sold_last_24_months")
        combined = combine_sources([self.stock, inbound, sales, self.opened])
        out = attach_products(combined, self.products).select(*OUTPUT_COLUMNS)
        return out.select(F.lit(day).alias("as_of"), *OUTPUT_COLUMNS)


def run_backfill(
    inventory: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    purchase_order_details: DataFrame,
    order_items: DataFrame,
    open_orders: DataFrame,
    root: str,
    start: dt.date | str,
    end: dt.date | str,
    months: int = DEFAULT_MONTHS,
    open_since=DEFAULT_OPEN_SINCE,
    resume: bool = False,
) -> list[dt.date]:
    """Write the metrics of every date in ``[start, end]`` to the table at ``root``; return the dates computed.

    Every date is recomputed and its partition replaced.  With ``resume``, as
    after a stop, dates that have a partition are left as they are.
    """
    days = date_range(start, end)
    done = finished_dates(inventory.sparkSession, root) if resume else set()
    todo = [d for d in days if d not in done]
    if not todo:
        return []
    inputs = BackfillInputs(inventory, products, variants, purchase_order_details, order_items, open_orders,
                            todo[0], months, open_since)
    for day in todo:
        overwrite_partitions(inputs.metrics_for(day), root, ["as_of"])
    return todo


def read_backfill(spark: SparkSession, root: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The rows of ``[start, end]`` with their ``as_of`` date; a date without a partition raises ``LookupError``."""
    days = date_range(start, end)
    missing = sorted(set(days) - finished_dates(spark, root))
    if missing:
        raise LookupError(f"dates without a partition under {root}: {', '.join(map(str, missing))}")
    return read_partitions(spark, root, _SCHEMA).where(F.col("as_of").between(days[0], days[-1])).select(*BACKFILL_COLUMNS)
