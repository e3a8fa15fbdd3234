"""Incremental jobs on Structured Streaming.

Sources are the same Parquet tables read as file streams (new files are
new data; ``max_files`` bounds a micro-batch).  Every job keeps a
checkpoint under the shared folder and resumes from it after a stop.  Jobs
run with an ``availableNow`` trigger: they process what has arrived and
stop; a scheduler reruns them.

Sales lines count once per id, however late or out of order they arrive:
Spark's state keeps the ids seen so far, without a time limit.  At scale,
hold it in the RocksDB state store.

Results are plain partitioned Parquet.  A micro-batch writes its changes to
``updates``, a partition of its own, and then rebuilds the partitions of
``table`` that they touch.  Both steps overwrite whole partitions, so a batch
that is replayed after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.dates import MICROS_PER_DAY, utc_date
from shelfwise.functions.sku import sku_base, sku_size_code
from shelfwise.operators.open_orders import DEFAULT_OPEN_SINCE
from shelfwise.operators.sales import variant_keys
from shelfwise.plans.workspace import table_dir
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.sinks import overwrite_partitions, read_partitions
from shelfwise.sources.tables import read_table, table_path


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` under ``base_dir`` as a file stream with its declared schema.

    The path is written as a pattern that only the table itself matches, so
    that a table stored as one file or as a folder of files is read the same
    way.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(base_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_lines(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Sales lines as a stream that holds each id once."""
    return read_stream(spark, base_dir, "order_items", max_files).dropDuplicates(["id"])


def month_of(day: Column) -> Column:
    """``YYYY-MM`` of a date, ``none`` for NULL."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


def _locations(spark: SparkSession, name: str, base_dir: str, root: str | None):
    root = root or table_dir(spark, "streams", name, base_dir)
    return root, f"{root}/_checkpoint"


def _run(query_df: DataFrame, checkpoint: str, on_batch, output_mode: str = "append") -> None:
    """Run a streaming query over all available input, resuming from ``checkpoint``, and wait for it."""
    q = (
        query_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _append(stream: DataFrame, root: str, checkpoint: str, part: Column) -> DataFrame:
    """Add the stream's rows to a table, each batch as partitions of its own; return the table."""
    schema = T.StructType([*stream.schema, T.StructField("part", T.StringType()), T.StructField("epoch", T.LongType())])

    def add(batch: DataFrame, epoch_id: int) -> None:
        overwrite_partitions(batch.withColumns({"part": part, "epoch": F.lit(epoch_id)}), f"{root}/table", ["part", "epoch"])

    _run(stream, checkpoint, add)
    return read_partitions(stream.sparkSession, f"{root}/table", schema).drop("part", "epoch")


def _maintain(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    changes: Callable[[DataFrame], DataFrame],
    fold: Callable[[DataFrame], DataFrame],
    part: Column,
    output_mode: str = "append",
) -> DataFrame:
    """Keep a table up to date with a stream; return the table.

    ``changes`` turns a batch into rows that ``fold`` puts together over all
    batches (their number is in the column ``epoch``).  ``part`` is the
    partition of such a row; rows that ``fold`` combines must share it.
    """
    spark = stream.sparkSession
    columns = changes(spark.createDataFrame([], stream.schema)).schema
    stored = T.StructType([*columns, T.StructField("part", T.StringType()), T.StructField("epoch", T.LongType())])

    def apply(batch: DataFrame, epoch_id: int) -> None:
        overwrite_partitions(changes(batch).withColumns({"part": part, "epoch": F.lit(epoch_id)}), f"{root}/updates", ["part", "epoch"])
        updates = read_partitions(spark, f"{root}/updates", stored)
        touched = [r.part for r in updates.where(F.col("epoch") == epoch_id).select("part").distinct().collect()]
        current = fold(updates.where(F.col("part").isin(touched)))
        overwrite_partitions(current.withColumn("part", part), f"{root}/table", ["part"])

    _run(stream, checkpoint, apply, output_mode)
    result = fold(spark.createDataFrame([], stored)).schema
    return read_partitions(spark, f"{root}/table", T.StructType([*result, T.StructField("part", T.StringType())])).drop("part")


# ---------------------------------------------------------------- sales lines


def order_items_dedup_stream(
    spark: SparkSession, base_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Ingest sales lines into a table holding each line id exactly once; return the table.

    The table is partitioned by the UTC month of ``created_at``.
    """
    root, checkpoint = _locations(spark, "sales_lines", base_dir, root)
    lines = read_lines(spark, base_dir, max_files)
    return _append(lines, root, checkpoint, month_of(utc_date(lines, "created_at")))


def line_fulfilment_stream(
    spark: SparkSession, base_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """All sales lines with their shipping warehouse and time, joined from two streams; return the table.

    A line is in the table once it has arrived, and is completed when its
    fulfilment does.  Either may come first, however much later the other
    follows: the state holds what is known of every line id.  Copies of a row
    change nothing.
    """
    lines = read_stream(spark, base_dir, "order_items", max_files)
    shipments = read_stream(spark, base_dir, "fulfilments", max_files).withColumnRenamed("order_item_id", "id")
    line, shipment = ["order_id", "variant_id", "item_quantity", "created_at"], ["warehouse", "shipped_at"]
    arrivals = lines.select("id", *line).unionByName(shipments, allowMissingColumns=True)
    # Copies are equal, so the greatest value is the value.
    known = arrivals.groupBy("id").agg(*[F.max(c).alias(c) for c in line + shipment])

    def fold(rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*line, *shipment), "epoch").alias("newest")
        return rows.groupBy("id").agg(newest).select("id", "newest.*")

    root, checkpoint = _locations(spark, "line_fulfilment", base_dir, root)
    month = month_of(utc_date(lines, "created_at"))
    return _maintain(known, root, checkpoint, lambda rows: rows.where("created_at is not null"), fold, month, "update")


# ---------------------------------------------------------------- totals of sales lines


def monthly_sales_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Net units per (base SKU, size code, UTC year, month), kept up to date as lines arrive.

    No date window applies: a late line updates its own month.
    """
    variants = variant_keys(read_table(spark, base_dir, "variants"))
    keys = ["sku", "size", "year", "month"]

    def changes(lines: DataFrame) -> DataFrame:
        dated = lines.withColumn("_day", utc_date(lines, "created_at")).join(variants, "variant_id")
        parts = dated.withColumns({"year": F.year("_day"), "month": F.month("_day")})
        return parts.groupBy(*keys).agg(F.sum("item_quantity").alias("units"))

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("units").alias("units"))

    root, checkpoint = _locations(spark, "monthly_totals", base_dir, root)
    part = F.coalesce(F.col("year").cast("string"), F.lit("none"))
    return _maintain(read_lines(spark, base_dir, max_files), root, checkpoint, changes, fold, part)


def hourly_sales_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Lines and net units per (base SKU, UTC hour of ``created_at``); late lines update their hour."""
    variants = variant_keys(read_table(spark, base_dir, "variants"))

    def changes(lines: DataFrame) -> DataFrame:
        return (
            lines.join(variants, "variant_id")
            .groupBy("sku", F.window("created_at", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("item_quantity").alias("units"))
        )

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("sku", "window_start").agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))

    root, checkpoint = _locations(spark, "hourly_totals", base_dir, root)
    part = month_of(F.date_from_unix_date(F.floor(F.unix_micros("window_start") / F.lit(MICROS_PER_DAY)).cast("int")))
    return _maintain(read_lines(spark, base_dir, max_files), root, checkpoint, changes, fold, part)


def hourly_sales_watermarked_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                                    lateness: str = "2 hours", max_files: int | None = None) -> DataFrame:
    """Hourly sales per base SKU from windows that close ``lateness`` after their end.

    A window is emitted once, when the event-time watermark passes its end
    plus the lateness bound; lines arriving after that are dropped, which
    keeps the state to the open windows only.
    """
    lines = read_stream(spark, base_dir, "order_items", max_files)
    lines = lines.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["id"])
    variants = variant_keys(read_table(spark, base_dir, "variants"))
    hourly = (
        lines.join(variants, "variant_id")
        .groupBy("sku", F.window("created_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("item_quantity").alias("units"))
        .select("sku", F.col("window.start").alias("window_start"), "lines", "units")
    )
    root, checkpoint = _locations(spark, "hourly_windows", base_dir, root)
    return _append(hourly, root, checkpoint, F.lit("all"))


def sync_lag_monitor_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Per UTC order day: lines, lines synced more than a day late, and the largest lag in seconds."""

    def changes(lines: DataFrame) -> DataFrame:
        lag = F.unix_micros("synced_at") - F.unix_micros("created_at")
        return lines.groupBy(utc_date(lines, "created_at").alias("order_date")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(lag > F.lit(MICROS_PER_DAY), 1)).alias("late_lines"),
            F.max(F.floor(lag / F.lit(1_000_000))).cast("long").alias("max_lag_seconds"),
        )

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_date").agg(
            F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"), F.max("max_lag_seconds").alias("max_lag_seconds")
        )

    root, checkpoint = _locations(spark, "sync_lags", base_dir, root)
    return _maintain(read_lines(spark, base_dir, max_files), root, checkpoint, changes, fold, month_of(F.col("order_date")))


# ---------------------------------------------------------------- open orders and current stock


def open_order_counts_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                             open_since: dt.date = DEFAULT_OPEN_SINCE, max_files: int | None = None) -> DataFrame:
    """Open order line counts per (base SKU, size code) since ``open_since``, every arriving row counted."""
    keys, sku = ["base_sku", "size"], F.col("product_sku")

    def changes(rows: DataFrame) -> DataFrame:
        counted = rows.where(sku.isNotNull() & (F.col("order_date") >= F.lit(open_since)))
        return counted.groupBy(sku_base(sku).alias("base_sku"), sku_size_code(sku).alias("size")).agg(F.count(F.lit(1)).alias("quantity"))

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("quantity").alias("quantity"))

    root, checkpoint = _locations(spark, "open_order_totals", base_dir, root)
    return _maintain(read_stream(spark, base_dir, "open_orders", max_files), root, checkpoint, changes, fold, F.lit("all"))


def _latest_quantities(rows: DataFrame) -> DataFrame:
    """Per (product, warehouse), its latest date and the distinct quantities reported on it."""
    pair = ["product_id", "warehouse"]
    days = rows.groupBy(*pair, "latest_date").agg(F.array_distinct(F.flatten(F.collect_set("quantities"))).alias("quantities"))
    newest = days.groupBy(*pair).agg(F.max(F.struct("latest_date", "quantities")).alias("newest"))
    return newest.select(*pair, "newest.latest_date", "newest.quantities")


def inventory_current_stock_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                                   max_files: int | None = None) -> DataFrame:
    """Current on-hand units per (product, warehouse) from the stream of stock snapshots.

    Each batch adds, per pair, its latest date and the distinct quantities
    seen on it, so identical rows count once and a snapshot arriving out of
    date order never replaces a later one.
    """

    def changes(batch: DataFrame) -> DataFrame:
        quantities = F.array_compact(F.array("quantity")).alias("quantities")
        return _latest_quantities(batch.select("product_id", "warehouse", F.col("date").alias("latest_date"), quantities))

    def fold(rows: DataFrame) -> DataFrame:
        units = F.when(F.size("quantities") > 0, F.aggregate("quantities", F.lit(0).cast("long"), lambda total, x: total + x))
        return _latest_quantities(rows).select("product_id", "warehouse", "latest_date", units.alias("quantity"))

    root, checkpoint = _locations(spark, "current_stock", base_dir, root)
    rows = read_stream(spark, base_dir, "inventory", max_files).where(F.col("warehouse").isNotNull())
    return _maintain(rows, root, checkpoint, changes, fold, F.col("warehouse"))


# ---------------------------------------------------------------- purchase order changes


def purchase_orders_upsert_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                                  max_files: int | None = None) -> DataFrame:
    """Merge the stream of purchase order versions into the current-orders table by id.

    Each batch is merged with the newest-``updated_at`` rule, which ignores
    older versions arriving later and makes replays harmless.
    """
    from shelfwise.operators.upserts import upsert_latest_orders
    from shelfwise.sources import sinks

    root, checkpoint = _locations(spark, "purchase_orders_current", base_dir, root)
    stream = read_stream(spark, base_dir, "purchase_orders", max_files)
    _run(stream, checkpoint, lambda batch, epoch_id: upsert_latest_orders(batch, f"{root}/table"), "append")
    current = sinks.read_current(spark, f"{root}/table", SCHEMAS["purchase_orders"])
    if current is None:
        return spark.createDataFrame([], SCHEMAS["purchase_orders"])
    return current


# ---------------------------------------------------------------- final results as batch SQL
# After all input is processed, each stream's table equals these statements over the whole tables.

_DISTINCT_LINES = "(SELECT DISTINCT * FROM order_items)"

ORDER_ITEMS_DEDUP_SQL = "SELECT DISTINCT * FROM order_items"

MONTHLY_SALES_STREAM_SQL = f"""
SELECT v.base_sku AS sku, substring(v.sku, 10) AS size,
       CAST(year(timezone('UTC', o.created_at)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', o.created_at)) AS INTEGER) AS month,
       CAST(sum(o.item_quantity) AS BIGINT) AS units
FROM {_DISTINCT_LINES} o JOIN variants v ON o.variant_id = v.id
GROUP BY ALL
"""

HOURLY_SALES_STREAM_SQL = f"""
SELECT v.base_sku AS sku, timezone('UTC', date_trunc('hour', timezone('UTC', o.created_at))) AS window_start,
       count(*) AS lines, CAST(sum(o.item_quantity) AS BIGINT) AS units
FROM {_DISTINCT_LINES} o JOIN variants v ON o.variant_id = v.id
GROUP BY ALL
"""

OPEN_ORDER_COUNTS_STREAM_SQL = """
SELECT substring(product_sku, 1, 9) AS base_sku, substring(product_sku, 10) AS size, count(*) AS quantity
FROM open_orders WHERE product_sku IS NOT NULL AND order_date >= DATE '$open_since'
GROUP BY ALL
"""

SYNC_LAG_MONITOR_SQL = f"""
SELECT CAST(timezone('UTC', created_at) AS DATE) AS order_date, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(synced_at) - epoch_us(created_at) > 86400000000) AS late_lines,
       CAST(max(floor((epoch_us(synced_at) - epoch_us(created_at)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM {_DISTINCT_LINES} GROUP BY ALL
"""

INVENTORY_CURRENT_STOCK_SQL = """
WITH d AS (SELECT DISTINCT product_id, warehouse, date, quantity FROM inventory WHERE warehouse IS NOT NULL),
l AS (SELECT product_id, warehouse, max(date) AS latest_date FROM d GROUP BY ALL)
SELECT l.product_id, l.warehouse, l.latest_date, CAST(sum(d.quantity) AS BIGINT) AS quantity
FROM l JOIN d ON d.product_id = l.product_id AND d.warehouse = l.warehouse AND d.date = l.latest_date
GROUP BY ALL
"""

PURCHASE_ORDERS_UPSERT_SQL = """
SELECT DISTINCT ON (id) * FROM purchase_orders ORDER BY id, updated_at DESC
"""

LINE_FULFILMENT_SQL = f"""
SELECT o.id, o.order_id, o.variant_id, o.item_quantity, o.created_at, f.warehouse, f.shipped_at
FROM {_DISTINCT_LINES} o LEFT JOIN (SELECT DISTINCT * FROM fulfilments) f ON f.order_item_id = o.id
"""
