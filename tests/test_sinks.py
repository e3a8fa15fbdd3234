"""Writers: JSON Lines round trip, versioned tables and order-independent upserts."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import purchase_orders as PO
from shelfwise.operators.upserts import merge_latest_orders, upsert_latest_orders
from shelfwise.sources import sinks
from shelfwise.sources.schemas import PURCHASE_ORDERS
from shelfwise.sources.tables import read_table
from tests import edge_data as E


def _rows(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


def test_json_lines_round_trip_keeps_nulls_and_nesting(spark, scratch):
    cleaned = PO.pos_with_valid_items(E.purchase_orders(spark))
    path = os.path.join(scratch, "orders_json")
    sinks.write_json_lines(cleaned, path)
    back = spark.read.schema(cleaned.schema).json(path)
    assert _rows(back) == _rows(cleaned)
    text = [json.loads(line) for f in os.listdir(path) if f.endswith(".json")
            for line in open(os.path.join(path, f))]
    order6 = next(o for o in text if o["id"] == 6)
    assert order6["delivery_date"] is None and "delivery_date" in order6
    assert order6["items"] == [{"product_id": 106, "sku": "BOOT00002", "size": "42", "quantity": 3}]


def test_json_column_writes_instants_in_utc(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2025, 6, 1, 8, 30, 0, 123456, tzinfo=dt.timezone.utc), None)],
        "id bigint, updated_at timestamp, supplier string",
    )
    doc = json.loads(sinks.json_column(df).first()["json"])
    assert doc == {"id": 1, "updated_at": "2025-06-01T08:30:00.123456Z", "supplier": None}


def test_versioned_table_reads_newest_committed_version(spark, scratch):
    root = os.path.join(scratch, "table")
    assert sinks.read_current(spark, root) is None
    sinks.write_versioned(spark.createDataFrame([(1,)], "x int"), root)
    sinks.write_versioned(spark.createDataFrame([(2,), (3,)], "x int"), root)
    # A run that wrote data but never committed is invisible to readers.
    spark.createDataFrame([(9,)], "x int").write.parquet(os.path.join(root, "_versions", "99999999T-failed"))
    assert sorted(r.x for r in sinks.read_current(spark, root).collect()) == [2, 3]


def _orders(spark, test_data_dir):
    return read_table(spark, os.path.join(test_data_dir, "odd"), "purchase_orders")


def test_upsert_is_order_independent_and_idempotent(spark, scratch, test_data_dir):
    orders = _orders(spark, test_data_dir)
    expected = _rows(PO.purchase_orders_latest(orders))
    parts = orders.randomSplit([1.0, 1.0, 1.0], seed=7)
    for name, batches in {"forward": parts, "backward": parts[::-1], "replayed": [parts[1], parts[0], parts[1], parts[2], parts[0]]}.items():
        root = os.path.join(scratch, name)
        for b in batches:
            upsert_latest_orders(b, root)
        assert _rows(sinks.read_current(spark, root, PURCHASE_ORDERS)) == expected, name


def test_older_version_never_replaces_newer(spark):
    old = E.purchase_orders(spark).where("id = 1").withColumn("updated_at", F.lit(dt.datetime(2025, 1, 1)))
    new = old.withColumn("status", F.lit("confirmed")).withColumn("updated_at", F.lit(dt.datetime(2025, 2, 1)))
    current = merge_latest_orders(None, new)
    after = merge_latest_orders(current, old)
    assert [r.status for r in after.collect()] == ["confirmed"]


def test_overwriting_partitions_leaves_the_others(spark, scratch):
    root = os.path.join(scratch, "parts")
    schema = T.StructType.fromDDL("v bigint, k string, epoch bigint")
    assert sinks.read_partitions(spark, root, schema).collect() == []
    for rows in [[(1, "a", 0), (2, "b", 0)], [(3, "a", 1)], [(4, "a", 1), (5, "a", 1)]]:
        sinks.overwrite_partitions(spark.createDataFrame(rows, schema), root, ["k", "epoch"])
    assert sorted(tuple(r) for r in sinks.read_partitions(spark, root, schema).collect()) == [(1, "a", 0), (2, "b", 0), (4, "a", 1), (5, "a", 1)]


def test_upcoming_lines_export_is_sorted_and_keeps_nulls(spark, scratch):
    from shelfwise.plans import jobs

    folder = os.path.join(scratch, "tables")
    E.purchase_orders(spark).withColumn("supplier", F.lit(None).cast("string")).withColumn(
        "updated_at", F.lit(dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc))
    ).select("id", "delivery_date", "items", "status", "supplier", "updated_at").write.parquet(
        os.path.join(folder, "purchase_orders.parquet")
    )
    out = os.path.join(scratch, "export")
    jobs.upcoming_po_lines(spark, folder, E.AS_OF, out_dir=out)
    files = sorted(f for f in os.listdir(out) if f.endswith(".json"))
    docs = [json.loads(line) for f in files for line in open(os.path.join(out, f))]
    keys = [(d["delivery_date"], d["id"]) for d in docs]
    assert keys == sorted(keys) and len(docs) == 6
    assert docs[0] == {"id": 1, "delivery_date": "2025-06-15", "product_id": 0, "sku": "FREIGHT", "size": None,
                       "quantity": 1}
