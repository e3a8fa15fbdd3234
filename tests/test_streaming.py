"""Streams: stop, resume from the checkpoint, replay, and still equal the whole-table answer."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.tables import read_table
from shelfwise.sqltext import render
from shelfwise.streaming import jobs as SJ


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.fixture()
def arriving(spark, scratch, test_data_dir):
    """Sales lines of the odd tables split into three files in arrival (``synced_at``) order.

    The last file also repeats some lines of the first one, as a late copy would.
    """
    odd = os.path.join(test_data_dir, "odd")
    src = os.path.join(scratch, "src")
    lines = read_table(spark, odd, "order_items")
    arrival = lines.withColumn("_at", F.unix_micros("synced_at"))
    cuts = arrival.approxQuantile("_at", [0.4, 0.7], 0.0)
    at = F.col("_at")
    parts = [
        arrival.where(at <= cuts[0]),
        arrival.where((at > cuts[0]) & (at <= cuts[1])),
        arrival.where(at > cuts[1]).unionByName(arrival.where(at <= cuts[0]).limit(50)),
    ]
    parts = [p.drop("_at").orderBy("synced_at") for p in parts]
    read_table(spark, odd, "variants").write.parquet(os.path.join(src, "variants.parquet"))
    files = []
    for i, part in enumerate(parts):
        staged = os.path.join(scratch, f"part{i}")
        part.coalesce(1).write.parquet(staged)
        files.append(next(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet")))
    target = os.path.join(src, "order_items.parquet")
    os.makedirs(target)

    def release(i):
        os.link(files[i], os.path.join(target, f"part-{i}.parquet"))

    return src, release, lines


def _duck(src):
    con = duckdb.connect()
    for t in ["order_items", "variants"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet/*.parquet')")
    return con


def test_monthly_sales_stream_resumes_without_double_counting(spark, scratch, arriving):
    src, release, _ = arriving
    root = os.path.join(scratch, "monthly")
    release(0)
    SJ.monthly_sales_stream(spark, src, root=root, max_files=1)
    release(1)
    release(2)
    SJ.monthly_sales_stream(spark, src, root=root, max_files=1)
    final = SJ.monthly_sales_stream(spark, src, root=root, max_files=1)
    want = _duck(src).execute(render(SJ.MONTHLY_SALES_STREAM_SQL)).fetchall()
    assert _rows(final) == sorted(repr(tuple(r)) for r in want)


def test_dedup_stream_holds_each_line_once(spark, scratch, arriving):
    src, release, lines = arriving
    root = os.path.join(scratch, "dedup")
    release(0)
    SJ.order_items_dedup_stream(spark, src, root=root, max_files=1)
    release(1)
    release(2)
    final = SJ.order_items_dedup_stream(spark, src, root=root, max_files=1)
    assert final.count() == final.select("id").distinct().count()
    assert _rows(final) == _rows(lines.distinct())


def test_sync_lag_stream_matches_batch(spark, scratch, arriving):
    src, release, _ = arriving
    for i in range(3):
        release(i)
    final = SJ.sync_lag_monitor_stream(spark, src, root=os.path.join(scratch, "lag"), max_files=1)
    want = _duck(src).execute(SJ.SYNC_LAG_MONITOR_SQL).fetchall()
    assert _rows(final) == sorted(repr(tuple(r)) for r in want)


@pytest.mark.parametrize("order", [(2, 0, 1), (1, 2, 0)])
def test_files_out_of_order_lose_no_line(spark, scratch, arriving, order):
    src, release, lines = arriving
    root = os.path.join(scratch, "late")
    for i in order:
        release(i)
        SJ.order_items_dedup_stream(spark, src, root=root + "-lines")
        final = SJ.monthly_sales_stream(spark, src, root=root)
    assert _rows(SJ.order_items_dedup_stream(spark, src, root=root + "-lines")) == _rows(lines.distinct())
    want = _duck(src).execute(render(SJ.MONTHLY_SALES_STREAM_SQL)).fetchall()
    assert _rows(final) == sorted(repr(tuple(r)) for r in want)


def _arrive(spark, scratch, table, name, rows, schema):
    """Put one more file into a table's folder, as a loader would."""
    staged, target = os.path.join(scratch, f"staged-{name}"), os.path.join(scratch, "src", f"{table}.parquet")
    os.makedirs(target, exist_ok=True)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    file = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.link(os.path.join(staged, file), os.path.join(target, f"{name}.parquet"))


def test_lines_and_fulfilments_meet_in_any_order(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "fulfilment")

    def at(day):
        return dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)

    def line(i, day):
        return (i, 100 + i, None, -1, at(day), at(day))

    def table():
        return {r.id: (r.item_quantity, r.warehouse, r.shipped_at is not None) for r in SJ.line_fulfilment_stream(spark, src, root).collect()}

    # Made-up arrivals: line 1 before its fulfilment, line 2 after it, line 3 never ships, 9 has no line.
    _arrive(spark, scratch, "order_items", "a", [line(1, 1), line(3, 1), line(1, 1)], SCHEMAS["order_items"])
    _arrive(spark, scratch, "fulfilments", "b", [(2, "North", at(3)), (9, "North", at(3))], SCHEMAS["fulfilments"])
    assert table() == {1: (-1, None, False), 3: (-1, None, False)}
    _arrive(spark, scratch, "order_items", "c", [line(2, 2), line(3, 1)], SCHEMAS["order_items"])
    _arrive(spark, scratch, "fulfilments", "d", [(1, None, at(9)), (2, "North", at(3))], SCHEMAS["fulfilments"])
    complete = {1: (-1, None, True), 2: (-1, "North", True), 3: (-1, None, False)}
    assert table() == complete
    assert table() == complete


def test_a_replayed_batch_changes_nothing(spark, scratch, arriving):
    """Losing a checkpoint's last commit makes the next run repeat that batch."""
    src, release, _ = arriving
    root = os.path.join(scratch, "replay")
    for i in range(3):
        release(i)
    first = _rows(SJ.monthly_sales_stream(spark, src, root=root, max_files=1))
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert _rows(SJ.monthly_sales_stream(spark, src, root=root, max_files=1)) == first
