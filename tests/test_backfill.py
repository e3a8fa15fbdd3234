"""History backfill: dates equal the single-date report, a stopped run can be resumed, any other replaces its dates."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import backfill
from shelfwise.operators.backfill import read_backfill, run_backfill
from shelfwise.operators.metrics import sku_size_metrics_all
from shelfwise.sources.tables import Tables


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_backfill_resumes_a_stopped_run_and_replaces_after_a_finished_one(spark, scratch, test_data_dir, monkeypatch):
    t = Tables(spark, os.path.join(test_data_dir, "odd"))
    args = [t.inventory, t.products, t.variants, t.purchase_order_details, t.order_items, t.open_orders]
    root = os.path.join(scratch, "history")
    start, end = dt.date(2025, 6, 14), dt.date(2025, 6, 15)
    write = backfill.overwrite_partitions

    def stop_at_end(df, path, partition_by):
        if os.path.isdir(os.path.join(path, f"as_of={start}")):
            raise RuntimeError("stopped")
        write(df, path, partition_by)

    monkeypatch.setattr(backfill, "overwrite_partitions", stop_at_end)
    with pytest.raises(RuntimeError):
        run_backfill(*args, root=root, start=start, end=end)
    with pytest.raises(LookupError, match="2025-06-15"):
        read_backfill(spark, root, start, end)
    monkeypatch.setattr(backfill, "overwrite_partitions", write)
    assert run_backfill(*args, root=root, start=start, end=end, resume=True) == [end]
    table = read_backfill(spark, root, start, end)
    for day in [start, end]:
        assert _rows(table.where(F.col("as_of") == day).drop("as_of")) == _rows(sku_size_metrics_all(*args, as_of=day))
    # Without resuming, a run reads its input anew.
    args[5] = t.open_orders.unionByName(t.open_orders)
    opened = F.sum("open_orders_quantity")
    before = read_backfill(spark, root, end, end).agg(opened).first()[0]
    assert run_backfill(*args, root=root, start=start, end=end) == [start, end]
    assert read_backfill(spark, root, end, end).agg(opened).first()[0] == 2 * before
