"""Command-line runner, and the current-stock stream with snapshots arriving out of date order."""

import datetime as dt
import os

from shelfwise.__main__ import available_jobs, main
from shelfwise.sources.schemas import INVENTORY
from shelfwise.streaming import jobs as SJ


def test_cli_lists_and_runs_a_job(spark, scratch, test_data_dir, capsys):
    assert {"sku_size_metrics_all", "upcoming_po_lines", "scan_table"} <= set(available_jobs())
    assert main(["--list"]) == 0
    assert "sku_size_metrics_all" in capsys.readouterr().out
    out = os.path.join(scratch, "trailing")
    folder = os.path.join(test_data_dir, "sf0.001")
    assert main(["trailing_sales", folder, "--as-of", "2025-06-15", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["sku", "size", "total_sold"]


def test_current_stock_keeps_the_later_snapshot(spark, scratch):
    src = os.path.join(scratch, "src")
    target = os.path.join(src, "inventory.parquet")
    os.makedirs(target)

    def arrive(name, rows):
        staged = os.path.join(scratch, name)
        spark.createDataFrame(rows, INVENTORY).coalesce(1).write.parquet(staged)
        f = next(x for x in os.listdir(staged) if x.endswith(".parquet"))
        os.link(os.path.join(staged, f), os.path.join(target, f"{name}.parquet"))

    d1, d2 = dt.date(2025, 6, 13), dt.date(2025, 6, 14)
    # Made-up snapshots: product 1 reports its later date first, then a stale earlier one.
    arrive("a", [(1, "A", d2, 5), (1, "A", d2, 5), (1, "A", d2, 3), (2, "B", d1, None), (3, None, d2, 9)])
    root = os.path.join(scratch, "stock")
    SJ.inventory_current_stock_stream(spark, src, root=root, max_files=1)
    arrive("b", [(1, "A", d1, 100), (2, "B", d2, 4), (2, "B", d2, None)])
    final = SJ.inventory_current_stock_stream(spark, src, root=root, max_files=1)
    got = sorted(tuple(r) for r in final.collect())
    assert got == [(1, "A", d2, 8), (2, "B", d2, 4)]
