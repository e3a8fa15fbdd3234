"""Checked loads write once, and exports of the stored metrics read nothing else."""

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfwise.operators import quality as Q
from shelfwise.operators.catalog import CATALOG_COLUMNS
from shelfwise.plans import jobs
from shelfwise.sources import sinks

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_checked_inventory_is_stored_once_with_few_files_per_date(spark, tmp_path):
    clean = jobs.inventory_clean(spark, SMALL, out_dir=str(tmp_path))
    everything = sinks.read_current(spark, str(tmp_path))
    distinct = spark.read.parquet(f"{SMALL}/inventory.parquet").select("product_id", "warehouse", "date", "quantity").distinct()
    assert everything.count() == distinct.count()
    assert clean.count() == everything.where("reason is null").count() > 0
    for day in Path(tmp_path, "_versions").glob("*/status=*/date=*"):
        assert len(list(day.glob("*.parquet"))) <= 2


def test_inventory_reasons(spark):
    day = dt.date(2025, 1, 1)
    stock = spark.createDataFrame(
        [(1, "A", day, 5), (1, "A", day, 5), (1, None, day, -1), (1, "B", day, None), (9, "A", day, None)],
        "product_id long, warehouse string, date date, quantity long",
    )
    rows = Q.checked_inventory(stock, spark.createDataFrame([(1,), (1,)], "id long")).collect()
    found = sorted((r.product_id, r.warehouse or "", r.reason or "") for r in rows)
    assert found == [(1, "", ""), (1, "A", ""), (1, "B", "no_quantity"), (9, "A", "unknown_product")]


def test_order_line_reasons(spark):
    lines = spark.createDataFrame([(1, 7), (1, 7), (2, None), (3, 8)], "id long, variant_id long")
    rows = Q.checked_order_items(lines, spark.createDataFrame([(7,), (None,)], "id long")).collect()
    assert sorted((r.id, r.reason or "") for r in rows) == [(1, ""), (2, "no_variant"), (3, "unknown_variant")]


def test_stored_metrics_are_read_and_exported_without_other_tables(spark, tmp_path):
    root = str(tmp_path / "metrics")
    with pytest.raises(LookupError):
        jobs.stored_sku_metrics(spark, "no-such-folder", root)
    built = jobs.sku_metrics_catalog(spark, SMALL, "2025-06-15", table_root=root)
    # The input folder doesn't exist, so any read of a source table would fail.
    export = jobs.export_stored_sku_metrics(spark, "no-such-folder", str(tmp_path / "json"), root)
    assert export.count() == built.count() == jobs.stored_sku_metrics(spark, "no-such-folder", root).count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_metrics_are_returned_as_stored(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    given = pq.read_table(f"{base}/sku_sizes_metrics.parquet")
    found = jobs.stored_sku_metrics(spark, base)
    assert found.columns == CATALOG_COLUMNS and len(found.columns) == 30
    assert sorted(repr(tuple(r)) for r in found.collect()) == sorted(repr(tuple(r[c] for c in CATALOG_COLUMNS)) for r in given.to_pylist())
