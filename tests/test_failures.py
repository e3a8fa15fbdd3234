"""Reports fail loudly: unreadable input, empty and unknown SKUs."""

import datetime as dt
import os
import shutil

import pytest

from shelfwise.plans import jobs

AS_OF = dt.date(2025, 6, 15)


def test_unreadable_input_fails_instead_of_returning_partial_rows(spark, scratch, test_data_dir):
    folder = os.path.join(scratch, "tables")
    target = os.path.join(folder, "purchase_orders.parquet")
    os.makedirs(target)
    shutil.copy(os.path.join(test_data_dir, "sf0.001", "purchase_orders.parquet"), os.path.join(target, "part-0.parquet"))
    # A deliberately corrupted file, made up for the test.
    with open(os.path.join(target, "part-1.parquet"), "wb") as f:
        f.write(b"PAR1 this is not a parquet file PAR1")
    with pytest.raises(Exception):
        jobs.upcoming_po_lines(spark, folder, AS_OF, out_dir=os.path.join(scratch, "out")).collect()


def test_single_sku_not_found_and_empty_request(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    with pytest.raises(ValueError):
        jobs.sku_size_metrics(spark, "/nonexistent/folder", sku_id="")
    with pytest.raises(jobs.SkuNotFoundError):
        jobs.fetch_sku_size_metrics(spark, folder, "NOPE00000", as_of=AS_OF)
    best = jobs.best_selling_sku(spark, folder)
    rows = jobs.fetch_sku_size_metrics(spark, folder, best, as_of=AS_OF)
    assert rows and all(r["sku"] == best for r in rows)
