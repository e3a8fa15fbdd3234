"""Plan shape: pushed-down filters, broadcast catalogue joins, one scan per fact table, no Python."""

import contextlib
import datetime as dt
import io
import os
import re

from shelfwise.plans import jobs

AS_OF = dt.date(2025, 6, 15)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _folder(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


def test_metrics_plan_is_jvm_only_and_scans_sales_once(spark, test_data_dir):
    plan = _plan(jobs.sku_size_metrics_all_frame(spark, _folder(test_data_dir), AS_OF))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("order_items.parquet]") == 1
    assert "BroadcastHashJoin" in plan


def test_trailing_window_reaches_the_scan(spark, test_data_dir):
    plan = _plan(jobs.trailing_sales(spark, _folder(test_data_dir), AS_OF))
    assert "GreaterThanOrEqual(created_at,2023-06-15" in plan
    assert "ReadSchema: struct<variant_id:bigint,item_quantity:bigint,created_at:timestamp>" in plan


def test_single_sku_filters_reach_the_scans(spark, test_data_dir):
    plan = _plan(jobs.sku_size_metrics(spark, _folder(test_data_dir), "SNK100011", AS_OF))
    assert "EqualTo(base_sku,SNK100011)" in plan
    assert "StringStartsWith(product_sku,SNK100011)" in plan


def test_cleaning_purchase_orders_needs_no_shuffle(spark, test_data_dir):
    from shelfwise.operators.purchase_orders import pos_with_valid_items
    from shelfwise.sources.tables import read_table

    plan = _plan(pos_with_valid_items(read_table(spark, _folder(test_data_dir), "purchase_orders")))
    assert "Exchange" not in plan


def test_upcoming_lines_prune_to_used_fields(spark, test_data_dir):
    from shelfwise.operators.purchase_orders import upcoming_po_lines
    from shelfwise.sources.tables import read_table

    plan = _plan(upcoming_po_lines(read_table(spark, _folder(test_data_dir), "purchase_orders"), AS_OF))
    assert "GreaterThanOrEqual(delivery_date,2025-06-15)" in plan
    assert "supplier" not in plan.split("ReadSchema:")[1].split("\n")[0]


WINDOWED_JOBS = [
    lambda s, d: jobs.sales_rolling_28d(s, d),
    lambda s, d: jobs.inventory_daily_change(s, d),
    lambda s, d: jobs.po_status_durations(s, d),
    lambda s, d: jobs.yoy_monthly_sales(s, d),
    lambda s, d: jobs.top_selling_skus_per_category(s, d, AS_OF),
    lambda s, d: jobs.size_curve_share(s, d, AS_OF),
    lambda s, d: jobs.category_seasonality(s, d, AS_OF),
    lambda s, d: jobs.sales_anomaly_days(s, d, AS_OF),
]


def test_windows_never_gather_a_table_into_one_task(spark, test_data_dir):
    for build in WINDOWED_JOBS:
        plan = _plan(build(spark, _folder(test_data_dir)))
        assert "Window" in plan
        # Only a table's latest day, one row from each task, may meet in one task.
        gathered = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: SinglePartition", plan)
        assert all(re.fullmatch(r"max#\d+", columns) for columns in gathered)
        assert len(gathered) == plan.count("SinglePartition")


def test_running_total_windows_are_partitioned_by_bucket(spark, test_data_dir):
    plan = _plan(jobs.abc_sales_classification(spark, _folder(test_data_dir), AS_OF))
    assert "hashpartitioning(_bucket" in plan
