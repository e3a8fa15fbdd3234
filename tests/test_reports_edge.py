"""Report rules on the hand-made edge data."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import metrics as M
from shelfwise.operators import purchase_orders as PO
from shelfwise.operators import sales as S
from shelfwise.operators import stock as ST
from tests import edge_data as E


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upcoming_po_lines_order_and_rules(spark):
    out = PO.upcoming_po_lines(E.purchase_orders(spark), E.AS_OF)
    assert out.columns == ["id", "delivery_date", "product_id", "sku", "size", "quantity"]
    rows = [tuple(r) for r in out.collect()]
    # Order 1 and 3 ties on (delivery_date, id) may come in any order within the tie.
    assert rows[:3] == [
        (1, "2025-06-15", 0, "FREIGHT", None, 1),
        (1, "2025-06-15", 101, "SHOE00001", "38", 10),
        (1, "2025-06-15", 102, "SHOE00001", "385", 4),
    ]
    assert rows[3:5] == [(3, "2025-07-01", None, "SAMPLE", None, 2), (3, "2025-07-01", 0, "FREIGHT", None, 1)]
    assert rows[5] == (7, "TBD", 106, "BOOT00002", "42", 5)
    assert len(rows) == 6


def test_pos_with_valid_items(spark):
    out = PO.pos_with_valid_items(E.purchase_orders(spark))
    assert out.columns == ["id", "delivery_date", "status", "items"]
    got = {r.id: (r.delivery_date, r.status, [i.product_id for i in r["items"]]) for r in out.collect()}
    assert got == {
        1: ("2025-06-15", "open", [102, 101]),
        2: ("2025-06-14", "done", [101]),
        6: (None, "draft", [106]),
        7: ("TBD", "draft", [106]),
    }


def test_pos_with_valid_items_is_idempotent(spark):
    once = PO.pos_with_valid_items(E.purchase_orders(spark))
    twice = PO.pos_with_valid_items(once)
    assert _rows(once) == _rows(twice)


def test_metrics_all_matches_hand_worked_rows(spark):
    t = E.tables(spark)
    out = M.sku_size_metrics_all(*E.metric_args(t), as_of=E.AS_OF, open_since=E.OPEN_SINCE)
    assert out.columns == M.OUTPUT_COLUMNS
    assert _rows(out) == sorted(E.EXPECTED_METRICS, key=repr)


def test_single_sku_equals_filtered_catalogue(spark):
    t = E.tables(spark)
    args = E.metric_args(t)
    one = M.sku_size_metrics(*args, "SHOE00001", as_of=E.AS_OF, open_since=E.OPEN_SINCE)
    expected = [r for r in E.EXPECTED_METRICS if r[0] == "SHOE00001"]
    assert _rows(one) == sorted(expected, key=repr)
    assert M.sku_size_metrics(*args, "NOPE00000", as_of=E.AS_OF).count() == 0


def test_single_sku_matches_exactly(spark):
    t = E.tables(spark)
    args = E.metric_args(t)
    for near in ["shoe00001", "SHOE00001 ", "SHOE0000", "SHOE000013"]:
        assert M.sku_size_metrics(*args, near, as_of=E.AS_OF, open_since=E.OPEN_SINCE).count() == 0


def test_empty_sku_id_is_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        M.sku_size_metrics(None, None, None, None, None, None, "")


def test_latest_snapshot_is_table_wide(spark):
    t = E.tables(spark)
    assert ST.latest_inventory_date(t["inventory"]).first()["max_date"].isoformat() == "2025-06-14"
    snap = ST.inventory_latest_snapshot(t["inventory"])
    assert sorted(r.product_id for r in snap.collect()) == [101, 101, 103, 105, 106, 107]


def test_trailing_sales_is_the_sum_of_monthly_sales(spark):
    t = E.tables(spark)
    total = S.trailing_sales(t["order_items"], t["variants"], E.AS_OF)
    monthly = S.monthly_sales(t["order_items"], t["variants"], E.AS_OF)
    summed = monthly.groupBy("sku", "size").agg(F.sum("monthly_sold").alias("total_sold"))
    assert _rows(total) == _rows(summed)


def test_monthly_sales_fields(spark):
    t = E.tables(spark)
    rows = S.monthly_sales(t["order_items"], t["variants"], E.AS_OF).where("size = '38' AND year = 2024").collect()
    assert [(r.year_month, r.month_name, r.month_number, r.monthly_sold) for r in rows] == [
        ("202401", "January", 1, 5)
    ]


def test_peak_pivot_masks_negative_only_with_other_months(spark):
    t = E.tables(spark)
    pivot = S.monthly_peak_pivot(S.monthly_sales(t["order_items"], t["variants"], E.AS_OF))
    by_size = {r["size"]: r for r in pivot.collect()}
    assert by_size["385"]["sold_february"] == 0 and by_size["385"]["sold_march"] == 6
    assert by_size["405"]["sold_may"] == -1


def test_unknown_skus(spark):
    t = E.tables(spark)
    metrics = M.sku_size_metrics_all(*E.metric_args(t), as_of=E.AS_OF, open_since=E.OPEN_SINCE)
    out = M.unknown_skus(["SHOE00001", "NOPE00000", "NOPE00000", None, "shoe00001"], metrics)
    assert sorted(r.sku for r in out.collect()) == ["NOPE00000", "shoe00001"]
    with pytest.raises(ValueError):
        M.unknown_skus(["SHOE00001", ""], metrics)


def test_results_do_not_depend_on_partitioning(spark):
    t = E.tables(spark)
    spread = {k: v.repartition(5) for k, v in t.items()}
    a = M.sku_size_metrics_all(*E.metric_args(t), as_of=E.AS_OF, open_since=E.OPEN_SINCE)
    b = M.sku_size_metrics_all(*E.metric_args(spread), as_of=E.AS_OF, open_since=E.OPEN_SINCE)
    assert _rows(a) == _rows(b)


def test_empty_inputs_give_empty_reports(spark):
    t = {k: v.limit(0) for k, v in E.tables(spark).items()}
    out = M.sku_size_metrics_all(*E.metric_args(t), as_of=E.AS_OF, open_since=E.OPEN_SINCE)
    assert out.columns == M.OUTPUT_COLUMNS and out.count() == 0
    assert ST.latest_inventory_date(t["inventory"]).first()["max_date"] is None
    assert PO.upcoming_po_lines(E.purchase_orders(spark).limit(0), E.AS_OF).count() == 0


def test_leap_day_as_of(spark):
    t = E.tables(spark)
    total = S.trailing_sales(t["order_items"], t["variants"], "2025-06-15", months=24)
    leap = S.trailing_sales(t["order_items"], t["variants"], "2024-02-29", months=12)
    assert total.count() > 0
    assert S.window_start("2024-02-29", 12).isoformat() == "2023-02-28"
    assert leap.columns == ["sku", "size", "total_sold"]
