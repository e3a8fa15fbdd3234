"""Reports on stock, supply and demand over time, on rows worked out by hand."""

import datetime as dt
import json
import os

import pytest

from shelfwise.operators.allocation import open_order_promise_dates, stock_age
from shelfwise.operators.metrics import MEASURES, metrics_changes
from shelfwise.operators.purchase_orders import po_backlog_weekly
from shelfwise.operators.warehouses import stock_shrinkage, stock_valuation, stockout_lost_sales, warehouse_rebalancing
from shelfwise.plans import blocks, jobs
from shelfwise.sources.schemas import SCHEMAS

AS_OF = dt.date(2025, 6, 15)


def day(n, month=6):
    return dt.date(2025, month, n)


def at(n, hour=12, month=6):
    return dt.datetime(2025, month, n, hour, tzinfo=dt.timezone.utc)


@pytest.fixture()
def table(spark):
    """A table of the given rows; columns left out at their end are NULL."""

    def make(name, rows):
        schema = SCHEMAS[name]
        return spark.createDataFrame([(*row, *[None] * (len(schema) - len(row))) for row in rows], schema)

    return make


@pytest.fixture()
def shoe(table):
    """One shoe in size 40.5, written in three ways, with 5 units in stock."""
    variants = table("variants", [(1, "SHOE00001405", "SHOE00001", "405"), (2, "SHOE0000140.5", "SHOE00001", "40.5")])
    products = table("products", [(10, "SHOE00001405", "a"), (11, "SHOE0000140.5", "b")])
    inventory = table("inventory", [(10, "North", day(14), 3), (11, "South", day(14), 2), (10, "North", day(13), 99)])
    return inventory, products, variants


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_orders_are_promised_stock_first_then_deliveries(table, shoe):
    orders = table("open_orders", [
        (1, "SHOE00001405", day(1), 4), (2, "SHOE0000140.5", day(1), 2), (3, "SHOE00001405", day(2), 3), (3, "SHOE00001405", day(2), 3),
        (4, "SHOE00001405", day(3), None), (5, "SHOE00001405", day(3), 1), (6, "OTHER0001", day(1), -1), (7, "OTHER0001", day(1), 1),
    ])
    details = table("purchase_order_details", [
        (1, 1, "SHOE00001", "405", 4, "2025-06-20"), (2, 1, "SHOE00001", "40.5", 3, "2025-06-18"), (3, 1, "SHOE00001", "405", -5, "2025-06-16"),
        (4, 1, "SHOE00001", "405", 50, "2025-06-14"), (5, 1, "SHOE00001", "405", 50, "TBD"),
    ])
    got = rows(open_order_promise_dates(orders, *shoe, details, AS_OF), "order_id", "promise_date")
    # Needs run 4, 6, 9, 12, 12, 13; there are 5 units now, 8 from the 18th and 12 from the 20th.
    assert [(r[0], r[4], r[5]) for r in got] == [
        (1, "stock", AS_OF), (2, "inbound", day(18)), (3, "inbound", day(20)), (3, "inbound", day(20)), (4, "inbound", day(20)),
        (5, "none", None), (6, "stock", AS_OF), (7, "none", None),
    ]


def test_stock_is_as_old_as_the_last_deliveries(table, shoe):
    lines = [(1, 1, "SHOE00001", "405", 2, "2025-06-10"), (1, 1, "SHOE00001", "405", 2, "2025-06-10"), (2, 1, "SHOE00001", "40.5", 9, "2025-06-05")]
    ignored = [(3, 1, "SHOE00001", "405", 7, "2025-06-15"), (4, 1, "SHOE00001", "405", 7, "0000-00-00"), (5, 1, "SHOE00001", "405", 7, "2025-06-14 ")]
    got = rows(stock_age(*shoe, table("purchase_order_details", lines + ignored), AS_OF), "sku")
    assert got == [("SHOE00001", "40.5", 5, 5, day(5), (2 * 5 + 3 * 10) / 5)]
    got = rows(stock_age(*shoe, table("purchase_order_details", lines[:2]), AS_OF), "sku")
    assert got == [("SHOE00001", "40.5", 5, 2, day(10), 5.0)]
    assert rows(stock_age(*shoe, table("purchase_order_details", []), AS_OF), "sku") == [("SHOE00001", "40.5", 5, 0, None, None)]


def test_drops_that_shipments_do_not_explain(table):
    variants = table("variants", [(1, "SHOE0000140", "SHOE00001", "40")])
    products = table("products", [(10, "SHOE0000140", "a"), (10, "SHOE0000140", "again")])
    inventory = table("inventory", [(10, "North", day(1), 20), (10, "North", day(4), 12), (10, "North", day(5), 11), (10, "North", day(6), 15)])
    sales = [(1, 3), (2, 2), (3, -1), (4, 1), (5, 7)]
    lines = table("order_items", [(i, i, 1, n, at(1), at(1)) for i, n in [*sales, (1, 3)]])
    shipped = table("fulfilments", [(1, "North", at(1)), (2, "North", at(4, 23)), (3, "North", at(2)), (4, "North", at(5)), (5, "South", at(3)), (2, "North", at(4, 23))])
    # Line 1 left on the first snapshot's day; 8 units are gone by the 4th, of which 2 - 1 were shipped.
    got = rows(stock_shrinkage(inventory, products, variants, lines, shipped).select("date", "prev_date", "change", "shipped_units", "missing_units"), "date")
    assert got == [(day(4), day(1), -8, 1, 7)]


def test_weekly_backlog_follows_the_versions(table):
    def version(i, status, updated, due, units, supplier="A"):
        return (i, due, [(1, "S", "40", units), (0, "FREIGHT", None, 1)], status, supplier, updated)

    orders = table("purchase_orders", [
        version(1, "open", at(2, 0), "2025-06-12", 5), version(1, "open", at(2, 0), "2025-06-12", 5), version(1, "received", at(24), "2025-06-12", 5),
        version(2, "draft", at(3), "TBD", 1), version(2, "confirmed", at(10), "TBD", 8), version(2, "confirmed", at(18), "2025-06-16", 9, None),
        version(3, "open", at(11), None, 7), version(3, "cancelled", at(12), None, 7), version(4, "draft", at(30, 0), None, 1),
    ])
    # 2, 9, 16, 23 and 30 June are Mondays.  Order 1 is late from the 16th on, order 2 from the 23rd.
    assert rows(po_backlog_weekly(orders), "week_start", "supplier") == [
        (day(2), "A", 1, 5, 0), (day(9), "A", 1, 5, 0), (day(16), "A", 2, 13, 1), (day(23), None, 1, 9, 1), (day(23), "A", 1, 5, 1), (day(30), None, 1, 9, 1),
    ]


def test_changes_between_stored_and_rebuilt_metrics(spark):
    schema = "sku string, size string, product_id bigint, " + ", ".join(f"{m} bigint" for m in MEASURES)

    def row(sku, size, product, first=None, last=None):
        return (sku, size, product, first, *[None] * (len(MEASURES) - 2), last)

    old = spark.createDataFrame([row("A", "40", 1, 5), row("A", "40", 1, 5), row("B", None, None, 1, 2), row("C", "41", 3), row("D", "42", 4, 1)], schema)
    new = spark.createDataFrame([row("A", "40", 1, 5, 0), row("B", None, None, 3, 4), row("C", "41", None), row("D", "42", 4, 0), row("D", "42", 4, 1)], schema)
    assert rows(metrics_changes(old, new), "sku", "change") == [
        ("B", None, None, "changed", [MEASURES[0], MEASURES[-1]]), ("C", "41", None, "added", []), ("C", "41", 3, "removed", []),
    ]


def test_stock_value_and_lost_sales_and_transfers(table, shoe):
    inventory, products, variants = shoe
    catalog = table("sku_catalog", [("SHOE00001", "n", "Boot", None, None, None, None, price, None, None, None, None) for price in (20.0, 10.0, float("nan"))])
    assert rows(stock_valuation(inventory, products, variants, catalog), "level", "warehouse") == [
        ("category", "North", "Boot", 3, 30.0, 0), ("category", "South", "Boot", 2, 20.0, 0), ("total", None, None, 5, 50.0, 0),
        ("warehouse", "North", None, 3, 30.0, 0), ("warehouse", "South", None, 2, 20.0, 0),
    ]
    lines = table("order_items", [(1, 1, 2, 6, at(14), at(14)), (1, 1, 2, 6, at(14), at(14)), (2, 1, 2, 9, at(13), at(13)), (3, 1, 1, 1, at(13), at(13))])
    # The second product is in stock on one day of two and sold 6 units on it; the first one always was.
    assert rows(stockout_lost_sales(inventory, products, variants, lines), "sku") == [("SHOE0000140.5", 1, 1, 6, 6.0)]
    shipped = table("fulfilments", [(1, "North", at(14)), (2, None, at(14)), (3, "North", at(14))])
    assert rows(warehouse_rebalancing(inventory, products, variants, lines, shipped, AS_OF), "sku") == [("North", "SHOE0000140.5", 6, "South", 2, 2)]


def test_json_records_hold_the_metrics_of_their_date(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    for date in (AS_OF, dt.date(2025, 3, 1)):
        found = [json.loads(r.json) for r in blocks.json_records(spark, folder, date).collect()]
        want = [r.asDict() for r in jobs.sku_size_metrics_all_frame(spark, folder, date).collect()]
        assert sorted(map(repr, found)) == sorted(map(repr, want))
    assert sum(r["purchased_count"] for r in found) > 0
