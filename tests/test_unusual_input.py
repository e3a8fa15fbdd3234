"""Rows that reports must not lose or trip over.  All rows here are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfwise.functions.dates import today_utc
from shelfwise.operators import forecast, quality
from shelfwise.plans import jobs
from shelfwise.plans.parameters import resolve_as_of
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.tables import read_table


def _table(spark, name, **columns):
    """One row of a table with the given columns and nulls elsewhere."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(columns.get(f.name) for f in schema)], schema)


def test_as_of_defaults_to_today():
    assert resolve_as_of(None) == today_utc()
    assert resolve_as_of("2025-06-15") == dt.date(2025, 6, 15)


def test_a_steady_seller_that_stops_is_an_anomaly(spark):
    first = dt.date(2025, 1, 1)
    days = [("A", first + dt.timedelta(days=i), 50 + i % 2) for i in range(40)] + [("B", first + dt.timedelta(days=44), 1)]
    daily = spark.createDataFrame(days, "sku string, day date, units long")
    found = forecast.anomalies_of_daily(forecast.with_idle_days(daily, first + dt.timedelta(days=44))).where("sku = 'A'").orderBy("day").first()
    assert (found.day, found.units) == (first + dt.timedelta(days=40), 0)


def test_a_misdated_sale_adds_no_idle_days(spark):
    days = [("A", dt.date(2025, 1, 1), 1), ("A", dt.date(2025, 1, 3), 2), ("A", dt.date(2999, 1, 1), 3), ("B", dt.date(1990, 1, 1), 4), ("B", None, 5)]
    out = forecast.with_idle_days(spark.createDataFrame(days, "sku string, day date, units long"), dt.date(2025, 1, 5))
    of = {sku: sorted((r.day, r.units) for r in out.collect() if r.sku == sku) for sku in "AB"}
    assert of["A"] == [(dt.date(2025, 1, d), u) for d, u in ((1, 1), (2, 0), (3, 2), (4, 0), (5, 0))]
    assert of["B"] == [(dt.date(1990, 1, 1) + dt.timedelta(days=i), 0 if i else 4) for i in range(29)]


def test_a_no_break_space_is_white_space(spark):
    variants = _table(spark, "variants", id=1, sku="SNK100011\u00a038", base_sku="SNK100011", size="38")
    rows = [r.asDict() for r in quality.variant_sku_layout_audit(variants).collect()]
    assert any("whitespace" in map(str, r.values()) for r in rows)


def test_unknown_order_and_item_fields_pass_through(spark, scratch, test_data_dir):
    orders = read_table(spark, os.path.join(test_data_dir, "odd"), "purchase_orders")
    items = F.transform("items", lambda i: i.withField("colour", F.lit("red")))
    orders.withColumns({"items": items, "currency": F.lit("EUR")}).write.parquet(f"{scratch}/purchase_orders.parquet")
    row = jobs.pos_with_valid_items(spark, scratch).first()
    assert row.currency == "EUR" and row["items"][0].colour == "red"
    text = jobs.purchase_orders_json_export(spark, scratch).first()[0]
    assert '"currency":"EUR"' in text and '"colour":"red"' in text
