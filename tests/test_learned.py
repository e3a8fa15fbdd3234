"""Forecast (held-out months), anomaly scoring (brute force) and size-curve clusters (made-up shapes)."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.clusters import size_curve_vectors
from shelfwise.operators.forecast import anomalies_of_daily, demand_forecast_next_month
from shelfwise.operators.sales import sales_lines
from shelfwise.sources.tables import Tables


@pytest.mark.parametrize("as_of", ["2025-04-15", "2024-12-15"])
def test_forecast_beats_last_month_on_held_out_month(spark, test_data_dir, as_of):
    t = Tables(spark, os.path.join(test_data_dir, "sf0.01"))
    day = dt.date.fromisoformat(as_of)
    fc = demand_forecast_next_month(t.order_items, t.variants, t.sku_catalog, day)
    target = fc.first()["month"]
    after = dt.date(target.year + (target.month == 12), target.month % 12 + 1, 1)
    this_month = dt.date(day.year, day.month, 1)
    last_month = dt.date(this_month.year - (this_month.month == 1), (this_month.month - 2) % 12 + 1, 1)
    lines = sales_lines(t.order_items, t.variants, last_month)

    def units(lo, hi, name):
        return lines.where((F.col("day") >= lo) & (F.col("day") < hi)).groupBy("sku", "size").agg(
            F.sum("item_quantity").alias(name)
        )

    joined = (
        fc.join(units(target, after, "actual"), ["sku", "size"], "full")
        .join(units(last_month, this_month, "naive"), ["sku", "size"], "full")
        .fillna(0, ["actual", "naive", "forecast_units"])
    )
    err = joined.agg(
        F.avg(F.abs(F.col("forecast_units") - F.col("actual"))).alias("forecast"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive"),
    ).first()
    assert err.forecast < err.naive


def test_forecast_is_never_negative(spark, test_data_dir):
    t = Tables(spark, os.path.join(test_data_dir, "odd"))
    fc = demand_forecast_next_month(t.order_items, t.variants, t.sku_catalog, dt.date(2025, 6, 15))
    assert fc.where(F.col("forecast_units") < 0).count() == 0
    assert {r.month for r in fc.select("month").distinct().collect()} <= {dt.date(2025, 7, 1)}


def _brute_force_anomalies(series, threshold, history):
    by_day = dict(series)
    first = min(by_day)
    out = {}
    for day, units in series:
        window = [by_day.get(day - dt.timedelta(days=k), 0) for k in range(1, history + 1)]
        mean = sum(window) / history
        std = math.sqrt(max(sum(w * w for w in window) / history - mean * mean, 0.0))
        score = (units - mean) / max(std, 1.0)
        if (day - first).days >= history and abs(score) >= threshold:
            out[day] = round(score, 9)
    return out


def test_anomaly_scores_match_brute_force(spark):
    # Made-up daily series: a steady seller with gaps, a spike and a refund day.
    start = dt.date(2024, 1, 1)
    series = []
    for i in range(120):
        if i % 7 == 3:
            continue
        units = 3 + (i % 4)
        if i == 70:
            units = 40
        if i == 95:
            units = -12
        series.append((start + dt.timedelta(days=i), units))
    daily = spark.createDataFrame([("SKUTEST01", d, u) for d, u in series], "sku string, day date, units bigint")
    got = {r.day: round(r.score, 9) for r in anomalies_of_daily(daily, 4.0, 28).collect()}
    assert got == _brute_force_anomalies(series, 4.0, 28)
    assert start + dt.timedelta(days=70) in got


def test_size_curve_vectors_follow_label_order(spark):
    # Made-up shares for two SKUs.
    shares = spark.createDataFrame(
        [("A", "38", 0.5), ("A", "40", 0.5), ("B", "39", 1.0)], "sku string, size_label string, share double"
    )
    vectors, labels = size_curve_vectors(shares)
    got = {r.sku: list(r.features.toArray()) for r in vectors.collect()}
    assert labels == ["38", "39", "40"]
    assert got == {"A": [0.5, 0.0, 0.5], "B": [0.0, 1.0, 0.0]}


def test_kmeans_separates_distinct_size_curves(spark):
    from pyspark.ml.clustering import KMeans

    # Made-up size curves: small-footed and large-footed shapes, three SKUs each.
    rows = []
    for i in range(3):
        rows += [(f"S{i}", "36", 0.6 - i * 0.01), (f"S{i}", "37", 0.4 + i * 0.01)]
        rows += [(f"L{i}", "44", 0.5 + i * 0.01), (f"L{i}", "45", 0.5 - i * 0.01)]
    shares = spark.createDataFrame(rows, "sku string, size_label string, share double")
    vectors, _ = size_curve_vectors(shares)
    model = KMeans(k=2, seed=7, featuresCol="features", predictionCol="cluster").fit(vectors)
    got = {r.sku: r.cluster for r in model.transform(vectors).collect()}
    assert len({got[f"S{i}"] for i in range(3)}) == 1
    assert len({got[f"L{i}"] for i in range(3)}) == 1
    assert got["S0"] != got["L0"]
