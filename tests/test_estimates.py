"""Approximate reports against exact answers computed by DuckDB, within their stated tolerances."""

import math
import os

import duckdb
import pytest

from shelfwise.plans import jobs

TABLES = ["variants", "sku_catalog", "order_items"]


@pytest.fixture(scope="module")
def folder(test_data_dir):
    path = os.path.join(test_data_dir, "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


def test_distinct_orders_within_five_percent(spark, folder):
    path, con = folder
    exact = dict(
        con.execute(
            "SELECT v.base_sku, count(DISTINCT o.order_id) FROM order_items o JOIN variants v ON o.variant_id = v.id "
            "WHERE v.base_sku IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    got = {r.sku: r.est_orders for r in jobs.approx_distinct_orders_per_base_sku(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_percentiles_within_one_percent_of_rank(spark, folder):
    path, con = folder
    lines = con.execute(
        """
        WITH cats AS (SELECT DISTINCT base_sku, category FROM sku_catalog)
        SELECT c.category, o.item_quantity
        FROM order_items o JOIN variants v ON o.variant_id = v.id LEFT JOIN cats c ON c.base_sku = v.base_sku
        WHERE CAST(timezone('UTC', o.created_at) AS DATE) >= DATE '2023-06-15' AND o.item_quantity > 0
        """
    ).fetchall()
    by_cat = {}
    for cat, q in lines:
        by_cat.setdefault(cat, []).append(q)
    got = {r.category: (r.p50, r.p90, r.p99) for r in jobs.approx_quantity_percentiles(spark, path, "2025-06-15").collect()}
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        for p, est in zip((0.5, 0.9, 0.99), got[cat]):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (cat, p, est)
            lo, hi = min(ranks), max(ranks)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n, (cat, p)


def test_sample_is_reproducible_and_close_for_large_categories(spark, folder):
    path, con = folder
    a = sorted((tuple(r) for r in jobs.sampled_category_units(spark, path, 0.01, 7).collect()), key=repr)
    b = sorted((tuple(r) for r in jobs.sampled_category_units(spark, path, 0.01, 7).collect()), key=repr)
    assert a == b
    bigger = {r.category: r.est_units for r in jobs.sampled_category_units(spark, path, 0.5, 7).collect()}
    exact = dict(
        con.execute(
            """
            WITH cats AS (SELECT DISTINCT base_sku, category FROM sku_catalog),
            lines AS (SELECT DISTINCT * FROM order_items)
            SELECT c.category, sum(o.item_quantity) FROM lines o JOIN variants v ON o.variant_id = v.id
            LEFT JOIN cats c ON c.base_sku = v.base_sku GROUP BY ALL
            """
        ).fetchall()
    )
    for cat, units in exact.items():
        if units > 2000:
            assert abs(bigger[cat] - units) <= 0.1 * units, cat
