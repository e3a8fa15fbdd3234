"""SKU alias groups against a union-find; the watermarked hourly stream against whole-table windows."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from shelfwise.operators.graph import sku_alias_groups
from shelfwise.sources.tables import read_table
from shelfwise.streaming import jobs as SJ


def _union_find_groups(variant_skus, product_rows):
    nodes = {s for s in variant_skus if s} | {s for _, s in product_rows if s}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_id, by_norm = {}, {}
    for pid, sku in product_rows:
        if sku and pid is not None:
            by_id.setdefault(pid, set()).add(sku)
    for n in nodes:
        by_norm.setdefault(n.strip().upper(), set()).add(n)
    for group in list(by_id.values()) + list(by_norm.values()):
        first = min(group)
        for other in group:
            union(first, other)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}


def test_alias_groups_match_union_find(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "odd")
    variants = read_table(spark, folder, "variants")
    products = read_table(spark, folder, "products")
    got = {r.sku: (r.group_sku, r.group_size) for r in sku_alias_groups(variants, products).collect()}
    want = _union_find_groups(
        [r.sku for r in variants.select("sku").collect()],
        [(r.id, r.sku) for r in products.select("id", "sku").collect()],
    )
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_watermarked_windows_equal_whole_table_windows_for_ordered_input(spark, scratch, test_data_dir):
    odd = os.path.join(test_data_dir, "odd")
    src = os.path.join(scratch, "src")
    lines = read_table(spark, odd, "order_items")
    read_table(spark, odd, "variants").write.parquet(os.path.join(src, "variants.parquet"))
    at = F.unix_micros("created_at")
    cuts = lines.select(at.alias("t")).approxQuantile("t", [0.5], 0.0)
    target = os.path.join(src, "order_items.parquet")
    os.makedirs(target)
    for i, part in enumerate([lines.where(at <= cuts[0]), lines.where(at > cuts[0])]):
        staged = os.path.join(scratch, f"p{i}")
        part.orderBy("created_at").coalesce(1).write.parquet(staged)
        f = next(x for x in os.listdir(staged) if x.endswith(".parquet"))
        os.link(os.path.join(staged, f), os.path.join(target, f"part-{i}.parquet"))
    out = SJ.hourly_sales_watermarked_stream(spark, src, root=os.path.join(scratch, "wm"), lateness="2 hours",
                                             max_files=1)
    con = duckdb.connect()
    for t in ["order_items", "variants"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet/*.parquet')")
    whole = {
        (sku, ws.astimezone(dt.timezone.utc).replace(tzinfo=None)): (lines_, units)
        for sku, ws, lines_, units in con.execute(SJ.HOURLY_SALES_STREAM_SQL).fetchall()
    }
    emitted = {(r.sku, r.window_start): (r.lines, r.units) for r in out.collect()}
    assert emitted and all(whole[k] == v for k, v in emitted.items())
    last = max(k[1] for k in whole)
    closed = {k for k in whole if k[1] + dt.timedelta(hours=3) <= last}
    assert closed <= set(emitted)


def test_long_alias_chain_forms_one_group(spark):
    n = 24
    # Made-up SKUs: product i carries spellings i and i+1, so they form one long path.
    variants = spark.createDataFrame([(i, f"S{i:04d}") for i in range(n + 1)], "id bigint, sku string")
    products = spark.createDataFrame([(i, f"S{j:04d}") for i in range(n) for j in (i, i + 1)], "id bigint, sku string")
    rows = sku_alias_groups(variants, products).collect()
    assert len(rows) == n + 1
    assert {(r.group_sku, r.group_size) for r in rows} == {("S0000", n + 1)}
