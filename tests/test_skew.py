"""A hot variant holding a third of all sales lines, with and without catalogue broadcasts."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from shelfwise.operators import sales as S
from shelfwise.sources.tables import read_table

AS_OF = dt.date(2025, 6, 15)


def _skewed_lines(spark, folder):
    lines = read_table(spark, folder, "order_items")
    variants = read_table(spark, folder, "variants")
    hot = variants.where(F.col("base_sku").isNotNull()).orderBy("id").first()["id"]
    n = lines.count()
    # Extra made-up lines for one variant, so that it holds about a third of all lines.
    extra = (
        lines.limit(n // 2)
        .withColumn("id", F.col("id") + F.lit(10**15))
        .withColumn("variant_id", F.lit(hot))
    )
    return lines.unionByName(extra), variants


def _pandas_trailing(lines, variants):
    li = lines.toPandas()
    va = variants.toPandas()
    li["day"] = pd.to_datetime(li["created_at"], utc=True).dt.date
    li = li[li["day"] >= dt.date(2023, 6, 15)]
    va = va.assign(size=va["sku"].str.slice(9), sku=va["base_sku"])[["id", "sku", "size"]]
    joined = li.merge(va, left_on="variant_id", right_on="id")
    out = joined.groupby(["sku", "size"], dropna=False)["item_quantity"].sum().reset_index()
    return [(None if pd.isna(a) else a, None if pd.isna(b) else b, int(c)) for a, b, c in out.itertuples(index=False)]


def test_hot_variant_without_broadcast_matches_brute_force(spark, test_data_dir):
    lines, variants = _skewed_lines(spark, os.path.join(test_data_dir, "odd"))
    with_broadcast = [tuple(r) for r in S.trailing_sales(lines, variants, AS_OF).collect()]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        no_broadcast = S.trailing_sales(lines, variants, AS_OF)
        assert "BroadcastHashJoin" not in no_broadcast._jdf.queryExecution().sparkPlan().toString()
        without = [tuple(r) for r in no_broadcast.collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(with_broadcast, key=key) == sorted(without, key=key)
    assert sorted(without, key=key) == sorted(_pandas_trailing(lines, variants), key=key)
