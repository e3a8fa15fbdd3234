"""Property: the single-pass per-size metrics equal the list-then-join build on random small tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators import metrics as M
from shelfwise.operators import relational as R

AS_OF = dt.date(2025, 6, 15)
# Made-up catalogue values: two base SKUs, raw sizes with both half-size spellings, empty and NULL.
BASES = ["SHOE00001", "BOOT00002", None]
SIZES = ["38", "385", "38.5", "", None]
DAYS = [AS_OF + dt.timedelta(days=d) for d in (-800, -400, -30, -1, 0, 10)]

variant = st.tuples(st.sampled_from(BASES), st.sampled_from(SIZES))
product = st.tuples(st.integers(1, 4), st.sampled_from(BASES), st.sampled_from(SIZES))


def _full(base, size):
    return None if base is None or size is None else base + size


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    variants=st.lists(variant, min_size=1, max_size=6),
    products=st.lists(product, max_size=6),
    stock=st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["A", None]), st.sampled_from(DAYS[2:5]),
                             st.one_of(st.none(), st.integers(-3, 9))), max_size=8),
    supply=st.lists(st.tuples(st.sampled_from(BASES), st.sampled_from(SIZES), st.one_of(st.none(), st.integers(0, 9)),
                              st.sampled_from(["2025-06-15", "2025-06-14", "2025-07-01", "0000-00-00", None])),
                    max_size=6),
    sales=st.lists(st.tuples(st.integers(0, 6), st.integers(-3, 9), st.sampled_from(DAYS)), max_size=10),
    opened=st.lists(st.tuples(st.sampled_from(["SHOE0000138", "SHOE00001385", "BOOT0000242", "short", None]),
                              st.sampled_from([dt.date(2024, 8, 31), dt.date(2024, 9, 1), dt.date(2025, 1, 1)])),
                    max_size=5),
)
def test_single_pass_equals_list_then_join(spark, variants, products, stock, supply, sales, opened):
    v = spark.createDataFrame(
        [(i, _full(b, s), b, s) for i, (b, s) in enumerate(variants)], "id bigint, sku string, base_sku string, size string"
    )
    p = spark.createDataFrame([(i, _full(b, s)) for i, b, s in products], "id bigint, sku string")
    inv = spark.createDataFrame(stock, "product_id bigint, warehouse string, date date, quantity bigint")
    pod = spark.createDataFrame(supply, "base_sku string, size string, quantity bigint, confirmed_delivery_date string")
    oi = spark.createDataFrame(
        [(vid, q, dt.datetime.combine(d, dt.time(12), tzinfo=dt.timezone.utc)) for vid, q, d in sales],
        "variant_id bigint, item_quantity bigint, created_at timestamp",
    )
    oo = spark.createDataFrame(opened, "product_sku string, order_date date")
    args = (inv, p, v, pod, oi, oo)

    single = M.sku_size_metrics_all(*args, as_of=AS_OF)

    stock_, inbound, sales_, opened_ = M.metric_sources(*args, AS_OF)
    sizes = R.distinct_sizes(R.union_size_keys(stock_, inbound, sales_, opened_)).where(
        F.col("sku").isNotNull() & (F.col("sku") != "")
    )
    joined = R.lookup_product_id(R.join_metrics_to_sizes(sizes, stock_, inbound, sales_, opened_), p)
    filled = R.zero_fill(joined.select(*M.OUTPUT_COLUMNS), M.MEASURES)
    listed = R.distinct_rows(
        R.relabel_sizes(filled.select("sku", "product_id", "size", *[F.col(m).cast("long") for m in M.MEASURES]))
    )
    assert sorted(map(repr, single.collect())) == sorted(map(repr, listed.collect()))
