"""Ordered running totals without a single-partition window.

A running sum over a global order (``Window.orderBy`` with no partition)
would move every row into one task.  ``running_sum`` instead cuts the order
into contiguous buckets at approximate quantiles of the leading sort value,
computes running sums inside each bucket in parallel, and adds the total of
all earlier buckets, taken from a table with one row per bucket.  Equal
sort values always share a bucket, so ties are ordered exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.workspace import shared_dir


def _bucket_of(value: Column, bounds: list[float], descending: bool) -> Column:
    """Index of the contiguous bucket holding ``value`` (monotone in the sort order)."""
    if not bounds:
        return F.lit(0)
    if descending:
        terms = [F.when(value < F.lit(b), 1).otherwise(0) for b in bounds]
    else:
        terms = [F.when(value > F.lit(b), 1).otherwise(0) for b in bounds]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def running_sum(
    df: DataFrame,
    value: str,
    tie_breakers: list[Column],
    out: str = "running",
    descending: bool = True,
    buckets: int = 64,
    checkpoint: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including each row.

    Rows are ordered by ``value`` (descending by default) and then by
    ``tie_breakers``, which must make the order total.  The input is
    checkpointed to the cluster's shared folder first (unless the caller
    already did), so that the quantile pass and the main pass read the same
    rows without recomputing them.
    """
    if checkpoint:
        shared_dir(df.sparkSession)
        base = df.checkpoint(eager=True)
    else:
        base = df
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(base.approxQuantile(value, probs, 0.001)), reverse=descending)
    v = F.col(value)
    tagged = base.withColumn("_bucket", _bucket_of(v, bounds, descending))
    order = [v.desc() if descending else v.asc(), *tie_breakers]
    local = tagged.withColumn(
        "_local",
        F.sum(v).over(
            Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = tagged.groupBy("_bucket").agg(F.sum(v).alias("_bucket_total"))
    # One row per bucket: the running offset is computed over at most `buckets` rows.
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_total").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = local.join(F.broadcast(offsets), "_bucket")
    return joined.withColumn(out, F.col("_local") + F.col("_offset")).drop("_bucket", "_local", "_offset")
