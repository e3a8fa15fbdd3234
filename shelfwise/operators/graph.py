"""SKU alias groups: spellings of one product, grouped transitively.

Nodes are the distinct SKU texts of variants and products.  Two SKUs are
linked when one product id carries both, or when they are equal after
trimming white space and upper-casing.  Links are emitted as stars (each
member to its group's smallest SKU), never as all pairs, and the connected
components come from iterative minimum-label propagation with pointer
jumping (a node also adopts its label's label), so long chains converge in
a logarithmic number of rounds.  Each round is a few joins and an aggregation; the labels are checkpointed to the shared folder
every round so that the lineage stays short and a lost executor only
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.workspace import shared_dir


def _star_edges(members: DataFrame, group_col: str) -> DataFrame:
    """Edges from every member ``sku`` to the smallest ``sku`` of its group."""
    heads = members.groupBy(group_col).agg(F.min("sku").alias("head"))
    return members.join(heads, group_col).select("sku", F.col("head").alias("other")).where(F.col("sku") != F.col("other"))


def alias_edges(variants: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, undirected edges) of the alias graph."""
    valid = F.col("sku").isNotNull() & (F.col("sku") != "")
    nodes = variants.select("sku").unionByName(products.select("sku")).where(valid).distinct()
    by_product = products.where(valid & F.col("id").isNotNull()).select("id", "sku").distinct()
    by_spelling = nodes.withColumn("norm", F.upper(F.trim(F.regexp_replace("sku", r"(?U)^\s+|\s+$", ""))))
    edges = _star_edges(by_product, "id").unionByName(_star_edges(by_spelling, "norm"))
    both = edges.unionByName(edges.select(F.col("other").alias("sku"), F.col("sku").alias("other"))).distinct()
    return nodes, both


def connected_min_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(sku, label)``: the smallest node of each node's connected component.

    Runs until no label changes; labels only fall, so that always happens.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    labels = nodes.select("sku", F.col("sku").alias("label")).checkpoint(eager=True)
    while True:
        offers = edges.join(labels.withColumnRenamed("sku", "other"), "other").select(
            "sku", F.col("label").alias("offer")
        )
        best = offers.groupBy("sku").agg(F.min("offer").alias("offer"))
        stepped = labels.join(best, "sku", "left").select(
            "sku", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        # Pointer jumping: a node also takes its label's label, so labels travel twice as far per round.
        hop = stepped.select(F.col("sku").alias("label"), F.col("label").alias("_hop"))
        updated = (
            stepped.join(hop, "label", "left")
            .select("sku", F.least("label", F.coalesce("_hop", "label")).alias("label"))
            .checkpoint(eager=True)
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), "sku").where(
            F.col("label") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            return labels


def sku_alias_groups(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Every SKU spelling with its group's smallest SKU and the group's size."""
    nodes, edges = alias_edges(variants, products)
    labels = connected_min_labels(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("sku", F.col("label").alias("group_sku"), "group_size")
