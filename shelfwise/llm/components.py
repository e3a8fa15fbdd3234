"""Connected components of an edge list, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.workspace import stored


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's edges by one from each node to the smallest that they connect it with."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if find(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(find, nodes), pa.int64())], names=["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``edges`` (long columns ``a`` and ``b``).

    Nodes of one component share a label, which is one of them.  Each task
    first shrinks its own edges to a forest.  Then each round points every
    node at its smallest neighbour and at that one's pointer, relabels the
    edges and drops those that have become loops.  Node ids are best spread
    at random (hashes), so that every round removes a constant share of
    them.  Nodes without an edge to another are left out.
    """
    live = _live(edges)
    labels = None
    while not live.isEmpty():
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        ahead = hooks.select(F.col("a").alias("to"), F.col("to").alias("next"))
        hooks = stored(hooks.join(ahead, "to").select(F.col("a").alias("node"), F.col("next").alias("to")), "hooks")
        if labels is None:
            labels = hooks.select("node", F.col("to").alias("label"))
        else:
            moved = hooks.select(F.col("node").alias("label"), "to")
            labels = stored(
                labels.join(moved, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels"
            )
        left = hooks.select(F.col("node").alias("a"), F.col("to").alias("new_a"))
        right = hooks.select(F.col("node").alias("b"), F.col("to").alias("new_b"))
        renamed = live.join(left, "a").join(right, "b")
        live = _live(renamed.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")))
    if labels is None:
        return live.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels


def _live(edges: DataFrame) -> DataFrame:
    return stored(edges.select("a", "b").where("a != b").distinct().mapInArrow(_forests, "a long, b long"), "edges")
