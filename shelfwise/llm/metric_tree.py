"""Exact top-k search by inner product with paged metric trees.

Vectors of one length L have the order of their inner products with a query
reversed by distance.  One more coordinate, which fills every vector up to
the longest one's length, therefore turns the search for the largest inner
product into a search for the nearest point.

The points are dealt over trees of bounded size, each built and searched in
a task of its own.  A tree's nodes are pages of up to ``PAGE`` entries.  An
entry keeps its distance to the page's parent and, above the leaves, the
radius that covers all points below it.  The search takes pages in the order
of their smallest possible distance and stops when none can hold a better
point than the k found.  The triangle inequality on stored distances rules
entries out before their own distance is computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.workspace import stored

#: Points of a tree, entries of a page, and queries sent to a tree at once.
TREE = 4096
PAGE = 128
QUERIES = 512


class MetricTree:
    """A metric tree over integer vectors, searched for the largest inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (self.vectors * self.vectors).sum(axis=1)
        self.longest = float(squares.max())
        self.points = np.column_stack([self.vectors, np.sqrt(self.longest - squares)])
        # What rounding can add to a distance.
        self.slack = 1e-6 * max(1.0, np.sqrt(self.longest))
        self.pages: list[tuple] = []
        self.root = self._page(np.arange(len(ids)), None)

    def _distances(self, rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - centre) ** 2).sum(axis=1))

    def _page(self, rows: np.ndarray, centre: np.ndarray | None) -> int:
        """Build the page of ``rows`` and those below it; returns its number."""
        if len(rows) <= PAGE:
            to_parent = self._distances(rows, centre) if centre is not None else np.zeros(len(rows))
            self.pages.append((True, rows, to_parent, None, None))
            return len(self.pages) - 1
        # Points far from each other route the rest; each point goes to the nearest of them.
        fan = min(PAGE, -(-len(rows) // (PAGE // 2)))
        chosen, gap = [int(rows[0])], np.full(len(rows), np.inf)
        nearest = np.zeros(len(rows), np.int64)
        while True:
            away = self._distances(rows, self.points[chosen[-1]])
            nearest[away < gap] = len(chosen) - 1
            gap = np.minimum(gap, away)
            if len(chosen) == fan or gap.max() == 0:
                break
            chosen.append(int(rows[np.argmax(gap)]))
        if len(chosen) == 1:  # copies of one point: any split covers them
            chosen, nearest = chosen * fan, np.arange(len(rows)) % fan
        groups = [(c, rows[nearest == i], gap[nearest == i]) for i, c in enumerate(chosen)]
        routes = np.array([c for c, _, _ in groups])
        radii = np.array([g.max(initial=0.0) for _, _, g in groups])
        children = [self._page(below, self.points[c]) for c, below, _ in groups]
        to_parent = self._distances(routes, centre) if centre is not None else np.zeros(len(routes))
        self.pages.append((False, routes, to_parent, radii, np.array(children)))
        return len(self.pages) - 1

    def search(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """``(score, id)`` of the ``k`` best points, best first, ties to the smaller id; never the id ``own``."""
        length = float(query @ query)
        point = np.append(query, 0.0)
        best: list[tuple[int, int]] = []  # a heap with the worst of the found on top
        limit = np.inf
        queue: list[tuple[float, int, float]] = [(0.0, self.root, np.nan)]
        while queue and queue[0][0] <= limit:
            _, number, parent = heapq.heappop(queue)
            leaf, rows, to_parent, radii, children = self.pages[number]
            if limit < np.inf and parent == parent:
                reach = limit if leaf else limit + radii
                near = np.abs(to_parent - parent) <= reach + self.slack
                rows = rows[near]
                if not leaf:
                    radii, children = radii[near], children[near]
            if leaf:
                scores = self.vectors[rows] @ query
                if len(best) == k:
                    better = scores >= best[0][0]
                    rows, scores = rows[better], scores[better]
                for score, i in zip(scores.tolist(), self.ids[rows].tolist()):
                    if i == own:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, (score, -i))
                    elif (score, -i) > best[0]:
                        heapq.heapreplace(best, (score, -i))
                if len(best) == k:
                    limit = np.sqrt(max(length + self.longest - 2 * best[0][0], 0.0)) + self.slack
            else:
                away = self._distances(rows, point)
                for least, child, distance in zip(np.maximum(away - radii, 0.0).tolist(), children.tolist(), away.tolist()):
                    if least <= limit:
                        heapq.heappush(queue, (least, child, distance))
        return [(int(score), -i) for score, i in sorted(best, reverse=True)]


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, embedding)`` with every component x as floor(scale * x).

    Null ids and vectors that are null or hold a null or non-finite component
    are left out.  Of several vectors of one id, the largest stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return whole.select("vec_id", steps.alias("embedding")).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _dealt(vectors: DataFrame, rows: int, names: list[str]) -> DataFrame:
    """Vectors packed into blocks of about ``rows``, one block a row: ``(width, *names)`` with number, ids and values."""

    def pack(group: pa.Table) -> pa.Table:
        values = np.concatenate([c.flatten().to_numpy() for c in group.column("embedding").chunks])
        number, ids, packed = names
        return pa.table(
            {
                "width": group.column("width").slice(0, 1),
                number: group.column("block").slice(0, 1),
                ids: [group.column("vec_id").to_numpy().astype("<i8").tobytes()],
                packed: [values.astype("<f8").tobytes()],
            }
        )

    sized = vectors.withColumn("width", F.size("embedding").cast("long"))
    blocks = sized.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / rows).alias("blocks"))
    dealt = sized.join(F.broadcast(blocks), "width").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    number, ids, packed = names
    return dealt.groupBy("width", "block").applyInArrow(pack, f"width long, {number} long, {ids} binary, {packed} binary")


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query.

    Both tables hold ``vec_id`` and ``embedding``, an array of whole numbers
    as ``quantised`` returns it, one row per id; sums below 2**53 are exact.
    A row with the query's own id is never among its results.  Ranks start at
    1, and ties go to the smaller id.  A query with fewer candidates has
    fewer rows.  Queries only meet vectors of their own length; empty ones
    take no part.
    """
    filled = F.size("embedding") > 0
    trees = stored(_dealt(vectors.where(filled), TREE, ["tree", "ids", "values"]), "trees")
    asked = stored(_dealt(queries.where(filled), QUERIES, ["asked", "query_ids", "query_values"]), "queries")
    met = asked.join(trees.select("width", "tree"), "width").join(trees, ["width", "tree"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, tree = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                if place != (cell["width"], cell["tree"]):
                    ids = np.frombuffer(cell["ids"], "<i8")
                    place, tree = (cell["width"], cell["tree"]), MetricTree(ids, np.frombuffer(cell["values"], "<f8").reshape(len(ids), -1))
                names = np.frombuffer(cell["query_ids"], "<i8")
                points = np.frombuffer(cell["query_values"], "<f8").reshape(len(names), -1)
                found = [(q, i, score) for q, point in zip(names.tolist(), points) for score, i in tree.search(q, point, k)]
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    def merge(found: pd.DataFrame) -> pd.DataFrame:
        top = heapq.nsmallest(k, zip((-found["score"]).tolist(), found["vec_id"].tolist()))
        return pd.DataFrame(
            {"query_id": found["query_id"].iloc[0], "rank": range(1, len(top) + 1), "vec_id": [i for _, i in top], "score": [-s for s, _ in top]}
        )

    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    return found.groupBy("query_id").applyInPandas(merge, "query_id long, rank int, vec_id long, score long")
