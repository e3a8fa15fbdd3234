"""Nearest neighbours by inner product, as a product of blocks.

Vectors are packed into blocks of rows.  A block of queries meets the blocks
of candidates in a fixed number of tasks, each of which sees its share of them
one after the other.  One matrix product of 8-bit codes gives all inner
products of two blocks up to a bounded quantisation error.  Only pairs whose
upper bound reaches the query's k-th best lower bound so far are computed
again from the original vectors, in double precision.  A task returns each
query's best of all its blocks, and the tasks' results are merged with a
heap.  The bounds are strict, so the result is exact.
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

#: Vectors in a block.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 2048
#: Tasks that share the candidates of a block of queries.
SHARES = 8
#: Pairs computed at once in double precision.
CHUNK = 1 << 16


class Tile:
    """A block of vectors with 8-bit codes and what is needed to bound their error."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.scale = np.maximum(np.abs(self.vectors).max(axis=1), 1e-300) / 127
        # 8-bit values in floats: their products are whole numbers, and matrix products of floats are fast.
        self.codes = np.rint(self.vectors / self.scale[:, None]).astype(np.int8).astype(np.float32)
        coded = self.codes * self.scale[:, None]
        self.length = np.linalg.norm(coded, axis=1)
        self.error = np.linalg.norm(self.vectors - coded, axis=1)


def _tile(ids: bytes, values: bytes) -> Tile:
    names = np.frombuffer(ids, "<i8")
    return Tile(names, np.frombuffer(values, "<f8").reshape(len(names), -1))


def _thinned(tile: Tile, k: int) -> Tile:
    """The vectors of a tile that can be among a query's ``k`` best.

    Of equal vectors, only the k + 1 with the smallest ids can (one may be
    the query itself).
    """
    order = np.argsort(tile.ids, kind="stable")
    group = np.unique(tile.vectors[order], axis=0, return_inverse=True)[1].ravel()
    by_group = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(group[by_group]) > 0])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    kept = np.sort(order[by_group[rank <= k]])
    return Tile(tile.ids[kept], tile.vectors[kept])


def best_pairs(queries: Tile, candidates: Tile, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query row, candidate row, score)`` of every pair that may be among a query's ``k`` best.

    ``least`` is the score that each query's pairs must reach in any case.
    """
    product = np.zeros((len(queries.ids), len(candidates.ids)))
    for at in range(0, queries.codes.shape[1], 1024):  # whole sums below 2**24 are exact in 32-bit floats
        product += queries.codes[:, at : at + 1024] @ candidates.codes[:, at : at + 1024].T
    near = product * queries.scale[:, None] * candidates.scale
    margin = queries.length[:, None] * candidates.error + queries.error[:, None] * (candidates.length + candidates.error)
    margin += 1e-9 * (queries.length + queries.error)[:, None] * (candidates.length + candidates.error)
    own = queries.ids[:, None] == candidates.ids
    low = np.where(own, -np.inf, near - margin)
    if low.shape[1] > k:
        least = np.maximum(least, np.partition(low, -k, axis=1)[:, -k])
    rows, columns = np.nonzero((near + margin >= least[:, None]) & ~own)
    score = np.empty(len(rows))
    for at in range(0, len(rows), CHUNK):
        part = slice(at, at + CHUNK)
        score[part] = (queries.vectors[rows[part]] * candidates.vectors[columns[part]]).sum(axis=1)
    return rows, columns, score


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the rows that can take part, one per id, components as doubles.

    Null ids and vectors that are null or empty or hold a null or non-finite
    component are left out.  Of several vectors of one id, the largest in the
    order of arrays stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    whole = whole.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return whole.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """``(width, block, ids, values)``: blocks of about ``rows`` vectors of equal length, as binary columns."""

    def pack(group: pa.Table) -> pa.Table:
        values = np.concatenate([c.flatten().to_numpy() for c in group.column("embedding").chunks])
        columns = {name: group.column(name).slice(0, 1) for name in ("width", "block")}
        return pa.table(
            columns | {"ids": [group.column("vec_id").to_numpy().astype("<i8").tobytes()], "values": [values.astype("<f8").tobytes()]}
        )

    sized = vectors.withColumn("width", F.size("embedding").cast("long"))
    blocks = sized.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / rows).alias("blocks"))
    dealt = sized.join(F.broadcast(blocks), "width").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    return dealt.groupBy("width", "block").applyInArrow(pack, "width long, block long, ids binary, values binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query.

    Both tables need ``vec_id`` and ``embedding`` (an array of numbers);
    other columns are not read.  A row with the query's own id is never its
    neighbour.  Ranks start at 1, and ties go to the smaller id.  A query
    with fewer candidates has fewer rows.  Zero vectors and those that
    ``usable_vectors`` leaves out take no part, and queries only meet
    candidates of their own length.
    """
    any_ = F.exists("embedding", lambda x: x != 0)
    left = stored(_packed(usable_vectors(queries).where(any_), QUERY_BLOCK), "query_blocks")
    right = stored(_packed(usable_vectors(vectors).where(any_), CANDIDATE_BLOCK), "candidate_blocks")
    # A group is one row of queries, then its share of the candidates.
    asked = left.select("width", F.col("block").alias("asked"))
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")
    ours = left.select("width", F.col("block").alias("asked"), shares, F.lit(-1).cast("long").alias("block"), "ids", "values")
    theirs = right.join(asked, "width").select("width", "asked", F.pmod("block", F.lit(SHARES)).cast("int").alias("share"), "block", "ids", "values")
    place = ["width", "asked", "share"]
    dealt = ours.unionByName(theirs).repartition(*place).sortWithinPartitions(*place, "block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, best, least = None, None, None

        def result() -> pa.RecordBatch:
            q, ids, score = best
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (queries.ids[q], ids, score)], names=["query_id", "vec_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                block, ids, values = (batch.column(c)[row].as_py() for c in ("block", "ids", "values"))
                if block < 0:
                    if queries is not None:
                        yield result()
                    queries = _tile(ids, values)
                    best, least = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), np.full(len(queries.ids), -np.inf)
                    continue
                candidates = _thinned(_tile(ids, values), k)
                q, c, score = best_pairs(queries, candidates, k, least)
                q, ids, score = (np.concatenate(x) for x in zip(best, (q, candidates.ids[c], score)))
                order = np.lexsort((ids, -score, q))
                q, ids, score = q[order], ids[order], score[order]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                best = q[rank < k], ids[rank < k], score[rank < k]
                # Rounding may part equal scores, so the bound is a little lower than the k-th best.
                last = rank == k - 1
                least[q[last]] = score[last] - 1e-9 * (1 + np.abs(score[last]))
        if queries is not None:
            yield result()

    def merge(found: pd.DataFrame) -> pd.DataFrame:
        top = heapq.nsmallest(k, zip((-found["score"]).tolist(), found["vec_id"].tolist()))
        return pd.DataFrame(
            {"query_id": found["query_id"].iloc[0], "rank": range(1, len(top) + 1), "vec_id": [i for _, i in top], "score": [-s for s, _ in top]}
        )

    found = dealt.mapInArrow(compare, "query_id long, vec_id long, score double")
    return found.groupBy("query_id").applyInPandas(merge, "query_id long, rank int, vec_id long, score double")
