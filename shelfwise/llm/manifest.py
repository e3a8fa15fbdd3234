"""A Merkle tree over a dataset's rows, to prove which rows belong to it.

Rows are leaves, grouped into parts.  Within a part, leaves stand in the
order of their ids; every ``FAN_OUT`` consecutive nodes hash into their
parent until one is left, the part's root.  The parts' roots hash into the
dataset's root in the same way.  A node's hash is the SHA-256 of its
children's hashes in lower-case hex.

The tree is stored in pages of ``LEVELS`` levels.  A page keeps, for each
parent, a copy of the running hash before each child's slot.  To fold a row
back into the root, each parent on its way resumes the copy of its slot and
hashes only the replaced child and the siblings to its right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.workspace import stored

FAN_OUT = 2
#: Levels of a page, which holds up to FAN_OUT ** LEVELS nodes.
LEVELS = 10

_NODE = "part long, number long, size long, digest string"
_PATH = "part long, number long, lefts array<string>, rights array<string>, subroot string, root string"


def row_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the value's length in UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Page:
    """Some levels of the tree over consecutive nodes, with the hash states that folding resumes."""

    def __init__(self, digests: list[str], levels: int, fan_out: int):
        self.fan_out, self.rows, self.states = fan_out, [digests], []
        for _ in range(levels):
            parents, states = [], []
            for at in range(0, len(self.rows[-1]), fan_out):
                running, before = hashlib.sha256(), []
                for child in self.rows[-1][at : at + fan_out]:
                    before.append(running.copy())
                    running.update(child.encode())
                parents.append(running.hexdigest())
                states.append(before)
            self.rows.append(parents)
            self.states.append(states)

    def siblings(self, place: int) -> list[tuple[str, str]]:
        """What stands left and right of a node in its run, joined, and so for each of its ancestors."""
        out = []
        for row in self.rows[:-1]:
            first = place - place % self.fan_out
            out.append(("".join(row[first:place]), "".join(row[place + 1 : first + self.fan_out])))
            place //= self.fan_out
        return out

    def fold(self, place: int, digest: str) -> str:
        """The page's top hash with another ``digest`` at ``place``."""
        for row, states in zip(self.rows, self.states):
            parent, slot = divmod(place, self.fan_out)
            running = states[parent][slot].copy()
            running.update("".join([digest, *row[place + 1 : (parent + 1) * self.fan_out]]).encode())
            digest, place = running.hexdigest(), parent
        return digest


def _height(size: int, fan_out: int, most: int) -> int:
    """Levels above ``size`` nodes until one is left, at most a page's."""
    levels, span = 0, 1
    while span < size and levels < most:
        levels, span = levels + 1, span * fan_out
    return levels


def _numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``, each row's place (from 0) in the order of the columns, null first."""
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumns({"__task": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}), name)
    tasks = placed.groupBy("__task").agg(F.count(F.lit(1)).alias("rows"), F.min("__row").alias("first"))
    before = F.sum("rows").over(Window.orderBy("__task")) - F.col("rows")
    shift = tasks.select("__task", (before - F.col("first")).alias("__shift"))
    return placed.join(shift, "__task").withColumn(name, F.col("__row") + F.col("__shift")).drop("__task", "__row", "__shift")


def _each_page(pages: DataFrame, emit: Callable[[dict, Page], Iterator[tuple]], schema: str, fan_out: int) -> DataFrame:
    """Build the tree of every page and return the rows that ``emit`` makes of it."""
    fields, most = [part.split() for part in schema.split(", ")], LEVELS
    kinds = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                page = Page([n["digest"] for n in row["nodes"]], _height(row["size"], fan_out, most), fan_out)
                columns = zip(*emit(row, page))
                yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])

    return pages.mapInArrow(run, schema)


def _pages(nodes: DataFrame, fan_out: int, name: str) -> DataFrame:
    """``(part, page, size, nodes)``: consecutive nodes of each part, packed."""
    members = F.struct("number", *[c for c in nodes.columns if c not in ("part", "number", "size")])
    page = F.floor(F.col("number") / F.lit(fan_out**LEVELS)).alias("page")
    return stored(nodes.groupBy("part", page, "size").agg(F.array_sort(F.collect_list(members)).alias("nodes")), name)


def _grown(nodes: DataFrame, fan_out: int) -> tuple[list[DataFrame], DataFrame]:
    """The pages of every storey over ``nodes``, lowest first, and each part's single top node."""
    span, storeys = fan_out**LEVELS, []

    def top(row: dict, page: Page) -> Iterator[tuple]:
        yield row["part"], row["page"], -(-row["size"] // span), page.rows[-1][0]

    while True:
        storeys.append(_pages(nodes, fan_out, "manifest_pages"))
        nodes = stored(_each_page(storeys[-1], top, _NODE, fan_out), "manifest_nodes")
        if nodes.where("size > 1").isEmpty():
            return storeys, nodes


def _paths(pages: DataFrame, above: DataFrame, fan_out: int) -> DataFrame:
    """Each node's way to the root, as rows of ``_PATH``, from those of the pages' top nodes."""

    def down(row: dict, page: Page) -> Iterator[tuple]:
        for place, node in enumerate(row["nodes"]):
            lefts, rights = ([s[side] for s in page.siblings(place)] for side in (0, 1))
            yield row["part"], node["number"], lefts + row["lefts"], rights + row["rights"], row["subroot"], row["root"]

    return stored(_each_page(_under(pages, above), down, _PATH, fan_out), "manifest_paths")


def _under(pages: DataFrame, above: DataFrame) -> DataFrame:
    return pages.join(above.withColumnRenamed("number", "page"), ["part", "page"])


def manifest(rows: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof, folded_root)`` for every row.

    Needs ``doc_id`` (long), ``part`` (string), ``leaf`` and ``claimed``
    (digests as ``row_digest`` makes them); other columns are not read.
    ``leaf`` is the digest that the tree is built of, ``claimed`` that of the
    row as it is now, which ``folded_root`` puts in the leaf's place: the row
    is unchanged if that equals ``root``.  A null claim stands for the leaf.

    ``subroot`` is the root of the row's part.  Parts are ordered by name,
    null first, and a null part is one like any other.  ``proof`` joins the
    siblings' digests from the leaf to the root, each run from left to right.
    Rows of one part that share an id stand in the order of their digests,
    null ids first.  A single row is its own root and has an empty proof.  An
    empty table gives an empty result.
    """
    known = rows.select("part", "doc_id", "leaf", F.coalesce("claimed", "leaf").alias("claimed"))
    placed = stored(_numbered(known, ["part", "doc_id", "leaf"], "place"), "manifest_leaves")
    parts = placed.groupBy("part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    parts = stored(_numbered(parts, ["part"], "part_number"), "manifest_parts").withColumnRenamed("part", "name")
    leaves = placed.join(parts, F.col("part").eqNullSafe(F.col("name"))).select(
        F.col("part_number").alias("part"), (F.col("place") - F.col("first")).alias("number"), "size", F.col("leaf").alias("digest"), "doc_id", "claimed"
    )
    inner, subroots = _grown(leaves, fan_out)
    count = parts.count()
    outer, root = _grown(subroots.select(F.lit(0).cast("long").alias("part"), F.col("part").alias("number"), F.lit(count).cast("long").alias("size"), "digest"), fan_out)

    none = F.array().cast("array<string>")
    above = root.select("part", "number", none.alias("lefts"), none.alias("rights"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = reduce(lambda paths, pages: _paths(pages, paths, fan_out), reversed(outer), above)
    tops = above.select(F.col("number").alias("part"), "lefts", "rights", "root").join(subroots.select("part", "number", F.col("digest").alias("subroot")), "part")
    above = reduce(lambda paths, pages: _paths(pages, paths, fan_out), reversed(inner[1:]), tops)

    def prove(row: dict, page: Page) -> Iterator[tuple]:
        upper = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(row["lefts"], row["rights"])]
        rest = "".join(left + right for left, right in zip(row["lefts"], row["rights"]))
        for place, node in enumerate(row["nodes"]):
            digest = page.fold(place, node["claimed"])
            for before, right in upper:
                running = before.copy()
                running.update(digest.encode() + right)
                digest = running.hexdigest()
            proof = "".join(left + right for left, right in page.siblings(place)) + rest
            yield node["doc_id"], node["digest"], row["subroot"], row["root"], proof, digest

    out = "doc_id long, leaf string, subroot string, root string, proof string, folded_root string"
    return _each_page(_under(inner[0], above), prove, out, fan_out)
