"""Join of documents whose sets of word n-grams are similar.

Two documents link when the Jaccard similarity of their n-gram sets reaches
a threshold.  The join is exact and works in four steps:

1. Every text becomes its set of hashed n-grams.  Equal sets are one class.
2. N-grams are hashed into as many groups as leave at least one group equal
   in any two sets that can link (they differ in fewer n-grams than there
   are groups).  Classes that share the content of enough groups may
   link; the connected components of that relation are blocks, and no link
   leaves one.
3. Inside a block, each class is a point: its number of n-grams per group.
   An R-tree over the points finds pairs whose overlap, bounded by the sum
   of the smaller coordinates, can reach the threshold, and the survivors
   are verified on the sets.  Large blocks are cut into tiles, and every
   pair of tiles is its own task.
4. The verified links' components are the result.  A class takes part once,
   however many copies it has, and a task returns one row per class, never
   all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.membership import member_test
from shelfwise.llm.workspace import stored

#: Classes of a block that one tile holds: as few as leave the block TILES of them, within these bounds.
TILE = 100
LARGEST_TILE = 500
TILES = 24
#: Parts that the members of a large block are split into where they meet its size.
SALTS = 32
#: Groups of the count vectors, entries of a leaf, and children of a node.
COORDINATES = 64
FANOUT = 16
#: Entries after which a task forgets the classes it has seen.
MEMORY = 1_000_000
#: Signatures that a task gathers before it packs them.
PACK = 2**19
#: N-grams whose signatures one bucket holds, about, and a signature there: 48 bits of its hash, its class, and how many any linked set shares.
BUCKET = 2**20
ENTRY = np.dtype([("content", "<u4"), ("rest", "<u2"), ("class", "<i8"), ("needed", "u1")])
#: Most classes that share a signature and are still counted pair by pair.
FEW = 16

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_HALF = np.uint64(32)
_KEPT = np.uint64(2**48 - 1)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _HALF)) * _MIX[0]
    return (x ^ (x >> _HALF)) * _MIX[3]


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a UTF-8 text's word n-grams.

    Upper-case A-Z count as lower case and words are runs of characters
    other than ASCII white space.  A text of fewer words than ``words`` is
    one n-gram; one without words has none.  Words are hashed each time: a
    table of them would be no faster, and as large as the corpus's vocabulary.
    """
    tokens = text.lower().split() if text else []
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    span = min(words, len(h))
    out = np.full(len(h) - span + 1, span, np.uint64)
    for k in range(span):
        out = _scramble(out + h[k : len(h) - span + 1 + k])
    return np.unique(out)


class Bands:
    """Ranges of set size, each with its own number of groups.

    A set belongs to the band of its size and, if a larger partner could
    fall in the next band, to that one too, so two sets that can link always
    share the larger one's band.
    """

    def __init__(self, percent: int):
        self.percent = percent
        edges = [1]
        while edges[-1] < 2**40:
            edges.append(max(edges[-1] + 1, edges[-1] * 100 // percent + 1))
        self.edges = np.array(edges)

    def of(self, size: int) -> list[tuple[int, int]]:
        """``(band, groups)`` of each band of a set of this size."""
        band = int(np.searchsorted(self.edges, size, side="right")) - 1
        reach = size * 100 // self.percent >= self.edges[band + 1]
        return [(b, self.groups(b)) for b in (band, band + 1)[: 1 + reach]]

    def groups(self, band: int) -> int:
        """More groups than two linked sets can differ in, by a few that may be empty."""
        most = self.differing(band)
        return most + 3 + most // 6

    def differing(self, band: int) -> int:
        """Most n-grams in only one of two linked sets, the larger of which is in this band."""
        largest = int(self.edges[band + 1]) - 1
        return 2 * largest * (100 - self.percent) // (100 + self.percent)

    def signatures(self, grams: np.ndarray) -> tuple[np.ndarray, int]:
        """A hash of each group's content, for each band of the set, and how many of them any linked set shares.

        Two linked sets have equal content in all groups but ``differing``
        ones.  Unless a set has as many empty groups as that leaves, one of
        the equal ones holds n-grams; just otherwise do empty groups count.
        Such a set is sure of one shared group only, since a partner that
        fills more groups has no hashes of its empty ones.
        """
        out, least = [], []
        spread = _scramble(grams)
        for band, groups in self.of(len(grams)):
            of = (spread % np.uint64(groups)).astype(np.int64)
            order = np.argsort(of, kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(of[order]) > 0])
            content = np.add.reduceat(_scramble(spread[order] + _MIX[1]), starts)
            filled = of[order][starts]
            least.append(len(filled) - self.differing(band))
            if least[-1] <= 0:
                least[-1] = 1
                empty = np.setdiff1d(np.arange(groups), filled)
                filled, content = np.r_[filled, empty], np.r_[content, np.zeros(len(empty), np.uint64)]
            out.append(_scramble(content + _scramble((filled + (band << 32)).astype(np.uint64))))
        return np.concatenate(out), min(least)


def _class(grams: np.ndarray) -> int:
    """Name of all sets equal to this one."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63


def _profiles(documents: DataFrame, words: int) -> DataFrame:
    """``(doc_id, text_key, n_shingles, class)``: the size and class of each document's set."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names = [], []
            for text in batch.column("text").cast(pa.binary()):
                grams = shingle_set(text.as_py(), words)
                sizes.append(len(grams))
                names.append(_class(grams) if len(grams) else None)
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "class"])

    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(scan, "doc_id long, text_key long, n_shingles long, class long")


def _packed_signatures(documents: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """``(bucket, entries)``: the signatures of all classes as arrays of ``ENTRY``, dealt over buckets.

    A corpus has a signature for every few words, nearly all of them unique.
    Packed, they take less room in a shuffle than the texts.  A task leaves
    out copies of a class that it has met.
    """

    def pack(found: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
        lengths = [len(signatures) for signatures, _, _ in found]
        signatures = np.concatenate([signatures for signatures, _, _ in found])
        bucket = (signatures & _KEPT) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        entries = np.empty(len(signatures), ENTRY)
        entries["content"] = signatures[order].astype(np.uint32)
        entries["rest"] = (signatures[order] >> _HALF).astype(np.uint16)
        entries["class"] = np.repeat([name for _, name, _ in found], lengths)[order]
        entries["needed"] = np.repeat([min(least, 255) for _, _, least in found], lengths)[order]
        filled, starts = np.unique(bucket[order], return_index=True)
        parts = [part.tobytes() for part in np.split(entries, starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int64)), pa.array(parts, pa.binary())], names=["bucket", "entries"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, classes = Bands(percent), set()
        found, held = [], 0
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                grams = shingle_set(text.as_py(), words)
                if not len(grams) or (name := _class(grams)) in classes:
                    continue
                if len(classes) >= MEMORY:
                    classes.clear()
                classes.add(name)
                signatures, least = bands.signatures(grams)
                found.append((signatures, name, least))
                held += len(signatures)
                if held >= PACK:
                    yield pack(found)
                    found, held = [], 0
        if found:
            yield pack(found)

    return documents.select("text").mapInArrow(scan, "bucket long, entries binary")


def _shared_signatures(packed: DataFrame) -> DataFrame:
    """``(signature, class, needed, many)`` of every signature that several classes have, ``many`` if more than ``FEW``."""

    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        entries = np.frombuffer(b"".join(group["entries"]), ENTRY)
        content, name = entries["content"] + (entries["rest"].astype(np.int64) << 32), entries["class"]
        order = np.lexsort((name, content))
        again = (np.diff(content[order]) == 0) & (np.diff(name[order]) == 0)
        order = order[np.r_[True, ~again]]
        same = np.diff(content[order]) == 0
        order = order[np.r_[same, False] | np.r_[False, same]]
        sharing = np.unique(content[order], return_inverse=True, return_counts=True)
        many = (sharing[2] > FEW)[sharing[1]]
        return pd.DataFrame({"signature": content[order], "class": name[order], "needed": entries["needed"][order].astype(np.int32), "many": many})

    return packed.groupBy("bucket").applyInPandas(repeated, "signature long, class long, needed int, many boolean")


def _blocks(shared: DataFrame) -> DataFrame:
    """``(node, label)``: the block of every class that may link.

    Two classes join a block only if they can share as many groups as a link
    takes, or chance matches would join ever more of a growing corpus.  Groups
    that few classes share are counted for each pair.  Those that many share
    aren't: each class may have all of its own in common with any other, and
    what it then still lacks, the pair's count has to reach.
    """
    counts = shared.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.min("needed").alias("needed"), F.count_if("many").cast("int").alias("common"))
    able = counts.where("n >= needed").select("class", (F.col("needed") - F.col("common")).alias("lack"))
    left = stored(shared.select("signature", "class", "many").join(able, "class"), "able")
    few = left.where("not many").select("signature", F.col("class").alias("a"), F.col("lack").alias("lack_a"))
    others = few.select("signature", F.col("a").alias("b"), F.col("lack_a").alias("lack_b"))
    pairs = few.join(others, "signature").where("a < b").groupBy("a", "b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("n"), F.max(F.greatest("lack_a", "lack_b")).alias("lack")).where("n >= lack")
    crowd = left.where("many and lack <= 0").select("signature", F.col("class").alias("b"))
    heads = crowd.groupBy("signature").agg(F.min("b").alias("a"))
    return connected_components(pairs.select("a", "b").unionByName(crowd.join(heads, "signature").select("a", "b")))


class CountTree:
    """R-tree over count vectors, packed bottom-up from points in sorted order.

    A node keeps the largest count per coordinate and the sizes of the sets
    below it, which bound from above what any of them can share with a probe.
    """

    def __init__(self, counts: np.ndarray):
        sizes = counts.sum(axis=1)
        self.order = np.lexsort((*counts.T[:4], sizes))
        top, least = counts[self.order], sizes[self.order]
        self.levels = [(top, least)]
        while len(top) > 1:
            starts = np.arange(0, len(top), FANOUT)
            top, least = np.maximum.reduceat(top, starts), np.minimum.reduceat(least, starts)
            self.levels.append((top, least))

    def may_link(self, probe: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the points whose overlap bound with ``probe`` reaches the threshold."""
        nodes, size = np.arange(len(self.levels[-1][0])), int(probe.sum())
        for depth in range(len(self.levels) - 1, -1, -1):
            top, least = self.levels[depth]
            shared = np.minimum(top[nodes], probe).sum(axis=1)
            nodes = nodes[(100 + percent) * shared >= percent * (size + least[nodes])]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def _link_tiles(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles of sets, or within one: each set's representative and number of links."""
    sets = left + (right or [])
    size = np.array([len(s) for s in sets])
    ends = np.cumsum(size)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    counts = np.zeros((len(sets), COORDINATES), np.int64)
    np.add.at(counts, (np.repeat(np.arange(len(sets)), size), codes % COORDINATES), 1)
    base = len(left) if right is not None else 0
    tree = CountTree(counts[base:])
    root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    marked = np.zeros(codes.max() + 1, bool)
    for i in range(len(left)):
        near = base + tree.may_link(counts[i], percent)
        near = near[near > i]
        if not len(near):
            continue
        own = codes[ends[i] - size[i] : ends[i]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[codes[ends[j] - size[j] : ends[j]]]) for j in near])
        marked[own] = False
        near = near[100 * shared >= percent * (size[i] + size[near] - shared)]
        links[i] += len(near)
        links[near] += 1
        together = np.unique(root[np.r_[i, near]])
        if len(together) > 1:
            root[np.isin(root, together)] = together[0]
    return root, links


def _verified(members: DataFrame, percent: int) -> DataFrame:
    """``(a, b, links)``: each class, a class that its links reach, and how many it has in one pair of tiles."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["tile", "class"], kind="stable")
        sets = [np.frombuffer(s, np.uint64) for s in group["grams"]]
        split = int((group["tile"] == group["tile"].iloc[0]).sum())
        alone = group["one"].iloc[0] == group["other"].iloc[0]
        names = group["class"].to_numpy()
        if not alone and split == len(names):
            return pd.DataFrame({"a": names[:0], "b": names[:0], "links": names[:0]})
        root, links = _link_tiles(sets if alone else sets[:split], None if alone else sets[split:], percent)
        found = links > 0
        return pd.DataFrame({"a": names[found], "b": names[root[found]], "links": links[found]})

    # Blocks of one tile need no size, so this table has at most one row and its salts per TILE members.
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE)
    sizes = stored(sizes.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), "sizes")
    salted = members.withColumn("salt", F.pmod(F.xxhash64("class"), F.lit(SALTS)).cast("int"))
    each = F.least(F.greatest(F.lit(TILE), F.ceil(F.col("n") / TILES)), F.lit(LARGEST_TILE))
    tiles = F.coalesce(F.ceil(F.col("n") / each), F.lit(1).cast("long"))
    dealt = salted.join(sizes, ["label", "salt"], "left").withColumn("tiles", tiles)
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("class", "label"), "tiles"))
    paired = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    paired = paired.select("class", "grams", "label", "tile", F.least("tile", "with").alias("one"), F.greatest("tile", "with").alias("other"))
    # Dealt by all three, or a partitioning by label alone would keep a block's pairs of tiles in one task.
    paired = paired.repartition("label", "one", "other")
    return paired.groupBy("label", "one", "other").applyInPandas(compare, "a long, b long, links long")


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id, n_links, component)`` for every row of ``documents``.

    Needs columns ``doc_id`` and ``text``; others are not read.  Two
    documents link when their sets of ``words``-word n-grams share at least
    ``percent`` hundredths of their union.  ``component_id`` is the smallest
    id that links reach, the document's own included, and ``n_links`` the
    number of different sets that its set links with, besides exact copies.
    ``component`` names the component by a hash, null without n-grams.
    ``text_key`` is ``xxhash64(text)``.  Null, empty and blank texts have no
    n-grams and link with nothing.  Repeated rows are copies of each other.
    A null id counts as no id: it is never a component's smallest, and a
    component of such rows alone has a null one.
    """
    profiles = stored(_profiles(documents, words), "profiles")
    buckets = 1 + (profiles.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET
    shared = stored(_shared_signatures(_packed_signatures(documents, words, percent, buckets)), "shared")
    blocks = stored(_blocks(shared), "blocks")
    place = F.struct("doc_id", "text_key")
    chosen = profiles.join(blocks, profiles["class"] == blocks["node"]).groupBy("class", "label").agg(F.min(place).alias("pick"))
    chosen = stored(chosen, "chosen")
    possible = member_test(chosen, F.xxhash64("pick.doc_id", "pick.text_key"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(possible(batch.column("key").to_numpy())))
            grams = [shingle_set(t.as_py(), words).tobytes() for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(grams, pa.binary())], names=["doc_id", "text_key", "grams"])

    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    texts = keyed.withColumn("key", F.xxhash64("doc_id", "text_key"))
    sets = texts.mapInArrow(gather, "doc_id long, text_key long, grams binary").select(place.alias("place"), "grams")
    # Both sides grow with the corpus, so they are merged by key at every size.
    found = sets.join(chosen.hint("merge"), F.col("place") == F.col("pick")).dropDuplicates(["place"])
    members = stored(found.select("class", "label", "grams"), "members")
    links = stored(_verified(members, percent), "links")
    groups = connected_components(links.select("a", "b"))
    degrees = links.groupBy("a").agg(F.sum("links").alias("n_links"))
    named = degrees.join(groups, F.col("a") == F.col("node"), "left").select("a", F.coalesce("label", "a").alias("label"), "n_links")
    smallest = profiles.groupBy("class").agg(F.min("doc_id").alias("least"))
    smallest = stored(smallest.join(named, F.col("class") == F.col("a"), "left").select("class", F.coalesce("label", "class").alias("label"), "least", F.coalesce("n_links", F.lit(0)).alias("n_links")), "classes")
    heads = smallest.groupBy("label").agg(F.min("least").alias("component_id"))
    result = stored(smallest.join(heads, "label").select(F.col("class").alias("__class"), "component_id", "n_links", F.col("label").alias("component")), "named")
    linked = profiles.where("class is not null").join(result, F.col("class") == F.col("__class"))
    alone = profiles.where("class is null")
    none = {"component_id": F.col("doc_id"), "n_links": F.lit(0).cast("long"), "component": F.lit(None).cast("long")}
    names = ["doc_id", "text_key", "n_shingles", *none]
    return linked.select(*names).unionByName(alone.withColumns(none).select(*names))
