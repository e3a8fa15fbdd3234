"""A training mix in which every source has its target share of the words.

``source_targets`` spreads the corpus's words over the sources by weight.  A
source whose target is r times its size contributes every document floor(r)
times, and one more time with probability r - floor(r).  Which documents get
that extra copy is a balanced sample, drawn with the cube method: inclusion
probabilities start as fractions and move along directions that keep both
the expected number of documents and the expected number of words, until
each is 0 or 1.

Sources are drawn in blocks of bounded size, so that a source of any size is
spread over many tasks.  A block stops when two constraints leave no
direction to move in; its few undecided documents go to the next round,
where they form new blocks.  The last round of a source lands: its remaining
``LANDING`` documents at most are settled together, by trying every choice
and taking the one nearest to the expected words, then documents.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.workspace import stored

#: Most copies of a document in a mix.
MAX_COPIES = 3
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Documents drawn together in one task.
BLOCK = 512
#: Tasks that number the rows of one unit.
SALTS = 64
#: Undecided documents that a source settles by trying every choice.
LANDING = 10


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space.  Null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)`` with one row per source.

    Sources take ``weights`` in the order of their names by code point, null
    last, over and over, and share the total size in that proportion.  No
    target exceeds ``max_copies`` times its source's size: the excess goes to
    the others by weight until none is above.  That is one common rate per
    unit of weight, found by raising it until the set of capped sources no
    longer grows; each step is one small aggregation.
    """
    ranked = stored(_ranked(sizes), "sources")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_copies))
    table = ranked.select("source", "source_size", weight.alias("weight"), cap.alias("cap"))
    rate, capped = 0.0, -1
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(rate)
        row = table.agg(
            F.sum("source_size").alias("total"),
            F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)).alias("held"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
            F.count(F.when(full, 1)).alias("capped"),
        ).first()
        if row["capped"] == capped or not row["open"]:
            break
        capped = row["capped"]
        rate = (row["total"] - row["held"]) / row["open"]
    return table.select("source", "source_size", F.least("cap", F.col("weight") * F.lit(rate)).alias("target"))


def _ranked(sizes: DataFrame) -> DataFrame:
    """Add ``rank`` (from 0) in the order of names, null last, without gathering the sources in one task."""
    order = [F.col("source").asc_nulls_last()]
    parts = stored(sizes.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "source_parts")
    before = parts.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    offset = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    inside = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return (
        parts.withColumn("inside", inside)
        .join(before.select("part", offset.alias("offset")), "part")
        .select("source", "source_size", (F.col("offset") + F.col("inside")).alias("rank"))
    )


def _flight(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator, stop: int) -> np.ndarray:
    """Move ``chances`` until at most ``stop`` (2 at least) lie between 0 and 1.

    Three open documents a, b, c always have a direction u with
    u_a + u_b + u_c = 0 and u_a*s_a + u_b*s_b + u_c*s_c = 0.  A step along u
    or -u, chosen so that no chance moves on average, settles one at least.
    """
    p, s, draws = chances.tolist(), sizes.tolist(), rng.random(len(chances)).tolist()
    waiting = [i for i, x in enumerate(p) if 0.0 < x < 1.0]
    left, at = len(waiting), 3
    trio = waiting[:3]
    while left > max(stop, 2):
        a, b, c = trio
        u = (s[b] - s[c], s[c] - s[a], s[a] - s[b])
        if not any(u):
            u = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / d if d > 0 else p[i] / -d for i, d in zip(trio, u) if d)
        down = min(p[i] / d if d > 0 else (1 - p[i]) / -d for i, d in zip(trio, u) if d)
        step = up if draws[left - 1] * (up + down) < down else -down
        for i, d in zip(trio, u):
            moved = p[i] + step * d
            p[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        still = [i for i in trio if 0.0 < p[i] < 1.0]
        left -= 3 - len(still)
        need = 3 - len(still)
        trio = still + waiting[at : at + need]
        at += need
    return np.array(p)


def _land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Settle the open documents by the choice that is nearest to their expected words, then documents."""
    open_ = np.flatnonzero((chances > 0) & (chances < 1))
    if not len(open_):
        return chances
    choices = np.array(list(itertools.product((0.0, 1.0), repeat=len(open_))))
    words = np.abs(choices @ sizes[open_] - chances[open_] @ sizes[open_])
    documents = np.abs(choices.sum(axis=1) - chances[open_].sum())
    out = chances.copy()
    out[open_] = choices[np.lexsort((documents, words))[0]]
    return out


def _draw(units: DataFrame, level: int, last: bool, seed: int) -> DataFrame:
    """One round: every block of every source moves its documents' chances."""

    def move(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "size", "rows"], na_position="first", kind="stable")
        rng = np.random.default_rng([seed, level, int(key[1]) % 2**32])
        mass = block["size"].to_numpy("float64")
        chances = _flight(mass, block["chance"].to_numpy("float64"), rng, LANDING if last else 2)
        return block.assign(chance=_land(mass, chances) if last else chances)

    return units.groupBy("source", "block").applyInPandas(move, units.schema)


def mix_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """How often each document enters the mix.

    Takes ``(doc_id, source, size)`` and returns ``(doc_id, source, size,
    rows, source_size, target, copies)``, one row per distinct ``(doc_id,
    source, size)``: ``rows`` input rows share it, and together they enter
    ``copies`` times, as evenly as ``row_copies`` says.  The words taken from
    a source differ from its target by less than the size of a document.  The
    same input and seed give the same plan.
    """
    units = stored(sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "units")
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("units")
    )
    sources = stored(sources, "source_sizes")
    targets = source_targets(sources.select("source", "source_size"), weights, max_copies)
    counts = sources.select(F.col("source").alias("__s"), "units")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Equal rows are one unit: all whole copies are sure, and one more is drawn for what is left over.
    wanted = F.col("rate") * F.col("rows")
    plan = targets.join(counts, F.col("source").eqNullSafe(F.col("__s"))).select(
        F.col("source").alias("__source"), "source_size", "target", "units", rate.alias("rate")
    )
    plan = stored(plan, "source_plan")
    most = plan.agg(F.max("units")).first()[0] or 0
    place = F.xxhash64("doc_id", "size", F.lit(seed))
    moving = units.join(plan, F.col("source").eqNullSafe(F.col("__source"))).select(
        "doc_id", "source", "size", "rows", "source_size", "target", "units",
        F.when(F.col("size") > 0, F.floor(wanted)).otherwise(0).alias("whole"),
        F.when(F.col("size") > 0, wanted - F.floor(wanted)).otherwise(0.0).alias("chance"),
        F.pmod(place, F.ceil(F.col("units") / BLOCK)).alias("block"),
    )
    settled, level = [], 0
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    while True:
        last = most <= BLOCK
        moved = stored(_draw(moving, level, last, seed), "moved")
        settled.append(moved.where(~undecided))
        if last:
            break
        # A block leaves two documents open at most, so a source now has units / BLOCK * 2 of them.
        level, most = level + 1, -(-most // BLOCK) * 2
        left = F.ceil(F.col("units") / BLOCK) * 2
        moving = moved.where(undecided).withColumns({"units": left, "block": F.pmod(place, F.ceil(left / BLOCK))})
    done = settled[0]
    for more in settled[1:]:
        done = done.unionByName(more)
    copies = (F.col("whole") + F.round("chance")).cast("long")
    return done.select("doc_id", "source", "size", "rows", "source_size", "target", copies.alias("copies"))


def row_copies(number: Column) -> Column:
    """Copies of the row with this number (from 1) among the ``rows`` that share ``copies``."""
    return F.floor(F.col("copies") / F.col("rows")) + (number <= F.col("copies") % F.col("rows")).cast("long")


def _numbered(shared: DataFrame) -> DataFrame:
    """Add ``number`` (from 1 within a unit) to rows of units that have several, each unit dealt over ``SALTS`` tasks."""
    dealt = stored(shared.withColumn("salt", F.floor(F.rand(0) * SALTS)), "equal_rows")
    unit = ["unit.doc_id", "unit.source", "unit.size"]
    sizes = dealt.groupBy("unit", "salt").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select(F.col("unit").alias("of"), F.col("salt").alias("at"), (F.sum("n").over(Window.partitionBy("unit").orderBy("salt")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy(*unit, "salt").orderBy(F.lit(1)))
    same = F.col("unit").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("at"))
    return dealt.withColumn("inside", inside).join(before, same).withColumn("number", F.col("before") + F.col("inside"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as ``mix_plan`` says.

    Needs columns ``doc_id``, ``text`` and ``source``; all columns pass
    through unchanged, whatever their names.  Documents without words never
    enter.  A null source is a source of its own; a null id is an id like any
    other.  Rows that share id, source and size divide their copies as evenly
    as whole copies allow.  An empty table gives an empty mix.
    """
    unit = F.struct("doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = documents.select(F.struct(*[documents[name] for name in documents.columns]).alias("row"), unit.alias("unit"))
    plan = stored(mix_plan(rows.select("unit.*"), weights, max_copies, seed).where("copies > 0"), "copies")
    same = [F.col(f"unit.{name}").eqNullSafe(F.col(name)) for name in ("doc_id", "source", "size")]
    # Both sides grow with the corpus, so they are merged by key at every size.
    found = rows.join(plan.hint("merge"), same[0] & same[1] & same[2]).select("row", "unit", "rows", "copies")
    if plan.where("rows > 1").isEmpty():
        counted = found.select("row", row_copies(F.lit(1)).alias("times"))
    else:
        alone = found.where("rows = 1").select("row", row_copies(F.lit(1)).alias("times"))
        counted = alone.unionByName(_numbered(found.where("rows > 1")).select("row", row_copies(F.col("number")).alias("times")))
    repeated = counted.where("times > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    return repeated.select(*[F.col("row").getField(name).alias(name) for name in documents.columns])
