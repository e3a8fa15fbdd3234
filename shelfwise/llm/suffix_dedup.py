"""Removal of byte strings that occur more than once, by prefix-free parsing.

Every text is cut into phrases at triggers, the places where a rolling hash
is smallest.  The trigger of a window of ``length`` bytes depends on those
bytes alone, so equal windows have the same trigger at the same distance, and
every window belongs to exactly one phrase.  A phrase's row holds the hash of
its trigger and that of all bytes that its windows cover.

* A trigger that occurs once has no repeated window.
* Where all phrases of a trigger are equal, all their windows are repeated.
* Where they differ, some windows may be equal still.  Only these phrases are
  sorted: a suffix array of the dictionary (phrases up to the end of their
  trigger) and one of the parse (what follows the trigger) combine into the
  order of the corpus, in which equal windows stand side by side.

Natural text leaves a few hundredths of the phrases to the last case.  They
are sorted in slices of bounded size; where a trigger has several slices,
the slices' windows meet in a grouped aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.workspace import stored

#: Bytes of a trigger, and of text that is parsed at once.
TRIGGER = 50
PIECE = 1 << 20
#: Different phrases of one trigger that are sorted together.
SLICE = 2000

_PLACE_BITS = 21
_PLACES = np.uint64((1 << _PLACE_BITS) - 1)
_BASE = 0x9E3779B97F4A7C15
_PHRASES = "doc_id long, text_key long, start long, windows int, copies int, trigger int, core long, covered long"
_FOUND = "doc_id long, text_key long, start long, windows int, digest binary"


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and the powers of the hash's base and of its inverse."""
    powers = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        power = np.full(size + 1, base, np.uint64)
        power[0] = 1
        powers.append(np.multiply.accumulate(power))
    return np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64), *powers


def _spread(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def parse(text: np.ndarray, owners: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The phrases of joined texts, as columns.

    ``text`` holds bytes and ``owners`` the number of the text that each byte
    belongs to.  ``start`` is a phrase's first window, ``windows`` their
    number, ``trigger`` the trigger's distance from ``start``.  Equal phrases
    that follow each other, as in a run of one character, share a row, with
    their number in ``copies`` and all their windows in ``windows``.
    """
    numbers, powers, inverse = _tables(1 << _PLACE_BITS)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(numbers[text] * powers[: len(text)], out=sums[1:])
    grams = _spread((sums[TRIGGER:] - sums[:-TRIGGER]) * inverse[: len(text) - TRIGGER + 1])
    # Of equal hashes the last one in a window is its trigger.
    ranked = (grams & ~_PLACES) | (_PLACES - np.arange(len(grams), dtype=np.uint64))
    triggers = (_PLACES - (_smallest(ranked, length - TRIGGER + 1) & _PLACES)).astype(np.int64)
    windows = np.flatnonzero(owners[: len(triggers)] == owners[length - 1 :])
    triggers = triggers[windows]
    first = np.flatnonzero(np.r_[True, (np.diff(triggers) != 0) | (np.diff(windows) != 1)][: len(windows)])
    start, count = windows[first], np.diff(np.r_[first, len(windows)])
    trigger = triggers[first]
    core = grams[trigger]
    covered = _spread((sums[start + count - 1 + length] - sums[start]) * inverse[start] + count.astype(np.uint64))
    owner = owners[start]
    same = (core[1:] == core[:-1]) & (covered[1:] == covered[:-1]) & (owner[1:] == owner[:-1]) & (start[1:] == start[:-1] + count[:-1])
    head = np.flatnonzero(np.r_[True, ~same][: len(start)])
    copies = np.diff(np.r_[head, len(start)])
    return {
        "owner": owner[head],
        "start": start[head],
        "windows": (count[head] * copies).astype(np.int32),
        "copies": copies.astype(np.int32),
        "trigger": (trigger - start)[head].astype(np.int32),
        "core": core[head].view(np.int64),
        "covered": covered[head].view(np.int64),
    }


def _pieces(texts: pa.Array, length: int, piece: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(bytes, owners, shift)``: joined texts of about ``piece`` bytes.

    ``owners`` are rows of ``texts``; ``shift`` leads from a place in the
    piece to one in the owner's text.  Longer texts go in several pieces that
    overlap by less than a window.
    """
    waiting, size = [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = [len(part) for _, _, part in waiting]
        starts = np.cumsum([0, *sizes[:-1]])
        shift = np.array([at for _, at, _ in waiting]) - starts
        return (
            np.frombuffer(b"".join(part for _, _, part in waiting), np.uint8),
            np.repeat([row for row, _, _ in waiting], sizes),
            np.repeat(shift, sizes),
        )

    for row, text in enumerate(texts):
        content = memoryview(text.as_buffer()) if text.is_valid else b""
        for at in range(0, len(content) - length + 1, piece):
            part = content[at : at + piece + length - 1]
            if size and size + len(part) > piece:
                yield joined()
                waiting, size = [], 0
            waiting.append((row, at, part))
            size += len(part)
    if waiting:
        yield joined()


def _phrases(keyed: DataFrame, length: int) -> DataFrame:
    names, piece = [part.split()[0] for part in _PHRASES.split(", ")], PIECE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, owners, shift in _pieces(batch.column("text"), length, piece):
                found = parse(text, owners, length)
                rows = pa.array(found.pop("owner"))
                found["start"] = found["start"] + shift[found["start"]]
                columns = {name: batch.column(name).take(rows) for name in ("doc_id", "text_key")}
                columns |= {name: pa.array(values) for name, values in found.items()}
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    return keyed.select("doc_id", "text_key", "text").mapInArrow(run, _PHRASES)


def _suffix_ranks(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank of the suffix at each place of joined phrases, each phrase ending at ``ends``; equal suffixes share one."""
    places = np.arange(len(text))
    left = ends - places
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    keys = np.minimum(left, 7).astype(np.uint64)
    for i in range(7):
        keys |= np.where(i < left, padded[i : i + len(text)], np.uint64(0)) << np.uint64(8 * (7 - i))
    ranks = np.unique(keys, return_inverse=True)[1].ravel()
    span, longest = 7, int(left.max(initial=0))
    while span < longest:
        after = np.where(left > span, ranks[np.minimum(places + span, len(text) - 1)] + 1, 0)
        ranks = np.unique(ranks * (len(text) + 1) + after, return_inverse=True)[1].ravel()
        span *= 2
    return ranks


class _Parse:
    """Strings in ascending order, with the length of the beginning that any two of them share."""

    def __init__(self, strings: list[bytes]):
        ordered = sorted(set(strings))
        number = {s: i for i, s in enumerate(ordered)}
        self.ranks = np.array([number[s] for s in strings])
        self.sizes = np.array([len(s) for s in ordered])
        width = int(self.sizes.max())
        table = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in ordered), np.uint8).reshape(-1, width)
        differ = table[1:] != table[:-1]
        shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        self.shared = [np.minimum(shared, np.minimum(self.sizes[1:], self.sizes[:-1]))]
        while len(self.shared[-1]) > 1 << (len(self.shared) - 1):
            last, step = self.shared[-1], 1 << (len(self.shared) - 1)
            self.shared.append(np.minimum(last[:-step], last[step:]))

    def common(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Bytes shared by the beginnings of the strings ranked ``low`` and ``high`` (``low <= high``)."""
        out = self.sizes[low].copy()
        level = np.zeros(len(low), np.int64)
        apart = high > low
        level[apart] = np.log2(high[apart] - low[apart]).astype(np.int64)
        for i, shared in enumerate(self.shared):
            at = np.flatnonzero(apart & (level == i))
            out[at] = np.minimum(shared[low[at]], shared[high[at] - (1 << i)])
        return out


def corpus_order(contexts: list[bytes], triggers: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(context, window, group)`` of every window, ordered so that equal windows stand together and share a group.

    A context holds all bytes that its phrase's windows cover, and
    ``triggers`` the place of the trigger in it.
    """
    phrases = [c[: t + TRIGGER] for c, t in zip(contexts, triggers.tolist())]
    dictionary = {p: i for i, p in enumerate(dict.fromkeys(phrases))}
    sizes = np.array([len(p) for p in dictionary])
    starts = np.cumsum(sizes) - sizes
    ranks = _suffix_ranks(np.frombuffer(b"".join(dictionary), np.uint8), np.repeat(starts + sizes, sizes))
    following = _Parse([c[t:] for c, t in zip(contexts, triggers.tolist())])

    context = np.repeat(np.arange(len(contexts)), windows)
    window = np.arange(len(context)) - np.repeat(np.cumsum(windows) - windows, windows)
    suffix = ranks[starts[[dictionary[p] for p in phrases]][context] + window]
    after = following.ranks[context]
    order = np.lexsort((after, suffix))
    context, window, suffix, after = context[order], window[order], suffix[order], after[order]
    needed = length - (triggers[context] - window)
    equal = (suffix[1:] == suffix[:-1]) & (following.common(after[:-1], np.maximum(after[1:], after[:-1])) >= needed[1:])
    return context, window, np.cumsum(np.r_[0, ~equal])[: len(context)]


def _sorted_slices(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of phrases that differ from others of their trigger, as rows of ``_FOUND``.

    Rows with a digest are windows that another slice may hold as well.
    """
    names, most = [part.split()[0] for part in _FOUND.split(", ")], SLICE

    def solve(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        triggers, windows = (np.array([r[c] for r in rows], np.int64) for c in ("trigger", "windows"))
        context, window, group = corpus_order([r["context"] for r in rows], triggers, windows, length)
        repeated = np.bincount(group)[group] > 1
        once, shared = (np.array([r[c] for r in rows]) for c in ("once", "split"))
        out = []
        # Runs of repeated windows of phrases that occur once; all windows of the others are known to be repeated.
        before = np.cumsum(windows) - windows
        marked = np.zeros(windows.sum(), bool)
        marked[before[context] + window] = repeated & once[context]
        owner = np.repeat(np.arange(len(rows)), windows)
        edge = np.r_[True, (marked[1:] != marked[:-1]) | (owner[1:] != owner[:-1])]
        first = np.flatnonzero(edge)
        for at, count in zip(first, np.diff(np.r_[first, len(marked)])):
            if marked[at]:
                row = rows[owner[at]]
                out.append((row["doc_id"], row["text_key"], row["start"] + int(at - before[owner[at]]), int(count), None))
        for at in np.flatnonzero(np.r_[True, np.diff(group) > 0][: len(group)] & shared[context]):
            row, w = rows[context[at]], int(window[at])
            digest = hashlib.blake2b(row["context"][w : w + length], digest_size=16).digest()
            out.append((row["doc_id"], row["text_key"], row["start"] + w, int(once[context[at]] and not repeated[at]), digest))
        if out:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if rows and all(row[c] == rows[-1][c] for c in place):
                    continue  # equal rows of the table sent the same phrase
                # A slice is never parted; small ones are sorted together.
                if len(rows) >= most and any(row[c] != rows[-1][c] for c in place[:2]):
                    yield from solve(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield from solve(rows)

    place = ["core", "slice", "doc_id", "text_key", "start"]
    dealt = contexts.repartition("core", "slice").sortWithinPartitions(*place)
    return dealt.mapInArrow(run, _FOUND)


def _contexts(keyed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` phrases with the bytes that their windows cover."""
    lists = wanted.groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).agg(
        F.collect_list(F.struct("start", "windows", "trigger", "core", "slice", "split", "once")).alias("phrases")
    )
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key"))
    held = keyed.join(lists.hint("merge"), same)
    content = F.col("text").cast("binary")
    each = held.select("doc_id", "text_key", content.alias("content"), F.explode("phrases").alias("p")).select("doc_id", "text_key", "content", "p.*")
    covered = F.substring("content", F.col("start").cast("int") + 1, F.col("windows") + F.lit(length - 1))
    return each.withColumn("context", covered).drop("content")


def repeated_windows(documents: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, text_key, start, windows)``: runs of places where a repeated string of ``length`` bytes starts.

    ``text_key`` is ``xxhash64(text)``; together with the id it names a text.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    phrases = stored(_phrases(keyed.where(F.octet_length("text") >= length), length), "phrases")
    cores = phrases.groupBy("core").agg(F.sum("copies").alias("n"), F.min("covered").alias("least"), F.max("covered").alias("most")).where("n > 1")
    cores = cores.select(F.col("core").alias("__core"), (F.col("least") != F.col("most")).alias("mixed"))
    shared = stored(phrases.join(cores.hint("merge"), F.col("core") == F.col("__core")).drop("__core"), "shared_phrases")
    runs = ["doc_id", "text_key", "start", "windows"]
    alike = shared.where("not mixed").select(*runs)

    # One phrase stands for its copies; all windows of a phrase with copies are repeated.
    member = F.struct("doc_id", "text_key", "start", (F.col("windows") / F.col("copies")).cast("int").alias("windows"), "trigger")
    kinds = stored(shared.where("mixed").groupBy("core", "covered").agg(F.sum("copies").alias("n"), F.min(member).alias("one")), "phrase_kinds")
    copied = kinds.where("n > 1").select(F.col("core").alias("__core"), F.col("covered").alias("__covered"))
    same = (F.col("core") == F.col("__core")) & (F.col("covered") == F.col("__covered"))
    copies = shared.where("mixed").join(copied.hint("merge"), same).select(*runs)

    slices = kinds.groupBy("core").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"))
    wanted = kinds.join(slices.hint("merge"), "core").select(
        "one.*", "core", F.pmod("covered", "slices").cast("int").alias("slice"), (F.col("slices") > 1).alias("split"), (F.col("n") == 1).alias("once")
    )
    found = stored(_sorted_slices(_contexts(keyed, wanted, length), length), "sorted_windows")
    across = found.where("digest is not null").groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    met = found.where("digest is not null and windows > 0").join(across.hint("merge"), "digest").select(*runs)
    return alike.unionByName(copies).unionByName(found.where("digest is null").select(*runs)).unionByName(met)


def remove_repeated_bytes(documents: DataFrame, length: int = 200) -> DataFrame:
    """Every row of ``documents`` with ``kept``, its text's bytes without those that a repeated string covers.

    A string of ``length`` UTF-8 bytes is repeated if it also starts anywhere
    else, in the same text or another; strings never reach across texts.
    *All* its occurrences go, and all are judged on the texts as given.

    Needs columns ``doc_id`` and ``text``; the others pass through, but
    columns named like the new ones are replaced: ``kept`` (binary, since a
    cut may split a character), ``n_bytes``, ``n_removed`` and ``n_spans``
    (runs of removed bytes), all long.  Null texts count as empty, and texts
    shorter than ``length`` are kept whole.  Equal rows are copies of each
    other, so they lose their text.  An empty table gives an empty result.
    """
    new = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    names = [c for c in documents.columns if c not in new]
    runs = stored(repeated_windows(documents, length), "repeated_windows")
    lists = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    # Positions stand for names, so that no column of the input can clash with one needed here.
    left = documents.select(F.struct(*names).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    right = lists.select(F.col("doc_id").alias("their_id"), F.col("text_key").alias("their_key"), "runs")
    joined = left.join(right.hint("merge"), F.col("id").eqNullSafe(F.col("their_id")) & (F.col("key") == F.col("their_key")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            out = []
            for text, places in zip(rows.field("text"), batch.column("runs")):
                content = bytes(text.as_buffer()) if text.is_valid else b""
                spans: list[list[int]] = []
                for start, windows in sorted((r["start"], r["windows"]) for r in places.as_py() or ()):
                    end = start + windows + length - 1
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *(x for span in spans for x in span), len(content)]
                kept = b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((kept, len(content), len(content) - len(kept), len(spans)))
            columns = [rows.field(i) for i in range(len(names))]
            columns += [pa.array(c, k) for c, k in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=names + list(new))

    schema = documents.select(*names).schema
    for name, kind in new.items():
        schema = schema.add(name, kind)
    return joined.select("row", "runs").mapInArrow(cut, schema)
