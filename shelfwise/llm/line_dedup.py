"""Removal of repeated passages, found as windows of three consecutive lines.

Every run of ``WINDOW`` consecutive lines of every text is hashed.  A window
whose hash occurs more than once anywhere in the corpus is repeated; its
first occurrence (smallest document id, then earliest line) stays and every
later one is removed.  Overlapping windows cover a repeated passage of any
length, so the lines to remove are the union of the covered positions.  A
text of fewer lines is one window, so later copies of it go as well.  All of
it is built-in expressions; a passage shared by many documents is counted
with partial aggregation, and the join that marks its occurrences reads
stored tables, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.workspace import stored

WINDOW = 3

# A window's hash covers its lines without surrounding white space; these are the characters trimmed.
BLANKS = " \t\r\x0b\x0c"


def _windows(keyed: DataFrame) -> DataFrame:
    """``(doc_id, text_key, line, span, hash)``: every window of lines that aren't all blank.

    ``span`` is its number of lines: three, or all of a shorter text.
    """
    lines = F.transform(F.split("text", "\n"), lambda s: F.xxhash64(F.trim(s, F.lit(BLANKS))))
    hashed = keyed.where(F.col("text").isNotNull()).select("doc_id", "text_key", lines.alias("lines"))
    span = F.least(F.size("lines"), F.lit(WINDOW))
    # Lines past the end are null, which a hash passes over.
    windows = F.transform(
        F.sequence(F.lit(0), F.size("lines") - span),
        lambda i: F.xxhash64(*[F.get("lines", i + k) for k in range(WINDOW)]),
    )
    blank = [F.xxhash64(*[F.xxhash64(F.lit(""))] * n) for n in range(1, WINDOW + 1)]
    return (
        hashed.select("doc_id", "text_key", span.alias("span"), F.posexplode(windows).alias("line", "hash"))
        .where(~F.col("hash").isin(*blank))
        .select("doc_id", "text_key", "line", "span", "hash")
    )


def kept_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_key, kept, rest)`` for each text with lines to remove.

    ``kept`` are the runs of lines between the removed ones, in order, each
    with its first line and number of lines; all lines from ``rest`` on stay
    too.  ``text_key`` is ``xxhash64(text)``; together with the id it names a
    text.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    windows = stored(_windows(keyed), "windows")
    place = F.struct("doc_id", "text_key", "line")
    repeated = stored(
        windows.groupBy("hash")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(~F.col("first").eqNullSafe(F.col("last")))
        .select("hash", "first"),
        "repeated",
    )
    later = windows.join(repeated, "hash").where(~place.eqNullSafe(F.col("first")))
    covered = later.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("line")).alias("lines"), F.max("span").alias("span"))
    # Windows that overlap or touch leave nothing between them, so a pass over their sorted starts merges them.
    before = F.transform(
        "lines",
        lambda line, i: F.struct(
            F.when(i == 0, 0).otherwise(F.get("lines", i - 1) + F.col("span")).alias("line"),
            F.when(i == 0, line).otherwise(line - F.get("lines", i - 1) - F.col("span")).alias("count"),
        ),
    )
    rest = F.element_at("lines", -1) + F.col("span")
    return covered.select("doc_id", "text_key", F.filter(before, lambda run: run["count"] > 0).alias("kept"), rest.alias("rest"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` with the repeated lines taken out of ``text``.

    Needs columns ``doc_id`` and ``text``; other columns pass through, and
    ``lines_removed`` (int) is added, in place of an input column of that
    name.  A null text stays null.  A text of
    fewer than three lines goes where an earlier text has just the same
    lines.  A text that loses every line becomes empty.  Rows repeated exactly (same id and
    text) count as one document and all keep the same lines; rows that share
    only an id count as separate documents, ordered by their text's hash.  A
    null id sorts first.  Where a passage repeats itself within a text, its
    overlapping later windows go too, so a run of equal lines keeps its first
    line.  Runs of blank lines are layout and never count.  Equal lines are compared without surrounding
    blanks, but the text keeps its blanks.
    """
    names = [name for name in documents.columns if name != "lines_removed"]
    rows = documents.select(F.struct(*[documents[name] for name in names]).alias("row"), F.xxhash64("text").alias("key"))
    marks = stored(kept_lines(documents), "kept")
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    # The marks grow with the corpus, so texts and marks are merged by key at every size.
    marked = rows.join(marks.hint("merge"), same, "left").withColumn("lines", F.when(F.col("kept").isNotNull(), F.split("row.text", "\n")))
    runs = F.flatten(F.transform("kept", lambda run: F.slice("lines", run["line"] + 1, run["count"])))
    left = marked.withColumn("left", F.concat(runs, F.slice("lines", F.col("rest") + 1, F.size("lines"))))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("left", "\n"))
    removed = F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("left"))
    return left.select(
        *[(text if name == "text" else F.col("row").getField(name)).alias(name) for name in names], removed.alias("lines_removed")
    )
