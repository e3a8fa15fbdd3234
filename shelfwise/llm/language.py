"""Language of web pages, from text and everything that surrounds it.

Four kinds of evidence are fused by Bayes' rule, as sums of log
probabilities over the known languages:

* the text's words, under a word-and-ending model per language,
* the language that the page's markup declares,
* the address's suffix (the last label of the host name),
* the host, whose prior is the mix of languages on its pages.

How far a declaration or suffix can be trusted is learned: their likelihoods
are counts of how often pages of each language carry them, where a page's
language is taken from its text.  Host priors are smoothed in levels: a host
leans on its domain, a domain on its suffix, a suffix on all pages.  Each
level is one grouped aggregation, and a page's own text never votes in the
priors that judge it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.markup import Hidden, replace_tags
from shelfwise.llm.workspace import stored

#: Most documents of a language that the text model reads.
EXAMPLES = 1000
#: Weight of the wider level's mix in a host's, domain's or suffix's, in pages.
SMOOTHING = 5.0
#: Words after which a text's evidence grows no further; words of one text aren't independent.
FULL_WEIGHT = 30.0
MEMORY = 500_000

#: Columns that ``identify`` adds.
ADDED = ("language", "confidence", "text_language", "declared", "host")

_WORD = re.compile(r"[^\W\d_]+")
_DROPPED = Hidden("script", "style", "noscript", "template", "nav", "footer", "header")
_TAG = re.compile(r"<[^>]*>")
_ENTITY = re.compile(r"&[#\w]+;")


def page_text(html: str | None) -> str:
    """Readable text of a page without scripts, comments, navigation and tags."""
    return _ENTITY.sub(" ", replace_tags(_TAG, " ", _DROPPED.remove(html or "")))


def declared_language(html: Column) -> Column:
    """Primary language code that the ``html`` element declares, or an empty string."""
    return F.lower(F.coalesce(F.regexp_extract(html, r"(?is)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1), F.lit("")))


def host_of(url: Column) -> Column:
    """Lower-case host name of an address, or an empty string."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def _units(word: str) -> tuple[str, str]:
    """What a word shows of its language: itself and its ending."""
    return word, "-" + word[-3:]


class TextModel:
    """Log likelihood of a text in each language."""

    def __init__(self, tables: dict[str, dict[str, float]], languages: list[str]):
        self.languages = languages
        self.tables = tables
        self.known: dict[str, np.ndarray] = {}

    @classmethod
    def learn(cls, examples: dict[str, list[str]]) -> TextModel:
        """Count words and endings of each language's texts."""
        languages = sorted(examples)
        counts = {name: Counter(u for t in examples[name] for w in _WORD.findall(t.lower()) for u in _units(w)) for name in languages}
        kept = set().union(*counts.values())
        tables = {}
        for name in languages:
            total = sum(counts[name].values()) + len(kept)
            tables[name] = {u: float(np.log((counts[name][u] + 0.5) / total)) for u in kept}
        return cls(tables, languages)

    def likelihoods(self, text: str | None) -> np.ndarray:
        """One log likelihood per language, of the whole text, weighted as at most ``FULL_WEIGHT`` words."""
        total, n = np.zeros(len(self.languages)), 0
        for word in _WORD.findall((text or "").lower()):
            one = self.known.get(word)
            if one is None:
                if len(self.known) >= MEMORY:
                    self.known.clear()
                units = [u for u in _units(word) if self.languages and u in self.tables[self.languages[0]]]
                one = np.array([sum(self.tables[name][u] for u in units) for name in self.languages])
                self.known[word] = one
            total, n = total + one, n + 1
        return total * min(1.0, FULL_WEIGHT / n) if n else total


def fit_text_model(documents: DataFrame) -> TextModel:
    """Learn from ``documents`` (``doc_id``, ``text``, ``lang``), at most ``EXAMPLES`` of each language.

    Rows without an id, text or language teach nothing.  Of rows that share
    id and language, the first text in order is read.
    """
    usable = documents.where("doc_id is not null and text is not null and lang is not null")
    order = F.xxhash64("doc_id")
    named = usable.select("doc_id", "lang").distinct()
    sizes = named.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # About twice the examples pass by their hash, so a common language's documents don't gather in one task.
    early = order / F.lit(2.0**64) + 0.5 <= 2 * EXAMPLES / F.col("n")
    some = named.join(F.broadcast(sizes), "lang").where(early)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    ids = some.withColumn("place", place).where(F.col("place") <= EXAMPLES).select("doc_id", "lang")
    chosen = usable.select("doc_id", "lang", "text").join(F.broadcast(ids), ["doc_id", "lang"])
    rows = chosen.groupBy("doc_id", "lang").agg(F.min("text").alias("text")).collect()
    examples: dict[str, list[str]] = {}
    for row in rows:
        examples.setdefault(row["lang"], []).append(row["text"])
    return TextModel.learn(examples)


def _log_share(counts: Column, size: int) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.log((x + 0.5) / (total + 0.5 * size)))


def identify(pages: DataFrame, model: TextModel) -> DataFrame:
    """Add ``language`` and ``confidence`` to every row of ``pages``.

    Needs ``url`` and ``html``; the other columns pass through, but those
    named like the new ones are replaced.  More columns
    show the evidence: ``text_language`` (by the text alone, null without
    words), ``declared`` and ``host``.  ``confidence`` is the posterior
    probability of ``language``.  Null or empty pages and addresses give no
    evidence of their kind, so such a page gets the most probable language of
    what is left; without any known language both columns are null.
    """
    size = len(model.languages)
    kept = [name for name in pages.columns if name not in ADDED]
    if not size:
        nothing = {c: F.lit(None).cast("string") for c in ("language", "text_language")}
        found = nothing | {"confidence": F.lit(None).cast("double"), "declared": declared_language(F.col("html")), "host": host_of(F.col("url"))}
        return pages.select(*kept, *[found[name].alias(name) for name in ADDED])
    shared = pages.sparkSession.sparkContext.broadcast((model.tables, model.languages))

    @F.pandas_udf("array<double>")
    def likelihoods(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = TextModel(*shared.value)
        for texts in batches:
            yield pd.Series([own.likelihoods(page_text(t)) for t in texts])

    def total(sums: Column) -> Column:
        return F.aggregate(sums, F.lit(0.0), lambda a, x: a + x)

    def votes(name: str = "__vote") -> Column:
        return F.array(*[F.coalesce(F.sum(F.col(name)[i]), F.lit(0.0)) for i in range(size)])

    host = F.col("host")
    read = pages.select(
        F.struct(*kept).alias("row"), declared_language(F.col("html")).alias("declared"), host_of(F.col("url")).alias("host"), likelihoods("html").alias("__text")
    )
    best = F.array_max("__text")
    odds = F.transform("__text", lambda x: F.exp(x - best))
    sure = F.exists("__text", lambda x: x != 0)
    vote = F.when(sure, F.transform(odds, lambda x: x / total(odds))).otherwise(F.array(*[F.lit(0.0)] * size))
    base = stored(
        read.withColumns(
            {
                "__vote": vote,
                "__suffix": F.element_at(F.split(host, r"\."), -1),
                "__domain": F.array_join(F.slice(F.split(host, r"\."), -F.least(F.size(F.split(host, r"\.")), F.lit(2)), F.lit(2)), "."),
            }
        ),
        "page_evidence",
    )

    # One row per host carries the sums of all its levels.
    hosts = stored(base.groupBy("host", "__domain", "__suffix").agg(votes().alias("__host_sum")), "hosts")
    domains = hosts.groupBy("__domain").agg(votes("__host_sum").alias("__domain_sum"))
    suffixes = stored(hosts.groupBy("__suffix").agg(votes("__host_sum").alias("__suffix_sum")), "suffixes")
    everything = suffixes.agg(votes("__suffix_sum").alias("__all_sum"))
    by_host = hosts.join(domains, "__domain").join(suffixes, "__suffix").crossJoin(F.broadcast(everything)).drop("__domain", "__suffix")
    declared = base.groupBy("declared").agg(votes().alias("__declared_sum"))
    by_host, declared = stored(by_host, "host_priors"), stored(declared, "declarations")

    def smoothed(sums: Column, wider: Column) -> Column:
        others = F.zip_with(sums, F.col("__vote"), lambda x, own: F.greatest(x - own, F.lit(0.0)))
        return F.zip_with(others, wider, lambda x, w: (x + SMOOTHING * w) / (total(others) + SMOOTHING))

    joined = base.join(by_host, "host").join(declared, "declared")
    level = F.array(*[F.lit(1.0 / size)] * size)
    columns = {}
    for name in ("__all", "__suffix", "__domain", "__host"):
        columns[name + "_mix"] = smoothed(F.col(name + "_sum"), level)
        joined = joined.withColumn(name + "_mix", columns[name + "_mix"])
        level = F.col(name + "_mix")
    # P(declared | language) from the pages that declare it, against all pages of the language.
    told = F.zip_with(
        F.zip_with("__declared_sum", "__vote", lambda x, own: F.greatest(x - own, F.lit(0.0))),
        "__all_sum",
        lambda x, everywhere: F.log((x + 0.5) / (everywhere + 1.0)),
    )
    told = F.when(F.col("declared") == "", F.array(*[F.lit(0.0)] * size)).otherwise(told)
    fused = F.zip_with(F.zip_with("__text", told, lambda a, b: a + b), "__host_mix", lambda a, b: a + F.log(b))
    names = F.array(*[F.lit(n) for n in model.languages])
    joined = joined.withColumn("__fused", fused)
    top = F.array_max("__fused")
    return joined.select(
        *[F.col("row").getField(name).alias(name) for name in kept],
        F.element_at(names, F.array_position("__fused", top).cast("int")).alias("language"),
        (1 / total(F.transform("__fused", lambda x: F.exp(x - top)))).alias("confidence"),
        F.when(sure, F.element_at(names, F.array_position("__text", best).cast("int"))).alias("text_language"),
        "declared",
        "host",
    )
