"""A training corpus from raw documents, in five stages.

Every stage takes ``(spark, docs, base_dir)``, reads all of ``docs`` and
returns what it keeps.  Each result is written as Parquet and read again as
the next stage's input.  All stages but the last return the columns of
``docs``; the last adds each text's token ids and the text that they
decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, line_dedup, shingle_join, source_mix, toxicity
from shelfwise.llm.jobs import read, tokenizer_file
from shelfwise.llm.membership import possible_members
from shelfwise.llm.workspace import stored


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` with ``n_chars``, where there is one, as the length of the new text."""
    length = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return changed.withColumns(length).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row whole in ``row``, so that new columns can't clash with its own, beside its text and key."""
    row = F.struct(*[docs[name] for name in docs.columns])
    return docs.select(row.alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_key"))


def _rows(docs: DataFrame, keyed: DataFrame) -> DataFrame:
    """The rows of ``_keyed`` that are left, with the columns of ``docs``."""
    return keyed.select(*[F.col("row").getField(name).alias(name) for name in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, doesn't call toxic."""
    model = toxicity.fit(docs, read(spark, base_dir, "labels"))
    return _rows(docs, toxicity.score(_keyed(docs), model).where("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without passages that an earlier document holds; one that loses all its lines goes."""
    lines = line_dedup.remove_repeated_lines(docs)
    return _with_text(docs, lines.where("lines_removed = 0 or trim(text) != ''"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles: the one with the smallest id.

    Texts without words belong to no group and stay.
    """
    groups = shingle_join.similar_documents(docs).where("n_shingles > 0")
    place, key = F.struct("doc_id", "text_key"), F.xxhash64("doc_id", "text_key")
    heads = stored(groups.groupBy("component").agg(F.min(place).alias("head"), F.count(F.lit(1)).alias("n")), "heads")
    # Only rows of groups with others are merged with the heads; the texts of all others stay where they are.
    grouped = possible_members(groups.join(heads.where("n > 1"), "component"), key)(key)
    keyed = _keyed(docs).withColumn("place", place)
    alone = ~grouped | ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    once = keyed.where(~alone).join(heads.hint("merge"), F.col("place") == F.col("head"), "left_semi").dropDuplicates(["place"])
    return _rows(docs, once.unionByName(keyed.where(alone)))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the sources' target weights ask for."""
    return source_mix.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with their token ids (``token_ids``, little-endian 32-bit integers) and those ids' text (``decoded``)."""
    return bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"stage-{name}")
    return docs
