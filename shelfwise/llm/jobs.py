"""The operators applied to the tables under a folder.

Each job takes ``(spark, base_dir)`` and returns one row per document, page
or search result, for all rows of its table.  Tokenizer files are read from
the folder ``tokenizers``, by default the one that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import alignment, block_neighbours, bpe, language, line_dedup, metric_tree, shingle_join, source_mix, suffix_dedup, token_stream, toxicity
from shelfwise.llm.workspace import fresh_dir, stored


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A table of the folder, with all its columns."""
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    """Text of a tokenizer file."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: a toxicity score for every document.

    A fifth of the ids, chosen by checksum, is held out: neither their labels
    nor their texts train the model.
    """
    documents = read(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read(spark, base_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(documents.where(~held_out), labels.where(~held_out))
    return toxicity.score(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every page, with the evidence for it."""
    model = language.fit_text_model(read(spark, base_dir, "documents"))
    return language.identify(read(spark, base_dir, "pages"), model).drop("html")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: words that the mix takes of every document."""
    documents = read(spark, base_dir, "documents")
    plan = source_mix.mix_plan(documents.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size")))
    each = plan.withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    taken = F.col("size") * source_mix.row_copies(F.col("number"))
    return each.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def token_files(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from the written token files."""
    path = fresh_dir(spark, "token_stream")
    specification = tokenizer_file("byte_bpe_50k.json", tokenizers)
    token_stream.write_token_stream(read(spark, base_dir, "documents"), specification, path)
    return token_stream.read_token_stream(spark, path)


def without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return line_dedup.remove_repeated_lines(read(spark, base_dir, "documents"))


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one, by inner product."""
    vectors = read(spark, base_dir, "embeddings")
    return block_neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def quantised_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 largest integer inner products of every 50th vector, in steps of 1/256."""
    vectors = metric_tree.quantised(read(spark, base_dir, "embeddings"))
    return metric_tree.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)``: groups of documents that share 85% of their 4-word shingles."""
    documents = read(spark, base_dir, "documents")
    return shingle_join.similar_documents(documents, words=4, percent=85).drop("text_key", "component")


def word_tokens(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of every document's ids and decoded text."""
    return bpe.token_digests(read(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``: what is left of each document without strings of 200 bytes that occur again."""
    kept = suffix_dedup.remove_repeated_bytes(read(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How well a byte-level and a sentencepiece vocabulary agree on each document.

    Columns: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    documents = read(spark, base_dir, "documents").select("doc_id", "text")
    aligned = alignment.align_texts(documents, tokenizer_file("byte_bpe_50k.json", tokenizers), model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    scored = alignment.score_links(stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned"), alignment.piece_count(model))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
