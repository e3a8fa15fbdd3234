"""Stages of the corpus pipeline on small tables, whose texts are made up for the tests."""

import os
import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, n_chars long, score string, text_key int, `row` int, size int"


def test_the_last_stage_encodes_and_decodes(spark):
    documents = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string")
    # The tokenizer file names no decoder, so its marks for the ends of words stay.
    out = corpus_pipeline.encode(spark, documents, "").orderBy("doc_id").collect()
    assert [(r.doc_id, len(r.token_ids) > 0, r.decoded) for r in out] == [(1, True, "two</w> words</w>"), (2, False, "")]


def test_every_stage_keeps_the_columns_and_its_decisions_hold(spark, scratch):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(400)]
    texts = {i: " ".join(rng.sample(words, 40)) + (" vileword" if i % 10 == 0 else "") for i in range(600)}
    passage = "\nfirst shared line\nsecond shared line\nthird shared line"
    texts[1] += passage
    texts[2] += passage
    texts[4] = texts[3] + " more"
    texts[5] = None
    texts[6] = ""
    rows = [(i, t, "ab"[i % 2], len(t or ""), f"s{i}", i, i, i) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, COLUMNS)
    os.makedirs(f"{scratch}/tables", exist_ok=True)
    documents.write.parquet(f"{scratch}/tables/documents.parquet")
    documents.selectExpr("doc_id", "cast(doc_id % 10 = 0 as int) toxic").where("doc_id % 3 = 0").write.parquet(f"{scratch}/tables/labels.parquet")

    docs, found = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, f"{scratch}/tables"), name)
        assert docs.columns == documents.columns
        found[name] = docs.collect()
        assert all(r.score == f"s{r.doc_id}" and r.text_key == r.row == r.size == r.doc_id for r in found[name])
    ids = {name: {r.doc_id for r in out} for name, out in found.items()}
    assert ids["toxicity"] == {i for i in texts if i % 10}
    text = {r.doc_id: r.text for r in found["line_dedup"]}
    assert text[1] == texts[1] and text[2] == texts[2].removesuffix(passage) and ids["line_dedup"] == ids["toxicity"]
    assert ids["near_duplicates"] == ids["line_dedup"] - {4}
    assert ids["source_mix"] <= ids["near_duplicates"] - {5, 6}
    whole = corpus_pipeline.run(spark, f"{scratch}/tables")
    assert whole.count() == len(found["source_mix"]) and whole.columns == [*documents.columns, "token_ids", "decoded"]


def test_documents_without_near_duplicates_are_not_shuffled(spark, shuffled_bytes):
    rng = random.Random(9)
    texts = [" ".join(f"{rng.randrange(10**7):07}" for _ in range(400)) for _ in range(1500)]
    rows = [(i, text, "kept as it is " * 300) for i, text in enumerate([*texts, texts[0], texts[1] + " more"])]
    documents = spark.createDataFrame([*rows, rows[2], (None, "", ""), (None, "no id", "")], "doc_id long, text string, note string")
    before = shuffled_bytes()
    kept = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, documents, "").select("doc_id", "note").collect()]
    assert sorted(kept, key=str) == sorted([*range(1500), None, None], key=str)
    assert shuffled_bytes() - before < 2 * sum(map(len, texts))
