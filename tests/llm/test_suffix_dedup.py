"""Repeated byte strings against a search of every string."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import suffix_dedup


def expected(texts, length):
    """(removed bytes, spans, kept) of each text, from a count of every string."""
    contents = [(t or "").encode() for t in texts]
    count = Counter(c[i : i + length] for c in contents for i in range(len(c) - length + 1))
    out = []
    for c in contents:
        gone = bytearray(len(c))
        for i in range(len(c) - length + 1):
            if count[c[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        out.append((len(c), sum(gone), spans, bytes(x for x, g in zip(c, gone) if not g)))
    return out


def odd_texts():
    """Made-up texts with copies, shared passages, edits, runs, periods and multi-byte characters."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 9))) for _ in range(400)]
    def prose(n):
        return " ".join(rng.choices(words, k=n))

    base, shared = prose(200), prose(60)
    edited = [base[:at] + "#" + base[at + 1 :] for at in (5, 300, 301, 620)]
    return [
        None, "", "short", base, base, *edited, prose(50) + shared + prose(40), shared + prose(3), prose(2) + shared,
        "a" * 1500, "b" + "a" * 700, "xyz" * 400, "yzx" * 150 + prose(30), prose(300), base[100:298], base[100:300], "é" * 150,
    ]


def solve(spark, texts, length=200):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = suffix_dedup.remove_repeated_bytes(docs, length).orderBy("doc_id").collect()
    assert [r.runs for r in rows] == ["x"] * len(texts)
    return [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows]


@pytest.mark.parametrize("piece, piled", [(1 << 20, 2000), (500, 3)])
def test_removed_bytes_equal_a_search_of_every_string(spark, monkeypatch, piece, piled):
    monkeypatch.setattr(suffix_dedup, "PIECE", piece)
    monkeypatch.setattr(suffix_dedup, "SLICE", piled)
    texts = odd_texts()
    assert solve(spark, texts) == expected(texts, 200)


def test_equal_rows_null_ids_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=450))
    rows = [(None, text), (None, text), (7, text[:230] + "!" + text[230:]), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = suffix_dedup.remove_repeated_bytes(docs)
    want = Counter((i, *e) for (i, _), e in zip(rows, expected([t for _, t in rows], 200)))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()) == want
    assert suffix_dedup.remove_repeated_bytes(docs.where("doc_id = 0")).collect() == []


def test_many_phrases_of_one_trigger(spark, monkeypatch):
    """One line that stands between different texts: more phrases than fit in a slice."""
    monkeypatch.setattr(suffix_dedup, "SLICE", 10)
    rng = random.Random(5)
    line = "".join(rng.choices("abcdefgh ", k=190))
    texts = ["".join(rng.choices("pqrs", k=40)) + rng.choice("xy") * 12 + line + "".join(rng.choices("tuvw", k=40)) for _ in range(60)]
    assert solve(spark, texts) == expected(texts, 200)


def test_digest_columns(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    row = suffix_dedup.remove_repeated_bytes(docs).select(F.sha2("kept", 256).alias("d")).first()
    assert row.d == hashlib.sha256(b"abc").hexdigest()
