"""The dataset manifest against a tree built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_sha(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests, fan_out):
    """The top digest and each node's siblings up to it."""
    proofs, rows = [""] * len(digests), list(digests)
    below = [[i] for i in range(len(digests))]
    while len(rows) > 1:
        parents, members = [], []
        for at in range(0, len(rows), fan_out):
            run = rows[at : at + fan_out]
            for slot in range(len(run)):
                for leaf in below[at + slot]:
                    proofs[leaf] += "".join(run[:slot] + run[slot + 1 :])
            parents.append(sha("".join(run)))
            members.append([leaf for b in below[at : at + fan_out] for leaf in b])
        rows, below = parents, members
    return rows[0], proofs


@pytest.mark.parametrize("fan_out, levels", [(2, 10), (2, 2), (3, 1)])
def test_manifest_equals_a_tree_in_memory(spark, monkeypatch, fan_out, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 1, "": 3, "de": 37, "en": 64, "fr": 2, "é": 5}
    rows = [(i * 7 % 1009, lang, f"text {i}" if i % 5 else None) for i, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, part string, text string")
    leaf = manifest.row_digest([F.col("doc_id"), F.col("text")])
    changed = F.when(F.col("doc_id") % 3 == 0, manifest.row_digest([F.col("doc_id"), F.lit("changed")]))
    got = {r.doc_id: r for r in manifest.manifest(docs.select("doc_id", "part", leaf.alias("leaf"), changed.alias("claimed")), fan_out).collect()}
    assert len(got) == len(rows)

    parts = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {p: sorted((i, row_sha(i, t)) for i, lang, t in rows if lang == p) for p in parts}
    tops = {p: tree([d for _, d in leaves[p]], fan_out) for p in parts}
    root, upper = tree([tops[p][0] for p in parts], fan_out)
    for p, rest in zip(parts, upper):
        for (i, digest), proof in zip(leaves[p], tops[p][1]):
            assert (got[i].leaf, got[i].subroot, got[i].root, got[i].proof) == (digest, tops[p][0], root, proof + rest)
            assert (got[i].folded_root == root) == (i % 3 != 0)
            if i % 3 == 0:
                swapped = [row_sha(i, "changed") if d == digest else d for _, d in leaves[p]]
                assert got[i].folded_root == tree([tree(swapped, fan_out)[0] if q == p else tops[q][0] for q in parts], fan_out)[0]


def test_single_repeated_and_missing_rows(spark):
    schema = "doc_id long, part string, leaf string, claimed string"
    one = manifest.manifest(spark.createDataFrame([(None, None, sha("a"), None)], schema)).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof, r.folded_root) for r in one] == [(sha("a"), sha("a"), sha("a"), "", sha("a"))]
    twice = manifest.manifest(spark.createDataFrame([(1, "x", sha("a"), None)] * 2, schema)).collect()
    assert {r.root for r in twice} == {r.folded_root for r in twice} == {sha(sha("a") * 2)}
    assert manifest.manifest(spark.createDataFrame([], schema)).collect() == []
