"""Operators on texts against the tokenizers library, brute force and round trips, with odd rows.

All texts here are made up for the tests.
"""

import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import bpe, language, line_dedup, markup, shingle_join, source_mix, token_stream, toxicity, warc, workspace

DOCUMENTS = "doc_id long, text string, source string, score string, `__key` int"
ODD = ["", None, " \n\t ", "one", "two words", "a b   c", "x\x1cy", "<|endoftext|> <|x", "ΑΣ İ é ﬁ 👍", "  a   b \n c ", "word " * 5000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "s", "old", 1) for i, t in enumerate(ODD)] + [(None, "no id", None, None, None), (3, "one", "s", "old", 1)]
    return spark.createDataFrame(rows, DOCUMENTS)


def _specification(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_word_encoder_equals_the_library(spark, odd):
    specification = _specification("word_bpe_49k.json")
    library, own = Tokenizer.from_str(specification), bpe.Encoder(specification)
    rng, names = random.Random(5), [t.replace("</w>", "") for t in library.get_vocab()]
    texts = [t or "" for t in ODD] + ["".join(rng.choice(names) for _ in range(3)) + "a" * rng.randint(0, 9) for _ in range(2000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids, "<u4")).decode() == library.decode(ids, skip_special_tokens=False)
    rows = bpe.token_digests(odd, specification).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert len(rows) == odd.count() and [r.ids_sha256 for r in rows if r.doc_id == 1] == [empty]
    assert bpe.token_digests(odd.limit(0), specification).count() == 0


def test_token_files_give_back_every_id(spark, odd, scratch):
    specification = _specification("byte_bpe_50k.json")
    library = Tokenizer.from_str(specification)
    token_stream.write_token_stream(odd, specification, f"{scratch}/files")
    found = token_stream.read_token_stream(spark, f"{scratch}/files").orderBy("start").collect()
    rows = sorted(odd.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for row, got in zip(rows, found, strict=True):
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(got) == (row.doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_stream.write_token_stream(odd.limit(0), specification, f"{scratch}/none")
    assert token_stream.read_token_stream(spark, f"{scratch}/none").count() == 0


def test_sequences_are_slices_of_the_file():
    kind = np.dtype("<u2")
    coded = [np.arange(n, dtype=kind).tobytes() for n in (3, 7, 1)]
    reader = token_stream.SequenceReader(token_stream.pack_stream([1, None, 3], coded, kind, {"part": 0}, length=4))
    assert len(reader) == 3
    tokens, mask = reader.sequence(2)
    assert tokens.tolist() == [5, 6, 0, 0] and mask.to_pylist() == [True, True, True, False]
    assert [(i, s, len(t)) for i, s, t in reader.documents()] == [(1, 0, 3), (None, 3, 7), (3, 10, 1)]


def test_repeated_passages_stay_once(spark, odd):
    passage = "first line\nsecond line\nthird line\nfourth line"
    rows = [(1, f"own a\n{passage}\nown b"), (2, f"{passage}\nown c"), (3, "own d\nfirst line\nsecond line\nown e"), (4, passage), (5, "a\n\n\n\nb"), (6, "c\n\n\n\nd"), (1, f"own a\n{passage}\nown b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted(tuple(r) for r in line_dedup.remove_repeated_lines(documents).collect())
    assert out == sorted([(1, rows[0][1], 0)] * 2 + [(2, "own c", 4), (3, rows[2][1], 0), (4, "", 4), (5, rows[4][1], 0), (6, rows[5][1], 0)])
    kept = line_dedup.remove_repeated_lines(odd)
    assert sorted(repr(r.text) for r in kept.collect()) == sorted(repr(r.text) for r in odd.collect())
    assert kept.columns == [*odd.columns, "lines_removed"]


def test_copies_of_texts_of_one_and_two_lines_stay_once(spark):
    texts = ["one line", "one line ", "one\ntwo", "one\ntwo", "one", "one line\n", " ", " ", "\n", "\n", "one\ntwo\nthree", "one line"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_repeated_lines(rows).collect()}
    assert out == {i: (t, 0) for i, t in enumerate(texts)} | {1: ("", 1), 3: ("", 2), 11: ("", 1)}


def test_the_mix_meets_its_targets(spark, odd):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None]), None, 0) for i in range(3000)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    sized = documents.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    plan = source_mix.mix_plan(sized).collect()
    total = sum(r.size for r in plan)
    for source in ("a", "b", "c", None):
        of = [r for r in plan if r.source == source]
        assert abs(sum(r.size * r.copies for r in of) - of[0].target) <= 60 and max(r.copies for r in of) <= 3
    assert abs(sum({r.source: r.target for r in plan}.values()) - total) < 1e-6 * total
    assert sorted(map(str, plan)) == sorted(map(str, source_mix.mix_plan(sized).collect()))
    assert source_mix.mix_sources(documents).count() == sum(r.copies for r in plan)
    assert source_mix.mix_sources(odd).columns == odd.columns and source_mix.mix_sources(odd.limit(0)).count() == 0


@pytest.mark.parametrize(("words", "percent", "tile"), [(4, 85, 100), (2, 60, 100), (4, 85, 2)])
def test_groups_equal_brute_force(spark, monkeypatch, words, percent, tile):
    monkeypatch.setattr(shingle_join, "TILE", tile)
    rng = random.Random(words)
    texts = list(ODD)
    for _ in range(40):
        base = [rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def shingles(text):
        w = [x.lower() for x in (text or "").encode().split()]
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(documents, words, percent).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in range(len(texts))}


def test_short_linked_sets_share_as_many_groups_as_they_need(spark):
    bands, rng = shingle_join.Bands(80), np.random.default_rng(3)
    for size in [4] * 3000 + list(range(5, 40)) * 20:
        larger = rng.integers(0, 2**63, size * 5 // 4, np.uint64)
        (one, least), (other, most) = bands.signatures(np.sort(larger[:size])), bands.signatures(np.sort(larger))
        assert len(np.intersect1d(one, other)) >= max(least, most)
    # Four n-grams that fall into one group, and a fifth in another.
    words = [f"w{i}" for i in range(162, 171)]
    documents = spark.createDataFrame([(1, " ".join(words[:8])), (2, " ".join(words))], "doc_id long, text string")
    assert [r.component_id for r in shingle_join.similar_documents(documents).collect()] == [1, 1]


def test_texts_without_a_partner_are_shuffled_as_packed_signatures_only(spark, shuffled_bytes):
    rng = random.Random(8)
    texts = [" ".join(f"{rng.randrange(10**7):07}" for _ in range(400)) for _ in range(1500)]
    documents = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    before = shuffled_bytes()
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(documents, words=4, percent=85).collect()}
    assert found == {i: i for i in range(1500)} | {1500: 0}
    assert shuffled_bytes() - before < 1.5 * sum(map(len, texts))


def test_chance_matches_with_several_others_join_no_block(spark):
    # Each of four classes shares one group with each other one, but a link takes three.
    chance = [(10 * a + b, c, 3, False) for a in range(4) for b in range(a + 1, 4) for c in (a, b)]
    close = [(100 + s, c, 3, False) for s in range(3) for c in (7, 8)]
    crowd = [(200 + s, c, 3, True) for s in range(3) for c in range(20, 40)] + [(200, 50, 3, True), (300, 50, 3, False), (301, 50, 3, False)]
    shared = spark.createDataFrame(chance + close + crowd, "signature long, class long, needed int, many boolean")
    assert {r.node: r.label for r in shingle_join._blocks(shared).collect()} == {7: 7, 8: 7} | {i: 20 for i in range(20, 40)}


def test_one_block_is_compared_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE", 10)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        members = spark.range(100).selectExpr("id class", "id div 100 label", "cast('12345678' as binary) grams")
        links = shingle_join._verified(members, 80).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len({r.task for r in links}) > 1
    assert sum(r.links for r in links) == 100 * 99


def test_toxic_words_are_learned_without_clean_labels(spark, odd):
    rng = random.Random(3)
    plain = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(300)]
    rows = []
    for i in range(1500):
        toxic = i % 10 == 0
        rows.append((i, " ".join(rng.sample(plain, 30) + (["vileword"] if toxic else [])), int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(data, data.where("doc_id % 3 = 0").select("doc_id", "toxic"), prior=0.1)
    wrong = toxicity.score(data.where("doc_id % 3 != 0"), model).where("predicted != toxic").count()
    assert wrong == 0
    scored = toxicity.score(odd, model)
    assert scored.where("score between 0 and 1").count() == odd.count() and scored.where("predicted = 1").count() == 0
    nothing = toxicity.fit(odd.limit(0), data.limit(0))
    assert toxicity.score(odd, nothing).where("predicted = 1").count() == 0


def test_every_language_is_learned_from_a_bounded_number_of_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "EXAMPLES", 20)
    letters = "abcdefghijklmnop"
    rows = [(i, "common", "q" + letters[i // 16] + letters[i % 16]) for i in range(200)] + [(1000 + i, f"rare{i}", "word") for i in range(205)]
    model = language.fit_text_model(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert len(model.languages) == 206
    assert sum(u.startswith("q") for u in model.tables["common"]) == 20
    assert language.fit_text_model(spark.createDataFrame([], "doc_id long, lang string, text string")).languages == []


def test_a_page_without_text_gets_the_language_of_its_host(spark):
    english, german = "the house and the garden of this town", "das haus und der garten von dieser stadt"
    texts = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    model = language.fit_text_model(texts)
    pages = [(i, f"https://h{i % 2}.example.org/{i}", f"<html><p>{(english, german)[i % 2]}</p></html>") for i in range(20)]
    pages += [(100, "https://h0.example.org/", ""), (101, "https://h1.example.org/", None), (102, None, None), (103, "", f"<html lang=en><p>{german}")]
    rows = {r.page_id: r for r in language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert len(rows) == len(pages) and [rows[i].language for i in (0, 1, 100, 101, 103)] == ["en", "de", "en", "de", "de"]
    assert rows[100].text_language is None and rows[102].language in ("de", "en")


def test_derived_records_refer_to_their_response(spark, scratch):
    page = "<html lang='en'><title>T &amp; U</title><script>no</script><p>Hello <b>you</b></p><a href='/x'>link</a>"
    rows = [(1, "<urn:a>", "http://h/", "2025-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX: y", page), (2, "<urn:b>", None, None, None, None), (3, None, "u", "d", "h", "p")]
    responses = spark.createDataFrame(rows, "page_id long, record_id string, target_uri string, date string, http_headers string, payload string")
    out = {(r.page_id, r.warc_type): r for r in warc.derived_records(responses).collect()}
    assert len(out) == 4 and out[1, "conversion"].block == "T & U\nHello you\nlink" and out[2, "conversion"].block == ""
    about = out[1, "metadata"]
    assert about.refers_to == "<urn:a>" and "source-header: X: y\r\n" in about.block and "outlink: /x\r\n" in about.block
    assert f"converted-to: {out[1, 'conversion'].record_id}" in about.block
    warc.write_warc(warc.derived_records(responses), f"{scratch}/warc")
    files = [f"{scratch}/warc/{f}" for f in os.listdir(f"{scratch}/warc") if f.startswith("part")]
    blocks = []
    for raw in (open(f, "rb").read() for f in files):
        while raw:
            # Every gzip member is one whole record.
            member = zlib.decompressobj(31)
            record, raw = member.decompress(raw), member.unused_data
            assert member.eof
            head, _, rest = record.partition(b"\r\n\r\n")
            length = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
            assert head.startswith(b"WARC/1.1\r\n") and rest[length:] == b"\r\n\r\n"
            blocks.append(rest[:length].decode())
    assert sorted(blocks) == sorted(r.block for r in out.values())
    assert warc.derived_records(responses.limit(0)).count() == 0


def test_a_large_record_takes_several_members(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "MEMBER", 1000)
    page = " ".join(map(str, range(3000)))
    responses = spark.createDataFrame([("<urn:a>", None, None, None, page)], "record_id string, target_uri string, date string, http_headers string, payload string")
    warc.write_warc(warc.derived_records(responses).where("warc_type = 'conversion'"), f"{scratch}/large")
    raw = b"".join(open(f"{scratch}/large/{f}", "rb").read() for f in os.listdir(f"{scratch}/large") if f.startswith("part"))
    assert gzip.decompress(raw).endswith(page.encode() + b"\r\n\r\n")


def test_hidden_elements_equal_a_plain_pattern():
    pattern = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->", re.I | re.S)
    parts = ["<script>", "</script>", "<STYLE a=1>", "</style >", "<!--", "-->", "text", "<p>", "<scripts>", "\n"]
    rng, hidden = random.Random(2), markup.Hidden("script", "style")
    for _ in range(3000):
        page = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert hidden.remove(page) == pattern.sub(" ", page)
    # Far too long for a search from every tag to the end.
    assert warc.plain_text("<script>" * 200_000 + "<" * 200_000 + "end").endswith("end")


def test_line_removal_equals_brute_force(spark):
    rng = random.Random(4)
    texts = ["\n".join(rng.choices(["a", "b", "c", " ", "d"], k=rng.randint(1, 12))) for _ in range(300)]
    seen, expected = set(), []
    for text in texts:
        lines, gone = text.split("\n"), set()
        bare = [line.strip() for line in lines]
        span = min(3, len(lines))
        for i in range(len(lines) - span + 1):
            window = tuple(bare[i : i + span])
            if any(window):
                gone.update(range(i, i + span) if window in seen else ())
                seen.add(window)
        expected.append(("\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)))
    rows = [(i, text, f"kept {i}", i, "mine") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, `row` string, `key` int, kept string")
    out = {r.doc_id: tuple(r)[1:] for r in line_dedup.remove_repeated_lines(documents).collect()}
    assert out == {i: (text, f"kept {i}", i, "mine", gone) for i, (text, gone) in enumerate(expected)}
    assert line_dedup.remove_repeated_lines(documents.limit(0)).count() == 0


def test_targets_follow_the_weights(spark):
    sizes = spark.createDataFrame([("b", 400), ("a", 100), (None, 300), ("c", 200), ("\U0001f600", 1000), ("\uffee", 1000)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # Weights 5, 2, 1 in the order a, b, c, U+FFEE, U+1F600, null; a stops at 300, c at 600.
    weights, size = {"a": 5, "b": 2, "c": 1, "\uffee": 5, "\U0001f600": 2, None: 1}, {r.source: r.source_size for r in sizes.collect()}
    capped = set()
    while True:
        rest = sum(size.values()) - sum(3 * size[s] for s in capped)
        rate = rest / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s in weights if s not in capped and weights[s] * rate > 3 * size[s]}
        if not over:
            break
        capped |= over
    assert got == pytest.approx({s: 3 * size[s] if s in capped else weights[s] * rate for s in weights})


def test_equal_rows_share_their_copies(spark):
    rows = [(7, "w " * 100, "a", i, i) for i in range(50)] + [(i, "w " * 10, "b", i, i) for i in range(100, 400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, `rows` int, copies int")
    mixed = source_mix.mix_sources(documents).collect()
    target = {r.source: r.target for r in source_mix.source_targets(spark.createDataFrame([("a", 5000), ("b", 3000)], "source string, source_size long")).collect()}
    assert abs(sum(100 for r in mixed if r.source == "a") - target["a"]) < 100
    times = Counter(r.copies for r in mixed if r.source == "a")
    assert len(times) == 50 and max(times.values()) - min(times.values()) <= 1
    assert all(r.rows == r.copies for r in mixed)


def test_blocks_stay_within_their_size(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK", 16)
    largest, draw = [], source_mix._draw

    def watched(units, level, last, seed):
        largest.append(max(r["count"] for r in units.groupBy("source", "block").count().collect()))
        return draw(units, level, last, seed)

    monkeypatch.setattr(source_mix, "_draw", watched)
    sized = spark.range(2000).selectExpr("id doc_id", "if(id % 3 = 0, 'a', 'b') source", "id % 50 + 1 size")
    source_mix.mix_plan(sized).collect()
    assert len(largest) > 2 and max(largest) < 48


def test_pages_keep_clashing_columns_and_repeated_rows_teach_once(spark):
    texts = spark.createDataFrame([(1, "the house and the garden", "en")] * 50 + [(2, "das haus und der garten", "de")] * 50, "doc_id long, text string, lang string")
    model = language.fit_text_model(texts)
    assert model.tables == language.fit_text_model(texts.distinct()).tables
    pages = spark.createDataFrame([(1, "http://h.org/", "<p>the garden", "mine", "x", 5)], "page_id long, url string, html string, `row` string, host string, language int")
    for known in (model, language.TextModel({}, [])):
        out = language.identify(pages, known)
        assert sorted(out.columns) == sorted({*pages.columns, *language.ADDED})
        assert [(r.row, r.host, r.language) for r in out.collect()] == [("mine", "h.org", "en" if known is model else None)]
        assert language.identify(pages.limit(0), known).count() == 0


def test_tasks_of_the_join_run_one_python_process_each(spark, monkeypatch):
    """A second one beside it would hold as much memory again."""
    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return workspace.stored(df, name)

    monkeypatch.setattr(shingle_join, "stored", stored)
    words = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, words), (2, words + " more"), (3, "other text")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 3}
    assert any("MapInArrow" in plan for plan in plans)
    assert not [plan for plan in plans if "MapInArrow" in plan and "ArrowEvalPython" in plan]
