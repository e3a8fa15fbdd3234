"""Token alignment against a plain walk over both tokenizers' whole-text output."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm import alignment
from shelfwise.llm.bpe import byte_letters

# Made-up texts with uneven spaces, special tokens' names, control characters and several scripts.
TEXTS = [
    None, "", " ", "x", "The quick brown fox jumps over the lazy dog. " * 3, "two  spaces and   three", " leading", "trailing ", "a\tb\nc\r\n d \n e",
    "<|endoftext|> and </s> <s>[INST] are text", "naïve café ﬁne Ａ漢字 😀 emoji", "under▁score", "é combined", "\x00 null \x1c separators \x85 next",
    "1234567 3.14, don't we'll I'M", "non breaking  wide", "word " * 50 + "Donaudampfschifffahrtsgesellschaft",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def expected(files):
    first, second = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    letters = byte_letters()
    out = []
    for text in TEXTS:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = ["".join(letters[c] for c in first.id_to_token(i)).encode("latin-1") for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            out.append((0, 0, "", []))
            continue
        groups, links, i, j, left, right, at = [], [], 0, 0, 0, 0, (0, 0)
        while i < len(a) or j < len(b):
            if left <= right:
                left += len(a_bytes[i])
                i += 1
            else:
                right += len(b_bytes[j])
                j += 1
            if left == right:
                groups.append(",".join(map(str, a[at[0] : i])) + "|" + ",".join(map(str, b[at[1] : j])))
                links.append((a[i - 1], b[j - 1]))
                at = i, j
        out.append((len(a), len(b), ";".join(groups), links))
    return out, second.get_piece_size()


def test_alignment_equals_a_walk_over_whole_texts(spark, files):
    want, width = expected(files)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_best string")
    aligned = alignment.align_texts(docs, *files)
    rows = alignment.score_links(aligned, width).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.groups) for r in rows] == [w[:3] for w in want]
    assert sum(1 for w in want if w[0]) > 10
    count = Counter(link for w in want for link in w[3])
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    for row, (*_, links) in zip(rows, want):
        assert (row.n_groups, row.n_links) == (len(links), len(links))
        assert row.count_sum == sum(count[link] for link in links)
        assert row.n_best == sum(count[link] == most[link[1]] for link in links)


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_links(alignment.align_texts(docs, *files), 32000).collect() == []


def test_known_chunks_are_not_encoded_again(files):
    """Also not in unevenly spaced texts, by either tokenizer."""
    aligner = alignment.Aligner(*files)
    first = aligner.align(["red  green\n  blue, red"])
    assert first[0][0] > 0
    encoded = []
    for coder in aligner.coders:
        coder._ids = lambda texts, ids=coder._ids: encoded.extend(texts) or ids(texts)
    again = aligner.align(["red red  green\n  blue, red"])
    assert encoded == []
    assert again == alignment.Aligner(*files).align(["red red  green\n  blue, red"])
