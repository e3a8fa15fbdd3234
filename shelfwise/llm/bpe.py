"""Byte-pair encoding of whole texts, and decoding, for word-level vocabularies.

The encoder reads a tokenizer's vocabulary and merge list and gives the same
ids as applying the merges one by one, in time linear in a word's length.
An Aho-Corasick automaton finds every vocabulary entry inside a word.  Going
left to right, the encoder takes the longest entry that is compatible with
the one before it, and steps back where none is.  Two entries are compatible
if merging their characters would leave the border between them in place;
that is looked up in a table which fills as pairs occur.  The compatible
sequence that covers a word is unique, so it is the merges' result.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words and entry pairs that a task remembers before it starts anew.
MEMORY = 1_000_000

#: Marks the end of a word inside the automaton; no byte maps to it.
_END = "\u0100"
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters that Python splits at and the vocabulary's rules don't.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_WORDS = re.compile(f"[^{_SPACE}]+")


def byte_letters() -> dict[str, str]:
    """The letters that stand for bytes in vocabulary files, each with its byte as a character.

    Printable Latin-1 characters stand for themselves, the others for
    U+0100 onwards in ascending order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(rest)}


class Encoder:
    """Encoder and decoder of a tokenizer file with lower-cased words and word ends."""

    def __init__(self, specification: str):
        file = json.loads(specification)
        model, self.suffix = file["model"], file["model"]["end_of_word_suffix"]
        letters = byte_letters()

        def plain(token: str) -> str:
            end = token.endswith(self.suffix)
            body = token[: len(token) - len(self.suffix)] if end else token
            return "".join(map(letters.__getitem__, body)) + _END * end

        ids = {plain(token): i for token, i in model["vocab"].items()}
        self.ids = ids
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        self.ranks: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            left, right = plain(left), plain(right)
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.ranks[pair] = rank
            self.parts[whole], self.made[whole] = pair, rank
        self.automaton = ahocorasick.Automaton()
        self.sound: dict[int, bool] = {}
        for text, i in ids.items():
            if self._is_sound(i):
                self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

        rules = next(p["pattern"]["Regex"] for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.rules = regex.compile(rules)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

        names = {i: token for token, i in (model["vocab"] | self.special).items()}
        texts = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])

    def _border_holds(self, left: int, right: int, until: float) -> bool:
        """Whether no merge before rank ``until`` crosses the border between two entries.

        While its own merges run, the left entry's last symbol grows from one
        character to all of it, and so does the right entry's first one.
        """
        lasts = [(left, until)]
        while lasts[-1][0] in self.parts:
            lasts.append((self.parts[lasts[-1][0]][1], self.made[lasts[-1][0]]))
        firsts = [(right, until)]
        while firsts[-1][0] in self.parts:
            firsts.append((self.parts[firsts[-1][0]][0], self.made[firsts[-1][0]]))
        while True:
            (last, last_until), (first, first_until) = lasts[-1], firsts[-1]
            rank = self.ranks.get((last, first))
            # Of equal merges the leftmost comes first: the left entry's own, then this, then the right one's.
            if rank is not None and rank < last_until and rank <= first_until and rank < until:
                return False
            if len(lasts) == len(firsts) == 1:
                return True
            if last_until <= first_until and len(lasts) > 1:
                lasts.pop()
                if last_until == first_until and len(firsts) > 1:
                    firsts.pop()
            elif len(firsts) > 1:
                firsts.pop()
            else:
                lasts.pop()

    def _is_sound(self, i: int) -> bool:
        """Whether an entry's own characters merge into it."""
        if i not in self.parts:
            return True
        if i not in self.sound:
            left, right = self.parts[i]
            self.sound[i] = self._is_sound(left) and self._is_sound(right) and self._border_holds(left, right, self.made[i])
        return self.sound[i]

    def _compatible(self, left: int, right: int) -> bool:
        pair = (left, right)
        if pair not in self.pairs:
            if len(self.pairs) >= MEMORY:
                self.pairs.clear()
            self.pairs[pair] = self._border_holds(left, right, float("inf"))
        return self.pairs[pair]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as its UTF-8 bytes in Latin-1 characters."""
        text = word + _END
        whole = self.ids.get(text)
        if whole is not None and self.sound.get(whole, True):
            return [whole]
        starts: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, (length, i) in self.automaton.iter(text):
            starts[end - length + 1].append((length, i))
        # Entries at a start are found by growing length; the last is tried first.
        path: list[int] = []
        places, open_ = [0], [list(starts[0])]
        dead = set()
        while places[-1] < len(text):
            options = open_[-1]
            while options:
                length, i = options.pop()
                at = places[-1] + length
                if at not in dead and (not path or self._compatible(path[-1], i)):
                    path.append(i)
                    places.append(at)
                    open_.append(list(starts[at]) if at < len(text) else [])
                    break
            else:
                dead.add(places.pop())
                open_.pop()
                path.pop()
        return path

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a run of characters without white space, as little-endian 32-bit integers."""
        ids: list[int] = []
        for word in self.rules.findall(chunk):
            ids += self.encode_word(word.encode().decode("latin-1"))
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text.  Null counts as empty."""
        out: list[bytes] = []
        known = self.words
        for piece in self.special_pattern.split(text or "") if self.special and "<" in (text or "") else [text or ""]:
            if piece in self.special:
                out.append(self.special[piece].to_bytes(4, "little"))
                continue
            if not piece.isascii():
                # Letters are lower-cased one by one, so a final sigma has no form of its own.
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            chunks = _WORDS.findall(piece.lower()) if _NOT_SPACE.search(piece) else piece.lower().split()
            try:
                out.append(b"".join(map(known.__getitem__, chunks)))
            except KeyError:
                if len(known) >= MEMORY:
                    known.clear()
                for chunk in chunks:
                    if chunk not in known:
                        known[chunk] = self._encode_chunk(chunk)
                out.append(b"".join(map(known.__getitem__, chunks)))
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ids: their entries, joined by spaces.

        All entries stand in one string; a table of offsets says where.
        """
        if not len(ids):
            return b""
        starts = self.offsets[ids]
        lengths = self.offsets[ids.astype(np.int64) + 1] - starts
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        return self.letters[places].tobytes()[:-1]


@lru_cache(maxsize=2)
def _encoder(specification: str) -> Encoder:
    """One encoder per Python worker, kept for its later tasks."""
    return Encoder(specification)


def encode_texts(documents: DataFrame, specification: str, texts: bool = True) -> DataFrame:
    """Add ``token_ids`` (binary, little-endian 32-bit) and ``decoded`` (text of those ids) to each row.

    Needs a ``text`` column; all others pass through, but columns named
    ``token_ids`` or ``decoded`` are replaced.  ``specification`` is the text
    of a tokenizer file (byte-pair merges, an end-of-word suffix and
    lower-cased words).  Special tokens inside a text count as such.  A null
    or empty text has no ids.  With ``texts=False``, ``decoded`` is left out.
    """
    outputs = {"token_ids": "binary"} | ({"decoded": "string"} if texts else {})
    shared = documents.sparkSession.sparkContext.broadcast(specification)
    kept = [c for c in documents.columns if c not in outputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [coder.encode(t.as_py()) for t in part.column("text")]
                columns = [pa.array([i.tobytes() for i in ids], pa.binary())]
                if texts:
                    columns.append(pa.array([coder.decode(i) for i in ids], pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + columns, names=kept + list(outputs))

    schema = documents.select(*kept).schema
    for name, kind in outputs.items():
        schema = schema.add(name, kind)
    return documents.select(*kept).mapInArrow(run, schema)


def token_digests(documents: DataFrame, specification: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of each row of ``documents``."""
    coded = encode_texts(documents.select("doc_id", "text"), specification)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
