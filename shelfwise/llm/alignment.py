"""Alignment of two tokenizers' tokens over the same texts.

Every text is encoded by a byte-level tokenizer (A) and by a sentencepiece
model (B), both over its text with a space in front.  Neither has a token that
reaches from a word into the spaces behind it, so a text is cut there into
chunks of about a word.  Each distinct chunk is encoded and aligned once and
remembered.

In a chunk, tokens of A and B that end at the same byte are linked, and the
shared ends cut the tokens into groups.  A pair of ids that is linked often
is a likely translation between the vocabularies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.bpe import byte_letters
from shelfwise.llm.token_stream import _UNEVEN, ByteEncoder, cut

#: Letters in the chunks of text that a task remembers before it starts anew.
MEMORY = 5_000_000
#: Bytes of text that are aligned at once.
BATCH = 1 << 20

#: Where an unevenly spaced text is cut: before a run of spaces, unless it ends the text or white space goes on around it.
_CUT = re.compile(r"(?<! )(?= \S)|(?<=\S)(?= +[^ ])")
#: The count of a chunk that a tokenizer changes; it outweighs all others of a text.
_CHANGED = -(2**80)

_ALIGNED = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups": "string", "links": "binary"}


class PieceEncoder(ByteEncoder):
    """A sentencepiece model as an encoder of chunks."""

    #: The model takes its own sign for a space as one.
    marks = "<▁"

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.type = np.dtype("<u2" if len(self.pieces) <= 2**16 else "<u4")
        self.spaced = np.array([p.startswith("▁") for p in self.pieces])
        #: Whether entries hold spaces only at their start, so that none crosses the end of a word.
        self.parted = not any("▁" in p.lstrip("▁") for p in self.pieces)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        # The model puts the first space itself.
        return [np.array(ids, self.type) for ids in self.model.encode([t[1:] for t in texts], num_threads=1)]


class Vocabulary:
    """The bytes of every id, in one string with a table of offsets."""

    def __init__(self, entries: list[bytes]):
        self.letters = np.frombuffer(b"".join(entries), np.uint8)
        self.sizes = np.array([len(e) for e in entries])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def text(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.letters[np.arange(sizes.sum()) + np.repeat(self.starts[ids] - ends + sizes, sizes)].tobytes()


def _piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    """Both tokenizers, with what is known of the chunks seen so far."""

    def __init__(self, specification: str, model: bytes):
        self.coders = ByteEncoder(specification, special=False), PieceEncoder(model)
        letters = byte_letters()
        entries = sorted((i, entry) for entry, i in self.coders[0].tokenizer.get_vocab().items())
        known = {i: "".join(letters.get(c, c) for c in entry).encode("latin-1", "replace") for i, entry in entries}
        self.tables = Vocabulary([known.get(i, b"") for i in range(entries[-1][0] + 1)]), Vocabulary([_piece_bytes(p) for p in self.coders[1].pieces])
        self.width = len(self.coders[1].pieces)
        # Each id as text, within and at the end of its side of a group.
        self.names = Vocabulary([b"%d%c" % (i, end) for table, last in zip(self.tables, b"|;") for i in range(len(table.sizes)) for end in (b","[0], last)])
        #: Groups as text, links, and numbers of A's and B's tokens, A's times 2 ** 32.
        self.known: dict[str, tuple[bytes, bytes, int]] = {}
        self.letters = 0

    def _chunks(self, text: str) -> list[str]:
        """A text's chunks, each with a space in front."""
        if not self.coders[1].parted:
            return [text]
        chunks = _CUT.split(text) if _UNEVEN.search(text) else cut(text)
        return chunks if chunks[0] else chunks[1:]

    def _solve(self, keys: list[tuple[bytes, bytes]]) -> Iterator[Iterator[bytes]]:
        """All chunks' groups as text, each ended by a semicolon, and then all their links."""
        ids = [np.frombuffer(b"".join(side), coder.type).astype(np.int64) for side, coder in zip(zip(*keys), self.coders)]
        ends = [np.cumsum(table.sizes[i]) for i, table in zip(ids, self.tables)]
        shared, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        links = (ids[0][last[0]] * self.width + ids[1][last[1]]).astype("<u4").tobytes()
        # A group's tokens of A come first, then those of B: each moves behind the other side's earlier ones.
        group = [np.searchsorted(shared, e) for e in ends]
        places = np.arange(len(ids[0])) + np.r_[0, last[1] + 1][group[0]], np.arange(len(ids[1])) + (last[0] + 1)[group[1]]
        names = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side, first in enumerate((0, 2 * len(self.tables[0].sizes))):
            closing = np.zeros(len(ids[side]), np.int64)
            closing[last[side]] = 1
            names[places[side]] = first + 2 * ids[side] + closing
        text, letters = self.names.text(names), np.cumsum(self.names.sizes[names])
        tokens = np.cumsum([len(b) // self.coders[1].type.itemsize for _, b in keys]) - 1
        groups = group[1][tokens] + 1
        for content, edges in ((text, letters[places[1][tokens]]), (links, groups * 4)):
            edges = [0, *edges.tolist()]
            yield map(content.__getitem__, map(slice, edges, edges[1:]))

    def _learn(self, chunks: list[str]) -> None:
        """Encode and align new chunks."""
        coded = [coder.coded(chunks) for coder in self.coders]
        keys = [(coded[0][c], coded[1][c]) for c in chunks]

        def whole(keys: list[tuple[bytes, bytes]], text: str) -> bool:
            content = text.encode()
            return all(t.text(np.frombuffer(b"".join(ids), c.type)) == content for ids, c, t in zip(zip(*keys), self.coders, self.tables))

        if not whole(keys, "".join(chunks)):
            kept = [whole([key], chunk) for key, chunk in zip(keys, chunks)]
            self.known.update((c, (b"", b"", _CHANGED)) for c, k in zip(chunks, kept) if not k)
            chunks, keys = [c for c, k in zip(chunks, kept) if k], [key for key, k in zip(keys, kept) if k]
        if chunks:
            first, second = (coder.type.itemsize for coder in self.coders)
            counts = [(len(a) // first << 32) + len(b) // second for a, b in keys]
            self.known.update(zip(chunks, zip(*self._solve(keys), counts)))

    def align(self, texts: list[str | None]) -> list[tuple]:
        """Values of ``_ALIGNED``'s columns for each text."""
        parted = [self._chunks(" " + text) if text else [] for text in texts]
        different = set().union(*parted)
        if new := different.difference(self.known):
            self.letters += sum(map(len, new))
            if self.letters > MEMORY:
                self.known.clear()
                new, self.letters = different, sum(map(len, different))
            self._learn(list(new))
        out: list[tuple] = []
        for chunks in parted:
            groups, links, counts = zip(*map(self.known.__getitem__, chunks)) if chunks else ((), (), ())
            count = sum(counts)
            if count > 0:
                links = b"".join(links)
                out.append((count >> 32, count & 0xFFFFFFFF, len(links) // 4, b"".join(groups)[:-1].decode(), links))
            else:
                out.append((0, 0, 0, "", b""))
        return out


def piece_count(model: bytes) -> int:
    """Size of a sentencepiece model's vocabulary."""
    return len(PieceEncoder(model).pieces)


@lru_cache(maxsize=1)
def _aligner(specification: str, model: bytes) -> Aligner:
    """One aligner per Python worker, kept for its later tasks."""
    return Aligner(specification, model)


def align_texts(documents: DataFrame, specification: str, model: bytes) -> DataFrame:
    """Add the alignment of two tokenizers to each row of ``documents``.

    ``specification`` is the text of a byte-level tokenizer file (A) and
    ``model`` the content of a sentencepiece model (B).  Needs a ``text``
    column; others pass through, but columns named like the new ones are
    replaced:

    * ``n_a``, ``n_b``, ``n_groups``: numbers of tokens and groups;
    * ``groups``: ids as ``a1,a2|b1;a3|b2,b3``;
    * ``links``: pairs that end together, as little-endian 32-bit codes ``a * size of B + b``.

    Special tokens inside a text are plain text.  A text that is null or
    empty, or that either tokenizer changes, has no tokens: zeros and empty
    strings.
    """
    shared = documents.sparkSession.sparkContext.broadcast((specification, model))
    kept = [c for c in documents.columns if c not in _ALIGNED]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")])
            parts = np.flatnonzero(np.r_[True, np.diff(sizes // BATCH) > 0][: len(sizes)])
            for low, high in zip(parts, [*parts[1:], batch.num_rows]):
                part = batch.slice(low, high - low)
                rows = aligner.align(part.column("text").to_pylist())
                columns = [part.column(c) for c in kept] + [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=kept + list(_ALIGNED))

    schema = documents.select(*kept).schema
    for name, kind in _ALIGNED.items():
        schema = schema.add(name, kind)
    return documents.select(*kept).mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(link, n)``: how often each pair of ids is linked in the whole table.

    Of two tokens that end together, one's bytes end the other's.  The
    vocabularies therefore bound the number of pairs, whatever the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = b"".join(x for x in batch.column("links").to_pylist() if x)
            links, n = np.unique(np.frombuffer(joined, "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(n.astype(np.int64))], names=["link", "n"])

    return aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, width: int) -> DataFrame:
    """Rows of ``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` (all long) in place of ``links``.

    ``n_best`` counts the links whose pair is linked as often as any pair
    with the same id of B, ``count_sum`` adds up the pairs' counts.  ``width``
    is the size of B's vocabulary.
    """
    new = {"n_links": "long", "n_best": "long", "count_sum": "long"}
    kept = [c for c in aligned.columns if c not in (*new, "links")]
    table = link_counts(aligned).toPandas().sort_values("link")
    links, n = table["link"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    most = np.zeros(width, np.int64)
    np.maximum.at(most, links % width, n)
    shared = aligned.sparkSession.sparkContext.broadcast((links, n, n == most[links % width]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = shared.value
        for batch in batches:
            rows = []
            for cell in batch.column("links").to_pylist():
                at = np.searchsorted(links, np.frombuffer(cell or b"", "<u4"))
                rows.append((len(at), int(best[at].sum()), int(n[at].sum())))
            columns = [batch.column(c) for c in kept] + [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, names=kept + list(new))

    schema = aligned.select(*kept).schema
    for name, kind in new.items():
        schema = schema.add(name, kind)
    return aligned.select(*kept, "links").mapInArrow(run, schema)
