"""Token ids of a corpus as Arrow streams of equal-length sequences.

``write_token_stream`` encodes documents, joins their ids in the order of
their document ids, and cuts the result into sequences of ``LENGTH`` ids.
Each file is one Arrow IPC stream with record batches of

* ``tokens``: a fixed-size list of the sequence's ids (16-bit where the
  vocabulary allows it),
* ``mask``: a fixed-size list of booleans, false where the last sequence of
  a file is filled up,
* ``documents``: id and length of each document that starts in the sequence.

Fixed-size lists keep all values of a batch in one buffer, so a mapped file
gives any sequence as a slice, without reading or copying the others
(``SequenceReader``).  The schema's metadata places the file in the corpus.
Spark's text sink writes the bytes, one stream per file, so the files can go
to any store that Spark reaches; it ends each file with a line break, which
follows the stream's end marker and is not part of it.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.workspace import stored

LENGTH = 2048
#: Sequences of a record batch, and ids after which a file ends with the current document.
BATCH = 512
FILE_IDS = 8_000_000
END_ID = 0
#: Chunks of text that a task remembers before it starts anew.
MEMORY = 1_000_000

_CUT = re.compile(r"(?= \S)")
_UNEVEN = re.compile(r" \s| $|\0")


def cut(text: str) -> list[str]:
    """A text's chunks: each but the first starts with a space before a visible character."""
    return _CUT.split(text) if _UNEVEN.search(text) else text.replace(" ", "\0 ").split("\0")


class ByteEncoder:
    """A byte-level tokenizer that encodes each distinct chunk of text once.

    A single space before a visible character always starts a new unit of
    the tokenizer's splitting rule, so the pieces cut there have the ids that
    they have within the text.
    """

    #: Chunks with one of these are encoded on their own.
    marks = "<"

    def __init__(self, specification: str, special: bool = True, memory: int = MEMORY):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(specification)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = not special
        entries = self.tokenizer.get_vocab()
        self.type = np.dtype("<u2" if len(entries) <= 2**16 else "<u4")
        # Entries that begin with a space, which byte-level vocabularies write as this letter.
        self.spaced = np.zeros(max(entries.values()) + 1, bool)
        self.spaced[[i for entry, i in entries.items() if entry.startswith("\u0120")]] = True
        self.memory, self.known = memory, {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(coded.ids, self.type) for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def coded(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of distinct chunks that each start with a space.  Those without another go as one text, which is much faster."""
        joined, known = "".join(chunks), {}
        if joined.count(" ") != len(chunks) or any(mark in joined for mark in self.marks):
            plain = [c for c in chunks if c.count(" ") == 1 and not any(mark in c for mark in self.marks)]
            others = list(set(chunks).difference(plain))
            known.update(zip(others, (i.tobytes() for i in self._ids(others))))
            chunks, joined = plain, "".join(plain)
        ids = self._ids([joined])[0]
        size, coded = self.type.itemsize, ids.tobytes()
        edges = [*(np.flatnonzero(self.spaced[ids]) * size).tolist(), len(coded)]
        known.update(zip(chunks, map(coded.__getitem__, map(slice, edges, edges[1:])), strict=True))
        return known

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text in the encoder's ``type``.  Null counts as empty."""
        chunks = cut(text or "")
        return self.encode_chunks(chunks, set(chunks))

    def encode_chunks(self, chunks: list[str], different: set[str]) -> bytes:
        """Ids of a text that ``cut`` has parted into ``chunks``."""
        known = self.known
        if new := different.difference(known):
            if len(known) >= self.memory:
                known.clear()
                new = set(different)
            if chunks[0] in new and chunks[0][:1] != " ":
                known[chunks[0]] = self._ids(chunks[:1])[0].tobytes()
                new.remove(chunks[0])
            known.update(self.coded(list(new)))
        return b"".join(map(known.__getitem__, chunks))


@lru_cache(maxsize=2)
def _encoder(specification: str) -> ByteEncoder:
    """One encoder per Python worker, kept for its later tasks."""
    return ByteEncoder(specification)


def pack_stream(ids: list[int | None], coded: list[bytes], kind: np.dtype, place: dict[str, int], length: int = LENGTH) -> bytes:
    """One Arrow stream of the documents ``ids`` with the given encoded tokens."""
    sizes = np.array([len(c) // kind.itemsize for c in coded])
    total = int(sizes.sum())
    rows = -(-total // length)
    tokens = np.zeros(rows * length, kind)
    tokens[:total] = np.frombuffer(b"".join(coded), kind)
    first = (np.cumsum(sizes) - sizes) // length
    bounds = np.searchsorted(first, np.arange(rows + 1))
    member = pa.struct([("doc_id", pa.int64()), ("length", pa.int64())])
    documents = pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())], fields=list(member))
    )
    table = pa.table(
        {
            "tokens": pa.FixedSizeListArray.from_arrays(pa.array(tokens), length),
            "mask": pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * length) < total), length),
            "documents": documents,
        }
    ).replace_schema_metadata({k: str(v) for k, v in place.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=BATCH)
    return sink.getvalue().to_pybytes()


class SequenceReader:
    """Random access to the sequences of one stream, given as a buffer or memory map."""

    def __init__(self, source: pa.Buffer | pa.NativeFile | bytes):
        with pa.ipc.open_stream(source) as reader:
            self.place = {k.decode(): int(v) for k, v in (reader.schema.metadata or {}).items()}
            self.batches = list(reader)

    def __len__(self) -> int:
        return sum(b.num_rows for b in self.batches)

    def sequence(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of sequence ``i``: slices of the file's own buffers."""
        batch, row = self.batches[i // BATCH], i % BATCH
        return batch.column("tokens")[row].values.to_numpy(), batch.column("mask")[row].values

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """``(doc_id, start, ids)`` of every document, ``start`` counted from the file's first id."""
        if not self.batches:
            return
        tokens = np.concatenate([b.column("tokens").flatten().to_numpy() for b in self.batches])
        start = 0
        for batch in self.batches:
            for document in batch.column("documents").flatten().to_pylist():
                end = start + document["length"]
                yield document["doc_id"], start, tokens[start:end]
                start = end


def write_token_stream(documents: DataFrame, specification: str, path: str) -> None:
    """Encode ``documents`` and write them to the new folder ``path``.

    Needs columns ``doc_id`` and ``text``; others are not read.
    ``specification`` is the text of a byte-level tokenizer file.  Each
    document ends with ``END_ID``, so a null or empty text is that id alone.
    Documents stand in ascending order of id, null first; rows that share an
    id stand in the order of their texts.  An empty table gives no files.
    """
    shared = documents.sparkSession.sparkContext.broadcast(specification)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk = _encoder(shared.value), TaskContext.get().partitionId(), 0
        end = np.array([END_ID], encoder.type).tobytes()
        ids, coded, size = [], [], 0

        def file() -> pa.RecordBatch:
            stream = pack_stream(ids, coded, encoder.type, {"part": part, "chunk": chunk})
            return pa.RecordBatch.from_arrays([pa.array([stream], pa.binary())], names=["stream"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc_id.as_py())
                coded.append(encoder.encode(text.as_py()) + end)
                size += len(coded[-1]) // encoder.type.itemsize
                if size >= FILE_IDS:
                    yield file()
                    ids, coded, size, chunk = [], [], 0, chunk + 1
        if ids:
            yield file()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    streams = ordered.mapInArrow(pack, "stream binary")
    streams.select(F.col("stream").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_stream(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit integers.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "chunk", "doc_id", "place", "n_tokens", "ids_crc32"]
        for batch in batches:
            for content in batch.column("content"):
                reader = SequenceReader(content.as_buffer())
                rows = [
                    (reader.place["part"], reader.place["chunk"], doc_id, start, len(ids), zlib.crc32(ids.astype("<u4")))
                    for doc_id, start, ids in reader.documents()
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    # A text write leaves an empty file for a table without rows.
    files = spark.read.format("binaryFile").load(path).where("length > 1").select("content")
    schema = "part long, chunk long, doc_id long, place long, n_tokens long, ids_crc32 long"
    found = stored(files.mapInArrow(scan, schema), "token_index")
    sizes = found.groupBy("part", "chunk").agg(F.sum("n_tokens").alias("ids"))
    parts = sizes.groupBy("part").agg(F.sum("ids").alias("ids"))
    before_part = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before_part"))
    before = F.sum("ids").over(Window.partitionBy("part").orderBy("chunk")) - F.col("ids")
    offsets = sizes.select("part", "chunk", before.alias("before")).join(before_part, "part")
    start = F.col("before_part") + F.col("before") + F.col("place")
    return found.join(offsets, ["part", "chunk"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
