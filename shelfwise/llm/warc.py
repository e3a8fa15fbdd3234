"""Metadata and plain-text records derived from archived web responses.

Every response record of a WARC archive yields two new ones that refer to it
by its id: a ``metadata`` record with what the response says about itself,
and a ``conversion`` record with the page's plain text.  Both keep the
response's address and date; the metadata keeps its HTTP headers and payload
digest and names the conversion.  Ids are derived from the response's id, so
a rerun gives the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.markup import Hidden, replace_tags

_HIDDEN = Hidden("script", "style", "noscript", "template")
_BREAK = re.compile(r"<(?:br|/?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|blockquote|pre|title))\b[^>]*>", re.I)
_TAG = re.compile(r"<[^>]*>")
_TITLE = re.compile(r"<title\b[^<>]*>", re.I)
_TITLE_END = re.compile(r"</title", re.I)
_LANGUAGE = re.compile(r"<html\b[^<>]*\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^<>]*\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Most bytes of a record in one gzip member, less than 2**24.
MEMBER = 2**23

RECORD = "record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string, digest string, block string"


def plain_text(page: str) -> str:
    """Text of an HTML page, one line per block, without scripts, styles and comments."""
    text = html.unescape(replace_tags(_TAG, "", replace_tags(_BREAK, "\n", _HIDDEN.remove(page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def digest(block: str) -> str:
    """A block's digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block.encode()).digest()).decode()


def _one_line(value: str) -> str:
    return " ".join(value.split())


def derive(record_id: str, uri: str | None, date: str | None, headers: str | None, payload: str | None) -> list[tuple]:
    """The metadata and conversion records of one response, in the order of ``RECORD``."""
    page = payload or ""
    names = [f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>" for kind in ("metadata", "conversion")]
    fields = [("converted-to", names[1]), ("source-payload-digest", digest(page))]
    fields += [("source-header", _one_line(h)) for h in (headers or "").splitlines() if h.strip()]
    if (title := _TITLE.search(page)) and (end := _TITLE_END.search(page, title.end())):
        fields.append(("title", _one_line(html.unescape(page[title.end() : end.start()]))))
    if language := _LANGUAGE.search(page):
        fields.append(("language", language[1]))
    fields += [("outlink", _one_line(html.unescape(next(filter(None, link.groups()), "")))) for link in _LINK.finditer(_HIDDEN.remove(page))]
    about, text = "".join(f"{k}: {v}\r\n" for k, v in fields), plain_text(page)
    return [
        (names[0], "metadata", record_id, uri, date, "application/warc-fields", digest(about), about),
        (names[1], "conversion", record_id, uri, date, "text/plain; charset=utf-8", digest(text), text),
    ]


def derived_records(responses: DataFrame) -> DataFrame:
    """Two rows of ``RECORD``'s columns for every row of ``responses``.

    Needs string columns ``record_id``, ``target_uri``, ``date``,
    ``http_headers`` and ``payload``.  Other columns pass through, but those
    named like the new ones are replaced.  A response without an id can't be
    referred to and yields nothing.  A null or empty payload gives an empty
    conversion; null headers, addresses and dates are left out.  Repeated
    responses yield repeated records.
    """
    new = [part.split()[0] for part in RECORD.split(", ")]
    kept = [c for c in responses.columns if c not in (*new, "http_headers", "payload")]
    schema = responses.select(*kept).schema
    for name in new:
        schema = schema.add(name, "string")
    inputs = ("record_id", "target_uri", "date", "http_headers", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = [r for values in zip(*(part.column(c).to_pylist() for c in inputs)) for r in derive(*values)]
                twice = pa.array([i // 2 for i in range(len(rows))], pa.int64())
                columns = [part.column(c).take(twice) for c in kept] + [pa.array(c, pa.string()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, names=kept + new)

    return responses.where("record_id is not null").mapInArrow(run, schema)


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``derived_records`` as compressed WARC 1.1 files to the new folder ``path``.

    Every record is a gzip member of its own, so a reader can start at any of
    them; one of more than ``MEMBER`` bytes takes several.
    """
    headers = [
        ("WARC-Type", "warc_type"),
        ("WARC-Record-ID", "record_id"),
        ("WARC-Refers-To", "refers_to"),
        ("WARC-Target-URI", "target_uri"),
        ("WARC-Date", "date"),
        ("WARC-Block-Digest", "digest"),
        ("Content-Type", "content_type"),
    ]
    # A null header gives a null line, which concat_ws leaves out.
    lines = [F.concat(F.lit(f"{name}: "), F.col(column)) for name, column in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"))
    record = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length, F.lit(""), F.col("block"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for value in batch.column("record").cast(pa.binary()):
                whole = value.as_py() + b"\r\n\r\n"
                members.append(b"".join(gzip.compress(whole[i : i + MEMBER], mtime=0) for i in range(0, len(whole), MEMBER)))
            # A member ends with its length in four bytes, the last of which is 0 and is written as the line's end.
            yield pa.RecordBatch.from_arrays([pa.array([m[:-1] for m in members], pa.binary())], names=["member"])

    members = records.select(record.alias("record")).mapInArrow(compress, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)
