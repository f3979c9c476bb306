"""Web archives in WARC format: written by Spark, indexed, and read by byte range."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifield.operators.divergence import materialise
from lexifield.sources.tables import work_dir

# Between two records; Spark's text sink puts it after each row, which is exactly what the format asks for.
RECORD_END = "\r\n\r\n"
# Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 1000
# Gaps up to JUMP bytes between selected records are read through, up to READ bytes at once.
JUMP, READ = 65_536, 4_000_000

_INDEX_SCHEMA = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("id", pa.int64()),
                           ("url", pa.string()), ("digest", pa.string()), ("record_type", pa.string())])
_READ_SCHEMA = (
    "id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)


def _header_text(value: Column) -> Column:
    """A value as one header line can hold it: controls and blanks percent-encoded; null is empty."""
    value = F.coalesce(value, F.lit(""))
    for char in ("%", "\r", "\n", " ", "\t"):
        # A percent sign is encoded only if it would decode to one of these.
        value = F.regexp_replace(value, "%(?=0D|0A|20|09|25)" if char == "%" else char, f"%{ord(char):02X}")
    return value


def archive_records(pages: DataFrame, id_col: str, url_col: str, html_col: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """One WARC record per page: ``(id, url, digest, payload_bytes, record_type, refers_to, record)``.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest id is the response and the others are revisits: the same headers,
    no body.  Null html is an empty payload, a null url an empty target.
    Equality is by SHA-1 and length, as the format has it.
    """
    body = F.coalesce(html_col, F.lit(""))
    digested = pages.select(
        F.col(id_col).cast("bigint").alias("id"), _header_text(F.col(url_col)).alias("url"), body.alias("body"),
        F.octet_length(body).cast("bigint").alias("payload_bytes"), F.sha1(body.cast("binary")).alias("digest"),
    )
    # One narrow row per payload with copies, stored so that its size is known: while it is small, pages need no exchange.
    copies = materialise(digested.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest", "payload_bytes").agg(
        F.max("id").alias("original"), F.count(F.lit(1)).alias("copies")
    ).where("copies > 1").drop("copies"))
    marked = digested.join(copies, ["digest", "payload_bytes"], "left")
    revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit("\r\n\r\n")
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("body")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.col("url"), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            F.col("original"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"),
    )
    return marked.select(
        "id", "url", "digest", "payload_bytes", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("original")).alias("refers_to"), F.concat(head, block).alias("record"),
    )


def write_archives(records: DataFrame, path: str) -> DataFrame:
    """Write records as archive files under ``path``, one for each partition, and index them."""
    records.select(F.col("record").alias("value")).write.option("lineSep", RECORD_END).text(path)
    return index_archives(records.sparkSession, path)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Where each record of the archives under ``path`` lies: ``(file, offset, length, id, url, digest, record_type)``.

    Each file is read through once, header by header.  Store the result: reads
    by it fetch only the records that they select.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    return files.repartition(files.count() or 1, "path").mapInArrow(
        _index_files, "file string, offset bigint, length bigint, id bigint, url string, digest string, record_type string"
    )


def _header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)


def _page(urn: str | None) -> int | None:
    """The page that a record identifier ``<urn:page:N>`` names."""
    return int(urn[10:-1]) if urn and urn[10:-1] else None


def _longer(source: pa.NativeFile, held: bytes, at: int, wanted: int, file: str) -> bytes:
    """``held`` from ``at`` on, with at least ``wanted`` bytes."""
    parts, size = [held[at:]], len(held) - at
    while size < wanted:
        more = source.read(max(READ, wanted - size))
        if not more:
            raise ValueError(f"archive {file} ends inside a record")
        parts.append(more)
        size += len(more)
    return b"".join(parts)


def _index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.column(0).to_pylist():
            store, name = fs.FileSystem.from_uri(file)
            with store.open_input_stream(name, buffer_size=READ) as source:
                # ``held`` is a stretch of the file from ``start`` on, read up to ``at``.
                held, start, at, rows = source.read(READ), 0, 0, []
                while at < len(held):
                    while (end := held.find(b"\r\n\r\n", at)) < 0:
                        held, start, at = _longer(source, held, at, len(held) - at + 1, file), start + at, 0
                    fields = _header_fields(held[at:end])
                    length = end - at + 4 + int(fields["Content-Length"]) + len(RECORD_END)
                    if len(held) - at < length:
                        held, start, at = _longer(source, held, at, length, file), start + at, 0
                    rows.append({
                        "file": file, "offset": start + at, "length": length, "id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
                        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
                    })
                    at += length
                    if at == len(held):
                        held, start, at = source.read(READ), start + at, 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)


def parse_record(record: bytes) -> dict:
    """One record's fields; its declared length must be the length it has, and a body must match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _header_fields(head)
    size = int(fields["Content-Length"])
    if len(rest) != size + len(RECORD_END):
        raise ValueError(f"record {fields['WARC-Record-ID']} holds {len(rest)} bytes, {size} declared")
    http, _, body = rest[:size].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(body).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return {
        "id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": _page(fields.get("WARC-Refers-To")), "payload_bytes": int(http.rpartition(b": ")[2]),
        "payload_digest": digest, "payload": None if revisit else body,
    }


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records of index rows that come sorted by file and offset, many in one request."""
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    name, source = None, None
    for batch in batches:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
        first = 0
        while first < len(rows):
            file, start, length = rows[first]
            last, end = first + 1, start + length
            while last < len(rows) and rows[last][0] == file and rows[last][1] - end <= JUMP and rows[last][1] + rows[last][2] - start <= READ:
                end = max(end, rows[last][1] + rows[last][2])
                last += 1
            if file != name:
                if source:
                    source.close()
                store, at = fs.FileSystem.from_uri(file)
                name, source = file, store.open_input_file(at)
            data = source.read_at(end - start, start)
            yield pa.RecordBatch.from_pylist([parse_record(data[o - start:o - start + n]) for _, o, n in rows[first:last]], schema)
            first = last


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` selects, read by byte range: id, url, type, reference, payload and its size and digest.

    Any subset of an index will do.  Rows are dealt by file and stretch of the
    file, sorted by offset, and neighbouring records are fetched together.
    Revisits have a null payload, and the size and digest of the original.
    """
    dealt = index.select("file", "offset", "length").repartition("file", F.floor(F.col("offset") / (4 * READ)))
    return dealt.sortWithinPartitions("file", "offset").mapInArrow(_read_ranges, _READ_SCHEMA)


def archived(spark: SparkSession, pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Write ``pages`` as archives in the shared work folder and return the stored index."""
    return materialise(write_archives(archive_records(pages, id_col, url_col, html_col), work_dir(spark, "warc")))
