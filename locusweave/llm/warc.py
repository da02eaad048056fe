"""Web pages as WARC archives in which every record can be read on its own.

Archives are often written as one gzip stream over the whole file, so a reader has to inflate
everything before the record it wants. The normaliser inflates such a stream once, writes each record
as a gzip member of its own and puts an index of their offsets beside the archive.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusweave.llm.storage import file_system, stored

LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:page:%s>"
_BASE_32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def sha1_base32(text: Column) -> Column:
    """The SHA-1 of the text's UTF-8 bytes in upper-case base 32, as WARC headers have it."""
    digest = F.sha1(text)
    fives = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*fives), *_BASE_32)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_revisit_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for each page to gzipped WARC files below ``folder``, one gzip stream a file.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the smallest
    id is stored as a response and the others as revisits of it, without the payload. Other pages are
    responses, also those without an id. A null payload is an empty one, a null URL becomes the
    record's own name.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    own = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
        F.octet_length(payload).alias("size"), sha1_base32(payload).alias("digest"),
    )
    # Revisits are found from ids and digests alone; payloads then meet them by id, which no common page skews.
    marks = stored(own.where(F.col("size") >= least_revisit_bytes).select("id", "digest"), "page-digests")
    first = marks.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = marks.join(first, "digest").where(F.col("first") < F.col("id")).distinct()
    records = own.join(revisits, ["id", "digest"], "left")
    revisit = F.col("first").isNotNull()

    name = F.format_string(_ID, F.coalesce(F.col("id").cast("string"), F.lit("")))
    http = F.concat(
        F.lit(LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])), F.col("size"), F.lit(2 * LINE)
    )
    header = F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.expr("'urn:page'"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}{LINE}WARC-Refers-To: "), F.format_string(_ID, "first"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))),
    )
    record = F.concat(header, F.lit(2 * LINE), http, F.when(revisit, "").otherwise(F.col("payload")))
    # A record ends with two line breaks, which is how the text writer is told to separate rows.
    records.select(record.alias("value")).write.option("lineSep", 2 * LINE).option("compression", "gzip").text(folder)


def inflated(file: BinaryIO, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The unpacked bytes of a gzip file of one or more members, in chunks of bounded size."""
    unpacker, ended = zlib.decompressobj(31), True
    while data := file.read(chunk):
        while data:
            ended = False
            if piece := unpacker.decompress(data, chunk):
                yield piece
            data = unpacker.unconsumed_tail
            if unpacker.eof:
                data, unpacker, ended = unpacker.unused_data, zlib.decompressobj(31), True
    if not ended:
        raise ValueError("the archive ends inside a gzip member")


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, whole record with its closing line breaks) of each record in a WARC stream."""
    held = bytearray()

    def need(enough) -> bool:
        while not enough():
            piece = next(chunks, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    searched = 0

    def has_header() -> bool:
        nonlocal searched
        if held.find(b"\r\n\r\n", searched) >= 0:
            return True
        searched = max(0, len(held) - 3)
        return False

    while need(has_header):
        head = held.index(b"\r\n\r\n")
        fields = header_fields(bytes(held[:head]))
        size = head + 4 + int(fields["content-length"]) + 4
        if not need(lambda: len(held) >= size):
            raise ValueError("the archive ends inside a record")
        yield fields, bytes(held[:size])
        del held[:size]
        searched = 0
    if held.strip():
        raise ValueError("the archive ends inside a record header")


def header_fields(head: bytes) -> dict[str, str]:
    """Lower-case field names and values of a WARC or HTTP header."""
    lines = head.decode().split(LINE)[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def normalise_archive(source: str, target: str) -> int:
    """Rewrite one gzipped archive with a member for each record; ``target + '.idx'`` lists them.

    Each line of the index is a JSON object with the record's offset, its packed length, type and id.
    Returns the number of records.
    """
    from_files, from_path = file_system(source)
    files, path = file_system(target)
    files.create_dir(os.path.dirname(path), recursive=True)
    at = count = 0
    with (
        from_files.open_input_stream(from_path, compression=None) as file,
        files.open_output_stream(path, compression=None) as out,
        files.open_output_stream(path + ".idx", compression=None) as index,
    ):
        for fields, record in split_records(inflated(file)):
            packer = zlib.compressobj(4, zlib.DEFLATED, 31)
            member = packer.compress(record) + packer.flush()
            out.write(member)
            line = {"offset": at, "length": len(member), "type": fields["warc-type"], "id": fields["warc-record-id"]}
            index.write(json.dumps(line).encode() + b"\n")
            at += len(member)
            count += 1
    return count


def read_records(archive: str, wanted: set[str] | None = None) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC fields, HTTP fields, payload) of an archive's records, or of those with the wanted ids."""
    files, path = file_system(archive)
    with files.open_input_stream(path + ".idx", compression=None) as index:
        entries = [json.loads(line) for line in index.read().splitlines()]
    with files.open_input_file(path) as file:
        for entry in entries:
            if wanted is None or entry["id"] in wanted:
                record = zlib.decompress(file.read_at(entry["length"], entry["offset"]), 31)
                head, _, block = record.partition(b"\r\n\r\n")
                http, _, payload = block[:-4].partition(b"\r\n\r\n")
                yield header_fields(head), header_fields(http), payload


def normalise_archives(folder: str, target: str, spark) -> DataFrame:
    """Normalise every archive below ``folder`` into ``target``; returns (archive, records).

    Each archive is one task. A task that is run again writes new files, and only those named in the
    result count.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                archive = f"{target}/{uuid.uuid4().hex}.warc.gz"
                yield pa.record_batch([pa.array([archive]), pa.array([normalise_archive(source, archive)])], ["archive", "records"])

    sources = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    spread = sources.repartitionByRange(max(1, sources.count()), "path")
    return stored(spread.mapInArrow(rows, "archive string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record.

    A revisit has no payload of its own, so its size and digest are those in its headers. Payloads of
    responses are measured, and one that differs from its digest raises ``ValueError``.
    """

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix(_ID.partition("%s")[0]).removesuffix(">")
        return int(number) if number else None

    def record(fields: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        size = int(http["content-length"])
        if fields["warc-type"] == "response":
            size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if found != digest:
                raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
        return page(fields["warc-record-id"]), size, digest, fields["warc-type"], page(fields.get("warc-refers-to"))

    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                if found := [record(*x) for x in read_records(archive)]:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    spread = archives.select("archive").repartitionByRange(max(1, archives.count()), "archive")
    return spread.mapInArrow(
        rows, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
