"""Large text files read by many tasks: block-gzip, plain text, and rows with quoted line breaks.

A file is cut into ranges of bytes. A task reads the rows that begin in its range: it skips to the first
row break and reads on past the end until its last row is complete, so every row is read once wherever
the cuts fall. In block-gzip (as ``bgzip`` writes it) a range begins at the first block inside it; other
gzip files stay whole. With quoted line breaks, the quotes of all earlier ranges are counted first: an
odd number means that the range begins inside a quoted field.

Headers stay on the executors as well. Only distinct ones reach the driver, and each row is parsed by
that of its own file.
"""

from __future__ import annotations

import csv
import sys
import zlib
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusweave.session import stored
from locusweave.sources.delimited import typed
from locusweave.sources.dialect import Dialect

# Executor-side functions of this module travel by value, so tasks need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1 << 20
RANGE_BYTES = 64 << 20
#: A block and the search for its beginning never take more than two of these.
BLOCK_BYTES = 1 << 16


def open_seekable(location: str):
    """A file location (``file:`` URI, plain path, or any file system that pyarrow knows), open for random reads."""
    if location.startswith("file:"):
        return open(unquote(urlparse(location).path), "rb")
    if "://" not in location:
        return open(location, "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(location)
    return filesystem.open_input_file(inner)


def block_length(data: bytes) -> int | None:
    """How long the gzip block is that ``data`` begins with; None if it doesn't say so or isn't one."""
    if data[:4] != b"\x1f\x8b\x08\x04":
        return None
    at, end = 12, 12 + int.from_bytes(data[10:12], "little")
    while at + 6 <= min(end, len(data)):
        if data[at : at + 4] == b"BC\x02\x00":
            return int.from_bytes(data[at + 4 : at + 6], "little") + 1
        at += 4 + int.from_bytes(data[at + 2 : at + 4], "little")
    return None


def _inflate(block: bytes) -> bytes | None:
    """The text of a whole block, whose checksum must hold; None for anything else."""
    stream = zlib.decompressobj(31)
    try:
        text = stream.decompress(block)
    except zlib.error:
        return None
    return text if stream.eof and not stream.unused_data else None


def _first_block(file, start: int) -> int | None:
    """Where the first block at or after ``start`` begins."""
    file.seek(start)
    data = file.read(2 * BLOCK_BYTES)
    at = data.find(b"\x1f\x8b\x08\x04")
    while at >= 0:
        length = block_length(data[at : at + 4096])
        if length and _inflate(data[at : at + length]) is not None:
            return start + at
        at = data.find(b"\x1f\x8b\x08\x04", at + 1)
    return None


def pieces(location: str, kind: str, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(position in the file, text) from the first piece that begins in the range to the end of the file.

    No piece that begins before ``end`` goes beyond it, apart from a block.
    """
    with open_seekable(location) as file:
        if kind == "text":
            at = start
            file.seek(start)
            while data := file.read(min(PIECE_BYTES, end - at) if at < end else PIECE_BYTES):
                yield at, data
                at += len(data)
        elif kind == "gzip":
            stream = zlib.decompressobj(31)
            while data := file.read(PIECE_BYTES):
                while data:
                    yield 0, stream.decompress(data)
                    data = stream.unused_data
                    if stream.eof:
                        stream = zlib.decompressobj(31)
        else:
            at = _first_block(file, start) if start else 0
            while at is not None:
                file.seek(at)
                data = file.read(PIECE_BYTES)
                whole, texts, first = 0, [], at
                while length := block_length(data[whole : whole + 4096]):
                    if whole + length > len(data) or (texts and first < end <= at):
                        break
                    text = _inflate(data[whole : whole + length])
                    if text is None:
                        raise OSError(f"{location}: damaged block at {at}")
                    texts.append(text)
                    whole += length
                    at += length
                if not texts:
                    if data:
                        raise OSError(f"{location}: no whole block at {at}")
                    return
                yield first, b"".join(texts)


def _row_ends(text: bytes, quote: str | None, inside: bool) -> tuple[np.ndarray, bool]:
    """The line feeds that end a row, and whether the text ends inside quotes."""
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == 10)
    if not quote:
        return ends, False
    quotes = np.flatnonzero(data == ord(quote))
    odd = np.searchsorted(quotes, ends) % 2 == 1
    return ends[odd == inside], inside != bool(len(quotes) % 2)


def range_rows(found: Iterator[tuple[int, bytes]], end: int, quote: str | None = None, inside: bool = False, skip: bool = False) -> Iterator[pa.Array]:
    """The rows that begin in a range, from its pieces and those after it.

    Without ``skip`` the range begins with a row; else what comes before the first row break belongs to
    the range before.
    """
    rest = []

    def rows(text: bytes) -> pa.Array:
        ends, _ = _row_ends(text, quote, False)
        bounds = np.unique(np.concatenate([[0], ends + 1, [len(text)]]))
        return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text)])

    for at, text in found:
        ends, inside = _row_ends(text, quote, inside)
        if at >= end:
            if skip:
                return
            if len(ends):
                yield rows(b"".join([*rest, text[: ends[0] + 1]]))
                return
            rest.append(text)
            continue
        begin = 0
        if skip:
            if not len(ends):
                continue
            begin, skip = int(ends[0]) + 1, False
        cut = int(ends[-1]) + 1 if len(ends) else 0
        if cut > begin:
            yield rows(b"".join([*rest, text[begin:cut]]))
            rest, begin = [], cut
        rest.append(text[begin:])
    if any(rest):
        yield rows(b"".join(rest))


def _counts(row: pa.Array, comment: str | None) -> pa.Array:
    """Which rows aren't blank or comments."""
    filled = pc.match_substring_regex(row, r"[^\x00-\x20]")
    return pc.and_(filled, pc.invert(pc.starts_with(row, comment))) if comment else filled


class _Head(NamedTuple):
    kind: str
    header: str | None
    rows: int  # up to and with the header
    at: int  # no later than here the header begins


def file_head(location: str, header: bool, comment: str | None, quote: str | None) -> _Head:
    """How a file is compressed, and its first row that isn't blank or a comment."""
    with open_seekable(location) as file:
        data = file.read(4096)
    kind = "text" if data[:2] != b"\x1f\x8b" else "blocks" if block_length(data) else "gzip"
    before, last = 0, 0
    if header:

        def seen() -> Iterator[tuple[int, bytes]]:
            nonlocal last
            for last, text in pieces(location, kind, 0, 1):
                yield 0, text

        for rows in range_rows(seen(), 1, quote):
            at = pc.index(_counts(rows, comment), True).as_py()
            if at >= 0:
                return _Head(kind, rows[at].as_py().rstrip("\r\n"), before + at + 1, last)
            before += len(rows)
    return _Head(kind, None, 0, 0)


def text_rows(
    spark: SparkSession, paths: str | Sequence[str], dialect: Dialect, glob: str | None = None, range_bytes: int = RANGE_BYTES
) -> tuple[list[str], DataFrame]:
    """The distinct headers of the files, and (path, header, value) for every row.

    ``header`` is the place of the file's header in the list, which begins with that of the most files (of
    several, that whose first file sorts first). Blank rows and comments are left out.
    """
    quote = dialect.quote if dialect.multiline else None
    if quote and dialect.escape not in (quote, ""):
        raise ValueError("line breaks in quotes need quotes that are escaped by doubling")
    comment, has_header = dialect.comment, dialect.header
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = (reader.option("pathGlobFilter", glob) if glob else reader).load([paths] if isinstance(paths, str) else list(paths))

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [file_head(path, has_header, comment, quote) for path in batch.column(0).to_pylist()]
            kinds, headers, rows, at = list(zip(*found)) or [[]] * 4
            yield pa.record_batch(
                [*batch.columns, pa.array(kinds, pa.string()), pa.array(headers, pa.string()), pa.array(rows, pa.int64()), pa.array(at, pa.int64())],
                ["path", "length", "kind", "header", "header_rows", "header_at"],
            )

    listed = files.select(F.col("_metadata.file_path").alias("path"), "length").where("length > 0")
    table = stored(listed.mapInArrow(heads, "path string, length long, kind string, header string, header_rows long, header_at long"), "file-heads")
    counted = table.groupBy("header").agg(F.count("*").alias("n"), F.min("path").alias("first")).collect()
    headers = [r["header"] for r in sorted(counted, key=lambda r: (-r["n"], r["first"])) if r["header"] is not None]

    first_end = ((F.floor(F.col("header_at") / range_bytes) + 1) * range_bytes).cast("long")
    more = F.when((F.col("kind") != "gzip") & (first_end < F.col("length")), F.sequence(first_end, F.col("length") - 1, F.lit(range_bytes).cast("long")))
    begins = F.concat(F.array(F.lit(0).cast("long")), F.coalesce(more, F.array().cast("array<long>")))
    which = F.array_position(F.array(*[F.lit(h) for h in headers]).cast("array<string>"), F.col("header")) - 1
    ranges = table.select("path", "kind", "header_rows", F.coalesce(which, F.lit(0)).cast("int").alias("header"), first_end.alias("first_end"), F.explode(begins).alias("start"))
    ranges = ranges.withColumn("end", F.when(F.col("start") == 0, F.col("first_end")).otherwise(F.col("start") + range_bytes)).drop("first_end")
    total = table.agg(F.sum("length")).head()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // range_bytes + 1)
    ranges = ranges.repartition(tasks)
    names = ["path", "kind", "header_rows", "header", "start", "end"]

    def quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                n = 0
                for at, text in pieces(r["path"], r["kind"], r["start"], r["end"]):
                    if at >= r["end"]:
                        break
                    n += text.count(quote.encode())
                found.append(n)
            yield pa.record_batch([*batch.columns, pa.array(found, pa.int64())], [*names, "quotes"])

    ranges = ranges.select(*names)
    if quote:
        counts = stored(ranges.mapInArrow(quotes, "path string, kind string, header_rows long, header int, start long, end long, quotes long"), "quote-counts")
        before = F.sum("quotes").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
        ranges = counts.select(*names, (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside")).repartition(tasks)
    else:
        ranges = ranges.withColumn("inside", F.lit(False))
    line_feed_only = dialect.options.get("lineSep") == "\n"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in (r for batch in batches for r in batch.to_pylist()):
            left = r["header_rows"] if r["start"] == 0 else 0
            found = pieces(r["path"], r["kind"], r["start"], r["end"])
            for rows in range_rows(found, r["end"], quote, r["inside"], skip=r["start"] > 0):
                rows, left = rows[left:], max(0, left - len(rows))
                rows = rows.filter(_counts(rows, comment))
                value = pc.ascii_rtrim(rows, "\n" if line_feed_only else "\r\n").cast(pa.string())
                yield pa.record_batch([pa.repeat(r["path"], len(rows)), pa.repeat(pa.scalar(r["header"], pa.int32()), len(rows)), value], ["path", "header", "value"])

    return headers, ranges.mapInArrow(read, "path string, header int, value string")


def header_fields(line: str, dialect: Dialect) -> list[str]:
    """Column names in a header row, by the dialect's separator and quote."""
    quoting = csv.QUOTE_MINIMAL if dialect.quote else csv.QUOTE_NONE
    names = next(csv.reader([line], delimiter=dialect.sep, quotechar=dialect.quote or '"', quoting=quoting))
    return [name.strip() for name in names] if dialect.trim else names


def parsed_rows(
    rows: DataFrame, names: Sequence[Sequence[str]], dialect: Dialect, types: Mapping[str, str] | None = None,
    default_type: str = "string", order: Sequence[str] | None = None, keep: Sequence[str] = (),
) -> DataFrame:
    """The columns of (path, header, value) rows; ``names`` lists the columns for each header.

    All rows are parsed in one projection, by position; a column then comes from where the row's own
    header has it, and is null where that header lacks it. ``keep`` names columns of ``rows`` to append.
    """
    types = dict(types or {})
    order = list(order or dict.fromkeys(name for own in names for name in own))
    options = {k: v for k, v in dialect.reader_options().items() if k not in ("header", "multiLine", "mode", "comment")}
    width = max(map(len, names))
    fields = rows.withColumn("fields", F.from_csv("value", ", ".join(f"_{i} string" for i in range(width)), options))
    columns = []
    for name in order:
        headers_at: dict[int, list[int]] = {}
        for header, own in enumerate(names):
            if name in own:
                headers_at.setdefault(list(own).index(name), []).append(header)
        (first, having), *others = headers_at.items()
        value = F.col(f"fields._{first}")
        if others or len(having) < len(names):
            value = F.when(F.col("header").isin(having), value)
            for place, having in others:
                value = value.when(F.col("header").isin(having), F.col(f"fields._{place}"))
        columns.append(typed(value, types.get(name, default_type), dialect.nan).alias(name))
    return fields.select(*columns, *keep)


def read_in_ranges(
    spark: SparkSession, paths: str | Sequence[str], dialect: Dialect, types: Mapping[str, str] | None = None,
    default_type: str = "string", lineage: str | None = None, range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """As :func:`~locusweave.sources.delimited.read_delimited`, with each large file read by many tasks.

    For releases with few, very large files: block-gzip, plain text, or text with quoted line breaks.
    Types are declared. ``positional`` stacks differing files under the header that most of them have. The executors read the files themselves, so they need access to their location.
    """
    headers, rows = text_rows(spark, paths, dialect, range_bytes=range_bytes)
    if dialect.header and not headers:
        raise ValueError(f"{paths}: no header")
    if len(headers) > 1 and not dialect.positional:
        raise ValueError(f"files have different headers: {headers[:3]}")
    names = header_fields(headers[0], dialect) if dialect.header else list(dialect.names or ())
    keep = [F.col("path").alias(lineage)] if lineage else []
    return parsed_rows(rows, [names] * max(1, len(headers)), dialect, types, default_type, keep=keep)
