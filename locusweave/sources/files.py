"""File sets: listings, archives and many small files with differing headers.

Row data never passes through the driver. The driver sees file names and header lines only; the
lines themselves are read on the executors.
"""

from __future__ import annotations

import fnmatch
import gzip
import io
import itertools
import sys
import tarfile
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusweave.functions.fields import decoded_file_name
from locusweave.session import stored
from locusweave.sources.delimited import typed
from locusweave.sources.dialect import Dialect
from locusweave.sources.splits import header_fields, open_seekable, parsed_rows, text_rows

try:
    from pyspark import cloudpickle

    # Executor-side functions of this module travel by value, so tasks need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


#: More members than this share tasks.
MOST_MEMBER_TASKS = 10_000


def list_files(spark: SparkSession, path: str | Sequence[str], glob: str | None = None) -> DataFrame:
    """Distributed listing: one row (path, length) per file. File contents are not read."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths).select("path", "length")


def union_files_by_name(
    spark: SparkSession,
    path: str,
    glob: str,
    dialect: Dialect,
    types: Mapping[str, str] | None = None,
    default_type: str = "string",
    key_column: str | None = None,
    key_pattern: str | None = None,
    leading: tuple[str, ...] | None = None,
) -> DataFrame:
    """Stack many small files whose columns differ in order and presence, aligning by name.

    One scan reads all files, whatever their number of headers; a column absent from a file is NULL for
    its rows. ``key_column`` receives the first group of ``key_pattern`` matched against the decoded file
    name (``""`` when it does not match). With ``leading``, output columns are those names first and every
    other column sorted by name, so the layout does not depend on which files arrive; otherwise columns
    follow their first appearance, taking the header of the most files first (ties: that whose first file
    sorts first).
    """
    headers, rows = text_rows(spark, path, dialect, glob)
    if not headers:
        raise ValueError(f"no files matching {glob!r} under {path}")
    names = [header_fields(header, dialect) for header in headers]
    order = list(dict.fromkeys(name for own in names for name in own))
    if leading is not None:
        order = [c for c in leading if c in order] + sorted(c for c in order if c not in leading)
    keep = [F.regexp_extract(decoded_file_name("path"), key_pattern, 1).alias(key_column)] if key_column else []
    return parsed_rows(rows, names, dialect, types, default_type, order, keep)


LINE_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _lines(stream, chunk: int = 1 << 20) -> Iterator[str]:
    """Decoded lines of a binary stream without their terminators (works on non-seekable streams)."""
    rest = b""
    while True:
        block = stream.read(chunk)
        if not block:
            break
        block = rest + block
        pieces = block.split(b"\n")
        rest = pieces.pop()
        for p in pieces:
            yield (p[:-1] if p.endswith(b"\r") else p).decode("utf-8")
    if rest:
        yield (rest[:-1] if rest.endswith(b"\r") else rest).decode("utf-8")


MEMBERS = "archive string, member string, start long, size long"


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each member of a plain tar file lies; a compressed one is a single row without members."""
    for location in (location for batch in batches for location in batch["path"]):
        found = []
        with open_seekable(location) as file:
            try:
                with tarfile.open(fileobj=file, mode="r:") as tar:
                    found = [(location, m.name.rsplit("/", 1)[-1], m.offset_data, m.size) for m in tar if m.isfile()]
            except tarfile.ReadError:
                found = [(location, None, None, None)]
        yield pd.DataFrame(found, columns=["archive", "member", "start", "size"]).astype({"start": "Int64", "size": "Int64"})


class _Part(io.RawIOBase):
    """The bytes of a file from ``start`` on, ``size`` of them."""

    def __init__(self, file, start: int, size: int):
        file.seek(start)
        self.file, self.left = file, size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(min(len(buffer), self.left))
        buffer[: len(data)] = data
        self.left -= len(data)
        return len(data)


def _streams(location: str, member: str | None, start: int, size: int) -> Iterator[tuple[str, io.BufferedIOBase]]:
    """The given member of a plain archive, or all members of a compressed one in turn."""
    if member is not None:
        with open_seekable(location) as file:
            yield member, io.BufferedReader(_Part(file, int(start), int(size)))
    else:
        with open_seekable(location) as file, tarfile.open(fileobj=file, mode="r|*") as tar:
            yield from ((m.name.rsplit("/", 1)[-1], tar.extractfile(m)) for m in tar if m.isfile())


def _member_lines(member_glob: str, batch_rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (part for batch in batches for part in batch.astype(object).where(batch.notna(), None).itertuples(index=False)):
            for name, stream in _streams(*part):
                if fnmatch.fnmatchcase(name, member_glob):
                    lines = enumerate(_lines(gzip.open(stream) if name.endswith(".gz") else stream), start=1)
                    while rows := [(part.archive, name, i, line) for i, line in itertools.islice(lines, batch_rows)]:
                        yield pd.DataFrame(rows, columns=LINE_SCHEMA.names)

    return run


def read_archive_lines(
    spark: SparkSession, archives: str | Sequence[str], member_glob: str = "*", batch_rows: int = 65536
) -> DataFrame:
    """Lines of the members of tar archives (optionally compressed), streamed on the executors.

    Nothing is extracted to a local disk and member names are never used as paths. An index of plain
    archives lets different tasks read their members; a compressed archive is one task. Lines come in
    batches of ``batch_rows``. Rows: archive, member, line_no (1-based), line.
    """
    index = stored(list_files(spark, archives).select("path").mapInPandas(_members, MEMBERS), "archive-members")
    wanted = index.repartition(min(max(1, index.count()), MOST_MEMBER_TASKS))
    return wanted.mapInPandas(_member_lines(member_glob, batch_rows), LINE_SCHEMA)


def parse_member_lines(
    lines: DataFrame,
    dialect: Dialect,
    types: Mapping[str, str] | None = None,
    default_type: str = "string",
    member_column: str | None = None,
) -> DataFrame:
    """Parse delimited member lines (archive, member, line_no, line) into a table.

    Line 1 of every member is its header; all members must share one header, else it is an error.
    The driver reads only the distinct header lines.
    """
    headers = [r["line"] for r in lines.where(F.col("line_no") == 1).select("line").distinct().collect()]
    if not headers:
        raise ValueError("no member header lines")
    if len(headers) > 1:
        raise ValueError(f"members do not share one header: {sorted(headers)}")
    names = headers[0].split(dialect.sep)
    ddl = ", ".join("`" + n.replace("`", "``") + "` STRING" for n in names)
    opts = {k: v for k, v in dialect.reader_options().items() if k not in ("header", "multiLine", "mode")}
    parsed = F.from_csv(F.col("line"), ddl, opts).alias("_row")
    body = lines.where(F.col("line_no") > 1)
    if dialect.comment:
        body = body.where(~F.col("line").startswith(dialect.comment))
    df = body.select(parsed, F.col("member"))
    types = dict(types or {})
    cols = [typed(F.col("_row").getField(n), types.get(n, default_type), dialect.nan).alias(n) for n in names]
    if member_column:
        cols.append(F.col("member").alias(member_column))
    return df.select(*cols)
