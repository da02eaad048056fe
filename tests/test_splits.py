"""Files cut into ranges give the rows of a plain read, wherever the cuts fall."""

import gzip
import random
import struct
import zlib

import pytest

from locusweave.sources.delimited import read_delimited
from locusweave.sources.dialect import CSV, TSV
from locusweave.sources.splits import read_in_ranges

from tests.conftest import write_text


def block_gzip(data, block_bytes):
    """Block-gzip as genome tools write it: members that tell their length, then an empty one."""
    found = b""
    for at in [*range(0, len(data), block_bytes), None]:
        text = b"" if at is None else data[at : at + block_bytes]
        packer = zlib.compressobj(6, zlib.DEFLATED, -15)
        body = packer.compress(text) + packer.flush()
        head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0" + struct.pack("<H", len(body) + 25)
        found += head + body + struct.pack("<II", zlib.crc32(text), len(text))
    return found


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("range_bytes", [37, 1000, 1 << 20])
@pytest.mark.parametrize("kind", ["text", "gzip", "blocks"])
def test_same_rows_as_a_plain_read(spark, tmp, kind, range_bytes):
    # Made-up rows of very different lengths.
    rng = random.Random(1)
    lines = ["~made up", "", "#chrom\tpos\tnote"]
    lines += [f"chr{rng.randrange(3)}\t{i}\t{'é' * rng.choice([0, 1, 5, 300])}" for i in range(200)] + ["", "~late comment", "chr1\tx", "#chrom\tpos\tnote", "a\t1\tb\tc"]
    data = "\n".join(lines).encode()
    write_text(f"{tmp}/plain.tsv", data.decode())
    packed = {"text": data, "gzip": gzip.compress(data), "blocks": block_gzip(data, 61)}[kind]
    name = f"{tmp}/in {kind}" + (".tsv" if kind == "text" else ".tsv.gz")
    with open(name, "wb") as f:
        f.write(packed)
    dialect, types = TSV.but(comment="~"), {"pos": "bigint"}
    got = read_in_ranges(spark, name.replace(" ", "?"), dialect, types, range_bytes=range_bytes)
    assert got.columns == ["#chrom", "pos", "note"]
    assert rows(got) == rows(read_delimited(spark, f"{tmp}/plain.tsv", dialect, types))


def test_large_file_is_read_by_several_tasks(spark, tmp):
    from pyspark.sql import functions as F

    with open(f"{tmp}/a.tsv.gz", "wb") as f:
        f.write(block_gzip(b"n\n" + b"".join(b"%d\n" % i for i in range(50_000)), 5_000))
    got = read_in_ranges(spark, f"{tmp}/a.tsv.gz", TSV, {"n": "bigint"}, range_bytes=20_000)
    tasks = got.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 3 and sum(r["count"] for r in tasks) == 50_000


def test_damaged_block_is_an_error(spark, tmp):
    data = bytearray(block_gzip(b"n\n" + b"12345\n" * 1000, 1000))
    data[len(data) // 2] ^= 255  # deliberately corrupted for this test
    with open(f"{tmp}/a.tsv.gz", "wb") as f:
        f.write(data)
    with pytest.raises(Exception, match="block"):
        read_in_ranges(spark, f"{tmp}/a.tsv.gz", TSV).collect()


@pytest.mark.parametrize("range_bytes", [23, 400])
def test_quoted_line_breaks(spark, tmp, range_bytes):
    rng = random.Random(3)
    values = ["a", "", "two\nlines", "\n\n", 'a "quoted"\nword', "comma, too", "\r\nend"]
    lines = [",".join('"' + rng.choice(values).replace('"', '""') + '"' for _ in range(3)) for _ in range(150)]
    path = write_text(f"{tmp}/q.csv", "\n".join(['"x","y\nz","w"', *lines]) + "\n")
    dialect = CSV.but(multiline=True, escape='"', options={"lineSep": "\n"})
    got, plain = read_in_ranges(spark, path, dialect, range_bytes=range_bytes), read_delimited(spark, path, dialect)
    assert got.columns == plain.columns and rows(got) == rows(plain)


def test_headers_and_empty_files(spark, tmp):
    write_text(f"{tmp}/d/a.tsv", "x\ty\n1\t2\n")
    write_text(f"{tmp}/d/b.tsv", "y\tx\n3\t4\n")
    write_text(f"{tmp}/d/c.tsv", "")
    with pytest.raises(ValueError, match="different headers"):
        read_in_ranges(spark, f"{tmp}/d", TSV)
    assert rows(read_in_ranges(spark, f"{tmp}/d", TSV.but(positional=True))) == [("1", "2"), ("3", "4")]
    assert rows(read_in_ranges(spark, f"{tmp}/d/b.tsv", TSV.but(header=False, names=("p", "q")))) == [("3", "4"), ("y", "x")]
