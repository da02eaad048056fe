"""Repeated loads, releases published as a whole, region reads, archives with an index, counts."""

import glob
import io
import os
import tarfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from locusweave.operators.checks import count_by_chromosome, count_rows
from locusweave.sinks.releases import publish_bundle, read_published, refresh_changed
from locusweave.sinks.writers import BundleItem, refresh_partitions, write_by_position
from locusweave.sources.delimited import read_delimited, read_partitioned, read_region
from locusweave.sources.dialect import TSV
from locusweave.sources.files import read_archive_lines

from tests.conftest import write_text


def test_only_changed_files_are_loaded_again(spark, tmp):
    files = {c: [write_text(f"{tmp}/chr{c}.tsv", f"chromosome\tv\n{c}\t1\n")] for c in ("1", "2", "X")}

    def load(paths):
        return read_delimited(spark, paths, TSV)

    def data_files():
        return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{tmp}/t/chromosome=*/*.parquet")}

    assert refresh_changed(spark, files, load, f"{tmp}/t") == ["1", "2", "X"]
    before = data_files()
    assert refresh_changed(spark, files, load, f"{tmp}/t") == [] and data_files() == before
    write_text(files["2"][0], "chromosome\tv\n2\t5\n2\t6\n")
    assert refresh_changed(spark, files, load, f"{tmp}/t") == ["2"]
    assert {p for p in before if "=2" not in p} == set(data_files()) & set(before)
    assert sorted(tuple(r) for r in read_partitioned(spark, f"{tmp}/t").select("chromosome", "v").collect()) == [("1", "1"), ("2", "5"), ("2", "6"), ("X", "1")]
    assert refresh_changed(spark, files, load, f"{tmp}/t") == []


def test_large_changed_partition_is_spread_over_files(spark, tmp):
    lines = "".join(f"1\t{i * 7919 % 1_000_003}\n" for i in range(40_000))
    files = {"1": [write_text(f"{tmp}/{k}.tsv", "chromosome\tv\n" + lines) for k in range(4)]}
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.files.maxPartitionBytes": "256k"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        assert refresh_changed(spark, files, lambda paths: read_delimited(spark, paths, TSV), f"{tmp}/t") == ["1"]
    finally:
        for name in small:
            spark.conf.unset(name)
    assert len(glob.glob(f"{tmp}/t/chromosome=1/*.parquet")) > 1
    assert read_partitioned(spark, f"{tmp}/t").count() == 160_000


def test_failed_refresh_is_repeated(spark, tmp):
    files = {"1": [write_text(f"{tmp}/a.tsv", "chromosome\tv\n1\t1\n")]}

    def fail(paths):
        raise OSError("disk full")

    with pytest.raises(OSError):
        refresh_changed(spark, files, fail, f"{tmp}/t")
    assert refresh_changed(spark, files, lambda paths: read_delimited(spark, paths, TSV), f"{tmp}/t") == ["1"]


def test_bundle_is_published_whole_or_not_at_all(spark, tmp):
    def table(n):
        return lambda path: spark.range(n).write.parquet(path)

    def fail(path):
        spark.range(1).write.parquet(path)
        raise ValueError("cut off")

    with pytest.raises(ValueError, match="nothing is published"):
        read_published(spark, f"{tmp}/r", "a")
    publish_bundle(spark, [BundleItem("a", table(1)), BundleItem("b", table(2))], f"{tmp}/r")
    status = publish_bundle(spark, [BundleItem("a", table(7)), BundleItem("b", fail)], f"{tmp}/r")
    assert {r["table_name"]: r["status"] for r in status.collect()} == {"a": "success", "b": "error"}
    assert [read_published(spark, f"{tmp}/r", name).count() for name in "ab"] == [1, 2]
    publish_bundle(spark, [BundleItem("a", table(3)), BundleItem("b", table(4))], f"{tmp}/r")
    assert [read_published(spark, f"{tmp}/r", name).count() for name in "ab"] == [3, 4]


def test_region_read_touches_few_row_groups(spark, tmp):
    # Positions in no order; small row groups, so that a small table has many.
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 4 == 0, "2").otherwise("1").alias("chromosome"), (F.xxhash64("id") % 50_000_000 + 50_000_000).alias("start"), F.sha2(F.col("id").cast("string"), 256).alias("v")
    )
    spark.conf.set("parquet.block.size", str(256 << 10))
    try:
        write_by_position(rows, f"{tmp}/t")
    finally:
        spark.conf.unset("parquet.block.size")
    low, high = 20_000_000, 21_000_000
    touched = groups = 0
    for path in glob.glob(f"{tmp}/t/chromosome=1/*.parquet"):
        found = pq.ParquetFile(path).metadata
        at = found.schema.names.index("start")
        for i in range(found.num_row_groups):
            limits = found.row_group(i).column(at).statistics
            groups += 1
            touched += limits.min <= high and limits.max >= low
    assert groups >= 20 and touched <= groups / 5
    region = read_region(spark, f"{tmp}/t", "1", low, high)
    assert region.count() == rows.where((F.col("chromosome") == "1") & F.col("start").between(low, high)).count() > 0
    plan = region._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(start,20000000)" in plan and "LessThanOrEqual(start,21000000)" in plan


def test_dense_stretch_is_spread_over_files(spark, tmp):
    rows = spark.range(200_000).select(
        F.lit("2").alias("chromosome"), (F.col("id") % 1_000_000 + 178_000_000).alias("start"), F.sha2(F.col("id").cast("string"), 256).alias("v")
    )
    write_by_position(rows, f"{tmp}/t")
    sizes = [pq.ParquetFile(path).metadata.num_rows for path in glob.glob(f"{tmp}/t/chromosome=2/*.parquet")]
    assert sum(sizes) == 200_000 and max(sizes) < 100_000


def test_larger_tables_are_written_by_more_tasks(spark, tmp):
    for readers in (10, 40):
        rows = spark.range(0, readers * 1000, 1, readers).select(F.lit("2").alias("chromosome"), F.col("id").alias("start"))
        write_by_position(rows, f"{tmp}/{readers}")
        sizes = [pq.ParquetFile(path).metadata.num_rows for path in glob.glob(f"{tmp}/{readers}/chromosome=2/*.parquet")]
        assert sum(sizes) == readers * 1000 and max(sizes) < 1000


def test_counts_read_no_column(spark, tmp):
    rows = spark.range(100).select(F.when(F.col("id") < 30, "1").otherwise("X").alias("chromosome"), F.col("id").alias("start"))
    write_by_position(rows, f"{tmp}/t")
    table = read_partitioned(spark, f"{tmp}/t", schema=rows.schema)
    for counted, expected in ((count_rows(table), [(100,)]), (count_by_chromosome(table), [("1", 30), ("X", 70)])):
        assert "ReadSchema: struct<>" in counted._jdf.queryExecution().toString()
        assert sorted(map(tuple, counted.collect())) == expected


@pytest.mark.parametrize("mode", ["w", "w:gz"])
def test_archive_members_are_read_by_different_tasks(spark, tmp, mode):
    with tarfile.open(f"{tmp}/a.tar", mode) as tar:
        for i in range(6):
            data = "".join(f"{i} {k}\n" for k in range(i * 50)).encode()
            info = tarfile.TarInfo(f"folder/m{i}.txt")
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    lines = read_archive_lines(spark, f"{tmp}/a.tar", "m*", batch_rows=40).withColumn("task", F.spark_partition_id())
    found = lines.collect()
    assert sorted((r["member"], r["line_no"], r["line"]) for r in found) == sorted((f"m{i}.txt", k + 1, f"{i} {k}") for i in range(6) for k in range(i * 50))
    assert len({r["task"] for r in found}) == (1 if mode == "w:gz" else 5)


def test_refresh_spreads_what_one_task_has_read(spark, tmp):
    rows = spark.range(0, 200_000, 1, 1).select(F.lit("2").alias("chromosome"), F.col("id").alias("start"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    refresh_partitions(rows, f"{tmp}/t", one_file=False)
    sizes = [pq.ParquetFile(path).metadata.num_rows for path in glob.glob(f"{tmp}/t/chromosome=2/*.parquet")]
    assert sum(sizes) == 200_000 and max(sizes) < 100_000
