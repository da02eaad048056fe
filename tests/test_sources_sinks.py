"""Readers and writers on small files the tests write themselves."""

import io
import math
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from locusweave.operators.columns import backfill_by_key, nullify_token
from locusweave.sinks.writers import BundleItem, export_csv_chunks, refresh_partitions, write_bundle, write_single_file
from locusweave.sources.delimited import read_delimited, read_partitioned, read_preamble_table
from locusweave.sources.dialect import CSV, TSV
from locusweave.sources.files import parse_member_lines, read_archive_lines, union_files_by_name

from tests.conftest import write_text


def _parquet_files(path):
    return [f for f in os.listdir(path) if f.endswith(".parquet")]


def test_null_tokens_and_nan(spark, tmp):
    p = write_text(f"{tmp}/a.csv", "g,score,note\nA,NA,NA\nB,.,.;.\nC,1.5,\n")
    df = read_delimited(spark, p, CSV.but(null=".", nan="NA"), types={"score": "double"})
    rows = {r["g"]: r for r in df.collect()}
    assert math.isnan(rows["A"]["score"])
    assert rows["A"]["note"] == "NA"
    assert rows["B"]["score"] is None and rows["B"]["note"] == ".;."
    assert rows["C"]["score"] == 1.5 and rows["C"]["note"] is None


def test_headerless_commented_gzip(spark, tmp):
    p = write_text(f"{tmp}/s.tsv.gz", "# preamble\n#CHROM\tPOS\nchr1\t5\nchr2\tx\n", gz=True)
    df = read_delimited(spark, p, TSV.but(header=False, names=("chromosome", "start"), comment="#"), types={"start": "bigint"})
    assert sorted(tuple(r) for r in df.collect()) == [("chr1", 5), ("chr2", None)]


def test_bgz_suffix_is_rejected(spark, tmp):
    with pytest.raises(ValueError):
        read_delimited(spark, f"{tmp}/x.tsv.bgz", TSV)


def test_multi_file_headers_must_match(spark, tmp):
    write_text(f"{tmp}/d/a.tsv", "x\ty\n1\t2\n")
    write_text(f"{tmp}/d/b.tsv", "y\tx\n3\t4\n")
    with pytest.raises(Exception):
        read_delimited(spark, f"{tmp}/d", TSV).collect()


def test_positional_shards_skip_each_header(spark, tmp):
    write_text(f"{tmp}/s/a.tsv.gz", "id\tv\n1\ta\n1\ta\n", gz=True)
    write_text(f"{tmp}/s/b.tsv.gz", "id\tv\n2\tb\n", gz=True)
    df = read_delimited(spark, f"{tmp}/s", TSV.but(positional=True))
    assert sorted(tuple(r) for r in df.collect()) == [("1", "a"), ("1", "a"), ("2", "b")]


def test_preamble_table(spark, tmp):
    p = write_text(f"{tmp}/p.hpoa", "#a\n#b\nh1\th2\th3\nx\t\t\nh1\th2\th3\ny\tz\tw\n")
    rows = sorted(tuple(r) for r in read_preamble_table(spark, p).collect())
    assert rows == [("x", "", ""), ("y", "z", "w")]


def test_union_by_name_groups_headers(spark, tmp):
    write_text(f"{tmp}/llr/P1_LLR.csv", "pos,wt,A\n1,M,-1.5\n")
    write_text(f"{tmp}/llr/P 2+_LLR.csv", "A,pos\n.,2\n")
    write_text(f"{tmp}/llr/P3_LLR.csv", "pos,wt,A\n3,K,0.5\n")
    df = union_files_by_name(
        spark, f"{tmp}/llr", "*_LLR.csv", CSV.but(null="."), types={"pos": "bigint", "wt": "string"},
        default_type="double", key_column="uniprot_id", key_pattern=r"^(.*)_LLR\.csv$",
    )
    assert df.columns == ["pos", "wt", "A", "uniprot_id"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "M", -1.5, "P1"), (2, None, None, "P 2+"), (3, "K", 0.5, "P3")]


def test_archive_members(spark, tmp):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tar:
        for name, text in [("a.tsv", "h1\th2\n x \t1\n"), ("b.tsv", "h1\th2\ny\t\n"), ("c.txt", "zzz\n")]:
            data = text.encode()
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    with open(f"{tmp}/r.tar", "wb") as f:
        f.write(buf.getvalue())
    lines = read_archive_lines(spark, f"{tmp}/r.tar", "*.tsv")
    df = parse_member_lines(lines, TSV.but(null="", trim=True), member_column="file_name")
    assert sorted(tuple(r) for r in df.collect()) == [("x", "1", "a.tsv"), ("y", None, "b.tsv")]


def test_archive_members_must_share_header(spark, tmp):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tar:
        for name, text in [("a.tsv", "h1\n1\n"), ("b.tsv", "h2\n2\n")]:
            info = tarfile.TarInfo(name)
            info.size = len(text)
            tar.addfile(info, io.BytesIO(text.encode()))
    with open(f"{tmp}/m.tar", "wb") as f:
        f.write(buf.getvalue())
    with pytest.raises(ValueError):
        parse_member_lines(read_archive_lines(spark, f"{tmp}/m.tar"), TSV)


def test_nullify_and_backfill(spark):
    df = spark.createDataFrame([("MALAT1", None, "-", "-"), ("MALAT1", 5, "x", "+"), ("TP53", None, "-", "-")], "g string, id bigint, a string, orientation string")
    df = backfill_by_key(df, "id", "g", {"MALAT1": 378938})
    df = nullify_token(df, "-", exempt=("orientation",))
    assert [tuple(r) for r in df.collect()] == [("MALAT1", 378938, None, "-"), ("MALAT1", 5, "x", "+"), ("TP53", None, None, "-")]


def test_single_file_and_refresh(spark, tmp):
    df = spark.range(100).select(F.col("id"), F.when(F.col("id") < 50, "1").otherwise("X").alias("chromosome"))
    write_single_file(df.repartition(4), f"{tmp}/one")
    write_single_file(df.limit(0), f"{tmp}/none")
    assert len(_parquet_files(f"{tmp}/none")) == 1 and spark.read.parquet(f"{tmp}/none").columns == df.columns
    assert len(_parquet_files(f"{tmp}/one")) == 1
    refresh_partitions(df.repartition(4), f"{tmp}/t")
    new = spark.createDataFrame([(7, "X")], "id long, chromosome string")
    refresh_partitions(new, f"{tmp}/t")
    back = read_partitioned(spark, f"{tmp}/t")
    assert back.where("chromosome = '1'").count() == 50
    assert [tuple(r) for r in back.where("chromosome = 'X'").collect()] == [(7, "X")]
    assert len(_parquet_files(f"{tmp}/t/chromosome=X")) == 1
    numeric = read_partitioned(spark, f"{tmp}/t", chromosomes=["1"])
    assert dict(numeric.dtypes)["chromosome"] == "string"
    assert "PartitionFilters: [isnotnull(chromosome" in numeric._jdf.queryExecution().executedPlan().toString()


def test_bundle_reports_missing_member(spark, tmp):
    ok = spark.range(3)
    items = [BundleItem("good", lambda t: write_single_file(ok, t)),
             BundleItem("missing", lambda t: write_single_file(spark.read.parquet(f"{tmp}/nope"), t))]
    status = {r["table_name"]: r["status"] for r in write_bundle(spark, items, f"{tmp}/b").collect()}
    assert status == {"good": "success", "missing": "error"}
    with pytest.raises(Exception):
        write_bundle(spark, list(reversed(items)), f"{tmp}/c", on_error="stop")


def test_csv_chunks_bounded(spark, tmp):
    df = spark.range(25).select("id", F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") * 0.5).alias("v")).repartition(1)
    export_csv_chunks(df, f"{tmp}/x", max_rows=10)
    files = [f for f in os.listdir(f"{tmp}/x") if f.endswith(".csv")]
    assert len(files) == 3
    for f in files:
        lines = open(f"{tmp}/x/{f}").read().splitlines()
        assert lines[0] == "id,v" and len(lines) - 1 <= 10
