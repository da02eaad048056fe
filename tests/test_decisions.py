"""Each deliberate behaviour of the loads, stated as a test."""

from locusweave.functions.locus import strip_chr_prefix
from locusweave.operators.checks import partition_layout_check, partition_row_counts
from locusweave.operators.columns import rebuild
from locusweave.operators.locus import filter_primary_chromosomes
from locusweave.plans.genes import gene_disease_validity_load
from locusweave.sinks.writers import write_partitioned
from locusweave.sources.delimited import qcol, read_delimited
from locusweave.sources.dialect import TSV

from tests.conftest import write_text


def test_case_only_rename_keeps_the_column(spark):
    df = spark.createDataFrame([("v1", "G")], "vcf_id string, SYMBOL string")
    out = rebuild(df, replace={"SYMBOL": ("symbol", qcol("SYMBOL"))})
    assert out.columns == ["vcf_id", "symbol"] and out.collect()[0]["symbol"] == "G"


def test_chr_prefix_is_anchored_and_filter_runs_after_it(spark):
    df = spark.createDataFrame([("chr1",), ("xchr1",), ("chrM",), ("MT",), ("chrX",), (None,), ("1_KI270001v1_random",)], "c string")
    stripped = df.select(strip_chr_prefix("c").alias("chromosome"))
    assert [r[0] for r in stripped.collect()] == ["1", "xchr1", "M", "MT", "X", None, "1_KI270001v1_random"]
    assert sorted(r[0] for r in filter_primary_chromosomes(stripped).collect()) == ["1", "X"]


def test_bad_numbers_become_null_and_session_is_untouched(spark, tmp):
    before = spark.conf.get("spark.sql.ansi.enabled")
    p = write_text(f"{tmp}/n.tsv", "a\tb\n1.5\t~1200\n7\t1.5e3\n")
    rows = read_delimited(spark, p, TSV, types={"a": "bigint", "b": "bigint"}).collect()
    assert [tuple(r) for r in rows] == [(None, None), (7, None)]
    assert spark.conf.get("spark.sql.ansi.enabled") == before


def test_multiline_doubled_quotes_and_line_feeds(spark, tmp):
    # Made-up submissions for the test: a field with a line feed, a tab, a doubled quote and a carriage return.
    text = (
        '"uuid"\t"notes"\t"submitted_run_date"\n'
        '"u1"\t"first line\nsecond\tcol ""quoted"" \r end"\t"2020-01-02 03:04:05.123456"\n'
        '"u2"\t\t"2021-05-06 07:08:09.000001"\n'
    )
    p = write_text(f"{tmp}/g.tsv", text)
    out = gene_disease_validity_load(spark, p, f"{tmp}/out", timestamp_columns=("submitted_run_date",))
    rows = {r["uuid"]: r for r in out.collect()}
    assert rows["u1"]["notes"] == 'first line second\tcol "quoted" \r end'
    assert rows["u2"]["notes"] is None
    assert str(rows["u1"]["submitted_run_date"]) == "2020-01-02 03:04:05.123456"


def test_hash_header_is_a_name_without_comment_option(spark, tmp):
    p = write_text(f"{tmp}/h.tsv", "#Chr\tStart\nchr1\t5\n")
    assert read_delimited(spark, p, TSV).columns == ["#Chr", "Start"]


def test_partition_checks(spark, tmp):
    df = spark.createDataFrame([("1", 1), ("1", 2), ("X", 3)], "chromosome string, v long")
    write_partitioned(df, f"{tmp}/t")
    layout = {r["chromosome"]: (r["in_data"], r["in_layout"]) for r in partition_layout_check(spark, f"{tmp}/t").collect()}
    assert layout == {"1": (True, True), "X": (True, True)}
    from locusweave.sources.delimited import read_partitioned

    counts = {r["chromosome"]: r["n"] for r in partition_row_counts(read_partitioned(spark, f"{tmp}/t")).collect()}
    assert counts == {"1": 2, "X": 1, None: 3}


def test_conform_locus_in_place_or_appended(spark):
    from locusweave.operators.locus import conform_locus

    df = spark.createDataFrame([("chr1", "5", "A", "G", "x")], "Chr string, Start string, Ref string, Alt string, other string")
    inplace = conform_locus(df, "Chr", "Start", None, "Ref", "Alt")
    assert inplace.columns == ["chromosome", "start", "reference", "alternate", "other"]
    assert tuple(inplace.collect()[0]) == ("1", 5, "A", "G", "x")
    kept = conform_locus(df, "Chr", "Start", None, "Ref", "Alt", keep_source=True)
    assert kept.columns == ["Chr", "Start", "Ref", "Alt", "other", "chromosome", "start", "reference", "alternate"]


def test_chromatin_bundle_all_missing_gives_status_and_empty_table(spark, tmp):
    from locusweave.plans.tracks import chromatin_state_bundle

    status, union = chromatin_state_bundle(spark, {"A": f"{tmp}/none_a.bed", "B": f"{tmp}/none_b.bed"}, f"{tmp}/out")
    assert {r["status"] for r in status.collect()} == {"error"}
    assert union.count() == 0 and union.columns[:3] == ["cell", "bin", "chromosome"]
