"""Text columns of frequency and classification releases stay text; numbers become doubles."""

from tests.conftest import write_text
from pyspark.sql import functions as F

from locusweave.plans import variants
from locusweave.plans.classifier import clinical_labels

# A made-up release with a text column, a score and a frequency.
HEADER = "Chr\tStart\tEnd\tRef\tAlt\tFILTER\tscore\tgnomad41_genome_AF\n"
ROWS = "chr1\t5\t5\tA\tG\tPASS\t3\t0.5\nchr2\t7\t7\tC\tT\tLikely benign\t4\t0.25\n"


def test_text_columns_survive_every_load(spark, tmp):
    path = write_text(f"{tmp}/release.tsv", HEADER + ROWS)
    tables = [
        variants.gnomad_load(spark, path, f"{tmp}/a"),
        variants.primary_frequency_load(spark, path, f"{tmp}/b"),
        variants.classification_load(spark, path, f"{tmp}/c"),
        variants.genome_frequency_refresh(spark, [path], f"{tmp}/d"),
    ]
    for table in tables:
        got = sorted(map(tuple, table.select("FILTER", "score", "gnomad41_genome_AF").collect()))
        assert got == [("Likely benign", 4.0, 0.25), ("PASS", 3.0, 0.5)]
        assert dict(table.dtypes)["score"] == "double"


def test_every_contig_is_counted(spark, tmp, capsys):
    lines = "".join(f"chrUn_{i}\t5\t5\tA\tG\tPASS\t3\t0.5\n" for i in range(130))
    variants.genome_frequency_refresh(spark, [write_text(f"{tmp}/r.tsv", HEADER + lines)], f"{tmp}/t")
    assert capsys.readouterr().out.count("Un_") == 130


def test_other_assertions_leave_a_locus_without_label(spark):
    rows = [(1, ["Pathogenic"]), (2, ["Pathogenic", "Uncertain_significance"]), (3, ["Benign"]), (4, None), (5, ["Benign"]), (5, ["Pathogenic"])]
    clinical = spark.createDataFrame(rows, "start long, clin_sig array<string>").select(
        F.lit("1").alias("chromosome"), "start", F.lit("A").alias("reference"), F.lit("G").alias("alternate"), "clin_sig"
    )
    assert {r.start: r.label for r in clinical_labels(clinical).collect()} == {1: 1.0, 3: 0.0}
