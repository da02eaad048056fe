"""Study questions on small made-up tables, and releases brought up to date."""

import gzip
import os
import random

from pyspark.sql import functions as F

from locusweave.plans import studies, upkeep
from locusweave.sinks.releases import published_release, read_published

from tests.conftest import write_text

LOCUS = "chromosome string, start long, reference string, alternate string"


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_claims_are_contested_by_exact_terms(spark):
    at = ("1", 5, "A", "C")
    rows = [
        (*at, ["Benign", "Pathogenic"], None, 0.01), (*at, None, ["DM"], 0.5), (*at, ["Benign"], ["DM?"], 0.5),
        (*at, ["Likely_pathogenic"], ["DM"], 0.009), (*at, ["pathogenic"], None, 0.5), (*at, None, None, None), (*at, ["Likely_benign"], ["DM", "R"], None),
    ]
    df = spark.createDataFrame(rows, f"{LOCUS}, clin_sig array<string>, curated_class array<string>, max_af double")
    claims = studies.contested_disease_claims(df)
    assert found(claims.select("reason", "clin_sig", "max_af")) == [
        ("benign", ["Benign", "Pathogenic"], 0.01), ("benign", ["Likely_benign"], None), ("common", None, 0.5), ("common", ["Benign", "Pathogenic"], 0.01)
    ]
    assert studies.contested_disease_claims(df, min_af=0.6).select("reason").distinct().collect()[0][0] == "benign"


def test_inheritance_needs_both_parents_for_a_compound(spark):
    def at(start):
        return "1", start, "A", "C"

    genotypes = spark.createDataFrame(
        [
            (1, *at(1), 1, 0, 0), (1, *at(2), 2, 1, 1), (1, *at(3), 1, 1, 0), (1, *at(4), 1, 0, 1), (1, *at(4), 1, 0, 1),
            (2, *at(3), 1, 1, 0), (2, *at(1), 2, 0, 0), (3, *at(5), 1, 0, 0), (3, *at(6), 1, None, 0),
        ],
        f"child int, {LOCUS}, child_copies int, mother_copies int, father_copies int",
    )
    records = spark.createDataFrame([(*at(i), "G;H;G" if i == 3 else "G") for i in (1, 2, 3, 3, 4, 6)] + [(*at(5), ";K"), (*at(5), None)], f"{LOCUS}, genename string")
    assert found(studies.family_inheritance_candidates(genotypes, records)) == [
        (1, "G", "compound", 2), (1, "G", "de_novo", 1), (1, "G", "homozygous", 1), (3, "K", "de_novo", 1)
    ]


def test_names_match_symbols_before_aliases(spark):
    genes = spark.createDataFrame(
        [(1, "A", ["old", "both", "C"]), (2, "B", ["both", "both"]), (3, "C", None), (3, "C", None), (4, "D", ["x"]), (5, "D", ["x", "x"])],
        "GeneID long, Symbol string, alias array<string>",
    )
    used = spark.createDataFrame([("A;A;old",), ("A",), ("C;",), ("both;?",), ("D",), (None,)], "names string")
    names = {"s": (used, F.split("names", ";")), "t": (used.limit(0), F.array("names")), "u": (used.where("names = 'A'"), F.array("names"))}
    assert found(studies.gene_name_reconciliation(names, genes)) == [
        ("s", "?", 1, "unknown", None), ("s", "A", 2, "current", 1), ("s", "C", 1, "current", 3), ("s", "D", 1, "ambiguous", None),
        ("s", "both", 1, "ambiguous", None), ("s", "old", 1, "alias", 1), ("u", "A", 1, "current", 1),
    ]


def test_transcripts_get_their_own_predictions(spark):
    lists = ("SIFT_score", *studies.TRANSCRIPT_PREDICTIONS)
    schema = f"{LOCUS}, genename string, Ensembl_transcriptid string, VEP_canonical string, " + ", ".join(f"{c} string" for c in lists)
    at = ("1", 5, "A", "C", "G")
    same = ("T2;T2", None, "0.5", *["D"] * 10)
    rows = [
        (*at, "T1;T2;T3", ".;YES", "0.1;1e-3;-.5;9", "a;B;.", "x", "x;y", ".", "", *[None] * 5), (*at, *same), (*at, *same), (*at, None, "YES", *["1"] * 11)
    ]
    out = studies.transcript_predictions(spark.createDataFrame(rows, schema))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    none = [None] * 7
    assert found(out) == sorted([
        (*at, "T1", False, 0.1, "a", "x", None, *none), (*at, "T2", True, None, "B", "x", None, *none),
        (*at, "T3", False, -0.5, None, "x", None, *none), (*at, "T2", False, 0.5, *["D"] * 10),
    ], key=repr)


def test_regions_are_read_from_text(spark):
    texts = ["chr1:5-9", "1:5-9", "X:7-7", "2:9-5", "2:5", "", None, "3:a-b", "4:1-99999999999999999999", "5: 1-2"]
    assert found(studies.gene_regions(spark.createDataFrame([(t,) for t in texts], "Genome_Location string"))) == [("1", 5, 9), ("X", 7, 7)]


def test_rows_in_regions_match_brute_force(spark, tmp):
    chance = random.Random(5)
    regions = [(c, s, s + chance.randrange(60)) for c in ("1", "2", "9") for s in (chance.randrange(2_000) for _ in range(8))] + [("1", 10**12, 10**13)]
    rows = [(str(chance.randrange(1, 4)), chance.randrange(2_000), "A" * chance.choice((1, 1, 1, 40)), str(i % 300)) for i in range(3_000)]
    ends = [(*r, r[1] + chance.choice((-5, 0, 0, 150))) for r in rows]

    def expected(table):
        def last(r):
            return max(r[1], r[4] if len(r) > 4 else r[1] + len(r[2]) - 1)

        return sorted((r for r in table if any(c == r[0] and r[1] <= e and last(r) >= s for c, s, e in regions)), key=repr)

    places = spark.createDataFrame(regions, "chromosome string, first long, last long")
    plain, ended = spark.createDataFrame(rows, LOCUS), spark.createDataFrame(ends, f"{LOCUS}, end long")
    assert 0 < len(expected(rows)) < len(rows)
    for table, wanted in ((plain, expected(rows)), (ended, expected(ends))):
        assert found(studies.rows_in_regions(table, places, stretch=100)) == wanted
        assert found(studies.rows_in_regions(table, places)) == wanted
    cut = studies.study_region_extract(spark, places, {"a": plain, "b": ended.where("chromosome = '3'")}, f"{tmp}/out")
    assert found(cut) == [("a", *r) for r in expected(rows)]
    assert spark.read.parquet(f"{tmp}/out/b").columns == ended.columns
    assert studies.rows_in_regions(plain, places.limit(0)).count() == 0


def test_region_scan_gets_plain_filters(spark, tmp, capsys):
    spark.range(1_000).selectExpr("'1' AS chromosome", "id * 1000 AS start", "'A' AS reference", "'C' AS alternate").write.parquet(f"{tmp}/t")
    cut = studies.rows_in_regions(spark.read.parquet(f"{tmp}/t"), spark.createDataFrame([("1", 500_000, 501_000)], "chromosome string, first long, last long"), stretch=10_000)
    assert [r.start for r in cut.orderBy("start").collect()] == [500_000, 501_000]
    cut.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(start,500000)" in plan and "LessThan(start,510000)" in plan


def test_curated_release_appears_whole(spark, tmp):
    gene = "EntrezGeneID_GeneSymbol\tChr\tStart\tEnd\tPhenotypes\n1_A\tchr1\t5\t6\tDM\n"
    variant = "Chr\tStart\tEnd\tRef\tAlt\tV1_CLASS\nchr1\t5\t5\tA\tC\tDM\n"

    def release(number, variants):
        files = {"gene_lite": write_text(f"{tmp}/{number}/lite.tsv", gene), "gene_sorted": write_text(f"{tmp}/{number}/sorted.tsv", gene)}
        files["variant"] = f"{tmp}/{number}/variant.tsv"
        if variants:
            write_text(files["variant"], variant + "chr1\t5\t5\tA\tC\tDM\n" * (variants - 1))
        status = upkeep.publish_curated_release(spark, files, f"{tmp}/published", "V1", release=str(number))
        return {r["table_name"]: r["error"] for r in status.where("status = 'error'").collect()}

    assert release(1, 1) == {}
    failed = release(2, 0)
    assert list(failed) == ["variant"] and f"{tmp}/2/variant.tsv" in failed["variant"]
    assert published_release(spark, f"{tmp}/published") == "1" and read_published(spark, f"{tmp}/published", "variant").count() == 1
    assert release(3, 4) == {}
    assert published_release(spark, f"{tmp}/published") == "3" and read_published(spark, f"{tmp}/published", "variant").count() == 4


def test_only_new_content_is_loaded(spark, tmp):
    def file(name, chromosome, *scores, at=0):
        text = "#chr\tpos(1-based)\tref\talt\tCADD_phred\n" + "".join(f"{chromosome}\t{i}\tA\tC\t{s}\n" for i, s in enumerate(scores))
        os.makedirs(f"{tmp}/in", exist_ok=True)
        with open(f"{tmp}/in/{name}.gz", "wb") as out, gzip.GzipFile(name, "wb", fileobj=out, mtime=at) as packed:
            packed.write(text.encode())
        return [f"{tmp}/in/{name}.gz"]

    def refresh(files):
        return found(upkeep.refresh_predictor_release(spark, files, f"{tmp}/t"))

    old = {"1": file("a", "chr1", "1", "."), "2": file("b", "2", "3"), "X": file("c", "X", "4")}
    assert refresh(old) == [("1", "added", 2, 1), ("2", "added", 1, 1), ("X", "added", 1, 1)]
    new = {"1": file("other", "chr1", "1", ".", at=99), "2": file("d", "2", "."), "3": file("e", "3", "5")}
    assert refresh(new) == [("1", "unchanged", 2, 1), ("2", "replaced", 1, 0), ("3", "added", 1, 1), ("X", "kept", 1, 1)]
    assert refresh(new) == [("1", "unchanged", 2, 1), ("2", "unchanged", 1, 0), ("3", "unchanged", 1, 1), ("X", "kept", 1, 1)]
