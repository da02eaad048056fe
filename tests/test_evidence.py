"""Evidence tables against rows typed out by hand and plain-Python models."""

import math
import random

from locusweave.plans import evidence as ev
from locusweave.plans.predictors import column_kinds

LOCUS = "chromosome string, start long, reference string, alternate string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_minimal_variants_match_a_plain_model(spark):
    rng = random.Random(5)
    alleles = ["-", "A", "CA", "CAA", "GCAGCA", "GCA"] + ["".join(rng.choices("AC", k=rng.randint(1, 6))) for _ in range(20)]
    rows = [("1", rng.randint(1, 99), a, b) for a in alleles for b in alleles]

    def model(start, a, b, shift):
        start += shift and a == "-"
        a, b = a.replace("-", ""), b.replace("-", "")
        while a and b and a[-1] == b[-1]:
            a, b = a[:-1], b[:-1]
        while a and b and a[0] == b[0]:
            a, b, start = a[1:], b[1:], start + 1
        return start, a or "-", b or "-"

    for shift in (False, True):
        got = ev.minimal_variants(spark.createDataFrame(rows, LOCUS), insertions_name_base_before=shift)
        assert got.count() == len(rows)
        for r in got.collect():
            assert (r.min_start, r.min_reference, r.min_alternate) == model(r.start, r.reference, r.alternate, shift)


def test_frequency_of_an_insertion_written_in_two_ways(spark):
    clinical = spark.createDataFrame([(7, "1", 10, "CA", "CAA"), (7, "1", 10, "CA", "CAA"), (8, "1", 10, "C", "C")], "VariationID long, " + LOCUS)
    population = spark.createDataFrame(
        [("1", 10, "-", "A", 0.25), ("1", 10, "-", "A", float("nan")), ("1", 11, "-", "A", 0.5), ("1", 10, "C", "C", 0.9)],
        LOCUS + ", gnomad41_genome_AF double",
    )
    assert _rows(ev.clinical_frequency_harmonised(clinical, population)) == [
        (7, "1", 10, "CA", "CAA", 11, "-", "A", 0.25),
        (8, "1", 10, "C", "C", 10, "-", "-", None),
    ]


def test_locus_annotation_gathers_all_sources(spark):
    clinical = spark.createDataFrame([("1", 5, "A", "C", ["b", "a"]), ("1", 5, "A", "C", ["a", ""]), ("2", 5, "A", "C", None)], LOCUS + ", clin_sig array<string>")
    consensus = spark.createDataFrame([("1", 5, "A", "C", "1_2"), ("1", 5, "A", "C", "1_2")], LOCUS + ", DamagePredCount string")
    population = spark.createDataFrame([("1", 5, "A", "C", float("nan")), ("1", 5, "A", "C", 0.1)], LOCUS + ", gnomad41_genome_AF double")
    curated = spark.createDataFrame([("3", 5, "A", "<DEL>", "DM")], LOCUS + ", variant_class string")
    assert _rows(ev.locus_annotation_wide(clinical, consensus, population, curated)) == [
        ("1", 5, "A", "C", ["", "a", "b"], ["1_2"], 0.1, None),
        ("2", 5, "A", "C", None, None, None, None),
        ("3", 5, "A", "<DEL>", None, None, None, ["DM"]),
    ]


def test_release_changes(spark):
    schema = "VariationID long, " + LOCUS + ", clin_sig array<string>"
    at = ("1", 5, "A", "C")
    old = spark.createDataFrame([(1, *at, ["a", "b"]), (2, *at, ["a"]), (3, *at, ["a"]), (3, *at, ["a"]), (4, *at, None)], schema)
    new = spark.createDataFrame([(1, *at, ["b", "a", "a"]), (2, *at, ["c"]), (4, *at, ["a"]), (5, *at, None)], schema)
    assert _rows(ev.clinical_release_changes(old, new)) == [
        (2, *at, "reclassified", ["a"], ["c"]),
        (3, *at, "removed", ["a"], None),
        (4, *at, "reclassified", None, ["a"]),
        (5, *at, "added", None, None),
    ]
    assert ev.clinical_release_changes(old, old).count() == 0


def test_predictor_performance(spark):
    clinical = spark.createDataFrame(
        [("1", 1, "A", "C", ["Pathogenic"]), ("1", 2, "A", "C", ["Benign"]), ("1", 3, "A", "C", ["Benign", "other"]), ("1", 4, "A", "C", ["Pathogenic"])],
        LOCUS + ", clin_sig array<string>",
    )
    predictions = spark.createDataFrame(
        [("1", 1, "A", "C", "YES", "T", None), ("1", 1, "A", "C", "YES", "D", None), ("1", 2, "A", "C", "YES", "T", "Recessive"), ("1", 3, "A", "C", "YES", "D", None), ("1", 4, "A", "C", ".", "D", None)],
        LOCUS + ", VEP_canonical string, SIFT_pred string, Aloft_pred string",
    )
    assert _rows(ev.predictor_clinical_performance(clinical, predictions)) == [
        ("Aloft_pred", 0, 0, 1, 0, 1, None, 0.0),
        ("SIFT_pred", 1, 0, 0, 1, 0, 1.0, 1.0),
    ]


def test_density_counts_each_base_once(spark):
    rng = random.Random(3)
    rows = [("1", s, s + rng.randint(-1, 40), "c", rng.choice("xy")) for s in rng.choices(range(1, 300), k=40)]
    segments = spark.createDataFrame(rows, "chromosome string, start int, end int, cell string, name string")
    want = {n: len({b for _, s, e, _, m in rows if m == n for b in range(s, e + 1)}) for n in "xy"}
    got = ev.covered_bases(segments.withColumnRenamed("name", "state"), ["cell", "state"], stretch=16)
    assert {r.state: r.covered_bases for r in got.collect()} == want
    hits = spark.createDataFrame([("1", 5, "c", "x"), ("1", 6, "c", "x")], "chromosome string, start int, cell string, state string")
    assert _rows(ev.chromatin_state_variant_density(hits, segments)) == [("c", "x", 2, want["x"], 2000 / want["x"]), ("c", "y", 0, want["y"], 0.0)]


def test_disease_gene_ranking_matches_a_plain_model(spark):
    rng = random.Random(11)
    above = {f"t{i}": {f"t{j}" for j in range(i) if (i + 1) >> (i + 1).bit_length() - (j + 1).bit_length() == j + 1} for i in range(15)}
    genes = {g: set(rng.sample(sorted(above), 3)) for g in range(1, 9)}
    diseases = {d: set(rng.sample(sorted(above), 2)) for d in ("d1", "d2", "d3")}
    covered = {g: set().union(*[above[t] | {t} for t in ts]) for g, ts in genes.items()}
    worth = {t: math.log(len(genes) / n) for t in above if (n := sum(t in c for c in covered.values()))}
    want = []
    for d, terms in diseases.items():
        score = {g: round(sum(max([worth[t] for t in (above[x] | {x}) & c], default=0) for x in terms) / len(terms), 6) for g, c in covered.items()}
        best = sorted((-s, g) for g, s in score.items() if s > 0)[:4]
        want += [(d, i + 1, g, -s) for i, (s, g) in enumerate(best)]

    closure = spark.createDataFrame([(t, a) for t, up in above.items() for a in up], "hpo_id string, ancestor_id string")
    links = spark.createDataFrame([(g, t) for g, ts in genes.items() for t in ts] * 2 + [(None, "t1"), (1, None)], "ncbi_gene_id long, hpo_id string")
    annotations = spark.createDataFrame(
        [(d, None, t) for d, ts in diseases.items() for t in ts] + [("d1", "NOT", "t3"), (None, None, "t1"), ("d1", None, "")],
        "database_id string, qualifier string, hpo_id string",
    )
    assert _rows(ev.disease_gene_ranking(annotations, links, closure, k=4)) == sorted(want, key=repr)
    in_blocks = ev.disease_gene_ranking(annotations, links, closure, k=4, genes_at_once=3, terms_at_once=2)
    assert _rows(in_blocks) == sorted(want, key=repr)


def test_disease_gene_ranking_joins_no_pairs_of_disease_and_gene(spark):
    links = spark.range(300).selectExpr("id AS ncbi_gene_id", "'t' || id % 3 AS hpo_id")
    annotations = spark.range(300).selectExpr("'d' || id AS database_id", "CAST(NULL AS string) AS qualifier", "'t' || id % 3 AS hpo_id")
    closure = spark.createDataFrame([("t0", "top"), ("t1", "top"), ("t2", "top")], "hpo_id string, ancestor_id string")
    found = ev.disease_gene_ranking(annotations, links, closure, k=2)
    assert found.count() == 600 and found.where("gene_id > 5").isEmpty()
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "Join" not in plan.split("FlatMapCoGroupsInArrow")[0]


def test_column_kinds(spark):
    rows = [("1", "-3", "1e-4", "5", None, "99999999999999999999"), ("2", "+7", "NaN", "x", None, "1"), ("2", None, "2", "", None, "1")]
    table = spark.createDataFrame(rows, "chromosome string, a string, b string, c string, d string, e string")
    assert [tuple(r) for r in column_kinds(table).orderBy("column_name").collect()] == [
        ("a", "whole", 2, 1, "bigint"),
        ("b", "decimal", 3, 0, "double"),
        ("c", "text", 2, 1, "string"),
        ("chromosome", "text", 3, 0, "string"),
        ("d", "text", 0, 3, "string"),
        ("e", "whole", 3, 0, "double"),
    ]


def test_gene_dossier_keeps_every_gene_once(spark):
    df = spark.createDataFrame
    found = ev.gene_evidence_dossier(
        genes=df([(1, "A"), (2, "A"), (3, "B")], "GeneID long, Symbol string"),
        submissions=df(
            [("g", "A", "d", "s", "u1", "Definitive", "m", 1), ("g", "A", "d", "s", "u2", "Limited", "m", 2), ("g", "A", "d", "t", "u3", "Strong", "m", 1)],
            "gene_curie string, gene_symbol string, disease_curie string, submitter_title string, uuid string, classification_title string, moi_title string, submitted_run_date int",
        ),
        clinical_by_gene=df([("A", 4)], "gene string, n_pathogenic long"),
        damage_by_gene=df([("B", 5)], "gene string, n_majority long"),
        curated=df([("B",), ("B",), (None,)], "symbol string"),
        panels_by_gene=df([("A", 2)], "Gene_Symbol string, n_panels long"),
        gene_phenotypes=df([("1", "h"), ("1", "h"), ("1", None)], "ncbi_gene_id string, hpo_id string"),
        cancer_genes=df([(3, 2), (3, 1), (None, 1)], "Entrez_GeneId long, Tier long"),
    )
    assert _rows(found) == [
        (1, "A", "Strong", 4, 0, 0, 2, 1, None),
        (2, "A", "Strong", 4, 0, 0, 2, 0, None),
        (3, "B", None, 0, 5, 2, 0, 0, 1),
    ]


def test_substitution_tables_are_stacked(spark, tmp):
    from locusweave.plans.genes import missense_substitution_load
    from tests.conftest import write_text

    tail = "protein_variant\tam_pathogenicity\tam_class\n"
    paths = {
        "proteins": write_text(f"{tmp}/p.tsv.gz", "# scores\nuniprot_id\t" + tail + "P1\tA1C\t0.5\tx\nP1\tA1C\t0.5\tx\n", gz=True),
        "isoforms": write_text(f"{tmp}/i.tsv.gz", "# scores\ntranscript_id\t" + tail + "T1\tA1C\t\tx\n", gz=True),
    }
    assert _rows(missense_substitution_load(spark, paths, f"{tmp}/out")) == [
        ("isoforms", None, "T1", "A1C", None, "x"),
        ("proteins", "P1", None, "A1C", 0.5, "x"),
        ("proteins", "P1", None, "A1C", 0.5, "x"),
    ]
