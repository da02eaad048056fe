"""The classifier's held-out accuracy on built data with signal, and the assay load on built files."""

import os
import random

from locusweave.plans.classifier import pathogenicity_classifier
from locusweave.plans.variants import assay_score_load

from tests.conftest import write_text


def test_classifier_learns_a_clear_signal(spark):
    rng = random.Random(11)
    clinical, consensus, population = [], [], []
    for i in range(1200):
        loc = ("1", 1000 + i, "A", "G")
        pathogenic = i % 2 == 0
        cadd = rng.gauss(28 if pathogenic else 8, 4)
        af = rng.uniform(0, 0.0005) if pathogenic else rng.uniform(0.01, 0.3)
        d = rng.randint(5, 8) if pathogenic else rng.randint(0, 3)
        consensus.append((*loc, cadd, rng.random(), af, f"{d}_8"))
        population.append((*loc, af))
        if i % 4 != 3:  # a quarter stays unlabelled and is only scored
            clinical.append((*loc, ["Pathogenic"] if pathogenic else ["Benign", "Likely_benign"]))
    loc = "chromosome string, start long, reference string, alternate string"
    cl = spark.createDataFrame(clinical, loc + ", clin_sig array<string>")
    co = spark.createDataFrame(consensus, loc + ", CADD_phred double, fathmm_XF_coding_score double, gnomAD4_1_AF double, DamagePredCount string")
    po = spark.createDataFrame(population, loc + ", gnomad41_genome_AF double")
    scored, metrics = pathogenicity_classifier(cl, co, po)
    assert metrics["n_test"] > 50 and metrics["accuracy"] > 0.9
    assert scored.count() == 1200
    assert scored.where("split = 'unlabelled'").count() == 300


def test_assay_load_lineage_gene_and_filters(spark, tmp):
    write_text(f"{tmp}/a/variants_TP53.csv", "Chrom,Position,Ref,Alt,Functional score,hgvs_p\nchr17,100,A,G,0.5,p.A1G\nchrM,5,C,T,1.0,NA\nchr17,7,C,T,NA,NA\n")
    write_text(f"{tmp}/a/summary.csv", "Chrom,Position,Ref,Alt,Functional score,hgvs_p\nX,9,G,A,,p.X\n")
    out = assay_score_load(spark, f"{tmp}/a/*.csv", f"{tmp}/out")
    assert out.columns == ["Functional_score", "hgvs_p", "source_file", "gene_name", "chromosome", "start", "reference", "alternate"]
    rows = sorted(out.collect(), key=lambda r: r["start"])
    assert [(r["chromosome"], r["start"], r["gene_name"], r["hgvs_p"]) for r in rows] == [
        ("17", 7, "TP53", "NA"), ("X", 9, "", "p.X"), ("17", 100, "TP53", "p.A1G"),
    ]
    assert str(rows[0]["Functional_score"]) == "nan" and rows[1]["Functional_score"] is None
    assert all(os.path.basename(r["source_file"]) in ("variants_TP53.csv", "summary.csv") for r in rows)
