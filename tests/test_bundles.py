"""Release bundles built by the tests: a phenotype archive and an oligogenic folder."""

import io
import os
import tarfile

import pytest

from locusweave.plans.bundles import ANNOTATION_TABLE, oligogenic_bundle, phenotype_bundle

from tests.conftest import write_text

# Made-up phenotype release members for the test, with a preamble, a repeated header and
# trailing empty fields.
MEMBERS = {
    "phenotype.hpoa": "#description: test\n#version: 1\ndatabase_id\tdisease_name\thpo_id\nOMIM:1\tx\tHP:1\n"
                      "database_id\tdisease_name\thpo_id\nOMIM:2\t\t\n",
    "hp.tsv": "id\tname\tparents\nHP:1\troot\t\nHP:2\tchild\tHP:1\n",
    "genes_to_disease.txt": "gene_id\tdisease_id\nNCBIGene:1\tOMIM:1\n",
    "phenotype_to_genes.txt": "hpo_id\tncbi_gene_id\nHP:2\t\n",
    "genes_to_phenotype.txt": "ncbi_gene_id\thpo_id\tfrequency\n1\tHP:2\t-\n",
}


def _tar(path):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, text in MEMBERS.items():
            data = text.encode()
            info = tarfile.TarInfo(f"release/{name}")
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    with open(path, "wb") as f:
        f.write(buf.getvalue())
    return path


def test_phenotype_bundle_tables_and_no_overwrite(spark, tmp):
    archive = _tar(f"{tmp}/pheno.tar.gz")
    status, table = phenotype_bundle(spark, archive, f"{tmp}/out")
    assert sorted(map(tuple, table.collect())) == [("OMIM:1", "x", "HP:1"), ("OMIM:2", "", "")]
    assert {r["status"] for r in status.collect()} == {"success"}
    g2p = spark.read.parquet(f"{tmp}/out/HPO_genes_to_phenotype")
    assert [tuple(r) for r in g2p.collect()] == [("1", "HP:2", None)]
    onto = spark.read.parquet(f"{tmp}/out/HPO_ontology")
    assert sorted(map(tuple, onto.collect())) == [("HP:1", "root", None), ("HP:2", "child", "HP:1")]
    for name in os.listdir(f"{tmp}/out"):
        assert len([f for f in os.listdir(f"{tmp}/out/{name}") if f.endswith(".parquet")]) == 1
    with pytest.raises(Exception):
        phenotype_bundle(spark, archive, f"{tmp}/out")
    assert os.path.isdir(f"{tmp}/out/{ANNOTATION_TABLE}")


def test_oligogenic_bundle_names_locus_and_stop(spark, tmp):
    write_text(f"{tmp}/r/SMALLVARIANT.tsv", "Variant ID\tChromosome\tGenomic Position Hg38\tRef Allele\tAlt Allele\nV1\tchr3\t10\tA\tG\nV2\tN.A.\tN.A.\tC\tT\n")
    write_text(f"{tmp}/r/Gene.tsv", "Gene ID\tChromosome\n1\t3\n")
    status, table = oligogenic_bundle(spark, f"{tmp}/r", f"{tmp}/out")
    assert table.columns == ["Variant_ID", "chromosome", "start", "reference", "alternate"]
    assert sorted(map(tuple, table.collect()), key=str) == [("V1", "3", 10, "A", "G"), ("V2", None, None, "C", "T")]
    assert spark.read.parquet(f"{tmp}/out/gene").columns == ["Gene_ID", "chromosome"]
    write_text(f"{tmp}/bad/A.tsv", "x\ty\n1\t2\n")
    write_text(f"{tmp}/bad/B.tsv", "a b\ta_b\n1\t2\n")
    with pytest.raises(ValueError):
        oligogenic_bundle(spark, f"{tmp}/bad", f"{tmp}/out2")
