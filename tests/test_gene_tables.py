"""Summaries of gene, panel, phenotype and track tables against rows typed out by hand."""

from locusweave.plans import analytics as an


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_phenotype_genes_count_for_every_ancestor(spark):
    ontology = spark.createDataFrame([("root", None), ("a", "root"), ("b", "root"), ("ab", "a|b"), ("alone", "")], "id string, parents string")
    annotations = spark.createDataFrame(
        [(1, "ab"), (1, "ab"), (2, "a"), (1, "a"), (None, "b"), (3, None)], "ncbi_gene_id long, hpo_id string"
    )
    closure = an.phenotype_ancestor_closure(ontology)
    assert rows(closure) == [("a", "root", 1), ("ab", "a", 1), ("ab", "b", 1), ("ab", "root", 2), ("b", "root", 1)]
    assert rows(an.phenotype_gene_propagation(closure, annotations, ontology)) == [
        ("a", 2, 2), ("ab", 1, 1), ("alone", 0, 0), ("b", 0, 1), ("root", 0, 2)
    ]


def test_phenotype_links_count_distinct_genes_and_diseases(spark):
    links = spark.createDataFrame(
        [("t", 1, "d1"), ("t", 1, "d2"), ("t", 2, "d2"), ("u", None, "d1")], "hpo_id string, ncbi_gene_id long, disease_id string"
    )
    assert rows(an.phenotype_gene_counts(links)) == [("t", 2, 2), ("u", 0, 1)]


def test_alias_shared_by_genes_and_equal_to_a_symbol(spark):
    genes = spark.createDataFrame(
        [(2, "B", ["x", "A"]), (1, "A", ["x", "x"]), (3, "C", None)], "GeneID long, Symbol string, alias array<string>"
    )
    assert rows(an.gene_alias_resolution(genes)) == [("A", [2], 1, True), ("x", [1, 2], 2, False)]
    assert [r.GeneID for r in an.aliased_genes(genes).orderBy("GeneID").collect()] == [1, 2]


def test_gene_span_covers_all_links(spark):
    links = spark.createDataFrame(
        [(1, "r1", 10, 20, "+"), (1, "r1", 5, 12, "-"), (1, None, None, None, None), (2, "r2", 7, 8, "+")],
        "GeneID long, RNA_nucleotide_accession_version string, start long, end long, orientation string",
    )
    assert rows(an.refseq_gene_span(links)) == [(1, 3, 1, 5, 20, "+-"), (2, 1, 1, 7, 8, "+")]


def test_panels_and_curated_classes_count_rows(spark):
    panels = spark.createDataFrame([("G", "p1"), ("G", "p1"), ("G", "p2"), (None, "p1")], "Gene_Symbol string, file_name string")
    assert rows(an.panel_gene_membership(panels)) == [("G", 2, 3)]
    curated = spark.createDataFrame(
        [("G", "DM", 5, 0.2), ("G", "DM", None, 0.9), ("G", "DP", 0, None)], "symbol string, variant_class string, svlen long, rankscore double"
    )
    assert rows(an.curated_class_by_gene(curated)) == [("G", "DM", 2, 1, 0.9), ("G", "DP", 1, 0, None)]


def test_positions_on_both_ends_of_an_interval_are_inside(spark):
    positions = spark.createDataFrame([("1", 9), ("1", 10), ("1", 20), ("1", 20), ("1", 21), ("2", 15)], "chromosome string, start long")
    segments = spark.createDataFrame([("1", 10, 20, "c", "s")], "chromosome string, start long, end long, cell string, name string")
    assert rows(an.variant_chromatin_state(positions, segments)) == [("1", 10, "c", "s"), ("1", 20, "c", "s")]
    assert rows(an.chromatin_state_coverage(segments)) == [("c", "s", 1, 11)]
    genes = segments.selectExpr("chromosome", "start", "end", "7L AS entrez_gene_id", "'G' AS symbol")
    assert rows(an.clinical_variant_gene_overlap(positions, genes)) == [("1", 10, 7, "G"), ("1", 20, 7, "G")]
