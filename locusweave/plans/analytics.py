"""Analytical queries over the loaded tables.

All inputs are loaded tables (DataFrames with the shared locus columns). Joins are equi-joins on
the locus, aggregations use partial (map-side) aggregation, and distinct counts are two-stage, so a
hot gene or locus never lands whole in one task before it has been reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusweave.functions.fields import split_multivalue
from locusweave.operators.consensus import CONSENSUS_COLUMN, consensus_damage_count, consensus_voted_count
from locusweave.operators.graph import ancestor_closure, connected_components
from locusweave.operators.intervals import points_in_intervals
from locusweave.operators.joins import counted_left_join

LOCUS = ["chromosome", "start", "reference", "alternate"]


# --- annotation joins ----------------------------------------------------------------------------

def clinical_consensus_annotate(clinical: DataFrame, consensus: DataFrame) -> DataFrame:
    """Each clinical assertion with the damage consensus of every predictor record at its exact locus
    (left join; repeats on either side multiply; no match gives NULL genename and consensus)."""
    right = consensus.select(*LOCUS, "genename", CONSENSUS_COLUMN)
    left = clinical.select("VariationID", *LOCUS, "clin_sig")
    return counted_left_join(left, right, LOCUS).select(
        "VariationID", *LOCUS, "clin_sig", "genename", CONSENSUS_COLUMN
    )


def clinical_consensus_crosstab(annotated: DataFrame) -> DataFrame:
    """Rows per (significance term, consensus); a row counts once per distinct term, a NULL list once
    under a NULL term."""
    return (
        annotated.select(F.explode_outer(F.array_distinct("clin_sig")).alias("term"), CONSENSUS_COLUMN)
        .groupBy("term", CONSENSUS_COLUMN)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def frequency_annotate(consensus: DataFrame, population: DataFrame) -> DataFrame:
    """Each canonical predictor record with the population frequencies at its exact locus (left join)."""
    right = population.select(*LOCUS, "gnomad41_genome_AF", "gnomad41_genome_AF_nfe")
    left = consensus.select(*LOCUS, "genename", CONSENSUS_COLUMN)
    return counted_left_join(left, right, LOCUS).select(
        *LOCUS, "genename", CONSENSUS_COLUMN, "gnomad41_genome_AF", "gnomad41_genome_AF_nfe"
    )


def rare_damaging_variants(
    consensus: DataFrame, population: DataFrame, min_damage: int = 3, max_af: float = 0.001
) -> DataFrame:
    """Loci with a record called damaging by at least ``min_damage`` predictors whose largest
    population frequency is absent or below ``max_af``.

    Both sides are reduced to one row per locus before the join, and the two aggregates share the
    join's partitioning, so the join adds no shuffle.
    """
    damaging = (
        consensus.select(*LOCUS, consensus_damage_count().alias("d"))
        .where(F.col("d") >= F.lit(min_damage))
        .groupBy(*LOCUS)
        .agg(F.max("d").alias("max_damage"))
    )
    freq = population.groupBy(*LOCUS).agg(F.max("gnomad41_genome_AF").alias("max_af_seen"))
    return (
        damaging.join(freq, LOCUS, "left")
        .where(F.col("max_af_seen").isNull() | (F.col("max_af_seen") < F.lit(max_af)))
        .select(*LOCUS, "max_damage", "max_af_seen")
    )


def cross_source_presence(sources: dict[str, DataFrame]) -> DataFrame:
    """For every locus in any source, a flag per source telling whether it holds that locus.

    One union and one aggregation (partial per task), never a chain of outer joins.
    """
    names = list(sources)
    parts = []
    for n, df in sources.items():
        parts.append(df.select(*LOCUS, *[F.lit(m == n).alias(m) for m in names]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*LOCUS).agg(*[F.max(m).alias(m) for m in names])


# --- gene-level summaries ------------------------------------------------------------------------

def gene_damage_burden(consensus: DataFrame) -> DataFrame:
    """Per gene: records, distinct loci, and records whose consensus is a majority (2d > t).

    A record belongs once to each distinct name of its ``;``-separated gene list.
    """
    d, t = consensus_damage_count(), consensus_voted_count()
    per_gene = consensus.where(F.col("genename").isNotNull()).select(
        F.explode(F.array_distinct(split_multivalue("genename", ";"))).alias("gene"),
        *LOCUS,
        F.when(F.lit(2) * d > t, 1).otherwise(0).alias("majority"),
    )
    return per_gene.groupBy("gene").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct(*[F.col(c) for c in LOCUS]).alias("n_loci"),
        F.sum("majority").cast("bigint").alias("n_majority"),
    )


def top_damaging_genes(burden: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` genes with the most majority-damaging records (ties by gene name), ranked from 1.

    A top-k (per-task heaps, then one merge of k rows per task), not a global sort.
    """
    top = burden.orderBy(F.col("n_majority").desc(), F.col("gene").asc()).limit(int(k))
    w = Window.orderBy(F.col("n_majority").desc(), F.col("gene").asc())
    return top.select(F.row_number().over(w).alias("rank"), "gene", "n_majority", "n_records")


def curated_class_by_gene(curated: DataFrame) -> DataFrame:
    """Curated mutations per (symbol, class): rows, structural rows (svlen > 0), top rank score."""
    return curated.groupBy("symbol", "variant_class").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("svlen") > 0, 1)).alias("n_structural"),
        F.max("rankscore").alias("max_rankscore"),
    )


def aliased_genes(genes: DataFrame) -> DataFrame:
    """Genes whose alias list is present (an empty-string item still counts)."""
    return genes.where(F.col("alias").isNotNull()).select("GeneID", "Symbol", "alias")


def gene_alias_resolution(genes: DataFrame) -> DataFrame:
    """Alias dictionary: each distinct alias, the sorted distinct genes carrying it, their number, and
    whether the alias is also some gene's symbol."""
    pairs = genes.select(F.explode("alias").alias("alias"), "GeneID").distinct()
    by_alias = pairs.groupBy("alias").agg(F.array_sort(F.collect_list("GeneID")).alias("gene_ids"))
    symbols = genes.select(F.col("Symbol").alias("alias")).where(F.col("alias").isNotNull()).distinct().withColumn("is_symbol", F.lit(True))
    return by_alias.join(symbols, "alias", "left").select(
        "alias", "gene_ids", F.size("gene_ids").alias("n_genes"), F.coalesce("is_symbol", F.lit(False)).alias("is_symbol")
    )


def refseq_gene_span(links: DataFrame) -> DataFrame:
    """Per gene: links, distinct RNA accessions, genomic span and the strands seen (sorted, joined)."""
    return links.groupBy("GeneID").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_distinct("RNA_nucleotide_accession_version").alias("n_rna"),
        F.min("start").alias("min_start"),
        F.max("end").alias("max_end"),
        F.array_join(F.array_sort(F.collect_set("orientation")), "").alias("orientations"),
    )


# Significance groups of clinical assertions, by exact term.
PATHOGENIC_TERMS = ("Pathogenic", "Likely_pathogenic", "Pathogenic/Likely_pathogenic")
BENIGN_TERMS = ("Benign", "Likely_benign", "Benign/Likely_benign")
UNCERTAIN_TERMS = ("Uncertain_significance",)
CONFLICTING_TERMS = ("Conflicting_classifications_of_pathogenicity",)


def clinical_gene_names() -> F.Column:
    """The distinct genes of a clinical assertion: the text before ':' of each ``|`` item of geneinfo."""
    return F.array_distinct(F.transform(split_multivalue("geneinfo", "|"), lambda x: F.substring_index(x, ":", 1)))


def clinical_gene_summary(clinical: DataFrame) -> DataFrame:
    """Per gene (text before ':' of each ``|`` item of geneinfo), assertions by significance group."""

    def has(terms):
        return F.when(F.coalesce(F.exists("clin_sig", lambda x: x.isin(*terms)), F.lit(False)), 1).otherwise(0)

    rows = clinical.where(F.col("geneinfo").isNotNull()).select(
        F.explode(clinical_gene_names()).alias("gene"),
        has(PATHOGENIC_TERMS).alias("p"), has(BENIGN_TERMS).alias("b"),
        has(UNCERTAIN_TERMS).alias("u"), has(CONFLICTING_TERMS).alias("c"),
    )
    return rows.groupBy("gene").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("p").cast("bigint").alias("n_pathogenic"),
        F.sum("b").cast("bigint").alias("n_benign"),
        F.sum("u").cast("bigint").alias("n_uncertain"),
        F.sum("c").cast("bigint").alias("n_conflicting"),
    )


# Gene-disease validity classifications from strongest to weakest.
VALIDITY_ORDER = (
    "Definitive", "Strong", "Moderate", "Supportive", "Limited",
    "Disputed Evidence", "Refuted Evidence", "No Known Disease Relationship",
)
SUBMISSION_KEY = ["gene_curie", "disease_curie", "submitter_title"]


def latest_submissions(submissions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each submitter's latest submission per gene-disease pair (greatest run date, then uuid), with
    the columns ``keep`` as well.

    An aggregation of a struct maximum, so it needs no window sort and reduces map-side.
    """
    best = F.max(F.struct("submitted_run_date", "uuid", "classification_title", "moi_title", *keep)).alias("best")
    return submissions.groupBy(*SUBMISSION_KEY).agg(best, F.count_distinct("uuid").alias("n_submissions")).select(
        *SUBMISSION_KEY,
        F.col("best.uuid").alias("uuid"),
        F.col("best.classification_title").alias("classification_title"),
        F.col("best.moi_title").alias("moi_title"),
        F.col("best.submitted_run_date").alias("submitted_run_date"),
        "n_submissions",
        *[F.col(f"best.{c}").alias(c) for c in keep],
    )


def validity_rank(title) -> F.Column:
    """Position of a classification in ``VALIDITY_ORDER`` (0 is strongest); other titles rank last."""
    expr = F.lit(len(VALIDITY_ORDER))
    for i, t in reversed(list(enumerate(VALIDITY_ORDER))):
        expr = F.when(title == F.lit(t), F.lit(i)).otherwise(expr)
    return expr


def validity_gene_summary(submissions: DataFrame) -> DataFrame:
    """Per gene-disease pair: submitters (latest submission each), the strongest claim among them,
    and how many claim Definitive or Strong."""
    latest = latest_submissions(submissions)
    title = F.col("classification_title")
    return latest.groupBy("gene_curie", "disease_curie").agg(
        F.count(F.lit(1)).alias("n_submitters"),
        F.min(F.struct(validity_rank(title).alias("r"), title.alias("t")))["t"].alias("strongest"),
        F.count(F.when(title.isin("Definitive", "Strong"), 1)).alias("n_strong"),
    )


def panel_gene_membership(panels: DataFrame) -> DataFrame:
    """Per gene symbol: distinct panels (member files) listing it and rows."""
    return panels.where(F.col("Gene_Symbol").isNotNull()).groupBy("Gene_Symbol").agg(
        F.count_distinct("file_name").alias("n_panels"), F.count(F.lit(1)).alias("n_rows")
    )


# --- phenotype ontology ------------------------------------------------------------------------

def ontology_edges(ontology: DataFrame) -> DataFrame:
    """(child, parent) edges from the ``|``-joined parents column; empty items are not parents."""
    return (
        ontology.select(F.col("id").alias("child"), F.explode(split_multivalue("parents", "|")).alias("parent"))
        .where(F.col("parent") != F.lit(""))
    )


def phenotype_ancestor_closure(ontology: DataFrame) -> DataFrame:
    """Every ancestor of every term with the fewest edges to it."""
    return ancestor_closure(ontology_edges(ontology)).select(
        F.col("node").alias("hpo_id"), F.col("ancestor").alias("ancestor_id"), F.col("distance").cast("int")
    )


def phenotype_gene_counts(links: DataFrame) -> DataFrame:
    """Per term: distinct genes and diseases directly linked to it."""
    return links.groupBy("hpo_id").agg(
        F.count_distinct("ncbi_gene_id").alias("n_genes"), F.count_distinct("disease_id").alias("n_diseases")
    )


def phenotype_gene_propagation(closure: DataFrame, annotations: DataFrame, ontology: DataFrame) -> DataFrame:
    """Per ontology term: distinct genes annotated to it, and to it or any descendant."""
    ann = annotations.select(F.col("ncbi_gene_id").alias("gene"), F.col("hpo_id").alias("term")).where(
        F.col("gene").isNotNull() & F.col("term").isNotNull()
    ).distinct()
    up = ann.join(closure, ann["term"] == closure["hpo_id"]).select("gene", F.col("ancestor_id").alias("term"))
    total = ann.unionByName(up).groupBy("term").agg(F.count_distinct("gene").alias("n_total"))
    direct = ann.groupBy("term").agg(F.count_distinct("gene").alias("n_direct"))
    terms = ontology.select(F.col("id").alias("term")).where(F.col("term").isNotNull()).distinct()
    return terms.join(direct, "term", "left").join(total, "term", "left").select(
        F.col("term").alias("hpo_id"),
        F.coalesce("n_direct", F.lit(0)).cast("bigint").alias("n_direct"),
        F.coalesce("n_total", F.lit(0)).cast("bigint").alias("n_total"),
    )


# --- oligogenic gene graph -----------------------------------------------------------------------

def oligogenic_gene_components(combinations: DataFrame, genes_column: str = "Genes") -> DataFrame:
    """Connected components of genes reported together.

    Each combination links its distinct genes through its smallest gene (a star, not all pairs),
    which keeps the same components with one edge per gene.
    """
    rows = combinations.where(F.col(genes_column).isNotNull()).select(
        F.array_distinct(split_multivalue(genes_column, ";")).alias("g")
    )
    edges = rows.select(F.explode("g").alias("src"), F.array_min("g").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("gene"), F.col("label").alias("component"), "component_size")


# --- interval overlaps ---------------------------------------------------------------------------

def variant_chromatin_state(positions: DataFrame, segments: DataFrame) -> DataFrame:
    """For each distinct (chromosome, start) position, the state of every cell whose segment covers it."""
    pts = positions.select("chromosome", "start").distinct()
    segs = segments.select("chromosome", "start", "end", "cell", F.col("name").alias("state"))
    hits = points_in_intervals(pts, segs, payload=("cell", "state"))
    return hits.select("chromosome", "start", "cell", "state").distinct()


def clinical_variant_gene_overlap(clinical: DataFrame, genes: DataFrame) -> DataFrame:
    """Each distinct clinical position with every curated gene interval containing it."""
    pts = clinical.select("chromosome", "start").distinct()
    ivs = genes.select("chromosome", "start", "end", "entrez_gene_id", "symbol")
    hits = points_in_intervals(pts, ivs, payload=("entrez_gene_id", "symbol"))
    return hits.select("chromosome", "start", "entrez_gene_id", "symbol").distinct()


def chromatin_state_coverage(segments: DataFrame) -> DataFrame:
    """Per (cell, state): segments and covered bases (end - start + 1, 1-based closed)."""
    return segments.groupBy("cell", F.col("name").alias("state")).agg(
        F.count(F.lit(1)).alias("n_segments"), F.sum(F.col("end") - F.col("start") + 1).cast("bigint").alias("bases")
    )


# --- approximate summaries -----------------------------------------------------------------------

def approx_distinct_loci(variants: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per chromosome, HyperLogLog++ estimate of distinct (start, reference, alternate)."""
    return variants.groupBy("chromosome").agg(
        F.approx_count_distinct(F.struct("start", "reference", "alternate"), rsd).cast("double").alias("n_distinct_approx")
    )


def approx_score_quantiles(
    variants: DataFrame, column: str = "CADD_phred", quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per chromosome, approximate quantiles of a score (rank error about 1/accuracy)."""
    q = F.percentile_approx(column, list(quantiles), accuracy)
    names = [f"q{int(round(x * 100))}" for x in quantiles]
    return (
        variants.where(F.col(column).isNotNull())
        .groupBy("chromosome")
        .agg(q.alias("__q"))
        .select("chromosome", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
    )
