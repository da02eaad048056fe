"""Evidence from several loaded tables brought together: per locus, per gene, per disease and per release."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusweave.functions.votes import VERDICT_CODE_DAMAGE, VERDICT_CODE_TOLERATED
from locusweave.operators.consensus import CONSENSUS_COLUMN, filter_canonical, verdict_codes, voting_predictors
from locusweave.plans.analytics import LOCUS, latest_submissions, validity_rank
from locusweave.plans.classifier import clinical_labels
from locusweave.session import stored

ASSERTION = ["VariationID", *LOCUS]


def _number(value: str) -> Column:
    """The value without NaN, which would otherwise count as the largest number."""
    return F.when(~F.isnan(value), F.col(value))


# --- loci ----------------------------------------------------------------------------------------

def locus_annotation_wide(clinical: DataFrame, consensus: DataFrame, population: DataFrame, curated: DataFrame) -> DataFrame:
    """One row per locus of any source, with everything the sources say about it.

    The sources are stacked and aggregated once. The lists hold distinct values in code point order
    and are NULL when the locus has none.
    """
    said = {
        "clin_sig": (clinical, F.explode_outer("clin_sig")),
        "damage_consensus": (consensus, F.col(CONSENSUS_COLUMN)),
        "max_af": (population, _number("gnomad41_genome_AF")),
        "curated_class": (curated, F.col("variant_class")),
    }
    stacked = None
    for name, (table, value) in said.items():
        rows = table.select(*LOCUS, value.alias(name))
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)

    def values(name):
        return F.array_sort(F.collect_set(name)).alias(name)

    found = stacked.groupBy(*LOCUS).agg(
        values("clin_sig"), values("damage_consensus"), F.max("max_af").alias("max_af"), values("curated_class")
    )
    lists = {c: F.when(F.size(c) > 0, F.col(c)) for c in ("clin_sig", "damage_consensus", "curated_class")}
    return found.withColumns(lists)


def _shared_beginning(a: Column, b: Column) -> Column:
    """How many characters two texts share from their start."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y))
    first_difference = F.array_position(same, False)
    return F.when(first_difference == 0, F.length(a)).otherwise(first_difference - 1).cast("int")


def minimal_variants(variants: DataFrame, insertions_name_base_before: bool = False) -> DataFrame:
    """``variants`` with min_start, min_reference and min_alternate: the same change in its shortest form.

    '-' is read and written for an empty allele. The ending that both alleles share is removed first,
    then the beginning. With ``insertions_name_base_before``, the start of a row whose reference is
    '-' is the base before the inserted ones.
    """
    out = variants.withColumns({
        "min_start": F.col("start") + (F.when(F.col("reference") == "-", 1).otherwise(0) if insertions_name_base_before else 0),
        "min_reference": F.when(F.col("reference") == "-", "").otherwise(F.col("reference")),
        "min_alternate": F.when(F.col("alternate") == "-", "").otherwise(F.col("alternate")),
    })
    alleles = ("min_reference", "min_alternate")
    ending = _shared_beginning(*[F.reverse(c) for c in alleles])
    out = out.withColumn("shared bases", ending)
    out = out.withColumns({c: F.substring(c, F.lit(1), F.length(c) - F.col("shared bases")) for c in alleles})
    out = out.withColumn("shared bases", _shared_beginning(*[F.col(c) for c in alleles]))
    rest = {c: F.substring(c, F.col("shared bases") + 1, F.length(c)) for c in alleles}
    return out.withColumns({
        "min_start": F.col("min_start") + F.col("shared bases"),
        **{c: F.when(text == "", "-").otherwise(text) for c, text in rest.items()},
    }).drop("shared bases")


def clinical_frequency_harmonised(clinical: DataFrame, population: DataFrame) -> DataFrame:
    """Each distinct clinical variant with its largest population frequency, matched by minimal form.

    A variant whose alleles are equal changes nothing and gets no frequency.
    """
    form = ["chromosome", "min_start", "min_reference", "min_alternate"]
    variants = minimal_variants(clinical.select(*ASSERTION).distinct())
    seen = population.select(*LOCUS, _number("gnomad41_genome_AF").alias("af")).where(F.col("af").isNotNull())
    frequency = (
        minimal_variants(seen, insertions_name_base_before=True)
        .where(F.col("min_reference") != F.col("min_alternate"))
        .groupBy(*form)
        .agg(F.max("af").alias("max_af"))
    )
    return variants.join(frequency, form, "left").select(*ASSERTION, *form[1:], "max_af")


def clinical_release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Assertions that a clinical release added, removed or reclassified.

    Both releases are stacked and aggregated once by assertion. Terms are compared as sets; NULL
    differs from any list. If one release gives an assertion several lists, the smallest stands for it.
    """
    releases = old.select(*ASSERTION, "clin_sig", F.lit(False).alias("is_new")).unionByName(
        new.select(*ASSERTION, "clin_sig", F.lit(True).alias("is_new"))
    )
    both = releases.groupBy(*ASSERTION).agg(
        F.min("is_new").alias("only_new"),
        F.max("is_new").alias("in_new"),
        F.min(F.when(~F.col("is_new"), F.col("clin_sig"))).alias("old_sig"),
        F.min(F.when(F.col("is_new"), F.col("clin_sig"))).alias("new_sig"),
    )
    terms = [F.array_sort(F.array_distinct(c)) for c in ("old_sig", "new_sig")]
    change = (
        F.when(F.col("only_new"), "added")
        .when(~F.col("in_new"), "removed")
        .when(~terms[0].eqNullSafe(terms[1]), "reclassified")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(*ASSERTION, "change", "old_sig", "new_sig")


# --- predictors ----------------------------------------------------------------------------------

def predictor_clinical_performance(clinical: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per voting predictor, its calls at loci with an undisputed clinical classification.

    A predictor calls a locus damaging if any canonical record there says so, else harmless if any
    says that. Records are reduced to one row per locus before the join.
    """
    records = filter_canonical(predictions)
    staged, codes = verdict_codes(records, voting_predictors(records.columns))
    calls = staged.groupBy(*LOCUS).agg(*[F.max(code).alias(code) for _, code in codes])
    judged = calls.join(clinical_labels(clinical), LOCUS)
    pathogenic = F.col("label") == 1

    def count(which: Column) -> Column:
        return F.count(F.when(which, 1))

    def outcomes(code: str) -> list[Column]:
        damaging, harmless = F.col(code) == VERDICT_CODE_DAMAGE, F.col(code) == VERDICT_CODE_TOLERATED
        return [
            count(pathogenic & damaging).alias("tp"),
            count(pathogenic & harmless).alias("fn"),
            count(~pathogenic & damaging).alias("fp"),
            count(~pathogenic & harmless).alias("tn"),
            count(~damaging & ~harmless).alias("no_call"),
        ]

    totals = judged.agg(*[F.struct(*outcomes(code)).alias(code) for _, code in codes])
    rows = F.array(*[F.struct(F.lit(name).alias("predictor"), F.col(code).alias("n")) for name, code in codes])
    return totals.select(F.inline(rows)).select(
        "predictor", "n.*",
        F.try_divide("n.tp", F.col("n.tp") + F.col("n.fn")).alias("sensitivity"),
        F.try_divide("n.tn", F.col("n.tn") + F.col("n.fp")).alias("specificity"),
    )


# --- chromatin states ----------------------------------------------------------------------------

def covered_bases(segments: DataFrame, by: list[str], stretch: int = 1_000_000) -> DataFrame:
    """Distinct bases inside the segments (1-based, closed) of each group.

    Segments are cut where stretches of the chromosome end, so that overlaps are resolved within a
    stretch and no task has to hold a whole chromosome.
    """
    valid = segments.where(F.col("start") <= F.col("end"))
    cut = valid.withColumn(
        "stretch", F.explode(F.sequence(F.floor(F.col("start") / stretch), F.floor(F.col("end") / stretch)))
    )
    place = [*by, "chromosome", "stretch"]
    first = F.greatest(F.col("start").cast("long"), F.col("stretch") * stretch)
    last = F.least(F.col("end").cast("long"), (F.col("stretch") + 1) * stretch - 1)
    pieces = cut.select(*place, first.alias("first"), last.alias("last")).groupBy(*place, "first").agg(F.max("last").alias("last"))
    before = Window.partitionBy(*place).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("last") - F.greatest(F.col("first") - 1, F.max("last").over(before))
    return pieces.select(*by, F.greatest(fresh, F.lit(0)).alias("bases")).groupBy(*by).agg(F.sum("bases").alias("covered_bases"))


def chromatin_state_variant_density(state_of_positions: DataFrame, segments: DataFrame) -> DataFrame:
    """Per (cell, state), predictor positions against covered bases.

    ``state_of_positions`` has one row per distinct (chromosome, start, cell, state).
    """
    pair = ["cell", "state"]
    tracks = segments.withColumnRenamed("name", "state")
    parts = [
        tracks.select(*pair).distinct(),
        state_of_positions.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_positions")),
        covered_bases(tracks, pair),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    counts = stacked.groupBy(*pair).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_positions", "covered_bases")]
    )
    return counts.withColumn("positions_per_kb", F.try_divide(F.lit(1000) * F.col("n_positions"), F.col("covered_bases")))


# --- genes and diseases --------------------------------------------------------------------------

def gene_evidence_dossier(
    genes: DataFrame,
    submissions: DataFrame,
    clinical_by_gene: DataFrame,
    damage_by_gene: DataFrame,
    curated: DataFrame,
    panels_by_gene: DataFrame,
    gene_phenotypes: DataFrame,
    cancer_genes: DataFrame,
) -> DataFrame:
    """Every gene of the catalogue with what the other sources say about it.

    Each source is reduced to one row per gene first, so no gene is repeated. Genes that share a
    symbol share the evidence given by symbol.
    """
    title = F.col("classification_title")
    strongest = F.min(F.struct(validity_rank(title).alias("rank"), title.alias("title")))["title"]
    by_symbol = [
        latest_submissions(submissions, keep=["gene_symbol"]).groupBy(F.col("gene_symbol").alias("Symbol"))
        .agg(strongest.alias("strongest_validity")),
        clinical_by_gene.select(F.col("gene").alias("Symbol"), "n_pathogenic"),
        damage_by_gene.select(F.col("gene").alias("Symbol"), "n_majority"),
        curated.groupBy(F.col("symbol").alias("Symbol")).agg(F.count(F.lit(1)).alias("n_curated")),
        panels_by_gene.select(F.col("Gene_Symbol").alias("Symbol"), "n_panels"),
    ]
    by_id = [
        gene_phenotypes.groupBy(F.col("ncbi_gene_id").try_cast("bigint").alias("GeneID"))
        .agg(F.count_distinct("hpo_id").alias("n_phenotypes")),
        cancer_genes.groupBy(F.col("Entrez_GeneId").try_cast("bigint").alias("GeneID"))
        .agg(F.min(F.col("Tier").try_cast("int")).alias("cancer_tier")),
    ]
    out = genes.select("GeneID", "Symbol")
    for evidence in by_symbol:
        out = out.join(evidence, "Symbol", "left")
    for evidence in by_id:
        out = out.join(evidence, "GeneID", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_pathogenic", "n_majority", "n_curated", "n_panels", "n_phenotypes")}
    return out.withColumns(counts).select(
        "GeneID", "Symbol", "strongest_validity", "n_pathogenic", "n_majority", "n_curated", "n_panels", "n_phenotypes", "cancer_tier"
    )


def _scores_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores of a block of diseases with a block of genes: per disease the best ``k`` and any about as good."""

    def score(terms: pa.Table, genes: pa.Table) -> pa.Table:
        def items(name: str) -> tuple[np.ndarray, pa.Array]:
            lists = terms[name].combine_chunks()
            return pc.list_parent_indices(lists).to_numpy(zero_copy_only=False), lists.flatten()

        def numbered(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
            coded = values.dictionary_encode(null_encoding="encode")
            return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary

        covered, known = numbered(genes["ancestor_id"].combine_chunks())
        gene, gene_ids = numbered(genes["gene_id"].combine_chunks())
        order = np.argsort(gene, kind="stable")
        covered, worth = covered[order], genes["worth"].to_numpy()[order]
        bounds = np.searchsorted(gene[order], np.arange(len(gene_ids) + 1))
        term, above = items("above")
        at = pc.fill_null(pc.index_in(above, value_set=known), -1).to_numpy(zero_copy_only=False)
        term, at = term[at >= 0], at[at >= 0]
        with_match, first = np.unique(term, return_index=True)
        listed, owners = items("diseases")
        disease, disease_ids = numbered(owners)
        scores = np.zeros((len(disease_ids), len(gene_ids)))
        if len(at):
            for g, (begin, end) in enumerate(zip(bounds, bounds[1:])):
                value, match = np.zeros(len(known)), np.zeros(len(terms))
                value[covered[begin:end]] = worth[begin:end]
                match[with_match] = np.maximum.reduceat(value[at], first)
                scores[:, g] = np.bincount(disease, match[listed], len(disease_ids))
            scores /= np.bincount(disease, minlength=len(disease_ids))[:, None]
        good = scores > 0
        if len(gene_ids) > k:  # the margin keeps all that are equal after rounding
            good &= scores >= np.partition(scores, -k, axis=1)[:, -k, None] - 2e-6
        d, g = np.nonzero(good)
        return pa.table({"database_id": disease_ids.take(pa.array(d)), "gene_id": gene_ids.take(pa.array(g)), "score": scores[d, g]})

    return score


def disease_gene_ranking(
    annotations: DataFrame, gene_phenotypes: DataFrame, closure: DataFrame, k: int = 10, genes_at_once: int = 200, terms_at_once: int = 100_000
) -> DataFrame:
    """Per disease, the ``k`` genes whose phenotypes are most like its own.

    A term is worth ln(genes with any term / genes with the term or a descendant). A disease's term
    matches a gene by the most valuable term above both; the score is the mean over the disease's
    terms. Terms that all genes have are worth nothing and are left out before.

    Nearly every disease has something in common with every gene. So each task scores blocks of about
    ``genes_at_once`` genes with diseases of about ``terms_at_once`` terms, and only the best of a block
    leave it.
    """
    def pairs(table, owner, name):
        known = (F.col(name) != "") & (F.col("term") != "")
        return table.select(F.col(owner).alias(name), F.col("hpo_id").alias("term")).where(known).distinct()

    def with_ancestors(terms):
        above = terms.join(closure.select(F.col("hpo_id").alias("term"), "ancestor_id"), "term")
        own = terms.withColumn("ancestor_id", F.col("term"))
        return own.unionByName(above)

    def block(column, n):
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every_block(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    links = gene_phenotypes.withColumn("gene", F.col("ncbi_gene_id").cast("string"))
    gene_terms = pairs(links, "gene", "gene_id").withColumn("gene_id", F.col("gene_id").try_cast("bigint"))
    covered = stored(with_ancestors(gene_terms).select("gene_id", "ancestor_id").distinct(), "genes-by-term")
    affirmed = annotations.where(~F.col("qualifier").eqNullSafe("NOT"))
    disease_terms = stored(pairs(affirmed, "database_id", "database_id"), "disease-terms")
    n_genes = covered.agg(F.count_distinct("gene_id")).head()[0]
    gene_blocks, disease_blocks = n_genes // genes_at_once + 1, disease_terms.count() // terms_at_once + 1

    worth = (
        covered.groupBy("ancestor_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") < n_genes)
        .select("ancestor_id", F.log(F.lit(n_genes) / F.col("n")).alias("worth"))
    )
    genes = covered.join(worth, "ancestor_id").select(
        "gene_id", "ancestor_id", "worth", block("gene_id", gene_blocks).alias("gene_block"), every_block(disease_blocks).alias("disease_block")
    )
    above = with_ancestors(disease_terms.select("term").distinct()).groupBy("term").agg(F.collect_set("ancestor_id").alias("above"))
    owners = disease_terms.groupBy("term", block("database_id", disease_blocks).alias("disease_block")).agg(F.collect_list("database_id").alias("diseases"))
    terms = owners.join(above, "term").select("above", "diseases", "disease_block", every_block(gene_blocks).alias("gene_block"))

    blocks = ["disease_block", "gene_block"]
    scores = (
        terms.groupBy(*blocks).cogroup(genes.groupBy(*blocks))
        .applyInArrow(_scores_of_block(k), "database_id string, gene_id long, score double")
        .withColumn("score", F.round("score", 6))
        .where(F.col("score") > 0)
    )
    best = Window.partitionBy("database_id").orderBy(F.col("score").desc(), "gene_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("database_id", "rank", "gene_id", "score")
