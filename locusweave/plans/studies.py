"""What a study asks of the loaded tables: contested claims, inheritance, gene names, transcripts, regions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusweave.functions.fields import split_multivalue
from locusweave.functions.locus import strip_chr_prefix
from locusweave.plans.analytics import BENIGN_TERMS, LOCUS, PATHOGENIC_TERMS
from locusweave.plans.common import read_back
from locusweave.sinks.writers import write_parallel
from locusweave.sources.delimited import qcol


def contested_disease_claims(annotated: DataFrame, min_af: float = 0.01) -> DataFrame:
    """Loci that a source calls disease-causing although something speaks against it; a row per reason.

    ``annotated`` has one row per locus, as ``locus_annotation_wide`` returns them. Reasons are ``benign``
    (clinical assertions also say so) and ``common`` (the population carries it at ``min_af`` or more).
    """
    def says(column: str, *terms: str) -> Column:
        return F.coalesce(F.arrays_overlap(column, F.array(*[F.lit(t) for t in terms])), F.lit(False))

    claimed = annotated.where(says("clin_sig", *PATHOGENIC_TERMS) | says("curated_class", "DM"))
    reasons = F.array_compact(F.array(
        F.when(says("clin_sig", *BENIGN_TERMS), "benign"), F.when(F.col("max_af") >= min_af, "common")
    ))
    return claimed.select(*LOCUS, F.explode(reasons).alias("reason"), "clin_sig", "curated_class", "max_af")


# Copies of a variant that child, mother and father have.
INHERITANCE = {"de_novo": (1, 0, 0), "homozygous": (2, 1, 1), "from_mother": (1, 1, 0), "from_father": (1, 0, 1)}


def family_inheritance_candidates(genotypes: DataFrame, records: DataFrame) -> DataFrame:
    """Per child and gene, the loci that fit a recessive or a newly arisen disease.

    ``genotypes`` has child, the locus, child_copies, mother_copies and father_copies, with one genotype
    per child and locus; rows may repeat. ``records`` names the genes at each locus (``;``-separated
    genename). ``compound`` needs a locus from the mother and another from the father in the same gene.
    """
    copies = [F.col(f"{who}_copies") for who in ("child", "mother", "father")]
    kind = F.coalesce(*[
        F.when((copies[0] == c) & (copies[1] == m) & (copies[2] == f), name) for name, (c, m, f) in INHERITANCE.items()
    ])
    fitting = genotypes.select("child", *LOCUS, kind.alias("kind")).where(F.col("kind").isNotNull())
    genes = F.explode(F.array_distinct(split_multivalue("genename", ";")))
    found = (
        fitting.join(records.select(*LOCUS, "genename"), LOCUS)
        .select("child", *LOCUS, "kind", genes.alias("gene"))
        .where(F.col("gene") != "")
        .distinct()
    )
    counts = found.groupBy("child", "gene").agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in INHERITANCE])
    both = (F.col("from_mother") > 0) & (F.col("from_father") > 0)
    loci = {
        "de_novo": F.col("de_novo"),
        "homozygous": F.col("homozygous"),
        "compound": F.when(both, F.col("from_mother") + F.col("from_father")).otherwise(0),
    }
    patterns = F.array(*[F.struct(F.lit(name).alias("pattern"), n.alias("n_loci")) for name, n in loci.items()])
    return counts.select("child", "gene", F.inline(patterns)).where(F.col("n_loci") > 0)


def gene_name_reconciliation(names: Mapping[str, tuple[DataFrame, Column]], genes: DataFrame) -> DataFrame:
    """Every gene name that the sources use, matched with the gene catalogue.

    ``names`` gives each source's rows and the array of names in a row. A symbol wins over an alias. Names
    are counted before they are matched, so the joins see each name of a source once.
    """
    used = None
    for source, (rows, listed) in names.items():
        part = rows.select(F.lit(source).alias("source"), F.explode(F.array_distinct(listed)).alias("name"))
        used = part if used is None else used.unionByName(part)
    counted = used.where(F.col("name") != "").groupBy("source", "name").agg(F.count(F.lit(1)).alias("n_rows"))

    def genes_by(name: Column, prefix: str) -> DataFrame:
        pairs = genes.select(name.alias("name"), "GeneID")
        return pairs.groupBy("name").agg(F.count_distinct("GeneID").alias(f"{prefix}_genes"), F.min("GeneID").alias(f"{prefix}_id"))

    matched = counted.join(genes_by(F.col("Symbol"), "symbol"), "name", "left").join(genes_by(F.explode("alias"), "alias"), "name", "left")
    n_genes = F.coalesce("symbol_genes", "alias_genes", F.lit(0))
    status = (
        F.when(n_genes == 0, "unknown").when(n_genes > 1, "ambiguous")
        .when(F.col("symbol_genes").isNotNull(), "current").otherwise("alias")
    )
    return matched.select(
        "source", "name", "n_rows", status.alias("status"), F.when(n_genes == 1, F.coalesce("symbol_id", "alias_id")).alias("GeneID")
    )


TRANSCRIPT_PREDICTIONS = (
    "SIFT_pred", "Polyphen2_HDIV_pred", "Polyphen2_HVAR_pred", "LRT_pred", "MutationTaster_pred",
    "MutationAssessor_pred", "PROVEAN_pred", "MetaSVM_pred", "MetaLR_pred", "Aloft_pred",
)
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def transcript_predictions(records: DataFrame) -> DataFrame:
    """One row per variant and transcript, with the predictions made for that transcript.

    A list with fewer items than there are transcripts has no positions: a single item holds for all of
    them, several are ignored. Equal rows appear once. Records are shuffled by locus while still packed;
    the rows unpacked from them are then compared where they are.
    """
    lists = {name: split_multivalue(name, ";") for name in ("SIFT_score", *TRANSCRIPT_PREDICTIONS)}
    packed = records.where(F.col("Ensembl_transcriptid").isNotNull()).select(
        *LOCUS, "genename", "Ensembl_transcriptid", "VEP_canonical", *lists
    )
    transcripts = split_multivalue("Ensembl_transcriptid", ";")
    unpacked = packed.repartition(*LOCUS).select("*", F.size(transcripts).alias("n"), F.posexplode(transcripts).alias("at", "transcript_id"))

    def own(items: Column) -> Column:
        item = F.when(F.size(items) >= F.col("n"), F.get(items, F.col("at"))).when(F.size(items) == 1, F.get(items, F.lit(0)))
        return F.when(~item.isin(".", ""), item)

    score = own(lists["SIFT_score"])
    return unpacked.select(
        *LOCUS, "genename", "transcript_id",
        F.coalesce(F.get(split_multivalue("VEP_canonical", ";"), F.col("at")) == "YES", F.lit(False)).alias("is_canonical"),
        F.when(score.rlike(PLAIN_DECIMAL), score.try_cast("double")).alias("SIFT_score"),
        *[own(lists[name]).alias(name) for name in TRANSCRIPT_PREDICTIONS],
    ).distinct()


# --- regions -------------------------------------------------------------------------------------

def gene_regions(locations: DataFrame, column: str = "Genome_Location") -> DataFrame:
    """Regions (chromosome, first, last; both ends included) from ``chromosome:start-end`` text.

    Other forms, NULL and a start above the end are left out.
    """
    def part(group: int) -> Column:
        return F.regexp_extract(qcol(column), r"^([^:]+):([0-9]+)-([0-9]+)$", group)

    return locations.select(
        strip_chr_prefix(part(1)).alias("chromosome"), part(2).try_cast("long").alias("first"), part(3).try_cast("long").alias("last")
    ).where("chromosome <> '' AND first <= last").distinct()


def rows_in_regions(table: DataFrame, regions: DataFrame, stretch: int = 5_000_000) -> DataFrame:
    """Rows of a positional table that share a position with any region, each once.

    A row covers start to end; without an end column its reference tells how far it reaches. Regions are
    listed by stretches of the chromosome, which the scan gets as a plain filter on chromosome and start:
    partitions and row groups outside them are not read. That list is bounded by the genome's length. Only
    the positions on the regions' chromosomes are read before, to find how far the longest row reaches.
    """
    end = F.col("row.end") if "end" in table.columns else F.col("row.start") + F.length("row.reference") - 1
    row_last = F.greatest(F.col("row.start"), end)
    chromosomes = [r["chromosome"] for r in regions.select("chromosome").distinct().collect()]
    near = table.alias("row").where(F.col("chromosome").isin(chromosomes))
    found = near.agg(F.max(row_last - F.col("start")).alias("reach"), F.max(row_last).alias("last")).head()
    if found["last"] is None:
        return near
    at = F.sequence(F.floor((F.col("first") - found["reach"]) / stretch), F.floor(F.least("last", F.lit(found["last"])) / stretch))
    pieces = regions.where(F.col("first") <= found["last"]).withColumn("stretch", F.explode(at))
    places = pieces.groupBy("chromosome").agg(F.array_sort(F.collect_set("stretch")).alias("stretches")).collect()
    if not places:
        return near.where(F.lit(False))

    def can_hold(chromosome: str, stretches: list[int]) -> Column:
        runs = []
        for s in stretches:
            if runs and runs[-1][1] == s:
                runs[-1][1] = s + 1
            else:
                runs.append([s, s + 1])
        starts = [(F.col("start") >= first * stretch) & (F.col("start") < after * stretch) for first, after in runs]
        return (F.col("chromosome") == chromosome) & reduce(or_, starts)

    rows = near.where(reduce(or_, [can_hold(*place) for place in places]))
    shared = (
        (F.col("row.chromosome") == F.col("region.chromosome"))
        & (F.floor(F.col("row.start") / stretch) == F.col("region.stretch"))
        & (F.col("row.start") <= F.col("region.last"))
        & (row_last >= F.col("region.first"))
    )
    return rows.join(pieces.alias("region"), shared, "left_semi")


def study_region_extract(spark: SparkSession, regions: DataFrame, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Cut every table down to the regions: its rows, with all columns, go to ``out/<name>``.

    Returns the loci of all selected rows with their source.
    """
    loci = None
    for name, table in tables.items():
        path = write_parallel(rows_in_regions(table, regions), f"{out.rstrip('/')}/{name}")
        part = read_back(spark, path).select(F.lit(name).alias("source"), *LOCUS)
        loci = part if loci is None else loci.unionByName(part)
    return loci
