"""Release bundles: one archive or folder that yields several tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusweave.operators.columns import rebuild, sanitize_columns
from locusweave.operators.locus import allele_col, chromosome_col, position_col
from locusweave.plans.common import read_back
from locusweave.sinks.writers import BundleItem, write_bundle, write_single_file
from locusweave.sources.delimited import read_delimited
from locusweave.sources.dialect import TSV
from locusweave.sources.files import list_files, parse_member_lines, read_archive_lines

# --- phenotype ontology release (tar) -------------------------------------------------------------

# Plain-copy members of the phenotype release and their null tokens, with the table each becomes.
PHENOTYPE_COPIES = {
    "hp.tsv": ("HPO_ontology", ""),
    "genes_to_disease.txt": ("HPO_genes_to_disease", ""),
    "phenotype_to_genes.txt": ("HPO_phenotype_to_genes", ""),
    "genes_to_phenotype.txt": ("HPO_genes_to_phenotype", "-"),
}
ANNOTATION_MEMBER = "phenotype.hpoa"
ANNOTATION_TABLE = "HPO_phenotype.hpoa"


def preamble_member_table(lines: DataFrame, member: str, comment: str = "#", sep: str = "\t") -> DataFrame:
    """A member with a comment preamble and repeated headers, from archive lines.

    Comment lines are dropped, the first other line is the header, every line equal to it is
    dropped, and the rest are split on ``sep`` keeping empty fields as ``""`` (no quoting, no null
    token). The header is found by an aggregation; only that one line reaches the driver.
    """
    body = lines.where((F.col("member") == member) & ~F.col("line").startswith(comment))
    first = body.agg(F.min_by("line", "line_no").alias("header")).head()
    if first is None or first["header"] is None:
        raise ValueError(f"{member}: no header line after the preamble")
    header = first["header"]
    parts = F.split(F.col("line"), sep, -1)
    return body.where(F.col("line") != F.lit(header)).select(
        *[F.get(parts, i).alias(n) for i, n in enumerate(header.split(sep))]
    )


def phenotype_bundle(spark: SparkSession, archive: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Convert the phenotype-ontology archive into five single-file tables under ``root``.

    The annotation table must not already exist (the write fails if it does); the four other members
    are plain copies with a header. Returns (status, annotation table).
    """
    lines = read_archive_lines(spark, archive).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        items = [
            BundleItem(
                ANNOTATION_TABLE,
                lambda target: preamble_member_table(lines, ANNOTATION_MEMBER).repartition(1).write.mode("errorifexists").parquet(target),
            )
        ]
        for member, (name, null) in PHENOTYPE_COPIES.items():
            items.append(
                BundleItem(
                    name,
                    lambda target, m=member, n=null: write_single_file(
                        parse_member_lines(lines.where(F.col("member") == m), TSV.but(null=n)), target
                    ),
                )
            )
        status = write_bundle(spark, items, root, on_error="stop")
    finally:
        lines.unpersist()
    return status, read_back(spark, f"{root.rstrip('/')}/{ANNOTATION_TABLE}")


# --- oligogenic release (folder of seven TSV files) -----------------------------------------------

# Locus renames per oligogenic table (after the 'each' name rule).
OLIGO_LOCUS = {
    "smallvariant": {"Chromosome": "chromosome", "Genomic_Position_Hg38": "start", "Ref_Allele": "reference", "Alt_Allele": "alternate"},
    "cnv": {"Chromosome": "chromosome", "Genomic_Position_Hg38": "start"},
    "gene": {"Chromosome": "chromosome"},
}


def oligogenic_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One oligogenic file ('N.A.' is null): names with ``each``, locus columns where present."""
    df = sanitize_columns(read_delimited(spark, path, TSV.but(null="N.A.")), "each")
    exprs = {"chromosome": chromosome_col, "start": position_col, "reference": allele_col, "alternate": allele_col}
    replace = {src: (dst, exprs[dst](src)) for src, dst in OLIGO_LOCUS.get(table, {}).items() if src in df.columns}
    return rebuild(df, replace=replace)


def oligogenic_bundle(spark: SparkSession, folder: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Convert every ``*.tsv`` file of the release into a single-file table named by its lower-cased
    stem, stopping at the first failing file. Returns (status, small-variant table)."""
    paths = sorted(r["path"] for r in list_files(spark, folder, "*.tsv").select("path").collect())
    items = []
    for p in paths:
        stem = p.rsplit("/", 1)[-1].rsplit(".", 1)[0].lower()
        items.append(BundleItem(stem, lambda target, p=p, s=stem: write_single_file(oligogenic_table(spark, p, s), target)))
    status = write_bundle(spark, items, root, on_error="stop")
    return status, read_back(spark, f"{root.rstrip('/')}/smallvariant")
