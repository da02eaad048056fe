"""Variant and position-score releases: read, conform to the locus contract, write.

Every load is one scan and one projection; none shuffles except where a single output file or one
file per refreshed chromosome is required.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusweave.functions.fields import decoded_file_name, split_multivalue
from locusweave.functions.locus import is_primary_chromosome, parse_variant_id, strip_chr_prefix
from locusweave.operators.columns import rebuild, sanitize_columns, strip_version
from locusweave.operators.locus import allele_col, locus_exprs, position_col
from locusweave.plans.common import first_present, ordered, read_back, read_back_partitioned
from locusweave.sinks.writers import refresh_partitions, write_parallel, write_single_file
from locusweave.sources.delimited import header_names, qcol, read_delimited, read_partitioned, union_shards
from locusweave.sources.dialect import CSV, TSV, Dialect

CHR_CANDIDATES = ("#Chr", "Chr", "#chr", "chr", "#Chromosome", "Chromosome")


# --- clinical assertions -------------------------------------------------------------------------

def clinvar_load(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Clinical assertions, split per allele, to one conformed Parquet file.

    Keeps rows whose chromosome (one leading ``chr`` removed) is 1-22, X or Y; repeated rows and IDs
    are kept. Significance terms become a list (split on ``|``, no trimming).
    """
    df = read_delimited(
        spark, path, TSV.but(null=""), types={"start": "bigint", "ClinVar_Variation_ID": "bigint"}
    )
    chrom = strip_chr_prefix(qcol("chromosome"))
    loaded = df.where(is_primary_chromosome(chrom)).select(
        chrom.alias("chromosome"),
        F.col("start"),
        allele_col("reference").alias("reference"),
        allele_col("alternate").alias("alternate"),
        F.col("ClinVar_Variation_ID").alias("VariationID"),
        split_multivalue("CLINVAR_CLNSIG", "|").alias("clin_sig"),
        F.col("CLINVAR_CLNDN").alias("conditions"),
        F.col("CLINVAR_GENEINFO").alias("geneinfo"),
    )
    write_single_file(loaded, out)
    return read_back(spark, out)


# --- population frequency tables (annotation-tool layout) ----------------------------------------

def _frequency_table(spark: SparkSession, paths, null: str) -> DataFrame:
    """Chr, Start, End, Ref, Alt and further columns: numbers as double, anything else as its text.

    Frequency columns (``AF`` in the name) are doubles by rule; the types of others are looked up in
    the data, which takes a pass over the input.
    """
    names = header_names(spark, paths, TSV.but(null=null))
    chrom = first_present(names, CHR_CANDIDATES, "chromosome")
    types = {chrom: "string", "Start": "bigint", "End": "bigint", "Ref": "string", "Alt": "string"}
    types |= {name: "double" for name in names if re.search(r"AF(_|$)", name)}
    if set(names) - set(types):
        found = read_delimited(spark, paths, TSV.but(null=null), types=types, infer=True).schema
        types |= {f.name: "double" for f in found if f.name not in types and isinstance(f.dataType, T.NumericType)}
    return read_delimited(spark, paths, TSV.but(null=null), types=types, columns=names), chrom


def gnomad_load(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Population frequencies with the locus columns; every contig kept, ``Ref``/``Alt`` kept too."""
    df, chrom = _frequency_table(spark, path, ".")
    loaded = rebuild(
        df,
        replace=locus_exprs(chrom=chrom, start="Start", end="End"),
        append=[("reference", allele_col("Ref")), ("alternate", allele_col("Alt"))],
    )
    write_parallel(loaded, out)
    return read_back(spark, out)


def primary_frequency_load(spark: SparkSession, path: str, out: str, null: str = "") -> DataFrame:
    """A cohort frequency (or classification) release to one file: primary chromosomes only,
    source allele columns dropped, locus columns appended."""
    df, chrom = _frequency_table(spark, path, null)
    loaded = rebuild(
        df,
        replace=locus_exprs(chrom=chrom, start="Start", end="End"),
        drop=("Ref", "Alt"),
        append=[("reference", allele_col("Ref")), ("alternate", allele_col("Alt"))],
    )
    loaded = loaded.where(is_primary_chromosome("chromosome"))
    write_single_file(loaded, out)
    return read_back(spark, out)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """Print the schema and return the first ``n`` rows (in ``order_by`` order when given)."""
    df.printSchema()
    if order_by:
        df = df.orderBy(*[qcol(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def classification_load(spark: SparkSession, path: str, out: str, n_preview: int = 20) -> DataFrame:
    """An automated classification release: as ``primary_frequency_load`` (the prefix is stripped
    before filtering), then the written table is read back and previewed."""
    written = primary_frequency_load(spark, path, out, null="")
    preview(written, n_preview).show(n_preview, truncate=False)
    return written


def genome_frequency_refresh(
    spark: SparkSession, files: Sequence[str], table: str, chromosomes: Sequence[str] | None = None
) -> DataFrame:
    """Load gzipped per-chromosome files into a chromosome-partitioned table.

    Only the loaded chromosomes' partitions are replaced, one file each; other partitions survive.
    Rows per chromosome are counted after writing. With ``chromosomes`` only those are loaded and
    returned; without it every chromosome in the files is loaded and the whole table is returned.
    """
    df, chrom = _frequency_table(spark, list(files), ".")
    loaded = rebuild(
        df, replace=locus_exprs(chrom=chrom, start="Start", end="End", ref="Ref", alt="Alt")
    )
    if chromosomes:
        loaded = loaded.where(F.col("chromosome").isin(*chromosomes))
    refresh_partitions(loaded, table)
    written = read_partitioned(spark, table, chromosomes=chromosomes, schema=loaded.schema)
    for chromosome, rows in written.groupBy("chromosome").count().orderBy("chromosome").collect():
        print(chromosome, rows)
    return ordered(written, loaded.columns)


# --- somatic, score and language-model releases --------------------------------------------------

def cosmic_noncoding_load(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Somatic non-coding mutations: locus columns appended beside the kept source columns."""
    types = {"CHROMOSOME": "string", "GENOME_START": "bigint", "GENOME_STOP": "bigint",
             "GENOMIC_WT_ALLELE": "string", "GENOMIC_MUT_ALLELE": "string"}
    df = read_delimited(spark, path, TSV.but(null=""), types=types, infer=True)
    loaded = rebuild(
        df,
        replace={"CHROMOSOME": ("chromosome", strip_chr_prefix("CHROMOSOME"))},
        append=[
            ("start", position_col("GENOME_START")),
            ("end", position_col("GENOME_STOP")),
            ("reference", allele_col("GENOMIC_WT_ALLELE")),
            ("alternate", allele_col("GENOMIC_MUT_ALLELE")),
        ],
    )
    write_single_file(loaded, out)
    return read_back(spark, out)


def renamed_score_load(
    spark: SparkSession,
    path: str,
    out: str,
    dialect: Dialect,
    locus: Mapping[str, str],
    score: str,
    score_type: str = "double",
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """A per-variant score release whose locus columns only need renaming and typing.

    ``locus`` maps ``chromosome``/``start``/``reference``/``alternate`` to source names; the
    chromosome loses one leading ``chr``, the start becomes long and the score ``score_type``.
    """
    df = read_delimited(spark, path, dialect, types={locus["start"]: "bigint", score: score_type})
    replace = locus_exprs(chrom=locus["chromosome"], start=locus["start"], ref=locus["reference"], alt=locus["alternate"])
    for src, dst in (renames or {}).items():
        replace[src] = (dst, qcol(src))
    loaded = rebuild(df, replace=replace)
    write_single_file(loaded, out)
    return read_back(spark, out)


def primateai_load(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Comma-separated per-variant pathogenicity scores, '.' for null, double score."""
    return renamed_score_load(
        spark, path, out, CSV.but(null="."),
        {"chromosome": "chr", "start": "pos", "reference": "non_flipped_ref", "alternate": "non_flipped_alt"},
        "score_PAI3D", "double", renames={"gene_name": "ensembl_transcript_ID"},
    )


def promoterai_load(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Promoter-effect scores, '.' for null, 32-bit float score."""
    return renamed_score_load(
        spark, path, out, TSV.but(null="."),
        {"chromosome": "chrom", "start": "pos", "reference": "ref", "alternate": "alt"},
        "promoterAI", "float",
    )


def curated_variant_load(spark: SparkSession, path: str, out: str, version: str) -> DataFrame:
    """A versioned curated-mutation release: locus columns replace the originals and the
    ``<version>_`` prefix leaves the names (colliding names are an error)."""
    df = strip_version(read_delimited(spark, path, TSV.but(null=".")), version)
    chrom = first_present(df.columns, CHR_CANDIDATES, "chromosome")
    replace = locus_exprs(chrom=chrom, start="Start", end="End", ref="Ref", alt="Alt")
    casts = {"rankscore": "float", "variant_end": "bigint", "svlen": "bigint"}
    for c, t in casts.items():
        if c in df.columns:
            replace[c] = (c, qcol(c).try_cast(t))
    loaded = rebuild(df, replace=replace)
    write_parallel(loaded, out)
    return read_back(spark, out)


# --- headerless score tracks ---------------------------------------------------------------------

def headerless_score_load(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    types: Mapping[str, str],
    null: str = ".",
    comment: str | None = None,
) -> DataFrame:
    """Read a headerless release named by position and conform its locus columns."""
    df = read_delimited(spark, path, TSV.but(header=False, names=tuple(names), null=null, comment=comment), types=types)
    replace = {}
    if "chromosome" in df.columns:
        replace["chromosome"] = ("chromosome", strip_chr_prefix("chromosome"))
    return rebuild(df, replace=replace)


def splice_score_load(
    spark: SparkSession, path: str, table: str, chromosomes: Sequence[str] | None = None
) -> DataFrame:
    """Headerless splice scores into a chromosome-partitioned table, replacing only the loaded
    chromosomes (default: all present)."""
    names = ("chromosome", "start", "end", "reference", "alternate", "CADD_splice")
    df = headerless_score_load(spark, path, names, {"start": "bigint", "end": "bigint", "CADD_splice": "double"})
    if chromosomes:
        df = df.where(F.col("chromosome").isin(*chromosomes))
    refresh_partitions(df, table, one_file=False)
    return ordered(read_partitioned(spark, table, chromosomes=chromosomes, schema=df.schema), names)


def language_model_score_load(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Headerless language-model variant scores to one file; nothing filtered."""
    names = ("chromosome", "start", "end", "reference", "alternate", "MutFormer_score")
    df = headerless_score_load(spark, path, names, {"start": "bigint", "end": "bigint", "MutFormer_score": "double"})
    write_single_file(df, out)
    return read_back(spark, out)


def regulatory_score_load(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Gzipped, commented, headerless position scores: chromosome, start, probability."""
    df = headerless_score_load(
        spark, path, ("chromosome", "start", "probability"), {"start": "bigint", "probability": "double"},
        null="", comment="#",
    )
    write_single_file(df, out)
    return read_back(spark, out)


MISSENSE_NAMES = (
    "chromosome", "start", "reference", "alternate", "genome", "uniprot_id",
    "transcript_id", "protein_variant", "am_pathogenicity", "am_class",
)


def missense_score_load(spark: SparkSession, path: str, out: str, isoform: bool = False) -> DataFrame:
    """Genome-wide (or isoform-level, without ``uniprot_id``) missense scores: ``#`` lines skipped,
    ten (nine) positional columns, one output file."""
    names = tuple(n for n in MISSENSE_NAMES if not (isoform and n == "uniprot_id"))
    df = headerless_score_load(
        spark, path, names, {"start": "bigint", "am_pathogenicity": "double"}, null="", comment="#"
    )
    write_single_file(df, out)
    return read_back(spark, out)


# --- multi-file releases -------------------------------------------------------------------------

def lof_shards_load(spark: SparkSession, shards, table: str) -> DataFrame:
    """Stack gzipped loss-of-function shards by position under one header (each shard's own header
    line is skipped, repeated lines kept), parse ``vcf_id`` into locus columns and refresh the
    chromosome partitions. The written table is counted."""
    df = union_shards(spark, shards, TSV.but(null="."))
    parsed = parse_variant_id(qcol("vcf_id"))
    loaded = rebuild(
        df,
        replace={"SYMBOL": ("symbol", qcol("SYMBOL"))},
        append=[(k, v) for k, v in parsed.items()],
    )
    refresh_partitions(loaded, table, one_file=False)
    written = read_back_partitioned(spark, table, loaded.columns, loaded.schema)
    print(f"rows in {table}: {written.count()}")
    return written


def assay_score_load(spark: SparkSession, files, out: str) -> DataFrame:
    """Per-gene functional-assay CSV files as one table.

    Adds ``source_file`` (the row's file) and ``gene_name`` (from ``variants_<gene>.csv``, ``""``
    otherwise), conforms the locus, keeps primary chromosomes and rewrites names with ``each``.
    ``NA`` is NaN in numeric columns and stays literal in text columns.
    """
    df = read_delimited(
        spark, files, CSV.but(null="", nan="NA"),
        types={"Position": "bigint", "Functional score": "double"}, lineage="source_file",
    )
    loaded = rebuild(
        df,
        drop=("Chrom", "Position", "Ref", "Alt"),
        append=[
            ("gene_name", F.regexp_extract(decoded_file_name("source_file"), r"variants_(.*)\.csv$", 1)),
            ("chromosome", strip_chr_prefix("Chrom")),
            ("start", position_col("Position")),
            ("reference", allele_col("Ref")),
            ("alternate", allele_col("Alt")),
        ],
    )
    loaded = sanitize_columns(loaded.where(is_primary_chromosome("chromosome")), "each")
    write_single_file(loaded, out)
    return read_back(spark, out)
