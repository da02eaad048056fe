"""Gene, protein and phenotype catalogues."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusweave.functions.fields import parse_gene_key, parse_tagged_lists, split_multivalue
from locusweave.operators.columns import (
    backfill_by_key,
    filter_taxon,
    flatten_newlines,
    nullify_token,
    project_columns,
    rebuild,
    sanitize_columns,
)
from locusweave.operators.locus import chromosome_col, position_col
from locusweave.plans.common import first_present, read_back
from locusweave.sinks.writers import write_parallel, write_single_file
from locusweave.sources.delimited import qcol, read_delimited, typed
from locusweave.sources.dialect import TSV, Dialect, separator
from locusweave.sources.files import parse_member_lines, read_archive_lines
from locusweave.sources.splits import read_in_ranges

KEY_CANDIDATES = ("#EntrezGeneID_GeneSymbol", "EntrezGeneID_GeneSymbol")


def _curated_gene(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    df = read_delimited(spark, path, TSV.but(null="."), types={"Start": "bigint", "End": "bigint"})
    return df, first_present(df.columns, KEY_CANDIDATES, "gene key")


def curated_gene_lite_load(spark: SparkSession, path: str, out: str) -> DataFrame:
    """The curated release's gene-lite file: locus columns, the gene key split into ID and symbol,
    the class tags as a list (split on commas). The key and tag text are not written."""
    df, key = _curated_gene(spark, path)
    parsed = parse_gene_key(qcol(key))
    loaded = rebuild(
        df,
        replace={"Start": ("start", position_col("Start")), "End": ("end", position_col("End"))},
        drop=("Chr", key, "Phenotypes"),
        append=[
            ("chromosome", chromosome_col("Chr")),
            ("entrez_gene_id", parsed["entrez_gene_id"]),
            ("symbol", parsed["symbol"]),
            ("variant_class", split_multivalue("Phenotypes", ",")),
        ],
    )
    write_parallel(loaded, out)
    return read_back(spark, out)


def curated_gene_sorted_load(spark: SparkSession, path: str, out: str) -> DataFrame:
    """The curated release's sorted gene file: as the lite load, with the tagged class lists
    (``DM[..]~DM?[..]~DP[..]~DFP[..]~FP[..]~R[..]``) parsed into one array column per tag."""
    df, key = _curated_gene(spark, path)
    parsed = parse_gene_key(qcol(key))
    lists = parse_tagged_lists(qcol("Phenotypes"))
    loaded = rebuild(
        df,
        replace={"Start": ("start", position_col("Start")), "End": ("end", position_col("End"))},
        drop=("Chr", key, "Phenotypes"),
        append=[
            ("chromosome", chromosome_col("Chr")),
            ("entrez_gene_id", parsed["entrez_gene_id"]),
            ("symbol", parsed["symbol"]),
            *lists.items(),
        ],
    )
    write_parallel(loaded, out)
    return read_back(spark, out)


GENE_INFO_TYPES = {"tax_id": "bigint", "#tax_id": "bigint", "GeneID": "bigint", "Modification_date": "int"}


def gene_info_load(spark: SparkSession, path: str, out: str, tax_id: int = 9606) -> DataFrame:
    """The gene catalogue for one organism ('-' is null), synonyms unpacked into ``alias``."""
    df = read_delimited(spark, path, TSV.but(null="-"), types=GENE_INFO_TYPES)
    loaded = rebuild(
        filter_taxon(df, tax_id),
        drop=("Synonyms",),
        append=[("alias", split_multivalue("Synonyms", "|"))],
    )
    write_single_file(loaded, out)
    return read_back(spark, out)


def gene2refseq_load(spark: SparkSession, path: str, out: str, zero_based: bool = False) -> DataFrame:
    """Gene-to-accession links: dots in names become ``_``, a field that is exactly '-' becomes NULL
    except in ``orientation`` (a strand), and the genomic positions become long ``start``/``end``.
    Positions are kept as given (the source's base is not stated) unless ``zero_based``, which adds
    1 to ``start``. No organism filter."""
    df = sanitize_columns(read_delimited(spark, path, TSV.but(null=""), types={"tax_id": "bigint", "#tax_id": "bigint", "GeneID": "bigint"}), "dots")
    df = nullify_token(df, "-", exempt=("orientation",))
    s, e = "start_position_on_the_genomic_accession", "end_position_on_the_genomic_accession"
    loaded = rebuild(df, drop=(s, e), append=[("start", position_col(s, 1 if zero_based else 0)), ("end", position_col(e))])
    write_single_file(loaded, out)
    return read_back(spark, out)


# Census genes whose Entrez ID is missing in the release, filled by symbol.
CENSUS_MISSING_IDS = {"HMGN2P46": 283651, "MALAT1": 378938, "MDS2": 259283}


def cancer_census_load(spark: SparkSession, path: str, out: str, sep: str = "comma") -> DataFrame:
    """The cancer-gene census: the three known missing gene IDs filled by symbol (a present ID is
    never changed), names with each run of punctuation collapsed to ``_``."""
    types = {"Entrez GeneId": "bigint", "Entrez_GeneId": "bigint", "Tier": "int"}
    df = read_delimited(spark, path, Dialect(sep=separator(sep), null=""), types=types)
    target = first_present(df.columns, ("Entrez GeneId", "Entrez_GeneId"), "Entrez ID")
    key = first_present(df.columns, ("Gene Symbol", "Gene_Symbol"), "gene symbol")
    loaded = sanitize_columns(backfill_by_key(df, target, key, CENSUS_MISSING_IDS), "collapse")
    write_single_file(loaded, out)
    return read_back(spark, out)


def predictor_gene_load(spark: SparkSession, path: str, out: str) -> DataFrame:
    """The gene-level predictor release ('.' is null): ``chr`` becomes ``chromosome`` (one leading
    ``chr`` removed), names get the bracket style (``P(HI)`` -> ``P[HI]``), types are inferred."""
    df = read_delimited(spark, path, TSV.but(null="."), types={"chr": "string"}, infer=True)
    df = rebuild(df, replace={"chr": ("chromosome", chromosome_col("chr"))})
    loaded = sanitize_columns(df, "brackets")
    write_single_file(loaded, out)
    return read_back(spark, out)


def copy_table(
    spark: SparkSession,
    path: str,
    out: str,
    dialect: Dialect,
    types: Mapping[str, str] | None = None,
    infer: bool = False,
    name_style: str | None = None,
    single_file: bool = True,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Copy a delimited release to Parquet with its own names (optionally rewritten) and types.

    ``keep`` is an ordered list of the columns to write (every column, in source order, by default).
    """
    df = read_delimited(spark, path, dialect, types=types, infer=infer)
    if name_style:
        df = sanitize_columns(df, name_style)
    if keep is not None:
        df = project_columns(df, keep=keep)
    (write_single_file if single_file else write_parallel)(df, out)
    return read_back(spark, out)


def generic_convert(spark: SparkSession, path: str, out: str, sep: str = "comma") -> DataFrame:
    """Any delimited file or directory with a header to one Parquet file, original names, inferred
    types (whole numbers as long). ``sep`` is comma/tab/semicolon/pipe in any case, or literal."""
    return copy_table(spark, path, out, Dialect(sep=separator(sep), null=""), infer=True)


PANEL_TYPES = {"GEL_Status": "int"}


def gene_panel_load(spark: SparkSession, archives, out: str, member_glob: str = "*.tsv") -> DataFrame:
    """All panel files of gene-panel archives as one trimmed table (members must share one header).

    Adds ``file_name`` (the member), conforms the locus columns and collapses punctuation in names.
    The archives are streamed on the executors; nothing is extracted to a local disk.
    """
    lines = read_archive_lines(spark, archives, member_glob)
    df = parse_member_lines(lines, TSV.but(null="", trim=True), member_column="file_name")
    df = rebuild(df, replace={"Sources(; separated)": ("Sources_semicolon_separated", qcol("Sources(; separated)"))})
    c, s, e = "Position Chromosome", "Position GRCh38 Start", "Position GRCh38 End"
    df = rebuild(
        df,
        drop=(c, s, e),
        append=[("chromosome", chromosome_col(c)), ("start", position_col(s)), ("end", position_col(e))],
    )
    df = sanitize_columns(df, "collapse")
    df = rebuild(df, replace={k: (k, typed(qcol(k), t)) for k, t in PANEL_TYPES.items() if k in df.columns})
    write_single_file(df, out)
    return read_back(spark, out)


def gene_disease_validity_load(
    spark: SparkSession,
    path: str,
    out: str,
    timestamp_columns: Sequence[str] = ("submitted_as_date", "submitted_run_date"),
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS",
) -> DataFrame:
    """Quoted gene-disease validity submissions whose fields hold line breaks.

    Read as quoted TSV with the doubled-quote escape, a large file by many tasks; each line feed in a field or name
    becomes one space. Timestamps are UTC text in ``timestamp_format``; every other column is text.
    """
    dialect = TSV.but(null="", multiline=True, escape='"', options={"lineSep": "\n"})
    df = flatten_newlines(read_in_ranges(spark, path, dialect))
    replace = {}
    for c in timestamp_columns:
        if c in df.columns:
            replace[c] = (c, F.try_to_timestamp(F.concat(qcol(c), F.lit("+00:00")), F.lit(timestamp_format + "XXX")))
    loaded = rebuild(df, replace=replace)
    write_single_file(loaded, out)
    return read_back(spark, out)


def missense_protein_load(
    spark: SparkSession, path: str, out: str, score_columns: Sequence[str] = ("mean_am_pathogenicity", "am_pathogenicity")
) -> DataFrame:
    """Gene- or substitution-level missense scores with ``#`` lines before the header; score
    columns double, the rest text."""
    df = read_delimited(spark, path, TSV.but(null="", comment="#"), types={c: "double" for c in score_columns})
    write_single_file(df, out)
    return read_back(spark, out)


def missense_substitution_load(spark: SparkSession, paths: dict[str, str], out: str) -> DataFrame:
    """Amino-acid substitution scores, each file into its own table ``out/<name>``.

    Returns all tables stacked, with ``table_name``; an id column that a table lacks is NULL.
    """
    columns = ("uniprot_id", "transcript_id", "protein_variant", "am_pathogenicity", "am_class")
    stacked = None
    for name, path in paths.items():
        rows = missense_protein_load(spark, path, f"{out}/{name}").withColumn("table_name", F.lit(name))
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    return stacked.select("table_name", *columns)
