"""Load checks: row counts, partition layout, locus contract audit and duplicate reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusweave.sources.delimited import qcol, read_partitioned
from locusweave.sources.files import list_files


def count_rows(df: DataFrame) -> DataFrame:
    """One row: n = rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_by_chromosome(df: DataFrame, by: str = "chromosome") -> DataFrame:
    """Rows per chromosome, one job (not a loop over chromosomes)."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n"))


def partition_row_counts(df: DataFrame, by: str = "chromosome") -> DataFrame:
    """Rows per chromosome plus a total row (chromosome NULL), in one pass (a rollup)."""
    return df.rollup(by).agg(F.count(F.lit(1)).alias("n"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def layout_partitions(spark: SparkSession, path: str, by: str = "chromosome") -> DataFrame:
    """Partition values present in the directory layout: ``<by>=<v>`` folders holding a data file."""
    files = list_files(spark, path.rstrip("/") + f"/{by}=*", "*.parquet")
    raw = F.regexp_extract("path", f"/{by}=([^/]*)/[^/]*$", 1)
    value = F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    value = F.when(value == F.lit("__HIVE_DEFAULT_PARTITION__"), F.lit(None).cast("string")).otherwise(value)
    return files.select(value.alias(by)).distinct()


def partition_layout_check(spark: SparkSession, path: str, by: str = "chromosome") -> DataFrame:
    """Chromosomes in the data against chromosomes in the directory layout."""
    data = read_partitioned(spark, path, by=by).select(by).distinct().withColumn("in_data", F.lit(True))
    layout = layout_partitions(spark, path, by).withColumn("in_layout", F.lit(True))
    j = data.join(layout, data[by].eqNullSafe(layout[by]), "full_outer")
    return j.select(
        F.coalesce(data[by], layout[by]).alias(by),
        F.coalesce(F.col("in_data"), F.lit(False)).alias("in_data"),
        F.coalesce(F.col("in_layout"), F.lit(False)).alias("in_layout"),
    )


# Locus columns every positional table must carry, and the optional ones, with their types.
REQUIRED_LOCUS = {"chromosome": T.StringType(), "start": T.LongType()}
OPTIONAL_LOCUS = {"end": T.LongType(), "reference": T.StringType(), "alternate": T.StringType()}


def locus_audit(name: str, df: DataFrame) -> DataFrame:
    """One row of locus-contract violations for one written table."""
    types = {f.name: f.dataType for f in df.schema.fields}
    bad_cols = sorted(
        [c for c, t in REQUIRED_LOCUS.items() if types.get(c) != t]
        + [c for c, t in OPTIONAL_LOCUS.items() if c in types and types[c] != t]
    )
    one = F.lit(1)
    if types.get("chromosome") == T.StringType():
        bad_chrom = F.col("chromosome").isNull() | F.col("chromosome").startswith("chr")
    else:
        bad_chrom = F.lit(True)
    if types.get("start") == T.LongType():
        bad_start = F.col("start").isNull() | (F.col("start") < 1)
    else:
        bad_start = F.lit(True)
    if "end" in types and "start" in types:
        bad_end = F.col("end").isNotNull() & (F.col("end") < F.col("start"))
    else:
        bad_end = F.lit(False)
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(one).alias("n_rows"),
        F.count(F.when(bad_chrom, one)).alias("bad_chromosome"),
        F.count(F.when(bad_start, one)).alias("bad_start"),
        F.count(F.when(bad_end, one)).alias("bad_end"),
        F.lit(",".join(bad_cols)).alias("bad_columns"),
    )


def locus_contract_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Locus-contract violations of several written tables, one row per table."""
    rows = [locus_audit(n, df) for n, df in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# The same report for one table as plain SQL (``{table}`` is the table's name); it states what
# ``duplicate_report`` computes and runs as is on Spark SQL or DuckDB.
REPEATED_ROWS_SQL = (
    "SELECT '{table}' AS table_name, count(*) AS n_rows, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS n_distinct, "
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS n_repeated "
    "FROM {table}"
)


def duplicate_report(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULLs equal to NULLs) and exact repeats of one table.

    Rows are grouped on all columns with a partial aggregation before the shuffle, so a heavily
    repeated row costs one counter per task.
    """
    cols = [qcol(c) for c in df.columns]
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).select("table_name", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"))


def duplicate_record_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``duplicate_report`` for several tables, one row each."""
    rows = [duplicate_report(n, df) for n, df in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# The raw annotation source tables of a release folder, as delivered before any load runs.
RAW_SOURCE_TABLES = (
    "nsfp_variant", "clinvar_variant", "gnomad_site", "hgmd_variant", "hgmd_gene", "chromatin_segment",
    "gene_record", "refseq_link", "cancer_gene", "gencc_submission", "raw_line",
)


def raw_source_duplicates(spark: SparkSession, folder: str, tables=RAW_SOURCE_TABLES) -> DataFrame:
    """The duplicate-row report for raw source tables stored as ``<folder>/<name>.parquet``."""
    root = folder.rstrip("/")
    return duplicate_record_report({t: spark.read.parquet(f"{root}/{t}.parquet") for t in tables})
