"""Per-protein substitution scores and their CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from locusweave.plans.common import read_back
from locusweave.sinks.writers import export_csv_chunks, write_parallel
from locusweave.sources.dialect import CSV
from locusweave.sources.files import union_files_by_name


def protein_llr_union_load(spark: SparkSession, path: str, out: str, glob: str = "*_LLR.csv") -> DataFrame:
    """Stack many small ``<id>_LLR.csv`` files aligning columns by name, tagging rows with
    ``uniprot_id`` (the file name without ``_LLR.csv``, decoded, spaces and ``+`` kept).

    One scan per distinct header, not per file; ``pos`` long, ``wt`` text, score columns double and
    sorted by name after ``pos`` and ``wt``.
    """
    df = union_files_by_name(
        spark, path, glob, CSV.but(null="."), types={"pos": "bigint", "wt": "string"}, default_type="double",
        key_column="uniprot_id", key_pattern=r"^(.*)_LLR\.csv$", leading=("pos", "wt"),
    )
    write_parallel(df, out)
    return read_back(spark, out)


def csv_chunk_export(spark: SparkSession, df: DataFrame, path: str, max_rows: int = 1_000_000) -> DataFrame:
    """Export ``df`` as CSV chunks (a header each, at most ``max_rows`` rows, '.' for null) and read
    all chunks back with the same schema."""
    export_csv_chunks(df, path, max_rows=max_rows, null=".")
    return read_csv_chunks(spark, path, df.schema)


def read_csv_chunks(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported chunks back with a known schema (every chunk's header is checked)."""
    return (
        spark.read.option("header", "true")
        .option("nullValue", ".")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )
