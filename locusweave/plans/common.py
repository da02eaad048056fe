"""Small helpers shared by the load plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from locusweave.sources.delimited import qcol, read_partitioned


def first_present(columns: Sequence[str], candidates: Sequence[str], what: str) -> str:
    """The first candidate name present in ``columns``; a clear error when none is."""
    for c in candidates:
        if c in columns:
            return c
    raise ValueError(f"no {what} column: expected one of {list(candidates)}, found {list(columns)}")


def ordered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns in a stated order."""
    return df.select(*[qcol(c) for c in columns])


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Read a written single-directory table."""
    return spark.read.parquet(path)


def read_back_partitioned(
    spark: SparkSession, path: str, column_order: Sequence[str] | None = None, schema=None
) -> DataFrame:
    """Read a chromosome-partitioned table with chromosome as text, in the load's column order.

    ``schema`` is the written DataFrame's schema when the caller has it (skips a listing).
    """
    df = read_partitioned(spark, path, schema=schema)
    if column_order:
        df = ordered(df, column_order)
    return df
