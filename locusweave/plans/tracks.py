"""Interval tracks: BED-like chromatin and accessibility files, regulatory regions.

BED starts are 0-based; the loads add 1 so every table is 1-based and closed. Ends are unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusweave.functions.locus import strip_chr_prefix
from locusweave.operators.columns import rebuild
from locusweave.operators.locus import locus_exprs, position_col
from locusweave.plans.common import read_back
from locusweave.sinks.writers import BundleItem, write_bundle, write_single_file
from locusweave.sources.delimited import read_delimited
from locusweave.sources.dialect import TSV

# Chromatin-state BED columns and their declared types.
CHROMATIN_COLUMNS = {
    "bin": "int", "chrom": "string", "chromStart": "int", "chromEnd": "int", "name": "string",
    "score": "int", "strand": "string", "thickStart": "int", "thickEnd": "int", "itemRgb": "string",
}


def chromatin_track(spark: SparkSession, path: str) -> DataFrame:
    """One headerless chromatin-state BED file ('.' is null), 1-based."""
    df = read_delimited(
        spark, path, TSV.but(header=False, names=tuple(CHROMATIN_COLUMNS), null="."), types=CHROMATIN_COLUMNS
    )
    return rebuild(
        df,
        replace={
            "chrom": ("chromosome", strip_chr_prefix("chrom")),
            "chromStart": ("start", position_col("chromStart", 1)),
            "chromEnd": ("end", position_col("chromEnd")),
            "thickStart": ("thickStart", position_col("thickStart", 1)),
        },
    )


def chromatin_state_bundle(
    spark: SparkSession, files: Mapping[str, str], root: str
) -> tuple[DataFrame, DataFrame]:
    """Convert one BED file per cell type into its own single-file table ``root/<cell>``.

    A missing or unreadable file is reported in the status table and the others still load; the
    files are written as concurrent jobs. Returns (status, union of the written tables with ``cell``).
    """
    items = [
        BundleItem(cell, lambda target, p=path: write_single_file(chromatin_track(spark, p), target))
        for cell, path in files.items()
    ]
    status = write_bundle(spark, items, root, on_error="continue")
    written = [r["table_name"] for r in status.where(F.col("status") == "success").select("table_name").collect()]
    tables = [read_back(spark, f"{root.rstrip('/')}/{cell}").select(F.lit(cell).alias("cell"), "*") for cell in written]
    if not tables:
        empty_track = chromatin_track(spark, _empty_bed(spark, root)).limit(0)
        return status, empty_track.select(F.lit(None).cast("string").alias("cell"), "*")
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return status, union


def _empty_bed(spark: SparkSession, root: str) -> str:
    """An empty BED file under ``root``, giving the union its schema when no cell file loaded."""
    path = f"{root.rstrip('/')}/_empty_track"
    spark.createDataFrame([], "value string").write.mode("overwrite").text(path)
    return path


DNASE_COLUMNS = {
    "bin": "int", "chromosome": "string", "start": "int", "end": "int", "name": "string", "score": "int",
    "sourceCount": "int", "sourceIds": "string", "sourceScores": "string",
}


def dnase_cluster_load(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Headerless clustered-accessibility BED to one 1-based file; source lists stay text."""
    df = read_delimited(spark, path, TSV.but(header=False, names=tuple(DNASE_COLUMNS), null=""), types=DNASE_COLUMNS)
    loaded = rebuild(
        df,
        replace={
            "chromosome": ("chromosome", strip_chr_prefix("chromosome")),
            "start": ("start", position_col("start", 1)),
            "end": ("end", position_col("end")),
        },
    )
    write_single_file(loaded, out)
    return read_back(spark, out)


def regulatory_region_load(spark: SparkSession, path: str, out: str, zero_based: bool = False) -> DataFrame:
    """Gzipped regulatory regions with a header, 'NA' for null, to one file.

    Coordinates are kept as given unless ``zero_based`` says the source starts are 0-based, in which
    case the start gets + 1.
    """
    df = read_delimited(spark, path, TSV.but(null="NA"), types={"Start": "bigint", "End": "bigint"})
    chrom = "#Chromosome" if "#Chromosome" in df.columns else "Chromosome"
    loaded = rebuild(df, replace=locus_exprs(chrom=chrom, start="Start", end="End", start_shift=1 if zero_based else 0))
    write_single_file(loaded, out)
    return read_back(spark, out)
