"""Keeping loaded releases up to date: the curated release as one unit, the predictor table by changed files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusweave.plans.genes import curated_gene_lite_load, curated_gene_sorted_load
from locusweave.plans.predictors import read_predictor_release
from locusweave.plans.variants import curated_variant_load
from locusweave.sinks.releases import publish_bundle, refresh_changed
from locusweave.sinks.writers import BundleItem
from locusweave.sources.delimited import read_partitioned

CURATED_TABLES = ("gene_lite", "gene_sorted", "variant")


def publish_curated_release(spark: SparkSession, files: Mapping[str, str], root: str, version: str, release: str) -> DataFrame:
    """Convert the curated release's three files and publish their tables together, or none of them.

    ``files`` has the path of each of ``CURATED_TABLES``, and ``version`` is the prefix in the variant
    file's column names. Returns the status of each table; a missing file is named in its error.
    """
    loads = {
        "gene_lite": curated_gene_lite_load,
        "gene_sorted": curated_gene_sorted_load,
        "variant": lambda spark, path, out: curated_variant_load(spark, path, out, version),
    }
    items = [BundleItem(name, lambda out, name=name: loads[name](spark, files[name], out)) for name in CURATED_TABLES]
    return publish_bundle(spark, items, root, release=release)


def _chromosomes(spark: SparkSession, table: str) -> set[str]:
    """The partitions of a table; none if there is no table yet."""
    try:
        return {r["chromosome"] for r in read_partitioned(spark, table).select("chromosome").distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def refresh_predictor_release(spark: SparkSession, files: Mapping[str, Sequence[str]], table: str) -> DataFrame:
    """Bring the partitioned predictor table up to a release whose files are listed by chromosome.

    Only chromosomes whose files hold something new are loaded. Returns, for each chromosome of the
    table, what happened to it: ``added``, ``replaced``, ``unchanged``, or ``kept`` when the release has
    no file for it; with its rows and those that have a score.
    """
    before = _chromosomes(spark, table)
    loaded = refresh_changed(spark, files, lambda paths: read_predictor_release(spark, paths), table)
    chromosome = F.col("chromosome")
    action = (
        F.when(~chromosome.isin(list(files)), "kept").when(~chromosome.isin(loaded), "unchanged")
        .when(chromosome.isin(list(before)), "replaced").otherwise("added")
    )
    counts = read_partitioned(spark, table).groupBy("chromosome").agg(F.count(F.lit(1)).alias("n_rows"), F.count("CADD_phred").alias("n_scored"))
    return counts.select("chromosome", action.alias("action"), "n_rows", "n_scored")
