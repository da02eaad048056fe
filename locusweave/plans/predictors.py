"""The predictor-annotation release: per-chromosome gzipped TSV with one row per (locus, gene) record.

* ``read_predictor_release``   - scan, clean names, conform the locus columns (one pass, no shuffle)
* ``predictor_variant_load``   - write it partitioned by chromosome
* ``predictor_consensus``      - canonical rows plus the damage consensus
* ``predictor_consensus_load`` - write the consensus table partitioned by chromosome
* ``predictor_chromosome_refresh`` - reload chosen chromosomes, leaving the others untouched
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusweave.operators.columns import rebuild, sanitize_columns
from locusweave.functions.votes import VERDICT_CODE_DAMAGE, VERDICT_CODE_NONE, VERDICT_CODE_TOLERATED
from locusweave.operators.consensus import (
    CONSENSUS_COLUMN,
    damage_consensus,
    filter_canonical,
    verdict_codes,
    voting_predictors,
)
from locusweave.operators.locus import locus_exprs
from locusweave.plans.common import first_present, read_back_partitioned
from locusweave.session import stored
from locusweave.sinks.writers import refresh_partitions, spread_by_position, write_by_position, write_partitioned
from locusweave.sources.delimited import read_delimited, typed
from locusweave.sources.delimited import qcol
from locusweave.sources.dialect import Dialect

# Tab-separated, header, '.' as the whole-field null token ('.;.' inside a vector stays literal).
RELEASE_DIALECT = Dialect(sep="\t", null=".")

# Declared types by cleaned column name; every other column stays text (vectors stay strings).
RELEASE_TYPES = {
    "hg19_pos_1_based": "int",
    "hg19_pos[1-based]": "int",
    "CADD_phred": "double",
    "fathmm_XF_coding_score": "double",
    "fathmm-XF_coding_score": "double",
    "gnomAD4_1_AF": "double",
    "gnomAD4.1_AF": "double",
}

CHROM_CANDIDATES = ("#chr", "chr")
POS_CANDIDATES = ("pos[1-based]", "pos_1_based", "pos")


def conform_predictor_release(
    df: DataFrame,
    name_style: str = "brackets_trim",
    types: dict | None = None,
    exclude_chromosomes: Sequence[str] = (),
) -> DataFrame:
    """Clean names and conform the locus columns of the raw (all-text) release; works on streams too.

    Names are rewritten in ``name_style``; then the chromosome, position and allele columns become
    ``chromosome`` (one leading ``chr`` removed), ``start`` (long), ``reference``, ``alternate`` in
    place. Every other column keeps its source text, except the declared numeric ones.
    """
    df = sanitize_columns(df, name_style)
    want = dict(RELEASE_TYPES)
    want.update(types or {})
    chrom = first_present(df.columns, CHROM_CANDIDATES, "chromosome")
    pos = first_present(df.columns, POS_CANDIDATES, "position")
    replace = locus_exprs(chrom=chrom, start=pos, ref="ref", alt="alt")
    for c in df.columns:
        if c not in replace and c in want:
            replace[c] = (c, typed(qcol(c), want[c]))
    out = rebuild(df, replace=replace)
    if exclude_chromosomes:
        out = out.where(~F.col("chromosome").isin(*exclude_chromosomes))
    return out


def read_predictor_release(
    spark: SparkSession,
    paths: str | Sequence[str],
    name_style: str = "brackets_trim",
    types: dict | None = None,
    exclude_chromosomes: Sequence[str] = (),
    read: Callable[..., DataFrame] = read_delimited,
) -> DataFrame:
    """Read the release with one schema for the whole table and conform it (one scan, no shuffle).

    ``read_delimited`` takes one task for each gzipped file. Published releases are block-gzip, of which
    ``read=read_in_ranges`` reads every file with many tasks.
    """
    raw = read(spark, paths, RELEASE_DIALECT)
    return conform_predictor_release(raw, name_style, types, exclude_chromosomes)


def predictor_variant_load(
    spark: SparkSession,
    paths: str | Sequence[str],
    out: str,
    name_style: str = "brackets_trim",
    rebalance: bool = True,
    read: Callable[..., DataFrame] = read_delimited,
) -> DataFrame:
    """Convert the release to a table with one directory per chromosome; returns the written table.

    With ``rebalance`` the rows are redistributed once and sorted by position (see ``write_by_position``).
    """
    df = read_predictor_release(spark, paths, name_style, read=read)
    if rebalance:
        write_by_position(df, out)
    else:
        write_partitioned(df, out)
    return read_back_partitioned(spark, out, df.columns, df.schema)


def predictor_consensus(df: DataFrame) -> DataFrame:
    """Canonical-transcript rows with the damage consensus appended (filter first, then vote)."""
    return damage_consensus(filter_canonical(df))


def predictor_consensus_load(
    spark: SparkSession,
    paths: str | Sequence[str],
    out: str,
    name_style: str = "brackets_trim",
    exclude_chromosomes: Sequence[str] = ("M",),
    rebalance: bool = True,
    read: Callable[..., DataFrame] = read_delimited,
) -> DataFrame:
    """Filter canonical records, add ``DamagePredCount`` and write partitioned by chromosome.

    The mitochondrial chromosome is left out by default, as the release's chrM file is not loaded.
    Per-predictor verdicts are not written. Each gzipped file is read by one task unless ``read`` is ``read_in_ranges``; with ``rebalance``
    the canonical rows are spread over tasks by position (see ``spread_by_position``), so that the votes
    and the Parquet encoding of a large file run in parallel.
    """
    rows = filter_canonical(read_predictor_release(spark, paths, name_style, exclude_chromosomes=exclude_chromosomes, read=read))
    if rebalance:
        rows = spread_by_position(rows)
    df = damage_consensus(rows)
    write_partitioned(df, out)
    return read_back_partitioned(spark, out, df.columns, df.schema)


def consensus_by_chromosome(spark: SparkSession, table: str) -> DataFrame:
    """Per chromosome, rows for each consensus value, read from the written consensus table."""
    return (
        read_back_partitioned(spark, table)
        .groupBy("chromosome", CONSENSUS_COLUMN)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def predictor_verdict_counts(consensus_input: DataFrame) -> DataFrame:
    """Per voting predictor, canonical rows for each verdict (NULL = no vote).

    ``consensus_input`` is the conformed release; canonical filtering happens here. All
    predictor x verdict counters are one global aggregation (partial per task, no shuffle of rows);
    the single result row is then unpivoted, keeping the pairs that occur.
    """
    rows = filter_canonical(consensus_input)
    predictors = voting_predictors(rows.columns)
    staged, codes = verdict_codes(rows, predictors)
    outcomes = [(VERDICT_CODE_DAMAGE, "Damage"), (VERDICT_CODE_TOLERATED, "NonDamage"), (VERDICT_CODE_NONE, None)]
    counters, labels = [], []
    for name, c in codes:
        for code, verdict in outcomes:
            counters.append(F.count(F.when(F.col(c) == F.lit(code), 1)).alias(f"__n{len(counters)}"))
            labels.append((name, verdict))
    totals = staged.agg(*counters)
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("predictor"), F.lit(verdict).cast("string").alias("verdict"), F.col(f"__n{i}").alias("n"))
            for i, (name, verdict) in enumerate(labels)
        ]
    )
    return totals.select(F.inline(pairs)).where(F.col("n") > 0)


def predictor_chromosome_refresh(
    spark: SparkSession, paths: str | Sequence[str], table: str, name_style: str = "brackets_trim"
) -> DataFrame:
    """Load new per-chromosome files into an existing partitioned table.

    Only the chromosomes present in the new files are replaced, each by one file; all other
    partitions stay as they were. Returns the whole table.
    """
    df = read_predictor_release(spark, paths, name_style)
    refresh_partitions(df, table)
    return read_back_partitioned(spark, table, df.columns, df.schema)


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
ANY_NUMBER = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf|infinity))$"
TEXT_COLUMNS = ("chromosome", "reference", "alternate")


def column_kinds(table: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Per column, the one kind that fits all its values (whole, decimal or text) and how many it has.

    One aggregation over all rows gives every column's counts. Empty text counts as missing.
    ``data_type`` is the type to load the column with: whole numbers beyond 64 bits load as double.
    """
    counts = []
    for c in table.columns:
        value = F.nullif(qcol(c).cast("string"), F.lit(""))
        counts.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(value).alias("n_values"),
            F.count(F.when(value.isNull(), 1)).alias("n_missing"),
            F.count(F.when(value.rlike(WHOLE_NUMBER), 1)).alias("n_whole"),
            F.count(F.when(value.rlike(ANY_NUMBER), 1)).alias("n_numbers"),
            F.count(F.when(value.rlike(WHOLE_NUMBER), value.try_cast("bigint"))).alias("n_long"),
        ).alias(f"c{len(counts)}"))
    rows = table.agg(*counts).select(F.inline(F.array(*[F.col(f"c{i}") for i in range(len(counts))])))
    n = F.col("n_values")
    kind = (
        F.when(F.col("column_name").isin(*text_columns) | (n == 0), "text")
        .when(F.col("n_whole") == n, "whole")
        .when(F.col("n_numbers") == n, "decimal")
        .otherwise("text")
    )
    data_type = (
        F.when(F.col("kind") == "text", "string")
        .when((F.col("kind") == "whole") & (F.col("n_long") == n), "bigint")
        .otherwise("double")
    )
    return rows.withColumn("kind", kind).select("column_name", "kind", "n_values", "n_missing", data_type.alias("data_type"))


def predictor_typed_load(spark: SparkSession, paths: str | Sequence[str], out: str, name_style: str = "brackets_trim") -> DataFrame:
    """Write the release with a numeric type for every column that holds only numbers.

    The files are read first to find each column's kind over all files together, and then to load them,
    spread over tasks by position (see ``spread_by_position``).
    Returns the profile of the columns (column_name, kind, n_values, n_missing).
    """
    as_text = {c: "string" for c in RELEASE_TYPES}
    release = read_predictor_release(spark, paths, name_style, types=as_text)
    profile = stored(column_kinds(release), "column-kinds")
    types = {r["column_name"]: r["data_type"] for r in profile.collect()}  # one row per column
    typed_columns = [qcol(c).try_cast(types[c]).alias(c) for c in release.columns]
    write_partitioned(spread_by_position(release).select(*typed_columns), out)
    return profile.drop("data_type")
