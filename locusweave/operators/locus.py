"""The shared locus contract: ``chromosome`` (text, no ``chr``), 1-based ``start``, ``end`` (long),
``reference`` and ``alternate`` (text, not normalised)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusweave.functions.locus import is_primary_chromosome, strip_chr_prefix
from locusweave.sources.delimited import qcol

LOCUS_TYPES = {"chromosome": "string", "start": "bigint", "end": "bigint", "reference": "string", "alternate": "string"}


def chromosome_col(source: str) -> Column:
    return strip_chr_prefix(qcol(source))


def position_col(source: str, shift: int = 0) -> Column:
    c = qcol(source).cast("string").try_cast("long")
    return c + F.lit(shift) if shift else c


def allele_col(source: str) -> Column:
    return qcol(source).cast("string")


def locus_exprs(chrom=None, start=None, end=None, ref=None, alt=None, start_shift: int = 0) -> dict[str, tuple[str, Column]]:
    """Expressions for the locus columns, keyed by source column name."""
    out = {}
    if chrom:
        out[chrom] = ("chromosome", chromosome_col(chrom))
    if start:
        out[start] = ("start", position_col(start, start_shift))
    if end:
        out[end] = ("end", position_col(end))
    if ref:
        out[ref] = ("reference", allele_col(ref))
    if alt:
        out[alt] = ("alternate", allele_col(alt))
    return out


def filter_primary_chromosomes(df: DataFrame, column: str = "chromosome") -> DataFrame:
    """Keep 1-22, X, Y; drop mitochondrial, alternate contigs and NULL."""
    return df.where(is_primary_chromosome(qcol(column)))


def bed_to_one_based(df: DataFrame, columns=("start",)) -> DataFrame:
    """Add 1 to BED start columns (as long); ends are unchanged."""
    return df.select(
        *[(qcol(c).cast("long") + 1).alias(c) if c in columns else qcol(c) for c in df.columns]
    )


def conform_locus(
    df: DataFrame,
    chrom: str | None = None,
    start: str | None = None,
    end: str | None = None,
    ref: str | None = None,
    alt: str | None = None,
    keep_source: bool = False,
    start_shift: int = 0,
) -> DataFrame:
    """Map source columns onto the locus contract (chromosome without ``chr``, long positions, text
    alleles). By default the locus columns replace the source columns in place; with
    ``keep_source`` the sources stay and the locus columns are appended."""
    from locusweave.operators.columns import rebuild

    exprs = locus_exprs(chrom, start, end, ref, alt, start_shift)
    if keep_source:
        return rebuild(df, append=list(exprs.values()))
    return rebuild(df, replace=exprs)
