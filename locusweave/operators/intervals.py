"""Point-in-interval joins without a cross product.

Spark has no interval join, and a plain non-equi join would compare every point with every
interval. Instead both sides get a bin of the chromosome as key, and the join is an equi-join on
(chromosome, bin) with the closed-range test as a residual condition. Bins come in a few fixed sizes:
an interval is repeated for the bins it touches at the one size that suits its length, and a point
is looked up once at each size. So a chromosome-long interval costs about as many copies as a short
one, whatever the other intervals look like, and each matching pair is produced once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_SIZES = (1 << 12, 1 << 16, 1 << 20, 1 << 24)
#: An interval of up to this many bins' length uses that bin size; longer ones go to the next.
BINS_LONG = 16


def _bin(size: Column | int, position: Column) -> Column:
    size = F.lit(size) if isinstance(size, int) else size
    return F.struct(size.cast("long").alias("size"), F.floor(position / size).alias("at"))


def interval_bins(start: Column, end: Column) -> Column:
    """The bins that an interval touches, at the size that suits its length."""
    size = F.lit(BIN_SIZES[-1])
    for smaller in reversed(BIN_SIZES[:-1]):
        size = F.when(end - start < smaller * BINS_LONG, F.lit(smaller)).otherwise(size)
    touched = F.sequence(F.floor(start / size), F.floor(end / size))
    return F.transform(touched, lambda at: F.struct(size.cast("long").alias("size"), at.alias("at")))


def points_in_intervals(
    points: DataFrame,
    intervals: DataFrame,
    point_columns: Sequence[str] = ("chromosome", "start"),
    interval_columns: Sequence[str] = ("chromosome", "start", "end"),
    payload: Sequence[str] = (),
    prefix: str = "i_",
) -> DataFrame:
    """Pairs of a point and every interval containing it (same chromosome, start <= pos <= end).

    Returns the point's columns plus the interval's ``payload`` columns, the latter renamed with
    ``prefix`` only when a name collides with a point column. Intervals with a NULL bound or
    start > end never match.
    """
    pc, pp = point_columns
    ic, istart, iend = interval_columns
    pts = points.withColumn("__bin", F.explode(F.array(*[_bin(size, F.col(pp)) for size in BIN_SIZES])))
    names = {c: (prefix + c if c in points.columns else c) for c in payload}
    ivs = intervals.where(F.col(istart) <= F.col(iend)).select(
        F.col(ic).alias("__ichrom"),
        F.col(istart).alias("__istart"),
        F.col(iend).alias("__iend"),
        *[F.col(c).alias(n) for c, n in names.items()],
        F.explode(interval_bins(F.col(istart), F.col(iend))).alias("__ibin"),
    )
    cond = (
        (pts[pc] == ivs["__ichrom"])
        & (pts["__bin"]["size"] == ivs["__ibin"]["size"])
        & (pts["__bin"]["at"] == ivs["__ibin"]["at"])
        & (ivs["__istart"] <= pts[pp])
        & (pts[pp] <= ivs["__iend"])
    )
    return pts.join(ivs, cond, "inner").select(*[pts[c] for c in points.columns], *[ivs[n] for n in names.values()])
