"""Equi-joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counted_left_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING ``on``, with equal rows of ``right`` joined once.

    Equal right-hand rows are counted first, mostly before the shuffle, and the joined row is repeated
    as often. So a key with many repeated records sends only its distinct ones to the join. Skewed
    left-hand keys are left to adaptive execution.
    """
    times = "rows of the right side"
    counted = right.groupBy(*right.columns).agg(F.count(F.lit(1)).alias(times))
    columns = [*on, *[c for c in left.columns if c not in on], *[c for c in right.columns if c not in on]]
    joined = left.join(counted, list(on), "left")
    return joined.withColumn(times, F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce(times, F.lit(1))))).select(*columns)
