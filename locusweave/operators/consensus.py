"""Damage consensus across pathogenicity predictors, over canonical transcripts.

Every column whose name contains ``_pred`` votes, except the ignored ones; the loss-of-function
label column has its own rule and is required. The consensus is ``"<Damage verdicts>_<verdicts>"``
(``0_0`` when nothing voted). All of it is native Spark expressions: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusweave.functions.votes import (
    VERDICT_CODE_DAMAGE,
    VERDICT_CODE_NONE,
    code_vote_counts,
    lof_vote_counts,
    verdict_code_from_counts,
)
from locusweave.sources.delimited import qcol

FLAG_COLUMN = "VEP_canonical"
LOF_COLUMN = "Aloft_pred"
IGNORED_PREDICTORS = ("MutationTaster_pred",)
CONSENSUS_COLUMN = "DamagePredCount"
_FLAGS = "__canonical_flags"


def filter_canonical(df: DataFrame, flag: str = FLAG_COLUMN) -> DataFrame:
    """Keep rows whose flag vector is not NULL and contains ``YES``."""
    return df.where(qcol(flag).isNotNull() & qcol(flag).contains("YES"))


def voting_predictors(
    columns: Sequence[str], lof: str = LOF_COLUMN, ignored: Sequence[str] = IGNORED_PREDICTORS
) -> list[str]:
    """Predictor columns that vote, in column order (the loss-of-function column included)."""
    if lof not in columns:
        raise ValueError(f"the loss-of-function predictor column {lof!r} is required")
    return [c for c in columns if "_pred" in c and c not in ignored]


def _staged_verdicts(df: DataFrame, predictors: Sequence[str], flag: str, lof: str) -> tuple[DataFrame, list]:
    """Stack the vote computation in projections that each evaluate a sub-expression once.

    1. split the flag vector and every predictor vector;
    2. count damaging and non-damaging votes per predictor in one pass (packed in a long, NULL on
       NULL input);
    3. turn each count into a small verdict code.
    The last step reads only small columns, so the generated code of each projection stays small
    enough for the JIT; each stage's outputs are referenced several times by the next, so the
    optimizer keeps the stages apart. Returns the staged frame and the verdict-code column names.
    """
    split_cols = [F.split(qcol(flag), ";", -1).alias(_FLAGS)]
    split_cols += [F.split(qcol(p).cast("string"), ";", -1).alias(f"__p{i}") for i, p in enumerate(predictors)]
    staged = df.select("*", *split_cols)
    fa = F.col(_FLAGS)
    counts = []
    for i, p in enumerate(predictors):
        pa = F.col(f"__p{i}")
        c = lof_vote_counts(fa, pa) if p == lof else code_vote_counts(fa, pa)
        counts.append(F.when(fa.isNull() | pa.isNull(), F.lit(None).cast("long")).otherwise(c).alias(f"__c{i}"))
    staged = staged.select(*[qcol(c) for c in df.columns], *counts)
    codes = [verdict_code_from_counts(F.col(f"__c{i}")).alias(f"__v{i}") for i in range(len(predictors))]
    staged = staged.select(*[qcol(c) for c in df.columns], *codes)
    return staged, [(p, f"__v{i}") for i, p in enumerate(predictors)]


def damage_consensus(
    df: DataFrame,
    flag: str = FLAG_COLUMN,
    lof: str = LOF_COLUMN,
    ignored: Sequence[str] = IGNORED_PREDICTORS,
    out: str = CONSENSUS_COLUMN,
) -> DataFrame:
    """Append the consensus column; per-predictor verdicts are computed but not kept."""
    predictors = voting_predictors(df.columns, lof, ignored)
    staged, codes = _staged_verdicts(df, predictors, flag, lof)
    n_damage = sum((F.when(F.col(c) == F.lit(VERDICT_CODE_DAMAGE), 1).otherwise(0) for _, c in codes), F.lit(0))
    n_voted = sum((F.when(F.col(c) != F.lit(VERDICT_CODE_NONE), 1).otherwise(0) for _, c in codes), F.lit(0))
    consensus = F.concat(n_damage.cast("string"), F.lit("_"), n_voted.cast("string"))
    return staged.select(*[qcol(c) for c in df.columns], consensus.alias(out))


def verdict_codes(
    df: DataFrame, predictors: Sequence[str], flag: str = FLAG_COLUMN, lof: str = LOF_COLUMN
) -> tuple[DataFrame, list]:
    """``df`` with one verdict-code column per predictor (2 Damage, 1 NonDamage, 0 none); returns the
    frame and (predictor, code column) pairs."""
    return _staged_verdicts(df, predictors, flag, lof)


def consensus_damage_count(c: Column | str = CONSENSUS_COLUMN) -> Column:
    """The number of Damage verdicts, the integer before ``_``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring_index(col, "_", 1).try_cast("long")


def consensus_voted_count(c: Column | str = CONSENSUS_COLUMN) -> Column:
    """The number of predictors that gave a verdict, the integer after ``_``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring_index(col, "_", -1).try_cast("long")
