"""Predictor votes over canonical transcripts, as native higher-order expressions.

A predictor column holds one prediction per transcript, ``;``-joined, aligned by position with the
``;``-joined canonical flags (``YES`` or ``.``). Each predictor gets a verdict:

* more damaging votes, or a tie above zero, gives ``Damage``;
* more non-damaging votes gives ``NonDamage``;
* no votes, or a NULL input, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter codes used by the transcript-level predictors.
DAMAGING_CODES = ("D", "P", "H", "M", "U")
TOLERATED_CODES = ("T", "B", "N", "L", "A")


def canonical_voters(flags: Column, preds: Column, fallback_all: bool) -> Column:
    """The predictions that vote: those at positions whose flag is exactly ``YES``.

    With ``fallback_all`` and more flags than predictions, every prediction votes instead.
    Positions beyond the shorter list never vote (Python ``zip`` semantics).
    """
    at_yes = F.filter(preds, lambda x, i: F.get(flags, i) == F.lit("YES"))
    if not fallback_all:
        return at_yes
    return F.when(F.size(flags) > F.size(preds), preds).otherwise(at_yes)


# Both vote counts travel in one long: damaging votes in the low bits, non-damaging votes shifted by
# this factor, so counting needs no per-element struct.
_PACK = 1 << 24


def vote_counts(voters: Column, damaging, tolerated) -> Column:
    """One pass over the voters, both counts packed in one long (see ``unpack_counts``).

    ``damaging``/``tolerated`` map an element Column to a boolean Column. Materialise the result in
    its own projection before unpacking, so the pass runs once.
    """
    zero = F.lit(0).cast("long")
    return F.aggregate(
        voters,
        zero,
        lambda acc, x: acc
        + F.when(damaging(x), F.lit(1).cast("long")).otherwise(zero)
        + F.when(tolerated(x), F.lit(_PACK).cast("long")).otherwise(zero),
    )


def unpack_counts(packed: Column) -> tuple[Column, Column]:
    """(damaging, non-damaging) vote counts from a packed long."""
    return F.pmod(packed, F.lit(_PACK)), F.floor(packed / F.lit(_PACK))


def code_vote_counts(flag_array: Column, pred_array: Column) -> Column:
    """Packed vote counts of a letter-code predictor, from already split flags and predictions."""
    voters = canonical_voters(flag_array, pred_array, fallback_all=True)
    return vote_counts(voters, lambda x: x.isin(*DAMAGING_CODES), lambda x: x.isin(*TOLERATED_CODES))


def lof_vote_counts(flag_array: Column, pred_array: Column) -> Column:
    """Packed vote counts of the loss-of-function labels, from already split flags and predictions."""
    voters = canonical_voters(flag_array, pred_array, fallback_all=False)
    return vote_counts(
        voters,
        lambda x: x.contains("Dominant") | x.contains("Recessive"),
        lambda x: x.contains("Tolerant") & ~x.contains("|"),
    )


# Verdict codes used while counting: 2 = Damage, 1 = NonDamage, 0 = no verdict.
VERDICT_CODE_DAMAGE, VERDICT_CODE_TOLERATED, VERDICT_CODE_NONE = 2, 1, 0


def verdict_code_from_counts(packed: Column) -> Column:
    """The verdict of packed counts as a small integer code (see ``VERDICT_CODE_*``)."""
    d, t = unpack_counts(packed)
    return (
        F.when(packed.isNull(), F.lit(VERDICT_CODE_NONE))
        .when((d > t) | ((d == t) & (d > 0)), F.lit(VERDICT_CODE_DAMAGE))
        .when(t > d, F.lit(VERDICT_CODE_TOLERATED))
        .otherwise(F.lit(VERDICT_CODE_NONE))
    )
