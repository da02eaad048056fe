"""Predictor votes and the damage consensus against their truth tables and a plain-Python model."""

from hypothesis import given, settings
from hypothesis import strategies as st

from locusweave.operators.consensus import damage_consensus, verdict_codes

CODE_CASES = [
    ("YES", "D", "Damage"),
    (".;YES", "D;T", "NonDamage"),
    ("YES;YES", "D;T", "Damage"),
    ("YES;YES;YES", "D;T;B", "NonDamage"),
    (".;.;YES", "D", "Damage"),
    (".;.;YES", "T;N", "NonDamage"),
    ("YES", "T;D;D", "NonDamage"),
    ("YES;.", ".;D", None),
    ("YES", "d", None),
    ("YES", "U", "Damage"),
    ("YES", "A", "NonDamage"),
    ("YES", None, None),
    (None, "D", None),
]

LOF_CASES = [
    ("YES", "Recessive", "Damage"),
    ("YES", "Tolerant", "NonDamage"),
    ("YES", "Tolerant|Dominant", "Damage"),
    ("YES", "Tolerant|Tolerant", None),
    (".;YES", "Dominant", None),
    ("YES;YES", "Tolerant;Dominant", "Damage"),
    ("YES", None, None),
]


NAMES = {2: "Damage", 1: "NonDamage", 0: None}


def _verdicts(spark, rows):
    """The verdicts of a letter-code predictor and of the loss-of-function labels, row by row."""
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, VEP_canonical string, SIFT_pred string, Aloft_pred string")
    staged, codes = verdict_codes(df, ["SIFT_pred", "Aloft_pred"])
    return [tuple(NAMES[r[c]] for _, c in codes) for r in staged.orderBy("i").collect()]


def test_prediction_code_truth_table(spark):
    got = _verdicts(spark, [(f, p, None) for f, p, _ in CODE_CASES])
    assert [g[0] for g in got] == [want for _, _, want in CODE_CASES]


def test_lof_label_truth_table(spark):
    got = _verdicts(spark, [(f, None, p) for f, p, _ in LOF_CASES])
    assert [g[1] for g in got] == [want for _, _, want in LOF_CASES]


def _model_codes(flags, preds):
    if flags is None or preds is None:
        return None
    f, p = flags.split(";"), preds.split(";")
    voters = p if len(f) > len(p) else [x for a, x in zip(f, p) if a == "YES"]
    d = sum(x in "DPHMU" and len(x) == 1 for x in voters)
    t = sum(x in "TBNLA" and len(x) == 1 for x in voters)
    if d > t or (d == t and d > 0):
        return "Damage"
    return "NonDamage" if t > d else None


def _model_lof(flags, preds):
    if flags is None or preds is None:
        return None
    voters = [x for a, x in zip(flags.split(";"), preds.split(";")) if a == "YES"]
    d = sum(("Dominant" in x) or ("Recessive" in x) for x in voters)
    t = sum(("Tolerant" in x) and ("|" not in x) for x in voters)
    if d > t or (d == t and d > 0):
        return "Damage"
    return "NonDamage" if t > d else None


flag_vec = st.one_of(st.none(), st.lists(st.sampled_from(["YES", ".", "yes", ""]), min_size=1, max_size=5).map(";".join))
code_vec = st.one_of(st.none(), st.lists(st.sampled_from(["D", "T", "P", "B", ".", "d", "X", "", "A", "U"]), min_size=1, max_size=6).map(";".join))
lof_vec = st.one_of(
    st.none(),
    st.lists(st.sampled_from(["Tolerant", "Recessive", "Dominant", "Tolerant|Dominant", "Tolerant|Tolerant", "."]), min_size=1, max_size=4).map(";".join),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(flag_vec, code_vec, lof_vec), min_size=1, max_size=20))
def test_votes_match_model(spark, rows):
    assert _verdicts(spark, rows) == [(_model_codes(f, p), _model_lof(f, l)) for f, p, l in rows]


def test_consensus_counts(spark):
    rows = [("YES", "D", "B", "D", None), ("YES", None, None, None, None)]
    df = spark.createDataFrame(rows, "VEP_canonical string, SIFT_pred string, Polyphen2_HDIV_pred string, MutationTaster_pred string, Aloft_pred string")
    got = [r["DamagePredCount"] for r in damage_consensus(df).collect()]
    assert got == ["1_2", "0_0"]


def test_consensus_requires_lof_column(spark):
    import pytest

    df = spark.createDataFrame([("YES", "D")], "VEP_canonical string, SIFT_pred string")
    with pytest.raises(ValueError):
        damage_consensus(df)


def test_verdict_counts_match_a_brute_force_count(spark):
    from collections import Counter

    from locusweave.plans.predictors import predictor_verdict_counts

    rows = [
        ("YES", "D", "T;D", "Recessive", "B"),
        (".;YES", "D;T", None, "Tolerant;Tolerant", "x"),
        ("YES;YES", "D;T", "B;B", None, "D"),
        ("YES", "d", "U", "Tolerant|Dominant", "L"),
        (None, "D", "D", "Dominant", "D"),          # not canonical: left out
        ("YES;.;YES", "D", "T;N", ".;.;Recessive", "A;D;D"),
    ]
    cols = "VEP_canonical string, SIFT_pred string, LRT_pred string, Aloft_pred string, MetaLR_pred string"
    df = spark.createDataFrame(rows, cols)
    got = {(r["predictor"], r["verdict"]): r["n"] for r in predictor_verdict_counts(df).collect()}
    want = Counter()
    for f, sift, lrt, aloft, meta in rows:
        if f is None or "YES" not in f:
            continue
        want[("SIFT_pred", _model_codes(f, sift))] += 1
        want[("LRT_pred", _model_codes(f, lrt))] += 1
        want[("Aloft_pred", _model_lof(f, aloft))] += 1
        want[("MetaLR_pred", _model_codes(f, meta))] += 1
    assert got == dict(want)
