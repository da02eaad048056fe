import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from locusweave.llm.mixing import domain_posteriors, fit_rates, mix_domains
from locusweave.llm.toxicity import train_chain

PLAIN = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lan", "rit", "mos", "tel")]
RUDE = ["grumpfoo", "grumpfa", "zorkbla", "zorkblu"]  # made-up insults


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up labelled texts: one in four holds made-up insults, one in five is a shouted list."""
    rng = random.Random(6)
    rows = []
    for i in range(1600):
        words = rng.choices(PLAIN, k=rng.randint(20, 60))
        listed, rude = i % 5 == 0, i % 4 == 1 and i % 5 > 0
        if rude:
            words[5:5] = rng.choices(RUDE, k=3)
        rows.append((i, " | ".join(words).upper() if listed else " ".join(words), int(listed), int(rude), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, listed int, rude int, p_rude string").cache()


def test_chain_on_held_out_rows(spark, texts):
    labels = texts.where("doc_id < 1200").select("doc_id", "listed", "rude").union(spark.createDataFrame([(None, 1, 1), (3, None, 1)], "a long, b int, c int"))
    chain = train_chain(texts, labels, ["listed", "rude"])
    got = chain.score(texts).where("doc_id >= 1200").collect()
    assert sum((r.p_listed > 0.5) == r.listed for r in got) > 0.97 * len(got)
    assert sum((r.p_rude > 0.5) == r.rude for r in got) > 0.97 * len(got)
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "word " * 100_000)], "doc_id long, text string")
    assert all(0 <= r.p_rude <= 1 for r in chain.score(odd).collect())


def test_chain_without_labels(spark, texts):
    none = texts.select("doc_id", "listed", "rude").limit(0)
    assert train_chain(texts, none, ["listed", "rude"]).score(texts.limit(2)).where("p_rude is null").count() == 2


def test_mixture_meets_its_targets(spark, texts):
    labelled = texts.where("doc_id < 800").select("doc_id", F.when(F.col("listed") == 1, "list").otherwise("prose").alias("domain"))
    mixed = mix_domains(texts, labelled, {"prose": 0.9, "list": 0.1}).join(texts.select("doc_id", "listed"), "doc_id").cache()
    words = {r[0]: r[1] for r in mixed.groupBy("listed").agg(F.sum(F.col("n_tokens") * F.col("rate"))).collect()}
    assert abs(words[1] / (words[0] + words[1]) - 0.1) < 0.02
    taken = {r[0]: r[1] for r in mixed.groupBy("listed").agg(F.avg("copies")).collect()}
    assert taken[0] > 0.98 and taken[1] < 0.5
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "a b")], "doc_id long, text string")
    assert mix_domains(odd, labelled, {"prose": 0.9, "list": 0.1}).where("copies >= 0").count() == 3
    assert mix_domains(odd.limit(0), labelled, {"prose": 0.9, "list": 0.1}).count() == 0


def direct_sums(rows, wanted):
    """The domains' tokens by nonnegative least squares, one rate after the other."""
    tokens = np.array([[r[1] * x for x in r[2]] for r in rows])
    rate, gap = np.ones(len(rows)), tokens.sum(axis=0) - wanted
    for _ in range(300):
        for i, own in enumerate(tokens):
            step = max(-rate[i], -(own @ gap) / max(own @ own, 1e-9))
            rate[i] += step
            gap += step * own
    return gap + wanted


@pytest.mark.filterwarnings("ignore:No rates give")
@pytest.mark.parametrize("weights, low, high", [([0.5, 0.3, 0.2], 0.0, 1.0), ([0.05, 0.05, 0.9], 0.0, 1.0), ([0.9, 0.05, 0.05], 0.3, 0.5)])
def test_rates_equal_a_direct_solver(spark, weights, low, high):
    rng = random.Random(8)
    rows = []
    for i in range(40):
        p = [rng.uniform(low, high) for _ in range(3)]
        rows.append((i, rng.randint(0, 900), [x / sum(p) for x in p]))
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    got = fit_rates(members, weights, total_tokens=20_000.0).collect()
    assert min(r.rate for r in got) >= 0
    sums = [sum(r.posterior[k] * r.n_tokens * r.rate for r in got) for k in range(3)]
    assert sums == pytest.approx(direct_sums(rows, np.array(weights) * 20_000), abs=60)


def test_tokens_are_words_and_single_signs(spark, texts):
    rows = [(1, "one\ntwo\tthree"), (2, "  a  b "), (3, ""), (4, None), (5, " \n"), (6, "don't, été 7!")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    got = domain_posteriors(documents, texts.selectExpr("doc_id", "'prose' domain"), ["prose"])
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {1: 3, 2: 2, 3: 0, 4: 0, 5: 0, 6: 7}


def test_overlapping_domains_meet_their_targets(spark):
    rows = [(i, 100, [p := 0.45 + 0.1 * (i % 2), 1 - p]) for i in range(400)]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")

    def words(weights):
        got = fit_rates(members, weights, total_tokens=40_000.0).collect()
        assert min(r.rate for r in got) >= 0
        return [sum(r.posterior[k] * r.n_tokens * r.rate for r in got) for k in range(2)]

    assert words([0.54, 0.46]) == pytest.approx([21_600, 18_400], abs=40)
    with pytest.warns(UserWarning, match="No rates give"):
        # At most 55 % of any document's words belong to the first domain.
        assert words([0.7, 0.3])[0] > 21_000
