"""Mixing documents to target weights when nobody knows for sure which domain each belongs to.

A classifier trained on the labelled documents gives every document a probability for each domain.
Projected gradient steps then fit a rate for each document (how often to take it), so that the expected
tokens of the domains match their targets in the least squares sense. Each step needs one sum per domain
over all documents; the driver never holds more than those. Everything runs as DataFrame operations.

Tokens are counted as runs of letters and digits and as single other signs, as tokenizers split a text
first.
"""

from __future__ import annotations

import warnings
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusweave.llm.classify import labelled_sample
from locusweave.llm.storage import stored


TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


def text_style(text: Column) -> dict[str, Column]:
    """Measures of a text that tell prose from lists, markup, shouting and repetition."""
    pieces = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")), " ")
    size, length = F.size(pieces), F.greatest(F.length(text), F.lit(1))
    bare = F.length(F.translate(text, "!&*$%#|@<>{}[]=+_~^/\\", ""))
    return {
        "n_tokens": F.regexp_count(text, F.lit(TOKEN)).cast("double"),
        "long": F.log1p(size),
        "distinct": F.size(F.array_distinct(pieces)) / size,
        "word_length": length / size / 10,
        "signs": 1 - bare / length,
        "upper": (F.upper(text) == text).cast("double"),
    }


def _with_style(documents: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, style, ...): measures in steps, so that the linear model can bend."""
    measured = documents.withColumns({f"m_{k}": F.coalesce(v, F.lit(0.0)) for k, v in text_style(F.col("text")).items()}).drop("text")
    steps = {"distinct": [0.3, 0.5, 0.7, 0.85], "word_length": [0.4, 0.5, 0.7, 0.9], "signs": [0.005, 0.02, 0.05, 0.1], "long": [3.0, 5.0, 7.0]}
    values = [F.col(f"m_{k}") for k in ("long", "distinct", "word_length", "signs", "upper")]
    values += [(F.col(f"m_{k}") > x).cast("double") for k, cuts in steps.items() for x in cuts]
    named = measured.withColumn("style", array_to_vector(F.array(*values))).withColumn("n_tokens", F.col("m_n_tokens").cast("long"))
    return named.drop(*[c for c in named.columns if c.startswith("m_")])


def domain_posteriors(
    documents: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id", text_col: str = "text", most_rows: int = 20_000,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(doc_id, n_tokens, posterior, *keep) for every row; ``posterior`` has a probability for each of ``domains``.

    The classifier judges the style of a text. It is fitted to up to ``most_rows`` rows of ``labelled``
    (id, domain), chosen by a hash of their id. Without usable rows the probabilities are null.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1
    wanted = labelled.select(F.col(id_col).alias("doc_id"), number.alias("label")).where("label >= 0")
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    training = stored(_with_style(labelled_sample(texts, wanted, most_rows)), "domain-training")
    kept = {f"kept{i}": name for i, name in enumerate(keep)}
    rows = _with_style(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *[F.col(c).alias(k) for k, c in kept.items()]))
    kept_columns = [F.col(k).alias(c) for k, c in kept.items()]
    seen = [int(r[0]) for r in training.select("label").distinct().collect()]
    if len(seen) < 2:
        sure = [float(i in seen) if seen else None for i in range(len(domains))]
        return rows.select("doc_id", "n_tokens", F.array(*[F.lit(x).cast("double") for x in sure]).alias("posterior"), *kept_columns)
    model = LogisticRegression(featuresCol="style", family="multinomial", maxIter=40, regParam=1e-4, tol=1e-5).fit(training)
    found = vector_to_array("probability")
    return model.transform(rows).select(
        "doc_id", "n_tokens", F.array(*[found[i] if i < model.numClasses else F.lit(0.0) for i in range(len(domains))]).alias("posterior"),
        *kept_columns,
    )


def fit_rates(members: DataFrame, weights: list[float], total_tokens: float | None = None, tolerance: float = 1e-3) -> DataFrame:
    """``members`` (n_tokens, posterior, ...) with a ``rate`` of 0 or more for every document.

    ``weights`` are the domains' shares of the tokens wanted, ``total_tokens`` their sum; a domain with
    fewer tokens than its share then repeats its documents. Without ``total_tokens`` the domain of the
    largest weight is taken whole and the others are cut to their shares beside it; one that falls short
    of its share is taken whole too, and never makes the others smaller. Domains without any tokens can't
    be matched and are left out of the sum.

    All rates start at 1. A step moves each along the gradient of the squared gaps between the domains'
    tokens and their targets, and back to 0 where it would fall below. The gradient is scaled by how much
    the documents still taken share between the domains, so that domains which nearly coincide don't take
    many more steps than others; a step that doesn't help is repeated with more damping. Steps end when the
    targets are met, or when they hardly help any more; a warning then names what is left.
    """
    members = stored(members.withColumn("rate", F.lit(1.0)), "domain-members")
    domains = range(len(weights))
    n, p = F.col("n_tokens"), [F.col("posterior")[k] for k in domains]

    def sums(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """The domains' expected tokens, and how much the documents taken share between each two."""
        pairs = [F.sum(F.when(rate > 0, p[i] * p[j] * n)) for i in domains for j in domains]
        found = [float(x or 0) for x in members.agg(*[F.sum(x * n * rate) for x in p], *pairs).head()]
        return np.array(found[: len(weights)]), np.array(found[len(weights) :]).reshape(len(weights), -1)

    now, overlap = sums(F.col("rate"))
    there = now.tolist()
    usable = [k for k in domains if there[k] > 0 and weights[k] > 0]
    if not usable:
        return members
    share = sum(weights[k] for k in usable)
    main = max(usable, key=lambda k: weights[k])
    total = total_tokens if total_tokens is not None else there[main] / weights[main] * share
    wanted = np.array([total * weights[k] / share if k in usable else 0.0 for k in domains])
    if total_tokens is None:
        wanted = np.minimum(wanted, there)
    longest = max(float(np.linalg.eigvalsh(overlap)[-1]), 1.0)
    rate, damping, steps, small = F.col("rate"), 1e-9, 0, 0
    while np.abs(now - wanted).max() > tolerance * total and damping <= 2 and small < 3:
        move = np.linalg.solve(overlap + damping * longest * np.eye(len(weights)), now - wanted)
        tried = F.greatest(rate - reduce(Column.__add__, [x * F.lit(float(m)) for x, m in zip(p, move)]), F.lit(0.0))
        after, shared = sums(tried)
        before, left = np.linalg.norm(now - wanted), np.linalg.norm(after - wanted)
        if left >= before:
            damping *= 8
            continue
        small = small + 1 if left > before * 0.999 else 0
        rate, now, overlap, steps, damping = tried, after, shared, steps + 1, max(damping / 4, 1e-9)
        if steps % 8 == 0:  # keeps the expression short
            members, rate = stored(members.withColumn("rate", rate), "domain-rates"), F.col("rate")
    if np.abs(now - wanted).max() > tolerance * total:
        warnings.warn(f"No rates give the domains {wanted.round().tolist()} tokens; the nearest are {now.round().tolist()}", stacklevel=2)
    return members.withColumn("rate", rate)


def mix_domains(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], total_tokens: float | None = None, **options) -> DataFrame:
    """(doc_id, n_tokens, posterior, rate, copies) for every row of ``documents``, and the columns to ``keep``.

    ``copies`` is the rate rounded up or down by a hash of the id, so it is the same in every run and
    equals the rate on average. Null and empty texts have no tokens and get the rate of their style.
    """
    members = domain_posteriors(documents, labelled, list(weights), **options)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 24)) / (1 << 24)
    return fit_rates(members, list(weights.values()), total_tokens).withColumn("copies", F.floor(F.col("rate") + draw))
