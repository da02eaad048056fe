import hashlib
import random

import pytest
from pyspark.sql import functions as F

from locusweave.llm.exact_dedup import exact_duplicates


@pytest.mark.parametrize("weak_hash", [False, True])
def test_groups_match_equal_texts(spark, weak_hash):
    # Made-up texts of few letters, so that blocks repeat in different places and orders.
    rng = random.Random(9)
    texts = ["".join(rng.choices(["aaaa", "bbbb", "é🙂é🙂"], k=rng.randint(0, 7))) for _ in range(150)]
    texts += [None, "", " ", "aaaa\n", "aaaa", "ab" * 5000, "ab" * 5000, "ab" * 5001]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = [(i, t, "x") for i, t in zip(ids, texts)] + [(None, "alone", "x"), (None, texts[5], "x"), (ids[3], texts[3], "x"), (ids[4], "other", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string")
    options = {"block_hash": lambda c: F.length(c).cast("long")} if weak_hash else {}
    got = [tuple(r) for r in exact_duplicates(docs, block_characters=4, **options).collect()]
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(t or "", []).append(i)
    sha = {t: hashlib.sha256(t.encode()).hexdigest() for t in groups}
    best = {sha[t]: (max((i for i in ids if i is not None), default=None), len(ids)) for t, ids in groups.items()}
    assert sorted((r[0] is None, r[0] or 0, r[4]) for r in got) == sorted((i is None, i or 0, sha[t or ""]) for i, t, _ in rows)
    assert all((r[1], r[2]) == best[r[4]] for r in got)
    kept = [r for r in got if r[3]]
    assert len(kept) == len(groups) == len({r[4] for r in kept}) and all(r[0] == r[1] for r in kept)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
