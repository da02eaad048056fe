import hashlib
import random
import re

import pytest

from locusweave.llm.repeats import remove_repeated_passages


def slow(rows, k):
    """Every window of every text against every window of the earlier ones."""
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - k + 1):
            first.setdefault(tuple(words[d][i : i + k]), d)
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - k + 1):
            if first[tuple(w[i : i + k])] < d:
                gone.update(range(i, i + k))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = (kept, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("k", [8, 50])
def test_matches_plain_comparison_of_all_windows(spark, k):
    # Made-up texts: random words with passages copied between them, and odd rows.
    rng = random.Random(k)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "Ω"]
    passages = [rng.choices(vocabulary, k=n) for n in (k - 1, k, k + 1, 2 * k, 5 * k)]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randint(0, 4 * k))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            passage = rng.choice(passages)
            cut = rng.randint(0, len(passage) // 3)
            words[at:at] = passage[cut:]
        rows.append("\n".join(words) if i % 3 else "  ".join(words))
    rows += [None, "", " \t ", "by " * 300, "by " * 200, rows[5], rows[5], "\n".join(passages[4] * 3)]
    data = [(i * 7 % 101, t, 1) for i, t in enumerate(rows)]
    docs = spark.createDataFrame(data, "doc_id long, text string, block int")
    got = {r[0]: tuple(r)[1:] for r in remove_repeated_passages(docs, window_words=k).collect()}
    assert got == slow([r[:2] for r in data], k)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (1, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect()} == {None: 0, 1: 0}
