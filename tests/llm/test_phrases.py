import random
import re
from collections import Counter, defaultdict

import pytest

from locusweave.llm.phrases import mine_phrases


def expected(rows, min_count, top, longest=5):
    pieces = defaultdict(list)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces["und" if lang is None else lang] += [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered)]
    found = []
    for lang, runs in pieces.items():
        f = Counter(tuple(run[i : i + k]) for run in runs for k in range(1, longest + 1) for i in range(len(run) - k + 1))
        n = sum(map(len, runs))
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] == a}
        scored = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


# Made-up texts: a few words again and again, phrases that recur, odd separators, nulls, repeated rows.
def made_up_rows():
    rng = random.Random(4)
    words = ["the", "The", "of", "a", "été", "x", "y1", "İ"] + [f"w{i}" for i in range(30)]
    phrases = ["new york", "one two three four five six", "a a a a", "state of the art", "New\tYork  city"]

    def text():
        parts = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randrange(40))]
        return "".join(part + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " "]) for part in parts)

    rows = [(rng.choice(["en", "en", "fr", None, ""]), text()) for _ in range(300)]
    return rows + rows[:20] + [("en", None), ("en", ""), ("de", " . "), ("en", "state of the art " * 500)]


@pytest.mark.parametrize("options", [{}, {"first_batch": 20, "keys_at_once": 60}, {"first_batch": 4, "longest": 3}])
def test_matches_brute_force(spark, options):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, key int, n int")
    got = mine_phrases(docs, min_count=4, top=25, **options)
    assert sorted(map(tuple, got.collect())) == expected(rows, 4, 25, options.get("longest", 5))


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([("en", "one two"), ("en", None)], "lang string, text string")
    assert mine_phrases(docs).collect() == []
    assert mine_phrases(docs.limit(0)).collect() == []
    assert mine_phrases(docs, min_count=1).count() == 1


def test_common_first_words_are_not_reached(spark, monkeypatch):
    """Ten good phrases of rare words settle the search before it comes to the common ones."""
    from locusweave.llm import phrases

    rows = [("en", f"left{i} right{i}") for i in range(10)] * 5 + [("en", "so it is")] * 200
    looked_up = []

    def parts(keys, *rest):
        looked_up.append(keys.count())
        return original(keys, *rest)

    original = phrases._in_parts
    monkeypatch.setattr(phrases, "_in_parts", parts)
    got = mine_phrases(spark.createDataFrame(rows, "lang string, text string"), min_count=5, top=10, first_batch=20).collect()
    assert sorted(map(tuple, got)) == expected(rows, 5, 10)
    assert looked_up[0] == 20 and len(looked_up) == 4
