import random
import re

import pytest

from locusweave.llm.decontaminate import benchmark_windows, mark_benchmark_words, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow(text, items, n):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        k = min(n, len(w))
        for i in range(len(w) - k + 1 if k else 0):
            for at in range(len(own) - k + 1):
                if own[at : at + k] == w[i : i + k]:
                    hit.update(range(at, at + k))
                    found.add(str(item))
    return len(own), sorted(hit), sorted(found)


@pytest.mark.parametrize("at_once", [200_000, 40])
def test_marks_match_plain_search(spark, at_once):
    # Made-up benchmark items and documents that quote them.
    rng = random.Random(2)
    vocabulary = [f"W{i}" for i in range(50)] + ["École", "the", "1"]
    items = [(i, ", ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 14, 30])))) for i in range(12)]
    items += [(90, None), (91, ""), (92, " .. "), (93, items[0][1]), (None, "not an item at all")]
    docs = []
    for i in range(60):
        w = rng.choices(vocabulary, k=rng.randint(0, 60))
        quote = words(rng.choice(items[:12])[1])
        w[3:3] = quote[rng.randint(0, 2) :]
        docs.append((i, " - ".join(w).upper() if i % 2 else "\n".join(w), "old"))
    docs += [(None, None, "a"), (None, "", "b"), (7, docs[7][1], "c"), (8, items[3][1], None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = mark_benchmark_words(df, benchmark, n=10, windows_at_once=at_once).collect()
    known = [x for x in items if x[0] is not None]
    key = repr
    assert sorted(((r.doc_id, r.text, r.n_words, r.hit_words, r["items"]) for r in got), key=key) == sorted(
        ((d, t, *slow(t, known, 10)) for d, t, _ in docs), key=key
    )
    clean = remove_contaminated(df, benchmark, windows_at_once=at_once)
    assert clean.columns == df.columns
    assert sorted(map(tuple, clean.collect()), key=key) == sorted((x for x in docs if not slow(x[1], known, 10)[1]), key=key)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [tuple(r) for r in mark_benchmark_words(docs, none).collect()] == [(1, "some words", 2, [], [])]
    assert mark_benchmark_words(docs.limit(0), none).count() == 0


def test_marks_of_earlier_parts_are_kept(spark):
    # Made-up items; every document quotes two of them, whose windows fall in different parts.
    items = [(i, " ".join(f"i{i}w{k}" for k in range(6))) for i in range(8)]
    docs = [(i, f"{items[i][1]} between {items[(i + 3) % 8][1]}", "own") for i in range(8)] + [(8, "nothing of them", None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, earlier_items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_windows(benchmark, n=4).count() == 24
    marked = mark_benchmark_words(df, benchmark, n=4, windows_at_once=9)
    assert marked.columns == [*df.columns, "n_words", "hit_words", "items"]
    assert sorted(map(tuple, marked.collect())) == [(*d, *slow(d[1], items, 4)) for d in docs]
    assert [r.doc_id for r in remove_contaminated(df, benchmark, n=4, windows_at_once=9).collect()] == [8]


def test_items_without_id_are_found(spark):
    # Made-up items; one has no id, and one text is there with and without an id.
    items = [(None, "a text that nobody named"), (None, "shared by two of them"), (4, "shared by two of them")]
    docs = [(1, "see a text that nobody named here"), (2, "it is shared by two of them"), (3, "neither")]
    df, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.hit_words, r["items"]) for r in mark_benchmark_words(df, benchmark, n=5).collect()}
    assert got == {1: ([1, 2, 3, 4, 5], []), 2: ([2, 3, 4, 5, 6], ["4"]), 3: ([], [])}
    assert [r.doc_id for r in remove_contaminated(df, benchmark, n=5).collect()] == [3]
