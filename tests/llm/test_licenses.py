import random
import re

from locusweave.llm.licenses import NOTICES, PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def slow_places(text):
    own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [
        (at, n.label)
        for n in PHRASES
        for at in range(len(own))
        if own[at : at + len(n.text.split())] == n.text.split()
    ]
    return len(own), sorted(found)


def test_phrases_match_plain_search_and_notices_are_named(spark):
    # Made-up texts with licence phrases between other words.
    rng = random.Random(4)
    parts = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "è", "word"]
    parts += ["Under the MIT License", "Apache License, Version 2.0", "CC BY-NC"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(150)]
    texts += [None, "", "cc by", "nc cc by", "cc by nc " * 2000]
    docs = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(docs, "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in scan_licenses(df).collect()}
    for i, text, _ in docs:
        assert (got[i].n_words, sorted((p.word, p.label) for p in got[i].places)) == slow_places(text)
        assert {p.label for p in got[i].places} <= set(got[i].labels)
        assert 0 <= got[i].score <= 1


def test_each_notice_is_found_with_small_changes(spark):
    rows = []
    for i, notice in enumerate(NOTICES):
        w = notice.text.split()
        changed = list(w)
        changed.remove(next(x for x in w if x not in notice.key.split()))
        rows.append((i, "Some file. " + " ".join(changed).upper() + " and more."))
    rows.append((99, "permission is granted by the public to use free software in the general domain"))
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, notice in enumerate(NOTICES):
        assert notice.label in got[i].labels and got[i].score > 0.8
    assert got[99].labels == [] and got[99].score == 0


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
