import random
import re

import numpy as np
import xxhash

from locusweave.llm.simhash import blocks_for, bucket_masks, fingerprint, fingerprint_links, simhash_groups

# The texts below are made up for the tests.
WORDS = [f"w{i}" for i in range(300)]


def slow_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def components(marks, max_bits=4):
    """doc_id -> smallest reachable doc_id, comparing every pair."""
    root = {d: d for d in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_equals_the_plain_definition():
    rng = random.Random(3)
    texts = ["", None, " \n\t", "one", "Une École ÉTÉ", "a b c", "a b c d", "A B c d", "x " * 40]
    texts += [" ".join(rng.choices(WORDS, k=n)) for n in (5, 17, 400)]
    assert [fingerprint(t) for t in texts] == [slow_fingerprint(t) for t in texts]


def test_masks_leave_equal_bits_for_every_close_pair():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 4)):
            b ^= 1 << bit
        for extra in (2, 3, 4):
            assert any(a & m == b & m for m in bucket_masks(4, extra))


def test_buckets_stay_small_as_the_table_grows():
    assert [blocks_for(n, 4) for n in (0, 10**6, 10**8, 10**9, 10**10)] == [2, 2, 3, 3, 4]
    for n in (10**6, 10**8, 10**10):
        masks = bucket_masks(4, blocks_for(n, 4))
        assert n / 2 ** min(m.bit_count() for m in masks) <= 16 and len(masks) <= 70


def test_groups_match_all_pairs_with_odd_rows(spark):
    rng = random.Random(7)
    rows = []
    for g in range(12):
        words = rng.choices(WORDS, k=200)
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            copy[rng.randrange(200)] = "changed"
            rows.append(" ".join(copy))
    rows += [None, "", "  ", "short text", "short text", "long " * 5000]
    data = [(i * 3 + 1, t, "x") for i, t in enumerate(rows)]
    rng.shuffle(data)
    docs = spark.createDataFrame(data, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    marks = {d: slow_fingerprint(t) for d, t, _ in data}
    assert {d: f & (1 << 64) - 1 for d, (f, _) in got.items()} == marks
    assert {d: c for d, (_, c) in got.items()} == components(marks)


def test_large_buckets_are_split_without_losing_links(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    values = {centre}
    while len(values) < 120:
        values.add(centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = fingerprint_links(df, bucket_rows=10).collect()
    root = {v: v for v in signed}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
        root[top(a)] = top(b)
    assert len({top(v) for v in signed}) == 1
    assert len(links) < 120 * 119 / 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_groups(docs).columns == ["doc_id", "fingerprint", "component_id"]
    assert simhash_groups(docs).count() == 0
