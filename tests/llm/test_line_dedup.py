import hashlib
import random
import re

import numpy as np

from locusweave.llm.line_dedup import drop_shared_lines, perfect_hash, perfect_slots


def key_of(line):
    return re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", line).translate({c: c + 32 for c in range(65, 91)})


def expected(rows, min_documents=3):
    """Plain count of every line over all rows with an id."""
    holders = {}
    for doc_id, text in rows:
        if doc_id is not None:
            for key in {key_of(line) for line in (text or "").split("\n")}:
                if len(key) >= 20:
                    holders.setdefault(key, []).append(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if doc_id is None or len(holders.get(key_of(x), [])) < min_documents or doc_id == max(holders[key_of(x)])
        ]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def test_lines_match_a_plain_count(spark):
    # Made-up lines: a common one, some with odd white space, case and letters, and unique ones.
    rng = random.Random(4)
    shared = ["The menu of this whole site", "  the MENU of this whole site\t", "É" * 19, "É" * 20, "é" * 20, "x" * 19, "", "İstanbul is a long city name"]
    rows = []
    for i in range(300):
        lines = rng.choices(shared, k=rng.randint(0, 6)) + [f"a line that only text {i // 2} has", "the menu of this whole site"] * (i % 3)
        rows.append((i, "\n".join(lines)))
    rows += [(None, "the menu of this whole site"), (7, "the menu of this whole site\r\nmore"), (900, None), (901, ""), (902, "\n\n"), (903, "a very long line " * 20_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, line string")
    for shard_lines in (1 << 18, 2):
        got = drop_shared_lines(docs, shard_lines=shard_lines).select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()
        assert sorted(map(tuple, got), key=str) == expected(rows)


def test_kept_text_and_commonest_line(spark):
    docs = spark.createDataFrame([(i, f"{i}\nread our terms of service\n") for i in range(4)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.most_documents) for r in drop_shared_lines(docs).collect()}
    assert got == {0: ("0\n", 4), 1: ("1\n", 4), 2: ("2\n", 4), 3: ("3\nread our terms of service\n", 0)}


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash_uses_each_slot_once():
    keys = np.random.default_rng(1).integers(0, 1 << 62, 20_000)
    levels = perfect_hash(keys)
    assert sorted(perfect_slots(levels, keys).tolist()) == list(range(len(keys)))
    assert sum(len(level) for level in levels) < 6 * len(keys)
