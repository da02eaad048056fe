import os
import random

import numpy as np

from locusweave.llm.token_counts import PIECES, apply_edits, build_tree, edit_text, piece_counter, set_leaves, token_trees, _PIECE

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PARTS = ["the", " ", "  ", "\n", "'re", "'r", "e", "'", "word", "12", "3", "é", "!", "?!", "\t ", "a", "s", "日本", " x"]


def plain_edit(text, edits):
    out, at = [], 0
    for e in sorted(edits, key=lambda e: (e["start"], e["length"])):
        start = min(max(e["start"], at), len(text))
        out += [text[at:start], e["text"] or ""]
        at = min(start + max(e["length"], 0), len(text))
    return "".join([*out, text[at:]])


def test_counts_after_edits_equal_a_full_encoding():
    # Made-up texts of parts that join or split when their neighbours change.
    rng = random.Random(11)
    counter = piece_counter(RANKS)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 25)))
        pieces = _PIECE.findall(text)
        lengths = np.array([len(p) for p in pieces] or [0], np.int32)
        tree = build_tree(counter.counts(pieces) or [0])
        for _ in range(3):  # edits upon edits
            edits = [
                {"start": rng.randint(0, len(text) + 2), "length": rng.randint(0, 4), "text": "".join(rng.choices([*PARTS, ""], k=rng.randint(0, 3)))}
                for _ in range(rng.randint(0, 4))
            ]
            expected = plain_edit(text, edits)
            text, _ = edit_text(text, lengths, tree, edits, counter)
            assert text == expected
            assert tree[1] == len(counter.encoding.encode_ordinary(text)) and lengths.sum() == len(text)
            size = len(tree) // 2
            assert all(tree[i] == tree[2 * i] + tree[2 * i + 1] for i in range(1, size))


def test_only_the_touched_region_is_encoded(spark):
    text = "some words " * 5000
    docs = spark.createDataFrame(
        [(1, text, [(300, 4, "other")], 1), (2, None, [(0, 0, "new text")], 2), (3, "", None, 3), (4, text, None, 4), (5, "all", [(0, 9, None)], 5)],
        "doc_id long, text string, edits array<struct<start: int, length: int, text: string>>, tree int",
    )
    got = {r.doc_id: r for r in apply_edits(token_trees(docs, RANKS, keep=("edits",)), RANKS).collect()}
    assert got[1].pieces_encoded < 8 and got[4].pieces_encoded == 0
    count = len(piece_counter(RANKS).encoding.encode_ordinary(text))
    assert [(got[i].tokens_before, got[i].text) for i in (3, 4)] == [(0, ""), (count, text)]
    assert (got[2].tokens_before, got[2].tokens_after, got[5].tokens_after, got[5].text) == (0, 2, 0, "")
    assert apply_edits(token_trees(docs.limit(0), RANKS, keep=("edits",)), RANKS).count() == 0


def test_set_leaves_updates_all_sums():
    tree = build_tree(list(range(11)))
    set_leaves(tree, 3, [0, 7, 1])
    assert tree.tolist() == build_tree([0, 1, 2, 0, 7, 1, *range(6, 11)]).tolist()
    assert PIECES
