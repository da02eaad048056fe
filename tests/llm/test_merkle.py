import hashlib
import random

import pytest
from pyspark.sql import functions as F

from locusweave.llm.merkle import leaf_hash, merkle_manifest, proof_root


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root of a list of hashes and, for each, its siblings from the bottom to the top."""
    proofs, where, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = nodes[at // 3 * 3 : at // 3 * 3 + 3]
            proofs[i].append((at % 3, run[: at % 3] + run[at % 3 + 1 :]))
            where[i] = at // 3
        nodes = [sha(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for doc_id, source, text in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text)]
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, sha(*fields), doc_id))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[2] for x in sorted(groups[s])]) for s in order}
    root, tops = tree([trees[s][0] for s in order])
    return sorted(
        ((x[3], x[2], trees[s][0], root, proof + top) for s, top in zip(order, tops) for x, proof in zip(sorted(groups[s]), trees[s][1])), key=str
    )


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_proofs_match_plain_trees(spark, levels):
    # Made-up rows: a hot group, groups of one to ten rows, null and empty names, repeated rows.
    rng = random.Random(2)
    rows = [(i, "hot", f"text {i}") for i in range(90)] + [(1000 + 10 * g + i, f"é{g}", "x" * i) for g in range(11) for i in range(g + 1)]
    rows += [(5, None, None), (6, None, ""), (7, "", "a\nb"), (None, "hot", "no id"), (3, "hot", "text 3"), (8, "~", "last")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, root int").withColumn("leaf", leaf_hash(F.col("doc_id"), F.col("source"), F.col("text")))
    got = merkle_manifest(docs, keep=("text",), levels=levels).withColumn("folded", proof_root(F.col("leaf"), F.col("proof"))).collect()
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [(s.place, s.siblings) for s in r.proof]) for r in got]
    assert sorted(found, key=str) == expected(rows)
    assert all(r.folded == r.root for r in got)
    texts = {(i, sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, s, t)])): t for i, s, t in rows}
    assert all(r.text == texts[r.doc_id, r.leaf] for r in got)


def test_changed_row_gives_another_root(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    docs = docs.withColumns({"leaf": leaf_hash(F.col("doc_id")), "received": leaf_hash(F.col("doc_id") + (F.col("doc_id") == 7).cast("int"))})
    got = merkle_manifest(docs, keep=("received",))
    assert [r.doc_id for r in got.where(proof_root(F.col("received"), F.col("proof")) != F.col("root")).collect()] == [7]


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "s", "abc")], "doc_id long, source string, leaf string")
    assert [tuple(r) for r in merkle_manifest(docs).collect()] == [(1, "abc", "abc", "abc", [])]
    assert merkle_manifest(docs.where("doc_id > 1")).count() == 0
