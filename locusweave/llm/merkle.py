"""A Merkle manifest of a dataset: a proof for every row that it belongs to the published root.

The rows of each group (a source, say) form a tree, and the groups' roots form one more. A row's rank in
its group, written in base 3, says where it stands on every level. Blocks of neighbouring ranks are
rolled up a digit at a time, each run of nodes nested in its parent, until one row holds the block's
whole tree; taking it apart again gives each leaf its siblings on all levels. The roots of the blocks are
nodes of a smaller tree that goes the same way, so no row ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusweave.llm.storage import stored

FAN = 3
PROOF = "array<struct<place:int,siblings:array<string>>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values in a row, each as ``-`` if null, else its length in UTF-8, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts), 256)


def proof_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it is the published one if the leaf is unchanged."""

    def parent(own: Column, step: Column) -> Column:
        left = F.slice(step["siblings"], F.lit(1), step["place"])
        right = F.slice(step["siblings"], step["place"] + 1, F.lit(FAN))
        return F.sha2(F.concat(F.array_join(left, ""), own, F.array_join(right, "")), 256)

    return F.aggregate(proof, leaf, parent)


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` (tree, hash, row, ...) with their ``rank`` in the tree, from 0, and the tree's ``size``.

    All rows are sorted at once, by ranges, so that a tree may span many tasks. A row's rank is its place
    in its task plus the rows of its tree in the tasks before.
    """
    sorted_rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(sorted_rows.select("tree", "hash", "row", F.monotonically_increasing_id().alias("at")).withColumn("task", F.shiftright("at", 33)), "ordered-nodes")
    tree = Window.partitionBy("tree")
    runs = placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "task", "first", F.sum("n").over(tree).alias("size"),
        F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    return placed.join(runs, ["tree", "task"]).select("tree", (F.col("at") - F.col("first") + F.col("before")).alias("rank"), "size", "hash", "row")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, block, size, hash, kids): a row for each block of ``FAN ** levels`` nodes, with its whole tree."""
    digits = [(F.floor(F.col("rank") / FAN**k) % FAN).cast("int").alias(f"digit{k}") for k in range(levels)]
    block = F.floor(F.col("rank") / FAN**levels).alias("block")
    rolled = nodes.select("tree", block, "size", *digits, "hash", F.col("row").alias("below")).repartition("tree", "block")
    for k in range(levels):
        run = F.array_sort(F.collect_list(F.struct(F.col(f"digit{k}").alias("place"), "hash", "below")))
        joined = F.sha2(F.array_join(F.transform("below", lambda kid: kid["hash"]), ""), 256)
        # A tree that already has a single node left goes up as it is.
        own = F.when(F.col("size") > FAN**k, joined).otherwise(F.col("below")[0]["hash"])
        above = ["tree", "block", "size", *[f"digit{j}" for j in range(k + 1, levels)]]
        rolled = rolled.groupBy(*above).agg(run.alias("below")).select(*above, own.alias("hash"), "below")
    return rolled.withColumnRenamed("below", "kids")


def _roll_up(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of ``nodes``, those of the blocks' roots, and so on; then (tree, hash) of each tree."""
    tiers = []
    while True:
        tiers.append(stored(_blocks(nodes, levels), "merkle-blocks"))
        if (tiers[-1].agg(F.max("block")).head()[0] or 0) == 0:
            return tiers, tiers[-1].select("tree", "hash")
        nodes = tiers[-1].select(
            "tree", F.col("block").alias("rank"), F.ceil(F.col("size") / FAN**levels).alias("size"), "hash", F.struct("tree", "block").alias("row")
        )


def _take_apart(blocks: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """(row, proof, subroot) for every node in ``blocks``; ``above`` has (tree, block, proof, subroot) of their roots.

    A block meets the proof of its root in one grouping; its nodes then come out of the nested tree.
    """
    kids = blocks.schema["kids"].dataType.simpleString()
    both = blocks.select("tree", "block", "size", "kids", F.lit(None).cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot")).unionByName(
        above.select("tree", "block", F.lit(None).cast("long").alias("size"), F.lit(None).cast(kids).alias("kids"), "proof", "subroot")
    )
    whole = both.groupBy("tree", "block").agg(*[F.first(name, ignorenulls=True).alias(name) for name in ("size", "kids", "proof", "subroot")])

    def leaves(run: Column, proof: Column, level: int) -> Column:
        def one(kid: Column) -> Column:
            others = F.transform(F.filter(run, lambda x: x["place"] != kid["place"]), lambda x: x["hash"])
            step = F.array(F.struct(kid["place"].alias("place"), others.alias("siblings")))
            longer = F.when(F.col("size") > FAN**level, F.concat(step, proof)).otherwise(proof)
            return leaves(kid["below"], longer, level - 1) if level else F.struct(kid["below"].alias("row"), longer.alias("proof"))

        return F.flatten(F.transform(run, one)) if level else F.transform(run, one)

    return whole.select("subroot", F.explode(leaves(F.col("kids"), F.col("proof"), levels - 1)).alias("leaf")).select("leaf.row", "leaf.proof", "subroot")


def merkle_manifest(
    rows: DataFrame, leaf_col: str = "leaf", group_col: str = "source", order_col: str = "doc_id", keep: tuple[str, ...] = (), levels: int = 5
) -> DataFrame:
    """(order_col, leaf, subroot, root, proof, *keep) for every one of ``rows``, which have their ``leaf_col`` hash.

    Within a group the leaves stand in the order of ``order_col`` (nulls first, then by leaf); every three
    neighbours are hashed into a node until one is left, the group's ``subroot``. The subroots, ordered by
    group (null first, then by bytes), give ``root`` in the same way. ``proof`` lists for each level the
    leaf's place in its run and the hashes of the others, from the leaf to the root; :func:`proof_root` folds
    it. Repeated rows are leaves of their own. ``keep`` names further columns, of sortable types, to return.
    An empty table gives no rows.
    """
    names = [order_col, *keep]
    carried = F.struct(F.col(leaf_col).alias("leaf"), *[F.col(name).alias(f"v{i}") for i, name in enumerate(names)])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    nodes = rows.select(tree.alias("tree"), F.col(order_col).alias("place"), F.col(leaf_col).alias("hash"), carried.alias("row"))
    tiers, subroots = _roll_up(_ranked(nodes, "place", "hash"), levels)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "hash", F.struct("tree", "hash").alias("row"))
    upper, top = _roll_up(_ranked(groups, "place"), levels)
    root = (top.head() or [None, None])[1]
    above = top.select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot"))
    for blocks in reversed(upper[1:]):
        above = _take_apart(blocks, above, levels).select("row.tree", "row.block", "proof", "subroot")
    above = _take_apart(upper[0], above, levels).select("row.tree", F.lit(0).cast("long").alias("block"), "proof", F.col("row.hash").alias("subroot"))
    for blocks in reversed(tiers[1:]):
        above = _take_apart(blocks, above, levels).select("row.tree", "row.block", "proof", "subroot")
    first, *rest = [F.col(f"row.v{i}").alias(name) for i, name in enumerate(names)]
    return _take_apart(tiers[0], above, levels).select(first, "row.leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof", *rest)
