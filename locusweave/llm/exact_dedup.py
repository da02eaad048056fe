"""Exact duplicates by naming blocks of text, with DataFrame operations only.

Texts are cut into blocks of a fixed size. Sorting the distinct blocks gives each an integer name;
then neighbouring names are paired and the pairs named in the same way, until every document has one
name. Documents with equal names (and equally many blocks) have equal texts, without any reliance on
hashes being free of collisions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusweave.llm.storage import stored


def _sorted_names(rows: DataFrame, *keys: str) -> DataFrame:
    """The distinct ``keys`` in sorted order, each with an integer ``name`` of its own."""
    return rows.select(*keys).distinct().sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the ``name`` of each block in place of its text.

    The text of a block travels only to be sorted, once for each task that has it. Names are looked up
    by the block's hash, except where different blocks share one: those are looked up by their text.
    """
    names = stored(_sorted_names(blocks, "hash", "block").select("hash", "name"), "block-names")
    shared = stored(names.groupBy("hash").count().where("count > 1").select("hash"), "shared-hashes")
    if shared.isEmpty():
        return blocks.drop("block").join(names, "hash").drop("hash")
    mixed = blocks.join(shared, "hash", "left_semi")
    own = stored(_sorted_names(mixed, "hash", "block").withColumn("name", -1 - F.col("name")), "shared-hash-names")
    clear = blocks.drop("block").join(shared, "hash", "left_anti").join(names, "hash")
    return clear.drop("hash").unionByName(mixed.join(own, ["hash", "block"]).drop("hash", "block"))


def exact_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_characters: int = 8192,
    block_hash: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``documents``.

    Texts are equal when they are identical; a null text counts as an empty one. ``keep_id`` is the
    largest doc_id of the rows with the same text and ``kept`` marks one row with that id. A group in
    which every id is null keeps one of its rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    pieces = F.when(F.octet_length("text") <= block_characters, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_characters}}}"), F.lit(0))
    )
    blocks = (
        documents.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
        .select("doc_id", F.sha2("text", 256).alias("text_sha256"), pieces.alias("pieces"))
        .select("doc_id", "text_sha256", F.size("pieces").alias("blocks"), F.posexplode("pieces").alias("at", "block"))
        .withColumn("hash", block_hash(F.col("block")))
    )
    row = ["doc_id", "text_sha256", "blocks"]
    named = stored(_name_blocks(blocks).withColumn("rows", F.lit(1).cast("long")), "named-blocks")
    whole = named.where("blocks = 1").select(*row, "name", "rows")
    parts = named.where("blocks > 1")
    longest = parts.agg(F.max("blocks")).head()[0] or 1
    while longest > 1:
        pairs = stored(
            parts.groupBy(*row, F.floor(F.col("at") / 2).alias("at")).agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("right"),
                F.sum(F.when(F.col("at") == 0, F.col("rows")).otherwise(0)).alias("rows"),
            ),
            "block-pairs",
        )
        names = stored(_sorted_names(pairs.where("right is not null"), "left", "right"), "pair-names")
        # The last name of an odd number moves up as it is: only texts with as many blocks are compared.
        parts = pairs.join(names, ["left", "right"], "left").select(*row, "at", F.coalesce("name", "left").alias("name"), "rows")
        longest = -(-longest // 2)
    everything = stored(
        whole.union(parts.select(*row, "name", "rows")).groupBy(*row, "name").agg(F.sum("rows").alias("rows")), "named-documents"
    )
    groups = stored(
        everything.groupBy("blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")), "text-groups"
    )
    return everything.join(groups, ["blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("copy"), "text_sha256"
    ).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"
    )
