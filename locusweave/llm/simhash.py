"""Near duplicates by SimHash: texts whose fingerprints differ in a few bits.

Distinct fingerprints are gathered in buckets that any linked pair must share. Inside a bucket a
table of Hamming distances to many reference fingerprints (pivots) rules pairs out: by the triangle
inequality a pair within ``max_bits`` differs by at most ``max_bits`` in every distance. Only pairs
that pass are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusweave.llm.storage import stored
from locusweave.llm.words import mix
from locusweave.operators.graph import connected_components

FINGERPRINT_BITS = 64
PIVOTS = mix(np.arange(1, 33, dtype=np.uint64))


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """A bit is 1 if it is set in over half of the XXH64 values of the text's word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    digest = xxhash.xxh64_intdigest
    values = np.array([digest(joined[a:b], seed) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())], np.uint64)
    ones = np.zeros(FINGERPRINT_BITS, np.int64)
    for i in range(0, len(values), 1 << 16):
        bits = np.unpackbits(values[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(values), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) for every row; the fingerprint's 64 bits are held in a signed long."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column(1)), np.uint64, len(batch))
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        rows, "doc_id long, fingerprint long"
    )


def bucket_masks(max_bits: int, extra_blocks: int = 2) -> list[int]:
    """Bit masks of which at least one covers only equal bits of any pair within ``max_bits``.

    The bits are cut into ``max_bits + extra_blocks`` blocks; differing bits leave at least
    ``extra_blocks`` of them untouched.
    """
    n = max_bits + extra_blocks
    cuts = [FINGERPRINT_BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, extra_blocks)]


def blocks_for(fingerprints: int, max_bits: int, together: int = 8) -> int:
    """The fewest extra blocks (2 at least) with which so many random fingerprints fill no bucket above ``together``.

    Comparisons for each fingerprint thus stay about the same however large the table is.
    """
    extra = 2
    while fingerprints > together << FINGERPRINT_BITS * extra // (max_bits + extra):
        extra += 1
    return extra


def bucket_links(bucket: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``max_bits`` of one another inside each bucket.

    ``bucket`` is sorted. Pairs that earlier links already join are not repeated, so a dense bucket
    gives about as many links as it has members.
    """
    distance = np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    group = np.arange(len(values))
    left, right = [], []
    first = np.arange(len(values) - 1)
    step = 1
    while len(first := first[first + step < len(values)]):
        first = first[bucket[first] == bucket[first + step]]
        i = first[group[first] != group[first + step]]
        i = i[np.abs(distance[i] - distance[i + step]).max(axis=1, initial=0) <= max_bits]
        i = i[np.bitwise_count(values[i] ^ values[i + step]) <= max_bits]
        if len(i):
            left.append(values[i])
            right.append(values[i + step])
            a, b = group[i], group[i + step]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(group, up := group[group]):
                group = up
        step += 1
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(distinct: DataFrame, max_bits: int = 4, bucket_rows: int = 4096) -> DataFrame:
    """(a, b) links that connect all of the distinct ``fingerprint`` values within ``max_bits`` bits.

    A bucket of over ``bucket_rows`` values is dealt into pieces, and each pair of pieces becomes a
    bucket of its own, so no task has to hold more than two pieces at once.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in bucket_masks(max_bits, blocks_for(distinct.count(), max_bits))])
    keyed = distinct.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "fingerprint", "mask", F.col("bits").bitwiseAND(F.col("fingerprint")).alias("shared")
    )
    large = keyed.groupBy("mask", "shared").count().where(F.col("count") > bucket_rows).select(
        "mask", "shared", F.ceil(F.col("count") / bucket_rows).alias("pieces")
    )
    piece = F.pmod(F.xxhash64("fingerprint"), F.coalesce("pieces", F.lit(1)))
    buckets = (
        keyed.join(large, ["mask", "shared"], "left")
        .withColumn("piece", piece)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("pieces", F.lit(1)) - 1)))
        .select("fingerprint", F.xxhash64("mask", "shared", F.least("piece", "other"), F.greatest("piece", "other")).alias("bucket"))
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in _with_end(batches):
            if batch is not None:
                kept = tuple(
                    np.concatenate([old, new.to_numpy(zero_copy_only=False).view(old.dtype)])
                    for old, new in zip(kept, (batch.column(0), batch.column(1)))
                )
            whole = len(kept[0]) if batch is None else int(np.searchsorted(kept[0], kept[0][-1])) if len(kept[0]) else 0
            a, b = bucket_links(kept[0][:whole], kept[1][:whole], max_bits)
            kept = (kept[0][whole:], kept[1][whole:])
            if len(a):
                yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return buckets.repartition("bucket").sortWithinPartitions("bucket", "fingerprint").select(
        "bucket", "fingerprint"
    ).mapInArrow(rows, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def simhash_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    ``component_id`` is the smallest doc_id reachable over links between fingerprints that differ in
    at most ``max_bits`` bits. Texts without words (null, empty, white space) have fingerprint 0 and
    are linked like any other. Rows with a null id keep their fingerprint and share its component,
    but never name it.
    """
    marks = stored(fingerprints(documents, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = stored(fingerprint_links(distinct, max_bits), "fingerprint-links")
    members = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    named = distinct.join(members, distinct["fingerprint"] == members["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("root")
    )
    roots = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = named.join(roots, "root").select("fingerprint", "component_id")
    return marks.join(stored(components, "fingerprint-components"), "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )
