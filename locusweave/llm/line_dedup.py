"""Removal of lines that many documents share, such as menus, notices and footers.

Lines found in enough documents go into an index: for each range of line hashes (a shard) a minimal
perfect hash gives every line a slot, and plain arrays hold the slot's fingerprint, number of documents
and last document. The documents' line hashes are dealt out by range, so a task reads few shards, and
a line that a third of all documents share is still looked up by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusweave.llm.storage import file_system, new_folder, stored
from locusweave.llm.words import mix, text_slices

HASH_BITS = 63
SHARD_LINES = 1 << 18


def line_hashes(lines: list[bytes], min_characters: int) -> list[int]:
    """A 63-bit hash of each line, or -1 for lines of fewer than ``min_characters``.

    ASCII white space at both ends and the case of A-Z don't count.
    """
    found = []
    for line in lines:
        key = line.strip(b" \t\n\r\x0b\x0c").lower()
        long_enough = len(key) >= min_characters and (len(key) >= 4 * min_characters or len(key.decode()) >= min_characters)
        found.append(xxhash.xxh3_64_intdigest(key) >> 1 if long_enough else -1)
    return found


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys.astype(np.uint64) + seed) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash of distinct ``keys``.

    On each level the keys that have a slot to themselves stay; the others move on to the next one.
    """
    levels = []
    while len(keys):
        at = _slots(keys, len(levels), 2 * len(keys))
        taken = np.bincount(at, minlength=2 * len(keys))
        levels.append(taken == 1)
        keys = keys[taken[at] > 1]
    return levels


def perfect_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key, from 0; keys that the hash wasn't made for get any slot or -1."""
    found, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for number, level in enumerate(levels):
        at = _slots(keys[left], number, len(level))
        alone = level[at]
        found[left[alone]] = before + np.cumsum(level)[at[alone]] - 1
        before += int(level.sum())
        left = left[~alone]
    return found


def _shard(lines: pa.Table) -> pa.Table:
    """One row for the lines of a shard: the levels of their hash, then an array for each column."""
    keys = lines["line"].to_numpy()
    levels = perfect_hash(keys)
    order = np.argsort(perfect_slots(levels, keys))
    arrays = [lines[name].to_numpy()[order].astype(np.int64).tobytes() for name in ("line", "documents", "last_id")]
    return pa.table(
        {
            "shard": pa.array([lines["shard"][0].as_py()], pa.int64()),
            "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int64())),
            "levels": pa.array([[np.packbits(x).tobytes() for x in levels]], pa.list_(pa.binary())),
            **{name: pa.array([x], pa.binary()) for name, x in zip(("fingerprints", "counts", "last_ids"), arrays)},
        }
    )


class _Shard:
    """A shard read from the index; one without lines has no folder."""

    def __init__(self, index: str, number: int):
        files, root = file_system(index)
        folder = f"{root}/shard={number}"
        self.levels = []
        self.columns = [np.zeros(0, np.int64)] * 3
        if files.get_file_info(folder).type != fs.FileType.NotFound:
            row = pq.read_table(folder, filesystem=files, partitioning=None).to_pylist()[0]
            self.levels = [np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool) for n, x in zip(row["sizes"], row["levels"])]
            self.columns = [np.frombuffer(row[name], np.int64) for name in ("fingerprints", "counts", "last_ids")]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of ``keys`` are in the shard, then the counts and last documents of these."""
        fingerprints, counts, last_ids = self.columns
        slots = perfect_slots(self.levels, keys)
        known = np.flatnonzero(slots >= 0)
        known = known[fingerprints[slots[known]] == keys[known]]
        return known, counts[slots[known]], last_ids[slots[known]]


def shared_line_index(lines: DataFrame, min_documents: int, shard_lines: int = SHARD_LINES) -> tuple[str, int]:
    """Write the index of the ``lines`` (doc_id, line) that ``min_documents`` have.

    Returns its folder and the number of leading hash bits that name a shard. Their number follows
    from the number of lines, so that a shard holds about ``shard_lines`` at most.
    """
    counted = lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id"))
    shared = stored(counted.where(F.col("documents") >= min_documents), "shared-lines")
    bits = max(1, (shared.count() // shard_lines).bit_length())
    folder = new_folder(lines.sparkSession, "line-index")
    shards = shared.withColumn("shard", F.shiftright("line", HASH_BITS - bits)).groupBy("shard").applyInArrow(
        _shard, "shard long, sizes array<long>, levels array<binary>, fingerprints binary, counts binary, last_ids binary"
    )
    shards.write.partitionBy("shard").parquet(folder)
    return folder, bits


def _lines_to_drop(lines: DataFrame, index: str, bits: int) -> DataFrame:
    """(doc_id, line, documents) for the lines that a later document has too."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = None, None
        for batch in batches:
            doc_ids, keys = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            numbers = keys >> (HASH_BITS - bits)
            for wanted in np.unique(numbers).tolist():
                if wanted != number:
                    number, shard = wanted, _Shard(index, wanted)
                own = np.flatnonzero(numbers == wanted)
                known, counts, last_ids = shard.find(keys[own])
                early = doc_ids[own[known]] < last_ids
                at = own[known[early]]
                yield pa.record_batch([pa.array(doc_ids[at]), pa.array(keys[at]), pa.array(counts[early])], ["doc_id", "line", "documents"])

    # Sorted, so that a task holds one shard at a time; by document too, so that a common line is split.
    dealt = lines.repartitionByRange("line", "doc_id").sortWithinPartitions("line")
    return dealt.mapInArrow(rows, "doc_id long, line long, documents long")


def drop_shared_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_characters: int = 20, min_documents: int = 3,
    shard_lines: int = SHARD_LINES,
) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped, most_documents, kept_sha256) for every row of ``documents``.

    A line of at least ``min_characters`` that at least ``min_documents`` rows have stays only in the
    document with the largest id; all its places there stay. Lines are compared without white space at
    their ends and without regard to the case of A-Z, by 63-bit hashes. ``most_documents`` is the number
    of rows that share the commonest line dropped (0: none dropped).

    A null or empty text is one empty line. Rows with a null id aren't compared and keep all lines; rows
    with the same id lose the same lines.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            found = [np.unique(line_hashes((text.as_py() or "").encode().split(b"\n"), min_characters)) for text in batch.column(1)]
            found = [keys[keys >= 0] for keys in found]
            doc_ids = np.repeat(batch.column(0).to_numpy(), [len(keys) for keys in found])
            yield pa.record_batch([pa.array(doc_ids), pa.array(np.concatenate(found).astype(np.int64))], ["doc_id", "line"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            kept, n_lines, n_dropped = [], [], []
            for text, dropped in zip(batch.column(1), batch.column(2)):
                lines = (text.as_py() or "").encode().split(b"\n")
                left = lines
                if dropped.is_valid:
                    gone = set(dropped.as_py())
                    left = [line for line, key in zip(lines, line_hashes(lines, min_characters)) if key not in gone]
                kept.append(b"\n".join(left))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(left))
            yield pa.record_batch(
                [
                    batch.column(0), pa.array([x.decode() for x in kept], pa.string()), pa.array(n_lines, pa.int64()),
                    pa.array(n_dropped, pa.int64()), batch.column(3), pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                ],
                ["doc_id", "text", "n_lines", "n_dropped", "most_documents", "kept_sha256"],
            )

    lines = stored(texts.where("doc_id is not null").mapInArrow(hashes, "doc_id long, line long"), "line-hashes")
    index, bits = shared_line_index(lines, min_documents, shard_lines)
    dropped = _lines_to_drop(lines, index, bits).groupBy("doc_id").agg(
        F.collect_set("line").alias("dropped"), F.max("documents").alias("most_documents")
    )
    marked = texts.join(dropped, "doc_id", "left").select("doc_id", "text", "dropped", F.coalesce("most_documents", F.lit(0)).alias("most_documents"))
    return marked.mapInArrow(cut, "doc_id long, text string, n_lines long, n_dropped long, most_documents long, kept_sha256 string")
