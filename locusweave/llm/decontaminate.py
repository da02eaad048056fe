"""Training documents that contain passages of benchmark items.

The normalised word windows of all items form a hash set that every task holds. Document windows
found in it are compared word by word with the item's own, and the words they cover are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusweave.llm.storage import stored, with_text_columns
from locusweave.llm.words import ALPHANUMERIC, Words, find_words, text_buffer, window_hashes, within_text


def _window_text(data: np.ndarray, words: Words, at: int, length: int) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(words.start[at : at + length], words.end[at : at + length])).lower()


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", n: int = 10) -> DataFrame:
    """(length, hash, window, items): each distinct window of ``n`` item words and the items that have it.

    An item with fewer words is one window of its own length; an item without words has none. Items with
    a null id have windows like any other, but no name in ``items``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            words = find_words(data, offsets, ALPHANUMERIC, fold_case=True)
            found = []
            for i, item in enumerate(batch.column(0).to_pylist()):
                a, b = words.first[i : i + 2]
                length = min(n, b - a)
                hashes = window_hashes(words.hash[a:b], length) if length else []
                found += [(length, int(h), _window_text(data, words, a + k, length), item) for k, h in enumerate(hashes.view(np.int64) if length else [])]
            columns = list(zip(*found)) or [[]] * 4
            types = (pa.int32(), pa.int64(), pa.binary(), pa.string())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["length", "hash", "window", "item"])

    return (
        benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(rows, "length int, hash long, window binary, item string")
        .groupBy("length", "hash", "window")
        .agg(F.collect_set("item").alias("items"))
    )


class WindowSet:
    """Windows of one length: a bit table that most lookups end in, then sorted hashes, then the words."""

    def __init__(self, rows: list):
        rows = sorted(rows, key=lambda r: r["hash"] & (1 << 64) - 1)
        self.hashes = np.array([r["hash"] for r in rows], np.int64).view(np.uint64)
        self.windows = [bytes(r["window"]) for r in rows]
        self.items = [r["items"] for r in rows]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """(position, rows with that hash) for each of ``hashes`` that the set has."""
        near = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 20) - 1)])
        low, high = (np.searchsorted(self.hashes, hashes[near], side) for side in ("left", "right"))
        hit = low < high
        for at, a, b in zip(near[hit].tolist(), low[hit].tolist(), high[hit].tolist()):
            yield at, list(range(a, b))


def mark_benchmark_words(
    documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", n: int = 10, windows_at_once: int = 200_000,
) -> DataFrame:
    """``documents`` with n_words, hit_words (positions of words inside item windows) and items (their ids).

    Words are runs of ASCII letters, digits and characters outside ASCII; A-Z is lower-cased. Rows keep
    their place whatever their other columns hold; a null or empty text has no words and no hits.

    At most ``windows_at_once`` item windows are broadcast. A larger benchmark is taken in parts: the
    documents are scanned once for each, and the marks of earlier parts are kept.
    """
    windows = stored(benchmark_windows(benchmark, item_col, item_text_col, n), "benchmark-windows")
    parts = max(1, -(-windows.count() // windows_at_once))
    marked = documents
    for part in range(parts):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).collect()
        sets = {length: WindowSet([r for r in own if r["length"] == length]) for length in {r["length"] for r in own}}
        marked = _scan(marked, text_col, documents.sparkSession.sparkContext.broadcast(sets), earlier=part > 0)
        if part < parts - 1:
            marked = stored(marked, "partly-marked")
    return marked


def _scan(documents: DataFrame, text_col: str, sets, earlier: bool) -> DataFrame:
    # The new marks replace columns of their names, so earlier ones are carried under names of their own.
    prefix = "earlier_"
    while any(name.lower().startswith(prefix) for name in documents.columns):
        prefix += "_"
    carried = [prefix + name for name in ("hit_words", "items")] if earlier else []
    if earlier:
        documents = documents.withColumnsRenamed({name.removeprefix(prefix): name for name in carried}).drop("n_words")
    places = [documents.columns.index(name) for name in carried]

    def compute(batch: pa.RecordBatch, text_at: int) -> list[pa.Array]:
        data, offsets = text_buffer(batch.column(text_at))
        words = find_words(data, offsets, ALPHANUMERIC, fold_case=True)
        hit = np.zeros(len(words.hash) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for length, known in sets.value.items():
            hashes = window_hashes(words.hash, length)
            hashes_ok = within_text(words, length)
            for at, rows in known.find(hashes):
                if hashes_ok[at]:
                    seen = _window_text(data, words, at, length)
                    for row in rows:
                        if known.windows[row] == seen:
                            hit[at] += 1
                            hit[at + length] -= 1
                            items.setdefault(int(np.searchsorted(words.first, at, "right")) - 1, set()).update(known.items[row])
        inside = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
        cuts = np.searchsorted(inside, words.first)
        text = np.repeat(np.arange(len(batch)), np.diff(cuts))
        found = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(inside - words.first[text], pa.int32()))
        named = [sorted(items.get(i, ())) for i in range(len(batch))]
        if earlier:
            before = [batch.column(place).to_pylist() for place in places]
            found = pa.array([sorted({*a, *b}) for a, b in zip(before[0], found.to_pylist())], pa.list_(pa.int32()))
            named = [sorted({*a, *b}) for a, b in zip(before[1], named)]
        return [pa.array(np.diff(words.first), pa.int64()), found, pa.array(named, pa.list_(pa.string()))]

    return with_text_columns(documents, text_col, "n_words long, hit_words array<int>, items array<string>", compute).drop(*carried)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark window, with their own columns."""
    marked = mark_benchmark_words(
        documents.select(F.struct(*documents.columns).alias("row"), F.col(options.pop("text_col", "text")).cast("string").alias("text")),
        benchmark, **options,
    )
    return marked.where(F.size("hit_words") == 0).select("row.*")
