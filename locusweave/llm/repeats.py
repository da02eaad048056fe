"""Removal of long passages that an earlier document already has, found by level-wise doubling.

Windows of a short length are compared first. Those that repeat across documents are extended to
twice the length and compared again, until windows of the full length are left; everything unique
drops out on the way. At the shortest length one window per neighbourhood is enough: every full
window keeps its smallest short window (its anchor), which is the same wherever the window occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusweave.llm.storage import stored
from locusweave.llm.words import NON_SPACE, find_words, join_hashes, marked, text_buffer, text_slices, window_hashes, within_text


def window_anchors(short: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` hashes, the position of its smallest one (the leftmost of equals)."""
    at = np.arange(len(short))
    size = 1
    while size < span:
        step = min(size, span - size)
        a, b = at[: len(at) - step], at[step:]
        at = np.where(short[b] < short[a], b, a)
        size += step
    return at


def block_hashes(anchor: np.ndarray, windows: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring usable windows with one anchor form a block.

    Returns the first window of each block, a hash of all the words that the block covers, and the
    number of the block of each window (-1: not usable).
    """
    same = np.zeros(len(anchor), bool)
    same[1:] = (anchor[1:] == anchor[:-1]) & usable[1:] & usable[:-1]
    first = np.flatnonzero(usable & ~same)
    number = np.where(usable, np.cumsum(usable & ~same) - 1, -1)
    size = np.bincount(number[usable], minlength=len(first))
    return first, join_hashes(join_hashes(windows[first], windows[first + size - 1]), size.astype(np.uint64)), number


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def anchor_table(documents: DataFrame, window_words: int) -> DataFrame:
    """(doc_id, short, right, left, block): a row for each anchor of the documents' windows.

    ``short`` is the hash of a quarter window at the anchor; ``right`` and ``left`` are those of the
    half windows that begin and end with it (null beyond the text), one of which lies in every full
    window with this anchor; ``block`` covers all full windows with this anchor.
    """
    quarter, half = window_words // 4, window_words // 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            words = find_words(*text_buffer(batch.column(1)), NON_SPACE)
            windows = window_hashes(words.hash, window_words)
            if not len(windows):
                continue
            short, middle = window_hashes(words.hash, quarter), window_hashes(words.hash, half)
            anchor = window_anchors(short, window_words - quarter + 1)
            first, block, _ = block_hashes(anchor, windows, within_text(words, window_words))
            at = anchor[first]
            text = np.searchsorted(words.first, first, "right") - 1
            fits_right = at + half <= words.first[text + 1]
            begin_left = at + quarter - half
            fits_left = begin_left >= words.first[text]
            right = np.where(fits_right, middle[np.minimum(at, len(middle) - 1)], 0)
            left = np.where(fits_left, middle[np.maximum(begin_left, 0)], 0)
            # A text that repeats itself has the same row many times; one says as much.
            whole_row = join_hashes(join_hashes(join_hashes(block, text.astype(np.uint64)), right), left)
            _, once = np.unique(whole_row, return_index=True)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(text[once])),
                    _signed(short[at][once]),
                    pa.array(right[once].view(np.int64), mask=~fits_right[once]),
                    pa.array(left[once].view(np.int64), mask=~fits_left[once]),
                    _signed(block[once]),
                ],
                ["doc_id", "short", "right", "left", "block"],
            )

    return documents.mapInArrow(rows, "doc_id long, short long, right long, left long, block long")


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that occur in more than one document."""
    return rows.groupBy(key).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select(key)


def _window_table(texts: DataFrame, window_words: int) -> DataFrame:
    """(doc_id, window) for the full windows in the listed blocks of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, blocks in zip(*(batch.column(i) for i in range(3))):
                if blocks.is_valid:
                    windows, block = _windows_and_blocks(text, window_words)
                    found = np.unique(windows[np.isin(block, np.array(blocks.values).view(np.uint64))])
                    yield pa.record_batch([pa.array([doc_id.as_py()] * len(found), pa.int64()), _signed(found)], ["doc_id", "window"])

    return texts.mapInArrow(rows, "doc_id long, window long")


def _windows_and_blocks(text: pa.Scalar, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the full windows of one text and of the block that each belongs to."""
    words = find_words(*text_buffer(pa.array([text.as_py()], pa.string())), NON_SPACE)
    windows = window_hashes(words.hash, window_words)
    if not len(windows):
        return windows, windows
    quarter = window_words // 4
    anchor = window_anchors(window_hashes(words.hash, quarter), window_words - quarter + 1)
    _, block, number = block_hashes(anchor, windows, np.ones(len(windows), bool))
    return windows, block[number]


def remove_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = 50
) -> DataFrame:
    """(doc_id, text, n_words, n_removed, kept_sha256) for every row of ``documents``.

    A word goes if it lies in a window of ``window_words`` words that also occurs in a document with
    a smaller id; the other words stay, joined by single spaces. Words are separated by ASCII white
    space. Windows are judged on the texts as given, so chains of copies leave the first in place.
    Null and empty texts have no words and stay empty. Rows with a null id take no part in the
    comparison and keep all their words. Windows are compared by 64-bit hashes.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    anchors = stored(anchor_table(texts.where("doc_id is not null"), window_words), "anchors")
    twice = anchors.join(_repeated(anchors, "short"), "short", "left_semi").select("doc_id", "right", "left", "block")
    halves = twice.select("doc_id", F.explode(F.array("right", "left")).alias("half")).where("half is not null")
    repeated = _repeated(halves, "half")
    candidates = stored(
        twice.join(repeated.toDF("right"), "right", "left_semi").select("doc_id", "block")
        .union(twice.join(repeated.toDF("left"), "left", "left_semi").select("doc_id", "block"))
        .distinct(),
        "repeated-anchors",
    )
    # A block that an earlier document has as a whole is settled. The first copy of each block stands
    # for all others when the single windows are compared.
    earliest = stored(candidates.groupBy("block").agg(F.min("doc_id").alias("first_id")), "earliest-blocks")
    judged = candidates.join(earliest, "block")
    open_blocks = judged.where("doc_id = first_id").groupBy("doc_id").agg(F.collect_list("block").alias("blocks"))
    windows = stored(_window_table(texts.join(open_blocks, "doc_id"), window_words), "windows")
    first_windows = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    later = windows.join(first_windows.where("first_id < last_id"), "window").where("doc_id > first_id")
    removed = (
        judged.where("doc_id > first_id").select("doc_id", "block")
        .union(later.select("doc_id", "window"))
        .groupBy("doc_id")
        .agg(F.collect_list("block").alias("removed"))
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            found = [_kept(text, removed, window_words) for text, removed in zip(batch.column(1), batch.column(2))]
            columns = list(zip(*found))
            yield pa.record_batch(
                [batch.column(0), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.string())],
                ["doc_id", "text", "n_words", "n_removed", "kept_sha256"],
            )

    return texts.join(removed, "doc_id", "left").select("doc_id", "text", "removed").mapInArrow(
        rows, "doc_id long, text string, n_words long, n_removed long, kept_sha256 string"
    )


def _kept(text: pa.Scalar, removed: pa.Scalar, window_words: int) -> tuple[str, int, int, str]:
    words = (text.as_py() or "").encode().split()
    kept = words
    if removed.is_valid:
        keys = np.array(removed.values).view(np.uint64)
        windows, block = _windows_and_blocks(text, window_words)
        gone = marked(np.flatnonzero(np.isin(block, keys) | np.isin(windows, keys)), window_words, len(words))
        kept = [word for word, out in zip(words, gone.tolist()) if not out]
    joined = b" ".join(kept)
    return joined.decode(), len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest()
