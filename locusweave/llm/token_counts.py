"""Token counts that follow edits without encoding whole documents again.

The tokenizer splits a text into pieces before it encodes them one by one. Each document keeps its
pieces' token counts as the leaves of a segment tree whose inner nodes are sums. An edit is encoded
together with the two pieces before it and as many after it as it takes for the old and new pieces to
begin at the same place again; then only the sums above those leaves change.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusweave.llm.words import text_slices

#: How the tokenizer splits a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = regex.compile(PIECES)


class PieceCounter:
    """Tokens of single pieces; those seen so far are remembered up to ``cached_pieces``."""

    def __init__(self, rank_file: str, cached_pieces: int = 500_000):
        with open(rank_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.limit, self.known = cached_pieces, {}

    def counts(self, pieces: list[str]) -> list[int]:
        if len(self.known) > self.limit:
            self.known = {}
        for piece in set(pieces).difference(self.known):
            self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return list(map(self.known.__getitem__, pieces))


_counters: dict[str, PieceCounter] = {}


def piece_counter(rank_file: str) -> PieceCounter:
    """The counter of this Python process, kept from task to task."""
    if rank_file not in _counters:
        _counters[rank_file] = PieceCounter(rank_file)
    return _counters[rank_file]


def build_tree(counts: list[int]) -> np.ndarray:
    """Node ``i`` is the sum of nodes ``2i`` and ``2i + 1``; the second half are the leaves."""
    size = 1 << max(0, len(counts) - 1).bit_length()
    tree = np.zeros(2 * size, np.int32)
    tree[size : size + len(counts)] = counts
    while size > 1:
        tree[size // 2 : size] = tree[size : 2 * size].reshape(-1, 2).sum(axis=1)
        size //= 2
    return tree


def set_leaves(tree: np.ndarray, first: int, values: list[int]) -> None:
    """Change neighbouring leaves and the sums above them."""
    a = len(tree) // 2 + first
    b = a + len(values)
    tree[a:b] = values
    while a > 1:
        a, b = a // 2, (b + 1) // 2
        tree[a:b] = tree[2 * a : 2 * b].reshape(-1, 2).sum(axis=1)


def edit_text(text: str, lengths: np.ndarray, tree: np.ndarray, edits: list[dict], counter: PieceCounter) -> tuple[str, int]:
    """Apply the edits to the text, its pieces' ``lengths`` and their ``tree``, the last two in place.

    Returns the new text and how many pieces were encoded. Leaves keep their places: where pieces have
    changed, the first leaf holds the sum of the new ones and the others nothing.
    """
    parts, at, moved, spans = [], 0, 0, []  # spans: where each edit begins and ends, in the old and the new text
    for edit in sorted(edits, key=lambda e: (e["start"], e["length"])):
        start = min(max(edit["start"], at), len(text))
        end, added = min(start + max(edit["length"], 0), len(text)), edit["text"] or ""
        spans.append((start, end, start + moved, start + moved + len(added)))
        moved += len(added) - (end - start)
        parts += [text[at:start], added]
        at = end
    new = "".join([*parts, text[at:]])

    begins = np.concatenate(([0], np.cumsum(lengths)))

    def leaf_before(position: int) -> int:
        """The leaf two pieces before the one at this position of the old text, for "'", "r" and "e"."""
        leaf = min(int(np.searchsorted(begins, position, "right")) - 1, len(lengths) - 1)
        for _ in range(2):
            leaf = max(0, int(np.searchsorted(begins, begins[leaf] - 1, "right")) - 1)
        return leaf

    encoded, shift, k = 0, 0, 0
    while k < len(spans):
        first, leaf, last, pieces = k, leaf_before(spans[k][0]), len(lengths), []
        for match in _PIECE.finditer(new, int(begins[leaf]) + shift):
            here = match.start()
            while k < len(spans) and spans[k][2] <= here:
                shift = spans[k][3] - spans[k][1]
                k += 1
            if k > first and here >= spans[k - 1][3]:
                same = int(np.searchsorted(begins, here - shift))
                if begins[same] == here - shift and same > leaf and (k == len(spans) or leaf_before(spans[k][0]) >= same):
                    last = same  # from here on the old pieces stand
                    break
            pieces.append(match[0])
        else:
            k = len(spans)
        encoded += len(pieces)
        rest = [0] * (last - leaf - 1)
        set_leaves(tree, leaf, [sum(counter.counts(pieces)), *rest])
        lengths[leaf:last] = [sum(map(len, pieces)), *rest]
    return new, encoded


def token_trees(documents: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, text, lengths, tree, <keep>...): every text with its pieces' lengths and token counts.

    A null text is an empty one; its only leaf is 0. The root of the tree (its second element) is the
    number of tokens.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(rank_file)
        for batch in (part for whole in batches for part in text_slices(whole, 1, 1 << 20)):
            lengths, trees = [], []
            for text in batch.column(1):
                pieces = _PIECE.findall(text.as_py() or "")
                lengths.append(np.fromiter(map(len, pieces), np.int32, len(pieces)) if pieces else np.zeros(1, np.int32))
                trees.append(build_tree(counter.counts(pieces) or [0]))
            made = [pa.array(x, pa.list_(pa.int32())) for x in (lengths, trees)]
            yield pa.record_batch([*batch.columns[:2], *made, *batch.columns[2:]], ["doc_id", "text", "lengths", "tree", *keep])

    chosen = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *keep)
    fields = {f.name: f.dataType.simpleString() for f in chosen.schema}
    kept = "".join(f", `{name}` {fields[name]}" for name in keep)
    return chosen.mapInArrow(rows, f"doc_id long, text string, lengths array<int>, tree array<int>{kept}")


def apply_edits(trees: DataFrame, rank_file: str, edits_col: str = "edits") -> DataFrame:
    """(doc_id, text, lengths, tree, tokens_before, tokens_after, pieces_encoded) after the edits.

    ``edits`` is an array of (start, length, text): ``length`` characters from ``start`` on give way to
    ``text``. Positions are those of the old text; edits that overlap are applied to what is left, and
    positions beyond the end mean the end. Without edits a document stays as it is.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(rank_file)
        for batch in (part for whole in batches for part in text_slices(whole, 1, 1 << 20)):
            out = []
            for text, lengths, tree, edits in zip(*batch.columns[1:]):
                text, lengths, tree = text.as_py(), np.array(lengths.values), np.array(tree.values)
                before, encoded = int(tree[1]), 0
                if edits.is_valid and len(edits):
                    text, encoded = edit_text(text or "", lengths, tree, edits.as_py(), counter)
                out.append((text, lengths, tree, before, int(tree[1]), encoded))
            types = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64())
            made = [pa.array(list(c), t) for c, t in zip(zip(*out), types)]
            names = ["doc_id", "text", "lengths", "tree", "tokens_before", "tokens_after", "pieces_encoded"]
            yield pa.record_batch([batch.column(0), *made], names)

    return trees.select("doc_id", "text", "lengths", "tree", edits_col).mapInArrow(
        rows,
        "doc_id long, text string, lengths array<int>, tree array<int>, tokens_before long, tokens_after long, pieces_encoded long",
    )
