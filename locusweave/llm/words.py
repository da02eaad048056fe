"""Words of whole texts as numpy arrays: where they stand and a 64-bit hash of each.

The functions read the UTF-8 buffer of an Arrow column directly, so the cost of a word is a few
vector operations rather than a Python object. Texts are handled in segments of bounded size; a
null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to words: letters, digits and everything outside ASCII.
ALPHANUMERIC = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Bytes that belong to words when only ASCII white space separates them.
NON_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

SEGMENT_BYTES = 1 << 20
_RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are byte positions."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the position where each begins (and the last one ends)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    where = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[where[0] : where[-1]], where - where[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_powers: list[np.ndarray] = []


def _radix_powers(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        n = max(n, SEGMENT_BYTES + 1)
        _powers[:] = []
        for base in (_RADIX, pow(_RADIX, -1, 1 << 64)):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers.append(np.cumprod(factors, dtype=np.uint64))
    return _powers


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold_case: bool = False) -> Words:
    """All words of all texts, in order. ``fold_case`` makes the hash ignore the case of A-Z."""
    codes = _FOLDED if fold_case else _CODES
    starts, ends, hashes = [], [], []
    a, n = 0, len(data)
    while a < n:
        b = min(a + SEGMENT_BYTES, n)
        while True:  # a segment ends between words, or grows until it does
            inside = word_bytes[data[a:b]]
            if b == n:
                break
            gaps = np.flatnonzero(~inside)
            if len(gaps):
                b = a + int(gaps[-1]) + 1
                inside = inside[: b - a]
                break
            b = min(b + SEGMENT_BYTES, n)
        new_text = np.zeros(b - a + 1, bool)
        new_text[offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b, "right")] - a] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | new_text[1:-1]
        finishes = inside.copy()
        finishes[:-1] &= ~inside[1:] | new_text[1:-1]
        s, e = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        up, down = _radix_powers(b - a + 1)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(codes[data[a:b]] * up[: b - a], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
        starts.append(s + a)
        ends.append(e + a)
        a = b
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(
        np.searchsorted(start, offsets), start,
        np.concatenate(ends) if ends else np.zeros(0, np.int64),
        np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
    )


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a sequence from those of two parts that together cover it."""
    return mix(left * np.uint64(0xFF51AFD7ED558CCD) + right * np.uint64(0xC4CEB9FE1A85EC53) + np.uint64(1))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, by doubling; ``len(words) - length + 1`` of them."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    size, found = 1, words
    while size * 2 <= length:
        found = join_hashes(found[:-size], found[size:])
        size *= 2
    rest = length - size
    return join_hashes(found[: len(found) - rest], found[rest:]) if rest else found


def within_text(words: Words, length: int) -> np.ndarray:
    """Which of the windows that :func:`window_hashes` returns lie in a single text."""
    n = max(0, len(words.hash) - length + 1)
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    return np.arange(length, n + length) <= text_end[:n]


def marked(positions: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words are covered by a window of ``length`` words at one of ``positions``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, positions, 1)
    np.add.at(change, np.minimum(np.asarray(positions) + length, n), -1)
    return np.cumsum(change[:n]) > 0


def text_slices(batch: pa.RecordBatch, text_column: int, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of whole rows of at most ``max_bytes`` of text (or one longer text)."""
    _, where = text_buffer(batch.column(text_column))
    a = 0
    while a < len(batch):
        b = max(a + 1, int(np.searchsorted(where, where[a] + max_bytes, "right")) - 1)
        yield batch.slice(a, b - a)
        a = b


def word_beginnings(data: np.ndarray, words: Words, length: int) -> np.ndarray:
    """A hash of the first ``length`` bytes of each word, without regard to the case of A-Z."""
    found = np.full(len(words.start), length, np.uint64)
    for i in range(length):
        at = words.start + i
        found = np.where(at < words.end, join_hashes(found, _FOLDED[data[np.minimum(at, len(data) - 1)]]), found)
    return found
