"""Collocations: word sequences that occur together far more often than their words would by chance.

The search grows phrases from their first word. A phrase that begins with a word found ``f`` times in a
language of ``n`` words can't score above ``1000 * n / f``, because its rest occurs at least as often as
the phrase itself. First words are therefore taken in the order of that bound, in batches, and a language
is settled once the next bound lies below the score of the last phrase that is wanted. The commonest
words, which make up most of a text, are seldom reached.

Phrases are counted by 64-bit keys of their words. Keys to look for are broadcast, at most
``keys_at_once`` at a time; a larger set is taken in parts, with one pass over the texts for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusweave.llm.storage import stored
from locusweave.llm.words import find_words, join_hashes, text_buffer, text_slices

#: Bytes that end a piece of text; no phrase goes across them.
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_BYTES = ~PIECE_ENDS & ~np.isin(np.arange(256), list(b" \t"))

FOUND = """key long, a long, before_low long, before_high long, after_low long, after_high long,
    example struct<lang:string,phrase:string,left:array<long>,right:array<long>>"""


class _Text(NamedTuple):
    """The words of some texts: a key for each that also tells its language, and where it stands."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    keys: np.ndarray
    room: np.ndarray  # words from here to the end of the piece
    lang: pa.Array
    lang_at: np.ndarray

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, first words, keys) of all phrases of one word, of two, and so on."""
        yield from self.grown(np.arange(len(self.keys)), self.keys, 1, longest)

    def grown(self, at: np.ndarray, keys: np.ndarray, length: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        yield length, at, keys
        while length < longest:
            length += 1
            longer = self.room[at] >= length
            at = at[longer]
            keys = join_hashes(keys[longer], self.keys[at + length - 1])
            yield length, at, keys

    def key(self, at: np.ndarray, length: int) -> np.ndarray:
        return reduce(join_hashes, [self.keys[at + k] for k in range(length)])

    def phrase(self, at: int, length: int) -> str:
        words = zip(self.start[at : at + length], self.end[at : at + length])
        return b" ".join(self.data[a:b].tobytes() for a, b in words).lower().decode()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Text]:
    """The words of (lang, text) rows."""
    for batch in (part for whole in batches for part in text_slices(whole, 1, 4 << 20)):
        data, offsets = text_buffer(batch.column(1))
        words = find_words(data, offsets, WORD_BYTES, fold_case=True)
        text = np.repeat(np.arange(len(batch)), np.diff(words.first))
        piece = np.cumsum(PIECE_ENDS[data])[words.start] + text
        # Both parts grow from text to text, so equal sums mean the same text and piece.
        last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)) if len(piece) else piece
        ends = np.repeat(last + 1, np.diff(np.append(-1, last)))
        named = batch.column(0).dictionary_encode()
        codes = np.array([xxhash.xxh3_64_intdigest(name.encode()) for name in named.dictionary.to_pylist()], np.uint64)
        lang_at = named.indices.to_numpy()[text]
        keys = join_hashes(codes[lang_at], words.hash) if len(text) else words.hash
        yield _Text(data, words.start, words.end, keys, ends - np.arange(len(piece)), named.dictionary, lang_at)


class _Keys:
    """Sorted keys to look for, behind a bit table that most lookups end in."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[keys & np.uint64((1 << 22) - 1)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are known, and the place of each of these."""
        near = np.flatnonzero(self.maybe[keys & np.uint64((1 << 22) - 1)])
        place = np.minimum(np.searchsorted(self.keys, keys[near]), len(self.keys) - 1)
        known = self.keys[place] == keys[near]
        return near[known], place[known]


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _count_words(texts: DataFrame) -> DataFrame:
    """(lang, key, f) for every word, and a row with a null key for all words of a language."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in _texts(batches):
            keys, first, n = np.unique(text.keys, return_index=True, return_counts=True)
            yield pa.record_batch([text.lang.take(pa.array(text.lang_at[first])), _signed(keys), pa.array(n)], ["lang", "key", "f"])
            totals = np.bincount(text.lang_at, minlength=len(text.lang))
            yield pa.record_batch([text.lang, pa.nulls(len(text.lang), pa.int64()), pa.array(totals)], ["lang", "key", "f"])

    return texts.mapInArrow(rows, "lang string, key long, f long").groupBy("lang", "key").agg(F.sum("f").alias("f"))


def _in_parts(keys: DataFrame, keys_at_once: int, scan: Callable[[object], DataFrame], name: str) -> DataFrame | None:
    """What ``scan`` finds for all ``keys``, of which it gets a bounded number at a time."""
    parts, found = -(-keys.count() // keys_at_once), []
    for part in range(parts):
        own = keys.where(F.pmod("key", F.lit(parts)) == part).toArrow()["key"].to_numpy()
        found.append(stored(scan(keys.sparkSession.sparkContext.broadcast(np.sort(own.view(np.uint64)))), name))
    return reduce(DataFrame.unionAll, found) if found else None


def _extensions(texts: DataFrame, known, length: int, longest: int) -> DataFrame:
    """(key, a) of phrases of up to ``longest`` words whose first ``length`` words are known."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _Keys(known.value)
        for text in _texts(batches):
            *_, (_, at, keys) = text.phrases(length)
            own, _ = wanted.find(keys)
            found = [keys for _, _, keys in text.grown(at[own], keys[own], length, longest)][1:]
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([_signed(keys), pa.array(n)], ["key", "a"])

    return texts.mapInArrow(rows, "key long, a long").groupBy("key").agg(F.sum("a").alias("a"))


def _describe(texts: DataFrame, known, longest: int) -> DataFrame:
    """Each known phrase: how often it occurs, the words next to it, its text, and the keys of its parts.

    The words before it are told by their least and greatest key. These differ unless the same word
    always stands there; at the end of a piece they are the ends of the range. ``left`` and ``right``
    have the keys of both parts for a cut after the first word, the second, and so on.
    """
    nothing = np.iinfo(np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _Keys(known.value)
        n = np.zeros(len(wanted.keys), np.int64)
        lows, highs = np.full((2, len(n)), nothing.max), np.full((2, len(n)), nothing.min)
        examples = {}
        for text in _texts(batches):
            beside = np.append(text.keys, np.uint64(0)).view(np.int64)
            for length, at, keys in text.phrases(longest):
                own, place = wanted.find(keys)
                at = at[own]
                new, first = np.unique(place[n[place] == 0], return_index=True)
                at_new = at[n[place] == 0][first]
                left = np.array([text.key(at_new, k) for k in range(1, length)]).view(np.int64).T
                right = np.array([text.key(at_new + k, length - k) for k in range(1, length)]).view(np.int64).T
                for i, (slot, where) in enumerate(zip(new.tolist(), at_new.tolist())):
                    cuts = (left[i].tolist(), right[i].tolist()) if length > 1 else ([], [])
                    examples[slot] = (text.lang[text.lang_at[where]].as_py(), text.phrase(where, length), *cuts)
                np.add.at(n, place, 1)
                inner = (at > 0) & (text.room[at - 1] == text.room[at] + 1), text.room[at] > length
                for side, (next_to, exists) in enumerate(zip((at - 1, at + length), inner)):
                    np.minimum.at(lows[side], place, np.where(exists, beside[np.where(exists, next_to, 0)], nothing.min))
                    np.maximum.at(highs[side], place, np.where(exists, beside[np.where(exists, next_to, 0)], nothing.max))
        seen = np.flatnonzero(n)
        parts = [dict(zip(("lang", "phrase", "left", "right"), examples[slot])) for slot in seen.tolist()]
        example = pa.struct([("lang", pa.string()), ("phrase", pa.string()), ("left", pa.list_(pa.int64())), ("right", pa.list_(pa.int64()))])
        columns = [_signed(wanted.keys[seen]), n[seen], lows[0][seen], highs[0][seen], lows[1][seen], highs[1][seen], pa.array(parts, example)]
        yield pa.record_batch([pa.array(x) for x in columns], ["key", "a", "before_low", "before_high", "after_low", "after_high", "example"])

    found = texts.mapInArrow(rows, FOUND).groupBy("key")
    return found.agg(
        F.sum("a").alias("a"), F.min("before_low").alias("before_low"), F.max("before_high").alias("before_high"),
        F.min("after_low").alias("after_low"), F.max("after_high").alias("after_high"), F.first("example").alias("example"),
    )


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``1000 * a * n / (left * right)``, rounded down; products of up to 38 digits are exact."""
    a, n, left, right = [x.cast("decimal(19,0)") for x in (a, n, left, right)]
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, left * right)


def _batches(words: DataFrame, min_count: int, first_batch: int) -> DataFrame:
    """(lang, key, f, n, batch): words that may begin a phrase, those with the highest bounds in batch 0.

    Each batch takes a language's words up to four times as far as the one before. Words of equal count stay together.
    """
    totals = words.where("key is null").select("lang", F.col("f").alias("n"))
    firsts = words.where("key is not null").where(F.col("f") >= min_count)
    place = F.sum(F.count("*")).over(Window.partitionBy("lang").orderBy("f"))
    batch = F.greatest(F.ceil(F.log(4.0, place / first_batch)), F.lit(0)).cast("int")
    counts = firsts.groupBy("lang", "f").agg(batch.alias("batch"))
    return firsts.join(counts, ["lang", "f"]).join(totals, "lang").select("lang", "key", "f", "n", "batch")


def _surviving(found: DataFrame, firsts: DataFrame, longest: int) -> DataFrame:
    """Phrases that no longer one covers everywhere, with bounds ``low`` and ``high`` on their scores.

    Both parts of a cut occur at least as often as the phrase, and at most as often as its first and its
    last word. For two words the bounds are the score.
    """
    own = found.where(
        (F.size("example.left") == longest - 1)
        | (F.col("before_low") != F.col("before_high")) & (F.col("after_low") != F.col("after_high"))
    )
    first = firsts.select(F.col("key").alias("first_key"), F.col("f").alias("first_f"), "n")
    last = firsts.select(F.col("key").alias("last_key"), F.col("f").alias("last_f"))
    counted = own.join(first, F.col("example.left")[0] == F.col("first_key")).join(last, F.element_at("example.right", -1) == F.col("last_key"))
    low = _score(F.col("a"), F.col("n"), F.col("first_f"), F.col("last_f"))
    high = F.when(F.size("example.left") == 1, low).otherwise(_score(F.lit(1), F.col("n"), F.greatest("first_f", "last_f"), F.lit(1)))
    return counted.select("example.lang", "key", "a", "n", "example", low.alias("low"), high.alias("high"))


def mine_phrases(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100, longest: int = 5, top: int = 2000,
    first_batch: int = 8192, keys_at_once: int = 1 << 20,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` collocations of each language.

    Phrases have 2 to ``longest`` words within a piece of text (up to ``. , ; : ! ?`` or a line break),
    with A-Z in lower case, and occur ``a >= min_count`` times. A cut into two parts that occur ``l`` and
    ``r`` times among ``n`` words gives ``1000 * a * n / (l * r)``, rounded down; the lowest cut counts, the
    first of several. A phrase that always stands within the same longer one of up to ``longest`` words is
    left out. Equal scores are ordered by ``a``, then by phrase.

    A null language is ``und``; null and empty texts have no words, and an empty table gives no rows.
    Repeated rows count as often as they occur.
    """
    texts = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    firsts = stored(_batches(stored(_count_words(texts), "word-counts"), min_count, first_batch), "first-words")
    bound = _score(F.lit(1), F.col("n"), F.col("f"), F.lit(1))
    frequent = F.col("a") >= min_count
    found = documents.sparkSession.createDataFrame([], FOUND)
    least = documents.sparkSession.createDataFrame([], "lang string, least long")
    done = -1
    while True:
        frontier = firsts.where(F.col("batch") > done).join(least, "lang", "left").where(bound >= F.coalesce("least", F.lit(0)))
        done = frontier.agg(F.min("batch")).head()[0]
        if done is None:
            break
        pairs = _in_parts(frontier.where(F.col("batch") == done).select("key"), keys_at_once, lambda keys: _extensions(texts, keys, 1, 2).where(frequent), "pairs")
        longer = _in_parts(pairs.select("key"), keys_at_once, lambda keys: _extensions(texts, keys, 2, longest).where(frequent), "longer-phrases")
        if longer is None:
            continue
        described = _in_parts(pairs.unionAll(longer).select("key"), keys_at_once, lambda keys: _describe(texts, keys, longest), "phrases")
        found = found.unionAll(described)
        # Once a language has enough phrases, the last of them says which bounds are still of interest.
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("low")))
        ranked = _surviving(found, firsts, longest).select("lang", "low", place.alias("place"))
        least = stored(ranked.where(F.col("place") == top).select("lang", F.col("low").alias("least")), "least-scores")

    final = stored(_surviving(found, firsts, longest).join(least, "lang", "left").where(F.col("high") >= F.coalesce("least", F.lit(0))), "final-phrases")
    cuts = final.select("lang", "key", "a", "n", "example.phrase", F.posexplode(F.arrays_zip("example.left", "example.right")).alias("k", "cut"))
    parts = cuts.select(F.explode(F.array("cut.left", "cut.right")).alias("key")).distinct()
    counts = _in_parts(parts, keys_at_once, lambda keys: _describe(texts, keys, longest - 1).select("key", "a"), "part-counts")
    if counts is None:
        counts = parts.withColumn("a", F.lit(0).cast("long"))
    left, right = [counts.select(F.col("key").alias(f"{side}_key"), F.col("a").alias(side)) for side in ("l", "r")]
    counted = cuts.join(left, F.col("cut.left") == F.col("l_key")).join(right, F.col("cut.right") == F.col("r_key"))
    score = _score(F.col("a"), F.col("n"), F.col("l"), F.col("r"))
    best = counted.groupBy("lang", "key", "a", "n", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
