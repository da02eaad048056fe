"""Licence notices in texts, found through an index of their rarest words.

The index holds, for the highest-IDF words of each notice, where they stand in it. Occurrences in a
text that agree on where the notice would begin make a candidate, which counts once its key phrase
has been verified word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from locusweave.llm.storage import with_text_columns
from locusweave.llm.words import ALPHANUMERIC, find_words, text_buffer, text_slices


class Notice(NamedTuple):
    """``key``: the phrase that must stand in the text; it is a part of ``text``."""

    label: str
    text: str
    key: str


#: Short phrases that name a licence. Each place where one stands is reported.
PHRASES = (
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
)

#: The opening sentences of common licences and of the notices that refer to them.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", "permission is hereby granted free of charge"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "licensed under the apache license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Notice("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee is hereby granted"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0 international"),
    Notice("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
)


def _hashes(text: str) -> np.ndarray:
    return find_words(*text_buffer(pa.array([text])), ALPHANUMERIC, fold_case=True).hash


def document_frequency(documents: DataFrame, text_col: str, vocabulary: np.ndarray) -> dict[int, int]:
    """In how many documents each word hash of the (small, sorted) ``vocabulary`` occurs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in (part for whole in batches for part in text_slices(whole, 0)):
            words = find_words(*text_buffer(batch.column(0)), ALPHANUMERIC, fold_case=True)
            at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[at] == words.hash)
            text = np.searchsorted(words.first, known, "right") - 1
            total += np.bincount(np.unique(text * len(vocabulary) + at[known]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "documents"])

    counted = documents.select(text_col).mapInArrow(rows, "word long, documents long").groupBy("word").sum("documents")
    return {int(vocabulary[word]): n for word, n in counted.collect()}


class RareWordIndex:
    """Postings of the ``rare`` least frequent words of each notice: where they stand in it."""

    def __init__(self, notices: tuple[Notice, ...], frequency: dict[int, int], rare: int, share: float):
        self.words = [_hashes(n.text) for n in notices]
        self.keys = [_hashes(n.key) for n in notices]
        postings = []
        self.needed = []
        for number, words in enumerate(self.words):
            chosen = sorted(set(words.tolist()), key=lambda w: (frequency.get(w, 0), w))[:rare]
            # A word that repeats in the notice votes for several beginnings, but once for each.
            postings += [(word, number, at) for at, word in enumerate(words.tolist()) if word in chosen]
            self.needed.append(max(1, int(np.ceil(share * len(chosen)))))
        postings.sort()
        self.word = np.array([p[0] for p in postings], np.uint64)
        self.notice = np.array([p[1] for p in postings])
        self.at = np.array([p[2] for p in postings])

    def beginnings(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each notice, the positions where enough of its rare words say it begins."""
        low, high = (np.searchsorted(self.word, hashes, side) for side in ("left", "right"))
        hit = np.flatnonzero(low < high)
        count = (high - low)[hit]
        place = np.repeat(hit, count)
        within = np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count)
        posting = np.repeat(low[hit], count) + within
        begin = place - self.at[posting]
        for number in np.unique(self.notice[posting]):
            found, votes = np.unique(begin[self.notice[posting] == number], return_counts=True)
            yield int(number), found[votes >= self.needed[number]]


def _stands_at(hashes: np.ndarray, phrase: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether ``phrase`` stands word for word at each of the positions."""
    inside = (at >= 0) & (at + len(phrase) <= len(hashes))
    spots = np.where(inside, at, 0)[:, None] + np.arange(len(phrase))
    return inside & (hashes[np.minimum(spots, max(0, len(hashes) - 1))] == phrase).all(axis=1)


def scan_licenses(
    documents: DataFrame, text_col: str = "text", phrases: tuple[Notice, ...] = PHRASES,
    notices: tuple[Notice, ...] = NOTICES, rare: int = 6, share: float = 0.6, slack: int = 3,
) -> DataFrame:
    """``documents`` with n_words, places (label and first word of each phrase), labels and score.

    Each phrase is found wherever all its words stand in a row. A notice counts if ``share`` of its
    ``rare`` least frequent words agree on its beginning and its key phrase stands within ``slack``
    words of where the notice has it; its score is the share of the notice's words found there.
    ``labels`` holds those of phrases and notices alike, ``score`` is 1 for a phrase, else the best
    notice's score, else 0. Frequencies are counted over all documents. Words are runs of ASCII
    letters, digits and characters outside ASCII, without regard to the case of A-Z; a null text has
    none.
    """
    everything = np.unique(np.concatenate([_hashes(n.text) for n in (*phrases, *notices)]))
    frequency = document_frequency(documents, text_col, everything)
    exact, loose = RareWordIndex(phrases, frequency, rare, 1.0), RareWordIndex(notices, frequency, rare, share)

    def compute(batch: pa.RecordBatch, text_at: int) -> list[pa.Array]:
        words = find_words(*text_buffer(batch.column(text_at)), ALPHANUMERIC, fold_case=True)
        places: list[list[dict]] = [[] for _ in range(len(batch))]
        labels: list[set[str]] = [set() for _ in places]
        score = np.zeros(len(places))

        def text_of(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
            text = np.searchsorted(words.first, at, "right") - 1
            return text, at + length <= words.first[np.minimum(text + 1, len(places))]

        for number, at in exact.beginnings(words.hash):
            at = at[_stands_at(words.hash, exact.words[number], at)]
            text, whole = text_of(at, len(exact.words[number]))
            for i, word in zip(text[whole].tolist(), (at - words.first[text])[whole].tolist()):
                places[i].append({"label": phrases[number].label, "word": word})
                labels[i].add(phrases[number].label)
                score[i] = 1.0
        for number, at in loose.beginnings(words.hash):
            key, notice = loose.keys[number], loose.words[number]
            offset = int(np.flatnonzero(_stands_at(notice, key, np.arange(len(notice))))[0])
            for shift in range(-slack, slack + 1):
                spot = at + offset + shift
                good = _stands_at(words.hash, key, spot)
                text, whole = text_of(spot[good], len(key))
                for i, begin in zip(text[whole].tolist(), at[good][whole].tolist()):
                    a, b = words.first[i : i + 2]
                    near = words.hash[max(a, begin - slack) : min(b, begin + len(notice) + slack)]
                    labels[i].add(notices[number].label)
                    score[i] = max(score[i], float(np.isin(notice, near).mean()))
        return [
            pa.array(np.diff(words.first), pa.int64()),
            pa.array(places, pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
            pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
            pa.array(score),
        ]

    return with_text_columns(
        documents, text_col, "n_words long, places array<struct<label: string, word: long>>, labels array<string>, score double", compute
    )
