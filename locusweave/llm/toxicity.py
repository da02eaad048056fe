"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after another, and each model also sees the probabilities of the
categories before it. While training, those are out-of-fold: every row gets them from a model that
has not seen it, so later models learn how far to trust them.

A text's marks are its words, their beginnings (which inflected words share) and its style in coarse
steps. Counting the marks, choosing those that tell a category and scoring are Spark jobs; only the
chosen marks of a bounded number of labelled rows reach the driver, which fits the models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusweave.llm.classify import labelled_sample
from locusweave.llm.storage import stored, with_text_columns
from locusweave.llm.words import ALPHANUMERIC, find_words, join_hashes, text_buffer, text_slices, word_beginnings


def text_marks(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, mark) pairs in the order of the texts, each once, and the texts' numbers of words."""
    data, offsets = text_buffer(column)
    words = find_words(data, offsets, ALPHANUMERIC, fold_case=True)
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count)
    marks = [words.hash, *(word_beginnings(data, words, n) for n in (4, 6))]
    pairs = [_distinct(text, mark) for mark in marks]
    letters = np.bincount(text, words.end - words.start, len(count))
    distinct = np.bincount(pairs[0][0], minlength=len(count))
    style = (
        20 * (1 - letters / np.maximum(np.diff(offsets), 1)),
        10 * distinct / np.maximum(count, 1),
        np.minimum(letters / np.maximum(count, 1), 20),
    )
    for kind, value in enumerate(style):
        pairs.append((np.arange(len(count)), join_hashes(np.full(len(count), kind, np.uint64), value.astype(np.uint64))))
    text, mark = (np.concatenate(x) for x in zip(*pairs))
    order = np.argsort(text, kind="stable")
    return text[order], mark[order], count


def _distinct(text: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((mark, text))
    text, mark = text[order], mark[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (mark[1:] != mark[:-1])
    return text[new], mark[new]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(row: np.ndarray, column: np.ndarray, dense: np.ndarray, target: np.ndarray, columns: int, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, each solved with conjugate gradients.

    Row ``row[i]`` has a 1 in column ``column[i]``; ``dense`` holds further columns, whose weights come
    last. Weights are drawn to 0 by ``penalty``.
    """
    n, weights = len(target), np.zeros(columns + dense.shape[1])

    def forward(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, w[column], n) + dense @ w[columns:]

    def backward(e: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(column, e[row], columns), dense.T @ e])

    for _ in range(10):
        p = sigmoid(forward(weights))
        curve = np.maximum(p * (1 - p), 1e-6)
        rest = backward(target - p) - penalty * weights
        step, direction, size = np.zeros_like(weights), rest.copy(), rest @ rest
        enough = max(1e-8, 1e-4 * size)
        for _ in range(25):
            if size < enough:
                break
            along = backward(curve * forward(direction)) + penalty * direction
            length = size / (direction @ along)
            step += length * direction
            rest = rest - length * along
            size, before = rest @ rest, size
            direction = rest + size / before * direction
        weights += step
        if np.abs(step).max() < 1e-2:
            break
    return weights


def _dense(earlier: list[np.ndarray], n: int) -> np.ndarray:
    """A constant and the log-odds of the earlier categories."""
    return np.column_stack([np.ones(n), *[np.log(np.clip(p, 1e-6, 1 - 1e-6) / np.clip(1 - p, 1e-6, 1)) for p in earlier]])


@dataclass
class ClassifierChain:
    """``marks``: the sorted hashes that the models know; ``weights``: an array for each category.

    A chain without weights has learnt nothing and gives null probabilities.
    """

    categories: list[str]
    marks: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, row: np.ndarray, column: np.ndarray, n: int) -> list[np.ndarray]:
        found: list[np.ndarray] = []
        for w in self.weights:
            found.append(sigmoid(np.bincount(row, w[column], n) + _dense(found, n) @ w[len(self.marks) :]))
        return found

    def known(self, text: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.marks):
            return text[:0], text[:0]
        at = np.minimum(np.searchsorted(self.marks, mark), len(self.marks) - 1)
        hit = self.marks[at] == mark
        return text[hit], at[hit]

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """``documents`` with p_<category> columns; a text without words is judged by its style."""

        def compute(batch: pa.RecordBatch, text_at: int) -> list[pa.Array]:
            if not self.weights:
                return [pa.nulls(len(batch), pa.float64()) for _ in self.categories]
            text, mark, _ = text_marks(batch.column(text_at))
            return list(map(pa.array, self.probabilities(*self.known(text, mark), len(batch))))

        return with_text_columns(documents, text_col, ", ".join(f"`p_{c}` double" for c in self.categories), compute)


def train_chain(
    documents: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
    folds: int = 4, most_rows: int = 20_000, marks_each: int = 1_000,
) -> ClassifierChain:
    """Train on up to ``most_rows`` of the labelled documents, chosen by a hash of their id.

    ``labels`` has the id and a 0/1 column for each category; rows with a null in any are left out. A
    third of the rows serves to choose the ``marks_each`` marks that tell most about each category; the
    models are fitted to the others. Without labelled rows every probability is null.
    """
    wanted = labels.select(F.col(id_col).cast("long").alias("doc_id"), *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            text, mark, _ = text_marks(batch.column(1))
            cuts = np.searchsorted(text, np.arange(len(batch) + 1))
            found = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(mark.view(np.int64)))
            yield pa.record_batch([batch.column(0), *batch.columns[2:], found], ["doc_id", *categories, "marks"])

    schema = ", ".join(["doc_id long", *[f"`{c}` int" for c in categories], "marks array<long>"])
    sample = labelled_sample(texts, wanted, most_rows).select("doc_id", "text", *categories)
    rows = stored(sample.mapInArrow(marked, schema), "toxicity-training")

    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))
    choosing = rows.where(part == 0)
    sizes = choosing.agg(F.count(F.lit(1)), *[F.sum(c) for c in categories]).head()
    counts = stored(
        choosing.select(F.explode("marks").alias("mark"), *categories).groupBy("mark")
        .agg(F.count(F.lit(1)).alias("seen"), *[F.sum(c).alias(c) for c in categories]).where("seen > 2"),
        "mark-counts",
    )
    chosen: set[int] = set()
    for i, category in enumerate(categories):
        share = (sizes[i + 1] or 0) / max(1, sizes[0])
        surprise = F.abs(F.col(category) - F.col("seen") * share) / F.sqrt("seen")
        chosen.update(r[0] for r in counts.orderBy(surprise.desc(), "mark").limit(marks_each).select("mark").collect())
    marks = np.sort(np.array(sorted(chosen), np.int64).view(np.uint64))
    chain = ClassifierChain(categories, marks, [])

    known = F.broadcast(documents.sparkSession.createDataFrame([(m,) for m in chosen], "mark long"))
    fitting = rows.where(part != 0)
    hits = fitting.select("doc_id", F.explode("marks").alias("mark")).join(known, "mark").groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))
    table = fitting.drop("marks").join(hits, "doc_id", "left").orderBy("doc_id").toArrow()
    lists = [x or [] for x in table["marks"].to_pylist()]
    n = len(lists)
    if not n:
        return chain
    row = np.repeat(np.arange(n), [len(x) for x in lists])
    row, column = chain.known(row, np.array([m for x in lists for m in x], np.int64).view(np.uint64))
    fold = np.arange(n) % folds
    earlier: list[np.ndarray] = []
    for category in categories:
        target, dense = table[category].to_numpy().astype(float), _dense(earlier, n)
        chain.weights.append(fit_logistic(row, column, dense, target, len(marks)))
        unseen = np.zeros(n)
        for k in range(folds if category != categories[-1] else 0):
            other = fold[row] != k
            w = _fit_part(row[other], column[other], dense, target, fold != k, len(marks))
            unseen[fold == k] = sigmoid(np.bincount(row, w[column], n) + dense @ w[len(marks) :])[fold == k]
        earlier.append(unseen)
    return chain


def _fit_part(row: np.ndarray, column: np.ndarray, dense: np.ndarray, target: np.ndarray, used: np.ndarray, columns: int) -> np.ndarray:
    """:func:`fit_logistic` on the ``used`` rows alone."""
    number = np.cumsum(used) - 1
    return fit_logistic(number[row], column, dense[used], target[used], columns)
