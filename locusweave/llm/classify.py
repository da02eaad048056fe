"""Labelled training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` labelled documents, chosen by a hash of their id; ``labels`` has doc_id and more.

    Of several labels for one document the least counts, compared by the label columns in turn. The
    chosen labels are few by the bound, so they are broadcast.
    """
    others = [name for name in labels.columns if name != "doc_id"]
    single = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct(*others)).alias("label")).select("doc_id", "label.*")
    chosen = single.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.join(F.broadcast(chosen), "doc_id")
