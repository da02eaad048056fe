"""A training corpus from raw documents: each stage works on what the one before it has kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusweave.llm.decontaminate import remove_contaminated
from locusweave.llm.mixing import mix_domains
from locusweave.llm.queries import DOMAIN_WEIGHTS, TOXIC_FROM, TOXICITY_CATEGORIES, domain_labels, toxicity_labels
from locusweave.llm.simhash import simhash_groups
from locusweave.llm.storage import new_folder, stored
from locusweave.llm.token_files import read_token_files, write_token_files
from locusweave.llm.toxicity import train_chain


def _plain(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but doc_id and text named by their place, so that none clashes with one that a stage adds."""
    return docs.toDF(*[name if name in ("doc_id", "text") else f"column{i}" for i, name in enumerate(docs.columns)])


def _with_keys(docs: DataFrame) -> DataFrame:
    """:func:`_plain` rows with a ``row_key`` each, in a table that keeps it the same for every later step."""
    return stored(_plain(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def _without(keyed: DataFrame, dropped: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose keys aren't in ``dropped``, with their own columns."""
    return keyed.join(dropped.select("row_key"), "row_key", "left_anti").select(*_plain(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't call toxic; without usable labels it calls none so."""
    labels = toxicity_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    plain = _plain(docs)
    scored = train_chain(plain, labels, TOXICITY_CATEGORIES).score(plain)
    return scored.where(F.coalesce(F.col("p_toxic") < TOXIC_FROM, F.lit(True))).select(*plain.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, before rows without an id.

    Among rows of the same id a hash of the whole row decides. Ids may be null or repeated, so the rows
    get keys of their own, in a table that keeps them the same for every later step.
    """
    keyed = _with_keys(docs)
    groups = simhash_groups(keyed, id_col="row_key", shingle_words=4, max_bits=4).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*_plain(docs).columns), "row_key")
    first = keyed.select("row_key", order.alias("order")).join(groups, "row_key").groupBy("component_id").agg(F.min("order").alias("order"))
    others = keyed.select("row_key").join(first.select("order.row_key"), "row_key", "left_anti")
    return _without(keyed, others, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any 10-word window of a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), n=10)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose fitted rate takes them, so that the domains' tokens have their target shares.

    Each row is taken once or not at all, whatever others have its id. Prose is kept whole, and so is other text that falls short of its share.
    """
    keyed = _with_keys(docs)
    labels = domain_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    mixed = mix_domains(keyed, labels, DOMAIN_WEIGHTS, keep=("row_key",))
    return _without(keyed, mixed.where("copies = 0"), docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the corpus; returns what they hold for each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(docs, new_folder(spark, "corpus-tokens"), tokenizer, end_id=2))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
