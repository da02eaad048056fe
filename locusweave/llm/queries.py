"""Each operator applied to the whole of its table, as ``(spark, folder of tables) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusweave.llm.decontaminate import mark_benchmark_words
from locusweave.llm.exact_dedup import exact_duplicates
from locusweave.llm.licenses import scan_licenses
from locusweave.llm.line_dedup import drop_shared_lines
from locusweave.llm.merkle import leaf_hash, merkle_manifest, proof_root
from locusweave.llm.mixing import mix_domains
from locusweave.llm.phrases import mine_phrases
from locusweave.llm.repeats import remove_repeated_passages
from locusweave.llm.simhash import simhash_groups
from locusweave.llm.storage import new_folder
from locusweave.llm.token_files import read_token_files, write_token_files
from locusweave.llm.toxicity import train_chain
from locusweave.llm.warc import normalise_archives, read_archives, write_archives

#: The chain's order: a text of low quality is rarely toxic, so the first answer helps with the second.
TOXICITY_CATEGORIES = ["low_quality", "toxic"]
TOXIC_FROM = 0.3
#: Shares of the tokens wanted from each domain.
DOMAIN_WEIGHTS = {"prose": 0.95, "other": 0.05}


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """The categories of the chain from the table of labels."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def domain_labels(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: prose if it is of good quality."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "prose").when(F.col("quality") == 0, "other").alias("domain"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    found = simhash_groups(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document keeps once passages of 50 words that an earlier one has are cut."""
    return remove_repeated_passages(_table(spark, folder, "documents"), window_words=50).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the words that lie in 10-word windows of benchmark items, and those items."""
    marked = mark_benchmark_words(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"), n=10)
    n_hit = F.size("hit_words").cast("long")
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        listed("places.label").alias("base_labels"), listed("labels").alias("labels"), "score",
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, written to seekable files and read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(_table(spark, folder, "documents"), new_folder(spark, "tokens"), tokenizer, end_id=2)
    return read_token_files(files)


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives, normalised to a member for each record, and read back."""
    whole, single = new_folder(spark, "archives"), new_folder(spark, "normalised")
    write_archives(_table(spark, folder, "pages"), whole)
    return read_archives(normalise_archives(whole, single, spark))


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of low quality and, knowing that, toxic; ``toxic`` marks likely ones.

    Without usable labels the probabilities are null and no document is marked.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    chain = train_chain(documents, toxicity_labels(_table(spark, folder, "labels")), TOXICITY_CATEGORIES)
    return chain.score(documents).drop("text").withColumn("toxic", F.coalesce(F.col("p_toxic") >= TOXIC_FROM, F.lit(False)))


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take every document so that 95 % of the tokens are prose and 5 %, or all there is, other text."""
    mixed = mix_domains(_table(spark, folder, "documents"), domain_labels(_table(spark, folder, "labels")), DOMAIN_WEIGHTS)
    return mixed.select(
        "doc_id", "n_tokens", *[F.col("posterior")[i].alias(f"p_{d}") for i, d in enumerate(DOMAIN_WEIGHTS)], "rate", "copies"
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because later documents have them too."""
    return drop_shared_lines(_table(spark, folder, "documents"), min_characters=20, min_documents=3).drop("text")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document that it belongs to the table's root hash, and whether a copy still does.

    The copy of every second document, chosen by a checksum of its id, has lost its line breaks.
    """
    documents = _table(spark, folder, "documents")

    def leaf(text: Column) -> Column:
        return leaf_hash(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars")], text)

    text = F.col("text")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    hashed = documents.select("doc_id", "source", leaf(text).alias("leaf"), leaf(F.when(altered, F.translate(text, "\n", "")).otherwise(text)).alias("copy"))
    proven = merkle_manifest(hashed, keep=("copy",)).withColumn("folded_root", proof_root(F.col("copy"), F.col("proof")))
    siblings = F.array_join(F.flatten(F.transform("proof", lambda step: step["siblings"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words go together most."""
    return mine_phrases(_table(spark, folder, "documents"), min_count=100, longest=5, top=2000)
