"""Loads that repeat: unchanged files are left alone, and a release appears whole or not at all."""

from __future__ import annotations

import gzip
import hashlib
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import nullcontext

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusweave.sinks.writers import BundleItem, refresh_partitions, write_bundle
from locusweave.sources.splits import open_seekable

# Executor-side functions of this module travel by value, so tasks need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def file_digests(files: DataFrame) -> DataFrame:
    """``files`` (with a column path) and the SHA-256 of each file's content, computed where it is read.

    Gzipped files are inflated first, as their headers may hold a name and a time.
    """
    names = [*files.columns, "digest"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for path in batch.column("path").to_pylist():
                digest = hashlib.sha256()
                with open_seekable(path) as raw, gzip.open(raw) if path.endswith(".gz") else nullcontext(raw) as file:
                    while data := file.read(1 << 20):
                        digest.update(data)
                digests.append(digest.hexdigest())
            yield pa.record_batch([*batch.columns, pa.array(digests, pa.string())], names)

    return files.mapInArrow(rows, T.StructType([*files.schema.fields, T.StructField("digest", T.StringType())]))


def _rows_or_none(read: Callable[[], DataFrame]) -> list:
    try:
        return read().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def refresh_changed(
    spark: SparkSession, files: Mapping[str, Sequence[str]], load: Callable[[list[str]], DataFrame], table: str, by: str = "chromosome"
) -> list[str]:
    """Load only the partitions whose files have changed since their last load; returns their values.

    ``files`` lists the files of each partition, and ``load`` turns files into rows that have ``by``. What
    was loaded is recorded beside the data, in a folder that readers of the table don't see. The record
    is written last, so a refresh that fails is repeated by the next one.
    """
    listed = spark.createDataFrame([(value, path) for value, paths in files.items() for path in paths], "value string, path string")
    digests = file_digests(listed.repartition(max(1, sum(map(len, files.values())))))
    joined = F.array_join(F.array_sort(F.collect_list("digest")), ",")
    now = {r["value"]: r["digests"] for r in digests.groupBy("value").agg(joined.alias("digests")).collect()}
    record = f"{table.rstrip('/')}/_loaded_files"
    loads = _rows_or_none(lambda: spark.read.schema("value string, digests string, number long").json(record))
    before = {r["value"]: r["digests"] for r in sorted(loads, key=lambda r: r["number"])}
    changed = sorted(value for value in now if now[value] != before.get(value))
    if changed:
        refresh_partitions(load([path for value in changed for path in files[value]]), table, by, one_file=False)
        number = max((r["number"] for r in loads), default=0) + 1
        rows = [(value, now[value], number) for value in changed]
        spark.createDataFrame(rows, "value string, digests string, number long").coalesce(1).write.mode("append").json(record)
    return changed


def publish_bundle(spark: SparkSession, items: Sequence[BundleItem], root: str, parallelism: int = 4, release: str | None = None) -> DataFrame:
    """Write a release to a folder of its own and then publish it, under the name ``release``, with one small file.

    Returns the status of each table. If any fails, nothing is published: readers
    (:func:`read_published`) keep the whole release before.
    """
    root = root.rstrip("/")
    version = uuid.uuid4().hex
    status = write_bundle(spark, items, f"{root}/versions/{version}", parallelism=parallelism)
    if status.where("status <> 'success'").isEmpty():
        number = max((r["number"] for r in _published(spark, root)), default=0) + 1
        spark.createDataFrame([(number, version, release)], PUBLISHED).coalesce(1).write.mode("append").json(f"{root}/published")
    return status


PUBLISHED = "number long, version string, release string"


def _published(spark: SparkSession, root: str) -> list:
    return _rows_or_none(lambda: spark.read.schema(PUBLISHED).json(f"{root}/published"))


def _newest(spark: SparkSession, root: str) -> Row:
    found = _published(spark, root.rstrip("/"))
    if not found:
        raise ValueError(f"nothing is published under {root}")
    return max(found, key=lambda r: r["number"])


def published_release(spark: SparkSession, root: str) -> str | None:
    """The name of the newest release that is published under ``root``."""
    return _newest(spark, root)["release"]


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the newest release that is published under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/versions/{_newest(spark, root)['version']}/{table}")
