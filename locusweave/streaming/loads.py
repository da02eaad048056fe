"""Streaming loads.

* ``stream_release_files`` - per-chromosome release files are loaded as they arrive in a folder;
  the file source and file sink logs in the checkpoint make each file count exactly once across
  stops and restarts.
* ``stream_latest_per_key`` - keep the latest submission per key from an unbounded stream, late
  rows included, as an upsert table (a change log keyed by micro-batch, resolved on read).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusweave.plans.predictors import RELEASE_DIALECT, conform_predictor_release
from locusweave.sources.delimited import header_names, read_partitioned

#: Compressed bytes of release files in a batch, for each task that writes it.
BATCH_BYTES = 32 << 20


def stream_release_files(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    glob: str = "*.tsv.gz",
    header_from: str | None = None,
    name_style: str = "brackets_trim",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load every release file that has arrived in ``folder`` into the partitioned ``table``.

    Runs until the files present are processed (``availableNow``) and returns; call it again after
    more files arrive, or after a failure, with the same ``checkpoint`` and it resumes where it
    stopped. Rules are those of the batch load. Returns the table as written so far.

    Each batch is spread over tasks by position, so no task has to sort a whole large file. Unless
    ``files_per_batch`` is given, a batch takes files of up to ``BATCH_BYTES`` for each shuffle partition.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": partitions * BATCH_BYTES}
    names = header_names(spark, header_from or f"{folder.rstrip('/')}/{glob}", RELEASE_DIALECT)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = (
        spark.readStream.schema(schema)
        .options(**RELEASE_DIALECT.reader_options())
        .option("enforceSchema", "false")
        .options(**limit)
        .option("pathGlobFilter", glob)
        .csv(folder)
    )
    conformed = conform_predictor_release(raw, name_style)
    query = (
        conformed.repartitionByRange("chromosome", "start").writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("chromosome")
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
    return read_partitioned(spark, table).select(*conformed.columns)


def stream_latest_per_key(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    id_column: str,
) -> None:
    """Upsert, per ``key``, the row with the greatest ``order`` tuple and the number of distinct
    ``id_column`` values seen, from a stream in which late rows are kept (no watermark).

    Exact repeats (same key and id) are dropped with streaming deduplication; the per-key maximum
    is a streaming aggregation in update mode. Each micro-batch's changed keys are written to
    ``table/changes/batch_id=<n>`` (idempotent if a batch is replayed). Each run ends by writing the
    resolved state, one row per key, which ``read_latest`` reads.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order])).alias("best")
    agg = (
        stream.dropDuplicates([*key, id_column])
        .groupBy(*key)
        .agg(best, F.count(F.lit(1)).alias("n_" + id_column + "s"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{table.rstrip('/')}/changes")
        )

    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    snapshot_latest(stream.sparkSession, table, key)


def _newest(spark: SparkSession, path: str, partition: str) -> int | None:
    """The greatest value of a table's partition column, or None when nothing has been written."""
    from pyspark.errors import AnalysisException

    try:
        written = spark.read.parquet(path)
    except AnalysisException:
        return None
    return written.agg(F.max(partition)).head()[0] if partition in written.columns else None


def _latest_snapshot(spark: SparkSession, table: str) -> int | None:
    """The batch id covered by the newest committed snapshot, or None when there is none."""
    return _newest(spark, f"{table.rstrip('/')}/snapshots", "upto")


def read_latest(spark: SparkSession, table: str, key: Sequence[str]) -> DataFrame:
    """The current upsert table: per key, the change of the latest micro-batch.

    Reads the newest snapshot (if any) and only the change partitions after it (partition pruning),
    then keeps the latest row per key with one aggregation (NULL keys form their own group).
    """
    root = table.rstrip("/")
    changes = spark.read.parquet(f"{root}/changes")
    upto = _latest_snapshot(spark, root)
    if upto is not None:
        snap = spark.read.parquet(f"{root}/snapshots/upto={upto}").withColumn("batch_id", F.lit(upto).cast("long"))
        changes = snap.unionByName(changes.where(F.col("batch_id") > F.lit(upto)))
    values = [c for c in changes.columns if c not in key and c != "batch_id"]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return latest.select(*key, *[F.col("__v")[c].alias(c) for c in values])


def snapshot_latest(spark: SparkSession, table: str, key: Sequence[str]) -> int | None:
    """Write the current state as ``snapshots/upto=<last batch>`` so later reads skip older changes.

    Nothing is deleted; the change log stays as the history. Returns the batch id covered.
    """
    root = table.rstrip("/")
    last = _newest(spark, f"{root}/changes", "batch_id")
    if last is None or last == _latest_snapshot(spark, root):
        return last
    read_latest(spark, root, key).write.mode("overwrite").parquet(f"{root}/snapshots/upto={int(last)}")
    return int(last)
