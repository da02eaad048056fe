"""Writers.

* ``write_parallel``      - every task writes its own files; the default for genome-scale tables
* ``write_single_file``   - exactly one data file; for small catalogues that are shipped as one file
* ``write_partitioned``   - one ``chromosome=<v>`` directory per chromosome, replacing the table
* ``write_by_position``   - the same, sorted by position so that region reads skip most row groups
* ``refresh_partitions``  - replace only the chromosomes present in the new data, one file each
* ``write_bundle``        - one table per release member, with a status row per member
* ``export_csv_chunks``   - CSV files with a header each and a bound on rows per file
"""

from __future__ import annotations

import traceback
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusweave.session import new_folder


def write_parallel(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Replace the table with a parallel write (one or more files per task)."""
    df.write.mode(mode).parquet(path)
    return path


def write_single_file(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write exactly one data file.

    The upstream plan keeps its parallelism: its tasks store the rows in the shared work folder, and only
    the final hand-off is a single writer task. That task reads compressed columns, which are much smaller
    than shuffled rows.
    """
    parts = new_folder(df.sparkSession, "single-file-parts")
    df.write.option("compression", "zstd").parquet(parts)
    df.sparkSession.read.schema(df.schema).parquet(parts).coalesce(1).write.mode(mode).parquet(path)
    return path


def write_partitioned(
    df: DataFrame, path: str, by: str = "chromosome", mode: str = "overwrite", rebalance: bool = False
) -> str:
    """Replace the table with one directory per value of ``by``; ``by`` lives only in the path.

    Input that is already clustered by ``by`` (one release file per chromosome) is written straight
    from the scan tasks. For unclustered input set ``rebalance``: a rebalance hint clusters rows by
    ``by`` while adaptive execution splits a hot value over several tasks and merges small ones, so
    the table gets a few well-sized files per partition instead of one per task and value.
    """
    if rebalance:
        df = df.hint("rebalance", by)
    df.write.mode(mode).partitionBy(by).parquet(path)
    return path


def spread_by_position(df: DataFrame, by: str = "chromosome", position: str = "start") -> DataFrame:
    """The rows in ranges of neighbouring positions, one for each task, sorted.

    Every task gets about as many rows, from a range that is short where rows are dense: neither a large
    chromosome nor a gene with many records ends up in one task, even if one task has read all of it.
    ``df`` is read twice, first for a sample of its positions. There are at least twice as many ranges as
    tasks that read ``df``, so ranges don't grow with the table.
    """
    least = 2 * df.rdd.getNumPartitions()
    more = [least] if least > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return df.repartitionByRange(*more, by, position).sortWithinPartitions(by, position)


def write_by_position(df: DataFrame, path: str, by: str = "chromosome", position: str = "start", mode: str = "overwrite") -> str:
    """Replace the table with one directory per value of ``by``, each file sorted by ``position``.

    The rows are spread over tasks by position (:func:`spread_by_position`). A file's row groups hold
    narrow ranges of positions, so a region read (:func:`~locusweave.sources.delimited.read_region`)
    skips all others.
    """
    return write_partitioned(spread_by_position(df, by, position), path, by, mode)


def refresh_partitions(df: DataFrame, path: str, by: str = "chromosome", one_file: bool = True, position: str = "start") -> str:
    """Replace only the partitions present in ``df``; others survive.

    Each gets exactly one file, written by one task. Without ``one_file`` a large partition is split
    over several tasks and files, by ``position`` if ``df`` has it (see :func:`spread_by_position`).

    Uses dynamic partition overwrite as a writer option, so the session setting is left alone.
    The table is created when it does not exist.
    """
    if one_file:
        rows = df.repartition(by)
    else:
        rows = spread_by_position(df, by, position) if position in df.columns else df.hint("rebalance", by)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )
    return path


@dataclass(frozen=True)
class BundleItem:
    """One member of a release bundle: a table name and a thunk that writes it to a path."""

    name: str
    write: Callable[[str], object]


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def write_bundle(
    spark: SparkSession,
    items: Sequence[BundleItem],
    root: str,
    on_error: str = "continue",
    parallelism: int = 4,
) -> DataFrame:
    """Write each member of a bundle to ``root/<name>`` and return a status table.

    ``on_error="continue"`` writes every member it can and reports each failure; ``"stop"`` raises at
    the first failure, in member order. With ``continue`` the members are written as concurrent Spark
    jobs, so a bundle of many small files keeps the cluster busy.
    """
    if on_error not in ("continue", "stop"):
        raise ValueError("on_error must be 'continue' or 'stop'")

    def run(item: BundleItem) -> tuple:
        target = f"{root.rstrip('/')}/{item.name}"
        try:
            item.write(target)
            return (item.name, target, "success", None)
        except Exception as exc:  # reported in the status table
            if on_error == "stop":
                raise
            return (item.name, target, "error", f"{type(exc).__name__}: {exc}".strip() or traceback.format_exc())

    if on_error == "stop":
        rows = [run(i) for i in items]
    else:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(run, items))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def export_csv_chunks(df: DataFrame, path: str, max_rows: int = 1_000_000, null: str = ".") -> str:
    """Export as comma-separated files, a header line in each and at most ``max_rows`` data lines per file.

    Chunks are written in parallel; which rows share a chunk is not part of the result.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("nullValue", null)
        .option("maxRecordsPerFile", int(max_rows))
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path
