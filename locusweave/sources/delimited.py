"""Delimited text readers.

All readers return a lazily planned ``DataFrame``: one scan, then one projection that applies the
declared column types. Types are declared, not inferred, so a load is a single pass over the data;
inference is available as an explicit fallback for releases without a specification.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusweave.sources.dialect import Dialect

FLOAT_TYPES = ("double", "float")


def qcol(name: str) -> Column:
    """A column reference that survives any punctuation in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def _paths(paths: str | Sequence[str]) -> list[str]:
    out = [paths] if isinstance(paths, str) else list(paths)
    if not out:
        raise ValueError("no input paths")
    for p in out:
        if p.endswith(".bgz"):
            raise ValueError(
                f"{p}: '.bgz' is not a recognised compression suffix; name block-gzip files '.gz'"
            )
    return out


def typed(c: Column, type_name: str, nan: str | None = None) -> Column:
    """Cast a text column; malformed values become NULL, and the NaN token becomes NaN in float columns."""
    if type_name == "string":
        return c
    cast = c.try_cast(type_name)
    if nan is not None and type_name in FLOAT_TYPES:
        cast = F.when(c == F.lit(nan), F.lit(float("nan")).cast(type_name)).otherwise(cast)
    return cast


def header_names(spark: SparkSession, paths: str | Sequence[str], dialect: Dialect) -> list[str]:
    """Column names from the header line (the first line that is not a comment)."""
    if not dialect.header:
        if not dialect.names:
            raise ValueError("a headerless dialect needs column names")
        return list(dialect.names)
    return spark.read.options(**dialect.reader_options()).csv(_paths(paths)).columns


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    dialect: Dialect,
    types: Mapping[str, str] | None = None,
    default_type: str = "string",
    infer: bool = False,
    widen_integers: bool = True,
    lineage: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read delimited text (plain or ``.gz``; a file, directory, glob or list) as one table.

    ``types`` maps source column names to Spark type names and is applied with ``try_cast``
    (malformed values become NULL); other columns get ``default_type``. With ``infer`` the other
    columns get Spark's inferred types instead, at the cost of an extra pass over the input, and
    inferred 32-bit integers are widened to long unless ``widen_integers`` is off. With a header,
    every file's header must match the first one unless the dialect is ``positional``. ``lineage``
    names a column that receives each row's file location. ``columns`` gives the header's names when
    the caller already knows them (saves the job that reads the header; files are still checked).
    """
    paths = _paths(paths)
    types = dict(types or {})
    opts = dialect.reader_options()
    if infer:
        inferred = spark.read.options(**opts).option("inferSchema", "true").csv(paths).schema
        names = list(dialect.names) if not dialect.header else [f.name for f in inferred.fields]
        fields = []
        for n, f in zip(names, inferred.fields):
            t = f.dataType
            if n in types:
                t = T.StringType()
            elif widen_integers and isinstance(t, T.IntegerType):
                t = T.LongType()
            fields.append(T.StructField(n, t))
        schema = T.StructType(fields)
    else:
        names = list(columns) if columns is not None else header_names(spark, paths, dialect)
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    enforce = (not dialect.header) or dialect.positional
    df = spark.read.options(**opts).option("enforceSchema", str(enforce).lower()).schema(schema).csv(paths)
    cols = []
    for f in schema.fields:
        want = types.get(f.name)
        if want is None and not infer:
            want = default_type
        if want is None or (want == "string" and isinstance(f.dataType, T.StringType)):
            cols.append(qcol(f.name))
        else:
            cols.append(typed(qcol(f.name), want, dialect.nan).alias(f.name))
    if lineage:
        cols.append(F.col("_metadata.file_path").alias(lineage))
    return df.select(*cols)


def read_preamble_table(spark: SparkSession, path: str, comment: str = "#", sep: str = "\t") -> DataFrame:
    """A table with a comment preamble and repeated header lines.

    Lines starting with ``comment`` are dropped, the next line is the header, every line equal to the
    header is dropped, and the rest are split on ``sep`` with no quoting and no null token: empty
    fields stay ``""``. All columns are text.
    """
    lines = spark.read.text(_paths(path)).where(~F.col("value").startswith(comment))
    first = lines.head()
    if first is None:
        raise ValueError(f"{path}: no header line after the preamble")
    header = first["value"]
    names = header.split(sep)
    parts = F.split(F.col("value"), _regex_literal(sep), -1)
    return lines.where(F.col("value") != F.lit(header)).select(
        *[F.get(parts, i).alias(n) for i, n in enumerate(names)]
    )


def _regex_literal(s: str) -> str:
    import re

    return re.escape(s)


def read_partitioned(
    spark: SparkSession,
    path: str,
    chromosomes: Sequence[str] | None = None,
    by: str = "chromosome",
    columns: Sequence[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a table written with one ``<by>=<value>`` directory per chromosome.

    The partition column is always text (``7`` stays ``"7"`` even when every partition is numeric);
    with ``chromosomes`` only those partitions are listed and read (partition pruning). Pass the
    ``schema`` the table was written with to skip the schema probe (one listing instead of two).
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, T.StringType() if f.name == by else f.dataType) for f in schema.fields]
    if by not in [f.name for f in fields]:
        fields.append(T.StructField(by, T.StringType()))
    df = spark.read.schema(T.StructType(fields)).option("basePath", path).parquet(path)
    if chromosomes:
        df = df.where(F.col(by).isin(*[str(c) for c in chromosomes]))
    if columns:
        df = df.select(*[qcol(c) for c in columns])
    return df


def read_region(
    spark: SparkSession, path: str, chromosome: str, start: int, end: int, position: str = "start", schema: T.StructType | None = None
) -> DataFrame:
    """Rows of a partitioned table between two positions of a chromosome, both included.

    Only the chromosome's files are listed, and of a table written by position only the row groups that
    reach into the region are read.
    """
    return read_partitioned(spark, path, [chromosome], schema=schema).where(qcol(position).between(start, end))


def union_shards(spark: SparkSession, paths: str | Sequence[str], dialect: Dialect, types: Mapping[str, str] | None = None) -> DataFrame:
    """Stack shards by column position under the first shard's header.

    Every shard's own first line is skipped as its header and repeated lines are kept. Unlike
    ``read_delimited``'s default, differing shard headers are not checked.
    """
    return read_delimited(spark, paths, dialect.but(positional=True, header=True), types=types)
