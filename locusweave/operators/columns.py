"""Projection and schema steps. Each builds one ``select`` so the plan stays a single projection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusweave.functions.names import check_unique, sanitize_names, strip_version_prefix
from locusweave.sources.delimited import qcol


def rebuild(
    df: DataFrame,
    replace: Mapping[str, tuple[str, Column]] | None = None,
    drop: Iterable[str] = (),
    append: Sequence[tuple[str, Column]] = (),
) -> DataFrame:
    """Replace columns in place, drop some and append others, keeping every other column and its order.

    Names are compared exactly (case-sensitively), so renaming ``SYMBOL`` to ``symbol`` keeps the column.
    Replacing or dropping a column that is absent does nothing.
    """
    replace = dict(replace or {})
    drop = set(drop)
    cols, names = [], []
    for c in df.columns:
        if c in replace:
            name, expr = replace[c]
            cols.append(expr.alias(name))
            names.append(name)
        elif c not in drop:
            cols.append(qcol(c))
            names.append(c)
    for name, expr in append:
        cols.append(expr.alias(name))
        names.append(name)
    check_unique(names)
    return df.select(*cols)


def project_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    drop: Iterable[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Rename, drop, or keep an ordered list of columns. Renaming or dropping a missing column does nothing."""
    rename = dict(rename or {})
    out = rebuild(df, replace={k: (v, qcol(k)) for k, v in rename.items() if k in df.columns}, drop=drop)
    if keep is not None:
        out = out.select(*[qcol(c) for c in keep])
    return out


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to Spark types; malformed values become NULL (``try_cast``)."""
    return rebuild(df, replace={c: (c, qcol(c).try_cast(t)) for c, t in types.items() if c in df.columns})


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give every column a new name by position (one projection); collisions are an error."""
    check_unique(names)
    return df.toDF(*names)


def sanitize_columns(df: DataFrame, style: str) -> DataFrame:
    """Rewrite every column name in one of the name styles (see ``functions.names``)."""
    return df.toDF(*sanitize_names(df.columns, style))


def strip_version(df: DataFrame, version: str) -> DataFrame:
    """Remove a release version prefix from column names (see ``functions.names.strip_version_prefix``)."""
    return df.toDF(*strip_version_prefix(df.columns, version))


def nullify_token(df: DataFrame, token: str, exempt: Iterable[str] = ()) -> DataFrame:
    """A text field equal to ``token`` becomes NULL in every text column except the exempt ones."""
    exempt = set(exempt)
    cols = []
    for f in df.schema.fields:
        if f.name in exempt or not isinstance(f.dataType, T.StringType):
            cols.append(qcol(f.name))
        else:
            cols.append(F.nullif(qcol(f.name), F.lit(token)).alias(f.name))
    return df.select(*cols)


def backfill_by_key(df: DataFrame, target: str, key: str, mapping: Mapping[str, object]) -> DataFrame:
    """Fill a NULL ``target`` from a small literal lookup on ``key``; a present value is never changed."""
    if not mapping:
        return df
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    target_type = df.schema[target].dataType
    filled = F.coalesce(qcol(target), F.try_element_at(lookup, qcol(key)).cast(target_type))
    return rebuild(df, replace={target: (target, filled)})


def flatten_newlines(df: DataFrame) -> DataFrame:
    """Replace each line feed with one space in every text field and in every column name."""
    cols = []
    for f in df.schema.fields:
        name = f.name.replace("\n", " ")
        if isinstance(f.dataType, T.StringType):
            cols.append(F.translate(qcol(f.name), "\n", " ").alias(name))
        else:
            cols.append(qcol(f.name).alias(name))
    return df.select(*cols)


def filter_taxon(df: DataFrame, tax_id: int = 9606, column: str | None = None) -> DataFrame:
    """Keep one organism (``#tax_id`` or ``tax_id``, compared as a number)."""
    col = column or ("#tax_id" if "#tax_id" in df.columns else "tax_id")
    return df.where(qcol(col).cast("string").try_cast("long") == F.lit(int(tax_id)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows that have a value in ``column``."""
    return df.where(qcol(column).isNotNull())
