"""Intermediate tables in the session's shared checkpoint folder, and columns computed from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from locusweave.llm.words import text_slices
from locusweave.session import new_folder, stored

__all__ = ["file_system", "new_folder", "stored", "with_text_columns"]


def with_text_columns(
    df: DataFrame, text_col: str, added: str, compute: Callable[[pa.RecordBatch, int], list[pa.Array]]
) -> DataFrame:
    """``df`` with the columns of the schema string ``added``, computed from its texts in Arrow batches.

    ``compute`` gets a batch and the position of the text column in it and returns the new columns.
    A column of ``df`` that has the name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    names = [name for name in df.columns if name not in new.names]
    if text_col not in names:
        raise ValueError(f"{text_col} is the text column and can't be replaced")
    kept = df.select(*names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index(text_col)
        for part in (part for batch in batches for part in text_slices(batch, at)):
            columns = [*part.columns, *compute(part, at)]
            yield pa.record_batch(columns, [*names, *new.names])

    return kept.mapInArrow(rows, StructType(kept.schema.fields + new.fields))


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location such as ``file:/a/b``, ``hdfs://...`` or ``s3://...``."""
    if location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)
