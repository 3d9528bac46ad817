"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_batches(
    df: DataFrame, keep: list[str], new: str, make: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]
) -> DataFrame:
    """Keep the columns ``keep`` of ``df`` and add the columns of the DDL text ``new``, row by row.

    ``make`` runs once in each task, for costly set-up, and returns the function that turns an
    Arrow batch of ``df`` into the arrays of the new columns.
    """
    fields = [df.schema[c] for c in keep]
    schema = T.StructType(fields + T.StructType.fromDDL(new).fields)
    names = schema.names

    def run(batches):
        compute = make()
        for batch in batches:
            if batch.num_rows:
                kept = [batch.column(c) for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, *compute(batch)], names=names)

    return df.mapInArrow(run, schema)


def join_alike(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with ``others`` on one column, in which NULL equals NULL."""
    named = others.withColumnRenamed(key, "_other")
    return rows.join(named, F.col(key).eqNullSafe(F.col("_other"))).drop("_other")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a folder named by a path or URI."""
    return pa.fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")
