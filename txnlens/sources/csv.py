"""CSV readers for card drops: inferred, typed with lenient cell parsing, and zipped archives.

A drop folder holds CSV files whose first line is a header. Files are read by *position* in the
declared layout: every cell is first read as text and then converted by the rules below, so a
malformed cell becomes NULL without losing the rest of its row.

* Surrounding spaces, enclosing double quotes and a trailing carriage return are removed.
* Floating columns accept plain decimal and exponent numbers; anything else (empty, NaN,
  ``12,50 EUR``, ``n/a``) is NULL.
* Integer columns accept whole numbers only, except columns named in ``truncate`` (the card
  feed's ``Time``), which accept any decimal or exponent number and keep its integer part.
* Missing trailing fields are NULL and fields past the last declared column are dropped.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Python code in this module runs inside tasks; ship it with the task so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"

# Lines of an unpacked file that a task holds together.
LINES_AT_ONCE = 10_000

CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "multiLine": "false",
}


def text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _clean(cell: Column) -> Column:
    return F.trim(F.regexp_replace(cell, r"[\r\n]+$", ""))


def convert_cell(cell: Column, data_type: T.DataType, truncate: bool = False) -> Column:
    """Convert one text cell to ``data_type`` by the lenient rules of this module."""
    c = _clean(cell)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(c.rlike(_DECIMAL), c.try_cast("double")).cast(data_type)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        if truncate:
            return F.when(c.rlike(_DECIMAL), c.try_cast("double")).try_cast(data_type)
        return F.when(c.rlike(_INTEGER), c.try_cast(data_type))
    if isinstance(data_type, T.StringType):
        return F.when(c != "", c)
    return c.try_cast(data_type)


def typed_from_text(df: DataFrame, schema: T.StructType, truncate: tuple[str, ...] = ("Time",)) -> DataFrame:
    """Turn a frame of text cells named like ``schema`` into typed columns."""
    return df.select(*[convert_cell(F.col(f.name), f.dataType, f.name in truncate).alias(f.name) for f in schema.fields])


def data_lines(lines: DataFrame) -> DataFrame:
    """The lines (``line_no``, ``line``) that hold data: all but each file's header and blank ones."""
    return lines.where((F.col("line_no") > 1) & (F.trim(F.regexp_replace("line", r"[\r\n]", "")) != ""))


def line_fields(line: Column, schema: T.StructType) -> Column:
    """The first fields of a CSV line as a struct of text named like ``schema``."""
    return F.from_csv(line, text_schema(schema).simpleString(), {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "multiLine")})


# A field in double quotes, which may hold commas; one left open ends with its line.
_QUOTED_FIELD = r'(^|,)[ \t]*"[^"]*+(?:""[^"]*+)*+(?:"|$)'


def judge_lines(lines: DataFrame, schema: T.StructType, truncate: tuple[str, ...] = ("Time",)) -> DataFrame:
    """Read each ``line`` like ``read_csv_typed`` and say what is wrong with it.

    Adds ``row`` (the typed values), ``field_count`` (all fields of the line), ``bad_columns`` (names of the
    columns whose text is neither empty nor NaN and yet can't be read) and ``malformed``: true if there are
    bad columns or not exactly as many fields as columns.
    """
    separators = F.regexp_replace(F.regexp_replace("line", _QUOTED_FIELD, "$1"), "[^,]", "")
    parsed = lines.withColumns({"_text": line_fields(F.col("line"), schema), "field_count": (F.length(separators) + 1).cast("int")})
    typed = parsed.withColumn("row", F.struct(*[
        convert_cell(F.col(f"_text.{f.name}"), f.dataType, f.name in truncate).alias(f.name) for f in schema.fields
    ]))

    def bad(name: str) -> Column:
        text = _clean(F.col(f"_text.{name}"))
        return F.when((text != "") & (text != "NaN") & F.col(f"row.{name}").isNull(), F.lit(name))

    judged = typed.withColumn("bad_columns", F.array_compact(F.array(*[bad(f.name) for f in schema.fields])))
    return judged.withColumn("malformed", (F.size("bad_columns") > 0) | (F.col("field_count") != len(schema.fields))).drop("_text")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring column types from the data (one extra scan)."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, truncate: tuple[str, ...] = ("Time",)) -> DataFrame:
    """Read every CSV file below ``path`` by position in ``schema``; unparsable cells become NULL.

    Line 1 of each file is skipped as its header; every other non-blank line is a row, a repeated
    header line included.
    """
    raw = spark.read.options(**CSV_OPTIONS).schema(text_schema(schema)).csv(path)
    return typed_from_text(raw, schema, truncate)


def _unzip_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member in archive.namelist():
                    if member.endswith("/"):
                        continue
                    with archive.open(member) as data:
                        # Ends lines at line feeds and carriage returns only, as Spark's own reader does.
                        text = io.TextIOWrapper(data, "utf-8", errors="replace", newline=None)
                        first = 1
                        while lines := [line.removesuffix("\n") for line in islice(text, LINES_AT_ONCE)]:
                            numbers = range(first, first + len(lines))
                            yield pd.DataFrame({"archive": path, "member": member, "line_no": numbers, "line": lines})
                            first += len(lines)


def zipped_lines(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """The text lines of every file inside every zip archive below ``path``.

    Archives are read as binary files and unpacked in an Arrow-batched Python function, one
    archive per row, so archives are spread over tasks. A task holds the compressed archive and some
    thousands of its lines.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return archives.select("path", "content").mapInPandas(
        _unzip_lines, "archive string, member string, line_no long, line string")


def read_zipped_csv_typed(spark: SparkSession, path: str, schema: T.StructType, truncate: tuple[str, ...] = ("Time",)) -> DataFrame:
    """Read zipped CSV drops with the same rules as ``read_csv_typed``."""
    parsed = data_lines(zipped_lines(spark, path)).select(line_fields(F.col("line"), schema).alias("_r")).select("_r.*")
    return typed_from_text(parsed, schema, truncate)
