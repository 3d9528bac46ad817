"""Sinks: CSV folders, a single ordered CSV file, and an appendable report store."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from itertools import accumulate
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.session import cut_lineage, is_local_path, local_path, scratch_path


# Values keep their surrounding spaces, which Spark trims by default, and quotes are doubled.
_AS_WRITTEN = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"', "header": "true"}
# An empty cell is NULL and a quoted one is empty text.
_AS_READ = {**_AS_WRITTEN, "nullValue": "\u0001", "lineSep": "\n"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV part files, each with a header line, replacing earlier content.

    NaN is written as an empty cell, like NULL, so the folder reads back with NULL for both.
    """
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    clean = df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in floating}) if floating else df
    clean.write.mode("overwrite").options(**_AS_WRITTEN).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_csv` or :func:`write_single_csv` wrote; text may hold line breaks.

    All tasks share even a single file, unless a text in it holds a line break: then a line has an odd
    number of quotes, and each file is read by one task.
    """
    lines = spark.read.text(path, lineSep="\n")
    broken = not lines.where(F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).isEmpty()
    return spark.read.options(**_AS_READ, multiLine=broken).schema(schema).csv(path)


def count_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """Number of rows (``row_count``) in what :func:`write_csv` or :func:`write_single_csv` wrote, less the headers.

    Without line breaks in texts, the lines are counted. With them, a line can have an odd number of quotes,
    and a row ends with the line that closes its last text. So that all tasks share even a single file, every
    piece of it is then counted twice: as if it began outside a text, and within one.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("line"), (quotes % 2).alias("turns"),
    )
    files = cut_lineage(lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"), F.max("turns").alias("broken")), "files")
    if files.where("broken = 1").isEmpty():
        return files.agg(F.coalesce(F.sum(F.col("lines") - 1), F.lit(0)).alias("row_count"))
    within = F.sum("turns").over(Window.partitionBy("file", "piece").orderBy("line")) % 2 == 1
    pieces = lines.withColumn("within", within).groupBy("file", "piece").agg(
        F.count_if(~F.col("within")).alias("from_outside"), F.count_if("within").alias("from_within"), F.sum("turns").alias("turns"))
    before = F.sum("turns").over(Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    ended = pieces.select("file", F.when(before % 2 == 1, F.col("from_within")).otherwise(F.col("from_outside")).alias("rows"))
    return ended.groupBy("file").agg((F.sum("rows") - 1).alias("rows")).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"))


def write_single_csv(df: DataFrame, path: str, order: list[Column | str]) -> None:
    """Write exactly one CSV file with a header, rows in ``order`` (ascending, NULLs first).

    All tasks sort and write parts below the shared folder, each a range of the order, and then copy them
    to their places in the file. That needs a file system that can write in the middle of a file. For paths
    of others, such as object stores, one task sorts and writes all rows; prefer ``write_csv`` there.
    """
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    spark = df.sparkSession
    parts = scratch_path(spark, "csv-parts")
    if not (is_local_path(path) and is_local_path(parts)):
        df.repartition(1).sortWithinPartitions(*cols).write.mode("overwrite").options(**_AS_WRITTEN).csv(path)
        return
    df.orderBy(*cols).write.options(**{**_AS_WRITTEN, "header": "false"}).csv(parts)
    spark.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").options(**_AS_WRITTEN).csv(path)
    (whole,) = Path(local_path(path)).glob("part-*.csv")  # holds the header so far
    whole.with_name(f".{whole.name}.crc").unlink(missing_ok=True)  # the checksum of the header alone
    _copy_behind(spark, sorted(Path(local_path(parts)).glob("part-*.csv")), whole)


def _copy_behind(spark: SparkSession, parts: list[Path], whole: Path) -> None:
    """Append ``parts`` to the file ``whole`` in their order; each task copies some of them."""
    target = str(whole)
    places = accumulate((os.path.getsize(p) for p in parts), initial=os.path.getsize(whole))
    moves = [(str(part), place) for part, place in zip(parts, places)]

    def copy(batches):
        for batch in batches:
            for name, place in zip(*(c.to_pylist() for c in batch.columns)):
                with open(name, "rb") as part, open(target, "r+b") as file:
                    file.seek(place)
                    shutil.copyfileobj(part, file, 1 << 20)
            yield batch

    if moves:
        spark.createDataFrame(moves, "part string, place long").repartition(len(moves)).mapInArrow(copy, "part string, place long").count()


def with_file_positions(df: DataFrame, name: str = "row_no") -> DataFrame:
    """1-based position of each row in scan order (file order for a single file), computed per task.

    Rows are numbered inside each scan partition by ``monotonically_increasing_id``; partition
    row counts give each partition's starting offset. The numbered scan is written out so both
    uses see identical partitions.
    """
    scanned = cut_lineage(df.withColumns({"_pp": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}))
    counts = scanned.groupBy("_pp").agg(F.count(F.lit(1)).alias("_pc"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pp", "_first", F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_off"))
    return (
        scanned.join(F.broadcast(offsets), "_pp")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pp", "_mid", "_first", "_off")
    )


REPORT_SCHEMA = "section string, item string, metric string, value string"


def to_report(df: DataFrame, section: str, item_cols: list[str], metric_cols: list[str]) -> DataFrame:
    """Reshape a wide result into the long report layout (section, item, metric, value as text)."""
    item = F.concat_ws("|", *[F.col(f"`{c}`").cast("string") for c in item_cols]) if item_cols else F.lit("")
    return df.select(
        F.lit(section).alias("section"), item.alias("item"),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("string").alias("value")) for m in metric_cols
        ])).alias("_m"),
    ).select("section", "item", "_m.metric", "_m.value")


def to_figures(df: DataFrame, section: str, column: Column | str, item: Column | str, metrics: list[str]) -> DataFrame:
    """Reshape a wide result into rows of one figure each: section, column_name, item, metric, value, detail.

    Numbers and booleans stand in ``value``, text in ``detail``.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    none = {"value": F.lit(None).cast("double"), "detail": F.lit(None).cast("string")}

    def figure(m: str) -> Column:
        own = {"detail": F.col(m)} if m in text else {"value": F.col(m).cast("double")}
        return F.struct(F.lit(m).alias("metric"), *[c.alias(name) for name, c in (none | own).items()])

    return df.select(
        F.lit(section).alias("section"), (F.lit(column) if isinstance(column, str) else column).alias("column_name"),
        (F.lit(item) if isinstance(item, str) else item).cast("string").alias("item"), F.inline(F.array(*map(figure, metrics))),
    )


def figures_to_report(figures: DataFrame) -> DataFrame:
    """Figures in the long report layout, the column and item joined."""
    text = F.coalesce("detail", F.col("value").cast("string"))
    return figures.select("section", F.concat_ws("|", F.nullif("column_name", F.lit("")), F.nullif("item", F.lit(""))).alias("item"), "metric", text.alias("value"))


def append_report(report: DataFrame, path: str, stage: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Append report rows stamped with ``stage`` and ``run_ts`` to a parquet store partitioned by stage.

    Returns the stamped rows that were written.
    """
    ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamped = report.withColumns({
        "run_ts": F.lit(ts).cast("timestamp_ntz"),
        "stage": F.lit(stage),
    })
    stamped.write.mode("append").partitionBy("stage").parquet(path)
    return stamped
