"""Sorts, positions, samples and top-k."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.session import cut_lineage


def _order(cols: list[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def sort_rows(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """Sort by ``order`` (ascending, NULLs first); each task sorts one range."""
    return df.orderBy(*_order(order))


def with_positions(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in a total sort, without a single-task window.

    The sort is range-partitioned. Each row's index inside its sorted partition comes from
    ``monotonically_increasing_id`` (partition id in the upper bits, index in the lower), the
    partitions' row counts give their starting offsets, and position = offset + index + 1. The
    sorted partitions are written to the shared folder first so both uses see the same partitioning.
    """
    sorted_df = cut_lineage(
        df.orderBy(*_order(order))
        .withColumns({"_pp": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    )
    counts = sorted_df.groupBy("_pp").agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first")).orderBy("_pp").collect()
    starts = accumulate((c["n"] for c in counts), initial=0)  # one number for each partition
    offsets = df.sparkSession.createDataFrame([(c["_pp"], c["first"], s) for c, s in zip(counts, starts)], "_pp int, _first long, _off long")
    return (
        sorted_df.join(F.broadcast(offsets), "_pp")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pp", "_mid", "_first", "_off")
    )


def first_rows(df: DataFrame, order: list[Column | str], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank; a distributed top-k."""
    top = df.orderBy(*_order(order)).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*_order(order))).cast("int")).select(rank, *df.columns)


def top_values(df: DataFrame, columns: list[str], k: int = 20) -> DataFrame:
    """The k most frequent non-NULL values per column: column_name, value, count, rank.

    Ranked by count descending, then value ascending. The rank filter is planned as a window
    group limit, which keeps only k candidates per column in each task before the shuffle.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_p")).select("_p.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
