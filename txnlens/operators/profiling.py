"""Profiling: shape, types, statistics, missing and distinct values, repeats, histograms, correlation.

Per-column statistics are computed over the unpivoted columns (one row per column and input row)
with a single grouped aggregate, so a profile scans the table once per kind of statistic rather
than once per column, and each task pre-aggregates before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.operators.distributions import equal_width_bin
from txnlens.operators.quantiles import approx_quantiles, exact_quantiles
from txnlens.sources.tables import is_missing, nan_to_null


def _stack(row: DataFrame, names: list[str], fields: list[str], key: str = "column_name") -> DataFrame:
    """Turn a one-row frame with columns ``<name>__<field>`` into one row per name."""
    parts = []
    for n in names:
        parts.append(F.struct(F.lit(n).alias(key), *[F.col(f"`{n}__{f}`").alias(f) for f in fields]))
    return row.select(F.explode(F.array(*parts)).alias("_r")).select("_r.*")


def _long(df: DataFrame, columns: list[str], cast: str = "double") -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(cast).alias("v")) for c in columns
    ])).alias("_p")).select("_p.*")


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("column_count", F.lit(len(df.columns)).cast("int"))


def numeric_columns(df: DataFrame, exclude: list[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def _moments(df: DataFrame, columns: list[str]) -> DataFrame:
    v = F.nanvl("v", F.lit(None).cast("double"))
    return _long(df, columns).groupBy("column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.max(F.isnan("v").cast("int")).alias("_nan"))


MOMENT_NAMES = ["mean", "stddev", "min", "max", "skewness", "kurtosis"]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def numeric_summary(df: DataFrame, columns: list[str], probs: dict[str, float], approximate: bool = False) -> DataFrame:
    """count, mean, sample std, min, max and the quantiles ``probs`` per column, in one pass each.

    Quantiles are exact and interpolated (rank (n-1)q), and come with ``distinct_count``, as in
    :func:`distinct_profile`; with ``approximate`` they come from a mergeable sketch instead, each
    within 0.01% of the requested rank.
    """
    moments = _moments(df, columns)
    long = _long(nan_to_null(df, columns), columns)
    if approximate:
        return moments.drop("_nan").join(F.broadcast(approx_quantiles(long, ["column_name"], "v", probs)), "column_name", "left")
    quant = exact_quantiles(long, ["column_name"], "v", probs, "_distinct")
    distinct = F.coalesce("_distinct", F.lit(0)) + F.col("_nan")  # all NaN are one value
    return moments.join(F.broadcast(quant), "column_name", "left").withColumn("distinct_count", distinct).drop("_distinct", "_nan")


def describe_numeric(df: DataFrame, columns: list[str], approximate: bool = False, summary: DataFrame | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column.

    ``summary`` is a stored :func:`numeric_summary` of ``df`` that has them, if there is one.
    """
    found = numeric_summary(df, columns, QUARTILES, approximate) if summary is None else summary
    return found.select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def moment_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Six rows (mean, stddev, min, max, skewness, kurtosis) with one column per input column.

    Skewness m3 / m2^1.5 and excess kurtosis m4 / m2^2 - 3 are population moments; undefined
    values (NaN from a constant column) are NULL. Computed as one grouped aggregate over the
    unpivoted columns, then turned into the six-row layout (a table of 6 x k cells).
    """
    d = nan_to_null(df, columns)
    fns = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max, "skewness": F.skewness, "kurtosis": F.kurtosis}
    per_column = _long(d, columns).groupBy("column_name").agg(
        *[F.nanvl(fn("v").cast("double"), F.lit(None).cast("double")).alias(s) for s, fn in fns.items()])
    cells = per_column.select("column_name", F.explode(F.array(*[
        F.struct(F.lit(s).alias("stats_name"), F.col(s).alias("value")) for s in MOMENT_NAMES
    ])).alias("_c")).select("_c.stats_name", "column_name", "_c.value")
    wide = cells.groupBy("stats_name").pivot("column_name", columns).agg(F.first("value"))
    order = F.array_position(F.array(*[F.lit(s) for s in MOMENT_NAMES]), F.col("stats_name"))
    return wide.orderBy(order).select("stats_name", *columns)


def column_types(df: DataFrame) -> DataFrame:
    """column_name, 1-based position and Spark type name of every column (from the schema)."""
    spark = df.sparkSession
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string")


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Missing count (NULL, or NaN for floats) and percentage of rows per column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(is_missing(df, c)).alias(f"{c}__missing") for c in cols]
    row = df.agg(*aggs)
    parts = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                      F.col(f"`{c}__missing`").alias("missing_count"),
                      (F.lit(100.0) * F.col(f"`{c}__missing`") / F.col("_rows")).alias("missing_percent"))
             for c in cols]
    return row.select(F.explode(F.array(*parts)).alias("_r")).select("_r.*")


def _normalised(df: DataFrame, c: str) -> Column:
    x = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return x + F.lit(0.0)  # -0.0 and 0.0 are one value
    return x


def distinct_profile(df: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values per column, text compared exactly.

    Each column is counted on its own, so that no task holds the values of all columns at once.
    DOUBLE columns are not counted again if they are in ``summary``, a stored :func:`numeric_summary`
    of ``df``. Whole numbers are, as it takes them for DOUBLE, which blurs those beyond 2 ** 53.
    """
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    known = [] if summary is None else [r["column_name"] for r in summary.select("column_name").collect() if r["column_name"] in doubles]
    parts = [
        df.agg(F.count_distinct(_normalised(df, c)).alias("distinct_count")).select(F.lit(c).alias("column_name"), "distinct_count")
        for c in df.columns if c not in known
    ]
    if known:
        parts.append(summary.where(F.col("column_name").isin(known)).select("column_name", "distinct_count"))
    return reduce(DataFrame.union, parts)


def distinct_profile_approx(df: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct counts of every column from theta sketches, in one pass.

    A sketch keeps up to ``2 ** log_entries`` values: columns with fewer are counted exactly, others
    within about 1%.
    """
    row = df.agg(*[
        F.theta_sketch_estimate(F.theta_sketch_agg(_normalised(df, c), log_entries)).alias(f"{c}__approx_distinct") for c in df.columns
    ])
    return _stack(row, df.columns, ["approx_distinct"])


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Each distinct row with its number of copies (NULL equals NULL), partially aggregated."""
    return nan_to_null(df).groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Each row that comes more than once, with its number of copies."""
    return duplicate_counts(df).where(F.col("_copies") > 1)


def duplicate_surplus(df: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Rows beyond the first of each identical set; ``repeated`` are the stored :func:`repeated_rows`, if there are any."""
    counts = duplicate_counts(df) if repeated is None else repeated
    return counts.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Sets of identical rows with at least two copies, and the surplus rows in them."""
    return duplicate_counts(df).where(F.col("_copies") > 1).agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    long = _long(df, columns, "bigint").withColumnRenamed("v", "value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def _positive_values(df: DataFrame, columns: list[str], skew_limit: float) -> tuple[DataFrame, DataFrame]:
    """Values above 0 as (column_name, v), and per column their count, range and whether they need a log10 scale."""
    long = _long(nan_to_null(df, columns), columns).where(F.col("v") > 0)
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("_n"), F.skewness("v").alias("_g"), F.min("v").alias("_mn"), F.max("v").alias("_mx"))
    n = F.col("_n").cast("double")
    adjusted = F.when(n >= 3, F.sqrt(n * (n - 1)) / (n - 2) * F.nanvl(F.col("_g"), F.lit(None).cast("double")))
    stats = stats.withColumn("log_scale", F.coalesce(adjusted > F.lit(skew_limit), F.lit(False)))
    return long, stats


def adaptive_values(df: DataFrame, columns: list[str], skew_limit: float = 1.0) -> DataFrame:
    """The values that :func:`adaptive_histogram` puts into bins, on the scale of its edges: column_name, value."""
    long, stats = _positive_values(df, columns, skew_limit)
    scaled = long.join(F.broadcast(stats.select("column_name", "log_scale")), "column_name")  # a row for each column
    return scaled.select("column_name", F.when(F.col("log_scale"), F.log10("v")).otherwise(F.col("v")).alias("value"))


def adaptive_histogram(df: DataFrame, columns: list[str], bins: int = 30, skew_limit: float = 1.0) -> DataFrame:
    """Equal-width histograms of positive values, on a log10 scale when strongly right-skewed.

    Per column: keep values > 0 (skip the column when none remain); use log10 when the
    bias-adjusted skewness sqrt(n(n-1))/(n-2) * m3/m2^1.5 (n >= 3) exceeds ``skew_limit``; split
    min..max into ``bins`` equal bins (the last holding max; min - 0.5 .. max + 0.5 when equal).
    """
    long, stats = _positive_values(df, columns, skew_limit)
    mn = F.when(F.col("log_scale"), F.log10("_mn")).otherwise(F.col("_mn"))
    mx = F.when(F.col("log_scale"), F.log10("_mx")).otherwise(F.col("_mx"))
    stats = stats.select(
        "column_name", "log_scale",
        F.when(mn == mx, mn - 0.5).otherwise(mn).alias("_lo"),
        F.when(mn == mx, mx + 0.5).otherwise(mx).alias("_hi"),
    )
    t = F.when(F.col("log_scale"), F.log10("v")).otherwise(F.col("v"))
    counted = (
        long.join(F.broadcast(stats), "column_name")
        .withColumn("bin", equal_width_bin(t, F.col("_lo"), F.col("_hi"), bins))
        .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("_c"))
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counted, ["column_name", "bin"], "left").select(
        "column_name", "log_scale", F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("count"),
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair on pairwise-complete rows.

    Each row is unpivoted into one (pair, y, x) row per unordered pair and grouped by pair, so
    every task aggregates its rows partially and only k(k+1)/2 small groups are shuffled.
    r = Sxy / sqrt(Sxx Syy) over rows where both are non-NULL; NULL for fewer than two such rows
    or a constant column (no division-by-zero error under ANSI mode).
    """
    d = nan_to_null(df, columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    long = d.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.col(f"`{a}`").cast("double").alias("y"), F.col(f"`{b}`").cast("double").alias("x"))
        for a, b in pairs
    ])).alias("_p")).select("_p.*")
    stats = long.groupBy("a", "b").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when((F.col("n") >= 2) & (denom > 0), F.col("sxy") / denom)
    both = stats.select(F.explode(F.array(
        F.struct(F.col("a").alias("column_a"), F.col("b").alias("column_b"), r.alias("r")),
        F.when(F.col("a") != F.col("b"), F.struct(F.col("b").alias("column_a"), F.col("a").alias("column_b"), r.alias("r"))),
    )).alias("_r")).where(F.col("_r").isNotNull())
    return both.select("_r.*")


def outliers_beyond(df: DataFrame, column: str, stats: DataFrame, qname: str) -> tuple[DataFrame, DataFrame]:
    """Summary and rows of ``column`` strictly above the quantile in the one-row ``stats``.

    ``stats`` holds mean, median, std and ``qname`` of the column; it is one row, so it is
    broadcast to the rows it filters.
    """
    d = nan_to_null(df, [column])
    flagged = d.join(F.broadcast(stats.select(qname)), F.col(column) > F.col(qname), "inner").drop(qname)
    counted = flagged.agg(F.count(F.lit(1)).alias("num_outliers"))
    summary = counted.join(F.broadcast(stats), how="inner", on=F.lit(True)).select("num_outliers", "mean", "median", "std", qname)
    return summary, flagged


def percentile_outliers(df: DataFrame, column: str, q: float = 0.9, summary: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Summary of values strictly above the column's q-quantile, and all such rows.

    Returns (summary, outlier_rows): summary has num_outliers, mean, median, std and
    percentile_<q*100> of the whole column; outlier_rows are the rows beyond the quantile.
    ``summary`` is a stored :func:`numeric_summary` of ``df`` with that quantile and the median as
    ``p50``, if there is one.
    """
    qname = f"percentile_{int(round(q * 100))}"
    found = numeric_summary(df, [column], {"p50": 0.5, qname: q}) if summary is None else summary.where(F.col("column_name") == column)
    stats = found.select("mean", F.col("p50").alias("median"), "std", qname)
    return outliers_beyond(df, column, stats, qname)


def schema_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The table's schema as rows: column_name, position, data_type, nullable."""
    rows = [(f.name, i + 1, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, nullable boolean")
