"""Distributions and tests comparing fraudulent with legitimate behaviour.

Histograms and kernel densities are returned as tables (the numbers behind a chart); the t-test
and anomaly split are single grouped aggregates. Kernel sums are the one numeric kernel evaluated
with numpy inside tasks (Arrow batches), because a Spark expression would need one row per value
and grid point. Per-group statistics are a handful of rows
(feature x label) and are joined back with a broadcast hint; their size does not grow with data.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions.numeric import student_t_two_sided_p

# The kernel sums run as Python inside tasks; ship this module with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------------------------------------
# Anomalies
# ---------------------------------------------------------------------------------------------

def flag_zscore_anomalies(df: DataFrame, z: str = "TransactionAmt_Zscore", threshold: float = 3.0) -> DataFrame:
    """is_anomaly: true when |z| > threshold, false when |z| <= threshold, NULL when z is NULL."""
    return df.withColumn("is_anomaly", F.abs(F.col(z)) > F.lit(threshold))


def anomaly_fraud_rates(df: DataFrame, flag: str = "is_anomaly", label: str = "isFraud") -> DataFrame:
    """Rows, fraud rows and fraud rate of the anomalous and normal groups; NULL flags are in neither."""
    return (
        df.where(F.col(flag).isNotNull())
        .groupBy(flag)
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum(label).cast("bigint").alias("fraud_transactions"))
        .withColumn("fraud_rate", F.col("fraud_transactions") / F.col("transactions"))
    )


# ---------------------------------------------------------------------------------------------
# Welch's unequal-variance t-test
# ---------------------------------------------------------------------------------------------

def welch_t_test(df: DataFrame, value: Column, group: Column, first: object, second: object, name: str) -> DataFrame:
    """Two-sided Welch t-test of ``value`` between rows with ``group == first`` and ``group == second``.

    One conditional aggregate of counts, means and sample variances; t = (m1 - m2) / sqrt(a + b)
    with a = s1^2 / n1, b = s2^2 / n2; Welch-Satterthwaite degrees of freedom; the p-value is
    the regularised incomplete beta of the Student-t tail. NULL when a group has fewer than two
    values or a + b = 0.
    """
    in1 = group == F.lit(first)
    in2 = group == F.lit(second)
    v1 = F.when(in1, value)
    v2 = F.when(in2, value)
    s = df.agg(
        F.count(v1).alias("n1"), F.count(v2).alias("n2"),
        F.avg(v1).alias("m1"), F.avg(v2).alias("m2"),
        F.var_samp(v1).alias("s1"), F.var_samp(v2).alias("s2"),
    )
    a = F.col("s1") / F.col("n1")
    b = F.col("s2") / F.col("n2")
    defined = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((a + b) > 0)
    t = F.when(defined, (F.col("m1") - F.col("m2")) / F.sqrt(a + b))
    dof = F.when(defined, (a + b) * (a + b) / (a * a / (F.col("n1") - 1) + b * b / (F.col("n2") - 1)))
    return s.select(
        F.lit(name).alias("test"), F.col("n1"), F.col("n2"), t.alias("t"), dof.alias("df"),
    ).withColumn("p", student_t_two_sided_p(F.col("t"), F.col("df")))


# ---------------------------------------------------------------------------------------------
# Equal-width histograms
# ---------------------------------------------------------------------------------------------

def equal_width_bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of v among ``bins`` equal bins from lo to hi; the last bin also holds hi."""
    width = (hi - lo) / F.lit(bins)
    raw = F.floor((v - lo) / width).cast("int") + F.lit(1)
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins))


def histogram(long: DataFrame, groups: list[str], value: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``value`` per group with its own edges; empty bins count 0.

    Edges run from the group's min to its max, or min - 0.5 to max + 0.5 when they are equal.
    Output: groups..., bin, lower, upper, count.
    """
    stats = long.groupBy(*groups).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    stats = stats.select(
        *groups,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    binned = (
        long.join(F.broadcast(stats), groups)
        .withColumn("bin", equal_width_bin(F.col(value), F.col("_lo"), F.col("_hi"), bins))
        .groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("_c"))
    )
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return (
        grid.join(binned, [*groups, "bin"], "left")
        .select(
            *groups, F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
            (F.col("_lo") + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Gaussian kernel density
# ---------------------------------------------------------------------------------------------

_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _density_grid(long: DataFrame, groups: list[str], value: str, points: int, cut: float) -> DataFrame:
    stats = long.groupBy(*groups).agg(
        F.count(value).alias("_n"), F.stddev_samp(value).alias("_s"),
        F.min(value).alias("_mn"), F.max(value).alias("_mx"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    return stats.withColumns({
        "_h": h,
        "_start": F.col("_mn") - F.lit(cut) * h,
        "_step": ((F.col("_mx") + F.lit(cut) * h) - (F.col("_mn") - F.lit(cut) * h)) / F.lit(points - 1),
    })


def kernel_density(long: DataFrame, groups: list[str], value: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Exact Gaussian KDE per group with Scott's bandwidth h = s * n^(-1/5).

    ``points`` evenly spaced x from min - cut*h to max + cut*h. Equal values are grouped first and
    weighted by their count, so each distinct value meets each grid point once.
    Output: groups..., point, x, density. Groups with fewer than two values or zero spread give no rows.
    """
    grid = _density_grid(long, groups, value, points, cut)
    weighted = long.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_w"))
    return _evaluate(weighted, grid, groups, value, points)


def histogram_curve(long: DataFrame, groups: list[str], value: str, bins: int = 30, points: int = 200) -> DataFrame:
    """Kernel density from each group's smallest to its largest value, on the scale of a histogram's counts.

    The density times the number of values and the width of one of ``bins``, as ``curve_count``.
    """
    width = long.groupBy(*groups).agg((F.count(value) * (F.max(value) - F.min(value)) / bins).alias("_scale"))
    density = kernel_density(long, groups, value, points, cut=0.0)
    return density.join(F.broadcast(width), groups).select(*groups, "point", "x", (F.col("density") * F.col("_scale")).alias("curve_count"))


def kernel_density_binned(
    long: DataFrame, groups: list[str], value: str, points: int = 200, cut: float = 3.0, bins: int = 4096,
) -> DataFrame:
    """Gaussian KDE from values pre-binned onto ``bins`` equal cells between min and max.

    Each value is replaced by its cell centre (error below half a cell, far below the bandwidth),
    so the work per group is bins x points whatever the number of rows.
    """
    grid = _density_grid(long, groups, value, points, cut)
    cell = (F.col("_mx") - F.col("_mn")) / F.lit(bins)
    idx = F.least(F.floor((F.col(value) - F.col("_mn")) / cell), F.lit(bins - 1))
    centred = (
        long.where(F.col(value).isNotNull())
        .join(F.broadcast(grid), groups)
        .withColumn("_cell", idx)
        .groupBy(*groups, "_cell")
        .agg(F.count(F.lit(1)).alias("_w"), F.first("_mn").alias("_mn"), F.first("_mx").alias("_mx"))
        .select(*groups, (F.col("_mn") + (F.col("_cell") + 0.5) * cell).alias(value), "_w")
    )
    return _evaluate(centred, grid, groups, value, points)


def _kernel_sums(batches):
    """Per Arrow batch: sum of weighted Gaussian kernels at every grid point of each group."""
    for b in batches:
        for gid, part in b.groupby("_gid", sort=False):
            start, step, h, points = part["_start"].iat[0], part["_step"].iat[0], part["_h"].iat[0], int(part["_points"].iat[0])
            xs = start + step * np.arange(points)
            v = part["_value"].to_numpy()
            w = part["_w"].to_numpy(dtype="float64")
            sums = np.zeros(points)
            for lo in range(0, len(v), 2048):
                u = (xs[:, None] - v[None, lo:lo + 2048]) / h
                sums += (np.exp(-0.5 * u * u) * w[None, lo:lo + 2048]).sum(axis=1)
            yield pd.DataFrame({"_gid": np.int64(gid), "point": np.arange(points, dtype="int32"), "_sum": sums})


def _evaluate(weighted: DataFrame, grid: DataFrame, groups: list[str], value: str, points: int) -> DataFrame:
    """Kernel sums over (value, weight) rows, evaluated with numpy inside tasks and added up by Spark.

    Each task turns its batch of weighted values into at most ``points`` partial sums per group,
    so the shuffle carries points x groups rows per task whatever the number of values.
    """
    ids = grid.withColumn("_gid", F.row_number().over(Window.orderBy(*groups)).cast("long"))
    work = weighted.join(F.broadcast(ids), groups).select(
        "_gid", F.col(value).cast("double").alias("_value"), F.col("_w").cast("double").alias("_w"),
        "_start", "_step", "_h", F.lit(points).alias("_points"))
    partial = work.mapInPandas(_kernel_sums, "_gid long, point int, _sum double")
    sums = partial.groupBy("_gid", "point").agg(F.sum("_sum").alias("_sum"))
    return sums.join(F.broadcast(ids), "_gid").select(
        *groups, F.col("point").cast("int").alias("point"),
        (F.col("_start") + F.col("point") * F.col("_step")).alias("x"),
        (F.col("_sum") * F.lit(_INV_SQRT_2PI) / (F.col("_n") * F.col("_h"))).alias("density"),
    )


# ---------------------------------------------------------------------------------------------
# Seasonal decomposition of a daily rate
# ---------------------------------------------------------------------------------------------

def additive_decomposition(daily: DataFrame, day: str, value: str, period: int = 7) -> DataFrame:
    """Split a daily series into a centred moving-average trend, a seasonal profile and a residual.

    Classical additive decomposition: the trend is the centred moving average over ``period``
    days (a 2 x period average for an even period), NULL where the window is incomplete; the
    seasonal term is the mean detrended value of each position in the cycle, centred to sum to
    zero; the residual is what remains. ``day`` is a date, and days may be missing: positions and
    averages follow the calendar. The input has one row per day (a few hundred rows), so its
    windows run without partitioning.
    """
    half = period // 2
    w = Window.orderBy("_i")
    indexed = daily.withColumn("_i", F.unix_date(day))
    if period % 2 == 1:
        frame = w.rangeBetween(-half, half)
        trend = F.when(F.count(value).over(frame) == period, F.avg(value).over(frame))
    else:
        frame = w.rangeBetween(-half, half)
        ends = (F.first(value).over(frame) + F.last(value).over(frame)) / 2.0
        inner = w.rangeBetween(-half + 1, half - 1)
        trend = F.when(F.count(value).over(frame) == period + 1, (F.sum(value).over(inner) + ends) / F.lit(period))
    with_trend = indexed.withColumn("trend", trend).withColumn("_pos", F.pmod(F.col("_i"), F.lit(period)))
    profile = with_trend.groupBy("_pos").agg(F.avg(F.col(value) - F.col("trend")).alias("_season"))
    centred = profile.withColumn("seasonal", F.col("_season") - F.avg("_season").over(Window.partitionBy()))
    return (
        with_trend.join(F.broadcast(centred.select("_pos", "seasonal")), "_pos")
        .withColumn("residual", F.col(value) - F.col("trend") - F.col("seasonal"))
        .select(day, value, "trend", "seasonal", "residual")
    )
