"""Exact and approximate quantiles and modes without gathering a column in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer, so a
money column of a large table would have to fit in one task. ``exact_quantiles`` instead:

1. collapses repeated values into (value, count) rows with a partially aggregated ``groupBy``;
2. range-partitions those rows by (group, value), so each task holds a contiguous, sampled and
   balanced slice of the sorted values, and fixes the slices by writing them as a table;
3. adds up each slice's count (a stored table of slices x groups) to get the rank at which every
   slice starts, and numbers the values inside each slice with a running sum;
4. picks the rows whose rank range holds the target ranks floor((n-1)q) and ceil((n-1)q) and
   interpolates linearly between them.

Only slices that hold a target rank are numbered in steps 3 and 4: a few for each quantile.

Every step is a distributed aggregate or a window over one slice; only tables of slice and target
size are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.session import cut_lineage

_K = "_qkey"


def _key(groups: list[str]) -> Column:
    return F.struct(*[F.col(g) for g in groups]) if groups else F.struct(F.lit(0).alias("_all"))


def exact_quantiles(long: DataFrame, groups: list[str], value: str, probs: dict[str, float], distinct: str | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group.

    The q-quantile is the value at 0-based rank (n - 1) q of the sorted non-NULL values,
    interpolated between neighbours. Returns ``groups..., <name>...`` with one row per group that
    has values; ``probs`` maps output column names to q. A column named ``distinct`` is added with
    the number of different values, which is known on the way.
    """
    v = long.where(F.col(value).isNotNull()).select(_key(groups).alias(_K), F.col(value).alias("_v"))
    counts = v.groupBy(_K, "_v").agg(F.count(F.lit(1)).alias("_c"))
    sliced = cut_lineage(
        counts.repartitionByRange(F.col(_K), F.col("_v")).withColumn("_p", F.spark_partition_id())
    )
    per_slice = sliced.groupBy(_K, "_p").agg(F.sum("_c").alias("_sc"), F.count(F.lit(1)).alias("_d"))
    whole = Window.partitionBy(_K)
    before = whole.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut_lineage(per_slice.select(
        _K, "_p", "_sc",
        F.coalesce(F.sum("_sc").over(before), F.lit(0)).alias("_off"),
        F.sum("_sc").over(whole).alias("_n"),
        F.sum("_d").over(whole).alias("_distinct"),
    ))
    targets = offsets.withColumn(
        "_q", F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(q)).alias("q")) for n, q in probs.items()]))
    ).select(
        _K, "_p", "_sc", "_off", "_distinct", F.col("_q.name").alias("_name"),
        ((F.col("_n") - 1) * F.col("_q.q")).alias("_pos"),
    ).withColumns({
        "_lo": F.floor("_pos").cast("bigint"),
        "_hi": F.ceil("_pos").cast("bigint"),
    }).where((F.col("_hi") >= F.col("_off")) & (F.col("_lo") < F.col("_off") + F.col("_sc")))
    running = Window.partitionBy("_p", _K).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        sliced.join(F.broadcast(targets.select(_K, "_p", "_off").distinct()), [_K, "_p"])
        .withColumn("_end", F.col("_off") + F.sum("_c").over(running))
        .withColumn("_start", F.col("_end") - F.col("_c"))
    )

    def holds(rank: str) -> Column:
        return (F.col(rank) >= F.col("_start")) & (F.col(rank) < F.col("_end"))

    matched = ranked.drop("_off").join(F.broadcast(targets), [_K, "_p"]).where(holds("_lo") | holds("_hi"))
    picked = matched.groupBy(_K, "_distinct", "_name").agg(
        F.first("_pos").alias("_pos"), F.first("_lo").alias("_lo"),
        F.max(F.when(holds("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(holds("_hi"), F.col("_v"))).alias("_vhi"),
    ).withColumn(
        "_val",
        F.when(F.col("_vlo") == F.col("_vhi"), F.col("_vlo")).otherwise(
            F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
        ),
    )
    names = list(probs)
    wide = picked.groupBy(_K, "_distinct").pivot("_name", names).agg(F.first("_val"))
    different = [F.col("_distinct").alias(distinct)] if distinct else []
    return wide.select(*[F.col(f"{_K}.{g}").alias(g) for g in groups], *names, *different)


def approx_quantiles(long: DataFrame, groups: list[str], value: str, probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Quantiles from a mergeable sketch: each returned value's rank is within n / accuracy of q n."""
    names = list(probs)
    q = F.percentile_approx(value, [float(probs[n]) for n in names], accuracy)
    agg = long.groupBy(*groups).agg(q.alias("_qs"))
    return agg.select(*groups, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])


def modes(long: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Most frequent non-NULL value per group; ties go to the smallest value.

    Counts come from a partially aggregated ``groupBy``; the winner per group is the minimum of
    (-count, value), itself an aggregate, so no group's values are gathered in one task.
    """
    counts = long.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(*groups).agg(F.min(F.struct((-F.col("_c")).alias("nc"), F.col(value).alias("v"))).alias("_b"))
    return best.select(*groups, F.col("_b.v").alias("mode"))
