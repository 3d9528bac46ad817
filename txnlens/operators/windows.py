"""Per-entity ordered features: gaps, rolling moments, whole-history and period aggregates.

Every ordered operator takes the entity key columns, the ordering columns (time first, then
tie-breakers) and the value column as parameters.

Scale design
------------
A plain ``Window.partitionBy(key)`` sends every row of a key to one task. Card features are keyed
by a 0/1 label and a single card or account may hold a large share of all rows, so ordered
row-frame windows here run over *blocks*: all rows are sorted once by key and time, over
range partitions, and numbered; every ``block_rows`` rows form a block, whatever their keys and
times are, and each block receives copies of the last ``lookback`` rows of the block before it
(and the first ``lookahead`` rows of the block after it). The window then runs over
``(key, block)`` and the copies are dropped. This is exact for frames of at most ``lookback``
preceding and ``lookahead`` following rows.

Whole-key aggregates (totals, card mean and deviation, first and last times, daily and weekly
sums) are computed with ``groupBy``, which aggregates partially before the shuffle, and joined
back on the key; adaptive execution splits a skewed key on the large side of that join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnlens.operators.ordering import with_positions

_KEY = "_wkey"
_TIE = "_wtie"
_SEQ = "_wseq"
_BLOCK = "_wblock"
_COPY = "_wcopy"

DEFAULT_BLOCK_ROWS = 50_000


@dataclass(frozen=True)
class Blocked:
    """A DataFrame prepared for ordered row-frame windows and the window spec to use on it."""

    df: DataFrame
    spec: WindowSpec

    def frame(self, start: int, end: int) -> WindowSpec:
        return self.spec.rowsBetween(start, end)

    def finish(self) -> DataFrame:
        """Drop the halo copies and the helper columns."""
        return self.df.where(~F.col(_COPY)).drop(_KEY, _SEQ, _BLOCK, _COPY)

    def with_columns(self, cols: dict[str, Column]) -> "Blocked":
        return Blocked(self.df.withColumns(cols), self.spec)


def blocked(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    lookback: int,
    lookahead: int = 0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> Blocked:
    """Prepare ``df`` for windows partitioned by ``keys`` and ordered by ``order``.

    Frames may reach ``lookback`` rows back and ``lookahead`` rows forward. The sorted rows are
    stored in the shared folder. Rows that are equal in ``order`` are interchangeable: a random
    last sort column spreads them over several tasks.
    """
    if block_rows <= lookback + lookahead:
        raise ValueError("block_rows must exceed lookback + lookahead")
    numbered = with_positions(df.withColumn(_TIE, F.rand(0)), [*keys, *order, _TIE], _SEQ).drop(_TIE)
    seq = numbered.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
    pos = F.pmod(F.col(_SEQ), F.lit(block_rows))
    home = F.floor(F.col(_SEQ) / F.lit(block_rows))
    placements = [F.struct(home.alias("b"), F.lit(False).alias("c"))]
    if lookback > 0:
        placements.append(F.when(pos >= F.lit(block_rows - lookback), F.struct((home + 1).alias("b"), F.lit(True).alias("c"))))
    if lookahead > 0:
        placements.append(F.when(pos < F.lit(lookahead), F.struct((home - 1).alias("b"), F.lit(True).alias("c"))))
    exploded = (
        seq.withColumn("_place", F.explode(F.array(*placements)))
        .where(F.col("_place").isNotNull())
        .withColumns({_BLOCK: F.col("_place.b"), _COPY: F.col("_place.c")})
        .drop("_place")
    )
    spec = Window.partitionBy(_KEY, _BLOCK).orderBy(_SEQ)
    return Blocked(exploded, spec)


def running_totals(
    df: DataFrame, keys: list[str], order: list[Column | str], values: list[str] | dict[str, Column], block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Replace each of ``values`` by its sum over the key's rows up to this one.

    Rows are added up within their block, and to that the sums of the key's earlier blocks. ``values``
    can also map new columns to what they add up, which is then not stored with the rows.
    """
    values = values if isinstance(values, dict) else {v: F.col(v) for v in values}
    b = blocked(df, keys, order, 0, block_rows=block_rows)
    sums = b.df.groupBy(_KEY, _BLOCK).agg(*[F.sum(c).alias(v) for v, c in values.items()])
    earlier = Window.partitionBy(_KEY).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(_KEY, _BLOCK, *[F.sum(v).over(earlier).alias(f"{v}_before") for v in values])
    so_far = b.frame(Window.unboundedPreceding, Window.currentRow)
    added = b.with_columns({v: F.sum(c).over(so_far) for v, c in values.items()})
    # A merge, as there is a row for every key and Spark would broadcast them if it guessed too low. It comes
    # after the window, whose order it needs: the rows are sorted once, and without what is joined to them.
    joined = Blocked(added.df.join(before.hint("merge"), [_KEY, _BLOCK]), b.spec)
    totals = {v: F.col(v) + F.coalesce(f"{v}_before", F.lit(0)) for v in values}
    whole = {k: F.col(f"{_KEY}.{k}") for k in keys}  # else the rows would hold their keys twice until here
    return joined.with_columns(totals | whole).finish().drop(*[f"{v}_before" for v in values])


def attach_group_stats(df: DataFrame, keys: list[str], aggs: list[Column], source: DataFrame | None = None, few_groups: bool = False) -> DataFrame:
    """Put per-group aggregates on every row: ``groupBy`` then a join back on a null-safe key.

    ``source`` (default ``df``) is the frame the aggregates are computed from. Passing the input
    of an expensive pipeline, rather than its output, keeps the aggregate side of the join from
    re-running that pipeline. With ``few_groups``, for keys such as a label whose number of values
    does not grow with the data, the aggregates are broadcast and the rows stay where they are. Others
    are merged: Spark guesses their size from compressed files and would broadcast millions of groups.
    """
    key = F.struct(*[F.col(k) for k in keys]).alias(_KEY)
    stats = (df if source is None else source).groupBy(key).agg(*aggs)
    stats = F.broadcast(stats) if few_groups else stats.hint("merge")
    return df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys])).join(stats, _KEY, "left").drop(_KEY)


# ---------------------------------------------------------------------------------------------
# Column builders over a blocked frame. NULL handling follows each feature's definition.
# ---------------------------------------------------------------------------------------------

def gap_to_previous(b: Blocked, time: str, undefined: float | int | None = 0) -> Column:
    """time - previous row's time; ``undefined`` for a key's first row or a NULL time."""
    gap = F.col(time) - F.lag(F.col(time), 1).over(b.spec)
    return gap if undefined is None else F.coalesce(gap, F.lit(undefined))


def gap_to_next(b: Blocked, time: str, undefined: float | int | None = 0) -> Column:
    """next row's time - time; ``undefined`` for a key's last row or a NULL time."""
    gap = F.lead(F.col(time), 1).over(b.spec) - F.col(time)
    return gap if undefined is None else F.coalesce(gap, F.lit(undefined))


def rolling_mean(b: Blocked, x: Column | str, n: int) -> Column:
    """Mean of the non-NULL values of the row and up to n-1 rows before it."""
    return F.avg(x).over(b.frame(-(n - 1), 0))


def rolling_std(b: Blocked, x: Column | str, n: int) -> Column:
    """Sample standard deviation over the same frame; NULL below two values."""
    return F.stddev_samp(x).over(b.frame(-(n - 1), 0))


def rolling_count(b: Blocked, x: Column | str, n: int) -> Column:
    return F.count(x).over(b.frame(-(n - 1), 0))


def zero_if_undefined(c: Column) -> Column:
    """NULL and NaN become 0."""
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def rolling_skewness(b: Blocked, x: Column | str, n: int) -> Column:
    """Population skewness m3 / m2^1.5 over the frame; NULL/NaN when undefined."""
    return F.skewness(x).over(b.frame(-(n - 1), 0))


def rolling_kurtosis(b: Blocked, x: Column | str, n: int) -> Column:
    """Population excess kurtosis m4 / m2^2 - 3 over the frame; NULL/NaN when undefined."""
    return F.kurtosis(x).over(b.frame(-(n - 1), 0))


def rolling_median(b: Blocked, x: Column | str, n: int) -> Column:
    """Median of the frame's non-NULL values: the middle one, or the mean of the two middle ones."""
    xs = F.sort_array(F.collect_list(x).over(b.frame(-(n - 1), 0)))
    size = F.size(xs)
    lower = F.element_at(xs, ((size + 1) / 2).cast("int"))
    upper = F.element_at(xs, (size / 2 + 1).cast("int"))
    return F.when(size > 0, (lower + upper) / F.lit(2.0))


def sorted_frame(b: Blocked, x: Column | str, n: int) -> Column:
    """The frame's non-NULL values in ascending order, as an array."""
    return F.sort_array(F.collect_list(x).over(b.frame(-(n - 1), 0)))


def interpolated_quantile(values: Column, q: float) -> Column:
    """The q-quantile of a sorted array, linear between neighbours; NULL for an empty one."""
    rank = (F.size(values) - 1) * F.lit(q)
    low = F.get(values, F.floor(rank).cast("int"))
    return low + (F.get(values, F.ceil(rank).cast("int")) - low) * (rank - F.floor(rank))


def preceding_mean_std_count(b: Blocked, x: Column | str, n: int) -> tuple[Column, Column, Column]:
    """Mean, sample deviation and count of the n rows strictly before the current one."""
    w = b.frame(-n, -1)
    return F.avg(x).over(w), F.stddev_samp(x).over(w), F.count(x).over(w)
