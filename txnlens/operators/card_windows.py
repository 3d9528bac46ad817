"""Ordered features of the anonymised card table, computed per label group.

The card table has no entity column, so its time features run per ``Class`` value (a NULL
label is a group of its own), ordered by ``Time`` with NULL first and ties broken by V1..V28 and
Amount. Partitioning by a label lets the label leak into the features; the key is a parameter so
a caller with an entity column can use it instead. NaN is treated as NULL; callers convert with
``nan_to_null`` first.

Frames count rows and include the current row: the N-row frame is the row and up to N-1 rows
before it. Statistics use the frame's non-NULL amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions.numeric import log1p_or_null
from txnlens.functions.time import elapsed_day_of_week, elapsed_hour_of_day
from txnlens.operators.windows import (
    DEFAULT_BLOCK_ROWS,
    Blocked,
    attach_group_stats,
    blocked,
    gap_to_next,
    gap_to_previous,
    preceding_mean_std_count,
    rolling_count,
    rolling_kurtosis,
    rolling_mean,
    rolling_skewness,
    rolling_std,
    zero_if_undefined,
)
from txnlens.sources.tables import CARD_FEATURES

CARD_ORDER = ["Time", *CARD_FEATURES, "Amount"]


def card_blocked(
    df: DataFrame,
    lookback: int,
    lookahead: int = 0,
    key: str = "Class",
    time: str = "Time",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> Blocked:
    order = [time, *[c for c in CARD_ORDER if c != time]]
    return blocked(df, [key], order, lookback, lookahead, block_rows)


def _zscore(b: Blocked, amount: str, n: int) -> Column:
    x = F.col(amount)
    mean, std, cnt = rolling_mean(b, x, n), rolling_std(b, x, n), rolling_count(b, x, n)
    return (
        F.when(x.isNull() | (cnt < 2) | (std == 0) | std.isNull(), F.lit(0.0))
        .otherwise((x - mean) / std)
    )


def _diff(b: Blocked, amount: str, n: int) -> Column:
    x = F.col(amount)
    return F.when(x.isNull(), F.lit(0.0)).otherwise(x - rolling_mean(b, x, n))


def _ratio(b: Blocked, amount: str, n: int) -> Column:
    x = F.col(amount)
    mean = rolling_mean(b, x, n)
    return F.when(x.isNull() | mean.isNull() | (mean == 0), F.lit(0.0)).otherwise(x / mean)


def _large_flag(b: Blocked, amount: str, n: int = 7, k: float = 3.0, include_current: bool = False) -> Column:
    x = F.col(amount)
    if include_current:
        mean, std, cnt = rolling_mean(b, x, n), rolling_std(b, x, n), rolling_count(b, x, n)
    else:
        mean, std, cnt = preceding_mean_std_count(b, x, n)
    fire = x.isNotNull() & (cnt >= 2) & (x > mean + F.lit(k) * std)
    return F.when(fire, F.lit(1)).otherwise(F.lit(0)).cast("int")


def add_gap_until_next(df: DataFrame, key: str = "Class", time: str = "Time") -> DataFrame:
    """TimeToNextTransaction: next row's Time - Time; 0 for the last row or a NULL Time."""
    b = card_blocked(df, 0, 1, key, time)
    return b.with_columns({"TimeToNextTransaction": gap_to_next(b, time, 0).cast("int")}).finish()


def add_gap_since_previous(df: DataFrame, key: str = "Class", time: str = "Time") -> DataFrame:
    """TimeSincePrevTransaction: Time - previous row's Time; 0 for the first row or a NULL Time."""
    b = card_blocked(df, 1, 0, key, time)
    return b.with_columns({"TimeSincePrevTransaction": gap_to_previous(b, time, 0).cast("int")}).finish()


def add_rolling_zscore(df: DataFrame, ns: tuple[int, ...] = (3, 7), amount: str = "Amount", key: str = "Class") -> DataFrame:
    """Amount_zscore_N = (Amount - frame mean) / frame deviation; 0 when undefined."""
    b = card_blocked(df, max(ns) - 1, 0, key)
    return b.with_columns({f"{amount}_zscore_{n}": _zscore(b, amount, n) for n in ns}).finish()


def add_rolling_deviation(df: DataFrame, ns: tuple[int, ...] = (3, 7), amount: str = "Amount", key: str = "Class") -> DataFrame:
    """Amount_diff_mean_N = Amount - frame mean; 0 for a NULL Amount."""
    b = card_blocked(df, max(ns) - 1, 0, key)
    return b.with_columns({f"{amount}_diff_mean_{n}": _diff(b, amount, n) for n in ns}).finish()


def add_rolling_ratio(df: DataFrame, ns: tuple[int, ...] = (3, 7), amount: str = "Amount", key: str = "Class") -> DataFrame:
    """Amount_ratio_mean_N = Amount / frame mean; 0 for a NULL Amount or a zero mean."""
    b = card_blocked(df, max(ns) - 1, 0, key)
    return b.with_columns({f"{amount}_ratio_mean_{n}": _ratio(b, amount, n) for n in ns}).finish()


def add_rolling_skewness(df: DataFrame, n: int = 3, amount: str = "Amount", key: str = "Class") -> DataFrame:
    """Amount_skewness: population skewness over the n-row frame, short frames included; 0 when undefined."""
    b = card_blocked(df, n - 1, 0, key)
    return b.with_columns({f"{amount}_skewness": zero_if_undefined(rolling_skewness(b, amount, n))}).finish()


def add_rolling_kurtosis(df: DataFrame, n: int = 3, amount: str = "Amount", key: str = "Class") -> DataFrame:
    """Amount_kurtosis: population excess kurtosis over the n-row frame; 0 when undefined."""
    b = card_blocked(df, n - 1, 0, key)
    return b.with_columns({f"{amount}_kurtosis": zero_if_undefined(rolling_kurtosis(b, amount, n))}).finish()


def add_large_transaction_flag(
    df: DataFrame, n: int = 7, k: float = 3.0, amount: str = "Amount", key: str = "Class", include_current: bool = False,
) -> DataFrame:
    """IsLargeTransaction: 1 when Amount > mean + k * std of the n rows *before* it (two needed).

    The current row is left out of its own baseline: with it included the standard score of a
    row inside an n-row frame can never exceed (n - 1) / sqrt(n), and the flag could not fire.
    ``include_current=True`` gives that literal frame (the row and n - 1 before it) for comparison.
    """
    b = card_blocked(df, n, 0, key)
    return b.with_columns({"IsLargeTransaction": _large_flag(b, amount, n, k, include_current)}).finish()


def add_partition_totals(
    df: DataFrame, key: str = "Class", time: str = "Time", amount: str = "Amount", source: DataFrame | None = None,
    few_groups: bool = True,
) -> DataFrame:
    """Total_Transactions (non-NULL times), Total_Amount, Max_ and Min_Transaction_Amount per group.

    ``few_groups`` broadcasts the totals, as suits a label; pass False for a key with many values.
    """
    return attach_group_stats(df, [key], [
        F.count(time).alias("Total_Transactions"),
        F.sum(amount).alias("Total_Amount"),
        F.max(amount).alias("Max_Transaction_Amount"),
        F.min(amount).alias("Min_Transaction_Amount"),
    ], source, few_groups)


FEATURE_COLUMNS = [
    "HourOfDay", "DayOfWeek", "TimeSincePrevTransaction", "TimeToNextTransaction",
    "Amount_mean_3", "Amount_std_3", "Amount_mean_7", "Amount_std_7", "LogAmount",
    "Amount_zscore_3", "Amount_diff_mean_3", "Amount_ratio_mean_3",
    "Amount_zscore_7", "Amount_diff_mean_7", "Amount_ratio_mean_7",
    "Amount_skewness", "Amount_kurtosis",
    "Total_Transactions", "Total_Amount", "Max_Transaction_Amount", "Min_Transaction_Amount",
    "IsLargeTransaction",
]


def add_card_features(
    df: DataFrame, key: str = "Class", time: str = "Time", amount: str = "Amount",
    block_rows: int = DEFAULT_BLOCK_ROWS, few_groups: bool = True,
) -> DataFrame:
    """All 22 card features in one blocked window pass plus one grouped aggregate.

    Undefined values become 0, except HourOfDay and DayOfWeek, which stay NULL for a NULL Time.
    """
    inputs = df.columns
    b = card_blocked(df, 7, 1, key, time, block_rows)
    x = F.col(amount)
    cols: dict[str, Column] = {
        "HourOfDay": elapsed_hour_of_day(F.col(time)),
        "DayOfWeek": elapsed_day_of_week(F.col(time)),
        "TimeSincePrevTransaction": gap_to_previous(b, time, 0).cast("int"),
        "TimeToNextTransaction": gap_to_next(b, time, 0).cast("int"),
    }
    for n in (3, 7):
        cols[f"Amount_mean_{n}"] = zero_if_undefined(rolling_mean(b, x, n))
        cols[f"Amount_std_{n}"] = zero_if_undefined(rolling_std(b, x, n))
    cols["LogAmount"] = zero_if_undefined(log1p_or_null(x))
    for n in (3, 7):
        cols[f"Amount_zscore_{n}"] = _zscore(b, amount, n)
        cols[f"Amount_diff_mean_{n}"] = _diff(b, amount, n)
        cols[f"Amount_ratio_mean_{n}"] = _ratio(b, amount, n)
    cols["Amount_skewness"] = zero_if_undefined(rolling_skewness(b, x, 3))
    cols["Amount_kurtosis"] = zero_if_undefined(rolling_kurtosis(b, x, 3))
    cols["IsLargeTransaction"] = _large_flag(b, amount, 7, 3.0)
    featured = b.with_columns(cols).finish()
    totals = add_partition_totals(featured, key, time, amount, df, few_groups).withColumns({
        "Total_Amount": F.coalesce(F.col("Total_Amount"), F.lit(0.0)),
        "Max_Transaction_Amount": F.coalesce(F.col("Max_Transaction_Amount"), F.lit(0.0)),
        "Min_Transaction_Amount": F.coalesce(F.col("Min_Transaction_Amount"), F.lit(0.0)),
    })
    return totals.select(*inputs, *FEATURE_COLUMNS)
