"""Per-card features of card-not-present transactions.

A card is identified by ``uid``, the text of nine card, address and mail-domain columns joined
with '-' (see ``txnlens.functions.keys.entity_key``). Within a card rows are ordered by the
transaction time, then the transaction id. Rolling frames count rows and include the current row.

These features read whole card histories (first and last times, whole-day and whole-week totals),
so they describe a finished table; used as model inputs they would leak later rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions.keys import entity_key
from txnlens.functions.time import calendar_parts, iso_week, iso_week_year, transaction_time
from txnlens.operators.windows import (
    DEFAULT_BLOCK_ROWS,
    Blocked,
    attach_group_stats,
    blocked,
    gap_to_previous,
    interpolated_quantile,
    rolling_count,
    rolling_kurtosis,
    rolling_mean,
    rolling_median,
    rolling_skewness,
    rolling_std,
    running_totals,
    sorted_frame,
    zero_if_undefined,
)
from txnlens.sources.tables import CARD_KEY_COLUMNS

SECONDS_PER_DAY = 86400


def with_uid(df: DataFrame, columns: list[str] = CARD_KEY_COLUMNS, name: str = "uid") -> DataFrame:
    """Add the card identifier built from ``columns``."""
    return df.withColumn(name, entity_key(df, columns))


def with_transaction_date(df: DataFrame, seconds: str = "TransactionDT") -> DataFrame:
    return df.withColumn("TransactionDate", transaction_time(seconds))


def with_calendar(df: DataFrame, seconds: str = "TransactionDT") -> DataFrame:
    """TransactionDate and its calendar parts (day, hour, weekday Monday 0, ISO week, month)."""
    d = with_transaction_date(df, seconds)
    return d.withColumns(calendar_parts(F.col("TransactionDate")))


def card_blocked(
    df: DataFrame, lookback: int, lookahead: int = 0, key: str = "uid",
    time: str = "TransactionDT", tiebreak: str = "TransactionID",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> Blocked:
    return blocked(df, [key], [time, tiebreak], lookback, lookahead, block_rows)


def gap_seconds(b: Blocked, time: str) -> Column:
    return gap_to_previous(b, time, 0).cast("double")


def add_gap_since_previous(df: DataFrame, key: str = "uid", time: str = "TransactionDT") -> DataFrame:
    """TimeSinceLastTransaction: seconds since the card's previous row, 0 for its first row."""
    b = card_blocked(df, 1, 0, key, time)
    return b.with_columns({"TimeSinceLastTransaction": gap_seconds(b, time)}).finish()


def add_rolling_mean(df: DataFrame, ns=(3, 7), x: str = "TransactionAmt", key: str = "uid") -> DataFrame:
    b = card_blocked(df, max(ns) - 1, 0, key)
    return b.with_columns({f"{x}_RollingMean_{n}": rolling_mean(b, x, n) for n in ns}).finish()


def add_rolling_std(df: DataFrame, ns=(3, 7), x: str = "TransactionAmt", key: str = "uid") -> DataFrame:
    """Sample deviation over the frame, 0 for a one-row frame."""
    b = card_blocked(df, max(ns) - 1, 0, key)
    return b.with_columns({f"{x}_RollingStd_{n}": F.coalesce(rolling_std(b, x, n), F.lit(0.0)) for n in ns}).finish()


def add_rolling_median(df: DataFrame, ns=(3, 7), x: str = "TransactionAmt", key: str = "uid") -> DataFrame:
    b = card_blocked(df, max(ns) - 1, 0, key)
    return b.with_columns({f"{x}_RollingMedian_{n}": rolling_median(b, x, n) for n in ns}).finish()


def full_frame_moment(b: Blocked, moment: Column, n: int) -> Column:
    """The moment once the frame holds n rows; 0 before that and when undefined (equal values)."""
    full = rolling_count(b, F.lit(1), n) >= n
    return F.when(full, zero_if_undefined(moment)).otherwise(F.lit(0.0))


def add_rolling_skewness_full(df: DataFrame, n: int = 3, x: str = "TransactionAmt", key: str = "uid") -> DataFrame:
    b = card_blocked(df, n - 1, 0, key)
    return b.with_columns({f"{x}_RollingSkew_{n}": full_frame_moment(b, rolling_skewness(b, x, n), n)}).finish()


def add_rolling_kurtosis_full(df: DataFrame, n: int = 3, x: str = "TransactionAmt", key: str = "uid") -> DataFrame:
    b = card_blocked(df, n - 1, 0, key)
    return b.with_columns({f"{x}_RollingKurtosis_{n}": full_frame_moment(b, rolling_kurtosis(b, x, n), n)}).finish()


def add_rolling_ratio_smoothed(df: DataFrame, n: int = 3, epsilon: float = 1e-9, x: str = "TransactionAmt", key: str = "uid") -> DataFrame:
    """x / (n-row rolling mean + epsilon)."""
    b = card_blocked(df, n - 1, 0, key)
    return b.with_columns({f"{x}_to_RollingMean_{n}": F.col(x) / (rolling_mean(b, x, n) + F.lit(epsilon))}).finish()


def add_rolling_gap_stats(df: DataFrame, ns=(3, 7), key: str = "uid", time: str = "TransactionDT") -> DataFrame:
    """Rolling mean and sample deviation (0 for one row) of the gaps between a card's rows."""
    b = card_blocked(df, max(ns), 0, key, time)
    b = b.with_columns({"_gap": gap_seconds(b, time)})
    cols = {}
    for n in ns:
        cols[f"Gap_RollingMean_{n}"] = rolling_mean(b, "_gap", n)
        cols[f"Gap_RollingStd_{n}"] = F.coalesce(rolling_std(b, "_gap", n), F.lit(0.0))
    return b.with_columns(cols).finish().drop("_gap")


def add_card_history(
    df: DataFrame, key: str = "uid", time: str = "TransactionDT", x: str = "TransactionAmt", source: DataFrame | None = None,
) -> DataFrame:
    """Whole-history card statistics: first/last-time day counts, mean, deviation and z-score.

    DaysSinceFirstTransaction (= Card_Tenure_Days) and DaysSinceLastTransaction count whole
    24-hour periods, not midnights. The card deviation is the sample deviation, replaced by 1 when
    0 and NULL for a one-row card, whose z-score is then NULL. ``source`` is as in
    ``attach_group_stats``.
    """
    d = attach_group_stats(df, [key], [
        F.min(time).alias("_first"), F.max(time).alias("_last"),
        F.avg(x).alias("TransactionAmt_Card_Mean"), F.stddev_samp(x).alias("_std"),
    ], source)
    std = F.when(F.col("_std") == 0, F.lit(1.0)).otherwise(F.col("_std"))
    days_since = F.floor((F.col(time) - F.col("_first")) / F.lit(SECONDS_PER_DAY)).cast("bigint")
    return d.withColumns({
        "DaysSinceFirstTransaction": days_since,
        "DaysSinceLastTransaction": F.floor((F.col("_last") - F.col(time)) / F.lit(SECONDS_PER_DAY)).cast("bigint"),
        "Card_Tenure_Days": days_since,
        "TransactionAmt_Card_Std": std,
        "TransactionAmt_Zscore": (F.col(x) - F.col("TransactionAmt_Card_Mean")) / std,
    }).drop("_first", "_last", "_std")


def add_daily_activity(
    df: DataFrame, key: str = "uid", ts: str = "TransactionDate", x: str = "TransactionAmt", source: DataFrame | None = None,
) -> DataFrame:
    """Whole-day amount total and row count of the card, on every row of that calendar day."""
    def day(f: DataFrame) -> DataFrame:
        return f.withColumn("_day", F.to_date(F.col(ts)))
    return attach_group_stats(day(df), [key, "_day"], [
        F.sum(x).alias("DailyTransactionAmt"), F.count(F.lit(1)).alias("DailyTransactionCount"),
    ], None if source is None else day(source)).drop("_day")


def add_weekly_activity(
    df: DataFrame, key: str = "uid", ts: str = "TransactionDate", x: str = "TransactionAmt", source: DataFrame | None = None,
) -> DataFrame:
    """Whole-week amount total and row count of the card, per ISO week and ISO week-numbering year."""
    def week(f: DataFrame) -> DataFrame:
        return f.withColumns({"_wy": iso_week_year(F.col(ts)), "_wk": iso_week(F.col(ts))})
    return attach_group_stats(week(df), [key, "_wy", "_wk"], [
        F.sum(x).alias("WeeklyTransactionAmt"), F.count(F.lit(1)).alias("WeeklyTransactionCount"),
    ], None if source is None else week(source)).drop("_wy", "_wk")


RECENT_SPANS = {"LastHour": 3600, "LastDay": SECONDS_PER_DAY, "LastWeek": 7 * SECONDS_PER_DAY}


def add_recent_activity(
    df: DataFrame, spans: dict[str, int] = RECENT_SPANS, key: str = "uid", time: str = "TransactionDT", x: str = "TransactionAmt",
) -> DataFrame:
    """Number and total of the card's rows in the ``spans`` of seconds up to each row's time.

    A row counts itself and all rows of its second, but no row exactly one span older. Every second
    with rows enters at its time and leaves one span later, so that running totals of what enters less
    what leaves give all frames, however many rows a card has in one. Amounts are added up as decimals
    with six digits after the point; a total without any amount is NULL.
    """
    amount = F.col(x).try_cast("decimal(20,6)")
    seconds = df.groupBy(key, F.col(time).cast("bigint").alias("_at")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(amount).alias("_known"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(30,6)").alias("_total")
    )
    kinds = ["_n", "_known", "_total"]
    age = F.explode(F.array(*map(F.lit, sorted({0, *spans.values()})))).alias("_age")  # 0 enters, a span's length leaves it
    steps = seconds.select(key, "_at", *kinds, age).withColumn("_at", F.col("_at") + F.col("_age"))
    sums = {
        f"{kind}_{span}": F.when(F.col("_age") == 0, F.col(kind)).when(F.col("_age") == length, F.negative(kind))
        for span, length in spans.items() for kind in kinds
    }
    # What leaves in a second comes before what enters, whose totals are those of the second.
    totals = running_totals(steps, [key], ["_at", F.col("_age").desc()], sums).where("_age = 0").drop("_age", *kinds)
    # A merge, as the totals grow with the rows and Spark would broadcast them if it guessed too low.
    joined = df.withColumn("_at", F.col(time).cast("bigint")).join(totals.hint("merge"), [key, "_at"])
    columns = {}
    for span in spans:
        columns[f"{span}TransactionCount"] = F.col(f"_n_{span}")
        columns[f"{span}TransactionAmt"] = F.when(F.col(f"_known_{span}") > 0, F.col(f"_total_{span}").cast("double"))
    return joined.withColumns(columns).drop("_at", *sums)


def add_rolling_percentiles(
    df: DataFrame, value: str, name: str, percentiles: list[int], ns=(3, 7), key: str = "uid", time: str = "TransactionDT",
) -> DataFrame:
    """Interpolated percentiles of ``value`` over the row and up to n - 1 rows before it in its card.

    ``value`` is a column, or ``gap`` for the seconds since the card's previous row.
    """
    b = card_blocked(df, max(ns), 0, key, time)
    if value == "gap":
        b = b.with_columns({"gap": gap_seconds(b, time)})
    b = b.with_columns({f"_frame_{n}": sorted_frame(b, value, n) for n in ns})
    b = b.with_columns({f"{name}_RollingP{p}_{n}": interpolated_quantile(F.col(f"_frame_{n}"), p / 100) for n in ns for p in percentiles})
    return b.finish().drop(*[f"_frame_{n}" for n in ns])


ENTITY_FEATURE_COLUMNS = [
    "TransactionDate", "TransactionDay", "TransactionHour", "TransactionDayOfWeek",
    "TransactionWeekOfYear", "TransactionMonth", "uid",
    "DaysSinceFirstTransaction", "DaysSinceLastTransaction", "TimeSinceLastTransaction",
    "DailyTransactionAmt", "DailyTransactionCount", "WeeklyTransactionAmt", "WeeklyTransactionCount",
    "TransactionAmt_RollingMean_3", "TransactionAmt_RollingStd_3",
    "TransactionAmt_RollingMean_7", "TransactionAmt_RollingStd_7",
    "TransactionAmt_RollingSkew_3", "TransactionAmt_RollingKurtosis_3",
    "TransactionAmt_to_RollingMean_3", "Card_Tenure_Days",
    "TransactionAmt_Card_Mean", "TransactionAmt_Card_Std", "TransactionAmt_Zscore",
]


def add_entity_features(
    df: DataFrame, key_columns: list[str] = CARD_KEY_COLUMNS, block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Calendar, uid, gap, period, rolling, tenure and z-score features in one window pass.

    Expects TransactionID, TransactionDT and TransactionAmt plus the key columns.
    """
    inputs = df.columns
    d = with_calendar(with_uid(df, key_columns))
    b = card_blocked(d, 6, 0, "uid", block_rows=block_rows)
    x = "TransactionAmt"
    cols = {"TimeSinceLastTransaction": gap_seconds(b, "TransactionDT")}
    for n in (3, 7):
        cols[f"TransactionAmt_RollingMean_{n}"] = rolling_mean(b, x, n)
        cols[f"TransactionAmt_RollingStd_{n}"] = F.coalesce(rolling_std(b, x, n), F.lit(0.0))
    cols["TransactionAmt_RollingSkew_3"] = full_frame_moment(b, rolling_skewness(b, x, 3), 3)
    cols["TransactionAmt_RollingKurtosis_3"] = full_frame_moment(b, rolling_kurtosis(b, x, 3), 3)
    cols["TransactionAmt_to_RollingMean_3"] = F.col(x) / (rolling_mean(b, x, 3) + F.lit(1e-9))
    featured = b.with_columns(cols).finish()
    featured = add_card_history(featured, source=d)
    featured = add_daily_activity(featured, source=d)
    featured = add_weekly_activity(featured, source=d)
    return featured.select(*inputs, *ENTITY_FEATURE_COLUMNS)
