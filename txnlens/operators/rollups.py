"""Account and period rollups of the ledger.

All rollups are one ``groupBy`` with partial (map-side) aggregation, so a hot account is combined
inside each task before the shuffle. Rows with a NULL group key are left out; NULL amounts are
left out of the amount measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions.time import day_night, iso_week, iso_week_year, ledger_time

ROLLUP_MEASURES = [
    "total_transactions", "total_amount", "avg_amount", "max_amount", "min_amount",
    "std_amount", "total_fraud_transactions", "total_fraud_amount",
]


def measures(amount: str = "amount", label: str = "isFraud") -> list[Column]:
    """The eight account measures: count, total, mean, max, min, sample deviation and fraud count/amount.

    total_amount and total_fraud_amount are 0 when there is nothing to add; the deviation is
    NULL for fewer than two amounts.
    """
    x = F.col(amount)
    return [
        F.count(x).alias("total_transactions"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("total_amount"),
        F.avg(x).alias("avg_amount"),
        F.max(x).alias("max_amount"),
        F.min(x).alias("min_amount"),
        F.stddev_samp(x).alias("std_amount"),
        F.coalesce(F.sum(label), F.lit(0)).cast("bigint").alias("total_fraud_transactions"),
        F.coalesce(F.sum(F.when(F.col(label) == 1, x)), F.lit(0.0)).alias("total_fraud_amount"),
    ]


def rollup(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Group by ``keys`` (rows with a NULL key dropped) and aggregate."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    d = df.where(cond) if cond is not None else df
    return d.groupBy(*keys).agg(*aggs)


def with_ledger_calendar(df: DataFrame, step: str = "step") -> DataFrame:
    """Add date, hour, ISO year and week, and day/night of the step's wall-clock time."""
    ts = ledger_time(step)
    return df.withColumn("_ts", ts).withColumns({
        "date": F.to_date("_ts"),
        "hour": F.hour("_ts"),
        "year": iso_week_year(F.col("_ts")),
        "week": iso_week(F.col("_ts")),
        "time_of_day": day_night(F.hour("_ts")),
    }).drop("_ts")


def account_daily(df: DataFrame, account: str = "nameOrig") -> DataFrame:
    return rollup(with_ledger_calendar(df), [account, "date"], measures())


def account_weekly(df: DataFrame, account: str = "nameOrig", week_year: str = "iso") -> DataFrame:
    """Per ISO week and ISO week-numbering year (2022-01-01 is week 52 of 2021).

    ``week_year="calendar"`` pairs the ISO week with the calendar year instead, which files the
    first days of January under the last week of the same year; ``"none"`` groups by week alone.
    """
    d = with_ledger_calendar(df)
    if week_year == "calendar":
        d = d.withColumn("year", F.year(ledger_time("step")))
    elif week_year == "none":
        return rollup(d, [account, "week"], measures())
    elif week_year != "iso":
        raise ValueError(f"unknown week_year {week_year!r}")
    return rollup(d, [account, "year", "week"], measures())


def account_hourly(df: DataFrame, account: str = "nameOrig") -> DataFrame:
    return rollup(with_ledger_calendar(df), [account, "date", "hour"], measures())


def account_day_night(df: DataFrame, account: str = "nameOrig") -> DataFrame:
    x = F.col("amount")
    return rollup(with_ledger_calendar(df), [account, "date", "time_of_day"], [
        F.count(x).alias("total_transactions"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("total_amount"),
        F.avg(x).alias("avg_amount"),
        F.coalesce(F.sum("isFraud"), F.lit(0)).cast("bigint").alias("total_fraud_transactions"),
    ])


def by_type(df: DataFrame, column: str = "type") -> DataFrame:
    return rollup(df, [column], measures())
