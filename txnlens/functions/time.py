"""Clock and calendar helpers. All timestamps are TIMESTAMP_NTZ, so the session time zone plays no part."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlens.sources.tables import LEDGER_ORIGIN, TXN_ORIGIN


def ntz_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ literal such as ``'2022-01-01 00:00:00'``."""
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def offset_to_timestamp(offset: Column | str, origin: str, unit: str = "HOUR") -> Column:
    """``origin`` plus ``offset`` units (HOUR, SECOND, ...), without time zone.

    With the ledger origin 2022-01-01 00:00 and unit HOUR, step 1 is 01:00 on the first day.
    """
    offset = F.col(offset) if isinstance(offset, str) else offset
    return F.timestamp_add(unit, offset, ntz_literal(origin))


def ledger_time(step: Column | str = "step") -> Column:
    """Wall-clock time of a ledger step: hours after 2022-01-01 00:00."""
    return offset_to_timestamp(step, LEDGER_ORIGIN, "HOUR")


def transaction_time(seconds: Column | str = "TransactionDT") -> Column:
    """Wall-clock time of a card-not-present transaction: seconds after 2017-12-01 00:00."""
    return offset_to_timestamp(seconds, TXN_ORIGIN, "SECOND")


def iso_week(ts: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(ts)


def iso_week_year(ts: Column) -> Column:
    """ISO 8601 week-numbering year: 2022-01-01 belongs to week 52 of 2021."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(ts)


def day_night(hour: Column) -> Column:
    """'day' for hours 6 to 17 inclusive, otherwise 'night'."""
    return F.when(hour.between(6, 17), F.lit("day")).otherwise(F.lit("night"))


def calendar_parts(ts: Column, prefix: str = "Transaction") -> dict[str, Column]:
    """Calendar columns of a timestamp: day, hour, weekday (Monday 0), ISO week and month."""
    return {
        f"{prefix}Day": F.to_date(ts),
        f"{prefix}Hour": F.hour(ts),
        f"{prefix}DayOfWeek": weekday_monday0(ts),
        f"{prefix}WeekOfYear": iso_week(ts),
        f"{prefix}Month": F.month(ts),
    }


def elapsed_hour_of_day(seconds: Column, scale: int = 1) -> Column:
    """Hour of day of a count of seconds elapsed since a midnight: floor(s / 3600) mod 24.

    ``scale`` divides the count first; ``scale=86400`` reproduces a formula that divides seconds
    by a day's length and then reads the quotient as seconds (every row lands in hour 0).
    """
    s = seconds / F.lit(scale) if scale != 1 else seconds
    return F.pmod(F.floor(s / F.lit(3600)), F.lit(24)).cast("int")


def elapsed_day_of_week(seconds: Column, first_weekday: int = 5, scale: int = 1) -> Column:
    """Day of week, Sunday 1 to Saturday 7, of elapsed seconds whose day 0 has ``first_weekday``.

    The card feed counts seconds from a Thursday midnight (weekday 5 with Sunday 1), so
    ``1 + (floor(s / 86400) + 4) mod 7``. ``scale`` is as in ``elapsed_hour_of_day``.
    """
    s = seconds / F.lit(scale) if scale != 1 else seconds
    return (F.lit(1) + F.pmod(F.floor(s / F.lit(86400)) + F.lit(first_weekday - 1), F.lit(7))).cast("int")
