"""Numeric helpers: safe logarithms, cents, report formatting and the Student-t tail probability."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark import cloudpickle

# Python code in this module runs inside tasks; ship it with the task so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def log1p_or_null(x: Column) -> Column:
    """ln(1 + x), NULL when x <= -1 (no error under ANSI mode)."""
    return F.when(x > F.lit(-1.0), F.log1p(x))


def log10_or_null(x: Column) -> Column:
    """log10(x), NULL when x <= 0."""
    return F.when(x > F.lit(0.0), F.log10(x))


def cents(x: Column) -> Column:
    """Money rounded to whole cents, halves away from zero, as a BIGINT; NaN is NULL."""
    return F.round(F.nanvl(x * F.lit(100.0), F.lit(None).cast("double")), 0).cast("bigint")


@pandas_udf(T.StringType())
def _two_decimals(values: pd.Series) -> pd.Series:
    # Python's %-formatting rounds the exact binary value, ties to even, and keeps '-0.00'.
    return values.map(lambda v: None if v is None or pd.isna(v) else "%.2f" % v)


def two_decimal_text(x: Column) -> Column:
    """Text with exactly two fraction digits, correctly rounded from the double's exact value.

    Java's ``format_string`` rounds the shortest decimal form half-up (1.005 -> 1.01), so the
    formatting runs in an Arrow-batched pandas UDF; it is only used on small report tables.
    """
    return _two_decimals(x.cast("double"))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: I_x(df/2, 1/2) with x = df / (df + t^2).

    Evaluated in the JVM with the regularised incomplete beta of the commons-math library that
    ships with Spark.
    """
    x = df / (df + t * t)
    beta = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (df / F.lit(2.0)).cast("double"),
        F.lit(0.5),
    )
    return F.when(t.isNotNull() & df.isNotNull(), beta.cast("double"))
