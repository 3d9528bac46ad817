"""Projections, filters and cleaning: column selection, missing values, repeats, fills and casts.

Fill statistics (means, medians, modes, missing shares) are computed in one distributed aggregate
per operator; the result is one small row of per-column values which becomes literals in the
fill expressions, the way Spark ML's Imputer applies its surrogates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.operators.quantiles import exact_quantiles, modes
from txnlens.sources.tables import is_missing, nan_to_null


def select_existing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``columns`` in the given order; an absent column (exact, case-sensitive name) is an error."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def move_column(df: DataFrame, name: str, position: int) -> DataFrame:
    """Move ``name`` to 1-based ``position``; the other columns keep their order."""
    rest = [c for c in df.columns if c != name]
    order = rest[: position - 1] + [name] + rest[position - 1:]
    return df.select(*order)


def columns_of_kind(df: DataFrame, kind: str, exclude: list[str] = ()) -> list[str]:
    """Names of numeric or categorical (string) columns, in table order, less ``exclude``."""
    def wanted(dt: T.DataType) -> bool:
        if kind == "numeric":
            return isinstance(dt, T.NumericType)
        if kind == "categorical":
            return isinstance(dt, T.StringType)
        raise ValueError(f"unknown kind {kind!r}")
    return [f.name for f in df.schema.fields if wanted(f.dataType) and f.name not in set(exclude)]


def select_by_type(df: DataFrame, kind: str, exclude: list[str] = ()) -> DataFrame:
    return df.select(*columns_of_kind(df, kind, exclude))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop every row with NULL (or NaN in a floating column) in any column."""
    cond = None
    for c in df.columns:
        m = is_missing(df, c)
        cond = m if cond is None else (cond | m)
    return df if cond is None else df.where(~cond)


def drop_duplicate_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep one row of each set of rows equal in ``columns`` (all by default); NULL equals NULL.

    ``dropDuplicates`` aggregates partially on the map side, so a value repeated many times is
    collapsed before the shuffle.
    """
    return df.dropDuplicates(columns) if columns else df.dropDuplicates()


def missing_shares(df: DataFrame) -> DataFrame:
    """One row per column: column_name and null_share (NULL, or NaN for floats, over all rows)."""
    row = df.agg(*[F.avg(is_missing(df, c).cast("double")).alias(c) for c in df.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return row.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, null_share)")


def sparse_columns(df: DataFrame, max_share: float = 0.9) -> tuple[DataFrame, list[str]]:
    """Missing shares with a ``dropped`` flag (share strictly above ``max_share``) and the names to drop.

    The set of surviving columns depends on the data, so this runs one aggregate job.
    """
    shares = missing_shares(df).withColumn("dropped", F.col("null_share") > F.lit(max_share))
    dropped = [r["column_name"] for r in shares.where("dropped").select("column_name").collect()]
    return shares, dropped


def drop_sparse_columns(df: DataFrame, max_share: float = 0.9) -> DataFrame:
    _, dropped = sparse_columns(df, max_share)
    return df.drop(*dropped)


def _fill(df: DataFrame, values: dict[str, object]) -> DataFrame:
    usable = {c: v for c, v in values.items() if v is not None}
    if not usable:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in usable.items()})


def _widen(df: DataFrame, columns: list[str]) -> DataFrame:
    """Integral columns become double so a fractional fill value is not truncated."""
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    return df.withColumns({c: F.col(c).cast("double") for c in columns if isinstance(df.schema[c].dataType, integral)})


def impute_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill NULL (and NaN) in ``columns`` with the mean of the column's non-missing values."""
    d = _widen(nan_to_null(df, columns), columns)
    means = d.agg(*[F.avg(c).alias(c) for c in columns]).first().asDict()
    return _fill(d, means)


def impute_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill NULL in ``columns`` with each column's exact interpolated median."""
    d = _widen(nan_to_null(df, columns), columns)
    long = d.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("_p")).select("_p.*")
    med = exact_quantiles(long, ["column_name"], "v", {"median": 0.5}).collect()
    return _fill(d, {r["column_name"]: r["median"] for r in med})


def impute_mode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill NULL in string ``columns`` with the most frequent value (ties: smallest by code point)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns
    ])).alias("_p")).select("_p.*")
    top = modes(long, ["column_name"], "v").collect()
    return _fill(df, {r["column_name"]: r["mode"] for r in top})


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL, and NaN in floating columns, with a constant per column."""
    return _fill(nan_to_null(df, list(values)), values)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns; a value that does not fit the target (or does not parse) becomes NULL.

    Doubles cast to integers drop the fraction toward zero.
    """
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def where_any(df: DataFrame, conditions: list[Column]) -> DataFrame:
    """Keep rows where any condition is true; a NULL condition counts as false."""
    cond = None
    for c in conditions:
        c = F.coalesce(c, F.lit(False))
        cond = c if cond is None else (cond | c)
    return df.where(cond)
