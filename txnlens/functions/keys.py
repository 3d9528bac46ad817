"""Entity keys and row fingerprints built from columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "nan"


def value_text(col: Column, data_type: T.DataType) -> Column:
    """Text of one key part, as a data scientist's ``astype(str)`` would print it.

    Whole-number doubles print as digits plus '.0' (150.0); other doubles in Java's shortest
    round-trip form; integers as digits; text as it is. NULL and NaN print as 'nan'.
    """
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        x = col.cast("double")
        whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
        text = (
            F.when(F.isnan(x), F.lit(NULL_TEXT))
            .when(whole, F.concat(F.floor(x).cast("bigint").cast("string"), F.lit(".0")))
            .otherwise(x.cast("string"))
        )
        return F.coalesce(text, F.lit(NULL_TEXT))
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def entity_key(df: DataFrame, columns: list[str], sep: str = "-") -> Column:
    """Join the text of ``columns`` with ``sep``; a NULL part is written 'nan' so it is never skipped."""
    parts = [value_text(F.col(c), df.schema[c].dataType) for c in columns]
    return F.concat_ws(sep, *parts)


def _field_code(col: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 compare equal, so they must encode equally.
        text = (col.cast("double") + F.lit(0.0)).cast("string")
    elif isinstance(data_type, T.BinaryType):
        text = F.hex(col)
    else:
        text = col.cast("string")
    # Length-prefixed text, or a bare marker for NULL: no two different rows share an encoding.
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("N"))


def row_fingerprint(df: DataFrame, columns: list[str] | None = None) -> Column:
    """SHA-256 of an unambiguous encoding of ``columns``; equal exactly for identical rows.

    Unlike ``hash``/``xxhash64``, NULLs are encoded, so (1, NULL) and (NULL, 1) differ.
    """
    columns = columns or df.columns
    codes = [_field_code(F.col(c), df.schema[c].dataType) for c in columns]
    return F.sha2(F.concat_ws("|", *codes), 256)
