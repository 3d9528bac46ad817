"""Table access and the declared layouts of the transaction tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared layout of the mobile-money ledger: column names keep the source spellings.
LEDGER_COLUMNS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]

LEDGER_SCHEMA = T.StructType([
    T.StructField("step", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.LongType()),
    T.StructField("isFlaggedFraud", T.LongType()),
])

# Anonymised card layout: Time, the 28 principal components V1..V28, Amount and the Class label.
CARD_FEATURES = [f"V{i}" for i in range(1, 29)]
CARD_COLUMNS = ["Time", *CARD_FEATURES, "Amount", "Class"]
CARD_SCHEMA = T.StructType(
    [T.StructField("Time", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in CARD_FEATURES]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.IntegerType())]
)

# The nine transaction columns whose text forms the card identifier, in key order.
CARD_KEY_COLUMNS = [
    "card1", "card2", "card3", "card4", "card5", "card6", "addr1", "addr2", "P_emaildomain",
]

# The 13 transaction columns kept by the per-card temporal analysis, in output order.
TEMPORAL_COLUMNS = [
    "TransactionID", "isFraud", "TransactionDT", "TransactionAmt", *CARD_KEY_COLUMNS,
]

VALID_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

LEDGER_ORIGIN = "2022-01-01 00:00:00"
TXN_ORIGIN = "2017-12-01 00:00:00"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating columns so that NULL is the only missing marker."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = [c for c in (columns or df.columns) if c in floating]
    if not targets:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in targets})


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for a floating column."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()
