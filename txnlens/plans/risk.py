"""Jobs that investigate card-not-present transactions (``txn_records``): repaired cards, sprees, segments, drift.

Each job takes a SparkSession and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.time import transaction_time
from txnlens.operators import entity, risk
from txnlens.operators.profiling import numeric_columns
from txnlens.operators.windows import attach_group_stats, rolling_mean
from txnlens.plans.temporal import (
    CARDS_SQL, DAYS_SINCE_FIRST_SQL, GAP_SINCE_PREVIOUS_SQL, LEFT_ENRICH_SQL, ROLLING_RATIO_SMOOTHED_SQL, TEXT_COLUMNS, enrich, identities, transactions,
)
from txnlens.session import scratch_path
from txnlens.sources.tables import CARD_KEY_COLUMNS

SEGMENT_ATTRIBUTES = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", "DeviceType"]
BAND_FEATURES = ["TimeSinceLastTransaction", "TransactionAmt_to_RollingMean_3", "Card_Tenure_Days"]


def card_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Give each transaction the identifier of the one complete card that it can belong to."""
    return risk.repair_cards(transactions(spark, folder).select("TransactionID", *CARD_KEY_COLUMNS)).select("TransactionID", "uid", "repaired_uid")


def card_sprees(spark: SparkSession, folder: str) -> DataFrame:
    """Series of a card's transactions within an hour of each other, with first and largest amounts and fraud."""
    cards = entity.with_uid(transactions(spark, folder)).select("TransactionID", "uid", "TransactionDT", "TransactionAmt", "isFraud")
    return risk.card_sprees(cards)


def fraud_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate and lift of product, card, mail-domain and device values, alone and in pairs."""
    devices = identities(spark, folder).select("TransactionID", "DeviceType")
    txn = transactions(spark, folder).select("TransactionID", "isFraud", *SEGMENT_ATTRIBUTES[:-1])
    return risk.fraud_segments(enrich(txn, devices), SEGMENT_ATTRIBUTES)


def feature_fraud_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Are fast, unusually large and new-card transactions more often fraudulent? Fraud rate by tenth of each feature."""
    cards = entity.with_uid(transactions(spark, folder)).select("TransactionID", "uid", "TransactionDT", "TransactionAmt", "isFraud")
    b = entity.card_blocked(cards, 2)
    ratio = F.col("TransactionAmt") / (rolling_mean(b, "TransactionAmt", 3) + F.lit(1e-9))
    rows = b.with_columns({
        "TimeSinceLastTransaction": entity.gap_seconds(b, "TransactionDT"),
        "TransactionAmt_to_RollingMean_3": F.round(ratio, 6),  # amounts equal to their mean tie at 1
    }).finish()
    rows = attach_group_stats(rows, ["uid"], [F.min("TransactionDT").alias("first")], cards)
    tenure = F.floor((F.col("TransactionDT") - F.col("first")) / entity.SECONDS_PER_DAY)
    return risk.fraud_bands(rows.withColumn("Card_Tenure_Days", tenure), BAND_FEATURES)


def txn_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column's values and missing share have moved from month to month; also written as ``drift-*``."""
    txn = transactions(spark, folder)
    month = F.trunc(transaction_time("TransactionDT"), "month")
    numbers = numeric_columns(txn, ["TransactionID", "TransactionDT"])
    texts = [c for c in txn.columns if c not in {"TransactionID", "TransactionDT", *numbers}]
    report = risk.monthly_drift(txn.withColumn("month", month), numbers, texts)
    path = scratch_path(spark, "drift")
    report.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names)
# ---------------------------------------------------------------------------------------------

_PARTS = [f"CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END AS {c}" if c in ("card2", "card3", "card5", "addr1", "addr2") else c for c in CARD_KEY_COLUMNS]
_COMPLETES = " AND ".join(f"(u.{c} IS NULL OR u.{c} = v.{c})" for c in CARD_KEY_COLUMNS)
_MORE = " OR ".join(f"(u.{c} IS NULL AND v.{c} IS NOT NULL)" for c in CARD_KEY_COLUMNS)

CARD_HISTORY_REPAIR_SQL = f"""
WITH txn AS (SELECT TransactionID, uid, {', '.join(_PARTS)} FROM ({CARDS_SQL})),
card AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT uid, {', '.join(CARD_KEY_COLUMNS)} FROM txn)),
completing AS (SELECT u.id, v.id AS whole_id, v.uid FROM card u JOIN card v ON u.card1 = v.card1 AND {_COMPLETES} AND ({_MORE})),
whole AS (SELECT id, min(uid) AS uid FROM completing WHERE whole_id NOT IN (SELECT id FROM completing) GROUP BY id HAVING count(*) = 1)
SELECT TransactionID, txn.uid, coalesce(whole.uid, txn.uid) AS repaired_uid
FROM txn JOIN card ON {' AND '.join(f'txn.{c} IS NOT DISTINCT FROM card.{c}' for c in CARD_KEY_COLUMNS)} LEFT JOIN whole USING (id)"""

CARD_SPREES_SQL = f"""
WITH gaps AS (SELECT *, TransactionDT - lag(TransactionDT) OVER w > 3600 AS starts FROM ({CARDS_SQL}) WINDOW w AS (PARTITION BY uid ORDER BY TransactionDT, TransactionID)),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY uid ORDER BY TransactionDT, TransactionID) AS spree FROM gaps)
SELECT uid, min(TransactionDate) AS started, max(TransactionDate) AS ended, count(*) AS transactions, sum(TransactionAmt) AS total_amount,
       first(TransactionAmt ORDER BY TransactionDT, TransactionID) AS first_amount, max(TransactionAmt) AS largest_amount, sum(isFraud) AS fraud_transactions
FROM numbered GROUP BY uid, spree"""

_SEGMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS attribute_a, {a} AS value_a, '{b or ''}' AS attribute_b, {b or chr(39) * 2} AS value_b, isFraud FROM t WHERE {a} IS NOT NULL" + (f" AND {b} IS NOT NULL" if b else "")
    for i, a in enumerate(SEGMENT_ATTRIBUTES) for b in [None, *SEGMENT_ATTRIBUTES[i + 1:]]
)
FRAUD_SEGMENTS_SQL = f"""
WITH t AS ({LEFT_ENRICH_SQL}), s AS ({_SEGMENTS_SQL})
SELECT attribute_a, value_a, attribute_b, value_b, count(*) AS transactions, sum(isFraud) AS fraud_transactions, avg(isFraud) AS fraud_rate,
       avg(isFraud) / nullif((SELECT avg(isFraud) FROM txn_records), 0) AS lift
FROM s GROUP BY ALL"""

FEATURE_FRAUD_BANDS_SQL = f"""
WITH v AS (
  SELECT TransactionID, 'TimeSinceLastTransaction' AS feature, TimeSinceLastTransaction AS value FROM ({GAP_SINCE_PREVIOUS_SQL})
  UNION ALL SELECT TransactionID, 'TransactionAmt_to_RollingMean_3', round(TransactionAmt_to_RollingMean_3, 6) FROM ({ROLLING_RATIO_SMOOTHED_SQL})
  UNION ALL SELECT TransactionID, 'Card_Tenure_Days', Card_Tenure_Days FROM ({DAYS_SINCE_FIRST_SQL})),
b AS (SELECT feature, value, isFraud, CAST(1 + floor(10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1) / (SELECT count(*) FROM txn_records)) AS INTEGER) AS band
      FROM v JOIN txn_records USING (TransactionID))
SELECT feature, band, min(value) AS lower, max(value) AS upper, count(*) AS transactions, sum(isFraud) AS fraud_transactions, avg(isFraud) AS fraud_rate
FROM b GROUP BY feature, band"""

_NUMBERS = ["isFraud", "TransactionAmt", "card1", "card2", "card3", "card5", "addr1", "addr2", "dist1", "dist2"]
_LONG_SQL = " UNION ALL ".join(
    [f"SELECT month, '{c}' AS column_name, CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS x, NULL AS t FROM txn" for c in _NUMBERS]
    + [f"SELECT month, '{c}', NULL, {c} FROM txn" for c in TEXT_COLUMNS])
TXN_DRIFT_REPORT_SQL = f"""
WITH txn AS (SELECT *, CAST(date_trunc('month', TransactionDate) AS DATE) AS month FROM ({CARDS_SQL})),
long AS ({_LONG_SQL}),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS earlier FROM (SELECT DISTINCT month FROM txn)),
size AS (SELECT month, column_name, count(*) AS n, count(*) FILTER (WHERE x IS NOT NULL OR t IS NOT NULL) AS known FROM long GROUP BY ALL),
pair AS (SELECT m.month, now.column_name, now.n, now.known, was.n AS n0, was.known AS known0
         FROM months m JOIN size now ON now.month = m.month JOIN size was ON was.month = m.earlier AND was.column_name = now.column_name),
both_months AS (SELECT m.month, column_name, x, t, count(*) FILTER (WHERE long.month = m.month) AS a, count(*) FILTER (WHERE long.month = m.earlier) AS b
         FROM months m JOIN long ON long.month IN (m.month, m.earlier) WHERE m.earlier IS NOT NULL AND (x IS NOT NULL OR t IS NOT NULL) GROUP BY ALL),
ranked AS (SELECT month, column_name, t, a, b, sum(a) OVER w AS up_a, sum(b) OVER w AS up_b FROM both_months WINDOW w AS (PARTITION BY month, column_name ORDER BY x)),
shifts AS (SELECT month, column_name, CASE WHEN min(t) IS NULL THEN max(abs(up_a / known - up_b / known0)) ELSE sum(abs(a / known - b / known0)) / 2 END AS shift
           FROM ranked JOIN pair USING (month, column_name) WHERE known > 0 AND known0 > 0 GROUP BY ALL)
SELECT month, column_name, 1 - known0 / n0 AS missing_before, 1 - known / n AS missing_now, shift FROM pair LEFT JOIN shifts USING (month, column_name)"""
