"""Jobs over card-not-present transactions (``txn_records``) and their device identities.

Each job takes a SparkSession and the folder holding the tables and returns a lazy DataFrame.
A card (``uid``) is the text of card1..card6, addr1, addr2 and P_emaildomain joined with '-';
within a card rows are ordered by TransactionDT, then TransactionID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.numeric import log1p_or_null
from txnlens.operators import cleaning, distributions, entity, ordering
from txnlens.operators.quantiles import approx_quantiles, exact_quantiles
from txnlens.session import cut_lineage, scratch_path
from txnlens.sources.tables import TEMPORAL_COLUMNS, read_table

TEXT_COLUMNS = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain"] + [f"M{i}" for i in range(1, 10)]
DOUBLE_COLUMNS = ["TransactionAmt", "card2", "card3", "card5", "addr1", "addr2", "dist1", "dist2"]
INTEGRAL_DOUBLES = ["card2", "card3", "card5", "addr1", "addr2"]


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_records")


def identities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_identity")


def _cards(spark: SparkSession, folder: str) -> DataFrame:
    return entity.with_uid(transactions(spark, folder))


# ---------------------------------------------------------------------------------------------
# Projections, fills and joins
# ---------------------------------------------------------------------------------------------

def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 columns the per-card analysis uses; an absent column is an error."""
    return cleaning.select_existing(transactions(spark, folder), TEMPORAL_COLUMNS)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Double columns with NULLs filled by each column's exact interpolated median."""
    filled = cleaning.impute_median(transactions(spark, folder), DOUBLE_COLUMNS)
    return filled.select("TransactionID", *DOUBLE_COLUMNS)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns with NULLs filled by each column's most frequent value."""
    filled = cleaning.impute_mode(transactions(spark, folder), TEXT_COLUMNS)
    return filled.select("TransactionID", *TEXT_COLUMNS)


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Integral-valued card and address doubles as 64-bit integers (fraction dropped toward zero)."""
    cast = cleaning.cast_columns(transactions(spark, folder), {c: "bigint" for c in INTEGRAL_DOUBLES})
    return cast.select("TransactionID", *INTEGRAL_DOUBLES)


def enrich(txn: DataFrame, identity: DataFrame) -> DataFrame:
    """Left join of transactions to device identity on TransactionID; no transaction is lost.

    A merge, as identities grow with the transactions and Spark would broadcast them if it guessed too low.
    """
    return txn.join(identity.hint("merge"), "TransactionID", "left")


def left_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(transactions(spark, folder), identities(spark, folder))


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share of every column of the transaction-identity join, flagging those above 90%.

    The join without the flagged columns is written below the shared folder, as ``without-sparse-columns-*``.
    """
    joined = left_enrich(spark, folder)
    shares, dropped = cleaning.sparse_columns(joined, 0.9)
    joined.drop(*dropped).write.parquet(scratch_path(spark, "without-sparse-columns"))
    return shares


# ---------------------------------------------------------------------------------------------
# Calendar and keys
# ---------------------------------------------------------------------------------------------

def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.with_calendar(transactions(spark, folder))
    return d.select(
        "TransactionID", "TransactionDate", "TransactionDay", "TransactionHour",
        "TransactionDayOfWeek", "TransactionWeekOfYear", "TransactionMonth",
    )


def entity_key(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).select("TransactionID", "uid")


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each transaction when sorted by card, time and id."""
    d = _cards(spark, folder).select("TransactionID", "uid", "TransactionDT")
    ranked = ordering.with_positions(d, ["uid", "TransactionDT", "TransactionID"], "sort_position")
    return ranked.select("TransactionID", "uid", "sort_position")


# ---------------------------------------------------------------------------------------------
# Rates, counts and medians
# ---------------------------------------------------------------------------------------------

def _fraud_rate_by(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("total_transactions"), F.sum("isFraud").cast("bigint").alias("total_fraud_transactions"))
        .withColumn("fraud_rate", F.col("total_fraud_transactions") / F.col("total_transactions"))
    )


def fraud_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    d = transactions(spark, folder).select("isFraud", entity.transaction_time("TransactionDT").alias("_ts"))
    return _fraud_rate_by(d.withColumn("TransactionHour", F.hour("_ts")), "TransactionHour")


def fraud_rate_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    d = transactions(spark, folder).select("isFraud", entity.transaction_time("TransactionDT").alias("_ts"))
    return _fraud_rate_by(d.withColumn("TransactionDayOfWeek", F.weekday("_ts")), "TransactionDayOfWeek")


def entity_count(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).agg(F.count_distinct("uid").alias("n_cards"))


def entity_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).agg(F.approx_count_distinct("uid", 0.01).alias("n_cards"))


def _gaps(spark: SparkSession, folder: str) -> DataFrame:
    d = _cards(spark, folder).select("TransactionID", "uid", "TransactionDT", "isFraud")
    return entity.add_gap_since_previous(d)


def median_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return exact_quantiles(_gaps(spark, folder), ["isFraud"], "TimeSinceLastTransaction", {"median_gap": 0.5})


def median_by_label_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quantiles(_gaps(spark, folder), ["isFraud"], "TimeSinceLastTransaction", {"median_gap": 0.5})


# ---------------------------------------------------------------------------------------------
# Per-card windows
# ---------------------------------------------------------------------------------------------

def gap_since_previous(spark: SparkSession, folder: str) -> DataFrame:
    return _gaps(spark, folder).select("TransactionID", "uid", "TimeSinceLastTransaction")


def rolling_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.add_rolling_gap_stats(_cards(spark, folder).select("TransactionID", "uid", "TransactionDT"))
    return d.select("TransactionID", "Gap_RollingMean_3", "Gap_RollingStd_3", "Gap_RollingMean_7", "Gap_RollingStd_7")


def _amounts(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).select("TransactionID", "uid", "TransactionDT", "TransactionAmt")


def rolling_median_amount(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.add_rolling_median(_amounts(spark, folder))
    return d.select("TransactionID", "TransactionAmt_RollingMedian_3", "TransactionAmt_RollingMedian_7")


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.add_rolling_mean(_amounts(spark, folder))
    return d.select("TransactionID", "uid", "TransactionAmt_RollingMean_3", "TransactionAmt_RollingMean_7")


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.add_rolling_std(_amounts(spark, folder))
    return d.select("TransactionID", "uid", "TransactionAmt_RollingStd_3", "TransactionAmt_RollingStd_7")


def rolling_ratio_smoothed(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.add_rolling_ratio_smoothed(_amounts(spark, folder))
    return d.select("TransactionID", "uid", "TransactionAmt_to_RollingMean_3")


def rolling_skewness_full(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.add_rolling_skewness_full(_amounts(spark, folder))
    return d.select("TransactionID", "uid", "TransactionAmt_RollingSkew_3")


def rolling_kurtosis_full(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.add_rolling_kurtosis_full(_amounts(spark, folder))
    return d.select("TransactionID", "uid", "TransactionAmt_RollingKurtosis_3")


def days_since_first(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.add_card_history(_amounts(spark, folder))
    return d.select("TransactionID", "uid", "DaysSinceFirstTransaction", "Card_Tenure_Days")


def days_until_last(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.add_card_history(_amounts(spark, folder))
    return d.select("TransactionID", "uid", "DaysSinceLastTransaction")


def entity_zscore(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.add_card_history(_amounts(spark, folder))
    return d.select("TransactionID", "uid", "TransactionAmt_Card_Mean", "TransactionAmt_Card_Std", "TransactionAmt_Zscore")


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.add_daily_activity(entity.with_transaction_date(_amounts(spark, folder)))
    return d.select("TransactionID", "uid", "DailyTransactionAmt", "DailyTransactionCount")


def weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    d = entity.add_weekly_activity(entity.with_transaction_date(_amounts(spark, folder)))
    return d.select("TransactionID", "uid", "WeeklyTransactionAmt", "WeeklyTransactionCount")


# ---------------------------------------------------------------------------------------------
# Anomalies, tests and distributions
# ---------------------------------------------------------------------------------------------

def card_recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Number and total of each card's transactions in the hour, day and week up to every transaction."""
    d = entity.add_recent_activity(_amounts(spark, folder))
    return d.select("TransactionID", "uid", *[f"{span}Transaction{kind}" for span in entity.RECENT_SPANS for kind in ("Count", "Amt")])


def rolling_gap_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and 90th percentile of the gaps between a card's transactions over its last 3 and 7 rows."""
    d = _cards(spark, folder).select("TransactionID", "uid", "TransactionDT")
    return entity.add_rolling_percentiles(d, "gap", "Gap", [25, 50, 75, 90]).drop("uid", "TransactionDT", "gap")


def rolling_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Outer quartiles and 90th percentile of a card's amounts over its last 3 and 7 rows."""
    d = entity.add_rolling_percentiles(_amounts(spark, folder), "TransactionAmt", "TransactionAmt", [25, 75, 90])
    return d.drop("uid", "TransactionDT", "TransactionAmt")


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    d = _cards(spark, folder).select("TransactionID", "uid", "TransactionDT", "TransactionAmt", "isFraud")
    return distributions.flag_zscore_anomalies(entity.add_card_history(d))


def zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("TransactionID", "TransactionAmt_Zscore", "is_anomaly")


def anomaly_fraud_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Are transactions unusual for their card (|z| > 3) more often fraudulent?"""
    return distributions.anomaly_fraud_rates(_scored(spark, folder))


def histogram_by_label(spark: SparkSession, folder: str) -> DataFrame:
    g = _gaps(spark, folder).select("isFraud", F.log1p(F.col("TimeSinceLastTransaction")).alias("log_gap"))
    return distributions.histogram(cut_lineage(g, "gaps"), ["isFraud"], "log_gap", 50)


DENSITY_SERIES = [
    ("TransactionAmt_RollingMean_3", True),
    ("TransactionAmt_RollingStd_3", True),
    ("TransactionAmt_to_RollingMean_3", True),
    ("TransactionAmt_RollingSkew_3", False),
    ("TransactionAmt_RollingKurtosis_3", False),
    ("Card_Tenure_Days", False),
]


def _density_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The six per-card series in long form: feature, isFraud, value (log1p where the series is logged)."""
    d = _cards(spark, folder).select("TransactionID", "uid", "TransactionDT", "TransactionAmt", "isFraud")
    b = entity.card_blocked(d, 2, 0)
    x = "TransactionAmt"
    mean3 = entity.rolling_mean(b, x, 3)
    feats = b.with_columns({
        "TransactionAmt_RollingMean_3": mean3,
        "TransactionAmt_RollingStd_3": F.coalesce(entity.rolling_std(b, x, 3), F.lit(0.0)),
        "TransactionAmt_to_RollingMean_3": F.col(x) / (mean3 + F.lit(1e-9)),
        "TransactionAmt_RollingSkew_3": entity.full_frame_moment(b, entity.rolling_skewness(b, x, 3), 3),
        "TransactionAmt_RollingKurtosis_3": entity.full_frame_moment(b, entity.rolling_kurtosis(b, x, 3), 3),
    }).finish()
    feats = entity.add_card_history(feats, source=d)
    return feats.select("isFraud", F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), (log1p_or_null(F.col(name)) if logged else F.col(name).cast("double")).alias("value"))
        for name, logged in DENSITY_SERIES
    ])).alias("_s")).select("_s.feature", "isFraud", "_s.value")


def density_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.kernel_density(cut_lineage(_density_inputs(spark, folder), "series"), ["feature", "isFraud"], "value", 200, 3.0)


def density_by_label_binned(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.kernel_density_binned(cut_lineage(_density_inputs(spark, folder), "series"), ["feature", "isFraud"], "value", 200, 3.0)


def welch_t_test(spark: SparkSession, folder: str) -> DataFrame:
    """Gap (fraud vs legitimate), rolling skewness (legitimate vs fraud), fraud share (anomalous vs normal)."""
    d = _cards(spark, folder).select("TransactionID", "uid", "TransactionDT", "TransactionAmt", "isFraud")
    b = entity.card_blocked(d, 2, 0)
    feats = b.with_columns({
        "gap": entity.gap_seconds(b, "TransactionDT"),
        "skew": entity.full_frame_moment(b, entity.rolling_skewness(b, "TransactionAmt", 3), 3),
    }).finish()
    feats = distributions.flag_zscore_anomalies(entity.add_card_history(feats, source=d))
    feats = cut_lineage(feats.select("gap", "skew", "isFraud", "is_anomaly"), "compared")
    label = F.col("isFraud")
    return (
        distributions.welch_t_test(feats, F.col("gap"), label, 1, 0, "gap_fraud_vs_legit")
        .unionByName(distributions.welch_t_test(feats, F.col("skew"), label, 0, 1, "skew_legit_vs_fraud"))
        .unionByName(distributions.welch_t_test(
            feats, label.cast("double"), F.col("is_anomaly"), True, False, "fraud_anomalous_vs_normal"))
    )


def daily_fraud_rate(txn: DataFrame) -> DataFrame:
    d = txn.select("isFraud", F.to_date(entity.transaction_time("TransactionDT")).alias("TransactionDay"))
    return _fraud_rate_by(d, "TransactionDay")


def fraud_rate_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fraud rate split into a 7-day centred trend, a weekly seasonal profile and a residual."""
    daily = daily_fraud_rate(transactions(spark, folder)).select("TransactionDay", "fraud_rate")
    return distributions.additive_decomposition(daily, "TransactionDay", "fraud_rate", 7)


# ---------------------------------------------------------------------------------------------
# Composite jobs
# ---------------------------------------------------------------------------------------------

def build_entity_features(txn: DataFrame, identity: DataFrame) -> DataFrame:
    """Join identity, drop >90%-missing columns, fill gaps, keep the 13 columns and add features.

    Fills use the exact median for numeric and the mode for text columns; the card id is built
    from the filled values, so unknown card parts merge with the typical value. The missing shares
    are measured on the joined table; since every kept column comes from the transactions and the
    left join keeps each transaction exactly once, the features are then built from the
    transactions themselves and the join is not evaluated a second time.
    """
    joined = enrich(txn, identity)
    _, dropped = cleaning.sparse_columns(joined, 0.9)
    kept_names = [c for c in TEMPORAL_COLUMNS if c not in set(dropped)]
    kept = cleaning.select_existing(txn, TEMPORAL_COLUMNS if len(kept_names) == len(TEMPORAL_COLUMNS) else kept_names)
    if len(kept_names) != len(TEMPORAL_COLUMNS):
        raise KeyError(f"kept columns dropped as sparse: {sorted(set(TEMPORAL_COLUMNS) - set(kept_names))}")
    numeric = cleaning.columns_of_kind(kept, "numeric")
    text = cleaning.columns_of_kind(kept, "categorical")
    nullable_numeric = [c for c in numeric if c not in ("TransactionID", "isFraud", "TransactionDT", "card1")]
    filled = cleaning.impute_mode(cleaning.impute_median(kept, nullable_numeric), text)
    return entity.add_entity_features(filled)


def entity_features(spark: SparkSession, folder: str) -> DataFrame:
    return build_entity_features(transactions(spark, folder), identities(spark, folder))


def analyse_features(features: DataFrame) -> DataFrame:
    """Fraud against legitimate behaviour over a per-card feature table, as one long report.

    Columns: section, group_key, metric, value. Sections: hourly and weekday fraud rates, card
    count, median gaps, the gap histogram, kernel densities, anomaly rates and three Welch tests.
    The feature table is written once to the shared folder and every section reads it.
    """
    f = cut_lineage(features)

    def long(df: DataFrame, section: str, group_cols: list[str], metrics: list[str]) -> DataFrame:
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in group_cols]) if group_cols else F.lit("")
        return df.select(
            F.lit(section).alias("section"), key.alias("group_key"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("_m"),
        ).select("section", "group_key", "_m.metric", "_m.value")

    hourly = _fraud_rate_by(f, "TransactionHour")
    weekday = _fraud_rate_by(f, "TransactionDayOfWeek")
    cards = f.agg(F.count_distinct("uid").alias("n_cards"))
    medians = exact_quantiles(f, ["isFraud"], "TimeSinceLastTransaction", {"median_gap": 0.5})
    hist = distributions.histogram(
        f.select("isFraud", F.log1p("TimeSinceLastTransaction").alias("log_gap")), ["isFraud"], "log_gap", 50)
    dens_in = f.select("isFraud", F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), (log1p_or_null(F.col(n)) if lg else F.col(n).cast("double")).alias("value"))
        for n, lg in DENSITY_SERIES
    ])).alias("_s")).select("_s.feature", "isFraud", "_s.value")
    dens = distributions.kernel_density(dens_in, ["feature", "isFraud"], "value")
    scored = distributions.flag_zscore_anomalies(f)
    anomalies = distributions.anomaly_fraud_rates(scored)
    label = F.col("isFraud")
    tests = (
        distributions.welch_t_test(f, F.col("TimeSinceLastTransaction"), label, 1, 0, "gap_fraud_vs_legit")
        .unionByName(distributions.welch_t_test(f, F.col("TransactionAmt_RollingSkew_3"), label, 0, 1, "skew_legit_vs_fraud"))
        .unionByName(distributions.welch_t_test(scored, label.cast("double"), F.col("is_anomaly"), True, False, "fraud_anomalous_vs_normal"))
    )
    return (
        long(hourly, "fraud_rate_by_hour", ["TransactionHour"], ["total_transactions", "total_fraud_transactions", "fraud_rate"])
        .unionByName(long(weekday, "fraud_rate_by_weekday", ["TransactionDayOfWeek"], ["total_transactions", "total_fraud_transactions", "fraud_rate"]))
        .unionByName(long(cards, "card_count", [], ["n_cards"]))
        .unionByName(long(medians, "median_gap", ["isFraud"], ["median_gap"]))
        .unionByName(long(hist, "gap_histogram", ["isFraud", "bin"], ["lower", "upper", "count"]))
        .unionByName(long(dens, "density", ["feature", "isFraud", "point"], ["x", "density"]))
        .unionByName(long(anomalies, "anomaly_fraud_rates", ["is_anomaly"], ["transactions", "fraud_transactions", "fraud_rate"]))
        .unionByName(long(tests, "welch_t_test", ["test"], ["n1", "n2", "t", "df", "p"]))
    )


def temporal_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return analyse_features(entity_features(spark, folder))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names)
# ---------------------------------------------------------------------------------------------

def _double_text_sql(c: str) -> str:
    return (f"coalesce(CASE WHEN {c} = floor({c}) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) || '.0' "
            f"ELSE CAST({c} AS VARCHAR) END, 'nan')")


_UID_SQL = "concat_ws('-', " + ", ".join(
    ["CAST(card1 AS VARCHAR)"]
    + [_double_text_sql(c) if c in ("card2", "card3", "card5", "addr1", "addr2") else f"coalesce({c}, 'nan')"
       for c in ["card2", "card3", "card4", "card5", "card6", "addr1", "addr2", "P_emaildomain"]]) + ")"
_TXN_TIME_SQL = "(TIMESTAMP '2017-12-01 00:00:00' + to_seconds(TransactionDT))"
CARDS_SQL = f"SELECT *, {_UID_SQL} AS uid, {_TXN_TIME_SQL} AS TransactionDate FROM txn_records"
_W = "(PARTITION BY uid ORDER BY TransactionDT, TransactionID)"
_P = "(PARTITION BY uid)"


def _f(n: int) -> str:
    return f"(PARTITION BY uid ORDER BY TransactionDT, TransactionID ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


_GAP_SQL = f"CAST(coalesce(TransactionDT - lag(TransactionDT) OVER {_W}, 0) AS DOUBLE)"
_GAPS_SQL = f"SELECT *, {_GAP_SQL} AS gap FROM ({CARDS_SQL})"


def _full3_sql(moment: str) -> str:
    v = f"{moment} OVER {_f(3)}"
    return (f"CASE WHEN count(*) OVER {_f(3)} = 3 AND {v} IS NOT NULL AND NOT isnan({v}) "
            f"THEN {v} ELSE 0.0 END")


_SKEW_FULL_SQL = _full3_sql("skewness(TransactionAmt)").replace(f"skewness(TransactionAmt) OVER {_f(3)}", f"(skewness(TransactionAmt) OVER {_f(3)} / sqrt(6))")
_KURT_FULL_SQL = _full3_sql("kurtosis_pop(TransactionAmt)")

SELECT_COLUMNS_SQL = "SELECT " + ", ".join(TEMPORAL_COLUMNS) + " FROM txn_records"
ENTITY_KEY_SQL = f"SELECT TransactionID, {_UID_SQL} AS uid FROM txn_records"
ENTITY_COUNT_SQL = f"SELECT count(DISTINCT {_UID_SQL}) AS n_cards FROM txn_records"
CALENDAR_PARTS_SQL = f"""
SELECT TransactionID, TransactionDate, CAST(TransactionDate AS DATE) AS TransactionDay,
       CAST(hour(TransactionDate) AS INTEGER) AS TransactionHour, CAST(isodow(TransactionDate) - 1 AS INTEGER) AS TransactionDayOfWeek,
       CAST(week(TransactionDate) AS INTEGER) AS TransactionWeekOfYear, CAST(month(TransactionDate) AS INTEGER) AS TransactionMonth
FROM ({CARDS_SQL})"""
FRAUD_RATE_BY_HOUR_SQL = f"""
SELECT CAST(hour({_TXN_TIME_SQL}) AS INTEGER) AS TransactionHour, count(*) AS total_transactions,
       CAST(sum(isFraud) AS BIGINT) AS total_fraud_transactions, sum(isFraud) / count(*) AS fraud_rate
FROM txn_records GROUP BY 1"""
FRAUD_RATE_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow({_TXN_TIME_SQL}) - 1 AS INTEGER) AS TransactionDayOfWeek, count(*) AS total_transactions,
       CAST(sum(isFraud) AS BIGINT) AS total_fraud_transactions, sum(isFraud) / count(*) AS fraud_rate
FROM txn_records GROUP BY 1"""
TXN_STREAM_DAILY_FRAUD_SQL = f"""
SELECT CAST({_TXN_TIME_SQL} AS DATE) AS TransactionDay, count(*) AS total_transactions,
       CAST(sum(isFraud) AS BIGINT) AS total_fraud_transactions, sum(isFraud) / count(*) AS fraud_rate
FROM txn_records GROUP BY 1"""
TXN_STREAM_CARD_ALERTS_SQL = f"""
WITH seen AS (
  SELECT TransactionID, uid, TransactionAmt, count(*) OVER w AS n, avg(TransactionAmt) OVER w AS mean,
         CASE WHEN min(TransactionAmt) OVER w = max(TransactionAmt) OVER w THEN 1 ELSE stddev_samp(TransactionAmt) OVER w END AS deviation
  FROM ({CARDS_SQL}) WINDOW w AS (PARTITION BY uid ORDER BY TransactionID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT TransactionID, uid, TransactionAmt, n AS prior_transactions, (TransactionAmt - mean) / deviation AS zscore
FROM seen WHERE n >= 2 AND abs(TransactionAmt - mean) / deviation > 3"""
MEDIAN_BY_LABEL_SQL = f"SELECT isFraud, quantile_cont(gap, 0.5) AS median_gap FROM ({_GAPS_SQL}) GROUP BY isFraud"
GAP_SINCE_PREVIOUS_SQL = f"SELECT TransactionID, uid, gap AS TimeSinceLastTransaction FROM ({_GAPS_SQL})"
ROLLING_GAP_STATS_SQL = f"""
SELECT TransactionID, avg(gap) OVER {_f(3)} AS Gap_RollingMean_3, coalesce(stddev_samp(gap) OVER {_f(3)}, 0) AS Gap_RollingStd_3,
       avg(gap) OVER {_f(7)} AS Gap_RollingMean_7, coalesce(stddev_samp(gap) OVER {_f(7)}, 0) AS Gap_RollingStd_7
FROM ({_GAPS_SQL})"""
ROLLING_MEDIAN_AMOUNT_SQL = f"""
SELECT TransactionID, median(TransactionAmt) OVER {_f(3)} AS TransactionAmt_RollingMedian_3,
       median(TransactionAmt) OVER {_f(7)} AS TransactionAmt_RollingMedian_7
FROM ({CARDS_SQL})"""
CARD_RECENT_ACTIVITY_SQL = "SELECT TransactionID, uid, " + ", ".join(
    f"count(*) OVER {frame} AS {span}TransactionCount, sum(TransactionAmt) OVER {frame} AS {span}TransactionAmt"
    for span, seconds in entity.RECENT_SPANS.items()
    for frame in [f"(PARTITION BY uid ORDER BY TransactionDT RANGE BETWEEN {seconds - 1} PRECEDING AND CURRENT ROW)"]
) + f" FROM ({CARDS_SQL})"


def _percentiles_sql(value: str, name: str, percentiles: list[int]) -> str:
    return ", ".join(
        f"quantile_cont({value}, {p / 100}) OVER {_f(n)} AS {name}_RollingP{p}_{n}" for n in (3, 7) for p in percentiles)


ROLLING_GAP_PERCENTILES_SQL = f"SELECT TransactionID, {_percentiles_sql('gap', 'Gap', [25, 50, 75, 90])} FROM ({_GAPS_SQL})"
ROLLING_AMOUNT_PERCENTILES_SQL = (
    f"SELECT TransactionID, {_percentiles_sql('TransactionAmt', 'TransactionAmt', [25, 75, 90])} FROM ({CARDS_SQL})")
ROLLING_MEAN_SQL = f"""
SELECT TransactionID, uid, avg(TransactionAmt) OVER {_f(3)} AS TransactionAmt_RollingMean_3,
       avg(TransactionAmt) OVER {_f(7)} AS TransactionAmt_RollingMean_7
FROM ({CARDS_SQL})"""
ROLLING_STD_SQL = f"""
SELECT TransactionID, uid, coalesce(stddev_samp(TransactionAmt) OVER {_f(3)}, 0) AS TransactionAmt_RollingStd_3,
       coalesce(stddev_samp(TransactionAmt) OVER {_f(7)}, 0) AS TransactionAmt_RollingStd_7
FROM ({CARDS_SQL})"""
ROLLING_RATIO_SMOOTHED_SQL = f"""
SELECT TransactionID, uid, TransactionAmt / (avg(TransactionAmt) OVER {_f(3)} + 1e-9) AS TransactionAmt_to_RollingMean_3
FROM ({CARDS_SQL})"""
ROLLING_SKEWNESS_FULL_SQL = f"SELECT TransactionID, uid, {_SKEW_FULL_SQL} AS TransactionAmt_RollingSkew_3 FROM ({CARDS_SQL})"
ROLLING_KURTOSIS_FULL_SQL = f"SELECT TransactionID, uid, {_KURT_FULL_SQL} AS TransactionAmt_RollingKurtosis_3 FROM ({CARDS_SQL})"
DAYS_SINCE_FIRST_SQL = f"""
SELECT TransactionID, uid, (TransactionDT - min(TransactionDT) OVER {_P}) // 86400 AS DaysSinceFirstTransaction,
       (TransactionDT - min(TransactionDT) OVER {_P}) // 86400 AS Card_Tenure_Days
FROM ({CARDS_SQL})"""
DAYS_UNTIL_LAST_SQL = f"""
SELECT TransactionID, uid, (max(TransactionDT) OVER {_P} - TransactionDT) // 86400 AS DaysSinceLastTransaction
FROM ({CARDS_SQL})"""
DAILY_ACTIVITY_SQL = f"""
SELECT TransactionID, uid,
       sum(TransactionAmt) OVER (PARTITION BY uid, CAST(TransactionDate AS DATE)) AS DailyTransactionAmt,
       count(*) OVER (PARTITION BY uid, CAST(TransactionDate AS DATE)) AS DailyTransactionCount
FROM ({CARDS_SQL})"""
WEEKLY_ACTIVITY_SQL = f"""
SELECT TransactionID, uid,
       sum(TransactionAmt) OVER (PARTITION BY uid, isoyear(TransactionDate), week(TransactionDate)) AS WeeklyTransactionAmt,
       count(*) OVER (PARTITION BY uid, isoyear(TransactionDate), week(TransactionDate)) AS WeeklyTransactionCount
FROM ({CARDS_SQL})"""
_SCORED_SQL = f"""
SELECT *, (TransactionAmt - card_mean) / card_std AS z FROM (
  SELECT *, avg(TransactionAmt) OVER {_P} AS card_mean,
         CASE WHEN stddev_samp(TransactionAmt) OVER {_P} = 0 THEN 1.0 ELSE stddev_samp(TransactionAmt) OVER {_P} END AS card_std
  FROM ({CARDS_SQL}))"""
ENTITY_ZSCORE_SQL = f"""
SELECT TransactionID, uid, card_mean AS TransactionAmt_Card_Mean, card_std AS TransactionAmt_Card_Std, z AS TransactionAmt_Zscore
FROM ({_SCORED_SQL})"""
ZSCORE_ANOMALIES_SQL = f"SELECT TransactionID, z AS TransactionAmt_Zscore, abs(z) > 3 AS is_anomaly FROM ({_SCORED_SQL})"
ANOMALY_FRAUD_RATES_SQL = f"""
SELECT abs(z) > 3 AS is_anomaly, count(*) AS transactions, CAST(sum(isFraud) AS BIGINT) AS fraud_transactions,
       sum(isFraud) / count(*) AS fraud_rate
FROM ({_SCORED_SQL}) WHERE z IS NOT NULL GROUP BY 1"""
SORT_ROWS_SQL = f"""
SELECT TransactionID, uid, row_number() OVER (ORDER BY uid, TransactionDT, TransactionID) AS sort_position
FROM ({CARDS_SQL})"""
HISTOGRAM_BY_LABEL_SQL = f"""
WITH v AS (SELECT isFraud, ln(1 + gap) AS v FROM ({_GAPS_SQL})),
s AS (SELECT isFraud, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v GROUP BY isFraud),
c AS (SELECT v.isFraud, least(greatest(CAST(floor((v - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 1), 50) AS bin, count(*) AS n
      FROM v JOIN s USING (isFraud) GROUP BY 1, 2)
SELECT s.isFraud, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 50) AS lower, lo + g.bin * ((hi - lo) / 50) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM s CROSS JOIN (SELECT range AS bin FROM range(1, 51)) g LEFT JOIN c ON c.isFraud = s.isFraud AND c.bin = g.bin"""
IMPUTE_MEDIAN_SQL = "SELECT TransactionID, " + ", ".join(
    f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM txn_records)) AS {c}" for c in DOUBLE_COLUMNS) + " FROM txn_records"
IMPUTE_MODE_SQL = "SELECT TransactionID, " + ", ".join(
    f"coalesce({c}, (SELECT {c} FROM txn_records WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"
    for c in TEXT_COLUMNS) + " FROM txn_records"
CAST_COLUMNS_SQL = "SELECT TransactionID, " + ", ".join(
    f"TRY_CAST(trunc({c}) AS BIGINT) AS {c}" for c in INTEGRAL_DOUBLES) + " FROM txn_records"
LEFT_ENRICH_SQL = "SELECT * FROM txn_records LEFT JOIN txn_identity USING (TransactionID)"
WELCH_T_TEST_STATISTICS_SQL = f"""
WITH f AS (SELECT *, {_SKEW_FULL_SQL} AS skew FROM ({_GAPS_SQL})),
z AS (SELECT f.*, s.z FROM f JOIN ({_SCORED_SQL}) s USING (TransactionID)),
g AS (
  SELECT 'gap_fraud_vs_legit' AS test, count(*) FILTER (WHERE isFraud = 1) AS n1, count(*) FILTER (WHERE isFraud = 0) AS n2,
         avg(gap) FILTER (WHERE isFraud = 1) AS m1, avg(gap) FILTER (WHERE isFraud = 0) AS m2,
         var_samp(gap) FILTER (WHERE isFraud = 1) AS v1, var_samp(gap) FILTER (WHERE isFraud = 0) AS v2 FROM f
  UNION ALL
  SELECT 'skew_legit_vs_fraud', count(*) FILTER (WHERE isFraud = 0), count(*) FILTER (WHERE isFraud = 1),
         avg(skew) FILTER (WHERE isFraud = 0), avg(skew) FILTER (WHERE isFraud = 1),
         var_samp(skew) FILTER (WHERE isFraud = 0), var_samp(skew) FILTER (WHERE isFraud = 1) FROM f
  UNION ALL
  SELECT 'fraud_anomalous_vs_normal', count(*) FILTER (WHERE abs(z) > 3), count(*) FILTER (WHERE abs(z) <= 3),
         avg(isFraud) FILTER (WHERE abs(z) > 3), avg(isFraud) FILTER (WHERE abs(z) <= 3),
         var_samp(isFraud) FILTER (WHERE abs(z) > 3), var_samp(isFraud) FILTER (WHERE abs(z) <= 3) FROM z)
SELECT test, n1, n2,
       CASE WHEN n1 >= 2 AND n2 >= 2 AND v1 / n1 + v2 / n2 > 0 THEN (m1 - m2) / sqrt(v1 / n1 + v2 / n2) END AS t,
       CASE WHEN n1 >= 2 AND n2 >= 2 AND v1 / n1 + v2 / n2 > 0
            THEN (v1 / n1 + v2 / n2) ^ 2 / ((v1 / n1) ^ 2 / (n1 - 1) + (v2 / n2) ^ 2 / (n2 - 1)) END AS df
FROM g"""

_FILLED_SQL = "SELECT TransactionID, isFraud, TransactionDT, TransactionAmt, card1, " + ", ".join(
    f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM txn_records)) AS {c}" if c not in ("card4", "card6", "P_emaildomain")
    else f"coalesce({c}, (SELECT {c} FROM txn_records WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"
    for c in TEMPORAL_COLUMNS[5:]) + " FROM txn_records"
_FILLEDCARDS_SQL = f"SELECT *, {_UID_SQL} AS uid, {_TXN_TIME_SQL} AS TransactionDate FROM ({_FILLED_SQL})"
ENTITY_FEATURES_SQL = f"""
SELECT {", ".join(TEMPORAL_COLUMNS)}, TransactionDate, CAST(TransactionDate AS DATE) AS TransactionDay,
       CAST(hour(TransactionDate) AS INTEGER) AS TransactionHour, CAST(isodow(TransactionDate) - 1 AS INTEGER) AS TransactionDayOfWeek,
       CAST(week(TransactionDate) AS INTEGER) AS TransactionWeekOfYear, CAST(month(TransactionDate) AS INTEGER) AS TransactionMonth,
       uid,
       (TransactionDT - min(TransactionDT) OVER {_P}) // 86400 AS DaysSinceFirstTransaction,
       (max(TransactionDT) OVER {_P} - TransactionDT) // 86400 AS DaysSinceLastTransaction,
       {_GAP_SQL} AS TimeSinceLastTransaction,
       sum(TransactionAmt) OVER (PARTITION BY uid, CAST(TransactionDate AS DATE)) AS DailyTransactionAmt,
       count(*) OVER (PARTITION BY uid, CAST(TransactionDate AS DATE)) AS DailyTransactionCount,
       sum(TransactionAmt) OVER (PARTITION BY uid, isoyear(TransactionDate), week(TransactionDate)) AS WeeklyTransactionAmt,
       count(*) OVER (PARTITION BY uid, isoyear(TransactionDate), week(TransactionDate)) AS WeeklyTransactionCount,
       avg(TransactionAmt) OVER {_f(3)} AS TransactionAmt_RollingMean_3,
       coalesce(stddev_samp(TransactionAmt) OVER {_f(3)}, 0) AS TransactionAmt_RollingStd_3,
       avg(TransactionAmt) OVER {_f(7)} AS TransactionAmt_RollingMean_7,
       coalesce(stddev_samp(TransactionAmt) OVER {_f(7)}, 0) AS TransactionAmt_RollingStd_7,
       {_SKEW_FULL_SQL} AS TransactionAmt_RollingSkew_3,
       {_KURT_FULL_SQL} AS TransactionAmt_RollingKurtosis_3,
       TransactionAmt / (avg(TransactionAmt) OVER {_f(3)} + 1e-9) AS TransactionAmt_to_RollingMean_3,
       (TransactionDT - min(TransactionDT) OVER {_P}) // 86400 AS Card_Tenure_Days,
       avg(TransactionAmt) OVER {_P} AS TransactionAmt_Card_Mean,
       CASE WHEN stddev_samp(TransactionAmt) OVER {_P} = 0 THEN 1.0 ELSE stddev_samp(TransactionAmt) OVER {_P} END AS TransactionAmt_Card_Std,
       (TransactionAmt - avg(TransactionAmt) OVER {_P})
         / CASE WHEN stddev_samp(TransactionAmt) OVER {_P} = 0 THEN 1.0 ELSE stddev_samp(TransactionAmt) OVER {_P} END AS TransactionAmt_Zscore
FROM ({_FILLEDCARDS_SQL})"""

# Columns of the transaction-identity join, in join order.
_TXN_JOIN_COLUMNS = [
    "TransactionID", "isFraud", "TransactionDT", "TransactionAmt", "ProductCD", "card1", "card2", "card3", "card4",
    "card5", "card6", "addr1", "addr2", "dist1", "dist2", "P_emaildomain", "R_emaildomain",
    *[f"M{i}" for i in range(1, 10)], "DeviceType", "DeviceInfo", *[f"id_{i}" for i in range(12, 39)],
]


def _missing_sql(c: str) -> str:
    if c in DOUBLE_COLUMNS:
        return f"({c} IS NULL OR CAST({c} AS VARCHAR) IN ('nan', '-nan'))"
    return f"{c} IS NULL"


DROP_SPARSE_COLUMNS_SQL = "WITH j AS (" + LEFT_ENRICH_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {_missing_sql(c)} THEN 1.0 ELSE 0.0 END) AS null_share, "
    f"avg(CASE WHEN {_missing_sql(c)} THEN 1.0 ELSE 0.0 END) > 0.9 AS dropped FROM j"
    for c in _TXN_JOIN_COLUMNS)
