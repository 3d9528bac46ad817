"""Jobs over the mobile-money ledger (``ledger_txns``) and its declared schema.

Each job takes a SparkSession and the folder holding the tables and returns a lazy DataFrame.
Time is 2022-01-01 00:00 plus ``step`` hours, without time zone (step 1 is 01:00).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.time import day_night, ledger_time
from txnlens.operators import cleaning, distributions, ordering, profiling, quality, rollups
from txnlens.session import cut_lineage, scratch_path
from txnlens.sources import sinks
from txnlens.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA, VALID_TYPES, read_table

NUMERIC_COLUMNS = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
    "isFraud", "isFlaggedFraud",
]
FLAG_COLUMNS = ["isFraud", "isFlaggedFraud"]
ACCOUNT_COLUMNS = ["nameOrig", "nameDest"]
HISTOGRAM_COLUMNS = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
# Total order used for samples and the single-file export: step, accounts, type, then the rest.
LEDGER_ORDER = [
    "step", "nameOrig", "nameDest", "type", "amount", "oldbalanceOrg", "newbalanceOrig",
    "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]
LARGE_AMOUNT = 1_000_000


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_txns")


def expected_schemas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "expected_schemas")


def card_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txns")


# ---------------------------------------------------------------------------------------------
# Projections and cleaning
# ---------------------------------------------------------------------------------------------

def with_timestamp(df: DataFrame) -> DataFrame:
    """Add the step's wall-clock ``timestamp`` as the second column."""
    return cleaning.move_column(df.withColumn("timestamp", ledger_time("step")), "timestamp", 2)


def move_column(spark: SparkSession, folder: str) -> DataFrame:
    return with_timestamp(ledger(spark, folder))


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.select_by_type(ledger(spark, folder), "numeric", FLAG_COLUMNS + ACCOUNT_COLUMNS)


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Very large amounts, off-list types (exact spelling; NULL counts) or a raised rule flag."""
    return cleaning.where_any(ledger(spark, folder), [
        F.abs(F.col("amount")) > LARGE_AMOUNT,
        ~F.coalesce(F.col("type").isin(*VALID_TYPES), F.lit(False)),
        F.col("isFlaggedFraud") != 0,
    ])


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_null_rows(ledger(spark, folder))


def clean_ledger(df: DataFrame) -> DataFrame:
    """Drop rows with any missing value, keep one of each set of identical rows, add the timestamp."""
    return with_timestamp(cleaning.drop_duplicate_rows(cleaning.drop_null_rows(df)))


def run_ledger_clean(df: DataFrame, out_path: str, one_file: bool = False) -> DataFrame:
    """Clean ``df``, write it as CSV with headers to ``out_path``, in order, and return the clean rows.

    All tasks sort and write numbered parts, each a range of the order. With ``one_file``, they make up a single file.
    """
    clean = cut_lineage(clean_ledger(df))
    if one_file:
        sinks.write_single_csv(clean, out_path, LEDGER_ORDER)
    else:
        sinks.write_csv(ordering.sort_rows(clean, LEDGER_ORDER), out_path)
    return clean


def ledger_clean(spark: SparkSession, folder: str) -> DataFrame:
    return run_ledger_clean(ledger(spark, folder), scratch_path(spark, "clean_ledger"), one_file=True)


# ---------------------------------------------------------------------------------------------
# Rollups
# ---------------------------------------------------------------------------------------------

def account_daily(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.account_daily(ledger(spark, folder))


def account_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.account_weekly(ledger(spark, folder))


def account_day_night(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.account_day_night(ledger(spark, folder))


def account_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.account_hourly(ledger(spark, folder))


def account_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.by_type(ledger(spark, folder))


def account_by_type_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Activity of each transaction type per hour; also written as CSV, as ``type-hourly-*``."""
    hourly = rollups.account_hourly(ledger(spark, folder).where(F.col("type").isNotNull()), "type")
    sinks.write_csv(hourly, scratch_path(spark, "type-hourly"))
    return hourly


# ---------------------------------------------------------------------------------------------
# Clock
# ---------------------------------------------------------------------------------------------

def offset_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    steps = ledger(spark, folder).select("step").distinct()
    return steps.withColumn("timestamp", ledger_time("step"))


def day_night_hours(spark: SparkSession, folder: str) -> DataFrame:
    steps = ledger(spark, folder).select("step").distinct()
    hour = F.hour(ledger_time("step"))
    return steps.select("step", hour.alias("hour"), day_night(hour).alias("time_of_day"))


# ---------------------------------------------------------------------------------------------
# Profiling
# ---------------------------------------------------------------------------------------------

def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_numeric(ledger(spark, folder), NUMERIC_COLUMNS)


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_numeric(ledger(spark, folder), NUMERIC_COLUMNS, approximate=True)


def column_types(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_types(ledger(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_profile(ledger(spark, folder), "ledger_txns").unionByName(
        profiling.missing_profile(card_table(spark, folder), "card_txns"))


def distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.distinct_profile(ledger(spark, folder))


def distinct_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.distinct_profile_approx(ledger(spark, folder))


def duplicate_surplus(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_surplus(ledger(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.value_counts(ledger(spark, folder), FLAG_COLUMNS)


def adaptive_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.adaptive_histogram(ledger(spark, folder), HISTOGRAM_COLUMNS, 30)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.correlation_matrix(ledger(spark, folder), NUMERIC_COLUMNS)


def percentile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the amounts above their 90th percentile; five such rows are written as ``outlier-samples-*``."""
    summary, outliers = profiling.percentile_outliers(ledger(spark, folder), "amount", 0.9)
    ordering.first_rows(outliers, LEDGER_ORDER, 5).write.parquet(scratch_path(spark, "outlier-samples"))
    return summary


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ordering.first_rows(ledger(spark, folder), LEDGER_ORDER, 5)


def categorical_columns(df: DataFrame) -> list[str]:
    return cleaning.columns_of_kind(df, "categorical", ACCOUNT_COLUMNS)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    df = ledger(spark, folder)
    return ordering.top_values(df, categorical_columns(df), 20)


def build_profile_report(df: DataFrame, samples: int = 5) -> DataFrame:
    """One long report (section, item, metric, value) profiling a raw ledger.

    Sections: descriptive statistics, column types, missing values, distinct counts, duplicate
    surplus with sample rows, flag value counts, adaptive histograms, correlations, amount
    outliers with sample rows, and top categories. ``df`` is read several times: pass a stored table.
    """
    d = df
    r = sinks.to_report
    numeric = cut_lineage(profiling.numeric_summary(d, NUMERIC_COLUMNS, {**profiling.QUARTILES, "percentile_90": 0.9}))
    desc = numeric.select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")
    dups = cut_lineage(profiling.repeated_rows(d))
    dup_samples = ordering.first_rows(dups.drop("_copies"), LEDGER_ORDER, samples, "sample")
    amount_stats = numeric.where(F.col("column_name") == "amount").select(
        "mean", F.col("p50").alias("median"), "std", "percentile_90")
    summary, outliers = profiling.outliers_beyond(d, "amount", amount_stats, "percentile_90")
    outlier_samples = ordering.first_rows(outliers, LEDGER_ORDER, samples, "sample")
    cat = categorical_columns(d)
    parts = [
        r(desc, "descriptive_statistics", ["column_name"], ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        r(profiling.column_types(d), "data_types", ["column_name"], ["position", "data_type"]),
        r(profiling.missing_profile(d, "ledger"), "missing_values", ["column_name"], ["missing_count", "missing_percent"]),
        r(profiling.distinct_profile(d, numeric), "unique_values", ["column_name"], ["distinct_count"]),
        r(profiling.duplicate_surplus(d, dups), "duplicates", [], ["duplicate_rows"]),
        r(dup_samples, "duplicate_samples", ["sample"], LEDGER_COLUMNS),
        r(profiling.value_counts(d, FLAG_COLUMNS), "value_counts", ["column_name", "value"], ["count"]),
        r(profiling.adaptive_histogram(d, HISTOGRAM_COLUMNS, 30), "histogram", ["column_name", "bin"], ["log_scale", "lower", "upper", "count"]),
        r(profiling.correlation_matrix(d, NUMERIC_COLUMNS), "correlation", ["column_a", "column_b"], ["r"]),
        r(summary, "outliers", [], list(summary.columns)),
        r(outlier_samples, "outlier_samples", ["sample"], LEDGER_COLUMNS),
    ]
    if cat:
        parts.append(r(ordering.top_values(d, cat, 20), "top_categories", ["column_name", "rank"], ["value", "count"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_figures(df: DataFrame, numeric: DataFrame, repeated: DataFrame) -> DataFrame:
    """The same profile with one figure a row: section, column_name, item, metric, value, detail.

    ``numeric`` and ``repeated`` are the stored numeric summary and repeated rows of ``df``.
    """
    column = F.col("column_name")
    summary, _ = profiling.percentile_outliers(df, "amount", 0.9, numeric)
    parts = [
        (profiling.describe_numeric(df, NUMERIC_COLUMNS, summary=numeric), "statistics", column, ""),
        (profiling.column_types(df), "types", column, ""),
        (profiling.missing_profile(df, "ledger").drop("table_name"), "missing", column, ""),
        (profiling.distinct_profile(df, numeric), "unique", column, ""),
        (profiling.duplicate_surplus(df, repeated), "duplicates", "", ""),
        (profiling.value_counts(df, FLAG_COLUMNS), "value_counts", column, F.col("value")),
        (profiling.adaptive_histogram(df, HISTOGRAM_COLUMNS, 30), "histogram", column, F.col("bin")),
        (profiling.correlation_matrix(df, NUMERIC_COLUMNS), "correlation", F.col("column_a"), F.col("column_b")),
        (summary, "outliers", "amount", ""),
        (ordering.top_values(df, categorical_columns(df), 20), "top_categories", column, F.col("value")),
    ]
    keys = {"value_counts": ["value"], "histogram": ["bin"], "correlation": ["column_a", "column_b"], "top_categories": ["value"]}
    figures = [
        sinks.to_figures(part, section, name, item, [c for c in part.columns if c not in ["column_name", *keys.get(section, [])]])
        for part, section, name, item in parts
    ]
    return reduce(DataFrame.union, figures)


def profile_report_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw ledger, one figure a row.

    The figures are stored as ``profile-*``; the report with its five repeated and five outlying sample rows
    is appended to ``profile-reports-*``.
    """
    df = ledger(spark, folder)
    numeric = cut_lineage(profiling.numeric_summary(df, NUMERIC_COLUMNS, {**profiling.QUARTILES, "percentile_90": 0.9}), "numeric")
    repeated = cut_lineage(profiling.repeated_rows(df), "repeated")
    _, outliers = profiling.percentile_outliers(df, "amount", 0.9, numeric)
    samples = [
        sinks.to_report(ordering.first_rows(rows, LEDGER_ORDER, 5, "sample"), section, ["sample"], LEDGER_COLUMNS)
        for rows, section in ((repeated.drop("_copies"), "duplicate_samples"), (outliers, "outlier_samples"))
    ]
    figures = cut_lineage(profile_figures(df, numeric, repeated), "profile")
    sinks.append_report(reduce(DataFrame.union, [sinks.figures_to_report(figures), *samples]), scratch_path(spark, "profile-reports"), "raw")
    return figures


def histogram_density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """A smooth curve to lay over each histogram of the ledger's amounts, balances and hours."""
    return distributions.histogram_curve(profiling.adaptive_values(ledger(spark, folder), HISTOGRAM_COLUMNS), ["column_name"], "value")


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    return build_profile_report(ledger(spark, folder))


# ---------------------------------------------------------------------------------------------
# Validation and quality
# ---------------------------------------------------------------------------------------------

DATASETS = {"ledger": "ledger_txns", "card": "card_txns"}


def _per_dataset(spark: SparkSession, folder: str, fn) -> DataFrame:
    expected = expected_schemas(spark, folder)
    out = None
    for dataset, table in DATASETS.items():
        part = fn(read_table(spark, folder, table), quality.declared(expected, dataset))
        part = part.select(F.lit(dataset).alias("dataset"), *part.columns)
        out = part if out is None else out.unionByName(part)
    return out


def validate_schema(spark: SparkSession, folder: str) -> DataFrame:
    return _per_dataset(spark, folder, quality.validate_schema)


def type_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return _per_dataset(spark, folder, quality.type_mismatches).drop("expected_position")


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    return _per_dataset(spark, folder, quality.schema_diff)


def validate_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_values(ledger(spark, folder))


def validate_table(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_table(ledger(spark, folder), quality.declared(expected_schemas(spark, folder), "ledger"))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.domain_violations(ledger(spark, folder))


def balance_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.balance_violations(ledger(spark, folder))


def violation_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each balance rule; up to five rows of each are written as ``violation-samples-*``."""
    digest, samples = quality.violation_digest(balance_violations(spark, folder))
    samples.write.parquet(scratch_path(spark, "violation-samples"))
    return digest


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Result of each quality check; the report and the offending rows are written as ``quality-*``."""
    expected = quality.declared(expected_schemas(spark, folder), "ledger")
    return write_quality_report(ledger(spark, folder), expected, scratch_path(spark, "quality"), "ledger")


def fraud_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction type: rows, fraud rows and rate, rule-flagged rows and how many of them are fraud.

    Shows where fraud concentrates and how well the rule flag (isFlaggedFraud = 1) catches it.
    """
    df = ledger(spark, folder).where(F.col("type").isNotNull())
    flagged = F.col("isFlaggedFraud") == 1
    return df.groupBy("type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("isFraud"), F.lit(0)).cast("bigint").alias("fraud_transactions"),
        F.count_if(flagged).alias("flagged_transactions"),
        F.count_if(flagged & (F.col("isFraud") == 1)).alias("flagged_fraud_transactions"),
    ).withColumns({
        "fraud_rate": F.col("fraud_transactions") / F.col("transactions"),
        "flag_recall": F.try_divide(F.col("flagged_fraud_transactions"), F.col("fraud_transactions")),
    })


def balance_violation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per bookkeeping rule (type): rows checked, violating rows, their share and which side failed."""
    flags = quality.balance_flags(ledger(spark, folder)).where(F.col("orig_violation").isNotNull())
    return flags.groupBy(F.col("type").alias("rule")).agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(F.col("orig_violation") | F.col("dest_violation")).alias("violating_rows"),
        F.count_if(F.col("orig_violation")).alias("orig_failures"),
        F.count_if(F.col("dest_violation")).alias("dest_failures"),
    ).withColumn("violation_share", F.col("violating_rows") / F.col("checked_rows"))


def write_quality_report(df: DataFrame, expected: DataFrame, out_dir: str, stage: str) -> DataFrame:
    """Write the quality summary and the offending rows (with up to five samples per rule) under ``out_dir``.

    The offending rows are stored first, so that each rule is checked once for all that is told of them.
    """
    outside = cut_lineage(quality.domain_violations(df), "outside")
    violations = cut_lineage(quality.balance_violations(df), "unbalanced")
    summary = quality.quality_summary(df, expected, outside, violations)
    report = sinks.to_report(summary, "quality_summary", ["check"], ["status", "violations"])
    digest, samples = quality.violation_digest(violations)
    report = report.unionByName(sinks.to_report(digest, "balance_digest", ["rule"], ["violations", "shown", "omitted"]))
    sinks.append_report(report, f"{out_dir}/reports", stage)
    sinks.write_csv(outside, f"{out_dir}/violations/value_range")
    sinks.write_csv(violations, f"{out_dir}/violations/balance")
    sinks.write_csv(samples, f"{out_dir}/violations/balance_samples")
    return summary


# ---------------------------------------------------------------------------------------------
# The whole ledger job
# ---------------------------------------------------------------------------------------------

ROLLUPS = {
    "daily_rollup": rollups.account_daily,
    "weekly_rollup": rollups.account_weekly,
    "day_night_rollup": rollups.account_day_night,
}


def run_ledger_job(raw: DataFrame, expected: DataFrame, out_dir: str, one_file: bool = False) -> DataFrame:
    """Profile and validate the raw rows, clean them, check quality, and write the rollups.

    Writes under ``out_dir``: reports (raw profile, raw validation, clean quality summary),
    violation rows, ``clean_ledger`` (ordered CSV parts, or a single file with ``one_file``) and the
    daily, weekly and day/night rollups (CSV folders). A failed validation or check is reported and does not stop the run; any error
    raises. Returns (output, row_count) for each written table, counted from what was written.
    ``raw`` is read several times: pass a stored table.
    """
    spark = raw.sparkSession
    reports = f"{out_dir}/reports"
    sinks.append_report(build_profile_report(raw), reports, "raw_profile")
    validation = quality.validate_table(raw, expected)
    sinks.append_report(sinks.to_report(validation, "validation", [], validation.columns), reports, "raw_validation")
    clean = run_ledger_clean(raw, f"{out_dir}/clean_ledger", one_file)
    write_quality_report(clean, expected, out_dir, "clean_quality")
    for name, fn in ROLLUPS.items():
        sinks.write_csv(fn(clean), f"{out_dir}/{name}")
    return reduce(DataFrame.unionByName, [
        sinks.count_csv_rows(spark, f"{out_dir}/{name}").select(F.lit(name).alias("output"), "row_count")
        for name in ("clean_ledger", *ROLLUPS)
    ])


def ledger_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    expected = quality.declared(expected_schemas(spark, folder), "ledger")
    return run_ledger_job(ledger(spark, folder), expected, scratch_path(spark, "ledger_job"), one_file=True)


def csv_sink_single(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger as one ordered CSV file and read it back with each row's line position."""
    path = scratch_path(spark, "ledger_csv")
    sinks.write_single_csv(ledger(spark, folder), path, LEDGER_ORDER)
    back = sinks.with_file_positions(sinks.read_csv(spark, path, LEDGER_SCHEMA))
    return back.select("row_no", *LEDGER_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names)
# ---------------------------------------------------------------------------------------------

_LEDGER_TIME_SQL = "(TIMESTAMP '2022-01-01 00:00:00' + to_hours(step))"
_LEDGER_SELECT_SQL = ", ".join(LEDGER_COLUMNS)
_MEASURES_SQL = """
    count(amount) AS total_transactions,
    coalesce(sum(amount), 0) AS total_amount,
    avg(amount) AS avg_amount,
    max(amount) AS max_amount,
    min(amount) AS min_amount,
    stddev_samp(amount) AS std_amount,
    CAST(coalesce(sum(isFraud), 0) AS BIGINT) AS total_fraud_transactions,
    coalesce(sum(CASE WHEN isFraud = 1 THEN amount END), 0) AS total_fraud_amount"""
_CALENDAR_SQL = f"""
    SELECT *, CAST({_LEDGER_TIME_SQL} AS DATE) AS date, hour({_LEDGER_TIME_SQL}) AS hour,
           CAST(isoyear({_LEDGER_TIME_SQL}) AS INTEGER) AS year, CAST(week({_LEDGER_TIME_SQL}) AS INTEGER) AS week,
           CASE WHEN hour({_LEDGER_TIME_SQL}) BETWEEN 6 AND 17 THEN 'day' ELSE 'night' END AS time_of_day
    FROM ledger_txns WHERE nameOrig IS NOT NULL"""
_NOT_MISSING_SQL = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND CAST({c} AS VARCHAR) NOT IN ('nan', '-nan')" if c in ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest") else "")
    for c in LEDGER_COLUMNS)
_VALID_TYPES_SQL = ", ".join(f"'{t}'" for t in VALID_TYPES)

MOVE_COLUMN_SQL = f"""
SELECT step, {_LEDGER_TIME_SQL} AS timestamp, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig,
       nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
FROM ledger_txns"""

SELECT_BY_TYPE_SQL = "SELECT step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest FROM ledger_txns"

FILTER_ROWS_SQL = f"""
SELECT {_LEDGER_SELECT_SQL} FROM ledger_txns
WHERE coalesce(abs(amount) > {LARGE_AMOUNT}, false)
   OR type IS NULL OR type NOT IN ({_VALID_TYPES_SQL})
   OR coalesce(isFlaggedFraud <> 0, false)"""

DROP_NULL_ROWS_SQL = f"SELECT {_LEDGER_SELECT_SQL} FROM ledger_txns WHERE {_NOT_MISSING_SQL}"

ACCOUNT_DAILY_SQL = f"SELECT nameOrig, date, {_MEASURES_SQL} FROM ({_CALENDAR_SQL}) GROUP BY nameOrig, date"
ACCOUNT_WEEKLY_SQL = f"SELECT nameOrig, year, week, {_MEASURES_SQL} FROM ({_CALENDAR_SQL}) GROUP BY nameOrig, year, week"
ACCOUNT_HOURLY_SQL = f"SELECT nameOrig, date, hour, {_MEASURES_SQL} FROM ({_CALENDAR_SQL}) GROUP BY nameOrig, date, hour"
ACCOUNT_BY_TYPE_HOURLY_SQL = f"SELECT type, date, hour, {_MEASURES_SQL} FROM ({_CALENDAR_SQL}) WHERE type IS NOT NULL GROUP BY type, date, hour"
ACCOUNT_DAY_NIGHT_SQL = f"""
SELECT nameOrig, date, time_of_day, count(amount) AS total_transactions, coalesce(sum(amount), 0) AS total_amount,
       avg(amount) AS avg_amount, CAST(coalesce(sum(isFraud), 0) AS BIGINT) AS total_fraud_transactions
FROM ({_CALENDAR_SQL}) GROUP BY nameOrig, date, time_of_day"""
ACCOUNT_BY_TYPE_SQL = f"SELECT type, {_MEASURES_SQL} FROM ledger_txns WHERE type IS NOT NULL GROUP BY type"

OFFSET_TO_TIMESTAMP_SQL = f"SELECT DISTINCT step, {_LEDGER_TIME_SQL} AS timestamp FROM ledger_txns"
DAY_NIGHT_SQL = f"""
SELECT DISTINCT step, hour({_LEDGER_TIME_SQL}) AS hour,
       CASE WHEN hour({_LEDGER_TIME_SQL}) BETWEEN 6 AND 17 THEN 'day' ELSE 'night' END AS time_of_day
FROM ledger_txns"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max
FROM ledger_txns""" for c in NUMERIC_COLUMNS)

DISTINCT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM ledger_txns" for c in LEDGER_COLUMNS)

DUPLICATE_SURPLUS_SQL = """
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_txns)) AS BIGINT) AS duplicate_rows
FROM ledger_txns"""

VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM ledger_txns WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in FLAG_COLUMNS)

CORRELATION_MATRIX_SQL = " UNION ALL ".join(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b,
       CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0
            THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r
FROM ledger_txns""" for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS)

PERCENTILE_OUTLIERS_SQL = """
WITH s AS (SELECT avg(amount) AS mean, quantile_cont(amount, 0.5) AS median, stddev_samp(amount) AS std,
                  quantile_cont(amount, 0.9) AS percentile_90 FROM ledger_txns)
SELECT (SELECT count(*) FROM ledger_txns, s WHERE amount > s.percentile_90) AS num_outliers,
       mean, median, std, percentile_90
FROM s"""

ADAPTIVE_HISTOGRAM_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  WITH v AS (SELECT CAST({c} AS DOUBLE) AS v FROM ledger_txns WHERE {c} > 0),
  s AS (SELECT coalesce(count(*) >= 3 AND skewness(v) > 1, false) AS log_scale, min(v) AS mn, max(v) AS mx FROM v HAVING count(*) > 0),
  e AS (SELECT log_scale,
               CASE WHEN log_scale THEN log10(mn) ELSE mn END AS a, CASE WHEN log_scale THEN log10(mx) ELSE mx END AS b FROM s),
  r AS (SELECT log_scale, CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM e),
  c AS (SELECT least(greatest(CAST(floor(((CASE WHEN log_scale THEN log10(v) ELSE v END) - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 1), 30) AS bin,
               count(*) AS n FROM v, r GROUP BY 1)
  SELECT '{c}' AS column_name, log_scale, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 30) AS lower,
         lo + g.bin * ((hi - lo) / 30) AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
  FROM r, (SELECT range AS bin FROM range(1, 31)) g LEFT JOIN c ON c.bin = g.bin
)""" for c in HISTOGRAM_COLUMNS)

_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in LEDGER_ORDER)

SAMPLE_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER_SQL}) AS INTEGER) AS rank, {_LEDGER_SELECT_SQL}
FROM (SELECT * FROM ledger_txns ORDER BY {_ORDER_SQL} LIMIT 5)"""

TOP_CATEGORIES_SQL = """
SELECT column_name, value, count, rank FROM (
  SELECT 'type' AS column_name, type AS value, count(*) AS count,
         CAST(row_number() OVER (ORDER BY count(*) DESC, type ASC) AS INTEGER) AS rank
  FROM ledger_txns WHERE type IS NOT NULL GROUP BY type)
WHERE rank <= 20"""

CSV_SINK_SINGLE_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ORDER_SQL}) AS row_no, {_LEDGER_SELECT_SQL} FROM ledger_txns"""

VALIDATE_VALUES_SQL = """
SELECT 'amount_not_negative' AS rule, count(*) FILTER (WHERE amount < 0) AS violations,
       count(*) FILTER (WHERE amount < 0) = 0 AS passed FROM ledger_txns
UNION ALL
SELECT 'isFraud_binary', count(*) FILTER (WHERE isFraud IS NULL OR isFraud NOT IN (0, 1)),
       count(*) FILTER (WHERE isFraud IS NULL OR isFraud NOT IN (0, 1)) = 0 FROM ledger_txns
UNION ALL
SELECT 'isFlaggedFraud_binary', count(*) FILTER (WHERE isFlaggedFraud IS NULL OR isFlaggedFraud NOT IN (0, 1)),
       count(*) FILTER (WHERE isFlaggedFraud IS NULL OR isFlaggedFraud NOT IN (0, 1)) = 0 FROM ledger_txns"""

DOMAIN_VIOLATIONS_SQL = f"""
SELECT 'isFraud' AS column_name, {_LEDGER_SELECT_SQL} FROM ledger_txns WHERE isFraud IS NULL OR isFraud NOT IN (0, 1)
UNION ALL
SELECT 'isFlaggedFraud', {_LEDGER_SELECT_SQL} FROM ledger_txns WHERE isFlaggedFraud IS NULL OR isFlaggedFraud NOT IN (0, 1)
UNION ALL
SELECT 'type', {_LEDGER_SELECT_SQL} FROM ledger_txns WHERE type IS NULL OR type NOT IN ({_VALID_TYPES_SQL})"""

_BALANCE_FLAGS_SQL = """
SELECT *,
  NOT coalesce(CAST(round(newbalanceOrig * 100) AS BIGINT) = CAST(round(oldbalanceOrg * 100) AS BIGINT)
      + (CASE WHEN type = 'CASH_IN' THEN 1 ELSE -1 END) * CAST(round(amount * 100) AS BIGINT), false) AS orig_violation,
  CASE WHEN type IN ('PAYMENT', 'TRANSFER')
       THEN NOT coalesce(CAST(round(newbalanceDest * 100) AS BIGINT) = CAST(round(oldbalanceDest * 100) AS BIGINT)
            + CAST(round(amount * 100) AS BIGINT), false)
       ELSE false END AS dest_violation
FROM ledger_txns WHERE type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')"""

BALANCE_VIOLATIONS_SQL = f"""
SELECT {_LEDGER_SELECT_SQL}, orig_violation, dest_violation FROM ({_BALANCE_FLAGS_SQL})
WHERE orig_violation OR dest_violation"""

VIOLATION_DIGEST_SQL = f"""
SELECT type AS rule, count(*) AS violations, CAST(least(5, count(*)) AS INTEGER) AS shown,
       count(*) - least(5, count(*)) AS omitted
FROM ({BALANCE_VIOLATIONS_SQL}) GROUP BY type"""

LEDGER_CLEAN_SQL = f"""
SELECT DISTINCT step, {_LEDGER_TIME_SQL} AS timestamp, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig,
       nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
FROM ledger_txns WHERE {_NOT_MISSING_SQL}"""

_CARD_FLOATS = [f"V{i}" for i in range(1, 29)] + ["Amount"]
MISSING_PROFILE_SQL = " UNION ALL ".join(
    [f"""SELECT 'ledger_txns' AS table_name, '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NULL{f" OR CAST({c} AS VARCHAR) IN ('nan', '-nan')" if c in HISTOGRAM_COLUMNS[1:] else ""}) AS missing_count,
       100.0 * count(*) FILTER (WHERE {c} IS NULL{f" OR CAST({c} AS VARCHAR) IN ('nan', '-nan')" if c in HISTOGRAM_COLUMNS[1:] else ""}) / count(*) AS missing_percent
       FROM ledger_txns""" for c in LEDGER_COLUMNS]
    + [f"""SELECT 'card_txns', '{c}',
       count(*) FILTER (WHERE {c} IS NULL{f" OR CAST({c} AS VARCHAR) IN ('nan', '-nan')" if c in _CARD_FLOATS else ""}),
       100.0 * count(*) FILTER (WHERE {c} IS NULL{f" OR CAST({c} AS VARCHAR) IN ('nan', '-nan')" if c in _CARD_FLOATS else ""}) / count(*)
       FROM card_txns""" for c in ["Time", *_CARD_FLOATS, "Class"]])

LEDGER_ETL_RUN_SQL = f"""
WITH clean AS ({LEDGER_CLEAN_SQL}),
cal AS (SELECT *, CAST(timestamp AS DATE) AS date, isoyear(timestamp) AS year, week(timestamp) AS week,
               CASE WHEN hour(timestamp) BETWEEN 6 AND 17 THEN 'day' ELSE 'night' END AS time_of_day FROM clean)
SELECT 'clean_ledger' AS output, count(*) AS row_count FROM clean
UNION ALL SELECT 'daily_rollup', count(*) FROM (SELECT DISTINCT nameOrig, date FROM cal)
UNION ALL SELECT 'weekly_rollup', count(*) FROM (SELECT DISTINCT nameOrig, year, week FROM cal)
UNION ALL SELECT 'day_night_rollup', count(*) FROM (SELECT DISTINCT nameOrig, date, time_of_day FROM cal)"""

FRAUD_RATE_BY_TYPE_SQL = """
SELECT type, count(*) AS transactions, CAST(coalesce(sum(isFraud), 0) AS BIGINT) AS fraud_transactions,
       count(*) FILTER (WHERE isFlaggedFraud = 1) AS flagged_transactions,
       count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 1) AS flagged_fraud_transactions,
       coalesce(sum(isFraud), 0) / count(*) AS fraud_rate,
       CASE WHEN coalesce(sum(isFraud), 0) > 0
            THEN count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 1) / sum(isFraud) END AS flag_recall
FROM ledger_txns WHERE type IS NOT NULL GROUP BY type"""

BALANCE_VIOLATION_RATES_SQL = f"""
SELECT type AS rule, count(*) AS checked_rows, count(*) FILTER (WHERE orig_violation OR dest_violation) AS violating_rows,
       count(*) FILTER (WHERE orig_violation) AS orig_failures, count(*) FILTER (WHERE dest_violation) AS dest_failures,
       count(*) FILTER (WHERE orig_violation OR dest_violation) / count(*) AS violation_share
FROM ({_BALANCE_FLAGS_SQL}) GROUP BY type"""

# Spark type names of DuckDB's column types, as the declared schemas spell them.
_ACTUAL_TYPES_SQL = """
SELECT table_name, column_name, ordinal_position,
       CASE lower(data_type) WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int' ELSE lower(data_type) END AS actual_type
FROM information_schema.columns WHERE table_name IN ('ledger_txns', 'card_txns')"""
_DECLARED_VS_ACTUAL_SQL = f"""
SELECT e.dataset, e.column_name, e.data_type AS expected_type, a.actual_type
FROM (SELECT *, CASE dataset WHEN 'ledger' THEN 'ledger_txns' ELSE 'card_txns' END AS table_name FROM expected_schemas) e
LEFT JOIN ({_ACTUAL_TYPES_SQL}) a ON a.table_name = e.table_name AND a.column_name = e.column_name"""

VALIDATE_SCHEMA_SQL = f"""
SELECT dataset, count(*) FILTER (WHERE actual_type IS NULL OR actual_type <> expected_type) = 0 AS passed
FROM ({_DECLARED_VS_ACTUAL_SQL}) GROUP BY dataset"""
TYPE_MISMATCHES_SQL = f"""
SELECT dataset, column_name, expected_type, actual_type FROM ({_DECLARED_VS_ACTUAL_SQL})
WHERE actual_type IS NULL OR actual_type <> expected_type"""
VALIDATE_TABLE_SQL = f"""
WITH s AS (SELECT passed AS schema_passed FROM ({VALIDATE_SCHEMA_SQL}) WHERE dataset = 'ledger'),
v AS (SELECT bool_and(passed) AS values_passed FROM ({VALIDATE_VALUES_SQL}))
SELECT schema_passed, values_passed, schema_passed AND values_passed AS passed FROM s, v"""
QUALITY_SUMMARY_SQL = f"""
WITH c AS (
  SELECT 'Data Type Checks' AS "check", (SELECT count(*) FROM ({TYPE_MISMATCHES_SQL}) WHERE dataset = 'ledger') AS violations
  UNION ALL SELECT 'Value Range Checks', (SELECT count(*) FROM ({DOMAIN_VIOLATIONS_SQL}))
  UNION ALL SELECT 'Balance Consistency Checks', (SELECT count(*) FROM ({BALANCE_VIOLATIONS_SQL})))
SELECT "check", CASE WHEN violations = 0 THEN 'Passed' ELSE 'Failed' END AS status, CAST(violations AS BIGINT) AS violations FROM c"""

COLUMN_TYPES_SQL = f"""
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, actual_type AS data_type
FROM ({_ACTUAL_TYPES_SQL}) WHERE table_name = 'ledger_txns'"""
SCHEMA_DIFF_SQL = f"""
WITH a AS (SELECT t.*, c.is_nullable = 'YES' AS actual_nullable FROM ({_ACTUAL_TYPES_SQL}) t
           JOIN information_schema.columns c USING (table_name, column_name)),
e AS (SELECT *, CASE dataset WHEN 'ledger' THEN 'ledger_txns' ELSE 'card_txns' END AS table_name FROM expected_schemas),
j AS (SELECT coalesce(e.dataset, CASE a.table_name WHEN 'ledger_txns' THEN 'ledger' ELSE 'card' END) AS dataset,
             coalesce(e.column_name, a.column_name) AS column_name, e.position AS expected_position, e.data_type AS expected_type,
             e.nullable AS expected_nullable, a.ordinal_position AS actual_position, a.actual_type, a.actual_nullable
      FROM e FULL JOIN a ON a.table_name = e.table_name AND a.column_name = e.column_name)
SELECT dataset,
       bool_and(coalesce(expected_type IS NOT NULL AND actual_type IS NOT NULL AND expected_position = actual_position
                         AND expected_type = actual_type AND expected_nullable = actual_nullable, false)) AS strict_equal,
       coalesce(list(column_name ORDER BY expected_position) FILTER (WHERE actual_type IS NULL), []) AS missing_columns,
       coalesce(list(column_name ORDER BY actual_position) FILTER (WHERE expected_type IS NULL), []) AS extra_columns,
       coalesce(list(column_name ORDER BY expected_position) FILTER (WHERE actual_type IS NOT NULL AND expected_type IS NOT NULL
                                                                  AND actual_type <> expected_type), []) AS retyped_columns
FROM j GROUP BY dataset"""

_SCALED_SQL = " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM ledger_txns WHERE {c} > 0" for c in HISTOGRAM_COLUMNS)
HISTOGRAM_DENSITY_CURVE_SQL = f"""
WITH v AS ({_SCALED_SQL}),
scale AS (SELECT column_name, count(*) >= 3 AND skewness(x) > 1 AS logs FROM v GROUP BY column_name),
s AS (SELECT column_name, CASE WHEN logs THEN log10(x) ELSE x END AS x FROM v JOIN scale USING (column_name)),
g AS (SELECT column_name, count(*) AS n, min(x) AS a, max(x) AS b, stddev_samp(x) * pow(count(*), -0.2) AS h FROM s GROUP BY column_name HAVING count(*) > 1 AND stddev_samp(x) > 0),
w AS (SELECT column_name, x AS v, count(*) AS copies FROM s GROUP BY ALL),
grid AS (SELECT column_name, CAST(p AS INTEGER) AS point, a + (b - a) * p / 199 AS x, a, b, h FROM g, range(200) r(p))
SELECT column_name, point, any_value(grid.x) AS x, sum(copies * exp(-0.5 * pow((grid.x - v) / h, 2))) * any_value((b - a) / 30 / h) / sqrt(2 * pi()) AS curve_count
FROM grid JOIN w USING (column_name) GROUP BY column_name, point"""


def _figures_sql(section: str, column: str, item: str, metrics: list[str], sql: str, detail: tuple[str, ...] = ()) -> str:
    return " UNION ALL ".join(
        f"SELECT '{section}' AS section, {column} AS column_name, CAST({item} AS VARCHAR) AS item, '{m}' AS metric, "
        + (f"NULL AS value, {m} AS detail" if m in detail else f"CAST({m} AS DOUBLE) AS value, NULL AS detail") + f" FROM ({sql})" for m in metrics)


PROFILE_REPORT_FIXED_SQL = " UNION ALL ".join([
    _figures_sql("statistics", "column_name", "''", ["count", "mean", "std", "min", "p25", "p50", "p75", "max"], DESCRIBE_NUMERIC_SQL),
    _figures_sql("types", "column_name", "''", ["position", "data_type"], COLUMN_TYPES_SQL, ("data_type",)),
    _figures_sql("missing", "column_name", "''", ["missing_count", "missing_percent"], f"SELECT * FROM ({MISSING_PROFILE_SQL}) WHERE table_name = 'ledger_txns'"),
    _figures_sql("unique", "column_name", "''", ["distinct_count"], DISTINCT_PROFILE_SQL),
    _figures_sql("duplicates", "''", "''", ["duplicate_rows"], DUPLICATE_SURPLUS_SQL),
    _figures_sql("value_counts", "column_name", "value", ["count"], VALUE_COUNTS_SQL),
    _figures_sql("histogram", "column_name", "bin", ["log_scale", "lower", "upper", "count"], ADAPTIVE_HISTOGRAM_SQL),
    _figures_sql("correlation", "column_a", "column_b", ["r"], CORRELATION_MATRIX_SQL),
    _figures_sql("outliers", "'amount'", "''", ["num_outliers", "mean", "median", "std", "percentile_90"], PERCENTILE_OUTLIERS_SQL),
    _figures_sql("top_categories", "column_name", "value", ["count", "rank"], TOP_CATEGORIES_SQL),
])
