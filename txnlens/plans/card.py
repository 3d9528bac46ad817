"""Jobs over the anonymised card table (``card_txns``) and its CSV drops.

Each job takes a SparkSession and the folder holding the tables and returns a lazy DataFrame.
NaN counts as missing everywhere here: inputs pass through ``nan_to_null`` first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.keys import row_fingerprint as fingerprint
from txnlens.functions.numeric import log10_or_null, log1p_or_null, two_decimal_text
from txnlens.functions.time import elapsed_day_of_week, elapsed_hour_of_day
from txnlens.operators import card_windows, cleaning, ordering, profiling, quality
from txnlens.session import cut_lineage, scratch_path
from txnlens.sources import csv as csv_source
from txnlens.sources import sinks
from txnlens.sources.tables import CARD_COLUMNS, CARD_FEATURES, CARD_SCHEMA, nan_to_null, read_table

FILLED_COLUMNS = [*CARD_FEATURES, "Amount"]


def cards(spark: SparkSession, folder: str) -> DataFrame:
    """The card table with NaN read as NULL."""
    return nan_to_null(read_table(spark, folder, "card_txns"))


def card_declared(spark: SparkSession, folder: str) -> DataFrame:
    return quality.declared(read_table(spark, folder, "expected_schemas"), "card")


# ---------------------------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------------------------

def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(cards(spark, folder))


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.impute_mean(cards(spark, folder), FILLED_COLUMNS)


def fill_constant(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_constant(read_table(spark, folder, "card_txns"), {c: 0.0 for c in FILLED_COLUMNS})


def clean_cards(df: DataFrame) -> DataFrame:
    """Keep one of each set of identical rows, then fill V1..V28 and Amount with the deduplicated means.

    Rows that become equal through filling are not merged again; Time and Class stay integers.
    """
    deduped = cut_lineage(cleaning.drop_duplicate_rows(nan_to_null(df)))
    return cleaning.impute_mean(deduped, FILLED_COLUMNS).select(*df.columns)


def run_card_clean(df: DataFrame, out_path: str) -> DataFrame:
    """Clean ``df``, write it as a folder of CSV parts with header (replacing ``out_path``) and return it."""
    clean = cut_lineage(clean_cards(df))
    sinks.write_csv(clean, out_path)
    return clean


def card_clean(spark: SparkSession, folder: str) -> DataFrame:
    return run_card_clean(cards(spark, folder), scratch_path(spark, "prepared"))


def run_card_features(clean: DataFrame, out_path: str | None = None) -> DataFrame:
    """Add the 22 card features; when ``out_path`` is given also write them as CSV with a header."""
    featured = card_windows.add_card_features(clean)
    if out_path is None:
        return featured
    featured = cut_lineage(featured)
    sinks.write_csv(featured, out_path)
    return featured


def card_features(spark: SparkSession, folder: str) -> DataFrame:
    clean = run_card_clean(cards(spark, folder), scratch_path(spark, "prepared"))
    return run_card_features(clean, scratch_path(spark, "transformed"))


# ---------------------------------------------------------------------------------------------
# Repeats, fingerprints and samples
# ---------------------------------------------------------------------------------------------

def duplicate_members(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` members of sets of identical rows, every copy counted, with rank 1..n.

    Sets are found with one grouped count; only the first n distinct repeated rows (a top-k) are
    expanded back into their copies.
    """
    repeated = profiling.duplicate_counts(df).where(F.col("_copies") > 1)
    order = [F.col(f"`{c}`").asc_nulls_first() for c in df.columns]
    head = repeated.orderBy(*order).limit(n)
    copies = head.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(F.col("_copies"), F.lit(n))))).drop("_copies", "_copy")
    return ordering.first_rows(copies, list(df.columns), n)


def duplicate_group_rows(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_members(cards(spark, folder), 10)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.table_shape(read_table(spark, folder, "card_txns"))


def moment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.moment_summary(cards(spark, folder), FILLED_COLUMNS)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_groups(cards(spark, folder))


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    df = cards(spark, folder)
    return df.withColumn("row_fingerprint", fingerprint(df, CARD_COLUMNS))


def format_moments(summary: DataFrame) -> DataFrame:
    """A moment summary as (stats_name, column_name, value_text) with two-decimal text."""
    cols = [c for c in summary.columns if c != "stats_name"]
    long = summary.select("stats_name", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols
    ])).alias("_p")).select("stats_name", "_p.column_name", "_p.v")
    return long.select("stats_name", "column_name", two_decimal_text(F.col("v")).alias("value_text"))


def format_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return format_moments(profiling.moment_summary(cards(spark, folder), FILLED_COLUMNS))


# ---------------------------------------------------------------------------------------------
# Scalar features
# ---------------------------------------------------------------------------------------------

def elapsed_clock(spark: SparkSession, folder: str) -> DataFrame:
    times = cards(spark, folder).select("Time").where(F.col("Time").isNotNull()).distinct()
    return times.select("Time", elapsed_hour_of_day(F.col("Time")).alias("HourOfDay"),
                        elapsed_day_of_week(F.col("Time")).alias("DayOfWeek"))


def log_transform(spark: SparkSession, folder: str) -> DataFrame:
    amounts = cards(spark, folder).select("Amount").where(F.col("Amount").isNotNull()).distinct()
    return amounts.select("Amount", log1p_or_null(F.col("Amount")).alias("LogAmount"),
                          log10_or_null(F.col("Amount")).alias("Log10Amount"))


# ---------------------------------------------------------------------------------------------
# Ordered features per label group
# ---------------------------------------------------------------------------------------------

def gap_until_next(spark: SparkSession, folder: str) -> DataFrame:
    return card_windows.add_gap_until_next(cards(spark, folder))


def rolling_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return card_windows.add_rolling_zscore(cards(spark, folder))


def rolling_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return card_windows.add_rolling_deviation(cards(spark, folder))


def rolling_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return card_windows.add_rolling_ratio(cards(spark, folder))


def rolling_skewness(spark: SparkSession, folder: str) -> DataFrame:
    return card_windows.add_rolling_skewness(cards(spark, folder))


def rolling_kurtosis(spark: SparkSession, folder: str) -> DataFrame:
    return card_windows.add_rolling_kurtosis(cards(spark, folder))


def partition_totals(spark: SparkSession, folder: str) -> DataFrame:
    return card_windows.add_partition_totals(cards(spark, folder))


def large_transaction_flag(spark: SparkSession, folder: str) -> DataFrame:
    return card_windows.add_large_transaction_flag(cards(spark, folder))


# ---------------------------------------------------------------------------------------------
# Stage audits and sinks
# ---------------------------------------------------------------------------------------------

def build_stage_report(df: DataFrame, expected: DataFrame, samples: int = 10) -> DataFrame:
    """Audit of one pipeline stage as a long report (section, item, metric, value).

    Shape, missing values, moment summary of the numeric columns other than Time and Class,
    schema difference against the declaration, repeated-row sets and sample repeated rows. ``df`` is
    read several times: pass a stored table.
    """
    d = nan_to_null(df)
    r = sinks.to_report
    numeric = profiling.numeric_columns(d, ["Time", "Class"])
    moments = profiling.moment_summary(d, numeric)
    diff = quality.schema_diff(df, expected).select(
        "strict_equal",
        *[F.array_join(F.col(c), ",").alias(c) for c in ("missing_columns", "extra_columns", "retyped_columns")])
    dup_rows = duplicate_members(d, samples)
    return (
        r(profiling.table_shape(d), "shape", [], ["row_count", "column_count"])
        .unionByName(r(profiling.missing_profile(d, "stage"), "missing_values", ["column_name"], ["missing_count", "missing_percent"]))
        .unionByName(r(format_moments(moments), "summary_statistics", ["stats_name", "column_name"], ["value_text"]))
        .unionByName(r(diff, "schema_validation", [], ["strict_equal", "missing_columns", "extra_columns", "retyped_columns"]))
        .unionByName(r(profiling.duplicate_groups(d), "duplicates", [], ["duplicate_groups", "surplus_rows"]))
        .unionByName(r(dup_rows, "duplicate_samples", ["rank"], list(df.columns)))
    )


def stage_figures(df: DataFrame, expected: DataFrame) -> DataFrame:
    """The same audit with one figure a row: section, column_name, metric, value."""
    d = nan_to_null(df)
    column = F.col("column_name")
    moments = profiling.moment_summary(d, profiling.numeric_columns(d, ["Time", "Class"]))
    named = [c for c in moments.columns if c != "stats_name"]
    summary = moments.select(F.lit("summary").alias("section"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("stats_name").alias("metric"), F.col(c).cast("double").alias("value")) for c in named
    ])))
    wide = [
        sinks.to_figures(profiling.table_shape(d), "shape", "", "", ["row_count", "column_count"]),
        sinks.to_figures(profiling.missing_profile(d, "stage"), "missing", column, "", ["missing_count", "missing_percent"]),
        sinks.to_figures(profiling.duplicate_groups(d), "duplicates", "", "", ["duplicate_groups", "surplus_rows"]),
    ]
    schema = quality.schema_figures(df, expected).select(F.lit("schema"), "column_name", "metric", "value")
    return reduce(DataFrame.union, [part.select(*summary.columns) for part in wide] + [summary, schema])


def stage_report_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the raw, prepared and transformed card table, one figure a row.

    Each stage's figures, with up to ten of its repeated rows, are appended to ``stage-reports-*``.
    """
    expected, reports = card_declared(spark, folder), scratch_path(spark, "stage-reports")
    raw = cut_lineage(cards(spark, folder))
    clean = run_card_clean(raw, scratch_path(spark, "prepared"))
    stages = {"raw": raw, "prepared": clean, "transformed": run_card_features(clean, scratch_path(spark, "transformed"))}
    audits = []
    for stage, df in stages.items():
        figures = cut_lineage(stage_figures(df, expected), "audit")
        samples = sinks.to_report(duplicate_members(df), "duplicate_samples", ["rank"], df.columns)
        report = figures.select("section", F.col("column_name").alias("item"), "metric", F.col("value").cast("string").alias("value"))
        sinks.append_report(report.union(samples), reports, stage)
        audits.append(figures.select(F.lit(stage).alias("stage"), *figures.columns))
    return reduce(DataFrame.union, audits)


def card_drop_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the well-formed lines of the card drops, and return the malformed ones with what is wrong with them.

    Loaded rows are written as ``loaded-cards-*``, the others as ``quarantine-*`` and the lines of each file as
    ``drop-counts-*``. Fails if a data line is in neither table.
    """
    lines = csv_source.data_lines(read_table(spark, folder, "card_feed_lines"))
    judged = cut_lineage(csv_source.judge_lines(lines, CARD_SCHEMA), "judged")
    loaded, quarantine, counts = (scratch_path(spark, name) for name in ("loaded-cards", "quarantine", "drop-counts"))
    judged.where("NOT malformed").select("row.*").write.parquet(loaded)
    judged.where("malformed").select("file_name", "line_no", "line", "field_count", "bad_columns").write.parquet(quarantine)
    kept_out = spark.read.parquet(quarantine)
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines")).join(
        judged.groupBy("file_name").agg(F.count_if(~F.col("malformed")).alias("loaded")), "file_name", "left"
    ).join(kept_out.groupBy("file_name").agg(F.count(F.lit(1)).alias("quarantined")), "file_name", "left").na.fill(0)
    per_file.write.parquet(counts)
    wrong = spark.read.parquet(counts).agg(F.count_if(F.col("data_lines") != F.col("loaded") + F.col("quarantined")), F.sum("loaded")).first()
    if wrong[0] or (wrong[1] or 0) != spark.read.parquet(loaded).count():
        raise RuntimeError(f"lines were lost while loading card drops; see {counts}")
    return kept_out


def stage_report(spark: SparkSession, folder: str) -> DataFrame:
    return build_stage_report(read_table(spark, folder, "card_txns"), card_declared(spark, folder))


def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Append the raw-stage audit of the card table to a report store and read the store back."""
    path = scratch_path(spark, "reports")
    report = build_stage_report(read_table(spark, folder, "card_txns"), card_declared(spark, folder))
    sinks.append_report(report, path, "raw")
    return spark.read.parquet(path)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the card table as CSV parts with headers and read it back with the card schema."""
    path = scratch_path(spark, "cards_csv")
    sinks.write_csv(read_table(spark, folder, "card_txns"), path)
    return nan_to_null(sinks.read_csv(spark, path, CARD_SCHEMA))


def run_card_job(spark: SparkSession, drop_dir: str, expected: DataFrame, out_dir: str) -> DataFrame:
    """Read the drops with the declared layout, audit, clean, audit, add features, audit.

    Writes reports for the stages raw, prepared and transformed to ``out_dir/reports``, the
    prepared table to ``out_dir/prepared`` and the feature table to ``out_dir/transformed``
    (CSV folders with headers). Returns the feature table.
    """
    raw = cut_lineage(csv_source.read_csv_typed(spark, drop_dir, CARD_SCHEMA))
    reports = f"{out_dir}/reports"
    sinks.append_report(build_stage_report(raw, expected), reports, "raw")
    clean = run_card_clean(raw, f"{out_dir}/prepared")
    sinks.append_report(build_stage_report(clean, expected), reports, "prepared")
    featured = run_card_features(clean, f"{out_dir}/transformed")
    sinks.append_report(build_stage_report(featured, expected), reports, "transformed")
    return featured


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names)
# ---------------------------------------------------------------------------------------------

_ALL_SQL = ", ".join(CARD_COLUMNS)
_NAN_FREE_SQL = "SELECT Time, " + ", ".join(
    f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END AS {c}" for c in FILLED_COLUMNS) + ", Class FROM card_txns"
_WINDOW_SQL = "PARTITION BY Class ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in ["Time", *FILLED_COLUMNS])


def _frame(n: int) -> str:
    return f"({_WINDOW_SQL} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _zero_nan(expr: str) -> str:
    return f"(CASE WHEN ({expr}) IS NULL OR isnan({expr}) THEN 0.0 ELSE ({expr}) END)"


def _zscore_sql(n: int) -> str:
    f = _frame(n)
    return (f"CASE WHEN Amount IS NULL OR count(Amount) OVER {f} < 2 OR stddev_samp(Amount) OVER {f} = 0 "
            f"THEN 0.0 ELSE (Amount - avg(Amount) OVER {f}) / stddev_samp(Amount) OVER {f} END")


def _diff_sql(n: int) -> str:
    return f"CASE WHEN Amount IS NULL THEN 0.0 ELSE Amount - avg(Amount) OVER {_frame(n)} END"


def _ratio_sql(n: int) -> str:
    f = _frame(n)
    return (f"CASE WHEN Amount IS NULL OR coalesce(avg(Amount) OVER {f}, 0) = 0 THEN 0.0 "
            f"ELSE Amount / avg(Amount) OVER {f} END")


# Population skewness of a 3-value frame is DuckDB's bias-adjusted skewness divided by sqrt(6).
_SKEW3_SQL = (f"CASE WHEN count(Amount) OVER {_frame(3)} = 3 THEN "
              + _zero_nan(f"skewness(Amount) OVER {_frame(3)} / sqrt(6)") + " ELSE 0.0 END")
_KURT3_SQL = _zero_nan(f"kurtosis_pop(Amount) OVER {_frame(3)}")
_PRECEDING7 = f"({_WINDOW_SQL} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
_LARGE_SQL = (f"CAST(CASE WHEN Amount IS NOT NULL AND count(Amount) OVER {_PRECEDING7} >= 2 AND Amount > "
              f"avg(Amount) OVER {_PRECEDING7} + 3 * stddev_samp(Amount) OVER {_PRECEDING7} THEN 1 ELSE 0 END AS INTEGER)")
_GROUP = "(PARTITION BY Class)"

GAP_UNTIL_NEXT_SQL = f"""
SELECT {_ALL_SQL}, CAST(coalesce(lead(Time) OVER ({_WINDOW_SQL}) - Time, 0) AS INTEGER) AS TimeToNextTransaction
FROM ({_NAN_FREE_SQL})"""
ROLLING_ZSCORE_SQL = f"SELECT {_ALL_SQL}, {_zscore_sql(3)} AS Amount_zscore_3, {_zscore_sql(7)} AS Amount_zscore_7 FROM ({_NAN_FREE_SQL})"
ROLLING_DEVIATION_SQL = f"SELECT {_ALL_SQL}, {_diff_sql(3)} AS Amount_diff_mean_3, {_diff_sql(7)} AS Amount_diff_mean_7 FROM ({_NAN_FREE_SQL})"
ROLLING_RATIO_SQL = f"SELECT {_ALL_SQL}, {_ratio_sql(3)} AS Amount_ratio_mean_3, {_ratio_sql(7)} AS Amount_ratio_mean_7 FROM ({_NAN_FREE_SQL})"
ROLLING_SKEWNESS_SQL = f"SELECT {_ALL_SQL}, {_SKEW3_SQL} AS Amount_skewness FROM ({_NAN_FREE_SQL})"
ROLLING_KURTOSIS_SQL = f"SELECT {_ALL_SQL}, {_KURT3_SQL} AS Amount_kurtosis FROM ({_NAN_FREE_SQL})"
PARTITION_TOTALS_SQL = f"""
SELECT {_ALL_SQL}, count(Time) OVER {_GROUP} AS Total_Transactions, sum(Amount) OVER {_GROUP} AS Total_Amount,
       max(Amount) OVER {_GROUP} AS Max_Transaction_Amount, min(Amount) OVER {_GROUP} AS Min_Transaction_Amount
FROM ({_NAN_FREE_SQL})"""
LARGE_TRANSACTION_FLAG_SQL = f"SELECT {_ALL_SQL}, {_LARGE_SQL} AS IsLargeTransaction FROM ({_NAN_FREE_SQL})"

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {_ALL_SQL} FROM ({_NAN_FREE_SQL})"
IMPUTE_MEAN_SQL = "SELECT Time, " + ", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in FILLED_COLUMNS) + \
    f", Class FROM ({_NAN_FREE_SQL})"
FILL_CONSTANT_SQL = "SELECT Time, " + ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in FILLED_COLUMNS) + \
    f", Class FROM ({_NAN_FREE_SQL})"
_ORDER_ALL_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in CARD_COLUMNS)
DUPLICATE_GROUP_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER_ALL_SQL}) AS INTEGER) AS rank, {_ALL_SQL} FROM (
  SELECT {_ALL_SQL} FROM (SELECT *, count(*) OVER (PARTITION BY {_ALL_SQL}) AS n FROM ({_NAN_FREE_SQL}))
  WHERE n > 1 ORDER BY {_ORDER_ALL_SQL} LIMIT 10)"""
TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, CAST(31 AS INTEGER) AS column_count FROM card_txns"
DUPLICATE_GROUPS_SQL = f"""
SELECT count(*) FILTER (WHERE n > 1) AS duplicate_groups, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n FROM ({_NAN_FREE_SQL}) GROUP BY ALL_COLUMNS)""".replace("ALL_COLUMNS", _ALL_SQL)
_POP_SKEW = "skewness({c}) * (count({c}) - 2) / sqrt(count({c}) * (count({c}) - 1))"
_MOMENTS = {
    "mean": "avg({c})", "stddev": "stddev_samp({c})", "min": "min({c})", "max": "max({c})",
    "skewness": f"CASE WHEN count({{c}}) >= 3 AND NOT isnan({_POP_SKEW}) THEN {_POP_SKEW} END",
    "kurtosis": "CASE WHEN NOT isnan(kurtosis_pop({c})) THEN kurtosis_pop({c}) END",
}
MOMENT_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS stats_name, " + ", ".join(f"{e.format(c=c)} AS {c}" for c in FILLED_COLUMNS) + f" FROM ({_NAN_FREE_SQL})"
    for s, e in _MOMENTS.items())
ELAPSED_CLOCK_SQL = f"""
SELECT DISTINCT Time, CAST(CAST(floor(Time / 3600.0) AS BIGINT) % 24 AS INTEGER) AS HourOfDay,
       CAST(1 + (CAST(floor(Time / 86400.0) AS BIGINT) + 4) % 7 AS INTEGER) AS DayOfWeek
FROM card_txns WHERE Time IS NOT NULL"""
LOG_TRANSFORM_SQL = f"""
SELECT DISTINCT Amount, CASE WHEN Amount > -1 THEN ln(1 + Amount) END AS LogAmount,
       CASE WHEN Amount > 0 THEN log10(Amount) END AS Log10Amount
FROM ({_NAN_FREE_SQL}) WHERE Amount IS NOT NULL"""
CSV_SINK_SQL = f"SELECT {_ALL_SQL} FROM ({_NAN_FREE_SQL})"
CARD_CLEAN_SQL = "SELECT Time, " + ", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in FILLED_COLUMNS) + \
    f", Class FROM ({DROP_DUPLICATE_ROWS_SQL})"
_FEATURES_SQL = ", ".join([
    "CAST(CAST(floor(Time / 3600.0) AS BIGINT) % 24 AS INTEGER) AS HourOfDay",
    "CAST(1 + (CAST(floor(Time / 86400.0) AS BIGINT) + 4) % 7 AS INTEGER) AS DayOfWeek",
    f"CAST(coalesce(Time - lag(Time) OVER ({_WINDOW_SQL}), 0) AS INTEGER) AS TimeSincePrevTransaction",
    f"CAST(coalesce(lead(Time) OVER ({_WINDOW_SQL}) - Time, 0) AS INTEGER) AS TimeToNextTransaction",
    f"coalesce(avg(Amount) OVER {_frame(3)}, 0) AS Amount_mean_3",
    f"coalesce(stddev_samp(Amount) OVER {_frame(3)}, 0) AS Amount_std_3",
    f"coalesce(avg(Amount) OVER {_frame(7)}, 0) AS Amount_mean_7",
    f"coalesce(stddev_samp(Amount) OVER {_frame(7)}, 0) AS Amount_std_7",
    "coalesce(CASE WHEN Amount > -1 THEN ln(1 + Amount) END, 0) AS LogAmount",
    f"{_zscore_sql(3)} AS Amount_zscore_3", f"{_diff_sql(3)} AS Amount_diff_mean_3", f"{_ratio_sql(3)} AS Amount_ratio_mean_3",
    f"{_zscore_sql(7)} AS Amount_zscore_7", f"{_diff_sql(7)} AS Amount_diff_mean_7", f"{_ratio_sql(7)} AS Amount_ratio_mean_7",
    f"{_SKEW3_SQL} AS Amount_skewness", f"{_KURT3_SQL} AS Amount_kurtosis",
    f"count(Time) OVER {_GROUP} AS Total_Transactions", f"coalesce(sum(Amount) OVER {_GROUP}, 0) AS Total_Amount",
    f"coalesce(max(Amount) OVER {_GROUP}, 0) AS Max_Transaction_Amount",
    f"coalesce(min(Amount) OVER {_GROUP}, 0) AS Min_Transaction_Amount",
    f"{_LARGE_SQL} AS IsLargeTransaction",
])
CARD_FEATURES_SQL = f"SELECT {_ALL_SQL}, {_FEATURES_SQL} FROM ({CARD_CLEAN_SQL})"


def _stage_sql(stage: str, columns: list[str], missing: str) -> str:
    """The audit of one stage, whose figures come from one row of aggregates."""
    figures = [("shape", "", "row_count", "count(*)"), ("shape", "", "column_count", str(len(columns)))]
    for c in columns:
        figures += [("missing", c, "missing_count", f"count(*) - count({c})"), ("missing", c, "missing_percent", f"100.0 * (count(*) - count({c})) / count(*)")]
        if c not in ("Time", "Class"):
            figures += [("summary", c, name, expr.format(c=f"CAST({c} AS DOUBLE)")) for name, expr in _MOMENTS.items()]
    figures.append(("schema", "", "matches", "0" if missing else "1"))
    figures += [("schema", c, missing, "1") for c in columns if missing and c not in CARD_COLUMNS]
    listed = ", ".join(f"{{'section': '{s}', 'column_name': '{c}', 'metric': '{m}', 'value': CAST({e} AS DOUBLE)}}" for s, c, m, e in figures)
    named = ", ".join(columns)
    repeats = f"SELECT count(*) AS n FROM {stage} GROUP BY {named} HAVING count(*) > 1"
    return (f"SELECT '{stage}' AS stage, unnest(f, recursive := true) FROM (SELECT unnest([{listed}]) AS f FROM {stage})"
            f" UNION ALL SELECT '{stage}', 'duplicates', '', 'duplicate_groups', count(*) FROM ({repeats})"
            f" UNION ALL SELECT '{stage}', 'duplicates', '', 'surplus_rows', coalesce(sum(n - 1), 0) FROM ({repeats})")


STAGE_REPORT_FIXED_SQL = f"""
WITH raw AS MATERIALIZED ({_NAN_FREE_SQL}), prepared AS MATERIALIZED ({CARD_CLEAN_SQL}), transformed AS MATERIALIZED ({CARD_FEATURES_SQL})
{_stage_sql('raw', CARD_COLUMNS, '')} UNION ALL {_stage_sql('prepared', CARD_COLUMNS, '')}
UNION ALL {_stage_sql('transformed', [*CARD_COLUMNS, *card_windows.FEATURE_COLUMNS], 'extra')}"""
