"""Each job against its DuckDB reference SQL over the sf0.01 tables."""

import pytest

from tests.compare import assert_same, duckdb_views
from txnlens.plans import card, flows, ledger, risk, temporal

CASES = {
    "stage_report_fixed": (card.stage_report_fixed, card.STAGE_REPORT_FIXED_SQL),
    "profile_report_fixed": (ledger.profile_report_fixed, ledger.PROFILE_REPORT_FIXED_SQL),
    "histogram_density_curve": (ledger.histogram_density_curve, ledger.HISTOGRAM_DENSITY_CURVE_SQL),
    "account_statement": (flows.account_statement, flows.ACCOUNT_STATEMENT_SQL),
    "transfer_cash_out": (flows.transfer_cash_out, flows.TRANSFER_CASH_OUT_SQL),
    "fraud_money_trail": (flows.fraud_money_trail, flows.FRAUD_MONEY_TRAIL_SQL),
    "linked_account_groups": (flows.linked_account_groups, flows.LINKED_ACCOUNT_GROUPS_SQL),
    "merchant_activity": (flows.merchant_activity, flows.MERCHANT_ACTIVITY_SQL),
    "account_risk_score": (flows.account_risk_score, flows.ACCOUNT_RISK_SCORE_SQL),
    "card_history_repair": (risk.card_history_repair, risk.CARD_HISTORY_REPAIR_SQL),
    "card_sprees": (risk.card_sprees, risk.CARD_SPREES_SQL),
    "fraud_segments": (risk.fraud_segments, risk.FRAUD_SEGMENTS_SQL),
    "feature_fraud_bands": (risk.feature_fraud_bands, risk.FEATURE_FRAUD_BANDS_SQL),
    "txn_drift_report": (risk.txn_drift_report, risk.TXN_DRIFT_REPORT_SQL),
    "move_column": (ledger.move_column, ledger.MOVE_COLUMN_SQL),
    "select_by_type": (ledger.select_by_type, ledger.SELECT_BY_TYPE_SQL),
    "filter_rows": (ledger.filter_rows, ledger.FILTER_ROWS_SQL),
    "drop_null_rows": (ledger.drop_null_rows, ledger.DROP_NULL_ROWS_SQL),
    "account_daily": (ledger.account_daily, ledger.ACCOUNT_DAILY_SQL),
    "account_weekly": (ledger.account_weekly, ledger.ACCOUNT_WEEKLY_SQL),
    "account_hourly": (ledger.account_hourly, ledger.ACCOUNT_HOURLY_SQL),
    "account_day_night": (ledger.account_day_night, ledger.ACCOUNT_DAY_NIGHT_SQL),
    "account_by_type_hourly": (ledger.account_by_type_hourly, ledger.ACCOUNT_BY_TYPE_HOURLY_SQL),
    "account_by_type": (ledger.account_by_type, ledger.ACCOUNT_BY_TYPE_SQL),
    "offset_to_timestamp": (ledger.offset_to_timestamp, ledger.OFFSET_TO_TIMESTAMP_SQL),
    "day_night": (ledger.day_night_hours, ledger.DAY_NIGHT_SQL),
    "describe_numeric": (ledger.describe_numeric, ledger.DESCRIBE_NUMERIC_SQL),
    "distinct_profile": (ledger.distinct_profile, ledger.DISTINCT_PROFILE_SQL),
    "duplicate_surplus": (ledger.duplicate_surplus, ledger.DUPLICATE_SURPLUS_SQL),
    "value_counts": (ledger.value_counts, ledger.VALUE_COUNTS_SQL),
    "correlation_matrix": (ledger.correlation_matrix, ledger.CORRELATION_MATRIX_SQL),
    "percentile_outliers": (ledger.percentile_outliers, ledger.PERCENTILE_OUTLIERS_SQL),
    "adaptive_histogram": (ledger.adaptive_histogram, ledger.ADAPTIVE_HISTOGRAM_SQL),
    "sample_rows": (ledger.sample_rows, ledger.SAMPLE_ROWS_SQL),
    "top_categories": (ledger.top_categories, ledger.TOP_CATEGORIES_SQL),
    "csv_sink_single": (ledger.csv_sink_single, ledger.CSV_SINK_SINGLE_SQL),
    "validate_values": (ledger.validate_values, ledger.VALIDATE_VALUES_SQL),
    "domain_violations": (ledger.domain_violations, ledger.DOMAIN_VIOLATIONS_SQL),
    "balance_violations": (ledger.balance_violations, ledger.BALANCE_VIOLATIONS_SQL),
    "violation_digest": (ledger.violation_digest, ledger.VIOLATION_DIGEST_SQL),
    "ledger_clean": (ledger.ledger_clean, ledger.LEDGER_CLEAN_SQL),
    "missing_profile": (ledger.missing_profile, ledger.MISSING_PROFILE_SQL),
    "ledger_etl_run": (ledger.ledger_etl_run, ledger.LEDGER_ETL_RUN_SQL),
    "gap_until_next": (card.gap_until_next, card.GAP_UNTIL_NEXT_SQL),
    "rolling_zscore": (card.rolling_zscore, card.ROLLING_ZSCORE_SQL),
    "rolling_deviation": (card.rolling_deviation, card.ROLLING_DEVIATION_SQL),
    "rolling_ratio": (card.rolling_ratio, card.ROLLING_RATIO_SQL),
    "rolling_skewness": (card.rolling_skewness, card.ROLLING_SKEWNESS_SQL),
    "rolling_kurtosis": (card.rolling_kurtosis, card.ROLLING_KURTOSIS_SQL),
    "partition_totals": (card.partition_totals, card.PARTITION_TOTALS_SQL),
    "large_transaction_flag": (card.large_transaction_flag, card.LARGE_TRANSACTION_FLAG_SQL),
    "drop_duplicate_rows": (card.drop_duplicate_rows, card.DROP_DUPLICATE_ROWS_SQL),
    "impute_mean": (card.impute_mean, card.IMPUTE_MEAN_SQL),
    "fill_constant": (card.fill_constant, card.FILL_CONSTANT_SQL),
    "duplicate_group_rows": (card.duplicate_group_rows, card.DUPLICATE_GROUP_ROWS_SQL),
    "table_shape": (card.table_shape, card.TABLE_SHAPE_SQL),
    "duplicate_groups": (card.duplicate_groups, card.DUPLICATE_GROUPS_SQL),
    "moment_summary": (card.moment_summary, card.MOMENT_SUMMARY_SQL),
    "elapsed_clock": (card.elapsed_clock, card.ELAPSED_CLOCK_SQL),
    "log_transform": (card.log_transform, card.LOG_TRANSFORM_SQL),
    "csv_sink": (card.csv_sink, card.CSV_SINK_SQL),
    "card_clean": (card.card_clean, card.CARD_CLEAN_SQL),
    "card_features": (card.card_features, card.CARD_FEATURES_SQL),
    "select_columns": (temporal.select_columns, temporal.SELECT_COLUMNS_SQL),
    "entity_key": (temporal.entity_key, temporal.ENTITY_KEY_SQL),
    "entity_count": (temporal.entity_count, temporal.ENTITY_COUNT_SQL),
    "calendar_parts": (temporal.calendar_parts, temporal.CALENDAR_PARTS_SQL),
    "fraud_rate_by_hour": (temporal.fraud_rate_by_hour, temporal.FRAUD_RATE_BY_HOUR_SQL),
    "fraud_rate_by_weekday": (temporal.fraud_rate_by_weekday, temporal.FRAUD_RATE_BY_WEEKDAY_SQL),
    "median_by_label": (temporal.median_by_label, temporal.MEDIAN_BY_LABEL_SQL),
    "gap_since_previous": (temporal.gap_since_previous, temporal.GAP_SINCE_PREVIOUS_SQL),
    "rolling_gap_stats": (temporal.rolling_gap_stats, temporal.ROLLING_GAP_STATS_SQL),
    "rolling_median_amount": (temporal.rolling_median_amount, temporal.ROLLING_MEDIAN_AMOUNT_SQL),
    "card_recent_activity": (temporal.card_recent_activity, temporal.CARD_RECENT_ACTIVITY_SQL),
    "rolling_gap_percentiles": (temporal.rolling_gap_percentiles, temporal.ROLLING_GAP_PERCENTILES_SQL),
    "rolling_amount_percentiles": (temporal.rolling_amount_percentiles, temporal.ROLLING_AMOUNT_PERCENTILES_SQL),
    "rolling_mean": (temporal.rolling_mean, temporal.ROLLING_MEAN_SQL),
    "rolling_std": (temporal.rolling_std, temporal.ROLLING_STD_SQL),
    "rolling_ratio_smoothed": (temporal.rolling_ratio_smoothed, temporal.ROLLING_RATIO_SMOOTHED_SQL),
    "rolling_skewness_full": (temporal.rolling_skewness_full, temporal.ROLLING_SKEWNESS_FULL_SQL),
    "rolling_kurtosis_full": (temporal.rolling_kurtosis_full, temporal.ROLLING_KURTOSIS_FULL_SQL),
    "days_since_first": (temporal.days_since_first, temporal.DAYS_SINCE_FIRST_SQL),
    "days_until_last": (temporal.days_until_last, temporal.DAYS_UNTIL_LAST_SQL),
    "daily_activity": (temporal.daily_activity, temporal.DAILY_ACTIVITY_SQL),
    "weekly_activity": (temporal.weekly_activity, temporal.WEEKLY_ACTIVITY_SQL),
    "entity_zscore": (temporal.entity_zscore, temporal.ENTITY_ZSCORE_SQL),
    "zscore_anomalies": (temporal.zscore_anomalies, temporal.ZSCORE_ANOMALIES_SQL),
    "anomaly_fraud_rates": (temporal.anomaly_fraud_rates, temporal.ANOMALY_FRAUD_RATES_SQL),
    "sort_rows": (temporal.sort_rows, temporal.SORT_ROWS_SQL),
    "histogram_by_label": (temporal.histogram_by_label, temporal.HISTOGRAM_BY_LABEL_SQL),
    "impute_median": (temporal.impute_median, temporal.IMPUTE_MEDIAN_SQL),
    "impute_mode": (temporal.impute_mode, temporal.IMPUTE_MODE_SQL),
    "cast_columns": (temporal.cast_columns, temporal.CAST_COLUMNS_SQL),
    "left_enrich": (temporal.left_enrich, temporal.LEFT_ENRICH_SQL),
    "entity_features": (temporal.entity_features, temporal.ENTITY_FEATURES_SQL),
    "validate_schema": (ledger.validate_schema, ledger.VALIDATE_SCHEMA_SQL),
    "column_types": (ledger.column_types, ledger.COLUMN_TYPES_SQL),
    "schema_diff": (ledger.schema_diff, ledger.SCHEMA_DIFF_SQL),
    "type_mismatches": (ledger.type_mismatches, ledger.TYPE_MISMATCHES_SQL),
    "validate_table": (ledger.validate_table, ledger.VALIDATE_TABLE_SQL),
    "quality_summary": (ledger.quality_summary, ledger.QUALITY_SUMMARY_SQL),
    "drop_sparse_columns": (temporal.drop_sparse_columns, temporal.DROP_SPARSE_COLUMNS_SQL),
    "fraud_rate_by_type": (ledger.fraud_rate_by_type, ledger.FRAUD_RATE_BY_TYPE_SQL),
    "balance_violation_rates": (ledger.balance_violation_rates, ledger.BALANCE_VIOLATION_RATES_SQL),
}


@pytest.fixture(scope="module")
def sf001(data_dir):
    folder = f"{data_dir}/sf0.01"
    return folder, duckdb_views(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf001, name):
    folder, con = sf001
    job, sql = CASES[name]
    assert_same(job(spark, folder), con, sql)


ODD_CASES = sorted(CASES)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_on_odd_rows(spark, data_dir, name):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    folder = f"{data_dir}/odd"
    job, sql = CASES[name]
    assert_same(job(spark, folder), duckdb_views(folder), sql)


def test_welch_statistics_match_reference(spark, sf001):
    folder, con = sf001
    got = temporal.welch_t_test(spark, folder).drop("p")
    assert_same(got, con, temporal.WELCH_T_TEST_STATISTICS_SQL)
