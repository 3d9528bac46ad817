"""Operators on small hand-built inputs, including odd rows: NULLs, ties, repeats and hot keys."""

import math
import zipfile

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from txnlens.functions.keys import entity_key, row_fingerprint
from txnlens.functions.time import ledger_time
from txnlens.operators import card_windows, cleaning, distributions, entity, ordering, profiling, quality, rollups
from txnlens.operators.quantiles import exact_quantiles, modes
from txnlens.operators.windows import blocked, rolling_mean, rolling_std, running_totals
from txnlens.plans.card import duplicate_members, format_moments
from txnlens.sources import csv as csv_source
from txnlens.sources import sinks
from txnlens.sources.tables import LEDGER_SCHEMA


def card_rows(spark, amounts, times=None, label=0):
    times = times or list(range(len(amounts)))
    rows = [(t, *([0.0] * 28), a, label) for t, a in zip(times, amounts)]
    schema = "Time int, " + ", ".join(f"V{i} double" for i in range(1, 29)) + ", Amount double, Class int"
    return spark.createDataFrame(rows, schema)


def ordered(df, col="Time"):
    return [r for r in df.orderBy(col).collect()]


# --- cleaning -------------------------------------------------------------------------------

def test_sparse_columns_keep_exactly_ninety_percent(spark):
    rows = [(i, None if i < 9 else 1.0, None) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    shares, dropped = cleaning.sparse_columns(df, 0.9)
    assert dropped == ["b"]
    assert {r["column_name"]: r["null_share"] for r in shares.collect()}["a"] == pytest.approx(0.9)


def test_impute_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert [r.x for r in cleaning.impute_median(df, ["x"]).collect()][-1] == 2.5


def test_impute_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "s string")
    assert {r.s for r in cleaning.impute_mode(df, ["s"]).collect()} == {"a", "b"}
    assert cleaning.impute_mode(df, ["s"]).where(F.col("s").isNull()).count() == 0
    assert [r.s for r in cleaning.impute_mode(df, ["s"]).collect()][4] == "a"


def test_fill_of_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert cleaning.impute_mean(df, ["x"]).where("x IS NULL").count() == 2
    assert cleaning.impute_median(df, ["x"]).where("x IS NULL").count() == 2


def test_drop_duplicates_is_idempotent(spark):
    df = card_rows(spark, [1.0, 1.0, 2.0, None, None], times=[1, 1, 1, 1, 1])
    once = cleaning.drop_duplicate_rows(df)
    assert once.count() == 3 and cleaning.drop_duplicate_rows(once).count() == 3


def test_cast_truncates_toward_zero(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (None,), (1e30,)], "x double")
    assert [r.x for r in cleaning.cast_columns(df, {"x": "bigint"}).collect()] == [2, -2, None, None]


# --- quantiles ------------------------------------------------------------------------------

def test_exact_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(3, 1, 2000), 2)
    values[::17] = values[0]  # repeated values
    pdf = pd.DataFrame({"g": np.arange(2000) % 3, "v": values})
    df = spark.createDataFrame(pdf)
    got = {r["g"]: (r["p10"], r["p50"], r["p90"]) for r in exact_quantiles(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p90": 0.9}).collect()}
    for g, part in pdf.groupby("g"):
        want = np.quantile(part["v"], [0.1, 0.5, 0.9])
        assert got[g] == pytest.approx(tuple(want), rel=1e-12)


def test_percentile_outliers_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "amount double")
    summary, rows = profiling.percentile_outliers(df, "amount", 0.9)
    s = summary.first()
    assert s["percentile_90"] == pytest.approx(7.9) and s["num_outliers"] == 1 and rows.count() == 1


def test_distinct_counts_come_with_the_numeric_summary(spark):
    """NaN is one value, both zeros are one, and whole numbers beyond 2 ** 53 stay apart."""
    rows = [(0.0, None, 2**53), (-0.0, None, 2**53 + 1), (float("nan"), None, None), (float("nan"), None, 1), (None, None, 1), (5.0, None, 1)]
    df = spark.createDataFrame(rows, "x double, missing double, whole bigint")
    summary = profiling.numeric_summary(df, df.columns, {"p50": 0.5})
    counts = profiling.distinct_profile(df, summary)
    assert {r.column_name: r.distinct_count for r in counts.collect()} == {"x": 3, "missing": 0, "whole": 3}
    assert sorted(counts.collect()) == sorted(profiling.distinct_profile(df).collect())
    nothing = df.limit(0)
    assert [r.distinct_count for r in profiling.distinct_profile(nothing, profiling.numeric_summary(nothing, df.columns, {"p50": 0.5})).collect()] == [0, 0, 0]


def test_modes_on_hot_value(spark):
    df = spark.createDataFrame([("x",)] * 50 + [("y",)] * 49 + [(None,)] * 100, "v string").withColumn("g", F.lit(1))
    assert modes(df, ["g"], "v").first()["mode"] == "x"


# --- keys and fingerprints ------------------------------------------------------------------

def test_entity_key_text(spark):
    df = spark.createDataFrame(
        [(9500, 111.0, 150.0, "veltra", 226.0, "debit", None, None, "mailhub.example")],
        "card1 bigint, card2 double, card3 double, card4 string, card5 double, card6 string, addr1 double, addr2 double, P_emaildomain string")
    uid = df.select(entity_key(df, df.columns).alias("u")).first()["u"]
    assert uid == "9500-111.0-150.0-veltra-226.0-debit-nan-nan-mailhub.example"


def test_fingerprint_separates_null_positions(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (1, None)], "a int, b int")
    fps = [r.f for r in df.select(row_fingerprint(df).alias("f")).collect()]
    assert fps[0] == fps[2] and fps[0] != fps[1]


def test_duplicate_counts_examples(spark):
    df = spark.createDataFrame([("x",), ("x",), ("x",), ("y",), ("y",), ("z",)], "v string")
    assert profiling.duplicate_surplus(df).first()["duplicate_rows"] == 3
    g = profiling.duplicate_groups(df).first()
    assert (g["duplicate_groups"], g["surplus_rows"]) == (2, 3)
    pair = spark.createDataFrame([(1, None), (None, 1)], "a int, b int")
    assert profiling.duplicate_groups(pair).first()["duplicate_groups"] == 0


def test_duplicate_members_include_first_copies(spark):
    df = card_rows(spark, [5.0, 5.0, 5.0, 6.0], times=[1, 1, 1, 2])
    got = duplicate_members(df, 10)
    assert [r["rank"] for r in got.collect()] == [1, 2, 3]


# --- calendar -------------------------------------------------------------------------------

def test_iso_week_of_new_year(spark):
    df = spark.createDataFrame([(0,)], "step bigint")
    r = rollups.with_ledger_calendar(df).first()
    assert (r["week"], r["year"], str(r["date"])) == (52, 2021, "2022-01-01")


def test_day_night_boundaries(spark):
    df = spark.createDataFrame([(5,), (6,), (17,), (18,)], "step bigint")
    got = [r.time_of_day for r in rollups.with_ledger_calendar(df).orderBy("step").collect()]
    assert got == ["night", "day", "day", "night"]


def test_elapsed_clock_example(spark):
    from txnlens.functions.time import elapsed_day_of_week, elapsed_hour_of_day
    df = spark.createDataFrame([(93600,)], "t int")
    r = df.select(elapsed_hour_of_day(F.col("t")).alias("h"), elapsed_day_of_week(F.col("t")).alias("d")).first()
    assert (r.h, r.d) == (2, 6)


def test_ledger_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1,), (744,)], "step bigint").select(ledger_time("step").alias("t"))
        assert [str(r.t) for r in df.collect()] == ["2022-01-01 01:00:00", "2022-02-01 00:00:00"]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


# --- rollups --------------------------------------------------------------------------------

def test_single_legitimate_row_rollup(spark):
    df = spark.createDataFrame([(1, "PAYMENT", 5.0, "C1", 0.0, 0.0, "M1", 0.0, 0.0, 0, 0)], LEDGER_SCHEMA)
    r = rollups.account_daily(df).first()
    assert r["std_amount"] is None and r["total_fraud_amount"] == 0.0 and r["total_transactions"] == 1


# --- card windows ---------------------------------------------------------------------------

def test_rolling_moments_examples(spark):
    df = card_rows(spark, [1.0, 2.0, 9.0])
    rows = ordered(card_windows.add_card_features(df))
    assert [r.Amount_mean_3 for r in rows] == pytest.approx([1, 1.5, 4])
    assert [r.Amount_std_3 for r in rows] == pytest.approx([0, 0.707107, 4.358899], rel=1e-6)
    assert [r.Amount_skewness for r in rows] == pytest.approx([0, 0, 0.665469], rel=1e-6)
    assert [r.Amount_kurtosis for r in rows] == pytest.approx([0, -2, -1.5], rel=1e-6)


def test_gaps_with_tied_times(spark):
    df = card_rows(spark, [1.0, 2.0, 3.0], times=[10, 10, 25])
    rows = ordered(card_windows.add_card_features(df), "Amount")
    assert [r.TimeSincePrevTransaction for r in rows] == [0, 0, 15]
    assert [r.TimeToNextTransaction for r in rows] == [0, 15, 0]


def test_constant_amounts_give_zero_without_error(spark):
    rows = ordered(card_windows.add_card_features(card_rows(spark, [0.0, 0.0, 0.0])))
    assert all(r.Amount_zscore_3 == 0 and r.Amount_ratio_mean_3 == 0 for r in rows)


def test_large_transaction_flag_example(spark):
    rows = ordered(card_windows.add_large_transaction_flag(card_rows(spark, [1.0, 2.0, 1.0, 2.0, 1.0, 2.0, 1000.0])))
    assert [r.IsLargeTransaction for r in rows] == [0, 0, 0, 0, 0, 0, 1]


def test_null_label_is_its_own_group(spark):
    df = card_rows(spark, [1.0, 2.0], label=None).unionByName(card_rows(spark, [5.0], label=1))
    totals = {r.Class: r.Total_Transactions for r in card_windows.add_partition_totals(df).collect()}
    assert totals == {None: 2, 1: 1}


def test_blocked_windows_equal_plain_windows_on_a_hot_key(spark):
    """Blocks far smaller than the hot key give the same frames as one window over the key."""
    rng = np.random.default_rng(3)
    n = 3000
    pdf = pd.DataFrame({
        "k": np.where(rng.random(n) < 0.6, 0, rng.integers(1, 20, n)),
        "t": rng.integers(0, 20000, n), "id": np.arange(n), "x": np.round(rng.normal(100, 20, n), 2),
    })
    df = spark.createDataFrame(pdf)
    b = blocked(df, ["k"], ["t", "id"], lookback=6, lookahead=1, block_rows=50)
    got = b.with_columns({"m": rolling_mean(b, "x", 7), "s": rolling_std(b, "x", 7),
                          "nx": F.lead("x").over(b.spec)}).finish()
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.withColumns({"m": F.avg("x").over(w.rowsBetween(-6, 0)), "s": F.stddev_samp("x").over(w.rowsBetween(-6, 0)),
                           "nx": F.lead("x").over(w)})
    g = got.toPandas().sort_values("id").reset_index(drop=True)
    e = want.toPandas().sort_values("id").reset_index(drop=True)
    assert len(g) == n
    pd.testing.assert_frame_equal(g[["id", "m", "s", "nx"]], e[["id", "m", "s", "nx"]], check_exact=False, rtol=1e-12)


# --- per-card features ----------------------------------------------------------------------

def txn(spark, rows):
    return spark.createDataFrame(rows, "TransactionID bigint, uid string, TransactionDT bigint, TransactionAmt double, isFraud bigint")


def test_entity_zscore_examples(spark):
    df = txn(spark, [(1, "a", 0, 5.0, 0), (2, "b", 0, 7.0, 0), (3, "b", 10, 7.0, 1)])
    scored = distributions.flag_zscore_anomalies(entity.add_card_history(df))
    got = {r.TransactionID: (r.TransactionAmt_Zscore, r.is_anomaly) for r in scored.collect()}
    assert got[1] == (None, None) and got[2] == (0.0, False)
    rates = {r.is_anomaly: r.transactions for r in distributions.anomaly_fraud_rates(scored).collect()}
    assert rates == {False: 2}


def test_whole_days_not_midnights(spark):
    df = txn(spark, [(1, "a", 23 * 3600, 1.0, 0), (2, "a", 25 * 3600, 1.0, 0)])
    assert [r.DaysSinceFirstTransaction for r in entity.add_card_history(df).orderBy("TransactionID").collect()] == [0, 0]


def test_full_frame_moments(spark):
    df = txn(spark, [(1, "a", 1, 1.0, 0), (2, "a", 2, 2.0, 0), (3, "a", 3, 9.0, 0), (4, "c", 1, 4.0, 0), (5, "c", 2, 4.0, 0), (6, "c", 3, 4.0, 0)])
    s = {r.TransactionID: r.TransactionAmt_RollingSkew_3 for r in entity.add_rolling_skewness_full(df).collect()}
    k = {r.TransactionID: r.TransactionAmt_RollingKurtosis_3 for r in entity.add_rolling_kurtosis_full(df).collect()}
    assert [s[i] for i in (1, 2, 3)] == pytest.approx([0, 0, 0.665469], rel=1e-6)
    assert [k[i] for i in (1, 2, 3)] == pytest.approx([0, 0, -1.5], rel=1e-6)
    assert [s[i] for i in (4, 5, 6)] == [0, 0, 0]


def test_rolling_median_even_frame(spark):
    df = txn(spark, [(1, "a", 1, 1.0, 0), (2, "a", 2, 4.0, 0), (3, "a", 3, 2.0, 0)])
    got = {r.TransactionID: r.TransactionAmt_RollingMedian_3 for r in entity.add_rolling_median(df).collect()}
    assert got == {1: 1.0, 2: 2.5, 3: 2.0}


# --- tests and densities --------------------------------------------------------------------

def test_welch_example(spark):
    rows = [(1.0, 1), (2.0, 1), (3.0, 1), (4.0, 1), (2.0, 0), (4.0, 0), (6.0, 0), (8.0, 0), (10.0, 0)]
    df = spark.createDataFrame(rows, "v double, g int")
    r = distributions.welch_t_test(df, F.col("v"), F.col("g"), 1, 0, "x").first()
    assert r.t == pytest.approx(-2.251436, rel=1e-6)
    assert r.df == pytest.approx(5.520788, rel=1e-6)
    assert r.p == pytest.approx(0.069134, rel=1e-5)


def test_welch_undefined_for_tiny_groups(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 0), (3.0, 0)], "v double, g int")
    r = distributions.welch_t_test(df, F.col("v"), F.col("g"), 1, 0, "x").first()
    assert r.t is None and r.p is None


def test_kernel_density_equals_brute_force_and_integrates(spark):
    rng = np.random.default_rng(11)
    v = np.concatenate([rng.normal(0, 1, 300), np.full(40, 2.0)])
    df = spark.createDataFrame(pd.DataFrame({"g": 0, "v": v}))
    got = distributions.kernel_density(df, ["g"], "v").toPandas().sort_values("point")
    n, s = len(v), v.std(ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
    dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose(got["x"], xs) and np.allclose(got["density"], dens, rtol=1e-9)
    assert np.trapezoid(got["density"], got["x"]) == pytest.approx(1.0, abs=1e-3)
    binned = distributions.kernel_density_binned(df, ["g"], "v").toPandas().sort_values("point")
    assert np.max(np.abs(binned["density"].values - dens)) <= 0.01 * dens.max()


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 1.0), (0, 2.0), (1, 5.0)], "g int, v double")
    h = distributions.histogram(df, ["g"], "v", 4).toPandas()
    g0 = h[h.g == 0].sort_values("bin")
    assert g0["count"].tolist() == [1, 0, 1, 1]
    g1 = h[h.g == 1]
    assert g1["count"].sum() == 1 and g1["lower"].min() == 4.5


def test_adaptive_histogram_bins_sum_to_positive_values(spark):
    rng = np.random.default_rng(5)
    df = spark.createDataFrame(pd.DataFrame({"a": np.r_[rng.lognormal(0, 2, 500), [-1.0, 0.0]]}))
    h = profiling.adaptive_histogram(df, ["a"], 30).toPandas()
    assert h["count"].sum() == 500 and bool(h["log_scale"].iloc[0]) and len(h) == 30


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)], "a double, b double")
    r = {(x.column_a, x.column_b): x.r for x in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("a", "a")] == pytest.approx(1.0)


# --- quality --------------------------------------------------------------------------------

def ledger_row(spark, **kw):
    base = dict(step=1, type="DEBIT", amount=0.10, nameOrig="C1", oldbalanceOrg=0.30, newbalanceOrig=0.20,
                nameDest="M1", oldbalanceDest=0.0, newbalanceDest=0.0, isFraud=0, isFlaggedFraud=0)
    base.update(kw)
    return spark.createDataFrame([tuple(base[f.name] for f in LEDGER_SCHEMA.fields)], LEDGER_SCHEMA)


def test_balance_in_cents(spark):
    assert quality.balance_violations(ledger_row(spark)).count() == 0
    assert quality.balance_violations(ledger_row(spark), exact_float=True).count() == 1


def test_destination_checked_for_payment_only(spark):
    for t, want in [("PAYMENT", 1), ("TRANSFER", 1), ("CASH_OUT", 0), ("REFUND", 0)]:
        df = ledger_row(spark, type=t, oldbalanceOrg=10.0, newbalanceOrig=10.0 - 0.10 if t != "CASH_IN" else 10.1)
        assert quality.balance_violations(df).count() == want, t


def test_value_rules_null_handling(spark):
    r = {x.rule: x.violations for x in quality.validate_values(ledger_row(spark, amount=None, isFlaggedFraud=None)).collect()}
    assert r == {"amount_not_negative": 0, "isFraud_binary": 0, "isFlaggedFraud_binary": 1}


def test_domain_violation_rows(spark):
    df = ledger_row(spark, type="REFUND", isFlaggedFraud=2)
    assert sorted(r.column_name for r in quality.domain_violations(df).collect()) == ["isFlaggedFraud", "type"]


def test_schema_diff_reordering(spark):
    expected = spark.createDataFrame([("a", 1, "int", True), ("b", 2, "string", True)], "column_name string, position int, data_type string, nullable boolean")
    df = spark.createDataFrame([("x", 1)], "b string, a int")
    r = quality.schema_diff(df, expected).first()
    assert r.strict_equal is False and r.missing_columns == [] and r.extra_columns == [] and r.retyped_columns == []
    wrong = spark.createDataFrame([(1, 2)], "a bigint, c int")
    t = quality.type_mismatches(wrong, expected).collect()
    assert sorted((x.column_name, x.actual_type) for x in t) == [("a", "bigint"), ("b", None)]


def test_format_two_decimals(spark):
    summary = spark.createDataFrame([("mean", 1.005, -0.001, None)], "stats_name string, a double, b double, c double")
    got = {r.column_name: r.value_text for r in format_moments(summary).collect()}
    assert got == {"a": "1.00", "b": "-0.00", "c": None}


def test_positions_follow_sort_order(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "k int, i int").repartition(5)
    got = ordering.with_positions(df, ["k", "i"], "pos").toPandas().sort_values("pos")
    assert got["pos"].tolist() == list(range(1, 501))
    assert got[["k", "i"]].values.tolist() == sorted(got[["k", "i"]].values.tolist())


def test_top_values_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "type string")
    got = [(r.value, r["rank"]) for r in ordering.top_values(df, ["type"], 2).orderBy("rank").collect()]
    assert got == [("c", 1), ("a", 2)]


def test_decomposition_recovers_weekly_season(spark):
    days = pd.date_range("2018-01-01", periods=70, freq="D")
    season = np.tile([0.0, 1.0, 2.0, 0.0, -1.0, -1.0, -1.0], 10)
    pdf = pd.DataFrame({"d": days.date, "y": 5.0 + 0.01 * np.arange(70) + season})
    out = distributions.additive_decomposition(spark.createDataFrame(pdf), "d", "y", 7).toPandas().sort_values("d")
    inner = out.dropna()
    assert np.allclose(inner["residual"], 0.0, atol=1e-9)
    assert np.allclose(inner["seasonal"].values[:7], season[3:10], atol=1e-9)


def test_decomposition_follows_the_calendar_over_missing_days(spark):
    days = pd.date_range("2018-01-01", periods=70, freq="D")
    pdf = pd.DataFrame({"d": days.date, "y": np.tile([0.0, 1.0, 2.0, 0.0, -1.0, -1.0, -1.0], 10)}).drop([20, 41])
    out = distributions.additive_decomposition(spark.createDataFrame(pdf), "d", "y", 7).toPandas().dropna()
    assert len(out) > 40 and np.allclose(out["residual"], 0.0, atol=1e-9)


# --- literal variants of corrected behaviour --------------------------------------------------

def test_large_flag_cannot_fire_with_current_row_included(spark):
    rows = card_windows.add_large_transaction_flag(card_rows(spark, [1.0, 2.0, 1.0, 2.0, 1.0, 2.0, 1000.0]), include_current=True)
    assert all(r.IsLargeTransaction == 0 for r in rows.collect())


def test_elapsed_clock_with_day_divisor(spark):
    from txnlens.functions.time import elapsed_day_of_week, elapsed_hour_of_day
    df = spark.createDataFrame([(93600,)], "t int")
    r = df.select(elapsed_hour_of_day(F.col("t"), 86400).alias("h"), elapsed_day_of_week(F.col("t"), scale=86400).alias("d")).first()
    assert (r.h, r.d) == (0, 5)


def test_weekly_year_variants(spark):
    df = spark.createDataFrame([(0, "PAYMENT", 1.0, "C1", 0.0, 0.0, "M1", 0.0, 0.0, 0, 0)], LEDGER_SCHEMA)
    assert rollups.account_weekly(df).select("year", "week").first() == (2021, 52)
    assert rollups.account_weekly(df, week_year="calendar").select("year", "week").first() == (2022, 52)
    assert rollups.account_weekly(df, week_year="none").columns[:2] == ["nameOrig", "week"]


def test_validate_table_can_raise(spark):
    expected = spark.createDataFrame([("amount", 3, "double", True)], "column_name string, position int, data_type string, nullable boolean")
    bad = ledger_row(spark, amount=-1.0)
    assert quality.validate_table(bad, expected).first()["passed"] is False
    with pytest.raises(quality.ValidationError):
        quality.validate_table(bad, expected, on_failure="raise")


@pytest.mark.parametrize("time", [None, 7])
def test_rows_of_one_time_are_sorted_in_several_tasks(spark, time):
    """One key with no times, or a single one, still gets exact frames from parallel sorts."""
    n = 2000
    df = spark.createDataFrame([(0, time, i, float(i * i % 101)) for i in range(n)], "k int, t int, id int, x double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        alike = blocked(df, ["k"], ["t"], lookback=2, block_rows=64)
        assert len(alike.df.inputFiles()) >= 6  # a file for each task that sorted rows
        b = blocked(df, ["k"], ["t", "id"], lookback=2, block_rows=64)
        got = b.with_columns({"m": rolling_mean(b, "x", 3)}).finish().toPandas().sort_values("id")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = df.withColumn("m", F.avg("x").over(Window.partitionBy("k").orderBy("t", "id").rowsBetween(-2, 0))).toPandas().sort_values("id")
    assert len(got) == n and np.allclose(got["m"].to_numpy(), want["m"].to_numpy())


def test_recent_activity_counts_whole_seconds_up_to_the_span(spark):
    df = txn(spark, [(1, "a", 0, 10.0, 0), (2, "a", 3599, 20.0, 0), (3, "a", 3600, 40.0, 0), (4, "a", 3600, None, 0), (5, "b", 3600, None, 0)])
    got = {r.TransactionID: (r.LastHourTransactionCount, r.LastHourTransactionAmt, r.LastDayTransactionAmt)
           for r in entity.add_recent_activity(df).collect()}
    assert got == {1: (1, 10.0, 10.0), 2: (2, 30.0, 30.0), 3: (3, 60.0, 70.0), 4: (3, 60.0, 70.0), 5: (1, None, None)}


def test_recent_activity_keeps_repeated_rows_and_drops_those_without_a_time(spark):
    df = txn(spark, [(1, "a", 0, 10.0, 0), (1, "a", 0, 10.0, 0), (2, "a", None, 5.0, 0), (3, "a", 3600, -4.0, 0)])
    got = sorted((r.TransactionID, r.LastHourTransactionCount, r.LastDayTransactionAmt) for r in entity.add_recent_activity(df).collect())
    assert got == [(1, 2, 20.0), (1, 2, 20.0), (3, 1, 16.0)]


def test_running_totals_cross_blocks(spark):
    df = spark.createDataFrame([(i % 3 // 2, i, 1, i) for i in range(500)], "k int, t int, one int, x int")
    got = {r.t: (r.one, r.x) for r in running_totals(df, ["k"], ["t"], ["one", "x"], block_rows=16).collect()}
    sums = {0: [0, 0], 1: [0, 0]}
    for i in range(500):
        sums[i % 3 // 2][0] += 1
        sums[i % 3 // 2][1] += i
        assert got[i] == tuple(sums[i % 3 // 2])


def test_csv_keeps_texts_apart(spark, tmp_path):
    """Odd texts made up for the test survive both sinks; each replaces what was there."""
    texts = [None, "", " a ", 'say "x"', "two\nlines", "back\\slash\\", "a,b", '"', "cr\r\nlf", "\\\""]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, s string")
    for write in (sinks.write_csv, lambda d, p: sinks.write_single_csv(d, p, ["id"])):
        path = str(tmp_path / str(id(write)))
        write(df.limit(3), path)
        write(df.repartition(3), path)
        back = sinks.read_csv(spark, path, df.schema)
        assert {r.id: r.s for r in back.collect()} == dict(enumerate(texts))
        assert back.count() == len(texts)
    assert len(list(__import__("pathlib").Path(path).glob("part-*"))) == 1
    assert [r.id for r in back.collect()] == list(range(len(texts)))


def test_single_csv_is_written_and_read_by_many_tasks(spark, tmp_path):
    df = spark.range(20_000).selectExpr("(id * 7919) % 20000 AS id", "concat('row \"', id, '\"') AS s")
    path = str(tmp_path / "one")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        sinks.write_single_csv(df, path, ["id"])
        back = sinks.read_csv(spark, path, df.schema)
        assert back.select(F.spark_partition_id()).distinct().count() > 4
        assert [(r.row_no, r.id) for r in sinks.with_file_positions(back).orderBy("row_no").collect()] == [(i + 1, i) for i in range(20_000)]
        assert back.exceptAll(df).isEmpty()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    (file,) = (tmp_path / "one").glob("*.csv")
    assert file.read_text().count("id,s\n") == 1


def test_rows_of_a_csv_with_line_breaks_are_counted_by_many_tasks(spark, tmp_path):
    """Texts made up for the test; some hold whole pieces of the file, so that pieces begin within a text."""
    text = "CASE WHEN id % 500 = 7 THEN repeat('a \"b\"\\n\\n', 3000) WHEN id % 3 = 0 THEN 'two\\nlines' ELSE 'one' END AS s"
    df = spark.range(2000).selectExpr("id", text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        for name, write in {"one": lambda d, p: sinks.write_single_csv(d, p, ["id"]), "parts": sinks.write_csv}.items():
            write(df.repartition(3), path := str(tmp_path / name))
            assert spark.read.text(path).rdd.getNumPartitions() > 4
            assert sinks.count_csv_rows(spark, path).collect() == [(2000,)]
        sinks.write_csv(df.limit(0), str(tmp_path / "none"))
        assert sinks.count_csv_rows(spark, str(tmp_path / "none")).collect() == [(0,)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0]))
def test_exact_quantiles_property(spark, values, q):
    df = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)], "g int, v double")
    got = {r["g"]: r["x"] for r in exact_quantiles(df, ["g"], "v", {"x": q}).collect()}
    for g in (0, 1):
        part = [v for i, v in enumerate(values) if i % 2 == g and v is not None]
        if part:
            assert got[g] == pytest.approx(float(np.quantile(part, q)), rel=1e-12, abs=1e-9)
        else:
            assert g not in got


def test_zipped_and_plain_files_give_the_same_rows(spark, tmp_path, monkeypatch):
    """Form feeds and Unicode separators belong to their line, however many lines are unpacked together."""
    monkeypatch.setattr(csv_source, "LINES_AT_ONCE", 2)
    text = 'a,b\n1,x\x0cy\r\n2,p\u2028q\n\n3,"u\x85v"\n4,\x1c\x1dw\n'  # made up for the test
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain" / "one.csv").write_bytes(text.encode())
    (tmp_path / "zipped").mkdir()
    with zipfile.ZipFile(tmp_path / "zipped" / "one.zip", "w") as archive:
        archive.writestr("one.csv", text.encode())
    schema = spark.createDataFrame([], "a int, b string").schema
    plain = csv_source.read_csv_typed(spark, str(tmp_path / "plain"), schema).orderBy("a").collect()
    zipped = csv_source.read_zipped_csv_typed(spark, str(tmp_path / "zipped"), schema).orderBy("a").collect()
    assert [r.a for r in plain] == [1, 2, 3, 4]
    assert plain == zipped
