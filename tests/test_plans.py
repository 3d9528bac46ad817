"""Physical plans and invariants: partial aggregation, no row-level single-partition windows,
no row-at-a-time Python, and results that do not depend on partitioning or group order."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnlens.operators import card_windows, distributions, entity, profiling, quality, rollups, windows
from txnlens.plans import card, ledger, temporal
from txnlens.sources import sinks
from txnlens.sources.tables import CARD_KEY_COLUMNS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_rollups_aggregate_before_the_shuffle_and_prune_columns(spark, folder):
    plan = plan_of(ledger.account_daily(spark, folder))
    assert "partial_count" in plan and "partial_sum" in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all("nameDest" not in r and "oldbalanceDest" not in r for r in read)


def test_filters_reach_the_scan(spark, folder):
    df = ledger.ledger(spark, folder).where(F.col("step") > 100).select("step", "amount")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(step), GreaterThan(step,100)]" in plan


@pytest.mark.parametrize("build", [
    lambda s, f: card_windows.add_card_features(card.cards(s, f)),
    lambda s, f: entity.add_rolling_mean(temporal._amounts(s, f)),
    lambda s, f: entity.add_rolling_gap_stats(temporal._amounts(s, f)),
])
def test_ordered_windows_never_use_one_partition_or_python(spark, folder, build):
    plan = plan_of(build(spark, folder))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rank_filters_become_window_group_limits(spark, folder):
    assert plan_of(ledger.top_categories(spark, folder)).count("WindowGroupLimit") >= 2


def test_results_do_not_depend_on_partitioning(spark, folder):
    """Same groups and counts, and sums equal up to floating-point addition order."""
    base = ledger.ledger(spark, folder)
    a = rollups.account_daily(base).toPandas().sort_values(["nameOrig", "date"]).reset_index(drop=True)
    b = rollups.account_daily(base.repartition(13, "amount")).toPandas().sort_values(["nameOrig", "date"]).reset_index(drop=True)
    assert a[["nameOrig", "date", "total_transactions", "total_fraud_transactions"]].equals(
        b[["nameOrig", "date", "total_transactions", "total_fraud_transactions"]])
    for c in ["total_amount", "avg_amount", "std_amount", "total_fraud_amount"]:
        assert np.isclose(a[c].to_numpy(dtype=float), b[c].to_numpy(dtype=float), rtol=1e-9, atol=1e-9, equal_nan=True).all(), c
    cards = card.cards(spark, folder)
    shuffled = card_windows.add_card_features(cards.repartition(7))
    fa = card_windows.add_card_features(cards).groupBy().agg(F.sum("Amount_mean_7"), F.sum("TimeSincePrevTransaction"), F.count("*")).first()
    fb = shuffled.groupBy().agg(F.sum("Amount_mean_7"), F.sum("TimeSincePrevTransaction"), F.count("*")).first()
    assert fa[1:] == fb[1:] and fa[0] == pytest.approx(fb[0], rel=1e-12)


def test_swapping_groups_negates_t(spark, folder):
    g = temporal._gaps(spark, folder)
    ab = distributions.welch_t_test(g, F.col("TimeSinceLastTransaction"), F.col("isFraud"), 1, 0, "ab").first()
    ba = distributions.welch_t_test(g, F.col("TimeSinceLastTransaction"), F.col("isFraud"), 0, 1, "ba").first()
    assert ab.t == pytest.approx(-ba.t) and ab.df == pytest.approx(ba.df) and ab.p == pytest.approx(ba.p)


def test_histogram_counts_sum_to_rows(spark, folder):
    h = temporal.histogram_by_label(spark, folder).groupBy("isFraud").agg(F.sum("count").alias("n"))
    rows = temporal.transactions(spark, folder).groupBy("isFraud").count()
    assert {r.isFraud: r.n for r in h.collect()} == {r.isFraud: r["count"] for r in rows.collect()}
    assert temporal.histogram_by_label(spark, folder).count() == 50 * rows.count()


@pytest.mark.parametrize("job", [
    temporal.welch_t_test, temporal.density_by_label, temporal.density_by_label_binned, temporal.histogram_by_label])
def test_comparisons_compute_the_card_features_once(spark, folder, job):
    """The features are stored; what follows reads them and neither sorts nor joins cards again."""
    assert "_wblock" not in plan_of(job(spark, folder))


def test_reports_read_stored_tables_in_place(spark, folder):
    files = card.build_stage_report(card.cards(spark, folder), card.card_declared(spark, folder)).inputFiles()
    assert any("card_txns" in f for f in files) and not any("lineage" in f for f in files)


def test_quality_report_checks_the_rules_once(spark, folder, tmp_path):
    """The offending rows are stored, and counted from there."""
    rows = ledger.ledger(spark, folder)
    expected = quality.declared(ledger.expected_schemas(spark, folder), "ledger")
    summary = ledger.write_quality_report(rows, expected, str(tmp_path), "checked")
    assert not any("ledger_txns" in f for f in summary.inputFiles())
    assert sorted(summary.collect()) == sorted(quality.quality_summary(rows, expected).collect())


def test_fixed_profile_summarises_the_numbers_once(spark, folder, monkeypatch):
    calls, summarise = [], profiling.numeric_summary
    monkeypatch.setattr(profiling, "numeric_summary", lambda *a, **k: calls.append(a) or summarise(*a, **k))
    figures = ledger.profile_report_fixed(spark, folder)
    assert len(calls) == 1 and figures.where("section = 'outliers'").count() == 5


def test_lines_are_only_ordered_when_texts_hold_line_breaks(spark, tmp_path):
    sinks.write_csv(spark.range(50).selectExpr("id", "'a \"b\"' AS s"), str(tmp_path / "plain"))
    counts = sinks.count_csv_rows(spark, str(tmp_path / "plain"))
    assert "Window" not in plan_of(counts) and counts.collect() == [(50,)]


def test_library_imports_without_a_session():
    import subprocess
    import sys
    code = ("import txnlens.plans.card, txnlens.plans.ledger, txnlens.plans.temporal, txnlens.streaming.jobs, "
            "txnlens.plans.cli; print('ok')")
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300,
                         cwd=str(__import__("pathlib").Path(__file__).resolve().parents[1]))
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]


def card_rows(spark):
    """A few transactions of few cards, which Spark would broadcast if it were left to choose."""
    return spark.range(40).selectExpr(
        "id AS TransactionID", "concat('card ', id % 7) AS uid", "id * 900 AS TransactionDT", "double(id) AS TransactionAmt", "id % 2 AS isFraud")


def test_card_statistics_are_not_broadcast(spark):
    scored = distributions.flag_zscore_anomalies(entity.add_card_history(card_rows(spark)))
    rates = distributions.anomaly_fraud_rates(scored)
    assert "Broadcast" not in plan_of(rates)
    assert sum(r.transactions for r in rates.collect()) == 40


def test_recent_activity_does_not_broadcast_totals(spark):
    recent = entity.add_recent_activity(card_rows(spark))
    plan = plan_of(recent)
    assert plan.count("SortMergeJoin") == 2
    assert [r.LastHourTransactionCount for r in recent.orderBy("TransactionDT").collect()] == [1] * 40


def test_running_totals_sort_the_rows_once(spark):
    """The window's order also serves the merge with the sums of earlier blocks."""
    totals = windows.running_totals(card_rows(spark), ["uid"], ["TransactionDT"], ["TransactionAmt"])
    assert len(re.findall(r"Sort \[_wkey#\d+ ASC NULLS FIRST, _wblock#\d+L? ASC NULLS FIRST, _wseq", plan_of(totals))) == 1
    assert len(re.findall(r"Sort \[_wkey#", plan_of(totals))) == 3  # the others order the sums
    assert max(r.TransactionAmt for r in totals.collect()) == sum(range(4, 40, 7))


def test_daily_totals_are_not_broadcast(spark):
    daily = entity.add_daily_activity(entity.with_transaction_date(card_rows(spark)))
    assert "Broadcast" not in plan_of(daily)
    assert daily.count() == 40


def test_identities_are_not_broadcast(spark):
    identity = spark.range(0, 40, 3).selectExpr("id AS TransactionID", "'mobile' AS DeviceType")
    joined = temporal.enrich(card_rows(spark), identity)
    assert "Broadcast" not in plan_of(joined)
    assert joined.count() == 40 and joined.where("DeviceType IS NOT NULL").count() == 14


def test_card_features_merge_all_their_statistics(spark):
    rows = card_rows(spark)
    featured = entity.add_entity_features(rows.withColumns({part: F.col("uid") for part in CARD_KEY_COLUMNS}).drop("uid"))
    assert plan_of(featured).count("SortMergeJoin") == 3
    assert featured.count() == 40


def test_distinct_counts_keep_columns_apart(spark):
    """A row is not copied for every column, with all of them in one aggregate."""
    counts = profiling.distinct_profile(card_rows(spark))
    assert "Expand" not in plan_of(counts)
    assert [tuple(r) for r in counts.collect()] == [
        ("TransactionID", 40), ("uid", 7), ("TransactionDT", 40), ("TransactionAmt", 40), ("isFraud", 2)]
