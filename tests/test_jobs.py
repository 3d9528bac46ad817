"""Jobs without exact reference SQL, checked on the sf0.01 tables against brute force or tolerances."""

import math
from pathlib import Path

import numpy as np
import pytest

from txnlens.operators import quality
from txnlens.plans import card, ledger, temporal
from txnlens.session import shared_root
from txnlens.sources.tables import LEDGER_SCHEMA


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_profile_approx_within_tolerance(spark, folder):
    exact = {r.column_name: r.distinct_count for r in ledger.distinct_profile(spark, folder).collect()}
    approx = {r.column_name: r.approx_distinct for r in ledger.distinct_profile_approx(spark, folder).collect()}
    for c, n in exact.items():
        if n < 100:
            assert approx[c] == n, c
        else:
            assert abs(approx[c] - n) <= 0.05 * n, c


def test_entity_count_approx_within_tolerance(spark, folder):
    exact = temporal.entity_count(spark, folder).first()["n_cards"]
    approx = temporal.entity_count_approx(spark, folder).first()["n_cards"]
    assert abs(approx - exact) <= 0.05 * exact


def _rank_ok(sorted_values: np.ndarray, value: float, q: float) -> bool:
    n = len(sorted_values)
    lo, hi = np.searchsorted(sorted_values, value, "left"), np.searchsorted(sorted_values, value, "right")
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_median_by_label_approx_rank(spark, folder):
    gaps = temporal.gap_since_previous(spark, folder).join(
        temporal.transactions(spark, folder).select("TransactionID", "isFraud"), "TransactionID").toPandas()
    for r in temporal.median_by_label_approx(spark, folder).collect():
        values = np.sort(gaps.loc[gaps.isFraud == r.isFraud, "TimeSinceLastTransaction"].to_numpy())
        assert _rank_ok(values, r.median_gap, 0.5)


def test_describe_numeric_approx_ranks(spark, folder):
    raw = ledger.ledger(spark, folder).toPandas()
    exact = {r.column_name: r for r in ledger.describe_numeric(spark, folder).collect()}
    for r in ledger.describe_numeric_approx(spark, folder).collect():
        values = np.sort(raw[r.column_name].dropna().astype("float64").to_numpy())
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, v, q), (r.column_name, q)
        e = exact[r.column_name]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])


def _brute_density(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n, s = len(values), values.std(ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
    dens = np.zeros(200)
    for lo in range(0, n, 4096):
        u = (xs[:, None] - values[None, lo:lo + 4096]) / h
        dens += np.exp(-0.5 * u * u).sum(axis=1)
    return xs, dens / (n * h * math.sqrt(2 * math.pi))


def test_density_by_label_matches_brute_force(spark, folder):
    inputs = temporal._density_inputs(spark, folder).toPandas().dropna()
    exact = temporal.density_by_label(spark, folder).toPandas()
    binned = temporal.density_by_label_binned(spark, folder).toPandas()
    groups = 0
    for (feature, label), part in inputs.groupby(["feature", "isFraud"]):
        v = part["value"].to_numpy(dtype="float64")
        if len(v) < 2 or v.std(ddof=1) == 0:
            assert exact[(exact.feature == feature) & (exact.isFraud == label)].empty
            continue
        xs, dens = _brute_density(v)
        got = exact[(exact.feature == feature) & (exact.isFraud == label)].sort_values("point")
        assert np.allclose(got["x"], xs, rtol=1e-9, atol=1e-12)
        assert np.allclose(got["density"], dens, rtol=1e-7, atol=1e-12 * dens.max())
        b = binned[(binned.feature == feature) & (binned.isFraud == label)].sort_values("point")
        assert np.allclose(b["x"], xs, rtol=1e-9, atol=1e-12)
        assert np.max(np.abs(b["density"].to_numpy() - dens)) <= 0.01 * dens.max()
        groups += 1
    assert groups >= 6


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta (modified Lentz), independent of the library."""
    tiny, qab, qap, qam = 1e-300, a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _t_two_sided(t: float, dof: float) -> float:
    x = dof / (dof + t * t)
    a, b = dof / 2.0, 0.5
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1 - x) / b


def test_welch_p_values(spark, folder):
    for r in temporal.welch_t_test(spark, folder).collect():
        if r.t is None:
            assert r.p is None
            continue
        assert r.p == pytest.approx(_t_two_sided(r.t, r.df), rel=1e-8, abs=1e-300)
    assert _t_two_sided(-2.251436, 5.520788) == pytest.approx(0.069134, rel=1e-4)


def test_fingerprint_groups_equal_distinct_rows(spark, folder):
    df = card.row_fingerprint(spark, folder)
    assert df.select("row_fingerprint").distinct().count() == df.drop("row_fingerprint").distinct().count()
    assert df.count() == card.cards(spark, folder).count()


def test_format_metrics_follows_python_formatting(spark, folder):
    summary = {r.stats_name: r.asDict() for r in card.moment_summary(spark, folder).collect()}
    for r in card.format_metrics(spark, folder).collect():
        v = summary[r.stats_name][r.column_name]
        assert r.value_text == (None if v is None else "%.2f" % v)


def test_decomposition_adds_up(spark, folder):
    out = temporal.fraud_rate_decomposition(spark, folder).toPandas().sort_values("TransactionDay")
    full = out.dropna()
    assert np.allclose(full["trend"] + full["seasonal"] + full["residual"], full["fraud_rate"])
    assert len(out) == temporal.daily_fraud_rate(temporal.transactions(spark, folder)).count()
    assert abs(out["seasonal"].iloc[:7].sum()) < 1e-9  # seven consecutive days hold each weekday once


def test_reports_have_their_sections(spark, folder):
    profile = {r.section for r in ledger.profile_report(spark, folder).select("section").distinct().collect()}
    assert {"descriptive_statistics", "data_types", "missing_values", "unique_values", "duplicates",
            "value_counts", "histogram", "correlation", "outliers", "outlier_samples", "top_categories"} <= profile
    stage = {r.section for r in card.stage_report(spark, folder).select("section").distinct().collect()}
    assert {"shape", "missing_values", "summary_statistics", "schema_validation", "duplicates"} <= stage
    stored = card.report_sink(spark, folder)
    assert {"stage", "run_ts"} <= set(stored.columns) and stored.where("stage = 'raw'").count() > 0
    analysis = {r.section for r in temporal.temporal_analysis(spark, folder).select("section").distinct().collect()}
    assert {"fraud_rate_by_hour", "fraud_rate_by_weekday", "card_count", "median_gap", "gap_histogram",
            "density", "anomaly_fraud_rates", "welch_t_test"} <= analysis


def number_or_text(value):
    """Values of reports are text; numbers are compared as numbers."""
    if isinstance(value, bool):
        return str(value).lower()
    try:
        return float(value)
    except (TypeError, ValueError):
        return value


def assert_section(report, section, df, items):
    """``report`` maps (section, item, metric) to values; the section must hold every figure of ``df``."""
    want = {}
    for row in df.collect():
        item = "|".join(str(row[c]) for c in items)
        want |= {(section, item, c): number_or_text(row[c]) for c in df.columns if c not in items}
    metrics = {k[2] for k in report if k[0] == section}
    got = {k: number_or_text(v) for k, v in report.items() if k[0] == section}
    want = {k: v for k, v in want.items() if k[2] in metrics}
    assert want and got.keys() == want.keys(), section
    for k, v in want.items():
        assert got[k] == (pytest.approx(v, rel=1e-6, abs=1e-6, nan_ok=True) if isinstance(v, float) else v), k


def test_profile_report_holds_the_figures_of_its_queries(spark, folder):
    report = {(r.section, r.item, r.metric): r.value for r in ledger.profile_report(spark, folder).collect()}
    missing = ledger.missing_profile(spark, folder)
    for section, df, items in [
        ("descriptive_statistics", ledger.describe_numeric(spark, folder), ["column_name"]),
        ("missing_values", missing.where(missing[missing.columns[0]].contains("ledger")), ["column_name"]),
        ("unique_values", ledger.distinct_profile(spark, folder), ["column_name"]),
        ("value_counts", ledger.value_counts(spark, folder), ["column_name", "value"]),
        ("histogram", ledger.adaptive_histogram(spark, folder), ["column_name", "bin"]),
        ("correlation", ledger.correlation_matrix(spark, folder), ["column_a", "column_b"]),
        ("top_categories", ledger.top_categories(spark, folder), ["column_name", "rank"]),
    ]:
        assert_section(report, section, df, items)


def test_stage_reports_hold_the_figures_of_their_queries(spark, folder):
    for made in (card.stage_report(spark, folder), card.report_sink(spark, folder)):
        report = {(r.section, r.item, r.metric): r.value for r in made.collect()}
        assert_section(report, "shape", card.table_shape(spark, folder), [])
        assert_section(report, "summary_statistics", card.format_metrics(spark, folder), ["stats_name", "column_name"])


def test_analysis_holds_the_figures_of_its_queries(spark, folder):
    report = {(r.section, r.group_key, r.metric): r.value for r in temporal.temporal_analysis(spark, folder).collect()}
    assert_section(report, "fraud_rate_by_hour", temporal.fraud_rate_by_hour(spark, folder), ["TransactionHour"])
    assert_section(report, "fraud_rate_by_weekday", temporal.fraud_rate_by_weekday(spark, folder), ["TransactionDayOfWeek"])
    assert_section(report, "card_count", temporal.entity_count(spark, folder), [])


def test_cleaning_jobs_are_idempotent(spark, folder):
    from txnlens.operators import cleaning
    clean = ledger.clean_ledger(ledger.ledger(spark, folder))
    again = ledger.with_timestamp(cleaning.drop_duplicate_rows(cleaning.drop_null_rows(clean.drop("timestamp"))))
    assert clean.exceptAll(again).count() == 0 and again.exceptAll(clean).count() == 0
    nulls = ledger.drop_null_rows(spark, folder)
    assert cleaning.drop_null_rows(nulls).count() == nulls.count()


def test_clean_ledger_file_is_put_together_from_sorted_parts(spark, tmp_path):
    rows = [(i % 5, "DEBIT", float(i), f"C{i}", 1.0, 1.0, f"M{i}", 0.0, 0.0, 0, 0) for i in range(200)]
    shared = Path(shared_root(spark))
    before = set(shared.glob("csv-parts-*"))
    ledger.run_ledger_clean(spark.createDataFrame(rows, LEDGER_SCHEMA), str(tmp_path / "one"), one_file=True)
    (parts,) = set(shared.glob("csv-parts-*")) - before
    (file,) = (tmp_path / "one").glob("*.csv")
    assert file.read_text().split("\n", 1)[1] == "".join(part.read_text() for part in sorted(parts.glob("part-*.csv")))


def test_ledger_job_counts_a_file_with_line_breaks_by_all_tasks(spark, folder, tmp_path):
    """Two account names are made up for the test and hold a line break."""
    rows = [(hour, "PAYMENT", 1.0, name, 5.0, 4.0, "M1", 0.0, 0.0, 0, 0) for hour in (1, 2, 30) for name in ("C1", "C\n2", "C\n\n3")]
    raw = spark.createDataFrame(rows, LEDGER_SCHEMA)
    expected = quality.declared(ledger.expected_schemas(spark, folder), "ledger")
    counts = ledger.run_ledger_job(raw, expected, str(tmp_path / "job"), one_file=True)
    assert {r.output: r.row_count for r in counts.collect()} == {
        "clean_ledger": 9, "daily_rollup": 6, "weekly_rollup": 3, "day_night_rollup": 6}
    assert "FileScan csv" not in counts._jdf.queryExecution().executedPlan().toString()  # one task reads a csv with line breaks


def test_clean_ledger_parts_follow_the_order_of_the_single_file(spark, folder, tmp_path):
    raw = ledger.ledger(spark, folder)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small tables would give one part
    try:
        clean = ledger.run_ledger_clean(raw, str(tmp_path / "parts"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ledger.run_ledger_clean(raw, str(tmp_path / "single"), one_file=True)
    parts, single = (sorted((tmp_path / name).glob("part-*.csv")) for name in ("parts", "single"))
    assert len(parts) > 1 and len(single) == 1
    header, *rows = single[0].read_text().splitlines()
    texts = [part.read_text().splitlines() for part in parts]
    assert {text[0] for text in texts} == {header}
    assert [row for text in texts for row in text[1:]] == rows
    assert len(rows) == clean.count()
