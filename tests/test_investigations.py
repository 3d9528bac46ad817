"""Money flows, card repair, sprees, drift, quarantine and alerts on small tables made up for these tests."""

import csv
import random
import re

import pytest
from pyspark.sql import functions as F

from txnlens.operators import flows, risk
from txnlens.sources import csv as csv_source
from txnlens.sources.tables import CARD_KEY_COLUMNS, CARD_SCHEMA
from txnlens.streaming import jobs

TRANSFERS = "nameOrig string, nameDest string, step long, amount double, isFraud long"


def rows(df):
    return {tuple(r) for r in df.collect()}


def trail_by_hand(transfers):
    """Extend every trail by one transfer until no transfer is reached anew."""
    hops, reached = {i: 1 for i, t in enumerate(transfers) if t[4] == 1}, True
    while reached:
        reached = {}
        for i, (origin, _, step, _, _) in enumerate(transfers):
            before = [h for j, h in hops.items() if transfers[j][1] == origin and transfers[j][2] <= step]
            if i not in hops and before:
                reached[i] = min(before) + 1
        hops |= reached
    accounts = {transfers[i][1] for i in hops}
    own = {a: [i for i in hops if transfers[i][1] == a] for a in accounts}
    return {(a, min(transfers[i][2] for i in x), min(hops[i] for i in x), sum(transfers[i][3] or 0 for i in x)) for a, x in own.items()}


def test_money_trail_of_long_chains_and_loops(spark):
    rng = random.Random(3)
    transfers = [("a", "b", 5, 10.0, 1), ("b", "c", 4, 1.0, 0), ("b", "d", 9, 2.0, 0), ("d", "b", 9, 4.0, 0), ("d", "d", 9, None, 0)]
    transfers += [(f"x{i}", f"x{i + 1}", 10 + i // 2, 1.0, int(i == 0)) for i in range(9)]
    transfers += [(f"r{rng.randrange(25)}", f"r{rng.randrange(25)}", rng.randrange(30), float(i), int(rng.random() < 0.05)) for i in range(80)]
    assert rows(flows.money_trail(spark.createDataFrame(transfers, TRANSFERS))) == trail_by_hand(transfers)
    assert rows(flows.money_trail(spark.createDataFrame([("a", "b", 1, 1.0, 0)], TRANSFERS))) == set()


def test_linked_accounts(spark):
    transfers = spark.createDataFrame([("A", "B", 1, 1.0, 0), ("C", "B", 1, None, 1), ("D", "E", 1, None, 0), ("Z", "Z", 1, 2.0, 0)], TRANSFERS)
    accounts = flows.linked_accounts(transfers)
    assert rows(accounts) == {("A", "A"), ("B", "A"), ("C", "A"), ("D", "D"), ("E", "D"), ("Z", "Z")}
    assert rows(flows.group_totals(transfers, accounts)) == {("A", 3, 2, 1.0, 1), ("D", 2, 1, 0.0, 0), ("Z", 1, 1, 2.0, 0)}


def test_accounts_that_pass_on_stolen_money_score_high(spark):
    transfers = spark.createDataFrame([("A", "B", 1, 30.0, 1), ("C", "B", 1, 10.0, 0), ("D", "E", 2, None, 0)], TRANSFERS)
    cashed = spark.createDataFrame([("B", 4), ("B", None), ("E", 0)], "nameDest string, hours_to_cash_out long")
    found = {r["account"]: (r["risk_score"], r["received_amount"], r["suspect_amount"]) for r in flows.account_risk(transfers, cashed).collect()}
    assert found == {"A": (50, 0.0, 0.0), "B": (75 + 20 + 50, 40.0, 30.0), "C": (50, 0.0, 0.0), "D": (0, 0.0, 0.0), "E": (100, 0.0, 0.0)}


def test_merchants_count_each_payer_once_a_day(spark):
    ledger = spark.createDataFrame([
        ("2022-01-01", "PAYMENT", 10.0, "A", "M", 0), ("2022-01-01", "PAYMENT", None, "A", "M", 0), ("2022-01-01", "PAYMENT", 2.5, "B", "M", 1),
        ("2022-01-02", "PAYMENT", None, "A", "M", 1), ("2022-01-02", "payment", 9.0, "A", "M", 0),
    ], "timestamp string, type string, amount double, nameOrig string, nameDest string, isFraud int")
    found = {(r[1].day, *r[2:]) for r in flows.merchant_days(ledger).collect()}
    assert found == {(1, 3, 2, 12.5, 10.0, 1, 2.5), (2, 1, 1, 0.0, None, 1, 0.0)}


def test_statement_runs_over_days(spark):
    ledger = spark.createDataFrame([
        ("2022-01-01", "TRANSFER", 10.0, "A", "B"), ("2022-01-02", "CASH_OUT", 4.0, "B", "M"), ("2022-01-02", "TRANSFER", 1.005, "B", "B"), ("2022-01-02", "transfer", 9.0, "B", "A"),
    ], "timestamp string, type string, amount double, nameOrig string, nameDest string").withColumn("timestamp", F.to_timestamp_ntz("timestamp"))
    found = {(a, d.day, n, i, o, net) for a, d, n, i, o, net in rows(flows.daily_statement(flows.account_entries(ledger)))}
    assert {r[:3] + r[5:] for r in found} == {("A", 1, 1, -10.0), ("B", 1, 1, 10.0), ("B", 2, 3, 6.0)}


def test_cards_are_repaired_only_when_one_completes_them(spark):
    cards = [(1, 1, None, "x"), (2, 1, 5.0, "x"), (3, 2, None, "x"), (4, 3, None, None), (5, 3, 1.0, None), (6, 3, None, "y"), (7, 3, 1.0, "y"), (8, 4, None, "x"), (9, 4, 1.0, "x"), (10, 4, 2.0, "x"), (11, 1, float("nan"), "x")]
    found = risk.repair_cards(spark.createDataFrame(cards, "id int, a int, b double, c string"), ["a", "b", "c"])
    repaired = {r["id"]: r["repaired_uid"] for r in found.collect()}
    assert repaired == {1: "1-5.0-x", 2: "1-5.0-x", 3: "2-nan-x", 4: "3-1.0-y", 5: "3-1.0-y", 6: "3-1.0-y", 7: "3-1.0-y", 8: "4-nan-x", 9: "4-1.0-x", 10: "4-2.0-x", 11: "1-5.0-x"}


def test_sprees_end_after_a_longer_pause(spark):
    txn = spark.createDataFrame([("u", 0, 2, 5.0, 0), ("u", 0, 1, 1.0, 0), ("u", 3600, 3, 9.0, 1), ("u", 7201, 4, 2.0, 0), ("v", 1, 5, 3.0, 0)], "uid string, TransactionDT long, TransactionID long, TransactionAmt double, isFraud long")
    found = {(r["uid"], r["transactions"], r["total_amount"], r["first_amount"], r["largest_amount"], r["fraud_transactions"]) for r in risk.card_sprees(txn).collect()}
    assert found == {("u", 3, 15.0, 1.0, 9.0, 1), ("u", 1, 2.0, 2.0, 2.0, 0), ("v", 1, 3.0, 3.0, 3.0, 0)}


def test_drift_and_bands(spark):
    feed = spark.createDataFrame([(1, 1.0, "a"), (1, 2.0, "b"), (4, 2.0, "b"), (4, 3.0, "c"), (5, None, "c")], "month int, x double, t string")
    found = rows(risk.monthly_drift(feed, ["x"], ["t"]))
    assert found == {(4, "x", 0.0, 0.0, 0.5), (4, "t", 0.0, 0.0, 0.5), (5, "x", 0.0, 1.0, None), (5, "t", 0.0, 0.0, 0.5)}
    values = spark.createDataFrame([(0.0, 1), (0.0, 0), (0.0, 0), (5.0, 1)], "v double, isFraud int")
    assert rows(risk.fraud_bands(values, ["v"])) == {("v", 1, 0.0, 0.0, 3, 1, 1 / 3), ("v", 8, 5.0, 5.0, 1, 1, 1.0)}


def test_malformed_lines_are_found(spark, data_dir):
    good = ",".join(["12.5"] + ["0.1"] * 28 + ["3.00", '"0"'])
    cells = good.split(",")
    made_up = [good, good + "\r", good + ",x", ",".join(cells[:5]), good.replace("3.00", '"12,50 EUR"'), good.replace("3.00", "n/a"), good.replace("3.00", " NaN "), good.replace("12.5", '""'), '"Time","V1"', '"open, ' + good, "1e99" + good[4:]]
    lines = made_up + [r["line"] for r in spark.read.parquet(f"{data_dir}/sf0.1/card_feed_lines.parquet").where("line_no > 1").collect()]
    number = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")

    def judge(line):
        fields = [f.strip() for f in next(csv.reader([line.rstrip("\r")], skipinitialspace=True))]
        bad = []
        for field, column in zip(fields, CARD_SCHEMA):
            readable = number.match(field) and (column.name != "Time" or abs(float(field)) < 2**31) and (column.name != "Class" or field.isdigit())
            if field not in ("", "NaN") and not readable:
                bad.append(column.name)
        return len(fields), bad

    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    found = {r["i"]: (r["field_count"], r["bad_columns"], r["malformed"]) for r in csv_source.judge_lines(frame, CARD_SCHEMA).collect()}
    for i, line in enumerate(lines):
        count, bad = judge(line)
        assert found[i] == (count, bad, bool(bad) or count != 31), line


@pytest.mark.parametrize("files", [1, 5])
def test_alerts_do_not_depend_on_batches(spark, tmp_path, files):
    amounts = [5.0, 5.0, 9.0, 5.0, 6.0, 5.5, 100.0, 5.0, 5.0, 90.0]
    txn = spark.createDataFrame(list(enumerate(amounts)), "TransactionID long, TransactionAmt double").withColumns({c: F.lit("x") for c in CARD_KEY_COLUMNS})
    arrive = str(tmp_path / "in")
    for k in range(files):
        txn.where(F.floor(F.col("TransactionID") * files / len(amounts)) == k).coalesce(1).write.mode("append").parquet(arrive)
        jobs.card_alert_stream(spark, arrive, txn.schema, str(tmp_path / "alerts"), str(tmp_path / "state"), str(tmp_path / "progress"))
    found = {r["TransactionID"]: (r["prior_transactions"], round(r["zscore"], 6)) for r in jobs.card_alert_table(spark, str(tmp_path / "alerts")).collect()}
    assert found[2] == (2, 4.0) and set(found) == {2, 6}
