"""Jobs that follow money between the accounts of the mobile-money ledger (``ledger_txns``).

Each job takes a SparkSession and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators import cleaning, flows, ordering
from txnlens.plans.ledger import LEDGER_CLEAN_SQL, clean_ledger, ledger, with_timestamp
from txnlens.session import cut_lineage, scratch_path
from txnlens.sources import sinks


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Money in, money out and running net of every account and day; also written as CSV, as ``statement-*``."""
    statement = cut_lineage(flows.daily_statement(flows.account_entries(clean_ledger(ledger(spark, folder)))), "statement")
    sinks.write_csv(statement, scratch_path(spark, "statement"))
    return statement


def transfer_cash_out(spark: SparkSession, folder: str) -> DataFrame:
    """How soon the payee of each transfer next cashes out, and how much."""
    return flows.next_cash_out(ledger(spark, folder))


def different_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger's transfers, identical rows once."""
    return cleaning.drop_duplicate_rows(ledger(spark, folder).where("type = 'TRANSFER'"))


def fraud_money_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Every account that fraudulent transfers may have reached: since when, over how many hops, and how much."""
    return flows.money_trail(different_transfers(spark, folder))


def linked_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Size, money and fraud of each group of accounts linked by transfers.

    The table of all accounts with their groups is written as ``linked-accounts-*``.
    """
    transfers = cut_lineage(different_transfers(spark, folder), "transfers")
    path = scratch_path(spark, "linked-accounts")
    flows.linked_accounts(transfers).write.parquet(path)
    return flows.group_totals(transfers, spark.read.parquet(path))


def merchant_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily takings, payers and fraud of everyone who was paid."""
    return flows.merchant_days(with_timestamp(ledger(spark, folder)))


def account_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with transfers, those most likely to pass on stolen money first, with their rank."""
    transfers = cut_lineage(different_transfers(spark, folder), "transfers")
    scored = flows.account_risk(transfers, flows.next_cash_out(ledger(spark, folder)))
    return ordering.with_positions(scored, [F.desc("risk_score"), F.desc("suspect_amount"), "account"], "risk_rank")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names)
# ---------------------------------------------------------------------------------------------

_TRANSFERS_SQL = "SELECT DISTINCT * FROM ledger_txns WHERE type = 'TRANSFER'"

ACCOUNT_STATEMENT_SQL = f"""
WITH clean AS (SELECT *, CAST(round(amount * 100) AS BIGINT) AS c, CAST(timestamp AS DATE) AS day FROM ({LEDGER_CLEAN_SQL})),
entry AS (
  SELECT nameOrig AS account, day, c AS paid_in, 0 AS paid_out FROM clean WHERE type = 'CASH_IN'
  UNION ALL SELECT nameOrig, day, 0, c FROM clean WHERE type IN ('CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
  UNION ALL SELECT nameDest, day, c, 0 FROM clean WHERE type IN ('PAYMENT', 'TRANSFER')),
days AS (SELECT account, day, count(*) AS n, sum(paid_in) AS i, sum(paid_out) AS o FROM entry GROUP BY ALL)
SELECT account, day AS date, n AS entries, i / 100.0 AS money_in, o / 100.0 AS money_out,
       sum(i - o) OVER (PARTITION BY account ORDER BY day) / 100.0 AS running_net
FROM days"""

TRANSFER_CASH_OUT_SQL = """
WITH cashed AS (SELECT nameOrig AS account, step AS later, coalesce(sum(amount), 0) AS total FROM ledger_txns WHERE type = 'CASH_OUT' GROUP BY ALL)
SELECT step, nameOrig, nameDest, amount, isFraud, later - step AS hours_to_cash_out, total AS cash_out_amount
FROM (SELECT * FROM ledger_txns WHERE type = 'TRANSFER') t ASOF LEFT JOIN cashed c ON t.nameDest = c.account AND t.step <= c.later"""

FRAUD_MONEY_TRAIL_SQL = f"""
WITH RECURSIVE t AS (SELECT row_number() OVER () AS id, * FROM ({_TRANSFERS_SQL})),
trail(id, account, step, hops) AS (
  SELECT id, nameDest, step, 1 FROM t WHERE isFraud = 1
  UNION SELECT t.id, t.nameDest, t.step, hops + 1 FROM trail JOIN t ON t.nameOrig = trail.account AND t.step >= trail.step WHERE hops < 60),
ended AS (SELECT id, min(hops) AS hops FROM trail GROUP BY id)
SELECT nameDest AS account, min(step) AS since_step, CAST(min(hops) AS INTEGER) AS hops, coalesce(sum(amount), 0) AS suspect_amount
FROM ended JOIN t USING (id) GROUP BY nameDest"""

LINKED_ACCOUNT_GROUPS_SQL = f"""
WITH RECURSIVE t AS ({_TRANSFERS_SQL}),
link AS (SELECT nameOrig AS a, nameDest AS b FROM t UNION SELECT nameDest, nameOrig FROM t),
reach(a, b) AS (SELECT a, a FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
named AS (SELECT a AS account, min(b) AS group_id FROM reach GROUP BY a),
sizes AS (SELECT group_id, count(*) AS accounts FROM named GROUP BY group_id)
SELECT group_id, any_value(accounts) AS accounts, count(*) AS transfers, coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (WHERE isFraud = 1) AS fraud_transfers
FROM t JOIN named ON nameOrig = account JOIN sizes USING (group_id) GROUP BY group_id"""

MERCHANT_ACTIVITY_SQL = """
SELECT nameDest AS merchant, CAST(TIMESTAMP '2022-01-01' + to_hours(step) AS DATE) AS date, count(*) AS payments,
       count(DISTINCT nameOrig) AS payers, coalesce(sum(amount), 0) AS takings, max(amount) AS largest_payment,
       count(*) FILTER (WHERE isFraud = 1) AS fraud_payments, coalesce(sum(amount) FILTER (WHERE isFraud = 1), 0) AS fraud_amount
FROM ledger_txns WHERE type = 'PAYMENT' GROUP BY ALL"""

ACCOUNT_RISK_SCORE_SQL = f"""
WITH RECURSIVE t AS ({_TRANSFERS_SQL}),
link AS (SELECT nameOrig AS a, nameDest AS b FROM t UNION SELECT nameDest, nameOrig FROM t),
reach(a, b) AS (SELECT a, a FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
named AS (SELECT a AS account, min(b) AS group_id FROM reach GROUP BY a),
received AS (SELECT nameDest AS account, CAST(round(sum(amount) * 100) AS BIGINT) AS received FROM t GROUP BY ALL),
suspect AS (SELECT account, CAST(round(suspect_amount * 100) AS BIGINT) AS suspect FROM ({FRAUD_MONEY_TRAIL_SQL})),
fastest AS (SELECT nameDest AS account, min(hours_to_cash_out) AS hours FROM ({TRANSFER_CASH_OUT_SQL}) GROUP BY ALL),
signs AS (
  SELECT account, coalesce(received, 0) AS received, coalesce(suspect, 0) AS suspect, hours, group_id, transfers, fraud_transfers
  FROM named JOIN ({LINKED_ACCOUNT_GROUPS_SQL}) USING (group_id)
  LEFT JOIN received USING (account) LEFT JOIN suspect USING (account) LEFT JOIN fastest USING (account)),
scored AS (
  SELECT *, CASE WHEN received > 0 THEN 100 * suspect // received ELSE 0 END + coalesce(100 // (1 + hours), 0) + 100 * fraud_transfers // transfers AS score
  FROM signs)
SELECT account, score AS risk_score, received / 100.0 AS received_amount, suspect / 100.0 AS suspect_amount, hours AS hours_to_cash_out,
       group_id, fraud_transfers AS group_fraud_transfers, row_number() OVER (ORDER BY score DESC, suspect DESC, account) AS risk_rank
FROM scored"""
