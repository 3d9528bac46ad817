"""Follow money between ledger accounts: statements, takings, cash-outs, trails, linked groups and risk scores.

Accounts and transaction types are compared exactly, case and spaces included. One account may hold
a large share of all rows, so rows are added up by account and hour or day before anything is put in
order: what a task sorts for one account is then as long as its calendar, not as its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions.numeric import cents
from txnlens.operators.graph import connected_components
from txnlens.session import cut_lineage

# Types that take the amount out of the origin account, and those that also pay it into the destination.
PAID_OUT = ["CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]
PAID_ON = ["PAYMENT", "TRANSFER"]


def account_entries(ledger: DataFrame) -> DataFrame:
    """One row for each payment into or out of an account: account, date, money_in and money_out in cents.

    ``ledger`` needs a ``timestamp``. Rows of other types have no entry.
    """
    amount, nothing = cents(F.col("amount")), F.lit(0).cast("bigint")

    def entry(applies, account: str, paid_in, paid_out):
        return F.when(applies, F.struct(F.col(account).alias("account"), paid_in.alias("money_in"), paid_out.alias("money_out")))

    return ledger.select(F.to_date("timestamp").alias("date"), F.explode(F.array_compact(F.array(
        entry(F.col("type") == "CASH_IN", "nameOrig", amount, nothing),
        entry(F.col("type").isin(PAID_OUT), "nameOrig", nothing, amount),
        entry(F.col("type").isin(PAID_ON), "nameDest", amount, nothing),
    ))).alias("entry")).select("entry.account", "date", "entry.money_in", "entry.money_out")


def daily_statement(entries: DataFrame) -> DataFrame:
    """Entries, money in, money out and the running net of each account and date, in currency units."""
    days = entries.groupBy("account", "date").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("money_in").alias("money_in"), F.sum("money_out").alias("money_out")
    )
    so_far = Window.partitionBy("account").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.sum(F.col("money_in") - F.col("money_out")).over(so_far)
    return days.select(
        "account", "date", "entries", (F.col("money_in") / 100).alias("money_in"), (F.col("money_out") / 100).alias("money_out"),
        (net / 100).alias("running_net"),
    )


def next_cash_out(ledger: DataFrame) -> DataFrame:
    """Each transfer with the hours until its payee next cashes out, and the amount cashed out in that hour.

    A cash-out in the transfer's own hour counts, as the order within an hour is unknown. Both are
    NULL when the payee never cashes out afterwards. Every transfer stays one row.
    """
    transfers = ledger.where("type = 'TRANSFER'").select("step", "nameOrig", "nameDest", "amount", "isFraud")
    cashed = ledger.where("type = 'CASH_OUT'").select(F.col("nameOrig").alias("nameDest"), "step", F.struct("amount").alias("out"))
    asked = transfers.select("nameDest", "step", F.lit(None).cast("struct<amount:double>").alias("out"))
    hours = asked.union(cashed).groupBy("nameDest", "step").agg(
        F.max(F.col("out").isNotNull()).alias("cashes_out"), F.coalesce(F.sum("out.amount"), F.lit(0.0)).alias("total")
    )
    onwards = Window.partitionBy("nameDest").orderBy("step").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    following = F.first(F.when(F.col("cashes_out"), F.struct("step", "total")), ignorenulls=True).over(onwards)
    found = hours.withColumn("next", following).select("nameDest", "step", "next")
    return transfers.join(found, ["nameDest", "step"], "left").select(
        "step", "nameOrig", "nameDest", "amount", "isFraud",
        (F.col("next.step") - F.col("step")).alias("hours_to_cash_out"), F.col("next.total").alias("cash_out_amount"),
    )


def money_trail(transfers: DataFrame) -> DataFrame:
    """Accounts that stolen money may have reached, directly or through later transfers.

    ``transfers`` are different rows with ``nameOrig``, ``nameDest``, ``step``, ``amount`` and ``isFraud``. A
    trail starts with a fraudulent one and goes on with any that its payee sends in the same or a later
    hour. Round k finds the transfers that end a trail of k rows and no shorter one: those sent by
    accounts that the round before reached earlier than any other did. Only these accounts are looked
    up in each round. Returns ``account``, ``since_step``, ``hops`` and ``suspect_amount``.
    """
    sums = [F.min("step").alias("since"), F.sum("amount").alias("amount")]
    stored = cut_lineage(transfers.select("nameOrig", "nameDest", "step", "amount", (F.col("isFraud") == 1).alias("fraud")), "transfers")
    honest = stored.where("NOT coalesce(fraud, false)")
    rounds = cut_lineage(stored.where("fraud").groupBy(F.col("nameDest").alias("account")).agg(*sums).withColumn("hops", F.lit(1)), "trail")
    fresh, hops = rounds.select("account", "since", F.lit(None).cast("bigint").alias("before")), 1
    while not fresh.isEmpty():
        hops += 1
        sent = honest.join(fresh.withColumnRenamed("account", "nameOrig"), "nameOrig").where("step >= since AND (before IS NULL OR step < before)")
        reached = cut_lineage(sent.drop("since").groupBy(F.col("nameDest").alias("account")).agg(*sums).withColumn("hops", F.lit(hops)), "trail")
        known = rounds.join(reached.select("account"), "account", "left_semi").groupBy("account").agg(F.min("since").alias("before"))
        fresh = cut_lineage(reached.join(known, "account", "left").where("before IS NULL OR since < before").select("account", "since", "before"), "reached")
        rounds = rounds.union(reached)
    return rounds.groupBy("account").agg(
        F.min("since").alias("since_step"), F.min("hops").cast("int").alias("hops"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("suspect_amount")
    )


def linked_accounts(transfers: DataFrame) -> DataFrame:
    """Every account that sent or received a transfer (``account``), with the ``group_id`` of those it is linked to.

    A group's id is its smallest account. An account that only pays itself is a group of its own.
    """
    links = transfers.select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b"))
    groups = connected_components(links)
    accounts = links.select(F.explode(F.array("a", "b")).alias("account")).distinct()
    return accounts.join(groups.withColumnRenamed("node", "account"), "account", "left").select("account", F.coalesce("component", "account").alias("group_id"))


def group_totals(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts, transfers, their total amount and the fraudulent ones of each linked group."""
    sizes = accounts.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    sent = transfers.groupBy(F.col("nameOrig").alias("account")).agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("total"), F.count_if(F.col("isFraud") == 1).alias("frauds")
    )
    totals = sent.join(accounts, "account").groupBy("group_id").agg(
        F.sum("transfers").alias("transfers"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_amount"), F.sum("frauds").alias("fraud_transfers")
    )
    return sizes.join(totals, "group_id")


def merchant_days(ledger: DataFrame) -> DataFrame:
    """Payments, different payers, takings and fraud of each payee and date; ``ledger`` needs a ``timestamp``.

    Payments without an amount count, but add nothing. Rows are added up by payer first, so that a busy
    merchant's payers are counted by many tasks.
    """
    paid, fraud = cents(F.col("amount")), F.col("isFraud") == 1
    payers = ledger.where("type = 'PAYMENT'").groupBy(F.col("nameDest").alias("merchant"), F.to_date("timestamp").alias("date"), "nameOrig").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(paid).alias("total"), F.max(paid).alias("largest"),
        F.count_if(fraud).alias("frauds"), F.sum(F.when(fraud, paid)).alias("stolen"),
    )
    return payers.groupBy("merchant", "date").agg(
        F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("payers"), (F.coalesce(F.sum("total"), F.lit(0)) / 100).alias("takings"),
        (F.max("largest") / 100).alias("largest_payment"), F.sum("frauds").alias("fraud_payments"),
        (F.coalesce(F.sum("stolen"), F.lit(0)) / 100).alias("fraud_amount"),
    )


def account_risk(transfers: DataFrame, cash_outs: DataFrame) -> DataFrame:
    """Signs that an account passes on stolen money, for each account that sent or received a transfer.

    ``transfers`` are different rows, stored; ``cash_outs`` is a result of :func:`next_cash_out`. The score adds up
    three whole percentages: the share of the received money that may be stolen, 100 / (1 + hours) for the
    fastest cash-out after a transfer, and the share of fraudulent transfers in the account's linked group.
    """
    whole = transfers.withColumn("amount", cents(F.col("amount")).cast("double"))  # sums of whole cents are exact
    received = whole.groupBy(F.col("nameDest").alias("account")).agg(F.sum("amount").cast("bigint").alias("received"))
    suspect = money_trail(whole).select("account", F.col("suspect_amount").cast("bigint").alias("suspect"))
    fastest = cash_outs.groupBy(F.col("nameDest").alias("account")).agg(F.min("hours_to_cash_out").alias("hours_to_cash_out"))
    accounts = cut_lineage(linked_accounts(transfers), "linked")
    groups = cut_lineage(group_totals(transfers, accounts).select("group_id", "transfers", "fraud_transfers"), "groups")
    signs = accounts.join(groups, "group_id").join(received, "account", "left").join(suspect, "account", "left").join(fastest, "account", "left")
    signs = signs.fillna(0, ["received", "suspect"])
    score = (
        F.when(F.col("received") > 0, F.expr("100 * suspect div received")).otherwise(0)
        + F.coalesce(F.expr("100 div (1 + hours_to_cash_out)"), F.lit(0)) + F.expr("100 * fraud_transfers div transfers")
    )
    return signs.select(
        "account", score.alias("risk_score"), (F.col("received") / 100).alias("received_amount"), (F.col("suspect") / 100).alias("suspect_amount"),
        "hours_to_cash_out", "group_id", F.col("fraud_transfers").alias("group_fraud_transfers"),
    )
