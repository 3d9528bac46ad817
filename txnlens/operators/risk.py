"""Where fraud concentrates, how a feed drifts, and what belongs to one card.

Rows are reduced to counts of their different values before anything is ordered or expanded, so the
work behind each step grows with the variety of the data rather than with its repetitions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions.keys import entity_key
from txnlens.functions.time import transaction_time
from txnlens.operators.entity import card_blocked, gap_seconds
from txnlens.operators.windows import running_totals
from txnlens.session import cut_lineage
from txnlens.sources.tables import CARD_KEY_COLUMNS, nan_to_null


# ---------------------------------------------------------------------------------------------
# Card identities
# ---------------------------------------------------------------------------------------------

def repair_cards(df: DataFrame, parts: list[str] = CARD_KEY_COLUMNS) -> DataFrame:
    """Add ``uid`` and ``repaired_uid``: the identifier of the one complete card that each row can belong to.

    A card is a combination of ``parts``. Another completes it when it has the same value wherever the
    card has one, and a value where the card has none. A card is final when none completes it. Rows
    whose card is completed by exactly one final card take its identifier; all others keep their own.

    Each card offers itself under every pattern of missing parts that it could complete, so incomplete
    cards find their completions by equality. Only the number of these is kept, never the pairs.
    """
    rows = nan_to_null(df, parts)
    key = F.struct(*parts).alias("card")
    missing = sum((F.when(F.col(p).isNull(), 1 << i).otherwise(0) for i, p in enumerate(parts)), F.lit(0))
    cards = cut_lineage(rows.select(key, missing.alias("missing"), entity_key(rows, parts).alias("uid")).distinct(), "cards")
    patterns = [r["missing"] for r in cards.select("missing").distinct().collect()]  # 2 ** len(parts) at most

    def offers(completing: DataFrame) -> DataFrame:
        wider = F.filter(F.array(*map(F.lit, patterns)), lambda m: (m != F.col("missing")) & (m.bitwiseAND(F.col("missing")) == F.col("missing")))
        shown = completing.select("card", "uid", F.explode(wider).alias("pattern"))
        return shown.select("uid", F.struct(*[
            F.when(F.col("pattern").bitwiseAND(1 << i) == 0, F.col(f"card.{p}")).alias(p) for i, p in enumerate(parts)
        ]).alias("card"))

    final = cards.join(offers(cards).select("card").distinct(), "card", "left_anti")
    found = offers(final).groupBy("card").agg(F.count(F.lit(1)).alias("n"), F.min("uid").alias("whole")).where("n = 1")
    named = cards.join(found, "card", "left").select("card", "uid", F.coalesce("whole", "uid").alias("repaired_uid"))
    return rows.withColumn("card", key).join(named, "card").drop("card")


def card_sprees(df: DataFrame, pause: int = 3600, key: str = "uid", time: str = "TransactionDT") -> DataFrame:
    """One row for each series of a card's transactions in which each follows within ``pause`` seconds."""
    b = card_blocked(df, 1, 0, key, time)
    starts = b.with_columns({"spree": F.when(gap_seconds(b, time) > pause, 1).otherwise(0)}).finish()
    numbered = running_totals(starts, [key], [time, "TransactionID"], ["spree"])
    first = F.min_by("TransactionAmt", F.struct(time, "TransactionID"))
    return numbered.groupBy(key, "spree").agg(
        transaction_time(F.min(time)).alias("started"), transaction_time(F.max(time)).alias("ended"), F.count(F.lit(1)).alias("transactions"),
        F.sum("TransactionAmt").alias("total_amount"), first.alias("first_amount"), F.max("TransactionAmt").alias("largest_amount"),
        F.sum("isFraud").alias("fraud_transactions"),
    ).drop("spree")


# ---------------------------------------------------------------------------------------------
# Fraud by segment and by feature band
# ---------------------------------------------------------------------------------------------

def fraud_segments(df: DataFrame, attributes: list[str], label: str = "isFraud") -> DataFrame:
    """Fraud rate and lift of every value of each attribute, and of every two values of different ones.

    Rows are first counted by all attributes together; segments add these counts up. NULL forms no
    segment. Unused names and values of single-attribute segments are empty.
    """
    cells = df.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("frauds"))
    cells = cut_lineage(cells, "cells")

    def segment(a: str, b: str | None) -> Column:
        fields = [F.lit(a).alias("attribute_a"), F.col(a).alias("value_a"), F.lit(b or "").alias("attribute_b"), (F.col(b) if b else F.lit("")).alias("value_b")]
        return F.when(F.col(a).isNotNull() & (F.col(b).isNotNull() if b else F.lit(True)), F.struct(*fields))

    segments = [segment(a, None) for a in attributes] + [segment(a, b) for a, b in combinations(attributes, 2)]
    names = ["attribute_a", "value_a", "attribute_b", "value_b"]
    summed = cells.select("n", "frauds", F.explode(F.array_compact(F.array(*segments))).alias("s")).groupBy(*[F.col(f"s.{c}").alias(c) for c in names]).agg(
        F.sum("n").alias("transactions"), F.sum("frauds").alias("fraud_transactions")
    )
    overall = cells.agg((F.sum("frauds") / F.sum("n")).alias("overall"))  # one row
    rate = F.col("fraud_transactions") / F.col("transactions")
    return summed.crossJoin(F.broadcast(overall)).select(*names, "transactions", "fraud_transactions", rate.alias("fraud_rate"), F.try_divide(rate, "overall").alias("lift"))


def fraud_bands(df: DataFrame, features: list[str], bands: int = 10, label: str = "isFraud") -> DataFrame:
    """Fraud rate across ``bands`` of each feature with about as many rows each; equal values share a band.

    A value's band follows from the share of rows with a smaller one. Rows without a value are left out.
    """
    long = df.select(label, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features
    ])).alias("f")).select(label, "f.*").where("value IS NOT NULL")
    values = cut_lineage(long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("frauds")), "values")
    totals = values.groupBy("feature").agg(F.sum("n").alias("rows"))  # a row for each feature
    ranked = running_totals(values.withColumn("up_to", F.col("n")), ["feature"], ["value"], ["up_to"]).join(F.broadcast(totals), "feature")
    band = 1 + F.floor(bands * (F.col("up_to") - F.col("n")) / F.col("rows"))
    return ranked.groupBy("feature", band.cast("int").alias("band")).agg(
        F.min("value").alias("lower"), F.max("value").alias("upper"), F.sum("n").alias("transactions"), F.sum("frauds").alias("fraud_transactions")
    ).withColumn("fraud_rate", F.col("fraud_transactions") / F.col("transactions"))


# ---------------------------------------------------------------------------------------------
# Drift
# ---------------------------------------------------------------------------------------------

def monthly_drift(df: DataFrame, numbers: list[str], texts: list[str], month: str = "month") -> DataFrame:
    """How far each column has moved since the month before: its missing share and its values.

    The shift of numbers is the largest distance between both months' cumulative shares; that of text is
    half the summed distances between its values' shares. It is NULL where a month has no value.
    Each month is compared with the last earlier one that has rows.
    """
    df = nan_to_null(df, numbers)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text")) for c in numbers]
    items += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts]
    counts = df.select(month, F.explode(F.array(*items)).alias("i")).groupBy(month, "i.column_name", "i.number", "i.text").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts, "values")
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    by_month = Window.partitionBy("column_name").orderBy(month)
    sizes = counts.groupBy("column_name", month).agg(F.sum("n").alias("rows"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("known"))
    before = lambda c: F.lag(c).over(by_month)
    # A row for each column and month; a month's values count for it, and against the next one.
    sizes = cut_lineage(sizes.select("column_name", month, "rows", "known", before(month).alias("earlier"), before("rows").alias("rows_before"), before("known").alias("known_before")), "months")
    pairs = sizes.where("earlier IS NOT NULL")
    nothing = F.lit(0).cast("bigint")
    now = counts.where(known).join(pairs.select("column_name", month), ["column_name", month]).select("column_name", month, "number", "text", F.col("n").alias("now"), nothing.alias("then"))
    then = counts.where(known).withColumnRenamed(month, "earlier").join(pairs.select("column_name", month, "earlier"), ["column_name", "earlier"]).select(
        "column_name", month, "number", "text", nothing.alias("now"), F.col("n").alias("then")
    )
    both = now.union(then).groupBy("column_name", month, "number", "text").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    both = cut_lineage(both, "compared")
    ranked = running_totals(both.where("number IS NOT NULL"), ["column_name", month], ["number"], ["now", "then"])
    apart = F.abs(F.try_divide("now", "known") - F.try_divide("then", "known_before"))
    # Few rows: the statistics of each column and month.
    statistics = F.broadcast(pairs.select("column_name", month, "known", "known_before"))
    shifts = ranked.join(statistics, ["column_name", month]).groupBy("column_name", month).agg(F.max(apart).alias("shift")).union(
        both.where("text IS NOT NULL").join(statistics, ["column_name", month]).groupBy("column_name", month).agg((F.sum(apart) / 2).alias("shift"))
    )
    return pairs.join(shifts, ["column_name", month], "left").select(
        month, "column_name", (1 - F.col("known_before") / F.col("rows_before")).alias("missing_before"), (1 - F.col("known") / F.col("rows")).alias("missing_now"),
        F.when((F.col("known") > 0) & (F.col("known_before") > 0), F.col("shift")).alias("shift"),
    )
