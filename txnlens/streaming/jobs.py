"""Incremental jobs on Structured Streaming.

Every job reads a folder that receives new files, keeps its progress and state in a checkpoint
folder, and writes to a table folder, so it can be stopped and restarted at any point without
losing or repeating rows:

* ``ingest_card_drops`` appends parsed CSV drops to a parquet table (the file source records the
  files it has read; the file sink commits each batch once).
* ``clean_ledger_stream`` drops incomplete rows and repeats across the whole stream, comparing each
  batch with the rows stored for the same days.
* ``ledger_daily_rollup_stream`` stores each batch's share of the rollup; reading combines them.
* ``daily_fraud_stream`` keeps a row for each day in state and writes every changed day to a
  versioned log, of which ``latest_versions`` reads the last version of each group.
* ``card_alert_stream`` compares each amount with what its card has spent before.

No row is dropped for being late. Each batch writes to a folder of its own, overwritten if the
batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnlens.functions.time import ledger_time, transaction_time
from txnlens.operators import cleaning
from txnlens.operators.entity import with_uid
from txnlens.operators.windows import running_totals
from txnlens.session import cut_lineage
from txnlens.sources.csv import CSV_OPTIONS, text_schema, typed_from_text
from txnlens.sources.tables import CARD_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA

def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


# ---------------------------------------------------------------------------------------------
# Card drops
# ---------------------------------------------------------------------------------------------

def card_drop_stream(spark: SparkSession, drop_dir: str, schema: T.StructType = CARD_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming frame of typed rows from CSV files arriving in ``drop_dir`` (header skipped per file)."""
    reader = spark.readStream.options(**CSV_OPTIONS).schema(text_schema(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return typed_from_text(reader.csv(drop_dir), schema)


def ingest_card_drops(
    spark: SparkSession, drop_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Append every newly arrived drop file's rows to the parquet table at ``table_dir``.

    With ``available_now`` the query processes what has arrived and stops; otherwise it keeps
    running on a processing-time trigger and the caller owns the returned query.
    """
    stream = card_drop_stream(spark, drop_dir, CARD_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    query = _trigger(writer, available_now, interval).start(table_dir)
    return _run(query) if available_now else query


# ---------------------------------------------------------------------------------------------
# Ledger cleaning
# ---------------------------------------------------------------------------------------------

def ledger_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def clean_ledger_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Drop incomplete rows and repeats across the stream, add the timestamp, and store each batch.

    A batch's rows are compared with those stored for the same days, so a repeat is found however
    late it arrives. Each batch has a folder of its own below ``table_dir``; a replayed batch
    overwrites it. Read the table with ``clean_ledger_table``.
    """
    rows = cleaning.drop_null_rows(ledger_stream(spark, source_dir, max_files_per_trigger))
    stored_schema = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField("day", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.dropDuplicates(LEDGER_COLUMNS).withColumn("day", F.floor(F.col("step") / 24))
        days = [r["day"] for r in new.select("day").distinct().collect()]  # as many as the batch has days
        if batch_id and days:
            stored = session.read.schema(stored_schema).parquet(table_dir).where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
            new = new.join(stored.select(LEDGER_COLUMNS), LEDGER_COLUMNS, "left_anti")
        new.write.mode("overwrite").partitionBy("day").parquet(f"{table_dir}/batch_id={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    query = _trigger(writer, available_now, interval).start()
    return _run(query) if available_now else query


def clean_ledger_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows that ``clean_ledger_stream`` has stored, with their timestamps."""
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(table_dir)
    return rows.select("step", ledger_time("step").alias("timestamp"), *LEDGER_COLUMNS[1:])


# ---------------------------------------------------------------------------------------------
# Versioned aggregate logs
# ---------------------------------------------------------------------------------------------

def _versioned_writer(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
    return write


def latest_versions(spark: SparkSession, log_dir: str, keys: list[str]) -> DataFrame:
    """The last written version of each group in a versioned aggregate log."""
    log = spark.read.parquet(log_dir)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def ledger_daily_rollup_stream(
    spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Store each batch's share of the daily origin-account rollup; late rows count on their own day.

    The shares are combined when the table is read, so the stream keeps no state.
    """
    rows = ledger_stream(spark, source_dir, max_files_per_trigger).where(F.col("nameOrig").isNotNull())
    x = F.col("amount")

    def write(batch: DataFrame, batch_id: int) -> None:
        shares = batch.groupBy("nameOrig", F.to_date(ledger_time("step")).alias("date")).agg(
            F.count(x).alias("n"), F.sum(x).alias("total"), F.max(x).alias("most"), F.min(x).alias("least"),
            (F.var_pop(x) * F.count(x)).alias("deviation"), F.sum("isFraud").alias("frauds"),
            F.sum(F.when(F.col("isFraud") == 1, x)).alias("fraud_total"),
        )
        shares.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    query = _trigger(writer, available_now, interval).start()
    return _run(query) if available_now else query


def ledger_daily_rollup_table(spark: SparkSession, log_dir: str) -> DataFrame:
    """Combine the stored shares into the daily rollup."""
    key = ["nameOrig", "date"]
    group = Window.partitionBy(*key)
    mean = F.try_divide(F.sum("total").over(group), F.sum("n").over(group))
    shares = spark.read.parquet(log_dir).withColumn("mean", mean)
    # Squared deviations of a share from the common mean: from its own mean, and that mean's distance.
    apart = F.col("deviation") + F.col("n") * F.pow(F.try_divide("total", "n") - F.col("mean"), F.lit(2))
    return shares.withColumn("apart", apart).groupBy(*key).agg(
        F.sum("n").alias("total_transactions"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_amount"),
        F.first("mean").alias("avg_amount"), F.max("most").alias("max_amount"), F.min("least").alias("min_amount"),
        F.when(F.sum("n") > 1, F.sqrt(F.try_divide(F.sum("apart"), F.sum("n") - 1))).alias("std_amount"),
        F.coalesce(F.sum("frauds"), F.lit(0)).cast("bigint").alias("total_fraud_transactions"),
        F.coalesce(F.sum("fraud_total"), F.lit(0.0)).alias("total_fraud_amount"),
    )


def txn_stream(spark: SparkSession, source_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def daily_fraud_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, log_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Count transactions and frauds per transaction day; a late row counts on its own day.

    The state is a row for each day, and is never dropped.
    """
    rows = txn_stream(spark, source_dir, schema, max_files_per_trigger)
    agg = (
        rows.groupBy(F.to_date(transaction_time("TransactionDT")).alias("TransactionDay"))
        .agg(F.count(F.lit(1)).alias("total_transactions"), F.sum("isFraud").alias("total_fraud_transactions"))
    )
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(_versioned_writer(log_dir))
    query = _trigger(writer, available_now, interval).start()
    return _run(query) if available_now else query


def daily_fraud_table(spark: SparkSession, log_dir: str) -> DataFrame:
    t = latest_versions(spark, log_dir, ["TransactionDay"])
    return t.select(
        "TransactionDay", F.col("total_transactions").cast("bigint").alias("total_transactions"),
        F.col("total_fraud_transactions").cast("bigint").alias("total_fraud_transactions"),
        (F.col("total_fraud_transactions") / F.col("total_transactions")).alias("fraud_rate"),
    )


# ---------------------------------------------------------------------------------------------
# Card alerts
# ---------------------------------------------------------------------------------------------

CARD_STATE = "uid string, first decimal(18,6), n long, differing long, total decimal(38,6), squares decimal(38,12), batch_id long"


def card_alert_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, alert_dir: str, state_dir: str, checkpoint_dir: str,
    limit: float = 3.0, max_files_per_trigger: int | None = None, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Raise an alert when an amount is over ``limit`` deviations from what its card has spent before.

    Rows arrive in the order of TransactionID. For each card the stream keeps the number of rows, and sums
    of the distances between their amounts and the card's first one and of the squares of these, exact to
    six decimals, so that it does not matter how the rows are cut into batches. A batch adds its totals to
    the earlier ones and stores them with its number; a replayed batch overwrites its own. Amounts that
    were all equal count as having a deviation of 1; two earlier rows are needed.
    """
    rows = txn_stream(spark, source_dir, schema, max_files_per_trigger)
    sums = ["n", "differing", "total", "squares"]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        amount = F.col("TransactionAmt").try_cast("decimal(18,6)")
        new = cut_lineage(with_uid(batch).select("TransactionID", "uid", "TransactionAmt", amount.alias("amount")).where("amount IS NOT NULL"), "arrived")
        own = new.groupBy("uid").agg(F.min_by("amount", "TransactionID").alias("own_first"))
        stored = session.read.schema(CARD_STATE).parquet(state_dir) if batch_id else session.createDataFrame([], CARD_STATE)
        latest = stored.where(F.col("batch_id") < batch_id).join(own.select("uid"), "uid", "left_semi").groupBy("uid").agg(
            F.max_by(F.struct("first", *sums), "batch_id").alias("s")
        )
        before = cut_lineage(own.join(latest, "uid", "left").select(
            "uid", F.coalesce("s.first", "own_first").alias("first"), *[F.coalesce(f"s.{c}", F.lit(0)).alias(f"{c}_stored") for c in sums]
        ), "card-state")
        apart = F.col("apart")
        share = {"n": F.lit(1).cast("long"), "differing": (apart != 0).cast("long"), "total": apart, "squares": apart * apart}
        moved = new.join(before, "uid").withColumn("apart", (F.col("amount") - F.col("first")).cast("decimal(18,6)")).withColumns(share)
        running = running_totals(moved, ["uid"], ["TransactionID"], sums)
        n, differing, total, squares = ((F.col(c) + F.col(f"{c}_stored") - share[c]).cast("double") for c in sums)  # without the row itself
        deviation = F.when(differing == 0, 1.0).otherwise(F.sqrt((squares - total * total / n) / (n - 1)))
        zscore = F.when(n >= 2, (apart.cast("double") - total / n) / deviation)
        alerts = running.select("TransactionID", "uid", "TransactionAmt", n.cast("long").alias("prior_transactions"), zscore.alias("zscore"))
        alerts.where(F.abs("zscore") > limit).write.mode("overwrite").parquet(f"{alert_dir}/batch_id={batch_id}")
        totals = moved.groupBy("uid").agg(F.first("first").alias("first"), *[(F.first(f"{c}_stored") + F.sum(c)).alias(c) for c in sums])
        kinds = {f.name: f.dataType for f in stored.schema.fields}
        totals.select(*[F.col(c).cast(kinds[c]).alias(c) for c in totals.columns]).write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    query = _trigger(writer, available_now, interval).start()
    return _run(query) if available_now else query


def card_alert_table(spark: SparkSession, alert_dir: str) -> DataFrame:
    """All alerts that ``card_alert_stream`` has raised."""
    return spark.read.parquet(alert_dir).drop("batch_id")
