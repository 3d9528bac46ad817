"""Command-line runner for the batch jobs: ``python -m txnlens <job> ...``.

Jobs:
  ledger    --tables DIR --out DIR             profile, validate, clean, check and roll up the ledger
  card      --tables DIR --drops DIR --out DIR read CSV drops, audit, clean, add features
  temporal  --tables DIR --out DIR             per-card features and the fraud comparison report

The process exits with status 0 when the job finished and 1 on any error; failed validations and
quality checks are reported in the written reports and do not fail the run.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

log = logging.getLogger("txnlens")


def _ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    from txnlens.operators import quality
    from txnlens.plans import ledger

    expected = quality.declared(ledger.expected_schemas(spark, args.tables), "ledger")
    ledger.run_ledger_job(ledger.ledger(spark, args.tables), expected, args.out, args.one_file).show(truncate=False)


def _card(spark: SparkSession, args: argparse.Namespace) -> None:
    from txnlens.plans import card

    featured = card.run_card_job(spark, args.drops, card.card_declared(spark, args.tables), args.out)
    log.info("feature rows: %d", featured.count())


def _temporal(spark: SparkSession, args: argparse.Namespace) -> None:
    from txnlens.plans import temporal
    from txnlens.sources import sinks

    features = temporal.entity_features(spark, args.tables)
    features.write.mode("overwrite").parquet(f"{args.out}/entity_features")
    report = temporal.analyse_features(spark.read.parquet(f"{args.out}/entity_features"))
    sinks.write_csv(report, f"{args.out}/temporal_report")


JOBS = {"ledger": _ledger, "card": _card, "temporal": _temporal}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="txnlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding one parquet table per name")
    parser.add_argument("--out", required=True, help="output folder (on a shared file system for clusters)")
    parser.add_argument("--drops", help="folder of CSV drops (card job)")
    parser.add_argument("--one-file", action="store_true", help="write the clean ledger as a single CSV file (ledger job)")
    args = parser.parse_args(argv)
    if args.job == "card" and not args.drops:
        parser.error("the card job needs --drops")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"txnlens-{args.job}").getOrCreate()
    try:
        JOBS[args.job](spark, args)
    except Exception:
        log.exception("job %s failed", args.job)
        return 1
    finally:
        spark.stop()
    log.info("job %s finished", args.job)
    return 0


if __name__ == "__main__":
    sys.exit(main())
