"""txnlens: transaction data quality and fraud analytics on Spark DataFrames.

Modules:

* ``txnlens.sources`` reads parquet tables, CSV drops and zipped CSV drops and writes CSV and report sinks.
* ``txnlens.functions`` holds Column-level helpers: clock and calendar parts, entity keys, fingerprints,
  numeric formatting and the Student-t tail probability.
* ``txnlens.operators`` holds DataFrame -> DataFrame operators: cleaning, joins, rollups, per-entity
  windows, ordering, profiling, validation and distribution statistics.
* ``txnlens.plans`` composes operators into jobs over a folder of tables (ledger, card and transaction jobs).
* ``txnlens.streaming`` runs the incremental versions of ingest, cleaning and rollups with Structured Streaming.
"""

__version__ = "0.1.0"
