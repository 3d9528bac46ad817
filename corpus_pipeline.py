"""Prepare a document table for language-model training, stage by stage.

Each stage takes the documents that the one before kept, and each but the last returns them with
their columns. Stages leave out: documents of no clear language; documents unlike trusted text; all
but one of each group of near-duplicates; and passages that occur more than once. The last stage
packs what remains into training windows.

NULL or empty texts have no language and go in the first stage. Rows with a NULL id stay unless
their text is rejected there. Rows that share an id are one document, and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm import kneser_ney, language_id, packing, simhash, suffix_dedup
from txnlens.session import scratch_path
from txnlens.sources.tables import read_table

# Bytes of a repeated passage: about fifty short words.
PASSAGE_BYTES = 240


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language the text shows clearly."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language_id.identify(rows, language_id.learn(docs), ["row"])
    return found.where("accepted").select("row.*")


def trusted_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model of trusted text finds likely enough in their language."""
    trusted = kneser_ney.trusted_documents(read_table(spark, sf_dir, "labels"))
    rejected = kneser_ney.classify(docs, trusted).where("NOT kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    repeated = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    found = suffix_dedup.remove_repeats(docs, docs.columns, PASSAGE_BYTES, as_text=True)
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def packed_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training windows, a row for each piece."""
    return packing.pack(docs, packing.read_definition())


STAGES = [
    ("language_id", known_language),
    ("quality_classifier", trusted_quality),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
