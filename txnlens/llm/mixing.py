"""Mix sources to target weights without repeating any of them too often.

Every source gets words in proportion to its weight, up to a fixed number of passes over its text.
What a source cannot take is shared out again among the others, by weight, until no source is over
its limit. Documents then repeat as often as their source's target asks: all of them a whole number
of times, and a seeded draw of them once more. The last document drawn is cut, so that the words
taken from a source meet its target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlens.llm.common import join_alike
from txnlens.operators.ordering import with_positions
from txnlens.session import cut_lineage
from txnlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_PASSES = 2
SEED = 11
# The draw is a number of LEVELS digits of BITS bits. Each digit is decided in one pass, over fewer rows each time.
BITS = 10
LEVELS = 3


def fill_level(sources: DataFrame, words: float) -> float:
    """The words for each unit of weight at which all sources together take ``words``, none over its ``most``.

    Each round finds the sources that the level would overfill and shares what they leave among the
    others. If even all limits together are too little, the level is infinite.
    """
    level = 0.0
    while True:
        full = F.col("most") <= level * F.col("weight")
        held, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        if not weight:
            return float("inf")
        higher = (words - held) / weight
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def set_targets(sizes: DataFrame, weights: DataFrame, share: float, passes: float = MOST_PASSES) -> DataFrame:
    """Add ``target`` to the sources' ``source_size``: together ``share`` times all words, by ``weight``.

    No target is more than ``passes`` times its source. Sources that ``weights`` lacks take no part.
    """
    sources = cut_lineage(
        join_alike(sizes, weights.select("source", F.col("weight").cast("double")), "source").withColumn("most", F.col("source_size") * float(passes)), "sources"
    )
    words = sizes.agg(F.sum("source_size")).first()[0] or 0
    level = fill_level(sources, share * words)
    return sources.withColumn("target", F.least("most", level * F.col("weight")) if level < float("inf") else F.col("most"))


def find_cuts(records: DataFrame, wants: DataFrame) -> DataFrame:
    """Where the draw of each source ends, so that the records drawn before have the words it wants.

    ``records`` have ``source``, ``size`` and ``draw``; ``wants`` have ``source`` and ``want``. Returns
    ``source``, ``cut`` and ``part``: records with a smaller draw are taken whole, those at the cut in
    that part. A source that wants all its words has no row.
    """
    before = Window.partitionBy("source").orderBy("digits").rowsBetween(Window.unboundedPreceding, -1)
    for level in reversed(range(LEVELS)):
        digits = F.shiftright("draw", BITS * level)
        sums = records.groupBy("source", digits.alias("digits")).agg(F.sum("size").alias("size"))
        running = join_alike(sums.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))), wants, "source")
        ends = cut_lineage(running.where("before <= want AND want < before + size").select(
            "source", F.col("digits").alias("cut"), (F.col("want") - F.col("before")).alias("want"), F.col("size").alias("all")
        ), "cuts")
        if level:
            records = cut_lineage(join_alike(records, ends, "source").where(digits == F.col("cut")).select("source", "size", "draw"), "drawn")
            wants = ends.select("source", "want")
    return ends.select("source", "cut", (F.col("want") / F.col("all")).alias("part"))


def mix(docs: DataFrame, weights: DataFrame, share: float, passes: float = MOST_PASSES, seed: int = SEED) -> DataFrame:
    """How many words the mix takes of each document in ``docs`` (``doc_id``, ``source``, ``text``).

    ``weights`` has a ``weight`` above 0 for each ``source``; NULL is a source of its own. Returns
    ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``. Documents are taken from their
    start: ``taken`` words are ``taken / size`` repetitions, the last one cut. NULL, empty and blank
    texts have size 0. Rows that are equal in id and text are drawn together, and cut alike.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - BITS * LEVELS)
    records = cut_lineage(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), draw.alias("draw")
    ), "sizes")
    sizes = cut_lineage(records.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = set_targets(sizes, weights, share, passes)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = cut_lineage(targets.select(
        "source", "source_size", "target", whole.alias("whole"), F.round(F.col("target") - whole * F.col("source_size")).cast("long").alias("want")
    ), "targets")
    cuts = find_cuts(records, targets.select("source", "want")).withColumnRenamed("source", "_source")
    plan = cut_lineage(targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "plan")
    once_more = (
        F.when(F.col("cut").isNull() | (F.col("draw") < F.col("cut")), F.col("size"))
        .when(F.col("draw") == F.col("cut"), F.round(F.col("size") * F.col("part")).cast("long"))
        .otherwise(0)
    )
    taken = F.col("whole") * F.col("size") + F.when(F.col("want") > 0, once_more).otherwise(0)
    return join_alike(records, plan, "source").select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def repeat_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each repetition of a document, with unique ``doc_id``, that :func:`mix` takes.

    Adds ``repetition``, from 0. A cut repetition has the document's first words, joined by spaces.
    """
    left = F.col("taken") - F.col("repetition") * F.col("size")
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left.cast("int"))
    times = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    rows = docs.join(mixed.where("taken > 0").select("doc_id", "size", "taken"), "doc_id").withColumn("repetition", F.explode(times))
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(F.array_join(words, " "))
    return rows.withColumn("text", text).select(*docs.columns, "repetition")


def repeating_weights(sources: DataFrame, weights: list[int]) -> DataFrame:
    """Weigh the sources by these numbers in turn, in the order of their names, NULL last."""
    ordered = with_positions(sources.select("source").distinct(), [F.col("source").asc_nulls_last()])
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights)))
    weight: Column = reduce(lambda rest, i: F.when(turn == i, weights[i]).otherwise(rest), range(len(weights) - 1), F.lit(weights[-1]))
    return ordered.select("source", weight.alias("weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to one and a half times their words, the sources weighing 3, 1 and 2 in turn."""
    docs = read_table(spark, folder, "documents")
    return mix(docs, repeating_weights(docs, [3, 1, 2]), share=1.5)
