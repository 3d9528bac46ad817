"""Connected components of a graph given by its links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.session import cut_lineage


def _smallest_neighbours(pairs: DataFrame) -> DataFrame:
    """The smallest ``b`` of each ``a``.

    It is stored, as Spark only splits a hot key of a join whose sides come straight from a table or shuffle.
    """
    return cut_lineage(pairs.groupBy("a").agg(F.min("b").alias("least")), "least")


def connected_components(links: DataFrame) -> DataFrame:
    """Name each node of ``links`` (columns ``a`` and ``b``) by the smallest node that it can reach.

    Alternates between moving every node's larger and smaller neighbours to its smallest one, which
    takes about as many rounds as the logarithm of the longest chain. Each round is written to the
    shared folder. Returns ``node`` and ``component``; nodes without links don't appear.
    """
    # In every pair, ``a`` is the larger node.
    pairs = cut_lineage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"
    )
    before = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
        before = now
        least = _smallest_neighbours(pairs).withColumnRenamed("a", "b")
        pairs = cut_lineage(pairs.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct(), "links")
        least = _smallest_neighbours(pairs)
        smaller = pairs.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = cut_lineage(smaller.union(least).distinct(), "links")
