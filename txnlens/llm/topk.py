"""Exact search for the largest inner products.

Vectors are rotated so that their first components carry most of their length, and sorted by
length. For a query, Cauchy-Schwarz bounds what a vector can score from its length alone, and after
the first components from the lengths of the rest. Only vectors whose bound reaches the query's
k-th best score so far are computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlens.session import cut_lineage
from txnlens.sources.tables import read_table

# Rows in a block of vectors and of queries: what one step of one task compares.
VECTOR_BLOCK = 2048
QUERY_BLOCK = 1024
# Share of the squared length that the first rotated components should carry.
HEAD_ENERGY = 0.8


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``scale`` rounded down, of the complete vectors.

    Vectors that are NULL or empty, or have a NULL or non-finite component, are left out.
    """
    x = F.col("embedding").cast("array<double>")
    whole = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    return vectors.where(whole & (F.size(x) > 0)).select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors end in zeros."""
    lengths = np.asarray(column.value_lengths())
    values = np.asarray(column.flatten(), np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def rotation(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Right singular vectors of all rows, and how many of them carry most of the length.

    They come from the sum of the rows' outer products, whose size is fixed.
    """

    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            m = matrix_of(batch.column(0), width)
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total))], names=["i", "sums"])

    rows = vectors.select("vector").mapInArrow(run, "i int, sums array<double>")
    sums = rows.select("i", F.posexplode("sums").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).collect()
    gram = np.zeros((width, width))
    for r in sums:
        gram[r["i"], r["j"]] = r["x"]
    turned, energy, _ = np.linalg.svd(gram)
    share = np.cumsum(energy) / max(energy.sum(), 1e-300)
    return turned, min(width, int(np.searchsorted(share, HEAD_ENERGY)) + 1)


def search_block(ids, rows, query_ids, queries, least, turned, head, k):
    """The k best rows of a block for each query, as arrays of query, row and score.

    ``least`` has a score for each query that k rows are known to reach.
    """
    lengths = np.linalg.norm(rows, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, rows, lengths = ids[order], rows[order], lengths[order]
    turned_rows, turned_queries = rows @ turned, queries @ turned
    row_rest = np.linalg.norm(turned_rows[:, head:], axis=1)
    query_rest = np.linalg.norm(turned_queries[:, head:], axis=1)
    query_lengths = np.linalg.norm(queries, axis=1)
    slack = 1e-9 * (1 + query_lengths * (lengths[0] if len(lengths) else 0))  # rounding of the rotated sums
    least, found = least.astype(np.float64), []
    best = [np.empty((0, 2), np.int64)] * len(queries)
    for start in range(0, len(rows), 512):
        part = slice(start, start + 512)
        alive = np.flatnonzero(query_lengths * lengths[start] + slack >= least)
        if not len(alive):
            break
        bound = turned_queries[alive, :head] @ turned_rows[part, :head].T + np.outer(query_rest[alive], row_rest[part])
        for q, near in zip(alive, bound + slack[alive, None] >= least[alive, None]):
            near = np.flatnonzero(near) + start
            near = near[ids[near] != query_ids[q]]
            if not len(near):
                continue
            scores = np.rint(rows[near] @ queries[q]).astype(np.int64)
            both = np.concatenate([best[q], np.stack([scores, ids[near]], 1)])
            best[q] = both[np.lexsort((both[:, 1], -both[:, 0]))[:k]]
            if len(best[q]) == k:
                least[q] = max(least[q], best[q][-1, 0])
    for q, rows_ in enumerate(best):
        found += [(query_ids[q], i, s) for s, i in rows_]
    return found


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both hold ``vec_id`` and ``vector`` (integers). A query doesn't find its own id; ties go to the
    smaller id. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, fewer than ``k`` rows if
    there are no more. Repeated rows are found each.
    """
    vectors = cut_lineage(vectors.withColumn("size", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    turned, head = rotation(vectors, width)
    count = max(1, -(-queries.count() // QUERY_BLOCK))

    def scores(rows: DataFrame, asked: DataFrame) -> DataFrame:
        """Candidates of each block of ``rows`` for each query in ``asked``, all blocks against all."""

        def pack(batches):
            for batch in batches:
                for i in range(0, batch.num_rows, VECTOR_BLOCK):
                    part = batch.slice(i, VECTOR_BLOCK)
                    ids, m = np.asarray(part.column(0), np.int64), matrix_of(part.column(1), width)
                    yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([m.tobytes()])], names=["ids", "rows"])

        def compare(batches):
            for batch in batches:
                for ids, rows, block in zip(*batch.columns):
                    query_ids, vectors_, least = (block.values.field(n) for n in ("vec_id", "vector", "least"))
                    found = search_block(
                        np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(rows.as_buffer()).reshape(-1, width),
                        np.asarray(query_ids, np.int64), matrix_of(vectors_, width), np.asarray(least, np.float64), turned, head, k,
                    )
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["query_id", "vec_id", "score"])

        blocks = rows.select("vec_id", "vector").mapInArrow(pack, "ids binary, rows binary")
        blocks = blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
        sets = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("block")).agg(
            F.collect_list(F.struct("vec_id", "vector", "least")).alias("queries")
        )
        return blocks.join(sets, "block").select("ids", "rows", "queries").mapInArrow(compare, "query_id long, vec_id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # The longest vectors score first; what they reach lets all blocks skip most rows.
    longest = vectors.orderBy(F.desc("size"), "vec_id").limit(VECTOR_BLOCK)
    first = scores(longest, queries.withColumn("least", F.lit(float("-inf"))))
    reached = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
    asked = queries.join(reached, queries.vec_id == reached.query_id, "left").select(
        "vec_id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least")
    )
    found = scores(vectors.repartitionByRange(F.desc("size")).sortWithinPartitions(F.desc("size")), cut_lineage(asked, "queries"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector, among all other vectors."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))
