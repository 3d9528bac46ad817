"""A hash tree over a dataset: one digest that vouches for every record, and proofs for each.

Each source has a tree whose leaves are its documents' digests by id, and the sources' roots are the
leaves of one more tree. A node is the digest of up to three neighbours' digests, put together.

Leaves are grouped into superblocks of consecutive positions. On the way up, each superblock becomes
one node, and these nodes form superblocks again, until a tree has one node. On the way down, each
superblock meets the path from its own node to the root and extends it to all of its members. So a
task never holds more than one superblock, however large a source is.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.common import join_alike
from txnlens.operators.ordering import with_positions
from txnlens.session import cut_lineage
from txnlens.sources.tables import read_table

ARITY = 3
# Levels of the tree within a superblock, which has ARITY ** LEVELS members at most.
LEVELS = 7

NODES = "tree long, position long, count long, digest string"
PATHS = "tree long, position long, before array<string>, after array<string>, subroot string, root string"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_within(count: int) -> int:
    """Levels that a superblock adds to a tree of ``count`` nodes: up to the root, or LEVELS."""
    levels = 0
    while count > 1 and levels < LEVELS:
        count = -(-count // ARITY)
        levels += 1
    return levels


def grow(digests: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level, from ``digests`` up."""
    grown = [digests]
    for _ in range(levels):
        below = grown[-1]
        grown.append([digest("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
    return grown


def siblings(grown: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """For each level above member ``at``, the digests before and after its own in its run."""
    before, after = [], []
    for nodes in grown[:-1]:
        first = at - at % ARITY
        before.append("".join(nodes[first:at]))
        after.append("".join(nodes[at + 1 : first + ARITY]))
        at //= ARITY
    return before, after


def fold(leaf: str, before: list[str], after: list[str]) -> str:
    """The root that a leaf leads to with these siblings."""
    for left, right in zip(before, after):
        leaf = digest(left + leaf + right)
    return leaf


def superblock() -> Column:
    return F.floor(F.col("position") / ARITY**LEVELS)


def raise_nodes(nodes: DataFrame) -> DataFrame:
    """Turn each superblock of ``nodes`` into one node of the next stage."""

    def run(key, block: pd.DataFrame) -> pd.DataFrame:
        count = int(block["count"].iloc[0])
        top = grow(block.sort_values("position")["digest"].tolist(), levels_within(count))[-1]
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "count": [-(-count // ARITY**LEVELS)], "digest": top})

    return nodes.select("tree", "position", "count", "digest", superblock().alias("block")).groupBy("tree", "block").applyInPandas(run, NODES)


def build(leaves: DataFrame) -> list[DataFrame]:
    """All stages of the trees, the last with one node for each tree."""
    stages = [leaves]
    while len(stages) == 1 or (stages[-1].agg(F.max("count")).first()[0] or 0) > 1:
        stages.append(cut_lineage(raise_nodes(stages[-1]), "nodes"))
    return stages


def with_paths(block: pd.DataFrame, outer: pd.DataFrame):
    """Sort a superblock's members, and give each its whole path to the root."""
    block, above = block.sort_values("position"), outer.iloc[0]
    grown = grow(block["digest"].tolist(), levels_within(int(block["count"].iloc[0])))
    paths = [siblings(grown, at) for at in range(len(block))]
    return block, above, [(before + list(above["before"]), after + list(above["after"])) for before, after in paths]


def extend(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Extend the path of a superblock's node to its members."""
    block, above, paths = with_paths(block, outer)
    return pd.DataFrame({
        "tree": block["tree"], "position": block["position"], "before": [p[0] for p in paths], "after": [p[1] for p in paths],
        "subroot": above["subroot"], "root": above["root"],
    })


def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Digest each leaf's proof, and fold the digest presented for it up to the root."""
    block, above, paths = with_paths(block, outer)
    folded = [fold(leaf, *path) for leaf, path in zip(block["presented"], paths)]
    return pd.DataFrame({
        "doc_id": block["doc_id"].astype("Int64"), "leaf": block["digest"], "subroot": above["subroot"], "root": above["root"],
        "proof_sha256": [digest("".join(a + b for a, b in zip(*path))) for path in paths],
        "folded_root": folded, "verified": [root == above["root"] for root in folded],
    })


def exchange(nodes: DataFrame, paths: DataFrame, work, schema: str) -> DataFrame:
    """Bring each superblock of ``nodes`` together with the path of its own node."""
    members = nodes.withColumn("block", superblock()).groupBy("tree", "block")
    outer = paths.withColumnRenamed("position", "block").groupBy("tree", "block")
    return members.cogroup(outer).applyInPandas(work, schema)


def descend(stages: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Extend the paths of the trees' roots down to the members of the first of ``stages``."""
    for nodes in reversed(stages[:-1]):
        paths = cut_lineage(exchange(nodes, paths, extend, PATHS), "paths")
    return paths


def verify(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check what is presented for each against it.

    ``leaves`` have ``doc_id``, ``source``, ``leaf`` and ``presented``, both digests as text. A tree
    has the leaves of a source in the order of ``doc_id``, NULL first, equal ids by their digests. A NULL source
    is a source and comes first. Returns ``doc_id``, ``leaf``, ``subroot`` (the source's root), ``root``,
    ``proof_sha256`` (the digest of the leaf's siblings from the leaf to the root), ``folded_root`` (the
    root that the presented digest leads to) and ``verified``. Repeated rows are leaves each.
    """
    placed = with_positions(leaves.select("doc_id", "source", "leaf", "presented"), ["source", "doc_id", "leaf", "presented"])
    trees = cut_lineage(placed.groupBy("source").agg((F.min("position") - 1).alias("tree"), F.count("*").alias("count")), "trees")
    members = cut_lineage(join_alike(placed, trees, "source").select(
        "tree", (F.col("position") - 1 - F.col("tree")).alias("position"), "count", F.col("leaf").alias("digest"), "doc_id", "presented"
    ), "leaves")
    stages = build(members)
    subroots = with_positions(stages[-1].select("tree", "digest"), ["tree"]).withColumnRenamed("tree", "source_tree")
    subroots = subroots.withColumn("position", F.col("position") - 1)
    number = stages[-1].agg(F.count("*").alias("count"))  # one row
    top = build(cut_lineage(subroots.crossJoin(F.broadcast(number)).select(F.lit(0).cast("long").alias("tree"), "position", "count", "digest", "source_tree"), "subroots"))
    nothing = F.array().cast("array<string>")
    root = top[-1].select("tree", "position", nothing.alias("before"), nothing.alias("after"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    paths = descend(top, root).drop("tree", "subroot").join(top[0].select("position", F.col("source_tree").alias("tree"), F.col("digest").alias("subroot")), "position")
    paths = paths.withColumn("position", F.lit(0).cast("long")).select("tree", "position", "before", "after", "subroot", "root")
    return exchange(members, descend(stages[1:], paths), prove, PROOFS)


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record's values in order, each with its length in bytes, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest of all, after line ends were deleted from half of them."""
    docs = read_table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaf = record_digest(*fields, F.col("text"))
    presented = F.when(tampered, record_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))).otherwise(F.col("leaf"))
    return verify(docs.withColumn("leaf", leaf).withColumn("presented", presented))
