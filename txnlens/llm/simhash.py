"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; similar texts differ in few. It is cut into blocks so that two close
fingerprints must agree in some of them. Fingerprints are dealt out by these blocks, and those that
meet are verified by their distance. Copies of a text share a fingerprint and take part once.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.common import map_batches
from txnlens.operators.graph import connected_components
from txnlens.session import cut_lineage
from txnlens.sources.tables import read_table

SEED = 42
# Fingerprints compared in one task at most. Those of larger blocks meet again in finer ones: 16 blocks of
# which 13 agree leave 12 bits, so that no more than 4096 different fingerprints can share them.
GROUP = 4096
BITS = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the text's word shingles: a bit is set if it is in over half of the shingles' hashes."""
    tokens = (text or "").encode().lower().split()  # of bytes, both know ASCII letters and white space only
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = list(map(b" ".join, zip(*(tokens[i:] for i in range(words)))))
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(shingles), 50_000):
        hashes = b"".join(map(xxhash.xxh64_digest, shingles[i : i + 50_000], repeat(SEED)))
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(shingles)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row of ``docs``; NULL text counts as empty."""

    def compute(batch):
        return [pa.array([fingerprint(t.as_py(), words) for t in batch.column("text")], pa.int64())]

    return map_batches(docs.select("doc_id", "text"), ["doc_id"], "fingerprint long", lambda: compute)


def block_masks(blocks: int, agree: int) -> list[int]:
    """Masks of every choice of ``agree`` blocks, as signed longs."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, agree)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def group_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Link each fingerprint of a group to the first one that it reaches in steps of at most ``distance`` bits."""
    links, rest = [], values
    while len(rest) > 1:
        first, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= distance
            links += [(int(first), int(x)) for x in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def close_links(values: DataFrame, distance: int, blocks: int, agree: int, most: int | None) -> tuple[DataFrame, DataFrame]:
    """Links between the distinct fingerprints ``values``, and the keys of groups with over ``most`` of them."""
    keyed = values.select("value", F.posexplode(F.lit(block_masks(blocks, agree))).alias("part", "mask")).select(
        "value", "part", F.col("value").bitwiseAND(F.col("mask")).alias("bits")
    )

    def run(batches):
        held: list[np.ndarray] = []
        size, last = 0, None

        def linked():
            if size > 1 and (most is None or size <= most):
                yield from group_links(np.concatenate(held), distance)

        def batch_of(links):
            a, b = zip(*links)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            value, part, bits = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(value):
                continue
            links = []
            starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (bits[1:] != bits[:-1])])
            ends = np.r_[starts[1:], len(value)]
            for start, end in zip(starts, ends) if len(starts) < 3 else [
                (starts[0], ends[0]), *((s, e) for s, e in zip(starts[1:-1], ends[1:-1]) if e - s > 1), (starts[-1], ends[-1])
            ]:
                key = (int(part[start]), int(bits[start]))
                if key != last:
                    links += linked()
                    held, size, last = [], 0, key
                if most is None or size <= most:
                    held.append(value[start:end])
                size += end - start
            if links:
                yield batch_of(links)
        if links := list(linked()):
            yield batch_of(links)

    links = keyed.repartition("part", "bits").sortWithinPartitions("part", "bits").mapInArrow(run, "a long, b long")
    if most is None:
        return links, values.limit(0)
    crowded = keyed.groupBy("part", "bits").count().where(F.col("count") > most)
    return links, keyed.join(crowded, ["part", "bits"], "left_semi").select("value").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` (up to 3) bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the group, for each
    row. Texts without words share the fingerprint zero. Rows with a NULL id take part but never
    name a group, unless it has no other id.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be from 0 to 3: the blocks find no others for certain")
    marked = cut_lineage(fingerprints(docs, words), "fingerprints")
    values = marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("first_id"))
    links, crowded = close_links(values.select("value"), distance, blocks=5, agree=2, most=GROUP)
    finer, _ = close_links(crowded, distance, blocks=16, agree=13, most=None)
    groups = cut_lineage(
        values.join(connected_components(links.union(finer)), values.value == F.col("node"), "left")
        .select("value", "first_id", F.coalesce("component", "value").alias("component")), "groups"
    )
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "component").select(F.col("value").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, as 16 hexadecimal digits, and the group of near-duplicates that it is in."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
