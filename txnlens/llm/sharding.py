"""Deal records out to shards of nearly equal size through a fixed number of virtual slots.

A record's slot follows from its id and text. Which shard a slot belongs to is stored in a small map
with versions; rebalancing edits the map and moves only the slots that it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlens.session import cut_lineage
from txnlens.sources.tables import read_table

SLOTS = 8192
SHARDS = 16


def slot_of(*key: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record by the columns ``key``; only rows that are equal in all of them share one for certain."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Rows and bytes (column ``size``) of every slot that has records (column ``slot``)."""
    return records.groupBy("slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))


def largest_slots_first() -> Column:
    """Aggregate of all slots into one sorted array; there are only as many as the fixed number of slots."""
    return F.sort_array(F.collect_list(F.struct(F.col("bytes"), (-F.col("slot")).alias("below"), F.col("rows"))), asc=False)


def place(state: Column, slot: Column) -> Column:
    """Add a slot to the shard with the fewest bytes."""
    least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
    return F.struct(
        F.transform(state["loads"], lambda load, i: load + F.when(i == least, slot["bytes"]).otherwise(0)).alias("loads"),
        F.concat(state["chosen"], F.array(least)).alias("chosen"),
    )


def assign_slots(sizes: DataFrame, shards: int = SHARDS, version: int = 1) -> DataFrame:
    """A new map from slots to shards: the largest slot first, each to the shard with the fewest bytes.

    ``sizes`` has a row for each slot at most, so one row can hold them all. Equal slots go by their
    number, equal shards too. Returns ``version``, ``slot``, ``shard``, ``bytes`` and ``rows``.
    """
    empty = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("chosen")
    )

    placed = sizes.agg(largest_slots_first().alias("slots")).select(
        F.explode(F.arrays_zip("slots", F.aggregate("slots", empty, place)["chosen"].alias("chosen"))).alias("one")
    )
    return placed.select(
        F.lit(version).alias("version"), (-F.col("one.slots.below")).alias("slot"), F.col("one.chosen").alias("shard"),
        F.col("one.slots.bytes").alias("bytes"), F.col("one.slots.rows").alias("rows"),
    )


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int = SHARDS, tolerance: float = 0.01) -> DataFrame:
    """The next version of ``slot_map`` for new ``sizes``, which moves few slots.

    Each shard keeps its slots, the largest first, up to ``1 + tolerance`` times the mean shard. Only
    the slots beyond, new ones and those of removed shards move, to where there is room, in one
    pass. Returns the columns of :func:`assign_slots`.
    """
    mean = sizes.agg((F.sum("bytes") / shards).alias("mean"))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot").rowsBetween(Window.unboundedPreceding, 0)
    known = sizes.join(slot_map.where(F.col("shard") < shards).select("slot", "shard"), "slot", "left").crossJoin(F.broadcast(mean))
    stays = F.col("shard").isNotNull() & (F.sum("bytes").over(largest_first) <= (1 + tolerance) * F.col("mean"))
    marked = known.select("slot", "bytes", "rows", F.when(stays, F.col("shard")).alias("shard"))
    kept = marked.where("shard IS NOT NULL")
    loads = kept.groupBy("shard").agg(F.sum("bytes").alias("load")).agg(F.map_from_entries(F.collect_list(F.struct("shard", "load"))).alias("kept"))
    empty = F.struct(
        F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.coalesce(F.col("kept")[i], F.lit(0).cast("long"))).alias("loads"),
        F.array().cast("array<int>").alias("chosen"),
    )

    moved = marked.where("shard IS NULL").agg(largest_slots_first().alias("slots")).crossJoin(loads).select(
        F.explode(F.arrays_zip("slots", F.aggregate("slots", empty, place)["chosen"].alias("chosen"))).alias("one")
    )
    version = slot_map.agg((F.max("version") + 1).alias("version"))
    both = kept.select("slot", "shard", "bytes", "rows").union(
        moved.select(-F.col("one.slots.below"), F.col("one.chosen"), F.col("one.slots.bytes"), F.col("one.slots.rows"))
    )
    return both.crossJoin(F.broadcast(version)).select("version", "slot", "shard", "bytes", "rows")


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``position``, a record's place in its shard without gaps from 0.

    Slots follow each other within a shard, so only the records of one slot are sorted together.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size")
    return records.join(F.broadcast(starts), "slot").withColumn("position", F.col("first") + F.row_number().over(within) - 1).drop("first")


def shard_documents(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """Place every document, its size being its UTF-8 bytes plus 1; also returns the slot map.

    NULL text counts as empty. Rows with a NULL or repeated id are spread by their texts; repeated rows are placed each.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    records = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("slot", slot_of("doc_id", "text_crc32", "size", slots=slots)), "shards")
    slot_map = cut_lineage(assign_slots(slot_sizes(records), shards), "slot-map")
    return place_records(records, slot_map), slot_map


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes, and number them within each."""
    placed, _ = shard_documents(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"),
    )
