"""Remove passages that occur more than once in a corpus, to the byte.

A byte goes if a string of ``length`` bytes around it also starts anywhere else. Sorting the
suffixes of a corpus puts equal strings side by side, but few suffixes can have an equal one. So:

1. Every string of ``length`` bytes is known by an anchor: of the shorter strings inside it, the one
   with the smallest hash. Equal strings have equal anchors in the same place. Neighbouring strings
   mostly share an anchor, and form one stretch of text.
2. Stretches whose anchor occurs once are unique. Equal stretches are collapsed into one.
3. The suffixes of the stretches that are left are range-partitioned by the text at their anchor
   (Spark samples the splitters), sorted within each anchor, and compared with their neighbours.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.common import map_batches
from txnlens.session import cut_lineage
from txnlens.sources.tables import read_table

LENGTH = 400
# Different stretches around one anchor that one task sorts. Strings around more frequent anchors are
# counted by their digests instead, so that they spread over all tasks, in blocks of this many.
SORTED = 1000
BLOCK = 16
# Bytes that the sort compares at once.
PIECE = 100

BASE, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
DOC_KEY = ["doc", "version"]


class Hashes:
    """Hashes of any substrings of a text, from running sums of its bytes times powers of a base."""

    powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        if len(self.powers[0]) < size:
            for k, base in enumerate((BASE, INVERSE)):
                factors = np.full(2 * size, base, np.uint64)
                factors[0] = 1
                self.powers[k] = np.multiply.accumulate(factors)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[0][: size - 1], out=self.sums[1:])

    def of(self, starts, ends) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.powers[1][starts]
        found ^= found >> np.uint64(29)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours, from running minima within blocks of that width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def stretches(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Group the starts of all strings of ``length`` bytes by their anchor.

    Returns the first and last start of each stretch, its anchor's position and hash, the stretch's
    hash, and whether its strings also start elsewhere in the text. Of strings that repeat within
    the text, in passages so repetitive that they would have an anchor every few bytes, only the
    first take part; the others are returned as repeated at once.
    """
    count = len(data) - length + 1
    gram = max(1, length * 8 // 25)
    hashes = Hashes(np.frombuffer(data, np.uint8))
    places = np.arange(len(data) - gram + 1, dtype=np.int64)
    bits = np.uint64(max(1, len(data).bit_length()))
    ranked = (hashes.of(places, places + gram) >> bits << bits) | places.astype(np.uint64)
    anchor = (sliding_minimum(ranked, length - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], count] - 1
    repeated = np.zeros(len(first), bool)
    if len(first) * 16 > count + 400:
        starts = np.arange(count)
        _, earliest, which, times = np.unique(hashes.of(starts, starts + length), return_index=True, return_inverse=True, return_counts=True)
        # A stretch is cut where its strings change between new, repeated and seen before.
        state = np.where(earliest[which] != starts, 2, np.where(times[which] > 1, 1, 0))
        first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) & (state[1:] != 2) | (state[1:] != state[:-1])])
        last = np.r_[first[1:], count] - 1
        repeated = state[first] > 0
        anchor = np.where(state == 2, -1, anchor)
    at = anchor[first]
    known = np.where(at >= 0, at, 0)
    return first, last, at, hashes.of(known, known + gram), hashes.of(first, last + length), repeated


def find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """A row for each stretch of the texts: where it is, its anchor's hash and its own."""
    schema = "doc long, version long, first int, last int, anchor int, gram long, stretch long, repeated boolean"
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        for batch in batches:
            rows, found = 0, []
            for doc, version, text in zip(*(batch.column(c) for c in range(3))):
                data = text.as_buffer()
                if data is None or data.size < length:
                    continue
                parts = stretches(data, length)
                found.append((np.full(len(parts[0]), doc.as_py()), np.full(len(parts[0]), version.as_py()), *parts))
                rows += len(parts[0])
                if rows > 50_000:
                    yield packed(found)
                    rows, found = 0, []
            if found:
                yield packed(found)

    def packed(found):
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.RecordBatch.from_arrays([
            pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(t) for c, t in zip(columns, types)
        ], names=names)

    return docs.select(*DOC_KEY, "data").mapInArrow(run, schema)


def multikey_quicksort(suffixes: list[tuple[bytes, int, int]], length: int) -> list[tuple[bytes, int, int]]:
    """Sort by the first ``length`` bytes, a piece at a time: what equals the pivot goes on with its next piece."""
    done, waiting = [], [(suffixes, 0)]
    while waiting:
        group, at = waiting.pop()
        if len(group) < 2 or at >= length:
            done += group
            continue
        pivot = group[len(group) // 2][0][at : at + PIECE]
        less, same, more = [], [], []
        for suffix in group:
            piece = suffix[0][at : at + PIECE]
            (same if piece == pivot else less if piece < pivot else more).append(suffix)
        waiting += [(more, at), (same, at + PIECE), (less, at)]
    return done


def repeated_starts(group: list[tuple[int, int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """Which strings around one anchor occur in several stretches.

    ``group`` holds each stretch's number, anchor offset, number of strings and text. Strings that
    are equal start equally far before the anchor; for each such distance their suffixes are sorted
    and compared with the next. Returns (number, first, last) of the repeated starts in a stretch.
    """
    found: dict[int, list[int]] = {}
    for before in range(min(a - n + 1 for _, a, n, _ in group), max(a for _, a, _, _ in group) + 1):
        suffixes = [(text[a - before : a - before + length], k, a - before) for k, a, n, text in group if 0 <= a - before < n]
        suffixes = multikey_quicksort(suffixes, length)
        for (one, k, i), (other, m, j) in zip(suffixes, suffixes[1:]):
            if one == other:
                found.setdefault(k, []).append(i)
                found.setdefault(m, []).append(j)
    runs = []
    for k, starts in found.items():
        starts = sorted(set(starts))
        for _, run in groupby(enumerate(starts), lambda x: x[1] - x[0]):
            run = [s for _, s in run]
            runs.append((k, run[0], run[-1]))
    return runs


def sort_suffixes(parts: DataFrame, length: int) -> DataFrame:
    """Sort the suffixes of different stretches with equal anchors; return the starts of repeated strings."""

    def run(batches):
        held, last = [], None

        def solved():
            rows = [(*held[k][:2], held[k][2] + a, held[k][2] + b) for k, a, b in repeated_starts([(k, *h[3:]) for k, h in enumerate(held)], length)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=[*DOC_KEY, "first", "last"]) if rows else None

        for batch in batches:
            for doc, version, first, offset, strings, text, leading in zip(*(c.to_pylist() for c in batch.columns)):
                if leading != last:
                    if len(held) > 1 and (rows := solved()):
                        yield rows
                    held, last = [], leading
                held.append((doc, version, first, offset, strings, text))
        if len(held) > 1 and (rows := solved()):
            yield rows

    count = max(1, int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (
        parts.select(*DOC_KEY, "first", "offset", "strings", "text", "leading")
        .repartitionByRange(count, "leading").sortWithinPartitions("leading")
        .mapInArrow(run, "doc long, version long, first int, last int")
    )


def count_strings(parts: DataFrame, length: int) -> DataFrame:
    """Starts of repeated strings around very frequent anchors, found by counting instead of sorting.

    Each stretch is cut into blocks of neighbouring starts, at fixed distances before the anchor.
    All strings of a block contain its core: if that is unique, none repeats. If the whole block
    occurs again, all do. Only blocks between the two are counted string by string.
    """
    width = min(BLOCK, length)
    latest = F.col("offset") - F.col("block") * width
    start, end = F.greatest(latest - width + 1, F.lit(0)), F.least(latest, F.col("strings") - 1)
    blocks = cut_lineage(
        parts.withColumn("block", F.explode(F.sequence(
            F.floor((F.col("offset") - F.col("strings") + 1) / width).cast("int"), F.floor(F.col("offset") / width).cast("int")
        ))).select(
            *DOC_KEY, (F.col("first") + start).alias("first"), (F.col("first") + end).alias("last"),
            F.md5(F.substring("text", latest + 1, F.lit(length - width + 1))).alias("core"),
            F.substring("text", start + 1, end - start + length).alias("text"),
        ).withColumn("whole", F.md5("text")), "blocks"
    )
    wholes = cut_lineage(blocks.groupBy("core", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct(*DOC_KEY, "first", "last", "text")).alias("one")
    ), "blocks")
    copies = blocks.join(wholes.where("times > 1").select("core", "whole"), ["core", "whole"]).select(*DOC_KEY, "first", "last")
    cores = cut_lineage(wholes.groupBy("core").count().where("count > 1").select("core"), "cores")
    strings = wholes.join(cores, "core").select("one.*").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("first"))))
    strings = cut_lineage(strings.select(
        *DOC_KEY, (F.col("first") + F.col("i")).alias("first"), F.md5(F.substring("text", F.col("i") + 1, F.lit(length))).alias("string")
    ), "strings")
    repeated = strings.join(strings.groupBy("string").count().where("count > 1").select("string"), "string")
    return copies.union(repeated.select(*DOC_KEY, "first", F.col("first").alias("last")))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``first`` and ``last`` starts of repeated strings in the texts of ``docs`` (``doc``, ``version``, ``data``)."""
    found = find_stretches(docs, length)
    candidates = found.where("anchor >= 0")
    # Counts are stored before they are joined, so that Spark can split the rows of a frequent anchor.
    shared = cut_lineage(candidates.groupBy("gram").count().where("count > 1").select("gram"), "anchors")
    kept = cut_lineage(candidates.join(shared, "gram"), "stretches")
    here = found.where("repeated").select(*DOC_KEY, "first", "last")

    equal = kept.groupBy("gram", "stretch").agg(
        F.count("*").alias("times"), F.min(F.struct(*DOC_KEY, "first", "last", "anchor")).alias("one")
    )
    equal = cut_lineage(equal, "equal-stretches")
    copies = kept.join(equal.where("times > 1").select("gram", "stretch"), ["gram", "stretch"]).select(*DOC_KEY, "first", "last")

    variants = cut_lineage(equal.groupBy("gram").agg(F.count("*").alias("variants")).where("variants > 1"), "variants")
    open_ = equal.join(variants, "gram").select("one.*", (F.col("variants") > SORTED).alias("crowded"))
    wanted = open_.groupBy(*DOC_KEY).agg(F.collect_list(F.struct("first", "last", "anchor", "crowded")).alias("wanted"))

    def piece(start: Column, size: Column) -> Column:
        return F.substring("data", start + 1, size)

    gram = max(1, length * 8 // 25)
    parts = cut_lineage(
        docs.join(wanted, DOC_KEY).select(*DOC_KEY, "data", F.explode("wanted").alias("w")).select(
            *DOC_KEY, "w.first", "w.crowded", (F.col("w.anchor") - F.col("w.first")).alias("offset"),
            (F.col("w.last") - F.col("w.first") + 1).alias("strings"),
            piece(F.col("w.first"), F.col("w.last") - F.col("w.first") + length).alias("text"),
            piece(F.col("w.anchor"), F.lit(gram)).alias("leading"),
        ), "suffixes"
    )
    sorted_ = sort_suffixes(parts.where("NOT crowded"), length)
    counted = count_strings(parts.where("crowded"), length)
    return here.union(copies).union(sorted_).union(counted)


def remove_repeats(docs: DataFrame, keep: list[str], length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """Remove from each whole text every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Returns the columns ``keep`` of ``docs`` as the struct ``row``, and ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes. With ``as_text``, ``kept`` is a
    string without the characters of which only a part remains. ``docs`` must have ``doc_id`` and
    ``text``. Matches don't cross texts, and all copies go. A NULL text is empty. Repeated rows are
    copies of each other.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"), F.xxhash64("doc_id", "text").alias("version"),
        data.alias("data"), F.struct(*keep).alias("row"),
    )
    spans = repeated_spans(keyed.select(*DOC_KEY, "data"), length).groupBy(*DOC_KEY).agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def compute(batch):
        out = []
        for data, spans in zip(batch.column("data"), batch.column("spans").to_pylist()):
            view, merged = memoryview(data.as_buffer()), []
            for first, last in sorted((s["first"], s["last"] + length) for s in spans or ()):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], last)
                else:
                    merged.append([first, last])
            edges = [0, *(x for run in merged for x in run), len(view)]
            parts = [bytes(view[a:b]) for a, b in zip(edges[::2], edges[1::2])]
            kept = "".join(p.decode("utf-8", "ignore") for p in parts) if as_text else b"".join(parts)
            out.append((len(view), sum(b - a for a, b in merged), len(merged), kept))
        kind = pa.string() if as_text else pa.binary()
        return [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), kind))]

    joined = keyed.join(spans, DOC_KEY, "left")
    return map_batches(joined, ["row"], f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}", lambda: compute)


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digest of every document without the passages that repeat anywhere."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"])
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
