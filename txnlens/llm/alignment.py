"""Align two tokenizers' tokens of the same text, and count which tokens stand for each other.

Both tokenizers cut the same bytes, so an alignment is a merge of two sorted lists of token ends.
The merge is divided into pieces of equal work: a binary search along each diagonal of the merge path
finds how many ends of either list lie before it. Pieces know nothing of each other. Each emits the
overlaps of its tokens and the places where both tokenizers end a token; put in a row, these places
divide the text into groups, also where a group reaches over several pieces.

Documents are aligned in blocks. Only the different pairs of tokens in a block, not each overlap, are
counted and looked up across the corpus.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from txnlens.session import cut_lineage
from txnlens.sources.tables import read_table

# Characters of text aligned together (or one longer document), and token ends in a piece of the merge.
BLOCK_CHARS = 3_000_000
PIECE_ENDS = 1 << 18

ALIGNED = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("places", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
    ("pairs", pa.list_(pa.int64())),
])
ALIGNED_DDL = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, places array<int>, times array<int>, pairs array<long>"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def cross_diagonals(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``d`` elements of the merged lists come from ``a``, for each diagonal ``d``; equal ones of ``a`` go first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        earlier = np.zeros(len(diagonals), bool)
        earlier[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & earlier, middle + 1, low), np.where(open_ & ~earlier, middle, high)
    return low


def align_piece(a: np.ndarray, b: np.ndarray, first: tuple[int, int], last: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The overlaps that end in one piece of the merge: token of ``a``, token of ``b``, and whether both end there."""
    (i, j), (k, m) = first, last
    start = max(a[i - 1] if i else 0, b[j - 1] if j else 0)  # up to here, earlier pieces have it
    ends = np.concatenate([a[i:k], b[j:m]])
    ends.sort(kind="stable")
    ends = ends[np.r_[True, ends[1:] != ends[:-1]] & (ends > start)]
    left, right = i + np.searchsorted(a[i:k], ends), j + np.searchsorted(b[j:m], ends)
    return left, right, (a[np.minimum(left, len(a) - 1)] == ends) & (b[np.minimum(right, len(b) - 1)] == ends)


def align(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps of tokens with the ends ``a`` and ``b``, in the order of the text, from independent pieces."""
    total = len(a) + len(b)
    diagonals = np.append(np.arange(0, total, size), total)
    from_a = cross_diagonals(a, b, diagonals)
    cuts = list(zip(from_a.tolist(), (diagonals - from_a).tolist()))
    pieces = [align_piece(a, b, first, last) for first, last in zip(cuts, cuts[1:])]
    return tuple(np.concatenate(parts) for parts in zip(*pieces)) if pieces else (np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool))


class Tokens:
    """A vocabulary's token bytes and how an id is written before either of two separators."""

    def __init__(self, tokens: list[bytes], within: str, after: str):
        self.bytes = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.written = [f"{i}{mark}" for i in range(len(tokens)) for mark in (within, after)]

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a model stands for."""
    pieces = [(model.is_byte(i), model.id_to_piece(i)) for i in range(model.vocab_size())]
    return [bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for is_byte, p in pieces]


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens of a block of documents."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a = Tokens([token for token, _ in sorted(ranks.items(), key=lambda r: r[1])], ",", "|")
        self.b = Tokens(piece_bytes(self.second), ",", ";")
        self.written = self.a.written + self.b.written

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids; none if either does not keep the text's bytes."""
        if not text:
            return [], []
        first, second, data = self.first.encode_ordinary(" " + text), self.second.encode(text, num_threads=1), (" " + text).encode()
        return (first, second) if self.a.spell(first) == data == self.b.spell(second) else ([], [])

    def align_block(self, block: int, names: list, texts: list[str | None]) -> list[pa.RecordBatch]:
        """A row for each document with its links, as places among the pairs of the block, and a row with these pairs."""
        a_ids, b_ids, n_a, n_b = [], [], [], []
        for text in texts:
            a, b = self.encode(text)
            a_ids.append(np.array(a, np.int64))
            b_ids.append(np.array(b, np.int64))
            n_a.append(len(a))
            n_b.append(len(b))
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        left, right, closes = align(np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b]))
        pairs, places, times = np.unique(a[left] * len(self.b.bytes) + b[right], return_inverse=True, return_counts=True)
        # Each group is its tokens of the first tokenizer, then those of the second.
        a_last, b_last = left[closes], right[closes]
        written = np.empty(len(a) + len(b), np.int64)
        a_group, b_group = np.searchsorted(a_last, np.arange(len(a))), np.searchsorted(b_last, np.arange(len(b)))
        written[np.arange(len(a)) + np.r_[0, b_last + 1][a_group]] = 2 * a + (a_last[a_group] == np.arange(len(a)))
        written[np.arange(len(b)) + a_last[b_group] + 1] = len(self.a.written) + 2 * b + (b_last[b_group] == np.arange(len(b)))
        a_from, b_from = np.r_[0, np.cumsum(n_a)], np.r_[0, np.cumsum(n_b)]
        groups, links = np.searchsorted(a_last, a_from), np.searchsorted(left, a_from)
        digests, own, own_times = [], [], []
        for i in range(len(texts)):
            ids = written[a_from[i] + b_from[i] : a_from[i + 1] + b_from[i + 1]].tolist()
            digests.append(hashlib.sha256("".join(map(self.written.__getitem__, ids))[:-1].encode()).hexdigest() if ids else "")
            different, count = np.unique(places[links[i] : links[i + 1]], return_counts=True)
            own.append(different)
            own_times.append(count)
        n, offsets = len(texts), np.r_[0, np.cumsum([len(x) for x in own])].astype(np.int32)
        listed = lambda parts: pa.ListArray.from_arrays(offsets, np.concatenate(parts).astype(np.int32))
        rows = pa.RecordBatch.from_arrays([
            pa.array([block] * n, pa.int64()), pa.array(names, pa.int64()), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
            pa.array(np.diff(groups), pa.int64()), pa.array(np.diff(links), pa.int64()), pa.array(digests), listed(own), listed(own_times),
            pa.nulls(n, pa.list_(pa.int64())),
        ], schema=ALIGNED)
        counted = {"block": block, "pairs": pairs, "times": times.astype(np.int32)}
        return [rows, pa.RecordBatch.from_pylist([counted], schema=ALIGNED)]


def align_documents(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """Align the tokens of each whole text: rows of documents and of blocks, as :meth:`Aligner.align_block` describes."""

    def run(batches):
        aligner, task, block = Aligner(ranks, model), TaskContext.get().partitionId() << 32, 0
        names, texts, chars = [], [], 0
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                names.append(name.as_py())
                texts.append(text.as_py())
                chars += len(texts[-1] or "")
                if chars >= BLOCK_CHARS:
                    yield from aligner.align_block(task + block, names, texts)
                    names, texts, chars, block = [], [], 0, block + 1
        if names:
            yield from aligner.align_block(task + block, names, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED_DDL)


def sum_links(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of each document's links from those of its block's pairs."""
    counts, best = np.zeros(pairs.num_rows, np.int64), np.zeros(pairs.num_rows, np.int64)
    place = pairs["place"].to_numpy()
    counts[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    places, times = docs["places"].combine_chunks(), docs["times"].combine_chunks()
    own, weight = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    ends = np.cumsum(np.diff(places.offsets.to_numpy()))

    def summed(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.r_[0, np.cumsum(values[own] * weight)][np.r_[0, ends]]))

    new = {"n_best": summed(best), "count_sum": summed(counts)}
    names = [part.split()[0] for part in RESULT.split(", ")]
    return pa.table({name: new[name] if name in new else docs[name] for name in names})


def align_tokenizers(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level BPE (``ranks``) with a SentencePiece model on all ``docs`` (``doc_id``, ``text``).

    The first result has a row for each document: its tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``
    (overlaps of two tokens), ``n_best`` (links of a pair that is the most frequent of its second
    token, ties included), ``count_sum`` (over its links, how often their pairs occur in the corpus)
    and ``groups_sha256``. The second has the ids ``a`` and ``b``, ``count`` and ``best`` of each pair.

    Both tokenizers see the text after a space. NULL and empty texts, and texts whose bytes a tokenizer
    changes, have no tokens. Repeated rows count each.
    """
    aligned = cut_lineage(align_documents(docs, ranks, model), "aligned")
    blocks = aligned.where("pairs IS NOT NULL")
    width = sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()
    counts = cut_lineage(
        blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("one")).groupBy(F.col("one.pairs").alias("pair")).agg(F.sum("one.times").alias("count")), "pairs"
    ).withColumn("b", F.col("pair") % width)
    most = counts.groupBy("b").agg(F.max("count").alias("most"))  # a row for each token of the second vocabulary at most
    judged = counts.join(F.broadcast(most), "b").select("pair", "b", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    asked = blocks.select(F.col("block").alias("asking"), F.posexplode("pairs").alias("place", "pair")).join(judged, "pair").select("asking", "place", "count", "best")
    rows = aligned.where("pairs IS NULL").drop("pairs")
    summed = rows.groupBy("block").cogroup(asked.groupBy("asking")).applyInArrow(sum_links, RESULT)
    return summed, judged.select(F.floor(F.col("pair") / width).alias("a"), "b", "count", "best")


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a word-piece vocabulary over all documents; ``tokenizers`` is their files' folder."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_tokenizers(read_table(spark, folder, "documents"), ranks, model)[0]
