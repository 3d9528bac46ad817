"""Pack tokenised documents into training windows of several lengths, without padding.

Windows come in tiers, each half as long as the one before. A document longer than the longest
window fills whole windows first. What is left of it, and every shorter document, goes to the
shortest tier that holds it. Tiers are packed from the longest: a window takes one document of its
tier, then the longest pieces of shorter tiers that still fit, and cuts one piece for the last gap.
What remains at the end of a batch of documents fills windows at powers of two.

Each task packs the documents it reads, so tokens are neither shuffled nor stored. Windows are
grouped into training steps of equal numbers of tokens.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from txnlens.sources.tables import read_table

WINDOW = 4096
SHORTEST = 512
STEP_WINDOWS = 8
# Tokens that a task holds while it packs them, and words it remembers; both bound memory only.
BATCH_TOKENS = 4_000_000
MEMORY = 600_000

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("window", pa.int64()), ("step_id", pa.int64()), ("token_ids", pa.binary()),
])


class ByteLetters(dict):
    """The character that stands for each byte of a non-ASCII character in a byte-level vocabulary."""

    def __missing__(self, code: int) -> str:
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self[code] = letters = "".join(part for part, _ in level.pre_tokenize_str(chr(code)))
        return letters


class Words(dict):
    """Maps a word, as cut at single spaces and line ends, to its packed token ids.

    The word is normalised, split and looked up with the tokenizer's own parts. White space never
    belongs to a token of this vocabulary, so words can be tokenised one by one and remembered.
    """

    def __init__(self, definition: str, pattern: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        self.normal, self.model = tokenizer.normalizer.normalize_str, tokenizer.model
        self.split = regex.compile(pattern).findall
        self.letters = ByteLetters()
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        packed = b""
        # Up to this letter, lower() does what the tokenizer's normaliser does.
        low = word.lower() if word.isascii() or max(word) < "\u0250" else self.normal(word)
        for part in (low,) if low.isalpha() else (low[:-1], low[-1]) if low[:-1].isalpha() and low[-1] in ",." else self.split(low):
            ids = self.parts.get(part)
            if ids is None:
                found = [t.id for t in self.model.tokenize(part if part.isalnum() and part.isascii() else part.translate(self.letters))]
                ids = struct.pack(f"<{len(found)}I", *found)
                if len(self.parts) >= MEMORY:
                    self.parts.clear()
                if len(part) < 100:
                    self.parts[part] = ids
            packed += ids
        if len(self) >= MEMORY:
            self.clear()
        if len(word) < 100:
            self[word] = packed
        return packed

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def fill_windows(lengths: list[int], window: int = WINDOW, shortest: int = SHORTEST) -> Iterator[list[tuple[int, int, int]]]:
    """Yield windows for documents of these lengths, each a list of pieces (document, start, length).

    Every window's length is a power of two from 1 to ``window``, and filled.
    """
    rest: list[tuple[int, int, int]] = []  # (length, document, start), sorted
    for doc, length in enumerate(lengths):
        whole = length - length % window
        for start in range(0, whole, window):
            yield [(doc, start, window)]
        if length > whole:
            rest.append((length - whole, doc, whole))
    rest.sort()
    size = window
    while size >= shortest:
        while rest and rest[-1][0] > size // 2 or size == shortest and sum(r[0] for r in rest[-size:]) >= size:
            if sum(r[0] for r in rest[-size:]) < size:
                break  # too little is left for a whole window of this tier
            pieces, gap = [], size
            while gap:
                at = bisect_right(rest, (gap, len(lengths), 0)) - 1
                length, doc, start = rest.pop(max(at, 0))
                used = min(length, gap)
                pieces.append((doc, start, used))
                gap -= used
                if length > used:
                    insort(rest, (length - used, doc, start + used))
            yield pieces
        size //= 2
    left = sum(r[0] for r in rest)
    while left:
        gap, pieces = 1 << min(left.bit_length() - 1, window.bit_length() - 1), []
        left -= gap
        while gap:
            length, doc, start = rest.pop()
            used = min(length, gap)
            pieces.append((doc, start, used))
            gap -= used
            if length > used:
                rest.append((length - used, doc, start + used))
        yield pieces


def balance_steps(sizes: list[int], budget: int) -> list[int]:
    """Give each window a step so that all steps but the last hold ``budget`` tokens exactly.

    Sizes and budget are powers of two; taken by falling size, windows always fill a step exactly.
    """
    steps, filled = [0] * len(sizes), 0
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        steps[at] = filled // budget
        filled += sizes[at]
    return steps


def pack(
    docs: DataFrame, definition: str, end_id: int = 2, window: int = WINDOW, shortest: int = SHORTEST,
    text: str = "text", doc_id: str = "doc_id",
) -> DataFrame:
    """Tokenise whole documents, end each with ``end_id``, and pack all tokens into windows.

    ``definition`` is the JSON text of a tokenizer that drops white space. Returns one row for each
    piece: its place in the document and in its window (``sequence_id``), the window's length, its
    training step and its token ids. A NULL or empty text is the end id alone. Repeated rows are
    packed each on its own; no input gives no rows.
    """
    pattern = next(p["pattern"]["Regex"] for p in json.loads(definition)["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    end = struct.pack("<I", end_id)
    columns = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in PIECES)

    def pack_batch(held: list[tuple[int | None, bytes]], first: int, first_step: int):
        windows = list(fill_windows([len(ids) // 4 for _, ids in held], window, shortest))
        sizes = [sum(p[2] for p in pieces) for pieces in windows]
        steps = balance_steps(sizes, STEP_WINDOWS * window)
        rows = []
        for at, pieces in enumerate(windows):
            offset = 0
            for doc, start, length in pieces:
                name, ids = held[doc]
                part = ids[4 * start : 4 * (start + length)]
                rows.append((name, start, length, zlib.crc32(part), len(ids) // 4, first + at, offset, sizes[at], first_step + steps[at], part))
                offset += length
        for i in range(0, len(rows), 5000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[i : i + 5000]), PIECES)], schema=PIECES)

    def run(batches):
        words = Words(definition, pattern)
        held, tokens = [], 0
        first = first_step = TaskContext.get().partitionId() << 33
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.ids(content.as_py() or "") + end
                held.append((name, ids))
                tokens += len(ids) // 4
                if tokens >= BATCH_TOKENS:
                    yield from pack_batch(held, first, first_step)
                    first, first_step = first + tokens, first_step + tokens
                    held, tokens = [], 0
        if held:
            yield from pack_batch(held, first, first_step)

    return docs.select(docs[doc_id].cast("long"), docs[text]).mapInArrow(run, columns)


def read_definition(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into windows of at most 4096 tokens; one row for each piece, without its ids."""
    return pack(read_table(spark, folder, "documents"), read_definition(tokenizer)).drop("token_ids")
