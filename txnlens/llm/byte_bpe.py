"""Byte-level BPE: encode texts into token ids in linear time, and decode ids back into bytes.

A text is first split into pieces by a pattern. A piece that is a token is that token. In any other
piece, a sequence of tokens is the one that merging in rank order would give exactly if merging
each two neighbours alone gives back these two. So the encoder walks through the piece, always
trying the longest token first, and steps back when two neighbours don't fit. Every prefix of a
piece has only one valid encoding, so a position that failed once is never tried again.
"""

from __future__ import annotations

import base64
import os
import re
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.common import map_batches
from txnlens.sources.tables import read_table

# Split pattern that belongs to the public rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space by Unicode's property, and text cut at it as the split pattern does: whatever that pattern
# finds lies within one of these chunks. Chunks repeat, so most texts need the slower pattern rarely.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

FOREVER = float("inf")

# Pieces and token pairs remembered by one task before it starts afresh; bounds memory, not results.
MEMORY = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Pieces(dict):
    """Remembers the packed ids of pieces, up to a number of them and a length."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) < 100:
            if len(self) >= MEMORY:
                self.clear()
            self[piece] = packed
        return packed


class Encoder(dict):
    """Maps a chunk of text to its token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.fits: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int | None] = {}
        self.edges: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.pieces = Pieces(self.encode)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        packed = b"".join(map(self.pieces.__getitem__, self.split(chunk)))
        if len(chunk) < 100:
            self[chunk] = packed
        return packed

    def merge(self, data: bytes, below: int) -> list[bytes]:
        """Merge the lowest-ranked neighbours of a short byte string first, as long as they rank under ``below``."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at the token's first (0) or last (-1) byte while it is built: each part, and the rank that ends it."""
        if (token, side) not in self.edges:
            data, ends, found = self.tokens[token], token, []
            parts = self.merge(data, token)
            if len(data) > 1 and len(parts) != 2:
                found = []  # merging never makes this token
            elif len(data) == 1:
                found = [(data, FOREVER)]
            else:
                inner = self.edge(self.ranks[parts[side]], side)
                found = inner and [*inner[:-1], (parts[side], ends), (data, FOREVER)]
            self.edges[token, side] = found
        return self.edges[token, side]

    def fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives back just these two.

        Merges happen in the order of their ranks, and of equal ones the leftmost is first. So the
        border holds if no two parts that meet there would merge before one of them has grown.
        """
        if len(self.fits) >= MEMORY:
            self.fits.clear()
        before, after = self.edge(left, -1), self.edge(right, 0)
        i = j = 0
        holds = bool(before and after)
        while holds:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            rank = self.ranks.get(a + b, FOREVER)
            if rank < a_ends and rank <= b_ends and rank < FOREVER:
                holds = False
            elif a_ends == b_ends == FOREVER:
                break
            elif a_ends <= b_ends:
                i += 1
            else:
                j += 1
        self.fits[left, right] = holds
        return holds

    def next_shorter(self, token: int) -> int | None:
        """The longest other token that the token begins with."""
        if token not in self.shorter:
            data = self.tokens[token]
            self.shorter[token] = next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), None)
        return self.shorter[token]

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one piece."""
        if data in self.ranks:
            return [self.ranks[data]]
        size, fits, lengths = len(data), self.fits, self.lengths
        longest = [0] * size if size < 1000 else np.zeros(size, np.int32)
        for last, (length, rank) in self.automaton.iter(data.decode("latin-1")):
            longest[last - length + 1] = rank  # matches come by their end, so the longest is written last
        failed, ids, at, token, before = bytearray(size + 1), [], 0, int(longest[0]), None
        while True:
            while token is not None:
                end = at + lengths[token]
                if not failed[end]:
                    if before is None:
                        break
                    fit = fits.get((before, token))
                    if fit or fit is None and self.fit(before, token):
                        break
                token = self.next_shorter(token)
            if token is None:
                failed[at] = 1
                token = ids.pop()
                before = ids[-1] if ids else None
                at -= lengths[token]
                token = self.next_shorter(token)
                continue
            ids.append(token)
            if end == size:
                return ids
            at, before, token = end, token, int(longest[end])


def encode(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], text: str = "text") -> DataFrame:
    """Add ``token_ids``, the packed ids of each whole text, to the columns ``keep``.

    A NULL or empty text has no ids. Special tokens are not recognised: their text is ordinary text.
    Rows are independent, so repeated rows give repeated results.
    """

    def make():
        encoder = Encoder(ranks)

        def compute(batch):
            texts = batch.column(text)
            return [pa.array([b"".join(map(encoder.__getitem__, CHUNKS.findall(t.as_py() or ""))) for t in texts], pa.binary())]

        return compute

    return map_batches(docs, keep, "token_ids binary", make)


def decode(encoded: DataFrame, ranks: dict[bytes, int], keep: list[str]) -> DataFrame:
    """Add ``decoded``, the bytes that the packed ``token_ids`` stand for, to the columns ``keep``."""

    def make():
        token = {rank: data for data, rank in ranks.items()}.__getitem__

        def compute(batch):
            ids = batch.column("token_ids")
            return [pa.array([b"".join(map(token, np.frombuffer(x.as_buffer(), "<u4").tolist())) for x in ids], pa.binary())]

        return compute

    return map_batches(encoded, keep, "decoded binary", make)


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return the number of tokens and both digests."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks, ["doc_id"])
    return decode(encoded, ranks, ["doc_id", "token_ids"]).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
