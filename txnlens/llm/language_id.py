"""Language identification by compression.

Each language has a Zstandard dictionary of plain text in that language. A text's words are compressed
with every dictionary; the one that makes it smallest names the language. When the two best are almost
equally good, the text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.common import map_batches
from txnlens.sources.tables import read_table

# Bound of what is learned: about so many texts for each language, this much of each, and the dictionary's size.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 1000
DICTIONARY_BYTES = 200_000
# A text is compressed in blocks, so that in a long one the language still outweighs its own repetitions.
BLOCK = 4096
# The smallest lead, as a share of the compressed size, that decides.
MARGIN = 0.005
UNDETERMINED = "und"
WORDS = re.compile(r"[^\W\d_]+").findall


def plain_words(text: str) -> bytes:
    """The text's different words in lower case, by first appearance: repetition says nothing about the language."""
    return " ".join(dict.fromkeys(WORDS(text.lower()))).encode()


def learn(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Gather a dictionary of plain text for each language from ``text`` and ``lang``.

    Reads a bounded sample, chosen by the texts' hashes: about ``texts`` different texts for each
    language, and about ``texts * chars`` characters of them, from the middle of each. Copies of a
    text count once. Rows without text or language are ignored.
    """
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts / n))])
    # Where a language has fewer texts, more is taken of each.
    length = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, chars * max(1, texts // n))])[F.col("lang")]
    start = F.greatest(F.lit(1), ((F.length("text") - length) / 2).cast("int"))
    chosen = labelled.where(F.pmod("hash", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    parts = chosen.select("lang", F.substring("text", start, length).alias("part")).distinct()
    found: dict[str, set[bytes]] = {lang: set() for lang in counts}
    for row in parts.toLocalIterator():
        found[row["lang"]].add(plain_words(row["part"]))
    # Dictionaries of one size, as the compressor's settings depend on it: a short one is repeated.
    joined = {lang: b" ".join(sorted(parts)) for lang, parts in found.items() if any(parts)}
    return {lang: (text * (DICTIONARY_BYTES // len(text) + 1))[-DICTIONARY_BYTES:] for lang, text in joined.items()}


def predictor(dictionaries: dict[str, bytes], margin: float = MARGIN) -> Callable[[str | None], tuple[str, float, bool]]:
    """A function that gives a text's language, score and whether it is accepted, as :func:`identify` describes."""
    compress = {
        lang: zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False, write_checksum=False, write_dict_id=False,
        ).compress
        for lang, text in sorted(dictionaries.items())
        if text
    }

    def predict(text: str | None) -> tuple[str, float, bool]:
        data = plain_words(text or "")
        if not compress or not data:
            return UNDETERMINED, 0.0, False
        blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = {lang: sum(map(len, map(f, blocks))) for lang, f in compress.items()}
        best, *others = sorted(sizes, key=sizes.get)
        lead = 1 - sizes[best] / sizes[others[0]] if others else 1.0
        return best, lead / (lead + margin) if lead else 0.0, lead >= margin

    return predict


def identify(docs: DataFrame, dictionaries: dict[str, bytes], keep: list[str], margin: float = MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to the columns ``keep`` from the whole ``text`` alone.

    ``score`` is from 0 to 1 and grows with the lead over the second-best language. ``accepted`` is
    false if that lead is under ``margin``, or if the text is NULL or has no letter; such a text's
    language is ``und``, with score 0. Equally good languages are decided by their names.
    """

    def make():
        predict = predictor(dictionaries, margin)

        def compute(batch):
            found = [predict(t.as_py()) for t in batch.column("text")]
            return [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]

        return compute

    return map_batches(docs, keep, "lang_pred string, score double, accepted boolean", make)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of what is learned."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2)
    return identify(docs, learn(docs.where("NOT held_out")), ["doc_id", "held_out"])
