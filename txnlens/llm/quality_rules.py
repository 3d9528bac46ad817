"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger stores what was measured and one bit for
each rule that the document fails. A policy is a named set of rules; applying one, or finding what
a policy would keep without one of its rules, only reads the bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Rules in the order of their bits; each condition is true if a document fails. A new rule goes to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols_in_words": "n_symbols * 10 > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}

# Versions of policies: the rules whose failure drops a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols_in_words", "repeated_lines", "short_words", "long_words"),
}


def let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in windows of ``window`` words that occur twice or more among ``words``.

    Windows are compared by 64-bit hashes. Sorting them puts equal ones side by side, so the cost
    hardly exceeds the text's length.
    """

    def covered(starts: Column) -> Column:
        next_start = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.lit(1 << 30)))
        return F.aggregate(F.zip_with(starts, next_start, lambda a, b: F.least(b - a, F.lit(window))), F.lit(0), lambda n, x: n + x)

    def starts_of_repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda p: F.sort_array(F.transform(
            F.filter(
                F.transform(p, lambda x, k: F.struct(
                    x["i"].alias("i"), (F.get(p, k - 1)["h"].eqNullSafe(x["h"]) | F.get(p, k + 1)["h"].eqNullSafe(x["h"])).alias("twice")
                )),
                lambda x: x["twice"],
            ),
            lambda x: x["i"],
        )))

    def count(w: Column) -> Column:
        later = [F.slice(w, k + 1, F.greatest(F.size(w) - window + 1, F.lit(0))) for k in range(window)]
        hashes = F.transform(F.arrays_zip(*[x.alias(f"w{k}") for k, x in enumerate(later)]), lambda x: F.xxhash64(x))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), let(starts_of_repeated(h), covered)).otherwise(0))

    return let(words, count)


def measure(docs: DataFrame) -> DataFrame:
    """Measure each text: words, their characters, symbols, lines, repeated lines and repeated words.

    Words are separated by ASCII white space. Only lines with a word count; a line that equals an
    earlier one is repeated. A NULL text has no words.
    """
    text = F.coalesce("text", F.lit(""))

    def without(chars: str) -> Column:
        return F.char_length(F.translate(text, chars, ""))

    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE, "") != "")
    return docs.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        without(SPACE).cast("long").alias("word_chars"),
        (F.char_length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("twice"))).alias("lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
    ).select("doc_id", "n_words", "word_chars", "n_symbols", F.col("lines.twice").alias("n_dup_lines"), "n_repeat_words", F.col("lines.n").alias("n_lines"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of each document and ``failed``, with a bit for each rule of ``RULES`` that it fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measure(docs).withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def policy_mask(policy: str) -> int:
    """The bits of the rules in a policy."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would stay without it alone."""
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).agg(F.count("*").alias("documents"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << b).cast("long").alias("bit")) for b, r in enumerate(RULES) if r in POLICIES[policy]]))
    return patterns.select("bits", "documents", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("documents")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("documents")).otherwise(0)).alias("failing_only_this"),
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and judge it by the basic rules and by the current policy."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed",
    )
