"""Quality scores from a character n-gram model of trusted text.

The model is an interpolated, modified Kneser-Ney model for each language. Its counts come from all
trusted text: tasks count what they read, and Spark adds the counts up and joins each n-gram with
its context and its shorter form. The model is stored in shards by hash. Scoring tasks read one
shard at a time and look up each n-gram of their documents once, so that neither the documents nor
a whole model have to move or fit in memory.

Texts are dealt into folds by their hashes, and each is scored by a model of the trusted text in the
other folds. So no text is judged by a model that has seen it or a copy of it, and trusted texts are
as surprising as new ones of their kind. Documents with a perplexity beyond a quantile of the trusted
ones in their language are rejected. Where no language is given, or one with hardly any trusted text,
a document is judged under the language that its text resembles most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm import language_id
from txnlens.llm.common import open_folder
from txnlens.session import cut_lineage, scratch_path
from txnlens.sources.tables import read_table

ORDER = 4
# Characters that a task counts or scores together, and n-grams in a shard of the model, on average.
ROUND_CHARS = 6_000_000
SHARD_GRAMS = 1_000_000
# A document is rejected beyond this quantile of trusted perplexities.
QUANTILE = 0.99
FOLDS = 5
# Different trusted texts that a language needs for models of its own, and trusted documents for a quantile of its own.
LEAST_TEXTS = 20
LEAST_FOR_QUANTILE = 100
NO_LANGUAGE = language_id.UNDETERMINED
SEED = 42
START = "\n"


def fold_of(text: str, folds: int) -> int:
    """The fold of a text; copies share it."""
    return xxhash.xxh64_intdigest(text, SEED) % folds


def as_given() -> Callable[[str | None, str], str]:
    """Take each text's language as given."""
    return lambda lang, text: lang or NO_LANGUAGE


def as_resembled(known: set[str], dictionaries: dict[str, bytes]) -> Callable[[], Callable[[str | None, str], str]]:
    """Take languages in ``known`` as given, and predict the others from the text."""

    def make():
        predict = language_id.predictor(dictionaries)
        return lambda lang, text: lang if lang in known else predict(text)[0]

    return make


def rounds(batches, languages: Callable = as_given, size: int = ROUND_CHARS) -> Iterator[list[tuple]]:
    """Gather rows of (id, language, text) until they have about ``size`` characters."""
    held, chars, language = [], 0, languages()
    for batch in batches:
        for name, lang, text in zip(batch.column(0), batch.column(1), batch.column(2)):
            text = text.as_py() or ""
            held.append((name.as_py(), language(lang.as_py(), text), text))
            chars += len(text)
            if chars >= size:
                yield held
                held, chars = [], 0
    if held:
        yield held


def number_levels(joined: str, order: int) -> list[tuple[np.ndarray, int]]:
    """For each length up to ``order``, the number of the n-gram that starts at each character, and how many differ."""
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.zeros(int(codes.max()) + 1, np.int64)
    letters[codes] = 1
    width = int(letters.sum())
    letter = (np.cumsum(letters) - 1)[codes]
    levels = [(letter, width)]
    for k in range(1, order):
        numbers, count = levels[-1]
        pairs = numbers[: len(letter) - k] * width + letter[k:]
        if count * width < 1 << 26:
            seen = np.zeros(count * width, np.int32)
            seen[pairs] = 1
            levels.append(((np.cumsum(seen, dtype=np.int32) - 1)[pairs].astype(np.int64), int(seen.sum())))
        else:
            different, numbers = np.unique(pairs, return_inverse=True)
            levels.append((numbers, len(different)))
    return levels


def pad_texts(texts: list[str], order: int) -> str:
    """Join the texts, each after ``order - 1`` line ends."""
    pad = START * (order - 1)
    return pad + pad.join(texts)


def starts_of(numbers: np.ndarray, count: int) -> np.ndarray:
    """A place where each numbered n-gram starts."""
    at = np.zeros(count, np.int64)
    at[numbers] = np.arange(len(numbers))
    return at


def within_texts(numbers: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """The numbers of the longest n-grams, -1 where one ends in the line ends before the next text and belongs to none."""
    inside = np.ones(len(numbers), bool)
    gaps = np.cumsum(lengths[:-1] + order - 1)[:, None] - np.arange(1, order)[None, :]
    inside[gaps.ravel()] = False
    return np.where(inside, numbers, -1).astype(np.int32)


def number_grams(texts: list[str], order: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Number the different n-grams that end at each character of the texts.

    Returns the n-grams, the number at each character of all texts, and the texts' lengths.
    """
    joined = pad_texts(texts, order)
    numbers, count = number_levels(joined, order)[-1]
    lengths = np.array([len(t) for t in texts], np.int64)
    return [joined[i : i + order] for i in starts_of(numbers, count).tolist()], within_texts(numbers, lengths, order), lengths


def by_fold(held: list[tuple], folds: int) -> Iterator[tuple[str, int, list[tuple]]]:
    """Group rows of (id, language, text) by language and fold, without empty texts."""
    groups: dict[tuple[str, int], list[tuple]] = {}
    for name, lang, text in held:
        if text:
            groups.setdefault((lang, fold_of(text, folds)), []).append((name, text))
    for (lang, fold), rows in sorted(groups.items(), key=lambda group: group[0]):
        yield lang, fold, rows


def count_grams(trusted: DataFrame, order: int = ORDER, folds: int = 1, languages: Callable = as_given) -> DataFrame:
    """Count the character n-grams of ``text`` by ``lang``; tasks add up what they read first.

    With several folds, there are counts for each language and fold, named as by :func:`model_name`,
    of the texts in the other folds.
    """

    def run(batches):
        for held in rounds(batches, languages):
            for lang, fold, texts in by_fold(held, folds):
                grams, numbers, _ = number_grams([text for _, text in texts], order)
                counts = np.bincount(numbers[numbers >= 0], minlength=len(grams))
                rows = [(g, c) for g, c in zip(grams, counts.tolist()) if c]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(rows)), pa.array([fold] * len(rows), pa.int32()), *map(pa.array, zip(*rows))], names=["lang", "fold", "gram", "times"]
                )

    counted = trusted.select("doc_id", "lang", "text").mapInArrow(run, "lang string, fold int, gram string, times long")
    if folds == 1:
        return counted.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    own = F.array(*[F.sum(F.when(F.col("fold") == k, F.col("times")).otherwise(0)) for k in range(folds)])
    summed = counted.groupBy("lang", "gram").agg(F.sum("times").alias("all"), own.alias("own"))
    others = summed.select("lang", "gram", "all", F.posexplode("own").alias("fold", "own")).where("all > own")
    return others.select(F.concat_ws(" ", "lang", "fold").alias("lang"), "gram", (F.col("all") - F.col("own")).alias("times"))


def model_name(lang: str, fold: int, folds: int) -> str:
    """The language that the model for a fold is stored under."""
    return lang if folds == 1 else f"{lang} {fold}"


def discounts(grams: DataFrame) -> DataFrame:
    """Discounts of n-grams seen once, twice and more often, for each language, from how many there are of each."""
    once, twice, thrice, four = (F.sum(F.when(F.col("times") == n, 1.0).otherwise(0.0)) for n in range(1, 5))
    counts = grams.groupBy("lang").agg(once.alias("n1"), twice.alias("n2"), thrice.alias("n3"), four.alias("n4"))
    share = F.try_divide("n1", F.col("n1") + 2 * F.col("n2"))

    def discount(n: int) -> Column:
        value = n - (n + 1) * share * F.try_divide(f"n{n + 1}", f"n{n}")
        return F.when(value.between(0.05, n), value).otherwise(0.5 * n).alias(f"d{n}")  # too few n-grams to estimate it

    return counts.select("lang", discount(1), discount(2), discount(3))


def train(trusted: DataFrame, order: int = ORDER, folds: int = 1, languages: Callable = as_given) -> DataFrame:
    """The model of ``trusted`` text: a row for each n-gram of each length up to ``order``.

    With several folds, each language has a model for each fold, of the text in the others.

    ``chance`` is the probability of the n-gram's last character after the others. ``back_off`` is
    the weight that the n-gram, as a context, leaves to shorter ones; 1 if it is no context.
    """
    levels = {order: cut_lineage(count_grams(trusted, order, folds, languages), "grams")}
    for size in range(order - 1, 0, -1):  # a shorter n-gram counts once for each character seen before it
        longer = levels[size + 1]
        levels[size] = longer.groupBy("lang", F.substring("gram", 2, size).alias("gram")).agg(F.count("*").alias("times"))
    chances, weights = {}, {}
    for size in range(1, order + 1):
        cut = F.when(F.col("times") == 1, F.col("d1")).when(F.col("times") == 2, F.col("d2")).otherwise(F.col("d3"))
        grams = levels[size].join(F.broadcast(discounts(levels[size])), "lang").select(  # a row for each language
            "lang", "gram", F.substring("gram", 1, size - 1).alias("context"), F.substring("gram", 2, size - 1).alias("ending"), "times", cut.alias("cut")
        )
        contexts = grams.groupBy("lang", "context").agg(
            F.sum("times").alias("total"), (F.sum("cut") / F.sum("times")).alias("left"), F.count("*").alias("letters")
        )
        if size == 1:
            joined = grams.join(F.broadcast(contexts), ["lang", "context"]).withColumn("shorter", 1 / (F.col("letters") + 1))
        else:
            shorter = chances[size - 1].select("lang", F.col("gram").alias("ending"), F.col("chance").alias("shorter"))
            joined = grams.join(contexts, ["lang", "context"]).join(shorter, ["lang", "ending"])
        own = (F.col("times") - F.col("cut")) / F.col("total")
        chances[size] = cut_lineage(joined.select("lang", "gram", (own + F.col("left") * F.col("shorter")).alias("chance")), "chances")
        weights[size - 1] = contexts.select("lang", F.col("context").alias("gram"), F.col("left").alias("back_off"))
    model = weights[0].select("lang", "gram", F.lit(None).cast("double").alias("chance"), "back_off")
    for size in range(1, order):
        model = model.union(chances[size].join(weights[size], ["lang", "gram"], "full").select("lang", "gram", "chance", F.coalesce("back_off", F.lit(1.0))))
    return model.union(chances[order].select("lang", "gram", "chance", F.lit(1.0)))


def store_model(model: DataFrame, folder: str) -> None:
    """Write a model's probabilities by the hashes of language and n-gram, in shards sorted by hash."""
    keyed = cut_lineage(model.select(F.xxhash64("lang", "gram").alias("key"), F.col("chance").cast("float"), F.col("back_off").cast("float")), "model")
    shards = max(1, keyed.count() // SHARD_GRAMS)
    keyed.repartition(shards, "key").sortWithinPartitions("key").write.parquet(folder)


def look_up(folder: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability and back-off weight of each key, NaN where the model has none; reads a shard at a time."""
    system, root = open_folder(folder)
    order = np.argsort(keys)
    keys = keys[order]
    chance, back_off = np.full(len(keys), np.nan, np.float32), np.full(len(keys), np.nan, np.float32)  # as the model is stored
    for file in system.get_file_info(pa.fs.FileSelector(root)):
        if not file.base_name.endswith(".parquet"):
            continue
        with system.open_input_file(file.path) as source:
            shard = pyarrow.parquet.read_table(source, use_threads=False)
        known = shard["key"].to_numpy()
        if len(known):
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = np.flatnonzero(known[at] == keys)
            chance[order[hit]] = shard["chance"].to_numpy()[at[hit]]
            back_off[order[hit]] = shard["back_off"].to_numpy()[at[hit]]
    return chance, back_off


class NumberedTexts:
    """Texts of one model with all their different n-grams, from the empty one to the longest, and these one's hashes."""

    def __init__(self, model: str, texts: list[str], order: int):
        joined, seed = pad_texts(texts, order), xxhash.xxh64_intdigest(model, SEED)
        levels = number_levels(joined, order)
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.numbers = within_texts(levels[-1][0], self.lengths, order)
        grams, self.first = [""], [0]  # of each length, where its n-grams start in the list
        longest = starts_of(*levels[-1])
        self.steps = []  # for each longest n-gram: its ending of each length, and that ending's context
        for size, (numbers, count) in enumerate(levels, 1):
            start = longest + order - size
            context = self.first[-1] + (levels[size - 2][0][start] if size > 1 else np.zeros(len(start), np.int64))
            self.first.append(len(grams))
            self.steps.append(((self.first[-1] + numbers[start]).astype(np.int32), context.astype(np.int32)))
            grams += [joined[i : i + size] for i in starts_of(numbers, count).tolist()]
        digest = xxhash.xxh64_intdigest
        self.keys = np.array([digest(gram, seed) for gram in grams], np.uint64).view(np.int64)

    def perplexities(self, chance: np.ndarray, back_off: np.ndarray) -> list[float]:
        """Each text's perplexity, from what the model has for the keys.

        An n-gram's probability is what the model has, or a shorter ending's with the context's weight.
        """
        chance, back_off = np.log(chance, dtype=np.float64), np.log(np.where(np.isnan(back_off), np.float32(1), back_off), dtype=np.float64)
        result, weight = np.full(len(self.steps[0][0]), np.nan), np.zeros(len(self.steps[0][0]))
        for ending, context in reversed(self.steps):
            result = np.where(np.isnan(result), weight + chance[ending], result)
            weight += back_off[context]
        result = np.where(np.isnan(result), weight + np.log(1e-4), result)  # a character that the model never saw
        sums = np.r_[0.0, np.cumsum(np.where(self.numbers >= 0, result[self.numbers], 0.0))]
        starts = np.r_[0, np.cumsum(self.lengths[:-1] + len(self.steps) - 1)]
        return np.exp(-(sums[starts + self.lengths] - sums[starts]) / self.lengths).tolist()


def score(docs: DataFrame, folder: str, order: int = ORDER, folds: int = 1, languages: Callable = as_given) -> DataFrame:
    """``doc_id``, ``lang`` and ``perplexity`` of each whole text by the model in ``folder``; NULL for an empty text.

    ``folds`` and ``languages`` are what the model was trained with.
    """

    def run(batches):
        for held in rounds(batches, languages):
            parts = [(lang, [name for name, _ in rows], NumberedTexts(model_name(lang, fold, folds), [text for _, text in rows], order)) for lang, fold, rows in by_fold(held, folds)]
            out = [(name, lang, None) for name, lang, text in held if not text]
            if parts:
                chance, back_off = look_up(folder, np.concatenate([texts.keys for *_, texts in parts]))
            first = 0
            for lang, names, texts in parts:
                own = slice(first, first := first + len(texts.keys))
                out += zip(names, [lang] * len(names), texts.perplexities(chance[own], back_off[own]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.float64()))], names=["doc_id", "lang", "perplexity"]
            )

    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(run, "doc_id long, lang string, perplexity double")


def judged_languages(docs: DataFrame, trusted_ids: DataFrame) -> Callable:
    """How to name the language that each of ``docs`` is judged under, from those that have enough trusted text."""
    texts = docs.where("lang != '' AND text != ''").select("doc_id", "lang", F.xxhash64("text").alias("hash"))
    trusted = texts.join(trusted_ids.hint("merge"), "doc_id", "left_semi").select("lang", "hash").distinct()
    known = {r["lang"] for r in trusted.groupBy("lang").count().where(F.col("count") >= LEAST_TEXTS).collect()}
    given = {r["lang"] for r in docs.select("lang").distinct().collect()}
    return as_resembled(known, language_id.learn(docs.where(F.col("lang").isin(known))) if given - known else {})


def limits(trusted: DataFrame, quantile: float) -> tuple[DataFrame, DataFrame]:
    """The largest perplexity to keep by ``lang``, and in one row the one for all other languages.

    Few trusted documents tell little of the quantile. Their language has at least their median, times
    what the quantile of all trusted documents is when each is divided by its language's median.
    """
    at = lambda column, share: F.percentile_approx(column, share, 10_000)
    own = trusted.groupBy("lang").agg(F.count("perplexity").alias("n"), at("perplexity", 0.5).alias("median"), at("perplexity", quantile).alias("own"))
    pooled = trusted.join(F.broadcast(own), "lang").agg(
        at(F.col("perplexity") / F.col("median"), quantile).alias("spread"), at("perplexity", quantile).alias("pooled")
    )
    limit = F.when(F.col("n") >= LEAST_FOR_QUANTILE, F.col("own")).otherwise(F.greatest("own", F.col("median") * F.col("spread")))
    return own.where(F.col("n") >= LEAST_TEXTS).crossJoin(F.broadcast(pooled)).select("lang", limit.alias("limit")), pooled.select("pooled")


def classify(docs: DataFrame, trusted_ids: DataFrame, order: int = ORDER, quantile: float = QUANTILE, folds: int = FOLDS) -> DataFrame:
    """Score all ``docs`` (``doc_id``, ``lang``, ``text``) by models of those in ``trusted_ids``.

    Returns ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept``; ``lang`` is the language
    that the document was judged under. Empty or NULL texts are rejected. Without any trusted text
    there is no threshold, and all others stay. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    trusted_ids = trusted_ids.select("doc_id").where("doc_id IS NOT NULL").distinct()
    folder = scratch_path(spark, "language-model")
    languages = judged_languages(docs, trusted_ids)
    # Both sides grow with the corpus, so the texts are always dealt out by id, once.
    trusted = docs.select("doc_id", "lang", "text").join(trusted_ids.hint("merge"), "doc_id", "left_semi")
    store_model(train(trusted, order, folds, languages), folder)
    scored = cut_lineage(score(docs, folder, order, folds, languages), "perplexities")
    by_language, pooled = limits(scored.join(trusted_ids, "doc_id", "left_semi"), quantile)
    judged = scored.join(F.broadcast(by_language), "lang", "left").crossJoin(F.broadcast(pooled)).withColumn("threshold", F.coalesce("limit", "pooled"))
    kept = F.col("perplexity").isNotNull() & (F.col("threshold").isNull() | (F.col("perplexity") <= F.col("threshold")))
    return judged.select("doc_id", "lang", "perplexity", "threshold", kept.alias("kept"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents that are labelled as good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0").select("doc_id")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document by a model of the trusted ones, and whether it is kept."""
    return classify(read_table(spark, folder, "documents"), trusted_documents(read_table(spark, folder, "labels")))
