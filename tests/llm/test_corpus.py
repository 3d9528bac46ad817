"""The corpus operators against brute-force versions, round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

import hashlib
import io
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnlens.llm import byte_bpe, kneser_ney, language_id, packing, quality_rules, sharding, simhash, suffix_dedup, topk, warc
from txnlens.operators.graph import connected_components

DOCS = "doc_id long, text string, lang string"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "é", "a b", "same words here", "same words here", "x" * 5000, "one two three " * 400, "日本語 текст ١٢", "<|endoftext|>", "\x00\x1c\x85\xa0"]


def odd_docs(spark):
    """Odd texts, one repeated row, NULL ids, and extra columns named like the operators' own."""
    rows = [(i if i % 5 else None, t, [None, "en"][i % 2], 7, "y") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[7], rows[7]], DOCS + ", kept int, row string")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# --- repeated passages -------------------------------------------------------------------------

def remaining(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(gone[:-1].astype(int), prepend=0) == 1).sum()) if t else 0
        yield len(t), int(gone.sum()), runs, bytes(b for b, g in zip(t, gone) if not g)


@pytest.mark.parametrize("most_sorted", [1000, 2])
def test_repeated_passages_match_brute_force(spark, monkeypatch, most_sorted):
    monkeypatch.setattr(suffix_dedup, "SORTED", most_sorted)
    rng = random.Random(5)
    shared = ["".join(rng.choice("abcdé ") for _ in range(100)) for _ in range(5)]
    parts = [lambda: rng.choice(shared)[rng.randint(0, 40) : rng.randint(60, 100)], lambda: "xy" * rng.randint(0, 40), lambda: "".join(rng.choices("abcdefgh", k=30))]
    rows = [(rng.choice([i, None]), "".join(rng.choice(parts)() for _ in range(rng.randint(0, 5))) or None) for i in range(120)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = suffix_dedup.remove_repeats(docs, ["doc_id"], 25).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    want = remaining([(t or "").encode() for _, t in rows], 25)
    assert Counter((r[0], *r[1:4], bytes(r[4])) for r in found) == Counter((i, *w) for (i, _), w in zip(rows, want))


def test_quicksort_orders_suffixes(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECE", 3)
    rng = random.Random(5)
    suffixes = [(bytes(rng.choices(b"ab\x00\xff", k=7)), i, 0) for i in range(500)] + [(b"a" * 7, 500 + i, 0) for i in range(50)]
    ordered = suffix_dedup.multikey_quicksort(suffixes, 7)
    assert [s[0] for s in ordered] == sorted(s[0] for s in suffixes)
    assert sorted(ordered) == sorted(suffixes)
    assert suffix_dedup.multikey_quicksort([], 7) == []


# --- near-duplicates ---------------------------------------------------------------------------

@pytest.mark.parametrize("group", [4096, 3])
def test_links_between_fingerprints_match_brute_force(spark, monkeypatch, group):
    rng = random.Random(2)
    values = {rng.getrandbits(63) for _ in range(30)}
    for _ in range(60):
        values.add(rng.choice(sorted(values)) ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 4))))
    frame = spark.createDataFrame([(v,) for v in values], "value long")
    links, crowded = simhash.close_links(frame, 3, 5, 2, group)
    finer, _ = simhash.close_links(crowded, 3, 16, 13, None)
    found = {r["node"]: r["component"] for r in connected_components(links.union(finer)).collect()}
    names = {v: v for v in values}
    for _ in values:
        names = {v: min(names[w] for w in values if (v ^ w).bit_count() <= 3) for v in values}
    assert {v: found.get(v, v) for v in values} == names


def test_fingerprint_uses_the_hash_that_spark_has(spark):
    one = spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0]
    assert simhash.fingerprint("A  b\tC") == one and simhash.fingerprint(" ") == simhash.fingerprint(None) == 0


def test_shards_are_even_without_ids(spark):
    docs = spark.range(6000).selectExpr("CAST(NULL AS LONG) AS doc_id", "concat('text ', id) AS text")
    placed, _ = sharding.shard_documents(docs, 8)
    loads = [r["bytes"] for r in placed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(loads) == 8 and max(loads) < 1.05 * min(loads)


def test_components_of_a_long_chain_and_no_links(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(41)}
    assert connected_components(chain.limit(0)).count() == 0


# --- quality rules and shards ------------------------------------------------------------------

def test_measurements_match_plain_python(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b", "cé", " ", "\n", "\t", "#"]) for _ in range(rng.randint(0, 80))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "doc_id long, text string")
    for r in quality_rules.measure(docs).collect():
        text = [*texts, ""][r["doc_id"]]
        words, lines = text.split(), [line for line in text.split("\n") if line.split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        want = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, text


def test_ablations_count_failures(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (8,)], "failed long")
    found = {r["rule"]: (r["failing"], r["failing_only_this"]) for r in quality_rules.ablations(ledger, "base").collect()}
    assert found == {"few_words": (3, 2), "repeated_phrases": (1, 0)}


def test_shards_are_even_gapless_and_move_little(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 90).cast("int")).alias("text"))
    placed, slots = sharding.shard_documents(docs, shards=7, slots=512)
    rows = placed.toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert len(rows) == 3000 and loads.max() - loads.min() < 200
    assert all(sorted(p) == list(range(len(p))) for _, p in rows.groupby("shard")["position"])
    grown = sharding.rebalance(slots, slots.select("slot", "rows", "bytes"), shards=8)
    stayed = grown.join(slots.select("slot", "shard"), ["slot", "shard"]).agg(F.sum("bytes")).first()[0]
    assert grown.count() == slots.count() and stayed > 0.85 * loads.sum()  # an eighth has to move


# --- tokens ------------------------------------------------------------------------------------

def mixed_texts(count):
    rng = random.Random(4)
    parts = ["ab ", "AEiou \n\t", "\x1c\x85\xa0 x", "日本é́ß12.,'s", " 're'll İΣσ", "=== "]
    return ["".join(rng.choice(rng.choice(parts)) for _ in range(rng.randint(0, 40))) for _ in range(count)] + ["a" * 20_000, "ab" * 9000]


def test_byte_bpe_equals_the_reference_encoder():
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.Encoder(ranks)
    for text in mixed_texts(5000):
        packed = b"".join(map(encoder.__getitem__, byte_bpe.CHUNKS.findall(text)))
        assert np.frombuffer(packed, "<u4").tolist() == reference.encode_ordinary(text), repr(text[:50])


def test_decoding_gives_the_text_back(spark):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = byte_bpe.decode(byte_bpe.encode(odd_docs(spark), ranks, ["text"]), ranks, ["text"]).collect()
    assert len(found) == len(ODD_TEXTS) + 2 and all((r["text"] or "").encode() == bytes(r["decoded"]) for r in found)


def test_packed_windows_hold_every_token_once(spark):
    definition = packing.read_definition()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    texts = [*mixed_texts(150), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack(docs, definition, window=256, shortest=32).toPandas()
    for doc, parts in rows.groupby("doc_id"):
        ids = b"".join(map(bytes, parts.sort_values("start").token_ids))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
    assert rows.doc_id.nunique() == len(texts)
    for _, parts in rows.sort_values("offset").groupby("sequence_id"):
        assert parts.offset.tolist() == [0, *parts.length.cumsum()[:-1]] and parts.length.sum() in {2**k for k in range(9)}


# --- languages and quality ---------------------------------------------------------------------

def language_docs(spark):
    """Made-up words from two sets of syllables."""
    rng = random.Random(6)
    syllables = {"aa": ["ka", "to", "mi", "re", "su"], "bb": ["sch", "ung", "keit", "ver", "ein"]}
    word = lambda lang: "".join(rng.choices(syllables[lang], k=rng.randint(1, 4)))
    return spark.createDataFrame([(i, " ".join(word(lang) for _ in range(60)), lang) for i in range(200) for lang in [["aa", "bb"][i % 2]]], DOCS)


def test_languages_of_held_out_texts(spark):
    docs = language_docs(spark)
    learned = language_id.learn(docs.where("doc_id < 100"))
    found = language_id.identify(docs.where("doc_id >= 100"), learned, ["lang"]).collect()
    assert all(r["lang"] == r["lang_pred"] and r["accepted"] and 0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in language_id.identify(docs, {}, ["lang"]).collect()} == {"und"}


def test_copies_do_not_keep_a_language_from_being_learned(spark):
    docs = language_docs(spark)
    few = docs.where("lang = 'bb' AND doc_id < 20").select("text", "lang")
    copied = few.crossJoin(spark.range(4000)).select("text", "lang")
    learned = language_id.learn(docs.where("lang = 'aa'").select("text", "lang").union(copied))
    assert sorted(learned) == ["aa", "bb"]
    assert all(language_id.plain_words(r["text"]) in learned["bb"] for r in few.collect())


def test_model_chances_add_up_and_noise_is_rejected(spark):
    docs = language_docs(spark)
    model = {r["gram"]: r for r in kneser_ney.train(docs.where("lang = 'aa'"), 3).collect()}
    letters = [g for g, r in model.items() if len(g) == 1 and r["chance"] is not None]

    def chance(context, letter):
        row = model.get(context + letter)
        if row and row["chance"] is not None:
            return row["chance"]
        return (model[context]["back_off"] if context in model else 1.0) * chance(context[1:], letter)

    unseen = model[""]["back_off"] / (len(letters) + 1)
    for context in ("", "k", "ka", "zz"):
        total = sum(chance(context, x) for x in letters)
        assert 1 - unseen - 1e-9 <= total <= 1 + 1e-9
    noise = spark.createDataFrame([(900, "%$ #@ |" * 30, "aa"), (901, None, "aa"), (902, "words", None)], DOCS)
    found = {r["doc_id"]: r["kept"] for r in kneser_ney.classify(docs.union(noise), docs.where("doc_id < 150").select("doc_id")).collect()}
    assert not found[900] and not found[901] and not found[902] and sum(found[i] for i in range(200)) >= 198


def test_thresholds_are_quantiles_of_unseen_trusted_texts(spark):
    rng = random.Random(8)
    # Made-up texts of random letters: a model that has seen one finds it far likelier than the next.
    docs = spark.createDataFrame([(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200)), "aa") for i in range(400)], DOCS)
    rows = kneser_ney.classify(docs, docs.where("doc_id < 200").select("doc_id")).toPandas().sort_values("doc_id", ignore_index=True)
    trusted, others = rows.perplexity[:200], rows.perplexity[200:]
    assert sorted(trusted)[-3] <= rows.threshold[0] <= max(trusted)
    assert abs(trusted.median() / others.median() - 1) < 0.02


def test_texts_without_a_known_language_are_judged(spark):
    docs = language_docs(spark)
    # Made-up texts: good ones without a language, and noise with none or with one that no trusted text has.
    unnamed = docs.where("doc_id >= 150").select(F.col("doc_id") + 1000, "text", F.lit(None).cast("string"))
    noise = spark.createDataFrame([(900, "%$ #@ |" * 30, None), (901, "xq zzw jjp " * 20, None), (902, "xq zzw jjp " * 20, "cc")], DOCS)
    found = {r["doc_id"]: r for r in kneser_ney.classify(docs.union(unnamed).union(noise), docs.where("doc_id < 150").select("doc_id")).collect()}
    assert not any(found[i]["kept"] for i in (900, 901, 902))
    for i in range(150, 200):
        assert found[i + 1000][1:] == found[i][1:]


# --- archives and vectors ----------------------------------------------------------------------

def test_archives_give_pages_back(spark, tmp_path):
    pages = [(1, "http://a", "x" * 2000), (2, "http://b", "x" * 2000), (3, None, None), (4, "", "short"), (5, "u", "short"), (5, "u", "short"), (9, "c", "é\r\n\r\n" * 300)]
    folder = f"file://{tmp_path}/archives"
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder)
    found = Counter((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"])) for r in warc.read_archives(archives, folder).collect())
    want = Counter()
    for page, _, html in pages:
        data = (html or "").encode()
        want[page, "revisit" if page == 1 else "response", 2 if page == 1 else None, len(data), hashlib.sha1(data).hexdigest(), None if page == 1 else data] += 1
    assert found == want


def test_damaged_archives_are_refused():
    import zstandard

    record = warc.make_record(1, "u", b"page", 4, hashlib.sha1(b"page").hexdigest(), None)
    frame = zstandard.compress(record)
    assert next(warc.read_archive(io.BytesIO(frame)))["payload"] == b"page"
    for damaged in (frame[:-3], zstandard.compress(record.replace(b"page\r\n", b"pace\r\n")), zstandard.compress(record[:-1]), b"no archive"):
        with pytest.raises(warc.InvalidArchive):
            list(warc.read_archive(io.BytesIO(damaged)))


def test_largest_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 64)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 8)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 2])).tolist()) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(20)] + [(500, None), (501, [1.0, None]), (502, [float("nan")] * 6)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk.largest_products(vectors, vectors.where("vec_id % 20 = 0")).collect()}
    matrix = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows[:420]}
    for query in range(0, 420, 20):
        best = sorted((-int(matrix[query] @ v), i) for i, v in matrix.items() if i != query)[:5]
        assert [found[query, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


# --- odd rows and empty tables -----------------------------------------------------------------

def test_odd_rows_and_empty_tables_give_results(spark):
    ranks = {bytes([b]): b for b in range(256)}
    docs = odd_docs(spark)
    for frame in (docs, docs.limit(0)):
        rows = frame.count()
        results = [
            suffix_dedup.remove_repeats(frame, frame.columns), simhash.near_duplicates(frame), quality_rules.rule_ledger(frame),
            language_id.identify(frame, language_id.learn(frame), ["doc_id"]), byte_bpe.encode(frame, ranks, ["doc_id"]),
            sharding.shard_documents(frame)[0], kneser_ney.classify(frame, frame.select("doc_id")),
        ]
        assert [r.count() for r in results] == [rows] * len(results)
        assert packing.pack(frame, packing.read_definition()).count() >= rows
    vectors = topk.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert topk.largest_products(vectors, vectors).count() == 0
