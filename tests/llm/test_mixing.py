"""Mixing sources to target weights, against a plain water-filling loop."""

import math
import random
from collections import defaultdict

import pytest

from txnlens.llm import mixing

DOCS = "doc_id long, source string, text string"


def poured(sizes, weights, words, passes):
    """Clamp what is over its limit and share the rest among the others, until nothing is over."""
    targets, free = {}, dict(weights)
    while free:
        left = words - sum(targets.values())
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if shares[s] > passes * sizes[s]]
        if not over:
            return targets | shares
        for s in over:
            targets[s] = passes * sizes[s]
            del free[s]
    return targets


def texts(rng, number, most):
    return [" ".join("w" for _ in range(rng.randint(0, most))) for _ in range(number)]


@pytest.mark.parametrize("passes", [2, 3.5])
def test_targets_and_taken_words(spark, passes):
    rng = random.Random(passes)
    sources = {None: 40, "a": 400, "b": 3, "c": 60, "é": 25, "empty": 2}
    rows = [(i, s, t) for s, n in sources.items() for i, t in enumerate(texts(rng, n, 30 if s != "empty" else 0))]
    rows = [(i, s, t) for i, (_, s, t) in enumerate(rows)] + [(9001, "b", None), (9002, "b", " \n\t")]
    weights = {None: 1.0, "a": 1.0, "b": 5.0, "c": 2.0, "é": 4.0, "empty": 3.0}
    docs = spark.createDataFrame(rows, DOCS)
    found = {r["doc_id"]: r for r in mixing.mix(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), 1.5, passes).collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, s, t in rows:
        assert found[i]["size"] == len((t or "").split())
        assert 0 <= found[i]["taken"] <= math.ceil(passes) * found[i]["size"]
        sizes[s] += found[i]["size"]
        taken[s] += found[i]["taken"]
    want = poured(sizes, weights, 1.5 * sum(sizes.values()), passes)
    for i, s, _ in rows:
        assert found[i]["target"] == pytest.approx(want[s])
        assert found[i]["source_size"] == sizes[s]
    assert all(abs(taken[s] - want[s]) <= 1 for s in sources)


def test_rerun_and_order_change_nothing(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice("xyz"), t) for i, t in enumerate(texts(rng, 300, 50))]
    runs = []
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, DOCS)
        runs.append(sorted(map(tuple, mixing.mix(docs, mixing.repeating_weights(docs, [3, 1, 2]), 1.5).collect())))
    assert runs[0] == runs[1]


def test_repeated_texts_hold_the_taken_words(spark):
    rows = [(i, "s", " ".join(f"w{i}-{k}" for k in range(10))) for i in range(9)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix(docs, mixing.repeating_weights(docs, [1]), 1.4)
    taken = {r["doc_id"]: r["taken"] for r in mixed.collect()}
    assert sum(taken.values()) == 126
    words = defaultdict(int)
    for r in mixing.repeat_texts(docs, mixed).collect():
        assert rows[r["doc_id"]][2].startswith(r["text"])
        words[r["doc_id"]] += len(r["text"].split())
    assert words == taken


def test_odd_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, None, "a b c")] * 4 + [(None, "s", None), (1, "s", "x"), (1, "s", "x")], DOCS)
    found = mixing.mix(docs.selectExpr("*", "1 AS size", "'x' AS cut"), mixing.repeating_weights(docs, [3, 1]), 1.5).collect()
    assert len(found) == 7 and all(r["taken"] <= 2 * r["size"] for r in found)
    none = docs.where("false")
    assert mixing.mix(none, mixing.repeating_weights(none, [3, 1]), 1.5).collect() == []
