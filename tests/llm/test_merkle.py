"""The dataset manifest against a tree built in one piece."""

import hashlib
from collections import defaultdict

import pytest

from txnlens.llm import merkle


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def whole_tree(nodes):
    """The root and, for each leaf, its siblings level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            first = place // 3 * 3
            proofs[leaf].append((nodes[first:place], nodes[place + 1 : first + 3]))
            at[leaf] = place // 3
        nodes = [H(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_match_a_whole_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {None: 4, "a": 1, "b": 31, "c": 9, "é": 10}
    leaves = {s: [(1000 * k + i, H(str(s), str(i))) for i in range(n)] for k, (s, n) in enumerate(sizes.items())}
    rows = [(i, s, leaf, leaf if i % 2 else H("changed", leaf)) for s, own in leaves.items() for i, leaf in own]
    subroots = {s: whole_tree([leaf for _, leaf in own]) for s, own in leaves.items()}
    root, upper = whole_tree([subroots[s][0] for s in sizes])
    found = {r["doc_id"]: r for r in merkle.verify(spark.createDataFrame(rows[::-1], "doc_id long, source string, leaf string, presented string")).collect()}
    assert len(found) == len(rows)
    for place, s in enumerate(sizes):
        for (i, leaf), proof in zip(leaves[s], subroots[s][1]):
            path = proof + upper[place]
            folded = leaf if i % 2 else H("changed", leaf)
            for before, after in path:
                folded = H(*before, folded, *after)
            want = (leaf, subroots[s][0], root, H(*[d for before, after in path for d in before + after]), folded, bool(i % 2))
            assert tuple(found[i])[1:] == want


def test_record_digests_and_odd_rows(spark):
    rows = [(None, None, None), (None, None, None), (5, "é", "a\nb"), (5, "é", "a\nb"), (6, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaf = merkle.record_digest(*map(docs.__getitem__, docs.columns))
    leaves = docs.select("*", leaf.alias("leaf"), leaf.alias("presented"), leaf.alias("root"))
    found = merkle.verify(leaves).collect()
    want = defaultdict(int)
    for row in rows:
        want[row[0], H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])] += 1
    got = defaultdict(int)
    for r in found:
        got[r["doc_id"], r["leaf"]] += 1
    assert got == want and all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1
    assert merkle.verify(leaves.where("false")).collect() == []
    alone = merkle.verify(leaves.where("doc_id = 6")).first()
    assert alone["leaf"] == alone["root"] and alone["proof_sha256"] == H("")
