"""Token alignment against a comparison of every two tokens' byte ranges. All texts are made up."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from txnlens.llm import alignment
from txnlens.llm.byte_bpe import read_ranks


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_pieces_of_the_merge_give_all_overlaps(size):
    rng = random.Random(size)
    for _ in range(40):
        end = rng.randint(1, 40)
        a, b = (np.array(sorted({*rng.sample(range(1, end + 1), rng.randint(0, end)), end})) for _ in "ab")
        left, right, closes = alignment.align(a, b, size)
        starts = lambda ends: [0, *ends[:-1]]
        want = [(i, j) for i, (s, e) in enumerate(zip(starts(a), a)) for j, (t, f) in enumerate(zip(starts(b), b)) if max(s, t) < min(e, f)]
        assert list(zip(left.tolist(), right.tolist())) == sorted(want)
        assert [int(a[i]) for i, c in zip(left, closes) if c] == sorted({*a.tolist()} & {*b.tolist()})
    assert len(alignment.align(np.zeros(0, int), np.zeros(0, int), size)[0]) == 0


def plain(texts, tokenizer, model):
    """Tokens with their byte ranges, straight from the tokenizers' own files."""
    letters = {}
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        letters[i] = token
    keep = [*range(33, 127), *range(161, 173), *range(174, 256)]
    code = {chr(b): b for b in keep} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in keep)}
    for text in texts:
        data = (" " + (text or "")).encode()
        a = [(i, bytes(code[c] for c in letters[i])) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, p) for i in model.encode(text) for p in [model.id_to_piece(i)]] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        whole = all(b"".join(t for _, t in x) == data for x in (a, b))
        yield (a, b) if whole else ([], [])


def ranges(tokens):
    at = 0
    for i, data in tokens:
        yield i, at, at + len(data)
        at += len(data)


@pytest.mark.parametrize("block", [1, 50, 10**6])
def test_documents_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block)
    monkeypatch.setattr(alignment, "PIECE_ENDS", 16)
    texts = [None, "", " ", "a", "Hello, unbelievable world!", "Hello, unbelievable world!", "naïve café 日本語 текст", "▁ odd", "<|endoftext|> </s>",
             "x" * 300, "tabs\tand\n\nlines  ", "🙂🙂 1234567", "\x00\x01", "café ﬁne"]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    linked, want = [], {}
    for a, b in plain(texts, tokenizer, model):
        a, b = list(ranges(a)), list(ranges(b))
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        groups, last = [], 0
        for end in sorted({e for *_, e in a} & {f for *_, f in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in x if last <= s and e <= end) for x in (a, b)))
            last = end
        linked.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in linked for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for doc, (n_a, n_b, groups, links) in enumerate(linked):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        want[doc] = (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs int, block string").repartition(2)
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        rows, pairs = alignment.align_tokenizers(docs, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), file.read())
    assert {r["doc_id"]: tuple(r)[1:] for r in rows.collect()} == want
    assert {(r["a"], r["b"]): (r["count"], bool(r["best"])) for r in pairs.collect()} == {x: (n, n == best[x[1]]) for x, n in counts.items()}
    if block == 50:
        with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
            assert alignment.align_tokenizers(docs.where("false"), read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), file.read())[0].collect() == []
