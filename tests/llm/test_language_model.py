"""The language model against one kept in dictionaries, on texts made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import language_model
from tessera.llm.language_model import good_turing, score_texts

WORD = re.compile(r"[^ \t\n\x0b\f\r]+")


def words_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def in_memory(docs):
    """(n_tokens, n_known, base, score) per text, after checking that each history's probabilities add up to 1."""
    texts = [(["<start>", *words_of(t), "<end>"], train) for _, t, train in docs]
    words, pairs = Counter(), defaultdict(Counter)
    for ws, train in texts:
        for h, w in zip(ws, ws[1:]) if train else ():
            words[w] += 1
            pairs[h][w] += 1
    seen = lambda counts: np.array([sum(c == r for c in counts) for r in range(1, 7)])
    low_words, low_pairs = good_turing(seen(words.values())), good_turing(seen([c for p in pairs.values() for c in p.values()]))
    less = lambda c, low: low[c] if c <= 5 else c - 0.1
    n = sum(words.values())
    own = {w: less(c, low_words) / n for w, c in words.items()}
    unseen = 1 - sum(own.values()) if n else 1.0

    def probability(h, w):
        after = pairs[h]
        total = sum(after.values())
        if w in after:
            return less(after[w], low_pairs) / total
        left = 1 - sum(less(c, low_pairs) for c in after.values()) / total if total else 1.0
        return left / (1 - sum(own[v] for v in after)) * own.get(w, unseen)

    for h in list(pairs)[:20]:
        assert math.isclose(sum(probability(h, w) for w in [*words, None]), 1)
    out = []
    for ws, _ in texts:
        known = sum(words[w] > 0 for w in ws[1:])
        base = sum(math.log10((words[w] + 1) / (n + len(words) + 1)) for w in ws[1:])
        out.append((len(ws) - 1, known, base, sum(math.log10(probability(h, w)) for h, w in zip(ws, ws[1:]))))
    return out


def documents(n=300):
    draw = random.Random(5)
    vocabulary = ["w%d" % i for i in range(400)]
    docs = [(i, " ".join(draw.choice(vocabulary[: 1 + draw.randrange(400)]) for _ in range(draw.randrange(60))), i % 7 != 2) for i in range(n)]
    docs += [(n, None, True), (n + 1, "", False), (n + 2, " \t\n", None), (n + 3, "W1 w1\x0bÉ é new  ", False), (n + 4, "w0 " * 30_000, True)]
    return docs + [docs[5], docs[5], (None, "w1 w2", True), (None, "w3", False)]


@pytest.mark.parametrize("bucket_tokens", [2000, 10**7])
def test_scores_equal_a_model_in_memory(spark, monkeypatch, bucket_tokens):
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", bucket_tokens)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 40_000)
    monkeypatch.setattr(language_model, "PACK_BYTES", 20_000)
    docs = documents()
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, train boolean, batch int, bucket int").repartition(5)
    scores, model = score_texts(table)
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in scores.collect())
    want = sorted((-1 if d[0] is None else d[0], n, k, round(b, 6), round(s, 6)) for d, (n, k, b, s) in zip(docs, in_memory(docs)))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and math.isclose(g[3], w[3], rel_tol=1e-6, abs_tol=1e-5) and math.isclose(g[4], w[4], rel_tol=1e-6, abs_tol=1e-5), (g, w)
    assert model.tokens == sum(len(words_of(t)) + 1 for _, t, train in docs if train)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([(1, "a b", False), (2, None, None)], "doc_id long, text string, train boolean")
    assert sorted(tuple(r) for r in score_texts(none)[0].collect()) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    assert score_texts(none.limit(0))[0].collect() == []


def test_discounts_of_regular_counts():
    low = good_turing(np.array([1000, 300, 130, 70, 42, 27]))
    assert low[0] == 0 and all(low[r - 1] < low[r] < r for r in range(1, 6))
    assert list(good_turing(np.zeros(6))) == [0, 0.5, 1.5, 2.5, 3.5, 4.5]


def test_every_word_is_a_history_of_its_own(spark):
    # Made up for the test: 40,000 histories, each followed by one word of its own.
    texts = [(i, f"h{i} w{i}", True) for i in range(40_000)] + [(-i, f"h1 w{i}", False) for i in range(2, 40_000)]
    scores = score_texts(spark.createDataFrame(texts, "doc_id long, text string, train boolean"))[0]
    assert scores.where("doc_id < 0").selectExpr("round(score, 6) AS s").distinct().count() == 1
