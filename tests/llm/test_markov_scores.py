import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from helpers_llm import ODD_TEXTS, documents

from mashtun.llm import markov_scores as scores


def small_model(seed=0, symbols=5, states=3):
    rng = np.random.default_rng(seed)
    return scores.HiddenMarkov.from_counts(rng.random(states), rng.random((states, states)), rng.random((symbols, states)))


def path_probabilities(model, symbols):
    for path in itertools.product(range(len(model.start)), repeat=len(symbols)):
        p = model.start[path[0]] * model.emit[symbols[0], path[0]]
        for t in range(1, len(symbols)):
            p *= model.move[path[t - 1], path[t]] * model.emit[symbols[t], path[t]]
        yield path, p


def test_forward_recursion_equals_summing_over_all_paths():
    model = small_model()
    sequences = [np.array(s) for s in ([0], [1, 2, 3], [4, 4, 0, 1, 2], [3, 1])]
    expected = [math.log10(sum(p for _, p in path_probabilities(model, s))) for s in sequences]
    assert model.log10_likelihood(sequences) == pytest.approx(expected)
    assert model.emit.sum(axis=0) == pytest.approx(np.ones(3))


def test_expected_counts_equal_weighing_all_paths():
    model = small_model(1)
    sequences = [np.array([0, 1, 2, 1]), np.array([4, 3])]
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for s in sequences:
        paths = list(path_probabilities(model, s))
        total = sum(p for _, p in paths)
        for path, p in paths:
            start[path[0]] += p / total
            for t, state in enumerate(path):
                emit[s[t], state] += p / total
                if t:
                    move[path[t - 1], state] += p / total
    found = model.expected_counts(next(scores.cut(sequences)))
    for a, b in zip(found, (start, move, emit)):
        assert a == pytest.approx(b)


def texts(seed, n):
    """Two made-up languages with words of their own."""
    rng = random.Random(seed)
    for _ in range(n):
        stem = rng.choice("kt")
        yield " ".join(stem + "aeiou"[min(4, int(rng.expovariate(1)))] * rng.randrange(1, 4) + rng.choice(["", "n", "S"]) for _ in range(rng.randrange(3, 80)))


def test_scores_against_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(scores, "KNOWN_PARTS", 60)
    monkeypatch.setattr(scores, "SYMBOL_PARTS", 40)
    all_texts = list(texts(1, 300)) + ODD_TEXTS
    docs = documents(spark, all_texts, n="clash", word="clash", score="clash")
    rows = scores.score_documents(docs.union(docs.limit(2)), "doc_id % 4 != 0").collect()
    words = [[w.lower() for w in (t or "").encode().split()] + [b""] for t in all_texts]
    seen = Counter(w for i, ws in enumerate(words) if i % 4 for w in ws)
    for w in words[1]:
        seen[w] += 1  # the repeated training row
    n, v = sum(seen.values()), len(seen)
    assert len(rows) == len(all_texts) + 2
    for r in rows:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in own))
    new = [r for r in rows if r.doc_id % 4 == 0 and r.doc_id < 300]
    assert sum(r.score for r in new) > sum(r.base_score for r in new) + 0.1 * sum(r.n_tokens for r in new)


def test_nothing_to_learn_from(spark):
    row = scores.score_documents(documents(spark, ["some text"]), "false").first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score < 0
    assert scores.score_documents(documents(spark, ["x"]).limit(0), "true").count() == 0
