"""Scores of the language model: counts and base score by hand, slopes by differences, the network's
score step by step, and whether held-out texts in their own order are likelier than shuffled ones."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ridelake.llm.gated_network import INNER, STATES, Network
from ridelake.llm.language_model import OTHER_CLASSES, Model, _tokens, score_documents


def made_up_texts(n: int) -> list[str | None]:
    """Invented sentences in which each word makes some others likely."""
    pick, follow = random.Random(1), {}
    for w in range(60):
        follow[w] = [(7 * w + k) % 60 for k in (1, 2, 5)]
    out: list[str | None] = [None, "", " Only  ONE\n"]
    for _ in range(n):
        w, words = pick.randrange(60), []
        for _ in range(pick.randrange(1, 150)):
            words.append(f"W{w}" if pick.random() < 0.95 else f"rare{pick.randrange(5000)}")
            w = pick.choice(follow[w])
        out.append(" ".join(words))
    return out


def test_scores(spark):
    texts = made_up_texts(700)
    shuffled = {}
    for i in range(600, 700):
        words = texts[i].split()
        random.Random(i).shuffle(words)
        shuffled[len(texts)] = i
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, Score int")
    rows = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") < 600).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    count = Counter(w for i in range(600) for w in tokens[i])
    total = sum(count.values())
    for i, words in tokens.items():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    assert sum(rows[i].score for i in range(600, 700)) > 0.8 * sum(rows[i].base_score for i in range(600, 700))
    assert sum(rows[i].score > rows[j].score for j, i in shuffled.items()) > 85


def test_long_texts_and_texts_beside_many_copies_are_learned_from(spark):
    texts = [t for t in made_up_texts(700) if t]
    long = [" ".join(texts[i : i + 150]) for i in range(0, 600, 150)]
    assert min(map(len, long)) > 20_000
    held = [(t, " ".join(random.Random(i).sample(t.split(), len(t.split())))) for i, t in enumerate(texts[600:])]
    for train, task_words in ((long, 1_000_000), (texts[:600] + ["W1"] * 3000, 20_000)):
        rows = [(i, t, True) for i, t in enumerate(train)] + [(-1 - i, t, False) for i, t in enumerate(t for pair in held for t in pair)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, trains boolean")
        score = {r.doc_id: r.score for r in score_documents(docs, F.col("trains"), task_words=task_words).where("doc_id < 0").collect()}
        assert sum(score[-1 - 2 * i] > score[-2 - 2 * i] for i in range(len(held))) > 0.75 * len(held)


def test_no_training_texts_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in score_documents(docs, F.lit(None).cast("boolean")).collect()} == {(3, 0, 0), (1, 0, 0)}
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_slopes_equal_differences_of_the_loss():
    random_ = np.random.default_rng(3)
    net = Network.new(9, np.full(4, 0.25), np.full((2, INNER), 1 / INNER))
    words, classes, inner = random_.integers(0, 9, (5, 3)), random_.integers(0, 4, (5, 3)), random_.integers(0, INNER, (5, 3))
    goes_on, state = np.ones((5, 3), np.float32), random_.normal(size=(3, STATES))
    goes_on[2, 1] = 0
    loss = lambda: -net.log_chance(net.read(words, state, goes_on).astype(float).reshape(-1, STATES), classes.reshape(-1), inner.reshape(-1)).mean()
    slopes, _ = net.slopes(words, goes_on, classes, inner, state)
    for value, slope in zip([net.given, net.gates, net.gate_bias, net.classes, net.class_bias, net.inner, net.inner_bias], slopes, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value[at] += 0.02
        more = loss()
        value[at] -= 0.04
        less = loss()
        value[at] += 0.02
        assert math.isclose((more - less) / 0.04, slope[at], rel_tol=0.03, abs_tol=1e-4)


def one_word_at_a_time(net: Network, state: np.ndarray, word: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The next state, the chance of each class, and of each word within the classes that have their own."""
    opened = lambda x: 1 / (1 + np.exp(-x))
    shares = lambda x: np.exp(x) / np.exp(x).sum(-1, keepdims=True)
    own, given = (state @ net.gates + net.gate_bias).reshape(3, STATES), net.given[word].reshape(3, STATES)
    keep, reset = opened(own[0] + given[0]), opened(own[1] + given[1])
    state = keep * state + (1 - keep) * np.tanh(given[2] + reset * own[2])
    return state, shares(state @ net.classes + net.class_bias), shares(np.einsum("s,ksi->ki", state, net.inner) + net.inner_bias)


def test_a_text_of_many_windows_scores_as_read_word_by_word():
    texts = pa.array([" ".join(t for t in made_up_texts(40)[5:] if t), "w1 w2", "", None])
    keys, lengths = _tokens(texts)
    assert lengths[0] > 20 * 64
    found, counts = np.unique(keys, return_counts=True)
    kind = (found & np.uint64(OTHER_CLASSES - 1)).astype(int)
    sums = np.concatenate([np.bincount(kind, x, OTHER_CLASSES) for x in (counts, counts > 0, counts == 1)]).astype(int)
    most = np.argsort(-counts, kind="stable")[:40]
    model = Model(found[most], counts[most], sums)
    random_ = np.random.default_rng(5)
    for value in model.network.values:
        value += random_.normal(0, 0.3, value.shape).astype(np.float32)
    n = counts[np.searchsorted(found, keys)]
    words, classes, inner = model.read(keys)
    in_class, at, expected = np.exp(model.in_class(classes, n)), 0, []
    end = words[lengths[0] - 1]
    for length in lengths:
        state, word, score = np.zeros(STATES), end, 0.0
        for i in range(at, at + length):
            state, of_class, of_word = one_word_at_a_time(model.network, state, word)
            every = (of_class[: model.own, None] * of_word).sum() + of_class[model.own :].sum()
            assert math.isclose(every, 1, rel_tol=1e-5)
            score += math.log10(of_class[classes[i]] * (of_word[classes[i], inner[i]] if classes[i] < model.own else in_class[i]))
            word = words[i]
        expected.append(score)
        at += length
    assert np.allclose(model.score(keys, lengths, n), expected, rtol=1e-4)


def test_texts_are_scored_few_at_a_time_and_as_if_alone(monkeypatch):
    keys, lengths = _tokens(pa.array(made_up_texts(700)))
    found, index, counts = np.unique(keys, return_inverse=True, return_counts=True)
    kind = (found & np.uint64(OTHER_CLASSES - 1)).astype(int)
    sums = np.concatenate([np.bincount(kind, x, OTHER_CLASSES) for x in (counts, counts > 0, counts == 1)]).astype(int)
    most = np.argsort(-counts, kind="stable")[:40]
    model, read, texts = Model(found[most], counts[most], sums), Network.read, []
    monkeypatch.setattr(Network, "read", lambda self, words, *more: texts.append(words.shape[1]) or read(self, words, *more))
    together = model.score(keys, lengths, counts[index])
    assert max(texts) <= 256
    for i in range(0, len(lengths), 50):
        own = slice(lengths[:i].sum(), lengths[: i + 1].sum())
        assert math.isclose(together[i], model.score(keys[own], lengths[i : i + 1], counts[index][own])[0], rel_tol=1e-4)


def test_chances_and_slopes_stay_finite_with_large_weights():
    net = Network.new(2, np.full(3, 1 / 3), np.zeros((0, INNER)))
    net.classes[...] = np.array([[900], *[[0]] * (STATES - 1)]) * np.array([1, -1, 0])
    states = np.eye(2, STATES, dtype=np.float32)
    assert np.allclose(net.log_chance(states, np.array([1, 1]), np.array([0, 0])), [-1800, -math.log(3)])
    slopes, _ = net.slopes(np.array([[0, 1]]), np.ones((1, 2), np.float32), np.array([[1, 0]]), np.zeros((1, 2), int), states)
    assert all(np.isfinite(s).all() for s in slopes)


def test_chances_of_the_rarer_words_of_a_class_sum_to_one():
    counts = np.array([5, 3, 1, 1])
    total, seen, once = (np.eye(1, OTHER_CLASSES)[0].astype(int) * n for n in (counts.sum(), len(counts), 2))
    model = Model(np.zeros(0, np.uint64), np.zeros(0, int), np.concatenate([total, seen, once]))
    assert math.isclose(np.exp(model.in_class(np.zeros(5, int), np.array([*counts, 0]))).sum(), 1)
