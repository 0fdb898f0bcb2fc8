"""Top-k search, source mixing and language-model scores."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymart.llm import gru, language_model, mixing, nearest
from daymart.llm.languages import in_fold
from tests.llm.corpus import frame, odd_rows, random_rows, words


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_top_k_matches_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(nearest, "ROWS_PER_TASK", 150)
    monkeypatch.setattr(nearest, "QUERIES_PER_GROUP", 20)
    monkeypatch.setattr(nearest, "PIVOTS", 12)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 5))
    vectors = (centres[rng.integers(0, 6, 600)] + spread * rng.standard_normal((600, 5))).astype(np.float32)
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, x.tolist(), 0) for i, x in enumerate(vectors)]
    odd = [(700, None, 0), (750, [1.0, None, 0.0, 0.0, 0.0], 0), (800, [math.nan] * 5, 0), (850, [math.inf] * 5, 0), (None, [1.0] * 5, 0)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>, rank int")
    found = nearest.top_k(nearest.whole_vectors(table), F.col("vec_id") % 10 == 0, 5).collect()
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    expected = set()
    for query in range(0, 600, 10):
        scores = whole @ whole[query]
        best = sorted((i for i in range(600) if i != query), key=lambda i: (-scores[i], i))[:5]
        expected |= {(query, n + 1, i, int(scores[i])) for n, i in enumerate(best)}
    assert len(found) == 300 and {tuple(row) for row in found} == expected


def test_top_k_of_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = nearest.whole_vectors(spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (2, [])], schema))
    rows = [tuple(row) for row in nearest.top_k(few, F.col("vec_id") == 0).collect()]
    assert sorted(rows) == [(0, 1, 1, 65536), (0, 2, 2, 0)]
    assert nearest.top_k(nearest.whole_vectors(spark.createDataFrame([], schema)), F.col("vec_id") == 0).count() == 0


def test_top_k_of_repeated_rows(spark):
    vectors = np.random.default_rng(4).standard_normal((60, 4))
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] * 2
    table = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = np.floor(256 * vectors).astype(int)
    for query in range(3):
        scores = whole @ whole[query]
        best = sorted((i for i in range(60) if i != query), key=lambda i: (-scores[i], i))[:5]
        found = nearest.top_k(table, F.col("vec_id") == query, 5).orderBy("rank").collect()
        assert [(row["vec_id"], row["score"]) for row in found] == [(i, scores[i]) for i in best]


def test_top_k_of_large_components(spark):
    """Scores near the limits of doubles and of 64 bits, and one beyond."""
    schema = "vec_id long, embedding array<double>"
    top = lambda rows: nearest.top_k(nearest.whole_vectors(spark.createDataFrame(rows, schema)), F.col("vec_id") == 0)
    rows = [(0, [6e5, 1.0]), (1, [6e5, 1.0]), (2, [9e5, 0.0]), (3, [9e5, 1 / 256]), (4, [9e5, -2e12]), (5, [2e8, 3.0])]
    whole = {i: [math.floor(256 * x) for x in vector] for i, vector in rows}
    scores = {i: sum(a * b for a, b in zip(whole[0], whole[i])) for i in whole if i}
    found = {row["vec_id"]: row["score"] for row in top(rows).collect()}
    assert found == scores
    with pytest.raises(Exception, match="too large|64 bits"):
        top([(0, [1e12]), (1, [1e12])]).collect()
    with pytest.raises(Exception, match="64 bits"):
        top([(0, [1e30]), (1, [1.0])]).collect()


def plain_targets(sizes):
    """Share by weight, stop sources at their limit, and share the rest again until none is above."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: mixing.WEIGHTS[i % 3] for i, name in enumerate(names)}
    open_, left, targets = set(names), 1.5 * sum(sizes.values()), {}
    while open_:
        share = {name: left * weight[name] / sum(weight[x] for x in open_) for name in open_}
        full = {name for name in open_ if share[name] > 2 * sizes[name]}
        targets |= {name: 2 * sizes[name] if full else share[name] for name in full or open_}
        left -= sum(2 * sizes[name] for name in full)
        open_ = open_ - full if full else set()
    return targets


def test_source_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 10)
    rng = random.Random(2)
    rows = odd_rows()[:5] + [(i, row[1], None, rng.choice([None, "a", "b", "B", "é", "z"] + ["hot"] * 5), None)
                             for i, row in enumerate(random_rows(300, (1, 80)))]
    docs = frame(spark, rows)
    found = mixing.report_mix(docs).collect()
    sizes, taken = Counter(), Counter()
    source = {row[0]: row[3] for row in rows}
    for doc_id, text, _, name, _ in rows:
        sizes[name] += len(words(text))
    targets = plain_targets(sizes)
    for row in found:
        name = source[row["doc_id"]]
        taken[name] += row["taken"]
        assert 0 <= row["taken"] <= 2 * row["size"] and row["source_size"] == sizes[name]
        assert row["target"] == pytest.approx(targets[name])
    assert len(found) == len(rows)
    assert all(abs(taken[name] - targets[name]) <= 1 for name in sizes)
    due = [row["due"] for row in found if row["due"] is not None]
    assert due == sorted(due) and found == mixing.report_mix(docs.repartition(7)).collect()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    given = Counter()
    for row in mixed.collect():
        given[row["doc_id"]] += len(words(row["text"]))
    assert given == Counter({row["doc_id"]: row["taken"] for row in found if row["taken"]})
    assert mixing.report_mix(docs.limit(0)).count() == 0


def test_likelihood(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LISTED_WORDS", 60)  # so that most words are looked up by the join
    rows = random_rows(400, (5, 80)) + odd_rows() + random_rows(3)
    docs = frame(spark, rows)
    training = docs.where(~in_fold(10, 0))
    counted = language_model.count_words(training).cache()
    known = language_model.build_vocabulary(counted)
    net = language_model.train_network(training, known)
    found = language_model.score(docs, counted, known, net).collect()
    tokens = lambda text: words(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    taught = {row[0] for row in training.select("doc_id").collect()}
    counts = Counter(token for row in rows if row[0] in taught for token in tokens(row[1]))
    total, gain = sum(counts.values()), 0.0
    expected = Counter()
    for doc_id, text, *_ in rows:
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in tokens(text))
        expected[doc_id, len(tokens(text)), sum(counts[x] > 0 for x in tokens(text)), round(base, 4)] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in found) == expected
    new = [row for row in found if row["doc_id"] is not None and row["doc_id"] < 400 and row["doc_id"] not in taught]
    assert len(new) > 20 and sum(row["score"] - row["base_score"] for row in new) > 0


def test_probabilities_add_up_to_one():
    net = gru.new_network(10, 4, 3, 2, 5)
    states = np.random.default_rng(0).standard_normal((1, 4)).astype(np.float32)
    every = [(0, i) for i in range(5)] + [(1, i) for i in range(5)] + [(2, 0)]
    classes, inner = np.array(every).T
    assert np.exp(gru.outputs(net, np.repeat(states, 11, 0), classes, inner)[0]).sum() == pytest.approx(1, abs=1e-5)


def test_slopes_of_the_network():
    """Slopes from backpropagation against those measured by small changes of the weights."""
    net = gru.new_network(6, 3, 3, 2, 2)
    net = gru.Network(*(x.astype(float) * 5 for x in net.arrays()))
    rng = np.random.default_rng(3)
    inputs, classes, inner = rng.integers(0, 6, (4, 2)), rng.integers(0, 3, (4, 2)), rng.integers(0, 2, (4, 2))

    def loss(weights):
        other = gru.Network(*(part.reshape(x.shape) for part, x in zip(np.split(weights, ends), net.arrays())))
        state, total = np.zeros((2, 3)), 0.0
        for step in range(4):
            state, _ = gru.step(other, state, inputs[step])
            total -= gru.outputs(other, state, classes[step], inner[step])[0].sum()
        return total / 8

    ends = np.cumsum([x.size for x in net.arrays()])[:-1]
    before = net.packed()
    measured = np.array([(loss(before + d) - loss(before - d)) / 2e-5 for d in np.eye(len(before)) * 1e-5])
    sums = np.zeros(len(before))
    gru.train(net, sums, [(inputs, classes, inner)], rate=1e-3, window=4)
    assert np.sqrt(sums) == pytest.approx(np.abs(measured), abs=1e-5)
    moved = np.abs(measured) > 1e-3
    assert (np.sign(before - net.packed())[moved] == np.sign(measured)[moved]).all()
