"""The quality classifier on invented texts, and its fit against the conditions of the best solution."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tarmac.llm import classifier

SCHEMA = "doc_id long, text string, good boolean, score string, features int"


def made_up_texts(seed, size):
    """Invented texts: plain sentences, and shouting, repetition or symbols."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("abdegiklmnorstu"), rng.integers(2, 9)))
    for k in range(size):
        words = [word() for _ in range(rng.integers(8, 60))]
        bad = ["".join(w.upper() + "!! " for w in words), " ".join(w for w in words[:4] for _ in range(12)), "### ".join(words)]
        yield (bad[k // 4 % 3], False) if k % 4 == 0 else (" ".join(words).capitalize() + ".", True)


def test_held_out_texts_are_told_apart(spark):
    rows = [(k, text, good, "x", 1) for k, (text, good) in enumerate(made_up_texts(1, 400))]
    odd = [(1000, None, None, "x", 1), (1001, "", True, "x", 1), (1002, None, True, "x", 1), rows[0], (None, "lone words here", None, "x", 1), (1003, "long " * 200_000, False, "x", 1)]
    labelled = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    model = classifier.learn_quality(labelled)
    again = classifier.learn_quality(labelled.repartition(7))
    assert np.allclose(model.weight, again.weight) and model.bias == again.bias

    asked = list(made_up_texts(2, 400))
    found = {r.doc_id: r for r in classifier.score_quality(spark.createDataFrame([(k, *row, "x", 1) for k, row in enumerate(asked)], SCHEMA), model).collect()}
    assert np.mean([found[k].predicted == good for k, (_, good) in enumerate(asked)]) > 0.97
    scored = classifier.score_quality(labelled, model).collect()
    assert len(scored) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    assert len({r.score for r in scored if r.doc_id in (1000, 1001, 1002)}) == 1


def test_features_do_not_depend_on_other_texts():
    texts = [text for text, _ in made_up_texts(3, 30)] + [None, "", " \n", "a", "a a", "A a b É1,000"]
    features, bounds = classifier.text_features(pa.array(texts))
    for k, text in enumerate(texts):
        assert features[bounds[k] : bounds[k + 1]].tolist() == classifier.text_features(pa.array([text], pa.string()))[0].tolist()
    assert np.diff(bounds)[30:].tolist() == [0, 0, 0, 2, 5, 15]


def test_the_fit_meets_the_conditions_of_the_best_solution():
    """At the least hinge loss the weights are a sum of texts in which only those within the margin have a part."""
    rng = np.random.default_rng(6)
    texts = [np.sort(rng.choice(50, 8, replace=False)).astype(np.uint32) for _ in range(120)]
    ratio, good = rng.standard_normal(50), np.array([t.min() < 5 for t in texts])
    vectors = np.zeros((120, 51))
    for row, t in zip(vectors, texts):
        row[t], row[50] = ratio[t] / np.linalg.norm(ratio[t]), 1
    sign = np.where(good, 1, -1)
    cost = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    loss = lambda w: w @ w / 2 + cost @ np.maximum(0, 1 - sign * (vectors @ w))
    found = np.append(*classifier.descend(texts, good, ratio))
    trials = [loss(found + step * rng.standard_normal(51)) for step in (1e-3, 1e-2, 0.1) for _ in range(300)]
    assert loss(found) < min(trials) + 1e-2 and loss(found) < loss(np.zeros(51))


def test_label_sample_is_bounded_for_each_class(spark):
    labels = spark.range(30_000).selectExpr("id as doc_id", "case when id < 300 then false when id < 29900 then true end as good")
    sizes = {r.good: r["count"] for r in classifier.sample_labels(labels, 1000).groupBy("good").count().collect()}
    assert sizes[False] == 300 and 800 < sizes[True] < 1200 and len(sizes) == 2


def test_few_labels(spark):
    none = spark.createDataFrame([], SCHEMA)
    texts = spark.createDataFrame([(1, "some words", None, "x", 1)], SCHEMA)
    good = spark.createDataFrame([(1, "other words", True, "x", 1)], SCHEMA)
    assert classifier.score_quality(texts, classifier.learn_quality(none)).first().score == 0.5
    assert classifier.score_quality(texts, classifier.learn_quality(good)).first().predicted == 1
    assert classifier.score_quality(texts, classifier.learn_quality(good.withColumn("good", ~good.good))).first().predicted == 0
    assert classifier.score_quality(none, classifier.learn_quality(good)).count() == 0
