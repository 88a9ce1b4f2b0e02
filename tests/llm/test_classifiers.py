"""Toxicity, quality and language models on made-up words; `grubl` and `snarf` stand for insults."""

import numpy as np
import pytest

from tablelearn.llm import language, quality, samples, toxicity
from tablelearn.llm.toxicity import BlockMaxIndex

DOCS = "doc_id long, text string, neighbours string"


def _texts(rng, n, extra=()):
    return [" ".join([*(f"w{x}" for x in rng.integers(0, 300, 40)), *extra]) for _ in range(n)]


def test_block_max_search_equals_brute_force():
    rng = np.random.default_rng(1)
    dense = rng.random((500, 12)) * (rng.random((500, 12)) < 0.2)
    dense = dense[dense.any(axis=1)]
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex.build(np.arange(len(dense)), np.zeros(len(dense)), rows, terms, dense[rows, terms], 12)
    unit = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    for _ in range(50):
        chosen = np.sort(rng.choice(12, 3, replace=False))
        weights = rng.random(3) + 0.1
        query = np.zeros(12)
        query[chosen] = weights / np.linalg.norm(weights)
        scores = unit @ query
        found, cosines = index.nearest(chosen, weights, 10)
        best = np.lexsort((np.arange(len(scores)), -scores.round(12)))[:10]
        assert found.tolist() == best.tolist()
        assert cosines == pytest.approx(scores[best])


def test_toxic_texts_are_found_with_evidence(spark):
    rng = np.random.default_rng(2)
    clean, toxic = _texts(rng, 200), _texts(rng, 25, ["Grubl,"]) + _texts(rng, 25, ["snarf!"])
    rows = [(i, t, "x") for i, t in enumerate(clean + toxic)]
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(250)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.fit_toxicity(docs, samples.labelled_sample(docs, labels, "toxic", 1000))
    new = [(900, "a GRUBL b", "x"), (901, "w1 w2 w3", "x"), (902, None, None), (903, "", "x"), (904, "snarf " * 50_000, "x")]
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(new, DOCS), model).collect()}
    assert [got[i].score >= 0.5 for i in (900, 901, 902, 903, 904)] == [True, False, False, False, True]
    assert {n.label for n in got[900].neighbours} == {1} and got[902].neighbours == []
    empty = toxicity.fit_toxicity(docs, samples.labelled_sample(docs, labels.limit(0), "toxic", 10))
    assert {r.score for r in toxicity.score_toxicity(docs, empty).collect()} == {0.5}


def test_ordinal_regression_recovers_ordered_grades():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(3000, 5)).astype(np.float32)
    hidden = features @ np.array([2.0, -1, 0, 0.5, 1]) + rng.logistic(size=3000)
    ratings = np.digitize(hidden, [-1.5, 0.5, 2.0])
    model = quality.fit_ordinal(features, ratings)
    assert model.thresholds == pytest.approx([-1.5, 0.5, 2.0], abs=0.35)
    tails = model.tails(features.astype(float))
    assert (np.diff(tails, axis=1) <= 0).all()
    for k in range(3):
        assert tails[:, k].mean() == pytest.approx((ratings > k).mean(), abs=0.02)


def test_quality_grades_odd_rows(spark):
    good = [(i, f"plain words number {i} in a calm line", "x") for i in range(40)]
    poor = [(100 + i, f"$$$ ### {i} &&& $$$ ###", "x") for i in range(40)]
    docs = spark.createDataFrame(good + poor + [(500, None, None), (501, "", None)], DOCS)
    labels = spark.createDataFrame([(r[0], int(r[0] < 100)) for r in good + poor], "doc_id long, grade int")
    model = quality.fit_quality(samples.labelled_sample(docs, labels, "grade", 1000))
    got = {r.doc_id: r.tail_probability for r in quality.grade_documents(docs, model, reach=1).collect()}
    assert len(got) == 82 and min(got[i] for i in range(40)) > 0.9 and max(got[100 + i] for i in range(40)) < 0.1


def test_languages_and_mixtures(spark):
    rng = np.random.default_rng(4)
    word = {"aa": lambda: "".join(rng.choice(list("abcde"), 5)), "bb": lambda: "".join(rng.choice(list("vwxyz"), 5))}
    text = lambda lang, n: " ".join(word[lang]() for _ in range(n))
    known = spark.createDataFrame([(i, text(lang, 60), lang) for i in range(20) for lang in word], "doc_id long, text string, lang string")
    model = language.fit_languages(known.selectExpr("doc_id id", "lang label", "cast(text as binary) text"))
    rows = [(1, text("aa", 50)), (2, text("bb", 50)), (3, text("aa", 60) + " " + text("bb", 30)), (4, None), (5, "12 ... 34"), (6, ""), (7, "c"), (8, "zy")]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 9)] == ["aa", "bb", "aa", "und", "und", "und", "aa", "bb"]
    assert [len(got[i].languages) for i in range(1, 7)] == [1, 1, 2, 0, 0, 0]
    assert got[3].score == pytest.approx(2 / 3, abs=0.03)
