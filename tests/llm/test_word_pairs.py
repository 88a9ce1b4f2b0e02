"""The word-pair model against plain counting with dictionaries."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.llm import word_pairs


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w.decode() for w in lower.encode().split()]


def made_up(seed, n=400):
    """Texts in which each word mostly decides the next, with odd rows."""
    rng = np.random.default_rng(seed)
    names = [f"W{i}" if i % 3 else f"é{i}" for i in range(60)]
    rows = []
    for i in range(n):
        at, words = int(rng.integers(60)), []
        for _ in range(int(rng.integers(0, 40))):
            words.append(names[at] if rng.random() < 0.97 else f"odd{rng.integers(10**6)}")
            at = (at * 7 + 3) % 60 if rng.random() < 0.8 else int(rng.integers(60) ** 2 // 60)
        rows.append((i, " ".join(words)))
    return rows + [(n, None), (n + 1, ""), (n + 2, " \t\n"), (5, rows[5][1]), (5, "other text"), (None, "w1 W2")]


def slow_scores(rows, training, model):
    """Scores by the definition, with the learned weights."""
    weights = model.vocabulary.weights
    texts = [words_of(t) for i, t in rows if training(i)]
    single = Counter(w for t in texts for w in [*t, None])
    pairs = Counter((a, b) for t in texts for a, b in zip([None, *t], [*t, None]))
    total, known = sum(single.values()), len(single)
    out = []
    for i, text in rows:
        tokens = [*words_of(text), None]
        base = sum(math.log10((single[w] + 1) / (total + known + 1)) for w in tokens)
        score = 0
        for a, b in zip([None, *tokens], tokens):
            weight = weights[single[a].bit_length()]
            p = weight[1] * single[b] / total + weight[2] / (known + 1)
            if single[a]:
                p += weight[0] * pairs[a, b] / single[a]
            score += math.log10(p)
        out.append((i, len(tokens), sum(single[w] > 0 for w in tokens), total, base, score))
    return out


def close(found, expected):
    key = lambda r: (r[0] is None, r[0] or 0, round(r[5], 6))
    found, expected = sorted(map(tuple, found), key=key), sorted(expected, key=key)
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    for f, e in zip(found, expected):
        assert f[4:] == pytest.approx(e[4:], rel=1e-9)


@pytest.mark.parametrize("frequent_pairs", [0, 50, 1 << 19])
def test_scores_follow_the_definition(spark, frequent_pairs):
    rows = made_up(1)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, key string, gain int").repartition(4)
    model = word_pairs.fit_word_pairs(docs, F.col("doc_id") % 7 != 2, frequent_words=55)
    found = word_pairs.score_documents(docs, model, frequent_pairs).collect()
    close(found, slow_scores(rows, lambda i: i is not None and i % 7 != 2, model))


def test_pairs_predict_better_than_single_words(spark):
    docs = spark.createDataFrame(made_up(2, 1500), "doc_id long, text string")
    model = word_pairs.fit_word_pairs(docs, F.col("doc_id") % 5 != 0)
    unseen = word_pairs.score_documents(docs.where("doc_id % 5 = 0"), model).agg(F.sum("base_score"), F.sum("score")).first()
    assert unseen[1] > 0.75 * unseen[0]


def test_chances_of_all_next_words_add_up_to_one(spark):
    docs = spark.createDataFrame(made_up(3, 100), "doc_id long, text string")
    model = word_pairs.fit_word_pairs(docs, frequent_words=20)
    v = model.vocabulary
    end = len(v.counts) - 1
    ids = {int(v.ids(np.array([r.word]))[0]) if r.word != -1 else end: r.fitted + r.held for r in model.words.collect()}
    pairs = {(r.before, r.after): r.fitted + r.held for r in model.pairs.collect()}
    counts = np.array([*ids.values(), 0])  # and one unknown word
    assert len(ids) == v.known > 60
    for before, n in ids.items():
        seen = np.array([*[pairs.get((before, after), 0) for after in ids], 0])
        weight = v.weights[n.bit_length(), 0]
        assert (v.without_pair(np.full(len(counts), n), counts) + weight * seen / n).sum() == pytest.approx(1)


def test_rare_words_keep_their_own_pairs(spark):
    texts = [f"common left{i} right{i} common" for i in range(40)] * 3
    docs = spark.createDataFrame([*enumerate(texts), (900, "left1 right1"), (901, "left1 right2")], "doc_id long, text string")
    model = word_pairs.fit_word_pairs(docs, F.col("doc_id") < 900, frequent_words=1)
    score = {r.doc_id: r.score for r in word_pairs.score_documents(docs.where("doc_id >= 900"), model).collect()}
    assert score[900] > score[901] + 0.5


def test_most_frequent_rows_are_found_without_sorting(spark):
    counts = [1, 1, 2, 3, 3, 3, 17, 40, 41, 2**40, 2**40 + 1]
    df = spark.createDataFrame([(n,) for n in counts], "n long")
    for most in range(len(counts) + 2):
        found = sorted(r.n for r in word_pairs._most_frequent(df, most).collect())
        assert len(found) <= most and found == sorted(counts)[len(counts) - len(found) :]
    assert len(found) == len(counts)


def test_weights_find_the_mixture():
    rng = np.random.default_rng(4)
    chances = rng.random((5000, 3)) ** 4 + 1e-6
    chances /= chances.sum(0)
    true = np.array([0.6, 0.3, 0.1])
    events = rng.multinomial(10**7, chances @ true)
    weights = word_pairs.learn_weights(events, np.full(5000, 3), chances, 500)
    assert weights[3] == pytest.approx(true, abs=0.01)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = word_pairs.fit_word_pairs(docs, F.lit(False))
    rows = {r.doc_id: r for r in word_pairs.score_documents(docs, model).collect()}
    assert (rows[1].n_tokens, rows[1].n_known, rows[1].train_tokens, rows[1].base_score) == (3, 0, 0, 0)
    assert rows[1].score < rows[2].score < 0
    assert word_pairs.score_documents(docs.limit(0), model).count() == 0
