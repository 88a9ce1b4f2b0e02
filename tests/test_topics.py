"""EM topic models: planted topics, the mass laws, resuming a stopped fit."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators import lda
from tablelearn.plans import numeric, prose, topics

from .conftest import sf_dir


def _planted(spark):
    # Ten documents alternating between two disjoint lists of five words, each word 60 times.
    rows = []
    for doc in range(10):
        base = 0 if doc % 2 == 0 else 5
        rows += [(0, doc, base + w, 60.0) for w in range(5)]
    edges = spark.createDataFrame(rows, "g int, doc long, term long, n double")
    sizes = spark.createDataFrame([(0, 10)], "g int, W long")
    return edges, sizes


def test_planted_topics(spark):
    edges, sizes = _planted(spark)
    model = lda.fit_em(edges, sizes, 2, ["g"])
    top = {}
    for r in model.term_weights().collect():
        top.setdefault(r.topic, []).append((r.weight, r.term))
    lists = sorted(sorted(t for _, t in sorted(v, reverse=True)[:5]) for v in top.values())
    assert lists == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9]]


def test_resume_gives_same_result(spark, tmp_path):
    edges, sizes = _planted(spark)
    state = str(tmp_path / "state")
    lda.fit_em(edges, sizes, 2, ["g"], max_iter=3, state_dir=state)
    resumed = lda.fit_em(edges, sizes, 2, ["g"], max_iter=6, state_dir=state)
    fresh = lda.fit_em(edges, sizes, 2, ["g"], max_iter=6)
    a = sorted(tuple(r) for r in resumed.terms.collect())
    b = sorted(tuple(r) for r in fresh.terms.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x == pytest.approx(y, rel=1e-12)


def test_text_mass_laws(spark):
    d = sf_dir("sf0.001")
    vocab = {r.term: r.n for r in prose.prose_vocabulary(spark, d).collect()}
    mass = topics.text_topic_term_mass(spark, d).collect()
    per_term = {}
    for r in mass:
        assert r.mass >= 0
        per_term.setdefault(r.term, []).append(r.topic)
    assert set(per_term) == set(vocab)
    assert all(sorted(v) == [0, 1, 2, 3] for v in per_term.values())
    sums = topics.text_topic_term_mass(spark, d).groupBy("term").agg(F.sum("mass").alias("s")).collect()
    for r in sums:
        assert r.s == pytest.approx(vocab[r.term], rel=1e-6)


def test_count_matrix_mass_laws(spark):
    d = sf_dir("sf0.001")
    col_sums, widths = {}, {}
    for r in numeric.count_line_parse(spark, d).collect():
        widths[r.path] = len(r.counts)
        col_sums[r.path] = col_sums.get(r.path, np.zeros(len(r.counts))) + np.array(r.counts)
    rows = topics.count_matrix_topic_term_mass(spark, d).collect()
    got = {}
    for r in rows:
        assert r.mass >= 0
        got.setdefault(r.path, {}).setdefault(r.term_index, {})[r.topic] = r.mass
    assert set(got) == set(col_sums)
    for path, terms in got.items():
        assert sorted(terms) == list(range(widths[path]))
        for t, by_topic in terms.items():
            assert sorted(by_topic) == [0, 1, 2]
            assert sum(by_topic.values()) == pytest.approx(col_sums[path][t], rel=1e-6, abs=1e-9)


def test_topic_words_are_ranked_distributions(spark):
    d = sf_dir("sf0.001")
    rows = topics.text_topic_words(spark, d).collect()
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r)
    assert sorted(by_topic) == [0, 1, 2, 3]
    for rs in by_topic.values():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1))
        assert sum(r.weight for r in rs) == pytest.approx(1.0, rel=1e-9)
        assert all(a.weight >= b.weight for a, b in zip(rs, rs[1:]))


def test_resume_after_a_crash_inside_a_round(spark, tmp_path):
    edges, sizes = _planted(spark)
    state = str(tmp_path / "state")
    lda.fit_em(edges, sizes, 2, ["g"], max_iter=3, state_dir=state)
    (mark,) = os.listdir(state)
    # A round that was cut off: some files, but no success marker.
    os.makedirs(f"{state}/{mark}/round-0004-0123/kind=docs")
    resumed = lda.fit_em(edges, sizes, 2, ["g"], max_iter=6, state_dir=state)
    fresh = lda.fit_em(edges, sizes, 2, ["g"], max_iter=6, state_dir=str(tmp_path / "other"))
    a, b = (sorted(map(tuple, m.terms.collect())) for m in (resumed, fresh))
    assert a == [pytest.approx(y, rel=1e-12) for y in b]
    assert len([n for n in os.listdir(f"{tmp_path}/other/{mark}") if n.startswith("round-")]) == 1


def test_rounds_of_another_run_are_left_alone(spark, tmp_path):
    edges, sizes = _planted(spark)
    state = str(tmp_path / "state")
    first = lda.fit_em(edges, sizes, 2, ["g"], max_iter=3, state_dir=state)
    before = sorted(map(tuple, first.terms.collect()))
    later = lda.fit_em(edges, sizes, 2, ["g"], max_iter=5, state_dir=state)
    assert sorted(map(tuple, first.terms.collect())) == before
    assert later.terms.count() == len(before)


def _slow_round(edges, docs, terms, width, k, alpha, eta):
    """One round edge by edge; docs and terms map ids to their k counts."""
    totals = np.sum(list(terms.values()), axis=0)
    new_docs, new_terms = ({i: np.zeros(k) for i in side} for side in (docs, terms))
    for doc, term, n in edges:
        gamma = (terms[term] + eta - 1) * (docs[doc] + alpha - 1) / (totals + width * (eta - 1))
        gamma *= n / gamma.sum()
        new_docs[doc] += gamma
        new_terms[term] += gamma
    return new_docs, new_terms


def test_rounds_follow_the_update_rule(spark, monkeypatch):
    monkeypatch.setattr(lda, "BLOCK_EDGES", 10)  # many small blocks
    rng = np.random.default_rng(3)
    edges = {g: sorted({(int(rng.integers(9)), int(rng.integers(14))) for _ in range(60)}) for g in ("a", "b")}
    edges = {g: [(d, t, float(rng.integers(1, 9))) for d, t in pairs] for g, pairs in edges.items()}
    table = spark.createDataFrame([(g, *e) for g, listed in edges.items() for e in listed], "g string, doc long, term long, n double")
    sizes = spark.createDataFrame([("a", 14), ("b", 20)], "g string, W long")
    models = [lda.fit_em(table, sizes, 3, ["g"], max_iter=r) for r in (1, 3)]
    start, end = ([{g: {r[1]: np.array(r[2:]) for r in df.collect() if r.g == g} for g in edges} for df in (m.docs, m.terms)] for m in models)
    for g, width in (("a", 14), ("b", 20)):
        docs, terms = start[0][g], start[1][g]
        for _ in range(2):
            docs, terms = _slow_round(edges[g], docs, terms, width, 3, lda.default_doc_concentration(3), lda.TOPIC_CONCENTRATION)
        for found, expected in ((end[0][g], docs), (end[1][g], terms)):
            assert set(found) == set(expected)
            assert all(found[i] == pytest.approx(v, rel=1e-9) for i, v in expected.items())


def test_edges_are_not_shuffled_in_a_round(spark):
    edges = spark.range(5000).selectExpr("id % 50 AS doc", "id % 97 AS term", "1D AS n").distinct()
    counts = spark.range(97).selectExpr("id AS key", "1D AS t0", "2D AS t1")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    placed = lda.lay_out(edges, (3, 4)).persist()
    try:
        assert placed.count() == 97 * 50
        step = lda.next_counts(placed, (3, 4), counts.where("key < 50"), counts, 2)
        assert step.count() == 97 + 50 + 1
        plan = step._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        lines = plan.splitlines()
        scan = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line)
        assert "FlatMapCoGroupsInArrow" in lines[scan - 1], plan
    finally:
        placed.unpersist()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_no_documents(spark):
    edges, sizes = _planted(spark)
    model = lda.fit_em(edges.limit(0), sizes, 2, ["g"])
    assert model.term_mass().count() == model.term_weights().count() == 0


def test_state_of_other_input_is_not_used(spark, tmp_path):
    edges, sizes = _planted(spark)
    state = str(tmp_path / "state")
    lda.fit_em(edges, sizes, 2, ["g"], max_iter=2, state_dir=state)
    more = edges.withColumn("n", F.col("n") * 2)
    model = lda.fit_em(more, sizes, 2, ["g"], max_iter=2, state_dir=state)
    assert model.term_mass().agg(F.sum("mass")).first()[0] == pytest.approx(2 * 10 * 5 * 60)


def test_report_lists_every_word_of_every_topic(spark):
    d = sf_dir("sf0.001")
    words = prose.prose_vocabulary(spark, d).count()
    rows = topics.text_topic_report(spark, d).groupBy("topic").agg(
        F.countDistinct("term").alias("n"), F.max("rank").alias("last")).collect()
    assert [(r.n, r.last) for r in rows] == [(words, words)] * topics.TEXT_TOPICS


def test_document_topics_cover_every_document(spark):
    d = sf_dir("odd")
    tokens = {}
    for r in prose.topic_tokens(spark, d).groupBy("path").count().collect():
        tokens[r.path] = r["count"]
    by_path = {}
    for r in topics.document_topic_report(spark, d).collect():
        by_path.setdefault(r.path, []).append(r)
    assert set(by_path) == {r.path for r in prose.prose_document_index(spark, d).collect()}
    for path, rows in by_path.items():
        n = tokens.get(path, 0)
        rows.sort(key=lambda r: r.topic)
        assert [r.topic for r in rows] == [0, 1, 2, 3] and {r.n_tokens for r in rows} == {n}
        assert sum(r.mass for r in rows) == pytest.approx(n, rel=1e-6)
        if n:
            assert sum(r.share for r in rows) == pytest.approx(1, rel=1e-6)
            assert [r.topic for r in rows if r.is_main] == [max(rows, key=lambda r: (r.mass, -r.topic)).topic]
        else:
            assert all(r.mass == 0 and r.share is None and not r.is_main for r in rows)


def test_counts_go_only_to_rows_that_need_them(spark):
    # 200 corpora of 20 documents over the same 10 terms each.
    key = f"(id DIV 200 << {lda.ID_BITS})"
    edges = spark.range(200 * 200).selectExpr(f"{key} + id % 20 AS doc", f"{key} + id DIV 20 % 10 AS term", "1D AS n")
    sent = {r.kind: r["count"] for r in lda.rows_of(lda.lay_out(edges, (20, 1))).groupBy("kind").count().collect()}
    # Only a corpus or a document at the edge of a row is sent twice.
    assert 200 * 20 <= sent["docs"] < 200 * 20 + 20
    assert 200 * 10 <= sent["terms"] < 200 * 10 + 20 * 10


def test_small_groups_take_no_rounds_of_their_own(spark, monkeypatch, tmp_path):
    rows = [(g, d, t, float(1 + (d * t + g) % 4)) for g, docs in ((0, 4), (1, 5), (2, 30)) for d in range(docs) for t in range(6)]
    edges = spark.createDataFrame(rows, "g int, doc long, term long, n double")
    sizes = spark.createDataFrame([(g, 7) for g in range(3)], "g int, W long")
    sent = []
    step = lda.next_counts
    monkeypatch.setattr(lda, "next_counts", lambda placed, *rest: sent.append(placed.count()) or step(placed, *rest))
    models = []
    for most, expected in ((5, [234] * 4), (100, [180] * 4), (1000, [])):  # no group is small, two are, all are
        monkeypatch.setattr(lda, "BLOCK_EDGES", most)
        models.append(lda.fit_em(edges, sizes, 3, ["g"], max_iter=4, state_dir=str(tmp_path / str(most))))
        assert sent == expected
        again = lda.fit_em(edges, sizes, 3, ["g"], max_iter=4, state_dir=str(tmp_path / str(most)))
        assert sent == expected and again.terms.count() == 18  # a finished fit is read, not repeated
        sent.clear()
    for part in ("terms", "docs", "totals"):
        spread, mixed, whole = (sorted(map(tuple, getattr(m, part).collect())) for m in models)
        assert len(spread) == len(mixed) == len(whole)
        assert all(pytest.approx(a, rel=1e-9) == b and pytest.approx(a, rel=1e-9) == c for a, b, c in zip(spread, mixed, whole))


def test_rounds_read_a_row_for_each_block(spark):
    edges = spark.range(97 * 50).selectExpr("id % 50 AS doc", "id DIV 50 AS term", "1D + id % 3 AS n")
    counts = spark.range(97).selectExpr("id AS key", "1D + id % 5 AS t0", "2D AS t1")
    placed = lda.lay_out(edges, (3, 4))
    blocks = lda.packed_blocks(placed)
    assert blocks.count() == 3 * 4
    single, packed = (
        sorted(map(tuple, lda.next_counts(placed, (3, 4), counts.where("key < 50"), counts, 2, blocks=b).collect())) for b in (None, blocks))
    assert len(packed) == 97 + 50 + 1 and [row[:2] for row in packed] == [row[:2] for row in single]
    assert all(a[2:] == pytest.approx(b[2:], rel=1e-12) for a, b in zip(packed, single))
