"""Passages, leaks, mixing, fingerprints, archives and token totals on small made-up texts."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.llm import contamination, curriculum, digests, jobs, passages, token_totals, warc


def _words(rng, n):
    return " ".join(f"w{x}" for x in rng.integers(0, 10**6, n))


def test_repeated_passages_are_found_and_cut(spark):
    rng = np.random.default_rng(1)
    shared = _words(rng, 90)
    texts = [_words(rng, 80) for _ in range(12)]
    holders = {2: shared, 5: shared.upper(), 9: shared.replace("w1", "w1", 1)}
    rows = [(i, f"{t} {holders[i]} {_words(rng, 30)}" if i in holders else t, "x") for i, t in enumerate(texts)]
    rows += [(20, None, "x"), (21, "", "x"), (22, "one two", "x"), (23, "one two", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    found = passages.repeated_passages(docs)
    assert {(r.doc_id, r.kept_in) for r in found.collect()} == {(5, 2), (9, 2)}
    assert all(r.words >= 60 for r in found.collect())
    cut = {r.doc_id: r.text for r in passages.remove_passages(docs, found).collect()}
    assert all(cut[i] == t for i, t, _ in rows if i not in (5, 9))
    assert cut[5].startswith(texts[5]) and len(cut[5].split()) < 145
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_are_found_whole(spark):
    rng = np.random.default_rng(7)
    rows, want = [], {}
    for i, n in enumerate([16, 17, 20, 25, 30, 40, 60] * 4):
        shared = _words(rng, n)
        rows.append((i, f"{_words(rng, 40)} {shared} {_words(rng, 40)}"))
        rows.append((100 + i, f"{_words(rng, 30)} {shared} {_words(rng, 30)}"))
        want[100 + i] = (i, n, shared)
    for i in range(200, 210):  # lines with one changed word
        line = _words(rng, 60).split()
        rows.append((i, f"{_words(rng, 20)}\n{' '.join(line)}\n{_words(rng, 20)}"))
        line[5] = "changed"
        want[100 + i] = (i, 60, " ".join(line))
        rows.append((100 + i, f"{_words(rng, 9)}\n{' '.join(line)}\n{_words(rng, 9)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    got = {r.doc_id: (r.kept_in, r.words, texts[r.doc_id][r.start : r.stop].strip()) for r in passages.repeated_passages(docs).collect()}
    assert got == want


def test_stock_phrases_hide_no_passage(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(60):  # an early document has the phrases of each passage apart from each other
        phrases = [_words(rng, 8) for _ in range(2)]
        rows.append((i, f" {_words(rng, 3)} ".join([*phrases, phrases[0]])))
        rows += [(k + i, f"{_words(rng, 20)} {' '.join(phrases)} {_words(rng, 20)}") for k in (100, 200)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.kept_in, r.words) for r in found} == {(200 + i, 100 + i, 16) for i in range(60)}


@pytest.mark.parametrize("words", [1, 5, 8])
def test_equal_runs_follow_brute_force(spark, words):
    rng = np.random.default_rng(9)
    texts = {i: [f"w{x}" for x in rng.integers(0, 3, rng.integers(0, 60))] for i in range(40)} | {50: ["w1"] * 30}
    docs = spark.createDataFrame([(i, " ".join(t).encode()) for i, t in texts.items()] + [(60, None)], "id long, text binary")
    seen, want = set(), set()
    for i, text in texts.items():
        for k in range(len(text) - words + 1):
            sequence = tuple(text[k : k + words])
            if sequence in seen:
                want |= {(i, k + j) for j in range(words)}
            seen.add(sequence)
    runs = passages._equal_runs(docs, words).collect()
    assert {(r.id, k) for r in runs for k in range(r.low, r.high)} == want
    assert all(texts[r.id][r.low : r.high] == texts[r.source][r.low + r.shift : r.high + r.shift] for r in runs)


def test_similar_paragraphs_are_linked(spark):
    sets = [(1, 0, 0, 10, list(range(20))), (1, 0, 0, 11, list(range(1, 21))), (1, 0, 0, 12, list(range(50, 70)))]
    groups = spark.createDataFrame(sets, "key long, low long, high long, content long, shingles array<long>")
    assert {tuple(sorted(r)) for r in passages._similar(groups, 0.8).collect()} == {(10, 11)}


def test_leaks_exact_edited_and_clean(spark):
    rng = np.random.default_rng(2)
    items = [_words(rng, 30) for _ in range(5)] + ["too short", None]
    edited = items[1].split()
    for k in (4, 13, 22):
        edited[k] = "changed"
    del edited[17]
    rows = [(1, f"{_words(rng, 50)} {items[0].upper()} {_words(rng, 9)}", "x"), (2, " ".join(edited), "x"),
            (3, _words(rng, 400), "x"), (4, None, "x"), (5, "", "x"), (6, " ".join(items[2].split()[:8]), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in contamination.leaked_items(docs, bench).collect()}
    assert set(got) == {(1, 0), (2, 1)}
    assert got[1, 0] == 1 and 0.6 < got[2, 1] < 1
    assert contamination.leaked_items(docs, bench.limit(0)).count() == 0


def test_leaks_with_edits_all_over_the_item(spark):
    rng = np.random.default_rng(6)
    items = [_words(rng, n).split() for n in (20, 30, 40, 24)]
    copies = [[f"new{k}" if k % 5 == 2 else w for k, w in enumerate(words)] for words in items[:3]]
    copies.append([w for k, word in enumerate(items[3]) for w in ([word, f"more{k}"] if k % 2 else [word])])
    rows = [(i, f"{_words(rng, 60)} {' '.join(c)} {_words(rng, 60)}") for i, c in enumerate(copies)]
    rows += [(9, " ".join(items[0])), (10, f"{' '.join(items[1][:2])} {_words(rng, 60)}")]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(7, " ".join(items[1][:4]))], "item_id long, text string")
    found = contamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id): round(r.score, 2) for r in found if r.item_id != 7} == {
        (0, 0): 0.7, (1, 1): 0.7, (2, 2): 0.7, (3, 3): 0.77, (9, 0): 1}
    # Document 1 has three of the four words of item 7, document 10 only two.
    assert {r.doc_id for r in found if r.item_id == 7} == {1}


def test_mix_reaches_its_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, _words(rng, int(rng.integers(1, 40))), f"s{i % 3}" if i % 10 else None) for i in range(400)] + [(999, None, "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("0s0", 4.0, 2.0), ("0s1", 0.5, 1.5), ("0s2", 2.0, 2.0), ("1", 3.0, 3.0)],
                                    "key string, start_weight double, end_weight double")
    plan = curriculum.plan_mix(docs, weights).join(docs.select("doc_id", "source"), "doc_id").collect()
    size, taken, target = {}, {}, {}
    for r in plan:
        assert r.taken <= 2 * r.size and all(0 <= p.position <= 1 for p in r.passes)
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in size)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    open_share = {round(target[s] / w, 3) for s, w in (("s0", 3), ("s1", 1), ("s2", 2), (None, 3)) if target[s] < 2 * size[s] - 1}
    assert len(open_share) == 1
    order = curriculum.training_order(docs, curriculum.plan_mix(docs, weights)).select("position").collect()
    assert [r.position for r in order] == sorted(r.position for r in order)


def test_mixed_documents_come_in_training_order(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [(i, _words(rng, int(rng.integers(0, 30))), f"s{i % 3}") for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.source_mix(spark, str(tmp_path)).collect()
    first = [r.passes[0].position if r.passes else 2 for r in found]
    assert first == sorted(first) and sorted(r.doc_id for r in found) == list(range(300))


def test_fingerprints_follow_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, t) for i, t in enumerate([_words(rng, 50) for _ in range(30)] + [None, "", "é", "ab"])]
    got = {r.doc_id: r for r in digests.edit_resilience(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == digests.digest(text.encode())
        assert got[i].near_edited == digests.likeness(digests.digest(text.encode()), digests.digest(edited.encode()))
    assert digests.likeness("00" * 33, "00" * 33) == 1


def test_archives_round_trip_and_skip_by_headers(spark, tmp_path):
    rows = [(1, "http://a", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://c", None), (4, "http://d", "é" * 100_000), (5, "http://e", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.archive_pages(pages, str(tmp_path / "w")).collect()
    got = {r.record_id: r for r in records}
    assert bytes(got["urn:page:2"].payload).decode() == "<p>same</p>" and bytes(got["urn:page:4"].payload).decode() == "é" * 100_000
    assert (got["urn:page:1"].record_type, got["urn:page:1"].refers_to, got["urn:page:1"].payload_bytes) == ("revisit", "urn:page:2", 11)
    assert (got["urn:page:3"].record_type, got["urn:page:5"].record_type) == ("revisit", "response")
    one = spark.read.format("warc").load(str(tmp_path / "w")).where("record_type = 'revisit' AND refers_to = 'urn:page:2'")
    assert [r.record_id for r in one.collect()] == ["urn:page:1"]
    small = warc.page_records(pages, min_bytes=20)
    assert small.where("record_type = 'revisit'").count() == 0


def test_token_totals_follow_changes_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b", "s", "en"), (2, None, "s", "en"), (3, "c", None, None)], "doc_id long, text string, source string, lang string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    before = token_totals.count_tokens(docs, ranks, "v1")
    after = token_totals.count_tokens(docs.where("doc_id != 3").withColumn("text", F.lit("a b c")), ranks, "v1")
    totals = token_totals.token_totals(spark, str(tmp_path / "t"))
    read = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in totals.read().collect()}
    assert read() == {}
    assert totals.commit(0, token_totals.count_changes(None, before)) and read() == {("s", "en"): (2, 2), (None, None): (1, 1)}
    changes = token_totals.count_changes(before, after)
    assert totals.commit(1, changes) and read() == {("s", "en"): (2, 6)}
    assert not totals.commit(1, changes) and read() == {("s", "en"): (2, 6)}


def test_word_counts_equal_whole_encodings():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        counter = token_totals._counter(file.read(), "whole")
    rng = np.random.default_rng(5)
    pieces = ["a", "Word", "it's", " ", "  ", "\n", "\t", "\r\n", "12", "...", "é", "　", "\x1c", " b", "x\n", " ", "don't ", "中文"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces, rng.integers(0, 9)))
        assert counter.count(text) == len(counter.encode(text)), repr(text)
