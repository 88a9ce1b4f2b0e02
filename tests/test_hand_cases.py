"""Small hand-built inputs with odd rows for the parsers, tokenizer, corpus and sources."""

import pytest
from pyspark.sql import functions as F

from tablelearn.functions import numbers
from tablelearn.operators import corpus, parsing, text
from tablelearn.sources import lines as line_sources


def _lines(spark, rows, col="line"):
    return spark.createDataFrame(rows, f"path string, line_no long, {col} string")


def test_point_parse_odd_fields(spark):
    rows = [
        ("p", 1, "1.5 -2 3e1"), ("p", 2, "  .5 +1. 1E-2\r"), ("p", 3, ""), ("p", 4, "1  2 3"),
        ("p", 5, "1\t2 3"), ("p", 6, "NaN 1 2"), ("p", 7, "1e999 1 2"), ("p", 8, "1,5 1 2"),
        ("p", 9, "−1 1 2"), ("p", 10, None), ("p", 11, "1 2"), ("p", 12, "7 8 9"),
        ("p", 12, "7 8 9"), ("p", 13, "x 1 2"), ("p", 14, "\t4 5 6"),
    ]
    parsed = parsing.parse_point_lines(_lines(spark, rows))
    valid = {r.line_no: r.features for r in parsed.valid.collect()}
    assert valid == {1: [1.5, -2.0, 30.0], 2: [0.5, 1.0, 0.01], 12: [7.0, 8.0, 9.0], 14: [4.0, 5.0, 6.0]}
    reasons = {r.line_no: r.reason for r in parsed.rejected.collect()}
    assert reasons[3] == parsing.EMPTY_FIELD and reasons[4] == parsing.EMPTY_FIELD
    assert reasons[10] == parsing.NULL_LINE and reasons[11] == parsing.RAGGED
    for n in (5, 6, 7, 8, 9, 13):
        assert reasons[n] == parsing.NOT_A_NUMBER, n
    (profile,) = parsed.profile.collect()
    assert (profile.n_lines, profile.n_valid, profile.n_ragged, profile.width) == (14, 4, 1, 3)
    assert profile.n_bad == 9


def test_count_parse_odd_fields(spark):
    rows = [("c", 1, "1,2;3,"), ("c", 2, "1.5 0"), ("c", 3, "-1 2 3"), ("c", 4, "1  2 3"),
            ("c", 5, ""), ("c", 6, "4 5 6\r"), ("c", 7, "1 2"), ("c", 8, "1 a 3"), ("c", 9, None)]
    parsed = parsing.parse_count_lines(_lines(spark, rows))
    numbered = {r.line_no: (r.doc_id, r.counts) for r in parsing.number_documents(parsed.valid).collect()}
    assert numbered == {1: (0, [1.0, 2.0, 3.0]), 2: (1, [1.0, 5.0, 0.0]), 6: (2, [4.0, 5.0, 6.0])}
    reasons = {r.line_no: r.reason for r in parsed.rejected.collect()}
    assert reasons == {3: parsing.EMPTY_FIELD, 4: parsing.EMPTY_FIELD, 5: parsing.EMPTY_FIELD,
                       7: parsing.RAGGED, 8: parsing.NOT_DIGITS, 9: parsing.NULL_LINE}


@pytest.mark.parametrize("zero_last", [False, True])
def test_labeled_parse_odd_fields(spark, zero_last):
    rows = [("l", 1, "2.5,1 2 3"), ("l", 2, "2.5 ,1 2 3 ,extra"), ("l", 3, ",1 2 3"),
            ("l", 4, "2.5,1  2 3"), ("l", 5, "2.5"), ("l", 6, "inf,1 2 3"), ("l", 7, "1,1 2 3,"),
            ("l", 8, "1,1 2"), ("l", 9, "1;2,1 2 3"), ("l", 10, None), ("l", 11, "3,4 5 NaN")]
    parsed = parsing.parse_labeled_lines(_lines(spark, rows), zero_last=zero_last)
    valid = {r.line_no: (r.label, r.features) for r in parsed.valid.collect()}
    last = 0.0 if zero_last else 3.0
    assert valid == {1: (2.5, [1.0, 2.0, last]), 2: (2.5, [1.0, 2.0, last]), 7: (1.0, [1.0, 2.0, last])}
    reasons = {r.line_no: r.reason for r in parsed.rejected.collect()}
    assert reasons == {3: parsing.BAD_LABEL, 4: parsing.EMPTY_FIELD, 5: parsing.MISSING_PIECE,
                       6: parsing.BAD_LABEL, 8: parsing.RAGGED, 9: parsing.BAD_LABEL,
                       10: parsing.NULL_LINE, 11: parsing.NOT_A_NUMBER}


def test_tokens_and_kept_words(spark):
    # Made-up line mixing accents, apostrophes, digits and underscores.
    df = _lines(spark, [("d", 1, "Alpha alpha,,beta_x gamma9 caféteria isn’t well-known.")], "text")
    tokens = [r.token for r in text.tokenize(df).orderBy("pos").collect()]
    assert tokens == ["Alpha", "alpha", "beta_x", "gamma9", "caf", "teria", "isn", "t", "well", "known"]
    kept = [r.term for r in text.kept_terms(df, 4).collect()]
    assert kept == ["Alpha", "alpha", "teria", "well", "known"]
    assert [r.token for r in text.keep_tokens(text.tokenize(df), 4).orderBy("pos").collect()] == kept


def test_corpus_hand_case(spark):
    docs = _lines(spark, [("a", 1, "maple maple birch"), ("b", 1, "birch cedar"), ("c", 1, "1 2 3")], "text")
    counts = text.word_counts(text.kept_terms(docs, 5))
    vocab = corpus.build_vocabulary(counts)
    assert sorted((r.term, r.term_id) for r in vocab.collect()) == [("birch", 0), ("cedar", 1), ("maple", 2)]
    index = corpus.index_documents(docs)
    tokens = text.keep_tokens(text.tokenize(docs), 5).join(index, "path")
    cells = corpus.doc_term_counts(corpus.encode_terms(tokens, vocab))
    size = vocab.agg(F.count(F.lit(1)).alias("size"))
    vecs = {r.doc_id: (r.size, r.term_ids, r.term_counts) for r in corpus.doc_term_vectors(index, cells, size).collect()}
    assert vecs == {0: (3, [0, 2], [1.0, 2.0]), 1: (3, [0, 1], [1.0, 1.0]), 2: (3, [], [])}
    skipped = corpus.doc_term_counts(corpus.encode_terms(tokens, vocab), skip_first=True)
    assert sorted(tuple(r) for r in skipped.collect()) == [(0, 0, 0), (0, 2, 1), (1, 0, 0), (1, 1, 0)]
    assert sorted((r.term, r.n) for r in text.word_counts(text.kept_terms(docs, 4)).collect()) == \
        [("birch", 2), ("cedar", 1), ("maple", 2)]
    assert text.top_words(counts, 1).collect()[0].term == "maple"
    assert sorted(r.term for r in text.prune_top_words(counts, 1).collect()) == ["birch", "cedar"]
    assert text.prune_top_words(counts, 10).count() == 0 and text.top_words(counts, 10).count() == 0


def test_file_scan_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(line_sources, "LINES_PER_BLOCK", 3)
    rows = [("f", n, f"line {n}") for n in range(1, 11)] + [("f", 4, "line 4"), ("f", 7, None), ("g", 2, "x")]
    rows = [r if r != ("f", 7, "line 7") else ("f", 7, None) for r in rows if r != ("f", 7, "line 7")]
    got = {r.path: (r.n_lines, r.body) for r in line_sources.scan_files(_lines(spark, rows, "text")).collect()}
    expected = "\n".join("" if n == 7 else f"line {n}" for n in range(1, 11))
    assert got == {"f": (10, expected), "g": (1, "x")}


def test_text_files_from_disk(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\n\ntwo")
    (tmp_path / "b.txt").write_text("three\n")
    got = line_sources.read_text_files(spark, str(tmp_path / "*.txt"))
    rows = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.text) for r in got.collect())
    assert rows == [("a.txt", 1, "one"), ("a.txt", 2, ""), ("a.txt", 3, "two"), ("b.txt", 1, "three")]


def test_large_text_file_is_numbered_across_splits(spark, tmp_path):
    lines = [f"line {n}" * (n % 7) for n in range(5000)]
    (tmp_path / "big.txt").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "ends.txt").write_bytes(b"a\rb\r\n\nc \n")
    (tmp_path / "none.txt").write_bytes(b"")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.text(str(tmp_path / "big.txt")).rdd.getNumPartitions() > 5
        got = line_sources.read_text_files(spark, str(tmp_path / "*.txt")).orderBy("path", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_file = {}
    for r in got:
        by_file.setdefault(r.path.rsplit("/", 1)[-1], []).append((r.line_no, r.text))
    assert by_file == {"big.txt": list(enumerate(lines, 1)), "ends.txt": list(enumerate(["a", "b", "", "c "], 1))}


def test_many_small_text_files_take_few_tasks(spark, tmp_path):
    for n in range(60):
        (tmp_path / f"{n}.txt").write_text(f"{n}\nlast\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.text(str(tmp_path / "*.txt")).rdd.getNumPartitions() == 60
        got = line_sources.read_text_files(spark, str(tmp_path / "*.txt"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    # Each task leaves a file of lines and at most one of line counts.
    assert len(got.inputFiles()) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = sorted((int(r.path.rsplit("/", 1)[-1][:-4]), r.line_no, r.text) for r in got.collect())
    assert rows == [row for n in range(60) for row in ((n, 1, str(n)), (n, 2, "last"))]


def test_typed_numbers_of_any_script(spark):
    typed = {"3": 3, "+4": 4, "٣": 3, "007": 7, "𝟑": None, "3𝟑": None, "३५": 35, "": None, "3 ": None, "-2": -2, "2147483648": None}
    df = spark.createDataFrame([(t,) for t in typed], "t string")
    assert {r.t: r.k for r in df.select("t", numbers.parse_int32_any_script(F.col("t")).alias("k")).collect()} == typed
