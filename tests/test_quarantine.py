"""Quarantined rows and kept rows together give every distinct input row exactly once."""

import pytest

from tablelearn.plans import numeric

from .conftest import sf_dir

PAIRS = [
    ("point_lines", numeric.point_line_parse, numeric.point_line_rejects),
    ("count_lines", numeric.count_line_parse, numeric.count_line_rejects),
    ("labeled_lines", numeric.labeled_line_parse, numeric.labeled_line_rejects),
]


@pytest.mark.parametrize("table, valid, rejects", PAIRS)
def test_lines_split_exactly(spark, table, valid, rejects):
    d = sf_dir("odd")
    keys = {(r.path, r.line_no) for r in spark.read.parquet(f"{d}/{table}.parquet").collect()}
    kept = [(r.path, r.line_no) for r in valid(spark, d).collect()]
    bad = [(r.path, r.line_no) for r in rejects(spark, d).collect()]
    assert len(kept) == len(set(kept)) and len(bad) == len(set(bad))
    assert set(kept).isdisjoint(bad)
    assert set(kept) | set(bad) == keys
    assert all(r.reason for r in rejects(spark, d).collect())
