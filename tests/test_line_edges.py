"""Very wide lines, and line breaks that must not pass for the end of a field."""

import pytest
from pyspark.sql import functions as F

from tablelearn.functions.numbers import parse_int32_any_script
from tablelearn.operators.parsing import parse_count_lines, parse_labeled_lines, parse_point_lines

WIDE = 50_000


@pytest.mark.parametrize("parse,line,column", [
    (parse_point_lines, " ".join(["1.5"] * WIDE), "features"),
    (parse_count_lines, " ".join(["3"] * WIDE), "counts"),
    (parse_labeled_lines, "1," + " ".join(["2e1"] * WIDE), "features"),
])
def test_wide_lines_parse(spark, parse, line, column):
    lines = spark.createDataFrame([("f", 1, line)], "path string, line_no long, line string")
    assert [len(r[column]) for r in parse(lines).valid.collect()] == [WIDE]


def test_line_breaks_do_not_end_a_field(spark):
    lines = spark.createDataFrame([("f", 1, "1,1 2 3 \r"), ("f", 2, "1,1 2 3")], "path string, line_no long, line string")
    assert [r.line_no for r in parse_labeled_lines(lines).valid.collect()] == [2]
    typed = spark.createDataFrame([("3\n",), ("3",), ("3 ",)], "t string")
    assert [r.k for r in typed.select(parse_int32_any_script(F.col("t")).alias("k")).collect()] == [None, 3, None]
