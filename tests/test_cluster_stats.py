"""One-centre fits, canvas points and request parsing."""

import pytest
from pyspark.sql import Row

from tablelearn.operators import canvas


def _read_k(text):
    """Brute-force reading of a typed cluster count: sign, any-script digits, int32 range."""
    if text is None or text == "":
        return None
    body = text[1:] if text[0] in "+-" else text
    if not body or not all(ch.isdecimal() for ch in body):
        return None
    value = int("".join(str(int(ch)) for ch in body))
    if text[0] == "-":
        value = -value
    return value if -(2**31) <= value <= 2**31 - 1 else None


def test_request_parse_odd_values(spark):
    typed = ["3", " 3", "3 ", "", None, "0", "-2", "+4", "007", "2.0", "1e1", "two", "٣",
             "١٢", "2147483647", "2147483648", "-2147483648", "00000000000000000005",
             "+-1", "５", "5 "]
    rows = [Row(request_id=i, session_id=1, algorithm="kmeans", k_text=t,
                requested_at=None) for i, t in enumerate(typed)]
    rows.append(Row(request_id=99, session_id=1, algorithm="dbscan", k_text="2", requested_at=None))
    df = spark.createDataFrame(rows, "request_id long, session_id long, algorithm string, "
                                     "k_text string, requested_at timestamp")
    got = {r.request_id: (r.k, r.valid) for r in canvas.parse_requests(df).collect()}
    for i, t in enumerate(typed):
        k = _read_k(t)
        assert got[i] == (k, k is not None and k >= 1), (t, got[i])
    assert got[99] == (2, False)
