"""Running totals: small writes, replays, merges and restarts."""

import os

from tablelearn.operators.totals import RunningTotals

SCHEMA = "term string, n bigint, top bigint"


def test_batches_write_only_their_changes(spark, tmp_path):
    folder = str(tmp_path / "totals")
    totals = lambda: RunningTotals(spark, folder, SCHEMA, ["term"], ("top",), merge_every=3)
    rows = lambda *values: spark.createDataFrame(values, SCHEMA)
    read = lambda: {r.term: (r.n, r.top) for r in totals().read().collect()}
    table = lambda start: [spark.read.parquet(f"{folder}/{f}") for f in os.listdir(folder) if f.startswith(start)]
    first = totals()
    assert read() == {}
    assert first.commit(0, rows(*((f"w{i}", 1, i) for i in range(50))))
    assert first.commit(1, rows(("w1", 1, 0), ("w1", 1, 9), (None, 4, None)))
    assert [t.count() for t in table("changes-0000000000000000001")] == [2]
    assert not first.commit(1, rows(("w1", 100, 100)))
    assert read()["w1"] == (3, 9) and read()[None] == (4, None) and len(read()) == 51

    again = totals()  # a restarted writer
    want = read()
    for batch in range(2, 12):
        assert again.commit(batch, rows(("w2", 1, 0), ("w3", -1 if batch == 2 else 0, 0)))
        assert not again.commit(batch - 1, rows(("w2", 100, 100)))
        want["w2"] = (want["w2"][0] + 1, 2)
        want.pop("w3", None)
        assert read() == want
    assert len(os.listdir(folder)) <= 12
