"""Which tables are shipped to every executor."""

from tablelearn.operators.joins import join_small


def test_hash_table_counts_with_its_overhead(spark):
    big, small = spark.range(10), spark.range(5)

    def shipped(rows):
        plan = join_small(big, small, "id", rows=rows, row_bytes=32)._jdf.queryExecution().analyzed().toString()
        return "broadcast" in plan.lower()

    assert shipped(100_000)
    assert not shipped(1_000_000)  # 32 MB of data, but well over 64 MB in memory
