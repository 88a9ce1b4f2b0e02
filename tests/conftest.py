import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tablelearn-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablelearn-test-ckpt-"))
    yield session


def normalize(value, digits=9):
    """Hashable, rounding-tolerant form of a collected value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    return value


def rows_of(df):
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, data_dir: str, tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = sorted((normalize(tuple(r)) for r in rel.fetchall()), key=repr)
    return cols, rows


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _coarse(value):
    """Sort key that ignores float noise."""
    if isinstance(value, float):
        return round(value, 4)
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def assert_same_rows(got_df, expected_rows, rel=1e-9):
    got = sorted((normalize(tuple(r), 17) for r in got_df.collect()), key=lambda r: repr(_coarse(r)))
    exp = sorted(expected_rows, key=lambda r: repr(_coarse(r)))
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert _close(g, e, rel), (g, e)


def duckdb_raw_rows(sql: str, data_dir: str, tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [normalize(tuple(r), 17) for r in rel.fetchall()]
