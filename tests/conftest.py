import math
import os
import tempfile

import pytest

from wristlab.session import build_session

TABLES = ("wrist_samples", "participants", "participants_test", "data_dictionary", "series_files")


def data_root(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("wristlab-tests", cores="*", shuffle_partitions=8, driver_memory="6g")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wristlab-test-ckpt-"))
    yield session
    session.stop()


def duck(root: str, sql: str):
    """Run SQL in DuckDB over the tables of `root`, registered under their names."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-7, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(df, names, rows, key=None, rel=1e-7):
    """Compare a Spark result with reference rows, ignoring row order."""
    assert df.columns == list(names), (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    want = [tuple(r) for r in rows]
    assert len(got) == len(want), (len(got), len(want))
    idx = [names.index(k) for k in key] if key else list(range(len(names)))

    def sort_key(r):
        return tuple((_norm(r[i]) is None, str(_norm(r[i]))) for i in idx)
    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        for name, a, b in zip(names, g, w):
            assert _close(a, b, rel=rel), (name, g, w)
