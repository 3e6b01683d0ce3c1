import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from postpulse.session import build_session

TABLES = ["post_archive", "post_messages", "post_comments", "stored_posts", "communities",
          "lexicon", "job_requests", "title_ratings", "traced_posts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="postpulse-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return sf_dir("odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="postpulse-run-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def normalized(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(df, sql: str, folder: str) -> None:
    got = normalized([tuple(r) for r in df.collect()])
    exp = normalized(duck(folder).execute(sql).fetchall())
    assert len(got) == len(exp)
    assert got == exp
