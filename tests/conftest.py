import os
import tempfile

import duckdb
import pytest

from devpulse.session import build_session

TABLES = [
    "raw_data_pull_requests",
    "raw_data_commits",
    "raw_data_issues",
    "raw_data_reviews",
    "api_pages",
    "api_details",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="devpulse-wh-")
    session = build_session(
        "local[*]",
        app="devpulse-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": warehouse},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_over(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_over(odd_dir)
