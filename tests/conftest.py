"""Shared fixtures: one local session and the folder of sample tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; tests that read tables are skipped when it is not set.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        app_name="quarry-tests",
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tables_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def tables_mid(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="quarry-run-")


def duck(tables_dir: str, names: list[str]) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the named parquet tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted plain tuples."""
    return sorted((_plain(tuple(r)) for r in df.collect()), key=repr)


def _plain(t):
    out = []
    for v in t:
        if isinstance(v, list):
            v = tuple(v)
        out.append(v)
    return tuple(out)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((_plain(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)
