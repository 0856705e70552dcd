"""Shared fixtures: one local session for the whole run, and the data folders."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from airlake.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
MEDIUM = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd") if os.path.isdir(os.path.join(DATA_ROOT, "odd")) \
    else os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd")


def data_params():
    """The folder the comparison tests run on.

    The odd folder (nulls, repeated rows and keys, broken records) holds
    everything the regular data holds plus the edge cases; the sf0.01
    folder stands in when the odd copy is absent.
    """
    if os.path.isdir(ODD):
        return [pytest.param(ODD, id="odd")]
    return [pytest.param(MEDIUM, id="sf0.01")]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="airlake-tests-")
    session = build_session("local[4]", "airlake-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def duck(data_dir: str):
    """DuckDB over the folder's tables, each a view named after its table."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con
