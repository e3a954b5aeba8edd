"""Shared fixtures: one local Spark session and DuckDB views over the landed feeds."""

from __future__ import annotations

import math
import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from courtlake.session import build_session

FEEDS = ("team_records", "player_index", "game_log", "boxscore_docs", "pbp_payloads", "shot_chart", "lineup_changes", "shot_responses")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("courtlake-tests", master="local[4]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


def duck(feed_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_matches_sql(df, feed_dir: str, sql: str):
    """The DataFrame equals the SQL statement's result as a multiset, columns in order."""
    con = duck(feed_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=repr)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
