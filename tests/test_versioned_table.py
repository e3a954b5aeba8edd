"""Versioned tables: newer versions replace a group's rows, also when they have none."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtlake.warehouse.store import VersionedTable

DDL = "game_id string, points int, fetched_at timestamp"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, hour)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "lines"), DDL, ["game_id"])


def held(table) -> list:
    return sorted((row.game_id, row.points) for row in table.current().collect())


def merge(spark, table, rows, fetches=None):
    table.merge(spark.createDataFrame(rows, DDL), fetches and spark.createDataFrame(fetches, "game_id string, fetched_at timestamp"))


def test_newer_versions_replace_older_ones(spark, table):
    merge(spark, table, [("a", 1, at(1)), ("a", 2, at(1)), ("a", 2, at(1)), ("b", 5, at(2))])
    assert held(table) == [("a", 1), ("a", 2), ("b", 5)]
    merge(spark, table, [("a", 3, at(2)), ("b", 6, at(1)), ("a", 9, at(1))])
    merge(spark, table, [("a", 4, at(2))])  # the same version again
    assert held(table) == [("a", 3), ("b", 5)]


def test_a_newer_fetch_without_rows_empties_its_group(spark, table):
    merge(spark, table, [("a", 1, at(1)), ("b", 5, at(1))])
    merge(spark, table, [("a", 7, at(2))], [("a", at(2)), ("a", at(3)), ("b", at(0))])
    assert held(table) == [("b", 5)]
    merge(spark, table, [("a", 8, at(2))])
    assert held(table) == [("b", 5)]


def test_compaction_keeps_the_current_rows(spark, table):
    for hour in (1, 2, 3):
        merge(spark, table, [("a", hour, at(hour)), ("b", hour, at(1))], [("a", at(hour)), ("b", at(1)), ("c", at(hour))])
    before = held(table)
    table.compact()
    assert held(table) == before == [("a", 3), ("b", 1)]
    assert table._read("rows", table.generation()).count() == 2
    merge(spark, table, [("a", 0, at(2)), ("b", 4, at(4)), ("c", 1, at(3))])
    assert held(table) == [("a", 3), ("b", 4)]


def test_merging_reads_no_stored_rows(spark, table, monkeypatch):
    merge(spark, table, [("a", 1, at(1))])
    read = table._read

    def marks_only(name, generation=0):
        assert name != "rows"
        return read(name, generation)

    with monkeypatch.context() as patch:
        patch.setattr(table, "_read", marks_only)
        merge(spark, table, [("a", 2, at(2))])
    assert held(table) == [("a", 2)]


def test_rows_without_marks_are_not_seen(spark, table):
    merge(spark, table, [("a", 1, at(1))])
    stopped = spark.createDataFrame([("a", 9, at(2))], DDL).withColumn("merge_id", F.lit(7).cast("long"))
    table._write(stopped, "rows", table.generation())
    assert held(table) == [("a", 1)]
    merge(spark, table, [("a", 2, at(2))])
    assert held(table) == [("a", 2)]
