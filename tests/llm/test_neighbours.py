"""Nearest vectors against a comparison with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtlake.llm import neighbours

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def clustered_rows(count: int) -> list[tuple]:
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(40, 24)) * 3
    vectors = (centres[chance.integers(0, 40, count)] + chance.normal(size=(count, 24))).astype(np.float32)
    vectors[count // 2: count // 2 + count // 3] = vectors[7]  # one vector has a third of all rows
    return [(n, vector.tolist(), 0, "clash") for n, vector in enumerate(vectors)]


def plain_nearest(rows: list[tuple], query: int, count: int) -> list[tuple]:
    own = np.array(rows[query][1])
    found = sorted((math.dist(own, row[1]), row[0]) for row in rows if row[0] != rows[query][0])
    return [(rank + 1, vec_id, score) for rank, (score, vec_id) in enumerate(found[:count])]


@pytest.fixture(scope="module")
def rows():
    return clustered_rows(3_000)


def test_recall_and_ties(spark, rows, monkeypatch):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", 150)
    got = neighbours.nearest_vectors(spark.createDataFrame(rows, VECTORS).repartition(7), F.col("vec_id") % 50 == 0).collect()
    by_query = {query: sorted((row for row in got if row.query_id == query), key=lambda row: row["rank"]) for query in range(0, 3_000, 50)}
    found = 0
    for query, answers in by_query.items():
        expected = plain_nearest(rows, query, 10)
        assert [row["rank"] for row in answers] == list(range(1, 11))
        assert all(row.score == pytest.approx(math.dist(rows[query][1], rows[row.vec_id][1]), abs=1e-12) for row in answers)
        found += len({row.vec_id for row in answers} & {vec_id for _, vec_id, _ in expected})
        if 1_500 <= query < 2_500:  # copies of one vector: the smallest ids, in order
            assert [row.vec_id for row in answers] == [vec_id for _, vec_id, _ in expected]
    assert found >= 0.9 * 10 * len(by_query)


def test_odd_vectors_take_no_part(spark):
    good = [(n, [float(n), 1.0], 0, None) for n in range(1, 6)]
    odd = [(0, None, 0, None), (10, [0.0, 0.0], 0, None), (20, [None, 1.0], 0, None), (30, [math.nan, 1.0], 0, None),
           (40, [math.inf, 1.0], 0, None), (50, [], 0, None), (60, [1.0], 0, None), (None, [1.0, 1.0], 0, None), good[0]]
    got = neighbours.nearest_vectors(spark.createDataFrame(good + odd, VECTORS), F.lit(True)).collect()
    assert len(got) == 5 * 4  # fewer rows than asked for: all of them, each once
    assert {(row["rank"], row.vec_id) for row in got if row.query_id == 3} == {(1, 2), (2, 4), (3, 1), (4, 5)}


def test_no_rows_give_no_rows(spark):
    for rows in ([], [(1, None, 0, None)], [(7, [1.0, 2.0], 0, None)]):
        got = neighbours.nearest_vectors(spark.createDataFrame(rows, VECTORS), F.lit(True))
        assert got.columns == ["query_id", "rank", "vec_id", "score"]
        assert got.count() == 0


def test_hilbert_places_are_neighbours():
    """Consecutive places of the whole curve differ by one step along one axis."""
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    places = neighbours.hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()
