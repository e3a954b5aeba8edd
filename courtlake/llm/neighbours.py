"""The nearest vectors of many query vectors, by several orderings along a space-filling curve.

Each ordering projects the vectors to a few dimensions, shifts them, and sorts them by their place on a Hilbert curve,
so vectors that are near each other mostly get near places.  Where one ordering parts two neighbours, another, with its
own projection and shift, may keep them together.  Each ordering is cut into ranges of about RANGE_ROWS rows.  A query
visits the range of its own place and those next to it, is compared there with every row by true distance, and the best
of all ranges and orderings are merged.

How many ranges a query visits is measured, not guessed: a bounded sample of queries is compared with all rows, and the
reach is the smallest that finds TARGET of their true neighbours.  Vectors that are spread evenly in many dimensions have
no near places on any curve; queries then visit most of the table, and the work grows with rows times queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlake.llm.tables import table, written

NEAREST = 10
ORDERINGS, DIMENSIONS, DIMENSION_BITS = 3, 8, 6
#: Low bits of a key that come from a hash of the vector, so that no range is crowded by different vectors at one place.
HASH_BITS = 15
RANGE_ROWS = 4096
#: Queries compared with all rows to choose the reach, and the share of their neighbours to find.
SAMPLED_QUERIES, TARGET = 200, 0.95
#: Rows of a range compared with this many queries at a time.
QUERY_BLOCK = 256


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whose coordinates have ``bits`` bits."""
    axes = cells.T.copy()
    for shift in range(bits - 1, 0, -1):
        low = (1 << shift) - 1
        for axis in axes:
            upper = (axis >> shift) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    np.bitwise_xor.accumulate(axes, axis=0, out=axes)
    flips = np.zeros_like(axes[0])
    for shift in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> shift) & 1 == 1, (1 << shift) - 1, 0)
    axes ^= flips
    places = np.zeros(len(cells), np.int64)
    for shift in range(bits - 1, -1, -1):
        for axis in axes:
            places = (places << 1) | ((axis >> shift) & 1)
    return places


class Orderings:
    """Projections, shifts and scales that give every vector a key in each ordering."""

    def __init__(self, size: int):
        chance = np.random.default_rng(size)
        count = min(DIMENSIONS, size)
        self.projections = [np.linalg.qr(chance.normal(size=(size, count)))[0] for _ in range(ORDERINGS)]
        self.shifts = chance.random((ORDERINGS, count)) / 2
        self.middle, self.width = np.zeros(size), 1.0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """A key for each vector (row) in each ordering (column)."""
        factors = np.arange(1, 2 * vectors.shape[1], 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        ties = ((((vectors + 0.0).view(np.uint64) >> np.uint64(24)) * factors).sum(axis=1) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        keys = []
        for projection, shift in zip(self.projections, self.shifts):
            spread = (vectors - self.middle) @ projection / self.width  # most lie within 4 widths
            cells = np.clip((spread / 16 + 0.25 + shift) * (1 << DIMENSION_BITS), 0, (1 << DIMENSION_BITS) - 1).astype(np.int64)
            keys.append(hilbert_places(cells, DIMENSION_BITS) << HASH_BITS | ties)
        return np.column_stack(keys)


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def comparable(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """vec_id and vector of the rows that take part, their vectors' length and their number."""
    limit = F.lit(float("inf"))
    usable = (F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < limit)) & F.exists("embedding", lambda x: x != 0)
              & F.col("vec_id").isNotNull())
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    most = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (rows.where(F.size("vector") == most["size"]), most["size"], most["count"]) if most else (rows, 0, 0)


def fitted(rows: DataFrame, size: int) -> Orderings:
    """Orderings centred and scaled to all ``rows``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, 3))
        for batch in batches:
            vectors = matrix(batch.column(0))
            sums += np.column_stack([np.full(size, len(vectors)), vectors.sum(axis=0), (vectors ** 2).sum(axis=0)])
        yield pa.record_batch([pa.array(np.arange(size)), *map(pa.array, sums.T)], names=["axis", "n", "total", "squares"])

    sums = (rows.select("vector").mapInArrow(add_up, "axis long, n double, total double, squares double").groupBy("axis")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares")).orderBy("axis").toPandas())
    found = Orderings(size)
    found.middle = (sums["total"] / sums["n"]).to_numpy()
    found.width = float(np.sqrt(max((sums["squares"] / sums["n"]).mean() - (found.middle ** 2).mean(), 0.0))) or 1.0
    return found


def range_starts(rows: DataFrame, orderings: Orderings, n_rows: int) -> np.ndarray:
    """Smallest keys of all ranges but the first, for each ordering."""
    n_ranges = -(-n_rows // RANGE_ROWS)
    if n_ranges < 2:
        return np.empty((ORDERINGS, 0), np.int64)
    names = [f"key{at}" for at in range(ORDERINGS)]

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*map(pa.array, orderings.keys(matrix(batch.column(0))).T)], names=names)

    shares = [at / n_ranges for at in range(1, n_ranges)]
    keys = rows.select("vector").mapInArrow(add_keys, ", ".join(f"{name} long" for name in names))
    return np.array(keys.agg(*[F.percentile_approx(name, shares, 20 * n_ranges) for name in names]).first(), np.int64)


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int) -> list[np.ndarray]:
    """query (place), id and distance of the ``count`` nearest rows of each query, other than itself.

    A matrix product finds the candidates, with room for its rounding; their distances are then taken exactly.
    """
    squares = (queries ** 2).sum(axis=1)[:, None] + (rows ** 2).sum(axis=1)
    rough = np.where(query_ids[:, None] == ids, np.inf, squares - 2 * queries @ rows.T)
    if count < len(ids):
        rough = np.where(rough <= np.partition(rough, count - 1, axis=1)[:, count - 1:count] + 1e-9 * squares, rough, np.inf)
    query, row = np.nonzero(np.isfinite(rough))
    distance = np.sqrt(((queries[query] - rows[row]) ** 2).sum(axis=1))
    order = np.lexsort((ids[row], distance, query))
    query, row, distance = query[order], row[order], distance[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < count
    return [query[best], ids[row[best]], distance[best]]


def best_of(found: DataFrame, count: int) -> DataFrame:
    """query_id, rank, vec_id and score of the nearest of the pairs ``found``, each pair once."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def needed_reach(rows: DataFrame, queries: DataFrame, orderings: Orderings, starts: np.ndarray, count: int) -> int:
    """How many ranges to each side a query must visit to find TARGET of its neighbours, by a sample compared with all rows."""
    if not starts.size:
        return 0
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_QUERIES).toArrow()
    sample_ids, sample_rows = sample["vec_id"].to_numpy(), matrix(sample["vector"].combine_chunks())

    def ranges(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(own, keys, side="right") for own, keys in zip(starts, orderings.keys(vectors).T)])

    sample_ranges = ranges(sample_rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1))
            query, near, distance = nearest(sample_rows, sample_ids, vectors, ids, count)
            order = np.argsort(ids, kind="stable")
            places = ranges(vectors)[order[np.searchsorted(ids[order], near)]]
            apart = np.abs(places - sample_ranges[query]).min(axis=1)
            yield pa.record_batch([pa.array(sample_ids[query]), pa.array(near), pa.array(distance), pa.array(apart)],
                                  names=["query_id", "vec_id", "score", "apart"])

    found = rows.mapInArrow(compare, "query_id long, vec_id long, score double, apart long")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    apart = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return int(np.ceil(apart.agg(F.percentile("apart", TARGET)).first()[0] or 0))


def without_spare_copies(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` without those that have ``count`` + 1 copies of smaller id: they are never among the ``count`` nearest."""
    marked = [F.xxhash64("vector").alias("one"), F.hash("vector").alias("two")]
    order = Window.partitionBy("one", "two").orderBy("vec_id")
    crowded = written(rows.select("vec_id", *marked).withColumn("place", F.dense_rank().over(order)).where(F.col("place") == count + 2)
                      .select("one", "two", F.col("vec_id").alias("first_spare")).distinct(), "crowded-vectors")
    if crowded.isEmpty():
        return rows
    return (rows.select("*", *marked).join(crowded, ["one", "two"], "left")
            .where(F.col("first_spare").isNull() | (F.col("vec_id") < F.col("first_spare"))).select(rows.columns))


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = NEAREST) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the ``count`` nearest rows found for each row that ``is_query`` marks.

    The score is the Euclidean distance in double precision; equal ones are ordered by vec_id.  Rows whose vector is
    null, zero, not finite throughout, or of another length than most take no part, nor do rows without a vec_id.
    Repeated rows count once, and a query is never its own neighbour.  Other columns of ``vectors`` are left out.
    """
    rows, size, n_rows = comparable(vectors)
    queries = rows.where(F.coalesce(is_query, F.lit(False)))
    if not n_rows:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    orderings = fitted(rows, size)
    candidates = without_spare_copies(rows, count)
    starts = range_starts(candidates, orderings, n_rows)
    reach, n_ranges = needed_reach(candidates, queries, orderings, starts, count), starts.shape[1] + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each range that a vector belongs to or, as a query, visits."""
        for batch in batches:
            keys, asks = orderings.keys(matrix(batch.column(1))), batch.column(2).to_numpy(zero_copy_only=False)
            for at, own in enumerate(starts):
                own_range = np.searchsorted(own, keys[:, at], side="right")
                low, high = np.maximum(own_range - reach, 0), np.minimum(own_range + reach + 1, n_ranges)
                visits = np.where(asks, high - low, 1)
                row = np.repeat(np.arange(len(visits)), visits)
                visited = np.where(asks[row], low[row] + np.arange(len(row)) - np.repeat(np.cumsum(visits) - visits, visits), own_range[row])
                for start in range(0, len(row), 4096):
                    piece = slice(start, start + 4096)
                    yield pa.record_batch([pa.array(visited[piece] + at * n_ranges), batch.column(2).take(pa.array(row[piece])),
                                           batch.column(0).take(pa.array(row[piece])), batch.column(1).take(pa.array(row[piece]))],
                                          names=["range", "asks", "vec_id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Within each range its rows come first and are kept; queries then pass by in blocks."""
        current, ids, held = None, np.empty(0, np.int64), np.empty((0, size))
        for whole in batches:
            for start in range(0, whole.num_rows, QUERY_BLOCK):
                batch = whole.slice(start, QUERY_BLOCK)
                of, asks, own = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy()
                rows_here = matrix(batch.column(3))
                for cell in np.unique(of):
                    if cell != current:
                        current, ids, held = cell, np.empty(0, np.int64), np.empty((0, size))
                    kept, asking = (of == cell) & ~asks, (of == cell) & asks
                    if kept.any():
                        ids, held = np.append(ids, own[kept]), np.concatenate([held, rows_here[kept]])
                    if asking.any() and len(ids):
                        query, near, distance = nearest(rows_here[asking], own[asking], held, ids, count)
                        yield pa.record_batch([pa.array(own[asking][query]), pa.array(near), pa.array(distance)],
                                              names=["query_id", "vec_id", "score"])

    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    roles = candidates.withColumn("asks", F.lit(False)).union(queries.withColumn("asks", F.lit(True)))
    placed = (roles.select("vec_id", F.col("vector").cast(kind), "asks")
              .mapInArrow(place, f"range long, asks boolean, vec_id long, vector {kind}"))
    found = placed.repartition("range").sortWithinPartitions("range", "asks").mapInArrow(compare, "query_id long, vec_id long, score double")
    return best_of(found, count)


def nearest_hundredth(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every hundredth one."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
