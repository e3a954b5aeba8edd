"""Nearest players by shot-zone mix and per-game production, found exactly without all pairs.

Each player is a vector: his share of shots in each basic zone, then his per-game points,
rebounds, assists, steals and blocks as z-scores.  Vectors are projected onto their first two
principal components and binned in a square grid.  A projection never lengthens a distance,
so every player within distance R of a player lies in the grid cells within R of his cell.
Each player is compared only with players in the cells around his own, first the adjacent
ones, then (if needed) exactly as far as his k-th distance found so far requires.  The answer
is exact, and pairs are formed only between players near each other on the grid.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.operators.relational import keep_known

PRODUCTION = (("pts", "points"), ("reb", "reboundsTotal"), ("ast", "assists"), ("stl", "steals"),
              ("blk", "blocks"))
PLAYERS_PER_CELL = 8


def player_features(zoned_shots: DataFrame, played_rows: DataFrame, known: DataFrame) -> DataFrame:
    """(player_id, features array<double>) for known players with shots or played games."""
    zone_counts = zoned_shots.groupBy("player_id").pivot("shot_zone_basic").count().na.fill(0)
    zones = sorted(c for c in zone_counts.columns if c != "player_id")
    total = sum((F.col(f"`{z}`") for z in zones), F.lit(0))
    shares = zone_counts.select("player_id", *[(F.col(f"`{z}`") / total).alias(f"z{i}")
                                               for i, z in enumerate(zones)])
    per_game = played_rows.groupBy("player_id").agg(
        *[F.avg(f"p.statistics.{src}").alias(dst) for dst, src in PRODUCTION])
    # League mean and spread of each production figure: ten scalars, used as literals.
    stats = per_game.agg(*[F.avg(d).alias(f"m_{d}") for d, _ in PRODUCTION],
                         *[F.stddev_pop(d).alias(f"s_{d}") for d, _ in PRODUCTION]).first()

    def z(d):
        mean, spread = stats[f"m_{d}"], stats[f"s_{d}"]
        if mean is None or not spread:
            return F.lit(0.0)
        return F.coalesce((F.col(d) - F.lit(mean)) / F.lit(spread), F.lit(0.0))

    zscored = per_game.select("player_id", *[z(d).alias(d) for d, _ in PRODUCTION])
    both = shares.join(zscored, "player_id", "full_outer").na.fill(0.0)
    cols = [f"z{i}" for i in range(len(zones))] + [d for d, _ in PRODUCTION]
    out = both.select("player_id", F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))
    return keep_known(out, known.select("player_id"), "player_id")


def _distance(a, b):
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)
    return F.sqrt(sq)


def _top_k(probes: DataFrame, grid: DataFrame, want: int) -> DataFrame:
    """Exact distances from each probing player to every player in the probed cells; best ``want``."""
    pairs = probes.join(grid, ["cx", "cy"]).filter(F.col("a") != F.col("player_id")).select(
        "a", F.col("player_id").alias("b"), _distance(F.col("fa"), F.col("features")).alias("distance"))
    w = Window.partitionBy("a").orderBy("distance", "b")
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= want)


def _probe(players: DataFrame, radius, bounds) -> DataFrame:
    """Each player with every grid cell within ``radius`` cells of his own, clamped to the grid."""
    lo_x, hi_x, lo_y, hi_y = bounds
    xs = F.sequence(F.greatest(F.col("cx") - radius, F.lit(lo_x)), F.least(F.col("cx") + radius, F.lit(hi_x)))
    ys = F.sequence(F.greatest(F.col("cy") - radius, F.lit(lo_y)), F.least(F.col("cy") + radius, F.lit(hi_y)))
    return players.select(F.col("player_id").alias("a"), F.col("features").alias("fa"),
                          F.explode(xs).alias("cx"), ys.alias("_ys")) \
        .select("a", "fa", "cx", F.explode("_ys").alias("cy"))


def nearest_players(features: DataFrame, k: int = 5) -> DataFrame:
    """Exact k nearest players of every player (Euclidean), via the pruned grid search.

    Round one searches each player's own and neighbouring cells.  The k-th distance found there
    bounds the true one from above, so a player not yet resolved is searched once more, within
    exactly the radius that bound needs; two rounds always suffice.
    """
    vec = features.withColumn("v", array_to_vector("features"))
    pca = PCA(k=2, inputCol="v", outputCol="pc").fit(vec)
    # One vector per player: the projection, grid and first round are small and kept in memory.
    proj = pca.transform(vec).select("player_id", "features", vector_to_array("pc").alias("pc")) \
        .select("player_id", "features", F.col("pc")[0].alias("px"), F.col("pc")[1].alias("py")).persist()
    b = proj.agg(F.min("px"), F.max("px"), F.min("py"), F.max("py"), F.count(F.lit(1))).first()
    n = b[4]
    if n < 2:
        return features.sparkSession.createDataFrame(
            [], "player_id string, rank int, similar_player_id string, distance double, similarity double")
    span_x, span_y = max(b[1] - b[0], 1e-9), max(b[3] - b[2], 1e-9)
    cell = max(math.sqrt(span_x * span_y * PLAYERS_PER_CELL / n), 1e-9)
    bounds = (math.floor(b[0] / cell), math.floor(b[1] / cell), math.floor(b[2] / cell), math.floor(b[3] / cell))
    grid_radius = max(bounds[1] - bounds[0], bounds[3] - bounds[2])
    grid = proj.select("player_id", "features", F.floor(F.col("px") / cell).alias("cx"),
                       F.floor(F.col("py") / cell).alias("cy")).persist()
    want = min(k, n - 1)
    first = _top_k(_probe(grid, F.lit(1), bounds), grid, want).persist()
    kth = first.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("dk"))
    resolved = kth.filter((F.col("n") >= want) & (F.col("dk") <= cell)).select("a")
    # The radius that the k-th distance found so far needs (the whole grid if fewer were found).
    # Everyone else, including players with nobody in the adjacent cells, searches again.
    need = grid.select("player_id").join(kth.withColumnRenamed("a", "player_id"), "player_id", "left") \
        .join(resolved.withColumnRenamed("a", "player_id"), "player_id", "left_anti").select(
            "player_id",
            F.when(F.col("n").isNull() | (F.col("n") < want), F.lit(grid_radius))
             .otherwise(F.least(F.ceil(F.col("dk") / cell), F.lit(grid_radius))).cast("int").alias("r"))
    again = grid.join(need, "player_id")
    second = _top_k(_probe(again, F.col("r"), bounds), grid, want)
    out = first.join(resolved, "a", "left_semi").unionByName(second)
    return out.select(F.col("a").alias("player_id"), F.col("rank").cast("int"),
                      F.col("b").alias("similar_player_id"), "distance",
                      (1.0 / (1.0 + F.col("distance"))).alias("similarity"))
