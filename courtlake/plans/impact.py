"""Each player's effect on the score while on court, adjusted for the nine others there.

The ratings are a ridge regression of the margin gained at each chance on who was on court.  Spark
reduces the chances to sums per pair of players who met, and solves that system where the sums are
stored.  Only one number per player passes through the driver, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions.stats import split_score
from courtlake.plans.lineups import UNIT_SIZE, on_court
from courtlake.warehouse.store import materialize

#: Event types at which a side had a chance to score: made and missed shots, free throws, turnovers.
CHANCE_TYPES = (1, 2, 3, 5)
#: Stands for the home advantage among the player ids.
HOME_ADVANTAGE = -1
#: How far any rating may be from the exact solution.
TOLERANCE = 1e-9


def chances(lineup_changes: DataFrame, events: DataFrame) -> DataFrame:
    """home and visiting (player ids) and margin (gained by the home side) of every chance with five players a side."""
    events = events.select("game_id", "row_ord", "EVENTNUM", "EVENTMSGTYPE", "SCORE").dropDuplicates(["game_id", "row_ord"])
    home, visitor = split_score("SCORE")
    earlier = Window.partitionBy("game_id").orderBy("row_ord").rowsBetween(Window.unboundedPreceding, -1)
    margins = (events.withColumn("lead", home - visitor)
               .withColumn("margin", F.coalesce(F.col("lead") - F.coalesce(F.last("lead", ignorenulls=True).over(earlier), F.lit(0)), F.lit(0)))
               .where(F.col("EVENTMSGTYPE").try_cast("int").isin(*CHANCE_TYPES)))
    no_players = F.lit(None).cast("array<bigint>")
    changes = on_court(lineup_changes).select(
        "game_id", "num", F.lit(1).alias("is_change"), F.lit(None).cast("int").alias("margin"),
        *[F.when(F.col("side") == side, F.col("players")).alias(name) for side, name in (("Home", "home"), ("Away", "visiting"))])
    rows = changes.union(margins.select("game_id", F.col("EVENTNUM").try_cast("int"), F.lit(0), "margin", no_players, no_players))
    before = Window.partitionBy("game_id").orderBy("num", "is_change").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.select("is_change", "margin", *[F.last(side, ignorenulls=True).over(before).alias(side) for side in ("home", "visiting")])
            .where((F.col("is_change") == 0) & (F.size("home") == UNIT_SIZE) & (F.size("visiting") == UNIT_SIZE))
            .select("home", "visiting", "margin"))


def shared_chances(met: DataFrame) -> DataFrame:
    """player, other, n and margin summed over the chances of each pair, opponents counted negatively."""
    signed = lambda players, sign: F.transform(players, lambda player: F.struct(player.alias("player"), F.lit(sign).alias("sign")))
    units = (met.groupBy(F.array_sort("home").alias("home"), F.array_sort("visiting").alias("visiting"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("margin").alias("margin")))
    present = units.select("n", "margin", F.concat(
        signed("home", 1), signed("visiting", -1), signed(F.array(F.lit(HOME_ADVANTAGE).cast("long")), 1)).alias("present"))
    pairs = (present.select("n", "margin", "present", F.inline("present"))
             .select("n", "margin", "player", "sign", F.inline("present").alias("other", "other_sign")))
    sign = F.col("sign") * F.col("other_sign")
    return pairs.groupBy("player", "other").agg(F.sum(sign * F.col("n")).alias("n"), F.sum(sign * F.col("margin")).alias("margin"))


def solve_impact(pairs: DataFrame, penalty: float) -> DataFrame:
    """The ratings that fit the margins best, with ``penalty`` on their squares but not on the home advantage.

    Conjugate gradients need the sums per pair only to multiply them with a vector, which Spark does where they
    are stored.  The home advantage is eliminated first.  Every eigenvalue is then at least ``penalty``, so the
    remaining residual bounds the error.
    """
    spark = pairs.sparkSession
    pairs = materialize(pairs).repartition("player").persist()
    try:
        own, home = F.col("player") == F.col("other"), F.col("other") == HOME_ADVANTAGE
        known = (pairs.where(own | home).groupBy("player")
                 .agg(F.max(F.when(own, F.col("n"))).alias("chances"), F.sum(F.when(home, F.col("n"))).alias("at_home"),
                      F.sum(F.when(home, F.col("margin"))).alias("margin")).orderBy("player").toArrow())
        players, chances, at_home, margin = (column.to_numpy() for column in known.columns)
        total, total_margin = chances[:1], margin[:1]  # HOME_ADVANTAGE is the smallest id
        players, chances, at_home, margin = players[1:], chances[1:], at_home[1:].astype(float), margin[1:]
        between = pairs.where((F.col("player") != HOME_ADVANTAGE) & (F.col("other") != HOME_ADVANTAGE))

        def product(ratings: np.ndarray) -> np.ndarray:
            factors = F.broadcast(spark.createDataFrame(pa.table({"other": players, "rating": ratings})))
            sums = between.join(factors, "other").groupBy("player").agg(F.sum(F.col("n") * F.col("rating")).alias("sum")).toArrow()
            found = np.empty(len(players))
            found[np.searchsorted(players, sums["player"].to_numpy())] = sums["sum"].to_numpy()
            return found + penalty * ratings - at_home * (at_home @ ratings / total)

        ratings = np.zeros(len(players))
        residual = margin - at_home * total_margin / total if len(players) else ratings
        scale = 1 / (chances + penalty)
        direction, size = scale * residual, residual @ (scale * residual)
        while np.linalg.norm(residual) > TOLERANCE * penalty:
            change = product(direction)
            step = size / (direction @ change)
            ratings, residual = ratings + step * direction, residual - step * change
            size, before = residual @ (scale * residual), size
            direction = scale * residual + size / before * direction
    finally:
        pairs.unpersist()
    return spark.createDataFrame(pa.table({"player_id": pa.array(players).cast(pa.string()), "chances": chances, "impact": 100 * ratings}))


def impact_ratings(lineup_changes: DataFrame, events: DataFrame, penalty: float = 1000.0) -> DataFrame:
    """Each player's chances on court and effect on the home-and-away margin per 100 of them.

    A larger ``penalty`` (positive) draws players with few chances closer to zero.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    return solve_impact(shared_chances(chances(lineup_changes, events)), penalty)
