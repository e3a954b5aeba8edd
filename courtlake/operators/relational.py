"""Relational building blocks shared by the jobs.

They are thin, named compositions of DataFrame operations, chosen so that the plan scales:
"latest row per key" is a row_number filter, which Spark turns into a per-partition group
limit before the shuffle; joins to a dimension broadcast it only after its row count has
been checked, and fall back to a shuffled join beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first in ``order`` (for example newest fetch first)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def join_dim(fact: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a fact to a dimension.

    Spark picks the strategy by size in bytes, at planning time or from the shuffled size: building
    the plan starts no job, and a dimension is broadcast only while it is small.
    """
    return fact.join(dim, on, how)


def keep_known(df: DataFrame, known: DataFrame, on) -> DataFrame:
    """Rows whose key exists in ``known`` (a semi join; ``known`` is never multiplied in)."""
    return join_dim(df, known, on, "left_semi")


def missing_from(df: DataFrame, target: DataFrame, on) -> DataFrame:
    """Rows whose key is absent from ``target`` (NOT EXISTS)."""
    return df.join(target, on, "left_anti")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    The limit runs first (each partition keeps its own top k, then they merge), so the
    final ranking window only ever sees k rows.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def union_all_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
