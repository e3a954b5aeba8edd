"""The dashboard's datasets, stored so that one game can be read without the others."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.warehouse.store import BLOCK, game_block


def write_datasets(datasets: Mapping[str, DataFrame], root: str) -> None:
    """Write each dataset in blocks of a hundred games, sorted by game within a block."""
    for name, rows in datasets.items():
        (rows.withColumn(BLOCK, game_block()).repartition(BLOCK).sortWithinPartitions(BLOCK, "game_id")
         .write.mode("append").partitionBy(BLOCK).parquet(f"{root}/{name}"))


def read_dataset(spark: SparkSession, root: str, rows: DataFrame, name: str, game_id: str | None = None) -> DataFrame:
    """A stored dataset with the columns of ``rows``; of one game, only the files of its block are opened."""
    ddl = ", ".join(f"`{column}` {kind}" for column, kind in rows.dtypes)
    stored = spark.read.schema(f"{ddl}, {BLOCK} string").parquet(f"{root}/{name}")
    if game_id is not None:
        stored = stored.where((F.col(BLOCK) == game_block(F.lit(game_id))) & (F.col("game_id") == game_id))
    return stored.select(rows.columns)


def dataset_sizes(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each dataset for every game that any of them holds, 0 where one has none."""
    counts = None
    for name, rows in stored.items():
        of_games = rows.groupBy("game_id").agg(F.count(F.lit(1)).alias("n")).select("game_id", F.lit(name).alias("dataset"), "n")
        counts = of_games if counts is None else counts.union(of_games)
    by_game = counts.groupBy("game_id").agg(*[F.coalesce(F.max(F.when(F.col("dataset") == name, F.col("n"))), F.lit(0)).alias(name) for name in stored])
    sizes = F.array(*[F.struct(F.lit(name).alias("dataset"), F.col(name).cast("bigint").alias("row_count")) for name in stored])
    return by_game.select("game_id", F.inline(sizes))
