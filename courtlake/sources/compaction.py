"""Moving landed rows that newer fetches have replaced out of the feeds.

Replaced rows are found from keys, flags and fetch times alone and are named by their place in the
landed files.  The rows themselves, which can be whole documents, then only meet that short list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlake import schemas
from courtlake.sources.feeds import feed_path, read_feed

#: What a refresh takes the latest row of, and which rows it can use at all.
_REPLACED_BY = {
    "game_log": (["GAME_ID", "TEAM_ID"], "WL is not null"),
    "boxscore_docs": (["game_id"], "gameStatus <=> 3"),
    "pbp_payloads": (["game_id"], "http_status <=> 200 and get(resultSets, 0).headers is not null"),
    "shot_chart": ([name for name in schemas.feed_columns("shot_chart") if name != "fetched_at"], "true"),
}
COMPACTED_FEEDS = tuple(_REPLACED_BY)
PLACE = ["landed_file", "landed_row"]


def with_place(rows: DataFrame) -> DataFrame:
    """``rows`` of a feed, with the file and the row in it where each landed."""
    return rows.select("*", F.col("_metadata.file_path").alias(PLACE[0]), F.col("_metadata.row_index").alias(PLACE[1]))


def replaced_rows(rows: DataFrame, feed: str) -> DataFrame:
    """Places of the rows that no refresh needs: all but the latest usable one of each key, or the latest if none is usable."""
    key, usable = _REPLACED_BY[feed]
    newest_first = Window.partitionBy(*key).orderBy(F.expr(usable).desc(), F.desc("fetched_at"), *PLACE)
    return with_place(rows).select(*PLACE, F.row_number().over(newest_first).alias("nth")).where("nth > 1").select(*PLACE)


def compact_feeds(spark: SparkSession, feed_dir: str, out_dir: str) -> DataFrame:
    """Write the rows to keep to ``kept`` and the others to ``archived`` under ``out_dir``; rows per feed and game.

    Both folders are laid out like a landing folder.  The landed files stay as they are.
    """
    counts = []
    for feed in COMPACTED_FEEDS:
        rows, replaced = read_feed(spark, feed_dir, feed), f"{out_dir}/replaced/{feed}"
        replaced_rows(rows, feed).write.parquet(replaced)
        places = spark.read.schema("landed_file string, landed_row long").parquet(replaced)
        for part, how in (("kept", "left_anti"), ("archived", "left_semi")):
            with_place(rows).join(places, PLACE, how).select(*rows.columns).write.parquet(feed_path(f"{out_dir}/{part}", feed))
            counts.append(read_feed(spark, f"{out_dir}/{part}", feed).select(
                F.lit(feed).alias("feed"), F.col("game_id"), F.lit(part == "kept").alias("kept")))
    return (reduce(DataFrame.union, counts).groupBy("feed", "game_id")
            .agg(F.count(F.lit(1)).alias("rows_landed"), F.count_if("kept").alias("rows_kept")))
