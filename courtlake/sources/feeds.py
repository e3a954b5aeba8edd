"""Landed feed tables.

Each feed is a Parquet table named after the feed (``game_log.parquet`` and so on) in one
folder.  Reads are lazy, so Catalyst prunes columns and pushes filters into every scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from courtlake import schemas

FEEDS = ("team_records", "player_index", "game_log", "boxscore_docs", "pbp_payloads", "shot_chart",
         "lineup_changes", "shot_responses")


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read one landed feed with its declared schema (ids never go through inference).

    ``<name>.parquet`` may be one file or a folder of files in any nesting (landed batches).
    """
    return (spark.read.schema(schemas.FEED_DDL[name]).option("recursiveFileLookup", "true")
            .parquet(feed_path(feed_dir, name)))


@dataclass
class Feeds:
    """The feeds of one landing folder, read on first use."""

    spark: SparkSession
    feed_dir: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name == "boxscore_stats":
            return self._read_box_stats()
        if name not in FEEDS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.feed_dir, name)
        return self._cache[name]

    def _read_box_stats(self) -> DataFrame:
        """Boxscore documents with only ids, flags, reasons and statistics of each player."""
        if "boxscore_stats" not in self._cache:
            self._cache["boxscore_stats"] = (
                self.spark.read.schema(schemas.BOXSCORE_STATS_DDL).option("recursiveFileLookup", "true")
                .parquet(feed_path(self.feed_dir, "boxscore_docs")))
        return self._cache["boxscore_stats"]
