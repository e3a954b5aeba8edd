"""Keyed upserts: refetched boxscores, and the history of players' teams.

A game's lines are replaced as a whole by a newer final fetch: lines missing from the newer
fetch disappear, and an older or repeated fetch changes nothing.  The table is a versioned log
(see ``VersionedTable``); merging in any batch order gives the same current lines.

A player's history is rebuilt from all his snapshots when new ones arrive.  The snapshots are kept,
since a late one can split a version that later snapshots have confirmed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.operators.relational import keep_known, missing_from
from courtlake.plans import boxscores, dimensions
from courtlake.warehouse.store import VersionedTable, Warehouse, materialize

LINE_DDL = "game_id string, player_id string, fetched_at timestamp, pts int, reb int, ast int"


def boxscore_line_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/versioned/boxscore_lines", LINE_DDL, ["game_id"])


def final_fetch_lines(docs: DataFrame) -> DataFrame:
    """Lines of every final fetch (all listed players, both sides), tagged with the fetch time."""
    finals = docs.filter(F.col("gameStatus") == boxscores.FINAL_STATUS)
    return boxscores.flatten_players(finals).select(
        "game_id", "player_id", "fetched_at",
        F.col("p.statistics.points").cast("int").alias("pts"),
        F.col("p.statistics.reboundsTotal").cast("int").alias("reb"),
        F.col("p.statistics.assists").cast("int").alias("ast"))


def merge_boxscore_fetches(table: VersionedTable, docs: DataFrame) -> None:
    """Merge a batch of fetched documents into the line table."""
    table.merge(final_fetch_lines(docs), docs.filter(F.col("gameStatus") == boxscores.FINAL_STATUS).select("game_id", "fetched_at"))


SNAPSHOT_DDL = "player_id string, team_id string, roster_status int, snapshot_date date"
HISTORY_DDL = ("player_id string, team_id string, roster_status int, valid_from date, valid_to date, is_current boolean, "
               "merged_at timestamp")


def merge_player_history(wh: Warehouse, player_index: DataFrame) -> DataFrame:
    """The stored player history after the snapshots in ``player_index``; those known already change nothing.

    The history is written before the snapshots are noted, so a run stopped in between is repeated.
    """
    held = wh.progress("player_snapshots", SNAPSHOT_DDL)
    fresh = materialize(missing_from(dimensions.player_snapshots(player_index), held, ["player_id", "snapshot_date"]))
    history = VersionedTable(wh.spark, f"{wh.root}/versioned/player_history", HISTORY_DDL, ["player_id"], "merged_at")
    if not fresh.isEmpty():
        touched = keep_known(held.unionByName(fresh), fresh.select("player_id").distinct(), "player_id")
        history.merge(dimensions.versions_from_snapshots(touched).withColumn("merged_at", F.lit(dt.datetime.now(dt.timezone.utc))))
        wh.note_progress(fresh, "player_snapshots")
    return history.current().drop("merged_at")


MERGE_BOXSCORE_REFETCHES_SQL = "WITH " + boxscores.FINAL_BOX_CTE.strip() + """
SELECT l.game_id, CAST(l.p.personId AS VARCHAR) AS player_id, d.fetched_at,
       CAST(l.p.statistics.points AS INTEGER) AS pts, CAST(l.p.statistics.reboundsTotal AS INTEGER) AS reb,
       CAST(l.p.statistics.assists AS INTEGER) AS ast
FROM lines l JOIN (SELECT DISTINCT game_id, fetched_at FROM final_docs) d USING (game_id)
"""
