"""Integrity checks: duplicate keys, orphan references, NOT NULL counts and type conformance.

Parquet enforces no keys, so these reports are how a load is verified.  Each check is one
aggregation (partial aggregation first, so a hot key is pre-counted on every task) or one
anti join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.relational import union_all_by_name

# Natural keys of the landed feeds.
FEED_KEYS = (
    ("team_records", ("id",)),
    ("player_index", ("PERSON_ID", "snapshot_date")),
    ("game_log", ("GAME_ID", "TEAM_ID")),
    ("shot_chart", ("GAME_ID", "GAME_EVENT_ID", "PLAYER_ID")),
    ("boxscore_docs", ("game_id",)),
    ("pbp_payloads", ("game_id",)),
)

# Foreign keys between the landed feeds: (label, child table, child column, parent table, parent column).
FEED_REFERENCES = (
    ("game_log.TEAM_ID->team_records.id", "game_log", "TEAM_ID", "team_records", "id"),
    ("player_index.TEAM_ID->team_records.id", "player_index", "TEAM_ID", "team_records", "id"),
    ("shot_chart.PLAYER_ID->player_index.PERSON_ID", "shot_chart", "PLAYER_ID", "player_index", "PERSON_ID"),
    ("shot_chart.GAME_ID->game_log.GAME_ID", "shot_chart", "GAME_ID", "game_log", "GAME_ID"),
)


def key_text(cols: Sequence[str]):
    """Key columns as text joined by '|' (dates as YYYY-MM-DD, integers in decimal)."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (identical repeats counted)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"), "copies"))


def duplicate_key_report(feeds) -> DataFrame:
    return union_all_by_name([duplicate_keys(getattr(feeds, t), t, k) for t, k in FEED_KEYS])


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, label: str) -> DataFrame:
    """Distinct child values with no parent row, and how many child rows carry each."""
    parents = parent.select(F.col(parent_col).alias("_k")).distinct()
    values = (child.filter(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("rows")))
    missing = values.join(parents, "_k", "left_anti")
    return missing.select(F.lit(label).alias("relation"), F.col("_k").cast("string").alias("child_value"),
                          "rows")


def orphan_reference_report(feeds) -> DataFrame:
    return union_all_by_name([
        orphans(getattr(feeds, c), cc, getattr(feeds, p), pc, label)
        for label, c, cc, p, pc in FEED_REFERENCES])


# Declared limits of the player dimension: text lengths in characters, and numeric ranges.
PLAYER_TEXT_LIMITS = (
    ("player_last_name", 20), ("player_first_name", 20), ("jersey_number", 5), ("position", 20),
    ("player_height", 20), ("player_weight", 20), ("college", 40), ("country", 50),
)
SMALLINT_COLUMNS = ("draft_year", "draft_round", "draft_number")
DECIMAL_5_3_COLUMNS = ("pts", "reb", "ast")


def conform_violations(raw: DataFrame, key: str = "player_id") -> DataFrame:
    """Every (row, column) that breaks a declared type or length, with a reason."""
    checks = []
    for c, limit in PLAYER_TEXT_LIMITS:
        checks.append(F.when(F.char_length(c) > limit, F.struct(
            F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
            F.lit("too_long").alias("reason"))))
    for c in SMALLINT_COLUMNS:
        checks.append(F.when(F.col(c).isNotNull() & F.col(c).try_cast("smallint").isNull(), F.struct(
            F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
            F.lit("out_of_range").alias("reason"))))
    for c in DECIMAL_5_3_COLUMNS:
        checks.append(F.when(F.col(c).isNotNull() & F.col(c).try_cast("decimal(5,3)").isNull(), F.struct(
            F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
            F.lit("out_of_range").alias("reason"))))
    found = raw.select(key, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
    return found.select(key, "v.column_name", "v.value", "v.reason")


def split_conforming(raw: DataFrame, key: str = "player_id") -> tuple[DataFrame, DataFrame]:
    """(rows without violations, violations)."""
    bad = conform_violations(raw, key)
    good = raw.join(bad.select(key).distinct(), key, "left_anti")
    return good, bad


# ---------------------------------------------------------------------------------------
# Result SQL, used by the tests (DuckDB dialect, landed feeds as views).

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in k)}) AS key_value, "
    f"count(*) AS copies FROM {t} GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t, k in FEED_KEYS)

ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS relation, CAST({cc} AS VARCHAR) AS child_value, count(*) AS rows FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for label, c, cc, p, pc in FEED_REFERENCES)

CONFORM_REJECTS_SQL = """
WITH latest AS (
  SELECT * FROM player_index
  WHERE SEASON = '2024-25' AND TEAM_ID IN (SELECT id FROM team_records)
  QUALIFY row_number() OVER (PARTITION BY PERSON_ID ORDER BY snapshot_date DESC) = 1),
raw AS (
  SELECT CAST(PERSON_ID AS VARCHAR) AS player_id, PLAYER_LAST_NAME AS player_last_name,
         PLAYER_FIRST_NAME AS player_first_name, JERSEY_NUMBER AS jersey_number, POSITION AS position,
         HEIGHT AS player_height, WEIGHT AS player_weight, COLLEGE AS college, COUNTRY AS country,
         DRAFT_YEAR AS draft_year, DRAFT_ROUND AS draft_round, DRAFT_NUMBER AS draft_number,
         PTS AS pts, REB AS reb, AST AS ast
  FROM latest)
""" + "\nUNION ALL\n".join(
    [f"SELECT player_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, 'too_long' AS reason "
     f"FROM raw WHERE length({c}) > {n}" for c, n in PLAYER_TEXT_LIMITS]
    + [f"SELECT player_id, '{c}', CAST({c} AS VARCHAR), 'out_of_range' FROM raw "
       f"WHERE {c} IS NOT NULL AND TRY_CAST({c} AS SMALLINT) IS NULL" for c in SMALLINT_COLUMNS]
    + [f"SELECT player_id, '{c}', CAST({c} AS VARCHAR), 'out_of_range' FROM raw "
       f"WHERE {c} IS NOT NULL AND TRY_CAST({c} AS DECIMAL(5,3)) IS NULL" for c in DECIMAL_5_3_COLUMNS])
