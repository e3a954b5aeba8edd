"""Finding players by name as users type it: without accents, case or exact punctuation."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courtlake.functions.stats import as_id
from courtlake.operators.relational import keep_known

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed copy of the package

#: Letters that have no decomposition, and what people type for them.
PLAIN_LETTERS = ("łøđı", "lodi")


@F.pandas_udf(StringType())
def without_marks(names: pd.Series) -> pd.Series:
    """Names decomposed into letters and combining marks, with the marks left out."""
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M"))


def search_form(name: Column) -> Column:
    """The form in which names are compared; blank and null names become empty."""
    plain = F.translate(F.lower(without_marks(F.coalesce(name, F.lit("")))), *PLAIN_LETTERS)
    return F.btrim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " "))


def landed_names(player_index: DataFrame, shot_chart: DataFrame, boxscore_docs: DataFrame) -> DataFrame:
    """Every distinct spelling (name, player_id) in the feeds."""
    listed = [F.arrays_zip(*[F.col(f"{side}.players.{part}").alias(part) for part in ("personId", "firstName", "familyName")])
              for side in ("homeTeam", "awayTeam")]
    on_boxscores = [boxscore_docs.select(F.inline(players)).toDF("id", "first", "last") for players in listed]
    parts = player_index.select("PERSON_ID", "PLAYER_FIRST_NAME", "PLAYER_LAST_NAME").toDF("id", "first", "last")
    for more in on_boxscores:
        parts = parts.union(more)
    names = parts.select(F.concat_ws(" ", "first", "last").alias("name"), as_id("id").alias("player_id"))
    return (names.union(shot_chart.select("PLAYER_NAME", as_id("PLAYER_ID")))
            .where("name is not null and player_id is not null").distinct())


def name_index(names: DataFrame) -> DataFrame:
    """search_name, player_id and how many players share that name.

    Only distinct spellings are normalised, so the work in Python doesn't grow with the shots.
    """
    forms = names.select(search_form(F.col("name")).alias("search_name"), "player_id").where("search_name != ''").distinct()
    return forms.withColumn("namesakes", F.count(F.lit(1)).over(Window.partitionBy("search_name")))


def find_players(index: DataFrame, typed: str) -> DataFrame:
    """The rows of a name index for a name as typed."""
    wanted = index.sparkSession.createDataFrame([(typed,)], "name string").select(search_form(F.col("name")).alias("search_name"))
    return keep_known(index, wanted, "search_name")
