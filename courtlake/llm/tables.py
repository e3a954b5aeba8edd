"""Helpers shared by the corpus operators: table reads, written intermediates, word rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.session import new_run_dir

#: The characters that separate words: space and tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a landing folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps then start from files that every executor can read, so a lost executor costs
    a reread and never the work before it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` in one, so that no column of a caller can clash with one that an operator adds."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("whole_row")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
