"""Exact deduplication that keeps frequent texts out of the shuffle.

A mergeable Misra-Gries style summary (Spark's frequent-items sketch) names the digests that
may be frequent.  Their exact winners are found with a map-side aggregation and broadcast, so
copies of a frequent text are settled where they are read.  Every other digest has few rows and
is settled by an ordinary shuffle on the digest.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlake.llm.tables import BLANKS, table, text_or_empty, whole_row, written

#: Digests that the summary reports, which bounds the broadcast winners, and counters it keeps.
FREQUENT_DIGESTS = 1_000
TRACKED_DIGESTS = 10_000


def with_digest(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_sha256``, the digest of the text with each run of blanks as one space."""
    return docs.withColumn("text_sha256", F.sha2(F.regexp_replace(text_or_empty(), BLANKS, " "), 256))


def frequent_winners(digests: DataFrame) -> DataFrame:
    """Smallest doc_id and exact row count of each digest that the summary names as frequent.

    ``digests`` has ``doc_id`` and ``text_sha256``.  At most FREQUENT_DIGESTS rows come back.
    """
    spark = digests.sparkSession
    named = digests.select(
        F.expr(f"approx_top_k(text_sha256, {FREQUENT_DIGESTS}, {TRACKED_DIGESTS})").alias("top")).first()
    frequent = [item["item"] for item in (named["top"] or []) if item["count"] > 1]
    names = spark.createDataFrame(pa.table({"text_sha256": pa.array(frequent, pa.string())}))
    return (digests.join(F.broadcast(names), "text_sha256")
            .groupBy("text_sha256")
            .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))


def mark_copies(docs: DataFrame, winners: DataFrame) -> DataFrame:
    """Every row of ``docs`` (with ``text_sha256``) plus keep_id, group_size and kept.

    Of equal texts the row with the smallest doc_id stays; of repeated rows with that doc_id, one.
    A null doc_id loses against any other.  Columns of ``docs`` named like an added one are
    replaced.
    """
    added = ("keep_id", "group_size", "kept")
    rows = docs.drop(*added).join(F.broadcast(winners), "text_sha256", "left")
    settled = F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keep_id"))
    beaten = rows.where(settled).withColumn("kept", F.lit(False))
    same = Window.partitionBy("text_sha256")
    others = (rows.where(~settled)
              .withColumn("kept", F.row_number().over(same.orderBy(F.col("doc_id").asc_nulls_last())) == 1)
              .withColumn("keep_id", F.coalesce("keep_id", F.min("doc_id").over(same)))
              .withColumn("group_size", F.coalesce("group_size", F.count(F.lit(1)).over(same))))
    return beaten.unionByName(others)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when of equal texts only the smallest doc_id is kept."""
    hashed = with_digest(docs.select("doc_id", "text", whole_row(docs))).drop("text")
    digests = written(hashed.select("doc_id", "text_sha256"), "text-digests")
    marked = mark_copies(hashed, frequent_winners(digests))
    return marked.where("kept").select("whole_row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document each document of the corpus is an exact copy of, and which ones stay."""
    docs = table(spark, folder, "documents")
    digests = written(with_digest(docs).select("doc_id", "text_sha256"), "text-digests")
    return mark_copies(digests, frequent_winners(digests)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
