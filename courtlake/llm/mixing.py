"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the shares, 0 makes all
sources equal.  The exponent is found by narrowing a bracket until the mix meets a limit on
repetition or a target entropy.  The weights then become token budgets.  A source is read
in epochs, each a permutation of its blocks; the last epoch stops where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlake.llm.tables import BLANKS, table, text_or_empty, whole_row, written

#: How often the most repeated source may be read for each time that the least repeated one is.
MAX_REPETITION = 2.0
#: Blocks per source, as a power of two, and the sections into which a step cuts the bracket.
BLOCK_BITS = 12
SECTIONS = 16
STEPS = 8


def token_count() -> Column:
    """Words of the text, the size by which sources are weighed."""
    return F.size(F.filter(F.split(text_or_empty(), BLANKS), lambda word: word != "")).cast("long")


def place() -> Column:
    """A document's place in its source's permutation, from 0 to 2**62 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 2)


def block() -> Column:
    return F.shiftright("place", 62 - BLOCK_BITS)


def find_exponent(shares: DataFrame, max_repetition: float | None, min_entropy: float | None) -> float:
    """The exponent in [0, 1] that meets the target.

    With ``max_repetition`` it is the smallest one (the most even mix) within the limit.  Else it
    is the largest one (closest to the original shares) whose entropy, in nats, reaches
    ``min_entropy``; 0 if none does.
    """
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        tried = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        if max_repetition is not None:
            measured = shares.select(*[
                F.max(F.pow("share", F.lit(x - 1))) / F.min(F.pow("share", F.lit(x - 1))) for x in tried]).first()
            fits = [value is None or value <= max_repetition for value in measured]
            first = fits.index(True) if True in fits else SECTIONS
            low, high = tried[max(first - 1, 0)], tried[first]
        else:
            measured = shares.select(*[
                F.log(F.sum(F.pow("share", F.lit(x))))
                - F.sum(F.pow("share", F.lit(x)) * F.log("share")) * x / F.sum(F.pow("share", F.lit(x)))
                for x in tried]).first()
            fits = [value is None or value >= min_entropy for value in measured]
            last = max((k for k, fit in enumerate(fits) if fit), default=0)
            low, high = tried[last], tried[min(last + 1, SECTIONS)]
        if low == high:
            break
    return high if max_repetition is not None else low


def plan_mix(sized: DataFrame, max_repetition: float | None = MAX_REPETITION,
             min_entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """One row per source: its weight, full epochs, and the place where its last epoch ends.

    ``sized`` has source, place and n_tokens.  Without a ``budget`` the mix is as large as it must
    be for every document to occur at least once.  Sources without tokens are read once.
    """
    totals = written(sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "mix-sources")
    filled = totals.where("tokens > 0")
    corpus = filled.agg(F.sum("tokens")).first()[0] or 0
    shares = filled.withColumn("share", F.col("tokens") / F.lit(float(max(corpus, 1))))
    exponent = find_exponent(shares, max_repetition, min_entropy)
    power = F.pow("share", F.lit(exponent))
    whole, least = shares.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    size = budget if budget is not None else (whole or 0) * (least or 0)
    weighed = (shares.withColumn("weight", power / F.lit(whole or 1.0))
               .withColumn("quota", F.round(F.col("weight") * F.lit(float(size))).cast("long"))
               .withColumn("epochs", F.floor(F.col("quota") / F.col("tokens")))
               .withColumn("rest", F.col("quota") - F.col("epochs") * F.col("tokens")))

    blocks = sized.groupBy("source", block().alias("block")).agg(F.sum("n_tokens").alias("block_tokens"))
    in_order = Window.partitionBy("source").orderBy("block")
    last_block = (blocks.join(weighed.select(F.col("source").alias("from_source"), "rest"),
                              F.col("source").eqNullSafe(F.col("from_source")))
                  .withColumn("before", F.sum("block_tokens").over(in_order) - F.col("block_tokens"))
                  .where("before <= rest and rest < before + block_tokens")
                  .select("from_source", F.col("block").alias("last_block"), F.expr("rest - before").alias("left")))
    last_block = written(last_block, "mix-blocks")
    within = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    ends = (sized.withColumn("block", block())
            .join(last_block, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("block") == F.col("last_block")))
            .withColumn("used", F.sum("n_tokens").over(within))
            .where("used > left").groupBy("from_source").agg(F.min("place").alias("end_place")))
    plan = (weighed.join(ends, F.col("source").eqNullSafe(F.col("from_source")), "left")
            .select("source", "weight", "epochs", F.coalesce("end_place", F.lit(0)).alias("end_place")))
    unweighed = totals.where("tokens = 0").select(
        "source", F.lit(0.0).alias("weight"), F.lit(1).cast("long").alias("epochs"), F.lit(0).cast("long").alias("end_place"))
    return written(plan.unionByName(unweighed), "mix-plan")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of ``docs`` once per epoch that reads it, with ``epoch``, ``mix_block`` and ``weight``.

    ``mix_block`` is the place of the row's block in that epoch's permutation.
    """
    chosen = plan.select(F.col("source").alias("plan_source"), "weight", "epochs", "end_place")
    rows = docs.drop("weight", "epochs", "end_place", "plan_source", "place", "epoch", "mix_block")
    times = F.col("epochs") + F.when(F.col("place") < F.col("end_place"), 1).otherwise(0)
    return (rows.withColumn("place", place())
            .join(chosen, F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("times", times.cast("int")).where("times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
            .withColumn("mix_block", F.when(F.col("epoch") == F.col("epochs"), block()).otherwise(
                F.pmod(block() * (2 * F.col("epoch") + 1) + F.xxhash64("source", "epoch"), F.lit(1 << BLOCK_BITS))))
            .select(*rows.columns, "epoch", "mix_block", "weight"))


def sized_documents(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "source", place().alias("place"), token_count().alias("n_tokens")), "mix-sizes")


def mix_sources(docs: DataFrame, **targets) -> DataFrame:
    """The rows of ``docs``, repeated so that the sources get their temperature weights."""
    rows = docs.select("doc_id", "source", whole_row(docs))
    return apply_mix(rows, plan_mix(sized_documents(docs), **targets)).select("whole_row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents each epoch of the mixed corpus reads, and in which block."""
    sized = sized_documents(table(spark, folder, "documents"))
    return apply_mix(sized, plan_mix(sized)).select(
        "doc_id", "source", "n_tokens", "epoch", "mix_block", "weight")
