"""Models trained with Spark ML on the shot chart and the play-by-play timeline."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions.stats import as_id

SHOT_CATEGORIES = ("SHOT_ZONE_BASIC", "SHOT_ZONE_AREA", "SHOT_ZONE_RANGE", "SHOT_TYPE", "ACTION_TYPE")
# Probabilities are kept this far from 0 and 1 so one surprising shot cannot cost unbounded loss.
PROB_FLOOR = 1e-4


def _clip(p):
    return F.least(F.greatest(p, F.lit(PROB_FLOOR)), F.lit(1 - PROB_FLOOR))


def shot_features(shots: DataFrame) -> DataFrame:
    """Numeric features of a shot: location, distance, period and clock (never its result)."""
    return shots.select(
        "*",
        F.col("SHOT_DISTANCE").cast("double").alias("f_distance"),
        F.col("LOC_X").cast("double").alias("f_x"),
        F.abs(F.col("LOC_X")).cast("double").alias("f_abs_x"),
        F.col("LOC_Y").cast("double").alias("f_y"),
        F.least(F.col("PERIOD"), F.lit(5)).cast("double").alias("f_period"),
        (F.col("MINUTES_REMAINING") * 60 + F.col("SECONDS_REMAINING")).cast("double").alias("f_clock"))


def shot_make_pipeline(reg_param: float = 1e-3) -> Pipeline:
    idx = [StringIndexer(inputCols=list(SHOT_CATEGORIES), outputCols=[f"{c}_i" for c in SHOT_CATEGORIES],
                         handleInvalid="keep")]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in SHOT_CATEGORIES],
                        outputCols=[f"{c}_v" for c in SHOT_CATEGORIES], handleInvalid="keep")
    vec = VectorAssembler(
        inputCols=[f"{c}_v" for c in SHOT_CATEGORIES]
        + ["f_distance", "f_x", "f_abs_x", "f_y", "f_period", "f_clock"],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=40, tol=1e-5)
    return Pipeline(stages=[*idx, enc, vec, lr])


def shot_make_model(shots: DataFrame, reg_param: float = 1e-3) -> DataFrame:
    """Expected field-goal probability per shot; games whose id ends in 0 are held out.

    A logistic model over one-hot zones, shot type and action plus location, period and clock.
    With the zone indicators in the model, the mean prediction in each zone matches the
    zone's observed training rate, up to the small ridge penalty.
    """
    data = shot_features(shots).select(
        F.col("GAME_ID").alias("game_id"), as_id("GAME_EVENT_ID").alias("event_id"),
        F.col("GAME_ID").endswith("0").alias("in_test"),
        F.col("SHOT_MADE_FLAG").cast("double").alias("label"),
        *SHOT_CATEGORIES, "f_distance", "f_x", "f_abs_x", "f_y", "f_period", "f_clock")
    train = data.filter(~F.col("in_test")).persist()
    try:
        model = shot_make_pipeline(reg_param).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(data)
    return scored.select("game_id", "event_id", "in_test",
                         _clip(vector_to_array("probability")[1]).alias("p_made"))


# ---------------------------------------------------------------------------------------
# Win probability from the score timeline.

REGULATION_SECONDS = 2880


def win_features(tracker: DataFrame) -> DataFrame:
    """Numeric features of a game state: margin, time left, and margin scaled by time left."""
    left = F.greatest(F.lit(REGULATION_SECONDS) - F.col("elapsed_seconds"), F.lit(0)).cast("double")
    return tracker.select(
        "*",
        F.col("margin").cast("double").alias("f_margin"),
        (left / 60.0).alias("f_minutes_left"),
        (F.col("margin") / F.sqrt(left / 60.0 + 1.0)).alias("f_scaled_margin"),
        (F.col("current_period") > 4).cast("double").alias("f_overtime"))


def win_probability_model(tracker: DataFrame, results: DataFrame, reg_param: float = 1e-3) -> DataFrame:
    """Home win probability at each score change; games whose id ends in 0 are held out.

    ``tracker`` holds lead-tracker rows (margin and elapsed seconds per score change);
    ``results`` holds game_id, home_pts and visitor_pts of finished games.
    """
    labels = results.select("game_id", (F.col("home_pts") > F.col("visitor_pts")).cast("double").alias("label"))
    data = win_features(tracker.filter(F.col("elapsed_seconds").isNotNull())) \
        .join(labels, "game_id", "left") \
        .withColumn("in_test", F.col("game_id").endswith("0"))
    vec = VectorAssembler(inputCols=["f_margin", "f_minutes_left", "f_scaled_margin", "f_overtime"],
                          outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    data = vec.transform(data).persist()
    model = lr.fit(data.filter(~F.col("in_test") & F.col("label").isNotNull()))
    scored = model.transform(data)
    return scored.select("game_id", "current_period", "time_left", "htm_pts", "vtm_pts", "margin",
                         "elapsed_seconds", "in_test", _clip(vector_to_array("probability")[1]).alias("p_home_win"))
