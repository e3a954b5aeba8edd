"""Toxicity scores from a linear classifier over character n-grams.

Each text is reduced to the set of its character n-grams.  A naive Bayes log-count ratio says how
much more often an n-gram occurs in toxic texts than in others; it scales the n-gram's feature, and
a logistic regression over the scaled features gives the score.  Fitting uses a bounded sample
of labelled texts in one task.  Scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm.tables import table, text_or_empty, whole_row

GRAM_SIZES = (4, 5, 6)
BUCKET_BITS = 22
#: Labelled texts used for fitting, and n-grams that the fitted model keeps.
TRAINING_TEXTS = 8_000
MODEL_GRAMS = 1_500
THRESHOLD = 0.7
#: Characters handled at once, so that a very long text needs no more memory than this many.
BLOCK_CHARS = 1_000_000
#: Buckets weighed at once when the model's n-grams are picked.
BLOCK_BUCKETS = 1 << 18

MODEL_SCHEMA = "bucket int, weight double"


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of the character n-grams of ``text``, lower-cased with single spaces, by blocks."""
    chars = f" {' '.join(text.lower().split())} "
    longest = max(GRAM_SIZES)
    for start in range(0, len(chars), BLOCK_CHARS):
        block = chars[start:start + BLOCK_CHARS + longest - 1]
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        rolled = codes
        for size in range(2, longest + 1):
            if len(codes) < size:
                break
            rolled = rolled[:-1] * np.uint64(0x100000001B3) + codes[size - 1:]
            if size in GRAM_SIZES:
                mixed = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
                yield (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def text_features(text: str, chosen: np.ndarray) -> np.ndarray:
    """Distinct n-gram buckets of ``text`` among those flagged in ``chosen``."""
    found = [part[chosen[part]] for part in gram_buckets(text)]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int32)


def log_ratio(counts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much more often each n-gram occurs in toxic texts than in others, and how much that tells.

    ``counts`` has the texts with each n-gram, others first, and ``totals`` all texts.
    """
    with_gram = (counts.astype(float) + 0.5) / (totals[:, None] + 1.0)
    ratio = np.log(with_gram[1] / with_gram[0])
    return ratio, np.abs(with_gram[1] - with_gram[0]) * np.abs(ratio)


def telling_grams(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The sorted buckets of the MODEL_GRAMS n-grams that tell most, of those in three texts or more.

    Each block of buckets first gives its own best ones, so the ratios of all buckets are never held at once.
    """
    best, gains = np.empty(0, np.int64), np.empty(0)
    for start in range(0, counts.shape[1], BLOCK_BUCKETS):
        block = counts[:, start:start + BLOCK_BUCKETS]
        here = np.flatnonzero(block.sum(axis=0) >= 3)
        best = np.append(best, here + start)
        gains = np.append(gains, log_ratio(block[:, here], totals)[1])
        kept = np.sort(np.argsort(-gains, kind="stable")[:MODEL_GRAMS])
        best, gains = best[kept], gains[kept]
    return best[gains > 0]


def fit_weights(texts: Sequence[str | pa.StringScalar], toxic: np.ndarray) -> pd.DataFrame:
    """Weight per n-gram bucket, and the intercept under bucket -1.

    Texts may be Arrow values, which become Python strings one at a time.
    With labels of one class only, no n-gram tells the classes apart: the intercept alone gives
    that class's smoothed share.
    """
    positives = int(toxic.sum())
    negatives = len(texts) - positives
    prior = float(np.log((positives + 0.5) / (negatives + 0.5)))
    if not positives or not negatives:
        return pd.DataFrame({"bucket": [-1], "weight": [prior]}).astype({"bucket": "int32"})
    every = np.ones(1 << BUCKET_BITS, bool)
    counts = np.zeros((2, 1 << BUCKET_BITS), np.min_scalar_type(len(texts)))
    for text, label in zip(texts, toxic):
        counts[int(label)][text_features(str(text), every)] += 1
    totals = np.array([negatives, positives])
    picked = telling_grams(counts, totals)
    ratio = log_ratio(counts[:, picked], totals)[0]
    del counts
    chosen = np.zeros(1 << BUCKET_BITS, bool)
    chosen[picked] = True
    scaled = np.zeros((len(texts), len(picked)), np.float32)
    for row, text in enumerate(texts):
        at = np.searchsorted(picked, text_features(str(text), chosen))
        scaled[row, at] = ratio[at]
    weights, intercept = logistic(scaled, toxic.astype(np.float32), prior)
    return pd.DataFrame({"bucket": np.append(picked, -1).astype(np.int32),
                         "weight": np.append(weights * ratio, intercept)})


def logistic(features: np.ndarray, labels: np.ndarray, start: float, penalty: float = 1e-4,
             steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps on the mean loss."""
    n = len(labels)
    norm = np.ones(features.shape[1], np.float32)
    for _ in range(15):
        norm = features.T @ (features @ norm)
        norm /= max(float(np.linalg.norm(norm)), 1e-12)
    step = 1.0 / (0.25 * (float(np.sum((features @ norm) ** 2)) / n + 1.0) + penalty)
    weights = ahead = np.zeros(features.shape[1], np.float32)
    intercept = ahead_intercept = start
    for k in range(steps):
        error = 1 / (1 + np.exp(-np.clip(features @ ahead + ahead_intercept, -30, 30))) - labels
        new = ahead - np.float32(step) * (features.T @ error / n + penalty * ahead)
        new_intercept = ahead_intercept - step * float(error.mean())
        push = k / (k + 3)
        ahead = (new + np.float32(push) * (new - weights)).astype(np.float32)
        ahead_intercept = new_intercept + push * (new_intercept - intercept)
        weights, intercept = new, new_intercept
    return weights.astype(float), intercept


def fit(labelled: DataFrame) -> pd.DataFrame:
    """Fit on ``labelled`` (doc_id, text, toxic), at most TRAINING_TEXTS of its rows.

    The sample takes the rows with the smallest hashed doc_id.  Rows without a label are ignored.
    """
    sample = (labelled.where("toxic is not null")
              .select(F.xxhash64("doc_id").alias("place"), text_or_empty().alias("text"), "toxic")
              .orderBy("place", "toxic", "text").limit(TRAINING_TEXTS))

    def train(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for part in parts:
            texts += part["text"]
            toxic += part["toxic"].to_pylist()
        yield pa.RecordBatch.from_pandas(fit_weights(texts, np.array(toxic, dtype=int) > 0), preserve_index=False)

    model = sample.coalesce(1).mapInArrow(train, MODEL_SCHEMA).toPandas()
    return model.sort_values("bucket", ignore_index=True)


def with_score(docs: DataFrame, model: pd.DataFrame) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; null and empty texts get the intercept's score."""
    buckets = model["bucket"].to_numpy()
    weights = model["weight"].to_numpy()

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chosen = np.zeros(1 << BUCKET_BITS, bool)
        chosen[buckets[1:]] = True
        for part in parts:
            sums = [weights[0] + weights[np.searchsorted(buckets, text_features(text.as_py() or "", chosen))].sum()
                    for text in part]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500))))

    return docs.withColumn("score", score(F.col("text")))


def held_out() -> F.Column:
    """Documents whose labels are kept for measuring and never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_on_corpus(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """Fit on the labelled documents outside the held-out third; a document labelled twice counts
    as toxic if any of its labels says so.

    The sample is drawn from the labels, so only its texts are moved.
    """
    marks = (labels.where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    return fit(docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id"))


def drop_toxic(docs: DataFrame, model: pd.DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below the threshold."""
    return with_score(docs.select("text", whole_row(docs)), model).where(F.col("score") < THRESHOLD).select("whole_row.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_corpus(docs, table(spark, folder, "labels"))
    return (with_score(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
