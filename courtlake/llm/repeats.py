"""Remove word passages that occur earlier in the corpus.

Every window of WINDOW_WORDS words has an anchor: the run of ANCHOR_WORDS words in it with the smallest hash.
Equal windows have equal anchors, so the corpus is dealt into shards by anchor, and only anchors that occur twice
matter.  Consecutive windows with one anchor form a passage.  Equal passages are settled by their hashes: the first
stays.  Only anchors with different passages need the words themselves.  Each shard builds a compressed FM-index over
its distinct passages, and backward search finds the windows that also start earlier.

Where a common passage begins or ends, each document adds words of its own, so one anchor can have any number of
distinct passages that all share windows.  No split of such a crowded anchor gives indexes of bounded size without
first bringing equal windows together, which already answers the question.  Its windows are therefore compared by
digest, combined where they are read and spread over all tasks.  The words that repeated windows cover are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlake.llm.fmindex import earlier_matches
from courtlake.llm.jaccard import may_be_in
from courtlake.llm.tables import table, text_or_empty, written
from courtlake.llm.words import FACTOR, mix, window_hashes, word_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
#: Distinct passages per shard on average.  An anchor with more than this is crowded.
SHARD_PASSAGES = 20_000
#: An anchor with more than one in this many runs is frequent and stays out of the shuffle; counters kept to find them.
FREQUENT_ANCHORS, TRACKED_ANCHORS = 100, 10_000
BLANK_BYTES = " \t\n\x0b\x0c\r"


def words_of(text: str) -> list[str]:
    """The words between ASCII white space; other white space belongs to words."""
    if text.isascii() and text.isprintable():
        return text.split()
    return [word for word in text.translate({ord(blank): " " for blank in BLANK_BYTES}).split(" ") if word]


def digest(words: np.ndarray) -> bytes:
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest()


def anchor_runs(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, passage hash, start and number of windows of each run of windows with the same anchor, in order."""
    hashes = window_hashes(words, ANCHOR_WORDS)
    count = len(words) - WINDOW_WORDS + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    last = WINDOW_WORDS - ANCHOR_WORDS
    at = np.lib.stride_tricks.sliding_window_view(hashes, last + 1).argmin(axis=1) + np.arange(count)
    starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    counts = np.diff(np.append(starts, count))
    windows = (np.arange(count) - np.repeat(starts, counts)).astype(np.uint64)  # numbered within their run
    for offset in (*range(0, last, ANCHOR_WORDS), last):  # these anchors cover the window
        windows = mix(windows * FACTOR + hashes[offset:offset + count])
    return (hashes[at[starts]].view(np.int64), np.add.reduceat(windows, starts).view(np.int64),
            starts.astype(np.int32), counts.astype(np.int32))


def batches_of(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def split_words(texts: pa.Array) -> Iterator[np.ndarray]:
    hashes, ends = word_hashes(texts)
    yield from np.split(hashes, ends[:-1])


def text_anchors(docs: DataFrame) -> DataFrame:
    """row, doc_id, n_words, words_digest and the anchor runs of every document."""
    run = pa.struct([("anchor", pa.int64()), ("same", pa.int64()), ("start", pa.int32()), ("count", pa.int32())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("words_digest", pa.binary()), ("runs", pa.list_(run))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            texts = list(split_words(batch.column(1)))
            found = [anchor_runs(words) for words in texts]
            ends = np.cumsum([0, *(len(runs[0]) for runs in found)], dtype=np.int32)
            runs = pa.StructArray.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], fields=list(run))
            yield pa.record_batch([batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(map(digest, texts), pa.binary()),
                                   pa.ListArray.from_arrays(pa.array(ends), runs)], schema=schema)

    found = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        find, "doc_id long, n_words long, words_digest binary, runs array<struct<anchor:long,same:long,start:int,count:int>>")
    return written(found.withColumn("row", F.monotonically_increasing_id()), "text-anchors")


def without_copies(anchors: DataFrame, firsts: DataFrame) -> DataFrame:
    """The rows of ``anchors`` that are in ``firsts`` (row).

    Most are, and their runs are long: only rows that may be copies go through a join, once, and all others stay where they are read.
    """
    copies = written(anchors.select("row").join(firsts.select("row"), "row", "left_anti"), "text-copies")
    may_be_copy = may_be_in(copies.select(F.col("row").alias("doc_id")))(F.col("row"))
    return anchors.where(~may_be_copy).unionByName(
        written(anchors.where(may_be_copy).join(copies, "row", "left_anti").select(anchors.columns), "first-anchors"))


def with_first(rows: DataFrame, *same: str) -> DataFrame:
    """``rows`` (doc_id, start) with ``first``: whether none that is equal in the columns ``same`` comes earlier.

    Equal rows are combined where they are read.  The join needs only what occurs twice: one row each, written first so
    that Spark broadcasts them while they are few, and otherwise can split a task that many equal rows would fill.
    """
    repeated = written(rows.groupBy(*same).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "start")).alias("first"),
                                               F.count(F.lit(1)).alias("n")).where("n > 1")
                       .select(*same, F.col("first.doc_id").alias("first_id"), F.col("first.start").alias("first_start")), "repeated")
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("start") == F.col("first_start"))
    return rows.join(repeated, list(same), "left").select(*rows.columns, (F.col("first_start").isNull() | is_first).alias("first"))


def shared_runs(anchors: DataFrame) -> DataFrame:
    """The runs whose anchor occurs more than once: doc_id, anchor, same (the passage's hash), start, count, crowded and first.

    Runs that are first of their passage are left out where their anchor has no other passage.  Anchors with a large
    share of all runs are known before the shuffle and stay out of it, so no task gets all their rows.
    """
    runs = anchors.select("doc_id", F.explode("runs").alias("run")).select("doc_id", "run.*")
    top, n_runs = runs.select(F.expr(f"approx_top_k(anchor, {FREQUENT_ANCHORS}, {TRACKED_ANCHORS})"), F.count(F.lit(1))).first()
    frequent = F.broadcast(anchors.sparkSession.createDataFrame(
        [(item["item"],) for item in top or () if item["count"] * FREQUENT_ANCHORS > n_runs], "anchor long"))
    same_anchor = Window.partitionBy("anchor")
    same_passage = Window.partitionBy("anchor", "same").orderBy(F.col("doc_id").asc_nulls_last(), "start")
    others = (runs.join(frequent, "anchor", "left_anti").withColumn("n", F.count(F.lit(1)).over(same_anchor)).where("n > 1")
              .withColumn("first", F.rank().over(same_passage) == 1)
              .withColumn("passages", F.count_if("first").over(same_anchor)).drop("n"))
    split = written(with_first(runs.join(frequent, "anchor", "left_semi"), "anchor", "same"), "frequent-runs")
    passages_of = split.where("first").groupBy("anchor").agg(F.count(F.lit(1)).alias("passages"))  # FREQUENT_ANCHORS rows at most
    return written(others.unionByName(split.join(F.broadcast(passages_of), "anchor")).where("passages > 1 or not first")
                   .withColumn("crowded", F.col("passages") > SHARD_PASSAGES).drop("passages"), "shared-runs")


def passages(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The words of each of ``runs``: anchor, doc_id, start, count, crowded, passage (text)."""
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("count", pa.int32()),
                        ("crowded", pa.bool_()), ("passage", pa.string())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches, 500):
            rows = []
            for doc_id, wanted, text, hashes in zip(*(batch.column(k).to_pylist() for k in range(3)), split_words(batch.column(2))):
                words, (_, same, starts, _) = words_of(text), anchor_runs(hashes)
                known = dict(zip(starts.tolist(), same.tolist()))
                rows += [(run["anchor"], doc_id, run["start"], run["count"], run["crowded"],
                          " ".join(words[run["start"]:run["start"] + run["count"] + WINDOW_WORDS - 1]))
                         for run in wanted if known.get(run["start"]) == run["same"]]  # an id may stand for several texts
            if rows:
                yield pa.record_batch([pa.array(x, field.type) for x, field in zip(zip(*rows), schema)], schema=schema)

    by_text = runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "same", "start", "count", "crowded")).alias("runs"))
    needed = may_be_in(runs)
    texts = docs.where(needed(F.col("doc_id"))).select(F.col("doc_id").cast("long").alias("text_id"), text_or_empty().alias("text"))
    return (by_text.join(texts, F.col("doc_id").eqNullSafe(F.col("text_id"))).select("doc_id", "runs", "text")
            .mapInArrow(cut, "anchor long, doc_id long, start int, count int, crowded boolean, passage string"))


def shard_repeats(shard: pd.DataFrame) -> pd.DataFrame:
    """Windows of one shard's passages that start earlier in it, as doc_id, start and count."""
    shard = shard.drop_duplicates(["doc_id", "start", "passage"]).sort_values(["doc_id", "start"], ignore_index=True)
    split = [passage.split(" ") for passage in shard["passage"]]
    lengths = np.array([len(words) for words in split]) + 1
    codes = pd.factorize(np.array([word for words in split for word in (*words, "")], dtype=object))[0] + 1
    ends = np.cumsum(lengths) - 1
    codes = np.where(codes == codes[ends[0]], 0, codes).astype(np.int64)
    found = np.sort(earlier_matches(codes, WINDOW_WORDS))
    row = np.searchsorted(ends, found)
    return pd.DataFrame({"doc_id": shard["doc_id"].to_numpy()[row], "start": shard["start"].to_numpy()[row] + found - (ends - lengths + 1)[row],
                         "count": np.ones(len(found), np.int32)}).astype({"start": np.int32})


def repeats_by_digest(passages: DataFrame) -> DataFrame:
    """Windows of any number of ``passages`` that start earlier in them, as doc_id, start and count."""
    schema = pa.schema([("window", pa.binary()), ("doc_id", pa.int64()), ("start", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            rows = [(digest(hashes[at:at + WINDOW_WORDS]), doc_id, start + at) for doc_id, start, count, hashes in
                    zip(*(batch.column(k).to_pylist() for k in range(3)), split_words(batch.column(3))) for at in range(count)]
            if rows:
                yield pa.record_batch([pa.array(x, field.type) for x, field in zip(zip(*rows), schema)], schema=schema)

    windows = written(passages.select("doc_id", "start", "count", "passage").mapInArrow(cut, "window binary, doc_id long, start int"), "windows")
    return with_first(windows, "window").where("not first").select("doc_id", "start", F.lit(1).alias("count"))


def repeated_windows(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Runs of windows (doc_id, start, count) that also start earlier, in documents that aren't whole copies.

    ``anchors`` has the first document of each word sequence.
    """
    runs = shared_runs(anchors)
    found = written(passages(docs, runs.where("first")), "passages")
    inside = found.where("not crowded")
    shards = -(-inside.count() // SHARD_PASSAGES) or 1
    indexed = (inside.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard")
               .applyInPandas(shard_repeats, "doc_id long, start int, count int"))
    return runs.where("not first").select("doc_id", "start", "count").union(indexed).union(repeats_by_digest(found.where("crowded")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, kept (text) and removed (word spans) of each row of ``docs``.

    A null or blank text has no words.  Rows with the same doc_id and words count as one document.
    """
    anchors = text_anchors(docs)
    firsts = written(anchors.groupBy("words_digest").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("words_digest", "first.doc_id", "first.row"), "first-texts")
    summaries = (anchors.select("doc_id", "n_words", "words_digest").join(firsts.withColumnRenamed("doc_id", "first_id"), "words_digest")
                 .withColumn("copy", ~F.col("doc_id").eqNullSafe(F.col("first_id"))))
    windows = repeated_windows(docs, without_copies(anchors, firsts))
    spans = windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    copies = (summaries.where(f"copy and n_words >= {WINDOW_WORDS}").groupBy("doc_id")
              .agg(F.collect_set("words_digest").alias("copies")).withColumnRenamed("doc_id", "copy_id"))
    changes = written(spans.join(copies, F.col("doc_id").eqNullSafe(F.col("copy_id")), "full")
                      .select(F.coalesce("doc_id", "copy_id").alias("changed_id"), "spans", "copies"), "removed-spans")
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()),
                        ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches, 500):
            rows = []
            for doc_id, text, spans, copies in zip(*(column.to_pylist() for column in batch.columns)):
                words = words_of(text)
                gone = np.zeros(len(words) + 1, bool)
                if copies and digest(next(split_words(pa.array([text])))) in copies:
                    gone[:-1] = True
                for span in spans or ():
                    gone[span["start"]:min(span["start"] + span["count"] + WINDOW_WORDS - 1, len(words))] = True
                edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
                kept = " ".join(word for word, out in zip(words, gone.tolist()) if not out) if edges else " ".join(words)
                rows.append((doc_id, len(words), int(gone.sum()), kept,
                             [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]))
            yield pa.record_batch([pa.array(x, field.type) for x, field in zip(zip(*rows), schema)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    may_change = may_be_in(changes.select(F.col("changed_id").alias("doc_id")))(F.col("doc_id"))
    changed = (texts.where(may_change).join(changes, F.col("doc_id").eqNullSafe(F.col("changed_id")), "left")
               .select("doc_id", "text", "spans", "copies"))
    whole = texts.where(~may_change).select("doc_id", "text", *[F.lit(None).cast(changes.schema[name].dataType).alias(name)
                                                                for name in ("spans", "copies")])
    return changed.union(whole).mapInArrow(
        rewrite, "doc_id long, n_words long, n_removed long, kept string, removed array<struct<start:int,end:int>>")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that occur earlier in the corpus."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
