"""Words of a corpus that are one letter apart, and the spelling that each one most likely stands for.

Every word of the vocabulary generates its edits: each letter left out or replaced by any other.  (An added letter is
one left out, seen from the other word.)  An edit's hash follows from the word's hash, so no string is built.  Blocked
Bloom filters, sharded by word length and broadcast, tell which edits can be words at all.  Only those are shuffled and
joined to the vocabulary, where the two words are compared, which removes false positives.

A filter has a fixed size per word.  Filters are broadcast in parts of FILTER_BLOCKS, one after another, so neither the
size of a broadcast nor the share of false positives grows with the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.llm.tables import text_or_empty, written

#: Letters of words after A to Z are lower-cased.
LETTERS = "".join(map(chr, (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))))
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A word stands for a near one that occurs this many times as often.
FORM_FACTOR = 5
#: Words from this length on share a shard.
LAST_SHARD = 64
#: 64-bit blocks in one broadcast (8 MB), and words for each block.
FILTER_BLOCKS, BLOCK_WORDS = 1 << 20, 2
#: Bits that a word sets in its block.
WORD_BITS = 4
#: Distinct words that a task counts, and edits that it tests, at a time.
COUNTED_WORDS, TESTED_EDITS = 500_000, 4_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n: the runs of letters in all texts, A to Z lower-cased, with how often they occur."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])
    letters = re.compile(f"[{LETTERS}]+")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in pc.ascii_lower(batch.column(0)):
                counts.update(letters.findall(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], schema=schema)
                    counts.clear()
        yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], schema=schema)

    return (docs.select(text_or_empty().alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def powers(size: int) -> np.ndarray:
    """FACTOR to the power of 1 to ``size``, in 64 bits."""
    return np.multiply.accumulate(np.full(size, FACTOR))


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their letters as a matrix, in bounded pieces."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    texts = words.to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == length)
        step = max(TESTED_EDITS // (int(length) * len(LETTERS)), 1)
        for start in range(0, len(places), step):
            chosen = places[start:start + step]
            letters = np.frombuffer("".join(texts[chosen]).encode("utf-32-le"), np.uint32)
            yield chosen, letters.reshape(len(chosen), length).astype(np.uint64)


def spread(sums: np.ndarray) -> np.ndarray:
    """Letter sums, mixed so that all bits can serve as hash bits."""
    sums = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return sums ^ (sums >> np.uint64(32))


def vocabulary(counts: DataFrame) -> DataFrame:
    """word, n, key (a hash of its letters) and shard of the words that are long and frequent enough."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.uint64)
            for places, letters in by_length(batch.column(0)):
                keys[places] = spread((letters * powers(letters.shape[1])).sum(axis=1))
            yield pa.record_batch([*batch.columns, pa.array(keys.view(np.int64))], names=["word", "n", "key"])

    chosen = counts.where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))
    keyed = chosen.select("word", "n").mapInArrow(add_keys, "word string, n long, key long")
    return written(keyed.withColumn("shard", F.least(F.length("word"), F.lit(LAST_SHARD))), "vocabulary")


def filter_sizes(words: DataFrame) -> np.ndarray:
    """First block of each shard's filter, by word length, and the number of all blocks at the end."""
    sizes = np.zeros(LAST_SHARD + 1, np.int64)
    for row in words.groupBy("shard").count().collect():  # one row for each length up to LAST_SHARD
        sizes[row["shard"]] = row["count"] // BLOCK_WORDS + 8
    return np.append(0, np.cumsum(sizes))


def filter_part(words: DataFrame, firsts: np.ndarray, start: int) -> np.ndarray:
    """The FILTER_BLOCKS blocks of the words' filters from ``start`` on."""
    first = F.get(F.lit(firsts.tolist()), F.col("shard"))
    size = F.get(F.lit(firsts.tolist()), F.col("shard") + 1) - first
    block = first + F.shiftrightunsigned("key", 32) % size
    bits = F.lit(0).cast("long")
    for place in range(WORD_BITS):
        bits = bits.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftright(key, {6 * place}) & 63 as int))"))
    blocks = (words.select((block - start).alias("block"), bits.alias("bits")).where((F.col("block") >= 0) & (F.col("block") < FILTER_BLOCKS))
              .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    part = np.zeros(min(FILTER_BLOCKS, int(firsts[-1]) - start), np.int64)
    part[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return part.view(np.uint64)


def edit_keys(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, word number and key of every edit of words of one length: letters left out, then letters replaced."""
    n_words, length = letters.shape
    factors = powers(length)
    terms = letters * factors
    before = np.cumsum(terms, axis=1)
    total = before[:, -1:]
    # letters after a missing one move one place to the left
    moved = np.cumsum((letters[:, 1:] * factors[:-1])[:, ::-1], axis=1)[:, ::-1]
    shorter = before - terms + np.append(moved, np.zeros((n_words, 1), np.uint64), axis=1)
    repeated = np.append(np.zeros((n_words, 1), bool), letters[:, 1:] == letters[:, :-1], axis=1)
    word, _ = np.nonzero(~repeated)
    yield length - 1, word, spread(shorter[~repeated])
    alphabet = np.frombuffer(LETTERS.encode("utf-32-le"), np.uint32).astype(np.uint64)
    step = max(TESTED_EDITS // (n_words * len(alphabet)), 1)
    for start in range(0, length, step):
        here = slice(start, start + step)
        others = (total - terms[:, here])[:, :, None] + alphabet * factors[here, None]
        changed = letters[:, here, None] != alphabet
        word = np.broadcast_to(np.arange(n_words)[:, None, None], changed.shape)[changed]
        yield length, word, spread(others[changed])


def likely_edits(words: DataFrame, firsts: np.ndarray, start: int) -> DataFrame:
    """word, n and edit (a key) for each edit of ``words`` that one part of the filters lets through."""
    part = words.sparkSession.sparkContext.broadcast(filter_part(words, firsts, start))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = part.value
        for batch in batches:
            for places, letters in by_length(batch.column(0)):
                for length, word, keys in edit_keys(letters):
                    shard = min(length, LAST_SHARD)
                    size = int(firsts[shard + 1] - firsts[shard])
                    if not size:
                        continue
                    block = int(firsts[shard]) - start + ((keys >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
                    here = np.flatnonzero((block >= 0) & (block < len(blocks)))
                    keys, found = keys[here], blocks[block[here]]
                    passed = np.ones(len(here), bool)
                    for place in range(WORD_BITS):
                        passed &= (found >> ((keys >> np.uint64(6 * place)) & np.uint64(63))) & np.uint64(1) == 1
                    rows = pa.array(places[word[here[passed]]])
                    yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(keys[passed].view(np.int64))],
                                          names=["word", "n", "edit"])

    return words.select("word", "n").mapInArrow(probe, "word string, n long, edit long")


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near and near_n for all words of a ``vocabulary`` that differ in one letter added, left out or replaced."""
    firsts = filter_sizes(words)
    found = None
    for start in range(0, max(int(firsts[-1]), 1), FILTER_BLOCKS):
        edits = written(likely_edits(words, firsts, start), "likely-edits")
        found = edits if found is None else found.union(edits)
    others = words.select(F.col("key").alias("edit"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = found.join(others, "edit").where(F.levenshtein("word", "near", 1) == 1)
    one, other = F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = F.when(F.length("word") > F.length("near"), F.array(one, other)).otherwise(F.array(one))
    return pairs.select(F.inline(both)).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where the ``forms`` (word, form) of each word lead in the end.

    Each round doubles the steps taken.  A form is FORM_FACTOR times as frequent as its word, so there are few.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def best_near(n: Column, near: Column) -> Column:
    """The most frequent near word, of equal ones the first in code-point order."""
    return F.min(F.struct((-n).alias("order"), near.alias("form")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n for each word of the texts in ``docs``.

    Words have LEAST_LETTERS letters and LEAST_COUNT occurrences or more.  A word's form is its most frequent near word,
    if that is FORM_FACTOR times as frequent; its root is where the forms lead in the end, or the word itself.  Null and
    empty texts have no words, repeated rows count each time, and other columns are left out.
    """
    words = vocabulary(word_counts(docs))
    best = (near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best_near(F.col("near_n"), F.col("near")).alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n")))
    is_form = F.col("form_n") >= FORM_FACTOR * F.col("n")
    found = written(words.select("word", "n").join(best, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "word-forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
