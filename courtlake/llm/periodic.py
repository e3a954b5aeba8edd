"""Stretches of a text that repeat the same few words over and over.

Such a run has a period: words that far apart are equal.  Its last two periods are a square (the same words twice) that
cannot grow to the right.  In the suffix array of a text, the two halves of such a square start suffixes that share
exactly one period of words, so they lie on different sides of the place where their LCP interval branches.  For each
branching place of depth d, the suffixes on its smaller side are looked up d words further and d words back: if that
suffix lies on the other side, the two make a square.  Squares are then rotated to the left as far as they go, which
gives the whole run.

Every text is searched inside one task, several at a time; no text needs rows of another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.tables import text_or_empty
from courtlake.llm.words import word_codes

#: A run holds its period at least this many times, and at least this many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Rows of which a task holds the words at a time.
BATCH_ROWS = 500


class SuffixOrder:
    """The suffixes of ``codes`` in order, by doubling; every stretch of ``codes`` ends with a code of its own.

    ``levels[j]`` ranks each place by the 2**j codes from there on: equal ranks mean equal codes.
    """

    def __init__(self, codes: np.ndarray):
        self.suffixes = np.argsort(codes, kind="stable")
        ranks, keys, tied, width = np.empty(len(codes), np.int64), codes[self.suffixes], np.arange(len(codes)), 1
        self.levels = [ranks]
        while True:
            starts = np.append(True, keys[1:] != keys[:-1])
            first = tied[np.maximum.accumulate(np.where(starts, np.arange(len(tied)), 0))]
            ranks[self.suffixes[tied]] = first
            alone = starts & np.append(starts[1:], True)
            tied = tied[~alone]
            if not len(tied):
                return
            places = self.suffixes[tied]
            keys = ranks[places] * len(codes) + ranks[places + width]
            order = np.argsort(keys, kind="stable")
            self.suffixes[tied], keys, ranks, width = places[order], keys[order], ranks.copy(), width * 2
            self.levels.append(ranks)

    def common(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many codes from ``a`` and ``b`` on, or before them, are equal."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            ranks, size = self.levels[level], 1 << level
            if backwards:
                low, high = a - total - size, b - total - size
                equal = (low >= 0) & (ranks[np.maximum(low, 0)] == ranks[np.maximum(high, 0)])
            else:
                equal = ranks[a + total] == ranks[b + total]
            total += equal * size
        return total


def reaches(depths: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each branching place in ``at``, the first and last suffix (exclusive) of its LCP interval.

    ``depths[k]`` is what suffixes k - 1 and k share.  Of equal depths in an interval, the first one branches it.
    """
    tables = [depths]
    while len(tables[-1]) > 1 << (len(tables) - 1):
        step = 1 << (len(tables) - 1)
        tables.append(np.minimum(tables[-1][:-step], tables[-1][step:]))
    low, high, own = at.copy(), at + 1, depths[at]
    for level in range(len(tables) - 1, -1, -1):
        least, size = tables[level], 1 << level
        before = low - size
        low = np.where((before >= 0) & (least[np.clip(before, 0, len(least) - 1)] > own), before, low)
        fits = high + size <= len(depths)
        high = np.where(fits & (least[np.clip(high, 0, len(least) - 1)] >= own), high + size, high)
    return low - 1, high


def squares(order: SuffixOrder) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that the next code does not continue."""
    suffixes = order.suffixes
    depths = np.append(-1, order.common(suffixes[:-1], suffixes[1:]))
    at = np.flatnonzero(depths > 0)
    low, high = reaches(depths, at)
    left_smaller = at - low <= high - at
    begin, end = np.where(left_smaller, low, at), np.where(left_smaller, at, high)
    other_begin, other_end = np.where(left_smaller, at, low), np.where(left_smaller, high, at)
    node = np.repeat(np.arange(len(at)), end - begin)
    place = suffixes[np.arange(len(node)) - np.repeat(np.cumsum(end - begin) - end, end - begin)]
    depth, place_of = depths[at][node], np.empty(len(suffixes), np.int64)
    place_of[suffixes] = np.arange(len(suffixes))
    found = []
    for shift in (depth, -depth):
        partner = place + shift
        known = place_of[np.maximum(partner, 0)]
        square = (partner >= 0) & (known >= other_begin[node]) & (known < other_end[node])
        found.append((np.minimum(place, partner)[square], depth[square]))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def repeated_stretches(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of words that a run can hold, with a place of -1 after each stretch, and codes for them.

    Every word of a run occurs LEAST_PERIODS times in its text.  Codes differ between texts.
    """
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    own = text * (int(codes.max()) + 1) + codes
    _, own, counts = np.unique(own, return_inverse=True, return_counts=True)
    frequent = counts[own] >= LEAST_PERIODS
    breaks = np.flatnonzero(np.append(True, ~(frequent[1:] & frequent[:-1] & (text[1:] == text[:-1]))))
    sizes = np.diff(np.append(breaks, len(codes)))
    chosen = (sizes >= LEAST_WORDS) & frequent[breaks]
    breaks, sizes = breaks[chosen], sizes[chosen]
    places = np.full(int(sizes.sum()) + len(sizes), -1)
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(stretch)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    places[np.arange(len(stretch)) + stretch] = breaks[stretch] + within
    return places, np.where(places >= 0, own[places], len(counts) + np.arange(len(places)))


def runs_of(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start, length and period of the runs in many texts' word numbers, as rows in order of start and period."""
    nothing = np.empty((0, 3), np.int64)
    if not len(codes):
        return nothing
    places, stretches = repeated_stretches(codes, ends)
    if not len(places):
        return nothing
    order = SuffixOrder(stretches)
    start, period = squares(order)
    back = order.common(start, start + period, backwards=True)
    length = back + 2 * period
    long_enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.column_stack([places[(start - back)[long_enough]], length[long_enough], period[long_enough]])
    found = found[np.lexsort(found.T[::-1])]
    same = np.append(False, (found[1:, :2] == found[:-1, :2]).all(axis=1))  # multiples of the smallest period
    found = found[~same[:len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period in words) and collapsed (text) of each row of ``docs``.

    ``collapsed`` has the words that are left, one space apart, when every run keeps its first period only.  A null or
    blank text has no words and no runs.  Rows are independent: repeated rows and ids give repeated results, and other
    columns of ``docs`` are left out.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("runs", spans), ("collapsed", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                codes, ends, distinct = word_codes(batch.column(1))
                runs, begins = runs_of(codes, ends), np.append(0, ends[:-1])
                edges = np.zeros(len(codes) + 1, np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(edges)[:-1] == 0
                words, left = distinct[codes[kept]].tolist(), np.append(0, np.cumsum(kept))
                text = np.searchsorted(ends, runs[:, 0], side="right")
                offsets = np.searchsorted(text, np.arange(batch.num_rows + 1))
                found = pa.StructArray.from_arrays([pa.array(runs[:, 0] - begins[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                                   fields=list(spans.value_type))
                yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found, type=spans),
                                       pa.array([" ".join(words[left[a]:left[b]]) for a, b in zip(begins, ends)], pa.string())],
                                      schema=schema)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_summaries(docs: DataFrame) -> DataFrame:
    """The number of runs of each row of ``docs``, its most repetitive run, and digests of all runs and of what is left.

    The most repetitive run holds its period most often; of equal ones the first counts.
    """
    best = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("order"), run["start"].alias("start"), run["period"].alias("period"),
        run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return (collapse_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
