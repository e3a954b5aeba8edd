"""Periodic runs against a plain search over every period."""

from __future__ import annotations

import random

import numpy as np

from courtlake.llm import periodic


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found, seen = [], set()
    for period in range(1, len(words) // periodic.LEAST_PERIODS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(periodic.LEAST_WORDS, periodic.LEAST_PERIODS * period) and (start, length) not in seen:
                seen.add((start, length))
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(chance: random.Random) -> list[int]:
    words = [chance.randrange(chance.choice([1, 2, 3, 6])) for _ in range(chance.randint(0, 70))]
    if words and chance.random() < 0.5:
        start, period = chance.randrange(len(words)), chance.randint(1, 9)
        for at in range(start + period, len(words)):
            words[at] = words[at - period]
    return words


def test_runs_equal_a_search_over_every_period():
    chance = random.Random(3)
    for _ in range(500):
        texts = [random_words(chance) for _ in range(chance.randint(1, 5))]
        expected, begin = [], 0
        for words in texts:
            expected += [(start + begin, length, period) for start, length, period in plain_runs(words)]
            begin += len(words)
        got = periodic.runs_of(np.array(sum(texts, []), np.int64), np.cumsum([len(words) for words in texts]))
        assert [tuple(run) for run in got.tolist()] == expected


def test_texts_keep_one_period_of_each_run(spark):
    chance = random.Random(8)
    texts = [" ".join(f"w{word}" for word in random_words(chance)) for _ in range(40)]
    texts += [None, "", " \t ", "a " * 30_000, "no repeats here", "x y z " * 5, "b a b a b a b a c", texts[0]]
    docs = spark.createDataFrame([(n, text, 1) for n, text in enumerate(texts)] + [(None, "q " * 6, 2)], "doc_id long, text string, runs int")
    got = periodic.collapse_runs(docs).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        words = ("q " * 6 if row.doc_id is None else texts[row.doc_id] or "").replace("\t", " ").split(" ")
        words = [word for word in words if word]
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(run) for run in row.runs] == runs
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for at, word in enumerate(words) if at not in gone)


def test_most_repetitive_run_is_reported(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c"), (2, "d d d d d d e f e f e f e f e f e f"), (3, None)], "doc_id long, text string")
    got = {row.doc_id: row for row in periodic.run_summaries(docs).collect()}
    assert tuple(got[1])[:6] == (1, 2, 8, 7, 1, 7000)
    assert tuple(got[2])[:6] == (2, 2, 0, 6, 1, 6000)  # both hold their period six times
    assert tuple(got[3])[:6] == (3, 0, None, None, None, None)
    assert got[3].runs_sha256 == got[3].collapsed_sha256 is not None


def test_no_rows_give_no_rows(spark):
    assert periodic.run_summaries(spark.createDataFrame([], "doc_id long, text string")).count() == 0
