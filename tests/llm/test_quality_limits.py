"""Quality rules: all rules of a language together stay within the limit on rejected good documents."""

from __future__ import annotations

import math
import random

from courtlake.llm import quality

MEASURES = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_distinct long, n_dup_lines long, n_repeat_words long")


def made_rows(chance: random.Random, lang: str | None, first: int, good: int, bad: int) -> tuple[list, list]:
    """Made-up measures: each bad document breaks one rule, and a few good ones break another one each."""
    rows, labels = [], []
    for n in range(good + bad):
        symbols, lines, chars = chance.choice([0, 1]), 0, 500
        fault = n % 3 if n >= good else chance.choice([0, 1, 2]) if chance.random() < 0.006 else None
        symbols, lines, chars = (90 if fault == 0 else symbols), (25 if fault == 1 else lines), (1300 if fault == 2 else chars)
        rows.append((first + n, lang, 100, chars, symbols, 80, lines, 0))
        labels.append((first + n, int(n < good)))
    return rows, labels


def test_rules_hold_their_limit_together(spark):
    chance = random.Random(3)
    groups = {"en": (0, 4000, 300), None: (10_000, 3000, 90), "fr": (20_000, 100, 60)}
    made = {lang: made_rows(chance, lang, *sizes) for lang, sizes in groups.items()}
    measured = spark.createDataFrame([row for rows, _ in made.values() for row in rows], MEASURES)
    labels = spark.createDataFrame([(None, 1), (7, None), *[label for _, labels in made.values() for label in labels]], "doc_id long, quality int")
    kept = {row.doc_id: row.kept for row in quality.judge(measured, quality.select_steps(measured, labels)).collect()}
    assert len(kept) == sum(good + bad for _, good, bad in groups.values())
    for lang, (first, good, bad) in groups.items():
        wrongly = sum(not kept[first + n] for n in range(good))
        caught = sum(not kept[first + good + n] for n in range(bad))
        if lang == "fr":  # too few labels for any bound
            assert (wrongly, caught) == (0, 0)
            continue
        share = quality.MAX_FALSE_REJECTION
        tail = math.fsum(math.comb(good, k) * share ** k * (1 - share) ** (good - k) for k in range(wrongly + 1))
        assert tail <= quality.ERROR_RATE / len(groups)
        assert caught > 0


def test_without_labels_only_the_fixed_rules_apply(spark):
    measured = spark.createDataFrame([(1, "en", 100, 500, 99, 80, 0, 0), (2, None, 5, 20, 0, 5, 0, 0)], MEASURES)
    steps = quality.select_steps(measured, spark.createDataFrame([], "doc_id long, quality int"))
    assert {row.doc_id: row.kept for row in quality.judge(measured, steps).collect()} == {1: True, 2: False}
    assert quality.judge(measured.limit(0), steps).count() == 0
