"""Spelling variants against a comparison of all word pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from courtlake.llm import spelling


def near(one: str, other: str) -> bool:
    if abs(len(one) - len(other)) > 1 or one == other:
        return False
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return any(long[:at] + long[at + 1:] == short for at in range(len(long)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    lower = re.compile("[A-Z]")
    counts = Counter(word for text in texts for word in re.findall(r"[a-zÀ-ÿ]+", lower.sub(lambda found: found[0].lower(), text or "")))
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    partners = {word: [other for other in words if near(word, other)] for word in words}
    forms = {}
    for word, others in partners.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= 5 * words[word]:
            forms[word] = best
    found = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        found.add((word, forms.get(word), root, n, len(partners[word]), words.get(forms.get(word))))
    return found


def made_texts() -> list[str | None]:
    """Made-up texts whose words were misspelt on purpose, some of them twice over."""
    chance = random.Random(2)
    bases = ["".join(chance.choices("abcdeéß", k=chance.randint(6, 12))) for _ in range(25)]
    texts: list[str | None] = [None, "", "short 12345 ÀÉÎÕÜß×÷ " * 6, ("z" * 3000 + " ") * 5, ("z" * 2999 + " ") * 30]
    for base in bases:
        texts.append(f"{base} {base.upper()} " * 80)
        for _ in range(6):
            at, letter = chance.randrange(len(base)), chance.choice("abcdeéß")
            once = chance.choice([base[:at] + base[at + 1:], base[:at] + letter + base[at:], base[:at] + letter + base[at + 1:]])
            texts += [f"{once}," * chance.randint(4, 30), f"{once[1:]}-" * chance.randint(4, 6), f"{once}s " * 5]
    return texts


def test_variants_equal_a_comparison_of_all_pairs(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(n, text, "clash") for n, text in enumerate(texts)], "doc_id long, text string, word string").repartition(5)
    expected = plain_variants(texts)
    assert sum(row[1] is not None and row[1] != row[2] for row in expected) > 0  # some forms lead on
    assert {tuple(row) for row in spelling.spelling_variants(docs).collect()} == expected


def test_filters_in_several_parts_find_the_same(spark, monkeypatch):
    texts = made_texts()[:40]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    monkeypatch.setattr(spelling, "FILTER_BLOCKS", 50)
    assert {tuple(row) for row in spelling.spelling_variants(docs).collect()} == plain_variants(texts)


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("rare words only",)], "text string")).count() == 0
