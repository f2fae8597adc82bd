"""Spelling groups against brute force, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starsmith.llm.spelling import near_words, spelling_groups, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    """Words with the same beginnings and ends, so that grams of all lengths are frequent, and edits at every place."""
    rng = random.Random(2)
    words = {"".join(rng.choices(["ab", "ba", "é", "tion", "a"], k=rng.randint(1, 4))) for _ in range(150)}
    for word in sorted(words):
        k = rng.randrange(len(word) + 1)
        words |= {word[:k] + "c" + word[k:], word[:k] + word[k + 1:], word[:k] + "é" + word[k + 1:]}
    return {word: rng.choice([1, 4, 5, 25, 125, 625]) for word in sorted(words)}


@pytest.mark.parametrize("list_length", [0, 1, 3, 24, 10_000])
def test_no_near_pair_is_lost(spark, counts, list_length):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = near_words(words, list_length).collect()
    assert sorted((r.word, r.other) for r in found) == sorted((a, b) for a in counts for b in counts if one_edit(a, b))
    assert all((r.n, r.other_n) == (counts[r.word], counts[r.other]) for r in found)


def test_forms_and_roots(spark, counts):
    form = {}
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    for word, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        if best is not None and counts[best] >= 5 * counts[word]:
            form[word] = best
    roots = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        roots[word] = root
    assert max(Counter(form[w] in form for w in form)) is True  # some ways to the root are longer than one
    rows = spelling_groups(spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long")).collect()
    assert {tuple(r) for r in rows} == {(w, form.get(w), roots[w], n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(rows) == len(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([("Straße ÀÉ-straße, STRASSE", 1), (None, 2), ("", 3), ("straße ×÷ÿabcd x1y", 4)], "text string, word int")
    assert {tuple(r) for r in word_counts(docs, 2, 1).collect()} == {("straße", 3), ("ÀÉ", 1), ("strasse", 1), ("×÷ÿabcd", 1)}
    assert [tuple(r) for r in word_counts(docs, 6, 2).collect()] == [("straße", 3)]


def test_no_words(spark):
    assert spelling_groups(word_counts(spark.createDataFrame([], "text string"))).collect() == []
