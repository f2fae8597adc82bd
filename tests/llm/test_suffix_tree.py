"""The word-level suffix tree against one grown in plain Python, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import isclose, log, log10

import pytest
from pyspark.sql import functions as F

from starsmith.llm.suffix_tree import LEAST_COUNT, score_texts

START, END, OTHER = "<start>", "<end>", "<other>"


def brute_force(train: list[str], texts: list[str]) -> tuple[list[float], int]:
    """Each text's log10 probability, and the number of two-word states."""
    def tokens(text: str):
        words = text.lower().split()
        before = [START, *words]
        for k, word in enumerate([*words, END]):
            yield word, [(before[k],), tuple(before[k - 1:k + 1]) if k else None]

    words = Counter(word for text in train for word, _ in tokens(text))
    total, distinct = sum(words.values()), len(words)
    heads = {word: n for word, n in words.items() if n >= LEAST_COUNT}

    def base(word: str, known: Counter | dict = words) -> float:
        return (known.get(word, 0) + 1) / (total + distinct + 1)

    states, shares, candidates = {}, {}, {(word,) for word in [*heads, START]}
    for length in (1, 2):
        following = defaultdict(Counter)
        for text in train:
            for word, contexts in tokens(text):
                if contexts[length - 1] in candidates:
                    following[contexts[length - 1]][word if word in heads else OTHER] += 1
        longer, learned = set(), {}
        for context, after in following.items():
            n = sum(after.values())
            fresh = sum(c if word == OTHER else 1 for word, c in after.items())
            gain = 0.0
            for word, c in after.items():
                here = 1.0 if word == OTHER else base(word)
                own = (fresh if word == OTHER else c - 1 + fresh * here) / max(n - 1 + fresh, 1)
                gain += c * log(own / shares.get((context[1:], word), here))
            if gain > 0:
                states[context] = fresh
            for word, c in after.items():
                if c >= LEAST_COUNT and word != OTHER:
                    longer.add((*context, word))
                    learned[context, word] = (c + fresh * base(word)) / (n + fresh) if gain > 0 else base(word)
        shares, candidates = learned, longer

    def state(contexts):
        return next((c for c in reversed(contexts) if c in states), None)

    seen, size = Counter(), Counter()
    for text in train:
        for word, contexts in tokens(text):
            seen[state(contexts), word] += 1
            size[state(contexts)] += 1
    scores = []
    for text in texts:
        score = 0.0
        for word, contexts in tokens(text):
            at = state(contexts)
            score += log10(base(word) if at is None else (seen[at, word] + states[at] * base(word)) / (size[at] + states[at]))
        scores.append(score)
    return scores, sum(len(c) == 2 for c in states)


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    rng = random.Random(9)
    phrases = ["the red fox ran", "the red hen sat", "a blue fox sat", "on the mat", "on a log", "Rare"]
    return ["", "one", *(" ".join(rng.choices(phrases, k=rng.randint(1, 12)) + [f"w{rng.randrange(400)}"]) for _ in range(400))]


def test_scores_equal_brute_force(spark, corpus):
    docs = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    wanted, pairs = brute_force([t for k, t in enumerate(corpus) if k % 3], corpus)
    assert pairs > 10
    assert len(found) == len(corpus)
    assert all(isclose(found[k].score, score, rel_tol=1e-9) for k, score in enumerate(wanted))


@pytest.mark.parametrize("texts", [["one"], ["a b c"], [None], ["a", "b", ""], [f"only{k} words{k} once{k}" for k in range(301)]])
def test_few_and_rare_words(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    wanted, _ = brute_force([t or "" for t in texts], [t or "" for t in texts])
    found = {r.doc_id: r.score for r in score_texts(docs, F.lit(True)).collect()}
    assert all(isclose(found[k], score, rel_tol=1e-9) for k, score in enumerate(wanted))


def test_rare_contexts_count_in_a_large_corpus(spark):
    """Contexts seen only a few times among very many tokens are states as in a small corpus."""
    texts = ["so " * 1_600_000, *(text for k in range(30) for text in (f"a{k} c{k} x{k}", f"b{k} c{k} y{k}") for _ in range(LEAST_COUNT))]
    wanted, pairs = brute_force(texts, texts)
    assert pairs > 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in score_texts(docs, F.lit(True)).collect()}
    assert all(isclose(found[k], score, rel_tol=1e-9) for k, score in enumerate(wanted))


def test_no_texts(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).collect() == []
