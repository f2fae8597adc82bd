"""The licence scan against a comparison with every window of a text."""

from __future__ import annotations

import random

import pytest

from starsmith.llm.licences import licence_notices


def dice_of_best_window(template: list[str], words: list[str]) -> float | None:
    """The coefficient of the window with the most in common beyond what 0.8 asks for, or None."""
    wanted = set(zip(template, template[1:], strict=False))
    grams, best = list(zip(words, words[1:], strict=False)), (-1e-9, None)
    for lo in range(len(grams)):
        for hi in range(lo + 1, min(len(grams), lo + int(1.5 * (len(template) - 1))) + 1):
            held = set(grams[lo:hi])
            common = len(held & wanted)
            worth = 2 * common - 0.8 * (len(held) + len(wanted))
            if worth > best[0] + 1e-9:
                best = worth, 2 * common / (len(held) + len(wanted))
    return best[1]


def test_borderline_texts_of_every_length(spark):
    chance = random.Random(5)
    template = [f"t{i}" for i in range(90)]
    rows = []
    for n in range(60):  # texts made up for the test: the template with words lost, added and changed
        kept = [w if chance.random() > n / 900 else "changed" for w in template[chance.randrange(12):90 - chance.randrange(6)]]
        for _ in range(chance.randrange(12)):
            kept.insert(chance.randrange(len(kept)), f"new{chance.randrange(9)}")
        rows.append((n, ["before"] * 3 + kept + ["after"] * 3))
    want = {n: dice_of_best_window(template, words) for n, words in rows}
    assert 10 < sum(d is not None for d in want.values()) < 50
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in rows], "doc_id long, text string")
    found = {r["doc_id"]: r["dice"] for r in licence_notices(docs, [("Made-up", " ".join(template))]).collect()}
    assert found == pytest.approx({n: d for n, d in want.items() if d is not None})
