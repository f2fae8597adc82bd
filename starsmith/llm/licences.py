"""Licence texts, headers and notices in texts, by Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.words import flat_texts, hash_runs, hash_words, text_slices

# Short notices by which texts name their licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
# Letters, digits and all bytes of other scripts stay; the rest parts words.
_NORMAL = np.array([b if chr(b).isalnum() and b < 128 or b >= 128 or b == 10 else 32 for b in range(256)], np.uint8)


def templates() -> list[tuple[str, str]]:
    """The short notices, and the full texts and standard headers in ``licence_texts``, named by their licence."""
    texts = sorted((f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8"))
                   for f in files("starsmith.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt"))
    return NOTICES + texts


def _bigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bigrams of all texts, each one's text and line (from 0), and where its text's bigrams end.

    A bigram that begins with a text's last word belongs to no text (-1).
    """
    data, bounds = flat_texts(column)
    data = _NORMAL[data]
    words, starts, first = hash_words(data, bounds)
    text = np.repeat(np.arange(len(column)), np.diff(first))[:-1]
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, starts[:-1]) - np.searchsorted(breaks, bounds[text])
    end = first[text + 1] - 1
    return hash_runs(words, 2), np.where(np.arange(len(text)) < end, text, -1), line, end


def _best_windows(grams: np.ndarray, known: np.ndarray, least: int, most: int, size: int, dice: float) -> tuple[np.ndarray, ...]:
    """Start, end, worth and coefficient of the best window at every start that has one reaching ``dice``.

    ``known`` marks the bigrams that the template has, ``size`` is its number of distinct
    ones.  A window is worth what it has in common beyond what ``dice`` asks for.  All
    lengths from ``least`` to ``most`` count; of equal windows the shortest is best.  One
    more bigram adds at most ``2 - dice``, so lengths that can't better any start are passed over.
    """
    at = np.arange(len(grams))
    order = np.argsort(grams, kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    after = np.zeros(len(grams), np.int64)  # the first window start for which a bigram is not a repetition
    after[order[1:][same]] = order[:-1][same] + 1
    gone = np.cumsum(known) - known
    best, score, end = np.full(len(at), -2e-9), np.zeros(len(at)), np.zeros(len(at), np.int64)
    length = least
    while length <= most:
        low = np.maximum(after, at - length + 1)
        distinct = np.cumsum(np.bincount(low, minlength=len(at))) - at
        common = np.cumsum(np.bincount(low[known], minlength=len(at))) - gone
        worth = 2 * common - dice * (distinct + size)
        better = np.flatnonzero(worth > best + 1e-9)
        best[better], end[better] = worth[better], np.minimum(better + length, len(at))
        score[better] = 2 * common[better] / (distinct[better] + size)
        length += max(1, int((best - worth).min() / (2 - dice) - 1e-6) + 1)
    found = np.flatnonzero(end)
    return found, end[found], best[found], score[found]


def licence_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, dice: float = 0.8) -> DataFrame:
    """Licences that texts hold or name: doc_id, line (from 0) of the first word, licence and dice.

    Each template (``templates()`` unless ``notices`` are given) is compared with
    windows of every length that can reach ``dice`` at every word of a text, across lines.  Case,
    spacing and punctuation don't count.  Windows are compared only where enough
    of the template's bigrams lie close together for the coefficient.  Of
    overlapping windows the one with the most in common beyond what ``dice``
    asks for is given, of equal ones the first by name.  NULL and empty texts
    give nothing; rows that repeat a doc_id each give theirs.
    """
    notices = templates() if notices is None else notices
    runs = [_bigrams(pa.array([text]))[0] for _, text in notices]
    sets = [np.unique(r) for r in runs]
    grams = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    order = np.argsort(grams, kind="stable")
    grams, of = grams[order], np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    sizes = np.array(list(map(len, sets)), np.int64)
    least = np.maximum(1, np.ceil(sizes * dice / (2 - dice) - 1e-9).astype(np.int64))  # bigrams in common that sizes ask for
    most = np.array([int(len(r) * (2 - dice) / dice + 1e-9) for r in runs], np.int64)
    names = np.unique([name for name, _ in notices], return_inverse=True)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                found, text, line, end = _bigrams(rows.column("text"))
                first, last = np.searchsorted(grams, found), np.searchsorted(grams, found, "right")
                last = np.where(text >= 0, last, first)
                at = np.repeat(np.arange(len(found)), last - first)
                notice = of[np.arange(len(at)) + np.repeat(last - np.cumsum(last - first), last - first)]
                order = np.argsort(notice, kind="stable")
                at, notice = at[order], notice[order]
                # Where a window can start: at a shared bigram that enough others follow.
                other = np.arange(len(at)) + least[notice] - 1
                fits = other < len(at)
                other = np.where(fits, other, 0)
                fits &= (notice[other] == notice) & (text[at[other]] == text[at]) & (at[other] - at < most[notice])
                start, whose = at[fits], notice[fits]
                stop = np.minimum(start + most[whose], end[start])
                new = np.flatnonzero(np.concatenate([[True], (whose[1:] != whose[:-1]) | (start[1:] >= stop[:-1])])[:len(start)])
                close = []
                for k, lo, hi in zip(whose[new].tolist(), start[new].tolist(), stop[np.append(new[1:], len(start)) - 1].tolist() if len(new) else [], strict=True):
                    part = found[lo:hi]
                    a, b, worth, score = _best_windows(part, np.isin(part, sets[k]), int(least[k]), int(most[k]), int(sizes[k]), dice)
                    close.append(np.stack([a + lo, b + lo, np.full(len(a), k), worth, score]))
                a, b, k, beyond, score = np.concatenate(close, axis=1) if close else np.zeros((5, 0))
                a, b, k = (x.astype(np.int64) for x in (a, b, k))
                taken, kept = bytearray(len(found)), []
                for i in np.lexsort((b, a, names[k], -beyond.round(9))).tolist():
                    if taken.find(1, a[i], b[i]) < 0:
                        taken[a[i]:b[i]] = b"\1" * int(b[i] - a[i])
                        kept.append(i)
                kept = np.array(sorted(kept, key=a.__getitem__), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(text[a[kept]])), pa.array(line[a[kept]], pa.int64()),
                     pa.array([notices[n][0] for n in k[kept].tolist()], pa.string()), pa.array(score[kept], pa.float64())], ["doc_id", "line", "licence", "dice"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, line long, licence string, dice double")
