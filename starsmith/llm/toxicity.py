"""Toxicity scores: lexicon terms found despite misspelling, weighed by their context."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.additive import AdditiveModel, fit_additive
from starsmith.llm.lexicon import FUZZY_TO, Lexicon
from starsmith.llm.words import text_slices

SAMPLE_ROWS = 6_000  # of each label
WINDOW = 10  # words to each side of a term that show whether it is quoted
PIECE = 1 << 20
REMEMBERED = 300_000
_QUOTES = "\"“”„«»"
_EDGES = ".,;:!?()[]{}<>'*#%&$-_~|/\\" + _QUOTES
MEASURES = ("plain", "misspelt", "quoted", "densest")


def _pieces(text: str) -> Iterator[list[str]]:
    """The lower-cased words of a text in pieces, so that very long texts stay small in memory."""
    lo = 0
    while lo < len(text):
        hi = lo + PIECE
        if hi < len(text):
            space = re.compile(r"\s").search(text, hi)
            hi = space.end() if space else len(text)
        yield text[lo:hi].lower().split()
        lo = hi


class _Matches(dict):
    """What each distinct word matches: 0 nothing, 1 a term, 2 a misspelt term."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self._lexicon = lexicon

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        found = self._lexicon.match(word.strip(_EDGES))
        self[word] = kind = 0 if found is None else 1 + found[0]
        return kind


def _quoted(words: list[str], at: int) -> bool:
    """Whether a quotation that opens before the word and closes after it spans it, within the window."""
    before = sum(c in _QUOTES for w in words[max(0, at - WINDOW):at] for c in w) + (words[at][0] in _QUOTES)
    after = sum(c in _QUOTES for w in words[at + 1:at + 1 + WINDOW] for c in w) + (words[at][-1] in _QUOTES)
    return before % 2 == 1 and after > 0


def context_measures(text: str | None, matches: _Matches) -> list[float]:
    """``MEASURES`` of one text: terms by kind, and the most unquoted terms in one window."""
    count, densest = [0, 0, 0], 0
    for words in _pieces(text or ""):
        kinds = list(map(matches.__getitem__, words))
        recent: list[int] = []
        for at in np.flatnonzero(kinds).tolist():
            if _quoted(words, at):
                count[2] += 1
                continue
            count[kinds[at] - 1] += 1
            recent = [x for x in recent if x > at - 2 * WINDOW] + [at]
            densest = max(densest, len(recent))
    return [*count, densest]


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: AdditiveModel


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold a word or a word's beginning (marked ``*``), per task."""
    seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            words = {w.strip(_EDGES) for piece in _pieces(text or "") for w in piece}
            words.discard("")
            for term in words | {w[:n] + "*" for w in words if len(w) < FUZZY_TO for n in range(4, min(len(w), 9))}:
                seen[term][label] += 1
    terms = list(seen)
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([seen[t][k] for t in terms], pa.int64()) for k in (0, 1))], ["term", "clean", "toxic"])


def learn_terms(sample: DataFrame, support: int = 3, ratio: float = 30.0) -> list[str]:
    """Words and stems that mark toxic documents of ``sample`` (text, label).

    A term occurs in ``support`` toxic documents or more, and its share of them
    is ``ratio`` times its share of clean ones at least.  A longer stem takes the
    place of a shorter one that it covers, and words under a stem are left out.
    """
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = max(1, totals.get(0, 0)), max(1, totals.get(1, 0))
    found = (sample.mapInArrow(_word_counts, "term string, clean long, toxic long").groupBy("term")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= support) & (F.col("toxic") / toxic >= ratio * (F.col("clean") + 0.5) / clean)).collect())
    count = Counter({r["term"]: r["toxic"] for r in found})
    kept: list[str] = []
    for term in sorted(count, key=lambda t: (len(t.rstrip("*")), t.endswith("*"))):
        stem = term.rstrip("*")
        if any(stem.startswith(k[:-1]) for k in kept if k.endswith("*")):
            continue
        if term.endswith("*"):
            longer = [t for t in count if t.startswith(stem) and t != term and count[t] >= 0.95 * count[term]]
            if longer:  # it says the same and is less likely by chance
                continue
        kept.append(term)
    return kept


def _measured(rows: DataFrame, terms: list[str], score: AdditiveModel | None = None) -> DataFrame:
    """(doc_id, label) with the measures, or with a score in place of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = _Matches(Lexicon(terms))
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            found = np.array([context_measures(t, matches) for t in batch.column("text").to_pylist()], float)
            columns = {"doc_id": batch.column("doc_id")}
            columns |= {"score": pa.array(score.score(found))} if score else {"label": batch.column("label")} | {m: pa.array(found[:, j]) for j, m in enumerate(MEASURES)}
            yield pa.RecordBatch.from_pydict(columns)
    return rows.mapInArrow(run, "doc_id long, score double" if score else "doc_id long, label int, " + ", ".join(f"{m} double" for m in MEASURES))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, label); of more than ``sample_rows`` a label, from those with the least hashes.

    The model's base follows the labels' shares among all rows of ``labels``, not in the sample.
    """
    parts = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for k in (0, 1)]
    known = parts[0].union(parts[1]).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("label").cast("int").alias("label"))
    sample = docs.join(known, "doc_id").select("doc_id", "text", "label").checkpoint()
    terms = learn_terms(sample)
    rows = _measured(sample, terms).toPandas()
    weights = fit_additive(rows[[*MEASURES]].to_numpy(), rows["label"].to_numpy(float), rounds=60)
    clean, toxic = labels.agg(*(F.count_if(F.col("label") == k) for k in (0, 1))).first()
    if clean and toxic:
        weights.base += float(np.log(toxic / min(toxic, sample_rows)) - np.log(clean / min(clean, sample_rows)))
    return ToxicityModel(terms, weights)


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) of every row of ``docs``: the probability that its whole text is toxic.

    ``docs`` needs doc_id and text, ``labels`` has doc_id and a 0/1 label.  A
    NULL text counts as empty, repeated rows are each scored, and without labels
    every score is 0.5.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    model = fit_toxicity(texts, labels, sample_rows)
    return _measured(texts, model.terms, model.weights)
