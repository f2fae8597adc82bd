"""Text quality scores from an additive model over cheap whole-text measures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.additive import AdditiveModel, fit_additive
from starsmith.llm.words import flat_texts, hash_runs, hash_words, text_slices

SAMPLE_ROWS = 20_000
_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:", "symbol": b"!#$%&*+/<=>?@\\^_`{|}~",
          "bracket": b"()[]\"'-", "line": b"\n", "space": b" \t\r"}
MEASURES = ("bytes", "words", "word_length", "distinct_words", "distinct_runs", "top_word", "repeats", *_KINDS)


def text_measures(column: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text; an empty text has zeros."""
    data, bounds = flat_texts(column)
    words, _, first = hash_words(data, bounds)
    runs = hash_runs(words, 3)
    size, count = np.diff(bounds), np.diff(first)
    out = np.zeros((len(size), len(MEASURES)))
    out[:, 0], out[:, 1] = np.log1p(size), np.log1p(count)
    out[:, 2] = size / np.maximum(count, 1)
    for k, (lo, hi) in enumerate(zip(first[:-1], first[1:], strict=True)):
        if n := hi - lo:
            own = np.sort(words[lo:hi])
            edge = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
            out[k, 3] = (len(edge) - 1) / n
            out[k, 5] = np.diff(edge).max() / n
            out[k, 6] = np.count_nonzero(words[lo + 1:hi] == words[lo:hi - 1]) / n
            if n >= 3:
                own = np.sort(runs[lo:hi - 2])
                out[k, 4] = (1 + np.count_nonzero(own[1:] != own[:-1])) / (n - 2)
    for j, letters in enumerate(_KINDS.values(), 7):
        has = np.zeros(256, bool)
        has[list(letters)] = True
        sums = np.concatenate([[0], np.cumsum(has[data], dtype=np.int64)])
        out[:, j] = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(size, 1)
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, "text"):
            found = text_measures(rows.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([x.tobytes() for x in found], pa.binary())], ["doc_id", "measures"])


def _matrix(column: pa.Array) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.float32).reshape(-1, len(MEASURES)).astype(float)


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, measures) of every row of ``docs``, read once and kept in the checkpoint folder."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_measure, "doc_id long, measures binary").checkpoint()


def fit_quality(measures: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on the rows of ``labels`` (doc_id, label); of more than ``sample_rows``, on those with the least hashes."""
    known = labels.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = measures.join(known, "doc_id").select("measures", "label").toArrow()
    return fit_additive(_matrix(rows.column("measures")), rows.column("label").to_numpy().astype(float))


def score_quality(measures: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) of every measured row; score is the probability of good quality."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_matrix(batch.column("measures"))))], ["doc_id", "score"])
    return measures.mapInArrow(run, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each document's probability of good quality, learned from ``labels`` (doc_id, label).

    ``docs`` needs doc_id and text.  Every row is scored by its whole text; a
    NULL text counts as empty, and repeated rows are each scored.  Without
    labels every score is 0.5.
    """
    measures = measured(docs)
    return score_quality(measures, fit_quality(measures, labels, sample_rows))
