"""Benchmark items in documents, within an edit distance over words.

Windows of an item's length are embedded by random walks that turn edits into
few differing places (Chakraborty, Goldenberg and Koucky, 2016): each step
writes the current word and moves on or not, by a random bit of that word.  A
window whose walk agrees with the item's in all places of one random sample is
a candidate; several walks and samples reach the target recall.  The exact edit
distance decides.  Windows are taken where a run of words occurs in an item too,
since an item with few edits keeps some of its runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.words import flat_texts, hash_runs, hash_words, mix, text_slices

RUN = 3
WALKS, SAMPLES, PLACES = 4, 12, 2
ITEMS_AT_ONCE = 20_000
WINDOWS_AT_ONCE = 8_192


def walk(words: np.ndarray, seed: int) -> np.ndarray:
    """Embed rows of word hashes (windows by words): 2 steps a word, zeros after the end."""
    rows, width = words.shape
    padded = np.concatenate([words, np.zeros((rows, 1), np.uint64)], 1).ravel()
    at = np.arange(rows) * (width + 1)
    end = at + width
    out = np.empty((2 * width, rows), np.uint64)
    for step in range(2 * width):
        out[step] = padded[at]
        at += (mix(out[step] ^ np.uint64(seed * 1_000_003 + step)) & np.uint64(1)).astype(np.int64)
        np.minimum(at, end, out=at)
    return out


class ItemSamples:
    """Which places of each walk are compared for each item, and what the item has there."""

    def __init__(self, items: list[np.ndarray]):
        self.sizes = np.array(list(map(len, items)), np.int64)
        self.places = np.zeros((WALKS, len(items), SAMPLES, PLACES), np.int64)
        self.values = np.zeros(self.places.shape, np.uint64)
        for size in np.unique(self.sizes[self.sizes > 0]):
            own = np.flatnonzero(self.sizes == size)
            words = np.stack([items[k] for k in own])
            for seed in range(WALKS):
                places = np.random.default_rng(seed).integers(0, 2 * size, (SAMPLES, PLACES))
                self.places[seed, own] = places
                self.values[seed, own] = walk(words, seed)[places].transpose(2, 0, 1)

    def agree(self, item: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Windows that share all places of some sample with their item, on some walk.

        A window has its item's length and zeros after that.
        """
        found = np.zeros(len(windows), bool)
        for seed in range(WALKS):
            left = np.flatnonzero(~found)
            if len(left):
                places, of = self.places[seed, item[left]], np.arange(len(left))[:, None, None]
                found[left] = (walk(windows[left], seed)[places, of] == self.values[seed, item[left]]).all(2).any(1)
        return found


def edits_within(item: np.ndarray, text: np.ndarray) -> int:
    """The least number of word edits that turn the item into some part of the text."""
    row = np.zeros(len(text) + 1, np.int64)
    place = np.arange(len(row))
    for k, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.concatenate([[k], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(new - place) + place  # words of the text left over
    return int(row.min())


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, first_word and edits, one row per pair.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  An item of
    n words is found where (1 - similarity) * n word edits or fewer turn it into
    a part of the document.  Of several places the one with the fewest edits is
    given, then the first.  Case and white space don't count.

    The items are the query set: they are sent to all documents in blocks of
    ``ITEMS_AT_ONCE``.  NULL and empty texts and items are never found; rows that
    repeat a doc_id or item_id give one row for each pair.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")

    def search(block: pa.Table):
        words, _, first = hash_words(*flat_texts(block.column("text").combine_chunks()))
        sets = [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        samples = ItemSamples(sets)
        numbers = block.column("item_id").to_pylist()
        tables = []  # runs of each width with item and place, sorted by hash; shorter items have shorter runs
        for width in range(1, RUN + 1):
            own = [(h, k, p) for k, s in enumerate(sets) if min(len(s), RUN) == width for p, h in enumerate(hash_runs(s, width).tolist())]
            if own:
                own.sort()
                tables.append((width, np.array([x[0] for x in own], np.uint64), np.array([x[1:] for x in own])))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in text_slices(batch, "text"):
                    words, _, first = hash_words(*flat_texts(rows.column("text")))
                    starts = []
                    for width, runs, where in tables:
                        found = hash_runs(words, width)
                        lo, hi = np.searchsorted(runs, found), np.searchsorted(runs, found, "right")
                        at = np.repeat(np.arange(len(found)), hi - lo)
                        hit = where[np.arange(len(at)) + np.repeat(lo - np.cumsum(hi - lo) + hi - lo, hi - lo)]
                        text = np.searchsorted(first, at, "right") - 1
                        starts.append(np.stack([hit[:, 0], text, np.maximum(at - hit[:, 1], first[text])], 1))
                    starts = np.unique(np.concatenate(starts), axis=0) if starts else np.zeros((0, 3), np.int64)
                    best: dict[tuple[int, int], tuple[int, int]] = {}
                    starts = starts[np.argsort(samples.sizes[starts[:, 0]], kind="stable")]
                    for own in np.split(starts, range(WINDOWS_AT_ONCE, len(starts), WINDOWS_AT_ONCE)) if len(starts) else []:
                        size = samples.sizes[own[:, 0]]
                        step = np.arange(size.max())
                        places = own[:, 2:] + step
                        inside = (places < first[own[:, 1] + 1][:, None]) & (step < size[:, None])
                        windows = np.where(inside, words[np.minimum(places, len(words) - 1)], np.uint64(0))
                        for k, text, start in own[samples.agree(own[:, 0], windows)].tolist():
                            item = sets[k]
                            most = int((1 - similarity) * len(item) + 1e-9)
                            lo, hi = max(first[text], start - most), min(first[text + 1], start + len(item) + most)
                            edits = edits_within(item, words[lo:hi])
                            if edits <= most:
                                best[text, k] = min(best.get((text, k), (edits, start)), (edits, start))
                    doc_ids = rows.column("doc_id").to_pylist()
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (
                        [doc_ids[t] for t, _ in best], [numbers[k] for _, k in best], [int(s - first[t]) for (t, _), (_, s) in best.items()], [e for e, _ in best.values()])],
                        ["doc_id", "item_id", "first_word", "edits"])
        return texts.mapInArrow(run, "doc_id long, item_id long, first_word long, edits long")

    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for k in range(blocks):
        block = search(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow())
        found = block if found is None else found.union(block)
    best = F.min(F.struct("edits", "first_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.first_word", "best.edits")
