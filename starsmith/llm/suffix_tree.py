"""Word-level language model: a probabilistic suffix tree, learned and applied by Spark jobs.

A context is the last word or the last two.  Every context that occurs
``LEAST_COUNT`` times is a candidate; it becomes a state if its next-word
distribution diverges from its parent's so much that it would predict its own
occurrences better with each one left out in turn.

A token's state is the longest one that its preceding words end in.  The state's
next-word counts are smoothed towards the counts of all tokens, with the more
weight the more often the state is followed by new words.

All occurrences that follow one word are dealt to one bucket.  That word and the
pairs that end in it are a branch of the tree, so each bucket grows its own
branches and scores its own tokens, and no table of states is sent around.  The
counts of the most frequent words, ``BOOK`` at most, go to every task; those of all
other words are joined to the buckets that need them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.llm.packed import bucket_of, deal, deal_to, gather, groups
from starsmith.llm.words import flat_texts, hash_words, mix, text_slices

BOOK = 65_535
LEAST_COUNT = 4
TOKENS_PER_BUCKET = 500_000
SUMS_HELD = 600_000
SUMS = {"doc_id": np.int64, "n_tokens": np.int64, "n_known": np.int64, "base_score": np.float64, "score": np.float64}
END, START, NONE = np.uint64(0x1D), np.uint64(0x57A7), np.uint64(0)


def _append(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hash of each context with one more word."""
    return mix(contexts * np.uint64(0x9E3779B97F4A7C15) + words)


def _tokens(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' tokens (words, then one end each), each token's text, the word before it and the one before that.

    The first word of a text follows START, and nothing comes before START.
    """
    data, bounds = flat_texts(rows.column("text"))
    words, _, first = hash_words(data, bounds)
    tokens = np.insert(words, first[1:], END)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first) + 1)
    starts = first[:-1] + np.arange(len(first) - 1)
    before = np.roll(tokens, 1)
    before[starts] = START
    older = np.roll(before, 1)
    older[starts] = NONE
    return tokens, text, before, older


def _summed(*keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct combinations of keys in order, and their counts."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    first = np.flatnonzero(new)
    return *(k[first] for k in keys), np.add.reduceat(counts[order], first) if len(first) else counts


@dataclass
class WordBook:
    """Training tokens, distinct words, and the most frequent words (sorted) with their counts."""

    total: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Each word's place in the book from 1, or 0."""
        if not len(self.words):
            return np.zeros(len(words), np.uint16)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at + 1, 0).astype(np.uint16)


def _word_counts(texts: DataFrame, buckets: int, book: WordBook | None = None) -> DataFrame:
    """Training tokens of each word, summed within each task and dealt by word.

    With a ``book``, only for words that it lacks, with the buckets (``home``) whose tokens they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merge() -> None:
            word, home, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            held[:] = [_summed(word, home, counts=counts)]

        def out() -> pa.RecordBatch:
            merge()
            word, home, counts = held.pop()
            return deal(word, buckets, {"word": word, "home": home, "count": counts})

        for batch in batches:
            for rows in text_slices(batch, "text"):
                tokens, text, before, _ = _tokens(rows)
                learned = rows.column("train").to_numpy(zero_copy_only=False)[text].astype(np.int64)
                home = np.zeros(len(tokens), np.int32)
                if book is not None:
                    rare = book.codes(tokens) == 0
                    tokens, learned, home = tokens[rare], learned[rare], bucket_of(before[rare], buckets)
                held.append(_summed(tokens, home, counts=learned))
                if sum(len(x[0]) for x in held) > 800_000:
                    merge()
                    if len(held[0][0]) > 400_000:
                        yield out()
        if held:
            yield out()
    return texts.mapInArrow(run, "bucket int, word binary, home binary, count binary").groupBy("bucket")


def _received(rows: pa.Table) -> tuple[np.ndarray, ...]:
    return _summed(gather(rows, "word", np.uint64), gather(rows, "home", np.int32), counts=gather(rows, "count", np.int64))


def _words(buckets: int):
    """A bucket's share of the most frequent words, and a row with its tokens and distinct words."""
    def run(rows: pa.Table) -> pa.Table:
        words, _, counts = _received(rows)
        top = np.argsort(-counts, kind="stable")[:2 * BOOK // buckets + 1]
        return pa.table({"word": pa.array([None, *words[top].view(np.int64).tolist()], pa.int64()),
                         "count": pa.array([int(counts.sum()), *counts[top].tolist()], pa.int64()),
                         "distinct": pa.array([len(words), *[0] * len(top)], pa.int64())})
    return run


def _sent_home(rows: pa.Table) -> pa.Table:
    """Each word's count over all buckets, for every bucket that has the word."""
    words, home, counts = _received(rows)
    first, size = groups(words)
    counts = np.repeat(np.add.reduceat(counts, first), size) if len(first) else counts
    return pa.Table.from_batches([deal_to(home, {"word": words, "count": counts})])


def word_book(texts: DataFrame, buckets: int) -> WordBook:
    """Count all words of the texts (text, train) to learn from."""
    found = _word_counts(texts, buckets).applyInArrow(_words(buckets), "word long, count long, distinct long").checkpoint()
    total, distinct = found.where("word is null").agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    rows = found.where("word is not null").orderBy(F.desc("count"), "word").limit(BOOK).toPandas()
    words = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return WordBook(total, distinct, words[order], rows["count"].to_numpy(np.int64)[order])


def _occurrences(book: WordBook, buckets: int):
    """Each text's distinct runs of three words with their number, dealt by the middle word.

    A word is sent as its place in the book; only others are spelled out as hashes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                tokens, text, before, older = _tokens(rows)
                _, first, number = np.unique(_append(_append(older, before), tokens) + mix(text), return_index=True, return_counts=True)
                order = np.argsort(first)
                first, number = first[order], number[order]
                columns = {}
                for name, words in (("next", tokens), ("before", before), ("older", older)):
                    words = words[first]
                    codes = book.codes(words)
                    columns |= {name: codes, f"{name}_rest": (words, codes == 0)}
                yield deal(before[first], buckets, columns | {
                    "number": number.astype(np.int32), "doc_id": rows.column("doc_id").to_numpy()[text[first]],
                    "train": rows.column("train").to_numpy(zero_copy_only=False)[text[first]]})
    return run


@dataclass
class _Level:
    """Contexts of one length: by token its context and (context, next word) pair, by context what training says."""

    context: np.ndarray
    pair: np.ndarray
    first: np.ndarray
    seen: np.ndarray
    size: np.ndarray
    fresh: np.ndarray
    gain: np.ndarray


def _level(contexts: np.ndarray, words: np.ndarray, learned: np.ndarray, base: np.ndarray, often: np.ndarray, before: np.ndarray) -> _Level:
    """Sums per context of its tokens, smoothing weight and gain over the probabilities ``before``.

    The gain is in log likelihood of the context's own tokens, each left out in
    turn.  Words not seen ``often`` count as one new word each time.
    """
    context = np.unique(contexts, return_inverse=True)[1].astype(np.int32)
    pairs = _append(contexts, words)
    del contexts
    _, first, pair = np.unique(pairs, return_index=True, return_inverse=True)
    del pairs
    pair = pair.astype(np.int32)
    seen, of = np.bincount(pair, learned), context[first]
    base, often, before = base[first], often[first], before[first]
    size = np.bincount(of, seen)
    fresh = np.bincount(of, np.where(often, seen > 0, seen))
    own = np.where(often, np.maximum(seen - 1, 0) + fresh[of] * base, fresh[of]) / np.maximum(size[of] - 1 + fresh[of], 1)
    gain = np.bincount(of, seen * np.log(np.where(seen > 0, own / np.where(often, before, 1.0), 1.0)))
    return _Level(context, pair, first, seen, size, fresh, gain)


def _scored(book: WordBook):
    """Per text the sums over its tokens in a bucket; the bucket's branches are grown from its own tokens."""
    known = np.append(NONE, book.words)

    def spelled(rows: pa.Table, name: str) -> np.ndarray:
        codes = gather(rows, name, np.uint16)
        words = known[codes]
        words[codes == 0] = gather(rows, f"{name}_rest", np.uint64)
        return words

    def run(rows: pa.Table, counts: pa.Table) -> pa.Table:
        words, last, older = (spelled(rows, c) for c in ("next", "before", "older"))
        learned = np.where(gather(rows, "train", np.bool_), gather(rows, "number", np.int32), 0)
        count = np.append(0, book.counts)[gather(rows, "next", np.uint16)]
        if counts.num_rows:
            rare, n = gather(counts, "word", np.uint64), gather(counts, "count", np.int64)
            order = np.argsort(rare)
            at = np.flatnonzero(gather(rows, "next", np.uint16) == 0)
            count[at] = n[order][np.searchsorted(rare[order], words[at])]
        base, often = (count + 1) / (book.total + book.distinct + 1), count >= LEAST_COUNT

        # A very frequent word has millions of tokens here, so what isn't needed any more is let go.
        starts, inner, longest = last == START, older != NONE, _append(older, last)
        del older
        one = _level(last, words, learned, base, often, base)
        del last
        state = (one.gain > 0) & (one.size >= LEAST_COUNT)
        state[one.context[starts]] = one.gain[one.context[starts]] > 0
        seen, size, fresh = (x[i] for x, i in ((one.seen, one.pair), (one.size, one.context), (one.fresh, one.context)))
        parent = np.where(state[one.context] & (seen >= LEAST_COUNT), (seen + fresh * base) / np.maximum(size + fresh, 1), base)

        del seen, size, fresh
        two = _level(longest, words, learned, base, often, parent)
        del longest, words, parent, often
        longer = ((two.gain > 0) & (two.size >= LEAST_COUNT))[two.context] & inner
        shorter = state[one.context] & ~longer
        left = np.where(longer, 0, learned)  # tokens in longer states are not their parent's
        share = base.copy()
        for use, level, tokens in ((shorter, one, left), (longer, two, learned)):
            seen, size, fresh = np.bincount(level.pair, tokens)[level.pair[use]], np.bincount(level.context, tokens)[level.context[use]], level.fresh[level.context[use]]
            share[use] = (seen + fresh * base[use]) / (size + fresh)
        number = gather(rows, "number", np.int32)
        sums = _summed_by_text({"doc_id": gather(rows, "doc_id", np.int64), "n_tokens": number, "n_known": number * (count > 0),
                                "base_score": number * np.log10(base), "score": number * np.log10(share)})
        return pa.table({c: [values.tobytes()] for c, values in sums.items()})
    return run


def _summed_by_text(sums: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    ids, of = np.unique(sums["doc_id"], return_inverse=True)
    return {"doc_id": ids, **{c: np.bincount(of, sums[c]).astype(kind) for c, kind in SUMS.items() if c != "doc_id"}}


def _dealt_by_text(buckets: int):
    """The sums of all buckets that a task scored, added up before they are dealt by text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        for batch in batches:
            held.append({c: gather(batch, c, kind) for c, kind in SUMS.items()})
            if sum(len(x["doc_id"]) for x in held) > SUMS_HELD:
                held = [_summed_by_text({c: np.concatenate([x[c] for x in held]) for c in SUMS})]
                if len(held[0]["doc_id"]) > SUMS_HELD * 2 // 3:
                    sums = held.pop()
                    yield deal(mix(sums["doc_id"]), buckets, sums)
        if held:
            sums = _summed_by_text({c: np.concatenate([x[c] for x in held]) for c in SUMS})
            yield deal(mix(sums["doc_id"]), buckets, sums)
    return run


def _totals(rows: pa.Table) -> pa.Table:
    """One row per text from its sums in all tasks."""
    return pa.table(_summed_by_text({c: gather(rows, c, kind) for c, kind in SUMS.items()}))


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of every text, under single-word counts and under the suffix tree.

    ``docs`` needs doc_id and text; rows where ``train`` holds are learned from.
    A text is its words and one end.  Returns doc_id, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (counts with one added) and
    score.  NULL texts are empty: one end.  Rows with a NULL doc_id are left out,
    and the texts of rows that repeat a doc_id are scored as one sum.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(16, size // (6 * TOKENS_PER_BUCKET))
    book = word_book(texts.where("train").select("text", "train"), buckets)
    counts = _word_counts(texts.select("text", "train"), buckets, book).applyInArrow(_sent_home, "bucket int, word binary, count binary")
    words = ", ".join(f"{c} binary, {c}_rest binary" for c in ("next", "before", "older"))
    sums = ", ".join(f"{c} binary" for c in SUMS)
    scored = (texts.mapInArrow(_occurrences(book, buckets), f"bucket int, {words}, number binary, doc_id binary, train binary")
              .groupBy("bucket").cogroup(counts.groupBy("bucket")).applyInArrow(_scored(book), sums)
              .mapInArrow(_dealt_by_text(buckets), f"bucket int, {sums}"))
    return (scored.groupBy("bucket").applyInArrow(_totals, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(book.total).cast("long").alias("train_tokens"), "base_score", "score"))
