"""Jaccard self-join over word n-gram sets by partitioning the universe of n-grams.

Two sets with similarity t or more differ in at most a (1 - t) / t elements, a
being the smaller set's size.  Sets are compared within size bands, and a band
gives that limit H for all its pairs.  N-grams are hashed into parts; with more
than H / 2 parts, at least one part differs in one element or none.  Such a
part is found by equal keys in one of two ways:

- segment subsets: the part is split into segments, and each key leaves out one;
- one-deletion neighbourhood: the part whole, and with each element left out.

``allocate`` picks the cheaper way for each band from the number of keys and
how many elements a key holds.  Keys of one element or none say little, so a
set gives them only if more of its parts have such keys than the band has parts
to spare: two alike sets then either both give them or meet in another part.

Sets that meet in a key are compared with the least document that has it: a
parity bitmap drops pairs that differ too much, exact comparison decides the
rest.  Where a key's documents don't all end up in one component, the pairs
across components are compared too, so no link that joins components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.links import components
from starsmith.llm.packed import deal, gather, groups
from starsmith.llm.words import mix, shingle_sets, text_slices
from starsmith.session import scratch_path

BAND_RATIO = 1.3
SUBSET_SEGMENTS = (2, 3, 4)
SPARE_PARTS = 0.15
KEYS_PER_BUCKET = 500_000
KEYS_HELD = 500_000
MARKS = 1 << 25
BLOCK_ROWS = 2_000  # documents of one group that a task compares with as many others


@dataclass(frozen=True)
class Band:
    """Keys for pairs whose smaller set has ``low`` to ``high`` elements."""

    low: int
    high: int
    largest: int  # of the sets that can be the larger one
    parts: int
    spare: int
    segments: int  # 0: one-deletion neighbourhood


def allocate(low: int, high: int, percent: int) -> Band:
    """The cheapest keys for a size band.

    A key's cost is 1 for sending it, and more the fewer elements it holds, as
    unlike sets then share it more often.
    """
    differ = high * (100 - percent) // percent
    least = differ // 2 + 1
    spare = int(least * SPARE_PARTS)
    parts = least + spare
    held = low / parts

    def cost(segments: int) -> float:
        keys, size = (segments, held * (1 - 1 / segments)) if segments else (held + 1, held - 1)
        return keys * (1 + 50 * math.exp(-size))

    # A segment can hold a small set's only part whole, and leaving it out would give all such sets one key.
    segments = min((*SUBSET_SEGMENTS, 0), key=cost) if parts > 1 else 0
    return Band(low, high, high * 100 // percent, parts, spare, segments)


def bands(largest: int, percent: int) -> list[Band]:
    """Bands for all sizes up to ``largest`` that allow a difference; smaller sets link only if equal, which digests tell."""
    out, low = [], -(-percent // (100 - percent)) if percent < 100 else largest + 1
    while low <= largest:
        high = max(low, int(low * BAND_RATIO))
        out.append(allocate(low, high, percent))
        low = high + 1
    return out


def band_keys(band: Band, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all ``sets`` in one band, and for each key the index of its set."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    items = mix(np.concatenate(sets) ^ np.uint64(band.low * 0x9E3779B97F4A7C15 % (1 << 64)))
    of = np.repeat(np.arange(n), sizes)
    part = of * band.parts + ((items >> np.uint64(32)) * np.uint64(band.parts) >> np.uint64(32)).astype(np.int64)
    width = max(band.segments, 1)
    cell = part * width + ((items & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
    items = mix(items)
    cells = n * band.parts * width
    # Sums of 32-bit halves are exact in doubles for up to 2**21 elements a cell.
    total = (np.bincount(cell, (items & np.uint64(0xFFFFFFFF)).astype(float), cells).astype(np.uint64)
             + (np.bincount(cell, (items >> np.uint64(32)).astype(float), cells).astype(np.uint64) << np.uint64(32)))
    count = np.bincount(cell, minlength=cells)
    total, count = total.reshape(-1, width), count.reshape(-1, width)
    if band.segments:
        keys = (total.sum(1, keepdims=True) - total).ravel()
        held = (count.sum(1, keepdims=True) - count).ravel()
        at = np.repeat(np.arange(n * band.parts), width)
    else:
        keys = np.concatenate([total[:, 0], total[part, 0] - items])
        held = np.concatenate([count[:, 0], count[part, 0] - 1])
        at = np.concatenate([np.arange(n * band.parts), part])
    few = held <= 1
    poor = np.zeros(n * band.parts, bool)
    poor[at[few]] = True
    needs = poor.reshape(n, -1).sum(1) > band.spare
    keep = ~few | needs[at // band.parts]
    keys, at = keys[keep], at[keep]
    return mix(keys + mix(at % band.parts + band.low * 0x10001)), at // band.parts


def _digest(found: np.ndarray) -> tuple[int, int, int]:
    """A set's size and two 64-bit sums over it; equal for equal sets only, but for chance."""
    return len(found), int(found.sum(dtype=np.uint64).view(np.int64)), int(mix(found).sum(dtype=np.uint64).view(np.int64))


def _profiles(width: int):
    """Per document: set size, a 128-bit digest of the set, and its parity bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                out = []
                for found in shingle_sets(rows.column("text"), width):
                    bits = max(64, 1 << (len(found) - 1).bit_length() if len(found) else 0)
                    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                    out.append((*_digest(found), np.packbits(odd.astype(np.uint8)).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                    ["doc_id", "n_shingles", "digest", "digest2", "parity"])
    return run


def _keys(width: int, plan: list[Band], buckets: int):
    """Packed keys and documents per bucket; a set seen before in the task gives none again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int, int]] = set()
        held: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            keys, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            return deal(keys, buckets, {"keys": (keys >> np.uint64(32)).astype(np.uint32), "ids": ids})

        for batch in batches:
            for rows in text_slices(batch, "text"):
                by_band: dict[int, list[tuple[int, np.ndarray]]] = {}
                for doc_id, found in zip(rows.column("doc_id").to_pylist(), shingle_sets(rows.column("text"), width), strict=True):
                    if len(found) and (digest := _digest(found)) not in seen:
                        seen.add(digest)
                        for k, band in enumerate(plan):
                            if band.low <= len(found) <= band.largest:
                                by_band.setdefault(k, []).append((doc_id, found))
                for k, members in by_band.items():
                    keys, of = band_keys(plan[k], [s for _, s in members])
                    held.append((keys, np.array([i for i, _ in members], np.int64)[of]))
                    waiting += len(keys)
                if waiting > KEYS_HELD:
                    yield flush()
                    waiting = 0
        if held:
            yield flush()
    return run


def _meet(rows: pa.Table) -> pa.Table:
    """Members (a) of each group of documents that share a key, with the group's least document (b).

    Groups with the same documents are given once.
    """
    keys, ids = gather(rows, "keys", np.uint32), gather(rows, "ids", np.int64)
    order = np.sort(keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64))
    keys, ids = order >> np.uint64(32), ids[(order & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    first, size = groups(keys)
    group = np.add.reduceat(mix(ids), first)
    once = np.zeros(len(first), bool)
    once[np.unique(group, return_index=True)[1]] = True
    low = np.repeat(np.minimum.reduceat(ids, first), size)
    keep = np.repeat(once & (size > 1), size) & (low < ids)
    return pa.table({"shared": np.repeat(group, size)[keep].view(np.int64), "a": ids[keep], "b": low[keep], "members": np.repeat(size, size)[keep]})


def _may_link(percent: int):
    """Pairs whose parity bitmaps don't rule the similarity out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(c).to_numpy() for c in ("a_size", "b_size")]
            most = (sizes[0] + sizes[1]) * (100 - percent) // (100 + percent)
            close = []
            for x, y, limit in zip(batch.column("a_parity"), batch.column("b_parity"), most, strict=True):
                x, y = sorted((np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y)), key=len)
                folded = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0) if len(y) > len(x) else y
                close.append(int.from_bytes((x ^ folded).tobytes(), "little").bit_count() <= limit)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(close, pa.bool_()))
    return run


def _unlinked(percent: int):
    """Pairs of a shared key whose documents lie in different classes and may yet be alike."""
    def run(rows: pa.Table) -> pa.Table:
        shared, ids, classes, sizes, blocks, other = (rows.column(c).to_numpy() for c in ("shared", "id", "class", "size", "block", "other"))
        parity = [np.frombuffer(x, np.uint8) for x in rows.column("parity").to_pylist()]
        order = np.lexsort((sizes, shared))
        found = []
        edges = np.flatnonzero(np.diff(shared[order], prepend=np.nan, append=np.nan))
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            group = order[lo:hi]
            one_block = blocks[group[0]] == other[group[0]]
            bits = min(len(parity[i]) for i in group)
            folded = np.stack([np.bitwise_xor.reduce(parity[i].reshape(-1, bits), axis=0) for i in group])
            for k, i in enumerate(group):  # with those of up to the largest size that can be alike
                end = k + 1 + np.searchsorted(sizes[group[k + 1:]], sizes[i] * 100 // percent, "right")
                others = group[k + 1:end]
                differ = np.bitwise_count(folded[k + 1:end] ^ folded[k]).sum(1, dtype=np.int64)
                others = others[(differ * (100 + percent) <= (sizes[others] + sizes[i]) * (100 - percent)) & (classes[others] != classes[i])
                                & (one_block | (blocks[others] != blocks[i]))]
                found += [(max(ids[i], ids[j]), min(ids[i], ids[j])) for j in others]
        a, b = zip(*set(found), strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _alike(percent: int):
    """Pairs whose sets reach the similarity exactly."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("a_set"), batch.column("b_set"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _marks(ids: DataFrame) -> np.ndarray:
    """``MARKS`` flags as bits, set for the last bits of the given ids: 4 MB that rule out most other ids."""
    low = F.col("id").bitwiseAND(MARKS - 1)
    words = (ids.select(F.shiftright(low, 6).alias("word"), F.expr("shiftleft(1L, cast(id & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    flags = np.zeros(MARKS // 64, np.int64)
    flags[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return flags.view(np.uint8)


def _sets(width: int, marks: np.ndarray):
    """The n-gram sets of the documents whose ids are marked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = batch.column("doc_id").to_numpy() & (MARKS - 1)
            batch = batch.filter(pa.array((marks[low >> 3] >> (low & 7) & 1).astype(bool)))
            for rows in text_slices(batch, "text"):
                found = pa.array([s.tobytes() for s in shingle_sets(rows.column("text"), width)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), found], ["id", "set"])
    return run


def _with(pairs: DataFrame, facts: DataFrame, names: list[str]) -> DataFrame:
    """``facts`` (id, ...) joined to both ends of each pair, prefixed a_ and b_."""
    for end in ("a", "b"):
        side = facts.select(F.col("id").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in names))
        pairs = pairs.join(side, end)
    return pairs


def similar_text_classes(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Each document's n-gram count and class of texts linked by Jaccard similarity.

    ``docs`` needs doc_id (BIGINT) and text.  Two documents link when their sets
    of distinct ``width``-word runs have 100 * intersection >= percent * union.
    Returns doc_id, n_shingles and component_id, the least doc_id reachable by
    links, for every row.

    NULL and empty texts have no n-grams and link with nothing; a text of fewer
    than ``width`` words is one n-gram.  Rows with a NULL doc_id are left out.
    Rows that repeat a doc_id each keep a row, and a link of one counts for all.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    profile = texts.mapInArrow(_profiles(width), "doc_id long, n_shingles long, digest long, digest2 long, parity binary").checkpoint()
    total, largest = profile.agg(F.sum("n_shingles"), F.max("n_shingles")).first()
    plan = bands(largest or 0, percent)
    buckets = max(64, (total or 0) // KEYS_PER_BUCKET)

    shared_at = scratch_path(docs.sparkSession, "shared-keys")
    (texts.mapInArrow(_keys(width, plan, buckets), "bucket int, keys binary, ids binary")
     .groupBy("bucket").applyInArrow(_meet, "shared long, a long, b long, members long").write.parquet(shared_at))
    shared = docs.sparkSession.read.parquet(shared_at)
    facts = profile.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "parity")
    met = shared.select("a", "b").distinct()
    close = (_with(met, facts, ["size", "parity"])
             .where(f"100 * least(a_size, b_size) >= {percent} * greatest(a_size, b_size)")
             .mapInArrow(_may_link(percent), "a long, b long").checkpoint())

    def verified(pairs: DataFrame) -> DataFrame:
        needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        sets = texts.mapInArrow(_sets(width, _marks(needed)), "id long, set binary").join(needed, "id", "left_semi")
        return _with(pairs, sets.checkpoint(), ["set"]).mapInArrow(_alike(percent), "a long, b long")

    first = profile.where("n_shingles > 0").groupBy("n_shingles", "digest", "digest2").agg(F.min("doc_id").alias("b"))
    copies = profile.join(first, ["n_shingles", "digest", "digest2"]).select(F.col("doc_id").alias("a"), "b").where("a > b")
    classes = components(copies.union(verified(close))).checkpoint()

    # A key's least document may be unlike two others that are alike.
    def classed(rows: DataFrame, end: str) -> DataFrame:
        side = classes.select(F.col("id").alias(end), F.col("component").alias(f"{end}_class"))
        return rows.join(side, end, "left").withColumn(f"{end}_class", F.coalesce(f"{end}_class", end))

    apart = classed(classed(met, "a"), "b").where("a_class <> b_class").select("a", "b")
    shared = shared.where("members > 2")  # else both are compared already
    split = shared.join(apart, ["a", "b"], "left_semi").select("shared").distinct()
    members = shared.join(split, "shared", "left_semi")
    members = members.select("shared", "b", F.col("a").alias("id")).union(members.select("shared", "b", "b")).distinct()
    # Alike documents share many keys.  All keys with the same least document go to one task, which gives a pair once.
    # If they have very many documents, these are cut into blocks, and each pair of blocks is a task's.
    least = met.groupBy("b").agg(F.ceil((F.count("*") + 1) / BLOCK_ROWS).alias("blocks"))
    members = (members.join(least, "b").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumn("bucket", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("b"), F.lit(buckets)))
                           .otherwise(F.xxhash64("b", F.least("block", "other"), F.greatest("block", "other")))))
    members = (classed(members, "id").withColumnRenamed("id_class", "class").join(facts, "id")
               .select("bucket", "shared", "id", "class", "size", "parity", "block", "other"))
    missed = members.groupBy("bucket").applyInArrow(_unlinked(percent), "a long, b long").distinct().join(close, ["a", "b"], "left_anti").checkpoint()
    found = classes.select(F.col("id").alias("doc_id"), F.col("component").alias("component_id"))
    found = profile.select("doc_id", "n_shingles").join(found, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    if missed.isEmpty():
        return found
    joined = components(classed(classed(verified(missed), "a"), "b").select(F.col("a_class").alias("a"), F.col("b_class").alias("b")))
    return (found.join(joined.withColumnRenamed("id", "component_id"), "component_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "component_id").alias("component_id")))
