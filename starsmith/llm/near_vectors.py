"""Near-duplicate vectors found in the leaves of random-projection trees.

Every level of a tree splits the vectors by their projection on a random
direction, at the median of a sample.  Vectors near a split go to both sides, so
alike vectors are rarely parted, and several trees make a miss unlikelier still.
Vectors that share a leaf are compared exactly.  A pair that shares more leaves
is counted in the first one only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.links import components

TREES = 5
LEAF_ROWS = 500
SAMPLE_ROWS = 20_000
BLOCK = 512


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one as bytes of doubles; NULL for those that have no direction."""
    for batch in batches:
        out = []
        for vector in batch.column("embedding").to_pylist():
            x = np.array([np.nan if v is None else v for v in vector or []], float)
            size = np.abs(x).max(initial=0)
            x = x / size if 0 < size < np.inf else x * np.nan
            out.append((x / np.sqrt(x @ x)).tobytes() if len(x) and np.isfinite(x).all() else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(out, pa.binary())], ["vec_id", "label", "unit"])


class Forest:
    """Random directions per tree and level, and the thresholds that a sample gives their nodes."""

    def __init__(self, sample: np.ndarray, rows: int, cosine: float, seed: int = 7):
        width = sample.shape[1]
        levels = max(0, int(np.ceil(np.log2(max(1, rows) / LEAF_ROWS))))
        directions = np.random.default_rng(seed).normal(size=(TREES, levels, width))
        self.directions = directions / np.linalg.norm(directions, axis=2, keepdims=True)
        #: Half the width of the band around a split that goes to both sides: the usual distance of alike vectors there.
        self.spill = np.sqrt(2 - 2 * cosine) / np.sqrt(width)
        self.thresholds: list[list[tuple[float, dict[int, float]]]] = []
        for tree in self.directions:
            node = np.ones(len(sample), np.int64)
            splits = []
            for direction in tree:
                at = sample @ direction
                middle = float(np.median(at)) if len(at) else 0.0
                own = {int(k): float(np.median(at[node == k])) for k in np.unique(node) if (node == k).sum() >= 16}
                splits.append((middle, own))
                node = node * 2 + (at > np.array([own.get(int(k), middle) for k in node]))
            self.thresholds.append(splits)

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf of every tree that a row falls in."""
        rows, leaves = [], []
        for number, (tree, splits) in enumerate(zip(self.directions, self.thresholds, strict=True)):
            row, node = np.arange(len(x)), np.ones(len(x), np.int64)
            for direction, (middle, own) in zip(tree, splits, strict=True):
                nodes, of = np.unique(node, return_inverse=True)
                off = (x @ direction)[row] - np.array([own.get(int(k), middle) for k in nodes])[of]
                right, left = off > -self.spill, off <= self.spill
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([node[left] * 2, node[right] * 2 + 1])
            rows.append(row)
            leaves.append(node * TREES + number)
        return np.concatenate(rows), np.concatenate(leaves)


def _dealt(forest: Forest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.frombuffer(b"".join(batch.column("unit").to_pylist())).reshape(batch.num_rows, -1)
                row, leaf = forest.leaves(x)
                order = np.lexsort((leaf, row))
                ends = np.searchsorted(row[order], np.arange(batch.num_rows + 1))
                every = pa.array([leaf[order[a:b]].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                whole = pa.RecordBatch.from_arrays([*batch.columns, every], [*batch.schema.names, "leaves"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*whole.columns, pa.array(leaf)], [*whole.schema.names, "leaf"])
    return run


def _compared(cosine: float):
    """Per vector of a leaf: the rows it links with that no earlier leaf counts, and the least vector linked here."""
    def run(rows: pa.Table) -> pa.Table:
        n = len(rows)
        x = np.frombuffer(b"".join(rows.column("unit").to_pylist())).reshape(n, -1)
        leaf = rows.column("leaf")[0].as_py()
        ids, copies = rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy()
        own = [np.frombuffer(v, np.int64) for v in rows.column("leaves").to_pylist()]
        codes, of = np.unique(np.concatenate(own), return_inverse=True)
        earlier = np.zeros((n, len(codes)), np.float32)
        earlier[np.repeat(np.arange(n), list(map(len, own))), of] = 1
        earlier = earlier[:, codes < leaf]
        links, pairs = np.zeros(n, np.int64), []
        for lo in range(0, n, BLOCK):
            a, b = np.nonzero(x[lo:lo + BLOCK] @ x.T >= cosine)
            pairs.append((a + lo, b))
            new = (earlier[lo:lo + BLOCK] @ earlier.T)[a, b] == 0
            new &= a + lo != b
            links += np.bincount(a[new] + lo, copies[b[new]], n).astype(np.int64)
        a, b = (np.concatenate(p) for p in zip(*pairs, strict=True))
        low = ids.copy()
        while True:
            before = low.copy()
            np.minimum.at(low, a, before[b])
            if (low == before).all():
                return pa.table({"vec_id": ids, "links": links, "low": low})
    return run


def near_vector_classes(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Each vector's number of near-duplicates of its label, and the class they link it to.

    ``vectors`` needs vec_id, embedding and label.  Returns vec_id, n_links,
    component_id (the least vec_id reachable) and kept (whether that is its own).
    Equal vectors are compared once and counted by their number.

    Vectors that are NULL, empty, zero or hold NULL or non-finite numbers link
    with nothing, nor do those without a label.  Vectors of different lengths
    are never alike.  Rows that repeat a vec_id count as copies of each other if
    equal.
    """
    units = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label"))
    units = units.mapInArrow(_units, "vec_id long, label string, unit binary").checkpoint()
    sound = units.where("unit is not null and label is not null").withColumn("width", F.octet_length("unit"))
    distinct = sound.groupBy("label", "width", "unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    found = []
    for row in distinct.groupBy("width").count().collect():  # usually one length
        own = distinct.where(F.col("width") == row["width"]).select(F.col("first").alias("vec_id"), "label", "unit", "copies")
        sample = own.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("unit").toArrow().column("unit").to_pylist()
        forest = Forest(np.frombuffer(b"".join(sample)).reshape(len(sample), -1), row["count"], cosine)
        dealt = own.mapInArrow(_dealt(forest), "vec_id long, label string, unit binary, copies long, leaves binary, leaf long")
        found.append(dealt.groupBy("label", "leaf").applyInArrow(_compared(cosine), "vec_id long, links long, low long"))
    result = units.select("vec_id")
    if not found:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    linked = found[0]
    for more in found[1:]:
        linked = linked.union(more)
    linked = linked.checkpoint()
    members = sound.join(distinct, ["label", "width", "unit"]).select("vec_id", "first", "copies")
    links = linked.where("low < vec_id").select(F.col("vec_id").alias("a"), F.col("low").alias("b")).union(members.where("first < vec_id").select("vec_id", "first"))
    counts = members.join(linked.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links")), "first").select("vec_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    classes = components(links).select(F.col("id").alias("vec_id"), F.col("component").alias("component_id"))
    return (result.join(counts, "vec_id", "left").join(classes, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("vec_id")))
