"""Token sequences of one length, filled from all sources in steady proportions.

Documents are dealt to buckets by id.  A bucket keeps one queue per source and
fills its windows by deficit round robin: each window credits every source its
share of the tokens, the source with the most credit is served next, and credit
that a window doesn't use counts in the next.  What a bucket's documents leave
over or short of a source is carried to the next bucket as its first credit.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsmith.llm.tokens import encoder
from starsmith.llm.words import text_slices

LENGTH = 2048
LEAST_PIECE = 256
BUCKET_BYTES = 16 << 20


def fill_windows(sizes: list[tuple[str, int]], share: dict[str, float], credit: dict[str, float], length: int) -> list[tuple[int, int, int, int, int]]:
    """Cut documents of (source, tokens) into pieces: (document, start, length, sequence, offset).

    Every sequence is full, but for what the last window leaves: that is cut
    into sequences whose lengths are powers of two, so nothing is padded.
    """
    queues: dict[str, deque[int]] = {}
    for k, (source, size) in enumerate(sizes):
        if size:
            queues.setdefault(source, deque()).append(k)
    credit = {s: credit.get(s, 0.0) for s in queues}
    done = [0] * len(sizes)
    left = sum(size for _, size in sizes)
    pieces, sequence = [], 0
    while left:
        room = length if left >= length else 1 << (left.bit_length() - 1)
        total = sum(share.get(s, 0.0) for s in queues) or 1.0
        for s in queues:
            credit[s] += room * share.get(s, 0.0) / total
        left -= room
        offset = 0
        while offset < room:
            source = max(queues, key=credit.__getitem__)
            k = queues[source][0]
            size = min(sizes[k][1] - done[k], room - offset, max(LEAST_PIECE, int(credit[source])))
            pieces.append((k, done[k], size, sequence, offset))
            done[k] += size
            offset += size
            credit[source] -= size
            if done[k] == sizes[k][1]:
                queues[source].popleft()
                if not queues[source]:
                    del queues[source], credit[source]
        sequence += 1
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Pack every document's tokens and one ``end_id`` into sequences of ``length`` tokens, a power of two.

    ``docs`` needs doc_id, text and source.  Returns one row per piece of a
    document: doc_id, source, start (its tokens before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.
    Sources keep their shares of all text in every window as closely as whole
    pieces allow.

    A NULL text is empty and gives its end alone, a NULL source is a source of
    its own, and rows that repeat a doc_id are packed as documents of their own.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(1, size // BUCKET_BYTES) if size < 12 * BUCKET_BYTES else -(-size // BUCKET_BYTES)
    texts = texts.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    held = texts.groupBy("source", "bucket").agg(F.sum(F.octet_length("text") + 1).alias("size"))
    # What earlier buckets hold of a source beyond or short of its share, in bytes.
    here, every = Window.partitionBy("bucket"), Window.partitionBy("source")
    share = F.sum("size").over(every) / F.lit(max(1, size)).cast("double")
    carried = (held.withColumn("share", share).withColumn("over", F.col("share") * F.sum("size").over(here) - F.col("size"))
               .withColumn("credit", F.coalesce(F.sum("over").over(every.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
               .select("bucket", "source", "share", "credit"))

    def pack(rows: pa.Table) -> pa.Table:
        planned = pc.is_valid(rows.column("share"))
        plan, rows = rows.filter(planned), rows.filter(pc.invert(planned)).sort_by("doc_id")
        ids = [np.append(x, np.uint32(end_id)).astype("<u4") for batch in rows.to_batches() for part in text_slices(batch, "text")
               for x in encoder(tokenizer).encode(part.column("text").to_pylist())]
        sources = rows.column("source").to_pylist()
        share = dict(zip(plan.column("source").to_pylist(), plan.column("share").to_pylist(), strict=True))
        per_token = pc.sum(pc.binary_length(rows.column("text"))).as_py() / max(1, sum(map(len, ids)))
        credit = {s: c / max(per_token, 1.0) for s, c in zip(plan.column("source").to_pylist(), plan.column("credit").to_pylist(), strict=True)}
        pieces = fill_windows([(s, len(x)) for s, x in zip(sources, ids, strict=True)], share, credit, length)
        k, start, size, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces, strict=True))
        of = rows.column("doc_id").to_numpy()
        return pa.table({
            "doc_id": of[k], "source": pa.array([sources[i] for i in k], pa.string()), "start": start, "length": size,
            "ids": pa.array([ids[i][a:a + n].tobytes() for i, a, n in zip(k, start, size, strict=True)], pa.binary()),
            "doc_tokens": np.array([len(x) for x in ids], np.int64)[k],
            "sequence_id": sequence + (rows.column("bucket")[0].as_py() << 32), "offset": offset})

    # A bucket's plan comes to it as rows beside its documents.
    return (texts.unionByName(carried, allowMissingColumns=True).groupBy("bucket")
            .applyInArrow(pack, "doc_id long, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))
