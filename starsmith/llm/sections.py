"""Token counts per section of a text, from one encoding of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.tokens import encoder
from starsmith.llm.words import text_slices


def section_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of every section of every text: doc_id, section (from 0), start and end (characters), n_tokens.

    Sections are the lines of a text; a line break belongs to the line it ends.
    The whole text is encoded once, and each token's characters are laid over
    the sections.  A token that crosses a boundary counts for the section with
    most of its bytes, the earlier one on a tie, so the sections of a text add up
    to its tokens.

    A NULL or empty text has one empty section without tokens; rows that repeat
    a doc_id each give their sections.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                out: list[list[np.ndarray]] = []
                for doc_id, text, ids in zip(rows.column("doc_id").to_pylist(), texts, own.encode(texts), strict=True):
                    data = np.frombuffer(text.encode(), np.uint8)
                    breaks = np.flatnonzero(data == 10) + 1
                    bounds = np.unique(np.concatenate([[0], breaks, [len(data)]]))  # in bytes
                    ends = np.cumsum(own.sizes[ids])
                    starts = ends - own.sizes[ids]
                    sections = max(1, len(bounds) - 1)
                    first = np.searchsorted(bounds, starts, "right") - 1
                    last = np.searchsorted(bounds, ends, "left") - 1
                    of = first.copy()
                    for k in np.flatnonzero(last > first):
                        inner = np.clip(bounds[first[k]:last[k] + 2], starts[k], ends[k])
                        of[k] += int(np.diff(inner).argmax())
                    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
                    out.append([np.full(sections, doc_id or 0), np.full(sections, doc_id is None), np.arange(sections),
                                characters[:sections], characters[-sections:], np.bincount(of, minlength=sections)])
                doc, none, *columns = (np.concatenate(x) for x in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64(), mask=none), *(pa.array(c, pa.int64()) for c in columns)],
                                                 ["doc_id", "section", "start", "end", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, section long, start long, end long, n_tokens long")
