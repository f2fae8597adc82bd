"""Numpy arrays dealt to buckets as few wide rows, so that Spark shuffles bytes, not small rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket that each key is dealt to."""
    return ((keys & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def deal(keys: np.ndarray, buckets: int, columns: dict[str, np.ndarray | tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row per bucket found: its number and, per column, the bytes of its values in order."""
    return deal_to(bucket_of(keys, buckets), columns)


def deal_to(bucket: np.ndarray, columns: dict[str, np.ndarray | tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """As :func:`deal`, with each value's bucket given; of a column with a mask, only values where it holds are sent."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    ends = [*first[1:], len(order)][:len(first)]
    arrays = [pa.array(found, pa.int32())]
    for values in columns.values():
        if isinstance(values, tuple):
            values, use = (x[order] for x in values)
            parts = [values[a:b][use[a:b]] for a, b in zip(first, ends, strict=True)]
        else:
            values = values[order]
            parts = [values[a:b] for a, b in zip(first, ends, strict=True)]
        arrays.append(pa.array([part.tobytes() for part in parts], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def gather(rows: pa.Table | pa.RecordBatch, column: str, kind: type) -> np.ndarray:
    """A dealt column's values over all rows of a bucket."""
    return np.concatenate([np.frombuffer(x, kind) for x in rows.column(column).to_pylist()])


def groups(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts, and its length."""
    first = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))[:len(sorted_keys)]
    return first, np.diff(np.append(first, len(sorted_keys)))
