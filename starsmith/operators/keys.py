"""Consecutive surrogate keys.

New dimension members get keys ``start + 1 .. start + n`` in a stated order
(first batch, then business id).  The rows are range-partitioned on the order,
sorted within each partition and written to a reliable checkpoint (range
boundaries are sampled, so they must be fixed before numbering).  A row's key is
its position inside its partition plus the row counts of all earlier partitions.
Those counts are a table of one row per partition that is joined to the rows, so
neither the driver nor the plan holds anything that grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__key_part"
_AT = "__key_at"


def max_key(df: DataFrame, key: str) -> int:
    """The largest key in use, 0 for an empty table (keys then start at 1)."""
    value = df.agg(F.max(F.col(key))).first()[0]
    return int(value) if value is not None else 0


def consecutive_keys(df: DataFrame, order: Sequence[str | Column], key: str, start: int | Column) -> DataFrame:
    """Add ``key`` = ``start`` + 1-based position of each row in ``order``.

    ``order`` must be a total order over the rows (ties would make the keys
    depend on the physical layout).
    """
    base = start if isinstance(start, Column) else F.lit(start)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    # monotonically_increasing_id = partition index << 33 | position in partition
    tagged = placed.withColumn(_AT, F.monotonically_increasing_id()).withColumn(_PART, F.shiftright(_AT, 33))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
               .select(_PART, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    position = F.col(_AT) - F.shiftleft(F.col(_PART), 33)
    return (tagged.join(F.broadcast(offsets), _PART)
            .withColumn(key, (base + F.col("__before") + position + 1).cast("long"))
            .select(*df.columns, key))
