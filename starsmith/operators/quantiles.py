"""Exact per-group medians without gathering a group into one task.

Spark's exact ``percentile``/``median`` aggregates buffer all of a group's
values in one task's memory, which fails when one group holds a large share of
the rows.  Here the values are numbered consecutively in (group, value) order
with :func:`starsmith.operators.keys.consecutive_keys` (range-partitioned,
so a hot group is spread over many tasks), each group's first
position and size come from an aggregate, and the one or two middle rows of
each group are picked out by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.operators.keys import consecutive_keys


def group_medians(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """One row per ``group`` (NULL its own group) with the median of non-NULL ``value``.

    The median is the middle value, or the mean of the two middle values.
    """
    vals = df.select(group, value).where(F.col(value).isNotNull())
    ordered = consecutive_keys(vals, [F.col(group).asc_nulls_first(), F.col(value).asc()],
                               "__pos", 0)
    stats = (ordered.groupBy(group)
             .agg(F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("__n"))
             .withColumnRenamed(group, "__g"))
    joined = ordered.join(stats, ordered[group].eqNullSafe(stats["__g"]))
    rank = F.col("__pos") - F.col("__start") + 1
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    middle = joined.where((rank == lo) | (rank == hi))
    return (middle.groupBy(group)
            .agg(((F.min(value) + F.max(value)) / 2).cast("double").alias(out)))
