"""Top-n rows per group.

``row_number() <= n`` over a window partitioned by the group.  Spark inserts a
partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at
most ``n`` rows per group; a group with very many candidates (a year with
millions of dealers) never travels whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (no ties: ``order`` must be total)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= n))
