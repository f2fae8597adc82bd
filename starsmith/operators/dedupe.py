"""Keep one row per group: the first by a given ordering.

``row_number() == 1`` over a window partitioned by the group.  Spark plans a
partial ``WindowGroupLimit`` below the shuffle, so every map task already keeps
only its best row per group; a hot group that holds a large share of all rows
therefore ships one row per map task, not all of its rows.  Window partition
keys compare NULL equal to NULL, which is the grain semantics the load needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``group`` value (NULL equal to NULL): the first by ``order``.

    ``order`` must break ties between rows that differ, so the choice is
    deterministic; whole-row copies may tie, and any of them is the same row.
    """
    w = Window.partitionBy(*[F.col(c) for c in group]).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def whole_row_copies(df: DataFrame, columns: Sequence[str] | None = None,
                     count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once, with their number of occurrences.

    A plain aggregate: partial counts are combined map-side, so repeated rows
    shrink before the shuffle.
    """
    cols = list(columns or df.columns)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))
