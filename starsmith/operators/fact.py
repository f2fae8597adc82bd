"""The sales fact: business ids replaced by surrogate keys, measures kept as they are.

Each sale row is left-joined to the four dimensions on its business ids, so a
sale whose id is NULL (or unknown) keeps a NULL key instead of being dropped.
Dimension keys are unique per id, so the joins never multiply rows.  The join
strategy is left to Spark: dimensions under the broadcast threshold are
broadcast (their size is measured, not assumed), larger ones take a
sort-merge join with adaptive skew splitting for hot ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.operators.dimension import DimensionSpec
from starsmith.schemas import FACT_COLUMNS


def attach_keys(sales: DataFrame, dims: Sequence[tuple[DimensionSpec, DataFrame]]) -> DataFrame:
    """``sales`` with each dimension's surrogate key added (NULL when unmatched)."""
    out = sales
    for spec, table in dims:
        keys = table.select(spec.business_key, spec.key).where(F.col(spec.business_key).isNotNull())
        out = out.join(keys, on=spec.business_key, how="left")
    return out


def fact_rows(sales: DataFrame, dims: Sequence[tuple[DimensionSpec, DataFrame]]) -> DataFrame:
    """Fact rows for ``sales`` (silver rows): three measures and four keys."""
    return attach_keys(sales, dims).select(*FACT_COLUMNS)
