"""Type 1 dimensions: one row per business id, attributes overwritten in place.

A load takes the sale rows of one or more batches, picks per business id the
attributes of its latest row and the first batch it appears in, and upserts the
dimension:

- ids already present keep their surrogate key and take the new attributes
  (NULL included: the source is the truth for the columns it carries);
- new ids get consecutive keys after the current maximum, ordered by their
  first batch, then by id in code-point order;
- ids absent from the batch stay untouched; nothing is deleted;
- a NULL id never becomes a member.

Loading several batches at once gives the same table as loading them one at a
time, because the first batch and the latest row are computed per id.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starsmith.functions.columns import latest_order_columns
from starsmith.operators.keys import consecutive_keys

FIRST_BATCH = "first_batch"


@dataclass(frozen=True)
class DimensionSpec:
    """What a dimension holds: its table name, business id, attributes and key column."""

    name: str
    business_key: str
    attributes: tuple[str, ...]
    key: str

    @property
    def columns(self) -> list[str]:
        return [self.business_key, *self.attributes, self.key]


def members(sales: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per non-NULL business id: its attributes from its latest row and its first batch.

    One hash-partitioned aggregate with map-side partial aggregation, so an id
    that carries a large share of all rows is reduced before the shuffle.  The
    latest row is the maximum of a struct ordered batch, change time, measures
    and then the remaining columns (struct comparison puts NULL lowest).
    """
    bk = spec.business_key
    order = latest_order_columns([bk], columns=[c for c in sales.columns if c != FIRST_BATCH])
    picked = (sales.where(F.col(bk).isNotNull())
              .groupBy(bk)
              .agg(F.min("batch_id").alias(FIRST_BATCH),
                   F.max(F.struct(*[F.col(c) for c in order])).alias("__latest")))
    return picked.select(bk, *[F.col(f"__latest.{a}").alias(a) for a in spec.attributes],
                         FIRST_BATCH)


def new_members(current: DataFrame | None, incoming: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Incoming members whose business id the dimension does not hold yet."""
    if current is None:
        return incoming
    bk = spec.business_key
    return incoming.join(current.select(bk).where(F.col(bk).isNotNull()), on=bk, how="left_anti")


def upsert_dimension(current: DataFrame | None, incoming: DataFrame, spec: DimensionSpec,
                     observation: Observation | None = None, retired: DataFrame | None = None) -> DataFrame:
    """The dimension after upserting ``incoming`` (output of :func:`members`).

    ``current`` is None or empty on a first load; keys then start at 1.  The
    business id matches exactly; an id held by several current rows updates all
    of them.  The current maximum key is a scalar subquery inside the plan, so
    it costs no separate job.  Keys in ``retired`` are never given again.  With an
    ``observation`` the number of new members is observed while the table is
    written, as metric ``n``.
    """
    bk, key = spec.business_key, spec.key
    attrs = list(spec.attributes)
    start = F.lit(0).cast("long")
    used = [table.select(key) for table in (current, retired) if table is not None]
    if used:
        start = reduce(DataFrame.unionByName, used).select(F.coalesce(F.max(key), start)).scalar()
    keyed = consecutive_keys(new_members(current, incoming, spec), [FIRST_BATCH, bk], key, start)
    if observation is not None:
        keyed = keyed.observe(observation, F.count(F.lit(1)).alias("n"))
    if current is None:
        return keyed.select(*spec.columns)
    hits = incoming.select(bk, *[F.col(a).alias(f"__new_{a}") for a in attrs],
                           F.lit(True).alias("__hit"))
    updated = (current.select(*spec.columns).join(hits, on=bk, how="left")
               .select(bk, *[F.when(F.col("__hit"), F.col(f"__new_{a}"))
                             .otherwise(F.col(a)).alias(a) for a in attrs], key))
    return updated.unionByName(keyed.select(*spec.columns))


def build_dimension(sales: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension of an empty target after loading ``sales`` (any number of batches)."""
    return upsert_dimension(None, members(sales, spec), spec)
