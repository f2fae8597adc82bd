"""Upsert (merge) expressed as a join.

Matched target rows take all source values, unmatched source rows are
inserted, every other target row stays; nothing is deleted.  Written as
``target LEFT ANTI JOIN source UNION ALL source``: a sort-merge or broadcast
hash join on the keys (Spark turns NULL-safe equality into ordinary join keys),
with no per-row logic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateMergeKeys(ValueError):
    """The merge source holds several rows for one key; the merge would be ambiguous."""


def key_condition(left: str, right: str, keys: Sequence[str], null_safe: bool):
    def eq(k):
        lc, rc = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        return lc.eqNullSafe(rc) if null_safe else lc == rc
    return reduce(lambda a, b: a & b, [eq(k) for k in keys])


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (NULL equal to NULL) carried by more than one row, with their count."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise before any write when a merge source repeats a key."""
    sample = repeated_keys(df, keys).limit(5).collect()
    if sample:
        raise DuplicateMergeKeys(
            f"merge source repeats keys {list(keys)}, e.g. {[tuple(r) for r in sample]}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 null_safe: bool = True, validate: bool = True) -> DataFrame:
    """The target after upserting ``source`` on ``keys``.

    With ``validate`` the source is checked for repeated keys first (one
    aggregate job) and :class:`DuplicateMergeKeys` is raised.
    """
    if validate:
        assert_unique_keys(source, keys)
    src_keys = source.select(*keys).alias("__src")
    kept = target.alias("__trg").join(
        src_keys, key_condition("__trg", "__src", keys, null_safe), "left_anti")
    return kept.select(*target.columns).unionByName(source.select(*target.columns))


def unmatched(source: DataFrame, target: DataFrame, keys: Sequence[str],
              null_safe: bool = True) -> DataFrame:
    """Source rows whose keys match no target row (the rows a merge inserts)."""
    trg_keys = target.select(*keys).alias("__trg")
    return source.alias("__src").join(
        trg_keys, key_condition("__src", "__trg", keys, null_safe), "left_anti")
