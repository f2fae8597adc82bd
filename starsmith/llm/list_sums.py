"""Sums over a linked list that is spread over a cluster: weighted list ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ONE_TASK = 200_000


def _walk(weights: list[str]):
    """Follow one short list from its head and sum its weights from the end."""
    def run(rows: pa.Table) -> pa.Table:
        items, following = rows.column("item").to_pylist(), rows.column("next").to_pylist()
        at = {tuple(item.values()): k for k, item in enumerate(items)}
        after = [at[tuple(item.values())] if item else -1 for item in following]
        order, k = [], next(iter(set(at.values()) - set(after)), -1)
        while k >= 0:
            order.append(k)
            k = after[k]
        sums = {w: np.cumsum(rows.column(w).to_numpy()[order][::-1])[::-1] for w in weights}
        return pa.table({"item": rows.column("item").take(pa.array(order, pa.int64())), **sums})
    return run


def sums_from_here(items: DataFrame, weights: list[str], one_task: int = ONE_TASK) -> DataFrame:
    """(item, weights): for every item the weights of itself and all that follow it.

    ``items`` is one linked list: item and next (structs alike, NULL at the end)
    and whole-number weights.  In each round about a quarter of the items, no two
    of them neighbours, is merged into the item before it, until what is left fits
    a task of ``one_task`` items.  The merged items then get their sums from those
    that follow them, last round first.
    """
    merged = []
    while items.count() > one_task:
        stays = F.xxhash64("item", F.lit(len(merged))) % 2 == 0
        followers = items.where(stays).select(F.col("next").alias("item"))
        gone = items.where(~stays).join(followers, "item", "left_semi").checkpoint()
        merged.append(gone)
        behind = gone.select(F.col("item").alias("next"), F.col("next").alias("further"), F.lit(True).alias("hit"), *(F.col(w).alias(f"more_{w}") for w in weights))
        items = (items.join(gone.select("item"), "item", "left_anti").join(behind, "next", "left").select(
            "item", F.when(F.col("hit"), F.col("further")).otherwise(F.col("next")).alias("next"),
            *((F.col(w) + F.coalesce(f"more_{w}", F.lit(0))).alias(w) for w in weights)).checkpoint())
    schema = T.StructType([items.schema["item"], *(T.StructField(w, T.LongType()) for w in weights)])
    sums = items.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_walk(weights), schema)
    for gone in reversed(merged):
        later = sums.select(F.col("item").alias("next"), *(F.col(w).alias(f"more_{w}") for w in weights))
        sums = sums.unionByName(gone.join(later, "next", "left").select("item", *((F.col(w) + F.coalesce(f"more_{w}", F.lit(0))).alias(w) for w in weights))).checkpoint()
    return sums
