"""Laws between loads: one load of everything equals batch-by-batch loading by business id."""

from __future__ import annotations

from pyspark.sql import functions as F

from oracle import spark_rows
from starsmith.plans.load import DIMENSIONS, Warehouse, batch_ids_of, load_batches, load_pending
from starsmith.schemas import FACT_MEASURES
from starsmith.session import scratch_path
from starsmith.sources.tables import read_bronze


def by_business_ids(wh: Warehouse):
    fact = wh.fact()
    for spec in DIMENSIONS:
        fact = fact.join(wh.dimension(spec).select(spec.key, spec.business_key), spec.key, "left")
    return sorted(spark_rows(fact.select(*[s.business_key for s in DIMENSIONS], *FACT_MEASURES)),
                  key=str)


def test_initial_load_equals_batch_by_batch_by_business_ids(spark, odd):
    bronze = read_bronze(spark, odd).where(F.col("batch_id") <= 3).cache()
    at_once = Warehouse(spark, scratch_path(spark, "law-once"))
    load_batches(at_once, bronze, batch_ids_of(bronze), as_one_batch=True)
    in_order = Warehouse(spark, scratch_path(spark, "law-order"))
    load_pending(in_order, bronze, one_at_a_time=True)
    assert by_business_ids(at_once) == by_business_ids(in_order)
    # Keys of the single load run 1..n in id order.
    for spec in DIMENSIONS:
        rows = sorted(spark_rows(at_once.dimension(spec).select(spec.business_key, spec.key)),
                      key=lambda r: r[0].encode("utf-8"))
        assert [k for _, k in rows] == list(range(1, len(rows) + 1))


def test_compaction_keeps_the_fact(spark, odd):
    bronze = read_bronze(spark, odd).where(F.col("batch_id") <= 3)
    wh = Warehouse(spark, scratch_path(spark, "law-compact"))
    load_pending(wh, bronze, one_at_a_time=True)
    before = sorted(spark_rows(wh.fact()), key=str)
    version = wh.compact_fact()
    assert sorted(spark_rows(wh.fact()), key=str) == before
    folders = wh.facts._current_folders("factsales")
    assert all(f"/v{version:08d}-" in path for path in folders.values())
    # A later load still merges on top of the compacted version.
    load_batches(wh, read_bronze(spark, odd), [4])
    assert wh.fact().count() >= len(before)


def state_of(wh: Warehouse):
    tables = [wh.fact(), *(wh.dimension(spec) for spec in DIMENSIONS), wh.marks()]
    return [sorted(spark_rows(table), key=str) for table in tables]


def test_loading_an_older_batch_again_changes_nothing(spark, odd):
    bronze = read_bronze(spark, odd).where(F.col("batch_id") <= 2)
    wh = Warehouse(spark, scratch_path(spark, "law-older"))
    load_pending(wh, bronze, one_at_a_time=True)
    before = state_of(wh)
    load_batches(wh, bronze, [1])
    assert state_of(wh) == before


def test_a_missed_batch_keeps_newer_figures(spark, odd):
    bronze = read_bronze(spark, odd).where(F.col("batch_id") <= 4)
    late, in_order = (Warehouse(spark, scratch_path(spark, name)) for name in ("law-late", "law-in-order"))
    for batches in ([1], [3, 4], [2]):
        load_batches(late, bronze, batches)
    load_pending(in_order, bronze, one_at_a_time=True)
    assert by_business_ids(late) == by_business_ids(in_order)
    for spec in DIMENSIONS:
        columns = [c for c in spec.columns if c != spec.key]
        assert sorted(spark_rows(late.dimension(spec).select(*columns)), key=str) == sorted(
            spark_rows(in_order.dimension(spec).select(*columns)), key=str)
