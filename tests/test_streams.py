"""Streams over arriving bronze files give the same tables as the batch jobs.

The test builds its own landing folder: the odd tables' first batches written
as several files per batch, with modification times ascending by batch, so a
file stream reads them in batch order and splits batches across micro-batches.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck, spark_rows
from starsmith.plans import gold, reports, watermark
from starsmith.plans.load import Warehouse, load_pending, write_silver_batches
from starsmith.plans.reports import units_by_year_branch_of
from starsmith.plans.silver import current_rows, current_sales, silver_rows
from starsmith.plans.watermark import late_rows
from starsmith.session import scratch_path
from starsmith.sources.store import VersionedStore
from starsmith.sources.tables import read_bronze
from starsmith.streaming import bronze as streams
from starsmith.streaming import files, jobs

BATCHES = 5


@pytest.fixture(scope="module")
def landed(spark, odd):
    bronze = read_bronze(spark, odd).where(F.col("batch_id") <= BATCHES).cache()
    base = scratch_path(spark, "stream-test")
    landing = f"{base}/landing"
    part = F.pmod(F.xxhash64(*bronze.columns), F.lit(3))
    (bronze.withColumn("__p", part).repartition("batch_id", "__p").drop("__p")
     .write.partitionBy("batch_id").parquet(landing))
    local = landing[len("file:"):] if landing.startswith("file:") else landing
    for name in sorted(os.listdir(local)):
        if not name.startswith("batch_id="):
            continue
        batch = int(name.split("=", 1)[1])
        files = sorted(f for f in os.listdir(f"{local}/{name}") if f.endswith(".parquet"))
        for i, f in enumerate(files):
            stamp = 1_600_000_000 + batch * 60 + i
            os.utime(f"{local}/{name}/{f}", (stamp, stamp))
    return bronze, base


def sorted_rows(df):
    return sorted(spark_rows(df), key=str)


def test_silver_stream_equals_batch_silver(spark, landed):
    bronze, base = landed
    streams.silver_stream(spark, f"{base}/landing", f"{base}/silver-wh", f"{base}/ck-silver",
                          max_files_per_trigger=2).awaitTermination()
    got = Warehouse(spark, f"{base}/silver-wh").silver()
    assert sorted_rows(got) == sorted_rows(silver_rows(bronze))


def test_fact_stream_equals_batch_load(spark, landed):
    bronze, base = landed
    streams.fact_stream(spark, f"{base}/landing", f"{base}/fact-wh", f"{base}/ck-fact",
                        max_files_per_trigger=2).awaitTermination()
    wh = Warehouse(spark, f"{base}/fact-wh")
    streams.close_batches(wh, final=True)
    batch_wh = Warehouse(spark, scratch_path(spark, "stream-test-batch"))
    load_pending(batch_wh, bronze, one_at_a_time=False)
    assert sorted_rows(wh.fact()) == sorted_rows(batch_wh.fact())
    # Running the stream again on the same checkpoint finds nothing new.
    streams.fact_stream(spark, f"{base}/landing", f"{base}/fact-wh", f"{base}/ck-fact",
                        max_files_per_trigger=2).awaitTermination()
    assert sorted_rows(Warehouse(spark, f"{base}/fact-wh").fact()) == sorted_rows(batch_wh.fact())


def test_units_stream_replaces_corrected_figures(spark, landed):
    bronze, base = landed
    streams.units_stream(spark, f"{base}/landing", f"{base}/units-state", f"{base}/ck-units",
                         max_files_per_trigger=2).awaitTermination()
    got = streams.units_report(VersionedStore(spark, f"{base}/units-state"))
    assert sorted_rows(got) == sorted_rows(units_by_year_branch_of(current_sales(bronze)))


def test_units_epoch_writes_only_the_sales_it_touches(spark, landed):
    bronze, base = landed
    state = VersionedStore(spark, f"{base}/units-epochs")
    last = bronze.where(F.col("batch_id") == BATCHES)
    streams.apply_units_epoch(state, bronze.where(F.col("batch_id") < BATCHES), 0)
    streams.apply_units_epoch(state, last, 1)
    assert sorted_rows(state.read(streams.CURRENT, 2).select(last.columns)) == sorted_rows(current_rows(last).select(last.columns))
    assert sorted_rows(streams.units_report(state)) == sorted_rows(units_by_year_branch_of(current_sales(bronze)))


def test_silver_is_shuffled_once(spark, landed, monkeypatch):
    """The shuffle that brings a sale's versions together also gathers the batches for the write."""
    bronze, base = landed
    wh, plans, write = Warehouse(spark, f"{base}/silver-once"), [], VersionedStore.write

    def planned(self, name, df, partition_by=None, placed=False, **options):
        sent = df if placed else df.hint("rebalance", *partition_by)
        plans.append(sent._jdf.queryExecution().executedPlan().toString())
        return write(self, name, df, partition_by, **options, **({"placed": True} if placed else {}))

    monkeypatch.setattr(VersionedStore, "write", planned)
    write_silver_batches(wh, bronze, range(1, BATCHES + 1))
    assert [plan.split("InMemoryRelation")[0].count("Exchange hashpartitioning") for plan in plans] == [1]
    assert sorted_rows(wh.silver()) == sorted_rows(silver_rows(bronze))


def test_late_alert_stream_equals_report(spark, landed):
    bronze, base = landed
    streams.late_alert_stream(spark, f"{base}/landing", f"{base}/late-state", f"{base}/ck-late",
                              max_files_per_trigger=2).awaitTermination()
    got = streams.late_alerts(VersionedStore(spark, f"{base}/late-state"))
    want = late_rows(bronze)
    assert (sorted_rows(got) if got is not None else []) == sorted_rows(want)


@pytest.mark.parametrize("name, sql", [
    ("stream_bronze_to_silver", gold.BRONZE_TO_SILVER_SQL), ("stream_units_by_year_branch", reports.UNITS_BY_YEAR_BRANCH_SQL),
    ("stream_fact_upsert", gold.FACT_SALES_UPSERT_SQL), ("stream_late_row_alerts", watermark.LATE_ROWS_REPORT_SQL)])
def test_stream_jobs_match_reference_sql(spark, sf0001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf0001), duck(sf0001), sql)


def test_many_small_uploads_share_a_micro_batch(spark):
    """File names and lines are made up for the test."""
    base = scratch_path(spark, "uploads-test")
    lines = spark.createDataFrame([(f"inbound/2021/01/f{k:02}.csv", n, line) for k in range(20)
                                   for n, line in enumerate(["header", f"B1,D1,M-{k},10,1,DT1,1,1,2021,Branch,Dealer,Product"], 1)],
                                  "file_name string, line_no long, line string")
    jobs.write_upload_files(lines, f"{base}/landing")
    query = files.csv_file_stream(spark, f"{base}/landing", f"{base}/landed", f"{base}/checkpoint")
    query.awaitTermination()
    assert files.landed_rows(spark, f"{base}/landed").count() == 20
    assert query.lastProgress["batchId"] == 0
