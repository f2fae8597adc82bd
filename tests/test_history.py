"""What the warehouse records of its loads, and loads by change time, from all sources and over older keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck, spark_rows
from starsmith.plans import history, ingest, intake
from starsmith.plans.gold import FACT_SALES_UPSERT_SQL
from starsmith.plans.load import (DIM_BRANCH, DIMENSIONS, LoadStopped, Warehouse, batch_ids_of, load_batches,
                                  load_pending, stop_after)
from starsmith.plans.silver import current_sale_rows
from starsmith.schemas import BRONZE_SCHEMA
from starsmith.session import scratch_path
from starsmith.sources.tables import read_bronze

LOOKBACK = dt.timedelta(days=3)


@pytest.fixture(scope="module")
def root(odd):
    return odd


@pytest.mark.parametrize("module, name", [
    (history, "load_run_report"), (history, "fact_as_of_batch"), (history, "revenue_restatements"),
    (intake, "watermark_load"), (intake, "legacy_warehouse_takeover")])
def test_job_matches_reference_sql(spark, root, module, name):
    assert_same_rows(getattr(module, name)(spark, root), duck(root), getattr(module, name.upper() + "_SQL"))


def sorted_rows(df):
    return sorted(spark_rows(df), key=str)


def warehouse(spark):
    return Warehouse(spark, scratch_path(spark, "history-test"))


def gold_of(wh):
    return [sorted_rows(wh.fact()), *(sorted_rows(wh.dimension(spec)) for spec in DIMENSIONS)]


def test_partition_sizes_count_current_files_only(spark, root):
    found = history.silver_partition_sizes(spark, root)
    assert_same_rows(found.select("batch_id", "rows"), duck(root), history.SILVER_PARTITION_ROWS_SQL)
    assert found.where("bytes <= 0").count() == 0
    wh = warehouse(spark)
    rows = read_bronze(spark, root).where("batch_id <= 2")
    load_batches(wh, rows, [1, 2])
    before = sorted_rows(wh.silver_sizes().select("batch_id", "rows"))
    load_batches(wh, rows, [2])
    assert sorted_rows(wh.silver_sizes().select("batch_id", "rows")) == before


def test_restatements_add_up_to_current_revenue(spark, root):
    moved = history.revenue_restatements(spark, root).groupBy("Year", "Month").agg(F.sum(F.col("new_revenue") + F.col("correction")).alias("r"))
    current = current_sale_rows(spark, root).groupBy("Year", "Month").agg(F.coalesce(F.sum("Revenue"), F.lit(0)).alias("r"))
    assert sorted_rows(moved.where("r <> 0")) == sorted_rows(current.where("r <> 0"))


@pytest.fixture(scope="module")
def landed(spark, odd):
    return read_bronze(spark, odd).where("batch_id <= 4").cache()


def test_one_load_of_many_landings_equals_a_load_after_each(spark, landed):
    each, once = warehouse(spark), warehouse(spark)
    for batch in batch_ids_of(landed):
        intake.load_changed(each, landed.where(F.col("batch_id") <= batch), LOOKBACK)
    intake.load_changed(once, landed, LOOKBACK)
    assert gold_of(each) == gold_of(once)
    assert each.saved_mark() == once.saved_mark()
    taken = intake.changed_rows(landed, *once.saved_mark(), LOOKBACK)
    assert 0 < taken.count() < landed.count()  # the look-back is read again
    intake.load_changed(once, landed, LOOKBACK)
    assert gold_of(each) == gold_of(once)


@pytest.mark.parametrize("table", ["silver", "factsales"])
def test_a_stopped_load_takes_the_same_rows_again(spark, landed, table):
    wh, straight = warehouse(spark), warehouse(spark)
    for target in (wh, straight):
        intake.load_changed(target, landed.where("batch_id = 1"), LOOKBACK)
    mark = wh.saved_mark()
    with pytest.raises(LoadStopped):
        intake.load_changed(wh, landed.where("batch_id <= 2"), LOOKBACK, stop_after(table, 2))
    again = Warehouse(spark, wh.root)
    assert again.saved_mark() == mark
    for target in (again, straight):
        intake.load_changed(target, landed.where("batch_id <= 2"), LOOKBACK)
    assert gold_of(again) == gold_of(straight)


def test_log_keeps_a_killed_attempt(spark, landed):
    """An attempt that could not write its own end counts as failed once its batch is loaded again."""
    wh = warehouse(spark)
    assert wh.log.table().collect() == []
    killed = wh.log.attempt([1])
    killed.wrote("silver")
    assert [(r.attempt, r.status) for r in wh.log.table().collect()] == [(1, "running")]
    load_batches(wh, landed, [1])
    log = sorted((r.attempt, r.status, r.tables_written, r.mark is None) for r in wh.log.table().collect())
    assert log == [(1, "failed", ["silver"], True),
                   (2, "succeeded", ["dim_branch", "dim_date", "dim_dealer", "dim_model", "factsales", "silver"], False)]


def test_earlier_facts_stay_readable(spark, landed):
    wh = warehouse(spark)
    facts = {}
    for batch in (1, 2, 3):
        load_batches(wh, landed, [batch])
        facts[batch] = sorted_rows(wh.fact())
    wh.compact_fact()
    load_batches(wh, landed, [2])
    assert {batch: sorted_rows(wh.fact_as_of(batch)) for batch in facts} == facts
    assert wh.fact_as_of(0) is None


def test_all_sources_count_a_sale_once(spark, sf0001):
    """The fact equals one over the landed rows of all sources, by the rule for one source."""
    base = scratch_path(spark, "sources-test")
    rows = intake.land_all_sources(spark, sf0001, base)
    con = duck(sf0001)
    con.execute(f"CREATE VIEW all_rows AS SELECT * FROM read_parquet('{base.removeprefix('file:')}/bronze/*.parquet')")
    assert_same_rows(intake.all_sources_load(spark, sf0001), con, FACT_SALES_UPSERT_SQL.replace("carsales_bronze", "all_rows"))
    assert rows.count() == (read_bronze(spark, sf0001).count() + ingest.ingest_csv_lines(spark, sf0001).count()
                            + ingest.ingest_api_json(spark, sf0001).count())
    assert spark.read.parquet(f"{base}/csv-set-aside").where("reason is null").count() == 0
    assert spark.read.parquet(f"{base}/api-set-aside").count() > 0


def test_batches_of_uploads_and_fetches(spark):
    """Invented rows: the month of the folder, and the month of the fetch in UTC."""
    csv = spark.createDataFrame([("inbound/2022/03/a.csv", 7, "B1")], "file_name string, Revenue long, Branch_ID string")
    row = intake.csv_as_bronze(csv).first()
    assert (row.batch_id, row.updated_at, row.source_file, row.Revenue) == (15, None, "inbound/2022/03/a.csv", 7)
    api = spark.sql("SELECT timestamp'2021-12-31 23:59:59Z' AS fetched_at, '/sales' AS endpoint, date'2021-11-05' AS sale_date")
    row = intake.api_as_bronze(api).first()
    assert (row.batch_id, row.Day, row.Month, row.Year) == (12, 5, 11, 2021)


def test_retired_keys_are_listed_and_not_given_again(spark):
    """An invented older dimension with one branch keyed twice and a row without an id."""
    legacy = spark.createDataFrame([("B1", "Old", 5), ("B1", "New", 900), ("B2", "South", 7), (None, None, 950)],
                                   "Branch_ID string, BranchName string, dim_branch_key long")
    wh = warehouse(spark)
    intake.take_over_dimension(wh, DIM_BRANCH, legacy)
    assert sorted_rows(wh.dimension(DIM_BRANCH)) == [("B1", "New", 5), ("B2", "South", 7)]
    assert sorted_rows(wh.retired_keys(DIM_BRANCH)) == [("B1", 900, 5), (None, 950, None)]
    when = dt.datetime(2022, 1, 1)
    sales = [("B3", "D", "M", 1, 1, "T1", 1, 1, 2022, "Third", "d", "p", 13, when, "f"), ("B1", "D", "M", 1, 1, "T1", 1, 1, 2022, "Newest", "d", "p", 13, when, "f")]
    load_pending(wh, spark.createDataFrame(sales, BRONZE_SCHEMA))
    assert sorted_rows(wh.dimension(DIM_BRANCH)) == [("B1", "Newest", 5), ("B2", "South", 7), ("B3", "Third", 951)]
    assert wh.fact().count() == 2
