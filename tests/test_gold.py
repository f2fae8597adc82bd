"""The load itself: silver, type 1 dimensions, the fact, marks, replays and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck, spark_rows
from starsmith.operators.keys import consecutive_keys
from starsmith.operators.merge import DuplicateMergeKeys, merge_upsert
from starsmith.plans import gold, load
from starsmith.plans.load import (DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL, DIMENSIONS,
                                  LoadStopped, Warehouse, load_batches, load_pending, stop_after)
from starsmith.plans.silver import silver_rows
from starsmith.schemas import BRONZE_SCHEMA, FACT_KEYS, FACT_MEASURES, GRAIN
from starsmith.session import scratch_path
from starsmith.sources.tables import SchemaMismatch, read_bronze, read_declared

# The edge fixture: invented sale rows with a same-batch revision, zero and
# NULL units, a NULL branch id, a renamed branch and a later correction.
EDGE_ROWS = [
    ("B1", "D1", "Aur-M1", 100, 2, "T1", 1, 3, 2021, "North", "Lake, Hill & Co", "Aurora", 1, "2021-03-01"),
    ("B1", "D1", "Aur-M1", 120, 2, "T1", 1, 3, 2021, "North", "Lake, Hill & Co", "Aurora", 1, "2021-03-02"),
    ("B3", "D1", "PLAIN7", 90, 0, "T1", 2, 3, 2021, "South", "Lake, Hill & Co", "Plain", 1, "2021-03-02"),
    (None, "D2", "Aur-M2-X", 70, 4, "T2", 3, 3, 2021, None, "Ridge", "Aurora", 1, "2021-03-03"),
    ("B1", "D1", "Aur-M1", 150, 3, "T1", 1, 3, 2021, "North Central", "Lake, Hill & Co", "Aurora", 2, "2021-04-01"),
    ("B2", "D2", "Bor-M1", 80, None, "T3", 1, 4, 2021, "East", "Ridge", "Boreal", 2, "2021-04-01"),
    (None, "D2", "Aur-M2-X", 75, 5, "T2", 3, 3, 2021, None, "Ridge", "Aurora", 2, "2021-04-02"),
]


def edge_bronze(spark):
    rows = [r[:-1] + (dt.datetime.fromisoformat(r[-1]), "edge.csv") for r in EDGE_ROWS]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def fresh_warehouse(spark, label="test-warehouse"):
    return Warehouse(spark, scratch_path(spark, label))


def rows_of(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, x) for x in t))


def test_edge_fixture_batch_by_batch(spark):
    bronze = edge_bronze(spark)
    wh = fresh_warehouse(spark)
    first = load_batches(wh, bronze, [1])
    assert first.silver_rows == 3 and first.fact_inserted == 3
    assert {r.Revenue for r in wh.silver([1]).collect()} == {120, 90, 70}
    assert rows_of(wh.dimension(DIM_BRANCH), *DIM_BRANCH.columns) == [
        ("B1", "North", 1), ("B3", "South", 2)]
    assert rows_of(wh.dimension(DIM_MODEL), *DIM_MODEL.columns) == [
        ("Aur-M1", "Aur", 1), ("Aur-M2-X", "Aur", 2), ("PLAIN7", "PLAIN7", 3)]

    second = load_batches(wh, bronze, [2])
    assert (second.silver_rows, second.fact_inserted, second.fact_updated) == (3, 1, 2)
    assert second.new_branches == 1 and second.new_dealers == 0 and second.new_dates == 1
    assert rows_of(wh.dimension(DIM_BRANCH), *DIM_BRANCH.columns) == [
        ("B1", "North Central", 1), ("B2", "East", 3), ("B3", "South", 2)]
    assert rows_of(wh.dimension(DIM_DEALER), *DIM_DEALER.columns) == [
        ("D1", "Lake, Hill & Co", 1), ("D2", "Ridge", 2)]
    assert rows_of(wh.dimension(DIM_DATE), *DIM_DATE.columns) == [("T1", 1), ("T2", 2), ("T3", 3)]
    expected_fact = [
        (75, 5, 15.0, None, 2, 2, 2),
        (80, None, None, 3, 2, 4, 3),
        (90, 0, None, 2, 1, 3, 1),
        (150, 3, 50.0, 1, 1, 1, 1),
    ]
    fact = wh.fact()
    assert sorted(spark_rows(fact)) == sorted(expected_fact)

    # Loading batch 2 again changes nothing, and the mark stays where it was.
    mark_before = wh.saved_mark()[1]
    load_batches(wh, bronze, [2])
    assert sorted(spark_rows(wh.fact())) == sorted(expected_fact)
    assert wh.silver([2]).count() == 3
    assert wh.saved_mark()[1] == mark_before


def test_edge_fixture_units_report_per_batch(spark):
    from starsmith.plans.reports import units_by_year_branch_of
    silver = silver_rows(edge_bronze(spark))
    first = [tuple(r) for r in units_by_year_branch_of(silver.where("batch_id = 1")).collect()]
    second = [tuple(r) for r in units_by_year_branch_of(silver.where("batch_id = 2")).collect()]
    assert first == [(2021, None, 4), (2021, "North", 2), (2021, "South", 0)]
    assert second == [(2021, None, 5), (2021, "North Central", 3), (2021, "East", None)]


def test_duplicate_audit_is_null_safe(spark):
    from starsmith.operators.fact import attach_keys
    bronze = edge_bronze(spark)
    wh = fresh_warehouse(spark)
    load_pending(wh, bronze)
    keyed = attach_keys(silver_rows(bronze), [(s, wh.dimension(s)) for s in DIMENSIONS])
    counts = keyed.groupBy(*FACT_KEYS).count().where("count > 1")
    assert counts.count() == 2
    assert counts.agg(F.sum("count")).first()[0] == 4


@pytest.fixture(scope="module")
def small_bronze(spark, odd):
    """The odd tables' first four batches: repeated rows, NULL ids, renames."""
    return read_bronze(spark, odd).where(F.col("batch_id") <= 4).cache()


def gold_tables(wh):
    out = {spec.name: sorted(spark_rows(wh.dimension(spec)), key=str) for spec in DIMENSIONS}
    out["factsales"] = sorted(spark_rows(wh.fact()), key=str)
    return out


@pytest.fixture(scope="module")
def one_at_a_time(spark, small_bronze):
    wh = fresh_warehouse(spark)
    reports = load_pending(wh, small_bronze, one_at_a_time=True)
    return wh, reports


def test_catch_up_equals_one_at_a_time(spark, small_bronze, one_at_a_time):
    wh, reports = one_at_a_time
    assert [r.batch_id for r in reports] == [1, 2, 3, 4]
    caught_up = fresh_warehouse(spark)
    load_pending(caught_up, small_bronze, one_at_a_time=False)
    assert gold_tables(caught_up) == gold_tables(wh)


@pytest.mark.parametrize("table", ["silver", "dim_dealer", "factsales", "mark"])
def test_restart_after_stop_matches_uninterrupted(spark, small_bronze, one_at_a_time, table):
    wh = fresh_warehouse(spark)
    with pytest.raises(LoadStopped):
        load_pending(wh, small_bronze, hook=stop_after(table, 3))
    load_pending(Warehouse(spark, wh.root), small_bronze)
    assert gold_tables(Warehouse(spark, wh.root)) == gold_tables(one_at_a_time[0])


def test_keys_are_unique_and_stable(spark, small_bronze, one_at_a_time):
    wh, _ = one_at_a_time
    for spec in DIMENSIONS:
        dim = wh.dimension(spec)
        n = dim.count()
        assert dim.select(spec.key).distinct().count() == n
        assert sorted(r[0] for r in dim.select(spec.key).collect()) == list(range(1, n + 1))
    # Keys given after the first batch keep their values after every later batch.
    first = fresh_warehouse(spark)
    load_batches(first, small_bronze, [1])
    for spec in DIMENSIONS:
        early = {r[0]: r[1] for r in first.dimension(spec).select(spec.business_key, spec.key).collect()}
        late = {r[0]: r[1] for r in wh.dimension(spec).select(spec.business_key, spec.key).collect()}
        assert all(late[k] == v for k, v in early.items())


def test_small_load_matches_reference_sql(spark, small_bronze, one_at_a_time, tmp_path):
    path = str(tmp_path / "carsales_bronze.parquet")
    small_bronze.coalesce(1).write.parquet(path)
    con = duck(str(tmp_path))
    wh, reports = one_at_a_time
    assert_same_rows(wh.fact(), con, gold.FACT_SALES_UPSERT_SQL)
    assert_same_rows(wh.dimension(DIM_DEALER), con, gold.DIM_DEALER_SQL)
    from starsmith.plans.load import reports_frame
    assert_same_rows(reports_frame(spark, reports), con, gold.INCREMENTAL_BATCH_LOAD_SQL)


def test_gold_queries_match_reference_sql(spark, sf0001):
    con = duck(sf0001)
    for name in ["dim_branch", "dim_dealer", "dim_model", "dim_date", "fact_sales_upsert",
                 "initial_full_load", "dim_branch_from_legacy", "dim_dealer_as_of_batch",
                 "replay_latest_batch", "bronze_to_silver"]:
        sql = getattr(gold, name.upper() + "_SQL", None) or gold.FACT_SALES_UPSERT_SQL
        assert_same_rows(getattr(gold, name)(spark, sf0001), con, sql)


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_keys_follow_the_order(spark, rows):
    df = spark.range(rows).select((F.col("id") % 7).alias("first_batch"),
                                  F.format_string("id%05d", (F.col("id") * 7919) % 5000).alias("bk"))
    keyed = sorted(map(tuple, consecutive_keys(df, ["first_batch", "bk"], "k", 10).collect()))
    assert [k for _, _, k in keyed] == list(range(11, 11 + rows))


def test_a_stopped_silver_write_leaves_the_batch_readable(spark):
    wh = fresh_warehouse(spark)
    rows = silver_rows(edge_bronze(spark))
    wh.write_silver(rows)
    failing = rows.where("batch_id = 2").withColumn("Revenue", F.when(F.col("Branch_ID") == "B2", F.raise_error("stopped")).otherwise(F.col("Revenue")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        wh.write_silver(failing)
    assert sorted(spark_rows(wh.silver()), key=str) == sorted(spark_rows(rows), key=str)
    assert wh.silver_batches() == [1, 2]


def test_merge_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "a"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "b"), (2, "c")], "k int, v string")
    with pytest.raises(DuplicateMergeKeys):
        merge_upsert(target, source, ["k"])


def test_merge_matches_null_keys_and_keeps_others(spark):
    target = spark.createDataFrame([(1, "a"), (None, "n"), (3, "c")], "k int, v string")
    source = spark.createDataFrame([(None, "n2"), (4, "d"), (1, "a2")], "k int, v string")
    got = sorted(map(tuple, merge_upsert(target, source, ["k"]).collect()), key=str)
    assert got == sorted([(1, "a2"), (None, "n2"), (3, "c"), (4, "d")], key=str)


def test_declared_schema_rejects_missing_or_mistyped_columns(spark, tmp_path):
    spark.createDataFrame([("x", 1)], "Branch_ID string, Revenue int").write.parquet(
        str(tmp_path / "bad.parquet"))
    with pytest.raises(SchemaMismatch):
        read_declared(spark, str(tmp_path / "bad.parquet"), BRONZE_SCHEMA)


def test_a_load_shuffles_only_what_it_needs(spark, monkeypatch):
    """The fact's rows carry no names, and a late batch's members are worked out without joining the later sales."""
    columns, plans = [], []
    first, found = load.first_per_group, load.members
    monkeypatch.setattr(load, "first_per_group", lambda df, *rest: (columns.append(df.columns), first(df, *rest))[1])
    monkeypatch.setattr(load, "members", lambda sales, spec: (plans.append(sales._jdf.queryExecution().toString()), found(sales, spec))[1])
    wh = fresh_warehouse(spark)
    for batch in (2, 1):
        load_batches(wh, edge_bronze(spark), [batch])
    assert columns == [["batch_id", *GRAIN, *FACT_MEASURES]] * 2
    assert len(plans) == 8
    assert not any("Join" in plan for plan in plans)


def test_the_fact_is_merged_in_one_shuffle(spark, monkeypatch):
    """New and stored rows meet where they are written, so neither the check nor the merge shuffles them again."""
    wh = fresh_warehouse(spark)
    load_batches(wh, edge_bronze(spark), [1])
    plans, write = [], wh.facts.write
    monkeypatch.setattr(wh.facts, "write", lambda name, df, **how: (plans.append((df._jdf.queryExecution().optimizedPlan().toString(), how)), write(name, df, **how))[1])
    load_batches(wh, edge_bronze(spark), [2])
    (plan, how), = plans
    assert how == {"placed": True}
    assert plan.count("RepartitionByExpression") == 1
    assert "LeftAnti" not in plan


def test_a_repeated_key_tuple_stops_the_write_of_the_fact(spark):
    wh = fresh_warehouse(spark)
    load_batches(wh, edge_bronze(spark), [1])
    before = sorted(spark_rows(wh.fact()), key=str)
    twice = wh.fact().unionByName(wh.fact().limit(1))
    with pytest.raises(DuplicateMergeKeys):
        load._write_fact(wh, twice, [0, None])
    assert sorted(spark_rows(wh.fact()), key=str) == before
