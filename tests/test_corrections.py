"""Taking a batch back, publishing changes, and accounting for landed rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck, spark_rows
from starsmith.plans import corrections
from starsmith.plans.load import DIM_BRANCH, DIMENSIONS, FACT_TABLE, Warehouse, load_batches, load_pending
from starsmith.schemas import BRONZE_SCHEMA, FACT_KEYS, FACT_MEASURES, GRAIN
from starsmith.session import scratch_path


@pytest.mark.parametrize("name", ["withdraw_batch", "publish_fact_changes", "reconcile_layers"])
@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_job_matches_reference_sql(spark, data_dir, name, size):
    root = f"{data_dir}/{size}"
    assert_same_rows(getattr(corrections, name)(spark, root), duck(root), getattr(corrections, name.upper() + "_SQL"))


def sale(batch, branch="b1", date="d1", revenue=10, name="Old", second=0):
    return (branch, "x", "m-1", revenue, 1, date, 1, 1, 2020, name, "D", "P", batch, f"2020-01-0{batch} 00:00:0{second}", "f")


def landed(spark, *rows):
    text = ", ".join(f"{f.name} {'string' if f.name == 'updated_at' else f.dataType.simpleString()}" for f in BRONZE_SCHEMA)
    return spark.createDataFrame(list(rows), text).withColumn("updated_at", F.col("updated_at").cast("timestamp"))


def warehouse(spark):
    return Warehouse(spark, scratch_path(spark, "corrections-test"))


def test_withdrawal_removes_emptied_partitions_and_can_be_repeated(spark):
    wh = warehouse(spark)
    # Forty dates of its own give the second batch fact partitions that no other batch is in.
    rows = landed(spark, sale(1), sale(2, revenue=99, name="Wrong"), *(sale(2, date=f"e{i:02}", branch="b2") for i in range(40)), sale(3, date="d3", branch="b3"))
    load_pending(wh, rows)
    assert wh.fact().count() == 42
    for _ in range(2):
        corrections.withdraw(wh, 2)
        assert wh.silver_batches() == [1, 3]
        assert sorted(r["Revenue"] for r in wh.fact().collect()) == [10, 10]
        assert {r["Branch_ID"]: (r["BranchName"], r["dim_branch_key"]) for r in wh.dimension(DIM_BRANCH).collect()} == {
            "b1": ("Old", 1), "b2": ("Old", 2), "b3": ("Old", 3)}
    load_batches(wh, rows, [2])  # the corrected batch may come again
    assert wh.fact().count() == 42


def test_publications_add_up_to_the_fact(spark):
    wh = warehouse(spark)
    load_pending(wh, landed(spark, sale(1), sale(1, branch=None, revenue=None)))
    read = lambda folders, name: spark.read.parquet(folders[name])
    first = corrections.publish_changes(wh)
    assert read(first, FACT_TABLE).where("change = 'insert'").count() == 2
    again = corrections.publish_changes(wh)
    assert all(read(again, name).count() == 0 for name in [FACT_TABLE, *(s.name for s in DIMENSIONS)])
    load_pending(wh, landed(spark, sale(2, revenue=11, name="New"), sale(2, branch=None, revenue=None), sale(2, date="d2")))
    second = corrections.publish_changes(wh)
    assert sorted((r["change"], r["Revenue"]) for r in read(second, FACT_TABLE).collect()) == [("insert", 10), ("update", 11)]
    assert [r["BranchName"] for r in read(second, "dim_branch").collect()] == ["New"]
    corrections.withdraw(wh, 2)
    third = read(corrections.publish_changes(wh), FACT_TABLE)
    assert sorted((r["change"], r["Revenue"]) for r in third.collect()) == [("delete", None), ("update", 10)]
    gone = third.where("change = 'delete'").select(*FACT_KEYS)
    assert spark_rows(gone) == [(1, 1, 1, 2)]


def test_a_lost_row_is_found(spark):
    rows = landed(spark, sale(1), sale(1), sale(1, revenue=7, second=1), sale(2))
    wh = warehouse(spark)
    load_pending(wh, rows)
    fates = corrections.row_fates(rows)
    assert sorted(spark_rows(fates)) == [(1, "copy", 1, 10), (1, "revised", 1, 10), (1, "superseded", 1, 7), (2, "current", 1, 10)]
    corrections.check_layers(wh, fates)
    with pytest.raises(corrections.LayersDiffer, match=r"\[2\]"):
        corrections.check_layers(wh, corrections.row_fates(rows.unionByName(landed(spark, sale(2, date="lost")))))


def test_withdrawal_shuffles_only_what_it_needs(spark, monkeypatch):
    """Members are worked out without joining the other batches' sales, and those sales carry no names."""
    wh = warehouse(spark)
    load_pending(wh, landed(spark, sale(1), sale(2, revenue=99, name="Wrong")))
    columns, plans = [], []
    first, found = corrections.first_per_group, corrections.members
    monkeypatch.setattr(corrections, "first_per_group", lambda df, *rest: (columns.append(df.columns), first(df, *rest))[1])
    monkeypatch.setattr(corrections, "members", lambda sales, spec: (plans.append(sales._jdf.queryExecution().toString()), found(sales, spec))[1])
    corrections.withdraw(wh, 2)
    assert columns == [["batch_id", *GRAIN, *FACT_MEASURES]]
    assert len(plans) == 3
    assert not any("Join" in plan for plan in plans)
    assert [r[0] for r in wh.fact().select("Revenue").collect()] == [10]
