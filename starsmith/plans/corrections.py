"""After the load: taking a batch back out, publishing what changed, and accounting for every landed row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.operators.dedupe import first_per_group
from starsmith.operators.dimension import members, upsert_dimension
from starsmith.operators.fact import attach_keys, fact_rows
from starsmith.operators.merge import key_condition
from starsmith.plans.gold import FACT_SALES_UPSERT_SQL, loaded_warehouse, new_warehouse
from starsmith.plans.load import (DIM_BRANCH, DIM_DEALER, DIMENSIONS, FACT_PART, FACT_TABLE, SILVER_PART, SILVER_TABLE, Warehouse,
                                  fact_partition, load_pending)
from starsmith.plans.sql import BATCH_ORDER_SQL, BRONZE_COLUMNS_SQL, CURRENT_SALES_SQL, member_keys_sql, member_latest_sql
from starsmith.schemas import BRONZE_COLUMNS, FACT_COLUMNS, FACT_KEYS, FACT_MEASURES, GRAIN
from starsmith.sources.store import VersionedStore
from starsmith.sources.tables import read_bronze

PUBLICATIONS = "publications"


# -- taking a batch back -----------------------------------------------------------------

def withdraw(wh: Warehouse, batch_id: int) -> None:
    """Take a loaded batch out of the warehouse, so that what other batches say holds again.

    Only the ids and sales that the batch carries are worked out anew.  Members keep
    their keys; one that no other batch knows stays as it is, without sales.  The
    batch leaves silver last, so a withdrawal that was stopped can be run again.
    """
    if batch_id not in wh.silver_batches():
        return
    gone = wh.silver([batch_id])
    others = wh.silver([b for b in wh.silver_batches() if b != batch_id])
    for spec in DIMENSIONS:
        if spec.attributes:
            # Members are few, so the batch's own ids are picked from them, not from all sales.
            ids = gone.select(spec.business_key).distinct()
            known = members(others, spec).join(ids, spec.business_key, "left_semi")
            wh.gold.write(spec.name, upsert_dimension(wh.dimension(spec), known, spec, retired=wh.retired_keys(spec)))

    dims = [(spec, wh.dimension(spec)) for spec in DIMENSIONS]
    grains = gone.select(*GRAIN).distinct()
    withdrawn = attach_keys(grains, dims).select(*FACT_KEYS).checkpoint()
    # Silver has one row per batch and sale, so the batch alone tells which is the latest.
    sales = others.select("batch_id", *GRAIN, *FACT_MEASURES).alias("o")
    versions = sales.join(grains.alias("g"), key_condition("o", "g", GRAIN, null_safe=True), "left_semi")
    back = fact_rows(first_per_group(versions, GRAIN, [F.desc("batch_id")]), dims)
    touched = [r[0] for r in withdrawn.select(fact_partition()).distinct().collect()]
    kept = wh.fact(touched).alias("f").join(withdrawn.alias("w"), key_condition("f", "w", FACT_KEYS, null_safe=True), "left_anti")
    now = kept.unionByName(back).withColumn(FACT_PART, fact_partition()).checkpoint()
    filled = {r[0] for r in now.select(FACT_PART).distinct().collect()}
    wh.facts.write(FACT_TABLE, now, removed=[part for part in touched if part not in filled])
    wh.silvers.write(SILVER_TABLE, gone.where("false").withColumn(SILVER_PART, F.col("batch_id")), removed=[batch_id])


def withdraw_batch(spark: SparkSession, root: str, batch_id: int = 47) -> DataFrame:
    """The fact with branch and dealer names after every batch was loaded and ``batch_id`` was withdrawn again."""
    wh = loaded_warehouse(spark, root)
    withdraw(wh, batch_id)
    fact = wh.fact()
    for spec in (DIM_BRANCH, DIM_DEALER):
        fact = fact.join(wh.dimension(spec).select(spec.key, *spec.attributes), spec.key, "left")
    return fact.select("BranchName", "DealerName", *FACT_COLUMNS)


def _without_batch(sql: str) -> str:
    return sql.replace("FROM carsales_bronze", "FROM (SELECT * FROM carsales_bronze WHERE batch_id <> 47) kept")


WITHDRAW_BATCH_SQL = f"""
SELECT bn.BranchName, dn.DealerName, s.Revenue, s.Units_Sold, s.RevPerUnit, dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key
FROM ({_without_batch(CURRENT_SALES_SQL)}) s
LEFT JOIN ({_without_batch(member_latest_sql("Branch_ID", "BranchName"))}) bn ON s.Branch_ID = bn.Branch_ID
LEFT JOIN ({_without_batch(member_latest_sql("Dealer_ID", "DealerName"))}) dn ON s.Dealer_ID = dn.Dealer_ID
LEFT JOIN ({member_keys_sql("Branch_ID", "dim_branch_key")}) b ON s.Branch_ID = b.Branch_ID
LEFT JOIN ({member_keys_sql("Dealer_ID", "dim_dealer_key")}) d ON s.Dealer_ID = d.Dealer_ID
LEFT JOIN ({member_keys_sql("Model_ID", "dim_model_key")}) m ON s.Model_ID = m.Model_ID
LEFT JOIN ({member_keys_sql("Date_ID", "dim_date_key")}) t ON s.Date_ID = t.Date_ID
"""


# -- publishing --------------------------------------------------------------------------

def fact_changes(now: DataFrame | None, before: DataFrame | None) -> DataFrame:
    """Rows to insert, update or delete to turn the fact ``before`` into ``now``; deleted rows have no measures."""
    some = before if now is None else now
    if some is None:
        raise ValueError("no fact to compare")
    now, before = (some.where("false") if side is None else side for side in (now, before))
    both = (now.select(*FACT_COLUMNS, F.lit(True).alias("held")).alias("n")
            .join(before.select(*FACT_COLUMNS, F.lit(True).alias("held")).alias("b"), key_condition("n", "b", FACT_KEYS, null_safe=True), "full_outer"))
    same = F.col("n.Revenue").eqNullSafe(F.col("b.Revenue")) & F.col("n.Units_Sold").eqNullSafe(F.col("b.Units_Sold"))
    change = F.when(F.col("b.held").isNull(), "insert").when(F.col("n.held").isNull(), "delete").when(~same, "update")
    keys = [F.when(F.col("n.held"), F.col(f"n.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in FACT_KEYS]
    return both.select(change.alias("change"), "n.Revenue", "n.Units_Sold", "n.RevPerUnit", *keys).where("change is not null")


def publish_changes(wh: Warehouse) -> dict[str, str]:
    """Write what changed in gold since the last publication as files; return each table's folder.

    Fact partitions that no load touched since are not read.  The publication is
    recorded after all its files are complete, so one that was stopped counts for
    nothing and its changes are part of the next.
    """
    out = VersionedStore(wh.spark, f"{wh.root}/published")
    record = wh.state.read(PUBLICATIONS)
    last = {} if record is None else {r["name"]: r["version"] for r in record.collect()}
    # The versions are fixed first: a load that runs meanwhile belongs to the next publication.
    versions = {FACT_TABLE: wh.facts.versions_store.latest_version(FACT_TABLE)} | {s.name: wh.gold.latest_version(s.name) for s in DIMENSIONS}
    now, before = wh.facts.read_changed(FACT_TABLE, last.get(FACT_TABLE), versions[FACT_TABLE])
    if now is None and before is None:
        now = wh.fact().where("false")
    files = {FACT_TABLE: out.write(FACT_TABLE, fact_changes(now, before))}
    for spec in DIMENSIONS:
        table = wh.gold.read(spec.name, versions[spec.name]).select(*spec.columns)
        if last:
            table = table.exceptAll(wh.gold.read(spec.name, last[spec.name]).select(*spec.columns))
        files[spec.name] = out.write(spec.name, table)
    wh.state.write(PUBLICATIONS, wh.spark.createDataFrame(list(versions.items()), "name string, version int").coalesce(1))
    return {name: out.version_path(name, version) for name, version in files.items()}


def publish_fact_changes(spark: SparkSession, root: str, published_batch: int = 36) -> DataFrame:
    """The fact rows to publish after the last batch when the fact was last published after ``published_batch``."""
    bronze = read_bronze(spark, root)
    wh = new_warehouse(spark)
    if load_pending(wh, bronze, one_at_a_time=False, up_to=published_batch):
        publish_changes(wh)
    load_pending(wh, bronze, one_at_a_time=False)
    return spark.read.parquet(publish_changes(wh)[FACT_TABLE])


PUBLISH_FACT_CHANGES_SQL = f"""
WITH now AS ({FACT_SALES_UPSERT_SQL}),
old AS ({FACT_SALES_UPSERT_SQL.replace("FROM carsales_bronze", "FROM (SELECT * FROM carsales_bronze WHERE batch_id <= 36) early")}),
held AS (SELECT *, true AS held FROM old)
SELECT CASE WHEN held THEN 'update' ELSE 'insert' END AS change, n.Revenue, n.Units_Sold, n.RevPerUnit,
       n.dim_branch_key, n.dim_dealer_key, n.dim_model_key, n.dim_date_key
FROM now n LEFT JOIN held o ON n.dim_branch_key IS NOT DISTINCT FROM o.dim_branch_key AND n.dim_dealer_key IS NOT DISTINCT FROM o.dim_dealer_key
  AND n.dim_model_key IS NOT DISTINCT FROM o.dim_model_key AND n.dim_date_key IS NOT DISTINCT FROM o.dim_date_key
WHERE held IS NULL OR n.Revenue IS DISTINCT FROM o.Revenue OR n.Units_Sold IS DISTINCT FROM o.Units_Sold
"""


# -- accounting --------------------------------------------------------------------------

class LayersDiffer(RuntimeError):
    """A stored table does not hold the rows or the revenue that the landed rows give."""


def row_fates(bronze: DataFrame) -> DataFrame:
    """Per batch and fate its landed rows and their revenue.

    Whole-row copies but one are ``copy``.  Of a sale's other rows in a batch all but
    the latest are ``revised``; the latest is ``superseded`` if a later batch holds
    the sale too, else ``current``.  NULL revenue counts as 0.
    """
    revenue = F.coalesce("Revenue", F.lit(0).cast("long"))
    distinct = bronze.groupBy(*BRONZE_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("copies"))
    # Rows that tie on time and revenue have the same revenue, so the top row's needs no further columns.
    sales = distinct.groupBy("batch_id", *GRAIN).agg(
        F.sum("copies").alias("copies"), F.sum(F.col("copies") * revenue).alias("copied"), F.count(F.lit(1)).alias("n"),
        F.sum(revenue).alias("all"), F.coalesce(F.max(F.struct("updated_at", "Revenue"))["Revenue"], F.lit(0)).alias("top"))
    sales = sales.withColumn("last_batch", F.max("batch_id").over(Window.partitionBy(*GRAIN)))

    def fate(name, rows, amount):
        return F.struct(name.alias("fate"), rows.cast("long").alias("rows"), amount.alias("revenue"))

    fates = sales.select("batch_id", F.inline(F.array(
        fate(F.lit("copy"), F.col("copies"), F.col("copied")),
        fate(F.lit("revised"), F.col("n") - 1, F.col("all") - F.col("top")),
        fate(F.when(F.col("batch_id") == F.col("last_batch"), "current").otherwise("superseded"), F.lit(1), F.col("top")))))
    return fates.where("rows > 0").groupBy("batch_id", "fate").agg(F.sum("rows").alias("rows"), F.sum("revenue").alias("revenue"))


def check_layers(wh: Warehouse, fates: DataFrame) -> None:
    """Raise ``LayersDiffer`` unless silver (batch by batch) and the fact hold just the rows and revenue of ``fates``."""
    size = F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("Revenue"), F.lit(0)).alias("revenue")
    summed = F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("revenue"), F.lit(0))
    stored = {r[0]: tuple(r[1:]) for r in wh.silver().groupBy("batch_id").agg(*size).collect()}
    landed = {r[0]: tuple(r[1:]) for r in fates.where("fate in ('superseded', 'current')").groupBy("batch_id").agg(*summed).collect()}
    wrong = sorted(b for b in {*stored, *landed} if stored.get(b) != landed.get(b))
    if wrong:
        raise LayersDiffer(f"silver differs from the landed rows in batches {wrong}")
    fact = wh.fact()
    held = (0, 0) if fact is None else tuple(fact.agg(*size).first())
    current = tuple(fates.where("fate = 'current'").agg(*summed).first())
    if held != current:
        raise LayersDiffer(f"the fact holds {held} rows and revenue, the landed rows give {current}")


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """What became of every landed row on its way to the fact, checked against the stored silver and fact tables."""
    wh = loaded_warehouse(spark, root)
    fates = row_fates(read_bronze(spark, root)).checkpoint()
    check_layers(wh, fates)
    return fates


RECONCILE_LAYERS_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY {BRONZE_COLUMNS_SQL}) AS copy FROM carsales_bronze),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY copy = 1, batch_id, Branch_ID, Dealer_ID, Model_ID, Date_ID ORDER BY {BATCH_ORDER_SQL}) AS version,
         max(batch_id) OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID) AS last_batch
  FROM numbered)
SELECT batch_id, CASE WHEN copy > 1 THEN 'copy' WHEN version > 1 THEN 'revised' WHEN batch_id < last_batch THEN 'superseded' ELSE 'current' END AS fate,
       count(*) AS rows, CAST(sum(coalesce(Revenue, 0)) AS BIGINT) AS revenue
FROM ranked GROUP BY 1, 2
"""
