"""Gold jobs: the loads themselves, run against a fresh warehouse.

Each function takes a data folder holding ``carsales_bronze`` (and, where
needed, ``legacy_dim_branch``), loads it into a new warehouse below the
session's checkpoint folder and returns the table the job is about.  In
production the same calls run against the real warehouse folder; see
:mod:`starsmith.plans.load`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators.dimension import build_dimension, members, upsert_dimension
from starsmith.operators.merge import repeated_keys
from starsmith.plans.load import (DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL, LoadStopped,
                                  Warehouse, batch_ids_of, load_batches, load_pending,
                                  reports_frame, stop_after)
from starsmith.plans.sql import CURRENT_SALES_SQL, SILVER_SQL, member_keys_sql, member_latest_sql
from starsmith.plans.silver import silver_rows
from starsmith.session import scratch_path
from starsmith.sources.tables import read_bronze, read_table

log = logging.getLogger(__name__)


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    return Warehouse(spark, scratch_path(spark, label))


def loaded_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse with every bronze batch loaded in order.

    The first batch is loaded on its own (creating every table), the rest as
    one catch-up load that upserts them; the result equals loading each batch
    in turn.
    """
    bronze = read_bronze(spark, root)
    wh = new_warehouse(spark)
    batches = batch_ids_of(bronze)
    if batches:
        load_batches(wh, bronze, batches[:1])
        load_pending(wh, bronze, one_at_a_time=False)
    return wh


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean every bronze batch into silver (partitioned by batch) and read it back.

    Bronze is read with its declared schema, so a missing or mistyped column
    fails here.  Each batch replaces its own silver partition.
    """
    bronze = read_bronze(spark, root)
    wh = new_warehouse(spark)
    wh.write_silver(silver_rows(bronze))
    return wh.silver()


BRONZE_TO_SILVER_SQL = SILVER_SQL


def dim_branch(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 branch dimension after loading every batch in order."""
    wh = loaded_warehouse(spark, root)
    return wh.dimension(DIM_BRANCH)


def dim_dealer(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 dealer dimension after loading every batch in order."""
    return loaded_warehouse(spark, root).dimension(DIM_DEALER)


def dim_model(spark: SparkSession, root: str) -> DataFrame:
    """Model dimension with its category after loading every batch in order."""
    return loaded_warehouse(spark, root).dimension(DIM_MODEL)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only dimension of opaque date codes after loading every batch in order."""
    return loaded_warehouse(spark, root).dimension(DIM_DATE)


def fact_sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact after loading every batch in order."""
    return loaded_warehouse(spark, root).fact()


def initial_full_load(spark: SparkSession, root: str) -> DataFrame:
    """All of bronze loaded as one batch into empty gold tables; returns the fact.

    Dimension keys then run 1..n in id order.  There is no load flag: a missing
    or empty target always starts keys at 1.
    """
    bronze = read_bronze(spark, root)
    wh = new_warehouse(spark)
    batches = batch_ids_of(bronze)
    if batches:
        load_batches(wh, bronze, batches, as_one_batch=True)
    fact = wh.fact()
    return fact if fact is not None else _empty_fact(spark)


def _empty_fact(spark: SparkSession) -> DataFrame:
    return spark.sql(
        "SELECT CAST(NULL AS BIGINT) AS Revenue, CAST(NULL AS BIGINT) AS Units_Sold, "
        "CAST(NULL AS DOUBLE) AS RevPerUnit, CAST(NULL AS BIGINT) AS dim_branch_key, "
        "CAST(NULL AS BIGINT) AS dim_dealer_key, CAST(NULL AS BIGINT) AS dim_model_key, "
        "CAST(NULL AS BIGINT) AS dim_date_key WHERE false")


def incremental_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every batch one at a time and report what each batch changed."""
    bronze = read_bronze(spark, root)
    wh = new_warehouse(spark)
    reports = load_pending(wh, bronze, one_at_a_time=True)
    return reports_frame(spark, reports)


def replay_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Load every batch, load the latest once more, and return its silver rows."""
    bronze = read_bronze(spark, root)
    wh = loaded_warehouse(spark, root)
    batches = batch_ids_of(bronze)
    if not batches:
        return wh.silver([])
    load_batches(wh, bronze, batches[-1:])
    return wh.silver(batches[-1:])


def restart_after_stop(spark: SparkSession, root: str, stop_table: str = "dim_dealer",
                       stop_batch: int | None = None) -> DataFrame:
    """Load batch by batch, stop right after one table write, run again; return the fact.

    The stop defaults to the dealer dimension's write of the middle batch.
    The second run resumes after the last saved mark and finishes the load.
    """
    bronze = read_bronze(spark, root)
    wh = new_warehouse(spark)
    batches = batch_ids_of(bronze)
    if batches:
        at = stop_batch if stop_batch is not None else batches[len(batches) // 2]
        try:
            load_pending(wh, bronze, one_at_a_time=True, hook=stop_after(stop_table, at))
        except LoadStopped as stopped:
            log.info("%s; running the load again", stopped)
        load_pending(wh, bronze, one_at_a_time=True)
    fact = wh.fact()
    return fact if fact is not None else _empty_fact(spark)


def backfill_missed_batches(spark: SparkSession, root: str, first: int = 13, last: int = 24) -> DataFrame:
    """Load all batches but ``first`` to ``last``, then those; return the fact with names.

    Later figures and names stay, whatever the order of loading; ids that only
    the missed batches carry are keyed last.
    """
    bronze = read_bronze(spark, root)
    wh = new_warehouse(spark)
    batches = batch_ids_of(bronze)
    missed = [b for b in batches if first <= b <= last]
    for group in ([b for b in batches if b not in missed], missed):
        if group:
            load_batches(wh, bronze, group)
    fact = wh.fact()
    if fact is None:
        fact = _empty_fact(spark)
        return fact.select(*(F.lit(None).cast("string").alias(c) for c in ("BranchName", "DealerName")), *fact.columns)
    named = (fact.join(wh.dimension(DIM_BRANCH).select("dim_branch_key", "BranchName"), "dim_branch_key", "left")
             .join(wh.dimension(DIM_DEALER).select("dim_dealer_key", "DealerName"), "dim_dealer_key", "left"))
    return named.select("BranchName", "DealerName", "Revenue", "Units_Sold", "RevPerUnit",
                        "dim_branch_key", "dim_dealer_key", "dim_model_key", "dim_date_key")


def dim_branch_from_legacy(spark: SparkSession, root: str, from_batch: int = 13) -> DataFrame:
    """Continue a branch dimension left by an older loader with later batches.

    Legacy rows keep their keys (gaps included) and column order; ids that
    reappear take their latest name, and every row holding such an id is
    updated; new ids are keyed after the legacy maximum.  Legacy ids keyed
    more than once are written to a table of their own, which the log names.
    """
    legacy = read_table(spark, root, "legacy_dim_branch")
    repeated = repeated_keys(legacy.where(F.col("Branch_ID").isNotNull()), ["Branch_ID"])
    report = scratch_path(spark, "legacy-branches-keyed-more-than-once")
    repeated.write.parquet(report)
    log.warning("legacy dim_branch ids keyed more than once, with their counts: %s", report)
    later = read_bronze(spark, root).where(F.col("batch_id") >= from_batch)
    table = upsert_dimension(legacy, members(later, DIM_BRANCH), DIM_BRANCH)
    return table.select(*legacy.columns)


def dim_dealer_as_of_batch(spark: SparkSession, root: str, batch_id: int = 24) -> DataFrame:
    """The dealer dimension as it stood right after ``batch_id`` was loaded."""
    upto = read_bronze(spark, root).where(F.col("batch_id") <= batch_id)
    return build_dimension(upto, DIM_DEALER)


# -- reference SQL ------------------------------------------------------------------

def _dimension_sql(id_col: str, attr: str | None, key: str) -> str:
    if attr is None:
        return member_keys_sql(id_col, key)
    return f"""
SELECT k.{id_col}, n.{attr}, k.{key}
FROM ({member_keys_sql(id_col, key)}) k JOIN ({member_latest_sql(id_col, attr)}) n
  ON k.{id_col} = n.{id_col}
"""


DIM_BRANCH_SQL = _dimension_sql("Branch_ID", "BranchName", "dim_branch_key")
DIM_DEALER_SQL = _dimension_sql("Dealer_ID", "DealerName", "dim_dealer_key")
DIM_DATE_SQL = member_keys_sql("Date_ID", "dim_date_key")
DIM_MODEL_SQL = f"""
SELECT Model_ID, split_part(Model_ID, '-', 1) AS model_category, dim_model_key
FROM ({member_keys_sql("Model_ID", "dim_model_key")}) k
"""


def fact_sql(keys_sql) -> str:
    return f"""
SELECT c.Revenue, c.Units_Sold, c.RevPerUnit, b.dim_branch_key, d.dim_dealer_key,
       m.dim_model_key, t.dim_date_key
FROM ({CURRENT_SALES_SQL}) c
LEFT JOIN ({keys_sql("Branch_ID", "dim_branch_key")}) b ON c.Branch_ID = b.Branch_ID
LEFT JOIN ({keys_sql("Dealer_ID", "dim_dealer_key")}) d ON c.Dealer_ID = d.Dealer_ID
LEFT JOIN ({keys_sql("Model_ID", "dim_model_key")}) m ON c.Model_ID = m.Model_ID
LEFT JOIN ({keys_sql("Date_ID", "dim_date_key")}) t ON c.Date_ID = t.Date_ID
"""


def _id_order_keys_sql(id_col: str, key: str) -> str:
    return f"""
SELECT {id_col}, CAST(row_number() OVER (ORDER BY {id_col}) AS BIGINT) AS {key}
FROM (SELECT DISTINCT {id_col} FROM carsales_bronze WHERE {id_col} IS NOT NULL) d
"""


FACT_SALES_UPSERT_SQL = fact_sql(member_keys_sql)
INITIAL_FULL_LOAD_SQL = fact_sql(_id_order_keys_sql)

DIM_DEALER_AS_OF_BATCH_SQL = DIM_DEALER_SQL.replace(
    "FROM carsales_bronze", "FROM (SELECT * FROM carsales_bronze WHERE batch_id <= 24) b")

REPLAY_LATEST_BATCH_SQL = f"""
SELECT * FROM ({SILVER_SQL}) s WHERE batch_id = (SELECT max(batch_id) FROM carsales_bronze)
"""

INCREMENTAL_BATCH_LOAD_SQL = """
WITH grains AS (
  SELECT DISTINCT batch_id, Branch_ID, Dealer_ID, Model_ID, Date_ID FROM carsales_bronze),
firsts AS (
  SELECT batch_id, Branch_ID, Dealer_ID, Model_ID, Date_ID,
         min(batch_id) OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID) AS first_batch
  FROM grains),
per_batch AS (
  SELECT batch_id, count(*) AS silver_rows,
         count(*) FILTER (WHERE batch_id = first_batch) AS fact_inserted
  FROM firsts GROUP BY batch_id),
ids AS (
  SELECT 'branch' AS dim, Branch_ID AS id, min(batch_id) AS fb FROM carsales_bronze
  WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID
  UNION ALL SELECT 'dealer', Dealer_ID, min(batch_id) FROM carsales_bronze
  WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID
  UNION ALL SELECT 'model', Model_ID, min(batch_id) FROM carsales_bronze
  WHERE Model_ID IS NOT NULL GROUP BY Model_ID
  UNION ALL SELECT 'date', Date_ID, min(batch_id) FROM carsales_bronze
  WHERE Date_ID IS NOT NULL GROUP BY Date_ID),
new_ids AS (
  SELECT fb AS batch_id,
         count(*) FILTER (WHERE dim = 'branch') AS new_branches,
         count(*) FILTER (WHERE dim = 'dealer') AS new_dealers,
         count(*) FILTER (WHERE dim = 'model') AS new_models,
         count(*) FILTER (WHERE dim = 'date') AS new_dates
  FROM ids GROUP BY fb),
marks AS (
  SELECT batch_id, max(max(updated_at)) OVER (ORDER BY batch_id) AS mark
  FROM carsales_bronze GROUP BY batch_id)
SELECT p.batch_id, p.silver_rows, p.fact_inserted, p.silver_rows - p.fact_inserted AS fact_updated,
       coalesce(n.new_branches, 0) AS new_branches, coalesce(n.new_dealers, 0) AS new_dealers,
       coalesce(n.new_models, 0) AS new_models, coalesce(n.new_dates, 0) AS new_dates, m.mark
FROM per_batch p LEFT JOIN new_ids n ON p.batch_id = n.batch_id
JOIN marks m ON p.batch_id = m.batch_id
"""

_LATER = "(SELECT * FROM carsales_bronze WHERE batch_id >= 13) s"

DIM_BRANCH_FROM_LEGACY_SQL = f"""
WITH lat AS ({member_latest_sql("Branch_ID", "BranchName").replace("FROM carsales_bronze", "FROM " + _LATER)}),
fb AS (SELECT Branch_ID, min(batch_id) AS fb FROM {_LATER}
       WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID),
mx AS (SELECT max(dim_branch_key) AS m FROM legacy_dim_branch)
SELECT l.Branch_ID, CASE WHEN lat.Branch_ID IS NOT NULL THEN lat.BranchName ELSE l.BranchName END
         AS BranchName, l.dim_branch_key
FROM legacy_dim_branch l LEFT JOIN lat ON l.Branch_ID = lat.Branch_ID
UNION ALL
SELECT fb.Branch_ID, lat.BranchName,
       mx.m + row_number() OVER (ORDER BY fb.fb, fb.Branch_ID) AS dim_branch_key
FROM fb JOIN lat ON fb.Branch_ID = lat.Branch_ID CROSS JOIN mx
WHERE fb.Branch_ID NOT IN (SELECT Branch_ID FROM legacy_dim_branch WHERE Branch_ID IS NOT NULL)
"""
