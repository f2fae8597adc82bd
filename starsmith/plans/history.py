"""What the warehouse remembers: its load log, earlier versions of the fact, sizes, restated revenue."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.plans.gold import FACT_SALES_UPSERT_SQL, new_warehouse
from starsmith.plans.load import LoadStopped, load_batches, load_pending, stop_after
from starsmith.plans.silver import silver_rows
from starsmith.plans.sql import SILVER_SQL
from starsmith.schemas import GRAIN
from starsmith.sources.tables import read_bronze

log = logging.getLogger(__name__)


def load_run_report(spark: SparkSession, root: str, stopped_batch: int = 24) -> DataFrame:
    """The loader's log of a load that was stopped once, right after a batch's silver was written, and started again."""
    bronze = read_bronze(spark, root)
    wh = new_warehouse(spark)
    load_pending(wh, bronze, one_at_a_time=False, up_to=stopped_batch - 1)
    try:
        load_batches(wh, bronze, [stopped_batch], stop_after("silver", stopped_batch))
    except LoadStopped as stopped:
        log.info("%s; running the load again", stopped)
    load_pending(wh, bronze, one_at_a_time=False)
    return wh.log.table().select("batch_id", "attempt", "tables_written", "rows", "mark", "status")


LOAD_RUN_REPORT_SQL = """
WITH grains AS (SELECT DISTINCT batch_id, Branch_ID, Dealer_ID, Model_ID, Date_ID FROM carsales_bronze),
sizes AS (SELECT batch_id, count(*) AS n FROM grains GROUP BY batch_id),
marks AS (SELECT batch_id, max(max(updated_at)) OVER (ORDER BY batch_id) AS mark FROM carsales_bronze GROUP BY batch_id)
SELECT batch_id, CASE WHEN batch_id = 24 THEN 2 ELSE 1 END AS attempt,
       ['dim_branch', 'dim_date', 'dim_dealer', 'dim_model', 'factsales', 'silver'] AS tables_written, n AS rows, mark, 'succeeded' AS status
FROM sizes JOIN marks USING (batch_id)
UNION ALL SELECT batch_id, 1, ['silver'], n, NULL, 'failed' FROM sizes WHERE batch_id = 24
"""


def fact_as_of_batch(spark: SparkSession, root: str, batch_id: int = 24) -> DataFrame:
    """The sales fact as committed right after ``batch_id``, read after all later batches were loaded too."""
    bronze = read_bronze(spark, root)
    wh = new_warehouse(spark)
    load_pending(wh, bronze, one_at_a_time=False, up_to=batch_id)
    load_pending(wh, bronze, one_at_a_time=False)
    return wh.fact_as_of(batch_id)


FACT_AS_OF_BATCH_SQL = FACT_SALES_UPSERT_SQL.replace("FROM carsales_bronze", "FROM (SELECT * FROM carsales_bronze WHERE batch_id <= 24) b")


def silver_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and stored bytes of each batch's silver partition."""
    wh = new_warehouse(spark)
    wh.write_silver(silver_rows(read_bronze(spark, root)))
    return wh.silver_sizes()


# Without the bytes, which depend on how the files were written.
SILVER_PARTITION_ROWS_SQL = f"SELECT batch_id, count(*) AS rows FROM ({SILVER_SQL}) s GROUP BY batch_id"


def restated_revenue(silver: DataFrame) -> DataFrame:
    """Per batch and sale month the revenue of new sales, and by how much later versions corrected it.

    ``silver`` has one version of a sale per batch.  A correction adds its own
    revenue in its month and takes away the replaced version's in that one's month.
    NULL revenue counts as 0, and a NULL year or month is a month of its own.
    """
    versions = Window.partitionBy(*GRAIN).orderBy("batch_id")
    month = F.struct("Year", "Month", F.coalesce("Revenue", F.lit(0)).alias("revenue"))
    both = silver.select("batch_id", month.alias("now"), F.lag(month).over(versions).alias("before"))
    zero, first = F.lit(0).cast("long"), F.col("before").isNull()
    now = F.struct("now.Year", "now.Month", F.when(first, F.col("now.revenue")).otherwise(zero).alias("new_revenue"),
                   F.when(first, zero).otherwise(F.col("now.revenue")).alias("correction"))
    replaced = F.struct("before.Year", "before.Month", zero.alias("new_revenue"), (-F.col("before.revenue")).alias("correction"))
    changes = both.select("batch_id", F.inline(F.when(first, F.array(now)).otherwise(F.array(now, replaced))))
    return changes.groupBy("batch_id", "Year", "Month").agg(F.sum("new_revenue").alias("new_revenue"), F.sum("correction").alias("correction"))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each batch changed the revenue of every sale month."""
    return restated_revenue(silver_rows(read_bronze(spark, root)))


REVENUE_RESTATEMENTS_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER g AS version, lag(Revenue) OVER g AS old_revenue, lag(Year) OVER g AS old_year, lag(Month) OVER g AS old_month
  FROM ({SILVER_SQL}) s
  WINDOW g AS (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID ORDER BY batch_id)),
changes AS (
  SELECT batch_id, Year, Month, CASE WHEN version = 1 THEN Revenue END AS new_revenue, CASE WHEN version > 1 THEN Revenue END AS correction FROM v
  UNION ALL SELECT batch_id, old_year, old_month, NULL, -old_revenue FROM v WHERE version > 1)
SELECT batch_id, Year, Month, CAST(coalesce(sum(new_revenue), 0) AS BIGINT) AS new_revenue, CAST(coalesce(sum(correction), 0) AS BIGINT) AS correction
FROM changes GROUP BY batch_id, Year, Month
"""
