"""Loads that take their rows another way: by change time, from all sources, or over an older loader's warehouse."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.operators.dimension import DimensionSpec
from starsmith.plans.gold import FACT_SALES_UPSERT_SQL, fact_sql, new_warehouse
from starsmith.plans.ingest import land, land_api_responses, land_csv_lines
from starsmith.plans.load import DIM_BRANCH, BatchReport, Warehouse, WriteHook, batch_ids_of, load_batches, load_pending
from starsmith.plans.sql import member_keys_sql
from starsmith.schemas import BRONZE_FIELDS
from starsmith.session import scratch_path
from starsmith.sources.tables import read_bronze, read_table

FIRST_YEAR = 2021  # batch 1 is January of this year


# -- rows changed since the saved mark ---------------------------------------------------

def changed_rows(landed: DataFrame, last_batch: int | None, mark, lookback: timedelta) -> DataFrame:
    """The rows of ``landed`` that a load takes which runs after each new batch.

    A batch that landed after ``last_batch`` is measured against the mark as it
    stood when it landed: the greatest ``updated_at`` of everything before it.
    Rows of older batches are taken again if they lie within the look-back.
    """
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    saved = F.lit(mark).cast("timestamp")
    newest = landed.groupBy("batch_id").agg(F.max("updated_at").alias("newest"))
    marks = newest.select("batch_id", F.greatest(saved, F.max("newest").over(earlier)).alias("__mark"))
    if last_batch is not None:
        marks = marks.withColumn("__mark", F.when(F.col("batch_id") <= last_batch, saved).otherwise(F.col("__mark")))
        landed = landed.where(F.col("updated_at") > F.lit(mark - lookback))  # holds for all taken rows, and reaches the scan
    taken = F.col("__mark").isNull() | (F.col("updated_at") > F.col("__mark") - F.lit(lookback))
    return landed.join(F.broadcast(marks), "batch_id").where(taken).select(*landed.columns)


def load_changed(wh: Warehouse, landed: DataFrame, lookback: timedelta, hook: WriteHook | None = None) -> BatchReport | None:
    """Load what changed since the saved mark into silver and gold, then save the new mark.

    The mark is saved last, so a load that stops leaves it as it was and the next
    one takes the same rows again, which changes nothing that was written.
    """
    rows = changed_rows(landed, *wh.saved_mark(), lookback)
    batches = batch_ids_of(rows)
    return load_batches(wh, rows, batches, hook, merge=True) if batches else None


def watermark_load(spark: SparkSession, root: str, lookback: timedelta = timedelta(days=3)) -> DataFrame:
    """The fact after loading changed rows only, first of the first batch, then of all that landed since."""
    bronze = read_bronze(spark, root)
    wh = new_warehouse(spark)
    for landed in (bronze.where(F.col("batch_id") == bronze.select(F.min("batch_id")).scalar()), bronze):
        load_changed(wh, landed, lookback)
    return wh.fact()


WATERMARK_LOAD_SQL = f"""
WITH marks AS (
  SELECT batch_id, max(max(updated_at)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM carsales_bronze GROUP BY batch_id),
taken AS (SELECT b.* FROM carsales_bronze b JOIN marks m ON b.batch_id = m.batch_id
          WHERE mark IS NULL OR updated_at > mark - INTERVAL 3 DAYS)
{FACT_SALES_UPSERT_SQL.replace("FROM carsales_bronze", "FROM taken")}
"""


# -- all sources -------------------------------------------------------------------------

def _month_number(year: Column, month: Column) -> Column:
    return ((year - FIRST_YEAR) * 12 + month).cast("int")


def csv_as_bronze(rows: DataFrame) -> DataFrame:
    """Landed CSV rows in bronze's columns; the batch is the month of the upload folder."""
    folder = [F.regexp_extract("file_name", r"^inbound/([0-9]{4})/([0-9]{2})/", k).cast("int") for k in (1, 2)]
    return _as_bronze(rows.withColumns({"batch_id": _month_number(*folder), "source_file": F.col("file_name")}))


def api_as_bronze(rows: DataFrame) -> DataFrame:
    """Landed API rows (with fetched_at and endpoint) in bronze's columns; the batch is the month of the fetch in UTC."""
    fetched = F.to_utc_timestamp("fetched_at", F.current_timezone())
    return _as_bronze(rows.withColumns({
        "batch_id": _month_number(F.year(fetched), F.month(fetched)), "source_file": F.col("endpoint"),
        "Day": F.day("sale_date"), "Month": F.month("sale_date"), "Year": F.year("sale_date")}))


def _as_bronze(rows: DataFrame) -> DataFrame:
    return rows.select(*((F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in BRONZE_FIELDS))


def land_all_sources(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The landed table, the uploaded CSV files and the saved API responses as one bronze table below ``folder``.

    Invalid lines and unreadable responses are set aside there with their reasons.
    """
    csv = land_csv_lines(read_table(spark, root, "carsales_csv_lines"), f"{folder}/csv", f"{folder}/csv-set-aside")
    api = land_api_responses(read_table(spark, root, "carsales_api_json"), f"{folder}/api", f"{folder}/api-set-aside", ["fetched_at", "endpoint"])
    return land(_as_bronze(read_bronze(spark, root)).unionByName(csv_as_bronze(csv)).unionByName(api_as_bronze(api)), f"{folder}/bronze")


def all_sources_load(spark: SparkSession, root: str) -> DataFrame:
    """The fact over the sales of all three sources; a sale that several of them hold counts once."""
    bronze = land_all_sources(spark, root, scratch_path(spark, "all-sources"))
    wh = new_warehouse(spark)
    load_batches(wh, bronze, batch_ids_of(bronze)[:1])
    load_pending(wh, bronze, one_at_a_time=False)
    return wh.fact()


# -- an older loader's warehouse ---------------------------------------------------------

def take_over_dimension(wh: Warehouse, spec: DimensionSpec, legacy: DataFrame) -> None:
    """Start a dimension from an older loader's rows, one per business id.

    An id keeps its smallest key and the attributes that came with its greatest.
    All other keys are listed as retired, each with the key that replaces it (NULL
    for a row without an id), and are never given again.
    """
    bk, key = spec.business_key, spec.key
    kept = legacy.where(F.col(bk).isNotNull()).groupBy(bk).agg(*(F.max_by(a, key).alias(a) for a in spec.attributes), F.min(key).alias(key))
    wh.gold.write(spec.name, kept.select(*spec.columns))
    replaced = legacy.select(bk, key).join(kept.select(bk, F.col(key).alias("replaced_by")), bk, "left")
    wh.state.write(f"retired_{spec.name}", replaced.where(~F.col(key).eqNullSafe(F.col("replaced_by"))))


def legacy_warehouse_takeover(spark: SparkSession, root: str, from_batch: int = 13) -> DataFrame:
    """The fact of ``from_batch`` onward over the branch keys of an older loader's warehouse."""
    wh = new_warehouse(spark)
    take_over_dimension(wh, DIM_BRANCH, read_table(spark, root, "legacy_dim_branch"))
    later = read_bronze(spark, root).where(F.col("batch_id") >= from_batch)
    load_batches(wh, later, batch_ids_of(later)[:1])
    load_pending(wh, later, one_at_a_time=False)
    return wh.fact()


def _taken_over_keys_sql(id_col: str, key: str) -> str:
    if id_col != "Branch_ID":
        return member_keys_sql(id_col, key)
    return """
SELECT Branch_ID, min(dim_branch_key) AS dim_branch_key FROM legacy_dim_branch WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID
UNION ALL
SELECT Branch_ID, (SELECT max(dim_branch_key) FROM legacy_dim_branch) + row_number() OVER (ORDER BY min(batch_id), Branch_ID)
FROM carsales_bronze WHERE Branch_ID NOT IN (SELECT Branch_ID FROM legacy_dim_branch WHERE Branch_ID IS NOT NULL) GROUP BY Branch_ID
"""


LEGACY_WAREHOUSE_TAKEOVER_SQL = fact_sql(_taken_over_keys_sql).replace(
    "FROM carsales_bronze", "FROM (SELECT * FROM carsales_bronze WHERE batch_id >= 13) later")
