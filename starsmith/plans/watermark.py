"""High-water marks: selecting changed rows, resuming after failures, finding late rows.

A watermark load takes the rows whose ``updated_at`` lies after the last
successful load's mark and at or before the new mark (the greatest
``updated_at`` now present).  Both bounds are plain literals in the filter, so
Spark pushes them into the Parquet scan and skips row groups outside the
window.  The new mark is recorded only after the extracted rows have been
loaded into gold (:meth:`starsmith.plans.load.Warehouse.save_mark` runs last).

A row that lands late with a time stamp at or below the saved mark is missed by
a plain watermark load; the look-back variant re-reads a window before the
mark, :func:`late_rows` reports such rows, and :func:`lookback_costs` says what
each length of the window would miss and read again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.plans.sql import BRONZE_COLUMNS_SQL
from starsmith.sources.tables import read_bronze, read_table

SUCCEEDED = "succeeded"
OPEN_STATUSES = ("failed", "running")


def last_success_mark(runs: DataFrame, source: str):
    """The greatest ``mark_to`` of the source's succeeded runs, or None."""
    return (runs.where((F.col("source") == source) & (F.col("status") == SUCCEEDED))
            .agg(F.max("mark_to")).first()[0])


def next_mark(df: DataFrame, column: str = "updated_at"):
    return df.agg(F.max(column)).first()[0]


def extract_changed(df: DataFrame, last, mark, column: str = "updated_at",
                    lookback: timedelta | None = None) -> DataFrame:
    """Rows with ``column`` in (last - lookback, mark]; everything up to ``mark`` when no last."""
    cond = F.col(column) <= F.lit(mark)
    if last is not None:
        low = last - lookback if lookback else last
        cond = (F.col(column) > F.lit(low)) & cond
    return df.where(cond).withColumn("next_mark", F.lit(mark).cast("timestamp"))


def _extract(spark: SparkSession, root: str, lookback: timedelta | None) -> DataFrame:
    bronze = read_bronze(spark, root)
    runs = read_table(spark, root, "load_runs")
    last = last_success_mark(runs, "carsales_bronze")
    mark = next_mark(bronze)
    if mark is None:
        return bronze.where(F.lit(False)).withColumn("next_mark", F.lit(None).cast("timestamp"))
    return extract_changed(bronze, last, mark, lookback=lookback)


def watermark_extract(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows changed since the last successful load's mark, with the next mark."""
    return _extract(spark, root, None)


def watermark_lookback_extract(spark: SparkSession, root: str,
                               lookback: timedelta = timedelta(days=3)) -> DataFrame:
    """As :func:`watermark_extract`, re-reading ``lookback`` before the last mark."""
    return _extract(spark, root, lookback)


_EXTRACT_SQL = f"""
WITH last AS (SELECT max(mark_to) AS m FROM load_runs
              WHERE source = 'carsales_bronze' AND status = 'succeeded'),
nxt AS (SELECT max(updated_at) AS m FROM carsales_bronze)
SELECT {BRONZE_COLUMNS_SQL}, nxt.m AS next_mark
FROM carsales_bronze, last, nxt
WHERE updated_at <= nxt.m AND (last.m IS NULL OR updated_at > last.m - {{lookback}})
"""
WATERMARK_EXTRACT_SQL = _EXTRACT_SQL.format(lookback="INTERVAL 0 DAYS")
WATERMARK_LOOKBACK_EXTRACT_SQL = _EXTRACT_SQL.format(lookback="INTERVAL 3 DAYS")


def resume_points(runs: DataFrame) -> DataFrame:
    """Per source: where the next load resumes, and how many attempts are still open."""
    succeeded = (runs.where(F.col("status") == SUCCEEDED).groupBy("source")
                 .agg(F.max("mark_to").alias("resume_mark"),
                      F.max_by("batch_id", "run_id").alias("last_batch"),
                      F.max("run_id").alias("__last_run")))
    sources = runs.select("source").distinct()
    with_last = sources.join(succeeded, on="source", how="left")
    attempts = runs.where(F.col("status").isin(*OPEN_STATUSES)).select(
        "source", F.col("run_id").alias("__run"))
    opened = (attempts.join(with_last.select("source", "__last_run"), on="source")
              .where(F.col("__last_run").isNull() | (F.col("__run") > F.col("__last_run")))
              .groupBy("source").agg(F.count(F.lit(1)).alias("open_attempts")))
    return (with_last.join(opened, on="source", how="left")
            .select("source", "resume_mark", "last_batch",
                    F.coalesce("open_attempts", F.lit(0)).cast("long").alias("open_attempts")))


def resume_from_run_log(spark: SparkSession, root: str) -> DataFrame:
    """For each source in the run log, where the next load must resume."""
    return resume_points(read_table(spark, root, "load_runs"))


RESUME_FROM_RUN_LOG_SQL = """
WITH s AS (
  SELECT source, max(mark_to) AS resume_mark, arg_max(batch_id, run_id) AS last_batch,
         max(run_id) AS last_run
  FROM load_runs WHERE status = 'succeeded' GROUP BY source),
src AS (SELECT DISTINCT source FROM load_runs)
SELECT src.source, s.resume_mark, s.last_batch,
       (SELECT count(*) FROM load_runs r WHERE r.source = src.source
          AND r.status IN ('failed', 'running')
          AND (s.last_run IS NULL OR r.run_id > s.last_run)) AS open_attempts
FROM src LEFT JOIN s ON src.source = s.source
"""


def prior_marks(bronze: DataFrame) -> DataFrame:
    """Per batch, the greatest ``updated_at`` of all earlier batches (NULL for the first).

    A window over the per-batch aggregate, whose size is the number of
    batches, not the number of rows.
    """
    per_batch = bronze.groupBy("batch_id").agg(F.max("updated_at").alias("__batch_max"))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch_id", F.max("__batch_max").over(w).alias("prior_mark"))


def late_rows(bronze: DataFrame) -> DataFrame:
    """Rows stamped at or before the mark of the batches loaded before theirs."""
    marks = F.broadcast(prior_marks(bronze))
    return (bronze.join(marks, on="batch_id")
            .where(F.col("updated_at") <= F.col("prior_mark"))
            .select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "batch_id", "updated_at",
                    "prior_mark"))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows that landed after a mark covering their time stamp."""
    return late_rows(read_bronze(spark, root))


LATE_ROWS_REPORT_SQL = """
WITH pb AS (SELECT batch_id, max(updated_at) AS m FROM carsales_bronze GROUP BY batch_id),
pm AS (SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND 1 PRECEDING) AS prior_mark FROM pb)
SELECT b.Branch_ID, b.Dealer_ID, b.Model_ID, b.Date_ID, b.batch_id, b.updated_at, pm.prior_mark
FROM carsales_bronze b JOIN pm ON b.batch_id = pm.batch_id WHERE b.updated_at <= pm.prior_mark
"""


DAY = 86_400_000_000  # microseconds


def lookback_costs(bronze: DataFrame) -> DataFrame:
    """Per look-back in whole days what loads by change time would still miss and read again.

    One load runs after each batch and takes what lies after its mark less the
    look-back; the first takes everything.  The days run from 0 to the fewest that
    miss nothing.  A row meets only the loads whose look-back can reach its day, so
    the work grows with what would be read again, not with rows times loads.
    """
    spark = bronze.sparkSession
    micros = F.unix_micros("updated_at")
    marks = prior_marks(bronze).where("prior_mark is not null").select("batch_id", F.unix_micros("prior_mark").alias("mark"))
    rows = bronze.groupBy("batch_id", micros.alias("changed")).agg(F.count(F.lit(1)).alias("rows"))
    # A late row is missed by every look-back of at most this many whole days.
    late = (rows.join(marks, "batch_id").where("changed <= mark")
            .groupBy(F.floor((F.col("mark") - F.col("changed")) / F.lit(DAY)).cast("int").alias("days")).agg(F.sum("rows").alias("missed")).checkpoint())
    longest = late.agg(F.max("days")).first()[0]
    last = 0 if longest is None else longest + 1
    day = F.floor(F.col("mark") / F.lit(DAY))
    reach = marks.select(F.col("batch_id").alias("load"), "mark", F.explode(F.sequence(day - last, day)).alias("day"))
    # The fewest days with which a later load reads the row again.
    needed = F.floor((F.col("mark") - F.col("changed")) / F.lit(DAY)).cast("int") + 1
    again = (rows.withColumn("day", F.floor(F.col("changed") / F.lit(DAY))).join(reach, "day").where("load > batch_id")
             .groupBy(needed.alias("days")).agg(F.sum("rows").alias("reread")))
    by_days = Window.orderBy("days")
    days = spark.range(last + 1).select(F.col("id").cast("int").alias("days"))
    found = days.join(late, "days", "left").join(again, "days", "left").coalesce(1)  # one row a day
    return found.select(
        F.col("days").alias("lookback_days"),
        F.coalesce(F.sum("missed").over(by_days.rowsBetween(0, Window.unboundedFollowing)), F.lit(0)).alias("missed"),
        F.coalesce(F.sum("reread").over(by_days.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("reread"))


def lookback_choice(spark: SparkSession, root: str) -> DataFrame:
    """What each look-back would miss and read again, to choose the one for :func:`watermark_lookback_extract`."""
    return lookback_costs(read_bronze(spark, root))


LOOKBACK_CHOICE_SQL = """
WITH pb AS (SELECT batch_id, max(updated_at) AS m FROM carsales_bronze GROUP BY batch_id),
pm AS (SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM pb),
late AS (SELECT mark - updated_at AS behind FROM carsales_bronze JOIN pm USING (batch_id) WHERE updated_at <= mark),
days AS (SELECT d FROM range(10000) r(d) WHERE d = 0 OR EXISTS (SELECT 1 FROM late WHERE behind >= to_days(CAST(d - 1 AS INTEGER))))
SELECT CAST(d AS INTEGER) AS lookback_days, (SELECT count(*) FROM late WHERE behind >= to_days(CAST(d AS INTEGER))) AS missed,
       (SELECT count(*) FROM carsales_bronze b JOIN pm ON pm.batch_id > b.batch_id AND b.updated_at > pm.mark - to_days(CAST(d AS INTEGER))) AS reread
FROM days
"""
