"""Structured Streaming over landed bronze files.

Bronze files are read as a file stream with the declared schema; each
micro-batch is handled by ``foreachBatch`` with the same operators as the
batch load.  Exactly-once comes from two things: the stream's checkpoint
records which files each epoch read, and every table a micro-batch writes is
either merged idempotently (silver) or written as the epoch's own version
(state tables), so a replayed epoch recomputes identical contents and writes
nothing new.

Rows arrive in ascending ``batch_id``; one load batch may span several
micro-batches.  The fact stream therefore loads a batch into the dimensions
and the fact only once it is complete, that is once a later batch has
arrived, or when the caller closes the stream's input; keys then do not
depend on where micro-batch boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsmith.functions.columns import latest_first
from starsmith.operators.dedupe import first_per_group
from starsmith.operators.merge import key_condition
from starsmith.plans.load import Warehouse, batch_ids_of, load_gold, write_silver_batches
from starsmith.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, GRAIN
from starsmith.sources.store import VersionedStore


def read_bronze_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of bronze Parquet files under ``path`` (partition folders allowed)."""
    reader = spark.readStream.schema(BRONZE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(*BRONZE_COLUMNS)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# -- silver ------------------------------------------------------------------------------

def silver_stream(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Keep silver current: each micro-batch is merged into its batches' partitions."""
    wh = Warehouse(spark, warehouse)

    def handle(rows: DataFrame, epoch: int) -> None:
        ids = batch_ids_of(rows)
        if ids:
            write_silver_batches(wh, rows, ids, merge=True)

    return _start(read_bronze_stream(spark, source, max_files_per_trigger), handle,
                  checkpoint, available_now)


# -- dimensions and fact -------------------------------------------------------------------

def close_batches(wh: Warehouse, final: bool = False) -> list[int]:
    """Load into gold every complete silver batch not loaded yet; return those batches.

    A batch is complete once a later batch has a silver partition, or when
    ``final`` says no more rows will arrive.
    """
    last, _ = wh.saved_mark()
    present = wh.silver_batches()
    if not present:
        return []
    newest = present[-1]
    todo = [b for b in present if (last is None or b > last) and (final or b < newest)]
    if todo:
        # Several complete batches load as one catch-up load, which gives the
        # same tables as loading them one at a time.
        load_gold(wh, todo)
    return todo


def fact_stream(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Upsert dimensions, then the fact, from arriving bronze rows, batch by complete batch."""
    wh = Warehouse(spark, warehouse)

    def handle(rows: DataFrame, epoch: int) -> None:
        ids = batch_ids_of(rows)
        if ids:
            write_silver_batches(wh, rows, ids, merge=True)
        close_batches(wh)

    return _start(read_bronze_stream(spark, source, max_files_per_trigger), handle,
                  checkpoint, available_now)


# -- the units report ------------------------------------------------------------------------

CURRENT = "current_sales"
UNITS = "units_by_year_branch"


def _deltas(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(
        "Year", "BranchName",
        (F.coalesce(F.col("Units_Sold"), F.lit(0)) * sign).alias("units"),
        (F.col("Units_Sold").isNotNull().cast("long") * sign).alias("units_n"),
        F.lit(sign).cast("long").alias("rows_n"))


def apply_units_epoch(state: VersionedStore, rows: DataFrame, epoch: int) -> None:
    """Fold one micro-batch into the current sales and the units report.

    Only the grains the micro-batch touches are recomputed: their previous
    current rows are subtracted from the report and their new current rows
    added, so a correction replaces the earlier figure instead of adding to it.
    The new current rows alone are written, as version ``epoch + 1``; a sale's
    current row is the latest over all versions.  Everything is computed from the
    versions up to ``epoch``, so a replayed epoch changes nothing.
    """
    earlier = state.read_all(CURRENT, at_most=epoch)
    report = state.read(UNITS, at_most=epoch)
    incoming = rows.select(*BRONZE_COLUMNS)
    if earlier is None:
        before = incoming.limit(0)
    else:
        # Sales of other dates are left out first, where they are read: dates are few, so they go to every task.
        dates = F.broadcast(incoming.select("Date_ID").distinct()).alias("__d")
        near = earlier.alias("__c").join(dates, key_condition("__c", "__d", ["Date_ID"], null_safe=True), "left_semi")
        touched = incoming.select(*GRAIN).distinct().alias("__t")
        known = near.alias("__n").join(touched, key_condition("__n", "__t", GRAIN, null_safe=True), "left_semi")
        before = first_per_group(known, GRAIN, latest_first(GRAIN)).checkpoint()
    state.write(CURRENT, first_per_group(before.unionByName(incoming), GRAIN, latest_first(GRAIN)), version=epoch + 1)
    after = state.read(CURRENT, version=epoch + 1)
    deltas = _deltas(before, -1).unionByName(_deltas(after, 1))
    if report is not None:
        deltas = deltas.unionByName(report.select("Year", "BranchName", "units", "units_n",
                                                  "rows_n"))
    new_report = (deltas.groupBy("Year", "BranchName")
                  .agg(F.sum("units").alias("units"), F.sum("units_n").alias("units_n"),
                       F.sum("rows_n").alias("rows_n"))
                  .where(F.col("rows_n") > 0))
    state.write(UNITS, new_report.coalesce(1), version=epoch + 1)


def units_report(state: VersionedStore) -> DataFrame | None:
    """The report as it stands: units per year and branch name, NULL when no units are known."""
    report = state.read(UNITS)
    if report is None:
        return None
    return report.select("Year", "BranchName",
                         F.when(F.col("units_n") > 0, F.col("units")).alias("Total_Units"))


def units_stream(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """A units-per-year-and-branch report kept current as bronze rows arrive."""
    state = VersionedStore(spark, state_root)

    def handle(rows: DataFrame, epoch: int) -> None:
        apply_units_epoch(state, rows, epoch)

    return _start(read_bronze_stream(spark, source, max_files_per_trigger), handle,
                  checkpoint, available_now)


# -- late rows -------------------------------------------------------------------------------

BATCH_MARKS = "batch_marks"
ALERTS_PREFIX = "late_alerts_epoch_"


def apply_late_epoch(state: VersionedStore, rows: DataFrame, epoch: int) -> None:
    """Flag the micro-batch's rows stamped at or before the mark of all earlier batches.

    The per-batch greatest ``updated_at`` is kept as a small state table (one
    row per batch).  Rows arrive in ascending batch order, so when a row of
    batch b arrives every earlier batch is complete.  Alerts of an epoch are
    that epoch's own table, written once; a replay finds it and writes nothing.
    """
    marks = state.read(BATCH_MARKS, at_most=epoch)
    mine = rows.groupBy("batch_id").agg(F.max("updated_at").alias("updated_at"))
    known = mine if marks is None else marks.select("batch_id", "updated_at").unionByName(mine)
    per_batch = known.groupBy("batch_id").agg(F.max("updated_at").alias("updated_at"))
    state.write(BATCH_MARKS, per_batch.coalesce(1), version=epoch + 1)
    marks_now = state.read(BATCH_MARKS, version=epoch + 1)
    state.write(f"{ALERTS_PREFIX}{epoch:08d}", late_rows_against(rows, marks_now), version=1)


def late_rows_against(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows stamped at or before the greatest ``updated_at`` of the batches before theirs.

    ``marks`` holds one row per batch, so the window and the broadcast are
    bounded by the number of batches.
    """
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = marks.select("batch_id", F.max("updated_at").over(w).alias("prior_mark"))
    return (rows.join(F.broadcast(prior), on="batch_id")
            .where(F.col("updated_at") <= F.col("prior_mark"))
            .select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "batch_id", "updated_at",
                    "prior_mark"))


def late_alerts(state: VersionedStore) -> DataFrame | None:
    """Every alert written so far, over all epochs."""
    paths = [state.version_path(name, state.latest_version(name))
             for name in sorted(state.children(state.root))
             if name.startswith(ALERTS_PREFIX) and state.exists(name)]
    if not paths:
        return None
    return state.spark.read.parquet(*paths)


def late_alert_stream(spark: SparkSession, source: str, state_root: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Flag, as rows arrive, those a watermark load would miss."""
    state = VersionedStore(spark, state_root)

    def handle(rows: DataFrame, epoch: int) -> None:
        apply_late_epoch(state, rows, epoch)

    return _start(read_bronze_stream(spark, source, max_files_per_trigger), handle,
                  checkpoint, available_now)
