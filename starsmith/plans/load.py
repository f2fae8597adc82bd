"""The incremental load: bronze batch -> silver -> four dimensions -> fact -> saved mark.

A warehouse is one folder:

- ``silver/carsales``   one partition per batch; loading a batch writes a new
  version of its own partition, so a replay never appends a second copy and a
  stopped write leaves the previous rows readable;
- ``gold/<table>``      the dimensions and ``factsales`` as versioned tables
  (see :mod:`starsmith.sources.store`);
- ``state/load_marks``  one row per loaded batch: its high-water mark of
  ``updated_at`` and when it was saved;
- ``state/load_log``    every attempt to load a batch (:mod:`.run_log`).

Each step reads what the previous one wrote, in the order silver, dimensions,
fact, mark; the mark is saved only after every gold table of the batch is
written.  Every step is idempotent, so recovery from a stop at any point is a
re-run: :func:`load_pending` resumes after the last batch with a saved mark.

Loading several batches in one call (a catch-up load) gives the same tables as
loading them one at a time: dimension members are keyed by the first batch
they appear in, and the fact takes each grain's latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsmith.functions.columns import rev_per_unit
from starsmith.operators.dedupe import first_per_group
from starsmith.operators.dimension import FIRST_BATCH, DimensionSpec, members, upsert_dimension
from starsmith.operators.fact import attach_keys, fact_rows
from starsmith.operators.merge import DuplicateMergeKeys
from starsmith.plans.run_log import Attempt, RunLog
from starsmith.plans.silver import silver_rows
from starsmith.schemas import (BRONZE_COLUMNS, FACT_COLUMNS, FACT_KEYS, FACT_MEASURES, GRAIN,
                               SILVER_COLUMNS, SILVER_SCHEMA)
from starsmith.sources.store import PartitionedVersionedStore, VersionedStore

DIM_BRANCH = DimensionSpec("dim_branch", "Branch_ID", ("BranchName",), "dim_branch_key")
DIM_DEALER = DimensionSpec("dim_dealer", "Dealer_ID", ("DealerName",), "dim_dealer_key")
DIM_MODEL = DimensionSpec("dim_model", "Model_ID", ("model_category",), "dim_model_key")
DIM_DATE = DimensionSpec("dim_date", "Date_ID", (), "dim_date_key")
DIMENSIONS = (DIM_BRANCH, DIM_DEALER, DIM_MODEL, DIM_DATE)
FACT_TABLE = "factsales"
MARKS_TABLE = "load_marks"
# The fact is stored in partitions of consecutive date keys; a load rewrites
# only the partitions its sales fall in.  Date keys follow the order in which
# dates first appear, so a batch's sales land in a few recent partitions and
# its corrections in a few older ones.
SILVER_TABLE = "carsales"
SILVER_PART = "silver_batch"
FACT_PART = "fact_part"
FACT_PARTITION_WIDTH = 32
_REPEATED = "fact source repeats a key tuple"


def fact_partition(width: int = FACT_PARTITION_WIDTH):
    """The fact's partition value: the date key's range (a function of the merge key)."""
    return F.floor(F.col("dim_date_key") / width).cast("long")


class LoadStopped(RuntimeError):
    """Raised by a ``stop_after`` hook to stop a load right after a table write."""


@dataclass
class BatchReport:
    batch_id: int
    silver_rows: int
    fact_inserted: int
    fact_updated: int
    new_branches: int
    new_dealers: int
    new_models: int
    new_dates: int
    mark: object


REPORT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("silver_rows", T.LongType()),
    T.StructField("fact_inserted", T.LongType()),
    T.StructField("fact_updated", T.LongType()),
    T.StructField("new_branches", T.LongType()),
    T.StructField("new_dealers", T.LongType()),
    T.StructField("new_models", T.LongType()),
    T.StructField("new_dates", T.LongType()),
    T.StructField("mark", T.TimestampType()),
])

# Called after each table write with (table name, batch ids of the load).
WriteHook = Callable[[str, Sequence[int]], None]


def stop_after(table: str, batch_id: int) -> WriteHook:
    """A hook that stops the load right after ``table`` is written for ``batch_id``."""
    def hook(written: str, batches: Sequence[int]) -> None:
        if written == table and batch_id in batches:
            raise LoadStopped(f"stopped after writing {table} for batch {batch_id}")
    return hook


class Warehouse:
    """The silver, gold and state tables of one load target."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.silvers = PartitionedVersionedStore(spark, f"{self.root}/silver", SILVER_PART)
        self.gold = VersionedStore(spark, f"{self.root}/gold")
        self.state = VersionedStore(spark, f"{self.root}/state")
        self.facts = PartitionedVersionedStore(spark, f"{self.root}/gold", FACT_PART)
        self.log = RunLog(spark, f"{self.root}/state/load_log")
        self._mark = None  # (last batch, mark) as last read or written by this object

    # -- silver ----------------------------------------------------------------
    def write_silver(self, rows: DataFrame, placed: bool = False) -> None:
        """Replace the partitions of the batches that ``rows`` hold, all at once.

        ``placed`` says that each batch's rows lie in few tasks already.
        """
        self.silvers.write(SILVER_TABLE, rows.select(*SILVER_COLUMNS, F.col("batch_id").alias(SILVER_PART)), placed=placed)

    def silver_batches(self) -> list[int]:
        """The batches that silver holds (from the folder listing, no job)."""
        return sorted(map(int, self.silvers.partitions(SILVER_TABLE)))

    def silver(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        df = self.silvers.read(SILVER_TABLE, None if batch_ids is None else list(batch_ids), SILVER_SCHEMA)
        return self.spark.createDataFrame([], SILVER_SCHEMA) if df is None else df

    def silver_stats(self, batch_ids: Sequence[int]) -> dict[int, tuple[int, int | None]]:
        """Per batch its silver rows and their greatest ``updated_at`` in microseconds."""
        found = self.silver(batch_ids).groupBy("batch_id").agg(F.count(F.lit(1)), F.unix_micros(F.max("updated_at")))
        return {r[0]: (r[1], r[2]) for r in found.collect()}

    def silver_sizes(self) -> DataFrame:
        """Per batch the rows and bytes of its current silver files."""
        files = (self.silver().groupBy("batch_id", "_metadata.file_path")
                 .agg(F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes")))
        return files.groupBy("batch_id").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))

    # -- checks ----------------------------------------------------------------
    @property
    def checks_path(self) -> str:
        return f"{self.root}/checks/bronze_rules"

    def write_batch_checks(self, counts: DataFrame) -> DataFrame:
        """Store per-batch rule counts beside the batches' silver; a re-check replaces them."""
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.checks_path))
        return self.spark.read.parquet(self.checks_path).select("batch_id", "rule", "rows")

    # -- gold ------------------------------------------------------------------
    def dimension(self, spec: DimensionSpec) -> DataFrame | None:
        df = self.gold.read(spec.name)
        return None if df is None else df.select(*spec.columns)

    def fact(self, partitions: list | None = None) -> DataFrame | None:
        """The fact, or only the given partitions of it; None before the first load."""
        df = self.facts.read(FACT_TABLE, partitions)
        return None if df is None else df.select(*FACT_COLUMNS)

    def fact_as_of(self, batch_id: int) -> DataFrame | None:
        """The fact right after the last load up to ``batch_id``, whatever was loaded later."""
        done = self.log.table().where((F.col("batch_id") <= batch_id) & F.col("fact_version").isNotNull())
        found = done.orderBy(F.desc("batch_id"), "fact_version").first()
        return None if found is None else self.facts.read(FACT_TABLE, at_most=found["fact_version"]).select(*FACT_COLUMNS)

    def retired_keys(self, spec: DimensionSpec) -> DataFrame | None:
        """Keys of ``spec`` that no member holds any more, each with the key that replaces it."""
        return self.state.read(f"retired_{spec.name}")

    def compact_fact(self) -> int | None:
        """Rewrite every current fact partition into one new version; return its number.

        After many loads each partition's newest copy sits in a different
        version folder, so readers list many folders.  Compaction gathers them
        into one committed version (same rows); later loads again write only
        the partitions they touch.  None when there is no fact yet.
        """
        current = self.fact()
        if current is None:
            return None
        return self.facts.write(FACT_TABLE, current.withColumn(FACT_PART, fact_partition()))

    # -- marks -----------------------------------------------------------------
    def loaded_after(self, batch_id: int) -> list[int]:
        """The batches later than ``batch_id`` that are loaded already."""
        last, _ = self.saved_mark()
        if last is None or last <= batch_id:
            return []
        return [r[0] for r in self.marks().where(F.col("batch_id") > batch_id).select("batch_id").distinct().collect()]

    def marks(self) -> DataFrame | None:
        return self.state.read(MARKS_TABLE)

    def saved_mark(self):
        """(last loaded batch, its mark), or (None, None) before the first load."""
        if self._mark is None:
            marks = self.marks()
            if marks is None:
                return None, None
            row = marks.agg(F.max("batch_id"), F.max("mark")).first()
            self._mark = (row[0], row[1])
        return self._mark

    def save_mark(self, batch_marks: dict[int, int | None]) -> dict[int, int | None]:
        """Record batches as loaded, each with the mark after it; returns the marks in microseconds.

        ``batch_marks`` holds each batch's own greatest ``updated_at`` in
        microseconds.  The mark never moves backwards.
        """
        old = self.marks()
        known = {} if old is None else {r[0]: r[1] for r in old.select("batch_id", F.unix_micros("mark")).collect()}
        marks, mark = {}, max((m for m in known.values() if m is not None), default=None)
        for batch in sorted(batch_marks):
            mark = max((m for m in (mark, batch_marks[batch]) if m is not None), default=None)
            marks[batch] = mark
        rows = [(batch, marks[batch], datetime.now(timezone.utc)) for batch in marks if batch not in known]
        if rows:
            new = self.spark.createDataFrame(rows, "batch_id int, mark long, saved_at timestamp").withColumn("mark", F.timestamp_micros("mark"))
            self.state.write(MARKS_TABLE, (new if old is None else old.select(*new.columns).unionByName(new)).coalesce(1))
            self._mark = None
        return marks


def _write_fact(wh: Warehouse, facts: DataFrame, parts: Sequence[int | None]) -> tuple[int, int, int]:
    """Upsert ``facts``, which lie in the partitions ``parts``, on the four keys; return (version, rows written, rows among them that replaced one).

    One shuffle brings a sale's new and stored row together and gathers each
    partition in few tasks.  A key that ``facts`` repeats stops the write.
    """
    columns = [*FACT_KEYS, "Revenue", "Units_Sold"]  # the revenue per unit follows from the measures
    rows = facts.select(*columns, F.lit(True).alias("__new"))
    current = wh.fact(list(parts))
    if current is not None:
        rows = rows.unionByName(current.select(*columns, F.lit(False).alias("__new")))
    tasks = int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64(*FACT_KEYS), F.lit(-(-tasks // max(len(parts), 1))))
    placed = rows.withColumns({FACT_PART: fact_partition(), "__share": share}).repartition(FACT_PART, "__share")
    sale = Window.partitionBy(FACT_PART, "__share", *FACT_KEYS).orderBy(F.desc("__new"))
    placed = placed.withColumns({"__at": F.row_number().over(sale), "__renewed": F.first("__new").over(sale)})
    repeated = F.when(F.col("__new") & (F.col("__at") > 1), F.raise_error(F.lit(_REPEATED)).cast("boolean"))
    written = Observation()
    merged = (placed.withColumn("__kept", F.coalesce(repeated, F.col("__new") | ~F.col("__renewed")))
              .observe(written, F.count_if("__new").alias("new"), F.count_if(~F.col("__kept")).alias("replaced"))
              .where("__kept").withColumn("RevPerUnit", rev_per_unit()))
    try:
        version = wh.facts.write(FACT_TABLE, merged.select(*FACT_COLUMNS, FACT_PART), placed=True)
    except Exception as error:
        if _REPEATED in str(error):
            raise DuplicateMergeKeys(f"{_REPEATED}; not written") from error
        raise
    return version, int(written.get["new"]), int(written.get["replaced"])


def write_silver_batches(wh: Warehouse, rows: DataFrame, batch_ids: Sequence[int],
                         merge: bool = False) -> None:
    """Write the silver partitions of ``batch_ids`` from bronze ``rows``.

    With ``merge`` the rows are combined with what those partitions already
    hold (for batches that arrive in several pieces, as in a stream): the
    latest version per grain over both wins, so writing the same rows twice
    changes nothing.
    """
    landed = rows.where(F.col("batch_id").isin(list(batch_ids))).select(*BRONZE_COLUMNS)
    if merge:
        landed = landed.unionByName(wh.silver(batch_ids).select(*BRONZE_COLUMNS))
    # One shuffle both brings the versions of a sale together and gathers each batch in few tasks.
    tasks = int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    wh.write_silver(silver_rows(landed, shares=-(-tasks // len(batch_ids))), placed=True)


def load_batches(wh: Warehouse, bronze: DataFrame, batch_ids: Sequence[int],
                 hook: WriteHook | None = None, as_one_batch: bool = False, merge: bool = False) -> BatchReport | None:
    """Load the given batches of ``bronze`` in one pass; None when they hold no rows.

    With ``as_one_batch`` the batches count as a single load for key order:
    new dimension members are keyed by id alone (an initial full load).  With
    ``merge`` the rows join those that the batches' silver holds already.
    """
    hook = hook or (lambda table, batches: None)
    batch_ids = sorted(int(b) for b in batch_ids)
    with wh.log.attempt(batch_ids) as attempt:
        write_silver_batches(wh, bronze, batch_ids, merge)
        return _load_gold(wh, batch_ids, hook, as_one_batch, attempt)


def load_gold(wh: Warehouse, batch_ids: Sequence[int], hook: WriteHook | None = None) -> BatchReport | None:
    """Load the dimensions, the fact and the mark from the silver rows of ``batch_ids``."""
    batch_ids = sorted(int(b) for b in batch_ids)
    with wh.log.attempt(batch_ids) as attempt:
        return _load_gold(wh, batch_ids, hook or (lambda table, batches: None), False, attempt)


def _load_gold(wh: Warehouse, batch_ids: list[int], hook: WriteHook, as_one_batch: bool, attempt: Attempt) -> BatchReport | None:
    def wrote(table: str) -> None:
        attempt.wrote(table)
        hook(table, batch_ids)

    stats = wh.silver_stats(batch_ids)
    attempt.rows = {batch: rows for batch, (rows, _) in stats.items()}
    wrote("silver")
    if not stats:
        return None
    silver = wh.silver(batch_ids)
    # A batch loaded after later ones must not bring older figures and names back,
    # so the later rows of the same sales and ids take part and win.
    after = [b for b in wh.loaded_after(batch_ids[0]) if b not in batch_ids]

    later = wh.silver(after) if after else None

    # The four dimensions are independent: their writes run as concurrent jobs.
    new = {spec.name: Observation() for spec in DIMENSIONS}

    def write_dimension(spec: DimensionSpec) -> str:
        incoming = members(silver if later is None else silver.unionByName(later), spec)
        if later is not None:  # members are few, so the batches' own ids are picked last
            incoming = incoming.join(silver.select(spec.business_key).distinct(), spec.business_key, "left_semi")
        if as_one_batch:
            incoming = incoming.withColumn(FIRST_BATCH, F.lit(0))
        wh.gold.write(spec.name, upsert_dimension(wh.dimension(spec), incoming, spec, new[spec.name], wh.retired_keys(spec)))
        return spec.name

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        for done in as_completed([pool.submit(write_dimension, spec) for spec in DIMENSIONS]):
            wrote(done.result())

    # The fact: latest version per grain, upserted NULL-safely on the four keys.
    # Silver has one row per batch and grain, so the batch alone tells which is the latest.
    columns = ["batch_id", *GRAIN, *FACT_MEASURES]
    versions = silver.select(*columns)
    if later is not None:
        own = versions.withColumn("__own", F.lit(True)).unionByName(later.select(*columns).withColumn("__own", F.lit(False)))
        versions = own.withColumn("__own", F.max("__own").over(Window.partitionBy(*GRAIN))).where("__own").drop("__own")
    source = first_per_group(versions, GRAIN, [F.desc("batch_id")])
    # Dealers are the most by far, so they are joined last, when the other ids are short keys.
    dims = [(spec, wh.dimension(spec)) for spec in (DIM_BRANCH, DIM_MODEL, DIM_DATE, DIM_DEALER)]
    dates = attach_keys(silver.select(DIM_DATE.business_key).distinct(), [(DIM_DATE, wh.dimension(DIM_DATE))])
    parts = [r[0] for r in dates.select(fact_partition()).distinct().collect()]
    attempt.fact_version, n_fact, updated = _write_fact(wh, fact_rows(source, dims), parts)
    wrote(FACT_TABLE)

    # The mark, last.
    marks = wh.save_mark({batch: mark for batch, (_, mark) in stats.items()})
    attempt.marks = marks
    hook("mark", batch_ids)
    counts = {name: int(observed.get["n"]) for name, observed in new.items()}
    return BatchReport(
        batch_id=batch_ids[-1], silver_rows=n_fact,
        fact_inserted=n_fact - updated, fact_updated=updated,
        new_branches=counts[DIM_BRANCH.name], new_dealers=counts[DIM_DEALER.name],
        new_models=counts[DIM_MODEL.name], new_dates=counts[DIM_DATE.name], mark=wh.saved_mark()[1])


def batch_ids_of(bronze: DataFrame) -> list[int]:
    """The distinct batch ids present (one small aggregate; batches are few)."""
    return sorted(int(r[0]) for r in bronze.select("batch_id").distinct().collect()
                  if r[0] is not None)


def load_pending(wh: Warehouse, bronze: DataFrame, one_at_a_time: bool = True,
                 hook: WriteHook | None = None, up_to: int | None = None) -> list[BatchReport]:
    """Load every batch after the last saved mark, in ascending order.

    This is the entry point to run after a stop or a failure: it resumes after
    the last batch whose mark was saved.  With ``one_at_a_time`` False the
    pending batches are loaded as one catch-up load.
    """
    last, _ = wh.saved_mark()
    pending = [b for b in batch_ids_of(bronze)
               if (last is None or b > last) and (up_to is None or b <= up_to)]
    if not pending:
        return []
    groups = [[b] for b in pending] if one_at_a_time else [pending]
    reports = []
    for group in groups:
        report = load_batches(wh, bronze, group, hook)
        if report is not None:
            reports.append(report)
    return reports


def reports_frame(spark: SparkSession, reports: Sequence[BatchReport]) -> DataFrame:
    rows = [tuple(asdict(r).values()) for r in reports]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
