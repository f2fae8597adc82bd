"""The log of load attempts that the loader keeps in its warehouse.

An attempt writes a small JSON file when it starts, after each table and when it
ends, so a load that is killed leaves what it had finished.  The newest file of an
attempt tells its state; an attempt that never ended counts as failed once its
batch is loaded again.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.sources.store import VersionedStore

RUNNING, SUCCEEDED, FAILED = "running", "succeeded", "failed"
_SCHEMA = ("load long, event int, batch_id int, tables_written array<string>, rows long, mark long, "
           "status string, fact_version long, logged_at string")


class Attempt:
    """One load of one or more batches, as a context that logs how it ended."""

    def __init__(self, log: RunLog, batch_ids: list[int]):
        self._log, self._batches = log, batch_ids
        self._load, self._event = log.next_load(), 0
        self._tables: list[str] = []
        self.rows: dict[int, int] = {}
        self.marks: dict[int, int | None] = {}
        self.fact_version: int | None = None

    def _write(self, status: str) -> None:
        done = status == SUCCEEDED
        now = datetime.now(timezone.utc).isoformat()
        lines = [json.dumps({
            "load": self._load, "event": self._event, "batch_id": batch, "tables_written": sorted(self._tables), "rows": self.rows.get(batch),
            "mark": self.marks.get(batch) if done else None, "status": status, "logged_at": now,
            # The fact's version stands for the batches up to the last one of the load.
            "fact_version": self.fact_version if done and batch == max(self._batches) else None}) for batch in self._batches]
        self._log.write(f"load-{self._load:08d}-{self._event:03d}.json", "\n".join(lines))
        self._event += 1

    def wrote(self, table: str) -> None:
        self._tables.append(table)
        self._write(RUNNING)

    def __enter__(self) -> Attempt:
        self._write(RUNNING)
        return self

    def __exit__(self, error, *_) -> None:
        self._write(SUCCEEDED if error is None else FAILED)


class RunLog:
    """The log's folder, and the log as a table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._files = VersionedStore(spark, folder)

    def next_load(self) -> int:
        return 1 + max((int(name.split("-")[1]) for name in self._files.children(self.folder) if name.startswith("load-")), default=0)

    def write(self, name: str, text: str) -> None:
        self._files.write_text(f"{self.folder}/{name}", text)

    def attempt(self, batch_ids: list[int]) -> Attempt:
        return Attempt(self, list(batch_ids))

    def table(self) -> DataFrame:
        """One row per batch and attempt: batch_id, attempt, tables_written, rows, mark, status, fact_version."""
        if not self._files.children(self.folder):
            events = self.spark.createDataFrame([], _SCHEMA)
        else:
            events = self.spark.read.schema(_SCHEMA).json(self.folder)
        state = events.groupBy("batch_id", "load").agg(F.max_by(F.struct(*events.columns), "event").alias("s"))
        loads = Window.partitionBy("batch_id").orderBy("load")
        again = F.lead("load").over(loads).isNotNull()
        return state.select(
            "batch_id", F.row_number().over(loads).alias("attempt"), "s.tables_written", "s.rows", F.timestamp_micros("s.mark").alias("mark"),
            F.when((F.col("s.status") == RUNNING) & again, FAILED).otherwise(F.col("s.status")).alias("status"), "s.fact_version")
