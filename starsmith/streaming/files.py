"""Picking up uploaded CSV files as a restartable file stream.

Each run processes the files that arrived since the previous run with the same
checkpoint, then stops (``availableNow``).  A file is read whole (uploads are
small), split into lines with their numbers, and parsed by the same rules as
:mod:`starsmith.sources.csv_lines`.  Valid rows and quarantined lines of an
epoch are written as that epoch's own tables, once; a replayed epoch finds them
committed and writes nothing, so a run stopped midway and restarted neither
loses nor repeats a file's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsmith.sources import csv_lines
from starsmith.sources.store import VersionedStore

VALID_PREFIX = "csv_rows_epoch_"
QUARANTINE_PREFIX = "csv_quarantine_epoch_"
BYTES_PER_TRIGGER = 1 << 30


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def read_csv_file_stream(spark: SparkSession, landing: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per line of every new file: file_name (relative to ``landing``), line_no, line.

    A micro-batch takes ``BYTES_PER_TRIGGER`` of files, so many small uploads don't
    make many micro-batches; a number of files can be set instead.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BYTES_PER_TRIGGER))
    prefix = _qualified(spark, landing)
    files = reader.load(landing).select(
        F.url_decode(F.col("_metadata.file_path")).alias("__path"), F.col("value"))
    name = F.expr(f"substring(__path, {len(prefix) + 2})")
    return (files.select(name.alias("file_name"),
                         F.posexplode(F.split("value", "\n", -1)).alias("__pos", "line"))
            .select("file_name", (F.col("__pos") + 1).cast("long").alias("line_no"), "line"))


def csv_file_stream(spark: SparkSession, landing: str, output_root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Parse newly uploaded files; append valid rows and quarantined lines per epoch."""
    store = VersionedStore(spark, output_root)

    def handle(lines: DataFrame, epoch: int) -> None:
        classified = csv_lines.classify_lines(lines).checkpoint(eager=True)
        store.write(f"{VALID_PREFIX}{epoch:08d}", csv_lines.valid_rows(classified), version=1)
        store.write(f"{QUARANTINE_PREFIX}{epoch:08d}", csv_lines.quarantined(classified),
                    version=1)

    writer = (read_csv_file_stream(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _epoch_tables(store: VersionedStore, prefix: str) -> DataFrame | None:
    paths = [store.version_path(name, store.latest_version(name))
             for name in sorted(store.children(store.root))
             if name.startswith(prefix) and store.exists(name)]
    return store.spark.read.parquet(*paths) if paths else None


def landed_rows(spark: SparkSession, output_root: str) -> DataFrame | None:
    """Every valid row the stream has landed so far."""
    return _epoch_tables(VersionedStore(spark, output_root), VALID_PREFIX)


def landed_quarantine(spark: SparkSession, output_root: str) -> DataFrame | None:
    return _epoch_tables(VersionedStore(spark, output_root), QUARANTINE_PREFIX)
