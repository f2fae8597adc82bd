"""Stream queries: land the tables as arriving files, then run the library's streams.

The library's streams read files that arrive in a landing folder.  The data
folders hold one Parquet file per table, so these functions first lay the
rows out as arriving files (bronze by batch, in ascending batch order; CSV
uploads as text files), then run the stream jobs over them and return what
the streams produced.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.plans.load import Warehouse
from starsmith.session import scratch_path
from starsmith.sources.store import VersionedStore
from starsmith.sources.tables import read_bronze, read_table
from starsmith.streaming import bronze as bronze_streams
from starsmith.streaming import files as file_streams

FILES_PER_BATCH = 2
FILES_PER_TRIGGER = 5


def land_bronze_files(spark: SparkSession, sf_dir: str, landing: str) -> None:
    """Write bronze as several files per batch whose modification times ascend with the batch."""
    bronze = read_bronze(spark, sf_dir)
    part = F.pmod(F.xxhash64(*bronze.columns), F.lit(FILES_PER_BATCH))
    (bronze.withColumn("__part", part).repartition("batch_id", "__part").drop("__part")
     .write.partitionBy("batch_id").parquet(landing))
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(landing)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = 1_600_000_000_000
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("batch_id="):
            continue
        batch = int(name.split("=", 1)[1])
        files = sorted((s.getPath() for s in fs.listStatus(status.getPath())
                        if s.getPath().getName().endswith(".parquet")), key=lambda path: path.getName())
        for i, path in enumerate(files):
            fs.setTimes(path, base + batch * 60_000 + i * 1_000, -1)


def _prepared(spark: SparkSession, sf_dir: str, label: str) -> str:
    base = scratch_path(spark, label)
    land_bronze_files(spark, sf_dir, f"{base}/landing")
    return base


def stream_bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = _prepared(spark, sf_dir, "stream-silver")
    bronze_streams.silver_stream(spark, f"{base}/landing", f"{base}/warehouse",
                                 f"{base}/checkpoint", FILES_PER_TRIGGER).awaitTermination()
    return Warehouse(spark, f"{base}/warehouse").silver()


def stream_fact_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = _prepared(spark, sf_dir, "stream-fact")
    bronze_streams.fact_stream(spark, f"{base}/landing", f"{base}/warehouse",
                               f"{base}/checkpoint", FILES_PER_TRIGGER).awaitTermination()
    wh = Warehouse(spark, f"{base}/warehouse")
    bronze_streams.close_batches(wh, final=True)
    return wh.fact()


def stream_units_by_year_branch(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = _prepared(spark, sf_dir, "stream-units")
    bronze_streams.units_stream(spark, f"{base}/landing", f"{base}/state",
                                f"{base}/checkpoint", FILES_PER_TRIGGER).awaitTermination()
    return bronze_streams.units_report(VersionedStore(spark, f"{base}/state"))


def stream_late_row_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = _prepared(spark, sf_dir, "stream-late")
    bronze_streams.late_alert_stream(spark, f"{base}/landing", f"{base}/state",
                                     f"{base}/checkpoint", FILES_PER_TRIGGER).awaitTermination()
    alerts = bronze_streams.late_alerts(VersionedStore(spark, f"{base}/state"))
    if alerts is None:
        return read_bronze(spark, sf_dir).select(
            "Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "batch_id", "updated_at",
            F.col("updated_at").alias("prior_mark")).limit(0)
    return alerts


def write_upload_files(lines: DataFrame, landing: str) -> int:
    """Write each file_name's lines, in line order and joined by newlines, as a text file.

    Runs on the executors, one group per file; the landing folder must be a
    file-system path every executor sees.
    """
    local_root = landing[len("file:"):] if landing.startswith("file:") else landing

    def write_file(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("line_no")
        name = pdf["file_name"].iloc[0]
        path = os.path.join(local_root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(pdf["line"].tolist()))
        return pd.DataFrame({"file_name": [name], "lines": [len(pdf)]})

    written = lines.groupBy("file_name").applyInPandas(write_file, "file_name string, lines long")
    return written.count()


def ingest_new_files_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three runs on one checkpoint: half the files, then the rest, then nothing new."""
    lines = read_table(spark, sf_dir, "carsales_csv_lines")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    first = set(names[: len(names) // 2])
    base = scratch_path(spark, "csv-stream")
    landing, out, ckpt = f"{base}/landing", f"{base}/landed", f"{base}/checkpoint"
    write_upload_files(lines.where(F.col("file_name").isin(list(first))), landing)
    file_streams.csv_file_stream(spark, landing, out, ckpt).awaitTermination()
    write_upload_files(lines.where(~F.col("file_name").isin(list(first))), landing)
    file_streams.csv_file_stream(spark, landing, out, ckpt).awaitTermination()
    file_streams.csv_file_stream(spark, landing, out, ckpt).awaitTermination()
    return file_streams.landed_rows(spark, out)
