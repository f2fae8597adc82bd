"""Relational databases over JDBC: landing a sales table, publishing gold tables.

Reads split a numeric column into ranges read by parallel tasks; writes replace
the target table's contents (``truncate`` keeps its definition where the
database allows).  Both are Spark's own JDBC source and sink; the driver jar
of the database must be on the cluster's class path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA


def read_table_parallel(spark: SparkSession, url: str, table: str, split_column: str,
                        lower: int, upper: int, partitions: int,
                        properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` range slices of ``split_column`` over [lower, upper]."""
    if partitions < 2:
        raise ValueError("a parallel read needs at least two partitions")
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=dict(properties or {}))


def split_bounds(spark: SparkSession, url: str, table: str, split_column: str,
                 properties: Mapping[str, str] | None = None) -> tuple[int, int]:
    """The least and greatest value of the split column, asked of the database itself."""
    query = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return int(row[0] or 0), int(row[1] or 0)


def land_bronze_from_jdbc(spark: SparkSession, url: str, table: str, split_column: str,
                          partitions: int, bronze_path: str,
                          properties: Mapping[str, str] | None = None) -> DataFrame:
    """Land a database sales table as bronze Parquet with the bronze columns and types."""
    lo, hi = split_bounds(spark, url, table, split_column, properties)
    rows = read_table_parallel(spark, url, table, split_column, lo, hi, partitions, properties)
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA])
    typed.select(*BRONZE_COLUMNS).write.mode("errorifexists").parquet(bronze_path)
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)


def publish_tables(tables: Mapping[str, DataFrame], url: str,
                   properties: Mapping[str, str] | None = None) -> None:
    """Replace each named database table with the DataFrame's rows (a re-run never appends).

    ``numPartitions`` in ``properties`` limits the connections open at once.
    """
    for name, df in tables.items():
        (df.write.mode("overwrite").option("truncate", "true")
         .jdbc(url, name, properties=dict(properties or {})))
