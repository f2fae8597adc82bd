"""Reading the input tables with their declared schemas.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``).
Reads are checked against the declared schema: a missing column or a column of
another type raises, instead of turning into NULLs or a silent cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starsmith.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        # Parquet stores UTC-adjusted instants; both timestamp flavours hold them.
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return stored == declared


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _same_type(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the stored footers."""
    stored = spark.read.parquet(path).schema
    check_schema(stored, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the known input tables from a data folder, schema-checked."""
    return read_declared(spark, table_path(root, name), TABLE_SCHEMAS[name])


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "carsales_bronze")
