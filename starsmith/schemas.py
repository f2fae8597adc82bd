"""Declared schemas and column names of the car-sales tables.

Inputs are always read with these schemas, never inferred, so a missing or
mistyped column fails the read instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The grain of one sale: the four business ids.
GRAIN = ["Branch_ID", "Dealer_ID", "Model_ID", "Date_ID"]

# The twelve columns of a sale record as uploaded (CSV header order).
SALE_FIELDS = [
    ("Branch_ID", T.StringType()),
    ("Dealer_ID", T.StringType()),
    ("Model_ID", T.StringType()),
    ("Revenue", T.LongType()),
    ("Units_Sold", T.LongType()),
    ("Date_ID", T.StringType()),
    ("Day", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("Year", T.IntegerType()),
    ("BranchName", T.StringType()),
    ("DealerName", T.StringType()),
    ("Product_Name", T.StringType()),
]
SALE_COLUMNS = [name for name, _ in SALE_FIELDS]

# Bronze adds the load batch, the source's change time and the landing file.
BRONZE_FIELDS = SALE_FIELDS + [
    ("batch_id", T.IntegerType()),
    ("updated_at", T.TimestampType()),
    ("source_file", T.StringType()),
]
BRONZE_COLUMNS = [name for name, _ in BRONZE_FIELDS]
BRONZE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BRONZE_FIELDS])

# Silver is bronze plus two derived columns.
SILVER_FIELDS = BRONZE_FIELDS + [
    ("model_category", T.StringType()),
    ("RevPerUnit", T.DoubleType()),
]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]
SILVER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SILVER_FIELDS])

FACT_MEASURES = ["Revenue", "Units_Sold", "RevPerUnit"]
FACT_KEYS = ["dim_branch_key", "dim_dealer_key", "dim_model_key", "dim_date_key"]
FACT_COLUMNS = FACT_MEASURES + FACT_KEYS

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

API_JSON_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("endpoint", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

LEGACY_DIM_BRANCH_SCHEMA = T.StructType([
    T.StructField("Branch_ID", T.StringType(), True),
    T.StructField("BranchName", T.StringType(), True),
    T.StructField("dim_branch_key", T.LongType(), True),
])

LOAD_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("batch_id", T.IntegerType(), True),
    T.StructField("mark_from", T.TimestampType(), True),
    T.StructField("mark_to", T.TimestampType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("started_at", T.TimestampType(), True),
    T.StructField("finished_at", T.TimestampType(), True),
    T.StructField("rows_read", T.LongType(), True),
])

TABLE_SCHEMAS = {
    "carsales_bronze": BRONZE_SCHEMA,
    "carsales_csv_lines": CSV_LINES_SCHEMA,
    "carsales_api_json": API_JSON_SCHEMA,
    "legacy_dim_branch": LEGACY_DIM_BRANCH_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
}
