"""Reference SQL shared by the tests of several jobs.

Plain ANSI-style SQL over the input tables registered as views under their
names.  The tests run it in DuckDB and compare its rows with the Spark job's,
so every statement here states what a job returns, not how Spark computes it.
"""

from __future__ import annotations

# Order that picks a sale grain's current row: latest batch, change time and
# measures first, then the remaining columns in table order, NULL lowest.
CURRENT_ORDER_SQL = (
    "batch_id DESC NULLS LAST, updated_at DESC NULLS LAST, Revenue DESC NULLS LAST, "
    "Units_Sold DESC NULLS LAST, Day DESC NULLS LAST, Month DESC NULLS LAST, "
    "Year DESC NULLS LAST, BranchName DESC NULLS LAST, DealerName DESC NULLS LAST, "
    "Product_Name DESC NULLS LAST, source_file DESC NULLS LAST")

# The same order inside one batch.
BATCH_ORDER_SQL = (
    "updated_at DESC NULLS LAST, Revenue DESC NULLS LAST, Units_Sold DESC NULLS LAST, "
    "Day DESC NULLS LAST, Month DESC NULLS LAST, Year DESC NULLS LAST, "
    "BranchName DESC NULLS LAST, DealerName DESC NULLS LAST, "
    "Product_Name DESC NULLS LAST, batch_id DESC NULLS LAST, source_file DESC NULLS LAST")

BRONZE_COLUMNS_SQL = (
    "Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year, "
    "BranchName, DealerName, Product_Name, batch_id, updated_at, source_file")

# The current row of every sale grain, with silver's derived columns.
CURRENT_SALES_SQL = f"""
SELECT {BRONZE_COLUMNS_SQL},
       split_part(Model_ID, '-', 1) AS model_category,
       CAST(Revenue AS DOUBLE) / NULLIF(Units_Sold, 0) AS RevPerUnit
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID ORDER BY {CURRENT_ORDER_SQL}) AS rn
  FROM carsales_bronze) t
WHERE rn = 1
"""

# Silver: one row per batch and grain.
SILVER_SQL = f"""
SELECT {BRONZE_COLUMNS_SQL},
       split_part(Model_ID, '-', 1) AS model_category,
       CAST(Revenue AS DOUBLE) / NULLIF(Units_Sold, 0) AS RevPerUnit
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY batch_id, Branch_ID, Dealer_ID, Model_ID, Date_ID ORDER BY {BATCH_ORDER_SQL}) AS rn
  FROM carsales_bronze) t
WHERE rn = 1
"""


def member_keys_sql(id_col: str, key: str) -> str:
    """Keys of a dimension loaded batch by batch: by first batch, then id."""
    return f"""
SELECT {id_col}, CAST(row_number() OVER (ORDER BY min(batch_id), {id_col}) AS BIGINT) AS {key}
FROM carsales_bronze WHERE {id_col} IS NOT NULL GROUP BY {id_col}
"""


def member_latest_sql(id_col: str, attr: str) -> str:
    """Per id, the attribute from its latest row (batch, change time, measures, the rest)."""
    rest = ", ".join(f"{c} DESC NULLS LAST" for c in
                     ["Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "Day", "Month", "Year",
                      "BranchName", "DealerName", "Product_Name", "source_file"] if c != id_col)
    return f"""
SELECT {id_col}, {attr} FROM (
  SELECT {id_col}, {attr}, row_number() OVER (PARTITION BY {id_col} ORDER BY
      batch_id DESC NULLS LAST, updated_at DESC NULLS LAST, Revenue DESC NULLS LAST,
      Units_Sold DESC NULLS LAST, {rest}) AS rn
  FROM carsales_bronze WHERE {id_col} IS NOT NULL) t
WHERE rn = 1
"""
