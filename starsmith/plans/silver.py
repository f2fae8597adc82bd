"""Bronze to silver, and the current version of every sale.

Silver keeps, per load batch and sale grain (the four business ids, NULL equal
to NULL), the row with the latest change time, then the larger measures, then
the remaining columns; whole-row copies collapse.  Rows of different batches
never merge.  Two columns are derived: ``model_category`` and ``RevPerUnit``.

The current version of a sale is the same choice over all batches, led by the
latest batch, so a correction that arrives late with an older time stamp
still replaces what an earlier batch said.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import enrich_sales, latest_first
from starsmith.operators.dedupe import first_per_group
from starsmith.schemas import BRONZE_COLUMNS, GRAIN, SILVER_COLUMNS
from starsmith.plans.sql import CURRENT_SALES_SQL
from starsmith.sources.tables import read_bronze


def silver_rows(bronze: DataFrame, shares: int | None = None) -> DataFrame:
    """One enriched row per (batch_id, grain): the batch's latest version of the sale.

    With ``shares`` each batch's rows come out of that many tasks at most.
    """
    rows, group = bronze.select(*BRONZE_COLUMNS), ["batch_id", *GRAIN]
    if shares is not None:
        rows = rows.withColumn("__share", F.pmod(F.xxhash64(*GRAIN), F.lit(shares))).repartition("batch_id", "__share")
        group = ["batch_id", "__share", *GRAIN]
    picked = first_per_group(rows, group, latest_first(GRAIN, within_batch=True))
    return enrich_sales(picked).select(*SILVER_COLUMNS)


def current_rows(bronze: DataFrame) -> DataFrame:
    """One row per grain over all batches: the latest batch's latest version."""
    return first_per_group(bronze.select(*BRONZE_COLUMNS), GRAIN, latest_first(GRAIN))


def current_sales(bronze: DataFrame) -> DataFrame:
    """Current rows with silver's derived columns."""
    return enrich_sales(current_rows(bronze)).select(*SILVER_COLUMNS)


def current_sale_rows(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every sale, with model category and revenue per unit."""
    return current_sales(read_bronze(spark, root))


CURRENT_SALE_ROWS_SQL = CURRENT_SALES_SQL
