"""Dealers with all their names over time (a type 2 dimension), and sales under the name they first arrived with.

- ``dealer_versions``  one row and one key per dealer and name period:
  ``valid_from`` is the batch that starts it, ``valid_to`` the one that starts the
  next, NULL while it is in force.
- ``sales``  one row per sale with its current measures and the dealer version in
  force in its first batch, stored in partitions by that batch.  A correction
  replaces the sale in its partition and never moves it to another name.

Several batches may be loaded at once; the tables are the same as after loading
them one at a time.  Batches must come in ascending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.functions.columns import latest_order_columns
from starsmith.operators.keys import consecutive_keys
from starsmith.operators.merge import key_condition
from starsmith.plans.load import batch_ids_of
from starsmith.plans.silver import silver_rows
from starsmith.plans.sql import BATCH_ORDER_SQL
from starsmith.schemas import GRAIN
from starsmith.session import scratch_path
from starsmith.sources.store import PartitionedVersionedStore, VersionedStore
from starsmith.sources.tables import read_bronze

VERSIONS, SALES, SALES_PART = "dealer_versions", "sales", "sales_part"
VERSION_COLUMNS = ["Dealer_ID", "DealerName", "valid_from", "valid_to", "dealer_version_key"]
SALE_COLUMNS = [*GRAIN, "Revenue", "Units_Sold", "dealer_version_key", "first_batch", "last_batch"]


def names_by_batch(silver: DataFrame) -> DataFrame:
    """Each dealer's name in each batch that carries it: that of its latest row there."""
    order = latest_order_columns(["batch_id", "Dealer_ID"])
    return (silver.where("Dealer_ID is not null").groupBy("Dealer_ID", F.col("batch_id").alias("valid_from"))
            .agg(F.max(F.struct(*order))["DealerName"].alias("DealerName")))


def upsert_versions(current: DataFrame | None, names: DataFrame) -> DataFrame:
    """The dealer versions after batches with the given names (NULL counts as a name)."""
    none = F.lit(None).cast("long")
    seen = names.select("Dealer_ID", "DealerName", "valid_from", none.alias("dealer_version_key"))
    start = F.lit(0).cast("long")
    if current is not None:
        in_force = current.where("valid_to is null")
        seen = seen.unionByName(in_force.select(*seen.columns))
        start = current.select(F.coalesce(F.max("dealer_version_key"), start)).scalar()
    by_batch = Window.partitionBy("Dealer_ID").orderBy("valid_from")
    # A batch loaded again meets the version it started itself, which then comes first.
    by_batch_old_first = Window.partitionBy("Dealer_ID").orderBy("valid_from", F.col("dealer_version_key").asc_nulls_last())
    name = F.struct("DealerName")
    starts = (seen.withColumn("before", F.lag(name).over(by_batch_old_first))
              .where(F.col("before").isNull() | ~F.col("before.DealerName").eqNullSafe(F.col("DealerName")))
              .withColumn("valid_to", F.lead("valid_from").over(by_batch)).drop("before").checkpoint())
    new = consecutive_keys(starts.where("dealer_version_key is null").drop("dealer_version_key"), ["valid_from", "Dealer_ID"], "dealer_version_key", start)
    kept = starts.where("dealer_version_key is not null").select(*VERSION_COLUMNS)
    if current is not None:
        kept = kept.unionByName(current.where("valid_to is not null").select(*VERSION_COLUMNS))
    return kept.unionByName(new.select(*VERSION_COLUMNS))


class DealerHistory:
    """The two tables below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = VersionedStore(spark, folder)
        self._sales = PartitionedVersionedStore(spark, folder, SALES_PART)

    def versions(self) -> DataFrame | None:
        return self._tables.read(VERSIONS)

    def sales(self) -> DataFrame | None:
        return self._sales.read(SALES)

    def load(self, silver: DataFrame) -> None:
        """Upsert the dealer versions, then the sales, from the silver rows of later batches than before."""
        self._tables.write(VERSIONS, upsert_versions(self.versions(), names_by_batch(silver)))
        latest = F.max(F.struct("batch_id", "Revenue", "Units_Sold"))  # silver has one row per sale and batch
        incoming = (silver.groupBy(*GRAIN).agg(F.min("batch_id").alias("first_batch"), latest.alias("latest"))
                    .select(*GRAIN, "latest.Revenue", "latest.Units_Sold", "first_batch", F.col("latest.batch_id").alias("last_batch")))
        known = self.sales()
        if known is not None:
            held = known.select(*GRAIN, F.col("first_batch").alias("held_since"), F.col("dealer_version_key").alias("held_key"))
            incoming = (incoming.alias("i").join(held.alias("h"), key_condition("i", "h", GRAIN, null_safe=True), "left")
                        .select("i.*", "held_since", "held_key"))
        else:
            incoming = incoming.withColumns({"held_since": F.lit(None).cast("int"), "held_key": F.lit(None).cast("long")})
        versions = self.versions().select("Dealer_ID", "valid_from", "valid_to", "dealer_version_key")
        in_force = ((F.col("s.Dealer_ID") == F.col("v.Dealer_ID")) & (F.col("s.first_batch") >= F.col("v.valid_from"))
                    & (F.col("v.valid_to").isNull() | (F.col("s.first_batch") < F.col("v.valid_to"))))
        sales = incoming.alias("s").join(versions.alias("v"), in_force, "left").select(
            *[f"s.{c}" for c in (*GRAIN, "Revenue", "Units_Sold")],
            F.when(F.col("held_since").isNull(), F.col("v.dealer_version_key")).otherwise(F.col("held_key")).alias("dealer_version_key"),
            F.coalesce("held_since", "first_batch").alias("first_batch"), "last_batch").checkpoint()
        if known is not None:
            touched = [r[0] for r in sales.select("first_batch").distinct().collect()]
            current = self._sales.read(SALES, touched)
            if current is not None:
                others = current.alias("c").join(sales.alias("s"), key_condition("c", "s", GRAIN, null_safe=True), "left_anti")
                sales = sales.unionByName(others.select(*SALE_COLUMNS))
        self._sales.write(SALES, sales.withColumn(SALES_PART, F.col("first_batch")))

    def report(self) -> DataFrame:
        """Every sale with its dealer's name when it first arrived, and that name's period."""
        return (self.sales().join(self.versions().drop("Dealer_ID"), "dealer_version_key", "left")
                .select(*GRAIN, "Revenue", "Units_Sold", "DealerName", "valid_from", "valid_to"))


def fact_with_dealer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every sale under the dealer name in force when it first arrived, after loading all batches in order.

    The first half of the batches is one load and the rest another that upserts it.
    """
    silver = silver_rows(read_bronze(spark, root)).checkpoint()
    history = DealerHistory(spark, scratch_path(spark, "dealer-history"))
    batches = batch_ids_of(silver)
    middle = batches[len(batches) // 2] if batches else 0
    for part in (silver.where(F.col("batch_id") < middle), silver.where(F.col("batch_id") >= middle)):
        history.load(part)
    return history.report()


FACT_WITH_DEALER_HISTORY_SQL = f"""
WITH named AS (
  SELECT Dealer_ID, batch_id, DealerName FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, Dealer_ID ORDER BY {BATCH_ORDER_SQL.replace("Revenue DESC NULLS LAST, Units_Sold DESC NULLS LAST,",
      "Revenue DESC NULLS LAST, Units_Sold DESC NULLS LAST, Branch_ID DESC NULLS LAST, Model_ID DESC NULLS LAST, Date_ID DESC NULLS LAST,")}) AS rn
    FROM carsales_bronze WHERE Dealer_ID IS NOT NULL) t WHERE rn = 1),
starts AS (
  SELECT * FROM (SELECT *, lag(DealerName) OVER w AS old, row_number() OVER w AS n FROM named WINDOW w AS (PARTITION BY Dealer_ID ORDER BY batch_id)) t
  WHERE n = 1 OR old IS DISTINCT FROM DealerName),
versions AS (SELECT Dealer_ID, DealerName, batch_id AS valid_from, lead(batch_id) OVER (PARTITION BY Dealer_ID ORDER BY batch_id) AS valid_to FROM starts),
sales AS (
  SELECT * FROM (
    SELECT *, min(batch_id) OVER g AS first_batch, row_number() OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID ORDER BY batch_id DESC, {BATCH_ORDER_SQL}) AS rn
    FROM carsales_bronze WINDOW g AS (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID)) t WHERE rn = 1)
SELECT s.Branch_ID, s.Dealer_ID, s.Model_ID, s.Date_ID, s.Revenue, s.Units_Sold, v.DealerName, v.valid_from, v.valid_to
FROM sales s LEFT JOIN versions v ON s.Dealer_ID = v.Dealer_ID AND s.first_batch >= v.valid_from AND (v.valid_to IS NULL OR s.first_batch < v.valid_to)
"""
