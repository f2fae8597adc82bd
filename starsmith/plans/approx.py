"""Sketch-style summaries and robust outlier detection over sales.

Distinct dealers use HyperLogLog++ (``approx_count_distinct``), quantiles use
Greenwald-Khanna summaries (``percentile_approx``); both are mergeable
partial aggregates, so each map task summarises its rows and only the small
summaries are shuffled, whatever the skew.  The frequent-dealer report counts
exactly with the same map-side partial aggregation, which meets its error bound
trivially.  Outliers use exact medians (:mod:`starsmith.operators.quantiles`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators.quantiles import group_medians
from starsmith.plans.silver import current_sales
from starsmith.plans.sql import CURRENT_SALES_SQL
from starsmith.sources.tables import read_bronze

# Relative standard deviation of the distinct-count sketch: about 1 %, so
# nearly every estimate is within a few percent of the exact count.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_dealers_per_branch_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct dealers per branch and year, with the exact row count."""
    return (read_bronze(spark, root).groupBy("Branch_ID", "Year")
            .agg(F.approx_count_distinct("Dealer_ID", DISTINCT_RSD).alias("dealers_est"),
                 F.count(F.lit(1)).alias("rows")))


def approx_rev_per_unit_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of revenue per unit per model category."""
    current = current_sales(read_bronze(spark, root)).where(F.col("RevPerUnit").isNotNull())
    q = F.percentile_approx("RevPerUnit", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (current.groupBy("model_category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("model_category", "n", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")))


def frequent_items(df: DataFrame, column: str, share: float, total: int | None = None,
                   count_name: str = "rows_est") -> DataFrame:
    """Non-NULL values of ``column`` carried by at least ``share`` of all rows.

    Counts are exact (partial aggregation keeps the shuffle to one row per
    value and map task); NULL rows count toward the total but are not returned.
    """
    n = df.count() if total is None else total
    threshold = share * n
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) >= F.lit(threshold)))


def approx_top_dealers(spark: SparkSession, root: str) -> DataFrame:
    """Dealers carrying at least one percent of all landed sale rows."""
    return frequent_items(read_bronze(spark, root), "Dealer_ID", 0.01)


def rev_per_unit_outliers(spark: SparkSession, root: str, k: float = 5.0) -> DataFrame:
    """Current sales whose revenue per unit lies more than ``k`` MADs from the category median."""
    # Both median passes and the final filter read these values: a reliable
    # checkpoint computes the current sales once instead of once per job.
    vals = (current_sales(read_bronze(spark, root)).where(F.col("RevPerUnit").isNotNull())
            .select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "model_category",
                    "RevPerUnit")
            .checkpoint(eager=True))
    medians = group_medians(vals, "model_category", "RevPerUnit").withColumnRenamed(
        "model_category", "__c")
    with_med = vals.join(medians, vals["model_category"].eqNullSafe(medians["__c"])).drop("__c")
    dev = (with_med.withColumn("__dev", F.abs(F.col("RevPerUnit") - F.col("median")))
           .checkpoint(eager=True))
    mads = group_medians(dev, "model_category", "__dev", out="mad").withColumnRenamed(
        "model_category", "__c")
    scored = dev.join(mads, dev["model_category"].eqNullSafe(mads["__c"])).drop("__c")
    return (scored.where((F.col("mad") > 0) & (F.col("__dev") > k * F.col("mad")))
            .select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "model_category",
                    "RevPerUnit", "median", "mad"))


REV_PER_UNIT_OUTLIERS_SQL = f"""
WITH v AS (SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, model_category, RevPerUnit
           FROM ({CURRENT_SALES_SQL}) c WHERE RevPerUnit IS NOT NULL),
m AS (SELECT model_category, median(RevPerUnit) AS median FROM v GROUP BY model_category),
d AS (SELECT v.*, m.median, abs(v.RevPerUnit - m.median) AS dev
      FROM v JOIN m ON v.model_category IS NOT DISTINCT FROM m.model_category),
a AS (SELECT model_category, median(dev) AS mad FROM d GROUP BY model_category)
SELECT d.Branch_ID, d.Dealer_ID, d.Model_ID, d.Date_ID, d.model_category, d.RevPerUnit,
       d.median, a.mad
FROM d JOIN a ON d.model_category IS NOT DISTINCT FROM a.model_category
WHERE a.mad > 0 AND d.dev > 5 * a.mad
"""

APPROX_TOP_DEALERS_SQL = """
SELECT Dealer_ID, count(*) AS rows_est FROM carsales_bronze WHERE Dealer_ID IS NOT NULL
GROUP BY Dealer_ID HAVING count(*) >= 0.01 * (SELECT count(*) FROM carsales_bronze)
"""
