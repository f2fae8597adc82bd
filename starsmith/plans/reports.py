"""Sales reports over the current version of every sale.

Each report is a grouped aggregate over current rows (see
:mod:`starsmith.plans.silver`).  Aggregates combine partially on the map side,
so a branch or dealer that carries a large share of all sales is reduced
before any shuffle; rankings run on the aggregated rows.  Each job has a
reference SQL constant that states its result for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.operators.dimension import members
from starsmith.operators.ranking import top_n_per_group
from starsmith.plans.load import DIM_BRANCH, DIM_DEALER
from starsmith.plans.silver import current_sales, silver_rows
from starsmith.plans.sql import CURRENT_SALES_SQL, SILVER_SQL, member_latest_sql
from starsmith.sources.tables import read_bronze


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_sales(read_bronze(spark, root))


# -- units per year and branch ----------------------------------------------------

def units_by_year_branch_of(sales: DataFrame) -> DataFrame:
    """Units per (Year, BranchName), sorted by year, then total units descending."""
    return (sales.groupBy("Year", "BranchName")
            .agg(F.sum("Units_Sold").alias("Total_Units"))
            .orderBy(F.col("Year").asc_nulls_first(), F.col("Total_Units").desc_nulls_last()))


def units_by_year_branch(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per year and branch name over the current sales, sorted."""
    return units_by_year_branch_of(_current(spark, root))


UNITS_BY_YEAR_BRANCH_SQL = f"""
SELECT Year, BranchName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units
FROM ({CURRENT_SALES_SQL}) c GROUP BY Year, BranchName
ORDER BY Year ASC NULLS FIRST, Total_Units DESC NULLS LAST
"""


def units_report_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """The units report as each batch's run shows it, over that batch's silver rows."""
    silver = silver_rows(read_bronze(spark, root))
    return (silver.groupBy("batch_id", "Year", "BranchName")
            .agg(F.sum("Units_Sold").alias("Total_Units"))
            .orderBy(F.col("batch_id").asc_nulls_first(), F.col("Year").asc_nulls_first(),
                     F.col("Total_Units").desc_nulls_last()))


UNITS_REPORT_PER_BATCH_SQL = f"""
SELECT batch_id, Year, BranchName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units
FROM ({SILVER_SQL}) s GROUP BY batch_id, Year, BranchName
ORDER BY batch_id, Year ASC NULLS FIRST, Total_Units DESC NULLS LAST
"""


# -- revenue views ---------------------------------------------------------------

def revenue_by_branch_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and number of sales per branch and calendar month."""
    return (_current(spark, root).groupBy("Branch_ID", "Year", "Month")
            .agg(F.sum("Revenue").alias("revenue"), F.sum("Units_Sold").alias("units"),
                 F.count(F.lit(1)).alias("sales")))


REVENUE_BY_BRANCH_MONTH_SQL = f"""
SELECT Branch_ID, Year, Month, CAST(sum(Revenue) AS BIGINT) AS revenue,
       CAST(sum(Units_Sold) AS BIGINT) AS units, count(*) AS sales
FROM ({CURRENT_SALES_SQL}) c GROUP BY Branch_ID, Year, Month
"""


def revenue_by_model_category_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and mean revenue per unit per model category and year."""
    return (_current(spark, root).groupBy("model_category", "Year")
            .agg(F.sum("Revenue").alias("revenue"), F.sum("Units_Sold").alias("units"),
                 F.avg("RevPerUnit").alias("mean_rev_per_unit")))


REVENUE_BY_MODEL_CATEGORY_YEAR_SQL = f"""
SELECT model_category, Year, CAST(sum(Revenue) AS BIGINT) AS revenue,
       CAST(sum(Units_Sold) AS BIGINT) AS units, avg(RevPerUnit) AS mean_rev_per_unit
FROM ({CURRENT_SALES_SQL}) c GROUP BY model_category, Year
"""


def monthly_units_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and number of sales per month and model category."""
    return (_current(spark, root).groupBy("Year", "Month", "model_category")
            .agg(F.sum("Units_Sold").alias("units"), F.count(F.lit(1)).alias("sales")))


MONTHLY_UNITS_BY_CATEGORY_SQL = f"""
SELECT Year, Month, model_category, CAST(sum(Units_Sold) AS BIGINT) AS units, count(*) AS sales
FROM ({CURRENT_SALES_SQL}) c GROUP BY Year, Month, model_category
"""


def branch_sales_share(spark: SparkSession, root: str) -> DataFrame:
    """Each branch's number of current sales, its share of all of them, and its revenue.

    The total comes from a window over the per-branch aggregate, whose size
    follows the number of branches, not the number of sales.
    """
    per_branch = (_current(spark, root).groupBy("Branch_ID")
                  .agg(F.count(F.lit(1)).alias("sales"), F.sum("Revenue").alias("revenue")))
    total = F.sum("sales").over(Window.partitionBy())
    return per_branch.select("Branch_ID", "sales",
                             (F.col("sales").cast("double") / total).alias("sales_share"),
                             "revenue")


BRANCH_SALES_SHARE_SQL = f"""
SELECT Branch_ID, count(*) AS sales,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS sales_share,
       CAST(sum(Revenue) AS BIGINT) AS revenue
FROM ({CURRENT_SALES_SQL}) c GROUP BY Branch_ID
"""


def branch_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue per branch, the previous year's revenue and the growth ratio."""
    yearly = (_current(spark, root)
              .where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
              .groupBy("Branch_ID", "Year").agg(F.sum("Revenue").alias("revenue")))
    prev = yearly.select("Branch_ID", (F.col("Year") + 1).alias("Year"),
                         F.col("revenue").alias("prev_revenue"))
    joined = yearly.join(prev, on=["Branch_ID", "Year"], how="left")
    growth = F.try_divide(F.col("revenue").cast("double"),
                          F.nullif(F.col("prev_revenue"), F.lit(0)).cast("double")) - 1
    return joined.select("Branch_ID", "Year", "revenue", "prev_revenue", growth.alias("growth"))


BRANCH_YEAR_OVER_YEAR_SQL = f"""
WITH y AS (
  SELECT Branch_ID, Year, CAST(sum(Revenue) AS BIGINT) AS revenue
  FROM ({CURRENT_SALES_SQL}) c
  WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL GROUP BY Branch_ID, Year)
SELECT a.Branch_ID, a.Year, a.revenue, b.revenue AS prev_revenue,
       CAST(a.revenue AS DOUBLE) / NULLIF(b.revenue, 0) - 1 AS growth
FROM y a LEFT JOIN y b ON a.Branch_ID = b.Branch_ID AND a.Year = b.Year + 1
"""


def cumulative_revenue_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per branch and its running total since the branch's first month."""
    monthly = (_current(spark, root)
               .where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull()
                      & F.col("Month").isNotNull())
               .groupBy("Branch_ID", "Year", "Month")
               .agg(F.sum(F.coalesce(F.col("Revenue"), F.lit(0))).alias("revenue")))
    w = (Window.partitionBy("Branch_ID").orderBy("Year", "Month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_revenue", F.sum("revenue").over(w))


CUMULATIVE_REVENUE_BY_BRANCH_SQL = f"""
WITH m AS (
  SELECT Branch_ID, Year, Month, CAST(sum(coalesce(Revenue, 0)) AS BIGINT) AS revenue
  FROM ({CURRENT_SALES_SQL}) c
  WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL
  GROUP BY Branch_ID, Year, Month)
SELECT Branch_ID, Year, Month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY Branch_ID ORDER BY Year, Month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue
FROM m
"""


def dealer_branch_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer: distinct branches and models sold through, first and last sale year."""
    return (_current(spark, root).where(F.col("Dealer_ID").isNotNull())
            .groupBy("Dealer_ID")
            .agg(F.countDistinct("Branch_ID").alias("n_branches"),
                 F.countDistinct("Model_ID").alias("n_models"),
                 F.min("Year").alias("first_year"), F.max("Year").alias("last_year")))


DEALER_BRANCH_REACH_SQL = f"""
SELECT Dealer_ID, count(DISTINCT Branch_ID) AS n_branches, count(DISTINCT Model_ID) AS n_models,
       min(Year) AS first_year, max(Year) AS last_year
FROM ({CURRENT_SALES_SQL}) c WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID
"""


def rev_per_unit_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Count, minimum, maximum and mean of revenue per unit per model category."""
    return (_current(spark, root).groupBy("model_category")
            .agg(F.count("RevPerUnit").alias("n"), F.min("RevPerUnit").alias("min_rpu"),
                 F.max("RevPerUnit").alias("max_rpu"), F.avg("RevPerUnit").alias("mean_rpu")))


REV_PER_UNIT_BY_CATEGORY_SQL = f"""
SELECT model_category, count(RevPerUnit) AS n, min(RevPerUnit) AS min_rpu,
       max(RevPerUnit) AS max_rpu, avg(RevPerUnit) AS mean_rpu
FROM ({CURRENT_SALES_SQL}) c GROUP BY model_category
"""


# -- rankings --------------------------------------------------------------------

def top_models_per_branch(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` best-selling models by units at each branch."""
    per_model = (_current(spark, root)
                 .where(F.col("Branch_ID").isNotNull() & F.col("Model_ID").isNotNull())
                 .groupBy("Branch_ID", "Model_ID").agg(F.sum("Units_Sold").alias("units")))
    ranked = top_n_per_group(per_model, ["Branch_ID"],
                             [F.col("units").desc_nulls_last(), F.col("Model_ID").asc()], n)
    return ranked.select("Branch_ID", "rank", "Model_ID", "units")


TOP_MODELS_PER_BRANCH_SQL = f"""
SELECT Branch_ID, rank, Model_ID, units FROM (
  SELECT Branch_ID, Model_ID, units,
         CAST(row_number() OVER (PARTITION BY Branch_ID ORDER BY units DESC NULLS LAST, Model_ID)
              AS INTEGER) AS rank
  FROM (SELECT Branch_ID, Model_ID, CAST(sum(Units_Sold) AS BIGINT) AS units
        FROM ({CURRENT_SALES_SQL}) c
        WHERE Branch_ID IS NOT NULL AND Model_ID IS NOT NULL GROUP BY Branch_ID, Model_ID) a) r
WHERE rank <= 5
"""


def dealer_revenue_top10_per_year(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` dealers with the most revenue in each year, with their current names."""
    current = _current(spark, root)
    per_dealer = (current.where(F.col("Year").isNotNull() & F.col("Dealer_ID").isNotNull())
                  .groupBy("Year", "Dealer_ID").agg(F.sum("Revenue").alias("revenue")))
    ranked = top_n_per_group(per_dealer, ["Year"],
                             [F.col("revenue").desc_nulls_last(), F.col("Dealer_ID").asc()], n)
    names = members(current, DIM_DEALER).select("Dealer_ID", "DealerName")
    return (ranked.join(names, on="Dealer_ID", how="left")
            .select("Year", "rank", "Dealer_ID", "DealerName", "revenue"))


DEALER_REVENUE_TOP10_PER_YEAR_SQL = f"""
WITH c AS ({CURRENT_SALES_SQL}),
names AS (
  SELECT Dealer_ID, DealerName FROM (
    SELECT Dealer_ID, DealerName, row_number() OVER (PARTITION BY Dealer_ID ORDER BY
      batch_id DESC NULLS LAST, updated_at DESC NULLS LAST, Revenue DESC NULLS LAST,
      Units_Sold DESC NULLS LAST, Branch_ID DESC NULLS LAST, Model_ID DESC NULLS LAST,
      Date_ID DESC NULLS LAST, Day DESC NULLS LAST, Month DESC NULLS LAST, Year DESC NULLS LAST,
      BranchName DESC NULLS LAST, DealerName DESC NULLS LAST, Product_Name DESC NULLS LAST,
      source_file DESC NULLS LAST) AS rn
    FROM carsales_bronze WHERE Dealer_ID IS NOT NULL) t WHERE rn = 1),
r AS (
  SELECT Year, Dealer_ID, revenue,
         CAST(row_number() OVER (PARTITION BY Year ORDER BY revenue DESC NULLS LAST, Dealer_ID)
              AS INTEGER) AS rank
  FROM (SELECT Year, Dealer_ID, CAST(sum(Revenue) AS BIGINT) AS revenue FROM c
        WHERE Year IS NOT NULL AND Dealer_ID IS NOT NULL GROUP BY Year, Dealer_ID) a)
SELECT r.Year, r.rank, r.Dealer_ID, n.DealerName, r.revenue
FROM r LEFT JOIN names n ON r.Dealer_ID = n.Dealer_ID WHERE r.rank <= 10
"""


def fact_star_report(spark: SparkSession, root: str) -> DataFrame:
    """One readable row per current sale: ids, branch and dealer names, category, measures.

    Names are the dimensions' type 1 attributes: each id's name from its own
    latest row.
    """
    current = _current(spark, root)
    branches = members(current, DIM_BRANCH).select("Branch_ID", "BranchName")
    dealers = members(current, DIM_DEALER).select("Dealer_ID", "DealerName")
    sales = current.select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "model_category",
                           "Revenue", "Units_Sold", "RevPerUnit")
    return (sales.join(branches, on="Branch_ID", how="left")
            .join(dealers, on="Dealer_ID", how="left")
            .select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "BranchName", "DealerName",
                    "model_category", "Revenue", "Units_Sold", "RevPerUnit"))


FACT_STAR_REPORT_SQL = f"""
SELECT c.Branch_ID, c.Dealer_ID, c.Model_ID, c.Date_ID, b.BranchName, d.DealerName,
       c.model_category, c.Revenue, c.Units_Sold, c.RevPerUnit
FROM ({CURRENT_SALES_SQL}) c
LEFT JOIN ({member_latest_sql("Branch_ID", "BranchName")}) b ON c.Branch_ID = b.Branch_ID
LEFT JOIN ({member_latest_sql("Dealer_ID", "DealerName")}) d ON c.Dealer_ID = d.Dealer_ID
"""
