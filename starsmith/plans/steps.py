"""Each step of the load as a job of its own, over the sales tables.

The load in :mod:`starsmith.plans.load` chains these steps; here each one runs
alone on the whole bronze table (or on what Spark derives from it), so it can
be inspected, timed and tested in isolation.  Batches up to ``SPLIT_BATCH``
play the part of what a target already holds and later batches the part of
new input, wherever a step needs both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import enrich_sales, latest_first, model_category, rev_per_unit
from starsmith.operators.dedupe import first_per_group
from starsmith.operators.dimension import FIRST_BATCH, members, new_members, upsert_dimension
from starsmith.operators.fact import attach_keys, fact_rows
from starsmith.operators.keys import consecutive_keys, max_key
from starsmith.operators.merge import key_condition, merge_upsert
from starsmith.plans.load import (DIM_BRANCH, DIM_DEALER, DIMENSIONS, Warehouse, batch_ids_of,
                                  load_batches, load_pending)
from starsmith.plans import gold as _gold
from starsmith.plans.silver import current_sales, silver_rows
from starsmith.plans.sql import (BRONZE_COLUMNS_SQL, CURRENT_SALES_SQL, SILVER_SQL,
                                 member_keys_sql, member_latest_sql)
from starsmith.schemas import BRONZE_SCHEMA, FACT_COLUMNS, FACT_KEYS, GRAIN, SILVER_COLUMNS
from starsmith.session import scratch_path
from starsmith.sources.tables import read_bronze, table_path

# Batches up to this one stand for what a target already holds.
SPLIT_BATCH = 24


def _split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    bronze = read_bronze(spark, root)
    return (bronze.where(F.col("batch_id") <= SPLIT_BATCH),
            bronze.where(F.col("batch_id") > SPLIT_BATCH))


def _branch_dims(spark: SparkSession, root: str):
    """The branch dimension of the early batches and the members of the later ones."""
    early, later = _split(spark, root)
    target = upsert_dimension(None, members(early, DIM_BRANCH), DIM_BRANCH)
    return target, members(later, DIM_BRANCH)


def _all_dims(bronze: DataFrame) -> list:
    """Every dimension, built from the landed rows.

    A member's latest row and first batch are the same in silver, which would have
    to be deduped again for each dimension.
    """
    sales = enrich_sales(bronze)
    return [(spec, upsert_dimension(None, members(sales, spec), spec)) for spec in DIMENSIONS]


# -- scans and sinks ---------------------------------------------------------------------

def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Every file of the bronze folder, read as Parquet."""
    return spark.read.parquet(table_path(root, "carsales_bronze"))


def scan_path_sql(spark: SparkSession, root: str) -> DataFrame:
    """Bronze queried by path in Spark SQL, with no table registered."""
    path = table_path(root, "carsales_bronze").replace("`", "``")
    return spark.sql(f"SELECT * FROM parquet.`{path}`")


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """Bronze registered as an external table over its folder, then read by name."""
    name = "carsales_bronze_" + scratch_path(spark, "t").rsplit("-", 1)[-1]
    spark.catalog.createTable(name, path=table_path(root, "carsales_bronze"), source="parquet",
                              schema=BRONZE_SCHEMA)
    return spark.table(name)


def scan_or_empty(spark: SparkSession, root: str) -> DataFrame:
    """The branch dimension of a warehouse that has none yet: empty, with the dimension's shape."""
    wh = Warehouse(spark, scratch_path(spark, "empty-target"))
    found = wh.dimension(DIM_BRANCH)
    if found is not None:
        return found
    shape = members(read_bronze(spark, root), DIM_BRANCH).select(
        "Branch_ID", "BranchName", F.lit(None).cast("long").alias(DIM_BRANCH.key))
    return shape.where(F.lit(False))


def sink_append(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of every batch written partitioned by batch, replacing each batch's partition."""
    wh = Warehouse(spark, scratch_path(spark, "sink"))
    wh.write_silver(silver_rows(read_bronze(spark, root)))
    return wh.silver()


def sink_overwrite_table(spark: SparkSession, root: str) -> DataFrame:
    """The branch dimension saved as a named table at an explicit path, then read back."""
    path = scratch_path(spark, "dim-branch-table")
    name = "dim_branch_" + path.rsplit("-", 1)[-1]
    dim = upsert_dimension(None, members(read_bronze(spark, root), DIM_BRANCH), DIM_BRANCH)
    dim.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def merge_upsert_single(spark: SparkSession, root: str) -> DataFrame:
    """The early batches' branch dimension upserted on Branch_ID with the later batches' members."""
    target, later = _branch_dims(spark, root)
    known = target.select("Branch_ID", DIM_BRANCH.key)
    fresh = consecutive_keys(later.join(known, "Branch_ID", "left_anti"), [FIRST_BATCH, "Branch_ID"],
                             DIM_BRANCH.key, max_key(target, DIM_BRANCH.key))
    source = later.join(known, "Branch_ID").select(*DIM_BRANCH.columns).unionByName(
        fresh.select(*DIM_BRANCH.columns))
    return merge_upsert(target, source, ["Branch_ID"])


def merge_upsert_composite(spark: SparkSession, root: str) -> DataFrame:
    """The early batches' fact upserted NULL-safely on the four keys with the later batches'."""
    early, later = _split(spark, root)
    dims = _all_dims(read_bronze(spark, root))
    target = fact_rows(current_sales(early), dims)
    source = fact_rows(current_sales(later), dims)
    return merge_upsert(target, source, FACT_KEYS)


def create_or_merge(spark: SparkSession, root: str) -> DataFrame:
    """The branch dimension created by a first load and merged by a second one."""
    early, later = _split(spark, root)
    wh = Warehouse(spark, scratch_path(spark, "create-or-merge"))
    for part in (early, later):
        current = wh.dimension(DIM_BRANCH)
        wh.gold.write(DIM_BRANCH.name, upsert_dimension(current, members(part, DIM_BRANCH),
                                                        DIM_BRANCH))
    return wh.dimension(DIM_BRANCH)


# -- projections and filters ---------------------------------------------------------------

def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns picked from both sides of the branch lookup, with an alias and a literal."""
    target, _ = _branch_dims(spark, root)
    sales = read_bronze(spark, root)
    joined = sales.join(target, on="Branch_ID", how="left")
    return joined.select(sales["Branch_ID"], target[DIM_BRANCH.key], sales["Revenue"],
                         target["BranchName"].alias("branch_name"), F.lit(1).alias("source_rank"))


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    """Bronze with the model category and the revenue per unit added."""
    return enrich_sales(read_bronze(spark, root))


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Later members whose key lookup succeeded."""
    target, later = _branch_dims(spark, root)
    looked_up = later.join(target.select("Branch_ID", DIM_BRANCH.key), "Branch_ID", "left")
    return looked_up.where(F.col(DIM_BRANCH.key).isNotNull())


def filter_null(spark: SparkSession, root: str) -> DataFrame:
    """Later members whose key lookup failed: the new ones."""
    target, later = _branch_dims(spark, root)
    looked_up = later.join(target.select("Branch_ID", DIM_BRANCH.key), "Branch_ID", "left")
    return looked_up.where(F.col(DIM_BRANCH.key).isNull())


def filter_empty(spark: SparkSession, root: str) -> DataFrame:
    """Bronze's shape with no rows (an always-false predicate)."""
    return read_bronze(spark, root).where(F.lit(False))


def filter_having(spark: SparkSession, root: str) -> DataFrame:
    """Branch ids carried by more than one bronze row, with their counts."""
    return read_bronze(spark, root).groupBy("Branch_ID").count().where(F.col("count") > 1)


# -- joins ----------------------------------------------------------------------------------

def join_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Later members with their existing key, or NULL; attributes from the later rows."""
    target, later = _branch_dims(spark, root)
    return later.join(target.select("Branch_ID", DIM_BRANCH.key), "Branch_ID", "left")


def join_existing_members(spark: SparkSession, root: str) -> DataFrame:
    """Later members the dimension already holds, with their keys (an inner join)."""
    target, later = _branch_dims(spark, root)
    return later.join(target.select("Branch_ID", DIM_BRANCH.key), "Branch_ID", "inner")


def join_new_members(spark: SparkSession, root: str) -> DataFrame:
    """Later members the dimension does not hold yet (an anti join)."""
    target, later = _branch_dims(spark, root)
    return new_members(target, later, DIM_BRANCH)


def join_star(spark: SparkSession, root: str) -> DataFrame:
    """Every silver row with its four surrogate keys; unmatched ids keep NULL keys."""
    bronze = read_bronze(spark, root)
    return attach_keys(silver_rows(bronze), _all_dims(bronze))


def join_inner_using(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of sales that occur in several batches, with their keys and the number of rows.

    A key stands for one business id, so the sales are counted by their ids and
    only the repeated ones get keys.
    """
    bronze = read_bronze(spark, root)
    silver = silver_rows(bronze)
    repeated = silver.groupBy(*GRAIN).count().where(F.col("count") > 1).alias("__n")
    rows = silver.alias("__s").join(repeated, key_condition("__s", "__n", GRAIN, null_safe=True)).select("__s.*", "__n.count")
    return attach_keys(rows, _all_dims(bronze)).select(*FACT_KEYS, "Revenue", "Units_Sold", "RevPerUnit", "count")


# -- aggregations, sorts and sets ---------------------------------------------------------------

def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One whole row per sale grain over all batches: the latest version."""
    return first_per_group(read_bronze(spark, root), GRAIN, latest_first(GRAIN))


def distinct_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (Branch_ID, BranchName) pairs, as a plain distinct selects them."""
    return read_bronze(spark, root).select("Branch_ID", "BranchName").distinct()


def agg_sum(spark: SparkSession, root: str) -> DataFrame:
    """Units per year and branch name over every bronze row."""
    return (read_bronze(spark, root).groupBy("Year", "BranchName")
            .agg(F.sum("Units_Sold").alias("Total_Units")))


def agg_max_key(spark: SparkSession, root: str) -> DataFrame:
    """The highest surrogate key of the branch dimension, 0 when it is empty."""
    dim = upsert_dimension(None, members(read_bronze(spark, root), DIM_BRANCH), DIM_BRANCH)
    return dim.agg(F.coalesce(F.max(DIM_BRANCH.key), F.lit(0).cast("long")).alias("max_key"))


def agg_count(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows per sale grain (NULL ids form their own groups)."""
    return read_bronze(spark, root).groupBy(*GRAIN).count()


def sort_mixed(spark: SparkSession, root: str) -> DataFrame:
    """Units per year and branch name, year ascending and units descending."""
    return agg_sum(spark, root).orderBy(F.col("Year").asc_nulls_first(),
                                        F.col("Total_Units").desc_nulls_last())


def union_members(spark: SparkSession, root: str) -> DataFrame:
    """Existing members with their keys followed by the new ones with fresh keys."""
    target, later = _branch_dims(spark, root)
    return upsert_dimension(target, later, DIM_BRANCH)


# -- scalar functions --------------------------------------------------------------------------

def string_split(spark: SparkSession, root: str) -> DataFrame:
    """Each model id with its parts split on the hyphen."""
    return read_bronze(spark, root).select("Model_ID", F.split("Model_ID", "-").alias("parts"))


def array_first_token(spark: SparkSession, root: str) -> DataFrame:
    """Each model id with its category: the part before the first hyphen."""
    return read_bronze(spark, root).select("Model_ID", model_category().alias("model_category"))


def cast_column(spark: SparkSession, root: str) -> DataFrame:
    """Units sold as text next to the numeric column, which stays numeric."""
    return read_bronze(spark, root).select(
        "Units_Sold", F.col("Units_Sold").cast("string").alias("Units_Sold_text"))


def ratio(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per unit as a double, NULL for NULL or zero units."""
    return read_bronze(spark, root).select("Revenue", "Units_Sold",
                                           rev_per_unit().alias("RevPerUnit"))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive keys for every dealer, by first batch, then id."""
    found = members(read_bronze(spark, root), DIM_DEALER)
    return consecutive_keys(found, [FIRST_BATCH, "Dealer_ID"], "dim_dealer_key", 0)


# -- composite steps ---------------------------------------------------------------------------

def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Silver: enriched and deduped per batch and grain."""
    return silver_rows(read_bronze(spark, root))


def dim_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The branch dimension of the early batches after a later load: keys kept, names updated."""
    target, later = _branch_dims(spark, root)
    return upsert_dimension(target, later, DIM_BRANCH)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of every silver row: three measures and four keys, no aggregation."""
    return join_star(spark, root).select(*FACT_COLUMNS)


def fact_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The fact after an initial load of the early batches and a catch-up load of the rest."""
    early, _ = _split(spark, root)
    bronze = read_bronze(spark, root)
    wh = Warehouse(spark, scratch_path(spark, "fact-incremental"))
    ids = batch_ids_of(early)
    if ids:
        load_batches(wh, bronze, ids)
    load_pending(wh, bronze, one_at_a_time=False)
    return wh.fact()


def audit_repeated_key(spark: SparkSession, root: str) -> DataFrame:
    """Branch keys that occur on more than one star-joined silver row, with counts."""
    return fact_sales(spark, root).groupBy("dim_branch_key").count().where(F.col("count") > 1)


def audit_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Star-joined silver rows whose four keys repeat, with the group size.

    Group sizes come from an aggregate joined back NULL-safely, so a hot key
    group is counted map-side instead of gathered into one window partition.
    """
    return join_inner_using(spark, root)


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """A first batch loaded alone, then every pending batch as one catch-up; the silver table."""
    bronze = read_bronze(spark, root)
    wh = Warehouse(spark, scratch_path(spark, "incremental-load"))
    ids = batch_ids_of(bronze)
    if ids:
        load_batches(wh, bronze, ids[:1])
        load_pending(wh, bronze, one_at_a_time=False)
        return wh.silver()
    return silver_rows(bronze).select(*SILVER_COLUMNS)



# -- reference SQL for the steps whose result SQL can state ----------------------------------

SCAN_PARQUET_SQL = "SELECT * FROM carsales_bronze"
SCAN_PATH_SQL_SQL = SCAN_PARQUET_SQL
SCAN_TABLE_SQL = SCAN_PARQUET_SQL
FILTER_EMPTY_SQL = "SELECT * FROM carsales_bronze WHERE false"
SCAN_OR_EMPTY_SQL = ("SELECT Branch_ID, BranchName, CAST(NULL AS BIGINT) AS dim_branch_key "
                     "FROM carsales_bronze WHERE false")
FILTER_HAVING_SQL = ("SELECT Branch_ID, count(*) AS count FROM carsales_bronze "
                     "GROUP BY Branch_ID HAVING count(*) > 1")
DISTINCT_MEMBERS_SQL = "SELECT DISTINCT Branch_ID, BranchName FROM carsales_bronze"
AGG_SUM_SQL = ("SELECT Year, BranchName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units "
               "FROM carsales_bronze GROUP BY Year, BranchName")
SORT_MIXED_SQL = AGG_SUM_SQL + " ORDER BY Year ASC NULLS FIRST, Total_Units DESC NULLS LAST"
AGG_COUNT_SQL = ("SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, count(*) AS count "
                 "FROM carsales_bronze GROUP BY Branch_ID, Dealer_ID, Model_ID, Date_ID")
AGG_MAX_KEY_SQL = "SELECT CAST(count(DISTINCT Branch_ID) AS BIGINT) AS max_key FROM carsales_bronze"
STRING_SPLIT_SQL = "SELECT Model_ID, string_split(Model_ID, '-') AS parts FROM carsales_bronze"
ARRAY_FIRST_TOKEN_SQL = ("SELECT Model_ID, split_part(Model_ID, '-', 1) AS model_category "
                         "FROM carsales_bronze")
CAST_COLUMN_SQL = ("SELECT Units_Sold, CAST(Units_Sold AS VARCHAR) AS Units_Sold_text "
                   "FROM carsales_bronze")
RATIO_SQL = ("SELECT Revenue, Units_Sold, CAST(Revenue AS DOUBLE) / NULLIF(Units_Sold, 0) "
             "AS RevPerUnit FROM carsales_bronze")
DERIVE_COLUMNS_SQL = ("SELECT *, split_part(Model_ID, '-', 1) AS model_category, "
                      "CAST(Revenue AS DOUBLE) / NULLIF(Units_Sold, 0) AS RevPerUnit "
                      "FROM carsales_bronze")
DEDUPE_BY_KEY_SQL = (f"SELECT {BRONZE_COLUMNS_SQL} FROM ({CURRENT_SALES_SQL}) c")
SILVER_SALES_SQL = SILVER_SQL
SINK_APPEND_SQL = SILVER_SQL
INCREMENTAL_LOAD_SQL = SILVER_SQL

# Every silver row with the keys of dimensions loaded batch by batch.
FACT_SALES_SQL = f"""
SELECT s.Revenue, s.Units_Sold, s.RevPerUnit, b.dim_branch_key, d.dim_dealer_key,
       m.dim_model_key, t.dim_date_key
FROM ({SILVER_SQL}) s
LEFT JOIN ({member_keys_sql("Branch_ID", "dim_branch_key")}) b ON s.Branch_ID = b.Branch_ID
LEFT JOIN ({member_keys_sql("Dealer_ID", "dim_dealer_key")}) d ON s.Dealer_ID = d.Dealer_ID
LEFT JOIN ({member_keys_sql("Model_ID", "dim_model_key")}) m ON s.Model_ID = m.Model_ID
LEFT JOIN ({member_keys_sql("Date_ID", "dim_date_key")}) t ON s.Date_ID = t.Date_ID
"""
AUDIT_REPEATED_KEY_SQL = (f"SELECT dim_branch_key, count(*) AS count FROM ({FACT_SALES_SQL}) f "
                          "GROUP BY dim_branch_key HAVING count(*) > 1")
AUDIT_DUPLICATE_ROWS_SQL = f"""
SELECT dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key, Revenue, Units_Sold,
       RevPerUnit, count FROM (
  SELECT *, count(*) OVER (PARTITION BY dim_branch_key, dim_dealer_key, dim_model_key,
                                        dim_date_key) AS count FROM ({FACT_SALES_SQL}) f) x
WHERE count > 1
"""
JOIN_INNER_USING_SQL = AUDIT_DUPLICATE_ROWS_SQL

# Members of the later batches beside the keys that the early ones gave.
_LATER_SQL = f"""
SELECT n.Branch_ID, n.BranchName, f.first_batch, k.dim_branch_key
FROM ({member_latest_sql("Branch_ID", "BranchName").replace("WHERE", f"WHERE batch_id > {SPLIT_BATCH} AND", 1)}) n
JOIN (SELECT Branch_ID, min(batch_id) AS first_batch FROM carsales_bronze WHERE batch_id > {SPLIT_BATCH} GROUP BY Branch_ID) f
  ON n.Branch_ID = f.Branch_ID
LEFT JOIN ({member_keys_sql("Branch_ID", "dim_branch_key").replace("WHERE", f"WHERE batch_id <= {SPLIT_BATCH} AND", 1)}) k
  ON n.Branch_ID = k.Branch_ID
"""
JOIN_KEY_LOOKUP_SQL = _LATER_SQL
FILTER_NOT_NULL_SQL = _LATER_SQL + "WHERE dim_branch_key IS NOT NULL"
FILTER_NULL_SQL = _LATER_SQL + "WHERE dim_branch_key IS NULL"
JOIN_EXISTING_MEMBERS_SQL = FILTER_NOT_NULL_SQL
JOIN_NEW_MEMBERS_SQL = f"SELECT Branch_ID, BranchName, first_batch FROM ({FILTER_NULL_SQL}) n"
PROJECT_COLUMNS_SQL = f"""
WITH early AS (SELECT * FROM carsales_bronze WHERE batch_id <= {SPLIT_BATCH})
SELECT s.Branch_ID, k.dim_branch_key, s.Revenue, n.BranchName AS branch_name, 1 AS source_rank
FROM carsales_bronze s
LEFT JOIN ({member_keys_sql("Branch_ID", "dim_branch_key").replace("carsales_bronze", "early")}) k ON s.Branch_ID = k.Branch_ID
LEFT JOIN ({member_latest_sql("Branch_ID", "BranchName").replace("carsales_bronze", "early")}) n ON s.Branch_ID = n.Branch_ID
"""
SURROGATE_KEYS_SQL = f"""
SELECT k.Dealer_ID, n.DealerName, f.first_batch, k.dim_dealer_key
FROM ({member_keys_sql("Dealer_ID", "dim_dealer_key")}) k JOIN ({member_latest_sql("Dealer_ID", "DealerName")}) n ON k.Dealer_ID = n.Dealer_ID
JOIN (SELECT Dealer_ID, min(batch_id) AS first_batch FROM carsales_bronze GROUP BY Dealer_ID) f ON k.Dealer_ID = f.Dealer_ID
"""

# Two loads (the early batches, then the later ones) give the batch-by-batch tables.
CREATE_OR_MERGE_SQL = _gold.DIM_BRANCH_SQL
DIM_INCREMENTAL_SQL = _gold.DIM_BRANCH_SQL
UNION_MEMBERS_SQL = _gold.DIM_BRANCH_SQL
SINK_OVERWRITE_TABLE_SQL = _gold.DIM_BRANCH_SQL
MERGE_UPSERT_SINGLE_SQL = DIM_INCREMENTAL_SQL
MERGE_UPSERT_COMPOSITE_SQL = _gold.FACT_SALES_UPSERT_SQL
FACT_INCREMENTAL_SQL = _gold.FACT_SALES_UPSERT_SQL
