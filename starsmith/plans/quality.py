"""Data-quality checks and audits over bronze and the star join.

They answer the questions the load raises: which ids carry several names,
which rows repeat, which keys cannot be resolved, which date codes disagree
with their calendar date.  All are grouped aggregates (partial aggregation
before the shuffle) or filters; per-id arrays hold distinct values of one id
only, never a whole group of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.functions.columns import any_null, enrich_sales, null_names, rev_per_unit
from starsmith.functions.text import normalise_name
from starsmith.operators.components import min_label_components
from starsmith.operators.dedupe import whole_row_copies
from starsmith.operators.dimension import build_dimension
from starsmith.operators.fact import attach_keys
from starsmith.operators.merge import key_condition
from starsmith.plans.load import DIM_BRANCH, DIMENSIONS, Warehouse
from starsmith.plans.sql import BRONZE_COLUMNS_SQL, member_keys_sql
from starsmith.schemas import BRONZE_COLUMNS, FACT_KEYS, GRAIN
from starsmith.session import scratch_path
from starsmith.sources.tables import read_bronze, read_table

# The four business ids and the short names the member reports use for them.
DIMENSION_IDS = [("branch", "Branch_ID"), ("dealer", "Dealer_ID"), ("model", "Model_ID"),
                 ("date", "Date_ID")]


def _ids_long(bronze: DataFrame, extra: list[str]) -> DataFrame:
    """One row per bronze row and dimension: (dimension, business_id, *extra)."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("business_id"))
                      for d, c in DIMENSION_IDS])
    return (bronze.select(F.explode(pairs).alias("__p"), *extra)
            .select("__p.dimension", "__p.business_id", *extra))


# -- members -----------------------------------------------------------------------

def member_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (Branch_ID, BranchName) pairs as a plain distinct would select members."""
    return (read_bronze(spark, root).groupBy("Branch_ID", "BranchName")
            .agg(F.count(F.lit(1)).alias("n_rows")))


MEMBER_NAME_PAIRS_SQL = """
SELECT Branch_ID, BranchName, count(*) AS n_rows FROM carsales_bronze GROUP BY Branch_ID, BranchName
"""


def new_members_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """For each dimension, every id with the batch it first appears in and its rows there."""
    per_batch = (_ids_long(read_bronze(spark, root), ["batch_id"])
                 .where(F.col("business_id").isNotNull())
                 .groupBy("dimension", "business_id", "batch_id")
                 .agg(F.count(F.lit(1)).alias("n_rows")))
    first = (per_batch.groupBy("dimension", "business_id")
             .agg(F.min(F.struct("batch_id", "n_rows")).alias("__f")))
    return first.select("dimension", "business_id", F.col("__f.batch_id").alias("first_batch"),
                        F.col("__f.n_rows").alias("n_rows"))


NEW_MEMBERS_PER_BATCH_SQL = """
WITH ids AS (
  SELECT 'branch' AS dimension, Branch_ID AS business_id, batch_id FROM carsales_bronze
  UNION ALL SELECT 'dealer', Dealer_ID, batch_id FROM carsales_bronze
  UNION ALL SELECT 'model', Model_ID, batch_id FROM carsales_bronze
  UNION ALL SELECT 'date', Date_ID, batch_id FROM carsales_bronze),
f AS (SELECT dimension, business_id, min(batch_id) AS first_batch FROM ids
      WHERE business_id IS NOT NULL GROUP BY dimension, business_id)
SELECT f.dimension, f.business_id, f.first_batch, count(*) AS n_rows
FROM f JOIN ids ON f.dimension = ids.dimension AND f.business_id = ids.business_id
  AND f.first_batch = ids.batch_id
GROUP BY f.dimension, f.business_id, f.first_batch
"""


def returning_members_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and dimension: distinct ids seen in an earlier batch, and new ones."""
    bronze = read_bronze(spark, root)
    seen = (_ids_long(bronze, ["batch_id"]).where(F.col("business_id").isNotNull())
            .select("dimension", "business_id", "batch_id").distinct())
    w = Window.partitionBy("dimension", "business_id")
    flagged = seen.withColumn("__first", F.min("batch_id").over(w))
    counts = (flagged.groupBy("batch_id", "dimension")
              .agg(F.count(F.when(F.col("batch_id") > F.col("__first"), 1)).alias("existing"),
                   F.count(F.when(F.col("batch_id") == F.col("__first"), 1)).alias("new")))
    grid = (bronze.select("batch_id").distinct()
            .select("batch_id", F.explode(F.array(*[F.lit(d) for d, _ in DIMENSION_IDS]))
                    .alias("dimension")))
    return (grid.join(counts, on=["batch_id", "dimension"], how="left")
            .select("batch_id", "dimension",
                    F.coalesce("existing", F.lit(0)).cast("long").alias("existing"),
                    F.coalesce("new", F.lit(0)).cast("long").alias("new")))


RETURNING_MEMBERS_PER_BATCH_SQL = """
WITH ids AS (
  SELECT DISTINCT dimension, business_id, batch_id FROM (
    SELECT 'branch' AS dimension, Branch_ID AS business_id, batch_id FROM carsales_bronze
    UNION ALL SELECT 'dealer', Dealer_ID, batch_id FROM carsales_bronze
    UNION ALL SELECT 'model', Model_ID, batch_id FROM carsales_bronze
    UNION ALL SELECT 'date', Date_ID, batch_id FROM carsales_bronze) u
  WHERE business_id IS NOT NULL),
f AS (SELECT *, min(batch_id) OVER (PARTITION BY dimension, business_id) AS fb FROM ids),
c AS (SELECT batch_id, dimension, count(*) FILTER (WHERE batch_id > fb) AS existing,
             count(*) FILTER (WHERE batch_id = fb) AS new FROM f GROUP BY batch_id, dimension),
g AS (SELECT b.batch_id, d.dimension FROM (SELECT DISTINCT batch_id FROM carsales_bronze) b,
      (VALUES ('branch'), ('dealer'), ('model'), ('date')) d(dimension))
SELECT g.batch_id, g.dimension, coalesce(c.existing, 0) AS existing, coalesce(c.new, 0) AS new
FROM g LEFT JOIN c ON g.batch_id = c.batch_id AND g.dimension = c.dimension
"""


def member_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Branch and dealer ids with more than one distinct name inside one batch."""
    bronze = read_bronze(spark, root)
    pairs = F.array(
        F.struct(F.lit("branch").alias("dimension"), F.col("Branch_ID").alias("business_id"),
                 F.col("BranchName").alias("name")),
        F.struct(F.lit("dealer").alias("dimension"), F.col("Dealer_ID").alias("business_id"),
                 F.col("DealerName").alias("name")))
    named = (bronze.select("batch_id", F.explode(pairs).alias("__p"))
             .select("batch_id", "__p.*")
             .where(F.col("business_id").isNotNull() & F.col("name").isNotNull())
             .select("batch_id", "dimension", "business_id", "name").distinct())
    return (named.groupBy("batch_id", "dimension", "business_id")
            .agg(F.count(F.lit(1)).alias("n_names"), F.sort_array(F.collect_list("name")).alias("names"))
            .where(F.col("n_names") > 1))


MEMBER_ATTRIBUTE_CONFLICTS_SQL = """
WITH n AS (
  SELECT DISTINCT batch_id, 'branch' AS dimension, Branch_ID AS business_id, BranchName AS name
  FROM carsales_bronze WHERE Branch_ID IS NOT NULL AND BranchName IS NOT NULL
  UNION SELECT DISTINCT batch_id, 'dealer', Dealer_ID, DealerName
  FROM carsales_bronze WHERE Dealer_ID IS NOT NULL AND DealerName IS NOT NULL)
SELECT batch_id, dimension, business_id, count(*) AS n_names, list_sort(list(name)) AS names
FROM n GROUP BY batch_id, dimension, business_id HAVING count(*) > 1
"""


def dealer_name_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change a type 1 load makes to a dealer's name, batch by batch."""
    bronze = read_bronze(spark, root).where(F.col("Dealer_ID").isNotNull())
    order = [c for c in BRONZE_COLUMNS if c not in ("Dealer_ID", "batch_id")]
    leading = ["updated_at", "Revenue", "Units_Sold"]
    order = leading + [c for c in order if c not in leading]
    per_batch = (bronze.groupBy("Dealer_ID", "batch_id")
                 .agg(F.max(F.struct(*[F.col(c) for c in order])).alias("__l"))
                 .select("Dealer_ID", "batch_id", F.col("__l.DealerName").alias("new_name")))
    w = Window.partitionBy("Dealer_ID").orderBy("batch_id")
    with_prev = per_batch.withColumn("__prev_batch", F.lag("batch_id").over(w)) \
        .withColumn("old_name", F.lag("new_name").over(w))
    return (with_prev.where(F.col("__prev_batch").isNotNull()
                            & ~F.col("old_name").eqNullSafe(F.col("new_name")))
            .select("Dealer_ID", "batch_id", "old_name", "new_name"))


DEALER_NAME_CHANGES_SQL = """
WITH b AS (
  SELECT Dealer_ID, batch_id, DealerName AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY Dealer_ID, batch_id ORDER BY
      updated_at DESC NULLS LAST, Revenue DESC NULLS LAST, Units_Sold DESC NULLS LAST,
      Branch_ID DESC NULLS LAST, Model_ID DESC NULLS LAST, Date_ID DESC NULLS LAST,
      Day DESC NULLS LAST, Month DESC NULLS LAST, Year DESC NULLS LAST,
      BranchName DESC NULLS LAST, DealerName DESC NULLS LAST, Product_Name DESC NULLS LAST,
      source_file DESC NULLS LAST) AS rn
    FROM carsales_bronze WHERE Dealer_ID IS NOT NULL) t WHERE rn = 1),
l AS (SELECT *, lag(name) OVER (PARTITION BY Dealer_ID ORDER BY batch_id) AS old_name,
             lag(batch_id) OVER (PARTITION BY Dealer_ID ORDER BY batch_id) AS pb FROM b)
SELECT Dealer_ID, batch_id, old_name, name AS new_name FROM l
WHERE pb IS NOT NULL AND old_name IS DISTINCT FROM name
"""


# -- rows ----------------------------------------------------------------------------

def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows landed more than once, whole-row identical, with their number of copies."""
    return whole_row_copies(read_bronze(spark, root), BRONZE_COLUMNS)


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {BRONZE_COLUMNS_SQL}, count(*) AS copies FROM carsales_bronze
GROUP BY ALL HAVING count(*) > 1
"""


def null_key_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows missing any business id, naming the missing ones."""
    bronze = read_bronze(spark, root)
    return bronze.where(any_null(GRAIN)).withColumn("null_ids", null_names(GRAIN))


NULL_KEY_QUARANTINE_SQL = f"""
SELECT {BRONZE_COLUMNS_SQL},
       concat_ws(',', CASE WHEN Branch_ID IS NULL THEN 'Branch_ID' END,
                 CASE WHEN Dealer_ID IS NULL THEN 'Dealer_ID' END,
                 CASE WHEN Model_ID IS NULL THEN 'Model_ID' END,
                 CASE WHEN Date_ID IS NULL THEN 'Date_ID' END) AS null_ids
FROM carsales_bronze
WHERE Branch_ID IS NULL OR Dealer_ID IS NULL OR Model_ID IS NULL OR Date_ID IS NULL
"""


# Rule names of the pre-load check, in report order.
BATCH_RULES = ["null_branch_id", "null_dealer_id", "null_model_id", "null_date_id",
               "null_revenue", "null_units", "zero_units", "negative_revenue",
               "repeated_row", "repeated_grain"]


def validate_batches(bronze: DataFrame) -> DataFrame:
    """Per batch and rule, the number of rows breaking the rule (zeros included)."""
    def flag(cond):
        return F.count(F.when(cond, 1))
    simple = bronze.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("__rows"),
        flag(F.col("Branch_ID").isNull()).alias("null_branch_id"),
        flag(F.col("Dealer_ID").isNull()).alias("null_dealer_id"),
        flag(F.col("Model_ID").isNull()).alias("null_model_id"),
        flag(F.col("Date_ID").isNull()).alias("null_date_id"),
        flag(F.col("Revenue").isNull()).alias("null_revenue"),
        flag(F.col("Units_Sold").isNull()).alias("null_units"),
        flag(F.col("Units_Sold") == 0).alias("zero_units"),
        flag(F.col("Revenue") < 0).alias("negative_revenue"))
    distinct_rows = (bronze.select(*BRONZE_COLUMNS).distinct()
                     .groupBy("batch_id").agg(F.count(F.lit(1)).alias("__rows_distinct")))
    distinct_grains = (bronze.select("batch_id", *GRAIN).distinct()
                       .groupBy("batch_id").agg(F.count(F.lit(1)).alias("__grains")))
    wide = (simple.join(distinct_rows, "batch_id").join(distinct_grains, "batch_id")
            .withColumn("repeated_row", F.col("__rows") - F.col("__rows_distinct"))
            .withColumn("repeated_grain", F.col("__rows") - F.col("__grains")))
    stacked = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows"))
                                  for r in BATCH_RULES]))
    return wide.select("batch_id", stacked.alias("__r")).select("batch_id", "__r.rule", "__r.rows")


def validate_bronze_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, how many bronze rows break each basic data rule, stored beside the batch.

    The counts go to the warehouse's checks folder, partitioned by batch like
    silver, and are returned as stored.
    """
    wh = Warehouse(spark, scratch_path(spark, "checks"))
    return wh.write_batch_checks(validate_batches(read_bronze(spark, root)))


VALIDATE_BRONZE_BATCH_SQL = """
WITH b AS (
  SELECT batch_id, count(*) AS n,
    count(*) FILTER (WHERE Branch_ID IS NULL) AS null_branch_id,
    count(*) FILTER (WHERE Dealer_ID IS NULL) AS null_dealer_id,
    count(*) FILTER (WHERE Model_ID IS NULL) AS null_model_id,
    count(*) FILTER (WHERE Date_ID IS NULL) AS null_date_id,
    count(*) FILTER (WHERE Revenue IS NULL) AS null_revenue,
    count(*) FILTER (WHERE Units_Sold IS NULL) AS null_units,
    count(*) FILTER (WHERE Units_Sold = 0) AS zero_units,
    count(*) FILTER (WHERE Revenue < 0) AS negative_revenue
  FROM carsales_bronze GROUP BY batch_id),
d AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM carsales_bronze) x GROUP BY batch_id),
g AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT batch_id, Branch_ID, Dealer_ID, Model_ID,
      Date_ID FROM carsales_bronze) x GROUP BY batch_id),
w AS (SELECT b.*, b.n - d.n AS repeated_row, b.n - g.n AS repeated_grain
      FROM b JOIN d ON b.batch_id = d.batch_id JOIN g ON b.batch_id = g.batch_id)
SELECT batch_id, rule, rows FROM w UNPIVOT (rows FOR rule IN (
  null_branch_id, null_dealer_id, null_model_id, null_date_id, null_revenue, null_units,
  zero_units, negative_revenue, repeated_row, repeated_grain))
"""


def date_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Date codes that come with more than one calendar date."""
    bronze = read_bronze(spark, root).where(F.col("Date_ID").isNotNull())
    date_text = F.when(F.col("Year").isNotNull() & F.col("Month").isNotNull()
                       & F.col("Day").isNotNull(),
                       F.format_string("%04d-%02d-%02d", "Year", "Month", "Day"))
    per_date = (bronze.groupBy("Date_ID", date_text.alias("date"))
                .agg(F.count(F.lit(1)).alias("__n")))
    return (per_date.groupBy("Date_ID")
            .agg(F.count("date").alias("n_dates"),
                 F.sort_array(F.collect_list("date")).alias("dates"),
                 F.sum("__n").alias("rows"))
            .where(F.col("n_dates") > 1))


DATE_ID_CONFLICTS_SQL = """
WITH d AS (
  SELECT Date_ID, CASE WHEN Year IS NOT NULL AND Month IS NOT NULL AND Day IS NOT NULL
         THEN printf('%04d-%02d-%02d', Year, Month, Day) END AS date, count(*) AS n
  FROM carsales_bronze WHERE Date_ID IS NOT NULL GROUP BY ALL)
SELECT Date_ID, count(date) AS n_dates, list_sort(list(date) FILTER (WHERE date IS NOT NULL)) AS dates,
       CAST(sum(n) AS BIGINT) AS rows
FROM d GROUP BY Date_ID HAVING count(date) > 1
"""


def model_id_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Model ids whose category split is unusual, with their category and rows."""
    per_id = (read_bronze(spark, root).where(F.col("Model_ID").isNotNull())
              .groupBy("Model_ID").agg(F.count(F.lit(1)).alias("rows")))
    hyphens = F.length("Model_ID") - F.length(F.regexp_replace("Model_ID", "-", ""))
    shape = (F.when(hyphens == 0, F.lit("no_hyphen"))
             .when(F.col("Model_ID").startswith("-"), F.lit("leading_hyphen"))
             .when(hyphens > 1, F.lit("extra_segment")))
    return (per_id.select("Model_ID", shape.alias("shape"),
                          F.substring_index("Model_ID", "-", 1).alias("model_category"), "rows")
            .where(F.col("shape").isNotNull()))


MODEL_ID_SHAPES_SQL = """
SELECT Model_ID, CASE WHEN strpos(Model_ID, '-') = 0 THEN 'no_hyphen'
                      WHEN starts_with(Model_ID, '-') THEN 'leading_hyphen'
                      ELSE 'extra_segment' END AS shape,
       split_part(Model_ID, '-', 1) AS model_category, count(*) AS rows
FROM carsales_bronze WHERE Model_ID IS NOT NULL
GROUP BY Model_ID
HAVING strpos(Model_ID, '-') = 0 OR starts_with(Model_ID, '-')
    OR length(Model_ID) - length(replace(Model_ID, '-', '')) > 1
"""


# -- the star join -------------------------------------------------------------------

def star_keys(bronze: DataFrame, specs=DIMENSIONS) -> DataFrame:
    """Every bronze row with the surrogate keys of the dimensions loaded from all batches."""
    sales = enrich_sales(bronze)
    dims = [(spec, build_dimension(sales, spec)) for spec in specs]
    return attach_keys(sales, dims)


def fact_branch_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Branch keys carried by more than one row of the star join, with their row counts."""
    keyed = star_keys(read_bronze(spark, root), [DIM_BRANCH])
    return keyed.groupBy("dim_branch_key").count().where(F.col("count") > 1)


FACT_BRANCH_KEY_PROFILE_SQL = f"""
SELECT k.dim_branch_key, count(*) AS count
FROM carsales_bronze b LEFT JOIN ({member_keys_sql("Branch_ID", "dim_branch_key")}) k
  ON b.Branch_ID = k.Branch_ID
GROUP BY k.dim_branch_key HAVING count(*) > 1
"""


def fact_duplicate_grain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every star-joined row whose four surrogate keys repeat, with its group's size.

    A key stands for one business id, so groups are counted by the ids and only
    their rows get keys.  The sizes come from an aggregate joined back to the
    rows (NULL-safe): a hot group is counted with partial aggregation and its
    rows are matched by the join, not gathered into one task.
    """
    bronze = read_bronze(spark, root)
    repeated = bronze.groupBy(*GRAIN).count().where(F.col("count") > 1).alias("__n")
    rows = bronze.alias("__b").join(repeated, key_condition("__b", "__n", GRAIN, null_safe=True)).select("__b.*", "__n.count")
    sales = enrich_sales(bronze)
    dims = [(spec, build_dimension(sales, spec)) for spec in DIMENSIONS]
    return attach_keys(rows, dims).select(*FACT_KEYS, "Revenue", "Units_Sold", rev_per_unit().alias("RevPerUnit"), "count")


FACT_DUPLICATE_GRAIN_AUDIT_SQL = f"""
WITH k AS (
  SELECT b2.dim_branch_key, d.dim_dealer_key, m.dim_model_key, t.dim_date_key,
         b.Revenue, b.Units_Sold, CAST(b.Revenue AS DOUBLE) / NULLIF(b.Units_Sold, 0) AS RevPerUnit
  FROM carsales_bronze b
  LEFT JOIN ({member_keys_sql("Branch_ID", "dim_branch_key")}) b2 ON b.Branch_ID = b2.Branch_ID
  LEFT JOIN ({member_keys_sql("Dealer_ID", "dim_dealer_key")}) d ON b.Dealer_ID = d.Dealer_ID
  LEFT JOIN ({member_keys_sql("Model_ID", "dim_model_key")}) m ON b.Model_ID = m.Model_ID
  LEFT JOIN ({member_keys_sql("Date_ID", "dim_date_key")}) t ON b.Date_ID = t.Date_ID)
SELECT * FROM (
  SELECT *, count(*) OVER (PARTITION BY dim_branch_key, dim_dealer_key, dim_model_key,
                                        dim_date_key) AS count FROM k) x
WHERE count > 1
"""


def orphan_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows (one per grain) whose surrogate keys are NULL, by which keys are missing."""
    grains = read_bronze(spark, root).select(*GRAIN).distinct()
    names = {"Branch_ID": "dim_branch_key", "Dealer_ID": "dim_dealer_key",
             "Model_ID": "dim_model_key", "Date_ID": "dim_date_key"}
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(names[c])) for c in GRAIN])
    return (grains.where(any_null(GRAIN)).groupBy(missing.alias("null_keys"))
            .agg(F.count(F.lit(1)).alias("fact_rows")))


ORPHAN_FACT_ROWS_SQL = """
SELECT concat_ws(',', CASE WHEN Branch_ID IS NULL THEN 'dim_branch_key' END,
                 CASE WHEN Dealer_ID IS NULL THEN 'dim_dealer_key' END,
                 CASE WHEN Model_ID IS NULL THEN 'dim_model_key' END,
                 CASE WHEN Date_ID IS NULL THEN 'dim_date_key' END) AS null_keys,
       count(*) AS fact_rows
FROM (SELECT DISTINCT Branch_ID, Dealer_ID, Model_ID, Date_ID FROM carsales_bronze) g
WHERE Branch_ID IS NULL OR Dealer_ID IS NULL OR Model_ID IS NULL OR Date_ID IS NULL
GROUP BY 1
"""


def legacy_dim_branch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Branch ids of the legacy dimension that are NULL or keyed more than once."""
    legacy = read_table(spark, root, "legacy_dim_branch")
    return (legacy.groupBy("Branch_ID")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sort_array(F.collect_list("dim_branch_key")).alias("keys"),
                 F.countDistinct("BranchName").alias("n_names"))
            .where(F.col("Branch_ID").isNull() | (F.col("n_rows") > 1)))


LEGACY_DIM_BRANCH_AUDIT_SQL = """
SELECT Branch_ID, count(*) AS n_rows, list_sort(list(dim_branch_key)) AS keys,
       count(DISTINCT BranchName) AS n_names
FROM legacy_dim_branch GROUP BY Branch_ID HAVING Branch_ID IS NULL OR count(*) > 1
"""



def dealer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Dealer ids grouped by shared normalised names, as candidates for one real dealer.

    Names are normalised once per distinct (id, name) pair; clusters are the
    connected components of ids linked through a shared name, labelled by
    their least id.
    """
    bronze = read_bronze(spark, root).where(F.col("Dealer_ID").isNotNull())
    pairs = bronze.select("Dealer_ID", "DealerName").distinct()
    edges = (pairs.select("Dealer_ID", normalise_name("DealerName").alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    ids = pairs.select("Dealer_ID").distinct()
    labels = min_label_components(ids, edges, "Dealer_ID", "name", "cluster_id")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, on="cluster_id").select("Dealer_ID", "cluster_id", "cluster_size")
