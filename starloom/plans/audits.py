"""Data-quality audits of the sales extract against the warehouse's rules.

Each audit answers one question about the raw rows: repeats, restatements,
conflicting names, unknown references, ambiguous keys. All reduce the rows
with partial aggregation before any shuffle of the full table, and stack
several dimensions into one scan with ``stack`` instead of one scan each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import (
    hyphen_count,
    month_label,
    normalize_name,
    parse_whole_number,
    sale_date,
    utc_date,
    utc_month_start,
)
from starloom.operators.lookup import enrich_join
from starloom.operators.versions import latest_versions, version_summary
from starloom.plans import sql
from starloom.sources.files import read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_records")


def restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with two or more versions: first and latest revenue and units."""
    sales = _sales(spark, data_dir).select("Sale_ID", "updated_at", "Revenue", "Units_Sold")
    summary = version_summary(sales, carry=["Revenue", "Units_Sold"]).where(F.col("n_versions") >= 2)
    first_rev = parse_whole_number("first_Revenue")
    last_rev = parse_whole_number("last_Revenue")
    return summary.select(
        "Sale_ID", "n_versions", "first_updated_at", "last_updated_at",
        first_rev.alias("first_revenue"), last_rev.alias("last_revenue"),
        (last_rev - first_rev).alias("revenue_change"),
        F.col("first_Units_Sold").alias("first_units"), F.col("last_Units_Sold").alias("last_units"))


RESTATED_SALES_SQL = f"""
WITH v AS (SELECT DISTINCT Sale_ID, updated_at, {sql.REVENUE_BIGINT} AS rev, Units_Sold FROM sale_records),
s AS (SELECT Sale_ID, count(*) AS n_versions, min(updated_at) AS first_updated_at,
             max(updated_at) AS last_updated_at,
             arg_min({{'r': rev, 'u': Units_Sold}}, updated_at) AS f,
             arg_max({{'r': rev, 'u': Units_Sold}}, updated_at) AS l
      FROM v GROUP BY Sale_ID HAVING count(*) >= 2)
SELECT Sale_ID, n_versions, first_updated_at, last_updated_at, f.r AS first_revenue, l.r AS last_revenue,
       l.r - f.r AS revenue_change, f.u AS first_units, l.u AS last_units FROM s
"""


def sale_id_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale IDs in more than one row: versions versus exact repeats."""
    summary = version_summary(_sales(spark, data_dir).select("Sale_ID", "updated_at"))
    return (summary.where(F.col("n_rows") > 1)
            .select("Sale_ID", "n_rows", "n_versions",
                    (F.col("n_rows") - F.col("n_versions")).alias("n_exact_repeats")))


SALE_ID_REPEATS_SQL = """
SELECT Sale_ID, count(*) AS n_rows, count(DISTINCT updated_at) AS n_versions,
       count(*) - count(DISTINCT updated_at) AS n_exact_repeats
FROM sale_records GROUP BY Sale_ID HAVING count(*) > 1
"""


_FOUR_KEYS = ("stack(4, 'branch', Branch_ID, 'dealer', Dealer_ID, 'model', Model_ID, 'date', Date_ID)"
              " AS (dimension, natural_key)")


def new_members_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """New dimension members per monthly load batch (UTC month of the
    member's first ``updated_at``)."""
    keys = _sales(spark, data_dir).select("updated_at", F.expr(_FOUR_KEYS)).where(F.col("natural_key").isNotNull())
    first = keys.groupBy("dimension", "natural_key").agg(F.min("updated_at").alias("first_seen"))
    return (first.groupBy(month_label(utc_month_start("first_seen")).alias("batch_month"), "dimension")
            .agg(F.count(F.lit(1)).alias("new_members")))


NEW_MEMBERS_PER_BATCH_SQL = """
WITH k AS (
  SELECT 'branch' AS dimension, Branch_ID AS natural_key, updated_at FROM sale_records
  UNION ALL SELECT 'dealer', Dealer_ID, updated_at FROM sale_records
  UNION ALL SELECT 'model', Model_ID, updated_at FROM sale_records
  UNION ALL SELECT 'date', Date_ID, updated_at FROM sale_records),
f AS (SELECT dimension, natural_key, min(updated_at) AS first_seen FROM k
      WHERE natural_key IS NOT NULL GROUP BY ALL)
SELECT strftime(first_seen AT TIME ZONE 'UTC', '%Y-%m') AS batch_month, dimension, count(*) AS new_members
FROM f GROUP BY ALL
"""


def scd1_changes_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing branch and dealer members whose stored name a monthly Type 1
    upsert overwrites, with zero rows for months without changes.

    A member's stored name before a batch is the incoming name of its
    previous batch, so a change is a difference from the previous incoming
    name. The window runs per member over its months only.
    """
    sales = _sales(spark, data_dir).withColumn("batch_month", month_label(utc_month_start("updated_at")))
    names = sales.select("batch_month", "updated_at", F.expr(
        "stack(2, 'branch', Branch_ID, BranchName, 'dealer', Dealer_ID, DealerName) AS (dimension, id, name)"))
    incoming = (names.where(F.col("id").isNotNull())
                .groupBy("dimension", "id", "batch_month", "name").agg(F.max("updated_at").alias("updated_at"))  # few names
                .groupBy("dimension", "id", "batch_month")
                .agg(F.max(F.struct("updated_at", "name")).alias("_latest"))
                .select("dimension", "id", "batch_month", F.col("_latest.name").alias("name")))
    w = Window.partitionBy("dimension", "id").orderBy("batch_month")
    changes = (incoming.withColumn("_prev_month", F.lag("batch_month").over(w))
               .withColumn("_prev_name", F.lag("name").over(w))
               .where(F.col("_prev_month").isNotNull() & ~F.col("name").eqNullSafe(F.col("_prev_name")))
               .groupBy("batch_month", "dimension").agg(F.count(F.lit(1)).alias("changed_members")))
    months = sales.select("batch_month").distinct()
    grid = months.select("batch_month", F.explode(F.array(F.lit("branch"), F.lit("dealer"))).alias("dimension"))
    return (grid.join(changes, ["batch_month", "dimension"], "left")
            .select("batch_month", "dimension", F.coalesce("changed_members", F.lit(0)).alias("changed_members")))


SCD1_CHANGES_PER_BATCH_SQL = """
WITH s AS (SELECT *, strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m') AS batch_month FROM sale_records),
n AS (SELECT 'branch' AS dimension, Branch_ID AS id, BranchName AS name, updated_at, batch_month FROM s
      UNION ALL SELECT 'dealer', Dealer_ID, DealerName, updated_at, batch_month FROM s),
inc AS (SELECT dimension, id, batch_month, name FROM n WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY dimension, id, batch_month
                                   ORDER BY updated_at DESC, name DESC NULLS LAST) = 1),
l AS (SELECT *, lag(batch_month) OVER w AS prev_month, lag(name) OVER w AS prev_name FROM inc
      WINDOW w AS (PARTITION BY dimension, id ORDER BY batch_month)),
c AS (SELECT batch_month, dimension, count(*) AS changed FROM l
      WHERE prev_month IS NOT NULL AND name IS DISTINCT FROM prev_name GROUP BY ALL),
g AS (SELECT DISTINCT batch_month, d.dimension FROM s, (VALUES ('branch'), ('dealer')) d(dimension))
SELECT g.batch_month, g.dimension, coalesce(c.changed, 0) AS changed_members
FROM g LEFT JOIN c USING (batch_month, dimension)
"""


def member_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch and dealer IDs that arrive with more than one distinct name.

    Rows are reduced to distinct (ID, name) pairs before grouping, so each
    list holds only distinct names.
    """
    names = _sales(spark, data_dir).select(F.expr(
        "stack(2, 'branch', Branch_ID, BranchName, 'dealer', Dealer_ID, DealerName) AS (dimension, natural_key, name)"))
    pairs = names.where(F.col("natural_key").isNotNull() & F.col("name").isNotNull()).distinct()
    grouped = pairs.groupBy("dimension", "natural_key").agg(
        F.count(F.lit(1)).alias("n_names"), F.sort_array(F.collect_list("name")).alias("names"))
    return grouped.where(F.col("n_names") > 1)


MEMBER_NAME_CONFLICTS_SQL = """
WITH n AS (SELECT DISTINCT 'branch' AS dimension, Branch_ID AS natural_key, BranchName AS name FROM sale_records
           UNION SELECT DISTINCT 'dealer', Dealer_ID, DealerName FROM sale_records)
SELECT dimension, natural_key, count(*) AS n_names, list_sort(list(name)) AS names
FROM n WHERE natural_key IS NOT NULL AND name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def orphan_sale_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch, dealer and model references with no master row.

    References are aggregated per key first; only the distinct keys are
    anti-joined with the stacked master keys.
    """
    refs = _sales(spark, data_dir).select("updated_at", F.expr(
        "stack(3, 'branch', Branch_ID, 'dealer', Dealer_ID, 'model', Model_ID) AS (reference, key_value)"))
    per_key = (refs.where(F.col("key_value").isNotNull()).groupBy("reference", "key_value")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.min("updated_at").alias("first_updated_at")))
    masters = (read_table(spark, data_dir, "branch_master").select(F.lit("branch").alias("reference"),
                                                                    F.col("Branch_ID").alias("key_value"))
               .unionByName(read_table(spark, data_dir, "dealer_master").select(
                   F.lit("dealer").alias("reference"), F.col("Dealer_ID").alias("key_value")))
               .unionByName(read_table(spark, data_dir, "car_models").select(
                   F.lit("model").alias("reference"), F.col("Model_ID").alias("key_value"))))
    return per_key.join(masters, ["reference", "key_value"], "left_anti")


ORPHAN_SALE_REFERENCES_SQL = """
WITH r AS (SELECT 'branch' AS reference, Branch_ID AS key_value, updated_at FROM sale_records
           UNION ALL SELECT 'dealer', Dealer_ID, updated_at FROM sale_records
           UNION ALL SELECT 'model', Model_ID, updated_at FROM sale_records),
m AS (SELECT 'branch' AS reference, Branch_ID AS key_value FROM branch_master
      UNION ALL SELECT 'dealer', Dealer_ID FROM dealer_master
      UNION ALL SELECT 'model', Model_ID FROM car_models)
SELECT reference, key_value, count(*) AS n_rows, min(updated_at) AS first_updated_at
FROM r WHERE key_value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM m WHERE m.reference = r.reference AND m.key_value = r.key_value)
GROUP BY ALL
"""


def date_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date IDs whose rows carry more than one valid calendar date."""
    dated = (_sales(spark, data_dir).select("Date_ID", sale_date("Year", "Month", "Day").alias("d"))
             .where(F.col("Date_ID").isNotNull() & F.col("d").isNotNull()))
    per_date = dated.groupBy("Date_ID", "d").agg(F.count(F.lit(1)).alias("n"))
    return (per_date.groupBy("Date_ID").agg(
        F.count(F.lit(1)).alias("n_dates"), F.min("d").alias("first_date"),
        F.max("d").alias("last_date"), F.sum("n").alias("n_rows"))
        .where(F.col("n_dates") > 1))


DATE_ID_COLLISIONS_SQL = f"""
WITH d AS (SELECT Date_ID, {sql.SALE_DATE} AS d FROM sale_records)
SELECT Date_ID, count(DISTINCT d) AS n_dates, min(d) AS first_date, max(d) AS last_date, count(*) AS n_rows
FROM d WHERE Date_ID IS NOT NULL AND d IS NOT NULL GROUP BY Date_ID HAVING count(DISTINCT d) > 1
"""


def model_id_format_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model IDs that do not split into category and name, or are missing
    from the catalog."""
    per_id = (_sales(spark, data_dir).where(F.col("Model_ID").isNotNull())
              .groupBy("Model_ID").agg(F.count(F.lit(1)).alias("n_rows")))
    catalog = read_table(spark, data_dir, "car_models").select(F.col("Model_ID").alias("_m"),
                                                               F.lit(True).alias("_known"))
    joined = per_id.join(catalog, per_id["Model_ID"] == catalog["_m"], "left")
    out = joined.select("Model_ID", hyphen_count("Model_ID").alias("hyphens"),
                        F.coalesce("_known", F.lit(False)).alias("in_catalog"), "n_rows")
    return out.where((F.col("hyphens") != 1) | ~F.col("in_catalog"))


MODEL_ID_FORMAT_ISSUES_SQL = """
WITH p AS (SELECT Model_ID, count(*) AS n_rows FROM sale_records WHERE Model_ID IS NOT NULL GROUP BY Model_ID),
j AS (SELECT p.Model_ID, CAST(length(p.Model_ID) - length(replace(p.Model_ID, '-', '')) AS INTEGER) AS hyphens,
             c.Model_ID IS NOT NULL AS in_catalog, n_rows
      FROM p LEFT JOIN car_models c ON c.Model_ID = p.Model_ID)
SELECT * FROM j WHERE hyphens <> 1 OR NOT in_catalog
"""


def fact_grain_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct current sales that share all four natural keys."""
    current = latest_versions(_sales(spark, data_dir).select("Sale_ID", "updated_at", "Branch_ID", "Dealer_ID",
                                                               "Model_ID", "Date_ID", "Units_Sold"))
    return (current.groupBy("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID")
            .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("Units_Sold").alias("total_units"))
            .where(F.col("n_sales") >= 2))


FACT_GRAIN_COLLISIONS_SQL = f"""
WITH {sql.CURRENT_SALES}
SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, count(*) AS n_sales, CAST(sum(Units_Sold) AS BIGINT) AS total_units
FROM current_sales GROUP BY ALL HAVING count(*) >= 2
"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue per sale year, raw extract against current versions."""
    sales = _sales(spark, data_dir).select("Sale_ID", "updated_at", "Year", "Revenue")
    raw = sales.groupBy("Year").agg(F.count(F.lit(1)).alias("raw_rows"),
                                    F.sum(parse_whole_number("Revenue")).alias("raw_revenue"))
    current = (latest_versions(sales).groupBy(F.col("Year").alias("_year"))
               .agg(F.count(F.lit(1)).alias("current_rows"),
                    F.sum(parse_whole_number("Revenue")).alias("current_revenue")))
    joined = raw.join(current, raw["Year"].eqNullSafe(current["_year"]), "left")
    return joined.select(
        "Year", "raw_rows", "raw_revenue",
        F.coalesce("current_rows", F.lit(0)).alias("current_rows"), "current_revenue",
        (F.coalesce("raw_revenue", F.lit(0)) - F.coalesce("current_revenue", F.lit(0))).alias("excess_revenue"))


REVENUE_RECONCILIATION_SQL = f"""
WITH {sql.CURRENT_SALES},
r AS (SELECT Year, count(*) AS raw_rows, CAST(sum({sql.REVENUE_BIGINT}) AS BIGINT) AS raw_revenue
      FROM sale_records GROUP BY Year),
c AS (SELECT Year, count(*) AS current_rows, CAST(sum({sql.REVENUE_BIGINT}) AS BIGINT) AS current_revenue
      FROM current_sales GROUP BY Year)
SELECT r.Year, raw_rows, raw_revenue, coalesce(current_rows, 0) AS current_rows, current_revenue,
       coalesce(raw_revenue, 0) - coalesce(current_revenue, 0) AS excess_revenue
FROM r LEFT JOIN c ON r.Year IS NOT DISTINCT FROM c.Year
"""


def master_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches and dealers whose latest name in sales differs from the
    master name after normalization."""
    names = _sales(spark, data_dir).select("updated_at", F.expr(
        "stack(2, 'branch', Branch_ID, BranchName, 'dealer', Dealer_ID, DealerName) AS (entity, natural_key, name)"))
    latest = (names.where(F.col("natural_key").isNotNull() & F.col("name").isNotNull())
              .groupBy("entity", "natural_key", "name").agg(F.max("updated_at").alias("updated_at"))  # few names
              .groupBy("entity", "natural_key")
              .agg(F.max(F.struct("updated_at", "name")).alias("_l"))
              .select("entity", "natural_key", normalize_name("_l.name").alias("sales_name")))
    masters = (read_table(spark, data_dir, "branch_master").select(
        F.lit("branch").alias("entity"), F.col("Branch_ID").alias("natural_key"),
        normalize_name("BranchName").alias("master_name"))
        .unionByName(read_table(spark, data_dir, "dealer_master").select(
            F.lit("dealer").alias("entity"), F.col("Dealer_ID").alias("natural_key"),
            normalize_name("DealerName").alias("master_name"))))
    joined = latest.join(masters, ["entity", "natural_key"], "inner")
    return (joined.where(~F.col("sales_name").eqNullSafe(F.col("master_name")))
            .select("entity", "natural_key", "sales_name", "master_name"))


MASTER_NAME_MISMATCHES_SQL = f"""
WITH n AS (SELECT 'branch' AS entity, Branch_ID AS natural_key, BranchName AS name, updated_at FROM sale_records
           UNION ALL SELECT 'dealer', Dealer_ID, DealerName, updated_at FROM sale_records),
l AS (SELECT entity, natural_key, {sql.normalized('name')} AS sales_name FROM n
      WHERE natural_key IS NOT NULL AND name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY entity, natural_key ORDER BY updated_at DESC, name DESC) = 1),
m AS (SELECT 'branch' AS entity, Branch_ID AS natural_key, {sql.normalized('BranchName')} AS master_name
      FROM branch_master
      UNION ALL SELECT 'dealer', Dealer_ID, {sql.normalized('DealerName')} FROM dealer_master)
SELECT l.entity, l.natural_key, sales_name, master_name FROM l JOIN m USING (entity, natural_key)
WHERE sales_name IS DISTINCT FROM master_name
"""


def enrich_sales_with_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with branch, dealer and model reference details attached."""
    sales = _sales(spark, data_dir).select("Sale_ID", "updated_at", "Branch_ID", "Dealer_ID", "Model_ID")
    return enrich_join(sales, [
        (read_table(spark, data_dir, "branch_master"), "Branch_ID", "Branch_ID", ["City", "Region"]),
        (read_table(spark, data_dir, "dealer_master"), "Dealer_ID", "Dealer_ID", ["Dealer_Group", "Country"]),
        (read_table(spark, data_dir, "car_models"), "Model_ID", "Model_ID", ["Segment", "Fuel_Type"]),
    ])


ENRICH_SALES_WITH_MASTERS_SQL = """
SELECT s.Sale_ID, s.updated_at, s.Branch_ID, s.Dealer_ID, s.Model_ID, b.City, b.Region,
       d.Dealer_Group, d.Country, m.Segment, m.Fuel_Type
FROM sale_records s
LEFT JOIN branch_master b ON b.Branch_ID = s.Branch_ID
LEFT JOIN dealer_master d ON d.Dealer_ID = s.Dealer_ID
LEFT JOIN car_models m ON m.Model_ID = s.Model_ID
"""


def member_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name a branch or dealer ID has carried, with the first and last
    update that carried it and its row count: the history a Type 1 dimension
    overwrites, kept as an audit trail."""
    names = _sales(spark, data_dir).select("updated_at", F.expr(
        "stack(2, 'branch', Branch_ID, BranchName, 'dealer', Dealer_ID, DealerName) AS (dimension, natural_key, name)"))
    return (names.where(F.col("natural_key").isNotNull() & F.col("name").isNotNull())
            .groupBy("dimension", "natural_key", "name")
            .agg(F.min("updated_at").alias("first_updated_at"), F.max("updated_at").alias("last_updated_at"),
                 F.count(F.lit(1)).alias("n_rows")))


MEMBER_NAME_HISTORY_SQL = """
WITH n AS (SELECT 'branch' AS dimension, Branch_ID AS natural_key, BranchName AS name, updated_at FROM sale_records
           UNION ALL SELECT 'dealer', Dealer_ID, DealerName, updated_at FROM sale_records)
SELECT dimension, natural_key, name, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       count(*) AS n_rows
FROM n WHERE natural_key IS NOT NULL AND name IS NOT NULL GROUP BY ALL
"""


def restatement_rate_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer of each sale's latest version: how many sales the source
    restated (two or more versions), their share, and the mean change of
    revenue from the first to the latest version of a restated sale."""
    sales = _sales(spark, data_dir).select("Sale_ID", "updated_at", "Revenue", "Dealer_ID")
    summary = version_summary(sales, carry=["Revenue", "Dealer_ID"])
    change = parse_whole_number("last_Revenue") - parse_whole_number("first_Revenue")
    restated = F.col("n_versions") >= 2
    per_dealer = summary.groupBy(F.col("last_Dealer_ID").alias("Dealer_ID")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum(F.when(restated, 1).otherwise(0)).cast("long").alias("n_restated"),
        F.avg(F.when(restated, change)).alias("mean_revenue_change"))
    return per_dealer.withColumn("restated_share", F.col("n_restated") / F.col("n_sales")).select(
        "Dealer_ID", "n_sales", "n_restated", "restated_share", "mean_revenue_change")


RESTATEMENT_RATE_BY_DEALER_SQL = f"""
WITH v AS (SELECT DISTINCT Sale_ID, updated_at, {sql.REVENUE_BIGINT} AS rev, Dealer_ID FROM sale_records),
s AS (SELECT Sale_ID, count(*) AS n_versions, arg_min({{'r': rev}}, updated_at).r AS first_rev,
             arg_max({{'r': rev, 'd': Dealer_ID}}, updated_at) AS l FROM v GROUP BY Sale_ID)
SELECT l.d AS Dealer_ID, count(*) AS n_sales, CAST(count_if(n_versions >= 2) AS BIGINT) AS n_restated,
       count_if(n_versions >= 2) / count(*) AS restated_share,
       avg(CASE WHEN n_versions >= 2 THEN l.r - first_rev END) AS mean_revenue_change
FROM s GROUP BY l.d
"""


def dimension_growth_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """New branches per sales region and UTC quarter of their first sale
    update: how fast the branch dimension grows where. Regions come from the
    branch master; a branch without one counts under a NULL region."""
    first = (_sales(spark, data_dir).where(F.col("Branch_ID").isNotNull())
             .groupBy("Branch_ID").agg(F.min("updated_at").alias("first_seen")))
    regions = read_table(spark, data_dir, "branch_master").select(F.col("Branch_ID").alias("_b"), "Region")
    joined = first.join(regions, first["Branch_ID"] == regions["_b"], "left")
    day = utc_date("first_seen")
    quarter = F.format_string("%04d-Q%d", F.year(day), F.quarter(day))
    return joined.groupBy("Region", quarter.alias("first_quarter")).agg(F.count(F.lit(1)).alias("new_branches"))


DIMENSION_GROWTH_BY_REGION_SQL = """
WITH f AS (SELECT Branch_ID, min(updated_at) AS first_seen FROM sale_records
           WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID)
SELECT b.Region, strftime(f.first_seen AT TIME ZONE 'UTC', '%Y') || '-Q'
         || CAST(quarter(f.first_seen AT TIME ZONE 'UTC') AS VARCHAR) AS first_quarter,
       count(*) AS new_branches
FROM f LEFT JOIN branch_master b ON b.Branch_ID = f.Branch_ID GROUP BY ALL
"""
