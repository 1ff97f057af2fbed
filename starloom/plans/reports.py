"""Sales KPIs over current sales: each sale's newest version.

Every report is one aggregation after ``latest_versions``. Revenue is summed
as parsed whole numbers, and revenue per unit is a ratio of sums. Lookups
into the master tables are left joins on exact keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import parse_whole_number, safe_ratio
from starloom.operators.cleanse import standardize_categories
from starloom.operators.lookup import lookup_join
from starloom.operators.versions import latest_versions
from starloom.plans import sql
from starloom.sources.files import read_table


def current_sales(sales: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each sale's newest version with ``_revenue``, the revenue parsed to bigint.

    Projecting the needed columns before the version shuffle keeps the
    shuffled rows narrow.
    """
    needed = ["Sale_ID", "updated_at", "Revenue"] + [c for c in (columns or []) if c not in
                                                      ("Sale_ID", "updated_at", "Revenue")]
    current = latest_versions(sales.select(*needed)) if columns is not None else latest_versions(sales)
    return with_revenue(current)


def with_revenue(current: DataFrame) -> DataFrame:
    """A current-sales table (such as the one the landing stream maintains)
    made ready for ``kpis``: the revenue text parsed into ``_revenue``."""
    return current.withColumn("_revenue", parse_whole_number("Revenue"))


def kpis(current: DataFrame, by: Sequence[str | Column], ratio: bool = True) -> DataFrame:
    """Sale count, revenue, units and (optionally) revenue per unit per group
    of current sales (one row per sale, ``_revenue`` parsed)."""
    agg = current.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("_revenue").alias("total_revenue"),
        F.sum("Units_Sold").alias("total_units"))
    if ratio:
        agg = agg.withColumn("revenue_per_unit", safe_ratio("total_revenue", "total_units"))
    return agg


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_records")


def _kpi_sql(group: str, select: str | None = None, extra_join: str = "", ratio: bool = True) -> str:
    select = select or group
    ratio_sql = (", CASE WHEN sum(Units_Sold) <> 0 THEN CAST(sum(rev_num) AS DOUBLE) / sum(Units_Sold) END"
                 " AS revenue_per_unit") if ratio else ""
    return f"""
WITH {sql.CURRENT_SALES},
c AS (SELECT *, {sql.REVENUE_BIGINT} AS rev_num FROM current_sales)
SELECT {select}, count(*) AS n_sales, CAST(sum(rev_num) AS BIGINT) AS total_revenue,
       CAST(sum(Units_Sold) AS BIGINT) AS total_units{ratio_sql}
FROM c {extra_join} GROUP BY {group}
"""


def kpi_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, revenue per unit and sale count per branch."""
    return kpis(current_sales(_sales(spark, data_dir), ["Branch_ID", "Units_Sold"]), ["Branch_ID"])


KPI_BY_BRANCH_SQL = _kpi_sql("Branch_ID")


def kpi_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, revenue per unit and sale count per dealer."""
    return kpis(current_sales(_sales(spark, data_dir), ["Dealer_ID", "Units_Sold"]), ["Dealer_ID"])


KPI_BY_DEALER_SQL = _kpi_sql("Dealer_ID")


def kpi_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, revenue per unit and sale count per model ID."""
    return kpis(current_sales(_sales(spark, data_dir), ["Model_ID", "Units_Sold"]), ["Model_ID"])


KPI_BY_MODEL_SQL = _kpi_sql("Model_ID")


def kpi_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, revenue per unit and sale count per sale year and month."""
    return kpis(current_sales(_sales(spark, data_dir), ["Year", "Month", "Units_Sold"]), ["Year", "Month"])


KPI_BY_YEAR_MONTH_SQL = _kpi_sql("Year, Month")


def kpi_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per standardized model category and sale year."""
    current = current_sales(_sales(spark, data_dir), ["Model_ID", "Year", "Units_Sold"])
    categorized = standardize_categories(current, read_table(spark, data_dir, "category_aliases"))
    return kpis(categorized, ["Model_Category", "Year"])


KPI_BY_CATEGORY_YEAR_SQL = _kpi_sql(
    "Model_Category, Year", "coalesce(a.canonical_label, split_part(Model_ID, '-', 1)) AS Model_Category, Year",
    "LEFT JOIN category_aliases a ON a.raw_label = split_part(c.Model_ID, '-', 1)").replace(
    "GROUP BY Model_Category, Year", "GROUP BY ALL")


def kpi_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per branch region (from the branch master) and sale year."""
    current = current_sales(_sales(spark, data_dir), ["Branch_ID", "Year", "Units_Sold"])
    regions = read_table(spark, data_dir, "branch_master").select(
        F.col("Branch_ID").alias("_bid"), "Region")
    joined = lookup_join(current, regions, current["Branch_ID"] == regions["_bid"], row_limit=None)
    return kpis(joined, ["Region", "Year"])


KPI_BY_REGION_YEAR_SQL = _kpi_sql(
    "ALL", "b.Region, c.Year", "LEFT JOIN branch_master b ON b.Branch_ID = c.Branch_ID")


def kpi_by_dealer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per owning dealer group (from the dealer master)."""
    current = current_sales(_sales(spark, data_dir), ["Dealer_ID", "Units_Sold"])
    groups = read_table(spark, data_dir, "dealer_master").select(F.col("Dealer_ID").alias("_did"), "Dealer_Group")
    joined = lookup_join(current, groups, current["Dealer_ID"] == groups["_did"], row_limit=None)
    # Distinct dealers per group: reduce to (group, dealer) pairs first, so
    # the hot dealer's rows collapse on the map side.
    per_dealer = joined.groupBy("Dealer_Group", "Dealer_ID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_revenue").alias("r"), F.sum("Units_Sold").alias("u"))
    return per_dealer.groupBy("Dealer_Group").agg(
        F.count("Dealer_ID").alias("n_dealers"),
        F.sum("n").alias("n_sales"),
        F.sum("r").alias("total_revenue"),
        F.sum("u").alias("total_units"))


KPI_BY_DEALER_GROUP_SQL = f"""
WITH {sql.CURRENT_SALES},
c AS (SELECT *, {sql.REVENUE_BIGINT} AS rev_num FROM current_sales)
SELECT d.Dealer_Group, count(DISTINCT c.Dealer_ID) AS n_dealers, count(*) AS n_sales,
       CAST(sum(rev_num) AS BIGINT) AS total_revenue, CAST(sum(Units_Sold) AS BIGINT) AS total_units
FROM c LEFT JOIN dealer_master d ON d.Dealer_ID = c.Dealer_ID GROUP BY d.Dealer_Group
"""


def top_dealers_per_year(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` dealers by revenue in each sale year.

    The ranking window is partitioned by year over (year, dealer) totals,
    which are already reduced to one row per dealer and year; Spark also
    applies the rank limit before the window shuffle.
    """
    current = current_sales(_sales(spark, data_dir), ["Dealer_ID", "Year", "Units_Sold"])
    totals = (current.where(F.col("Dealer_ID").isNotNull() & F.col("Year").isNotNull())
              .groupBy("Year", "Dealer_ID")
              .agg(F.sum("_revenue").alias("total_revenue"), F.sum("Units_Sold").alias("total_units")))
    w = Window.partitionBy("Year").orderBy(F.col("total_revenue").desc_nulls_last(), F.col("Dealer_ID").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("Year", "rank", "Dealer_ID", "total_revenue", "total_units")


TOP_DEALERS_PER_YEAR_SQL = f"""
WITH {sql.CURRENT_SALES},
t AS (SELECT Year, Dealer_ID, CAST(sum({sql.REVENUE_BIGINT}) AS BIGINT) AS total_revenue,
             CAST(sum(Units_Sold) AS BIGINT) AS total_units
      FROM current_sales WHERE Dealer_ID IS NOT NULL AND Year IS NOT NULL GROUP BY Year, Dealer_ID),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Year ORDER BY total_revenue DESC NULLS LAST,
                                         Dealer_ID ASC) AS INTEGER) AS rank FROM t)
SELECT Year, rank, Dealer_ID, total_revenue, total_units FROM r WHERE rank <= 10
"""


def yoy_revenue_growth_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's yearly revenue next to the year before and the growth.

    The previous year comes from a self-join on (branch, year - 1) of the
    per-year totals rather than ``lag``, so a gap year gives NULL.
    """
    current = current_sales(_sales(spark, data_dir), ["Branch_ID", "Year"])
    totals = (current.where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
              .groupBy("Branch_ID", "Year").agg(F.sum("_revenue").alias("total_revenue")))
    prev = totals.select(F.col("Branch_ID").alias("_b"), (F.col("Year") + 1).alias("_y"),
                         F.col("total_revenue").alias("prev_revenue"))
    joined = totals.join(prev, (totals["Branch_ID"] == prev["_b"]) & (totals["Year"] == prev["_y"]), "left")
    growth = safe_ratio(F.col("total_revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
    return joined.select("Branch_ID", "Year", "total_revenue", "prev_revenue", growth.alias("growth"))


YOY_REVENUE_GROWTH_BY_BRANCH_SQL = f"""
WITH {sql.CURRENT_SALES},
t AS (SELECT Branch_ID, Year, CAST(sum({sql.REVENUE_BIGINT}) AS BIGINT) AS total_revenue
      FROM current_sales WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL GROUP BY Branch_ID, Year)
SELECT t.Branch_ID, t.Year, t.total_revenue, p.total_revenue AS prev_revenue,
       CASE WHEN p.total_revenue <> 0 THEN CAST(t.total_revenue - p.total_revenue AS DOUBLE) / p.total_revenue END
         AS growth
FROM t LEFT JOIN t p ON p.Branch_ID = t.Branch_ID AND p.Year = t.Year - 1
"""


def active_dealers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dealers with a current sale in each sale month.

    Exact distinct count in two partial aggregations: (month, dealer) pairs
    first, then per month.
    """
    current = latest_versions(_sales(spark, data_dir).select("Sale_ID", "updated_at", "Year", "Month",
                                                               "Dealer_ID"))
    pairs = current.groupBy("Year", "Month", "Dealer_ID").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("Year", "Month").agg(
        F.count("Dealer_ID").alias("active_dealers"), F.sum("n").alias("n_sales"))


ACTIVE_DEALERS_PER_MONTH_SQL = f"""
WITH {sql.CURRENT_SALES}
SELECT Year, Month, count(DISTINCT Dealer_ID) AS active_dealers, count(*) AS n_sales
FROM current_sales GROUP BY Year, Month
"""


def category_share_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each branch's units per standardized model category.

    The branch total is a window sum over the (branch, category) rows, which
    number at most branches times categories.
    """
    current = latest_versions(_sales(spark, data_dir).select("Sale_ID", "updated_at", "Branch_ID",
                                                               "Model_ID", "Units_Sold"))
    categorized = standardize_categories(current.where(F.col("Branch_ID").isNotNull()),
                                         read_table(spark, data_dir, "category_aliases"))
    units = (categorized.groupBy("Branch_ID", "Model_Category")
             .agg(F.coalesce(F.sum("Units_Sold"), F.lit(0)).alias("units")))
    total = F.sum("units").over(Window.partitionBy("Branch_ID"))
    return units.withColumn("share", safe_ratio(F.col("units"), total))


CATEGORY_SHARE_BY_BRANCH_SQL = f"""
WITH {sql.CURRENT_SALES},
u AS (SELECT Branch_ID, coalesce(a.canonical_label, split_part(Model_ID, '-', 1)) AS Model_Category,
             CAST(coalesce(sum(Units_Sold), 0) AS BIGINT) AS units
      FROM current_sales c LEFT JOIN category_aliases a ON a.raw_label = split_part(c.Model_ID, '-', 1)
      WHERE Branch_ID IS NOT NULL GROUP BY ALL)
SELECT Branch_ID, Model_Category, units,
       CASE WHEN sum(units) OVER (PARTITION BY Branch_ID) <> 0
            THEN units / sum(units) OVER (PARTITION BY Branch_ID) END AS share
FROM u
"""


def approx_distinct_models_per_branch(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct models per branch (HyperLogLog++, relative standard
    deviation ``rsd``) and the exact row count.

    The sketch merges across map tasks, so a hot branch costs one sketch per
    task instead of one distinct set.
    """
    sales = _sales(spark, data_dir).where(F.col("Branch_ID").isNotNull())
    return sales.groupBy("Branch_ID").agg(
        F.approx_count_distinct("Model_ID", rsd).cast("double").alias("est_models"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_revenue_per_unit_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of revenue per unit per model
    category over current sales, with an exact value count.

    ``percentile_approx`` returns values of the group with rank error about
    1/accuracy of the group size, and its sketches merge across tasks.
    """
    current = current_sales(_sales(spark, data_dir), ["Model_ID", "Units_Sold"])
    values = (current.withColumn("Model_Category", F.substring_index("Model_ID", "-", 1))
              .withColumn("rpu", safe_ratio("_revenue", "Units_Sold"))
              .where(F.col("rpu").isNotNull()))
    q = values.groupBy("Model_Category").agg(
        F.percentile_approx("rpu", [0.5, 0.9], accuracy).alias("q"),
        F.count(F.lit(1)).alias("n_values"))
    return q.select("Model_Category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "n_values")
