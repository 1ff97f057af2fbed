"""Sales against the model catalog and against the books as they were closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import parse_whole_number, sale_date
from starloom.plans import sql
from starloom.plans.reports import current_sales
from starloom.sources.files import read_table


def _with_catalog(spark: SparkSession, data_dir: str, sale_columns: list[str], catalog_column: str) -> DataFrame:
    """Current sales with one column of the catalog entry of exactly their model."""
    current = current_sales(read_table(spark, data_dir, "sale_records"), ["Model_ID", *sale_columns])
    catalog = read_table(spark, data_dir, "car_models").select("Model_ID", catalog_column)
    return current.join(catalog, "Model_ID", "left")


def units_by_fuel_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per fuel type and sale year; models that the catalog
    does not list have a NULL fuel type."""
    sales = _with_catalog(spark, data_dir, ["Year", "Units_Sold"], "Fuel_Type")
    return sales.groupBy("Fuel_Type", "Year").agg(F.sum("Units_Sold").alias("total_units"),
                                                  F.sum("_revenue").alias("total_revenue"))


UNITS_BY_FUEL_TYPE_YEAR_SQL = f"""
WITH {sql.CURRENT_SALES}
SELECT m.Fuel_Type, s.Year, CAST(sum(s.Units_Sold) AS BIGINT) AS total_units,
       CAST(sum({sql.REVENUE_BIGINT}) AS BIGINT) AS total_revenue
FROM current_sales s LEFT JOIN car_models m ON m.Model_ID = s.Model_ID
GROUP BY ALL
"""


def apply_price_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current sale valued at list price, with its discount and its class.

    A sale without units is a fee. Any other sale is discounted when its revenue
    is below list value and full price otherwise; without a revenue or a list
    value it has no class."""
    sales = _with_catalog(spark, data_dir, ["Units_Sold"], "List_Price")
    valued = sales.withColumn("List_Value", F.when(F.col("Units_Sold") > 0, F.col("Units_Sold") * F.col("List_Price")))
    revenue, value = F.col("_revenue"), F.col("List_Value")
    return valued.select(
        "Sale_ID", "Model_ID", revenue.alias("Revenue"), "Units_Sold", "List_Value",
        F.when(value != 0, (value - revenue) / value).alias("Discount"),
        F.when(F.col("Units_Sold") == 0, "fee").when(revenue < value, "discounted")
        .when(revenue >= value, "full_price").alias("Sale_Class"))


APPLY_PRICE_RULES_SQL = f"""
WITH {sql.CURRENT_SALES},
valued AS (
    SELECT s.Sale_ID, s.Model_ID, {sql.REVENUE_BIGINT} AS Revenue, s.Units_Sold,
           CASE WHEN s.Units_Sold > 0 THEN s.Units_Sold * m.List_Price END AS List_Value
    FROM current_sales s LEFT JOIN car_models m ON m.Model_ID = s.Model_ID)
SELECT *, CASE WHEN List_Value <> 0 THEN CAST(List_Value - Revenue AS DOUBLE) / List_Value END AS Discount,
       CASE WHEN Units_Sold = 0 THEN 'fee' WHEN Revenue < List_Value THEN 'discounted'
            WHEN Revenue >= List_Value THEN 'full_price' END AS Sale_Class
FROM valued
"""


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue per sale month as known when the month closed and as
    known today.

    A version counts at the close of its own month if no newer version of the
    sale had landed by then. So each version needs only the earliest landing of
    any newer one, and one pass over the versions of a sale answers both sides."""
    sales = read_table(spark, data_dir, "sale_records")
    # Copies of a version may land at different times; the first one makes it known.
    versions = sales.groupBy("Sale_ID", "updated_at").agg(
        F.min("landed_at").alias("landed_at"),
        F.first(F.struct("Year", "Month", "Revenue")).alias("sale"))
    newer = Window.partitionBy("Sale_ID").orderBy(F.desc("updated_at")).rowsBetween(Window.unboundedPreceding, -1)
    known = versions.select("sale.*", "landed_at", F.min("landed_at").over(newer).alias("replaced_at"))
    valid = known.where(F.col("Year").isNotNull() & F.col("Month").between(1, 12))
    next_month = F.add_months(sale_date("Year", "Month", F.lit(1)), 1)
    close = F.timestamp_seconds(F.unix_date(next_month).cast("long") * 86400)  # midnight in UTC
    revenue = parse_whole_number("Revenue")
    is_current = F.col("replaced_at").isNull()
    was_closed = (F.col("landed_at") < close) & (is_current | (F.col("replaced_at") >= close))

    def total(value, condition):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0).cast("long"))

    return (valid.where(is_current | was_closed).groupBy("Year", "Month")
            .agg(total(F.lit(1), was_closed).alias("closed_sales"), total(revenue, was_closed).alias("closed_revenue"),
                 total(F.lit(1), is_current).alias("current_sales"), total(revenue, is_current).alias("current_revenue"))
            .withColumn("revenue_change", F.col("current_revenue") - F.col("closed_revenue")))


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH months AS (
    SELECT DISTINCT Year, Month, CAST(make_date(Year, Month, 1) + INTERVAL 1 MONTH AS TIMESTAMP) AS close
    FROM sale_records WHERE Year IS NOT NULL AND Month BETWEEN 1 AND 12),
{sql.CURRENT_SALES},
known AS (
    SELECT m.Year AS close_year, m.Month AS close_month, s.*
    FROM months m JOIN sale_records s ON s.landed_at AT TIME ZONE 'UTC' < m.close
    QUALIFY row_number() OVER (PARTITION BY m.Year, m.Month, s.Sale_ID ORDER BY s.updated_at DESC) = 1),
closed AS (
    SELECT Year, Month, count(*) AS n, coalesce(sum({sql.REVENUE_BIGINT}), 0) AS revenue
    FROM known WHERE Year = close_year AND Month = close_month GROUP BY ALL),
today AS (
    SELECT Year, Month, count(*) AS n, coalesce(sum({sql.REVENUE_BIGINT}), 0) AS revenue
    FROM current_sales WHERE Year IS NOT NULL AND Month BETWEEN 1 AND 12 GROUP BY ALL)
SELECT Year, Month, coalesce(c.n, 0) AS closed_sales, CAST(coalesce(c.revenue, 0) AS BIGINT) AS closed_revenue,
       coalesce(t.n, 0) AS current_sales, CAST(coalesce(t.revenue, 0) AS BIGINT) AS current_revenue,
       CAST(coalesce(t.revenue, 0) - coalesce(c.revenue, 0) AS BIGINT) AS revenue_change
FROM closed c FULL JOIN today t USING (Year, Month)
"""
