"""The name-keyed star schema: dimensions keyed by branch, dealer and model
name and by calendar date, and an append-only fact with an identity
``Sale_Id``. It suits reporting by names as they appear on sales, where the
ID-keyed warehouse reports by current member.

Tables are declared with their types before the first insert and then only
appended to. Dimensions insert only names (or dates) not present yet,
numbered on from the current greatest key; the fact resolves its keys by
inner joins on name and date, so a sale missing any of them is dropped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import model_name, revenue_decimal, safe_ratio, sale_date
from starloom.operators.keys import ROWS_PER_RANGE, assign_keys, max_key, number_rows
from starloom.operators.lookup import star_join_inner
from starloom.operators.staging import stage
from starloom.plans import sql
from starloom.plans.quality import IntegrityError, check_foreign_keys
from starloom.sources import storage
from starloom.sources.files import read_table
from starloom.sources.tables import append_rows, declare_table


@dataclass(frozen=True)
class NameDimension:
    """A dimension keyed by a name column, with a bigint surrogate key."""
    table: str
    key: str
    name: str
    ddl: str


DESIGN_BRANCH = NameDimension("dim_branch", "Branch_Id", "BranchName", "Branch_Id BIGINT, BranchName STRING")
DESIGN_DEALER = NameDimension("dim_dealer", "Dealer_Id", "DealerName", "Dealer_Id BIGINT, DealerName STRING")
DESIGN_MODEL = NameDimension("dim_car_model", "Model_Id", "ModelName", "Model_Id BIGINT, ModelName STRING")
CALENDAR_DDL = "Date_Id BIGINT, Date DATE, Day INT, Month INT, Year INT"
FACT_DDL = ("Sale_Id BIGINT, Branch_Id BIGINT, Dealer_Id BIGINT, Model_Id BIGINT, Date_Id BIGINT, "
            "Revenue DECIMAL(18,2), Units_Sold INT")
FACT_ORDER = ["Branch_Id", "Dealer_Id", "Model_Id", "Date_Id", "Revenue", "Units_Sold"]


def with_design_columns(raw: DataFrame) -> DataFrame:
    """Raw sales with the model name and calendar date the design joins on."""
    return raw.withColumns({"ModelName": model_name("Model_ID"), "Date": sale_date("Year", "Month", "Day")})


class DesignStar:
    """The name-keyed star under one folder, its tables declared in
    ``schema`` of the session catalog: ``dim_branch``, ``dim_dealer``,
    ``dim_car_model``, ``dim_date`` and the append-only ``fact_sales``."""
    def __init__(self, spark: SparkSession, root: str, schema: str = "design",
                 rows_per_range: int = ROWS_PER_RANGE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.rows_per_range = rows_per_range

    def name(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def declare(self) -> None:
        for dim in (DESIGN_BRANCH, DESIGN_DEALER, DESIGN_MODEL):
            declare_table(self.spark, self.name(dim.table), dim.ddl, f"{self.root}/{dim.table}")
        declare_table(self.spark, self.name("dim_date"), CALENDAR_DDL, f"{self.root}/dim_date")
        declare_table(self.spark, self.name("fact_sales"), FACT_DDL, f"{self.root}/fact_sales")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def _max_key(self, table: str, key: str) -> int:
        return max_key(self.table(table), key)

    def _insert_new(self, table: str, key: str, members: DataFrame, order: list[str | Column]) -> int:
        """Append members not yet present (matched on all member columns),
        keyed on from the current greatest key. Returns the number inserted."""
        cols = members.columns
        new = members.join(self.table(table).select(*cols), cols, "left_anti")
        n_new = new.count()
        if n_new:
            keyed = assign_keys(new, order, key, self._max_key(table, key), self.rows_per_range, n_rows=n_new)
            append_rows(self.spark, self.name(table), keyed)
        return n_new

    def load_dimensions(self, raw: DataFrame) -> dict[str, int]:
        """Insert names and dates not present yet; returns rows inserted per table."""
        self.declare()
        rows = with_design_columns(raw)
        loads = [(dim.table, dim.key, rows.select(dim.name).where(F.col(dim.name).isNotNull()).distinct(),
                  [dim.name]) for dim in (DESIGN_BRANCH, DESIGN_DEALER, DESIGN_MODEL)]
        dates = (rows.select("Date").where(F.col("Date").isNotNull()).distinct()
                 .select("Date", F.dayofmonth("Date").alias("Day"), F.month("Date").alias("Month"),
                         F.year("Date").alias("Year")))
        loads.append(("dim_date", "Date_Id", dates, ["Date"]))
        # The four tables are independent, so their loads run at once.
        with ThreadPoolExecutor(max_workers=len(loads)) as pool:
            counts = list(pool.map(lambda load: self._insert_new(*load), loads))
        return {load[0]: n for load, n in zip(loads, counts)}

    def fact_rows(self, raw: DataFrame) -> DataFrame:
        """Sales with the four design keys, decimal revenue and int units;
        rows missing any dimension are dropped."""
        rows = with_design_columns(raw).select(
            "BranchName", "DealerName", "ModelName", "Date",
            revenue_decimal("Revenue").alias("Revenue"), F.col("Units_Sold").try_cast("int").alias("Units_Sold"))
        joined = star_join_inner(rows, [
            (self.table("dim_branch"), "BranchName", "BranchName", "Branch_Id"),
            (self.table("dim_dealer"), "DealerName", "DealerName", "Dealer_Id"),
            (self.table("dim_car_model"), "ModelName", "ModelName", "Model_Id"),
            (self.table("dim_date"), "Date", "Date", "Date_Id"),
        ])
        return joined.select(*FACT_ORDER)

    def append_fact(self, raw: DataFrame) -> int:
        """Append the sales with ``Sale_Id`` continuing from the greatest one,
        in ascending order of all fact columns (NULLs first). Returns the
        number of rows appended."""
        self.declare()
        base = self._max_key("fact_sales", "Sale_Id")
        numbered = number_rows(self.fact_rows(raw), FACT_ORDER, "Sale_Id", base, self.rows_per_range)
        numbered = stage(numbered, "design-fact")
        append_rows(self.spark, self.name("fact_sales"), numbered)
        return self._max_key("fact_sales", "Sale_Id") - base

    def foreign_key_report(self) -> DataFrame:
        fact = self.table("fact_sales")
        return check_foreign_keys(fact, [
            ("branch", self.table("dim_branch"), "Branch_Id"),
            ("dealer", self.table("dim_dealer"), "Dealer_Id"),
            ("model", self.table("dim_car_model"), "Model_Id"),
            ("date", self.table("dim_date"), "Date_Id")])

    def verify_foreign_keys(self) -> None:
        rows = self.foreign_key_report().collect()
        if any(r["orphan_keys"] for r in rows):
            raise IntegrityError(f"design fact keys without a dimension row: {rows}")


def dropped_rows(raw: DataFrame) -> DataFrame:
    """Sales the design star's inner joins lose, by the first failing join,
    with the revenue they carry."""
    reason = (F.when(F.col("BranchName").isNull(), "no_branch")
              .when(F.col("DealerName").isNull(), "no_dealer")
              .when(model_name("Model_ID").isNull(), "no_model")
              .when(sale_date("Year", "Month", "Day").isNull(), "no_date"))
    return (raw.select(reason.alias("reason"), revenue_decimal("Revenue").alias("r"))
            .where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"), F.sum("r").alias("revenue")))


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables


def _star(spark: SparkSession, data_dir: str, label: str) -> tuple[DesignStar, DataFrame]:
    root = storage.new_work_dir(spark, label)
    # Each run declares its tables in a schema of its own, so runs in one
    # session never append to each other's tables.
    star = DesignStar(spark, root + "/design", schema="design_" + root.rsplit("-", 1)[-1])
    raw = read_table(spark, data_dir, "sale_records")
    star.load_dimensions(raw)
    return star, raw


def design_dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch dimension keyed by distinct branch name."""
    star, _ = _star(spark, data_dir, "dbranch")
    return star.table("dim_branch")


def design_dim_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer dimension keyed by distinct dealer name."""
    star, _ = _star(spark, data_dir, "ddealer")
    return star.table("dim_dealer")


def design_dim_car_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car model dimension keyed by the model name taken from Model_ID."""
    star, _ = _star(spark, data_dir, "dmodel")
    return star.table("dim_car_model")


def design_dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension keyed by the real calendar date of each sale."""
    star, _ = _star(spark, data_dir, "ddate")
    return star.table("dim_date")


def design_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The design fact after one append of all sales, with its keys checked."""
    star, raw = _star(spark, data_dir, "dfact")
    star.append_fact(raw)
    star.verify_foreign_keys()
    return star.table("fact_sales")


def design_star_kpi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and revenue per unit per calendar month over the loaded
    name-keyed star. The fact is summed per date before the date dimension
    gives each date its month."""
    star, raw = _star(spark, data_dir, "dkpi")
    star.append_fact(raw)
    per_date = star.table("fact_sales").groupBy("Date_Id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("Revenue").alias("revenue"), F.sum("Units_Sold").alias("units"))
    return (per_date.join(star.table("dim_date"), "Date_Id").groupBy("Year", "Month")
            .agg(F.sum("rows").alias("fact_rows"), F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
                 F.sum("units").alias("total_units"))
            .withColumn("revenue_per_unit", safe_ratio("total_revenue", "total_units")))


def design_fact_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lost by the design star's inner joins, per first failing join."""
    return dropped_rows(read_table(spark, data_dir, "sale_records"))


def _name_dim_sql(expr: str, key: str, name: str) -> str:
    return f"""
WITH n AS (SELECT DISTINCT {expr} AS {name} FROM sale_records WHERE {expr} IS NOT NULL)
SELECT row_number() OVER (ORDER BY {name}) AS {key}, {name} FROM n
"""


DESIGN_DIM_BRANCH_SQL = _name_dim_sql("BranchName", "Branch_Id", "BranchName")
DESIGN_DIM_DEALER_SQL = _name_dim_sql("DealerName", "Dealer_Id", "DealerName")
DESIGN_DIM_CAR_MODEL_SQL = _name_dim_sql(sql.MODEL_NAME, "Model_Id", "ModelName")
DESIGN_DIM_CALENDAR_SQL = f"""
WITH d AS (SELECT DISTINCT {sql.SALE_DATE} AS Date FROM sale_records WHERE {sql.SALE_DATE} IS NOT NULL)
SELECT row_number() OVER (ORDER BY Date) AS Date_Id, Date, CAST(day(Date) AS INT) AS Day,
       CAST(month(Date) AS INT) AS Month, CAST(year(Date) AS INT) AS Year FROM d
"""

_DESIGN_REVENUE = ("CASE WHEN regexp_matches(Revenue, '^\\s*-?[0-9]{1,16}\\s*$') "
                   "THEN CAST(regexp_extract(Revenue, '^\\s*(-?[0-9]{1,16})\\s*$', 1) AS DECIMAL(18,2)) END")

DESIGN_FACT_SALES_SQL = f"""
WITH b AS ({DESIGN_DIM_BRANCH_SQL}), d AS ({DESIGN_DIM_DEALER_SQL}), m AS ({DESIGN_DIM_CAR_MODEL_SQL}),
t AS ({DESIGN_DIM_CALENDAR_SQL}),
r AS (SELECT BranchName, DealerName, {sql.MODEL_NAME} AS mname, {sql.SALE_DATE} AS sdate,
             {_DESIGN_REVENUE} AS rev, CAST(Units_Sold AS INTEGER) AS units FROM sale_records),
f AS (SELECT b.Branch_Id, d.Dealer_Id, m.Model_Id, t.Date_Id, r.rev AS Revenue, r.units AS Units_Sold
      FROM r JOIN b ON b.BranchName = r.BranchName JOIN d ON d.DealerName = r.DealerName
      JOIN m ON m.ModelName = r.mname JOIN t ON t.Date = r.sdate)
SELECT row_number() OVER (ORDER BY Branch_Id NULLS FIRST, Dealer_Id NULLS FIRST, Model_Id NULLS FIRST,
                          Date_Id NULLS FIRST, Revenue NULLS FIRST, Units_Sold NULLS FIRST) AS Sale_Id,
       Branch_Id, Dealer_Id, Model_Id, Date_Id, Revenue, Units_Sold FROM f
"""

DESIGN_FACT_DROPPED_ROWS_SQL = f"""
WITH r AS (SELECT CASE WHEN BranchName IS NULL THEN 'no_branch' WHEN DealerName IS NULL THEN 'no_dealer'
                       WHEN ({sql.MODEL_NAME}) IS NULL THEN 'no_model'
                       WHEN {sql.SALE_DATE} IS NULL THEN 'no_date' END AS reason,
                  {_DESIGN_REVENUE} AS rev FROM sale_records)
SELECT reason, count(*) AS rows, CAST(sum(rev) AS DECIMAL(28,2)) AS revenue FROM r
WHERE reason IS NOT NULL GROUP BY reason
"""

DESIGN_STAR_KPI_BY_MONTH_SQL = f"""
WITH f AS ({DESIGN_FACT_SALES_SQL}), t AS ({DESIGN_DIM_CALENDAR_SQL})
SELECT t.Year, t.Month, count(*) AS fact_rows, CAST(sum(f.Revenue) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(f.Units_Sold) AS BIGINT) AS total_units,
       CASE WHEN sum(f.Units_Sold) <> 0 THEN CAST(sum(f.Revenue) AS DOUBLE) / sum(f.Units_Sold) END AS revenue_per_unit
FROM f JOIN t USING (Date_Id) GROUP BY ALL
"""
