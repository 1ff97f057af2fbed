"""Bronze to silver, and the cleansing steps promised for silver.

``build_silver`` is the plain layer: every bronze row, with revenue read as
a number and three derived columns. ``cleanse_silver`` is the cleansed
layer: newest version per sale, typed, normalized and validated, with bad
rows split off to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import (
    model_category,
    model_name,
    normalize_name,
    parse_whole_number,
    revenue_per_unit,
    sale_date,
)
from starloom.operators.cleanse import (
    drop_missing,
    impute_mode,
    sales_row_checks,
    split_valid,
    standardize_categories,
    validate_rows,
)
from starloom.operators.staging import stage
from starloom.operators.versions import dedupe_exact, latest_versions
from starloom.plans import sql
from starloom.schema import NAME_COLUMNS, NATURAL_KEYS, SALE_COLUMNS
from starloom.sources import storage
from starloom.sources.files import overwrite_parquet, read_table
from starloom.sources.tables import VersionedTable

def build_silver(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The sale columns and those to ``keep``. Rows unchanged except ``Revenue`` (text to bigint, NULL if malformed),
    plus model category, model name and revenue per unit.

    One projection over the scan: no shuffle, and the whole stage compiles
    to generated code.
    """
    return (bronze.select(*SALE_COLUMNS, *keep)
            .withColumn("Revenue", parse_whole_number("Revenue"))
            .withColumns({
                "Model_Category": model_category("Model_ID"),
                "Model_Name": model_name("Model_ID"),
                "Revenue_Per_Unit_Sold": revenue_per_unit(F.col("Revenue"), F.col("Units_Sold")),
            }))


def write_silver(silver: DataFrame, path: str) -> None:
    """Replace the silver folder in full."""
    overwrite_parquet(silver, path)


def cleanse_silver(sales: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleansed silver, quarantine) from raw sales.

    Each sale keeps only its newest version; that row is validated, and a
    sale whose newest version fails is quarantined even if an older version
    was valid. Valid rows are typed, their names normalized, their category
    standardized, and the date and revenue per unit derived.
    """
    current = latest_versions(sales, n_rows=sales.count())
    # Both outputs come from one validated pass, written once.
    annotated = stage(validate_rows(current, sales_row_checks()), "validated")
    valid, rejected = split_valid(annotated)
    typed = (valid.drop("is_valid", "reasons")
             .withColumn("Revenue", parse_whole_number("Revenue"))
             .withColumns({c: normalize_name(c) for c in NAME_COLUMNS}))
    categorized = standardize_categories(typed, aliases)
    silver = categorized.withColumns({
        "Model_Name": model_name("Model_ID"),
        "Sale_Date": sale_date("Year", "Month", "Day"),
        "Revenue_Per_Unit_Sold": revenue_per_unit(F.col("Revenue"), F.col("Units_Sold")),
    })
    columns = SALE_COLUMNS + ["Model_Category", "Model_Name", "Sale_Date", "Revenue_Per_Unit_Sold"]
    return silver.select(*columns), rejected


def units_by_year_branch(silver: DataFrame) -> DataFrame:
    """Total units per year and branch name, year ascending, then units
    descending, then branch name; NULLs first ascending, last descending.

    Branches sharing a name are pooled, as the name is the grouping key.
    """
    report = silver.groupBy("Year", "BranchName").agg(F.sum("Units_Sold").alias("Total_Units_Sold"))
    return report.orderBy(F.col("Year").asc_nulls_first(),
                          F.col("Total_Units_Sold").desc_nulls_last(),
                          F.col("BranchName").asc_nulls_first())


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_records")


def build_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the sales extract as bronze, write the silver folder in full and
    return silver as read back from it."""
    path = storage.new_work_dir(spark, "silver") + "/carsales"
    write_silver(build_silver(_sales(spark, data_dir)), path)
    return spark.read.parquet(path)


BUILD_SILVER_SQL = f"""
SELECT Sale_ID, Branch_ID, Dealer_ID, Model_ID, {sql.REVENUE_BIGINT} AS Revenue, Units_Sold,
       Date_ID, Day, Month, Year, BranchName, DealerName, Product_Name, updated_at, landed_at,
       {sql.MODEL_CATEGORY} AS Model_Category, {sql.MODEL_NAME} AS Model_Name,
       CASE WHEN Units_Sold <> 0 THEN ({sql.REVENUE_BIGINT})::DOUBLE / Units_Sold END
         AS Revenue_Per_Unit_Sold
FROM sale_records
"""


def units_by_year_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The units report over silver as the plain build derives it from every row."""
    return units_by_year_branch(build_silver(_sales(spark, data_dir)))


UNITS_BY_YEAR_BRANCH_SQL = """
SELECT Year, BranchName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units_Sold
FROM sale_records GROUP BY Year, BranchName
ORDER BY Year ASC NULLS FIRST, Total_Units_Sold DESC NULLS LAST, BranchName ASC NULLS FIRST
"""


def cleansed_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleansed silver in full and its quarantine, return silver."""
    silver, rejected = cleanse_silver(_sales(spark, data_dir), read_table(spark, data_dir, "category_aliases"))
    root = storage.new_work_dir(spark, "cleansed")
    VersionedTable(spark, f"{root}/quarantine").write_and_publish(rejected)
    write_silver(silver, f"{root}/carsales")
    return spark.read.parquet(f"{root}/carsales")


CLEANSED_SILVER_SQL = f"""
WITH {sql.CURRENT_SALES},
valid AS (
  SELECT * FROM current_sales
  WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL AND Model_ID IS NOT NULL
    AND Date_ID IS NOT NULL AND ({sql.REVENUE_BIGINT}) IS NOT NULL
    AND Units_Sold IS NOT NULL AND Units_Sold >= 0 AND {sql.SALE_DATE} IS NOT NULL)
SELECT Sale_ID, Branch_ID, Dealer_ID, Model_ID, {sql.REVENUE_BIGINT} AS Revenue, Units_Sold,
       Date_ID, Day, Month, Year, {sql.normalized('BranchName')} AS BranchName,
       {sql.normalized('DealerName')} AS DealerName, {sql.normalized('Product_Name')} AS Product_Name,
       updated_at, landed_at,
       coalesce(a.canonical_label, {sql.MODEL_CATEGORY}) AS Model_Category,
       {sql.MODEL_NAME} AS Model_Name, {sql.SALE_DATE} AS Sale_Date,
       CASE WHEN Units_Sold <> 0 THEN ({sql.REVENUE_BIGINT})::DOUBLE / Units_Sold END
         AS Revenue_Per_Unit_Sold
FROM valid LEFT JOIN category_aliases a ON a.raw_label = {sql.MODEL_CATEGORY}
"""


# ---------------------------------------------------------------------------
# Single cleansing steps as jobs


def dedupe_exact_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows removed; distinct versions of a sale all kept."""
    return dedupe_exact(_sales(spark, data_dir))


DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM sale_records"


def latest_sale_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's most recently updated version."""
    return latest_versions(_sales(spark, data_dir))


LATEST_SALE_VERSIONS_SQL = f"WITH {sql.CURRENT_SALES} SELECT * FROM current_sales"


def drop_missing_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lacking any of the four natural keys removed."""
    return drop_missing(_sales(spark, data_dir), NATURAL_KEYS)


DROP_MISSING_KEYS_SQL = """
SELECT * FROM sale_records
WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL AND Model_ID IS NOT NULL AND Date_ID IS NOT NULL
"""


def impute_missing_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing units filled with the model's most common units value."""
    filled = impute_mode(_sales(spark, data_dir), "Units_Sold", "Model_ID", "units_imputed")
    return filled.select("Sale_ID", "updated_at", "Model_ID", "Units_Sold", "units_imputed")


IMPUTE_MISSING_UNITS_SQL = """
WITH counts AS (
  SELECT Model_ID, Units_Sold, count(*) AS n FROM sale_records
  WHERE Model_ID IS NOT NULL AND Units_Sold IS NOT NULL GROUP BY Model_ID, Units_Sold),
modes AS (
  SELECT Model_ID, Units_Sold AS mode_units FROM counts
  QUALIFY row_number() OVER (PARTITION BY Model_ID ORDER BY n DESC, Units_Sold ASC) = 1)
SELECT s.Sale_ID, s.updated_at, s.Model_ID, coalesce(s.Units_Sold, m.mode_units) AS Units_Sold,
       (s.Units_Sold IS NULL AND m.mode_units IS NOT NULL) AS units_imputed
FROM sale_records s LEFT JOIN modes m ON s.Model_ID = m.Model_ID
"""


def standardize_sale_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month and year made into one date, NULL when impossible."""
    sales = _sales(spark, data_dir)
    return sales.select("Sale_ID", "updated_at", "Date_ID", "Year", "Month", "Day",
                        sale_date("Year", "Month", "Day").alias("Sale_Date"))


STANDARDIZE_SALE_DATES_SQL = f"""
SELECT Sale_ID, updated_at, Date_ID, Year, Month, Day, {sql.SALE_DATE} AS Sale_Date FROM sale_records
"""


def normalize_name_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch, dealer and product names trimmed, collapsed and upper-cased."""
    sales = _sales(spark, data_dir)
    return sales.select("Sale_ID", "updated_at", *[normalize_name(c).alias(c) for c in NAME_COLUMNS])


NORMALIZE_NAME_TEXT_SQL = f"""
SELECT Sale_ID, updated_at, {sql.normalized('BranchName')} AS BranchName,
       {sql.normalized('DealerName')} AS DealerName, {sql.normalized('Product_Name')} AS Product_Name
FROM sale_records
"""


def standardize_model_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model category from the ID, mapped through the alias table."""
    out = standardize_categories(_sales(spark, data_dir), read_table(spark, data_dir, "category_aliases"))
    return out.select("Sale_ID", "updated_at", "Model_ID", "Model_Category")


STANDARDIZE_MODEL_CATEGORIES_SQL = f"""
SELECT s.Sale_ID, s.updated_at, s.Model_ID, coalesce(a.canonical_label, {sql.MODEL_CATEGORY}) AS Model_Category
FROM sale_records s LEFT JOIN category_aliases a ON a.raw_label = {sql.MODEL_CATEGORY}
"""


def cast_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue text next to its whole-number reading."""
    sales = _sales(spark, data_dir)
    return sales.select("Sale_ID", "updated_at", F.col("Revenue").alias("Revenue_Text"),
                        parse_whole_number("Revenue").alias("Revenue"))


CAST_REVENUE_SQL = f"""
SELECT Sale_ID, updated_at, Revenue AS Revenue_Text, {sql.REVENUE_BIGINT} AS Revenue FROM sale_records
"""


def validate_sales_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row checked against the load rules. Valid rows are written on to
    silver and rejected rows, with their reasons, to a quarantine table."""
    annotated = stage(validate_rows(_sales(spark, data_dir), sales_row_checks()), "validated")
    valid, rejected = split_valid(annotated)
    root = storage.new_work_dir(spark, "validated")
    write_silver(build_silver(valid.drop("is_valid", "reasons")), f"{root}/carsales")
    VersionedTable(spark, f"{root}/quarantine").write_and_publish(rejected)
    return annotated.select("Sale_ID", "updated_at", "is_valid", "reasons")


VALIDATE_SALES_ROWS_SQL = f"""
WITH checked AS (
  SELECT Sale_ID, updated_at, list_filter([
      CASE WHEN Branch_ID IS NULL THEN 'missing_branch' END,
      CASE WHEN Dealer_ID IS NULL THEN 'missing_dealer' END,
      CASE WHEN Model_ID IS NULL THEN 'missing_model' END,
      CASE WHEN Date_ID IS NULL THEN 'missing_date_id' END,
      CASE WHEN ({sql.REVENUE_BIGINT}) IS NULL THEN 'bad_revenue' END,
      CASE WHEN Units_Sold IS NULL OR Units_Sold < 0 THEN 'bad_units' END,
      CASE WHEN {sql.SALE_DATE} IS NULL THEN 'bad_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM sale_records)
SELECT Sale_ID, updated_at, len(reasons) = 0 AS is_valid, reasons FROM checked
"""
