"""Warehouse jobs over a folder of source tables: loading the star schema in
yearly or monthly batches, a full refresh, a restart after a stop, and the
key checks that a load fails on.

Each job builds its warehouse in a fresh folder under the shared root named
by ``spark.checkpoint.dir`` and returns a gold table read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import safe_ratio
from starloom.plans import sql
from starloom.plans.dimensions import DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL, STAR_DIMENSIONS, DimensionSpec
from starloom.plans.incremental import (
    FIRST_RUN,
    LAST_RUN,
    SCHEDULE_SQL,
    month_end_schedule,
    replay_schedule,
    updated_range,
    year_end_schedule,
)
from starloom.plans.warehouse import FACT_COLUMNS, FACT_MEASURES, LATE, LoadStopped, Warehouse
from starloom.sources import storage
from starloom.sources.files import read_table

FIRST_MONTH = dt.date(2018, 1, 1)


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_records")


def _warehouse(spark: SparkSession, label: str, **kwargs) -> Warehouse:
    return Warehouse(spark, storage.new_work_dir(spark, label), **kwargs)


def yearly_batches(sales: DataFrame) -> list[tuple[str, dt.datetime]]:
    lo, hi = updated_range(sales)
    return year_end_schedule(lo.year, hi.year)


def monthly_batches(sales: DataFrame, first_month: dt.date = FIRST_MONTH) -> list[tuple[str, dt.datetime]]:
    _, hi = updated_range(sales)
    return month_end_schedule(first_month, hi.date())


def load_yearly(spark: SparkSession, data_dir: str, dimensions=STAR_DIMENSIONS,
                with_fact: bool = False, label: str = "yearly") -> Warehouse:
    sales = _sales(spark, data_dir)
    wh = _warehouse(spark, label, dimensions=dimensions, period="year")
    wh.run(sales, yearly_batches(sales), with_fact=with_fact)
    return wh


def _load_dimension_job(spark: SparkSession, data_dir: str, spec: DimensionSpec) -> DataFrame:
    wh = load_yearly(spark, data_dir, dimensions=(spec,), label=spec.name)
    return wh.read_dimension(spec).select(*spec.columns)


def load_dim_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model dimension after yearly Type 1 batches."""
    return _load_dimension_job(spark, data_dir, DIM_MODEL)


def load_dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branch dimension after yearly Type 1 batches."""
    return _load_dimension_job(spark, data_dir, DIM_BRANCH)


def load_dim_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dealer dimension after yearly Type 1 batches."""
    return _load_dimension_job(spark, data_dir, DIM_DEALER)


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opaque date dimension after yearly batches."""
    return _load_dimension_job(spark, data_dir, DIM_DATE)


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after yearly batches, each merged on the four keys after the
    dimensions took it; every non-NULL fact key is checked against its
    dimension."""
    wh = load_yearly(spark, data_dir, with_fact=True, label="fact")
    wh.verify_foreign_keys()
    return wh.read_fact()


def full_refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four dimensions and the fact rebuilt from the whole history in one
    batch, on explicit request."""
    wh = _warehouse(spark, "full-refresh")
    wh.full_refresh(_sales(spark, data_dir), full_refresh=True)
    return wh.read_fact()


def warehouse_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load month by month; returns the final fact table."""
    sales = _sales(spark, data_dir)
    wh = _warehouse(spark, "monthly")
    wh.run(sales, monthly_batches(sales))
    return wh.read_fact()


def star_kpi_by_branch_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and revenue per unit per branch name over the star after
    a full refresh: the fact joined to the branch dimension, so each branch
    reports under its latest name and branches sharing a name are pooled."""
    wh = _warehouse(spark, "star-kpi")
    wh.full_refresh(_sales(spark, data_dir), full_refresh=True)
    return wh.kpis(["BranchName"])


def load_at_once(wh: Warehouse, sales: DataFrame, batch_id: str = "all", merge_every: int = 1) -> Warehouse:
    """Sales of any number of months as one batch of a warehouse by month. The fact and the names end as after
    monthly batches, since the latest month of each tuple wins either way."""
    _, high = updated_range(sales)
    wh.load_batch(sales, batch_id, high, merge_every=merge_every)
    return wh


def catch_up_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact, with natural IDs, of a warehouse that the monthly schedule has loaded
    and that has then caught up on the rows that landed too late for it."""
    sales = _sales(spark, data_dir)
    _, outcome = replay_schedule(sales, FIRST_RUN, LAST_RUN)
    wh = load_at_once(_warehouse(spark, "catch-up", period="month"), outcome.where("taken").select(*sales.columns), "scheduled",
                      merge_every=2)  # the late rows follow at once
    wh.catch_up(sales)
    return wh.natural_fact().select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", *FACT_MEASURES,
                                    F.startswith("batch_id", F.lit(LATE)).alias("recovered"))


def kpi_by_branch_month_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and revenue per unit per branch name and sale month over the star
    that the monthly load leaves. The date dimension has no months, so a date ID counts
    for the earliest month that any sale gives it."""
    sales = _sales(spark, data_dir)
    wh = load_at_once(_warehouse(spark, "branch-month", period="month"), sales)
    months = (sales.where("Date_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL").groupBy(F.col("Date_ID").alias("Date_Id"))
              .agg(F.min(F.struct("Year", "Month")).alias("month")).select("Date_Id", "month.*"))
    dates = wh.members(DIM_DATE, months).drop("Date_Id")
    branches = wh.members(DIM_BRANCH).select("dim_branch_key", "BranchName")
    sums = [F.sum(c).alias(c) for c in ("Revenue", "Units_Sold")]
    return (wh.read_fact().join(dates, "dim_date_key", "left").groupBy("dim_branch_key", "Year", "Month").agg(*sums)
            .join(branches, "dim_branch_key", "left")
            .groupBy("BranchName", "Year", "Month").agg(*sums)
            .select("BranchName", "Year", "Month", F.col("Revenue").alias("total_revenue"), F.col("Units_Sold").alias("total_units"),
                    safe_ratio("Revenue", "Units_Sold").alias("revenue_per_unit")))


STOP_BATCH = ("2021-12", "fact")


def rerun_after_stop(spark: SparkSession, data_dir: str, stop_after: tuple[str, str] = STOP_BATCH) -> DataFrame:
    """The monthly load stopped after a step, restarted from the stored
    watermark and run to the end, and its last batch replayed; the fact
    equals that of an uninterrupted run."""
    sales = _sales(spark, data_dir)
    batches = monthly_batches(sales)
    wh = _warehouse(spark, "restart")
    try:
        wh.run(sales, batches, stop_after=stop_after)
    except LoadStopped:
        pass
    resumed = Warehouse(spark, wh.root)
    resumed.run(sales, batches)
    previous_end = batches[-2][1] if len(batches) > 1 else None
    last_id, last_high = batches[-1]
    resumed.load_batch(sales, last_id, last_high, low=previous_end)
    return resumed.read_fact()


def dim_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate key checks of the four dimensions after the yearly load;
    the load fails if any key rule is broken."""
    wh = load_yearly(spark, data_dir, label="integrity")
    rows = wh.verify_keys(_sales(spark, data_dir))
    schema = ("dimension string, members bigint, key_rows bigint, distinct_keys bigint, "
              "min_key bigint, max_key bigint, bad_keys bigint")
    cols = ["dimension", "members", "key_rows", "distinct_keys", "min_key", "max_key", "bad_keys"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def fact_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved and orphan fact keys per dimension after a full refresh;
    the load fails if any key is an orphan."""
    wh = _warehouse(spark, "fk-check")
    wh.full_refresh(_sales(spark, data_dir), full_refresh=True)
    return wh.verify_foreign_keys()


# ---------------------------------------------------------------------------
# Reference SQL: the state a sequence of batches must reach, in closed form.


def _dims_sql(batch_expr: str) -> str:
    """CTEs ``s`` (rows with batch and revenue) and ``k_branch`` ... ``k_date``
    (natural key, attribute, key): keys numbered by first batch then key,
    attributes from the latest row."""
    parts = [f"s AS (SELECT *, {batch_expr} AS b, "
             "CASE WHEN regexp_matches(Revenue, '^\\s*-?[0-9]{1,18}\\s*$') "
             "THEN CAST(regexp_extract(Revenue, '^\\s*(-?[0-9]{1,18})\\s*$', 1) AS BIGINT) END AS rev "
             "FROM sale_records)"]
    for spec in STAR_DIMENSIONS:
        nk = spec.source_key
        attr = spec.attributes[0] if spec.attributes else None
        if spec is DIM_MODEL:
            attr_sql = "split_part(Model_ID, '-', 1)"
        else:
            attr_sql = attr
        latest = (f"(SELECT {nk}, {attr_sql} AS attr FROM s WHERE {nk} IS NOT NULL QUALIFY row_number() OVER "
                  f"(PARTITION BY {nk} ORDER BY updated_at DESC, {attr_sql} DESC NULLS LAST) = 1)"
                  if attr else f"(SELECT DISTINCT {nk}, NULL AS attr FROM s WHERE {nk} IS NOT NULL)")
        parts.append(
            f"k_{spec.label} AS (SELECT f.{nk} AS nk, l.attr, row_number() OVER (ORDER BY f.fb, f.{nk}) AS k "
            f"FROM (SELECT {nk}, min(b) AS fb FROM s WHERE {nk} IS NOT NULL GROUP BY 1) f "
            f"JOIN {latest} l ON l.{nk} = f.{nk})")
    return "WITH " + ",\n".join(parts)


def _dim_sql(batch_expr: str, spec: DimensionSpec) -> str:
    cols = [f"nk AS {spec.key_column}"] + [f"attr AS {a}" for a in spec.attributes] + [f"k AS {spec.surrogate}"]
    return _dims_sql(batch_expr) + f"\nSELECT {', '.join(cols)} FROM k_{spec.label}"


def _fact_sql(batch_expr: str, latest_batch_only: bool = True) -> str:
    keep = ("QUALIFY b = max(b) OVER (PARTITION BY dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key)"
            if latest_batch_only else "")
    return _dims_sql(batch_expr) + f""",
f AS (SELECT s.b, s.rev AS Revenue, s.Units_Sold,
             CASE WHEN s.Units_Sold <> 0 THEN s.rev::DOUBLE / s.Units_Sold END AS Revenue_Per_Unit_Sold,
             kb.k AS dim_branch_key, kd.k AS dim_dealer_key, km.k AS dim_model_key, kt.k AS dim_date_key
      FROM s LEFT JOIN k_branch kb ON kb.nk = s.Branch_ID LEFT JOIN k_dealer kd ON kd.nk = s.Dealer_ID
             LEFT JOIN k_model km ON km.nk = s.Model_ID LEFT JOIN k_date kt ON kt.nk = s.Date_ID)
SELECT {', '.join(FACT_COLUMNS)} FROM f {keep}
"""


YEAR_BATCH = "year(updated_at AT TIME ZONE 'UTC')"
MONTH_BATCH = "strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m')"

LOAD_DIM_MODEL_SQL = _dim_sql(YEAR_BATCH, DIM_MODEL)
LOAD_DIM_BRANCH_SQL = _dim_sql(YEAR_BATCH, DIM_BRANCH)
LOAD_DIM_DEALER_SQL = _dim_sql(YEAR_BATCH, DIM_DEALER)
LOAD_DIM_DATE_SQL = _dim_sql(YEAR_BATCH, DIM_DATE)
LOAD_FACT_SALES_SQL = _fact_sql(YEAR_BATCH)
WAREHOUSE_BATCH_RUN_SQL = _fact_sql(MONTH_BATCH)
RERUN_AFTER_STOP_SQL = WAREHOUSE_BATCH_RUN_SQL
FULL_REFRESH_STAR_SQL = _fact_sql("0", latest_batch_only=False)

FACT_FOREIGN_KEY_CHECK_SQL = """
SELECT d.dimension, (SELECT count(*) FROM sale_records) AS fact_rows,
       CASE d.dimension WHEN 'branch' THEN count_if(Branch_ID IS NULL) WHEN 'dealer' THEN count_if(Dealer_ID IS NULL)
            WHEN 'model' THEN count_if(Model_ID IS NULL) ELSE count_if(Date_ID IS NULL) END AS null_keys,
       0 AS orphan_keys
FROM sale_records, (VALUES ('branch'), ('dealer'), ('model'), ('date')) d(dimension)
GROUP BY d.dimension
"""

DIM_KEY_INTEGRITY_SQL = """
WITH m AS (SELECT count(DISTINCT Branch_ID) AS branch, count(DISTINCT Dealer_ID) AS dealer,
                  count(DISTINCT Model_ID) AS model, count(DISTINCT Date_ID) AS date FROM sale_records)
SELECT dimension, members, members AS key_rows, members AS distinct_keys,
       CASE WHEN members > 0 THEN 1 END AS min_key, CASE WHEN members > 0 THEN members END AS max_key,
       0 AS bad_keys
FROM (UNPIVOT m ON branch, dealer, model, date INTO NAME dimension VALUE members)
"""

CATCH_UP_LATE_ARRIVALS_SQL = SCHEDULE_SQL + f"""
SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, {sql.REVENUE_BIGINT} AS Revenue, Units_Sold,
       CASE WHEN Units_Sold <> 0 THEN ({sql.REVENUE_BIGINT})::DOUBLE / Units_Sold END AS Revenue_Per_Unit_Sold,
       v.first_seen IS NULL OR coalesce(v.updated_at <= m.prior_w, false) AS recovered
FROM vis v LEFT JOIN marks m ON m.t = v.first_seen
QUALIFY {MONTH_BATCH} = max({MONTH_BATCH}) OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID)
"""

KPI_BY_BRANCH_MONTH_STAR_SQL = f"""
WITH f AS (SELECT *, {sql.REVENUE_BIGINT} AS amount FROM sale_records
           QUALIFY {MONTH_BATCH} = max({MONTH_BATCH}) OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID)),
names AS (SELECT Branch_ID, BranchName FROM sale_records WHERE Branch_ID IS NOT NULL QUALIFY row_number() OVER
          (PARTITION BY Branch_ID ORDER BY updated_at DESC, BranchName DESC NULLS LAST) = 1),
months AS (SELECT Date_ID, min(Year * 100 + Month) AS m FROM sale_records WHERE Date_ID IS NOT NULL GROUP BY 1)
SELECT n.BranchName, CAST(m // 100 AS INT) AS Year, CAST(m % 100 AS INT) AS Month,
       CAST(sum(amount) AS BIGINT) AS total_revenue, CAST(sum(Units_Sold) AS BIGINT) AS total_units,
       CASE WHEN sum(Units_Sold) <> 0 THEN CAST(sum(amount) AS DOUBLE) / sum(Units_Sold) END AS revenue_per_unit
FROM f LEFT JOIN names n USING (Branch_ID) LEFT JOIN months USING (Date_ID) GROUP BY ALL
"""

STAR_KPI_BY_BRANCH_NAME_SQL = _dims_sql("0") + """
SELECT kb.attr AS BranchName, count(*) AS n_rows, CAST(sum(s.rev) AS BIGINT) AS total_revenue,
       CAST(sum(s.Units_Sold) AS BIGINT) AS total_units,
       CASE WHEN sum(s.Units_Sold) <> 0 THEN CAST(sum(s.rev) AS DOUBLE) / sum(s.Units_Sold) END AS revenue_per_unit
FROM s LEFT JOIN k_branch kb ON kb.nk = s.Branch_ID GROUP BY kb.attr
"""
