"""Physical plan checks: the jobs stay JVM-side, never pair all rows, and
push filters and column selection into the Parquet scan."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from starloom.plans import audits, incremental, reports, silver
from starloom.sources.files import read_table

PLAN_JOBS = [
    reports.kpi_by_branch, reports.kpi_by_dealer, reports.kpi_by_model, reports.kpi_by_year_month,
    reports.kpi_by_category_year, reports.kpi_by_region_year, reports.kpi_by_dealer_group,
    reports.top_dealers_per_year, reports.yoy_revenue_growth_by_branch, reports.active_dealers_per_month,
    reports.category_share_by_branch, reports.approx_distinct_models_per_branch,
    reports.approx_revenue_per_unit_quantiles, audits.restated_sales, audits.sale_id_repeats,
    audits.new_members_per_batch, audits.scd1_changes_per_batch, audits.member_name_conflicts,
    audits.orphan_sale_references, audits.date_id_collisions, audits.model_id_format_issues,
    audits.fact_grain_collisions, audits.revenue_reconciliation, audits.master_name_mismatches,
    audits.enrich_sales_with_masters, silver.dedupe_exact_rows_job, silver.latest_sale_versions_job,
    silver.impute_missing_units_job, silver.standardize_model_categories_job, silver.units_by_year_branch_job,
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_plan_is_jvm_side_and_pairs_no_rows(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{node} in plan of {job.__name__}"
    # Every window is partitioned: "Window [...], [partition keys], [order]".
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), f"unpartitioned window in {job.__name__}"


def test_watermark_filter_reaches_the_scan(spark, sf001):
    sales = read_table(spark, sf001, "sale_records")
    batch = incremental.extract_incremental(sales, "updated_at", dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1))
    plan = physical_plan(batch.select("Sale_ID"))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in plan
    assert "ReadSchema: struct<Sale_ID:bigint,updated_at:timestamp>" in plan


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = physical_plan(reports.kpi_by_branch(spark, sf001))
    schema = re.search(r"ReadSchema: struct<(.*?)>", plan).group(1)
    assert sorted(c.split(":")[0] for c in schema.split(",")) == sorted(
        ["Sale_ID", "Branch_ID", "Revenue", "Units_Sold", "updated_at"])


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got.append(sorted(map(repr, reports.kpi_by_dealer(spark, sf001).collect())))
            got.append(sorted(map(repr, audits.scd1_changes_per_batch(spark, sf001).collect())))
        assert got[0] == got[2] and got[1] == got[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_dense_keys_do_not_depend_on_input_partitioning(spark, sf001):
    from starloom.operators.keys import assign_keys
    ids = read_table(spark, sf001, "sale_records").select("Model_ID").where(F.col("Model_ID").isNotNull()).distinct()
    a = {r.Model_ID: r.k for r in assign_keys(ids.repartition(5), ["Model_ID"], "k", rows_per_range=50).collect()}
    b = {r.Model_ID: r.k for r in assign_keys(ids.repartition(1), ["Model_ID"], "k", rows_per_range=10**6).collect()}
    assert a == b
