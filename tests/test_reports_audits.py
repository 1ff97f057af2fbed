import math

import pytest
from pyspark.sql import functions as F

from starloom.plans import audits, reports
from tests.helpers import assert_same_rows, duck

CASES = [
    (reports.kpi_by_branch, reports.KPI_BY_BRANCH_SQL),
    (reports.kpi_by_dealer, reports.KPI_BY_DEALER_SQL),
    (reports.kpi_by_model, reports.KPI_BY_MODEL_SQL),
    (reports.kpi_by_year_month, reports.KPI_BY_YEAR_MONTH_SQL),
    (reports.kpi_by_category_year, reports.KPI_BY_CATEGORY_YEAR_SQL),
    (reports.kpi_by_region_year, reports.KPI_BY_REGION_YEAR_SQL),
    (reports.kpi_by_dealer_group, reports.KPI_BY_DEALER_GROUP_SQL),
    (reports.top_dealers_per_year, reports.TOP_DEALERS_PER_YEAR_SQL),
    (reports.yoy_revenue_growth_by_branch, reports.YOY_REVENUE_GROWTH_BY_BRANCH_SQL),
    (reports.active_dealers_per_month, reports.ACTIVE_DEALERS_PER_MONTH_SQL),
    (reports.category_share_by_branch, reports.CATEGORY_SHARE_BY_BRANCH_SQL),
    (audits.restated_sales, audits.RESTATED_SALES_SQL),
    (audits.sale_id_repeats, audits.SALE_ID_REPEATS_SQL),
    (audits.new_members_per_batch, audits.NEW_MEMBERS_PER_BATCH_SQL),
    (audits.scd1_changes_per_batch, audits.SCD1_CHANGES_PER_BATCH_SQL),
    (audits.member_name_conflicts, audits.MEMBER_NAME_CONFLICTS_SQL),
    (audits.orphan_sale_references, audits.ORPHAN_SALE_REFERENCES_SQL),
    (audits.date_id_collisions, audits.DATE_ID_COLLISIONS_SQL),
    (audits.model_id_format_issues, audits.MODEL_ID_FORMAT_ISSUES_SQL),
    (audits.fact_grain_collisions, audits.FACT_GRAIN_COLLISIONS_SQL),
    (audits.revenue_reconciliation, audits.REVENUE_RECONCILIATION_SQL),
    (audits.master_name_mismatches, audits.MASTER_NAME_MISMATCHES_SQL),
    (audits.enrich_sales_with_masters, audits.ENRICH_SALES_WITH_MASTERS_SQL),
    (audits.member_name_history, audits.MEMBER_NAME_HISTORY_SQL),
    (audits.restatement_rate_by_dealer, audits.RESTATEMENT_RATE_BY_DEALER_SQL),
    (audits.dimension_growth_by_region, audits.DIMENSION_GROWTH_BY_REGION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_category_shares_sum_to_one(spark, odd):
    shares = reports.category_share_by_branch(spark, odd)
    totals = shares.groupBy("Branch_ID").agg(F.sum("share").alias("s"), F.sum("units").alias("u")).collect()
    for r in totals:
        if r["u"]:
            assert abs(r["s"] - 1.0) < 1e-9


def test_approx_distinct_models_within_error(spark, odd):
    got = {r["Branch_ID"]: r for r in reports.approx_distinct_models_per_branch(spark, odd).collect()}
    exact = dict(duck(odd).execute(
        "SELECT Branch_ID, count(DISTINCT Model_ID) FROM sale_records WHERE Branch_ID IS NOT NULL GROUP BY 1"
    ).fetchall())
    rows = dict(duck(odd).execute(
        "SELECT Branch_ID, count(*) FROM sale_records WHERE Branch_ID IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, r in got.items():
        assert abs(r["est_models"] - exact[k]) <= max(0.05 * exact[k], 1)
        assert r["n_rows"] == rows[k]


def test_approx_quantiles_within_rank_error(spark, odd):
    got = {r["Model_Category"]: r for r in reports.approx_revenue_per_unit_quantiles(spark, odd).collect()}
    con = duck(odd)
    values = con.execute(f"""
        WITH current_sales AS (SELECT * FROM sale_records
          QUALIFY row_number() OVER (PARTITION BY Sale_ID ORDER BY updated_at DESC) = 1)
        SELECT split_part(Model_ID, '-', 1) AS c,
               list(({reports.sql.REVENUE_BIGINT})::DOUBLE / Units_Sold ORDER BY 1) AS v
        FROM current_sales WHERE Units_Sold <> 0 AND ({reports.sql.REVENUE_BIGINT}) IS NOT NULL GROUP BY 1
    """).fetchall()
    assert set(got) == {c for c, _ in values}
    for c, v in values:
        v = sorted(v)
        n = len(v)
        r = got[c]
        assert r["n_values"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, f"{est} is not a value of group {c}"
            tolerance = max(1, 0.01 * n)
            assert min(abs(rk - exact_rank) for rk in ranks) <= tolerance
