import pytest

from starloom.plans import silver
from tests.helpers import assert_same_rows, duck

CASES = [
    (silver.build_silver_job, silver.BUILD_SILVER_SQL),
    (silver.cleansed_silver_job, silver.CLEANSED_SILVER_SQL),
    (silver.dedupe_exact_rows_job, silver.DEDUPE_EXACT_ROWS_SQL),
    (silver.latest_sale_versions_job, silver.LATEST_SALE_VERSIONS_SQL),
    (silver.drop_missing_keys_job, silver.DROP_MISSING_KEYS_SQL),
    (silver.impute_missing_units_job, silver.IMPUTE_MISSING_UNITS_SQL),
    (silver.standardize_sale_dates_job, silver.STANDARDIZE_SALE_DATES_SQL),
    (silver.normalize_name_text_job, silver.NORMALIZE_NAME_TEXT_SQL),
    (silver.standardize_model_categories_job, silver.STANDARDIZE_MODEL_CATEGORIES_SQL),
    (silver.cast_revenue_job, silver.CAST_REVENUE_SQL),
    (silver.validate_sales_rows_job, silver.VALIDATE_SALES_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_units_report_order(spark, odd):
    assert_same_rows(silver.units_by_year_branch_job(spark, odd), duck(odd),
                     silver.UNITS_BY_YEAR_BRANCH_SQL, ordered=True)
