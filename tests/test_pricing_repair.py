import pytest

from starloom.plans import design, pricing, repair
from tests.helpers import assert_same_rows, duck

CASES = [
    (pricing.units_by_fuel_type_year, pricing.UNITS_BY_FUEL_TYPE_YEAR_SQL),
    (pricing.apply_price_rules, pricing.APPLY_PRICE_RULES_SQL),
    (pricing.month_close_restatement, pricing.MONTH_CLOSE_RESTATEMENT_SQL),
    (repair.repair_sales_keys, repair.REPAIR_SALES_KEYS_SQL),
    (design.design_star_kpi_by_month, design.DESIGN_STAR_KPI_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_matches_reference_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(job(spark, folder), duck(folder), sql)
