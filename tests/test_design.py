import pytest
from pyspark.sql import functions as F

from starloom.plans import design
from starloom.sources import storage
from starloom.sources.files import read_table
from tests.helpers import assert_same_rows, duck

CASES = [
    (design.design_dim_branch, design.DESIGN_DIM_BRANCH_SQL),
    (design.design_dim_dealer, design.DESIGN_DIM_DEALER_SQL),
    (design.design_dim_car_model, design.DESIGN_DIM_CAR_MODEL_SQL),
    (design.design_dim_calendar, design.DESIGN_DIM_CALENDAR_SQL),
    (design.design_fact_sales, design.DESIGN_FACT_SALES_SQL),
    (design.design_fact_dropped_rows, design.DESIGN_FACT_DROPPED_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_later_load_adds_only_new_names_and_appends_fact(spark, sf001):
    raw = read_table(spark, sf001, "sale_records")
    first = raw.where(F.col("Year") <= 2020)
    star = design.DesignStar(spark, storage.new_work_dir(spark, "design-two") + "/d", schema="design_two",
                             rows_per_range=7)
    star.load_dimensions(first)
    before = {r["BranchName"]: r["Branch_Id"] for r in star.table("dim_branch").collect()}
    n1 = star.append_fact(first)
    star.load_dimensions(raw)
    after = {r["BranchName"]: r["Branch_Id"] for r in star.table("dim_branch").collect()}
    assert all(after[k] == v for k, v in before.items())
    assert sorted(after.values()) == list(range(1, len(after) + 1))
    added = sorted((k for k in after if k not in before))
    assert [after[k] for k in added] == list(range(len(before) + 1, len(after) + 1))
    n2 = star.append_fact(first)
    ids = [r[0] for r in star.table("fact_sales").select("Sale_Id").collect()]
    assert sorted(ids) == list(range(1, n1 + n2 + 1)) and n1 == n2
