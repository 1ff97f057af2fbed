import time

import pytest

from starloom.plans import star
from tests.helpers import assert_same_rows, duck

YEARLY = [
    (star.load_dim_model, star.LOAD_DIM_MODEL_SQL),
    (star.load_dim_branch, star.LOAD_DIM_BRANCH_SQL),
    (star.load_dim_dealer, star.LOAD_DIM_DEALER_SQL),
    (star.load_dim_date, star.LOAD_DIM_DATE_SQL),
    (star.load_fact_sales, star.LOAD_FACT_SALES_SQL),
    (star.full_refresh_star, star.FULL_REFRESH_STAR_SQL),
    (star.dim_key_integrity, star.DIM_KEY_INTEGRITY_SQL),
    (star.fact_foreign_key_check, star.FACT_FOREIGN_KEY_CHECK_SQL),
    (star.star_kpi_by_branch_name, star.STAR_KPI_BY_BRANCH_NAME_SQL),
]


@pytest.mark.parametrize("job,sql", YEARLY, ids=[c[0].__name__ for c in YEARLY])
def test_yearly_loads_match_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_monthly_run_matches_reference_sql(spark, sf001):
    t = time.time()
    fact = star.warehouse_batch_run(spark, sf001)
    print("monthly run", time.time() - t)
    assert_same_rows(fact, duck(sf001), star.WAREHOUSE_BATCH_RUN_SQL)


def test_fact_merge_is_right_for_any_partition_layout(spark, odd):
    from starloom.plans.warehouse import Warehouse
    from starloom.sources import storage
    from starloom.sources.files import read_table
    sales = read_table(spark, odd, "sale_records")
    wh = Warehouse(spark, storage.new_work_dir(spark, "layout"), date_bucket_width=7, key_buckets=3)
    wh.run(sales, star.yearly_batches(sales))
    assert wh.fact_layout() == {"date_bucket_width": 7, "key_buckets": 3}
    assert_same_rows(wh.read_fact(), duck(odd), star.LOAD_FACT_SALES_SQL)


def test_layout_follows_first_load_size(spark, sf001):
    from starloom.plans.warehouse import Warehouse
    from starloom.sources import storage
    from starloom.sources.files import read_table
    sales = read_table(spark, sf001, "sale_records")
    small = Warehouse(spark, storage.new_work_dir(spark, "auto"))
    small.full_refresh(sales, full_refresh=True)
    assert small.fact_layout()["key_buckets"] == 1
    many = Warehouse(spark, storage.new_work_dir(spark, "auto"), rows_per_fact_partition=10)
    many.full_refresh(sales, full_refresh=True)
    assert many.fact_layout()["key_buckets"] > 1
    assert sorted(map(tuple, many.read_fact().collect()), key=repr) == \
        sorted(map(tuple, small.read_fact().collect()), key=repr)
