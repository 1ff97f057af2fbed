"""Rows that landed too late for the schedule end up where they belong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import star
from starloom.plans.dimensions import DIM_BRANCH
from starloom.plans.warehouse import Warehouse
from starloom.schema import SALE_SCHEMA
from starloom.sources import storage
from starloom.sources.files import read_bronze, read_table
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("job, sql", [(star.catch_up_late_arrivals, star.CATCH_UP_LATE_ARRIVALS_SQL),
                                      (star.kpi_by_branch_month_star, star.KPI_BY_BRANCH_MONTH_STAR_SQL)])
def test_jobs_match_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_catching_up_again_or_after_a_stop_changes_nothing(spark, sf001, monkeypatch):
    sales = read_table(spark, sf001, "sale_records")
    late = F.pmod(F.xxhash64("Sale_ID", "updated_at"), F.lit(9)) == 0  # any rows will do
    on_time = star.load_at_once(Warehouse(spark, storage.new_work_dir(spark, "on-time"), period="month"), sales)
    warehouse = star.load_at_once(Warehouse(spark, storage.new_work_dir(spark, "caught-up"), period="month"), sales.where(~late))
    keys = {r.Branch_Id: r.dim_branch_key for r in warehouse.read_dimension(DIM_BRANCH).collect()}
    mark = warehouse.watermarks.current("sale_records")

    def state(wh):
        names = wh.read_dimension(DIM_BRANCH).select("Branch_Id", "BranchName")
        return [sorted(map(repr, t.collect())) for t in (wh.natural_fact().drop("batch_id"), names)]

    def stopped(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "merge_fact", stopped)
        with pytest.raises(OSError, match="stopped"):
            warehouse.catch_up(sales)
    resumed = Warehouse(spark, warehouse.root, period="month")
    assert [r.batch_id for r in resumed.catch_up(sales)] == ["late-000001"]
    assert state(resumed) == state(on_time)
    assert resumed.catch_up(sales) == []
    assert state(resumed) == state(on_time) and resumed.watermarks.current("sale_records") >= mark
    assert read_bronze(spark, resumed.bronze_path).count() == sales.count()
    now = {r.Branch_Id: r.dim_branch_key for r in resumed.read_dimension(DIM_BRANCH).collect()}
    assert now.items() >= keys.items()


def test_only_rows_that_bronze_may_lack_are_compared_in_full(spark):
    """Made-up sales: copies count, and a NULL in one column is not one in the next."""
    at = dt.datetime(2021, 1, 5)

    def sale(sale_id, branch="B1", dealer="D1"):
        return (sale_id, branch, dealer, "Arc-M1", "100", 2, "T1", 5, 1, 2021, "North", "Hale", "Arc", at, at)

    warehouse = Warehouse(spark, storage.new_work_dir(spark, "lacking"))
    warehouse.land(spark.createDataFrame([sale(1), sale(2), sale(3, None, "X"), sale(9)], SALE_SCHEMA), "first")
    lacking = warehouse._not_landed(spark.createDataFrame([sale(1), sale(2), sale(2), sale(2), sale(3, "X", None)], SALE_SCHEMA))
    assert sorted((r.Sale_ID, r.Branch_ID) for r in lacking.collect()) == [(2, "B1"), (2, "B1"), (3, "X")]
    assert lacking._jdf.queryExecution().executedPlan().toString().count("LeftSemi") >= 2


def test_late_rows_are_merged_with_the_scheduled_ones(spark, sf001, monkeypatch):
    merged, merge = [], Warehouse.merge_fact
    monkeypatch.setattr(Warehouse, "merge_fact", lambda wh, rows, ids: merged.append(ids) or merge(wh, rows, ids))
    star.catch_up_late_arrivals(spark, sf001)
    assert merged == [["scheduled", "late-000001"]]
