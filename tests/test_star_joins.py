"""Fact rows stay where they are when they are joined to the dimensions."""

import pytest

from starloom.plans import star
from starloom.plans.warehouse import Warehouse
from starloom.sources import storage
from starloom.sources.files import read_table


@pytest.fixture
def no_small_tables(spark):
    """No table is small enough for Spark to broadcast it by itself, as with many members."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_rows_are_not_shuffled_to_find_their_members(spark, sf001, no_small_tables):
    wh = Warehouse(spark, storage.new_work_dir(spark, "star-joins"))
    wh.full_refresh(read_table(spark, sf001, "sale_records"), full_refresh=True)
    for rows in (wh.keyed_rows(wh.silver.read()), wh.natural_fact(), wh.kpis(["BranchName"])):
        assert "BroadcastHashJoin" in _plan(rows) and "SortMergeJoin" not in _plan(rows)


def test_fact_rows_are_not_shuffled_to_find_their_month_and_branch(spark, sf001, no_small_tables):
    plan = _plan(star.kpi_by_branch_month_star(spark, sf001))
    assert plan.count("SortMergeJoin") == 1  # of date IDs with their months
