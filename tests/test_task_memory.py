"""Whole rows are not gathered in memory before the shuffle."""

import pytest

from starloom.operators import versions
from starloom.operators.versions import dedupe_exact, latest_versions
from starloom.plans.audits import master_name_mismatches, scd1_changes_per_batch
from starloom.sources.files import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("reduce", [dedupe_exact, latest_versions])
def test_rows_are_shuffled_before_they_are_reduced(spark, sf001, reduce):
    plan = _plan(reduce(read_table(spark, sf001, "sale_records")))
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")


@pytest.mark.parametrize("audit", [master_name_mismatches, scd1_changes_per_batch])
def test_names_are_reduced_by_hashing_before_the_latest_is_taken(spark, sf001, audit):
    assert "partial_max(updated_at" in _plan(audit(spark, sf001))


def test_more_rows_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 10)
    rows = spark.range(400).selectExpr("id % 200 AS Sale_ID", "id AS updated_at", "'x' AS name")
    latest = latest_versions(rows, n_rows=400)
    assert latest.rdd.getNumPartitions() == 40
    assert sorted(r.updated_at for r in latest.collect()) == list(range(200, 400))
