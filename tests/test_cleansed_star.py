"""The star of cleansed sales: its rows, and sales restated, invalidated and replayed."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.plans import cleansed_star
from starloom.plans.dimensions import DIM_BRANCH
from starloom.schema import SALE_SCHEMA
from starloom.sources import storage
from tests.helpers import assert_same_rows, duck


def test_cleansed_star_matches_reference_sql(spark, odd):
    assert_same_rows(cleansed_star.load_cleansed_star(spark, odd), duck(odd), cleansed_star.LOAD_CLEANSED_STAR_SQL)


def _sale(sale_id, month, revenue, branch="B1", name="North"):
    """A made-up version of a sale, updated on the first of a month."""
    at = dt.datetime(2021, month, 1)
    return (sale_id, branch, "D1", "Arc-M1", revenue, 2, "T1", 5, 1, 2021, name, "Hale", "Arc", at, at)


def test_sales_are_restated_invalidated_and_replayed_in_any_order(spark):
    aliases = spark.createDataFrame([("Arc", "Arc")], "raw_label string, canonical_label string")
    star = cleansed_star.CleansedStar(spark, storage.new_work_dir(spark, "restate"), aliases, ids_per_partition=10)
    batches = {"1": [_sale(1, 1, "100"), _sale(2, 1, "200"), _sale(25, 1, "n/a"), _sale(-3, 1, "5")],
               "2": [_sale(1, 2, "110", name=" north  one"), _sale(2, 2, None), _sale(25, 2, "250", "A0", "South")],
               "3": [_sale(2, 3, "230", name="North one")]}

    def load(batch_id):
        star.load_batch(spark.createDataFrame(batches[batch_id], SALE_SCHEMA), batch_id)

    def sales():
        return {r.Sale_ID: (r.Revenue, r.BranchName) for r in star.read().collect()}

    load("1")
    assert sales() == {1: (100, "NORTH"), 2: (200, "NORTH"), -3: (5, "NORTH")}
    load("2")  # sale 2 is invalid now, 25 is valid, and the branch has another name
    second = {1: (110, "NORTH ONE"), 25: (250, "SOUTH"), -3: (5, "NORTH ONE")}
    assert sales() == second
    keys = star.gold.read_dimension(DIM_BRANCH).collect()
    assert sorted(map(tuple, keys)) == [("A0", "SOUTH", 2), ("B1", "NORTH ONE", 1)]
    load("1")  # older versions and names come back, and change nothing
    load("2")
    assert sales() == second and sorted(star.gold.read_dimension(DIM_BRANCH).collect()) == sorted(keys)
    assert {(r.Sale_ID, *r.reasons) for r in star.quarantine().collect()} == {(25, "bad_revenue"), (2, "bad_revenue")}
    load("3")
    assert sales() == {**second, 2: (230, "NORTH ONE")}
    plan = star.fact.touched_by(star.fact.read().where(F.col("Sale_ID") == 1))._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan


def test_a_run_rewrites_the_stored_sales_once_for_all_its_batches(spark, monkeypatch):
    aliases = spark.createDataFrame([("Arc", "Arc")], "raw_label string, canonical_label string")
    star = cleansed_star.CleansedStar(spark, storage.new_work_dir(spark, "merge-once"), aliases, ids_per_partition=10)
    sales = spark.createDataFrame([_sale(1, 1, "100"), _sale(2, 1, "200"), _sale(1, 2, "110"), _sale(25, 3, "5"),
                                   _sale(2, 3, "n/a")], SALE_SCHEMA)
    written, replace = [], star.fact.replace
    monkeypatch.setattr(star.fact, "replace", lambda *args, **kwargs: written.append(replace(*args, **kwargs)))
    star.run(sales, [(str(month), dt.datetime(2021, month, 15, tzinfo=dt.timezone.utc)) for month in (1, 2, 3)])
    assert {r.Sale_ID: r.Revenue for r in star.read().collect()} == {1: 110, 25: 5}
    assert len(written) == 1
