"""Reruns keep all rows, stopped first loads can go on, and broken keys fail a load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import incremental
from starloom.plans.quality import IntegrityError
from starloom.plans.dimensions import DIM_BRANCH, STAR_DIMENSIONS
from starloom.plans.warehouse import PENDING_MERGE, STEPS, LoadStopped, Warehouse
from starloom.sources import storage
from starloom.sources.files import read_bronze, read_bronze_batch, read_table

UTC = dt.timezone.utc
FIRST, SECOND = dt.datetime(2020, 1, 1, tzinfo=UTC), dt.datetime(2021, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def sales(spark, sf001):
    return read_table(spark, sf001, "sale_records")


def _with_late_row(sales):
    """The sales and one made-up row that arrived late in the second batch."""
    row = sales.where((F.col("updated_at") > F.lit(FIRST)) & (F.col("updated_at") <= F.lit(SECOND))).limit(1)
    return sales.unionByName(row.withColumn("Sale_ID", F.lit(-1).cast("long")))


def test_a_rerun_batch_keeps_its_rows_and_takes_new_ones(spark, sales):
    root = storage.new_work_dir(spark, "rerun")
    store = incremental.WatermarkStore(spark, f"{root}/log")

    def ingest(source, batch, high):
        return incremental.ingest_batch(spark, source, f"{root}/bronze", store, "sales", batch, high).count()

    ingest(sales, "a", FIRST)
    before = ingest(sales, "b", SECOND)
    assert before > 1
    assert ingest(_with_late_row(sales), "b", SECOND) == before + 1
    assert ingest(_with_late_row(sales), "b", SECOND) == before + 1


def test_the_warehouse_reruns_a_batch_over_its_own_range(spark, sales):
    warehouse = Warehouse(spark, storage.new_work_dir(spark, "rerun"))
    warehouse.run(sales, [("a", FIRST), ("b", SECOND)])
    before = read_bronze_batch(spark, warehouse.bronze_path, "b").count()
    again = Warehouse(spark, warehouse.root)
    assert again.load_batch(_with_late_row(sales), "b", SECOND).rows == before + 1
    assert [result.rows for result in again.run(sales, [("a", FIRST), ("b", SECOND)])] == [0, 0]


def test_a_first_load_stopped_before_it_was_published_goes_on(spark, sales):
    warehouse = Warehouse(spark, storage.new_work_dir(spark, "stopped"))
    with pytest.raises(LoadStopped):
        warehouse.load_batch(sales, "a", FIRST, stop_after=("a", "bronze"))
    warehouse.silver.write(sales.limit(1))  # a version that no reader will see
    resumed = Warehouse(spark, warehouse.root)
    assert resumed.load_batch(sales, "a", FIRST).rows > 1
    assert resumed.read_fact().count() > 1


def test_broken_keys_fail_the_load(spark, sales):
    warehouse = Warehouse(spark, storage.new_work_dir(spark, "broken"))
    warehouse.full_refresh(sales, full_refresh=True)
    warehouse.verify_keys(sales)
    warehouse.verify_foreign_keys()
    table, branches = warehouse.dimension_table(DIM_BRANCH), warehouse.read_dimension(DIM_BRANCH)
    key = DIM_BRANCH.surrogate
    table.write_and_publish(branches.withColumn(key, F.when(F.col(key) == 2, 1).otherwise(F.col(key))))
    with pytest.raises(IntegrityError, match="surrogate"):
        warehouse.verify_keys(sales)
    with pytest.raises(IntegrityError, match="without a dimension row"):
        warehouse.verify_foreign_keys()


YEARS = [(str(year), dt.datetime(year + 1, 1, 1, tzinfo=UTC)) for year in range(2018, 2021)]


def _state(warehouse):
    """All that a load leaves: fact, dimensions, bronze rows per batch and watermark."""
    tables = [warehouse.read_fact(), *(warehouse.read_dimension(spec) for spec in STAR_DIMENSIONS),
              read_bronze(warehouse.spark, warehouse.bronze_path).groupBy("batch_id").count()]
    return [sorted(map(repr, table.collect())) for table in tables], warehouse.watermarks.current("sale_records")


@pytest.fixture(scope="module")
def one_by_one(spark, sales):
    warehouse = Warehouse(spark, storage.new_work_dir(spark, "one-by-one"))
    for batch_id, high in YEARS:
        warehouse.load_batch(sales, batch_id, high)
    return _state(warehouse)


@pytest.mark.parametrize("step", STEPS)
def test_a_run_stopped_after_any_step_ends_like_batches_loaded_one_by_one(spark, sales, one_by_one, step):
    warehouse = Warehouse(spark, storage.new_work_dir(spark, "stopped"))
    with pytest.raises(LoadStopped, match=f"after {step} of batch 2019"):
        warehouse.run(sales, YEARS, stop_after=("2019", step))
    assert [batch for batch, _ in warehouse.watermarks.log("sale_records")] == (
        ["2018", "2019"] if step == "watermark" else ["2018"])
    resumed = Warehouse(spark, warehouse.root)
    resumed.run(sales, YEARS)
    assert _state(resumed) == one_by_one


@pytest.mark.parametrize("stop", ["before", "halfway"])
def test_a_merge_stopped_while_it_replaces_partitions_loses_nothing(spark, sales, one_by_one, monkeypatch, stop):
    warehouse = Warehouse(spark, storage.new_work_dir(spark, "merge"))
    warehouse.run(sales, YEARS[:-1])
    finish = Warehouse._finish_merge

    def interrupted(self, path):
        pending = storage.read_text(spark, f"{path}/{PENDING_MERGE}")
        if not pending:
            return
        if stop == "halfway":  # the folder of one touched partition is gone, its new files are not there yet
            lost = next(name for name in storage.list_names(spark, pending) if name.startswith("date_bucket="))
            storage.remove_scratch(spark, f"{path}/{lost}")
        raise OSError("stopped")

    monkeypatch.setattr(Warehouse, "_finish_merge", interrupted)
    with pytest.raises(OSError, match="stopped"):
        warehouse.load_batch(sales, *YEARS[-1])
    assert sorted(map(repr, warehouse.read_fact().collect())) == one_by_one[0][0]
    monkeypatch.setattr(Warehouse, "_finish_merge", finish)
    resumed = Warehouse(spark, warehouse.root)
    resumed.run(sales, YEARS)
    assert _state(resumed) == one_by_one
