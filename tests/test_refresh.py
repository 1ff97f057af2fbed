"""A full refresh rebuilds the star from bronze and replaces it as one."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.plans.dimensions import STAR_DIMENSIONS
from starloom.plans.warehouse import Warehouse
from starloom.schema import SALE_COLUMNS
from starloom.sources import storage
from starloom.sources.files import read_bronze, read_table
from starloom.sources.tables import SharedPointer

UTC = dt.timezone.utc
BATCHES = [(str(year), dt.datetime(year + 1, 1, 1, tzinfo=UTC)) for year in range(2018, 2021)]
IDS = [spec.source_key for spec in STAR_DIMENSIONS]


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _star(warehouse):
    return [_rows(warehouse.read_fact()), *(_rows(warehouse.read_dimension(spec)) for spec in STAR_DIMENSIONS)]


def _loaded(spark, sales, batches):
    warehouse = Warehouse(spark, storage.new_work_dir(spark, "refresh"))
    warehouse.run(sales, batches)
    return warehouse


def test_batches_go_on_after_a_refresh_and_bronze_holds_each_row_once(spark, sf001):
    sales = read_table(spark, sf001, "sale_records")
    warehouse = _loaded(spark, sales, BATCHES[:2])
    early = sales.where(F.col("updated_at") <= F.lit(BATCHES[1][1]))
    warehouse.full_refresh(full_refresh=True)
    assert warehouse.read_fact().count() == early.count()
    warehouse.full_refresh(early, full_refresh=True)  # nothing that bronze lacks
    after = Warehouse(spark, warehouse.root)
    after.run(sales, BATCHES)

    taken = sales.where(F.col("updated_at") <= F.lit(BATCHES[2][1]))
    assert _rows(read_bronze(spark, after.bronze_path).select(*SALE_COLUMNS)) == _rows(taken.select(*SALE_COLUMNS))
    assert after.watermarks.current("sale_records") == taken.agg(F.max("updated_at")).first()[0].astimezone(UTC)
    want = [tuple(r) for r in taken.select(*IDS, "Units_Sold", F.col("updated_at") > F.lit(BATCHES[1][1])).collect()]
    newest = {row[:4] for row in want if row[-1]}
    assert _rows(after.natural_fact().select(*IDS, "Units_Sold")) == Counter(
        row[:-1] for row in want if row[-1] or row[:4] not in newest)
    after.verify_keys(taken)
    after.verify_foreign_keys()


def test_a_refresh_brings_in_rows_that_no_batch_took(spark, odd):
    sales = read_table(spark, odd, "sale_records")
    warehouse = _loaded(spark, sales, BATCHES[:1])
    warehouse.full_refresh(sales, full_refresh=True)
    assert read_bronze(spark, warehouse.bronze_path).count() == warehouse.read_fact().count() == sales.count()


@pytest.mark.parametrize("written", [0, 0.5])
def test_a_refresh_stopped_while_it_publishes_leaves_the_old_star(spark, sf001, monkeypatch, written):
    sales = read_table(spark, sf001, "sale_records")
    warehouse = _loaded(spark, sales, BATCHES[:1])
    before, write = _star(warehouse), storage.write_text

    def interrupted(session, path, text):
        if path.startswith(warehouse.published.folder):
            if written:
                write(session, path, text[:int(len(text) * written)])
            raise OSError("stopped")
        write(session, path, text)

    monkeypatch.setattr(storage, "write_text", interrupted)
    with pytest.raises(OSError, match="stopped"):
        warehouse.full_refresh(sales, full_refresh=True)
    monkeypatch.setattr(storage, "write_text", write)
    resumed = Warehouse(spark, warehouse.root)
    assert _star(resumed) == before
    resumed.full_refresh(sales, full_refresh=True)
    assert resumed.read_fact().count() == sales.count()


def test_fact_rows_that_waited_for_the_old_fact_are_not_added_to_the_new_one(spark, sf001, monkeypatch):
    sales = read_table(spark, sf001, "sale_records")
    warehouse = _loaded(spark, sales, BATCHES[:1])
    monkeypatch.setattr(Warehouse, "merge_added", lambda self: None)  # as if stopped before
    warehouse.run(sales, BATCHES[:2])
    warehouse.full_refresh(sales, full_refresh=True)
    assert warehouse.read_fact().count() == sales.count()


def test_a_shared_pointer_keeps_the_entries_of_other_tables(spark):
    pointer = SharedPointer(spark, storage.new_work_dir(spark, "pointer"))
    assert pointer.read() == {}
    pointer.update({"a": {"version": "1"}, "b": {"version": "1"}})
    pointer.update({"a": {"version": "2"}})
    assert SharedPointer(spark, pointer.folder).read() == {"a": {"version": "2"}, "b": {"version": "1"}}
