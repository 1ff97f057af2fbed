"""A run lands a bounded number of batches at once."""

import pytest

from starloom.plans import warehouse
from starloom.plans.star import yearly_batches
from starloom.plans.warehouse import LoadStopped, Warehouse
from starloom.sources import storage
from starloom.sources.files import read_table


def test_restart_lands_only_batches_from_the_stopped_one_on(spark, sf001, monkeypatch):
    landed, land = [], Warehouse.land_together
    monkeypatch.setattr(warehouse, "MERGE_EVERY", 2)
    monkeypatch.setattr(Warehouse, "land_together", lambda wh, source, batches, low: (
        landed.append([batch_id for batch_id, _ in batches]) or land(wh, source, batches, low)))
    sales, root = read_table(spark, sf001, "sale_records"), storage.new_work_dir(spark, "batch-groups")
    batches = yearly_batches(sales)[:4]
    with pytest.raises(LoadStopped):
        Warehouse(spark, root).run(sales, batches, stop_after=(batches[1][0], "fact"))
    results = Warehouse(spark, root).run(sales, batches)
    first, second, third, fourth = [batch_id for batch_id, _ in batches]
    assert landed == [[first, second], [second, third], [fourth]]
    assert sum(r.rows for r in results[1:]) == sales.where(
        (sales.updated_at > batches[0][1]) & (sales.updated_at <= batches[3][1])).count()


def test_batches_are_landed_where_their_rows_are_read(spark, sf001):
    wh = Warehouse(spark, storage.new_work_dir(spark, "batch-files"))
    sales = read_table(spark, sf001, "sale_records")
    batches = yearly_batches(sales)[1:3]
    landed = wh.land_together(sales.repartition(3), batches, None)
    for batch_id, _ in batches:
        files = [name for name in storage.list_names(spark, f"{wh.bronze_path}/batch_id={batch_id}") if name.endswith(".parquet")]
        assert len(files) == 3 and landed[batch_id]["rows"] > 0
