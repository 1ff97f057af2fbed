from starloom.plans.warehouse import MERGE_EVERY, Warehouse
from starloom.sources import storage
from starloom.sources.files import read_table


def test_fact_rows_of_several_batches_are_merged_at_once(spark, sf001, monkeypatch):
    wh, merges = Warehouse(spark, storage.new_work_dir(spark, "stream-merges")), []
    merge = wh.merge_fact
    monkeypatch.setattr(wh, "merge_fact", lambda rows, ids: merges.append(list(ids)) or merge(rows, ids))
    sales = read_table(spark, sf001, "sale_records")
    for year in (2019, 2020):
        rows = wh.land(sales.where(f"Year = {year}"), str(year))["rows"]
        wh.apply_landed(str(year), rows, merge_every=MERGE_EVERY)
    before = sorted(map(repr, wh.read_fact().collect()))
    wh.merge_added()
    assert merges == [["2019", "2020"]] and sorted(map(repr, wh.read_fact().collect())) == before
