from starloom.sources import storage
from starloom.sources.files import land_bronze


def test_rows_are_landed_where_they_are_read(spark):
    path = storage.new_work_dir(spark, "land-files")
    land_bronze(spark.range(0, 400, 1, 4), path, "one")
    files = [name for name in storage.list_names(spark, f"{path}/batch_id=one") if name.endswith(".parquet")]
    assert len(files) == 4 and spark.read.parquet(path).count() == 400
