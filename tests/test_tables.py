import pytest
from pyspark.sql import functions as F

from starloom.plans.warehouse import FirstLoadRefused, Warehouse
from starloom.sources import storage
from starloom.sources.files import overwrite_parquet, read_table, scan_path_sql
from starloom.sources.tables import VersionedTable, append_rows, declare_table


def test_failed_write_leaves_published_version_readable(spark):
    table = VersionedTable(spark, storage.new_work_dir(spark, "vt") + "/t", "vt_test.t")
    table.write_and_publish(spark.range(5).withColumnRenamed("id", "x"), {"max_key": 4})
    failing = spark.range(3).withColumn("x", F.assert_true(F.col("id") < 0)).select("x")
    with pytest.raises(Exception):
        table.write_and_publish(failing)
    assert sorted(r.x for r in table.read().collect()) == [0, 1, 2, 3, 4]
    assert table.published().meta == {"max_key": 4}
    assert spark.table("vt_test.t").count() == 5


def test_scan_path_sql_reads_files_without_a_table(spark, sf001):
    path = storage.new_work_dir(spark, "layer") + "/carsales"
    overwrite_parquet(read_table(spark, sf001, "sale_records").select("Sale_ID", "Year"), path)
    got = scan_path_sql(spark, path, ["Year"]).agg(F.count("*")).first()[0]
    assert got == read_table(spark, sf001, "sale_records").count()


def test_first_load_onto_unpublished_data_is_refused(spark, sf001):
    root = storage.new_work_dir(spark, "refuse")
    sales = read_table(spark, sf001, "sale_records")
    overwrite_parquet(sales.limit(3), f"{root}/gold/factsales/v000001")
    wh = Warehouse(spark, root)
    with pytest.raises(FirstLoadRefused):
        wh.full_refresh(sales)
    wh.full_refresh(sales, full_refresh=True)
    assert wh.read_fact().count() == sales.count()


def test_gold_tables_are_registered_in_the_catalog(spark, sf001):
    sales = read_table(spark, sf001, "sale_records")
    wh = Warehouse(spark, storage.new_work_dir(spark, "catalog"), gold_schema="gold_catalog_test")
    wh.full_refresh(sales, full_refresh=True)
    for name in ("dim_branch", "dim_dealer", "dim_model", "dim_date", "factsales"):
        assert spark.catalog.tableExists(f"gold_catalog_test.{name}")
    assert spark.table("gold_catalog_test.dim_branch").count() == \
        sales.select("Branch_ID").where(F.col("Branch_ID").isNotNull()).distinct().count()
    assert spark.table("gold_catalog_test.factsales").count() == sales.count()


def test_declared_table_keeps_types_on_append(spark):
    path = storage.new_work_dir(spark, "declared") + "/t"
    declare_table(spark, "declared_test.t", "k BIGINT, name STRING", path)
    append_rows(spark, "declared_test.t", spark.createDataFrame([("a", 1)], "name string, k int"))
    assert spark.table("declared_test.t").schema.simpleString() == "struct<k:bigint,name:string>"
    assert [tuple(r) for r in spark.table("declared_test.t").collect()] == [(1, "a")]


def test_catalog_follows_a_batch_run(spark, sf001):
    from starloom.plans import star
    sales = read_table(spark, sf001, "sale_records")
    wh = Warehouse(spark, storage.new_work_dir(spark, "catalog-run"), gold_schema="gold_run_test")
    wh.run(sales, star.yearly_batches(sales)[:2])
    assert spark.table("gold_run_test.factsales").count() == wh.read_fact().count()
    assert spark.table("gold_run_test.dim_dealer").count() == wh.read_dimension(wh.dimensions[1]).count()
