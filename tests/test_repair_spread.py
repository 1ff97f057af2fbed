from pyspark.sql import functions as F

from starloom.plans.repair import repair_keys


def test_rows_that_need_no_repair_are_spread_over_the_tasks(spark):
    sales = spark.range(4000).select(
        F.col("id").alias("Sale_ID"), F.timestamp_seconds("id").alias("updated_at"), F.lit("b1").alias("Branch_ID"),
        F.lit("d1").alias("Dealer_ID"), F.lit("M-1").alias("Model_ID"), F.lit("Branch").alias("BranchName"), F.lit("Dealer").alias("DealerName"))
    catalog = spark.createDataFrame([("M-1",)], "Model_ID string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        tasks = repair_keys(sales, catalog).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert max(r["count"] for r in tasks) < 2000
