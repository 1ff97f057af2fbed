"""Continuous warehouse load: every landing micro-batch is landed in bronze
under its epoch, built into silver, upserted into the four dimensions and
merged into the fact, with the same steps as a watermark batch.

All steps can be repeated, so a micro-batch retried after a failure gives
the same tables; the stream's checkpoint makes sure no file is skipped. Fact rows
of several micro-batches are merged at once, since each merge rewrites what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.warehouse import MERGE_EVERY, Warehouse


def run_star_stream(spark: SparkSession, stream: DataFrame, warehouse: Warehouse, checkpoint_dir: str) -> None:
    """Load every available landing micro-batch into the warehouse, then stop."""
    def process(batch: DataFrame, epoch: int) -> None:
        batch_id = f"epoch-{epoch:08d}"
        metrics = warehouse.land(batch, batch_id)
        if metrics["rows"]:
            warehouse.apply_landed(batch_id, metrics["rows"], merge_every=MERGE_EVERY)

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    warehouse.merge_added()
