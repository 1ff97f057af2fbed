"""Partitioned Parquet tables whose partitions are replaced as one.

Overwriting several partitions is not atomic: a stop in between leaves some new, some
old and some gone. So the new partitions are stored apart first and recorded in a
small file of the table. From then on readers take them from there, and whoever
writes next puts them in place, which can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.merge import replace_by_keys
from starloom.sources import storage
from starloom.sources.tables import rebalanced

#: Names the stored partitions that are still to be put in place.
PENDING = "_pending_merge"


class PartitionedTable:
    """A table under ``path`` with a declared ``schema``, partitioned by the columns
    ``partition_by``. ``scratch`` is a folder beside it for partitions on their way."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str], scratch: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.partition_by, self.scratch = list(partition_by), scratch

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def pending(self) -> str | None:
        return storage.read_text(self.spark, f"{self.path}/{PENDING}") or None

    def read(self) -> DataFrame:
        """All rows, with those partitions that are recorded but not yet in place."""
        pending = self.pending()
        rows = self._scan(self.path)
        return rows if pending is None else replace_by_keys(rows, self._scan(pending), self.partition_by)

    def prepare(self, rows: DataFrame, balance: bool = True) -> str:
        """Store ``rows``, whole partitions, apart and record them. Returns where. Rows
        that lie by partition already need no ``balance``."""
        apart = f"{self.scratch}/{uuid.uuid4().hex}"
        (rebalanced(rows, self.partition_by) if balance else rows).write.partitionBy(*self.partition_by).parquet(apart)
        storage.write_text(self.spark, f"{self.path}/{PENDING}", apart)
        return apart

    def finish(self) -> None:
        """Put recorded partitions in place. Doing it again changes nothing."""
        pending = self.pending()
        if pending is None:
            return
        (self._scan(pending).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by).parquet(self.path))
        storage.write_text(self.spark, f"{self.path}/{PENDING}", "")

    def replace(self, rows: DataFrame, balance: bool = True) -> None:
        """Replace the partitions that ``rows`` fall in by ``rows``."""
        apart = self.prepare(rows, balance)
        self.finish()
        storage.remove_scratch(self.spark, apart)

    def touched_by(self, batch: DataFrame) -> DataFrame:
        """The stored rows of the partitions that ``batch`` has rows in. Partition values
        are numbers, never NULL. They are found by a join whose result prunes the scan
        while it runs, so none is listed in the plan."""
        touched = batch.select(*self.partition_by).distinct()
        for column in self.partition_by:
            touched = touched.where(F.col(column) > -(1 << 62))  # Spark prunes by filtered sides only
        rows = self.read()
        return rows.join(F.broadcast(touched), self.partition_by, "left_semi").select(*rows.columns)
