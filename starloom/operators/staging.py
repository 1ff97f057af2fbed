"""Cutting lineage without computing a plan twice.

``Dataset.checkpoint()`` runs the plan once to count it and then again to
write the checkpoint files. Two cheaper forms are used instead:

* ``stage``: write the rows as a Parquet table in the shared folder and read
  them back (one job). Row order across partitions is not kept.
* ``checkpoint_cached``: persist, checkpoint, unpersist, for the cases that
  need the partitions exactly as computed (ranges numbered by position);
  the checkpoint write then reads the cached blocks.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from starloom.sources import storage


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """The rows of ``df`` written to a fresh folder under the shared root
    and read back, with the same schema."""
    path = f"{storage.shared_root(df.sparkSession)}/starloom-staging/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_cached(df: DataFrame) -> DataFrame:
    """A reliable checkpoint that keeps partitions as computed and computes
    the plan once."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
