"""Upserts expressed as joins, for tables stored as plain Parquet.

A Type 1 upsert keeps the target rows the source does not mention and
replaces or adds the rest: ``target LEFT ANTI source`` united with
``source``. No per-column ``coalesce`` is used, so an update to NULL sticks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def scd1_upsert(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Matched rows take every source value, unmatched source rows are added
    and other target rows stay. ``source`` must be unique on ``on``.
    """
    keep = target.join(source.select(*on), list(on), "left_anti")
    return keep.unionByName(source.select(*target.columns))


def replace_by_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact merge: the batch's rows replace every target row with the same
    ``keys`` (NULL equal to NULL); other target rows stay.

    Measures are replaced, never added, so applying the same batch twice
    gives the same table.
    """
    batch_keys = batch.select(*[F.col(k).alias(k) for k in keys]).distinct()
    keep = target.join(batch_keys, null_safe_condition(target, batch_keys, keys), "left_anti")
    return keep.unionByName(batch.select(*target.columns))


def union_members(old: DataFrame, new: DataFrame) -> DataFrame:
    """Existing and newly keyed members together, duplicates kept."""
    return old.unionByName(new)


def empty_like(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """A typed, zero-row frame with the chosen columns of ``df``."""
    cols = list(columns) if columns is not None else df.columns
    return df.select(*cols).limit(0)
