"""Dense, repeatable surrogate keys.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task. Instead, rows are range-partitioned on the ordering columns and
sorted within each range, the range is materialized with a checkpoint so
its boundaries cannot change between passes, and each row's number is the
count of rows in earlier ranges plus its position in its own range. The
only values that reach the driver are one count per range.

Small inputs (at most ``rows_per_range`` rows, established by a count) skip
the range sampling and checkpoint: a single sorted range already is the
global order.

Rows that are identical in every ordering column are interchangeable. For
inputs where such copies can be numerous (fact rows), ``number_rows``
collapses them into one row with a multiplicity first, numbers the distinct
rows by running sums, and expands each back into consecutive numbers in
bounded chunks spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.staging import checkpoint_cached

ROWS_PER_RANGE = 1_000_000
# Copies of one row are expanded at most this many per generated row.
EXPAND_CHUNK = 100_000


def max_key(dim: DataFrame, key: str) -> int:
    """The greatest surrogate key in use, 0 for an empty table."""
    return dim.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def running_totals(spark: SparkSession, sizes: Mapping[int, int]) -> DataFrame:
    """``_range`` and ``_before``: how many rows the ranges ahead of it hold. One
    short row per range, so the table can be broadcast whatever the data size."""
    ranges = sorted(sizes)
    before = list(accumulate((sizes[r] for r in ranges), initial=0))[:-1]
    return spark.createDataFrame(pa.table({"_range": pa.array(ranges, pa.int32()),
                                           "_before": pa.array(before, pa.int64())}))


def _ordered_ranges(df: DataFrame, order: Sequence[Column], n_rows: int, rows_per_range: int,
                    size: Column) -> DataFrame:
    """``df`` sorted within ranges of ``order``. Each row gets its ``_range``, its
    ``_position`` there, from 0, and ``_before``, the total ``size`` of the ranges ahead."""
    n_ranges = max(1, math.ceil(n_rows / rows_per_range))
    if n_ranges == 1:
        ranged = df.repartition(1).sortWithinPartitions(*order)
    else:
        ranged = checkpoint_cached(df.repartitionByRange(n_ranges, *order).sortWithinPartitions(*order))
    ranged = ranged.withColumns({
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)})
    if n_ranges == 1:
        return ranged.withColumn("_before", F.lit(0).cast("long"))
    sizes = dict(ranged.groupBy("_range").agg(size).collect())
    return ranged.join(F.broadcast(running_totals(df.sparkSession, sizes)), "_range")


def assign_keys(df: DataFrame, order: Sequence[str | Column], key: str, base: int = 0,
                rows_per_range: int = ROWS_PER_RANGE, n_rows: int | None = None,
                at_most: int | None = None) -> DataFrame:
    """Add ``key`` = base + 1, base + 2, ... in ``order``, which must be total
    over the rows (for instance a unique natural key).

    ``n_rows`` is the row count if known. ``at_most`` is a known upper bound
    on it (such as the size of the batch the rows come from): when it fits
    in one range, the rows are numbered in one sorted range without being
    counted first.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if n_rows is None and at_most is not None and at_most <= rows_per_range:
        one_range = df.repartition(1).sortWithinPartitions(*order_cols)
        return one_range.withColumn(key, F.lit(base) + F.monotonically_increasing_id() + F.lit(1))
    if n_rows is None:
        n_rows = df.count()
    if n_rows == 0:
        return df.withColumn(key, F.lit(None).cast("long")).limit(0)
    ranged = _ordered_ranges(df, order_cols, n_rows, rows_per_range, F.count(F.lit(1)))
    return ranged.select(*df.columns, (F.lit(base) + F.col("_before") + F.col("_position") + F.lit(1)).alias(key))


def number_rows(df: DataFrame, order: Sequence[str], key: str, base: int = 0,
                rows_per_range: int = ROWS_PER_RANGE, expand_chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Number every row of ``df`` from base + 1 in ascending ``order`` (NULLs
    first). ``order`` must cover all columns, so rows that tie are copies.
    """
    if sorted(order) != sorted(df.columns):
        raise ValueError("number_rows needs an order over all columns")
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    counted = df.groupBy(*order).agg(F.count(F.lit(1)).alias("_copies"))
    n_distinct, max_copies = counted.agg(F.count(F.lit(1)), F.max("_copies")).first()
    if n_distinct == 0:
        return df.withColumn(key, F.lit(None).cast("long")).limit(0)
    ranged = _ordered_ranges(counted, order_cols, n_distinct, rows_per_range, F.sum("_copies"))
    within = (Window.partitionBy("_range").orderBy("_position")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    started = ranged.withColumn("_first", F.lit(base) + F.col("_before")
                                + F.sum("_copies").over(within) - F.col("_copies") + F.lit(1))
    # Split each row's copies into chunks of at most ``expand_chunk``; the
    # chunk rows are spread round-robin before they are expanded.
    chunks = (started
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.floor((F.col("_copies") - 1) / expand_chunk))))
              .withColumn("_lo", F.col("_first") + F.col("_chunk") * expand_chunk)
              .withColumn("_hi", F.least(F.col("_first") + F.col("_copies") - 1,
                                         F.col("_lo") + expand_chunk - 1)))
    if max_copies > expand_chunk:
        chunks = chunks.repartition(math.ceil(n_distinct / rows_per_range))
    expanded = chunks.withColumn(key, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
    return expanded.select(*df.columns, key)
