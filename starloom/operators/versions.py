"""Row identity and versioning of extracted sales.

A sale (``Sale_ID``) can arrive several times: as an exact copy of an earlier
row, or as a restated version with a later ``updated_at``. Whole rows hardly
shrink before they meet the others of their key, so they are shuffled first and
reduced after: a task then holds one shuffle partition, whatever the size of the
files. Summaries of few columns are reduced on both sides of the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole rows that one task sorts when their number is known: some 100 MB.
ROWS_PER_TASK = 250_000


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, NULL equal to NULL.

    Versions that differ in any column are all kept.
    """
    return df.repartition(*df.columns).distinct()


def latest_versions(df: DataFrame, key: str = "Sale_ID", order: str = "updated_at",
                    within: str | None = None, n_rows: int = 0) -> DataFrame:
    """One row per ``key``: its row with the greatest ``order`` value.

    Arrival order is irrelevant. Rows that share ``key`` and ``order`` must be
    identical, so there is nothing to break a tie on. The versions of a key meet
    in one task, which sorts them, on disk if they are many, and keeps one row.
    ``within`` names a column that follows from ``key``, such as a range of it: each
    of its values then ends up in one task, ready to be written as one partition.
    With ``n_rows``, the number of rows, more rows make more tasks, not larger ones.
    """
    keys = [within, key] if within else [key]
    others = [c for c in df.columns if c not in keys]
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    dealt = [n_tasks] if n_tasks > df.sparkSession.sparkContext.defaultParallelism else []
    latest = df.repartition(*dealt, keys[0]).groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None,
                order: Sequence[str] | None = None) -> DataFrame:
    """Drop exact copies, or keep one row per ``keys``: the greatest under ``order``.

    ``order`` must make the choice total; ties on it are resolved by the
    greatest full row so the result never depends on partitioning.
    """
    if keys is None:
        return dedupe_exact(df)
    others = [c for c in df.columns if c not in keys]
    ranking = [F.col(c) for c in (order or [])] + [F.col(c) for c in others]
    best = df.groupBy(*keys).agg(
        F.max(F.struct(F.struct(*ranking).alias("_rank"), F.struct(*others).alias("_row"))).alias("_best"))
    return best.select(*keys, "_best._row.*").select(*df.columns)


def version_summary(df: DataFrame, key: str = "Sale_ID", order: str = "updated_at",
                    carry: Sequence[str] = ()) -> DataFrame:
    """Per ``key``: row count, distinct ``order`` values, first and last
    ``order`` and the ``carry`` columns of the first and last version.

    Two partial aggregations: first per (key, version), then per key, so
    exact repeats are reduced before the per-key shuffle.
    """
    per_version = df.groupBy(key, order).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.first(c, ignorenulls=False).alias(c) for c in carry])
    payload = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None)
    summary = per_version.groupBy(key).agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min(order).alias("first_" + order),
        F.max(order).alias("last_" + order),
        F.min_by(payload, F.col(order)).alias("_first"),
        F.max_by(payload, F.col(order)).alias("_last"),
    )
    cols = [key, "n_rows", "n_versions", "first_" + order, "last_" + order]
    cols += [F.col("_first." + c).alias("first_" + c) for c in carry]
    cols += [F.col("_last." + c).alias("last_" + c) for c in carry]
    return summary.select(*cols)
