"""Key checks for the loaded star, as queries that a load can fail on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(RuntimeError):
    """A loaded table breaks its key rules."""


def check_primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values that are NULL or repeated, with their row counts."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    null_key = F.lit(False)
    for c in cols:
        null_key = null_key | F.col(c).isNull()
    return counts.where(null_key | (F.col("n_rows") > 1))


def surrogate_key_report(dim: DataFrame, natural_key: str, surrogate: str, members: int) -> dict:
    """Key statistics of one dimension in a single aggregation pass.

    ``bad_keys`` counts rows whose surrogate key is NULL or shared with
    another row, or whose natural key is NULL or repeated.
    """
    sk = dim.groupBy(surrogate).agg(F.count(F.lit(1)).alias("_n"))
    nk = dim.groupBy(natural_key).agg(F.count(F.lit(1)).alias("_m"))
    flagged = (dim.join(sk, dim[surrogate].eqNullSafe(sk[surrogate]), "left").drop(sk[surrogate])
               .join(nk, dim[natural_key].eqNullSafe(nk[natural_key]), "left").drop(nk[natural_key]))
    bad = (F.col(surrogate).isNull() | (F.col("_n") > 1) | F.col(natural_key).isNull() | (F.col("_m") > 1))
    row = flagged.agg(
        F.count(F.lit(1)).alias("key_rows"),
        F.count_distinct(F.col(surrogate)).alias("distinct_keys"),
        F.min(surrogate).alias("min_key"),
        F.max(surrogate).alias("max_key"),
        F.sum(F.when(bad, 1).otherwise(0)).alias("bad_keys")).first()
    out = {"members": members, **row.asDict()}
    out["bad_keys"] = out["bad_keys"] or 0
    return out


def check_foreign_keys(fact: DataFrame, dims: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per dimension: fact rows, NULL keys and orphan keys (non-NULL keys
    without a dimension row).

    ``dims`` holds ``(label, dimension, surrogate)``. The fact is reduced to
    one row per distinct key and its count before each anti join, so the
    join sides are as small as the dimension.
    """
    reports = []
    for label, dim, surrogate in dims:
        per_key = fact.groupBy(surrogate).agg(F.count(F.lit(1)).alias("_n"))
        known = dim.select(F.col(surrogate).alias("_k")).distinct()
        flagged = per_key.join(known, per_key[surrogate] == known["_k"], "left")
        reports.append(flagged.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("fact_rows"),
            F.coalesce(F.sum(F.when(F.col(surrogate).isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col(surrogate).isNotNull() & F.col("_k").isNull(), F.col("_n"))),
                       F.lit(0)).alias("orphan_keys"))
            .select(F.lit(label).alias("dimension"), "fact_rows", "null_keys", "orphan_keys"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
