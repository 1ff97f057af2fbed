"""Type 1 dimensions with dense surrogate keys.

One declarative spec per dimension replaces four near-identical loaders.
A refresh takes a batch of silver rows and the published dimension:

1. incoming members: one row per non-NULL natural key in the batch, whose
   attributes come from its row with the greatest ``updated_at`` (ties go
   to the greatest attribute tuple, NULL lowest);
2. members already present keep their key and take the incoming attributes,
   NULL included, unless those stored are from a later time;
3. new members get keys ``max + 1, max + 2, ...`` in natural-key order;
4. members the batch does not mention stay as they are.

Keys are never changed or reused, and replaying a batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import ROWS_PER_RANGE, assign_keys
from starloom.operators.staging import stage

#: The time of a stored member's attributes.
AS_OF = "as_of"


@dataclass(frozen=True)
class DimensionSpec:
    """How one Type 1 dimension is built from silver."""
    name: str                      # table name, e.g. "dim_branch"
    source_key: str                # natural key column in silver
    key_column: str                # natural key column in the dimension
    surrogate: str                 # surrogate key column
    attributes: tuple[str, ...] = ()   # silver columns kept as attributes
    label: str = ""                # short name used in reports

    @property
    def columns(self) -> list[str]:
        return [self.key_column, *self.attributes, self.surrogate]


DIM_MODEL = DimensionSpec("dim_model", "Model_ID", "Model_Id", "dim_model_key", ("Model_Category",), "model")
DIM_BRANCH = DimensionSpec("dim_branch", "Branch_ID", "Branch_Id", "dim_branch_key", ("BranchName",), "branch")
DIM_DEALER = DimensionSpec("dim_dealer", "Dealer_ID", "Dealer_Id", "dim_dealer_key", ("DealerName",), "dealer")
DIM_DATE = DimensionSpec("dim_date", "Date_ID", "Date_Id", "dim_date_key", (), "date")

STAR_DIMENSIONS = (DIM_BRANCH, DIM_DEALER, DIM_MODEL, DIM_DATE)


def incoming_members(spec: DimensionSpec, silver: DataFrame, order: str = "updated_at",
                     dated: bool = False) -> DataFrame:
    """One row per non-NULL natural key of the batch with its latest attributes,
    and if ``dated`` with their time, ``AS_OF``.

    Rows are reduced to the latest time of each attribute tuple first. There are few
    of those, and hashing finds them without sorting the batch.
    """
    rows = silver.where(F.col(spec.source_key).isNotNull())
    if not spec.attributes:
        return rows.select(F.col(spec.source_key).alias(spec.key_column)).distinct()
    named = rows.groupBy(spec.source_key, *spec.attributes).agg(F.max(order).alias(AS_OF))
    latest = named.groupBy(spec.source_key).agg(
        F.max(F.struct(AS_OF, *[F.col(a) for a in spec.attributes])).alias("_latest"))
    return latest.select(F.col(spec.source_key).alias(spec.key_column),
                         *[F.col("_latest." + a).alias(a) for a in (*spec.attributes, *[AS_OF] * dated)])


def refresh_dimension(spec: DimensionSpec, incoming: DataFrame, current: DataFrame | None,
                      max_key: int, rows_per_range: int = ROWS_PER_RANGE,
                      at_most: int | None = None) -> tuple[DataFrame, int | None]:
    """The refreshed dimension and its new greatest key, by one join.

    Attributes with a time replace only older ones, so dated batches may come in any
    order; without times the incoming ones always win. When ``at_most`` (an upper
    bound on the number of incoming members, such as the batch's row count) and the
    members known so far fit in one key range, one sort numbers the new members
    behind the others, and the new greatest key is returned as None: read it from
    the written table instead.
    """
    dated = AS_OF in incoming.columns
    values = [*[AS_OF] * dated, *spec.attributes]
    columns = [*spec.columns, *[AS_OF] * dated]
    key, surrogate = spec.key_column, spec.surrogate
    if current is None:
        merged = incoming.withColumn(surrogate, F.lit(None).cast("long")).select(*columns)
    else:
        if dated and AS_OF not in current.columns:
            current = current.withColumn(AS_OF, F.lit(None).cast("timestamp"))

        def packed(name: str):  # never NULL for a member of that side
            return F.struct(F.lit(True).alias("member"), *values).alias(name)

        old = current.select(F.col(key).alias("_key"), surrogate, packed("_old"))
        joined = incoming.select(key, packed("_new")).join(old, F.col(key) == F.col("_key"), "full")
        taken = F.greatest("_new", "_old") if dated else F.coalesce("_new", "_old")
        merged = joined.select(F.coalesce(key, "_key").alias(key), surrogate, taken.alias("_taken")).select(
            key, surrogate, *[F.col("_taken")[v].alias(v) for v in values]).select(*columns)
    if at_most is not None and max_key + at_most <= rows_per_range:
        order = [F.col(surrogate).asc_nulls_last(), F.col(key)]
        numbered = assign_keys(merged, order, "_number", rows_per_range=rows_per_range, at_most=max_key + at_most)
        return numbered.withColumn(surrogate, F.coalesce(surrogate, "_number")).select(*columns), None
    merged = stage(merged, spec.name)
    new = merged.where(F.col(surrogate).isNull()).drop(surrogate)
    n_new = new.count()
    keyed = assign_keys(new, [key], surrogate, max_key, rows_per_range=rows_per_range, n_rows=n_new)
    return merged.where(F.col(surrogate).isNotNull()).unionByName(keyed), max_key + n_new


def build_dimension(spec: DimensionSpec, silver: DataFrame,
                    rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """A dimension built from scratch: keys 1..N in natural-key order."""
    result, _ = refresh_dimension(spec, incoming_members(spec, silver), None, 0, rows_per_range)
    return result

