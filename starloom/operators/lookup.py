"""Joins against reference and dimension tables.

Lookup sides are unique on their key. When a side's row count is known to be
small (reference tables of fixed size) it is broadcast behind an explicit
check; otherwise the join is left to adaptive execution, which broadcasts at
run time only when the measured side is under the broadcast threshold and
otherwise splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast outright only below this many rows.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(side: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, n_rows: int | None = None) -> DataFrame:
    """Mark ``side`` for broadcast if it has at most ``row_limit`` rows.

    Unless ``n_rows`` is known, the count is one cheap action over a small table; a
    side that turns out larger is joined by the normal shuffle path instead.
    """
    if (side.limit(row_limit + 1).count() if n_rows is None else n_rows) <= row_limit:
        return F.broadcast(side)
    return side


def lookup_join(df: DataFrame, side: DataFrame, on: Column | str | Sequence[str],
                how: str = "left", row_limit: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left join ``df`` to a lookup ``side`` that is unique on the join key."""
    if row_limit is not None:
        side = bounded_broadcast(side, row_limit)
    return df.join(side, on, how)


def enrich_join(sales: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, Sequence[str]]]) -> DataFrame:
    """Attach attributes from several lookups, keeping every sale.

    Each lookup is ``(table, table_key, sales_key, attributes)``. NULL or
    unmatched keys give NULL attributes.
    """
    out = sales
    for i, (table, table_key, sales_key, attributes) in enumerate(lookups):
        k = f"_lk{i}"
        side = table.select(F.col(table_key).alias(k), *[F.col(a) for a in attributes])
        out = lookup_join(out, side, out[sales_key] == side[k], row_limit=None).drop(k)
    return out


def lookup_keys(src: DataFrame, dim: DataFrame, natural_key: str, surrogate: str) -> DataFrame:
    """Attach the current surrogate key, or NULL, to each incoming member."""
    return src.join(dim.select(natural_key, surrogate), natural_key, "left")


def star_join_left(facts: DataFrame, dims: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Swap natural keys for surrogate keys; unmatched rows keep a NULL key.

    ``dims`` holds ``(dimension, dimension_key_column, fact_key_column,
    surrogate_column)``. Equality is plain ``=``, so NULL keys never match.
    """
    out = facts
    for i, (dim, dim_key, fact_key, surrogate) in enumerate(dims):
        k = f"_dk{i}"
        side = dim.select(F.col(dim_key).alias(k), F.col(surrogate))
        out = out.join(side, out[fact_key] == side[k], "left").drop(k)
    return out


def star_join_inner(facts: DataFrame, dims: Sequence[tuple[DataFrame, Column | str, str, str]]) -> DataFrame:
    """Resolve keys by inner joins; a row missing any dimension is dropped.

    ``dims`` holds ``(dimension, fact_expression, dimension_column, surrogate)``.
    """
    out = facts
    for i, (dim, fact_expr, dim_col, surrogate) in enumerate(dims):
        k = f"_ik{i}"
        expr = F.col(fact_expr) if isinstance(fact_expr, str) else fact_expr
        out = out.withColumn(k, expr)
        side = dim.select(F.col(dim_col).alias(k + "d"), F.col(surrogate))
        out = out.join(side, out[k] == side[k + "d"], "inner").drop(k, k + "d")
    return out
