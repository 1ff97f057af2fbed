"""Cleansing steps between bronze and silver.

Each step is a ``DataFrame -> DataFrame`` function over named columns and is
opt-in: the plain silver build applies none of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import model_category, normalize_name, parse_whole_number, sale_date
from starloom.operators.lookup import lookup_join


def drop_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Remove rows where any ``required`` column is NULL (blank text is kept)."""
    return df.na.drop(how="any", subset=list(required))


def impute_mode(df: DataFrame, column: str, by: str, flag: str) -> DataFrame:
    """Fill NULL ``column`` values with the most frequent non-NULL value of the
    same ``by`` group (ties go to the smaller value) and flag filled rows.

    The mode table has one row per group. Counting happens per (group, value)
    with map-side partial aggregation, so a hot group costs no more than any
    other; adaptive execution broadcasts the mode table when it is small.
    """
    counts = (df.where(F.col(by).isNotNull() & F.col(column).isNotNull())
              .groupBy(by, column).agg(F.count(F.lit(1)).alias("_n")))
    modes = counts.groupBy(by).agg(
        F.max(F.struct(F.col("_n"), (-F.col(column)).alias("_neg"))).alias("_best"))
    modes = modes.select(F.col(by).alias("_by"), (-F.col("_best._neg")).alias("_mode"))
    joined = df.join(modes, df[by] == modes["_by"], "left")
    filled = F.coalesce(F.col(column), F.col("_mode"))
    return (joined.withColumn(flag, F.col(column).isNull() & F.col("_mode").isNotNull())
            .withColumn(column, filled.cast(df.schema[column].dataType))
            .drop("_by", "_mode"))


def cast_columns(df: DataFrame, casts: Mapping[str, Column]) -> DataFrame:
    """Replace columns by typed expressions that give NULL for malformed text."""
    return df.withColumns(dict(casts))


def cast_revenue(df: DataFrame, column: str = "Revenue") -> DataFrame:
    return cast_columns(df, {column: parse_whole_number(column)})


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: normalize_name(c) for c in columns})


def standardize_dates(df: DataFrame, year: str = "Year", month: str = "Month",
                      day: str = "Day", out: str = "Sale_Date") -> DataFrame:
    return df.withColumn(out, sale_date(year, month, day))


def standardize_categories(df: DataFrame, aliases: DataFrame, model_id: str = "Model_ID",
                           out: str = "Model_Category", raw_label: str = "raw_label",
                           canonical_label: str = "canonical_label") -> DataFrame:
    """Model category from the ID, mapped to its canonical label when the raw
    category equals a ``raw_label`` exactly; other labels pass through.
    """
    raw = df.withColumn("_raw_category", model_category(model_id))
    mapping = aliases.select(F.col(raw_label).alias("_label"), F.col(canonical_label).alias("_canonical"))
    joined = lookup_join(raw, mapping, raw["_raw_category"] == mapping["_label"])
    return (joined.withColumn(out, F.coalesce(F.col("_canonical"), F.col("_raw_category")))
            .drop("_raw_category", "_label", "_canonical"))


def apply_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add caller-defined business columns in one projection."""
    return df.withColumns(dict(rules))


def failed_checks(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the failing checks, in the given order.

    A check is a boolean column that is true when the row passes; a NULL
    result counts as a failure.
    """
    flagged = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks]
    return F.array_compact(F.array(*flagged))


def validate_rows(df: DataFrame, checks: Sequence[tuple[str, Column]],
                  reasons: str = "reasons", valid: str = "is_valid") -> DataFrame:
    """Annotate each row with the list of failed checks and a validity flag."""
    out = df.withColumn(reasons, failed_checks(checks))
    return out.withColumn(valid, F.size(F.col(reasons)) == 0)


def split_valid(annotated: DataFrame, valid: str = "is_valid") -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows) of an annotated frame."""
    return annotated.where(F.col(valid)), annotated.where(~F.col(valid))


# The load rules for one sales row, in reporting order.
def sales_row_checks() -> list[tuple[str, Column]]:
    return [
        ("missing_branch", F.col("Branch_ID").isNotNull()),
        ("missing_dealer", F.col("Dealer_ID").isNotNull()),
        ("missing_model", F.col("Model_ID").isNotNull()),
        ("missing_date_id", F.col("Date_ID").isNotNull()),
        ("bad_revenue", parse_whole_number("Revenue").isNotNull()),
        ("bad_units", F.col("Units_Sold") >= 0),
        ("bad_date", sale_date("Year", "Month", "Day").isNotNull()),
    ]
