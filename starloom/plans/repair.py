"""Restoring keys that sales lack, from what the other sales and the catalog say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import normalize_name
from starloom.plans import sql
from starloom.sources.files import read_table


#: Into how many parts rows without a name to look up are dealt.
SPREAD = 10_000


def _only_id(rows: DataFrame, label: Column, key: str, out: str) -> DataFrame:
    """``_label`` and the one ID that occurs with it; labels with several IDs
    are left out."""
    return (rows.where(F.col(key).isNotNull()).groupBy(label.alias("_label"))
            .agg(F.min(key).alias(out), F.max(key).alias("_greatest"))
            .where(F.col("_label").isNotNull() & (F.col(out) == F.col("_greatest"))).drop("_greatest"))


def repair_keys(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales with missing branch and dealer IDs restored from their names and
    model IDs in catalog spelling; ``repaired`` lists what changed.

    An ID is restored only when the name stands for exactly one. The lists of
    names are small beside the sales; should they be too large to broadcast,
    the rows that need no repair are spread over all tasks, apart from the others."""
    model = F.col("Model_ID")
    listed = catalog.select(model.alias("_listed")).distinct()
    out = sales.join(listed, model == F.col("_listed"), "left")
    repairs = [
        ("branch", "Branch_ID", F.col("Branch_ID").isNull(), normalize_name("BranchName"), sales),
        ("dealer", "Dealer_ID", F.col("Dealer_ID").isNull(), normalize_name("DealerName"), sales),
        ("model", "Model_ID", F.col("_listed").isNull(), F.upper("Model_ID"), catalog),
    ]
    for name, key, needed, label, known in repairs:
        ids = _only_id(known, label, key, f"_{name}").withColumnRenamed("_label", f"_{name}_label")
        # Labels are in upper case, so the text of a row with nothing to look up matches none.
        wanted = F.coalesce(F.when(needed, label), F.concat(F.lit("none"), F.pmod(F.xxhash64("Sale_ID", "updated_at"), F.lit(SPREAD))))
        out = out.join(ids, wanted == F.col(f"_{name}_label"), "left")
    changed = F.array_compact(F.array(*[F.when(F.col(f"_{name}").isNotNull(), name) for name, *_ in repairs]))
    return out.select("Sale_ID", "updated_at",
                      *[F.coalesce(f"_{name}", key).alias(key) for name, key, *_ in repairs],
                      changed.alias("repaired"))


def repair_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with its three keys repaired where that is unambiguous."""
    return repair_keys(read_table(spark, data_dir, "sale_records"), read_table(spark, data_dir, "car_models"))


REPAIR_SALES_KEYS_SQL = f"""
WITH b AS (SELECT {sql.normalized('BranchName')} AS n, min(Branch_ID) AS id FROM sale_records
           GROUP BY n HAVING count(DISTINCT Branch_ID) = 1),
d AS (SELECT {sql.normalized('DealerName')} AS n, min(Dealer_ID) AS id FROM sale_records
      GROUP BY n HAVING count(DISTINCT Dealer_ID) = 1),
m AS (SELECT upper(Model_ID) AS n, min(Model_ID) AS id FROM car_models GROUP BY n HAVING count(DISTINCT Model_ID) = 1),
r AS (SELECT s.Sale_ID, s.updated_at, s.Branch_ID AS b0, s.Dealer_ID AS d0, s.Model_ID AS m0,
             coalesce(s.Branch_ID, b.id) AS Branch_ID, coalesce(s.Dealer_ID, d.id) AS Dealer_ID,
             CASE WHEN s.Model_ID IN (SELECT Model_ID FROM car_models) THEN s.Model_ID
                  ELSE coalesce(m.id, s.Model_ID) END AS Model_ID
      FROM sale_records s LEFT JOIN b ON b.n = {sql.normalized('s.BranchName')}
      LEFT JOIN d ON d.n = {sql.normalized('s.DealerName')} LEFT JOIN m ON m.n = upper(s.Model_ID))
SELECT Sale_ID, updated_at, Branch_ID, Dealer_ID, Model_ID,
       list_filter([CASE WHEN b0 IS DISTINCT FROM Branch_ID THEN 'branch' END,
                    CASE WHEN d0 IS DISTINCT FROM Dealer_ID THEN 'dealer' END,
                    CASE WHEN m0 IS DISTINCT FROM Model_ID THEN 'model' END], lambda x: x IS NOT NULL) AS repaired
FROM r
"""
