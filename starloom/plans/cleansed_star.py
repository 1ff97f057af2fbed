"""A star loaded from cleansed sales, with one fact row per sale.

A batch keeps the newest version of each of its sales and checks it. Rows that pass
and rows that fail are stored by one write, the latter with their reasons. Both go on
to the fact: a version that passes takes the place of the stored one, and one that
fails takes it as well, marked as invalid, so that readers no longer see the sale and
no replay of an older batch brings it back.

The time of each version and of each name is stored, and older ones never win. So
batches can be replayed, or come late, in any order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.functions import normalize_name, parse_whole_number, revenue_per_unit, sale_date
from starloom.operators.cleanse import sales_row_checks, standardize_categories, validate_rows
from starloom.operators.lookup import star_join_left
from starloom.operators.staging import stage
from starloom.operators.versions import latest_versions
from starloom.plans import sql
from starloom.plans.dimensions import DIM_BRANCH, DIM_DEALER, DIM_MODEL
from starloom.plans.incremental import extract_incremental, updated_range, year_end_schedule
from starloom.plans.warehouse import MERGE_EVERY, Warehouse
from starloom.schema import SALE_COLUMNS, SALE_SCHEMA
from starloom.sources import storage
from starloom.sources.files import read_table
from starloom.sources.partitions import PartitionedTable

DIMENSIONS = (DIM_BRANCH, DIM_DEALER, DIM_MODEL)
FACT_COLUMNS = ["Sale_ID", "updated_at", "is_valid", "Sale_Date", "Revenue", "Units_Sold", "Revenue_Per_Unit_Sold",
                *(spec.surrogate for spec in DIMENSIONS)]
FACT_SCHEMA = ("Sale_ID bigint, updated_at timestamp, is_valid boolean, Sale_Date date, Revenue bigint, Units_Sold bigint, "
               "Revenue_Per_Unit_Sold double, dim_branch_key bigint, dim_dealer_key bigint, dim_model_key bigint, id_range bigint")


class CleansedStar:
    """Branch, dealer and model dimensions and a fact keyed by ``Sale_ID`` under ``root``.

    The fact is partitioned by ranges of ``ids_per_partition`` sale ids, and a batch
    rewrites only those it has sales in."""

    def __init__(self, spark: SparkSession, root: str, aliases: DataFrame, ids_per_partition: int = 5_000_000):
        self.spark, self.root, self.aliases = spark, root.rstrip("/"), aliases
        self.ids_per_partition = ids_per_partition
        self.gold = Warehouse(spark, self.root, silver_schema="cleansed_silver", gold_schema="cleansed_gold",
                              dimensions=DIMENSIONS)
        self.checked_path = f"{self.root}/silver/checked"
        self.fact = PartitionedTable(spark, f"{self.root}/gold/fact_by_sale", FACT_SCHEMA, ["id_range"],
                                     f"{self.root}/control/merges")

    def _checked(self) -> DataFrame:
        schema = SALE_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
        return (self.spark.read.schema(f"{schema}, reasons array<string>, batch_id string, is_valid boolean")
                .parquet(self.checked_path))

    def check(self, sales: DataFrame, batch_id: str) -> int:
        """Store the newest version of each sale of a batch, valid ones apart from
        those in quarantine. A replay replaces its batch. Returns the rows read."""
        seen = Observation(f"sales_{uuid.uuid4().hex}")
        newest = latest_versions(sales.select(*SALE_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows")))
        (validate_rows(newest, sales_row_checks()).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "is_valid").parquet(self.checked_path))
        return seen.get["rows"]

    def quarantine(self) -> DataFrame:
        """Versions that failed, as delivered, with ``reasons`` and their batch."""
        return self._checked().where("NOT is_valid").drop("is_valid")

    def load_batch(self, sales: DataFrame, batch_id: str) -> None:
        """Merge a batch of raw sales. Every step can be repeated."""
        if self.take(sales, batch_id):
            self.merge([batch_id])

    def take(self, sales: DataFrame, batch_id: str) -> bool:
        """Check a batch and bring its members into the dimensions. Returns whether it
        has rows; they wait to be merged."""
        rows = self.check(sales, batch_id)
        if rows:
            # Names are taken from all rows: an ID's latest row need not be the latest of its sale.
            members = standardize_categories(sales, self.aliases).withColumns(
                {c: normalize_name(c) for c in ("BranchName", "DealerName")})
            self.gold.refresh_dimensions(members, batch_rows=rows)
        return rows > 0

    def keyed_versions(self, batch_ids: Sequence[str]) -> DataFrame:
        """The checked versions of batches as fact rows. Members keep their keys, so these
        do not depend on how many batches the dimensions have taken since."""
        revenue = parse_whole_number("Revenue")
        versions = self._checked().where(F.col("batch_id").isin(list(batch_ids))).withColumns({
            "Sale_Date": sale_date("Year", "Month", "Day"), "Revenue": revenue,
            "Revenue_Per_Unit_Sold": revenue_per_unit(revenue, F.col("Units_Sold"))})
        dims = [(self.gold.read_dimension(s), s.key_column, s.source_key, s.surrogate) for s in DIMENSIONS]
        return star_join_left(versions, dims).select(*FACT_COLUMNS)

    def merge(self, batch_ids: Sequence[str]) -> None:
        """Keep the newest version of each sale, in the partitions that the batches have
        sales in only."""
        rows = self.keyed_versions(batch_ids).withColumn("id_range", F.floor(F.col("Sale_ID") / self.ids_per_partition))
        if self.fact.exists():
            self.fact.finish()
            rows = stage(rows, "sale-versions")
            rows = self.fact.touched_by(rows).unionByName(rows)
        self.fact.replace(latest_versions(rows, within="id_range"), balance=False)

    def run(self, sales: DataFrame, batches: Sequence[tuple[str, dt.datetime]]) -> None:
        """Load batches in order, each from the end of the one before to its ``high``. Since
        a merge rewrites stored sales, ``MERGE_EVERY`` batches are merged at once, and
        the others at the end."""
        low, waiting = None, []
        for batch_id, high in batches:
            if self.take(extract_incremental(sales, "updated_at", low, high), batch_id):
                waiting.append(batch_id)
            if len(waiting) == MERGE_EVERY:
                self.merge(waiting)
                waiting = []
            low = high
        if waiting:
            self.merge(waiting)

    def read(self) -> DataFrame:
        """The valid sales with the attributes of their branch, dealer and model."""
        out = self.fact.read().where("is_valid")
        for spec in DIMENSIONS:
            out = out.join(self.gold.read_dimension(spec), spec.surrogate, "left")
        return out.select("Sale_ID", F.col("Branch_Id").alias("Branch_ID"), "BranchName", F.col("Dealer_Id").alias("Dealer_ID"),
                          "DealerName", F.col("Model_Id").alias("Model_ID"), "Model_Category", "Sale_Date", "Revenue",
                          "Units_Sold", "Revenue_Per_Unit_Sold")


def load_cleansed_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale whose newest version is valid, from a star loaded in yearly batches."""
    sales = read_table(spark, data_dir, "sale_records")
    star = CleansedStar(spark, storage.new_work_dir(spark, "cleansed-star"), read_table(spark, data_dir, "category_aliases"))
    low, high = updated_range(sales)
    star.run(sales, year_end_schedule(low.year, high.year))
    return star.read()


def _latest_name(key: str, name: str) -> str:
    return (f"(SELECT {key}, {sql.normalized(name)} AS {name} FROM sale_records WHERE {key} IS NOT NULL QUALIFY row_number() "
            f"OVER (PARTITION BY {key} ORDER BY updated_at DESC, {sql.normalized(name)} DESC NULLS LAST) = 1)")


LOAD_CLEANSED_STAR_SQL = f"""
WITH {sql.CURRENT_SALES},
typed AS (SELECT *, {sql.REVENUE_BIGINT} AS amount, {sql.SALE_DATE} AS Sale_Date FROM current_sales)
SELECT c.Sale_ID, c.Branch_ID, b.BranchName, c.Dealer_ID, d.DealerName, c.Model_ID,
       coalesce(a.canonical_label, {sql.MODEL_CATEGORY}) AS Model_Category, c.Sale_Date, c.amount AS Revenue, c.Units_Sold,
       CASE WHEN c.Units_Sold <> 0 THEN c.amount::DOUBLE / c.Units_Sold END AS Revenue_Per_Unit_Sold
FROM typed c LEFT JOIN {_latest_name('Branch_ID', 'BranchName')} b USING (Branch_ID)
     LEFT JOIN {_latest_name('Dealer_ID', 'DealerName')} d USING (Dealer_ID)
     LEFT JOIN category_aliases a ON a.raw_label = {sql.MODEL_CATEGORY}
WHERE c.Branch_ID IS NOT NULL AND c.Dealer_ID IS NOT NULL AND c.Model_ID IS NOT NULL AND c.Date_ID IS NOT NULL
  AND c.amount IS NOT NULL AND c.Units_Sold >= 0 AND c.Sale_Date IS NOT NULL
"""
