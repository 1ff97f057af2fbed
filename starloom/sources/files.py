"""File sources and sinks: Parquet layers, CSV extracts and the bronze landing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schema import SALE_SCHEMA


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read every file of a layer folder; the schema comes from the footers."""
    return spark.read.parquet(path)


def scan_path_sql(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Query files by path with SQL, with no table registered."""
    cols = ", ".join(f"`{c}`" for c in columns)
    return spark.sql(f"SELECT {cols} FROM parquet.`{path}`")


def scan_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """A table registered in the session catalog, such as ``gold.dim_branch``."""
    return spark.table(qualified_name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_sales_csv(spark: SparkSession, path: str, schema: T.StructType = SALE_SCHEMA) -> DataFrame:
    """Load CSV sales extracts with a header line, CRLF or LF line ends and
    RFC 4180 quoting, using a declared schema.

    Types are never inferred. A file whose header differs from the declared
    column names is rejected when it is read. An empty field is NULL.
    Timestamps are ISO-8601 with a UTC offset.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .option("encoding", "UTF-8")
            .csv(path))


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace a layer folder in full, compressed with Snappy."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def land_bronze(df: DataFrame, path: str, batch_id: str, batch_column: str = "batch_id") -> DataFrame:
    """Store extracted rows unchanged under their batch id.

    The bronze folder is partitioned by batch id and written with dynamic
    partition overwrite, so a rerun replaces only its own batch. Rows are written
    where they are read: all go to one folder, so a shuffle would only add traffic
    and mix rows that compress well together. Returns the frame that was written,
    with the batch id column.
    """
    out = df.withColumn(batch_column, F.lit(batch_id))
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_column)
        .parquet(path))
    return out


BRONZE_SCHEMA = T.StructType(SALE_SCHEMA.fields + [T.StructField("batch_id", T.StringType())])


def read_bronze(spark: SparkSession, path: str, schema: T.StructType = BRONZE_SCHEMA) -> DataFrame:
    """All bronze batches. The declared schema keeps batch ids as text
    instead of letting partition discovery guess a number type."""
    return spark.read.schema(schema).parquet(path)


def read_bronze_batch(spark: SparkSession, path: str, batch_id: str,
                      batch_column: str = "batch_id", schema: T.StructType = BRONZE_SCHEMA) -> DataFrame:
    """The rows of one bronze batch; the batch filter prunes to one folder."""
    return read_bronze(spark, path, schema).where(F.col(batch_column) == batch_id)
