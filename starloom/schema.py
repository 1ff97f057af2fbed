"""Declared schemas of the sales extract and the reference tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one extracted sale version, in delivery order.
SALE_COLUMNS = [
    "Sale_ID", "Branch_ID", "Dealer_ID", "Model_ID", "Revenue", "Units_Sold",
    "Date_ID", "Day", "Month", "Year", "BranchName", "DealerName",
    "Product_Name", "updated_at", "landed_at",
]

SALE_SCHEMA = T.StructType([
    T.StructField("Sale_ID", T.LongType()),
    T.StructField("Branch_ID", T.StringType()),
    T.StructField("Dealer_ID", T.StringType()),
    T.StructField("Model_ID", T.StringType()),
    T.StructField("Revenue", T.StringType()),
    T.StructField("Units_Sold", T.LongType()),
    T.StructField("Date_ID", T.StringType()),
    T.StructField("Day", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("BranchName", T.StringType()),
    T.StructField("DealerName", T.StringType()),
    T.StructField("Product_Name", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

SALE_ID = "Sale_ID"
UPDATED_AT = "updated_at"
LANDED_AT = "landed_at"

# The four natural keys the star schema resolves to surrogate keys.
NATURAL_KEYS = ["Branch_ID", "Dealer_ID", "Model_ID", "Date_ID"]

NAME_COLUMNS = ["BranchName", "DealerName", "Product_Name"]
