"""starloom: a Spark-native toolkit for loading car-sales extracts into a
medallion warehouse (bronze, silver, gold star schema) and reporting on it.

Everything is expressed with the DataFrame API so that Catalyst plans the
work: scans prune columns and push filters into Parquet, aggregations run
partially on the map side, and joins are picked by adaptive execution.
"""

__version__ = "0.1.0"
