"""Publishing tables safely on plain Parquet.

Overwriting a Parquet path that the same plan reads deletes the input before
it is read. So every rewrite goes to a new numbered version folder
(``v000001``, ``v000002``, ...) next to the old ones, and a small pointer
file ``_current`` names the published version. Readers follow the pointer,
so a failed write leaves the previous version readable, and the session
catalog is re-pointed with ``ALTER TABLE ... SET LOCATION`` after each
publish. Old versions are kept; a retention policy may remove them. Tables that
belong together share one pointer, so that they change as one.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.sources import storage

_VERSION = re.compile(r"^v(\d{6,})$")
POINTER = "_current"
#: Says that the versions beside it were written by this class.
MARKER = "_versions"


def rebalanced(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """``df`` with a rebalance hint: one exchange whose partitions adaptive
    execution coalesces to the advisory size and splits when skewed."""
    return df.hint("rebalance", *columns)


def register_table(spark: SparkSession, qualified_name: str, path: str) -> None:
    """Register or re-point an external Parquet table in the session catalog."""
    schema = qualified_name.split(".")[0]
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    if spark.catalog.tableExists(qualified_name):
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {qualified_name} USING parquet LOCATION '{path}'")
    # A partitioned table keeps its partition list in the catalog, so the
    # folders present now are added to it.
    if any(c.isPartition for c in spark.catalog.listColumns(qualified_name)):
        spark.sql(f"ALTER TABLE {qualified_name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(qualified_name)


@dataclass
class Published:
    """The published version of a table, the metadata stored with it and its
    schema, which saves readers a job that looks it up in the files."""
    version: str
    meta: dict
    schema: T.StructType | None = None


class SharedPointer:
    """The published versions of several tables in one small file.

    Every change is a new numbered file with the versions of all tables, and readers
    take the last whole one, so a stop while it is written leaves them as they were.
    Threads may publish at once, processes may not."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._lock = threading.Lock()

    def _numbers(self) -> list[str]:
        return [name for name in storage.list_names(self.spark, self.folder) if name.isdigit()]

    def read(self) -> dict[str, dict]:
        """What is published, by table name."""
        for name in reversed(self._numbers()):
            try:
                return json.loads(storage.read_text(self.spark, f"{self.folder}/{name}"))
            except json.JSONDecodeError:  # a stop cut it off
                continue
        return {}

    def update(self, entries: dict[str, dict]) -> None:
        with self._lock:
            number = int(max(self._numbers(), default="0")) + 1
            storage.write_text(self.spark, f"{self.folder}/{number:012d}", json.dumps(self.read() | entries))


class VersionedTable:
    """A Parquet table kept as immutable versions behind a pointer file, its own or one
    that it shares with other tables under the last part of its location."""

    def __init__(self, spark: SparkSession, location: str, qualified_name: str | None = None,
                 pointer: SharedPointer | None = None):
        self.spark = spark
        self.pointer = pointer
        self.location = location.rstrip("/")
        self.qualified_name = qualified_name
        self._written: dict[str, T.StructType] = {}

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    def published(self) -> Published | None:
        if self.pointer is not None:
            info = self.pointer.read().get(self.name)
        else:
            info = json.loads(storage.read_text(self.spark, f"{self.location}/{POINTER}") or "null")
        if info is None:
            return None
        schema = info.get("schema")
        return Published(info["version"], info.get("meta", {}), schema and T.StructType.fromJson(schema))

    def exists(self) -> bool:
        return self.published() is not None

    def path_of(self, version: str) -> str:
        return f"{self.location}/{version}"

    def current_path(self) -> str | None:
        pub = self.published()
        return None if pub is None else self.path_of(pub.version)

    def read(self) -> DataFrame | None:
        pub = self.published()
        if pub is None:
            return None
        reader = self.spark.read.schema(pub.schema) if pub.schema else self.spark.read
        return reader.parquet(self.path_of(pub.version))

    def read_written(self, version: str) -> DataFrame:
        """A version that this object wrote, published or not."""
        return self.spark.read.schema(self._written[version]).parquet(self.path_of(version))

    def has_unpublished_data(self) -> bool:
        """True for data from elsewhere. A version left by a load that stopped
        before it was published does not count; the next write goes beside it."""
        return (storage.has_data(self.spark, self.location) and not self.exists()
                and not storage.exists(self.spark, f"{self.location}/{MARKER}"))

    def next_version(self) -> str:
        numbers = [int(m.group(1)) for n in storage.list_names(self.spark, self.location)
                   if (m := _VERSION.match(n))]
        return f"v{(max(numbers) + 1) if numbers else 1:06d}"

    def write(self, df: DataFrame, partition_by: Sequence[str] = (), balance: bool = True) -> str:
        """Write ``df`` as a new, unpublished version and return its name.

        The rows are rebalanced first (by the partition columns, if any), so
        adaptive execution sizes the output files: small tables become few
        files and a skewed partition is split across tasks. Rows that lie in one
        partition anyway need no ``balance``."""
        version = self.next_version()
        if not storage.has_data(self.spark, self.location):
            storage.write_text(self.spark, f"{self.location}/{MARKER}", "")
        writer = (rebalanced(df, partition_by) if balance else df).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path_of(version))
        self._written[version] = df.schema
        return version

    def publish(self, version: str, meta: dict | None = None, register: bool = True) -> None:
        """Point readers at ``version``. The pointer file is what readers
        follow; ``register=False`` leaves re-pointing the session catalog to
        ``register()``, for loops that publish many versions in a row."""
        if self.pointer is not None:
            self.pointer.update(self.entry(version, meta))
        else:
            storage.write_text(self.spark, f"{self.location}/{POINTER}", json.dumps(self.entry(version, meta)[self.name]))
        if register:
            self.register()

    def entry(self, version: str, meta: dict | None = None) -> dict[str, dict]:
        """What a pointer says of this table once ``version`` is published."""
        schema = self._written.get(version)
        return {self.name: {"version": version, "meta": meta or {}, "schema": schema and schema.jsonValue()}}

    def register(self) -> None:
        """Register the published version in the session catalog."""
        path = self.current_path()
        if self.qualified_name and path:
            register_table(self.spark, self.qualified_name, path)

    def write_and_publish(self, df: DataFrame, meta: dict | None = None,
                          partition_by: Sequence[str] = ()) -> str:
        version = self.write(df, partition_by)
        self.publish(version, meta)
        return version


def declare_table(spark: SparkSession, qualified_name: str, columns_ddl: str, path: str) -> None:
    """Create a typed, empty external table unless it exists already."""
    schema = qualified_name.split(".")[0]
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) USING parquet LOCATION '{path}'")


def append_rows(spark: SparkSession, qualified_name: str, df: DataFrame) -> None:
    """Append ``df`` to a declared table, matching its columns by name."""
    columns = spark.table(qualified_name).columns
    df.select(*columns).write.insertInto(qualified_name)
    spark.catalog.refreshTable(qualified_name)
