"""The medallion warehouse: bronze, silver and the gold star schema.

Layout under one root folder::

    bronze/sale_records/batch_id=<id>/     raw batches, replaced per batch
    silver/carsales/v000001/ ...            the batch being loaded
    gold/dim_branch/v000001/ ...            four Type 1 dimensions
    gold/factsales/v000001/date_bucket=<b>/key_bucket=<k>/  the fact, merged in place
    gold/factsales_added/<version>/batch_id=<id>/  fact rows of batches not merged into it yet
    control/published/                      the versions of all tables, in one file
    control/watermarks/                     append-only watermark log

One batch runs: extract by watermark, land bronze, build silver, refresh
the four dimensions, merge the fact, and advance the watermark last, so a
stop at any step is repaired by running the batch again. A run lands up to 24 waiting
batches and builds their silver in one job each, loads them in order, and goes on.

Names and fact rows keep the time they are from. A tuple of the four fact keys
keeps the rows of its latest period (a scheduled batch, a month or a year), whatever batch
they came in, so batches may come late, in any order and of any size.

Dimensions and silver are rewritten as new versions. One small file names the
published versions of all tables, so a full refresh replaces the star as one. The fact is partitioned by a bucket of the date key and a hash
bucket of its four keys, and a batch rewrites only the partitions its rows
fall in, so the merge cost follows the batch, not the table, even when one date
holds a large share of all rows. A merge that stops half-way loses nothing (see
``starloom.sources.partitions``).
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.functions import safe_ratio, utc_date
from starloom.operators.keys import ROWS_PER_RANGE
from starloom.operators.lookup import bounded_broadcast, star_join_left
from starloom.operators.staging import stage
from starloom.plans.dimensions import DIM_DATE, STAR_DIMENSIONS, DimensionSpec, incoming_members, refresh_dimension
from starloom.plans.incremental import WatermarkStore, batch_low, extract_incremental, from_micros
from starloom.plans.quality import IntegrityError, check_foreign_keys, surrogate_key_report
from starloom.plans.silver import build_silver
from starloom.schema import SALE_COLUMNS
from starloom.sources import storage
from starloom.sources.files import land_bronze, read_bronze, read_bronze_batch
from starloom.sources.partitions import PENDING as PENDING_MERGE
from starloom.sources.partitions import PartitionedTable
from starloom.sources.tables import SharedPointer, VersionedTable

FACT_MEASURES = ["Revenue", "Units_Sold", "Revenue_Per_Unit_Sold"]
FACT_KEYS = ["dim_branch_key", "dim_dealer_key", "dim_model_key", "dim_date_key"]
FACT_COLUMNS = FACT_MEASURES + FACT_KEYS
FACT_SCHEMA = ("Revenue bigint, Units_Sold bigint, Revenue_Per_Unit_Sold double, dim_branch_key bigint, "
               "dim_dealer_key bigint, dim_model_key bigint, dim_date_key bigint, period date, batch_id string, "
               "date_bucket bigint, key_bucket bigint")
FACT_PARTITIONS = ["date_bucket", "key_bucket"]
ADDED_COLUMNS = [*FACT_COLUMNS, "period", "batch_id"]
ADDED_SCHEMA = FACT_SCHEMA.partition(", date_bucket")[0]
#: Names the batches whose fact rows are still to be merged.
ADDED = "_added"
#: Batches of a run after which their fact rows are merged.
MERGE_EVERY = 24
#: Digests of rows that every executor may hold: some 200 MB.
MOST_DIGESTS = 5_000_000
#: Members, each an ID or a name and a key, that every executor may hold to join them: some 100 MB.
MOST_MEMBERS = 1_000_000
SOURCE_NAME = "sale_records"
STEPS = ("bronze", "silver", "dimensions", "fact", "watermark")


#: How the ids of batches with recovered rows begin, and of those that a full refresh lands.
LATE, REFRESH = "late-", "refresh-"


class LoadStopped(RuntimeError):
    """Raised when a load is told to stop after a given step."""


class FirstLoadRefused(RuntimeError):
    """A first load would write onto a location that already holds data."""


@dataclass
class BatchResult:
    """What one batch did: rows landed, the watermark after it, and new
    members per dimension."""
    batch_id: str
    rows: int
    watermark: dt.datetime | None
    new_members: dict = field(default_factory=dict)


def _of_batches(batch_ids: Sequence[str]) -> Column:
    return F.coalesce(F.col("batch_id").isin(list(batch_ids)), F.lit(False))


def latest_periods(batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``stored`` and ``batch`` rows together. Of each tuple of the four keys that
    ``batch`` has, only the rows of the latest period stay.

    Periods are reduced to the latest per tuple before the join, so a tuple with a
    large share of all rows costs one row a task."""
    rows = batch.withColumn("_new", F.lit(True))
    if stored is not None:
        rows = stored.withColumn("_new", F.lit(False)).unionByName(rows)
    latest = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in FACT_KEYS]).agg(
        F.max("period").alias("_latest"), F.max("_new").alias("_touched")).where("_touched")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in FACT_KEYS])
    return (rows.join(latest, same, "left").where(F.col("_latest").isNull() | (F.col("period") == F.col("_latest")))
            .select(*batch.columns))


class Warehouse:
    """Bronze, silver and the gold star of one warehouse under ``root``.

    ``load_batch`` and ``run`` load watermark batches, ``land`` and
    ``apply_landed`` serve micro-batches, ``full_refresh`` rebuilds from a
    whole history; ``read_dimension``, ``read_fact`` and ``kpis`` read the
    published tables, and the ``verify_*`` checks fail on broken keys."""
    def __init__(self, spark: SparkSession, root: str, silver_schema: str = "silver",
                 gold_schema: str = "gold", dimensions: Sequence[DimensionSpec] = STAR_DIMENSIONS,
                 date_bucket_width: int = 32, key_buckets: int | None = None,
                 rows_per_fact_partition: int = 5_000_000, rows_per_range: int = ROWS_PER_RANGE,
                 parallel_dimensions: bool = True, period: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.silver_schema = silver_schema
        self.gold_schema = gold_schema
        self.dimensions = tuple(dimensions)
        self.date_bucket_width = date_bucket_width
        self.key_buckets = key_buckets
        self.rows_per_fact_partition = rows_per_fact_partition
        self.rows_per_range = rows_per_range
        self.parallel_dimensions = parallel_dimensions
        self.period = period
        self._in_run = False
        self._schemas_made = False
        self._cached_log: list[tuple[str, dt.datetime]] | None = None
        self.bronze_path = f"{self.root}/bronze/sale_records"
        self.published = SharedPointer(spark, f"{self.root}/control/published")
        self.silver = VersionedTable(spark, f"{self.root}/silver/carsales", f"{silver_schema}.carsales", self.published)
        self.fact = VersionedTable(spark, f"{self.root}/gold/factsales", f"{gold_schema}.factsales", self.published)
        self.watermarks = WatermarkStore(spark, f"{self.root}/control/watermarks")

    def _log(self) -> list[tuple[str, dt.datetime]]:
        """The watermark log, read once per warehouse object and then kept in
        step with every advance this object makes."""
        if self._cached_log is None:
            self._cached_log = self.watermarks.log(SOURCE_NAME)
        return self._cached_log

    # -- tables ---------------------------------------------------------
    def dimension_table(self, spec: DimensionSpec) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/gold/{spec.name}", f"{self.gold_schema}.{spec.name}", self.published)

    def read_dimension(self, spec: DimensionSpec) -> DataFrame | None:
        stored = self.dimension_table(spec).read()
        return None if stored is None else stored.select(*spec.columns)

    def members(self, spec: DimensionSpec, details: DataFrame | None = None) -> DataFrame:
        """A published dimension to join fact rows to, with ``details`` by its natural key.
        Its greatest key is the number of its members; unless they are very many, they go to
        the rows, which then stay where they are."""
        dim = self.read_dimension(spec)
        if details is not None:
            dim = dim.join(details, spec.key_column, "left")
        return bounded_broadcast(dim, MOST_MEMBERS, int(self.dimension_table(spec).published().meta["max_key"]))

    def read_fact(self) -> DataFrame | None:
        rows = self._fact_rows()
        return None if rows is None else rows.select(*FACT_COLUMNS)

    def _fact_rows(self) -> DataFrame | None:
        """The fact with the period and batch of each row: what is stored, merged with
        the batches added since."""
        path, added = self.fact.current_path(), self._added()
        stored = None if path is None else self._fact_partitions(path).read().select(*ADDED_COLUMNS)
        if not added:
            return stored
        return latest_periods(self._added_rows(added), stored and stored.where(~_of_batches(added)))

    @property
    def added_path(self) -> str:
        """Where fact rows wait for the published fact. A new fact has none waiting."""
        published = self.fact.published()
        return f"{self.root}/gold/factsales_added/{published.version if published else 'first'}"

    def _added(self) -> list[str]:
        """Batches whose fact rows are not merged into the stored fact yet."""
        return json.loads(storage.read_text(self.spark, f"{self.added_path}/{ADDED}") or "[]")

    def _added_rows(self, batch_ids: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(ADDED_SCHEMA).parquet(self.added_path).where(_of_batches(batch_ids))

    def add_fact_rows(self, silver: DataFrame, batch_id: str, high: dt.datetime | None = None) -> None:
        """Store the fact rows of a silver batch, whose members the dimensions have,
        beside the fact. Readers merge them; a replay replaces them."""
        (self.keyed_rows(silver, high).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.added_path))
        added = self._added()
        if batch_id not in added:
            storage.write_text(self.spark, f"{self.added_path}/{ADDED}", json.dumps([*added, batch_id]))

    def merge_added(self) -> None:
        """Merge the added batches into the stored fact."""
        added, path = self._added(), self.added_path
        if added:
            self.merge_fact(self._added_rows(added), added)
            storage.write_text(self.spark, f"{path}/{ADDED}", "[]")

    def _fact_partitions(self, path: str) -> PartitionedTable:
        return PartitionedTable(self.spark, path, FACT_SCHEMA, FACT_PARTITIONS, f"{self.root}/control/merges")

    def create_schemas(self) -> None:
        if self._schemas_made:
            return
        for schema in (self.silver_schema, self.gold_schema):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        self._schemas_made = True

    def _refuse_unpublished(self, tables: Iterable[VersionedTable]) -> None:
        for t in tables:
            if t.has_unpublished_data():
                raise FirstLoadRefused(f"{t.location} holds data but no published table; "
                                       "request a full refresh to replace it")

    # -- steps ----------------------------------------------------------
    def refresh_dimensions(self, silver: DataFrame, batch_rows: int | None = None,
                           publish: bool = True) -> dict[str, int]:
        """Refresh every dimension from a silver batch of ``batch_rows`` rows;
        returns new members per dimension. The refreshes are independent
        Spark jobs and run at once; when the batch size bounds the number of
        new members, they are numbered without being counted first."""

        def one(spec: DimensionSpec):
            table = self.dimension_table(spec)
            pub = table.published()
            current = table.read()
            max_key = int(pub.meta.get("max_key", 0)) if pub else 0
            result, new_max = refresh_dimension(spec, incoming_members(spec, silver, dated=True), current, max_key,
                                                self.rows_per_range, at_most=batch_rows)
            seen = Observation(f"{spec.name}_keys_{uuid.uuid4().hex}")
            version = table.write(result.observe(seen, F.max(spec.surrogate).alias("max_key")), balance=new_max is not None)
            if new_max is None:
                new_max = max(max_key, seen.get["max_key"] or 0)
            return spec, table, version, new_max, new_max - max_key

        if self.parallel_dimensions:
            with ThreadPoolExecutor(max_workers=len(self.dimensions)) as pool:
                done = list(pool.map(one, self.dimensions))
        else:
            done = [one(spec) for spec in self.dimensions]
        if publish:
            self._publish([(table, version, {"max_key": new_max}) for _, table, version, new_max, _ in done])
        return {spec.label: n_new for spec, _, _, _, n_new in done}

    def _publish(self, written: Iterable[tuple[VersionedTable, str, dict]]) -> None:
        """Point readers at new versions of several tables at once."""
        written = list(written)
        self.published.update({name: entry for table, version, meta in written
                               for name, entry in table.entry(version, meta).items()})
        if not self._in_run:
            for table, _, _ in written:
                table.register()

    def keyed_rows(self, silver: DataFrame, high: dt.datetime | None = None) -> DataFrame:
        """Silver rows with their natural keys swapped for the published surrogate keys."""
        dims = [(self.members(spec), spec.key_column, spec.source_key, spec.surrogate) for spec in STAR_DIMENSIONS]
        return star_join_left(silver, dims).select(*FACT_COLUMNS, *self._origin(high))

    def _origin(self, high: dt.datetime | None = None) -> list[Column]:
        """The last day of the period that a silver row's update falls in, and its batch.
        Without a set ``period`` a scheduled batch is one, up to ``high``; rows that come
        outside a schedule count by month."""
        day = utc_date("updated_at")
        if self.period is None and high is not None:
            last = F.lit(high.date())
        elif self.period == "year":
            last = F.make_date(F.year(day), F.lit(12), F.lit(31))
        else:
            last = F.last_day(day)
        return [last.alias("period"), F.col("batch_id")]

    def fact_layout(self) -> dict:
        """The stored fact's partition layout (fixed when the table is made)."""
        pub = self.fact.published()
        return {"date_bucket_width": int(pub.meta["date_bucket_width"]), "key_buckets": int(pub.meta["key_buckets"])}

    def choose_layout(self, rows: DataFrame) -> dict:
        """Partition layout for a new fact table. Unless fixed by the caller,
        the number of key buckets is chosen so that one (date bucket, key
        bucket) partition of the first load holds about
        ``rows_per_fact_partition`` rows: one bucket for small tables,
        thousands for very large ones."""
        if self.key_buckets is not None:
            return self._layout(0, 0)
        return self._layout(*rows.agg(F.count(F.lit(1)), F.count_distinct(
            F.floor(F.col("dim_date_key") / self.date_bucket_width))).first())

    def _layout(self, n_rows: int, n_date_buckets: int) -> dict:
        per_bucket = n_rows / max(1, n_date_buckets)
        buckets = self.key_buckets or max(1, math.ceil(per_bucket / self.rows_per_fact_partition))
        return {"date_bucket_width": self.date_bucket_width, "key_buckets": buckets}

    @staticmethod
    def with_buckets(fact: DataFrame, layout: dict) -> DataFrame:
        """Partition columns: a bucket of consecutive date keys and a hash
        bucket of the four keys (NULL keys hash like any value)."""
        return fact.withColumns({
            "date_bucket": F.coalesce(F.floor(F.col("dim_date_key") / layout["date_bucket_width"]), F.lit(-1)),
            "key_bucket": F.pmod(F.xxhash64(*FACT_KEYS), F.lit(layout["key_buckets"])),
        })

    def merge_fact(self, rows: DataFrame, batch_ids: Sequence[str]) -> None:
        """Merge the fact rows of batches: of each tuple of the four keys (NULL equal to
        NULL) that they have, the rows of the latest period stay, stored or new. Rows that
        are stored from the same batches go first, so a replay changes nothing.
        ``rows`` must be stored already; they are read more than once.
        """
        path = self.fact.current_path()
        if path is None:
            layout = self.choose_layout(rows)
            version = self.fact.write(self.with_buckets(latest_periods(rows), layout), partition_by=FACT_PARTITIONS)
            self.fact.publish(version, layout, register=not self._in_run)
            return
        self._finish_merge(path)
        table = self._fact_partitions(path)
        batch = self.with_buckets(rows, self.fact_layout())
        stored = table.touched_by(batch).where(~_of_batches(batch_ids))
        apart = table.prepare(latest_periods(batch, stored))
        self._finish_merge(path)
        storage.remove_scratch(self.spark, apart)
        if not self._in_run:
            self.fact.register()

    def _finish_merge(self, path: str) -> None:
        self._fact_partitions(path).finish()

    # -- one batch ----------------------------------------------------------
    def land(self, rows: DataFrame, batch_id: str) -> dict:
        """Land rows in bronze under ``batch_id``; returns their count and
        greatest ``updated_at`` (epoch microseconds), gathered while writing."""
        seen = Observation(f"batch_{uuid.uuid4().hex}")
        land_bronze(rows.select(*SALE_COLUMNS).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.unix_micros(F.max("updated_at")).alias("max_updated")),
            self.bronze_path, batch_id)
        return seen.get

    def apply_landed(self, batch_id: str, batch_rows: int, with_fact: bool = True,
                     after: Callable[[str], None] = lambda step: None, high: dt.datetime | None = None,
                     merge_every: int = 1) -> dict[str, int]:
        """Silver, the four dimensions and the fact from one landed bronze
        batch. Every step can be repeated without changing its result; ``after``
        is called with the name of each. Fact rows are merged for good once
        ``merge_every`` batches wait; until then readers merge them."""
        self.create_schemas()
        silver = self._write_silver(read_bronze_batch(self.spark, self.bronze_path, batch_id))
        after("silver")
        new_members = self.refresh_dimensions(silver, batch_rows=batch_rows)
        after("dimensions")
        if with_fact:
            self.add_fact_rows(silver, batch_id, high)
            if len(self._added()) >= merge_every:
                self.merge_added()
        after("fact")
        return new_members

    def _write_silver(self, bronze: DataFrame) -> DataFrame:
        """Silver of one or several bronze batches, as one published version. Bronze lies
        by batch already, so no row moves to another task."""
        version = self.silver.write(build_silver(bronze, keep=["batch_id"]), partition_by=["batch_id"], balance=False)
        self.silver.publish(version, register=not self._in_run)
        return self.silver.read_written(version)

    @staticmethod
    def _stopper(batch_id: str, stop_after: tuple[str, str] | None) -> Callable[[str], None]:
        if stop_after is not None and stop_after[1] not in STEPS:
            raise ValueError(f"unknown step {stop_after[1]!r}; steps are {STEPS}")

        def after(step: str) -> None:
            if stop_after == (batch_id, step):
                raise LoadStopped(f"stopped after {step} of batch {batch_id}")

        return after

    def _refuse_first_load(self) -> None:
        self._refuse_unpublished([self.silver, self.fact] + [self.dimension_table(s) for s in self.dimensions])

    def load_batch(self, source: DataFrame, batch_id: str, high: dt.datetime,
                   low: dt.datetime | None = None, use_watermark: bool = True, with_fact: bool = True,
                   stop_after: tuple[str, str] | None = None, merge_every: int = 1) -> BatchResult:
        """Load the rows of ``source`` with ``low < updated_at <= high``.

        ``low`` defaults to the stored watermark, or for a batch loaded before
        to where it started then, so that a rerun keeps all its rows. A batch
        with no rows changes no table. ``stop_after=(batch_id, step)`` raises
        ``LoadStopped`` after that step, to exercise recovery. ``merge_every`` is that
        of ``apply_landed``.
        """
        after = self._stopper(batch_id, stop_after)
        self.create_schemas()
        log = self._log() if use_watermark else []
        low = batch_low(log, batch_id) if low is None else low
        mark = max((mark for _, mark in log), default=None)
        if low is not None and high <= low:
            return BatchResult(batch_id, 0, mark)
        self._refuse_first_load()
        landed = self.land(extract_incremental(source.select(*SALE_COLUMNS), "updated_at", low, high), batch_id)
        if not landed["rows"]:
            return BatchResult(batch_id, 0, mark)
        after("bronze")
        new_members = self.apply_landed(batch_id, landed["rows"], with_fact, after, high, merge_every)
        if use_watermark:
            mark = self._advance(batch_id, landed["max_updated"])
        after("watermark")
        return BatchResult(batch_id, landed["rows"], mark, new_members)

    def _advance(self, batch_id: str, max_updated: int) -> dt.datetime:
        """Store the watermark after a batch; it never moves back."""
        log = self._log()
        mark = self.watermarks.advance(SOURCE_NAME, batch_id, from_micros(max_updated), max((m for _, m in log), default=None))
        log.append((batch_id, mark))
        return mark

    def land_together(self, source: DataFrame, batches: Sequence[tuple[str, dt.datetime]],
                      low: dt.datetime | None) -> dict[str, dict]:
        """Land several batches, at most ``MERGE_EVERY``, in bronze by one job. Each takes the
        rows above the end of the one before it. Rows are written where they are read, a
        file for each task and batch. Returns ``rows`` and ``max_updated`` of those with any."""
        rows = extract_incremental(source.select(*SALE_COLUMNS), "updated_at", low, batches[-1][1])
        batch = F.coalesce(*[F.when(F.col("updated_at") <= F.lit(high), F.lit(batch_id)) for batch_id, high in batches])
        (rows.withColumn("batch_id", batch).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.bronze_path))
        landed = self._bronze_of(batches).groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"), F.unix_micros(F.max("updated_at")).alias("max_updated"))
        return {r.batch_id: r.asDict() for r in landed.collect()}

    def _bronze_of(self, batches: Sequence[tuple[str, dt.datetime]]) -> DataFrame:
        return read_bronze(self.spark, self.bronze_path).where(F.col("batch_id").isin([batch_id for batch_id, _ in batches]))

    def run(self, source: DataFrame, batches: Sequence[tuple[str, dt.datetime]], with_fact: bool = True,
            stop_after: tuple[str, str] | None = None) -> list[BatchResult]:
        """Load batches in order, each bounded above by its ``high`` instant.
        Batches that the watermark log has are done and are passed over.

        Bronze and silver of up to ``MERGE_EVERY`` waiting batches come from one job each,
        keyed by batch, so a restart repeats no more than those. Then each batch in turn
        refreshes the dimensions, adds its fact rows and moves the watermark; its rows are
        written while the next one's members are added, which changes no key that they use.
        Readers merge added rows until they are merged for good, before the next batches
        are landed. After a failure the watermark stands at the last batch before it. The
        session catalog is re-pointed once at the end, also when the run stops early."""
        self._stopper("", stop_after)
        self.create_schemas()
        log = list(self._log())
        results = {batch_id: BatchResult(batch_id, 0, mark) for batch_id, mark in log}
        low = max((mark for _, mark in log), default=None)
        waiting = [b for b in batches if b[0] not in results and (low is None or b[1] > low)]
        self._in_run = True
        try:
            if waiting:
                self._refuse_first_load()
            for start in range(0, len(waiting), MERGE_EVERY):
                self._run_together(source, waiting[start:start + MERGE_EVERY], with_fact, stop_after, results)
            low = max((mark for _, mark in self._log()), default=None)
            return [results.get(batch_id, BatchResult(batch_id, 0, low)) for batch_id, _ in batches]
        finally:
            self._in_run = False
            self.register_tables()

    def _run_together(self, source: DataFrame, batches: Sequence[tuple[str, dt.datetime]], with_fact: bool,
                      stop_after: tuple[str, str] | None, results: dict[str, BatchResult]) -> None:
        """Land some batches of a run at once and load them one by one into ``results``."""
        landed = self.land_together(source, batches, max((mark for _, mark in self._log()), default=None))
        if not landed:
            return
        silver = self._write_silver(self._bronze_of(batches))
        todo = [(batch_id, high) for batch_id, high in batches if batch_id in landed]
        silvers = {batch_id: silver.where(F.col("batch_id") == batch_id) for batch_id, _ in todo}
        with ThreadPoolExecutor(max_workers=1) as ahead:
            def refresh(batch_id: str):
                return ahead.submit(self.refresh_dimensions, silvers[batch_id], batch_rows=landed[batch_id]["rows"])

            members = refresh(todo[0][0])
            for (batch_id, high), following in zip(todo, [*todo[1:], None]):
                after = self._stopper(batch_id, stop_after)
                after("bronze")
                after("silver")
                new_members = members.result()
                after("dimensions")
                members = following and refresh(following[0])  # while the fact takes this batch
                if with_fact:
                    self.add_fact_rows(silvers[batch_id], batch_id, high)
                after("fact")
                mark = self._advance(batch_id, landed[batch_id]["max_updated"])
                after("watermark")
                results[batch_id] = BatchResult(batch_id, landed[batch_id]["rows"], mark, new_members)
        self.merge_added()

    def catch_up(self, source: DataFrame) -> list[BatchResult]:
        """Load the rows of ``source`` that no batch has taken, as a batch of their own.

        They are the difference between ``source`` and bronze, in which copies of a row
        count. Since names and fact rows keep their time, the star ends as if the rows had
        come in time. A catch-up that stopped after landing its rows is finished first.
        Running it again changes nothing."""
        self.create_schemas()
        known = [batch_id for batch_id, _ in self._log() if batch_id.startswith(LATE)]
        landed = [name.removeprefix("batch_id=") for name in storage.list_names(self.spark, self.bronze_path)]
        late = [batch_id for batch_id in landed if batch_id.startswith(LATE) and batch_id not in known]
        new = f"{LATE}{len(known) + len(late) + 1:06d}"
        if self.land(self._not_landed(source), new)["rows"]:
            late.append(new)
        results = []
        for batch_id in late:
            rows, newest = (read_bronze_batch(self.spark, self.bronze_path, batch_id)
                            .agg(F.count(F.lit(1)), F.unix_micros(F.max("updated_at"))).first())
            new_members = self.apply_landed(batch_id, rows)
            results.append(BatchResult(batch_id, rows, self._advance(batch_id, newest), new_members))
        return results

    def _not_landed(self, source: DataFrame) -> DataFrame:
        """The rows of ``source`` that bronze lacks. Copies of a row count."""
        rows = source.select(*SALE_COLUMNS)
        if not storage.has_data(self.spark, self.bronze_path):
            return rows
        stored = read_bronze(self.spark, self.bronze_path).select(*SALE_COLUMNS)
        # Digests tell which rows can differ, so that the others are not shuffled. NULLs are
        # marked, since a digest passes over them.
        digest = F.xxhash64(*SALE_COLUMNS, *[F.col(c).isNull() for c in SALE_COLUMNS]).alias("_digest")
        counts = rows.select(digest, F.lit(1).alias("_n")).unionByName(stored.select(digest, F.lit(-1).alias("_n")))
        lacking = stage(counts.groupBy("_digest").agg(F.sum("_n").alias("_n")).where("_n > 0").select("_digest"), "not-landed")
        if lacking.count() > MOST_DIGESTS:
            return rows.exceptAll(stored)
        some, known = [df.join(F.broadcast(lacking), digest == lacking["_digest"], "left_semi") for df in (rows, stored)]
        return some.exceptAll(known)

    def register_tables(self) -> None:
        """Point the session catalog at the published version of every table."""
        self.create_schemas()
        for table in [self.silver, self.fact] + [self.dimension_table(s) for s in self.dimensions]:
            table.register()

    # -- full refresh ---------------------------------------------------------
    def full_refresh(self, source: DataFrame | None = None, full_refresh: bool = False) -> None:
        """Rebuild silver, the four dimensions and the fact from all of bronze in one
        batch, after landing the rows of ``source`` that bronze lacks. Refused on a
        non-empty location unless ``full_refresh``.

        The new tables replace the old ones as one, after all of them are written, and
        the watermark follows. A stop before leaves the old star; run it again then.
        """
        self.create_schemas()
        if not full_refresh:
            for t in [self.silver, self.fact] + [self.dimension_table(s) for s in self.dimensions]:
                if storage.has_data(self.spark, t.location):
                    raise FirstLoadRefused(f"{t.location} is not empty; request a full refresh to replace it")
        batch_id = self._next_refresh()
        if source is not None:
            self.land(self._not_landed(source), batch_id)
        seen = Observation(f"refresh_{uuid.uuid4().hex}")
        rows = build_silver(read_bronze(self.spark, self.bronze_path), keep=["batch_id"]).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.unix_micros(F.max("updated_at")).alias("max_updated"))
        silver_version = self.silver.write(rows, partition_by=["batch_id"], balance=False)
        silver = self.silver.read_written(silver_version)

        def one(spec: DimensionSpec):
            table = self.dimension_table(spec)
            result, max_key = refresh_dimension(spec, incoming_members(spec, silver, dated=True), None, 0,
                                                self.rows_per_range)
            return spec, table, table.write(result), max_key

        with ThreadPoolExecutor(max_workers=len(self.dimensions)) as pool:
            written = list(pool.map(one, self.dimensions))
        dims = [(bounded_broadcast(t.read_written(v), MOST_MEMBERS, k), s.key_column, s.source_key, s.surrogate)
                for s, t, v, k in written]
        # All versions stay, each from its own day unless a period is set, so that later batches win.
        origin = self._origin() if self.period else [utc_date("updated_at").alias("period"), F.col("batch_id")]
        fact = star_join_left(silver, dims).select(*FACT_COLUMNS, *origin)
        dates = next(max_key for spec, _, _, max_key in written if spec is DIM_DATE)
        layout = self._layout(seen.get["rows"], dates // self.date_bucket_width + 1)
        fact_version = self.fact.write(self.with_buckets(fact, layout), partition_by=FACT_PARTITIONS)
        self._publish([(self.silver, silver_version, {}), *((t, v, {"max_key": k}) for _, t, v, k in written),
                       (self.fact, fact_version, layout)])
        if seen.get["max_updated"] is not None:
            self._advance(batch_id, seen.get["max_updated"])

    def _next_refresh(self) -> str:
        """An id that neither a landed nor a logged batch has."""
        names = [name.removeprefix("batch_id=") for name in storage.list_names(self.spark, self.bronze_path)]
        used = [int(name.removeprefix(REFRESH)) for name in [*names, *(batch_id for batch_id, _ in self._log())]
                if name.startswith(REFRESH)]
        return f"{REFRESH}{max(used, default=0) + 1:06d}"

    # -- reporting --------------------------------------------------------
    def natural_fact(self) -> DataFrame:
        """The fact's measures with natural IDs in place of its keys, the period of each
        row and its batch."""
        out = self._fact_rows()
        for spec in STAR_DIMENSIONS:
            ids = self.members(spec).select(spec.surrogate, F.col(spec.key_column).alias(spec.source_key))
            out = out.join(ids, spec.surrogate, "left")
        return out.select(*[spec.source_key for spec in STAR_DIMENSIONS], *FACT_MEASURES, "period", "batch_id")

    def kpis(self, by: Sequence[str]) -> DataFrame:
        """Revenue, units, revenue per unit and row count over the loaded
        star, grouped by dimension attributes (for instance ``BranchName``,
        ``Model_Category``) or natural keys. Only the dimensions that hold a
        grouping column are joined, each on its surrogate key."""
        out = self.read_fact()
        for spec in STAR_DIMENSIONS:
            wanted = [c for c in by if c in (spec.key_column, *spec.attributes)]
            if wanted:
                out = out.join(self.members(spec).select(spec.surrogate, *wanted), spec.surrogate, "left")
        agg = out.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.sum("Revenue").alias("total_revenue"),
                                   F.sum("Units_Sold").alias("total_units"))
        return agg.withColumn("revenue_per_unit", safe_ratio("total_revenue", "total_units"))

    # -- checks -----------------------------------------------------------
    def key_integrity(self, sales: DataFrame) -> list[dict]:
        """Key statistics per dimension against the natural keys in ``sales``."""
        counts = sales.agg(*[F.count_distinct(s.source_key).alias(s.label) for s in self.dimensions]).first()
        out = []
        for spec in self.dimensions:
            dim = self.read_dimension(spec)
            report = surrogate_key_report(dim, spec.key_column, spec.surrogate, counts[spec.label])
            out.append({"dimension": spec.label, **report})
        return out

    def verify_keys(self, sales: DataFrame) -> list[dict]:
        report = self.key_integrity(sales)
        bad = [r for r in report if r["bad_keys"]]
        if bad:
            raise IntegrityError(f"surrogate key rules broken: {bad}")
        return report

    def foreign_key_report(self) -> DataFrame:
        fact = self.read_fact()
        return check_foreign_keys(fact, [(s.label, self.read_dimension(s), s.surrogate) for s in STAR_DIMENSIONS])

    def verify_foreign_keys(self) -> DataFrame:
        report = self.foreign_key_report()
        rows = report.collect()
        if any(r["orphan_keys"] for r in rows):
            raise IntegrityError(f"fact keys without a dimension row: {rows}")
        return self.spark.createDataFrame(rows, report.schema)

