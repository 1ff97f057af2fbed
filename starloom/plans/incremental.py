"""Incremental extraction by a stored watermark (a batch bookmark).

The watermark of a source is the greatest ``updated_at`` loaded so far. A
run takes the rows with ``watermark < updated_at <= high``, lands them, and
only then advances the watermark, which never moves back; an empty batch
leaves it alone.

Replaying a schedule of runs needs no loop: a row becomes visible at the
first run at or after its ``landed_at``, and the watermark after run k is
the greatest ``updated_at`` of all rows visible by then. So every run's
watermark and take follow from one aggregation per run and a running
maximum over the (few) runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import instant_of_date, utc_date, utc_month_start
from starloom.operators.staging import stage
from starloom.sources import storage
from starloom.sources.files import land_bronze, read_bronze_batch, read_table

UTC = dt.timezone.utc

WATERMARK_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("last_value", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
])


def from_micros(micros: int | None) -> dt.datetime | None:
    """An aware UTC datetime from epoch microseconds."""
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)


def extract_incremental(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low < column <= high``; everything up to ``high`` when
    ``low`` is None. The range filter is pushed into the Parquet scan."""
    cond = F.col(column) <= F.lit(high)
    if low is not None:
        cond = (F.col(column) > F.lit(low)) & cond
    return df.where(cond)


class WatermarkStore:
    """Append-only log of watermarks; a source's current watermark is the
    greatest value logged for it, so it can never move back and a repeated
    append is harmless."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def history(self) -> DataFrame | None:
        if not storage.has_data(self.spark, self.path):
            return None
        return self.spark.read.schema(WATERMARK_SCHEMA).parquet(self.path)

    def current(self, source: str) -> dt.datetime | None:
        log = self.history()
        if log is None:
            return None
        micros = log.where(F.col("source") == source).agg(F.unix_micros(F.max("last_value"))).first()[0]
        return from_micros(micros)

    def log(self, source: str) -> list[tuple[str, dt.datetime]]:
        """(batch id, watermark after it) of a source's batches in the order
        they were recorded: one short entry per batch."""
        history = self.history()
        if history is None:
            return []
        rows = (history.where(F.col("source") == source).orderBy("recorded_at", "last_value")
                .select("batch_id", F.unix_micros("last_value")).collect())
        return [(batch_id, from_micros(micros)) for batch_id, micros in rows]

    def record(self, rows: DataFrame) -> None:
        """Append watermark rows (source, batch_id, last_value, recorded_at)."""
        rows.select(*WATERMARK_SCHEMA.fieldNames()).write.mode("append").parquet(self.path)

    def advance(self, source: str, batch_id: str, batch_max, current=...):
        """Store the greater of the current watermark and ``batch_max``.
        ``current`` may be passed when the caller already read it."""
        if current is ...:
            current = self.current(source)
        if batch_max is None:
            return current
        new = batch_max if current is None or batch_max > current else current
        self.record(self.spark.range(1).select(
            F.lit(source).alias("source"), F.lit(batch_id).alias("batch_id"), F.lit(new).alias("last_value"),
            F.lit(dt.datetime.now(UTC)).alias("recorded_at")).coalesce(1))
        return new


def batch_low(log: list[tuple[str, dt.datetime]], batch_id: str) -> dt.datetime | None:
    """The watermark a batch starts above. A batch in the log starts where it
    did the first time, so that a rerun finds all its rows again; a new one
    starts at the current watermark."""
    known = [batch for batch, _ in log]
    before = log[:known.index(batch_id)] if batch_id in known else log
    return max((mark for _, mark in before), default=None)


def ingest_batch(spark: SparkSession, source: DataFrame, bronze_path: str, watermarks: WatermarkStore,
                 source_name: str, batch_id: str, high, column: str = "updated_at") -> DataFrame:
    """Extract one batch by the stored watermark, land it in bronze under
    ``batch_id`` (replacing only that batch) and advance the watermark after
    the batch is stored. A rerun takes the batch's own range again, with rows
    that have arrived in it since. Returns the landed batch as read from bronze."""
    low = batch_low(watermarks.log(source_name), batch_id)
    batch = extract_incremental(source, column, low, high)
    land_bronze(batch, bronze_path, batch_id)
    landed = read_bronze_batch(spark, bronze_path, batch_id)
    batch_max = from_micros(landed.agg(F.unix_micros(F.max(column))).first()[0])
    watermarks.advance(source_name, batch_id, batch_max)
    return landed


def month_end_schedule(first_month: dt.date, last_month: dt.date) -> list[tuple[str, dt.datetime]]:
    """(batch id 'YYYY-MM', last instant of the month in UTC) for each month."""
    out = []
    y, m = first_month.year, first_month.month
    while (y, m) <= (last_month.year, last_month.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        end = dt.datetime(ny, nm, 1, tzinfo=UTC) - dt.timedelta(microseconds=1)
        out.append((f"{y:04d}-{m:02d}", end))
        y, m = ny, nm
    return out


def year_end_schedule(first_year: int, last_year: int) -> list[tuple[str, dt.datetime]]:
    """(batch id 'YYYY', last instant of the year in UTC) for each year."""
    return [(f"{y:04d}", dt.datetime(y + 1, 1, 1, tzinfo=UTC) - dt.timedelta(microseconds=1))
            for y in range(first_year, last_year + 1)]


def updated_range(sales: DataFrame, column: str = "updated_at") -> tuple[dt.datetime, dt.datetime]:
    """Least and greatest ``column``, as UTC datetimes."""
    row = sales.agg(F.unix_micros(F.min(column)), F.unix_micros(F.max(column))).first()
    return from_micros(row[0]), from_micros(row[1])


# ---------------------------------------------------------------------------
# Replaying a monthly extraction schedule


def _month_ceiling(ts: Column) -> Column:
    """The first month start (a DATE) at or after an instant."""
    start = utc_month_start(ts)
    exact = F.unix_micros(instant_of_date(start)) == F.unix_micros(ts)
    return F.when(exact, start).otherwise(F.add_months(start, 1))


def run_schedule(spark: SparkSession, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """One row per monthly run: ``run_no`` from 1 and ``run_month`` (DATE)."""
    n = (last_run.year - first_run.year) * 12 + last_run.month - first_run.month + 1
    return (spark.range(1, n + 1).withColumnRenamed("id", "run_no")
            .withColumn("run_month", F.add_months(F.lit(first_run), (F.col("run_no") - 1).cast("int"))))


def replay_schedule(sales: DataFrame, first_run: dt.date, last_run: dt.date,
                    updated: str = "updated_at", landed: str = "landed_at") -> tuple[DataFrame, DataFrame]:
    """(per-run report, per-row outcome) of a monthly watermark schedule.

    Run k at T(k) sees rows with ``landed <= T(k)`` and takes those with
    ``W(k-1) < updated <= T(k)``. Each row is assigned its first visible
    run; it is taken there if its ``updated`` exceeds the watermark before
    that run and is never taken otherwise. Rows landing after the last run
    are never seen (their run is NULL).
    """
    spark = sales.sparkSession
    runs = run_schedule(spark, first_run, last_run)
    visible = F.greatest(_month_ceiling(F.col(landed)), F.lit(first_run))
    rows = sales.withColumn("run_month", F.when(visible <= F.lit(last_run), visible))
    per_run = (rows.where(F.col("run_month").isNotNull()).groupBy("run_month")
               .agg(F.max(updated).alias("_newest")))
    # The schedule has one row per month, so the running maximum runs in one
    # small task; its size is fixed by the schedule, not by the data.
    order = Window.orderBy("run_no")
    marks = (runs.join(per_run, "run_month", "left")
             .withColumn("watermark", F.max("_newest").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("prior_watermark", F.lag("watermark").over(order))
             .select("run_no", "run_month", "watermark", "prior_watermark"))
    outcome = (rows.join(F.broadcast(marks), "run_month", "left")
               .withColumn("taken", F.col("run_month").isNotNull()
                           & (F.col("prior_watermark").isNull() | (F.col(updated) > F.col("prior_watermark")))))
    taken = outcome.where(F.col("taken")).groupBy("run_month").agg(F.count(F.lit(1)).alias("rows_taken"))
    report = (marks.join(taken, "run_month", "left")
              .select(instant_of_date("run_month").alias("run_at"),
                      F.coalesce("rows_taken", F.lit(0)).cast("long").alias("rows_taken"),
                      "watermark", "run_month"))
    return report, outcome


FIRST_RUN = dt.date(2018, 2, 1)
LAST_RUN = dt.date(2025, 9, 1)


def watermark_progression(spark: SparkSession, data_dir: str, first_run: dt.date = FIRST_RUN,
                          last_run: dt.date = LAST_RUN) -> DataFrame:
    """Rows taken and stored watermark after each monthly run.

    The per-run watermarks are stored in a watermark log, one entry per run
    that took rows; by construction they never decrease.
    """
    sales = read_table(spark, data_dir, "sale_records")
    report, _ = replay_schedule(sales, first_run, last_run)
    report = stage(report, "watermark-runs")
    store = WatermarkStore(spark, storage.new_work_dir(spark, "watermarks") + "/log")
    store.record(report.where(F.col("rows_taken") > 0).select(
        F.lit("sale_records").alias("source"), F.date_format("run_month", "yyyy-MM").alias("batch_id"),
        F.col("watermark").alias("last_value"), F.current_timestamp().alias("recorded_at")))
    return report.select("run_at", "rows_taken", "watermark")


def late_arrivals_missed(spark: SparkSession, data_dir: str, first_run: dt.date = FIRST_RUN,
                         last_run: dt.date = LAST_RUN) -> DataFrame:
    """Rows the monthly watermark schedule never takes: they become visible
    only after the watermark has passed their ``updated_at``."""
    sales = read_table(spark, data_dir, "sale_records")
    _, outcome = replay_schedule(sales, first_run, last_run)
    lag_us = F.unix_micros("landed_at") - F.unix_micros("updated_at")
    return (outcome.where(~F.col("taken"))
            .select("Sale_ID", "updated_at", "landed_at", F.col("prior_watermark").alias("missed_behind"),
                    F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds")))


SCHEDULE_SQL = """
WITH RECURSIVE runs(k, t) AS (
  SELECT 1, TIMESTAMPTZ '2018-02-01 00:00:00+00'
  UNION ALL SELECT k + 1, t + INTERVAL 1 MONTH FROM runs WHERE t < TIMESTAMPTZ '2025-09-01 00:00:00+00'),
vis AS (SELECT s.*, (SELECT min(t) FROM runs WHERE runs.t >= s.landed_at) AS first_seen FROM sale_records s),
per_run AS (SELECT t, (SELECT max(updated_at) FROM sale_records WHERE landed_at <= t) AS w FROM runs),
marks AS (SELECT t, w, lag(w) OVER (ORDER BY t) AS prior_w FROM per_run)
"""

WATERMARK_PROGRESSION_SQL = SCHEDULE_SQL + """
SELECT m.t AS run_at,
       (SELECT count(*) FROM vis WHERE vis.first_seen = m.t
          AND (m.prior_w IS NULL OR vis.updated_at > m.prior_w)) AS rows_taken,
       m.w AS watermark
FROM marks m
"""

LATE_ARRIVALS_MISSED_SQL = SCHEDULE_SQL + """
SELECT v.Sale_ID, v.updated_at, v.landed_at, m.prior_w AS missed_behind,
       CAST(floor((epoch_us(v.landed_at) - epoch_us(v.updated_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM vis v LEFT JOIN marks m ON m.t = v.first_seen
WHERE v.first_seen IS NULL OR (m.prior_w IS NOT NULL AND v.updated_at <= m.prior_w)
"""


INGEST_BATCH_ID = "2021"
INGEST_LOW = dt.datetime(2021, 1, 1, tzinfo=UTC)
INGEST_HIGH = dt.datetime(2022, 1, 1, tzinfo=UTC)


def ingest_sales_batch(spark: SparkSession, data_dir: str, batch_id: str = INGEST_BATCH_ID,
                       low: dt.datetime | None = INGEST_LOW, high: dt.datetime = INGEST_HIGH) -> DataFrame:
    """Extract the 2021 batch above the stored watermark, land it in bronze
    and advance the watermark. ``low`` is the watermark stored by the
    previous run (None for a first run)."""
    root = storage.new_work_dir(spark, "ingest")
    store = WatermarkStore(spark, f"{root}/control/watermarks")
    if low is not None:
        store.record(spark.createDataFrame([("sale_records", "previous", low, dt.datetime.now(UTC))],
                                           WATERMARK_SCHEMA))
    sales = read_table(spark, data_dir, "sale_records")
    return ingest_batch(spark, sales, f"{root}/bronze/sale_records", store, "sale_records", batch_id, high)


INGEST_SALES_BATCH_SQL = """
SELECT *, '2021' AS batch_id FROM sale_records
WHERE updated_at > TIMESTAMPTZ '2021-01-01 00:00:00+00' AND updated_at <= TIMESTAMPTZ '2022-01-01 00:00:00+00'
"""


def late_arrival_lag_profile(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """How late rows land, per UTC month of ``landed_at``: row count, rows
    landing more than a day after their update, the greatest lag, and the
    estimated median and 99th percentile lag in seconds. The 99th percentile
    sizes the overlap a watermark run should re-read to stop missing rows.

    Percentiles come from mergeable sketches (rank error about
    1/``accuracy`` of the month's rows), so a month with a huge number of
    rows is not collected into one task."""
    sales = read_table(spark, data_dir, "sale_records")
    lag = F.floor((F.unix_micros("landed_at") - F.unix_micros("updated_at")) / F.lit(1_000_000)).cast("long")
    rows = sales.select(F.format_string("%04d-%02d", F.year(utc_date("landed_at")),
                                        F.month(utc_date("landed_at"))).alias("landed_month"),
                        lag.alias("lag"))
    profile = rows.groupBy("landed_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("lag") > 86_400, 1).otherwise(0)).cast("long").alias("n_over_one_day"),
        F.max("lag").alias("max_lag_seconds"),
        F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("_q"))
    return profile.select("landed_month", "n_rows", "n_over_one_day", "max_lag_seconds",
                          F.col("_q")[0].alias("p50_lag_seconds"), F.col("_q")[1].alias("p99_lag_seconds"))
