import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import incremental
from starloom.sources import storage
from tests.helpers import assert_same_rows, duck

UTC = dt.timezone.utc

CASES = [
    (incremental.watermark_progression, incremental.WATERMARK_PROGRESSION_SQL),
    (incremental.late_arrivals_missed, incremental.LATE_ARRIVALS_MISSED_SQL),
    (incremental.ingest_sales_batch, incremental.INGEST_SALES_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_watermark_never_moves_back_and_ignores_empty_batches(spark):
    store = incremental.WatermarkStore(spark, storage.new_work_dir(spark, "wm") + "/log")
    assert store.current("s") is None
    t1 = dt.datetime(2024, 1, 5, tzinfo=UTC)
    assert store.advance("s", "b1", t1) == t1
    assert store.advance("s", "b2", dt.datetime(2024, 1, 1, tzinfo=UTC)) == t1
    assert store.advance("s", "b3", None) == t1
    assert store.current("s") == t1


def test_extract_excludes_low_and_includes_high(spark):
    # Made-up timestamps for the test.
    rows = [(1, dt.datetime(2024, 1, 1, 0, 0, 0)), (2, dt.datetime(2024, 1, 2)), (3, dt.datetime(2024, 1, 3))]
    df = spark.createDataFrame(rows, "id long, ts timestamp")
    got = incremental.extract_incremental(df, "ts", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))
    assert [r.id for r in got.collect()] == [2]
    first = incremental.extract_incremental(df, "ts", None, dt.datetime(2024, 1, 2))
    assert sorted(r.id for r in first.collect()) == [1, 2]


def test_rerun_of_a_batch_replaces_only_its_partition(spark, sf001):
    from starloom.sources.files import land_bronze, read_bronze, read_table
    sales = read_table(spark, sf001, "sale_records")
    path = storage.new_work_dir(spark, "bronze") + "/b"
    land_bronze(sales.where(F.col("Year") == 2019), path, "2019")
    land_bronze(sales.where(F.col("Year") == 2020), path, "2020")
    land_bronze(sales.where(F.col("Year") == 2020), path, "2020")
    bronze = read_bronze(spark, path)
    assert bronze.where(F.col("batch_id") == "2020").count() == sales.where(F.col("Year") == 2020).count()
    assert bronze.where(F.col("batch_id") == "2019").count() == sales.where(F.col("Year") == 2019).count()


def test_lag_profile_against_exact_values(spark, odd):
    import math
    got = {r.landed_month: r for r in incremental.late_arrival_lag_profile(spark, odd).collect()}
    months = duck(odd).execute("""
        SELECT strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m') AS m,
               list(CAST(floor((epoch_us(landed_at) - epoch_us(updated_at)) / 1000000) AS BIGINT)) AS lags
        FROM sale_records GROUP BY 1""").fetchall()
    assert set(got) == {m for m, _ in months}
    for m, lags in months:
        lags = sorted(lags)
        r = got[m]
        assert r.n_rows == len(lags) and r.max_lag_seconds == lags[-1]
        assert r.n_over_one_day == sum(1 for x in lags if x > 86_400)
        for q, est in ((0.5, r.p50_lag_seconds), (0.99, r.p99_lag_seconds)):
            ranks = [i + 1 for i, x in enumerate(lags) if x == est]
            assert ranks and min(abs(k - math.ceil(q * len(lags))) for k in ranks) <= max(1, 0.01 * len(lags))
