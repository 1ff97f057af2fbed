import datetime as dt
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import (
    model_category,
    model_name,
    normalize_name,
    parse_whole_number,
    revenue_per_unit,
    sale_date,
    utc_date,
)
from starloom.operators.keys import assign_keys, number_rows, running_totals
from starloom.operators.merge import replace_by_keys, scd1_upsert
from starloom.operators.versions import latest_versions
from starloom.plans.dimensions import DIM_BRANCH, incoming_members, refresh_dimension
from starloom.schema import SALE_SCHEMA

# Made-up sales rows for the tests: a quoted comma in a name, one date ID on
# two dates, a model ID without a hyphen, zero units, two hyphens, a NULL
# dealer and an impossible date.
EDGE = [
    ("B2", "D1", "Arc-M1", "900", 2, "T1", 1, 3, 2021, "North", "Hale, Reed Cars", "Arc"),
    ("B2", "D1", "Arc-M1", "500", 1, "T1", 2, 3, 2021, "North", "Hale, Reed Cars", "Arc"),
    ("B2", "D2", "BoltM2", "700", 0, "T2", 3, 3, 2021, "North East", "Vale Cars", "Bolt"),
    ("B3", None, "Cy-M3-X", "300", None, "T2", 31, 2, 2021, "South", None, "Cy"),
]
COLS = ["Branch_ID", "Dealer_ID", "Model_ID", "Revenue", "Units_Sold", "Date_ID", "Day", "Month", "Year",
        "BranchName", "DealerName", "Product_Name"]


@pytest.fixture(scope="module")
def edge(spark):
    ts = dt.datetime(2021, 3, 4, 12, 0, 0)
    rows = [(i + 1, *r, ts + dt.timedelta(hours=i), ts + dt.timedelta(hours=i, minutes=5))
            for i, r in enumerate(EDGE)]
    return spark.createDataFrame(rows, SALE_SCHEMA)


def test_derived_columns_on_edge_rows(edge):
    out = edge.select(model_category("Model_ID"), model_name("Model_ID"),
                      revenue_per_unit(parse_whole_number("Revenue"), F.col("Units_Sold")),
                      sale_date("Year", "Month", "Day")).collect()
    assert [tuple(r) for r in out] == [
        ("Arc", "M1", 450.0, dt.date(2021, 3, 1)),
        ("Arc", "M1", 500.0, dt.date(2021, 3, 2)),
        ("BoltM2", None, None, dt.date(2021, 3, 3)),
        ("Cy", "M3", None, None),
    ]


@pytest.mark.parametrize("text,value", [
    (" 84512  ", 84512), ("-12", -12), ("n/a", None), ("", None), (None, None), ("1 000", None),
    ("12.5", None), ("1,000", None), ("9" * 18, int("9" * 18)), ("9" * 19, None), ("+5", None)])
def test_parse_whole_number(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_whole_number("t")).first()[0]
    assert got == value


@pytest.mark.parametrize("y,m,d,ok", [(2020, 2, 29, True), (2021, 2, 29, False), (2021, 2, 30, False),
                                      (2021, 1, 32, False), (2021, 13, 1, False), (2021, 4, 31, False),
                                      (None, 1, 1, False), (2021, 12, 31, True), (2021, 0, 5, False)])
def test_sale_date_never_raises(spark, y, m, d, ok):
    got = spark.createDataFrame([(y, m, d)], "y int, m int, d int").select(sale_date("y", "m", "d")).first()[0]
    assert (got is not None) == ok


def test_normalize_name_is_idempotent_and_case_blind(spark):
    # Made-up names for the test.
    names = ["  hale  \t reed\r\n cars ", "HALE REED CARS", "", "   ", None, "straße", "Solévik"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    once = df.select(normalize_name("n").alias("n"))
    twice = once.select(normalize_name("n").alias("n"))
    got = [r.n for r in once.collect()]
    assert got[:5] == ["HALE REED CARS", "HALE REED CARS", None, None, None]
    assert got[5] == "STRASSE" and got[6] == "SOLÉVIK"
    assert got == [r.n for r in twice.collect()]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP'2021-01-01 02:00:00 UTC' AS ts")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2021, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_latest_versions_ignores_arrival_order(spark):
    rows = [(1, dt.datetime(2021, 1, 2), "b", dt.datetime(2021, 1, 3)),
            (1, dt.datetime(2021, 1, 1), "a", dt.datetime(2021, 3, 1)),
            (1, dt.datetime(2021, 1, 2), "b", dt.datetime(2021, 1, 3)),
            (2, dt.datetime(2021, 1, 1), "c", dt.datetime(2021, 1, 1))]
    df = spark.createDataFrame(rows, "Sale_ID long, updated_at timestamp, v string, landed_at timestamp")
    got = sorted((r.Sale_ID, r.v) for r in latest_versions(df).collect())
    assert got == [(1, "b"), (2, "c")]


def test_first_load_and_second_batch_keep_keys(spark, edge):
    first = incoming_members(DIM_BRANCH, edge)
    dim, max_key = refresh_dimension(DIM_BRANCH, first, None, 0)
    assert sorted(map(tuple, dim.collect())) == [("B2", "North East", 1), ("B3", "South", 2)]
    assert max_key == 2
    # A new branch that sorts first gets the next key; B2's name becomes NULL.
    second = spark.createDataFrame([("B1", "West", dt.datetime(2021, 4, 1)), ("B2", None, dt.datetime(2021, 4, 1))],
                                   "Branch_ID string, BranchName string, updated_at timestamp")
    dim2, max2 = refresh_dimension(DIM_BRANCH, incoming_members(DIM_BRANCH, second), dim, max_key)
    assert sorted(map(tuple, dim2.collect()), key=lambda r: r[2]) == [
        ("B2", None, 1), ("B3", "South", 2), ("B1", "West", 3)]
    assert max2 == 3
    # Replaying the same batch changes nothing.
    dim3, max3 = refresh_dimension(DIM_BRANCH, incoming_members(DIM_BRANCH, second), dim2, max2)
    assert sorted(map(tuple, dim3.collect()), key=lambda r: r[2]) == sorted(map(tuple, dim2.collect()),
                                                                             key=lambda r: r[2])
    assert max3 == 3


def test_scd1_upsert_takes_null_updates(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "k string, v string, key long")
    source = spark.createDataFrame([("b", None, 2), ("c", "z", 3)], "k string, v string, key long")
    got = sorted(map(tuple, scd1_upsert(target, source, ["k"]).collect()))
    assert got == [("a", "x", 1), ("b", None, 2), ("c", "z", 3)]


def test_replace_by_keys_is_null_safe_and_idempotent(spark):
    target = spark.createDataFrame([(1, None, 10), (1, None, 11), (2, 3, 20)], "a long, b long, m long")
    batch = spark.createDataFrame([(1, None, 99)], "a long, b long, m long")
    once = replace_by_keys(target, batch, ["a", "b"])
    assert sorted(map(tuple, once.collect())) == [(1, None, 99), (2, 3, 20)]
    twice = replace_by_keys(once, batch, ["a", "b"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


keys_strategy = st.lists(st.text(alphabet="abcXYZé-0 ", max_size=4), max_size=40, unique=True)


@settings(max_examples=8, deadline=None)
@given(keys=keys_strategy, base=st.integers(0, 50), per_range=st.integers(1, 7))
def test_assign_keys_equals_global_ranking(spark, keys, base, per_range):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.key for r in assign_keys(df, ["k"], "key", base, rows_per_range=per_range).collect()}
    want = {k: base + i + 1 for i, k in enumerate(sorted(keys, key=lambda s: s.encode("utf-8")))}
    assert got == want


rows_strategy = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 2)), max_size=40)


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, per_range=st.integers(1, 5), chunk=st.integers(1, 3))
def test_number_rows_numbers_copies_densely(spark, rows, per_range, chunk):
    df = spark.createDataFrame(rows, "a int, b int")
    got = number_rows(df, ["a", "b"], "id", 10, rows_per_range=per_range, expand_chunk=chunk).collect()
    assert sorted(r.id for r in got) == list(range(11, 11 + len(rows)))
    ordered = sorted(((r.a is not None, r.a or 0, r.b), r.id) for r in got)
    assert [i for _, i in ordered] == sorted(i for _, i in ordered)


def test_running_totals_take_many_ranges(spark):
    running_totals(spark, {0: 1}).collect()  # the session's first such table is slower
    start = time.perf_counter()
    totals = running_totals(spark, {r: r % 3 for r in range(100_000)}).collect()
    assert time.perf_counter() - start < 2
    assert [(r._range, r._before) for r in totals[:5]] == [(0, 0), (1, 0), (2, 1), (3, 3), (4, 3)]
    assert totals[-1]._before == sum(r % 3 for r in range(99_999))
