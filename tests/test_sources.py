import csv
import datetime as dt
import os

import pytest

from starloom.schema import SALE_COLUMNS, SALE_SCHEMA
from starloom.sources import storage
from starloom.sources.files import read_sales_csv

UTC = dt.timezone.utc

# Made-up sales for the tests: a name with a comma and quotes, padded text,
# non-ASCII letters, an empty revenue and NULLs.
ROWS = [
    (1, "BR0000001", "DLR0000001", "Arv-M1", " 84512  ", 2, "DT00001", 1, 3, 2021, "  NORTH  MOTORS ",
     'Hale, "Reed" Cars', "Arvena", dt.datetime(2021, 3, 1, 8, 0, 0, 123456, UTC), dt.datetime(2021, 3, 1, 9, tzinfo=UTC)),
    (2, None, "DLR0000002", "ArvM7", "", None, "DT00002", 32, 1, 2021, "Sölvik Motors", None, None,
     dt.datetime(2021, 6, 30, 0, 0, 0, tzinfo=UTC), dt.datetime(2021, 7, 2, tzinfo=UTC)),
    (3, "BR0000002", None, None, "n/a", 0, None, 5, 5, 2022, "Vale", "Vale Cars", "Cy",
     dt.datetime(2022, 1, 1, tzinfo=UTC), dt.datetime(2022, 1, 1, 0, 5, tzinfo=UTC)),
]


def _text(v):
    if v is None:
        return ""
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")
    return str(v)


def write_csv(path, header=SALE_COLUMNS, rows=ROWS):
    with open(path, "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f, lineterminator="\r\n")
        w.writerow(header)
        for r in rows:
            w.writerow([_text(v) for v in r])


def test_csv_round_trip_keeps_text_exactly(spark):
    folder = storage.new_work_dir(spark, "csv-test")
    os.makedirs(folder)
    write_csv(f"{folder}/a.csv")
    got = {r.Sale_ID: r for r in read_sales_csv(spark, folder).collect()}
    assert got[1].BranchName == "  NORTH  MOTORS " and got[1].DealerName == 'Hale, "Reed" Cars'
    assert got[1].Revenue == " 84512  " and got[1].Units_Sold == 2
    assert got[2].BranchName == "Sölvik Motors" and got[2].Revenue is None and got[2].Units_Sold is None
    assert got[1].updated_at.replace(tzinfo=None) == dt.datetime(2021, 3, 1, 8, 0, 0, 123456)
    assert read_sales_csv(spark, folder).schema == SALE_SCHEMA


def test_csv_with_another_header_is_rejected(spark):
    folder = storage.new_work_dir(spark, "csv-bad")
    os.makedirs(folder)
    write_csv(f"{folder}/a.csv", header=[c if c != "Revenue" else "Amount" for c in SALE_COLUMNS])
    with pytest.raises(Exception, match="(?i)header"):
        read_sales_csv(spark, folder).collect()
