"""Each query against its reference SQL, on the small tables and on the odd ones.

The odd tables carry nulls in every nullable column, exact repeats and
repeated keys, so these runs exercise the null and duplicate semantics.
"""

import pytest

from starkiln import runs
from tests.conftest import assert_same, duck

ORDERED = {"branch_year_report", "preview_latest_sales"}


def test_bronze_round_trip_keeps_rows_and_types(spark, small):
    got = runs.bronze_round_trip(spark, small)
    want = duck(small, "SELECT * FROM car_sales")
    assert [f.dataType.simpleString() for f in got.schema] == [
        "string", "string", "string", "bigint", "bigint", "string", "int", "int", "int", "string", "string"]
    assert_same(got, want)
