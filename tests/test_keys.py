"""Dense surrogate keys: rank by natural key, independent of partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starkiln.operators.keys import assign_dense_keys, next_key
from starkiln.operators.dimensions import scd1_dimension
from starkiln.schema import DimensionSpec

SPEC = DimensionSpec("thing", "dim_thing", "id", ("name",), "thing_key")


def _keys(df):
    return {r["id"]: r["thing_key"] for r in df.collect()}


def test_keys_follow_binary_order_across_many_partitions(spark):
    ids = [f"ID{i:05d}" for i in range(2000)] + ["DT2024925", "DT20241231", "a", "Z", "é"]
    members = spark.createDataFrame([(i,) for i in ids], "id string").repartition(7)
    got = _keys(assign_dense_keys(members, "id", "thing_key", start=101, rows_per_partition=97))
    expected = {v: 101 + r for r, v in enumerate(sorted(ids, key=lambda s: s.encode("utf-8")))}
    assert got == expected


@settings(max_examples=5, deadline=None)
@given(st.sets(st.text(alphabet="ABCxyz-09 ", min_size=1, max_size=6), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=9), st.integers(min_value=0, max_value=10**12))
def test_keys_independent_of_partitioning(spark, ids, parts, start):
    members = spark.createDataFrame([(i,) for i in ids], "id string").repartition(parts)
    got = _keys(assign_dense_keys(members, "id", "thing_key", start=start, rows_per_partition=7))
    ordered = sorted(ids, key=lambda s: s.encode("utf-8"))
    assert got == {v: start + r for r, v in enumerate(ordered)}


def test_next_key(spark):
    empty = spark.createDataFrame([], "thing_key bigint")
    assert next_key(empty, "thing_key") == 1
    gaps = spark.createDataFrame([(5,), (8589934593,)], "thing_key bigint")
    assert next_key(gaps, "thing_key") == 8589934594


def test_scd1_keeps_keys_and_updates_every_stored_copy(spark):
    # Stored and incoming members made up for the test: a repeated ID, a null ID.
    stored = spark.createDataFrame(
        [("B1", "old", 7), ("B1", "old ", 9), (None, "nameless", 3), ("B2", "keep", 4)],
        "id string, name string, thing_key bigint")
    incoming = spark.createDataFrame(
        [("B1", "new", "D2"), ("B1", "older", "D1"), ("B3", None, "D1"), ("B3", "x", None), (None, "n", "D9")],
        "id string, name string, Date_ID string")
    out = sorted(tuple(r) for r in scd1_dimension(incoming, stored, SPEC).collect() if r[0] is not None)
    assert out == [("B1", "new", 7), ("B1", "new", 9), ("B2", "keep", 4), ("B3", None, 10)]
    again = scd1_dimension(incoming, scd1_dimension(incoming, stored, SPEC), SPEC)
    assert again.where(F.col("id").isNull()).count() == 1
    assert sorted(tuple(r) for r in again.collect() if r[0] is not None) == out
