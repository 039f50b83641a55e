"""As-of join, shared names and stored activity against plain Python."""

import random

from pyspark.sql import functions as F

from starkiln.operators.asof import last_before
from starkiln.plans import activity, shared_names
from starkiln.schema import SALES_SCHEMA
from starkiln.sources.tables import Warehouse


def test_last_value_is_carried_across_the_parts_of_a_hot_key(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([f"{i:04d}" for i in range(900)] + [None]), i) for i in range(3000)]
    values = {(rng.choice(["hot", "a", "c"]), f"{rng.randrange(900):04d}"): i for i in range(60)}
    stored = spark.createDataFrame([(k, t, v) for (k, t), v in values.items()], "k string, t string, v int")
    found = last_before(spark.createDataFrame(rows, "k string, t string, i int"), stored, "k", "t", {"t": "last_t", "v": "last_v"})

    def expected(key, time):
        before = [t for k, t in values if key is not None and time is not None and k == key and t < time]
        return (max(before), values[key, max(before)]) if before else (None, None)

    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == [(*row, *expected(*row[:2])) for row in rows]


def test_shared_names_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [("B", rng.choice(["D1", "D2", "D3", "D4", None]), "M", 1, 1, rng.choice([f"DT2024{d:04d}" for d in range(300)] + [None]), 1, 1, 2024, "N",
             rng.choice(["Ann", " ann ", "Bob", "É", "É", " ", None])) for _ in range(60)]
    periods = {}
    for _, dealer, _, _, _, day, *_, name in rows:
        if dealer and day and name and name.strip():
            key = (name.replace("É", "É").strip().lower(), dealer)
            low, high = periods.get(key, (day, day))
            periods[key] = (min(low, day), max(high, day))
    expected = {(name, a, b, max(x[0], y[0]), min(x[1], y[1])) for (name, a), x in periods.items() for (other, b), y in periods.items()
                if name == other and a < b and x[0] <= y[1] and y[0] <= x[1]}
    for width in (1, 7, 64):
        found = shared_names.dealers_sharing_a_name(spark.createDataFrame(rows, SALES_SCHEMA), width).collect()
        assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_stored_activity_grows_with_new_sales(spark):
    rows = [("B1", f"D{i % 900}", "M", 1, 1, "DT", i % 28 + 1, i % 12 + 1, 2022 + i // 12 % 3, "N", None) for i in range(6000)]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    wh = Warehouse.scratch(spark, "act")
    activity.add_sales(wh, sales.where("Year < 2024"))
    files = {r[0] for r in wh.read(activity.TABLE).select(F.input_file_name()).distinct().collect()}
    activity.add_sales(wh, sales.where("Year = 2024"))
    stored = activity.add_sales(wh, sales.where("Year = 2024"))      # again: nothing changes
    assert files <= {r[0] for r in stored.select(F.input_file_name()).distinct().collect()}
    found = {(r.Year, r.Month): r.dealers_approx for r in activity.rolling_active_dealers(stored).collect()}
    assert len(found) == 36
    for (year, month), n in found.items():
        exact = len({dealer for _, dealer, *_, m, y, _, _ in rows if 0 <= 12 * year + month - 12 * y - m < 12})
        assert abs(n - exact) <= 0.05 * exact
