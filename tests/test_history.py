"""Type 2 dealer history: versions, batches and stable keys."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starkiln.plans import jobs
from starkiln.schema import DIM_DEALER
from starkiln.sources.tables import Warehouse

SCHEMA = "Dealer_ID string, Date_ID string, DealerName string"


def expected(rows):
    """The versions of each dealer, worked out day by day."""
    found = set()
    for dealer in {d for d, day, _ in rows if d is not None and day is not None}:
        days = {}
        for d, day, name in rows:
            if d == dealer and day is not None:
                days.setdefault(day, set()).add(name)
        names = [(day, max((n for n in days[day] if n is not None), default=None)) for day in sorted(days)]
        known = next((n for _, n in names if n is not None), None)
        runs = []
        for day, name in names:
            known = name if name is not None else known
            if not runs or runs[-1][1] != known:
                runs.append((day, known))
        for i, (day, name) in enumerate(runs):
            until = runs[i + 1][0] if i + 1 < len(runs) else None
            found.add((dealer, name, day, until, until is None))
    return found


def _load(spark, wh, rows):
    table = jobs.load_name_history(wh, spark.createDataFrame(rows, SCHEMA), DIM_DEALER)
    found = {tuple(r) for r in table.collect()}
    assert len({r[5] for r in found}) == len(found)
    return found


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["D1", "D2", None]), st.sampled_from(["1", "2", "3", "4", "5", None]),
                          st.sampled_from(["a", "b", None])), max_size=14))
def test_batches_equal_one_load_and_keys_never_change(spark, rows):
    wh = Warehouse.scratch(spark, "history")
    first = _load(spark, wh, [r for r in rows if r[1] is not None and r[1] < "3"])
    both = _load(spark, wh, [r for r in rows if r[1] is None or r[1] >= "3"])
    assert {r[:5] for r in both} == expected(rows)
    assert {(r[0], r[2]): r[5] for r in first}.items() <= {(r[0], r[2]): r[5] for r in both}.items()
    assert _load(spark, wh, [r for r in rows if r[1] is not None and r[1] >= "3"]) == both


def test_history_of_sales(spark, small):
    sales = spark.read.parquet(f"{small}/car_sales.parquet")
    rows = [tuple(r) for r in sales.select("Dealer_ID", "Date_ID", "DealerName").collect()]
    history = jobs.load_name_history(Warehouse.scratch(spark, "history"), sales, DIM_DEALER)
    by_dealer = {}
    for row in rows:
        by_dealer.setdefault(row[0], []).append(row)
    want = set().union(*(expected(part) for part in by_dealer.values()))
    assert {tuple(r)[:5] for r in history.collect()} == want
    assert history.groupBy("Dealer_ID").agg(F.count_if("is_current").alias("n")).where("n <> 1").count() == 0
