"""Properties of the warehouse refresh over generated sales rows.

Two refreshes over a growing source end in the same dimensions and fact
(compared by natural IDs) as one refresh over everything, in both refresh
modes; revenue and units of copied rows are conserved in the fact.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starkiln.plans import jobs
from starkiln.schema import SALES_SCHEMA
from starkiln.sources.tables import Warehouse

DAYS = ["DT01", "DT02", "DT03", "DT04", "DT05"]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["B1", "B2", None]), st.sampled_from(["D1", "D2", "d1", None]),
        st.sampled_from(["V-M1", "M2", "-M3", None]), st.one_of(st.none(), st.integers(-50, 500)),
        st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(DAYS + [None]),
        st.sampled_from(["North", "North ", None]), st.sampled_from(["Alpha", "ALPHA", None]),
    ),
    min_size=1, max_size=25,
)


def _sales(spark, rows):
    full = [(b, d, m, r, u, t, 1, 1, 2024, bn, dn) for b, d, m, r, u, t, bn, dn in rows]
    return spark.createDataFrame(full, SALES_SCHEMA)


def _by_ids(wh):
    fact = jobs.fact_with_natural_ids(wh)
    return sorted((tuple(r) for r in fact.collect()), key=repr)


def _members(wh):
    out = {}
    for t, cols in (("dim_branch", 2), ("dim_dealer", 2), ("dim_model", 2), ("dim_date", 1)):
        out[t] = sorted((tuple(r[:cols]) for r in wh.read(t).collect()), key=repr)
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, st.sampled_from(DAYS[:-1]), st.booleans())
def test_two_loads_equal_one_full_load(spark, rows, cutoff, incremental):
    sales = _sales(spark, rows)
    once, twice = Warehouse.scratch(spark, "p"), Warehouse.scratch(spark, "p")
    jobs.refresh_warehouse(once, sales, incremental=incremental)
    jobs.refresh_warehouse(twice, sales.where(sales.Date_ID <= cutoff), incremental=incremental)
    jobs.refresh_warehouse(twice, sales, incremental=incremental)
    assert _by_ids(twice) == _by_ids(once)
    assert _members(twice) == _members(once)
    copied = [r for r in rows if r[5] is not None]
    fact = once.read("fact_sales").collect()
    revenue = [r[3] for r in copied if r[3] is not None]
    assert sum(f.Revenue for f in fact if f.Revenue is not None) == sum(revenue)
    assert sum(f.Units_Sold for f in fact if f.Units_Sold is not None) == sum(r[4] for r in copied if r[4] is not None)


def test_source_and_fact_totals_agree_per_day(spark, odd):
    from pyspark.sql import functions as F

    from starkiln import runs

    # Two days may share their smallest stored key; only those cannot be told apart.
    keys = runs.load_dim_date(spark, odd).where("Date_ID is not null").groupBy("Date_ID").agg(F.min("dim_date_key").alias("k"))
    shared = keys.join(keys.groupBy("k").count().where("count > 1"), "k").select("Date_ID")
    totals = runs.fact_totals_reconciliation(spark, odd).join(shared, "Date_ID", "left_anti")
    assert totals.count() > 0
    assert totals.where("not (source_revenue <=> fact_revenue) or not (source_units <=> fact_units)").count() == 0
