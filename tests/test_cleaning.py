"""Cleaned silver: repaired days, tidy names, copies and the quarantine."""

from starkiln.plans.cleaning import clean_sales, clean_silver
from starkiln.schema import SALES_COLUMNS, SALES_SCHEMA
from starkiln.sources.tables import Warehouse


def row(date_id, day=5, month=3, year=2024, branch="North", dealer="Ann"):
    return ("B1", "D1", "M-1", 10, 2, date_id, day, month, year, branch, dealer)


def test_days_names_copies_and_quarantine(spark):
    # Made-up rows: decomposed accents, blanks, impossible days and missing parts.
    rows = [
        row("DT20240305"), row("DT20240305", branch=" North  "), row("dt2024-3-5"), row(None),
        row("DT20240305", branch="Jose\u0301"), row("DT20240305", branch="Jos\u00e9"), row("DT20240305", branch="\tNorth"),
        row("DT20240230"), row("DT20240305\n"), row("DT20240230", day=30, month=2), row(None, year=None), row("x", year=0), row("DT00000101", year=12345),
    ]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    clean, quarantined = clean_silver(Warehouse.scratch(spark, "clean"), sales)
    assert {(r.Date_ID, r.BranchName): r.copies for r in clean.collect()} == {
        ("DT20240305", "North"): 6, ("DT20240305", "Jos\u00e9"): 2, ("DT20240305", "\tNorth"): 1}
    assert sorted(map(repr, map(tuple, quarantined.collect()))) == sorted(map(repr, rows[9:]))
    again = clean_sales(clean)
    assert sorted(map(tuple, again.select(*SALES_COLUMNS).collect())) == sorted(map(tuple, clean.select(*SALES_COLUMNS).collect()))


def test_copies_are_counted_after_rows_are_dealt_out(spark):
    plan = clean_sales(spark.createDataFrame([row("DT20240305")], SALES_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")
