"""Physical plans: pushed-down bounds, pruned columns, no Python in the hot paths."""

from starkiln.operators.watermark import slice_rows
from starkiln.plans import quality, reports, silver
from starkiln.schema import SALES_SCHEMA
from starkiln.sources.tables import SourceTables
from starkiln import runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_bounds_reach_the_parquet_scan(spark, small):
    sales = SourceTables(spark, small).car_sales
    plan = _plan(slice_rows(sales, "Date_ID", "DT20240930", "DT20241231"))
    assert "PushedFilters: [IsNotNull(Date_ID), GreaterThan(Date_ID,DT20240930), LessThanOrEqual(Date_ID,DT20241231)]" in plan


def test_report_reads_only_the_columns_it_needs(spark, small):
    plan = _plan(silver.branch_year_report(SourceTables(spark, small).car_sales))
    assert "ReadSchema: struct<Revenue:bigint,Units_Sold:bigint,Year:int,BranchName:string>" in plan


def test_top_dealers_limits_each_branch_before_the_shuffle(spark, small):
    plan = _plan(reports.top_dealers_per_branch(SourceTables(spark, small).car_sales))
    assert "WindowGroupLimit" in plan


def test_no_python_in_reports_and_loads(spark, small):
    for fn in (runs.branch_year_report, runs.monthly_branch_revenue, runs.fact_key_collisions,
               runs.resolve_star_keys, runs.csv_scan, runs.orphan_members_report):
        plan = _plan(fn(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_copies_are_counted_after_rows_are_dealt_out(spark):
    sales = spark.createDataFrame([("B1", "D1", "M-1", 10, 2, "DT20240305", 5, 3, 2024, "North", "Ann")] * 2, SALES_SCHEMA)
    plan = _plan(quality.repeated_sales_rows(sales))
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")
