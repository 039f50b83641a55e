"""Loads do not sort or rewrite more rows than they must."""

from pyspark.sql import DataFrameWriter

from starkiln.operators.members import latest_members
from starkiln.plans import jobs
from starkiln.schema import DIM_DEALER, SALES_SCHEMA
from starkiln.sources.tables import Warehouse


def _sale(dealer, day, name="N", revenue=10):
    return ("B1", dealer, "M-1", revenue, 1, day, 1, 1, 2024, "Branch", name)


def _sales(spark, *rows):
    return spark.createDataFrame([_sale(*r) for r in rows], SALES_SCHEMA)


def test_silver_is_written_without_a_sort_by_batch(spark, monkeypatch):
    seen, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        if "/silver/" in path:
            seen.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    wh = Warehouse.scratch(spark, "unsorted")
    jobs.ingest_bronze(_sales(spark, ("D1", "DT20240101")), wh)
    assert jobs.rebuild_silver(wh).count() == 1
    assert seen and min(seen) > 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_latest_names_are_found_without_sorting_all_rows(spark):
    sales = _sales(spark, ("D1", "DT20240102", "new"), ("D1", "DT20240101", "old"), ("D1", None, "zz"), ("D2", "DT202401", "a"),
                   ("D2", "DT20240101", "b"), ("D2", "DT2024010", "c"), ("D3", None, "x"), ("D3", None, None), ("D4", "DT20240101", "p"),
                   ("D4", "DT20240101", "q"), ("D5", "DT00000001", "low"), ("D5", "", "empty"), ("D6", "dt20240101", "small"), ("D6", "DT20250101", "great"))
    found = latest_members(sales, DIM_DEALER)
    assert {tuple(r) for r in found.collect()} == {("D1", "new"), ("D2", "b"), ("D3", "x"), ("D4", "q"), ("D5", "low"), ("D6", "small")}
    steps = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Aggregate(" in line]
    assert "HashAggregate(" in steps[-1]  # the step next to the scan


def test_a_merge_writes_the_rows_of_its_partitions_once(spark, monkeypatch):
    wh, seen, write = Warehouse.scratch(spark, "merged"), [], DataFrameWriter.parquet
    jobs.refresh_warehouse(wh, _sales(spark, ("D1", "DT20240101")), incremental=True)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *args, **kwargs: seen.append(path) or write(self, path, *args, **kwargs))
    jobs.refresh_warehouse(wh, _sales(spark, ("D1", "DT20240101"), ("D2", "DT20240102"), ("D2", "DT20240102")), incremental=True)
    assert len([path for path in seen if "/fact_sales" in path]) == 1
    assert sorted(r.Revenue for r in wh.read("fact_sales").collect()) == [10, 20]
