"""Bronze ingest by cursor: bounds, late rows, empty slices, retries."""

from starkiln.plans import jobs
from starkiln.schema import SALES_SCHEMA
from starkiln.sources import bronze
from starkiln.sources.tables import Warehouse


def _sales(spark, ids):
    """Sales rows made up for the test, one per given day identifier."""
    rows = [("B", "D", "M", 1, 1, d, 1, 1, 2024, "n", "d") for d in ids]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_first_run_has_no_lower_bound_and_skips_nulls(spark):
    wh = Warehouse.scratch(spark, "t")
    res = jobs.ingest_bronze(_sales(spark, ["DT20240101", None, "DT20240102"]), wh)
    assert (res.batch, res.rows_copied, res.high) == ("initial", 2, "DT20240102")
    assert jobs.cursor_store(wh).current() == "DT20240102"


def test_rows_at_or_below_cursor_are_skipped_and_text_order_rules(spark):
    wh = Warehouse.scratch(spark, "t")
    jobs.cursor_store(wh).commit("DT20240930")
    src = _sales(spark, ["DT20240930", "DT20240929", "DT20241231", "DT2024925", "DT20241001"])
    res = jobs.ingest_bronze(src, wh)
    landed = sorted(r.Date_ID for r in bronze.read_all(spark, wh.bronze_path).collect())
    assert landed == ["DT20241001", "DT20241231", "DT2024925"]
    assert (res.batch, res.high) == ("DT20240930", "DT2024925")
    assert bronze.batch_labels(spark, wh.bronze_path) == ["DT20240930"]


def test_empty_slice_writes_nothing_and_keeps_cursor(spark):
    wh = Warehouse.scratch(spark, "t")
    src = _sales(spark, ["DT1", "DT2"])
    jobs.ingest_bronze(src, wh)
    res = jobs.ingest_bronze(src, wh)
    assert (res.rows_copied, res.committed) == (0, False)
    assert bronze.batch_labels(spark, wh.bronze_path) == ["initial"]
    assert jobs.cursor_store(wh).current() == "DT2"
    empty = Warehouse.scratch(spark, "t")
    assert jobs.ingest_bronze(_sales(spark, []), empty).rows_copied == 0
    assert jobs.cursor_store(empty).current() is None


def test_retry_after_uncommitted_write_replaces_the_batch(spark):
    wh = Warehouse.scratch(spark, "t")
    jobs.cursor_store(wh).commit("DT1")
    jobs.ingest_bronze(_sales(spark, ["DT2", "DT3"]), wh, commit=False)
    assert jobs.cursor_store(wh).current() == "DT1"
    jobs.ingest_bronze(_sales(spark, ["DT2", "DT3", "DT4"]), wh)
    assert sorted(r.Date_ID for r in bronze.read_all(spark, wh.bronze_path).collect()) == ["DT2", "DT3", "DT4"]
    assert jobs.cursor_store(wh).current() == "DT4"


def test_new_session_reattaches_latest_complete_version(spark):
    wh = Warehouse.scratch(spark, "t")
    wh.write("dim_x", spark.createDataFrame([(1,)], "k bigint"))
    wh.write("dim_x", spark.createDataFrame([(1,), (2,)], "k bigint"))
    spark.sql(f"DROP TABLE {wh.name('dim_x')}")
    again = Warehouse(spark, wh.root, wh.prefix)
    assert again.exists("dim_x")
    assert sorted(r.k for r in again.read("dim_x").collect()) == [1, 2]
