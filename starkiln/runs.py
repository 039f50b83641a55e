"""Runnable jobs and reports over a folder of source tables.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds the
input tables as ``<name>.parquet`` (``car_sales``, ``csv_drops``,
``water_table``, ``gold_dim_*``), and returns a DataFrame. Jobs that write
(bronze, silver, gold, cursor) use a fresh warehouse under the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators.dimensions import scd1_dimension
from starkiln.operators.watermark import cursor_table, high_watermark
from starkiln.plans import activity, approx, audits, cleaning, dated_star, insights, jobs, prices, quality, reports, repurchase, segments, silver, star
from starkiln.schema import DIM_DEALER, FACT_SALES, SALES_COLUMNS
from starkiln.sources import bronze, csv_lines
from starkiln.sources.files import sql_over_files
from starkiln.sources.tables import SourceTables, Warehouse


def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def _stored_dims(t: SourceTables) -> dict[str, DataFrame]:
    return {d.name: t.gold_dim(d.name) for d in FACT_SALES.dimensions}


def _stored_dim_paths(t: SourceTables) -> dict[str, str]:
    return {d.name: t.path(f"gold_dim_{d.name}") for d in FACT_SALES.dimensions}


# -- silver and reports -------------------------------------------------------
def branch_year_report(spark, source_dir):
    """Yearly report per branch name: summed revenue per unit and sale lines, ordered."""
    return silver.branch_year_report(silver.enrich(_src(spark, source_dir).car_sales))


def monthly_branch_revenue(spark, source_dir):
    """Revenue, units and sale lines per branch and month."""
    return reports.monthly_branch_revenue(_src(spark, source_dir).car_sales)


def category_year_sales(spark, source_dir):
    """Units, revenue, distinct models and sale lines per model category and year."""
    return reports.category_year_sales(_src(spark, source_dir).car_sales)


def top_dealers_per_branch(spark, source_dir):
    """The ten highest-revenue dealers of each branch."""
    return reports.top_dealers_per_branch(_src(spark, source_dir).car_sales)


def new_dealers_by_month(spark, source_dir):
    """Dealers counted in the month of their first purchase."""
    return reports.new_dealers_by_month(_src(spark, source_dir).car_sales)


def branch_revenue_share(spark, source_dir):
    """Each branch's yearly revenue and its share of the year."""
    return reports.branch_revenue_share(_src(spark, source_dir).car_sales)


def branch_running_revenue(spark, source_dir):
    """Monthly revenue per branch with its running total."""
    return reports.branch_running_revenue(_src(spark, source_dir).car_sales)


def revenue_yoy_by_branch(spark, source_dir):
    """Yearly revenue per branch against the previous year, with growth."""
    return reports.revenue_yoy_by_branch(_src(spark, source_dir).car_sales)


def dealer_summary(spark, source_dir):
    """One row per dealer: first and last day, lines, units, revenue, branches."""
    return reports.dealer_summary(_src(spark, source_dir).car_sales)


def revenue_rollup(spark, source_dir):
    """Revenue and lines rolled up from branch-month to month, year and total."""
    return reports.revenue_rollup(_src(spark, source_dir).car_sales)


def monthly_units_pivot(spark, source_dir):
    """Units per branch and year, one column per month."""
    return reports.monthly_units_pivot(_src(spark, source_dir).car_sales)


def preview_latest_sales(spark, source_dir):
    """The five most recent sale lines in a repeatable order."""
    return reports.preview_latest_sales(_src(spark, source_dir).car_sales)


def dealer_cohort_retention(spark, source_dir):
    """Dealers of each first-purchase-year cohort still buying in later years."""
    return reports.dealer_cohort_retention(_src(spark, source_dir).car_sales)


def dealer_rfm_segments(spark, source_dir):
    """Every dealer scored from 1 to 5 on how recently, how often and for how much it bought."""
    return segments.dealer_rfm_segments(_src(spark, source_dir).car_sales)


def revenue_per_unit_by_model(spark, source_dir):
    """Priced lines and min, max, mean revenue per unit per model."""
    return reports.revenue_per_unit_by_model(_src(spark, source_dir).car_sales)


# -- data quality ---------------------------------------------------------------
def column_null_profile(spark, source_dir):
    """Null and distinct-value counts per sales column."""
    return quality.column_null_profile(_src(spark, source_dir).car_sales)


def date_id_quality(spark, source_dir):
    """Sale rows per day-identifier class: null, malformed, mismatch, ok."""
    return quality.date_id_quality(_src(spark, source_dir).car_sales)


def repeated_sales_rows(spark, source_dir):
    """Sale lines stored more than once, with their copies."""
    return quality.repeated_sales_rows(_src(spark, source_dir).car_sales)


def fact_key_collisions(spark, source_dir):
    """Four-ID combinations carried by several sale lines."""
    return quality.fact_key_collisions(_src(spark, source_dir).car_sales)


def distinct_members(spark, source_dir):
    """Distinct branch ID and name pairs."""
    return quality.distinct_branch_members(_src(spark, source_dir).car_sales)


def dealer_name_variants(spark, source_dir):
    """Dealers under several names, before and after normalising case, blanks and Unicode."""
    return quality.dealer_name_variants(_src(spark, source_dir).car_sales)


def branch_rename_history(spark, source_dir):
    """Each name of renamed branches with its first and last day."""
    return quality.branch_rename_history(_src(spark, source_dir).car_sales)


def high_watermark_of_sales(spark, source_dir):
    """The greatest day identifier of the sales table (the next ingest's bound)."""
    return high_watermark(_src(spark, source_dir).car_sales, "Date_ID", "max_date")


def watermark_read(spark, source_dir):
    """The committed ingest cursor."""
    return cursor_table(_src(spark, source_dir).water_table)


# -- dimension audits -------------------------------------------------------------
def next_surrogate_keys(spark, source_dir):
    """First free surrogate key of each stored dimension."""
    return audits.next_surrogate_keys(_stored_dims(_src(spark, source_dir)))


def dimension_key_audit(spark, source_dir):
    """Stored dimensions: rows, null IDs, IDs stored twice, keys used twice."""
    return audits.dimension_key_audit(_stored_dims(_src(spark, source_dir)))


def orphan_members_report(spark, source_dir):
    """Sales IDs missing from each stored dimension, and their rows."""
    t = _src(spark, source_dir)
    return audits.orphan_members_report(t.car_sales, _stored_dims(t))


def dealer_new_vs_existing(spark, source_dir):
    """Incoming dealers with their stored key, or marked new."""
    t = _src(spark, source_dir)
    return audits.dealer_new_vs_existing(t.car_sales, t.gold_dim("dealer"))


def resolve_star_keys(spark, source_dir):
    """Every sale with the stored dimension keys in place of natural IDs."""
    t = _src(spark, source_dir)
    return audits.resolve_with_stored_keys(t.car_sales, _stored_dims(t))


def dim_change_preview(spark, source_dir):
    """Stored dealers whose name the next load would change."""
    t = _src(spark, source_dir)
    return audits.dim_change_preview(t.car_sales, t.gold_dim("dealer"))


# -- approximate ------------------------------------------------------------------
def approx_distinct_dealers(spark, source_dir):
    """Estimated distinct dealers per branch and year (HyperLogLog++)."""
    return approx.approx_distinct_dealers(_src(spark, source_dir).car_sales)


def approx_revenue_quantiles(spark, source_dir):
    """Estimated median and 90th percentile of line revenue per category and year."""
    return approx.approx_revenue_quantiles(_src(spark, source_dir).car_sales)


def approx_heavy_models(spark, source_dir):
    """Models carrying at least one percent of all units."""
    return approx.heavy_models(_src(spark, source_dir).car_sales)


# -- insights ---------------------------------------------------------------------
def revenue_outlier_flags(spark, source_dir):
    """Sale lines whose revenue per unit is far from the model's usual price."""
    return insights.revenue_outliers(_src(spark, source_dir).car_sales)


def units_forecast_by_branch(spark, source_dir):
    """Monthly units per branch forecast for the next three months."""
    return insights.units_forecast(_src(spark, source_dir).car_sales)


# -- raw files --------------------------------------------------------------------
def csv_scan(spark, source_dir):
    """Raw delimited files as text fields mapped by each file's header."""
    return csv_lines.scan_text(_src(spark, source_dir).csv_drops)


def csv_conversion_errors(spark, source_dir):
    """Numeric fields of the raw files that cannot be converted."""
    return csv_lines.conversion_errors(_src(spark, source_dir).csv_drops)


def csv_drop_validation(spark, source_dir):
    """Per raw file: data lines, failing fields, accepted or not."""
    return csv_lines.file_report(_src(spark, source_dir).csv_drops)


def late_rows_in_drops(spark, source_dir):
    """Lines of waiting raw files at or below the committed cursor."""
    t = _src(spark, source_dir)
    cursor = t.water_table.select(F.max("last_load")).scalar()
    return csv_lines.late_lines(t.csv_drops, cursor)


def load_source_csv(spark, source_dir):
    """Load accepted raw files into a fresh operational sales table, list the rejected ones beside it, and read it back."""
    wh = Warehouse.scratch(spark, "sourceload")
    loaded, _ = jobs.load_csv_files(_src(spark, source_dir).csv_drops, f"{wh.root}/source/car_sales", f"{wh.root}/source/rejected")
    return loaded


# -- bronze and silver -----------------------------------------------------------
def _seeded(spark, t: SourceTables, label: str, dims: bool = True) -> Warehouse:
    wh = Warehouse.scratch(spark, label)
    jobs.seed_warehouse(wh, t.water_table, _stored_dim_paths(t) if dims else None)
    return wh


def ingest_bronze_batch(spark, source_dir):
    """One bronze ingest above the stored cursor; returns the landed batch."""
    t = _src(spark, source_dir)
    wh = _seeded(spark, t, "ingest", dims=False)
    jobs.ingest_bronze(t.car_sales, wh)
    return bronze.read_all(spark, wh.bronze_path)


def ingest_bronze_noop_rerun(spark, source_dir):
    """Two bronze ingests in a row; rows copied and cursor after each."""
    t = _src(spark, source_dir)
    wh = _seeded(spark, t, "ingest", dims=False)
    rows = []
    for run in (1, 2):
        result = jobs.ingest_bronze(t.car_sales, wh)
        rows.append((run, result.rows_copied, jobs.cursor_store(wh).current()))
    return spark.createDataFrame(rows, "run int, rows_copied bigint, last_load string")


def bronze_round_trip(spark, source_dir):
    """Land all sales rows in bronze as snappy Parquet and read them back."""
    wh = Warehouse.scratch(spark, "bronze")
    bronze.write_batch(_src(spark, source_dir).car_sales, wh.bronze_path, bronze.FIRST_BATCH)
    return bronze.read_all(spark, wh.bronze_path).select(*SALES_COLUMNS)


def build_silver(spark, source_dir):
    """Land all sales rows in bronze, rebuild silver from it, return silver."""
    wh = Warehouse.scratch(spark, "silver")
    bronze.write_batch(_src(spark, source_dir).car_sales, wh.bronze_path, bronze.FIRST_BATCH)
    return jobs.rebuild_silver(wh)


def clean_silver(spark, source_dir):
    """Silver with repaired days and tidy names, each distinct row once; rows without a usable day go to a table of their own."""
    return cleaning.clean_silver(Warehouse.scratch(spark, "clean"), _src(spark, source_dir).car_sales)[0]


def silver_sql_price_variance(spark, source_dir):
    """Write silver, then ask its files in SQL how branches sold against the usual price of their models."""
    wh = Warehouse.scratch(spark, "silversql")
    silver.build_silver(_src(spark, source_dir).car_sales, wh.silver_path)
    return sql_over_files(spark, wh.silver_path, silver.PRICE_VARIANCE_SQL)


# -- gold -------------------------------------------------------------------------
def _load_dimension(spark, source_dir, name: str) -> DataFrame:
    t = _src(spark, source_dir)
    wh = _seeded(spark, t, f"dim{name}")
    spec = next(d for d in FACT_SALES.dimensions if d.name == name)
    enriched = silver.enrich(t.car_sales)
    stored = wh.read(spec.table)
    return wh.write(spec.table, scd1_dimension(enriched, stored, spec))


def load_dim_branch(spark, source_dir):
    """Type 1 load of the branch dimension from all sales rows into the stored one."""
    return _load_dimension(spark, source_dir, "branch")


def load_dim_dealer(spark, source_dir):
    """Type 1 load of the dealer dimension from all sales rows into the stored one."""
    return _load_dimension(spark, source_dir, "dealer")


def load_dim_model(spark, source_dir):
    """Type 1 load of the model dimension from all sales rows into the stored one."""
    return _load_dimension(spark, source_dir, "model")


def load_dim_date(spark, source_dir):
    """Load of the date dimension from all sales rows into the stored one."""
    return _load_dimension(spark, source_dir, "date")


def _fact_load(spark, source_dir, on_duplicate: str) -> tuple[Warehouse, DataFrame]:
    t = _src(spark, source_dir)
    wh = _seeded(spark, t, "fact")
    enriched = silver.enrich(t.car_sales)
    jobs.load_dimensions(wh, enriched)
    return wh, jobs.load_fact(wh, enriched, FACT_SALES, on_duplicate)


def load_dealer_history(spark, source_dir):
    """Type 2 load of all dealer names, each with the days it was valid."""
    return jobs.load_name_history(Warehouse.scratch(spark, "history"), _src(spark, source_dir).car_sales, DIM_DEALER)


def load_star_with_history(spark, source_dir):
    """Load a star in which every sale keeps the branch and dealer names valid on its day."""
    return dated_star.load_star_with_history(Warehouse.scratch(spark, "datedstar"), _src(spark, source_dir).car_sales)


def load_fact_sales(spark, source_dir):
    """Load the four dimensions, then the fact with rows sharing keys summed."""
    return _fact_load(spark, source_dir, "sum")[1]


def load_fact_sales_keep(spark, source_dir):
    """Load the four dimensions, then the fact with one row per sale."""
    return _fact_load(spark, source_dir, "keep")[1]


def fact_totals_reconciliation(spark, source_dir):
    """Source against fact revenue and units per sale day after a fact load."""
    wh, fact = _fact_load(spark, source_dir, "sum")
    return jobs.reconcile_fact_totals(_src(spark, source_dir).car_sales, fact, wh.read("dim_date"))


def star_branch_year_revenue(spark, source_dir):
    """Load dimensions and fact from all sales rows, then report revenue per branch and year from the star."""
    wh, fact = _fact_load(spark, source_dir, "sum")
    return star.branch_year_revenue(fact, wh.read("dim_branch"), wh.read("dim_date"))


def one_big_table(spark, source_dir):
    """Load the dimensions from all sales rows, then every silver row with its four keys."""
    t = _src(spark, source_dir)
    wh = _seeded(spark, t, "obt")
    enriched = silver.enrich(t.car_sales)
    dims = jobs.load_dimensions(wh, enriched)
    return star.one_big_table(enriched, dims)


def refresh_warehouse(spark, source_dir):
    """One full refresh from the stored state; row counts of every table."""
    t = _src(spark, source_dir)
    wh = _seeded(spark, t, "refresh")
    jobs.refresh_warehouse(wh, t.car_sales)
    return jobs.table_counts(wh)


def refresh_warehouse_rerun(spark, source_dir):
    """Two refreshes over unchanged input; row counts after each."""
    t = _src(spark, source_dir)
    return jobs.rerun_check(_seeded(spark, t, "rerun"), t.car_sales)


def create_warehouse_schemas(spark, source_dir):
    """Create namespaces and empty gold tables twice over; the second pass changes nothing."""
    wh = Warehouse.scratch(spark, "schemas")
    jobs.create_warehouse(wh)
    return jobs.create_warehouse(wh)


def sales_with_last_price(spark, source_dir):
    """Every sale beside the price its model last sold for on an earlier day."""
    return prices.sales_with_last_price(_src(spark, source_dir).car_sales)


def rolling_active_dealers(spark, source_dir):
    """Store daily summaries of active dealers, then each branch's last twelve months from them."""
    wh = Warehouse.scratch(spark, "activity")
    return activity.rolling_active_dealers(activity.add_sales(wh, _src(spark, source_dir).car_sales))


def dealer_repurchase_forecast(spark, source_dir):
    """Each dealer's chance, as of June 2024, to buy again by the end of the year, and whether it did."""
    return repurchase.repurchase_forecast(_src(spark, source_dir).car_sales, datetime.date(2024, 6, 30))
