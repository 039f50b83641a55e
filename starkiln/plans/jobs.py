"""Warehouse jobs: ingest to bronze, rebuild silver, load dimensions and the fact.

``refresh_warehouse`` runs them in order. Each step is restartable:

* the bronze batch is labelled by the cursor it started from and written
  into its own folder with overwrite, and the cursor is committed only after
  the write, so a crash in between repeats the batch instead of duplicating it;
* a bronze batch counts as absorbed only after the fact write, so a crash
  after the cursor commit is repaired by the next run even when it finds
  nothing new;
* gold tables are written to new version folders and switched in the
  catalog only after a complete, committed write.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.operators.dimensions import scd1_dimension
from starkiln.operators.facts import build_fact, upsert_fact, upsert_fact_days
from starkiln.operators.history import merge_history
from starkiln.operators.keys import DEFAULT_ROWS_PER_PARTITION
from starkiln.operators.members import key_lookup
from starkiln.operators.watermark import CursorStore, greatest, slice_rows
from starkiln.plans.silver import build_silver
from starkiln.schema import CURSOR_COLUMN, FACT_SALES, SALES_COLUMNS, DimensionSpec, FactSpec
from starkiln.session import fresh_work_folder
from starkiln.sources import bronze, csv_lines
from starkiln.sources.tables import Warehouse, path_exists


def dimension_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType(), True) for c in (spec.natural_key, *spec.attributes)]
        + [T.StructField(spec.surrogate_key, T.LongType(), True)]
    )


def fact_schema(spec: FactSpec) -> T.StructType:
    return T.StructType(
        [T.StructField(m, T.LongType(), True) for m in spec.measures]
        + [T.StructField(spec.ratio[0], T.DoubleType(), True)]
        + [T.StructField(k, T.LongType(), True) for k in spec.keys]
    )


@dataclass(frozen=True)
class IngestResult:
    """What one ingest run did: its batch label, bounds and rows copied."""

    batch: str
    low: str | None
    high: str | None
    rows_copied: int
    committed: bool


def cursor_store(wh: Warehouse) -> CursorStore:
    return CursorStore(wh.spark, wh.state_path)


def ingest_bronze(source: DataFrame, wh: Warehouse, cursor_column: str = CURSOR_COLUMN,
                  commit: bool = True) -> IngestResult:
    """Copy the rows above the committed cursor, up to the current maximum, into bronze.

    The upper bound is fixed before copying, and both bounds are literals in
    the scan's filter. An empty slice writes nothing and keeps the cursor.
    ``commit=False`` lands the batch without advancing the cursor.
    """
    cursors = cursor_store(wh)
    low = cursors.current()
    high = greatest(source, cursor_column)
    label = low if low is not None else bronze.FIRST_BATCH
    if high is None or (low is not None and high <= low):
        return IngestResult(label, low, high, 0, False)
    batch = slice_rows(source.select(*SALES_COLUMNS), cursor_column, low, high)
    # The row count is observed while the batch is written: no second pass.
    landed = Observation(f"bronze_batch_{label}")
    bronze.write_batch(batch.observe(landed, F.count(F.lit(1)).alias("rows")), wh.bronze_path, label)
    rows = int(landed.get["rows"])
    if rows > 0 and commit:
        cursors.commit(high)
    return IngestResult(label, low, high, rows, rows > 0 and commit)


def rebuild_silver(wh: Warehouse, only_batches: list[str] | None = None) -> DataFrame:
    """Silver from bronze plus the derived columns, partitioned by bronze batch.

    By default every partition is rewritten from all of bronze; with
    ``only_batches`` just those batches are (re)built.
    """
    landed = bronze.read_all(wh.spark, wh.bronze_path, with_batch=True)
    return build_silver(landed, wh.silver_path, bronze.BATCH_COLUMN, only_batches)


def _absorbed_path(wh: Warehouse) -> str:
    return f"{wh.root}/state/gold_batches"


def absorbed_batches(wh: Warehouse) -> set[str]:
    """Bronze batches whose rows the gold tables already hold (incremental refreshes)."""
    path = _absorbed_path(wh)
    if not path_exists(wh.spark, path):
        return set()
    return {r[0] for r in wh.spark.read.parquet(path).select("batch").distinct().collect()}


def mark_absorbed(wh: Warehouse, labels: list[str]) -> None:
    """Note that the gold tables hold these batches."""
    wh.spark.createDataFrame([(b,) for b in labels], "batch string").coalesce(1) \
        .write.mode("append").parquet(_absorbed_path(wh))


def load_dimension(wh: Warehouse, silver: DataFrame, d: DimensionSpec,
                   rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION) -> DataFrame:
    """Type 1 load of one dimension from ``silver``; returns the stored table."""
    stored = wh.read_or_empty(d.table, dimension_schema(d))
    return wh.write(d.table, scd1_dimension(silver, stored, d, rows_per_partition))


def load_dimensions(wh: Warehouse, silver: DataFrame, spec: FactSpec = FACT_SALES,
                    rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION) -> dict[str, DataFrame]:
    """Type 1 load of every dimension of ``spec`` from ``silver``; returns the stored tables.

    The dimensions are independent, so their jobs are submitted from
    separate driver threads and run side by side on the cluster.
    """
    with ThreadPoolExecutor(max_workers=len(spec.dimensions)) as pool:
        futures = {d.name: pool.submit(load_dimension, wh, silver, d, rows_per_partition)
                   for d in spec.dimensions}
        return {name: f.result() for name, f in futures.items()}


def load_fact(wh: Warehouse, silver: DataFrame, spec: FactSpec = FACT_SALES,
              on_duplicate: str = "sum", partitioned: bool = False) -> DataFrame:
    """Resolve keys against the stored dimensions and create or upsert the fact.

    With ``'keep'`` a later load whose repeated rows match a stored fact row
    raises before anything is written. With ``partitioned=True`` (and
    ``'sum'``) the fact is kept partitioned by runs of consecutive
    ``spec.partition_key`` values and a load rewrites only the partitions
    its rows fall in.
    """
    dims = {d.name: wh.read(d.table) for d in spec.dimensions}
    incoming = build_fact(silver, dims, spec, on_duplicate)
    if partitioned and on_duplicate == "sum" and spec.partition_key:
        return merge_fact_partitions(wh, incoming, lambda stored, rows: upsert_fact(stored, rows, spec, unique=True), spec)
    if wh.exists(spec.table):
        merge = upsert_fact_days if on_duplicate == "sum" and spec.partition_key else upsert_fact
        incoming = merge(wh.read(spec.table), incoming, spec, unique=on_duplicate == "sum")
    return wh.write(spec.table, incoming.select(*spec.columns)).select(*spec.columns)


def merge_fact_partitions(wh: Warehouse, incoming: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
                          spec: FactSpec = FACT_SALES, meta: dict | None = None) -> DataFrame:
    """Merge fact rows into the partitions they fall in (see ``Warehouse.merge_partitions``).

    Any partitioning that is a function of a key keeps the merge exact; the
    run width only trades partition count against the amount a load rewrites.
    """
    bucket = F.floor(F.col(spec.partition_key) / F.lit(spec.partition_width)).cast("long")
    rows = incoming.select(*spec.columns)
    return wh.merge_partitions(spec.table, rows, spec.partition_column, bucket, combine, meta=meta).select(*spec.columns)


def seed_warehouse(wh: Warehouse, cursor_history: DataFrame | None = None,
                   dimensions: dict[str, DataFrame | str] | None = None, spec: FactSpec = FACT_SALES) -> None:
    """Adopt existing state: a cursor history and dimensions stored by earlier runs.

    A dimension given as a path is registered in place (nothing is copied);
    one given as a DataFrame is written as the table's first version.
    """
    wh.create_schemas()
    if cursor_history is not None:
        cursor_store(wh).seed(cursor_history)
    for d in spec.dimensions:
        if not dimensions or d.name not in dimensions:
            continue
        stored = dimensions[d.name]
        if isinstance(stored, str):
            wh.adopt(d.table, stored)
        else:
            wh.write(d.table, stored.select(*d.columns))


def create_warehouse(wh: Warehouse, spec: FactSpec = FACT_SALES) -> DataFrame:
    """Create the layer schemas and empty gold tables; existing tables are kept.

    Returns the gold tables with their row counts.
    """
    create_gold_tables(wh, spec)
    return table_counts(wh, spec, include_layers=False)


def create_gold_tables(wh: Warehouse, spec: FactSpec = FACT_SALES) -> None:
    """Create the dimensions and the fact that are missing, without rows."""
    wh.create_schemas()
    for d in spec.dimensions:
        wh.create_empty(d.table, dimension_schema(d))
    wh.create_empty(spec.table, fact_schema(spec))


def table_counts(wh: Warehouse, spec: FactSpec = FACT_SALES, include_layers: bool = True) -> DataFrame:
    """Row counts of bronze, silver and the gold tables (0 for a table not yet created)."""
    spark = wh.spark
    counts = []
    if include_layers:
        counts.append(("bronze", bronze.read_all(spark, wh.bronze_path).count()))
        silver = spark.read.parquet(wh.silver_path).count() if path_exists(spark, wh.silver_path) else 0
        counts.append(("silver", silver))
    for table in [d.table for d in spec.dimensions] + [spec.table]:
        counts.append((table, wh.read(table).count() if wh.exists(table) else 0))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_warehouse(wh: Warehouse, source: DataFrame, spec: FactSpec = FACT_SALES,
                      rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
                      incremental: bool = False) -> IngestResult:
    """One refresh: ingest the new slice, rebuild silver, load dimensions, upsert the fact.

    A bronze batch is marked absorbed after the fact write, so a batch left
    behind by a crash is still pending in the next run; with nothing pending,
    nothing is written but gold tables that do not exist yet.

    Silver and gold take only the pending batches. Ingested batches cover disjoint cursor
    ranges and the cursor is part of the fact key, so a batch's fact rows
    never meet another batch's; re-applying a batch after a crash replaces its
    rows instead of adding to them. Once a stream or a backfill has landed
    batches, whose days overlap others, the days that pending batches touch are
    summed anew from all of silver.

    By default the fact is written as a new version, into which stored rows of
    other days are copied. ``incremental=True`` makes a refresh cost its new
    rows: the fact is kept partitioned by date key and only the partitions of
    the pending batches are rewritten.
    """
    result = ingest_bronze(source, wh)
    absorb_pending(wh, spec, rows_per_partition, incremental)
    return result


def absorb_pending(wh: Warehouse, spec: FactSpec = FACT_SALES, rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
                   incremental: bool = False) -> None:
    """Bring silver and gold up to date with the bronze batches that gold lacks (see ``refresh_warehouse``)."""
    labels = bronze.batch_labels(wh.spark, wh.bronze_path)
    pending = sorted(set(labels) - absorbed_batches(wh))
    if not pending:
        create_gold_tables(wh, spec)
        return
    silver = rebuild_silver(wh, only_batches=pending)
    overlapping = any(label.startswith((bronze.STREAM_BATCH, bronze.LATE_BATCH)) for label in labels)
    stored = wh.spark.read.schema(silver.schema).parquet(wh.silver_path)
    load_dimensions(wh, stored if overlapping and not incremental else silver, spec, rows_per_partition)
    if overlapping:
        days = F.broadcast(silver.select(F.col(CURSOR_COLUMN).alias("day")).distinct())
        silver = stored.join(days, stored[CURSOR_COLUMN].eqNullSafe(days["day"]), "left_semi")
    load_fact(wh, silver, spec, "sum", partitioned=incremental)
    mark_absorbed(wh, pending)


def fact_with_natural_ids(wh: Warehouse, spec: FactSpec = FACT_SALES, attributes: bool = False) -> DataFrame:
    """The stored fact with each key swapped back for its natural ID, and on request its attributes.

    Keys are mapped back through the same resolution the fact load used
    (each natural ID resolves to its smallest stored key), so a key that
    some ID also holds only as a second key never relabels a row; where two
    IDs resolve to one key, the smaller ID is shown.
    """
    fact = wh.read(spec.table)
    for d in spec.dimensions:
        stored = wh.read(d.table)
        resolving = stored.join(key_lookup(stored, d), [d.natural_key, d.surrogate_key], "left_semi")
        owners = resolving.groupBy(d.surrogate_key).agg(F.min(F.struct(d.natural_key, *d.attributes)).alias("member"))
        fact = fact.join(owners.select(d.surrogate_key, "member.*"), d.surrogate_key, "left")
    shown = [a for d in spec.dimensions for a in d.attributes] if attributes else []
    return fact.select(*spec.natural_keys, *shown, *spec.measures, spec.ratio[0])


def rerun_check(wh: Warehouse, source: DataFrame, spec: FactSpec = FACT_SALES) -> DataFrame:
    """Refresh twice over unchanged input and report each table's rows after both runs."""
    refresh_warehouse(wh, source, spec)
    first = {r.table_name: r.row_count for r in table_counts(wh, spec).collect()}
    refresh_warehouse(wh, source, spec)
    second = {r.table_name: r.row_count for r in table_counts(wh, spec).collect()}
    return wh.spark.createDataFrame(
        [(t, first[t], second[t]) for t in first],
        "table_name string, rows_after_first bigint, rows_after_second bigint",
    )


def load_name_history(wh: Warehouse, sales: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Type 2 load: add the member names of ``sales`` to the stored history of a dimension and return it."""
    table, (name,) = f"{spec.table}_history", spec.attributes
    schema = f"{spec.natural_key} string, {name} string, valid_from string, valid_to string, is_current boolean, {spec.surrogate_key} bigint"
    stored = wh.read_or_empty(table, T.StructType.fromDDL(schema))
    days = sales.select(spec.natural_key, F.col(CURSOR_COLUMN).alias("day"), name)
    return wh.write(table, merge_history(stored, days, spec.natural_key, name, spec.surrogate_key).select(*stored.columns))


def load_csv_files(lines: DataFrame, target_path: str, rejects_path: str) -> tuple[DataFrame, DataFrame]:
    """Append the typed rows of every accepted raw file to the operational table at ``target_path``.

    A file with any unconvertible numeric field is rejected whole, and its
    name is appended to ``rejects_path``. The lines are parsed once, into a
    staging table that both results are taken from. Loading a file again
    appends its rows again. Returns the table read back and the files that
    this load rejected.
    """
    spark = lines.sparkSession
    staged = fresh_work_folder(spark, "typed-lines")
    csv_lines.typed_with_failures(csv_lines.scan_text(lines)).write.parquet(staged)
    accepted, rejected = csv_lines.split_by_file(spark.read.parquet(staged))
    rejected.write.mode("append").parquet(rejects_path)
    accepted.write.mode("append").option("compression", "snappy").parquet(target_path)
    return spark.read.parquet(target_path), rejected


def reconcile_fact_totals(sales: DataFrame, fact: DataFrame, dim_date: DataFrame,
                          spec: FactSpec = FACT_SALES) -> DataFrame:
    """Source against fact totals of revenue and units per sale day (null as its own day)."""
    date = next(d for d in spec.dimensions if d.name == "date")
    source = sales.groupBy(date.natural_key).agg(
        F.sum("Revenue").cast("bigint").alias("source_revenue"),
        F.sum("Units_Sold").cast("bigint").alias("source_units"))
    # A day stored twice has its fact rows under its smallest key only.
    keyed = fact.join(key_lookup(dim_date, date), date.surrogate_key, "left")
    loaded = keyed.groupBy(date.natural_key).agg(
        F.sum("Revenue").cast("bigint").alias("fact_revenue"),
        F.sum("Units_Sold").cast("bigint").alias("fact_units")).withColumnRenamed(date.natural_key, "_d")
    return source.join(loaded, source[date.natural_key].eqNullSafe(loaded["_d"]), "left").select(
        date.natural_key, "source_revenue", "fact_revenue", "source_units", "fact_units")

