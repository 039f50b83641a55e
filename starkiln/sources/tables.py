"""The input tables of a source folder, and the warehouse's catalog tables.

``SourceTables`` reads ``<folder>/<name>.parquet``. ``Warehouse`` keeps the
bronze, silver and gold layers under one root folder and registers gold
tables by name in the session catalog.

Without a table format that supports ``MERGE``, every gold write goes to a
new version folder and the catalog entry is then pointed at it, so a failed
write leaves the previous version in place and readers never see half a
table. A version counts only once its ``_COMMITTED`` marker exists; the
marker is written after the data and holds the version's metadata (such as
the last micro-batch a stream applied). A new session re-registers the
newest committed version.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.session import fresh_work_folder


class SourceTables:
    """Lazy readers for the Parquet tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def car_sales(self) -> DataFrame:
        return self.table("car_sales")

    @property
    def csv_drops(self) -> DataFrame:
        return self.table("csv_drops")

    @property
    def water_table(self) -> DataFrame:
        return self.table("water_table")

    def gold_dim(self, name: str) -> DataFrame:
        return self.table(f"gold_dim_{name}")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, unless an earlier attempt has done so."""
    fs, old = _hadoop_fs(spark, source)
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(new):
        return
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"{source} was not moved to {target}")


def first_file(spark: SparkSession, path: str, prefix: str) -> str | None:
    """Name of some file in ``path`` that starts with ``prefix``."""
    fs, hpath = _hadoop_fs(spark, path)
    files = fs.listStatusIterator(hpath)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.startswith(prefix):
            return name
    return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file through the cluster's file system."""
    fs, hpath = _hadoop_fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


_VERSION = re.compile(r"^v(\d{6})$")
COMMIT_MARKER = "_COMMITTED"
PARTITIONED_FOLDER = "partitioned"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class Warehouse:
    """Bronze, silver and gold layers under ``root``.

    ``prefix`` is put in front of the schema names (``bronze``, ``silver``,
    ``gold``) so several warehouses can share one catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    layers: tuple[str, ...] = field(default=("bronze", "silver", "gold"))
    _schemas_ready: bool = field(default=False, init=False, repr=False)
    _locations: dict = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the shared checkpoint folder, with its own schemas."""
        root = fresh_work_folder(spark, label)
        return cls(spark, root, prefix=f"{label}_{root.rsplit('-', 1)[-1]}_")

    # -- layout -------------------------------------------------------------
    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze/rawdata"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver/carsales"

    @property
    def state_path(self) -> str:
        return f"{self.root}/state/water_table"

    def schema(self, layer: str = "gold") -> str:
        return f"{self.prefix}{layer}"

    def name(self, table: str, layer: str = "gold") -> str:
        return f"{self.schema(layer)}.{table}"

    def table_root(self, table: str, layer: str = "gold") -> str:
        return f"{self.root}/{layer}/{table}"

    # -- catalog ------------------------------------------------------------
    def create_schemas(self) -> None:
        """Create the layer schemas; safe to repeat."""
        if self._schemas_ready:
            return
        for layer in self.layers:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema(layer)} "
                f"LOCATION '{self.root}/{layer}/_schema'"
            )
        self._schemas_ready = True

    def exists(self, table: str, layer: str = "gold") -> bool:
        if self.spark.catalog.tableExists(self.name(table, layer)):
            return True
        return self._reattach(table, layer)

    def _complete_versions(self, table: str, layer: str) -> list[str]:
        base = self.table_root(table, layer)
        return [
            v for v in list_folders(self.spark, base)
            if _VERSION.match(v) and path_exists(self.spark, f"{base}/{v}/{COMMIT_MARKER}")
        ]

    def _newest_version(self, table: str, layer: str) -> int:
        return max((int(v[1:]) for v in self._complete_versions(table, layer)), default=0)

    def location(self, table: str, layer: str = "gold") -> str:
        """Folder of the table's current version."""
        name = self.name(table, layer)
        if name not in self._locations:
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
            self._locations[name] = next(r.data_type for r in rows if r.col_name == "Location")
        return self._locations[name]

    def meta(self, table: str, layer: str = "gold") -> dict:
        """Metadata stored with the table's current version ({} for adopted data)."""
        if not self.exists(table, layer):
            return {}
        marker = f"{self.location(table, layer)}/{COMMIT_MARKER}"
        if not path_exists(self.spark, marker):
            return {}
        return json.loads(read_text(self.spark, marker)).get("meta", {})

    def _reattach(self, table: str, layer: str) -> bool:
        """Register the newest complete version (or the partitioned data) left by an earlier session."""
        versions = self._complete_versions(table, layer)
        partitioned = f"{self.partitioned_path(table, layer)}/{COMMIT_MARKER}"
        if path_exists(self.spark, partitioned):
            marker = json.loads(read_text(self.spark, partitioned))
            if self._newest_version(table, layer) <= marker["after"]:
                self._attach_partitions(table, layer, marker)
                return True
        if not versions:
            return False
        self.create_schemas()
        location = f"{self.table_root(table, layer)}/{versions[-1]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table, layer)} USING parquet LOCATION '{location}'"
        )
        self._locations.pop(self.name(table, layer), None)
        return True

    def read(self, table: str, layer: str = "gold") -> DataFrame:
        if not self.exists(table, layer):
            raise ValueError(f"table {self.name(table, layer)} does not exist")
        return self.spark.table(self.name(table, layer))

    def read_or_empty(self, table: str, schema: T.StructType, layer: str = "gold") -> DataFrame:
        """The stored table, or zero rows of ``schema`` before the first load."""
        if self.exists(table, layer):
            return self.read(table, layer)
        return self.spark.createDataFrame([], schema)

    def write(self, table: str, df: DataFrame, layer: str = "gold", meta: dict | None = None) -> DataFrame:
        """Store ``df`` as the table's next version, creating the table on first use.

        ``df`` may read the current version: the new data goes to a new
        folder (a folder left by a failed attempt is never reused), the commit
        marker is written once the data is complete, and only then is the
        catalog entry switched. ``meta`` is merged into the metadata carried
        forward from the current version.
        """
        self.create_schemas()
        carried = self.meta(table, layer)
        base = self.table_root(table, layer)
        versions = [int(_VERSION.match(v).group(1)) for v in list_folders(self.spark, base) if _VERSION.match(v)]
        version = max(versions) + 1 if versions else 1
        location = f"{base}/v{version:06d}"
        df.write.mode("errorifexists").option("compression", "snappy").parquet(location)
        write_text(self.spark, f"{location}/{COMMIT_MARKER}",
                   json.dumps({"version": version, "meta": {**carried, **(meta or {})}}))
        name = self.name(table, layer)
        self._register(name, location)
        return self.spark.table(name)

    def _register(self, name: str, location: str) -> None:
        if self.spark.catalog.tableExists(name) and self._partitioned(name):
            # Back from the partitioned layout to versions: the entry is
            # replaced; dropping an external table keeps its files.
            self.spark.sql(f"DROP TABLE {name}")
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
        self._locations[name] = location

    def _partitioned(self, name: str) -> bool:
        return any(c.isPartition for c in self.spark.catalog.listColumns(name))

    def is_partitioned(self, table: str, layer: str = "gold") -> bool:
        """Whether the table is stored in the partitioned layout."""
        return self.exists(table, layer) and self._partitioned(self.name(table, layer))

    def partitioned_path(self, table: str, layer: str = "gold") -> str:
        return f"{self.table_root(table, layer)}/{PARTITIONED_FOLDER}"

    def merge_partitions(self, table: str, incoming: DataFrame, partition_column: str, bucket: Column,
                         combine: Callable[[DataFrame, DataFrame], DataFrame], layer: str = "gold", meta: dict | None = None) -> DataFrame:
        """Merge ``incoming`` into a table partitioned by ``bucket``, in place.

        ``combine(stored, incoming)`` gives the new rows; it gets only the
        partitions that incoming rows fall in, and only these are rewritten.
        The result is written once, on its own, with a marker that also holds
        ``meta``. Then its partitions are moved beside the old ones, and the
        catalog is pointed at them. A stop in between is finished by the next
        call, or by ``finish_swap``, before the table is read again. A table
        stored in versions is rewritten once, as partitions.
        """
        name, path = self.name(table, layer), self.partitioned_path(table, layer)
        self.finish_swap(table, partition_column, layer)
        carried = {**self.meta(table, layer), **(meta or {})}
        if not self.is_partitioned(table, layer):
            rows = combine(self.read(table, layer), incoming) if self.exists(table, layer) else incoming
            rows = rows.withColumn(partition_column, bucket)
            self._write_partitions(rows, path, partition_column, "static")
            self._commit_partitions(table, layer, rows.schema, partition_column, carried)
            return self.spark.table(name)
        # The incoming rows are materialised once; the partitions they touch
        # (one value per run of keys, so few) become a literal filter that
        # prunes the stored table's scan.
        incoming = incoming.withColumn(partition_column, bucket).checkpoint()
        touched = [r[0] for r in incoming.select(partition_column).distinct().collect()]
        part = F.col(partition_column)
        keep = part.isin([v for v in touched if v is not None])
        if None in touched:
            keep = keep | part.isNull()
        stored = self.spark.table(name).where(keep)
        rows = combine(stored.drop(partition_column), incoming.drop(partition_column)).withColumn(partition_column, bucket)
        swap = f"{self._swaps(table, layer)}/{len(list_folders(self.spark, self._swaps(table, layer))):06d}"
        self._write_partitions(rows, swap, partition_column, "static")
        merged = list_folders(self.spark, swap)
        write_text(self.spark, f"{swap}/{COMMIT_MARKER}", json.dumps({"meta": carried, "partitions": merged}))
        self.finish_swap(table, partition_column, layer)
        return self.spark.table(name)

    def _swaps(self, table: str, layer: str) -> str:
        return f"{self.root}/state/swaps/{layer}/{table}"

    def _write_partitions(self, rows: DataFrame, path: str, partition_column: str, mode: str = "dynamic") -> None:
        # Rebalance by partition value: adaptive execution packs small
        # partitions into few files and splits a hot one across tasks.
        (rows.hint("rebalance", partition_column)
         .write.mode("overwrite").option("partitionOverwriteMode", mode)
         .option("compression", "snappy").partitionBy(partition_column).parquet(path))

    def _commit_partitions(self, table: str, layer: str, schema: T.StructType, partition_column: str, meta: dict,
                           moved: dict[str, str] | None = None) -> None:
        """Make the partitioned data the table's current state; versions stored up to now are older.

        ``moved`` names the partitions whose current rows lie in a sub-folder, and that folder.
        """
        path = self.partitioned_path(table, layer)
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        marker = {"columns": columns, "partition": partition_column, "after": self._newest_version(table, layer), "meta": meta, "moved": moved or {}}
        write_text(self.spark, f"{path}/{COMMIT_MARKER}", json.dumps(marker))
        self._attach_partitions(table, layer, marker)

    def _attach_partitions(self, table: str, layer: str, marker: dict) -> None:
        self.create_schemas()
        name, path = self.name(table, layer), self.partitioned_path(table, layer)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"DROP TABLE {name}")  # an external table's files stay
        self.spark.sql(f"CREATE TABLE {name} ({marker['columns']}) USING parquet "
                       f"PARTITIONED BY (`{marker['partition']}`) LOCATION '{path}'")
        moved, places = marker.get("moved", {}), []
        for folder in list_folders(self.spark, path):
            value = folder.split("=", 1)[1]
            place = f"{path}/{folder}/{moved[folder]}" if folder in moved else f"{path}/{folder}"
            places.append(f"PARTITION (`{marker['partition']}` = {'NULL' if value == NULL_PARTITION else repr(value)}) LOCATION '{place}'")
        if places:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(places)}")
        self._locations[name] = path

    def finish_swap(self, table: str, partition_column: str, layer: str = "gold") -> None:
        """Put the newest stored merge result in place, unless that was done or it is incomplete."""
        swaps, path = self._swaps(table, layer), self.partitioned_path(table, layer)
        for number in list_folders(self.spark, swaps)[-1:]:
            marker, done = f"{swaps}/{number}/{COMMIT_MARKER}", f"{swaps}/{number}/_APPLIED"
            if path_exists(self.spark, marker) and not path_exists(self.spark, done):
                merged = json.loads(read_text(self.spark, marker))
                for folder in merged["partitions"]:
                    move_folder(self.spark, f"{swaps}/{number}/{folder}", f"{path}/{folder}/{number}")
                current = json.loads(read_text(self.spark, f"{path}/{COMMIT_MARKER}"))
                moved = {**current.get("moved", {}), **dict.fromkeys(merged["partitions"], number)}
                self._commit_partitions(table, layer, self.spark.table(self.name(table, layer)).schema, partition_column, merged["meta"], moved)
                write_text(self.spark, done, "")

    def adopt(self, table: str, path: str, layer: str = "gold") -> DataFrame:
        """Register existing Parquet data at ``path`` as the table's current version.

        Nothing is copied and ``path`` is never written: the next write of the
        table goes to a new version folder under the warehouse root.
        """
        self.create_schemas()
        name = self.name(table, layer)
        self._register(name, path)
        return self.spark.table(name)

    def create_empty(self, table: str, schema: T.StructType, layer: str = "gold") -> None:
        """Create the table with no rows unless it exists; safe to repeat."""
        if not self.exists(table, layer):
            self.write(table, self.spark.createDataFrame([], schema), layer)

