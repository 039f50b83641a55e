"""Sorted arrays in the shared work folder, memory-mapped by the tasks that look things up.

A table too large for a broadcast is cut by the leading bits of its 64-bit key
into files that one task can write. A task that looks keys up sorts them
first, so it touches each file once and only the pages it needs. The folder
that ``spark.checkpoint.dir`` names must be mounted on every worker.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.session import fresh_work_folder


def mounted_folder(spark: SparkSession, label: str) -> str:
    """A new folder for arrays, as a path that every worker can open."""
    parsed = urlparse(fresh_work_folder(spark, label))
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped arrays need a mounted spark.checkpoint.dir, not {parsed.scheme}://")
    return unquote(parsed.path)


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write one array; a repeated or parallel attempt replaces the file as a whole."""
    os.makedirs(folder, exist_ok=True)
    attempt = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    with open(attempt, "wb") as file:
        np.save(file, values)
    os.replace(attempt, os.path.join(folder, f"{name}.npy"))


def complete(folder: str, names: Iterable[str]) -> None:
    """Write an empty array under each name that no task had anything for, so that a missing file always means a fault."""
    for name in names:
        if not os.path.exists(os.path.join(folder, f"{name}.npy")):
            save(folder, name, np.zeros(0, np.int64))


def load(folder: str, name: str) -> np.ndarray:
    """Map one array into memory; it is empty for a range without keys. A file that this worker cannot see raises an error."""
    path = os.path.join(folder, f"{name}.npy")
    try:
        return np.load(path, mmap_mode="r")
    except FileNotFoundError as error:
        raise FileNotFoundError(f"{path} is missing; is the folder that spark.checkpoint.dir names mounted on every worker?") from error


def bits_for(rows: int, per_file: int = 1 << 21) -> int:
    """Leading key bits that give files of at most about ``per_file`` rows."""
    return max(0, (max(rows, 1) - 1).bit_length() - (per_file.bit_length() - 1))


def shard_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def runs(keys: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """(file number, start, stop) of each file's part of sorted keys."""
    shards = shard_of(keys, bits)
    starts = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1]])) if len(keys) else []
    for start, stop in zip(starts, [*starts[1:], len(keys)]):
        yield int(shards[start]), int(start), int(stop)


def write_sorted(table: DataFrame, folder: str, bits: int) -> dict[int, tuple[int, list[int]]]:
    """Write ``table`` (``key`` long, then whole-number columns) as sorted arrays.

    Returns the rows of each file and the sums of its value columns.
    """
    names = table.columns
    shard = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        columns = [np.concatenate([part.column(i).to_numpy() for part in parts]) if parts else np.array([], np.int64) for i in range(len(names))]
        keys = columns[0].view(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        for number, start, stop in runs(keys, bits):
            save(folder, f"key-{number}", keys[start:stop])
            for name, column in zip(names[1:], columns[1:]):
                save(folder, f"{name}-{number}", column[order[start:stop]])
            sums = [int(column[order[start:stop]].sum(dtype=np.int64)) for column in columns[1:]]
            yield pa.RecordBatch.from_pydict({"file": [number], "n": [stop - start], "sums": pa.array([sums], pa.list_(pa.int64()))})

    # One file per task.
    dealt = table.repartitionById(1 << bits, shard.cast("int"))
    files = {row["file"]: (row["n"], row["sums"]) for row in dealt.mapInArrow(run, "file long, n long, sums array<long>").collect()}
    complete(folder, (f"{name}-{number}" for number in range(1 << bits) if number not in files for name in names))
    return files


def find(folder: str, bits: int, keys: np.ndarray, *names: str) -> list[np.ndarray]:
    """Look up sorted unsigned keys: whether each is there, its place in its file, and its values."""
    found, places = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    values: list[np.ndarray | None] = [None] * len(names)
    for number, start, stop in runs(keys, bits):
        stored = load(folder, f"key-{number}")
        if not len(stored):
            continue
        at = np.minimum(np.searchsorted(stored, keys[start:stop]), len(stored) - 1)
        found[start:stop], places[start:stop] = stored[at] == keys[start:stop], at
        for i, name in enumerate(names):
            column = load(folder, f"{name}-{number}")
            if values[i] is None:
                values[i] = np.zeros(len(keys), column.dtype)
            values[i][start:stop] = column[at]
    return [found, places, *(np.zeros(len(keys), np.int64) if value is None else value for value in values)]


def tally(spark: SparkSession, folder: str, bits: int, name: str, most: int = 4) -> list[int]:
    """How many stored values of an array equal 1, 2 and so on up to ``most``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                values = load(folder, f"{name}-{number}")
                yield pa.RecordBatch.from_pydict({"value": range(1, most + 1), "n": [int((values == value).sum()) for value in range(1, most + 1)]})

    counted = spark.range(1 << bits).mapInArrow(run, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).collect()
    found = {row["value"]: row["n"] for row in counted}
    return [found.get(value, 0) for value in range(1, most + 1)]
