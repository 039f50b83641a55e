"""Removal of passages that an earlier document already has.

Three passes over the texts, none of which shuffles them. The first adds up
count-min sketches of all word windows; cells grow with the corpus, and since
a sketch never counts too little, a window that it counts once is unique. The
second groups only the remaining windows exactly and keeps the smallest
document of each that several documents share. The third looks these up and
cuts the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.llm.shared_arrays import bits_for, complete, find, load, mounted_folder, runs, save, write_sorted
from starkiln.llm.text import Words, mixed, slices, split_words

#: Cells of one sketch file; a file of one bit per cell has 512 KiB.
REGION_BITS = 22
ROWS = 2
#: Windows gathered before a task sends its sketch on.
GATHERED = 1_500_000
NO_ID = np.iinfo(np.int64).max


def window_keys(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window, and two independent hashes of its word sequence."""
    first = words.hashes()
    hashes = [first[words.index], mixed(first ^ np.uint64(0x9E3779B97F4A7C15))[words.index]]
    n = len(words.index) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    text_end = np.repeat(words.ends[1:], np.diff(words.ends))
    starts = np.flatnonzero(np.arange(width, n + width) <= text_end[:n])
    keys = []
    multipliers = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for values in hashes:
        total = np.zeros(n, np.uint64)
        for offset in range(width):
            total += values[offset:offset + n] * multipliers[offset]
        keys.append(mixed(total[starts]))
    return starts, *keys


def _cells(keys: np.ndarray, cell_bits: int) -> Iterator[np.ndarray]:
    """The cell of each window, row by row of the sketch."""
    for row in range(ROWS):
        yield mixed(keys + np.uint64(row)) >> np.uint64(64 - cell_bits)


def _sketch(docs: DataFrame, folder: str, width: int, cell_bits: int) -> None:
    """Write the merged sketch, one bit per cell: whether it counted two windows or more."""
    low = np.uint64((1 << 16) - 1)

    def pack(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate(gathered)
        for row, cells in enumerate(_cells(keys, cell_bits)):
            cells.sort()
            # A third window in a cell says no more than a second.
            cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])[:len(cells)]]
            shifted = cells << np.uint64(64 - cell_bits)
            for region, start, stop in runs(shifted, cell_bits - REGION_BITS):
                part = cells[start:stop]
                counts = np.bincount(((part >> np.uint64(16)) & np.uint64((1 << REGION_BITS - 16) - 1)).astype(np.int64), minlength=1 << REGION_BITS - 16)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row]), pa.array([region]), pa.array([counts.astype("<u4").tobytes()]),
                    pa.array([(part & low).astype("<u2").tobytes()])], names=["row", "region", "counts", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for _, texts in slices(batches, 0):
            gathered.append(window_keys(split_words(texts, lower=False), width)[1])
            n += len(gathered[-1])
            if n > GATHERED:
                yield from pack(gathered)
                gathered, n = [], 0
        if n:
            yield from pack(gathered)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row, region, counts, cells in zip(*(column.to_pylist() for column in batch.columns)):
                total = regions.setdefault((row, region), np.zeros(1 << REGION_BITS, np.uint8))
                blocks = np.repeat(np.arange(1 << REGION_BITS - 16), np.frombuffer(counts, "<u4")) << 16
                at, n = np.unique(blocks + np.frombuffer(cells, "<u2"), return_counts=True)
                total[at] = np.minimum(total[at] + n, 2)
        for (row, region), total in regions.items():
            save(folder, f"sketch-{row}-{region}", np.packbits(total == 2, bitorder="little"))
        yield pa.RecordBatch.from_pydict({"n": [len(regions)]})

    parts = docs.select("text").mapInArrow(count, "row long, region long, counts binary, cells binary")
    regions = 1 << cell_bits - REGION_BITS
    parts.repartitionById(ROWS * regions, (F.col("row") * regions + F.col("region")).cast("int")).mapInArrow(merge, "n long").agg(F.sum("n")).collect()
    complete(folder, (f"sketch-{row}-{region}" for row in range(ROWS) for region in range(regions)))


def _repeated(folder: str, keys: np.ndarray, cell_bits: int) -> np.ndarray:
    """Whether the sketch counts each window twice or more."""
    result = np.ones(len(keys), bool)
    for row, cells in enumerate(_cells(keys, cell_bits)):
        order = np.argsort(cells)
        cells, hit = cells[order], np.zeros(len(keys), bool)
        for region, start, stop in runs(cells << np.uint64(64 - cell_bits), cell_bits - REGION_BITS):
            bits = load(folder, f"sketch-{row}-{region}")
            if len(bits):
                at = (cells[start:stop] & np.uint64((1 << REGION_BITS) - 1)).astype(np.int64)
                hit[start:stop] = bits[at >> 3] >> (at & 7).astype(np.uint8) & 1
        result[order] &= hit
    return result


def remove_repeats(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the words that lie in a window of ``width`` words which also starts in a document of smaller id.

    Windows are judged on the input texts. Adds three columns to the input's
    own and keeps its order: ``n_words``, ``n_removed`` and ``kept``, the words
    left, joined by one blank. An input column of such a name is replaced.
    Words are runs of anything but ASCII white space. Null
    and empty texts have no words; texts shorter than a window lose none. Rows
    that repeat an id do not shorten each other; a row without an id counts as
    the last of all.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    folder = mounted_folder(docs.sparkSession, "windows")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About four cells per window, taking six bytes for a word.
    cell_bits = max(REGION_BITS, (size * 4 // 6).bit_length())
    _sketch(rows, folder, width, cell_bits)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, 1):
            words = split_words(texts, lower=False)
            starts, keys, checks = window_keys(words, width)
            kept = _repeated(folder, keys, cell_bits)
            ids = part.column(0).fill_null(NO_ID).to_numpy()
            owner = ids[np.searchsorted(words.ends, starts[kept], "right") - 1]
            yield pa.RecordBatch.from_arrays([pa.array(keys[kept].view(np.int64)), pa.array((checks[kept] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                                              pa.array(owner)], names=["key", "check", "id"])

    owners = (rows.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(shared, "key long, check int, id long")
              .groupBy("key", "check").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("key", "check", "least"))
    bits = bits_for(size // 12)
    write_sorted(owners, folder, bits)
    whole = docs.drop("n_words", "n_removed", "kept")
    schema = T.StructType([*whole.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept", T.StringType())])
    id_at, text_at = whole.columns.index(id_col), whole.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, text_at):
            words = split_words(texts, lower=False)
            starts, keys, checks = window_keys(words, width)
            asked = np.flatnonzero(_repeated(folder, keys, cell_bits))
            asked = asked[np.argsort(keys[asked])]
            found, _, check, least = find(folder, bits, keys[asked], "check", "least")
            ids = part.column(id_at).cast(pa.int64()).fill_null(NO_ID).to_numpy()
            owner = ids[np.searchsorted(words.ends, starts[asked], "right") - 1]
            same = check == (checks[asked] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            covered = np.zeros(len(words.index) + 1, np.int64)
            begin = starts[asked[found & same & (least < owner)]]
            np.add.at(covered, begin, 1)
            np.add.at(covered, begin + width, -1)
            left = np.cumsum(covered[:-1]) == 0
            before = np.concatenate([[0], np.cumsum(left)])[words.ends]
            strings = words.distinct.take(pa.array(words.index[left]))
            kept = pa.LargeListArray.from_arrays(pa.array(before), strings)
            total = np.diff(words.ends)
            yield pa.RecordBatch.from_arrays([
                *part.columns, pa.array(total), pa.array(total - np.diff(before)),
                pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())], names=schema.fieldNames())

    return whole.mapInArrow(cut, schema)
