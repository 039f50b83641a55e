"""Token ids of a corpus as compressed binary files, ready to be read by position.

Documents are put in order of their ids, encoded and appended to one file per
partition, in frames of about ``FRAME`` token ids. A frame holds a table of
token frequencies, blocks coded with it (see ``range_coder``), and the id and
length of each document. The folder ``frames`` beside the files is a Parquet
table that says where each frame lies.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.llm import range_coder
from starkiln.llm.byte_bpe import encoder
from starkiln.llm.text import pieces

FRAME = 1 << 22
#: Token ids handed on at once when reading.
TOGETHER = 1 << 21


def tokenizer_definition(path: str | None = None) -> str:
    """A tokenizer file's content; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _frame(ids: list[np.ndarray], documents: list[pa.RecordBatch]) -> bytes:
    """One frame: the documents as an Arrow stream, then the arrays of the coded ids."""
    target = io.BytesIO()
    with pa.ipc.new_stream(target, documents[0].schema) as stream:
        for batch in documents:
            stream.write_batch(batch)
    for part in range_coder.encode(np.concatenate(ids)):
        np.save(target, part)
    return target.getvalue()


def _read_frame(path: str, at: int, size: int) -> tuple[pa.Table, range_coder.Coded]:
    with open(path, "rb") as file:
        file.seek(at)
        source = io.BytesIO(file.read(size))
    with pa.ipc.open_stream(source) as stream:
        documents = stream.read_all()
    return documents, range_coder.Coded(*(np.load(source) for _ in range_coder.Coded._fields))


def write(docs: DataFrame, folder: str, tokenizer: str, end: int | None = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them to ``folder``, a new path that every worker can open.

    ``tokenizer`` is the content of a tokenizer file. Each document's ids are
    followed by ``end``, unless that is None. Documents come in ascending order
    of ``id_col``, those without an id last and those that share one in any
    order. A null text counts as empty. Other columns are ignored. A repeated
    attempt of a task replaces its file as a whole.
    """
    keys = [F.col("id").asc_nulls_last(), F.col("row")]
    # The row number spreads documents that share an id over several tasks.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}.tokens"
        attempt = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
        os.makedirs(folder, exist_ok=True)
        frames: list[tuple[int, int, int]] = []  # place, bytes and token ids of each frame
        ids, documents, held = [], [], 0
        with open(attempt, "wb") as file:
            def flush() -> None:
                frames.append((file.tell(), file.write(_frame(ids, documents)), held))

            for rows in pieces(batches, 1, 8 << 20):
                codes, n = encoder(tokenizer).encode(rows.column(1))
                if end is not None:
                    codes, n = np.insert(codes, np.cumsum(n), end), n + 1
                ids.append(codes)
                documents.append(pa.RecordBatch.from_arrays([rows.column(0), pa.array(n)], names=["id", "n_tokens"]))
                held += len(codes)
                if held >= FRAME:
                    flush()
                    ids, documents, held = [], [], 0
            if documents:
                flush()
        os.replace(attempt, os.path.join(folder, name))
        place, size, n = np.array(frames, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), part)), pa.array([name] * len(n), pa.string()), pa.array(place), pa.array(size),
                                          pa.array(np.cumsum(n) - n), pa.array(n)], names=["part", "file", "place", "size", "before", "n_tokens"])

    ordered.mapInArrow(run, "part long, file string, place long, size long, before long, n_tokens long").write.parquet(
        f"file://{folder}/frames")


def read(spark: SparkSession, folder: str, id_col: str = "doc_id", id_type: str = "long") -> DataFrame:
    """Documents of a folder made by ``write``: id, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` counts the token ids of all documents before it, and
    ``token_ids`` holds little-endian unsigned 32-bit integers. A frame whose
    ids fail a checksum raises an error.
    """
    frames = spark.read.parquet(f"file://{folder}/frames")
    # One row per file.
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = frames.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("first"))
    placed = frames.join(files, "part").select("file", "place", "size", (F.col("first") + F.col("before")).alias("start"))
    schema = T.StructType.fromDDL(f"`{id_col}` {id_type}, start long, n_tokens long, token_ids binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch.to_pylist():
                documents, coded = _read_frame(os.path.join(folder, frame["file"]), frame["place"], frame["size"])
                n = documents["n_tokens"].to_numpy()
                ends = np.concatenate([[0], np.cumsum(n)])
                row = 0
                while row < len(n):
                    stop = max(row + 1, int(np.searchsorted(ends, ends[row] + TOGETHER, "right")) - 1)
                    ids = range_coder.decode(coded, int(ends[row]), int(ends[stop])).astype("<u4")
                    binary = pa.Array.from_buffers(pa.large_binary(), stop - row, [None, pa.py_buffer((ends[row:stop + 1] - ends[row]) * 4), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays([
                        documents["id"].slice(row, stop - row).combine_chunks(), pa.array(ends[row:stop] + frame["start"]), pa.array(n[row:stop]),
                        binary.cast(pa.binary())], names=schema.fieldNames())
                    row = stop

    return placed.repartition(max(1, frames.count())).mapInArrow(run, schema)
