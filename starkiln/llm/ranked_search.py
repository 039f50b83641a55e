"""Ranked search of documents by words, over an index of K2-treaps.

The index is a grid of terms by documents, cut into blocks of documents. Each
cell of a block holds what a term adds to a document's score before the term's
weight. A K2-treap stores the grid as a tree of quarters: four bits say which
quarters of a square are not empty, and every square knows its greatest cell.
A query follows the rows of all its terms down the tree together, halving a range of
documents at each step, and always goes on with the ranges that can score most.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.llm.shared_arrays import mounted_folder, save
from starkiln.llm.text import pieces, split_column, text_buffer

#: Documents and cells of a block; it is closed by whichever comes first.
DOCUMENTS, CELLS = 1 << 13, 1 << 22
#: Ranges of documents that a search halves together.
TOGETHER = 512
#: Items searched in one pass; their terms are sent to every task.
ITEMS = 10_000
NO_ID = np.iinfo(np.int64).max
#: Every byte as it stands in a term; blank for what separates terms. Bytes from 0x80 on belong to non-ASCII characters.
TERM_BYTE = np.array([byte if byte >= 128 else ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(256)], np.uint8)
#: How many of the first q quarters are there, by the four bits of a square and q.
BEFORE = np.array([[(bits & (1 << q) - 1).bit_count() for q in range(4)] for bits in range(16)], np.uint8)


class Index(NamedTuple):
    """Where an index is stored, how many documents have terms, and how many terms they have together."""

    folder: str
    documents: int
    terms: int


def term_text(column: pa.Array) -> pa.LargeStringArray:
    """Texts with blanks between terms: runs of ASCII letters, digits and any non-ASCII characters, A-Z in lower case."""
    data, ends = text_buffer(column)
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(TERM_BYTE[data])])


def count_terms(column: pa.Array) -> np.ndarray:
    """Number of terms of each text."""
    data, ends = text_buffer(column)
    inside = TERM_BYTE[data] != 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = ends[:-1][ends[:-1] < ends[1:]]
    first[begins] = inside[begins]
    return np.diff(np.concatenate([[0], np.cumsum(first)])[ends])


def spread_bits(values: np.ndarray) -> np.ndarray:
    """Move bit i of each 31-bit value to bit 2 i."""
    values = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | (values << np.uint64(shift))) & np.uint64(mask)
    return values


class Treap:
    """One block of the grid. Squares are numbered level by level from the top; the bottom ones are cells."""

    ARRAYS = ("ids", "terms", "rows", "held", "quarters", "greatest", "impacts")

    def __init__(self, ids, terms, rows, held, quarters, greatest, impacts):
        #: Document ids; sorted term hashes with their rows and how many documents hold them.
        self.ids, self.terms, self.rows, self.held = ids, terms, rows, held
        #: Of each square its quarters' bits and a sixteenth of its greatest cell, rounded up; and the cells.
        self.quarters, self.greatest, self.impacts = quarters, greatest, impacts

    @classmethod
    def build(cls, ids: np.ndarray, hashes: np.ndarray, document: np.ndarray, impact: np.ndarray) -> Treap:
        """From cells (term hash, document number, impact) in the order of documents."""
        terms, first, row, held = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        # Terms of like frequency that start in the same documents become neighbours, so squares are shared.
        order = np.lexsort((first, -np.log2(held).astype(np.int64)))
        rows = np.empty(len(terms), np.int64)
        rows[order] = np.arange(len(terms))
        row, height = rows[row], cls.height_of(len(ids))
        side = np.int64((1 << height) - 1)
        codes = ((row >> height).astype(np.uint64) << np.uint64(2 * height)) | (spread_bits(row & side) << np.uint64(1)) | spread_bits(document)
        order = np.argsort(codes)
        codes, impacts = codes[order], impact[order]
        quarters, greatest, most = [], [], impacts
        for _ in range(height):
            starts = np.flatnonzero(np.concatenate([[True], codes[1:] >> np.uint64(2) != codes[:-1] >> np.uint64(2)]))
            quarters.append(np.bitwise_or.reduceat(np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8), starts))
            most = np.maximum.reduceat(most, starts)
            greatest.append((-(-most // 16)).astype(np.uint16))
            codes = codes[starts] >> np.uint64(2)
        return cls(ids, terms, rows.astype(np.int32), held.astype(np.int32), np.concatenate(quarters[::-1]), np.concatenate(greatest[::-1]), impacts.astype(np.int32))

    @staticmethod
    def height_of(documents: int) -> int:
        return max(1, (documents - 1).bit_length())

    def prepare(self) -> None:
        """Number the squares; a last, empty one stands for all that are missing."""
        self.height = self.height_of(len(self.ids))
        self.quarters = np.append(self.quarters, np.uint8(0))
        tops = (len(self.terms) - 1 >> self.height) + 1
        n = np.bitwise_count(self.quarters)
        self.first = tops + np.cumsum(n, dtype=np.int64) - n
        self.greatest, self.impacts = np.append(self.greatest, np.uint16(0)), np.append(self.impacts, np.int32(0))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the block's best documents into the ``k`` best so far, by falling score and rising id."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        there = self.terms[at] == terms
        rows, weights = self.rows[at[there]].astype(np.int64), weights[there]
        if not len(rows):
            return scores, ids
        # Batches of ranges of one length: greatest bound, its number, level, ranges, bounds, squares by range and term.
        squares = (rows >> self.height)[None]
        batches = [(0, 0, 0, np.zeros(1, np.int64), np.full(1, NO_ID), squares)]
        number, cells = 0, len(self.greatest) - 1
        while batches:
            _, _, level, ranges, bounds, squares = heapq.heappop(batches)
            if len(scores) == k:
                open_ = bounds >= scores[-1]
                if not open_.any():
                    break
                ranges, squares = ranges[open_], squares[open_]
            quarters, first = self.quarters[squares], self.first[squares]
            side = 2 * (rows >> (self.height - 1 - level) & 1)
            halves = []
            for half in (0, 1):
                there = quarters >> (side + half).astype(np.uint8) & 1
                halves.append(np.where(there == 1, first + BEFORE[quarters, side + half], -1))
            ranges, squares = np.concatenate([2 * ranges, 2 * ranges + 1]), np.concatenate(halves)
            if level + 1 == self.height:
                found = self.impacts[np.where(squares >= 0, squares - cells, -1)] @ weights
                good = np.flatnonzero(found >= max(1, scores[-1] if len(scores) == k else 1))
                scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, self.ids[ranges[good]]])
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
                continue
            bounds = 16 * (self.greatest[squares].astype(np.int64) @ weights)
            order = np.argsort(-bounds)[:np.count_nonzero(bounds)]
            for start in range(0, len(order), TOGETHER):
                part = order[start:start + TOGETHER]
                number += 1
                heapq.heappush(batches, (-int(bounds[part[0]]), number, level + 1, ranges[part], bounds[part], squares[part]))
        return scores, ids


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """Index whole texts by all their terms and store the index in the shared work folder.

    Every row is a document of its own. A null or empty text has no terms and
    is never found. Ids are whole numbers or null. Other columns are ignored.
    """
    folder = mounted_folder(docs.sparkSession, "search-index")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, 0):
            n = count_terms(part.column(0))
            yield pa.RecordBatch.from_pydict({"documents": [int(np.count_nonzero(n))], "terms": [int(n.sum())]})

    documents, terms = rows.select("text").mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    documents, terms = documents or 0, terms or 0

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, n_documents, n_cells = 0, 0, 0
        ids, hashes, document, impacts = [], [], [], []

        def flush() -> pa.RecordBatch:
            name = f"{TaskContext.get().partitionId():06d}-{number:04d}"
            treap = Treap.build(*map(np.concatenate, (ids, hashes, document, impacts)))
            for array in Treap.ARRAYS:
                save(f"{folder}/{name}", array, getattr(treap, array))
            return pa.RecordBatch.from_pydict({"block": [name]})

        for part in pieces(batches, 1):
            words = split_column(term_text(part.column(1)))
            n = np.diff(words.ends)
            text = np.repeat(np.arange(len(n)), n)
            cells, times = np.unique(text * max(len(words.distinct), 1) + words.index, return_counts=True)
            text, term = np.divmod(cells, max(len(words.distinct), 1))
            length = 50 + 50 * n[text] * documents // max(terms, 1)  # in hundredths, half of it in proportion to the mean
            ids.append(part.column(0).fill_null(NO_ID).to_numpy())
            hashes.append(words.hashes()[term])
            document.append(text + n_documents)
            impacts.append(1_000_000_000 * times // (1000 * times + 20 * length))
            n_documents, n_cells = n_documents + len(n), n_cells + len(cells)
            if n_documents >= DOCUMENTS or n_cells >= CELLS:
                yield flush()
                number, n_documents, n_cells = number + 1, 0, 0
                ids, hashes, document, impacts = [], [], [], []
        if n_cells:
            yield flush()

    rows.mapInArrow(store, "block string").write.parquet(f"file://{folder}/blocks")
    return Index(folder, documents, terms)


def _load(folder: str, block: str, *arrays: str) -> list[np.ndarray]:
    return [np.load(f"{folder}/{block}/{array}.npy", mmap_mode="r") for array in arrays]


def search(index: Index, items: DataFrame, k: int = 50, item_col: str = "item_id", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The ``k`` documents that score highest for each item: item, ``rank`` from 1, document and ``score``.

    A document's score adds up, over the item's distinct terms, a weight that
    falls with the number of documents that hold the term, times a share that
    rises with its occurrences and falls with the document's length (BM25 with
    k1 = 2 and b = 0.5, in whole numbers). Equal scores go by ascending id,
    missing ids last. Documents that share no term with an item are not
    listed. Rows that share an item's id form one item; those without an id or
    without terms take no part.
    """
    spark = items.sparkSession
    blocks = spark.read.parquet(f"file://{index.folder}/blocks")
    n_blocks = blocks.count()
    blocks = blocks.repartition(max(1, min(n_blocks, 4 * spark.sparkContext.defaultParallelism)))
    schema = T.StructType([T.StructField(item_col, items.schema[item_col].dataType), T.StructField("rank", T.IntegerType()),
                           T.StructField(id_col, T.LongType()), T.StructField("score", T.LongType())])

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, 1):
            words = split_column(term_text(part.column(1)))
            item = np.repeat(np.arange(part.num_rows), np.diff(words.ends))
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(item)), pa.array(words.hashes()[words.index].view(np.int64))], names=["item", "term"])

    usable = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("item is not null")
    parts = -(-usable.count() // ITEMS)
    result = None
    for part in range(parts if n_blocks else 0):
        chosen = usable.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part)
        asked = chosen.mapInArrow(terms_of, T.StructType([T.StructField("item", schema[0].dataType), T.StructField("term", T.LongType())])).distinct().toArrow()
        if asked.num_rows:
            found = _search_part(index, blocks, asked, k)
            result = found if result is None else result.unionByName(found)
    if result is None:
        return spark.createDataFrame([], schema)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").cast(schema[0].dataType).alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search_part(index: Index, blocks: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """Each task's best documents for the items of one pass."""
    coded = asked["item"].combine_chunks().dictionary_encode()
    distinct, place = np.unique(asked["term"].to_numpy().view(np.uint64), return_inverse=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_pylist():
                terms, held = _load(index.folder, block, "terms", "held")
                at = np.minimum(np.searchsorted(terms, distinct), len(terms) - 1)
                there = np.flatnonzero(terms[at] == distinct)
                yield pa.RecordBatch.from_pydict({"term": there, "n": held[at[there]].astype(np.int64)})

    held = np.zeros(len(distinct), np.int64)
    for row in blocks.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row.term] = row.n
    weights = np.floor(1000 * np.log((2 * index.documents + 2) / (2 * held + 1))).astype(np.int64)
    order = np.argsort(coded.indices.to_numpy(), kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary)))])
    terms, weights, items = distinct[place[order]], weights[place[order]], coded.dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(items)
        for batch in batches:
            for block in batch.column(0).to_pylist():
                treap = Treap(*_load(index.folder, block, *Treap.ARRAYS))
                treap.prepare()
                best = [treap.search(terms[a:b], weights[a:b], k, *known) for known, a, b in zip(best, ends, ends[1:])]
        item = np.repeat(np.arange(len(items)), [len(scores) for scores, _ in best])
        scores, ids = (np.concatenate([pair[i] for pair in best]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([items.take(pa.array(item)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["item", "id", "score"])

    kind = blocks.sparkSession.createDataFrame(asked.slice(0, 0)).schema["item"].dataType
    return blocks.mapInArrow(run, T.StructType([T.StructField("item", kind), T.StructField("id", T.LongType()), T.StructField("score", T.LongType())]))
