"""Approximate nearest neighbours by inner product, with a hash-prefix forest.

Each tree gives every vector a long bit string (signs of random projections)
and keeps the strings sorted. A query descends in each tree to the range that
shares its longest prefix, then all trees ascend together, one bit at a time,
until their ranges hold enough candidates; those are scored exactly. The rows
are indexed in blocks of bounded size, and every query visits every block, so
neither a frequent vector nor a large table lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 24


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (array of double) of rows that can be compared.

    Left out are null and empty vectors, zero vectors, and those with a null or
    non-finite component.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return rows.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
        F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _packed(rows: DataFrame, parts: int, most: int, dim: int, prefix: str) -> DataFrame:
    """Rows gathered into matrices of at most ``most`` vectors; shorter vectors are filled up with zeros."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, n = [], [], 0
        for batch in batches:
            lists = batch.column(1)
            matrix = np.zeros((batch.num_rows, dim))
            length = np.diff(lists.offsets.to_numpy())
            matrix[np.arange(dim) < length[:, None]] = lists.flatten().to_numpy()
            ids.append(batch.column(0).to_numpy())
            vectors.append(matrix)
            n += batch.num_rows
            while n >= most:
                joined, stacked = np.concatenate(ids), np.concatenate(vectors)
                yield pack(joined[:most], stacked[:most])
                ids, vectors, n = [joined[most:]], [stacked[most:]], n - most
        if n:
            yield pack(np.concatenate(ids), np.concatenate(vectors))

    def pack(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([ids.astype("<i8").tobytes()]), pa.array([vectors.astype("<f8").tobytes()])],
                                          names=[f"{prefix}_ids", f"{prefix}_vectors"])

    # Dealt out in turn, so rows that share an id or a vector spread evenly.
    return rows.repartition(parts).mapInArrow(run, f"{prefix}_ids binary, {prefix}_vectors binary")


class Forest:
    """Sorted hash strings of one block of vectors, one array per tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, largest: float, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        rng = np.random.default_rng(seed)
        # A last component evens out the lengths, so that the nearest directions have the largest inner products.
        self.planes = rng.standard_normal((trees, vectors.shape[1] + 1, BITS))
        rest = np.sqrt(np.maximum(largest**2 - (vectors**2).sum(axis=1), 0))
        self.strings = self._hash(vectors, rest)
        self.order = np.argsort(self.strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(self.strings, self.order, axis=1)

    def _hash(self, vectors: np.ndarray, rest: np.ndarray) -> np.ndarray:
        powers = 1 << np.arange(BITS - 1, -1, -1)
        return np.stack([((vectors @ plane[:-1] + rest[:, None] * plane[-1] > 0) @ powers) for plane in self.planes]).astype(np.int64)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query, the ids and scores of its ``k`` best candidates but itself.

        The trees ascend until half of their ranges hold ``share`` divided by
        the number of trees of the block, and one holds ``k + 1`` vectors.
        """
        strings = self._hash(queries, np.zeros(len(queries)))
        wanted, least = share * len(self.ids) / len(strings), min(k + 1, len(self.ids))
        low, high = np.zeros(strings.shape, np.int64), np.full(strings.shape, len(self.ids))
        open_ = np.ones(len(queries), bool)
        for shift in range(BITS + 1):  # ascend from the longest prefix
            prefix = strings >> shift
            start = np.stack([np.searchsorted(row, p << shift) for row, p in zip(self.sorted, prefix)])
            stop = np.stack([np.searchsorted(row, (p + 1) << shift) for row, p in zip(self.sorted, prefix)])
            low[:, open_], high[:, open_] = start[:, open_], stop[:, open_]
            open_ &= (np.median(stop - start, axis=0) < wanted) | ((stop - start).max(axis=0) < least)
            if not open_.any():
                break
        best: list[list[np.ndarray]] = [[] for _ in queries]
        for tree, order in enumerate(self.order):
            # Queries with one range are scored together.
            ranges, member = np.unique(np.stack([low[tree], high[tree]]), axis=1, return_inverse=True)
            for number, (start, stop) in enumerate(ranges.T):
                if start == stop:
                    continue
                asking, rows = np.flatnonzero(member.ravel() == number), order[start:stop]
                scores = queries[asking] @ self.vectors[rows].T
                cut = min(k + 1, len(rows))
                bound = np.partition(scores, len(rows) - cut, axis=1)[:, len(rows) - cut]
                near = scores >= (bound - 1e-9 * (1 + np.abs(bound)))[:, None]  # ties are settled below
                for at, query in enumerate(asking):
                    best[query].append(rows[near[at]])
        for query, found in enumerate(best):
            rows = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
            rows = rows[self.ids[rows] != query_ids[query]]
            exact = (self.vectors[rows] * queries[query]).sum(axis=1)
            order = np.lexsort((self.ids[rows], -exact))[:k]
            yield query_ids[query], self.ids[rows[order]], exact[order]


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, trees: int = 16, share: float = 2.0, id_col: str = "vec_id",
            vector_col: str = "embedding", block: int = 1 << 14) -> DataFrame:
    """The ``k`` rows of largest inner product found for each query, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score`` (the inner
    product of the original vectors in double precision), ties by smaller id.
    ``share`` is about how many candidate entries each block gives a query, as
    a multiple of its rows and summed over the trees; more of them raise recall.
    A query with fewer than ``k`` other rows gets all of them. Vectors that
    cannot be compared (see ``usable_vectors``) and rows without an id take no
    part; shorter vectors count as filled up with zeros. A repeated row is
    found as often as it is stored. Other columns are ignored.
    """
    stored = usable_vectors(rows, id_col, vector_col).where("id is not null")
    asked = usable_vectors(queries, id_col, vector_col).where("id is not null").dropDuplicates(["id"])
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, dim, largest = stored.agg(F.count("*"), F.max(F.size("vector")), F.max(F.sqrt(squares))).first()
    dim, largest, n_asked = dim or 1, largest or 1.0, asked.count()
    blocks = _packed(stored, -(-max(n, 1) // block), block, dim, "row")
    # Tasks are pairs of a block and a part of the queries; a part holds up to 64 chunks.
    chunks = _packed(asked.select("id", F.slice("vector", 1, dim).alias("vector")), -(-max(n_asked, 1) // (64 * 1024)), 1024, dim, "query")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, forest = None, None
        for batch in batches:
            for row_ids, row_vectors, query_ids, query_vectors in zip(*(column.to_pylist() for column in batch.columns)):
                if row_ids != last:
                    last, forest = row_ids, Forest(np.frombuffer(row_ids, "<i8"), np.frombuffer(row_vectors, "<f8").reshape(-1, dim), trees, largest)
                found = list(forest.search(np.frombuffer(query_ids, "<i8"), np.frombuffer(query_vectors, "<f8").reshape(-1, dim), k, share))
                counts = [len(ids) for _, ids, _ in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([query for query, _, _ in found], counts)), pa.array(np.concatenate([ids for _, ids, _ in found])),
                    pa.array(np.concatenate([scores for _, _, scores in found]))], names=["query_id", "found_id", "score"])

    # One row per block meets one row per chunk of queries.
    candidates = blocks.crossJoin(chunks).mapInArrow(search, "query_id long, found_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("found_id").alias(id_col), "score")
