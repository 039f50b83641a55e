"""Stretches of text that repeat with a fixed period, such as a phrase written over and over.

The suffixes of a text are united into classes by decreasing length of their
common prefix, as Kruskal's algorithm unites the ends of its heaviest edges
first. Each class keeps its positions in order. Where two positions become
neighbours at a distance within that length, the words from the first one on
repeat with the distance as their smallest period.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starkiln.llm.text import Words, mixed, slices, split_words


class Runs(NamedTuple):
    """Runs of several texts, by place of their first word among the words of all texts."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def shortest_match(least_words: int, least_periods: int) -> int:
    """Fewest words that a run's start shares with the place one period later."""
    return min(max(least_words - period, (least_periods - 1) * period) for period in range(1, least_words + 1))


def repeating_places(words: Words, size: int) -> np.ndarray:
    """Places whose next ``size`` words also stand elsewhere in the same text, and the words that decide how long they match."""
    n = len(words.index) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(words.ends) - 1), np.diff(words.ends))
    keys = mixed(text[:n].astype(np.uint64))
    values = mixed(np.arange(1, len(words.distinct) + 1, dtype=np.uint64))[words.index]
    for offset, factor in enumerate(mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
        keys += values[offset:offset + n] * factor
    whole = np.flatnonzero(text[:n] == text[size - 1:])
    order = whole[np.argsort(keys[whole])]
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    near = np.zeros(len(words.index) + size + 1, bool)
    for offset in range(size + 1):
        near[order[same] + offset] = near[order[same + 1] + offset] = True
    return np.flatnonzero(near[:len(words.index)])


def common_prefixes(words: Words, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of the words that follow, and how many words each shares with the next.

    Ranks of 1, 2, 4 and more words are made from pairs of shorter ones. A
    place outside ``places`` is unlike any other.
    """
    text = np.searchsorted(words.ends, places, "right")
    rank = np.unique(text * (len(words.distinct) + 1) + words.index[places], return_inverse=True)[1]
    number = np.full(len(words.index) + 1, -1)
    number[places] = np.arange(len(places))
    own = len(places) + np.arange(len(places))

    def later(at: np.ndarray, by: int | np.ndarray) -> np.ndarray:
        return number[np.minimum(places[at] + by, len(words.index))]

    ranks, every = [rank.astype(np.int32)], np.arange(len(places))
    while len(places) and rank.max() < len(places) - 1:
        follower = later(every, 1 << len(ranks) - 1)
        rank = np.unique(rank * (2 * len(places)) + np.where(follower >= 0, rank[follower], own), return_inverse=True)[1]
        ranks.append(rank.astype(np.int32))
    order = np.argsort(rank)
    first, second, length = order[:-1], order[1:], np.zeros(max(len(order) - 1, 0), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = later(first, length), later(second, length)
        length += np.where((a >= 0) & (b >= 0) & (ranks[level][a] == ranks[level][b]), 1 << level, 0)
    return places[order], length


def neighbours(order: list[int], lengths: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Positions (p, p + d) that become neighbours in a class, as (p, d, common prefix), where d is within the prefix.

    ``order`` holds the positions by suffix and ``lengths`` the prefix that
    each shares with the next; those below ``least`` unite nothing.
    """
    parent = list(range(len(order)))
    members = [[position] for position in order]
    for edge in sorted((i for i, length in enumerate(lengths) if length >= least), key=lengths.__getitem__, reverse=True):
        length, roots = lengths[edge], []
        for node in (edge, edge + 1):
            while parent[node] != node:
                parent[node] = node = parent[parent[node]]
            roots.append(node)
        small, large = sorted(roots, key=lambda root: len(members[root]))
        parent[small] = large
        joined, added = members[large], members[small]
        members[small] = []
        last = -1  # where the position before was put
        for i, position in enumerate(added):
            at = bisect_left(joined, position, last + 1)
            if at > last + 1 or (at and last < 0):
                before = joined[at - 1]
                if position - before <= length:
                    yield before, position - before, length
            if at < len(joined):
                after = joined[at]
                if after - position <= length and (i + 1 == len(added) or added[i + 1] > after):
                    yield position, after - position, length
            joined.insert(at, position)
            last = at


def find_runs(words: Words, least_words: int, least_periods: int) -> Runs:
    """All runs of the given texts, by start and period."""
    least = shortest_match(least_words, least_periods)
    order, lengths = common_prefixes(words, repeating_places(words, least))
    seeds = np.array(list(neighbours(order.tolist(), lengths.tolist(), least)), np.int64).reshape(-1, 3)
    start, period, length = seeds[:, 0], seeds[:, 1], seeds.sum(axis=1) - seeds[:, 0]
    # A run begins where the word before breaks the period, or with its text.
    begins = np.isin(start, words.ends) | (words.index[start - 1] != words.index[start - 1 + period])
    kept = np.flatnonzero(begins & (length >= np.maximum(least_words, least_periods * period)))
    kept = kept[np.lexsort((period[kept], start[kept]))]
    return Runs(start[kept], length[kept], period[kept])


def collapse_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4, text_col: str = "text") -> DataFrame:
    """Find periodic runs of words and cut each down to its first period.

    A run is a longest stretch of words that repeats with one smallest period,
    has at least ``least_words`` words and holds the period ``least_periods``
    times or more (2 at least). Adds ``n_words``; ``runs``, their start (a word number
    from 0), length and period, by start and period; and ``collapsed``, the
    words that no run repeats, joined by one blank. An input column of such a
    name is replaced. Words are runs of anything but ASCII white space and
    compare exactly. Null and empty texts have no words and no runs. Rows stay
    in place, so repeated rows and ids do not matter; a task holds a few
    megabytes of text, or one longer text.
    """
    if least_periods < 2 or least_words < 2:
        raise ValueError("a run needs two words and two periods")
    whole = docs.drop("n_words", "runs", "collapsed")
    added = T.StructType.fromDDL("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    schema = T.StructType(whole.schema.fields + added.fields)
    text_at = whole.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, text_at):
            words = split_words(texts, lower=False)
            runs = find_runs(words, least_words, least_periods)
            repeated = np.zeros(len(words.index) + 1, np.int64)
            np.add.at(repeated, runs.start + runs.period, 1)
            np.add.at(repeated, runs.start + runs.length, -1)
            left = np.cumsum(repeated[:-1]) == 0
            text = np.searchsorted(words.ends, runs.start, "right") - 1
            found = pa.StructArray.from_arrays([pa.array(runs.start - words.ends[text]), pa.array(runs.length), pa.array(runs.period)], ["start", "length", "period"])
            strings = words.distinct.take(pa.array(words.index[left]))
            kept = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(left)])[words.ends]), strings)
            yield pa.RecordBatch.from_arrays([
                *part.columns, pa.array(np.diff(words.ends)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), found),
                pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())], names=schema.fieldNames())

    return whole.mapInArrow(run, schema)


