"""Benchmark decontamination: BM25 search with block-max WAND, then an overlap check.

The benchmark items are the index and every passage of every document is a
query. An item's score is taken relative to what its own text would score, so
one threshold fits items of all lengths. Passages that reach it are compared
with the item's question and answer by word sequences. Texts are not shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.llm.text import slices, split_words

PUNCTUATION = ".,;:!?\"'()[]"
#: Items of a block. Small blocks have tight bounds, so few passages need a search.
BLOCK = 4
K1, B = 1.2, 0.75
#: Words and blocks of the passages whose bounds are added up together.
CELLS = 1 << 17
#: Items of one index; a larger benchmark is searched in several passes.
INDEXED = 50_000


class WordCounts(NamedTuple):
    """What the scores need to know of all items: their number, their mean length, and how many hold a word."""

    items: int
    mean: float
    held: dict[str, int]


class Item(NamedTuple):
    item_id: int
    n_words: int
    #: Word sequences of both parts, as term numbers.
    question: set[tuple[int, ...]]
    answer: set[tuple[int, ...]]


class Postings(NamedTuple):
    """Items that hold a term, their shares of the full score, and the greatest share per block of items."""

    items: list[int]
    shares: list[float]
    greatest: float
    by_block: dict[int, float]


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item before its last sentence, the answer; a single sentence is all question."""
    parts = re.split(r"(?<=[.?!])\s+(?=\S)", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def _sequences(terms: list[int], size: int) -> set[tuple[int, ...]]:
    return {tuple(terms[i:i + size]) for i in range(max(1, len(terms) - size + 1))} if terms else set()


def _spans(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Positions first[i] up to first[i] + n[i] for every i, in a row."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


class Index:
    """Inverted index of benchmark items with BM25 shares.

    Where ``rows`` are only some of the items, ``counts`` describes all of them,
    so that an item's scores do not depend on the others in its index.
    """

    def __init__(self, rows: list[tuple[int, str]], size: int, counts: WordCounts | None = None):
        parts = [question_and_answer(text) for _, text in rows]
        words = split_words([part for pair in parts for part in pair], lower=True, punctuation=PUNCTUATION)
        self.vocabulary = words.distinct
        terms = [words.index[a:b].tolist() for a, b in zip(words.ends, words.ends[1:])]
        self.items = [Item(rows[i][0], len(terms[2 * i]) + len(terms[2 * i + 1]), _sequences(terms[2 * i], size), _sequences(terms[2 * i + 1], size)) for i in range(len(rows))]
        texts = [np.array(terms[2 * i] + terms[2 * i + 1], np.int64) for i in range(len(rows))]
        self.longest = max(map(len, texts), default=1)
        held = np.bincount(np.concatenate([np.unique(text) for text in texts]).astype(np.int64), minlength=len(words.distinct)) if texts else np.zeros(0)
        n_items, mean = len(rows), sum(map(len, texts)) / max(len(texts), 1)
        if counts is not None:
            n_items, mean = counts.items, counts.mean
            held = np.array([counts.held[word] for word in words.distinct.to_pylist()], np.float64)
        rarity = np.log1p((n_items - held + 0.5) / (held + 0.5))
        found: dict[int, tuple[list[int], list[float]]] = {}
        for number, text in enumerate(texts):
            distinct, n = np.unique(text, return_counts=True)
            impact = rarity[distinct] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(text) / mean))
            for term, share in zip(distinct.tolist(), (impact / max(impact.sum(), 1e-12)).tolist()):
                items, shares = found.setdefault(term, ([], []))
                items.append(number)
                shares.append(share)
        self.postings = {}
        self.greatest = np.zeros(len(words.distinct) + 1)  # the last entry is for unknown words
        for term, (items, shares) in found.items():
            by_block: dict[int, float] = {}
            for item, share in zip(items, shares):
                by_block[item // BLOCK] = max(share, by_block.get(item // BLOCK, 0.0))
            self.postings[term] = Postings(items, shares, max(shares), by_block)
            self.greatest[term] = max(shares)
        # The same greatest shares per block as flat arrays: term t has n_blocks[t] entries from first[t].
        by_term = [self.postings[term].by_block if term in self.postings else {} for term in range(len(words.distinct))]
        self.n_blocks = np.array([len(by_block) for by_block in by_term], np.int64)
        self.first = np.cumsum(self.n_blocks) - self.n_blocks
        self.blocks = np.array([block for by_block in by_term for block in by_block], np.int64)
        self.block_shares = np.array([share for by_block in by_term for share in by_block.values()], np.float64)
        self.all_blocks = -(-len(rows) // BLOCK)
        self.by_greatest = np.argsort(self.greatest[:-1])
        self.rank = np.argsort(self.by_greatest)

    def _block_bounds(self, passage: np.ndarray, terms: np.ndarray, passages: int) -> np.ndarray:
        """Sum of the greatest shares in every block (columns) for the terms of every passage (rows)."""
        n = self.n_blocks[terms]
        at = _spans(self.first[terms], n)
        cells = np.repeat(passage * self.all_blocks, n) + self.blocks[at]
        return np.bincount(cells, self.block_shares[at], passages * self.all_blocks).reshape(passages, self.all_blocks)

    def reachable(self, passage: np.ndarray, terms: np.ndarray, passages: int, threshold: float) -> np.ndarray:
        """Passages for which the bounds of some block reach ``threshold``; in all others no item can.

        ``terms`` are known words and ``passage`` says where each stands. Terms with
        great shares are added up first. Where these and the most that the others can
        add stay below the threshold, the long lists of common words are not read.
        """
        passage, rank = np.divmod(np.unique(passage * len(self.rank) + self.rank[terms]), len(self.rank))
        terms = self.by_greatest[rank]
        sums = np.concatenate([[0.0], np.cumsum(self.greatest[terms])])
        great = sums[1:] - sums[np.searchsorted(passage, passage)] >= threshold / 2
        rest = np.bincount(passage[~great], self.greatest[terms[~great]], passages)
        bounds = self._block_bounds(passage[great], terms[great], passages)
        open_still = bounds.max(axis=1) + rest >= threshold
        common = ~great & open_still[passage]
        bounds += self._block_bounds(passage[common], terms[common], passages)
        return open_still & (bounds.max(axis=1) >= threshold)

    def search(self, terms: list[int], threshold: float) -> Iterator[tuple[int, float]]:
        """Items whose score reaches ``threshold`` for a query of distinct terms, by block-max WAND."""
        cursors = [[self.postings[term].items[0], 0, self.postings[term]] for term in terms]
        while cursors:
            cursors.sort(key=lambda cursor: cursor[0])
            bound, pivot = 0.0, None
            for i, (_, _, posting) in enumerate(cursors):
                bound += posting.greatest
                if bound >= threshold:
                    pivot = i
                    break
            if pivot is None:
                return
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            block = item // BLOCK
            if sum(posting.by_block.get(block, 0.0) for _, _, posting in cursors[:pivot + 1]) < threshold:
                # Nothing before the next list's item or the next block can reach the threshold.
                target = (block + 1) * BLOCK
                if pivot + 1 < len(cursors):
                    target = min(target, cursors[pivot + 1][0])
                moved = cursors[:pivot + 1]
            else:
                if cursors[0][0] == item:
                    total = sum(posting.shares[at] for _, at, posting in cursors[:pivot + 1])
                    if total >= threshold:
                        yield item, total
                    target = item + 1
                else:
                    target = item
                moved = [cursor for cursor in cursors[:pivot + 1] if cursor[0] < target]
            for cursor in moved:
                items = cursor[2].items
                cursor[1] = bisect_left(items, target, cursor[1])
                cursor[0] = items[cursor[1]] if cursor[1] < len(items) else -1
            cursors = [cursor for cursor in cursors if cursor[0] >= 0]


class Leak(NamedTuple):
    row: int
    item_id: int
    score: float
    question_overlap: float
    answer_overlap: float


def find_leaks(index: Index, texts: list[str], threshold: float, overlap: float, size: int) -> list[Leak]:
    """Items found in each text, each with its best passage."""
    words = split_words(texts, lower=True, punctuation=PUNCTUATION)
    known = pc.index_in(words.distinct, value_set=index.vocabulary).fill_null(len(index.vocabulary)).to_numpy()
    terms = known[words.index]
    # Passages are twice as long as the longest item and start at every item length, so each item lies whole in one.
    stride = index.longest
    sums = np.concatenate([[0.0], np.cumsum(index.greatest[terms])])
    n = n_words = np.diff(words.ends)
    passages = np.maximum(-(-n // stride) - 1, (n > 0).astype(np.int64))
    row = np.repeat(np.arange(len(texts)), passages)
    first = words.ends[row] + (np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)) * stride
    last = np.minimum(first + 2 * stride, words.ends[row + 1])
    best: dict[tuple[int, int], Leak] = {}
    candidates = np.flatnonzero(sums[last] - sums[first] >= threshold - 1e-9)
    together = max(1, CELLS // (index.all_blocks + 2 * stride))
    reached = [np.zeros(0, np.int64)]
    for start in range(0, len(candidates), together):
        at = candidates[start:start + together]
        n = last[at] - first[at]
        held = terms[_spans(first[at], n)]
        is_known = held < len(index.vocabulary)
        reached.append(at[index.reachable(np.repeat(np.arange(len(at)), n)[is_known], held[is_known], len(at), threshold - 1e-9)])
    for at in np.concatenate(reached):
        passage = terms[first[at]:last[at]]
        distinct = np.unique(passage[passage < len(index.vocabulary)])
        sequences = None
        for number, score in index.search(distinct.tolist(), threshold):
            item = index.items[number]
            if sequences is None:
                listed = passage.tolist()
                sequences = {length: _sequences(listed, length) for length in {size, *range(1, min(size, len(listed) + 1))}}
            if item.n_words < size and n_words[row[at]] > item.n_words:
                continue
            shared = [sum(sequence in sequences.get(len(sequence), ()) for sequence in part) for part in (item.question, item.answer)]
            if sum(shared) >= overlap * (len(item.question) + len(item.answer)):
                leak = Leak(int(row[at]), item.item_id, min(score, 1.0), shared[0] / max(len(item.question), 1), shared[1] / max(len(item.answer), 1))
                key = (leak.row, leak.item_id)
                best[key] = max(best.get(key, leak), leak, key=lambda leak: leak[2:])
    return list(best.values())


def _words_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per item and distinct word: the item's part, the word, how often it occurs, and 1 in one row of each item."""
    for part, texts in slices(batches, 1):
        parts = [piece for text in texts for piece in question_and_answer(text)]
        words = split_words(parts, lower=True, punctuation=PUNCTUATION)
        ends = words.ends[::2]
        item = np.repeat(np.arange(len(texts)), np.diff(ends))
        pairs, n = np.unique(np.stack([item, words.index[:len(item)]]), axis=1, return_counts=True)
        first = np.diff(pairs[0], prepend=-1) > 0
        yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(pairs[0])), words.distinct.take(pa.array(pairs[1])).cast(pa.string()),
                                          pa.array(n, pa.int64()), pa.array(first.astype(np.int64))], names=["part", "word", "n", "first"])


def _indexes(benchmark: DataFrame, size: int) -> Iterator[Index]:
    """Indexes of all usable items, each of about ``INDEXED`` at most; word counts are those of all items."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").dropDuplicates(["item_id", "text"])
    parts = -(-items.count() // INDEXED)
    if not parts:
        return
    numbered = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    words = numbered.select("part", "text").mapInArrow(_words_of_items, "part long, word string, n long, first long")
    counted = words.groupBy("word").agg(F.count("*").alias("held"), F.sum("n").alias("n"), F.sum("first").alias("items"), F.collect_set("part").alias("parts")).checkpoint()
    n_items, length = counted.agg(F.sum("items"), F.sum("n")).first()
    for part in range(parts):
        rows = numbered.where(F.col("part") == part).orderBy("item_id", "text").select("item_id", "text").toArrow()
        usable = [(i, text) for i, text in zip(*(column.to_pylist() for column in rows.columns)) if text.strip(PUNCTUATION + " \t\r\n\f\v")]
        if usable:
            held = counted.where(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "held").toArrow()
            yield Index(usable, size, WordCounts(n_items, length / n_items, dict(zip(*(column.to_pylist() for column in held.columns)))))


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8, size: int = 5,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark items that occur in documents, one row per input row and item.

    ``benchmark`` has ``item_id`` and ``text``. An item counts as found where a
    passage reaches ``threshold`` of its BM25 score and holds the share
    ``overlap`` of its ``size``-word sequences, question and answer together
    (a shorter part is one sequence). An item of fewer than ``size`` words, such as
    "Yes.", is found only in a text that holds nothing else. Returns ``id_col``, ``item_id``,
    ``score``, ``question_overlap`` and ``answer_overlap``. Null and empty
    texts and items match nothing, and an empty benchmark gives no rows.
    Repeated rows are reported each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField(id_col, rows.schema["id"].dataType), T.StructField("item_id", T.LongType()), T.StructField("score", T.DoubleType()),
                           T.StructField("question_overlap", T.DoubleType()), T.StructField("answer_overlap", T.DoubleType())])
    result = None
    for index in _indexes(benchmark, size):
        def run(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for part, texts in slices(batches, 1):
                leaks = find_leaks(index, texts, threshold, overlap, size)
                columns = list(zip(*leaks)) or [()] * 5
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(columns[0], pa.int64())),
                                                  *(pa.array(column, field.dataType.simpleString().replace("bigint", "int64"))
                                                    for column, field in zip(columns[1:], schema.fields[1:]))], names=schema.fieldNames())

        found = rows.mapInArrow(run, schema)
        result = found if result is None else result.unionByName(found)
    return result if result is not None else docs.sparkSession.createDataFrame([], schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8, size: int = 5,
                        text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found (see ``contaminated``)."""
    text_at = docs.columns.index(text_col)
    for index in _indexes(benchmark, size):
        def run(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for part, texts in slices(batches, text_at):
                clean = np.ones(len(texts), bool)
                clean[[leak.row for leak in find_leaks(index, texts, threshold, overlap, size)]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
