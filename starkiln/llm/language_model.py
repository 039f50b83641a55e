"""Interpolated modified Kneser-Ney language model of word pairs.

Words and pairs are counted in Spark and stored as sorted hash arrays in the
shared folder; tasks that score texts map them into memory. Nothing of the
model passes through the driver but sizes, totals and six discounts. A text is
a sequence of words and one end mark, which is also the context of its first
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.llm.shared_arrays import bits_for, complete, find, mounted_folder, runs, save, tally, write_sorted
from starkiln.llm.text import Words, mixed, slices, split_words, unmixed

#: White space is never part of a word.
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
#: Pairs a task gathers and counts before it sends them on.
GATHERED = 8_000_000


class Model(NamedTuple):
    """Where a model is stored, and its totals."""

    folder: str
    word_bits: int
    pair_bits: int
    #: Number of the first word of each word file.
    offsets: np.ndarray
    tokens: int
    words: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    #: Share of the lowest order that is spread evenly over all words and the unknown one.
    spread: float


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


def _with_ends(words: Words, per_word: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """A value for each token, end marks included, and the first token of each text."""
    return np.insert(per_word[words.index], words.ends[1:], end), words.ends[:-1] + np.arange(len(words.ends) - 1)


def _word_numbers(model_folder: str, bits: int, offsets: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number (-1 if unknown) and count of each word."""
    order = np.argsort(hashes)
    found, places, counts = find(f"{model_folder}/words", bits, hashes[order], "n")
    shards = (hashes[order] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(order), np.int64)
    numbers, n = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    numbers[order], n[order] = np.where(found, offsets[shards] + places, -1), np.where(found, counts, 0)
    return numbers, n


def train(texts: DataFrame) -> Model:
    """Count the ``text`` column of ``texts`` and store the model."""
    spark = texts.sparkSession
    rows = texts.select("text")
    folder = mounted_folder(spark, "language-model")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in slices(batches, 0):
            words = split_words(part, lower=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(words.hashes(), END).view(np.int64)),
                pa.array(np.append(np.bincount(words.index, minlength=len(words.distinct)), len(part)))], names=["key", "n"])

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    word_bits = bits_for(size // 100)
    counts = rows.mapInArrow(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    files = write_sorted(counts, f"{folder}/words", word_bits)
    offsets = np.cumsum([0, *(files.get(number, (0, []))[0] for number in range(1 << word_bits))])
    total, tokens = int(offsets[-1]), sum(sums[0] for _, sums in files.values())
    pair_bits = bits_for(tokens)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = _word_numbers(folder, word_bits, offsets, np.array([END]))[0]
        gathered, n = [], 0

        def counted() -> pa.RecordBatch:
            keys, found = np.unique(np.concatenate(gathered), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(found)], names=["key", "n"])

        for _, part in slices(batches, 0):
            words = split_words(part, lower=True)
            tokens_, _ = _with_ends(words, _word_numbers(folder, word_bits, offsets, words.hashes())[0], end[0])
            before = np.concatenate([end, tokens_[:-1]])
            gathered.append(mixed(before.astype(np.uint64) * np.uint64(total) + tokens_.astype(np.uint64)))
            n += len(tokens_)
            if n > GATHERED:
                yield counted()
                gathered, n = [], 0
        if n:
            yield counted()

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        keys, place = np.unique(np.concatenate([part.column(0).to_numpy() for part in parts]).view(np.uint64), return_inverse=True)
        n = np.bincount(place, np.concatenate([part.column(1).to_numpy() for part in parts])).astype(np.int64)
        for number, start, stop in runs(keys, pair_bits):
            save(f"{folder}/pairs", f"key-{number}", keys[start:stop])
            # Few pairs are frequent, so most files need little room for their counts.
            save(f"{folder}/pairs", f"n-{number}", n[start:stop].astype(np.min_scalar_type(n[start:stop].max())))
        pairs = unmixed(keys)
        context, word = (pairs // np.uint64(total)).astype(np.int64), (pairs % np.uint64(total)).astype(np.int64)
        numbers, place = np.unique(np.concatenate([context, word]), return_inverse=True)
        of_context, of_word = place[:len(context)], place[len(context):]
        columns = [np.bincount(of_context[chosen], minlength=len(numbers)) for chosen in (n == 1, n == 2, n > 2)]
        columns.append(np.bincount(of_word, minlength=len(numbers)))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), *map(pa.array, columns)], names=["word", "ones", "twos", "more", "before"])

    pairs = rows.mapInArrow(count_pairs, "key long, n long")
    shard = F.shiftrightunsigned("key", 64 - pair_bits) if pair_bits else F.lit(0)
    stored = pairs.repartitionById(1 << pair_bits, shard.cast("int")).mapInArrow(
        store_pairs, "word long, ones long, twos long, more long, before long")
    # Word numbers fill the leading bits of the key, so each file holds a range of words.
    lead = 63 - max(1, total.bit_length())
    contexts = stored.groupBy("word").agg(*[F.sum(name).cast("int").alias(name) for name in ("ones", "twos", "more", "before")])
    sums = write_sorted(contexts.select(F.shiftleft("word", lead + 1).alias("key"), "ones", "twos", "more", "before"), f"{folder}/contexts", word_bits)
    complete(f"{folder}/pairs", (f"{name}-{number}" for number in range(1 << pair_bits) for name in ("key", "n")))
    n_pairs = sum(values[3] for _, values in sums.values())
    once = tally(spark, f"{folder}/contexts", word_bits, "before")
    word_discounts = _discounts(*once)
    taken = word_discounts[1] * once[0] + word_discounts[2] * once[1] + word_discounts[3] * (total - once[0] - once[1])
    return Model(folder, word_bits, pair_bits, offsets, tokens, total, n_pairs, _discounts(*tally(spark, f"{folder}/pairs", pair_bits, "n")),
                 word_discounts, taken / n_pairs if n_pairs else 1.0)


def _token_scores(model: Model, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count and log10 probability of every token, and the first token of each text."""
    hashes = np.append(words.hashes(), END)
    numbers, counts = _word_numbers(model.folder, model.word_bits, model.offsets, hashes)
    lead = np.uint64(64 - max(1, model.words.bit_length()))
    keys = np.where(numbers >= 0, numbers, 0).astype(np.uint64) << lead
    order = np.argsort(keys)
    stats = [np.empty(len(order)) for _ in range(4)]
    for target, values in zip(stats, find(f"{model.folder}/contexts", model.word_bits, keys[order], "ones", "twos", "more", "before")[2:]):
        target[order] = values
    ones, twos, more, before = (np.where(numbers >= 0, values, 0) for values in stats)
    lowest = (before - model.word_discounts[np.minimum(before, 3).astype(int)]) / max(model.pairs, 1) + model.spread / (model.words + 1)
    left = (model.pair_discounts[1] * ones + model.pair_discounts[2] * twos + model.pair_discounts[3] * more) / np.maximum(counts, 1)
    left = np.where(counts > 0, left, 1.0)  # an unseen context says nothing

    last = len(hashes) - 1
    tokens, starts = _with_ends(words, np.arange(last), last)
    context = np.concatenate([[last], tokens[:-1]])
    known = np.flatnonzero((numbers[tokens] >= 0) & (numbers[context] >= 0))
    pairs = mixed(numbers[context[known]].astype(np.uint64) * np.uint64(model.words) + numbers[tokens[known]].astype(np.uint64))
    order = np.argsort(pairs)
    found, _, n = find(f"{model.folder}/pairs", model.pair_bits, pairs[order], "n")
    seen = np.zeros(len(tokens))
    seen[known[order]] = np.where(found, n, 0)
    direct = (seen - model.pair_discounts[np.minimum(seen, 3).astype(int)]) / np.maximum(counts[context], 1)
    return counts[tokens], np.log10(direct + left[context] * lowest[tokens]), starts


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts, one row per input row and in its order.

    Returns ``id_col``, ``n_tokens`` (words and the end mark), ``n_known``
    (tokens seen in training), ``base_score`` (log10 probability by add-one
    word counts) and ``score`` (by the model); the perplexity of a text is
    10 ** (-score / n_tokens). A null text reads as an empty one, which is an
    end mark. With nothing to learn from, every token is as likely as an
    unknown one. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField(id_col, rows.schema["id"].dataType), T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                           T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, 1):
            words = split_words(texts, lower=True)
            counts, scores, starts = _token_scores(model, words)
            base = np.log10((counts + 1) / (model.tokens + model.words + 1))
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(np.diff(words.ends) + 1), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(scores, starts))], names=schema.fieldNames())

    return rows.mapInArrow(run, schema)
