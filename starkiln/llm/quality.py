"""Quality filter: a document classifier combined with what is known of its site.

A linear model reads each whole text. Labelled documents also give every site
and path (here a language section of a source) a share of good documents;
sparse paths are shrunk towards their site and sparse sites towards the global
share, with a strength estimated from how much the groups really differ. The
log-odds of both are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.llm.text import slices

BUCKETS = 1 << 16
WORD = re.compile(r"\w+")
#: Shares of a text's characters or words, cut into ten steps: marks typical of junk.
SHAPES = 8


def features(text: str) -> np.ndarray:
    """Feature numbers of a text: its distinct words, hashed, and the steps that its shape reaches."""
    import xxhash

    words = text.split()
    n, distinct = max(len(words), 1), {word.lower() for word in WORD.findall(text)}
    size = max(len(text), 1)
    shares = (
        sum(map(text.count, "|#$%&*<>{}[]\\^~")) / size * 10, text.count("!") / size * 10, sum(map(str.isupper, words)) / n,
        1 - len(set(words)) / n, sum(map(str.isdigit, text)) / size * 2,
        min(1.0, len(text) / n / 20), min(1.0, 20 / n), text.count("\n") / n * 4)
    steps = [BUCKETS + 10 * shape + step for shape, share in enumerate(shares) for step in range(int(min(share, 0.999) * 10) + 1)]
    hashed = [xxhash.xxh3_64_intdigest(word) % BUCKETS for word in distinct]
    return np.array(steps + hashed, np.int32)


def fit(texts: list[str], good: np.ndarray, rounds: int = 150, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on binary features; the last weight is the intercept."""
    size = BUCKETS + 10 * SHAPES + 1
    rows = [np.append(features(text), size - 1) for text in texts]
    index, starts = np.concatenate(rows), np.cumsum([0, *map(len, rows)])[:-1]
    lengths = np.array(list(map(len, rows)))
    weights, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, rounds + 1):
        error = 1 / (1 + np.exp(-np.clip(np.add.reduceat(weights[index], starts), -30, 30))) - good
        slope = np.bincount(index, np.repeat(error, lengths), size) / len(good) + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def train(docs: DataFrame, labels: DataFrame, most_labels: int = 10_000) -> np.ndarray | None:
    """Fit the classifier on at most ``most_labels`` labelled documents, those whose ids hash lowest.

    Good means a quality of 1 and no toxicity. None without both good and bad examples.
    """
    known = docs.select("doc_id").join(labels.where("good is not null").select("doc_id", "good"), "doc_id").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    # Ids are chosen first, so texts are neither shuffled nor gathered but for the sample.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").select("text", "good").limit(most_labels).toArrow()
    good = sample.column("good").to_numpy().astype(float)
    if len(good) == 0 or good.min() == good.max():
        return None
    return fit([text or "" for text in sample.column("text").to_pylist()], good)


def good_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled ``doc_id`` with ``good``; of repeated labels the worst counts, nulls do not."""
    good = F.when(F.col("quality").isNull() & F.col("toxic").isNull(), None).otherwise(
        ((F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int"))
    return labels.select("doc_id", good.alias("good")).groupBy("doc_id").agg(F.min("good").alias("good"))


def evidence(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``doc_id``, ``site``, ``path`` and the classifier's log-odds of every row; 0 without a classifier."""
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), F.coalesce("lang", F.lit("")).alias("path"), "text")
    if weights is None:
        return rows.select("doc_id", "site", "path", F.lit(0.0).alias("log_odds"))
    schema = T.StructType([*rows.schema.fields[:3], T.StructField("log_odds", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, 3):
            found = pa.array([float(weights[features(text)].sum() + weights[-1]) for text in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*part.columns[:3], found], names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def _strength(level: DataFrame) -> DataFrame:
    """Prior weight of a level in documents, by moments: small when its groups differ much, 1 to 1,000."""
    total, share = F.sum("n"), F.sum("good") / F.sum("n")
    level = level.where("n > 0")
    mean = level.agg(share.alias("p"), total.alias("all"), F.count("*").alias("k"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    spread = level.crossJoin(F.broadcast(mean)).agg(
        F.first("p").alias("p"), F.first("all").alias("all"), F.first("k").alias("k"), F.first("squares").alias("squares"),
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("p"), 2)).alias("s"))
    noise = F.col("p") * (1 - F.col("p"))
    between = F.try_divide(F.col("s") - (F.col("k") - 1) * noise, F.col("all") - F.col("squares") / F.col("all"))
    return spread.select(F.coalesce(F.least(F.lit(1000.0), F.greatest(F.lit(1.0), F.when(between > 0, noise / between - 1))), F.lit(1000.0)).alias("strength"))


def site_shares(rows: DataFrame) -> DataFrame:
    """Posterior share of good documents per ``site`` and ``path``; ``rows`` has both and ``good`` (or null).

    Also returns ``overall``, the global share.
    """
    paths = rows.groupBy("site", "path").agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n"))
    sites = paths.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    overall = sites.agg(((F.coalesce(F.sum("good"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("overall"))

    def shrunk(prior: Column) -> Column:
        return (F.col("good") + F.col("strength") * prior) / (F.col("n") + F.col("strength"))

    # The joined sides hold one row each.
    by_site = sites.crossJoin(F.broadcast(overall)).crossJoin(F.broadcast(_strength(sites))).select("site", "overall", shrunk(F.col("overall")).alias("site_share"))
    return paths.crossJoin(F.broadcast(_strength(paths))).join(by_site, "site").select(
        "site", "path", "overall", "site_share", shrunk(F.col("site_share")).alias("path_share"))


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def judge_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Probability that each document is good, one row per input row.

    ``docs`` has ``doc_id``, ``text``, ``source`` (the site) and ``lang`` (the
    path); ``labels`` has ``doc_id``, ``quality`` and ``toxic``. ``accepted``
    is whether the probability reaches ``least``. Null texts read as empty
    ones, null sites and paths as groups of their own, and without labels
    everything has probability 0.5 and is accepted. Other columns are ignored.
    """
    known = good_labels(labels)
    scored = evidence(docs, train(docs, known))
    shares = site_shares(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), F.coalesce("lang", F.lit("")).alias("path"))
                         .join(known, "doc_id", "left"))
    odds = F.col("log_odds") + _log_odds(F.col("path_share")) - _log_odds(F.col("overall"))
    judged = scored.join(shares, ["site", "path"]).withColumn("probability", 1 / (1 + F.exp(-odds)))
    return judged.select("doc_id", "site", "path", "log_odds", "site_share", "path_share", "probability",
                         (F.col("probability") >= least - 1e-9).alias("accepted"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the filter accepts; rows that share an id stay if one of them is accepted."""
    kept = judge_quality(docs, labels, least).where("accepted").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
