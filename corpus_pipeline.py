"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame. ``run``
writes every stage's result as Parquet to the shared work folder and reads it
back for the next one, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.llm import decontamination, quality, sentencepiece_backend, simhash, substring_dedup
from starkiln.llm.runs import read
from starkiln.session import fresh_work_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the quality filter accepts."""
    return quality.keep_good(docs, read(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle=3, most_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document that loses nothing keeps its text as it is.

    Columns of the input that have a name of the results stay as they are.
    """
    own = {name: f"own_{name}" for name in ("n_words", "n_removed", "kept") if name in docs.columns}
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    cut = substring_dedup.remove_repeats(docs.withColumnsRenamed(own)).withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select([F.col(own.get(name, name)).alias(name) for name in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontamination.remove_contaminated(docs, read(spark, source_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add token ids."""
    return sentencepiece_backend.encode(docs, sentencepiece_backend.model_bytes())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read(spark, source_dir, "documents"), fresh_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
