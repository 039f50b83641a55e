"""Every corpus job as a function of ``(spark, source_dir)``.

``source_dir`` holds the inputs as ``<name>.parquet``: ``documents``,
``labels``, ``benchmark``, ``pages``, ``conversations`` and ``embeddings``.
Each job works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.llm import decontamination, language_model, quality, ranked_search, sentencepiece_backend, simhash, substring_dedup, token_files
from starkiln.llm.license_scan import license_scan
from starkiln.llm.neighbours import nearest
from starkiln.llm.periodic_runs import collapse_runs
from starkiln.llm.perspectives import rotate_perspectives
from starkiln.llm.shared_arrays import mounted_folder
from starkiln.llm.url_reputation import judge_urls


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document, checked against the original library and by decoding."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return sentencepiece_backend.encode(docs, sentencepiece_backend.model_bytes()).drop("text")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    rows = read(spark, source_dir, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document by a model learnt from six sevenths of them."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document earlier documents already have, and a digest of the rest."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is good, from its text and its site, and whether it is accepted."""
    return quality.judge_quality(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read(spark, source_dir, "pages"))


def chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation, rendered once per participant."""
    return rotate_perspectives(read(spark, source_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.contaminated(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """License statements of every document."""
    found = license_scan(read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, source_dir, "documents"), shingle=3, most_bits=2)


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return ranked_search.search(ranked_search.build_index(read(spark, source_dir, "documents")), read(spark, source_dir, "benchmark"), k=50)


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents as compressed files and read back where each lies, with a checksum."""
    folder = mounted_folder(spark, "token-ids")
    token_files.write(read(spark, source_dir, "documents"), folder, token_files.tokenizer_definition())
    return token_files.read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The strongest periodic run of every document, and digests of all runs and of the text without them."""
    found = collapse_runs(docs.select("doc_id", "text"))
    # Runs come by start and period, so the first of equal strength stays.
    stronger = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    best = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), stronger)
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.*", F.expr("1000 * best.length DIV best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
