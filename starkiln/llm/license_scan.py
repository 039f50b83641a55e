"""License scan: ordered signature rules over word-normalised text, in SQL functions only.

A cheap test picks the texts that can hold a license statement at all. Those
are normalised to lower-case words, and each rule runs its regular expression
only where its keyword occurs. Of the detections, one that lies within another
is suppressed when the outer one is longer or, on the same words, comes first
in priority.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.llm.license_rules import BASE_PHRASES, Rule, signature_rules

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are runs of ASCII letters and digits and of anything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: No base phrase and no rule matches a text without one of these.
MAY_HOLD_LICENSE = (
    rf"(?i)licen[cs]e|apache|spdx|cc{GAP}by|(?:under|subject|governed|covered){GAP}(?:to|by|the)?|permission"
    rf"|redistribution|public{GAP}domain|rights{GAP}reserved|confidential"
)
RULE_TYPE = "array<struct<label:string,keyword:string,pattern:string,priority:int,score:double>>"


def _literal(rules: list[Rule]) -> Column:
    return F.from_json(F.lit(json.dumps([rule._asdict() for rule in rules])), RULE_TYPE)


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _places(words: Column, pattern: Column) -> Column:
    """Where a pattern matches: array of (first word, number of words), in order.

    ``words`` starts and ends with a blank, and so does every gap between
    matches; counting blanks therefore counts words.
    """
    bounded = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    gaps = F.transform(F.split(words, bounded, -1), _blanks)
    lengths = F.transform(F.regexp_extract_all(words, bounded, F.lit(0)), lambda match: _blanks(match) + 1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,n:int>>").alias("found"))
    # Before match i stand gaps 0..i and matches 0..i-1; a gap of b blanks between matches holds b - 1 words.
    return F.aggregate(
        F.arrays_zip(gaps.alias("gap"), lengths.alias("n")),
        start,
        lambda state, part: F.struct(
            (state["at"] + part["gap"] - 1 + F.coalesce(part["n"], F.lit(0))).alias("at"),
            F.when(part["n"].isNull(), state["found"]).otherwise(
                F.concat(state["found"], F.array(F.struct((state["at"] + part["gap"] - 1).alias("first"), part["n"].alias("n"))))
            ).alias("found"),
        ),
        lambda state: state["found"],
    )


def _detections(words: Column, rules: Column) -> Column:
    """Detections of all rules whose keyword occurs: array of (first, n, label, priority, score)."""
    tried = F.filter(rules, lambda rule: F.exists(F.split(rule["keyword"], r"\|"), lambda word: F.contains(words, word)))
    return F.flatten(F.transform(tried, lambda rule: F.transform(
        _places(words, rule["pattern"]),
        lambda place: F.struct(place["first"].alias("first"), place["n"].alias("n"), rule["label"].alias("label"),
                               rule["priority"].alias("priority"), rule["score"].alias("score")),
    )))


def _unsuppressed(found: Column) -> Column:
    """Drop a detection inside a longer one, or on the same words as one of smaller priority."""
    def hidden(inner: Column, outer: Column) -> Column:
        within = (outer["first"] <= inner["first"]) & (outer["first"] + outer["n"] >= inner["first"] + inner["n"])
        return within & ((outer["n"] > inner["n"]) | (outer["priority"] < inner["priority"]))

    return F.filter(found, lambda inner: ~F.exists(found, lambda outer: hidden(inner, outer)))


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: list[Rule] | None = None) -> DataFrame:
    """License statements of every text, one row per input row.

    ``first_word`` and ``last_word`` are the first and last start of a base
    phrase, ``detections`` the unsuppressed matches of the signature rules
    with their word positions, ``labels`` the labels of both and ``score`` the
    strongest evidence (1 for a base phrase, 0 for none). A null or empty text
    has no words and no labels. Repeated rows are scanned each on their own.
    Columns beyond the two named ones are ignored.
    """
    rule_list = signature_rules() if rules is None else rules
    base = [Rule(label, phrase, phrase, 0, 1.0) for phrase, label in BASE_PHRASES.items()]
    text = F.coalesce(F.col(text_col), F.lit(""))
    no_detections = F.array().cast("array<struct<first:int,n:int,label:string,priority:int,score:double>>")
    words = F.when(text.rlike(MAY_HOLD_LICENSE), F.concat(
        F.lit(" "), F.array_join(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), " "), F.lit(" ")))
    scanned = (
        docs.select(F.col(id_col).alias("id"), F.regexp_count(text, F.lit(WORD_ANY_CASE)).cast("long").alias("n_words"),
                    words.alias("words"))
        .withColumn("base", F.when(F.col("words").isNotNull(), _detections(F.col("words"), _literal(base))).otherwise(no_detections))
        .withColumn("found", F.when(F.col("words").isNotNull(), _detections(F.col("words"), _literal(rule_list))).otherwise(no_detections))
        .withColumn("found", _unsuppressed(F.col("found")))
    )
    base_labels, starts = F.col("base.label"), F.col("base.first")
    return scanned.select(
        F.col("id").alias(id_col),
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(base_labels)).alias("base_labels"),
        F.array_sort(F.array_union(base_labels, F.col("found.label"))).alias("labels"),
        F.coalesce(F.array_max(F.concat(F.col("base.score"), F.col("found.score"))), F.lit(0.0)).alias("score"),
        F.col("found").alias("detections"),
    )
