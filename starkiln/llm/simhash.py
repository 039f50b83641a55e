"""Near-duplicate groups by SimHash, with anchors from a covering code.

A fingerprint is cut into equal blocks, and a pair within the allowed distance
differs by at most one bit in one of them. In each block the codewords of a
Hamming code are the anchors: every value lies within one bit of exactly one
anchor. A fingerprint is at home there, and it is copied to every anchor
within covering radius plus threshold, 1 + 1 bits, where it is compared with
those at home. The other half of the fingerprint takes part only in the
comparison. Equal fingerprints are one node, and a fingerprint has few others
within a few bits, so the links grow with the number of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.llm.components import connected_components
from starkiln.llm.text import ascii_words, slices

SEED = 42


def fingerprint(words: list[bytes], shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:len(words) - size]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[start:end], SEED) for start, end in zip(starts, (ends[size - 1:] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fp`` (the fingerprint as a signed long) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField(id_col, rows.schema["id"].dataType), T.StructField("fp", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, 1):
            found = np.array([fingerprint(ascii_words(text), shingle) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def _anchors(block: Column, length: int) -> Column:
    """Codewords within two bits of a block of 2^m - 1 bits; the nearest, at most one bit away, comes first.

    Bit i - 1 of the block stands for position i. Codewords are the values
    whose set positions XOR to zero, so flipping i and i XOR syndrome, for any
    i, leads to one.
    """
    m = length.bit_length()
    masks = [sum(1 << (i - 1) for i in range(1, length + 1) if i >> k & 1) for k in range(m)]
    syndrome = sum((F.bit_count(block.bitwiseAND(F.lit(mask))).cast("long") % 2) * (1 << k) for k, mask in enumerate(masks))
    flips = F.array(*[F.lit(0 if i == 0 else 1 << (i - 1)).cast("long") for i in range(length + 1)])
    return F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(length)), lambda i: (i == 0) | (i < i.bitwiseXOR(syndrome.cast("int")))),
        lambda i: F.struct((i == 0).alias("home"), block.bitwiseXOR(F.get(flips, i)).bitwiseXOR(
            F.get(flips, i.bitwiseXOR(syndrome.cast("int")))).alias("anchor")))


def near_pairs(nodes: DataFrame, most_bits: int) -> DataFrame:
    """Pairs (``fp``, ``other``) of distinct fingerprints that differ in at most ``most_bits`` bits (0 to 7)."""
    if not 0 <= most_bits <= 7:
        raise ValueError("most_bits must lie between 0 and 7")
    blocks, length = (2, 31) if most_bits < 4 else (4, 15)
    width = 64 // blocks
    placed = nodes.select("fp", F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("fp", k * width).bitwiseAND(F.lit((1 << length) - 1)).alias("value"))
        for k in range(blocks)])).alias("b")).select("fp", "b.block", F.explode(_anchors(F.col("b.value"), length)).alias("a"))
    copies = placed.select("fp", "block", "a.anchor", "a.home")
    at_home = copies.where("home").select(F.col("fp").alias("other"), "block", "anchor")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= most_bits
    return copies.join(at_home, ["block", "anchor"]).where(near & (F.col("fp") != F.col("other"))).select("fp", "other")


def _named_groups(prints: DataFrame, most_bits: int, id_col: str) -> DataFrame:
    """``fp`` and ``component_id``, the smallest id of its group, for every fingerprint in ``prints``."""
    nodes = prints.groupBy("fp").agg(F.min(id_col).alias("least"))
    roots = connected_components(prints.sparkSession, near_pairs(nodes.select("fp"), most_bits)).select(F.col("node").alias("fp"), "smallest")
    rooted = nodes.join(roots, "fp", "left").select("fp", "least", F.coalesce("smallest", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rooted.join(names, "root").select("fp", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, one row per input row.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that can be reached over links of at most ``most_bits``
    bits. Words are separated by ASCII white space and lower-cased in A-Z; a
    text with fewer words than a shingle is one shingle. Null, empty and blank
    texts have fingerprint zero, which links like any other. Rows without an
    id belong to a group but never name it. Other columns are ignored.
    """
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    return prints.join(_named_groups(prints, most_bits, id_col), "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, most_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest id.

    Ids may be missing or repeated. Rows without an id come last, and among
    rows of one id a digest of the text decides.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("digest"))
    prints = fingerprints(docs.select(key.alias("key"), F.col(text_col).alias("text")), shingle, "key", "text").checkpoint()
    kept = _named_groups(prints, most_bits, "key").select(F.col("component_id").alias("key")).distinct()
    # Rows with equal keys have equal texts, so they are of one group.
    return docs.select(key.alias("key"), F.struct("*").alias("row")).dropDuplicates(["key"]).join(kept, "key", "left_semi").select("row.*")
