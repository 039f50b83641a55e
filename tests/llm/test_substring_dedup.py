import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starkiln.llm.shared_arrays import find, mounted_folder, write_sorted
from starkiln.llm.substring_dedup import remove_repeats
from tests.llm.rows import documents, invented_texts


def plain(texts, ids, width):
    words = [(text or "").encode().split() for text in texts]
    first = {}
    for doc, text in zip(ids, words):
        for i in range(len(text) - width + 1):
            key = tuple(text[i:i + width])
            first[key] = min(first.get(key, doc), doc)
    result = []
    for doc, text in zip(ids, words):
        covered = {j for i in range(len(text) - width + 1) if first[tuple(text[i:i + width])] < doc for j in range(i, i + width)}
        result.append((doc, len(text), len(covered), b" ".join(w for j, w in enumerate(text) if j not in covered).decode()))
    return sorted(result)


def test_equals_brute_force(spark):
    texts = invented_texts(200) + ["a b " * 100, "b a " * 50]
    ids = [29 if i == 31 else i for i in range(len(texts))]
    docs = documents(spark, texts, ids)
    for width in (13, 5):
        found = remove_repeats(docs, width).collect()
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == plain(texts, ids, width)


def test_document_without_id_comes_last(spark):
    passage = " ".join(map(str, range(20)))
    found = remove_repeats(documents(spark, [passage, passage], [None, 3])).collect()
    assert {r.doc_id: r.n_removed for r in found} == {None: 20, 3: 0}


def test_missing_file_raises(spark):
    folder = mounted_folder(spark, "arrays")
    table = spark.range(500).select(F.xxhash64("id").alias("key"), F.col("id").alias("n"))
    write_sorted(table, folder, 3)
    keys = np.sort(np.array([row.key for row in table.collect()], np.int64).view(np.uint64))
    assert find(folder, 3, keys, "n")[0].all()
    os.remove(f"{folder}/key-5.npy")
    with pytest.raises(FileNotFoundError):
        find(folder, 3, keys, "n")


def test_empty_table(spark):
    assert remove_repeats(documents(spark, ["a"]).limit(0)).count() == 0
