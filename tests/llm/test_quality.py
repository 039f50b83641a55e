import random

import pytest

from starkiln.llm.quality import BUCKETS, features, judge_quality, keep_good, site_shares
from tests.llm.rows import documents


def made_up(n, seed=2):
    """Made-up labelled documents: prose, junk full of marks, and prose with a few insults."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = [f"word{rng.randrange(300)}" for _ in range(rng.randint(20, 80))]
        kind = rng.choice(["good", "good", "good", "junk", "toxic"])
        if kind == "junk":
            words = [word + rng.choice(["$$$", "###", "|||"]) for word in words]
        elif kind == "toxic":
            words[::9] = ["scoundrel"] * len(words[::9])
        texts.append(" ".join(words))
        labels.append((i, int(kind != "junk"), int(kind == "toxic"), 0.0))
    return texts, labels


def test_held_out_accuracy(spark):
    texts, labels = made_up(600)
    known = spark.createDataFrame(labels[:400] + [(3, None, None, 0.0), (None, 1, 0, 0.0)], "doc_id long, quality int, toxic int, probability double")
    judged = {r.doc_id: r.accepted for r in judge_quality(documents(spark, texts), known).collect()}
    assert len(judged) == 600
    right = [judged[i] == (quality == 1 and toxic == 0) for i, quality, toxic, _ in labels[400:]]
    assert sum(right) / len(right) > 0.95


def test_sparse_groups_shrink_towards_their_site(spark):
    rows = [("big", "a", 1)] * 90 + [("big", "a", 0)] * 10 + [("big", "b", 0)] + [("bad", "a", 0)] * 50 + [("new", "a", None)]
    found = {(r.site, r.path): r for r in site_shares(spark.createDataFrame(rows, "site string, path string, good int")).collect()}
    assert found["big", "a"].path_share == pytest.approx(0.9, abs=0.05)
    assert found["bad", "a"].path_share < 0.1
    assert 0.3 < found["big", "b"].path_share < found["big", "a"].path_share
    assert found["new", "a"].path_share == pytest.approx(found["new", "a"].overall)


def test_without_labels_everything_stays(spark):
    docs = documents(spark, ["a b", None, "", "c"], [1, None, 2, 2])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 4
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_share_of_digits_does_not_depend_on_length():
    text = ("x" * 32 + "1") * 4000
    steps = [[step for step in features(text[:size]).tolist() if BUCKETS + 40 <= step < BUCKETS + 50] for size in (4000, 8191, 12287, 100_000)]
    assert steps == [[BUCKETS + 40]] * 4
