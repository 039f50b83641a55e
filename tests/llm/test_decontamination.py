import random

import numpy as np

from starkiln.llm import decontamination
from starkiln.llm.decontamination import Index, contaminated, remove_contaminated
from starkiln.llm.text import split_words
from tests.llm.rows import documents


def test_search_equals_scoring_every_item():
    rng = random.Random(4)
    vocabulary = [f"t{i}" for i in range(120)]
    items = [(i, " ".join(rng.choices(vocabulary, weights=range(1, 121), k=rng.randint(3, 30)))) for i in range(300)]
    index = Index(items, 5)
    for _ in range(150):
        query = sorted({int(x) for x in rng.choices(range(len(index.vocabulary)), k=25)})
        full = {}
        for term in query:
            for item, share in zip(index.postings[term].items, index.postings[term].shares):
                full[item] = full.get(item, 0) + share
        for threshold in (0.2, 0.5):
            found = dict(index.search(query, threshold))
            assert found.keys() == {item for item, score in full.items() if score >= threshold}


def test_block_bounds_keep_every_passage_with_a_hit():
    rng = random.Random(8)
    vocabulary = [f"t{i}" for i in range(150)]
    index = Index([(i, " ".join(rng.choices(vocabulary, weights=range(1, 151), k=rng.randint(3, 30)))) for i in range(90)], 5)
    queries = [[rng.randrange(len(index.vocabulary)) for _ in range(rng.choice([0, 1, 10, 40]))] for _ in range(300)]
    passage = np.repeat(np.arange(len(queries)), [len(query) for query in queries])
    terms = np.array([term for query in queries for term in query])
    for threshold in (0.2, 0.5, 0.8):
        bounds = np.zeros((len(queries), index.all_blocks))
        for number, query in enumerate(queries):
            for term in set(query):
                for block, share in index.postings[term].by_block.items():
                    bounds[number, block] += share
        assert index.reachable(passage, terms, len(queries), threshold).tolist() == (bounds.max(axis=1) >= threshold).tolist()


def test_planted_items_are_found_and_others_left(spark):
    rng = random.Random(6)
    # Made-up benchmark items and documents over one vocabulary.
    vocabulary = [f"v{i}" for i in range(500)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, f"{prose(20)}? {prose(8)}.", "x") for i in range(40)] + [(None, "no id", ""), (50, None, ""), (51, " ", ""), (52, "?!", "")]
    texts, planted = [None, "", "short"], set()
    for i in range(200):
        text = prose(rng.randint(5, 400)).split()
        if i % 4 == 0:
            item = rng.randrange(40)
            at = rng.randint(0, len(text))
            text[at:at] = items[item][1].upper().split()
            planted.add((len(texts), item))
        texts.append(" ".join(text))
    texts.append(prose(30_000) + " " + items[5][1] + " " + prose(1000))
    planted.add((len(texts) - 1, 5))
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string, score string")
    found = contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted and all(r.score > 0.9 and r.answer_overlap == 1 for r in found)
    clean = remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {doc for doc, _ in planted}
    assert contaminated(docs, benchmark.limit(0)).count() == 0 and contaminated(docs.limit(0), benchmark).count() == 0


def test_words_without_their_order_are_no_leak(spark):
    item = " ".join(f"w{i}" for i in range(30))
    shuffled = " ".join(f"w{i * 7 % 30}" for i in range(30))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in contaminated(documents(spark, [shuffled, item]), benchmark).collect()] == [1]


def test_punctuation_is_no_part_of_a_word():
    words = split_words(['("Hello," she said.)'], lower=True, punctuation=".,()\"")
    assert words.distinct.to_pylist() == ["hello", "she", "said"]


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rng = random.Random(12)
    # Made-up items over a small vocabulary, and documents that hold most of an item.
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, weights=range(1, 61), k=rng.randint(6, 30)))) for i in range(50)] + [(90, None), (91, "?!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, [" ".join(text.split()[:-1] + rng.choices(vocabulary, k=20)) for _, text in items[:50]])
    found = lambda: sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in contaminated(docs, benchmark).collect())
    whole = found()
    assert len(whole) > 20
    monkeypatch.setattr(decontamination, "INDEXED", 12)
    assert found() == whole


def test_short_items_are_found_only_alone(spark):
    benchmark = spark.createDataFrame([(1, "Yes."), (2, "It is so.")], "item_id long, text string")
    found = contaminated(documents(spark, ["yes", "Yes, it is so, they said.", "it is so", "yes yes"]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (2, 2)}
