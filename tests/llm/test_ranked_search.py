import math
import re
from collections import Counter

import pytest

from starkiln.llm import ranked_search
from tests.llm.rows import documents, invented_texts

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, k):
    """Every document scored for every item."""
    held = [(doc, Counter(terms(text))) for doc, text in docs]
    n = sum(1 for _, found in held if found)
    total = sum(found.total() for _, found in held)
    df = Counter(term for _, found in held for term in found)
    result = set()
    for item, words in items.items():
        scored = []
        for doc, found in held:
            length = 100 - 50 + 50 * found.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * length)) for t in words if found[t])
            if score > 0:
                scored.append((-score, doc is None, doc))
        result |= {(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored, key=lambda row: row[:2] + (row[2] or 0,))[:k])}
    return result


@pytest.mark.parametrize("block, together", [(1 << 13, 512), (16, 3)])
def test_equals_brute_force(spark, monkeypatch, block, together):
    monkeypatch.setattr(ranked_search, "DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "TOGETHER", together)
    texts = invented_texts(260) + ["Don't-Stop É_x 7th\x7fsky", "don t stop", "，中文 word"]
    ids = [None if i == 12 else 30 if i == 31 else i for i in range(len(texts))]
    asked = [(1, texts[20]), (2, "don't stop"), (2, "中文 sky word"), (3, None), (4, "..."), (5, "unheard of"), (None, texts[20]), (6, texts[40]), (6, texts[40]), (7, " ".join(texts[-4].split()[:300]))]
    index = ranked_search.build_index(documents(spark, texts, ids))
    found = ranked_search.search(index, spark.createDataFrame(asked, "item_id long, text string"), k=20).collect()
    items = {}
    for item, text in asked:
        if item is not None:
            items[item] = items.get(item, set()) | set(terms(text))
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain(list(zip(ids, texts)), items, 20)


def test_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", 3)
    texts = invented_texts(60)
    index = ranked_search.build_index(documents(spark, texts))
    asked = [(i, text) for i, text in enumerate(texts[5:25])]
    found = ranked_search.search(index, spark.createDataFrame(asked, "item_id long, text string"), k=5).collect()
    assert set(map(tuple, found)) == plain(list(enumerate(texts)), {i: set(terms(text)) for i, text in asked}, 5)


def test_empty_tables(spark):
    none, some = documents(spark, ["a"]).limit(0), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(none), some).count() == 0
    assert ranked_search.search(ranked_search.build_index(documents(spark, ["", None])), some).count() == 0
    assert ranked_search.search(ranked_search.build_index(documents(spark, ["a"])), some.limit(0)).count() == 0
