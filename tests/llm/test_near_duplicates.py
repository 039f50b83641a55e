import xxhash

from starkiln.llm.components import connected_components
from starkiln.llm.simhash import keep_one_per_group, near_duplicates, near_pairs
from tests.llm.rows import documents, invented_texts


def plain_fingerprint(text, shingle):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, ids, most_bits):
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= most_bits:
                group[root(i)] = root(j)
    least = {}
    for i, doc in enumerate(ids):
        known = [x for x in (least.get(root(i)), doc) if x is not None]
        least[root(i)] = min(known) if known else None
    return [least[root(i)] for i in range(len(prints))]


def test_groups_equal_brute_force(spark):
    texts = invented_texts(250)
    ids = [None if i == 30 else 29 if i == 31 else i for i in range(len(texts))]
    prints = [plain_fingerprint(text, 3) for text in texts]
    expected = sorted(zip([-1 if i is None else i for i in ids], [f"{p:016x}" for p in prints], plain_groups(prints, ids, 2)))
    found = near_duplicates(documents(spark, texts, ids)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.fingerprint, r.component_id) for r in found) == expected


def test_all_pairs_within_the_distance_are_found(spark):
    base = 0x123456789ABCDEF
    values = {base ^ (1 << i) ^ (1 << j) ^ (1 << (i * 7 + j) % 64) for i in range(0, 64, 5) for j in range(64)} | {0, 1, 3, 7, (1 << 63) | 1}
    for most_bits in (0, 1, 2, 3, 5):
        signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
        pairs = near_pairs(spark.createDataFrame(signed, "fp long"), most_bits).collect()
        found = {frozenset((r.fp & (1 << 64) - 1, r.other & (1 << 64) - 1)) for r in pairs}
        listed = sorted(values)
        assert found == {frozenset((a, b)) for a in listed for b in listed if a < b and (a ^ b).bit_count() <= most_bits}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3)]
    found = {r.node: r.smallest for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 60)}


def test_one_document_of_each_group_stays(spark):
    texts = ["same words here again"] * 5 + ["other text of its own kind"] + [None, ""]
    docs = documents(spark, texts)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 5, 6]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids_lose_no_text(spark):
    own = [f"text{i} of its{i} own{i} kind{i}" for i in range(6)]
    texts = [own[0], own[1], own[2], own[2], own[3], own[4], own[5], own[5], own[5]]
    ids = [None, None, None, None, 7, 7, 7, 3, None]
    kept = keep_one_per_group(documents(spark, texts, ids)).collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.doc_id is not None) == [(own[3], 7), (own[4], 7), (own[5], 3)]
    assert sorted(r.text for r in kept if r.doc_id is None) == own[:3]
