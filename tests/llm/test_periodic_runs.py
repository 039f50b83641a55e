import random

from hypothesis import given, settings
from hypothesis import strategies as st

from starkiln.llm.periodic_runs import collapse_runs, find_runs
from starkiln.llm.text import split_words
from tests.llm.rows import documents, invented_texts


def plain(words, least_words, least_periods):
    """Every longest stretch of every period, without those that a smaller period explains."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(least_words, least_periods * period) and (start, length) not in found:
                found[start, length] = period
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", max_size=40), max_size=4), st.sampled_from([(6, 4), (2, 2), (9, 3), (5, 2)]))
def test_equals_brute_force_on_two_words(texts, limits):
    words = split_words([" ".join(text) for text in texts], lower=False)
    runs = find_runs(words, *limits)
    at = words.ends[:-1]
    expected = [(start + int(first), length, period) for first, text in zip(at, texts) for start, length, period in plain(text, *limits)]
    assert list(zip(*map(list, runs))) == sorted(expected)


def test_whole_documents(spark):
    rng = random.Random(5)
    texts = invented_texts(80)
    for _ in range(60):
        unit = [rng.choice("uvwxyz") for _ in range(rng.randint(1, 30))]
        stretch = (unit * 12)[:rng.randint(1, 12 * len(unit))]
        texts.append("\n".join(["start", *stretch, *rng.choices("uvw", k=rng.randint(0, 9))]))
    texts += ["same " * 30_000, "é é é é é é é"]
    found = {row.doc_id: row for row in collapse_runs(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        if len(words) > 5000:
            continue
        runs = plain(words, 6, 4)
        assert (found[i].n_words, [tuple(run) for run in found[i].runs]) == (len(words), runs)
        assert found[i].collapsed == collapsed([word.decode() for word in words], runs)
    assert [tuple(run) for run in found[len(texts) - 2].runs] == [(0, 30_000, 1)] and found[len(texts) - 2].collapsed == "same"


def test_empty_table(spark):
    assert collapse_runs(documents(spark, ["a"]).limit(0)).count() == 0
