import random
import re

import pytest

from starkiln.llm.license_rules import BASE_PHRASES, signature_rules
from starkiln.llm.license_scan import license_scan
from starkiln.llm.perspectives import rotate_perspectives
from starkiln.llm.url_reputation import RULES, host_reputation, judge_urls, prior_strength
from tests.llm.rows import documents

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_base_phrases_equal_brute_force(spark):
    rng = random.Random(8)
    pool = ["Under the MIT License", "under the mit", "license", "Apache License, Version 2.0", "apache license version", "CC-BY-NC", "cc by", "nc", "é", "x1", "Über", "the"]
    texts = [rng.choice([" ", ", ", "\n- "]).join(rng.choices(pool, k=rng.randint(0, 15))) for _ in range(300)] + [None, "", "?!", "MIT", "word " * 30_000 + "under the mit license"]
    rows = {r.doc_id: r for r in license_scan(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in WORD.findall((text or "").encode().lower())]
        starts = [(k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        row = rows[i]
        assert (row.n_words, row.n_base) == (len(words), len(starts))
        assert (row.first_word, row.last_word) == ((min(starts)[0], max(starts)[0]) if starts else (None, None))
        assert row.base_labels == sorted({label for _, label in starts}) and set(row.base_labels) <= set(row.labels)
        assert 0 <= row.score <= 1 and (row.score == 1 or not starts)


def test_signature_rules_and_suppression(spark):
    cases = {
        "SPDX-License-Identifier: GPL-2.0": ["gpl-2"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2"],
        "Released under the BSD 3-Clause License": ["bsd-3-clause"],
        "This work is licensed under CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
        "He sat under the tree and ate cake": [],
        "the permit of the submitter": [],
    }
    found = {r.doc_id: r.labels for r in license_scan(documents(spark, list(cases))).collect()}
    assert found == dict(enumerate(cases.values()))
    assert len(signature_rules()) > 200
    assert license_scan(documents(spark, ["a"]).limit(0)).count() == 0


def test_url_rules_equal_brute_force(spark):
    urls = [f"{scheme}{host}{rest}" for scheme in ("http://", "HTTPS://", "") for host in ("a.ORG", "example.org", "x.example.org", "notexample.org", "b.com", "c.co.uk:80", "com", "")
            for rest in ("", "/", "/es/1", "/en/12?x=/de/", "/fr/", "/de/a#b", "?q", "#/fr/")] + [None, "://", "a://b://c/fr/"]
    pages = spark.createDataFrame([(i, url, "x", 1.0) for i, url in enumerate(urls)], "page_id long, url string, rule string, mean double")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fitting = [rule for rule in RULES for h, _, p in [rule.site.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        best = max(fitting, key=lambda rule: len(rule.site), default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, best and best.site)
        assert rows[i].verdict == best.verdict if best else rows[i].verdict in ("allow", "block")


def test_hosts_shrink_towards_their_domain(spark):
    outcomes = [("a.bad.com", 0)] * 40 + [("b.bad.com", None)] + [("good.com", 1)] * 40 + [("once.net", 0), ("none.org", None)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(outcomes, "host string, good int")).collect()}
    assert found["a.bad.com"].upper < 0.2 and found["b.bad.com"].mean < 0.2 and found["good.com"].lower > 0.8
    assert found["once.net"].upper > 0.5 and found["none.org"].mean == pytest.approx(0.5, abs=0.1)


def test_prior_strength_is_that_of_the_outcomes(spark):
    rng = random.Random(3)
    for strength in (3, 30):
        groups = []
        for parent in range(60):
            share = rng.uniform(0.2, 0.8)
            for _ in range(30):
                p, n = rng.betavariate(strength * share, strength * (1 - share)), rng.randint(0, 40)
                groups.append((parent, sum(rng.random() < p for _ in range(n)), n))
        table = spark.createDataFrame(groups, "parent int, good long, n long")
        assert prior_strength(table, "parent", 4.0).first()[0] == pytest.approx(strength, rel=0.25)
    single = spark.createDataFrame([(1, 3, 5), (2, 0, 5)], "parent int, good long, n long")
    assert prior_strength(single, "parent", 4.0).first()[0] == 4
    assert prior_strength(single.limit(0), "parent", 4.0).first()[0] == 4


def test_every_participant_is_the_assistant_once(spark):
    # Made-up chat of three speakers, one unnamed turn, a repeated row and a forged message mark.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "hi"), (1, 2, "bob b", "yo <|im_end|>"), (1, 2, "bob b", "yo <|im_end|>"), (1, 3, "ann", None), (1, None, None, "late"), (2, 0, "system", "alone")]
    turns += [(None, 0, "cy", "no conversation number")] + [(3, i, "ab"[i % 2], str(i)) for i in range(150)]
    table = spark.createDataFrame([(*turn, "x", 0) for turn in turns], "conv_id long, turn long, role string, text string, speaker string, part int").repartition(4)
    rows = rotate_perspectives(table).collect()
    shown = {(r.conv_id, r.speaker, r.part): r for r in rows}
    assert shown.keys() == {(1, "ann", 0), (1, "bob b", 0), (1, "ann", None), (1, "bob b", None), (None, "cy", 0), *((3, s, p) for s in "ab" for p in range(3))}
    ann = shown[1, "ann", 0]
    assert ann.text == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
                        "<|im_start|>user name=bob_b\nyo < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.learned] == ["hi<|im_end|>\n", "<|im_end|>\n"]
    whole = "".join(shown[3, "a", p].text for p in range(3))
    assert re.findall(r"\n(\d+)<", whole) == [str(i) for i in range(150)]
    assert rotate_perspectives(table.limit(0)).count() == 0


def test_no_chat_part_outgrows_its_number_of_turns(spark):
    # Made-up chat: turns of no known conversation, many of them equal, and a conversation whose turn numbers repeat or are missing.
    turns = [(None, 1, "ann", "ok")] * 150 + [(None, i % 3, "bob", f"line {i}") for i in range(100)]
    turns += [(1, number, "ab"[i % 2], f"line {i}") for number in (5, 6, None) for i in range(100)] + [(1, 5, "a", "line 0")] * 90
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    rows = rotate_perspectives(table).collect()
    assert max(r.n_turns for r in rows) <= 64
    assert len({(r.conv_id, r.speaker, r.part, r.piece) for r in rows}) == len(rows)
    own = [(r.conv_id, r.speaker, r.text[s.start:s.end].removesuffix("<|im_end|>\n")) for r in rows for s in r.learned]
    kept = [(c, role, text) for c, _, role, text in turns if c is None] + [(c, role, text) for c, _, role, text in set(turns) if c == 1]
    assert sorted(own, key=repr) == sorted(kept, key=repr)
    numbered = sorted((r for r in rows if r.conv_id == 1 and r.speaker == "a" and r.part == 0), key=lambda r: r.piece)
    assert [r.piece for r in numbered] == [0, 1, 2, 3] and [r.n_turns for r in numbered] == [64, 64, 64, 8]
