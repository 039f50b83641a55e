import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starkiln.llm import range_coder, token_files
from starkiln.llm.byte_bpe import Encoder
from starkiln.llm.shared_arrays import mounted_folder
from tests.llm.rows import documents, invented_texts

DEFINITION = token_files.tokenizer_definition()
PLAIN = Tokenizer.from_str(DEFINITION)
ENCODER = Encoder(DEFINITION)
#: White space of one to three bytes, points, contractions, letters, digits, marks, a control character and an added token.
ODD = [" ", "  ", "\n", "\r", "\t", "\x1c", "\x85", "\xa0", " ", "　", ".", ",", "?!", "'", "'s", "'ll", "a", "Th", "é", "ß", "я", "中", "7", "²", "́", "_", "<|endoftext|>", "😀"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(ODD), max_size=12).map("".join), max_size=6))
def test_pieces_give_the_ids_of_whole_texts(texts):
    ids, n = ENCODER.encode(pa.array(texts, pa.string()))
    expected = [PLAIN.encode(text, add_special_tokens=False).ids for text in texts]
    assert n.tolist() == list(map(len, expected)) and ids.tolist() == sum(expected, [])


def test_coded_ids_come_back():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(0, np.uint32), np.array([5]), np.full(200_000, 7), rng.integers(0, 50_000, 70_000), rng.geometric(0.01, 300_000)):
        coded = range_coder.encode(ids)
        assert np.array_equal(range_coder.decode(coded), ids)
        assert np.array_equal(range_coder.decode(coded, len(ids) // 3, len(ids) // 2), ids[len(ids) // 3:len(ids) // 2])


def test_coding_comes_close_to_the_entropy():
    ids = np.random.default_rng(4).geometric(0.01, 16 * range_coder.STEPS * range_coder.LANES)
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    assert range_coder.encode(ids).words.nbytes * 8 < 1.01 * len(ids) * -(share * np.log2(share)).sum()


def test_damage_is_noticed():
    coded = range_coder.encode(np.random.default_rng(5).integers(0, 999, 100_000))
    coded.words[1000] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode(coded)


def test_files_hold_every_document_in_order(spark, monkeypatch):
    texts = invented_texts(150)
    ids = [None if i in (3, 9) else 40 if i in (41, 42) else i for i in range(len(texts))]
    folder = mounted_folder(spark, "tokens")
    token_files.write(documents(spark, texts, ids), folder, DEFINITION)
    found = sorted(token_files.read(spark, folder).collect(), key=lambda row: row.start)
    expected = sorted((i is None, i or 0, tuple(PLAIN.encode(text or "", add_special_tokens=False).ids) + (0,)) for i, text in zip(ids, texts))
    assert [row.start for row in found] == np.cumsum([0, *(row.n_tokens for row in found[:-1])]).tolist()
    assert [row.doc_id for row in found] == [None if missing else i for missing, i, _ in expected]
    assert sorted((row.doc_id is None, row.doc_id or 0, tuple(np.frombuffer(row.token_ids, "<u4").tolist())) for row in found) == expected
    assert not [name for name in os.listdir(folder) if name.startswith(".part")]


def test_empty_table(spark):
    folder = mounted_folder(spark, "tokens")
    token_files.write(documents(spark, ["a"]).limit(0), folder, DEFINITION)
    assert token_files.read(spark, folder).count() == 0
