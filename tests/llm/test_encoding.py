import random

import pytest
import sentencepiece

from starkiln.llm.sentencepiece_backend import BatchEncoder, decode, encode, model_bytes, parse_model, words_are_independent
from tests.llm.rows import documents, invented_texts


@pytest.fixture(scope="module")
def model():
    return model_bytes()


def test_ids_equal_the_original_library_and_decode_to_the_text(spark, model):
    texts = invented_texts(80) + ["  two  blanks ", "日本語 🎉", "<s> is text </s>", "tabs\tand\nlines\r\n"]
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = documents(spark, texts).withColumnRenamed("n", "n_tokens")
    encoded = encode(docs, model)
    assert encoded.columns == [c for c in docs.columns if c != "n_tokens"] + ["token_ids", "n_tokens", "same_ids", "round_trip"]
    for row in decode(encoded, model).collect():
        assert row.token_ids == original.encode(texts[row.doc_id] or "") and row.n_tokens == len(row.token_ids)
        assert row.same_ids and row.round_trip and row.decoded == (texts[row.doc_id] or "")


def test_random_characters(model):
    rng = random.Random(5)
    texts = ["".join(rng.choices(" ▁aé\n漢́xthe", k=rng.randint(0, 30))) for _ in range(3000)]
    encoder = BatchEncoder(model)
    ids, same, _ = encoder.encode(texts)
    assert ids.to_pylist() == encoder.original.encode(texts) and same.all()


def test_only_bpe_models_encode_word_by_word(model):
    parsed = parse_model(model)
    assert words_are_independent(parsed) and not words_are_independent(parsed._replace(kind=1))


def test_empty_table(spark, model):
    assert encode(documents(spark, ["a"]).limit(0), model).count() == 0
