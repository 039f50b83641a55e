"""SentencePiece encoding and decoding with the ``tokenizers`` library.

The model file's protobuf is parsed here and its normaliser, blank marker,
pieces, scores and byte fallback are rebuilt as a ``tokenizers`` pipeline,
which encodes batches on several threads. Whatever it encodes is also encoded by
the original library, so a difference between the two never passes unseen; the
original is right then.
Where the model allows it, a batch is encoded as its distinct words.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starkiln.llm.text import slices

MARK = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6  # piece types of the file format
UNIGRAM, BPE = 1, 2  # model types of the file format


class PieceModel(NamedTuple):
    """What a SentencePiece file says."""

    pieces: list[tuple[str, float, int]]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    squeeze_blanks: bool


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Fields of one protobuf message as (number, value)."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or varint()
        yield tag >> 3, data[at:at + size]
        at += size


def parse_model(data: bytes) -> PieceModel:
    """Read pieces, model type and normaliser from the bytes of a ``.model`` file."""
    pieces, trainer, normaliser = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normaliser = dict(_fields(value))
    return PieceModel(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normaliser.get(2, b""),
                      bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)))


def build_tokenizer(model: PieceModel):
    """The same tokenizer on the ``tokenizers`` library."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next((i for i, piece in enumerate(model.pieces) if piece[2] == UNKNOWN), 0)
    if model.kind == UNIGRAM:
        core = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unknown, model.byte_fallback)
    elif model.kind == BPE:
        usable = {piece: score for piece, score, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [(-usable[piece], ids[piece], ids[piece[:cut]], piece[:cut], piece[cut:])
                  for piece in usable for cut in range(1, len(piece)) if piece[:cut] in usable and piece[cut:] in usable]
        core = models.BPE(ids, [merge[3:] for merge in sorted(merges)], unk_token=model.pieces[unknown][0],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"SentencePiece model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_blanks:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])])
    return tokenizer


def model_bytes(path: str | None = None) -> bytes:
    """Bytes of a model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


#: A word with the blanks before it, as the blank marker groups a text.
WORD = re.compile(f"[ {MARK}]+[^ {MARK}]*")
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: New words encoded at once; the library's own results are large.
AT_ONCE = 10_000


def words_are_independent(model: PieceModel) -> bool:
    """Whether a text's ids are its words' ids in a row.

    True if no piece reaches from one word into the next and the normaliser
    only marks blanks. A unigram model settles equal scores over the whole
    text, so its words are not independent.
    """
    crossing = any(MARK in piece.lstrip(MARK) for piece, _, _ in model.pieces)
    return model.kind == BPE and model.dummy_prefix and not (crossing or model.charsmap or model.squeeze_blanks)


class BatchEncoder:
    """Encodes lists of texts on several threads and checks the ids against the original library."""

    def __init__(self, data: bytes):
        import sentencepiece

        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        model = parse_model(data)
        self.fast, self.original = build_tokenizer(model), sentencepiece.SentencePieceProcessor(model_proto=data)
        self.by_word, self.marker = words_are_independent(model), [self.original.piece_to_id(MARK)]
        self._forget()

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Ids of each text, whether both libraries agree on them, and whether decoding gives the text back."""
        if not self.by_word:
            ids, same, back = self._checked(texts)
            return pa.array(ids, pa.list_(pa.int32())), np.array(same, bool), np.array(back, bool)
        if len(self.known) > REMEMBERED:
            self._forget()
        split = [WORD.findall(" " + text) if text else [] for text in texts]
        ends = np.cumsum([0, *map(len, split)])
        words = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.known]
        for start in range(0, len(new), AT_ONCE):
            self._learn(new[start:start + AT_ONCE])
        found = [self.known[word] for word in distinct]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]) // 4, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
        flat = lists.take(words.indices)
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(flat).to_numpy(zero_copy_only=False), dtype=np.int64)])[ends]
        at = words.indices.to_numpy()
        wrong = [np.concatenate([[0], np.cumsum(np.array([word in failed for word in distinct], bool)[at])])[ends] for failed in (self.differing, self.changed)]
        whole = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat.flatten())
        return whole, np.diff(wrong[0]) == 0, np.diff(wrong[1]) == 0

    def _learn(self, words: list[str]) -> None:
        # Both libraries put the first blank back; a blank on its own is the marker.
        for word, ids, same, back in zip(words, *self._checked([word[1:] for word in words])):
            self.known[word] = array("i", ids if len(word) > 1 else self.marker).tobytes()
            if not same:
                self.differing.add(word)
            if not back:
                self.changed.add(word)

    def _checked(self, texts: list[str]) -> tuple[list[list[int]], list[bool], list[bool]]:
        found = self.fast.encode_batch_fast(texts, add_special_tokens=False)
        expected = self.original.encode(texts, num_threads=1)
        decoded = self.fast.decode_batch(expected, skip_special_tokens=False)
        same = [code.ids == ids for code, ids in zip(found, expected)]
        ids = [code.ids if equal else original for code, original, equal in zip(found, expected, same)]
        return ids, same, [a == b for a, b in zip(decoded, texts)]

    def _forget(self) -> None:
        #: Ids of each word as packed 32-bit numbers, and the words that fail a check.
        self.known: dict[str, bytes] = {}
        self.differing, self.changed = set(), set()


@lru_cache(maxsize=1)
def batch_encoder(data: bytes) -> BatchEncoder:
    """The encoder of a worker process, kept from task to task with the words it knows."""
    return BatchEncoder(data)


def decode(encoded: DataFrame, model: bytes, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Add the text that each list of ids stands for; null for a null list."""
    kept = encoded.drop(out_col)
    schema = T.StructType([*kept.schema.fields, T.StructField(out_col, T.StringType())])
    ids_at = kept.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fast = batch_encoder(model).fast
        for rows in batches:
            ids = rows.column(ids_at).to_pylist()
            texts = fast.decode_batch([known or [] for known in ids], skip_special_tokens=False)
            column = pa.array([None if known is None else text for known, text in zip(ids, texts)], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns, column], names=schema.fieldNames())

    return kept.mapInArrow(run, schema)


RESULT = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType()),
          T.StructField("same_ids", T.BooleanType()), T.StructField("round_trip", T.BooleanType())]


def encode(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Encode whole texts; adds four columns to the input's own.

    ``token_ids`` and ``n_tokens``; ``same_ids``, whether both libraries give
    the same ids (if not, the original library's are returned); and ``round_trip``,
    whether decoding the ids gives the text back. A null text gives an empty
    list, like an empty one. An input column that has one of the four names is
    replaced. Rows keep their order, nothing is shuffled, and repeated rows
    are encoded alike.
    """
    kept = docs.drop(*(field.name for field in RESULT))
    schema = T.StructType(kept.schema.fields + RESULT)
    text_at = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = batch_encoder(model)
        for part, texts in slices(batches, text_at):
            ids, same, back = encoder.encode(texts)
            columns = [ids, pc.list_value_length(ids).cast(pa.int64()), pa.array(same), pa.array(back)]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=schema.fieldNames())

    return kept.mapInArrow(run, schema)
