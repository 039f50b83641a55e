"""Fast encoding with a byte-level BPE tokenizer of the ``tokenizers`` library.

Its first step cuts a text by a pattern in which no token reaches over certain
places, such as from a word to the blank after it. Texts are cut there first,
and each distinct piece is encoded only once.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from starkiln.llm.text import spans, text_buffer

BLANK, LETTER, POINT = 1, 2, 3
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t\n\v\f\r")] = BLANK
KIND[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = LETTER
KIND[list(b".,;:!?")] = POINT
#: Pieces whose ids a worker remembers before it starts afresh.
REMEMBERED = 600_000
#: A piece that the pattern never cuts further.
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏа-яА-Я]+")
#: The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, all others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
SHOWN = {byte: 0x100 + i for i, byte in enumerate(sorted({*range(256)} - PRINTABLE))}


def cut_places(data: np.ndarray) -> np.ndarray:
    """Whether no token can reach over the place before each byte, nor depend on what lies beyond it.

    This holds where white space follows something else, where a point
    follows an ASCII letter, and where such a letter follows a single line break.
    """
    kind = KIND[data]
    blank = kind == BLANK
    solid = (data < 128) & ~blank
    # Characters of two bytes from U+00C0 on are no white space; longer ones may be.
    solid[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    letter = kind == LETTER
    cut = np.zeros(len(data), bool)
    cut[1:] = (blank[1:] & solid[:-1]) | ((kind[1:] == POINT) & letter[:-1])
    cut[2:] |= letter[2:] & (data[1:-1] == 10) & solid[:-2]
    return cut


class Encoder:
    """Encodes whole texts and remembers the ids of their pieces."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        first = parts["pre_tokenizer"] or {}
        added = "".join(token["content"] + "\0" for token in parts["added_tokens"]).encode()
        #: Other tokenizers get whole texts, as do those with an added token that would be cut.
        self.by_piece = (parts["normalizer"] is None and first.get("type") == "ByteLevel" and first.get("use_regex", True)
                         and not first["add_prefix_space"] and not cut_places(np.frombuffer(added, np.uint8)).any()
                         and not any(WORD.fullmatch(token["content"]) for token in parts["added_tokens"]))
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.first, self.n = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        data, ends = text_buffer(texts)
        cut = np.append(cut_places(data) if self.by_piece else np.zeros(len(data), bool), False)
        cut[ends] = True
        places = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self._forget()
        self._learn([piece for piece in distinct if piece not in self.known])
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        n = self.n[number]
        before = np.concatenate([[0], np.cumsum(n)])[np.searchsorted(places, ends)]
        return self.ids[spans(self.first[number], n)], np.diff(before)

    def _learn(self, pieces: list[bytes]) -> None:
        is_word = [self.by_piece and WORD.fullmatch(piece.decode()) is not None for piece in pieces]
        # The model itself takes words much faster than the whole tokenizer does.
        words, ids, n = [piece for piece, whole in zip(pieces, is_word) if whole], array("I"), array("q")
        for word in words:
            shown = word.decode("latin-1")
            # In an ASCII word only the blank changes.
            tokens = self.model.tokenize(shown.replace(" ", chr(SHOWN[32])) if word.isascii() else shown.translate(SHOWN))
            ids.extend([token.id for token in tokens])
            n.append(len(tokens))
        self._remember(words, ids, n)
        others = [piece for piece, whole in zip(pieces, is_word) if not whole]
        found = [code.ids for code in self.tokenizer.encode_batch_fast([piece.decode() for piece in others], add_special_tokens=False)]
        self._remember(others, array("I", chain.from_iterable(found)), array("q", map(len, found)))

    def _remember(self, pieces: list[bytes], ids: array, n: array) -> None:
        self.known.update(zip(pieces, range(len(self.n), len(self.n) + len(pieces))))
        n = np.array(n, np.int64)
        self.first = np.append(self.first, len(self.ids) + np.cumsum(n) - n)
        self.n, self.ids = np.append(self.n, n), np.append(self.ids, np.array(ids, np.uint32))


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of a worker process, kept from task to task with the pieces it knows."""
    return Encoder(definition)
