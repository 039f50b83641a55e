"""Helpers for functions that work on whole texts inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def pieces(batches: Iterable[pa.RecordBatch], text_at: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``most_bytes`` of text, or one longer text."""
    for rows in batches:
        column = rows.column(text_at)
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < rows.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield rows.slice(start, stop - start)
            start = stop


def slices(batches: Iterable[pa.RecordBatch], text_at: int, most_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The same pieces, each with its texts, a null one as an empty string."""
    for part in pieces(batches, text_at, most_bytes):
        yield part, [text or "" for text in part.column(text_at).to_pylist()]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each starts and ends; null reads as empty."""
    column = pa.concat_arrays([pc.fill_null(column.cast(pa.large_string()), "")])
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8), ends - ends[0]


def spans(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Positions first[i] up to first[i] + n[i] for every i, in a row."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def ascii_words(text: str, lower: bool = True) -> list[bytes]:
    """UTF-8 words between ASCII white space (0x09-0x0D and 0x20); ``lower`` changes A-Z only."""
    data = text.encode()
    return (data.lower() if lower else data).split()


class Words(NamedTuple):
    """The words of several texts in a row, as numbers into their distinct words."""

    distinct: pa.Array
    index: np.ndarray
    #: Text i has the words from ends[i] up to ends[i + 1].
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """64-bit hash of each distinct word."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct.to_pylist()), np.uint64, len(self.distinct))


def split_words(texts: list[str], lower: bool, punctuation: str = "") -> Words:
    """Words between ASCII white space, all texts at once.

    ``lower`` changes A-Z only; ``punctuation`` is cut off at both ends of a word.
    """
    column = pa.array(texts, pa.large_string())
    return split_column(pc.ascii_lower(column) if lower else column, punctuation)


def split_column(column: pa.LargeStringArray, punctuation: str = "") -> Words:
    """The same for an Arrow column without nulls."""
    lists = pc.ascii_split_whitespace(column)
    flat = lists.flatten()
    if punctuation:
        flat = pc.ascii_trim(flat, characters=punctuation)
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    coded = flat.filter(real).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), before[lists.offsets.to_numpy() - lists.offsets[0].as_py()])


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of MurmurHash3)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def unmixed(values: np.ndarray) -> np.ndarray:
    """Undo ``mixed``."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
        values = (values ^ (values >> np.uint64(33))) * np.uint64(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return values ^ (values >> np.uint64(33))
