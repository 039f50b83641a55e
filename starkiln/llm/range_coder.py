"""Static range asymmetric numeral system (rANS) for arrays of token ids.

One table of frequencies serves all ids of an array. They are dealt in turn to
``LANES`` interleaved states; ``STEPS`` rounds make an independent block, so
NumPy encodes all blocks at once. Within a block every ``CHECKED`` rounds the
states are stored as a checkpoint, with a checksum of the ids up to the next
one. Decoding can start at any checkpoint, and does so at all wanted ones at once.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np

LANES, STEPS, CHECKED = 64, 1024, 256
#: Ids between two checkpoints.
SECTION = LANES * CHECKED
#: Frequencies add up to 2 ** SCALE; states stay within [2 ** 31, 2 ** 63).
SCALE = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


class Coded(NamedTuple):
    """An encoded array; all parts are plain NumPy arrays."""

    size: np.ndarray
    symbols: np.ndarray
    frequencies: np.ndarray
    #: First word, checksum and states of every section.
    starts: np.ndarray
    checksums: np.ndarray
    states: np.ndarray
    words: np.ndarray


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that add up to 2 ** SCALE, close to the shares of ``counts``."""
    total = 1 << SCALE
    result = np.maximum(counts * (total / counts.sum()), 1).astype(np.int64)
    spare = total - int(result.sum())
    for at in np.argsort(-result, kind="stable"):
        change = max(spare, 1 - int(result[at]))
        result[at] += change
        spare -= change
        if not spare:
            return result
    raise ValueError(f"more than {total} different ids")


def _checksums(ids: np.ndarray) -> np.ndarray:
    return np.array([crc32(section) for section in ids.astype("<u4").reshape(-1, SECTION)], np.uint32)


def encode(ids: np.ndarray) -> Coded:
    """Encode token ids, numbers no larger than a vocabulary; the last block is filled up with the commonest id."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    place, counts = (np.cumsum(counts > 0) - 1)[ids], counts[symbols]
    if not len(ids):
        return Coded(np.array([0]), *(np.zeros(0, kind) for kind in (np.uint32, np.uint32, np.int64, np.uint32)), np.zeros((0, LANES), np.uint64), np.zeros(0, np.uint32))
    frequencies = scaled(counts).astype(np.uint64)
    before = np.cumsum(frequencies) - frequencies
    blocks = -(-len(ids) // (LANES * STEPS))
    filled = np.full(blocks * LANES * STEPS, counts.argmax(), np.int64)
    filled[:len(ids)] = place
    rounds = filled.reshape(blocks, STEPS, LANES)
    state = np.full((blocks, LANES), LOW)
    words, spilled = np.zeros(rounds.shape, np.uint32), np.zeros(rounds.shape, bool)
    states = np.zeros((blocks, STEPS // CHECKED, LANES), np.uint64)
    for step in range(STEPS - 1, -1, -1):  # the decoder runs the other way
        symbol = rounds[:, step]
        frequency = frequencies[symbol]
        full = state >= frequency << np.uint64(63 - SCALE)
        words[:, step], spilled[:, step] = state, full
        state = np.where(full, state >> WORD, state)
        times = state // frequency
        state = (times << np.uint64(SCALE)) + (state - times * frequency) + before[symbol]
        if step % CHECKED == 0:
            states[:, step // CHECKED] = state
    n = spilled.reshape(-1, SECTION).sum(axis=1)
    return Coded(np.array([len(ids)]), symbols.astype(np.uint32), frequencies.astype(np.uint32), np.cumsum(n) - n,
                 _checksums(symbols[filled]), states.reshape(-1, LANES), words[spilled])


def decode(coded: Coded, first: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids from ``first`` up to ``stop``; a section that fails its checksum raises an error."""
    stop = int(coded.size[0]) if stop is None else stop
    if first >= stop:
        return np.zeros(0, np.uint32)
    sections = slice(first // SECTION, -(-stop // SECTION))
    frequencies = coded.frequencies.astype(np.uint64)
    before = np.cumsum(frequencies) - frequencies
    symbol_of = np.repeat(np.arange(len(frequencies), dtype=np.uint32), coded.frequencies)
    state, at = np.array(coded.states[sections]), np.array(coded.starts[sections])
    result = np.empty((len(state), CHECKED, LANES), np.uint32)
    words = np.append(coded.words, np.uint32(0)).astype(np.uint64)
    for step in range(CHECKED):
        slot = state & np.uint64((1 << SCALE) - 1)
        symbol = symbol_of[slot]
        result[:, step] = symbol
        state = frequencies[symbol] * (state >> np.uint64(SCALE)) + slot - before[symbol]
        low = state < LOW
        read = np.cumsum(low, axis=1)
        state = np.where(low, (state << WORD) | words[np.minimum(at[:, None] + read - low, len(words) - 1)], state)
        at += read[:, -1]
    ids = coded.symbols[result].reshape(-1)
    if not np.array_equal(_checksums(ids), coded.checksums[sections]):
        raise ValueError("token ids do not match their checksums")
    skipped = sections.start * SECTION
    return ids[first - skipped:stop - skipped]
