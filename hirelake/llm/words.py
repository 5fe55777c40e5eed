"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

Word separators are ASCII bytes, so words can be found in UTF-8 without
decoding it. A batch costs a few passes over its bytes and no Python object
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 20  # small parts keep the arrays of a task, several times as large, in few MB

# Separators: white space only, or every ASCII character but letters and digits.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15 | 5
_ODD = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` has words ``bounds[i]`` to
    ``bounds[i + 1]``; ``starts`` and ``ends`` are byte offsets in ``data``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a one-to-one mapping)."""
    x = (x ^ (x >> _HALF)) * _ODD
    x = (x ^ (x >> _HALF)) * _ODD
    return x ^ (x >> _HALF)


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))


def text_parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each part holds about ``PART_BYTES`` of text, or
    one longer text. Texts stay whole; NULL becomes an empty text."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1 :]], names=batch.schema.names)
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // PART_BYTES, prepend=0)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(batch)]):
            if high > low:
                yield batch.slice(low, high - low)


def split_words(texts: pa.Array, separators: bytes, fold: bool) -> Words:
    """Find and hash the words of ``texts`` (large strings without NULL).

    ``fold`` treats A-Z as a-z. Equal words have equal 64-bit hashes.
    """
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    symbols, inside = _SYMBOLS.copy(), np.ones(256, bool)
    inside[list(separators)] = False
    if fold:
        symbols[65:91] = symbols[97:123]
    # A word starts inside, after a separator or at the start of its text.
    body = np.zeros(len(data) + 2, bool)
    body[1:-1] = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(body[1:] & (~body[:-1] | edge))
    ends = np.flatnonzero(body[:-1] & (~body[1:] | edge))
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + (PART_BYTES >> 2), "right")))
        powers, inverse = _powers(int(ends[to - 1] - low))
        sums = np.zeros(ends[to - 1] - low + 1, np.uint64)
        np.cumsum(symbols[data[low : ends[to - 1]]] * powers[: len(sums) - 1], out=sums[1:])
        first = starts[at:to] - low
        hashes[at:to] = (sums[ends[at:to] - low] - sums[first]) * inverse[first]
        at = to
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data)


_known_powers: list = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    if len(_known_powers[0]) <= n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n + 1, PART_BYTES >> 2), base, np.uint64)
            steps[0] = 1
            _known_powers[i] = np.cumprod(steps)
    return _known_powers


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive words, by its first word."""
    n = max(0, len(hashes) - length + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(length):
        runs = (runs ^ hashes[i : i + n]) * _ODD
        runs ^= runs >> np.uint64(29)
    return mix(runs + np.uint64(length))


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow list column with ``sizes[i]`` of the values in row ``i``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return hashes.view(np.int64)
