"""Words of Arrow text columns as 64-bit hashes, computed on the UTF-8 bytes with numpy.

A word is a longest run of word bytes. The separators of the word classes here
are ASCII, so working on bytes gives the same words as working on code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds the temporary arrays.
SLICE_BYTES = 256 << 10

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(separators: bytes) -> np.ndarray:
    """True for every byte value that belongs to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words end at spaces, tabs, line ends, vertical tabs and form feeds.
BLANK_SEPARATED = byte_class(b" \t\n\v\f\r")
#: Words hold ASCII letters and digits and everything outside ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_VALUES = _VALUES[_LOWER]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES * 5 // 4)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Words(NamedTuple):
    """The words of some consecutive rows."""

    first_row: int
    #: Hash of each word, and where its bytes start and end in ``data``.
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Words of row i (from first_row) are ``bounds[i]:bounds[i + 1]``.
    bounds: np.ndarray
    data: np.ndarray
    #: Bytes of row i are ``offsets[i]:offsets[i + 1]`` in ``data``.
    offsets: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a text column; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of about SLICE_BYTES; a longer text stands alone."""
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), n)
        yield row, stop
        row = stop


def words(column: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Iterator[Words]:
    """The words of every row; with ``lower``, A-Z hash as a-z."""
    offsets, data = text_buffers(column)
    values = _LOWER_VALUES if lower else _VALUES
    for row, stop in slices(offsets):
        at = offsets[row : stop + 1] - offsets[row]
        part = data[offsets[row] : offsets[stop]]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = word_bytes[part]
        change = inside[1:] != inside[:-1]
        starts, ends = np.flatnonzero(change & inside[1:]), np.flatnonzero(change & inside[:-1])
        # a word that runs over the border of two texts is two words
        cuts = np.unique(at[1:-1])
        cuts = cuts[(cuts > 0) & (cuts < len(part))]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        up, down = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        yield Words(row, hashes, starts, ends, np.searchsorted(starts, at), part, at)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, in order; empty if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[i : i + n]
    return mix(out)
