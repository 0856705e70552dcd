"""Vectorised scanning of UTF-8 text inside tasks: token spans and hashes without per-token Python.

All functions work on the bytes of an Arrow string column. White space is the ASCII set
0x20 and 0x09-0x0D, and only A-Z are lower-cased, so every other byte of a UTF-8 character
counts as part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Byte classes: 0 separates tokens; a token is a run of bytes of one other class.
BY_SPACE = np.ones(256, np.uint8)
BY_SPACE[[0x20, *range(0x09, 0x0E)]] = 0
LETTER_RUNS = np.zeros(256, np.uint8)
LETTER_RUNS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
LETTERS_AND_MARKS = np.where(BY_SPACE == 0, 0, np.where(LETTER_RUNS == 1, 1, 3)).astype(np.uint8)
LETTERS_AND_MARKS[48:58] = 2

#: Numbers that stand for the bytes in hashes; PLAIN_CASE gives upper and lower case the same ones.
EXACT_CASE = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
PLAIN_CASE = EXACT_CASE[LOWER]
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_SLAB = 1 << 20
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Tokens(NamedTuple):
    """Tokens of consecutive rows; those of row i are bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_runs(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about `size` bytes, one row at least.

    Yields the first row, the row after the last, the run's bytes, and the rows' offsets in them.
    Null texts have no bytes.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = BY_SPACE) -> Tokens:
    """Find the runs of bytes of one non-zero class; none crosses from one row into the next."""
    kind = classes[data]
    change = np.ones(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    full = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][full], edges[1:][full]
    return Tokens(starts, ends, np.searchsorted(starts, offsets))


def _grown(n: int) -> list[np.ndarray]:
    """Powers of the hash's step, and of its inverse, up to n at least."""
    if len(_powers[0]) <= n:
        size = 1 << n.bit_length()
        for i, base in enumerate((_STEP, _BACK)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    return h


def span_hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray, codes: np.ndarray = PLAIN_CASE) -> list[np.ndarray]:
    """64-bit hashes of the bytes from each start to each of its ends.

    Equal bytes give equal hashes wherever they stand. `starts` ascend, and the last array of
    `ends` holds each span's largest end.
    """
    out = [np.empty(len(starts), np.uint64) for _ in ends]
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends[-1], starts[i] + _SLAB, "right")))
        base, part = starts[i], data[starts[i]:ends[-1][i:j].max()]
        up, down = _grown(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[:len(part)], out=sums[1:])
        at = starts[i:j] - base
        low, back = sums[at], down[at]
        for h, end in zip(out, ends):
            h[i:j] = _mixed((sums[end[i:j] - base] - low) * back)
        i = j
    return out


def token_hashes(data: np.ndarray, found: Tokens) -> np.ndarray:
    """The hash of each whole token."""
    return span_hashes(data, found.starts, found.ends)[0]


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values (one or more columns) over each row's tokens; rows without tokens give zeros."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    full = bounds[:-1] < bounds[1:]
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full], axis=0, dtype=np.float64)
    return out


def row_max(values: np.ndarray, bounds: np.ndarray, empty: float) -> np.ndarray:
    """The largest value of each row; rows without values give `empty`."""
    out = np.full(len(bounds) - 1, empty, np.float64)
    full = bounds[:-1] < bounds[1:]
    if full.any():
        out[full] = np.maximum.reduceat(values, bounds[:-1][full])
    return out
