"""Vectorised fingerprints of byte strings inside long buffers."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20090101).integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
_SLICE = 1 << 18


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_STEP, 2 * _SLICE)
_INVERSES = _powers(_BACK, 2 * _SLICE)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values. Sorting is many times faster than ``np.unique``, which hashes them."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def window_hashes(buffer: np.ndarray, width: int) -> np.ndarray:
    """64-bit fingerprints of every ``width``-byte string of a byte buffer.

    Prefix sums of a polynomial give each window in constant time. The buffer
    is processed in slices, so the temporary arrays stay small. ``width`` must
    be below the slice length of 262,144.
    """
    count = len(buffer) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(count, np.uint64)
    for start in range(0, count, _SLICE):
        part = buffer[start:min(start + _SLICE + width - 1, len(buffer))]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _POWERS[:len(part)], out=sums[1:])
        n = len(part) - width + 1
        out[start:start + n] = mixed((sums[width:] - sums[:n]) * _INVERSES[:n])
    return out


def window_hashes_at(buffer: np.ndarray, width: int, at: np.ndarray) -> np.ndarray:
    """The fingerprints that ``window_hashes`` gives the strings starting at the sorted positions ``at``."""
    out = np.empty(len(at), np.uint64)
    first = 0
    while first < len(at):
        base = int(at[first])
        last = int(np.searchsorted(at, base + _SLICE))
        begin = at[first:last] - base
        part = buffer[base:base + int(begin[-1]) + width]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _POWERS[:len(part)], out=sums[1:])
        out[first:last] = (sums[begin + width] - sums[begin]) * _INVERSES[begin]
        first = last
    return mixed(out)


def word_hashes(buffer: np.ndarray, spaces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a byte buffer: fingerprints, first byte and end of each.

    ``spaces`` marks the bytes between words. Words of any length are hashed,
    and equal words have equal fingerprints.
    """
    edge = np.diff(np.concatenate(([True], spaces, [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _SLICE, side="right")))
        part = buffer[base:ends[last - 1]]
        if len(part) > len(_POWERS):  # one very long word: combine its slices in order
            value = 0
            for at in range(0, len(part), _SLICE):
                piece = part[at:at + _SLICE]
                value = (value * _BACK + int((_BYTE_VALUES[piece] * _POWERS[:len(piece)]).sum(dtype=np.uint64))) % (1 << 64)
            out[first] = value
        else:
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[part] * _POWERS[:len(part)], out=sums[1:])
            a, b = starts[first:last] - base, ends[first:last] - base
            out[first:last] = (sums[b] - sums[a]) * _INVERSES[a]
        first = last
    return mixed(out), starts, ends


def runs(lengths, limit: int):
    """Split consecutive items into ``(first, end)`` runs of about ``limit`` in total."""
    first, total, lengths = 0, 0, list(lengths)
    for i, n in enumerate(lengths):
        if total and total + n > limit:
            yield first, i
            first, total = i, 0
        total += n
    if first < len(lengths):
        yield first, len(lengths)
