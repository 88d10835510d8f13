"""Counting quotient filters: compact, exact counts of short sequences of numbers.

A key packs the numbers of a sequence into one or more words of equal width.  An
invertible permutation spreads the keys evenly.  The filter is sorted by key; of the
first word it keeps the leading bits, the quotient, only as the lengths of runs, and
the remainder in full.  So no two keys are ever taken for one another, every key can
be read back, and sorted filters merge into sorted filters.
"""

from __future__ import annotations

import numpy as np

_ODD, _MIX = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_INVERSE = pow(_ODD, -1, 1 << 64)


def shape(n: int, bits: int) -> tuple[int, int]:
    """Words of a key of ``n`` numbers below ``2**bits``, and numbers in each word."""
    words = -(-n // (64 // bits))
    return words, -(-n // words)


def pack(columns: list[np.ndarray], bits: int) -> np.ndarray:
    """Key words (a row each) of the sequences that ``columns`` hold side by side."""
    words, each = shape(len(columns), bits)
    keys = np.zeros((words, len(columns[0])), np.uint64)
    for k, column in enumerate(columns):
        keys[k // each] = keys[k // each] << np.uint64(bits) | column.astype(np.uint64)
    return keys


def unpack(keys: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The sequences of ``pack``, one a row."""
    _, each = shape(n, bits)
    found = np.zeros((keys.shape[1], n), np.int64)
    for k in range(n):
        last = min((k // each + 1) * each, n) - 1
        found[:, k] = keys[k // each] >> np.uint64(bits * (last - k)) & np.uint64((1 << bits) - 1)
    return found


def _mixed(word: np.ndarray) -> np.ndarray:
    word = word * np.uint64(_MIX)
    return word ^ word >> np.uint64(32)


def permute(keys: np.ndarray, width: int, back: bool = False) -> np.ndarray:
    """Spread the keys over all keys of this width, or (``back``) undo it."""
    keys, mask, half = keys.copy(), np.uint64((1 << width) - 1), np.uint64(-(-width // 2))
    steps = [i for _ in range(2) for i in range(len(keys))]
    for i in reversed(steps) if back else steps:
        other = _mixed(keys[i - 1]) if len(keys) > 1 else np.uint64(0)
        if back:
            word = keys[i] - other & mask
            keys[i] = (word ^ word >> half) * np.uint64(_INVERSE) & mask
        else:
            word = keys[i] * np.uint64(_ODD) & mask
            keys[i] = (word ^ word >> half) + other & mask
    return keys


def _order(keys: np.ndarray, width: int) -> np.ndarray:
    """Order of the keys; permuted ones nearly always differ in their first 64 bits."""
    if len(keys) == 1:
        return np.argsort(keys[0])
    lead = keys[0] << np.uint64(64 - width) | keys[1] >> np.uint64(max(0, 2 * width - 64))
    order = np.argsort(lead)
    lead = lead[order]
    alike = np.flatnonzero(lead[1:] == lead[:-1])
    if (keys[:, order[alike]] != keys[:, order[alike + 1]]).any():
        return np.lexsort(keys[::-1])
    return order


def collapse(keys: np.ndarray, width: int, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts (1 each without ``counts``)."""
    if not keys.shape[1]:
        return keys, np.zeros(0, np.int64)
    if counts is None and len(keys) == 1:
        keys = np.sort(keys, axis=1)
    else:
        order = _order(keys, width)
        keys, counts = np.take(keys, order, axis=1), None if counts is None else counts[order]
    new = np.ones(keys.shape[1], bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    first = np.flatnonzero(new)
    sums = np.diff(first, append=len(new)) if counts is None else np.add.reduceat(counts, first)
    return keys[:, first], sums.astype(np.int64)


def _low_bytes(word: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(word, "<u8").view(np.uint8).reshape(-1, 8)[:, : -(-width // 8)].tobytes()


def encode(keys: np.ndarray, counts: np.ndarray, top: int, width: int) -> bytes:
    """Filter of sorted distinct keys whose first word has ``top`` bits and the others ``width``."""
    n = keys.shape[1]
    quotient_bits = min(top, n.bit_length() - 1)
    rest = top - quotient_bits
    runs = np.zeros(n + (1 << quotient_bits), bool)
    runs[(keys[0] >> np.uint64(rest)).astype(np.int64) + np.arange(n)] = True
    more = counts > 1
    small = np.minimum(counts[more], 255).astype(np.uint8)
    return b"".join([
        np.array([n, quotient_bits], "<u4").tobytes(), np.packbits(runs).tobytes(),
        _low_bytes(keys[0] & np.uint64((1 << rest) - 1), rest), *(_low_bytes(word, width) for word in keys[1:]),
        np.packbits(more).tobytes(), small.tobytes(), counts[counts >= 255].astype("<i8").tobytes(),
    ])


def decode(data: bytes, words: int, top: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a filter."""
    at = 8
    n, quotient_bits = np.frombuffer(data, "<u4", 2).tolist()

    def take(size: int) -> np.ndarray:
        nonlocal at
        at += size
        return np.frombuffer(data, np.uint8, size, at - size)

    def flags(size: int) -> np.ndarray:
        return np.unpackbits(take(-(-size // 8)), count=size).astype(bool)

    def numbers(bits: int) -> np.ndarray:
        size = -(-bits // 8)
        wide = np.zeros((n, 8), np.uint8)
        wide[:, :size] = take(n * size).reshape(n, size)
        return wide.view("<u8")[:, 0]

    quotients = np.flatnonzero(flags(n + (1 << quotient_bits))) - np.arange(n)
    rest = top - quotient_bits
    keys = np.stack([quotients.astype(np.uint64) << np.uint64(rest) | numbers(rest), *(numbers(width) for _ in range(words - 1))])
    counts, more = np.ones(n, np.int64), flags(n)
    counts[more] = take(int(more.sum()))
    large = counts == 255
    counts[large] = take(8 * int(large.sum())).view("<i8") if large.any() else 0
    return keys, counts
