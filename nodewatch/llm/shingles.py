"""Word shingles of whole batches of texts as 52-bit hashes, computed on the UTF-8 bytes without Python strings.

Words are runs of bytes other than the space and the controls 9 to 13, with
A to Z in lower case.  A text's set holds its distinct shingles of ``k`` words;
a text of fewer words gives one shingle of them all, a text without words none.
"""

from __future__ import annotations

import numpy as np

#: Bits of a shingle's hash; the other bits of a word hold the row while a batch is sorted.
HASH_BITS = 52
_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTES = np.arange(256, dtype=_U)
_BYTES[65:91] += _U(32)
_BYTES = mixed(_BYTES + _U(1))
_CASED_BYTES = mixed(np.arange(1, 257, dtype=_U))
_powers = (np.ones(1, _U), np.ones(1, _U))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 21)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, _U)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 1 << 22:
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside[1:] & (~inside[:-1] | edge)
    ends = inside[:-1] & (~inside[1:] | edge)
    return np.flatnonzero(starts), np.flatnonzero(ends)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _word_bounds(data, offsets)[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, prefix: int | None = None, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Each word's 64-bit hash in order, and each text's first word as an index into them.

    With ``prefix``, only that many bytes of a word count; with ``cased``, A and a differ.
    """
    starts, ends = _word_bounds(data, offsets)
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    power, inverse = power_tables(len(data))
    total = np.zeros(len(data) + 1, _U)
    np.cumsum((_CASED_BYTES if cased else _BYTES)[data] * power[: len(data)], out=total[1:])
    words = mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(_U))
    return words, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' sets in one array, each in rising order, and the offsets of the sets."""
    words, first = word_hashes(data, offsets)
    docs = len(offsets) - 1
    counts = np.diff(first)
    owner = np.repeat(np.arange(docs, dtype=_U), counts)
    place = np.arange(len(words)) - np.repeat(first[:-1], counts)
    left = np.repeat(counts, counts) - place  # words from here to the end of the text
    value = np.zeros(len(words), _U)
    padded = np.concatenate([words, np.zeros(k, _U)])
    short = np.repeat(counts, counts) < k
    for j in range(k):
        step = padded[j : j + len(words)] * _U(pow(_BASE, 2 * j + 3, 1 << 64))
        value += np.where(left > j, step, _U(0)) if short.any() else step
    keep = np.where(short, place == 0, left >= k)
    value = mixed(value + np.where(short, left, k).astype(_U)) >> _U(64 - HASH_BITS)
    key = np.sort((owner[keep] << _U(HASH_BITS)) | value[keep])
    if len(key):
        key = key[np.concatenate([[True], key[1:] != key[:-1]])]
    sizes = np.bincount((key >> _U(HASH_BITS)).astype(np.int64), minlength=docs)
    return key & _U((1 << HASH_BITS) - 1), np.concatenate([[0], np.cumsum(sizes)])


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Wrapping sums of the runs of ``values`` that begin at ``starts``; an empty run gives 0."""
    total = np.zeros(len(values) + 1, _U)
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def set_digests(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set; equal sets have equal digests."""
    return mixed(segment_sums(mixed(sets), offsets) + np.diff(offsets).astype(_U)).view(np.int64)


def byte_runs(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``size`` bytes; a shorter text that isn't empty is one run."""
    lengths = np.diff(offsets)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    owner = np.repeat(np.arange(len(lengths)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[owner]
    ends = np.minimum(starts + size, offsets[owner + 1])
    power, inverse = power_tables(len(data))
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(mixed(data.astype(_U) + _U(1)) * power[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(_U)), owner
