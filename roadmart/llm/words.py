"""Word hashes of whole Arrow text columns, computed with numpy.

Words are runs of characters other than ASCII white space. Each gets a 64-bit hash, so two
different words agree with a chance of about 2 ** -64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken together in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODE_LOWER = _CODE.copy()
_CODE_LOWER[65:91] = _CODE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BACK)):
            _powers[i] = np.cumprod(np.r_[np.uint64(1), np.full(max(n, RUN_BYTES * 2), base, np.uint64)])
    return _powers[0][:n], _powers[1][:n]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a text column; NULL counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return at, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, offsets from 0 and bytes of successive runs of whole texts."""
    at, data = text_buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + RUN_BYTES, "right")) - 1)
        yield row, at[row:end + 1] - at[row], data[at[row]:at[end]]
        row = end


def word_hashes(at: np.ndarray, data: np.ndarray, fold_case: bool = False,
                gap: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a run's words in order, and the offsets of each text's words among them.

    ``fold_case`` treats A-Z as a-z. ``gap`` marks the bytes that part words.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    solid = ~gap[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~solid[:-1]
    after[:-1] |= ~solid[1:]
    start, end = np.flatnonzero(solid & before), np.flatnonzero(solid & after) + 1
    power, back = _powers_to(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CODE_LOWER if fold_case else _CODE)[data] * power, out=total[1:])
    return mixed((total[end] - total[start]) * back[start]), np.searchsorted(start, at)


def word_pieces(column: pa.Array, fold_case: bool = False, gap: np.ndarray = _SPACE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and hashes of all words in order, a piece of about ``RUN_BYTES`` at a time.

    Long texts are cut between words, so memory doesn't grow with a text's length.
    """
    at, data = text_buffers(column)
    low, end = int(at[0]), int(at[-1])
    while low < end:
        high = min(low + RUN_BYTES, end)
        whole = int(at[np.searchsorted(at, high, "right") - 1])
        if whole > low:
            high = whole
        else:  # within a long text: on to its next gap
            stop = int(at[np.searchsorted(at, low, "right")])
            while high < stop and not gap[data[high]]:
                high += 1
        inside = at[(at > low) & (at < high)] - low
        words, first = word_hashes(np.r_[0, inside, high - low], data[low:high], fold_case, gap)
        row = np.searchsorted(at, np.r_[low, inside + low], "right") - 1
        yield np.repeat(row, np.diff(first)), words
        low = high


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's set of ``size``-word shingles as sorted 64-bit hashes, A-Z folded.

    A text with fewer words has its whole word sequence as one shingle, one without words
    the empty set.
    """
    for _, at, data in runs(column):
        words, first = word_hashes(at, data, fold_case=True)
        grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            grams = grams * np.uint64(_BASE) + words[i:i + len(grams)]
        grams = mixed(grams)
        for low, high in zip(first[:-1], first[1:]):
            if high - low >= size:
                yield np.unique(grams[low:high - size + 1])
            elif high > low:
                whole = np.uint64(high - low)
                for w in words[low:high]:
                    whole = np.uint64((int(whole) * _BASE + int(w)) & (2**64 - 1))
                yield mixed(np.array([whole]))
            else:
                yield words[:0]
