"""Hashes of words and word runs, computed for whole Arrow batches of texts at once.

A word is a run of bytes other than ASCII white space.  Texts are handled in slices of a
quarter megabyte, so memory does not depend on the batch; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 << 10
# An odd multiplier and its inverse modulo 2**64.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_IS_GAP = np.isin(np.arange(256), [*b" \t\n\v\f\r"])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a permutation)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_IS_GAP] = 0
    return values


class Powers:
    """Tables of ``_STEP ** i`` and of its inverse modulo 2**64, for runs over at most ``size`` values."""

    def __init__(self, size: int):
        self.up, self.down = (self._table(base, size + 1) for base in (_STEP, _BACK))

    @staticmethod
    def _table(base: int, n: int) -> np.ndarray:
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        return np.cumprod(powers, dtype=np.uint64)

    def run_sums(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomial hash of ``values[start:end]`` for each run, from one running sum."""
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], dtype=np.uint64, out=total[1:])
        return (total[ends] - total[starts]) * self.down[starts]


@dataclass
class Words:
    """Words of a slice of texts: text ``i`` has words ``first[i]`` to ``first[i + 1] - 1``.

    ``start`` and ``end`` are byte positions in ``data``.
    """

    rows: slice
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    powers: Powers

    def runs(self, length: int, salt: int = 0) -> np.ndarray:
        """Hash of the ``length`` words from each word on; runs that leave the slice are missing at the end."""
        n = max(len(self.hashes) - length + 1, 0)
        at = np.arange(n)
        words = mix(self.hashes + np.uint64(salt)) if salt else self.hashes
        return mix(self.powers.run_sums(words, at, at + length)) if n else np.empty(0, np.uint64)

    def within_text(self, length: int) -> np.ndarray:
        """For each of ``runs(length)`` whether it ends in the text where it starts."""
        n = max(len(self.hashes) - length + 1, 0)
        return np.repeat(self.first[1:], np.diff(self.first))[:n] >= np.arange(n) + length


def read_words(texts: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """Words of each slice of ``texts`` (null: no words); ``fold_case`` reads A-Z as a-z."""
    if not len(texts):
        return
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    values = _byte_values(fold_case)
    powers = Powers(max(min(SLICE_BYTES, int(bounds[-1] - bounds[0])), int(np.diff(bounds).max())))
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        cuts = bounds[row : last + 1] - bounds[row]
        part = data[bounds[row] : bounds[last]]
        word = np.zeros(len(part) + 1, bool)
        word[:-1] = ~_IS_GAP[part]
        before = np.zeros(len(part) + 1, bool)
        before[1:] = word[:-1]
        opens = np.zeros(len(part) + 1, bool)
        opens[cuts] = True
        start = np.flatnonzero(word & (~before | opens))
        end = np.flatnonzero(before & (~word | opens))
        hashes = mix(powers.run_sums(values[part], start, end) + (end - start).astype(np.uint64))
        yield Words(slice(row, last), part, start, end, np.searchsorted(start, cuts), hashes, powers)
        row = last
