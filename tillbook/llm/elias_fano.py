"""Compressed integer sequences that support vectorized lookups without decompression."""

import numpy as np

_ONE = np.uint64(1)


class PackedInts:
    """Bit-packed, fixed-width non-negative integers. ``words[0]`` stores the bit width."""

    def __init__(self, words: np.ndarray):
        self.width, self._words = int(words[0]), words[1:]

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        width = int(values.max(initial=0)).bit_length() if width is None else width
        words = np.zeros(len(values) * width // 64 + 3, np.uint64)
        words[0] = width
        word_idx, bit_offsets = _word_and_offset(np.arange(len(values)) * width)
        values = values.astype(np.uint64)
        np.add.at(words[1:], word_idx, values << bit_offsets)
        np.add.at(words[2:], word_idx, values >> _ONE >> (63 - bit_offsets))
        return words

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        word_idx, bit_offsets = _word_and_offset(indexes * self.width)
        lower = self._words.take(word_idx) >> bit_offsets
        upper = self._words.take(word_idx + 1) << _ONE << (63 - bit_offsets)
        return ((lower | upper) & np.uint64(2**self.width - 1)).view(np.int64)


class EliasFano:
    """Elias-Fano encoding of a non-decreasing sequence of non-negative longs.

    Uses about 2 + log2(max_value / length) bits per value. The low bits are bit-packed and the high
    bits are unary-coded: after a leading zero, value ``i`` sets the bit at ``i`` plus its high
    part. ``words[0]`` stores the size of the bit-packed section.
    """

    def __init__(self, words: np.ndarray):
        split = 1 + int(words[0])
        self._lows = PackedInts(words[1:split])
        self._highs = words[split:]
        popcounts = np.bitwise_count(self._highs).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self._zeros_before = 64 * np.arange(len(popcounts)) - self._ones_before
        self._length = int(popcounts.sum())

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        lows = PackedInts.encode(values & (2**width - 1), width)
        highs = np.zeros((len(values) + (max_value >> width) + 2) // 64 + 1, np.uint64)
        word_idx, bit_offsets = _word_and_offset(
            (values >> width) + np.arange(1, len(values) + 1)
        )
        np.add.at(highs, word_idx, _ONE << bit_offsets)
        return np.concatenate([np.array([len(lows)], np.uint64), lows, highs])

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._ones_before, indexes, "right") - 1
        bit_offsets = _select_in_word(
            self._highs.take(word_idx), indexes - self._ones_before.take(word_idx)
        )
        return (
            64 * word_idx + bit_offsets - indexes - 1
        ) << self._lows.width | self._lows[indexes]

    def successor(
        self, values: np.ndarray, starts: np.ndarray | int, ends: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the first element >= each value within its ``[start, end)`` range.

        Returns the indexes (``end`` if there is no such element) and a mask of exact matches.
        """
        highs = values >> self._lows.width
        lows = values & (2**self._lows.width - 1)
        left, right = (
            np.clip(self._count_below(high), starts, ends)
            for high in (highs, highs + 1)
        )
        found = np.zeros(len(values), bool)
        active = np.flatnonzero(left < right)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            diff = self._lows[mid] - lows[active]
            found[active[diff == 0]] = True
            left[active[diff < 0]] = mid[diff < 0] + 1
            right[active[diff >= 0]] = mid[diff >= 0]
            active = active[left[active] < right[active]]
        return left, found

    def _count_below(self, highs: np.ndarray) -> np.ndarray:
        """Count values with a smaller high part, i.e. the set bits before the zero of that rank."""
        highs = np.minimum(highs, 64 * len(self._highs) - self._length - 1)
        word_idx = np.searchsorted(self._zeros_before, highs, "right") - 1
        bit_offsets = _select_in_word(
            ~self._highs.take(word_idx), highs - self._zeros_before.take(word_idx)
        )
        return 64 * word_idx + bit_offsets - highs


def _word_and_offset(bit_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_positions >> 6, (bit_positions & 63).astype(np.uint64)


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Binary search each word for the position of the set bit with the given zero-based rank."""
    positions = np.zeros(len(words), np.uint64)
    ranks = ranks.astype(np.uint8)
    for step in (32, 16, 8, 4, 2, 1):
        ones_below = np.bitwise_count(words << (np.uint64(64 - step) - positions))
        positions += (ones_below <= ranks) * np.uint8(step)
    return positions.view(np.int64)
