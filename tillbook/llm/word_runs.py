"""Hash word n-grams into buckets with CRC-32, both within lines and across line breaks."""

from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa

# Lowercases A-Z and replaces non-alphanumeric ASCII characters, except newlines, with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or byte == ord("\n") or chr(byte).isalnum() else ord(" ")
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that maps all n-grams of up to ``longest`` words into ``buckets`` buckets."""

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= 2**24:
            raise ValueError("runs need a word, and there must be 1 to 2**24 buckets")

    @property
    def packing(self) -> np.dtype:
        """The smallest little-endian dtype that fits a bucket id, used for packed arrays."""
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")

    def count(self, n_words: int) -> int:
        """Return the number of n-grams in a text of ``n_words`` words."""
        return sum(max(n_words - offset, 0) for offset in range(self.longest))

    def cut(self, text: bytes) -> tuple[list[bytes], bytes]:
        """Return the non-empty normalised lines and the packed bucket ids of cross-line n-grams."""
        lines, cross_line_buckets, tail = [], [], []
        for line in text.translate(_NORMALIZATION_TABLE).split(b"\n"):
            if not (words := line.split()):
                continue
            lines.append(b" ".join(words))
            for prefix_len in range(1, min(len(tail) + 1, self.longest)):
                checksum = crc32(b" ".join(tail[-prefix_len:]))
                for word in words[: self.longest - prefix_len]:
                    checksum = crc32(b" " + word, checksum)
                    cross_line_buckets.append(checksum % self.buckets)
            tail = tail[-self.longest :] + words[-self.longest :]
        return lines, np.array(cross_line_buckets, self.packing).tobytes()

    def of_lines(self, lines: list[bytes]) -> pa.Array:
        """Return the packed bucket ids of the n-grams within each normalised line.

        Only single words are hashed. CRC is linear, so n-gram checksums are derived from theirs.
        """
        words = b" ".join(lines).split(b" ")
        word_counts = np.array([line.count(b" ") + 1 for line in lines])
        lengths = np.fromiter(map(len, words), np.intp, len(words))
        checksums = np.zeros((len(words), self.longest), np.uint32)
        ngram_crcs = checksums[:, 0] = np.fromiter(
            map(crc32, words), np.uint32, len(words)
        )
        suffix_crcs = (
            _shift_checksums(np.full_like(ngram_crcs, crc32(b" ")), lengths)
            ^ ngram_crcs
        )
        for i in range(1, min(self.longest, len(words))):
            ngram_crcs = (
                _shift_checksums(ngram_crcs[:-1], lengths[i:] + 1) ^ suffix_crcs[i:]
            )
            checksums[:-i, i] = ngram_crcs

        words_left = np.repeat(np.cumsum(word_counts), word_counts) - np.arange(
            len(words)
        )
        within_line_crcs = checksums[np.arange(self.longest) < words_left[:, None]]
        packed = (within_line_crcs % np.uint32(self.buckets)).astype(self.packing)
        ngram_counts = np.maximum(
            word_counts[:, None] - np.arange(self.longest), 0
        ).sum(axis=1)
        offsets = (np.cumsum([0, *ngram_counts.tolist()]) * packed.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        return pa.Array.from_buffers(pa.binary(), len(lines), buffers)

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened bucket ids and the number of ids in each packed value."""
        values = packed.to_numpy(zero_copy_only=False)
        counts = (
            np.fromiter(map(len, values), np.intp, len(values)) // self.packing.itemsize
        )
        return np.frombuffer(b"".join(values), self.packing), counts


def _shift_checksums(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each checksum's contribution to the combined CRC after appending ``lengths`` bytes."""
    is_used = np.bincount(lengths) > 0
    tables = np.concatenate(
        [_shift_table(length) for length in np.flatnonzero(is_used).tolist()]
    )
    offsets = ((np.cumsum(is_used) - 1) * 4 * 256)[lengths]
    shifted = np.zeros_like(checksums)
    for byte_index in range(4):
        shifted ^= tables[256 * byte_index :].take(
            offsets + (checksums >> 8 * byte_index & 255)
        )
    return shifted


@lru_cache(maxsize=2**10)
def _shift_table(length: int) -> np.ndarray:
    """Build the lookup table that shifts a CRC by ``length`` bytes (256 entries per CRC byte)."""
    zeros = bytes(length)
    basis = np.array(
        [crc32(zeros, 1 << bit) ^ crc32(zeros) for bit in range(32)], np.uint32
    )
    has_bit = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.uint32)
    return np.bitwise_xor.reduce(has_bit * basis.reshape(4, 1, 8), axis=2).ravel()
