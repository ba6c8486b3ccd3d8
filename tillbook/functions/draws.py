"""Deterministic pseudorandom values.

``rand(seed)`` depends on partitioning and row order, so a retried task can produce different values.
These generators hash the seed, a name and the row key instead, so a row always gets the same value.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.calendar import to_micros, add_micros

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


class SeededRandom:
    """Random value generator for rows identified by ``key``. Each name gives independent values."""

    width = 64

    def __init__(self, seed: int, namespace: str, *key: str):
        self._prefix = f"{seed}:{namespace}"
        self._key = key

    def bits(self, name: str) -> Column:
        """Return ``width`` random bits as a long."""
        return F.xxhash64(F.xxhash64(F.lit(f"{self._prefix}:{name}")), *self._key)

    def fraction(self, name: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        high_bits = F.shiftrightunsigned(self.bits(name), self.width - _DOUBLE_BITS)
        return high_bits / float(2**_DOUBLE_BITS)

    def chance(self, name: str, probability: float) -> Column:
        return self.fraction(name) < probability

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a uniformly distributed long from ``low`` to ``high``, inclusive."""
        return F.pmod(self.bits(name), F.lit(high - low + 1)) + low

    def choice(self, name: str, values: Sequence[object]) -> Column:
        return F.get(
            F.lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def time_after(self, name: str, start: Column | str, duration: timedelta) -> Column:
        return add_micros(start, self.integer(name, 0, to_micros(duration) - 1))

    def time_before(self, name: str, end: Column | str, duration: timedelta) -> Column:
        return add_micros(end, -self.integer(name, 1, to_micros(duration)))


class PortableRandom(SeededRandom):
    """Generator for integer or string keys, reproducible in any language or database with MD5.

    The bits are the first 15 hex digits of the digest of ``seed:namespace:name:key:key...``, with
    null keys as empty strings. ``SeededRandom`` is faster and takes any key type, but is Spark-only.
    """

    width = 60

    def bits(self, name: str) -> Column:
        key_parts = (
            F.coalesce(F.col(column).cast("string"), F.lit("")) for column in self._key
        )
        digest = F.md5(F.concat_ws(":", F.lit(f"{self._prefix}:{name}"), *key_parts))
        return F.conv(F.substring(digest, 1, self.width // 4), 16, 10).cast("long")
