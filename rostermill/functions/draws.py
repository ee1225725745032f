"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` varies with partitioning and task retries. Hashing the key gives each row a
reproducible value regardless of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_RESOLUTION = 2**53


@dataclass(frozen=True)
class KeyedRandom:
    """Per-row random generator based on ``key``. Different labels give independent values."""

    key: Column
    seed: int

    def bits(self, label: str) -> Column:
        """Return a uniform random 64-bit integer. Distinct integer keys never collide."""
        return F.xxhash64(F.lit(f"{self.seed}:{label}"), self.key)

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a uniform random integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.bits(label), F.lit(high - low + 1)) + low

    def day(self, label: str, start: date, end: date) -> Column:
        """Return a uniform random date between ``start`` and ``end``, inclusive."""
        return F.date_add(
            F.lit(start), self.integer(label, 0, (end - start).days).cast("int")
        )

    def choice(self, label: str, options: Sequence[object]) -> Column:
        """Return one of ``options``, chosen uniformly at random."""
        return F.lit(list(options))[self.integer(label, 0, len(options) - 1)]

    def chance(self, label: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        return self.integer(label, 0, _UNIFORM_RESOLUTION - 1) < int(
            probability * _UNIFORM_RESOLUTION
        )
