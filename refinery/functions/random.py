"""Seeded pseudo-random numbers that do not depend on partitioning.

Spark's ``rand(seed)`` changes with the number and order of partitions. Here a
value is a hash of (seed, salt, row key), so the same row always draws the same
number wherever it is processed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_63 = float(2**63)


def uniform(seed: int, salt: str, *key: Column) -> Column:
    """A uniform double in (0, 1) determined by seed, salt and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *key)
    # Map the signed 64-bit hash onto (0, 1), never touching either end.
    return (h.cast("double") + F.lit(_TWO_63) + F.lit(0.5)) / F.lit(2.0 * _TWO_63 + 1.0)


def standard_normal(seed: int, salt: str, *key: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, salt + ":1", *key)
    u2 = uniform(seed, salt + ":2", *key)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
