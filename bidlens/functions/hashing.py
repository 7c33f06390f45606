"""Reproducible per-key randomness.

``rand``, ``sample`` and ``randomSplit`` depend on how rows are partitioned.
Hashing the key with a seed and a salt gives every row the same uniform draw
whatever the partitioning or file order; different salts give independent
draws, so a split does not correlate with an earlier sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def unit_hash(key: Column, seed: int, salt: str = "") -> Column:
    """A uniform double in [0, 1) determined by ``(seed, salt, key)``."""
    h = F.xxhash64(F.lit(f"{seed}:{salt}"), key)
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53))
