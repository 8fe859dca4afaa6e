"""Seeded pseudo-randomness as a pure function of a row's key.

Draws depend only on the seed and the key columns, so a sample or split is the
same however the data is partitioned, and a lost task recomputes the same
draws.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_TWO_POW_53 = float(1 << 53)


def key_hash(seed: int, *keys) -> Column:
    """64-bit hash of (seed, keys)."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])


def uniform(seed: int, *keys) -> Column:
    """A uniform double in [0, 1) derived from the seed and key columns."""
    return F.shiftrightunsigned(key_hash(seed, *keys), 11).cast("double") / F.lit(_TWO_POW_53)


def gaussian(seed: int, *keys) -> Column:
    """A standard normal draw (Box-Muller over two independent uniforms)."""
    u1 = uniform(seed, F.lit("u1"), *keys)
    u2 = uniform(seed, F.lit("u2"), *keys)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(6.283185307179586) * u2)
