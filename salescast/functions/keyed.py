"""Reproducible random draws keyed by (seed, tag, key).

A draw is a pure function of its key text, so it does not depend on
partitioning, task order or retries, unlike ``rand(seed)``. The first eight
hex digits of ``md5('seed:tag:key...')`` give an unsigned 32-bit integer
``h``; the uniform draw is ``(h + 0.5) / 2^32`` and normal draws use the
Box-Muller transform over two uniforms tagged ``tag_a`` and ``tag_b``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2 ** 32)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_hash(seed: int, tag: str, *keys) -> Column:
    """Unsigned integer from the first eight hex digits of md5('seed:tag:key1:key2...')."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(seed: int, tag: str, *keys) -> Column:
    """Uniform draw in (0, 1)."""
    return (keyed_hash(seed, tag, *keys) + F.lit(0.5)) / F.lit(_TWO_32)


def keyed_normal(seed: int, tag: str, *keys) -> Column:
    """Standard normal draw from the uniforms tagged ``tag_a`` and ``tag_b``."""
    u1 = keyed_uniform(seed, f"{tag}_a", *keys)
    u2 = keyed_uniform(seed, f"{tag}_b", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
