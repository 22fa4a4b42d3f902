"""Seeded, partition-independent random ordering.

``portable_hash(seed, key)`` is the first eight hex digits of md5("seed:key")
read as an unsigned 32-bit integer.  It depends only on the seed and the key, so
a seeded draw gives the same rows under any partitioning, and SQL engines with
md5 reproduce it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 32


def portable_hash(seed, key) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    s = F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string")
    digest = F.md5(F.concat(s, F.lit(":"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
