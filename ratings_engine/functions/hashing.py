"""Seeded hash keys that make sampling and splitting repeatable.

A row's draw order is the MD5 digest of ``seed:key1:key2...`` as lowercase
hex.  It depends only on the seed and the row's keys, never on partitioning,
row order or cluster size, and over seeds every subset of a given size is
equally likely to come first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_key(seed: int, *keys: Column | str) -> Column:
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string")
                                  for k in keys]
    return F.md5(F.concat_ws(":", *parts))
