"""Reproducible train / validation / test assignment by hashing a key.

The bucket of a row is the first 32 bits of ``md5("<seed>:<key>")`` modulo
10: buckets 0-7 are train, 8 validation and 9 test (about 80/10/10).  It
depends only on the seed and the key, never on partitioning or row order, and
rows sharing a key always land together.  MD5 is used rather than Spark's
own hashes so that any engine with ``md5`` reproduces the same assignment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, VALIDATION, TEST = "train", "validation", "test"


def split_bucket(key: Column, seed: int = 42) -> Column:
    """Bucket 0-9 of a string key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 10).cast("int")


def split_name(key: Column, seed: int = 42) -> Column:
    """'train', 'validation' or 'test' for a key."""
    b = split_bucket(key, seed)
    return F.when(b < 8, F.lit(TRAIN)).when(b == 8, F.lit(VALIDATION)).otherwise(F.lit(TEST))
