"""Seeded, layout-independent train/test folds.

A fold is a pure function of the seed and the order id, so it does not depend
on partitioning, row order or the number of executors, and it can be
recomputed in SQL by any engine with MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
BUCKETS = 10_000
TRAIN_BUCKETS = 7_000


def fold_bucket(order_id: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """MD5 of '<seed>:<order_id>', first 8 hex digits as unsigned int, mod 10000."""
    oid = F.col(order_id) if isinstance(order_id, str) else order_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), oid.cast("string")))
    leading = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (leading % F.lit(BUCKETS)).cast("int")


def fold_name(bucket: str | Column, train_buckets: int = TRAIN_BUCKETS) -> Column:
    """'train' for buckets below ``train_buckets``, else 'test'."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.when(b < F.lit(train_buckets), F.lit("train")).otherwise(F.lit("test"))
