"""Deterministic, partition-independent train/test assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 31
DEFAULT_TEST_SHARE = 20


def hash_bucket(key: Column | str, seed: int | str = DEFAULT_SEED, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned number, mod ``buckets``.

    Depends only on the key, never on row order or partitioning, unlike
    ``randomSplit``.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)


def split_label(key: Column | str, seed: int = DEFAULT_SEED,
                test_share: int = DEFAULT_TEST_SHARE) -> Column:
    """'test' for about ``test_share`` percent of keys, else 'train'."""
    return F.when(hash_bucket(key, seed) < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))
