"""Repeatable row assignment for train/test splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_bucket(key: Column | str, salt: str = "split", buckets: int = 100) -> Column:
    """A bucket in [0, buckets) that depends on the key alone.

    The first 32 bits of the MD5 of ``salt`` followed by the key's text,
    modulo ``buckets``.  MD5 keeps the rule identical in any engine, so a
    split can be reproduced outside Spark.
    """
    k = F.col(key) if isinstance(key, str) else key
    head = F.conv(F.substring(F.md5(F.concat(F.lit(salt), k.cast("string"))), 1, 8), 16, 10)
    return F.pmod(head.cast("bigint"), F.lit(buckets))


def keyed_side(key: Column | str, test_percent: int = 20, salt: str = "split") -> Column:
    """'test' for about ``test_percent`` percent of keys, 'train' for the rest."""
    return F.when(key_bucket(key, salt) < F.lit(test_percent), F.lit("test")).otherwise(F.lit("train"))


def random_side(test_fraction: float = 0.2, seed: int = 42) -> Column:
    """'test' for a seeded random fraction of rows, 'train' for the rest.

    Like ``randomSplit``, the assignment depends on the input partitioning;
    materialize the result when both sides must be read more than once.
    """
    return F.when(F.rand(seed) < F.lit(1.0 - test_fraction), F.lit("train")).otherwise(F.lit("test"))
