"""Joins whose larger side may hold a large share of its rows under one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(large: DataFrame, small: DataFrame, key: str, by: str, how: str = "inner",
                salts: int = 16) -> DataFrame:
    """Join on `key` (inner or left), where `small` has one row per key.

    The rows of a key in `large` are spread over `salts` tasks by their column `by`, and each
    row of `small` is sent to all of them, so no key is handled by one task alone.
    """
    spread = large.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(salts)))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))))
    return spread.join(copies, [key, "_salt"], how).drop("_salt")
