"""Join helpers: size-checked broadcast and salted fallbacks for few-key joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a job broadcasts: at a few hundred bytes per row this
# keeps a broadcast near 50 MB. Larger sides take the salted or shuffled path.
DEFAULT_BROADCAST_ROWS = 250_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads no more than ``limit + 1`` rows."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when its row count is proven to be under ``max_rows``."""
    if row_count_at_most(df, max_rows):
        return F.broadcast(df), True
    return df, False


def few_key_join(big: DataFrame, small: DataFrame, keys: list[str], salt_of: str,
                 max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner join on a key with very few distinct values (such as a category).

    A hash join on such a key would send each key to one task. The small side is
    broadcast when its size is proven bounded; otherwise it is split into salted
    buckets by ``salt_of`` and the big side is replicated once per bucket, so each
    key's work spreads over many tasks.
    """
    side, ok = broadcast_if_bounded(small, max_rows)
    if ok:
        return big.join(side, keys)
    n = small.count()
    buckets = max(2, -(-n // max_rows) * 8)
    salted_small = small.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_of)), F.lit(buckets)))
    salted_big = big.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, keys + ["_salt"]).drop("_salt")
