"""Ordering helpers: per-group top-k and exact row numbers without single-task windows.

``top_k_per_group`` relies on Spark's ``WindowGroupLimit``: each task keeps at most k
rows per group before the shuffle, so a hot group ships k rows per task, not all its rows.

``number_rows`` numbers every row of a group (or of the whole frame) in a given order
without a window over the group: a global sort range-partitions the rows (a hot group
spans many partitions), each row gets its partition id and local index, partition
sizes give offsets, and a row's number is its global index minus its group's first.
The sorted, tagged frame is checkpointed so a lost executor cannot reorder it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.operators.joins import broadcast_if_bounded
from rulewatch.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def asc(c: str) -> Column:
    """Ascending, NULLs last."""
    return F.col(c).asc_nulls_last()


def desc(c: str) -> Column:
    """Descending, NULLs last."""
    return F.col(c).desc_nulls_last()


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered from 1 as ``position``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows overall, numbered from 1; a distributed partial top-k first."""
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column], position: str = "position",
                checkpoint: bool = True) -> DataFrame:
    """Number every row of each group from 1 in ``order``; no limit, no single-task group."""
    group = list(group)
    sort_cols = [F.col(g).asc_nulls_last() for g in group] + list(order)
    tagged = df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        ensure_checkpoint_dir(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    # One row per non-empty partition: tiny, so a single-partition window is fine here.
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    indexed = tagged.join(F.broadcast(offsets), "_pid").withColumn("_global", F.col("_offset") + F.col("_local"))
    if group:
        # One row per group; broadcast when bounded, else AQE splits a skewed side.
        renamed = [f"_g{i}" for i in range(len(group))]
        firsts = indexed.groupBy(*[F.col(g).alias(r) for g, r in zip(group, renamed)]).agg(
            F.min("_global").alias("_first"))
        firsts, _ = broadcast_if_bounded(firsts)
        cond = [F.col(g).eqNullSafe(F.col(r)) for g, r in zip(group, renamed)]
        indexed = indexed.join(firsts, cond).drop(*renamed)
        pos = F.col("_global") - F.col("_first") + 1
    else:
        pos = F.col("_global") + 1
    return indexed.withColumn(position, pos.cast("bigint")).drop("_mid", "_pid", "_local", "_offset", "_global", "_first")
