"""Choose how often each document is used so that sources reach target shares of all words.

A document's place in its source is a hash, and a source takes the documents below a
threshold. The threshold comes from histograms of words by hash range: whole ranges fill the
budget first, and only the range in which it runs out is split once more. Nothing is sorted,
and since thresholds are nested, a larger budget keeps every document of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded, row_count_at_most
from rulewatch.session import ensure_checkpoint_dir, run_dir

RANGES = 4096  # hash ranges of each histogram level


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")
    return F.size(words).cast("long")


def _place(id_col: str, text_col: str) -> Column:
    """A document's hash, from 0 to ``RANGES ** 2 - 1``."""
    return F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(RANGES * RANGES))


def _targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size)``: shares by weight, none above its limit.

    A source is at its limit if even the share it gets once all sources with a lower limit
    per weight are at theirs is above it. The windows see one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(rank - 1, F.lit(len(weights))) + 1))
    limits = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeats))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = limits.withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(
        F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    # The first source below its limit has the highest level of those below theirs, also among ties.
    share = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return level.select("source", "source_size", F.least(
        "limit", F.coalesce(share * F.col("weight"), F.col("limit"))).alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per source: ``source_size`` and ``target`` in words, ``copies`` and ``threshold``.

    All documents of the source are used ``copies`` times, and those whose hash is below
    ``threshold`` once more.
    """
    spark = docs.sparkSession
    stored = run_dir(spark, "source-sizes")
    docs.select(F.col(source_col).alias("source"), _place(id_col, text_col).alias("place"),
                count_words(F.col(text_col)).alias("size")).write.parquet(stored)
    sized = spark.read.parquet(stored)
    coarse = sized.groupBy("source", F.floor(F.col("place") / RANGES).alias("range")).agg(F.sum("size").alias("size"))
    sources = _targets(coarse.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    budget = sources.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size"))).otherwise(0).cast("int")).withColumn(
        "budget", F.col("target") - F.col("copies") * F.col("source_size"))
    ensure_checkpoint_dir(spark)
    budget = budget.checkpoint()
    # Tables with a row per source go to every task unless there are very many sources, so the
    # documents of a large source stay spread over all tasks.
    spread = F.broadcast if row_count_at_most(budget, DEFAULT_BROADCAST_ROWS) else lambda table: table

    ordered = Window.partitionBy("source").orderBy("range")
    split = (coarse.withColumn("below", F.sum("size").over(ordered) - F.col("size")).alias("c")
             .join(budget.alias("b"), F.col("c.source").eqNullSafe(F.col("b.source")))
             .where("below <= budget and below + size > budget")
             .select("c.source", "range", (F.col("budget") - F.col("below")).alias("rest")))
    fine = (sized.alias("s").join(spread(split.alias("p")), F.col("s.source").eqNullSafe(F.col("p.source")) & (
        F.floor(F.col("place") / RANGES) == F.col("range")))
            .groupBy("s.source", "range", "rest", F.pmod("place", F.lit(RANGES)).alias("part"))
            .agg(F.sum("size").alias("size")))
    ordered = Window.partitionBy("source").orderBy("part")
    # A part is taken if that brings the source nearer to its target.
    threshold = (fine.withColumn("upto", F.sum("size").over(ordered)).groupBy("source", "range").agg(F.coalesce(
        F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("part") + 1)), F.lit(0)).alias("part"))
                 .select("source", (F.col("range") * RANGES + F.col("part")).alias("threshold")))
    return budget.alias("b").join(threshold.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")), "left").select(
        "b.source", "source_size", "target", "copies", F.when(F.col("budget") <= 0, 0).otherwise(F.coalesce(
            "threshold", F.lit(RANGES * RANGES))).alias("threshold"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", result_col: str = "mix") -> DataFrame:
    """``docs`` with ``result_col``, which must be new: ``source_size`` and ``target`` in words, and ``copies`` of the document to use.

    Sources, ordered by code point with null last, get the repeating ``weights`` and share as
    many words as all documents have. No source gets more than ``max_repeats`` times its words
    and no document more copies than that; what a source cannot take goes to the others by
    weight. The choice depends only on the documents, so reruns agree. Null texts have no
    words; rows with equal id and text are chosen together. An empty table stays empty.
    """
    plan, _ = broadcast_if_bounded(plan_mix(docs, weights, max_repeats, id_col, text_col, source_col).checkpoint())
    plan = plan.alias("mix_plan")
    copies = F.col("mix_plan.copies") + (_place(f"mix_docs.{id_col}", f"mix_docs.{text_col}") < F.col(
        "mix_plan.threshold")).cast("int")
    return docs.alias("mix_docs").join(plan, F.col(f"mix_docs.{source_col}").eqNullSafe(F.col("mix_plan.source"))).select(
        "mix_docs.*", F.struct("mix_plan.source_size", "mix_plan.target", copies.alias("copies")).alias(result_col))
