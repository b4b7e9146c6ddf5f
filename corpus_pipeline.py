"""Turn a table of documents into token files for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns what the next one works on; ``run``
applies them in order and stores each result. ``folder`` holds the tables that stages learn
from or compare with: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.llm import decontamination, ngram_join, source_mix, token_files, toxicity
from rulewatch.llm.labelled_sample import labelled_texts
from rulewatch.session import run_dir
from rulewatch.sources.tables import read_table


# Matching words from which on a benchmark hit is taken for a leak.
CHANCE_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learned from ``labels`` does not find toxic."""
    labelled = labelled_texts(docs, read_table(spark, folder, "labels"), "toxic")
    scored = toxicity.score(docs, toxicity.fit(labelled), result_col="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 of their 5-word shingles.

    The one with the smallest id stays. A row is known by a 64-bit hash of its id and text, so ids
    may be missing or shared by different texts; rows that agree in both stay once.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    linked = ngram_join.group_similar(rows, id_col="_row").where("n_shingles > 0").groupBy("_row").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("times"))
    stored = run_dir(spark, "near-copies")
    linked.join(rows.groupBy("_row").agg(F.min("doc_id").alias("doc_id")), "_row").write.parquet(f"{stored}/groups")
    groups = spark.read.parquet(f"{stored}/groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row", F.lit(True).alias("kept"))
    # Stored, so that its size is known and a small table is sent to the texts, not the texts to it.
    groups.join(kept, "_row", "left").where("kept is null or times > 1").select(
        "_row", F.col("kept").isNotNull().alias("repeated")).write.parquet(f"{stored}/marked")
    marked = spark.read.parquet(f"{stored}/marked")
    repeated = rows.join(marked.where("repeated"), "_row", "left_semi").dropDuplicates(["_row"])
    return rows.join(marked, "_row", "left_anti").unionByName(repeated).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.

    Fewer than ``CHANCE_WORDS`` matching words, as all hits of shorter items have, can be chance and
    remove nothing.
    """
    hits = decontamination.with_benchmark_hits(docs, read_table(spark, folder, "benchmark"), hits_col="_hits")
    return hits.where(~F.exists("_hits", lambda hit: hit["matches"] >= CHANCE_WORDS)).drop("_hits")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their share of all words."""
    mixed = source_mix.mix_sources(docs, result_col="_mix")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_mix.copies")))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return each document's ids as read back from them."""
    path = run_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``; each stage's result is stored and read again."""
    stored = run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
