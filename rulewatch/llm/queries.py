"""Jobs over a folder of stored tables, each taking ``(spark, folder)``.

They read ``documents``, ``labels``, ``benchmark`` and ``pages`` whole and return one row for
each, unless said otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.llm import (decontamination, language_id, ngram_join, phrases, quality_model, quality_rules,
                           source_mix, substring_dedup, token_counts, token_files, toxicity, url_filters)
from rulewatch.llm.labelled_sample import labelled_texts
from rulewatch.session import run_dir
from rulewatch.sources.tables import read_table

# Which URLs may be used: verdict, host and path of each rule.
URL_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/"))


def _fold(folds: int) -> Column:
    """The fold of a document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what is left."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document, linked by a similarity of 0.9 of their 3-word shingles."""
    return ngram_join.group_similar(read_table(spark, folder, "documents", ["doc_id", "text"]), 3, 90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, learned from three of four folds."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    model = language_id.fit(docs.where(_fold(4) != 2))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items: one row each, with the items."""
    hits = decontamination.with_benchmark_hits(read_table(spark, folder, "documents", ["doc_id", "text"]),
                                               read_table(spark, folder, "benchmark"))
    found = F.col("benchmark_hits")
    return hits.where(F.size(found) > 0).select(
        "doc_id", F.array_sort(F.array_distinct(found["item_id"])).alias("item_ids"),
        F.array_max(found["matches"]).alias("longest_match"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from four of five folds."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0)
    scored = toxicity.score(docs, toxicity.fit(labelled_texts(docs, labels, "toxic")), result_col="score")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from two of three folds."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels").where(_fold(3) != 1)
    scored = quality_model.score(docs, quality_model.fit(labelled_texts(docs, labels, "quality")), result_col="score")
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and describe what is read back from them."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents", ["doc_id", "text"]), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measurements of each document and whether the current rules keep it, from the stored ledger."""
    stored = run_dir(spark, "rule-ledger")
    quality_rules.measure(read_table(spark, folder, "documents", ["doc_id", "text"])).write.parquet(stored)
    ledger = spark.read.parquet(stored)
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_rules.fails(quality_rules.POLICIES["base"]).alias("base_failed"),
                         (~quality_rules.fails(quality_rules.POLICIES["v1"])).alias("kept"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    mixed = source_mix.mix_sources(docs).withColumn("size", source_mix.count_words(F.col("text")))
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target",
                        (F.col("size") * F.col("mix.copies")).alias("taken"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    rules = token_counts.prove(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = token_counts.with_token_counts(read_table(spark, folder, "documents", ["doc_id", "text"]), rules)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    found = phrases.collocations(read_table(spark, folder, "documents", ["lang", "text"]))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's URL is allowed."""
    return url_filters.judge_pages(read_table(spark, folder, "pages"), URL_RULES)
