"""API-shaped JSON pages: reading landed response files and building pages from rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.operators.ranking import asc, number_rows

PAGE_SIZE = 100


def read_json_pages(spark: SparkSession, folder: str, load_time: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Read a folder of JSON response files into landing rows and a quarantine.

    Returns ``(landed, quarantine)``: landed rows carry ``raw_json`` (the file text),
    ``_ingested_at`` (``load_time``, default now) and ``_source_file`` (the path relative
    to ``folder``); files that are not valid JSON go to the quarantine by path.
    """
    base = spark._jvm.org.apache.hadoop.fs.Path(folder)
    prefix = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(base).toString().rstrip("/") + "/"
    when = F.lit(load_time).cast("timestamp_ntz") if load_time is not None else F.localtimestamp()
    files = (spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
             .select(F.col("value").alias("raw_json"), F.col("_metadata.file_path").alias("_path")))
    files = files.withColumn("_source_file", F.regexp_replace(F.col("_path"), "^" + _quote(prefix), "")).drop("_path")
    valid = F.try_parse_json("raw_json").isNotNull()
    landed = files.where(valid).select("raw_json", when.alias("_ingested_at"), "_source_file")
    quarantine = files.where(~valid).select("_source_file", F.lit("invalid_json").alias("reason"))
    return landed, quarantine


def _quote(s: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in s)


def rows_to_pages(view: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Turn document-view rows into API-shaped pages of at most ``page_size`` documents.

    Rows are ordered by ``document_number`` (code-point order); page p holds rows
    p*size+1 to p*size+size. Each page is ``{"results": [...]}`` with the API's keys.
    """
    numbered = number_rows(view, [], [asc("document_number")], "_pos")
    doc = F.struct(
        F.col("document_number"), F.col("title"), F.col("abstract"),
        F.col("document_type").alias("type"),
        F.date_format("publication_date", "yyyy-MM-dd").alias("publication_date"),
        F.when(F.col("primary_agency").isNotNull(), F.array(F.struct(F.col("primary_agency").alias("name"))))
        .otherwise(F.array().cast("array<struct<name:string>>")).alias("agencies"),
        F.col("html_url"),
    )
    pages = (numbered.withColumn("page", F.floor((F.col("_pos") - 1) / page_size).cast("bigint"))
             .groupBy("page")
             .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.struct(F.col("_pos"), doc.alias("d")))).alias("_docs")))
    return pages.select("page", "n", F.to_json(F.struct(F.transform("_docs", lambda x: x["d"]).alias("results"))).alias("raw_json"))


def land_raw(raw: DataFrame, path: str, ingested_at: dt.datetime | None = None) -> None:
    """Append landed rows to the landing table at ``path``; never updates or deletes.

    ``_ingested_at`` defaults to the load time when the rows carry none (or NULL), and a
    missing ``_source_file`` stays NULL. Duplicates are kept: the landing table records
    every delivery.
    """
    when = F.lit(ingested_at).cast("timestamp_ntz") if ingested_at is not None else F.localtimestamp()
    ts = F.coalesce(F.col("_ingested_at"), when) if "_ingested_at" in raw.columns else when
    source = F.col("_source_file") if "_source_file" in raw.columns else F.lit(None).cast("string")
    rows = raw.select(F.col("raw_json").cast("string").alias("raw_json"), ts.alias("_ingested_at"),
                      source.alias("_source_file"))
    rows.write.mode("append").parquet(path)
