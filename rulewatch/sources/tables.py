"""Readers for the stored input tables.

Each table is Parquet at ``<root>/<name>.parquet`` (a file or a folder). Readers select
only the columns a job needs so the scan's ``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_PAGES = "feed_pages"
COMPANY_INDEX = "company_index"
COMPANY_CHARACTERISTICS = "company_characteristics"
REPORT_INDEX = "report_index"
PDF_FILES = "pdf_files"
ABSTRACT_EMBEDDINGS = "abstract_embeddings"
SEARCH_REQUESTS = "search_requests"
QUESTIONS = "questions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one stored table, optionally narrowed to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def table_state(spark: SparkSession, root: str, name: str) -> str:
    """A fingerprint of a stored table's files: it changes when one is added, removed or rewritten.

    Only file metadata is read, no column.
    """
    files = spark.read.parquet(table_path(root, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    count, total = files.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    return f"{count}:{total}"


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than the cluster has cores.

    Parsing and enriching pages is CPU-heavy and narrow, so a small table stored as one
    file would otherwise run in a single task. A large input already has many splits
    and is returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """The landing table: ``raw_json``, ``_ingested_at``, ``_source_file``."""
    return spread_small_input(read_table(spark, root, FEED_PAGES, ["raw_json", "_ingested_at", "_source_file"]))


def read_company_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Company index, company characteristics and report index, with the used columns only."""
    companies = read_table(spark, root, COMPANY_INDEX,
                           ["company_id", "company_name", "primary_ticker", "primary_exchange_code", "cik"])
    characteristics = read_table(spark, root, COMPANY_CHARACTERISTICS, ["company_id", "relationship_type", "value"])
    reports = spread_small_input(read_table(spark, root, REPORT_INDEX,
                         ["cik", "company_name", "form_type", "filed_date", "fiscal_year", "fiscal_period"]))
    return companies, characteristics, reports
