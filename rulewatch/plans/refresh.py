"""Batch refresh jobs that write the stored tables, each replacing its previous version.

Every table is written once per run and later steps read the written copy, so model
backends run once per row and lineage stays short. A rerun on the same input leaves identical
tables.

A table's folder holds two copies, and a refresh overwrites the older one. The new copy counts once
it is complete: until then, and after a refresh that failed, ``read_stored`` gives the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.operators import companies as C
from rulewatch.operators import documents as D
from rulewatch.operators import enrich as E
from rulewatch.operators import search as S
from rulewatch.session import write_parallelism
from rulewatch.sources.tables import read_company_tables, read_feed_pages


COPIES = ("copy-a", "copy-b")


def _complete_copies(spark: SparkSession, path: str) -> list[str]:
    """The completely written copies of a stored table, oldest first."""
    found = []
    for copy in COPIES:
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{copy}/_SUCCESS")
        store = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if store.exists(mark):
            found.append((store.getFileStatus(mark).getModificationTime(), copy))
    return [copy for _, copy in sorted(found)]


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The last complete copy of the table that ``materialize`` keeps at ``path``."""
    copies = _complete_copies(spark, path)
    if not copies:
        raise FileNotFoundError(f"no complete table in {path}")
    return spark.read.parquet(f"{path}/{copies[-1]}")


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table stored at ``path`` by ``df`` and return the written table.

    The copy that readers use now stays as it is until the next refresh.
    """
    current = _complete_copies(df.sparkSession, path)[-1:]
    target = f"{path}/{next(copy for copy in COPIES if copy not in current)}"
    if partition_by:
        # Cluster rows by the partition columns so each folder gets one file per task slice.
        df = df.repartition(write_parallelism(df.sparkSession), *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def stored_or_built(spark: SparkSession, path: str, state: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table stored at ``path`` if it was built from ``state``; otherwise it is built and stored first.

    ``state`` stands for everything the table depends on, such as ``tables.table_state`` of its
    input; it is kept in a column that readers don't see. One job at a time may build a table.
    """
    if _complete_copies(spark, path):
        stored = read_stored(spark, path)
        first = stored.select("_state").first()
        if first and first[0] == state:
            return stored.drop("_state")
    return materialize(build().withColumn("_state", F.lit(state)), path).drop("_state")


def refresh_regulation_layers(spark: SparkSession, root: str, out: str, **backends) -> DataFrame:
    """Landed pages to bronze, silver and gold tables under ``out``; returns gold.

    Rows that yield no documents go to ``quarantine``; documents whose publication date
    was invalid (kept with a NULL date) go to ``quarantine_dates``.
    """
    raw = read_feed_pages(spark, root)
    materialize(D.quarantine_pages(raw), f"{out}/quarantine")
    flagged = materialize(D.bronze_with_lineage(raw, with_date_flag=True), f"{out}/bronze_flagged")
    materialize(D.invalid_dates(flagged), f"{out}/quarantine_dates")
    bronze = materialize(flagged.drop("_bad_date", "_date_text"), f"{out}/bronze")
    silver = materialize(E.enrich_documents(bronze, **backends), f"{out}/silver")
    gold = materialize(D.gold_rollup(silver), f"{out}/gold", ["publication_date"])
    return gold.select("publication_date", "regulation_type", "primary_topic", "agency_name", "regulation_count",
                       "regulations")


def refresh_company_tables(spark: SparkSession, root: str, silver: DataFrame, out: str) -> DataFrame:
    """Industry reference, exposure, related filings and enriched documents under ``out``.

    Counts on the enriched table equal those of the written exposure and filings tables, but are taken
    per category and date, so that these tables need not be read and shuffled again.
    """
    companies, characteristics, reports = read_company_tables(spark, root)
    docs = materialize(D.document_view(silver), f"{out}/document_view")
    reference = materialize(C.industry_reference(characteristics), f"{out}/industry_reference")
    members = C.members(reference, characteristics, companies)
    materialize(C.company_exposure(docs, members), f"{out}/company_exposure")
    materialize(C.related_filings_by_month(docs, members, reports), f"{out}/related_filings")
    filing_counts = C.filing_counts_by_category_date(docs, C.daily_filings(members, reports))
    enriched = C.document_impact_by_category(docs, members, filing_counts)
    return materialize(enriched, f"{out}/enriched_documents")


def refresh_search_index(spark: SparkSession, silver: DataFrame, out: str) -> DataFrame:
    """Rebuild the search corpus and term table under ``out``; returns the terms."""
    latest = D.latest_per_document(silver.select(*S.CORPUS_COLUMNS, *D.LINEAGE_COLUMNS, "_ingested_at"))
    corpus = materialize(latest.select(*S.CORPUS_COLUMNS), f"{out}/search_corpus")
    return materialize(S.term_counts(corpus), f"{out}/search_terms")
