"""Shared building blocks for the named jobs: the document layers read from a table folder.

Each function takes a session and the folder holding the stored tables and returns a
lazy DataFrame; nothing here collects data to the driver. Silver and the document view are
stored by the first job that needs them and read by all later ones, until the landed pages or
the code that builds them change.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.functions import json_fields, text
from rulewatch.operators import documents as D
from rulewatch.operators import enrich as E
from rulewatch.plans.refresh import stored_or_built
from rulewatch.session import job_dir
from rulewatch.sources.tables import FEED_PAGES, read_feed_pages, table_state


def bronze(spark: SparkSession, root: str, wrap_bare: bool = False) -> DataFrame:
    """Lenient bronze rows with lineage columns."""
    return D.bronze_with_lineage(read_feed_pages(spark, root), wrap_bare=wrap_bare)


def _stored_layer(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A layer made from the landed pages, read from its lasting folder while that is current."""
    code = "".join(inspect.getsource(module) for module in (D, E, json_fields, text))
    state = f"{table_state(spark, root, FEED_PAGES)}:{hashlib.sha256(code.encode()).hexdigest()}"
    return stored_or_built(spark, job_dir(spark, name, root), state, build)


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows (bronze plus enrichment) with lineage columns, from the stored table."""
    return _stored_layer(spark, root, "silver", lambda: E.enrich_documents(bronze(spark, root)))


def silver_columns(df: DataFrame) -> DataFrame:
    return df.select(*D.BRONZE_COLUMNS, "agency_name", "summary", "extracted_entities", "primary_topic")


def gold(spark: SparkSession, root: str) -> DataFrame:
    return D.gold_rollup(silver(spark, root))


def document_view(spark: SparkSession, root: str) -> DataFrame:
    """The current document view with the kept delivery's PDF link as ``_pdf_url``, from the stored table."""
    return _stored_layer(spark, root, "current-documents", lambda: D.document_view(silver(spark, root)))


def public_view(df: DataFrame) -> DataFrame:
    return df.select(*D.DOCUMENT_VIEW_COLUMNS)


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """Search corpus: the silver row that the document view keeps, per document."""
    cols = ["document_number", "title", "abstract", "summary", "agency_name", "regulation_type", "primary_topic",
            "publication_date"]
    # Project first so the entity extraction, which the corpus does not carry, is pruned.
    latest = D.latest_per_document(silver(spark, root).select(*cols, *D.LINEAGE_COLUMNS, "_ingested_at"))
    return latest.select(*cols)


def ensure_date(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.col(name).cast("date"))


class CompanyInputs:
    """The documents and company tables of one folder, with the shared derived frames.

    Attributes are lazy DataFrames: ``docs`` (current document view), ``reference``
    (industry reference), ``members`` (category, group and ticker-bearing company) and
    ``reports`` (the report index, narrowed to used columns).
    """

    def __init__(self, spark: SparkSession, root: str):
        from rulewatch.operators import companies as C
        from rulewatch.sources.tables import read_company_tables

        self.spark = spark
        self.root = root
        self.docs = document_view(spark, root)
        self.companies, self.characteristics, self.reports = read_company_tables(spark, root)
        self.reference = C.industry_reference(self.characteristics)
        self.members = C.members(self.reference, self.characteristics, self.companies)

    def exposure(self) -> DataFrame:
        from rulewatch.operators import companies as C
        return C.company_exposure(self.docs, self.members)

    def pair_filings(self) -> DataFrame:
        from rulewatch.operators import companies as C
        return C.category_date_filings(self.docs, self.members, self.reports)

    def related_filings(self) -> DataFrame:
        from rulewatch.operators import companies as C
        return C.related_filings_by_month(self.docs, self.members, self.reports)

    def company_stats(self) -> DataFrame:
        from rulewatch.operators import companies as C
        return C.company_stats_by_category(self.docs, self.members)

    def weighted_filings(self) -> DataFrame:
        from rulewatch.operators import companies as C
        return C.weighted_filings(self.docs, self.members, self.reports)

    def filing_counts(self) -> DataFrame:
        from rulewatch.operators import companies as C
        return C.filing_counts_by_category_date(self.docs, C.daily_filings(self.members, self.reports))

    def filing_stats(self) -> DataFrame:
        from rulewatch.operators import companies as C
        return C.filing_stats_by_category_date(self.docs, self.filing_counts())

    def document_impact(self) -> DataFrame:
        from rulewatch.operators import companies as C
        return C.document_impact_by_category(self.docs, self.members, self.filing_counts())
