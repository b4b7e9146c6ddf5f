"""Named metrics over one base table, grouped by any allowed dimensions under a filter.

A metric set is a table with declared dimensions and named aggregate columns. Distinct
counts are always computed from the base rows at the requested grain (they do not add
up across groups), so one ``groupBy().agg()`` over the base table serves every request.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MetricSet:
    """Dimensions a caller may group by and metrics it may ask for, by name."""

    dimensions: tuple[str, ...]
    metrics: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    def query(self, base: DataFrame, dims: Sequence[str] = (), metrics: Sequence[str] | None = None,
              where: Column | None = None) -> DataFrame:
        unknown = [d for d in dims if d not in self.dimensions]
        if unknown:
            raise ValueError(f"unknown dimensions {unknown}; allowed: {list(self.dimensions)}")
        names = list(metrics) if metrics is not None else list(self.metrics)
        missing = [m for m in names if m not in self.metrics]
        if missing:
            raise ValueError(f"unknown metrics {missing}; allowed: {list(self.metrics)}")
        rows = base.where(where) if where is not None else base
        aggs = [self.metrics[m]().alias(m) for m in names]
        return rows.groupBy(*dims).agg(*aggs) if dims else rows.agg(*aggs)


# Over the gold rollup.
REGULATION_METRICS = MetricSet(
    dimensions=("publication_date", "regulation_type", "agency_name", "primary_topic"),
    metrics={
        "total_regulations": lambda: F.sum("regulation_count").cast("bigint"),
        "unique_agencies": lambda: F.count_distinct("agency_name"),
    },
)

# Over company exposure.
EXPOSURE_METRICS = MetricSet(
    dimensions=("regulation_title", "regulatory_category", "publication_date", "company_name",
                "primary_ticker", "primary_exchange_code", "sec_industry_group"),
    metrics={
        "company_count": lambda: F.count_distinct("company_id"),
        "regulation_count": lambda: F.count_distinct("document_number"),
    },
)

# Over related filings.
FILING_METRICS = MetricSet(
    dimensions=("regulation_title", "regulatory_category", "regulation_date", "filing_company",
                "form_type", "filed_date", "fiscal_year", "primary_ticker"),
    metrics={
        "filing_count": lambda: F.count(F.lit(1)),
        "company_count": lambda: F.count_distinct("cik"),
    },
)


def regulation_metrics(gold: DataFrame, dims: Sequence[str] = ("regulation_type", "primary_topic"),
                       metrics: Sequence[str] | None = None, where: Column | None = None) -> DataFrame:
    """Total regulations and distinct agencies over the rollup."""
    return REGULATION_METRICS.query(gold.drop("regulations") if "regulations" in gold.columns else gold,
                                    dims, metrics, where)


def exposure_metrics(exposure: DataFrame, dims: Sequence[str] = ("regulatory_category", "sec_industry_group"),
                     metrics: Sequence[str] | None = None, where: Column | None = None) -> DataFrame:
    """Distinct companies and distinct documents over exposure rows."""
    return EXPOSURE_METRICS.query(exposure, dims, metrics, where)


def filing_metrics(filings: DataFrame, dims: Sequence[str] = ("form_type", "fiscal_year"),
                   metrics: Sequence[str] | None = None, where: Column | None = None) -> DataFrame:
    """Filing rows and distinct filers over related filings."""
    return FILING_METRICS.query(filings, dims, metrics, where)


# Relative standard deviation for the HyperLogLog++ sketches; 1% keeps estimates well
# inside a 5% error bound while each sketch stays a few kilobytes.
APPROX_RSD = 0.01


def exposure_metrics_by_group(docs: DataFrame, member_rows: DataFrame) -> DataFrame:
    """``exposure_metrics`` by category and industry group, without building exposure.

    Every document of a category is exposed to all of the category's companies.
    """
    documents = docs.groupBy("regulatory_category").agg(F.count(F.lit(1)).alias("regulation_count"))
    companies = member_rows.groupBy("regulatory_category", "sec_industry_group").agg(
        F.count_distinct("company_id").alias("company_count"))
    return companies.join(F.broadcast(documents), "regulatory_category").select(  # one row per category
        "regulatory_category", "sec_industry_group", "company_count", "regulation_count")


def filing_metrics_by_form(weighted: DataFrame) -> DataFrame:
    """``filing_metrics`` by form type and fiscal year from filings weighted by their documents."""
    return weighted.groupBy("form_type", "fiscal_year").agg(
        F.sum("document_count").alias("filing_count"), F.count_distinct("cik").alias("company_count"))


def approx_exposure_metrics(docs: DataFrame, member_rows: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per category, estimated distinct companies and documents (mergeable HLL++ sketches)."""
    documents = docs.groupBy("regulatory_category").agg(
        F.approx_count_distinct("document_number", rsd).alias("approx_regulation_count"))
    companies = member_rows.groupBy("regulatory_category").agg(
        F.approx_count_distinct("company_id", rsd).alias("approx_company_count"))
    return companies.join(F.broadcast(documents), "regulatory_category")  # one row per category


def approx_filing_metrics(weighted: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per form type, exact related filing rows and estimated distinct filers, from weighted filings."""
    return weighted.groupBy("form_type").agg(
        F.sum("document_count").alias("filing_count"),
        F.approx_count_distinct("cik", rsd).alias("approx_company_count"),
    )


def agency_activity(gold: DataFrame) -> DataFrame:
    """Per agency and publication month: regulations, distinct types and distinct topics.

    Reads the rollup without its document lists; NULL agency and NULL date form groups of
    their own. Distinct counts are taken at this grain from the rollup's key columns.
    """
    return (
        gold.select("agency_name", F.trunc("publication_date", "month").alias("publication_month"),
                    "regulation_type", "primary_topic", "regulation_count")
        .groupBy("agency_name", "publication_month")
        .agg(F.sum("regulation_count").cast("bigint").alias("total_regulations"),
             F.count_distinct("regulation_type").alias("document_types"),
             F.count_distinct("primary_topic").alias("topics"))
    )
