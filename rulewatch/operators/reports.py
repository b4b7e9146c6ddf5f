"""Dashboard reports over the enriched documents, exposure and related filings.

Filters are ``where`` clauses on the lazy plan, so they reach the scans; only small
results (counts, top-k lists) are meant to reach a client. Ties are broken by the
remaining output columns, with NULLs last, so every listing has a total order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.operators.companies import WINDOW_MONTHS, company_exposure
from rulewatch.operators.ranking import asc, desc, number_rows, top_k, top_k_per_group
from rulewatch.session import write_parallelism

LIST_COLUMNS = [
    "document_number", "title", "document_type", "primary_agency", "publication_date", "regulatory_category",
    "affected_company_count", "related_filing_count", "ai_summary", "html_url", "abstract",
]


def filter_documents(enriched: DataFrame, category: str | None = None, doc_type: str | None = None,
                     min_companies: int = 0) -> DataFrame:
    """Optional exact category and type, and a minimum company count, joined by AND."""
    cond: Column = F.col("affected_company_count") >= F.lit(min_companies)
    if category is not None:
        cond = cond & (F.col("regulatory_category") == F.lit(category))
    if doc_type is not None:
        cond = cond & (F.col("document_type") == F.lit(doc_type))
    return enriched.where(cond)


def document_detail(enriched: DataFrame, numbers: DataFrame, col: str = "doc_number") -> DataFrame:
    """All columns of each requested document number that exists (exact match).

    Numbers are compared as data, never pasted into SQL text, so quotes are harmless.
    """
    wanted = numbers.where(F.col(col).isNotNull()).select(F.col(col).alias("document_number")).distinct()
    return enriched.join(wanted, "document_number", "left_semi")


def category_stats(enriched: DataFrame) -> DataFrame:
    """Per category: documents and summed company exposure, by document count descending."""
    return (
        enriched.groupBy("regulatory_category")
        .agg(F.count(F.lit(1)).alias("reg_count"),
             F.coalesce(F.sum("affected_company_count"), F.lit(0)).cast("bigint").alias("total_exposure"))
        .orderBy(F.desc("reg_count"), asc("regulatory_category"))
    )


def overview_kpis(filtered: DataFrame) -> DataFrame:
    """Documents, distinct categories, document-company pairs and filing rows; zeros when empty."""
    return filtered.agg(
        F.count(F.lit(1)).alias("total_regulations"),
        F.count_distinct("regulatory_category").alias("unique_categories"),
        F.coalesce(F.sum("affected_company_count"), F.lit(0)).cast("bigint").alias("companies_affected"),
        F.coalesce(F.sum("related_filing_count"), F.lit(0)).cast("bigint").alias("related_filings"),
    )


def counts_by(filtered: DataFrame, dim: str, out: str = "document_count") -> DataFrame:
    """Documents per non-NULL value of ``dim``."""
    return filtered.where(F.col(dim).isNotNull()).groupBy(dim).agg(F.count(F.lit(1)).alias(out))


def facet_values(enriched: DataFrame, dims=("regulatory_category", "document_type")) -> DataFrame:
    """Sorted distinct non-NULL values of each filter dimension, tagged with its name."""
    out = None
    for dim in dims:
        part = enriched.where(F.col(dim).isNotNull()).select(F.lit(dim).alias("facet"), F.col(dim).alias("value")).distinct()
        out = part if out is None else out.unionByName(part)
    return out.orderBy("facet", "value")


def _documents_per_category(docs: DataFrame) -> DataFrame:
    """Documents of each category, marked for broadcast: one row per category."""
    return F.broadcast(docs.where(F.col("regulatory_category").isNotNull()).groupBy("regulatory_category").agg(
        F.count(F.lit(1)).alias("_docs")))


def company_kpis(docs: DataFrame, member_rows: DataFrame, weighted: DataFrame) -> DataFrame:
    """Per ticker: exposure rows and related filing rows (0 when none), no cap.

    Rows are counted from each category's companies and documents and from filings weighted
    by their documents, so neither table is built.
    """
    e = member_rows.join(_documents_per_category(docs), "regulatory_category").groupBy("primary_ticker").agg(
        F.sum("_docs").alias("exposure_rows"))
    f = weighted.groupBy("primary_ticker").agg(F.sum("document_count").alias("filing_rows"))
    return e.join(f, "primary_ticker", "left").select(
        "primary_ticker", "exposure_rows", F.coalesce("filing_rows", F.lit(0)).alias("filing_rows"))


def list_documents(enriched: DataFrame) -> DataFrame:
    """Every document, newest first, numbered from 1, without a limit."""
    numbered = number_rows(enriched.select(*LIST_COLUMNS), [], [desc("publication_date"), asc("document_number")])
    return numbered.select("position", *LIST_COLUMNS)


AFFECTED_ORDER = ("company_name", "primary_ticker", "sec_industry_group")


def affected_companies(exposure: DataFrame, k: int = 100) -> DataFrame:
    """For every document, its first ``k`` companies by name, ticker and group."""
    ranked = top_k_per_group(exposure, ["document_number"], [asc(c) for c in AFFECTED_ORDER], k)
    return ranked.select("document_number", ranked["position"].cast("int").alias("position"), *AFFECTED_ORDER)


def affected_companies_by_category(docs: DataFrame, member_rows: DataFrame, k: int = 100) -> DataFrame:
    """``affected_companies`` without building exposure: a document's companies are those of
    its category, so rank each category's members once and join the documents."""
    ranked = top_k_per_group(member_rows, ["regulatory_category"], [asc(c) for c in AFFECTED_ORDER], k)
    return docs.select("document_number", "regulatory_category").join(ranked, "regulatory_category").select(
        "document_number", F.col("position").cast("int").alias("position"), *AFFECTED_ORDER)


def _filing_order() -> list[Column]:
    return [desc("filed_date"), asc("filing_company"), asc("form_type"), asc("primary_ticker")]


def document_filings(filings: DataFrame, k: int = 50) -> DataFrame:
    """For every document, its ``k`` latest related filings."""
    ranked = top_k_per_group(filings, ["document_number"], _filing_order(), k)
    return ranked.select("document_number", F.col("position").cast("int").alias("position"),
                         "filing_company", "form_type", "filed_date", "primary_ticker")


def document_filings_by_category_date(docs: DataFrame, pair_filings: DataFrame, k: int = 50) -> DataFrame:
    """``document_filings`` from the (category, date) filing rows: rank once per pair."""
    ranked = top_k_per_group(pair_filings, ["regulatory_category", "publication_date"], _filing_order(), k)
    return docs.select("document_number", "regulatory_category", "publication_date").join(
        ranked, ["regulatory_category", "publication_date"]).select(
        "document_number", F.col("position").cast("int").alias("position"),
        "filing_company", "form_type", "filed_date", "primary_ticker")


def company_list(docs: DataFrame, member_rows: DataFrame, k: int = 1000) -> DataFrame:
    """The first ``k`` distinct (name, ticker) pairs that any document affects, by name then ticker."""
    affected = member_rows.join(_documents_per_category(docs), "regulatory_category", "left_semi")
    head = top_k(affected.select("company_name", "primary_ticker").distinct(),
                 [asc("company_name"), asc("primary_ticker")], k)
    return head.select(F.col("position").cast("int").alias("position"), "company_name", "primary_ticker")


def company_documents(exposure: DataFrame) -> DataFrame:
    """For every ticker, all its exposure rows newest first, numbered without a limit."""
    cols = ["primary_ticker", "document_number", "regulation_title", "regulatory_category", "publication_date",
            "sec_industry_group"]
    order = [desc("publication_date"), asc("document_number"), asc("regulation_title"),
             asc("regulatory_category"), asc("sec_industry_group")]
    numbered = number_rows(exposure.select(*cols), ["primary_ticker"], order)
    return numbered.select("primary_ticker", "position", *cols[1:])


# Documents that are counted one after the other in a task.
COUNTED_TOGETHER = 50_000


def _count_documents_before(docs: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Add ``_before0``, ``_before1``, ...: how many documents of each category are listed before this one."""
    order = [desc("publication_date"), asc("document_number"), asc("title"), asc("regulatory_category")]
    numbered = number_rows(docs.where(F.col("regulatory_category").isin(list(categories))), [], order, "_n").withColumn(
        "_block", F.floor(F.col("_n") / COUNTED_TOGETHER))
    of_category = [(F.col("regulatory_category") == c).cast("bigint") for c in categories]
    in_block = Window.partitionBy("_block").orderBy("_n").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: few enough for a window over all of them.
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbered.groupBy("_block").agg(*[F.sum(one).alias(f"_sum{i}") for i, one in enumerate(of_category)]).select(
        "_block", *[F.coalesce(F.sum(f"_sum{i}").over(earlier), F.lit(0)).alias(f"_sum{i}") for i in range(len(categories))])
    counted = numbered.select("*", *[F.coalesce(F.sum(one).over(in_block), F.lit(0)).alias(f"_in_block{i}")
                                     for i, one in enumerate(of_category)])
    return counted.join(F.broadcast(blocks), "_block").select(
        *docs.columns, *[(F.col(f"_sum{i}") + F.col(f"_in_block{i}")).alias(f"_before{i}") for i in range(len(categories))])


def company_documents_by_category(docs: DataFrame, member_rows: DataFrame) -> DataFrame:
    """``company_documents`` without sorting exposure; ``docs`` has one row per document.

    A ticker lists all documents of its categories. So a row's position follows from the number of
    documents of each category before its own, times the rows that the ticker has in that
    category. Only documents are sorted, and exposure rows are never moved.
    """
    spark = docs.sparkSession
    categories = [r[0] for r in member_rows.select("regulatory_category").distinct().collect()]  # at most ten
    before = _count_documents_before(docs.select("document_number", "title", "regulatory_category", "publication_date"),
                                     categories)
    held = member_rows.groupBy("primary_ticker").agg(*[
        F.count_if(F.col("regulatory_category") == c).alias(f"_held{i}") for i, c in enumerate(categories)])
    in_category = Window.partitionBy("primary_ticker", "regulatory_category").orderBy(asc("sec_industry_group"))
    members = member_rows.withColumn("_nth", F.row_number().over(in_category)).join(held, "primary_ticker")
    # The explicit count keeps the few documents spread out: each becomes a row per company.
    rows = company_exposure(before.repartition(write_parallelism(spark), "document_number"), members, keep=[
        "_nth", *[f"{c}{i}" for i in range(len(categories)) for c in ("_before", "_held")]])
    position = F.col("_nth").cast("bigint")
    for i in range(len(categories)):
        position = position + F.col(f"_before{i}") * F.col(f"_held{i}")
    return rows.select("primary_ticker", position.alias("position"), "document_number", "regulation_title",
                       "regulatory_category", "publication_date", "sec_industry_group")


def company_filings(filings: DataFrame, k: int = 50) -> DataFrame:
    """For every ticker, its ``k`` latest related filings with the document they relate to."""
    order = [desc("filed_date"), asc("document_number"), asc("regulation_title"), asc("form_type"),
             asc("filing_company")]
    ranked = top_k_per_group(filings.where(F.col("primary_ticker").isNotNull()), ["primary_ticker"], order, k)
    return ranked.select("primary_ticker", F.col("position").cast("int").alias("position"), "document_number",
                         "regulation_title", "form_type", "filed_date", "filing_company")


def company_filings_by_day(docs: DataFrame, weighted: DataFrame, k: int = 50, months: int = WINDOW_MONTHS) -> DataFrame:
    """``company_filings`` without building related filings.

    Each weighted filing stands for at least one row, so a ticker's ``k`` latest rows come from
    its ``k`` latest filings and those of the same day as the last of them; and of the documents
    that a day's filings relate to, only the first ``k`` by number can appear.
    """
    by_date = Window.partitionBy("primary_ticker").orderBy(F.desc("filed_date"))
    latest = weighted.withColumn("_rank", F.rank().over(by_date)).where(F.col("_rank") <= k)
    days = latest.select("regulatory_category", "filed_date").distinct().withColumn(
        "publication_date", F.explode(F.sequence(F.add_months("filed_date", -months - 1), F.add_months("filed_date", months + 1))))
    in_window = F.col("filed_date").between(F.add_months("publication_date", -months), F.add_months("publication_date", months))
    first = top_k_per_group(docs.select("document_number", F.col("title").alias("regulation_title"), "regulatory_category",
                                        "publication_date"),
                            ["regulatory_category", "publication_date"], [asc("document_number")], k, "_nth").drop("_nth")
    first = top_k_per_group(days.where(in_window).join(first, ["regulatory_category", "publication_date"]),
                            ["regulatory_category", "filed_date"], [asc("document_number")], k, "_nth")
    return company_filings(latest.join(first, ["regulatory_category", "filed_date"]), k)


def high_impact_documents(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents affecting the most companies; ties to the newest, then number."""
    cols = ["document_number", "title", "regulatory_category", "document_type", "publication_date",
            "affected_company_count", "related_filing_count"]
    head = top_k(enriched.select(*cols), [desc("affected_company_count"), desc("publication_date"),
                                         asc("document_number")], k)
    return head.select(F.col("position").cast("int").alias("position"), *cols)


def top_companies(exposure: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` (name, ticker) groups exposed to the most distinct documents."""
    groups = exposure.groupBy("company_name", "primary_ticker").agg(
        F.count_distinct("document_number").alias("regulation_count"),
        F.count_distinct("regulatory_category").alias("category_count"),
    )
    head = top_k(groups, [desc("regulation_count"), asc("company_name"), asc("primary_ticker")], k)
    return head.select(F.col("position").cast("int").alias("position"), "company_name", "primary_ticker",
                       "regulation_count", "category_count")


def top_companies_by_category(docs: DataFrame, member_rows: DataFrame, k: int = 15) -> DataFrame:
    """``top_companies`` without building exposure.

    Each document has one category, so a (name, ticker) group's distinct documents are
    the documents of its distinct categories, and its categories are those holding at
    least one document.
    """
    groups = (
        member_rows.select("company_name", "primary_ticker", "regulatory_category").distinct()
        .join(_documents_per_category(docs), "regulatory_category")
        .groupBy("company_name", "primary_ticker")
        .agg(F.sum("_docs").cast("bigint").alias("regulation_count"),
             F.count(F.lit(1)).alias("category_count"))
    )
    head = top_k(groups, [desc("regulation_count"), asc("company_name"), asc("primary_ticker")], k)
    return head.select(F.col("position").cast("int").alias("position"), "company_name", "primary_ticker",
                       "regulation_count", "category_count")


def ticker_exposure_by_category(docs: DataFrame, member_rows: DataFrame, weighted: DataFrame) -> DataFrame:
    """Per ticker and regulatory category: distinct documents exposing the ticker and its
    related filing rows (0 when none); the breakdown behind a company page."""
    keys = ["primary_ticker", "regulatory_category"]
    e = member_rows.select(*keys).distinct().join(_documents_per_category(docs), "regulatory_category")
    f = weighted.groupBy(*keys).agg(F.sum("document_count").alias("filing_rows"))
    return e.join(f, keys, "left").select(*keys, F.col("_docs").alias("documents"),
                                          F.coalesce("filing_rows", F.lit(0)).alias("filing_rows"))
