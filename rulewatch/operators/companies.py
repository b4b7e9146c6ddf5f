"""The company half: industry categories, exposure of companies to documents, and the
filings they made around each document's publication.

Two facts shape the plans:

* A document reaches companies only through its regulatory category, of which there
  are at most ten. So the company side is first reduced to ``members`` (one row per
  category, industry group and ticker-bearing company; the size of the company
  universe, not of the feed), which is broadcast after a size check into the documents.
* A document's filings depend only on its category and publication date. So filings get
  their category first and then meet its documents by publication month.
  Where only counts are wanted, not even that: ``documents_near`` says how many documents
  of a category were published around each day, so each filing is read once and weighted.

The filing interval join keys on (padded CIK, publication month): each filing is
offered to the seven publication months whose +/-3-month window can hold it, and the
exact bounds are a residual filter. A filer holding a large share of all filings is
thereby spread over many months instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.text import INDUSTRY_RULES, OTHER_CATEGORY, categorize
from rulewatch.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded, few_key_join
from rulewatch.session import write_parallelism

INDUSTRY_GROUP = "sec_industry_group"
# Filing forms that count as related filings.
RELATED_FORMS: tuple[str, ...] = ("8-K", "10-K", "10-Q")
WINDOW_MONTHS = 3

EXPOSURE_COLUMNS = [
    "document_number", "regulation_title", "regulatory_category", "publication_date", "company_id",
    "company_name", "primary_ticker", "primary_exchange_code", "cik", "sec_industry_group",
]
FILING_COLUMNS = [
    "document_number", "regulation_title", "regulatory_category", "regulation_date", "cik",
    "filing_company", "form_type", "filed_date", "fiscal_year", "fiscal_period", "primary_ticker",
]


def _case_sql(col: str, rules=INDUSTRY_RULES) -> str:
    arms = []
    for category, needles in rules:
        cond = " OR ".join(f"lower({col}) LIKE '%{n}%'" for n in needles)
        arms.append(f"WHEN {cond} THEN '{category}'")
    return "CASE " + " ".join(arms) + f" ELSE '{OTHER_CATEGORY}' END"


# Reference SQL (DuckDB) for the industry reference over company_characteristics.
INDUSTRY_REFERENCE_SQL = f"""
SELECT regulatory_category, sec_industry_group, company_count FROM (
  SELECT {_case_sql("value")} AS regulatory_category, value AS sec_industry_group,
         count(DISTINCT company_id) AS company_count
  FROM company_characteristics
  WHERE relationship_type = '{INDUSTRY_GROUP}'
  GROUP BY value
) WHERE regulatory_category <> '{OTHER_CATEGORY}'
"""

# Reference SQL (DuckDB) for the category of every industry-group value.
CATEGORIZE_INDUSTRY_SQL = f"""
SELECT sec_industry_group, {_case_sql("sec_industry_group")} AS regulatory_category
FROM (SELECT DISTINCT value AS sec_industry_group FROM company_characteristics
      WHERE relationship_type = '{INDUSTRY_GROUP}')
"""


def industry_rows(characteristics: DataFrame) -> DataFrame:
    """Characteristics rows naming an industry group (exact relationship type)."""
    return characteristics.where(F.col("relationship_type") == INDUSTRY_GROUP)


def categorize_industry(characteristics: DataFrame, rules=INDUSTRY_RULES) -> DataFrame:
    """Each distinct industry-group value (NULL included) with its regulatory category."""
    values = industry_rows(characteristics).select(F.col("value").alias("sec_industry_group")).distinct()
    return values.withColumn("regulatory_category", categorize("sec_industry_group", rules))


def industry_reference(characteristics: DataFrame, rules=INDUSTRY_RULES) -> DataFrame:
    """Distinct companies per industry group and category, groups mapped to Other dropped."""
    return (
        industry_rows(characteristics)
        .groupBy(F.col("value").alias("sec_industry_group"))
        .agg(F.count_distinct("company_id").alias("company_count"))
        .withColumn("regulatory_category", categorize("sec_industry_group", rules))
        .where(F.col("regulatory_category") != OTHER_CATEGORY)
        .select("regulatory_category", "sec_industry_group", "company_count")
    )


def sorted_industry_reference(reference: DataFrame) -> DataFrame:
    """Listing order: category ascending, then company count descending."""
    return reference.orderBy("regulatory_category", F.desc("company_count"), "sec_industry_group")


def members(reference: DataFrame, characteristics: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per (category, group, company) with a ticker; repeated characteristics repeat.

    Sized by the company universe: it does not grow with the document feed.
    """
    groups = reference.select("regulatory_category", "sec_industry_group")
    links = industry_rows(characteristics).select("company_id", F.col("value").alias("sec_industry_group"))
    listed = companies.where(F.col("primary_ticker").isNotNull()).select(
        "company_id", "company_name", "primary_ticker", "primary_exchange_code", "cik")
    return groups.join(links, "sec_industry_group").join(listed, "company_id")


def company_exposure(docs: DataFrame, member_rows: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                     keep: Sequence[str] = ()) -> DataFrame:
    """One row per document, company and industry group of the document's category.

    ``keep`` names further columns of either side to carry along.
    """
    d = docs.where(F.col("regulatory_category").isNotNull()).select(
        "document_number", F.col("title").alias("regulation_title"), "regulatory_category", "publication_date",
        *[c for c in keep if c in docs.columns])
    joined = few_key_join(d, member_rows, ["regulatory_category"], salt_of="company_id",
                          max_rows=max_broadcast_rows)
    return joined.select(*EXPOSURE_COLUMNS, *keep)


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def related_reports(reports: DataFrame, forms: Sequence[str] = RELATED_FORMS) -> DataFrame:
    """Reports of the related forms with the 10-character padded CIK used to match."""
    return (
        reports.where(F.col("form_type").isin(list(forms)) & F.col("cik").isNotNull() & F.col("filed_date").isNotNull())
        .select(F.lpad("cik", 10, "0").alias("_cik10"), "cik", F.col("company_name").alias("filing_company"),
                "form_type", "filed_date", "fiscal_year", "fiscal_period")
    )


def window_join(anchors: DataFrame, reports: DataFrame, anchor_cik: str, anchor_date: str,
                months: int = WINDOW_MONTHS, forms: Sequence[str] = RELATED_FORMS) -> DataFrame:
    """Pair anchor rows with reports of the same padded CIK filed within +/- ``months``
    calendar months of the anchor date (both ends included, month ends clamped).

    Equi-join on (CIK, anchor month) plus a residual between-filter, never a cartesian.
    """
    r = related_reports(reports, forms)
    r = r.withColumn("_month", F.explode(F.sequence(_month_index("filed_date") - months,
                                                    _month_index("filed_date") + months)))
    a = anchors.where(F.col(anchor_cik).isNotNull() & F.col(anchor_date).isNotNull()).withColumn(
        "_month", _month_index(anchor_date))
    cond = [
        a[anchor_cik] == r["_cik10"],
        a["_month"] == r["_month"],
        r["filed_date"] >= F.add_months(a[anchor_date], -months),
        r["filed_date"] <= F.add_months(a[anchor_date], months),
    ]
    return a.join(r, cond).drop(a["_month"]).drop(r["_month"]).drop("_cik10")


def related_filings(exposure: DataFrame, reports: DataFrame, months: int = WINDOW_MONTHS,
                    forms: Sequence[str] = RELATED_FORMS) -> DataFrame:
    """Every exposure row paired with its company's related filings around publication."""
    e = exposure.select("document_number", "regulation_title", "regulatory_category",
                        F.col("publication_date").alias("regulation_date"), "primary_ticker",
                        F.col("cik").alias("_ecik"))
    return window_join(e, reports, "_ecik", "regulation_date", months, forms).select(*FILING_COLUMNS)


def category_date_filings(docs: DataFrame, member_rows: DataFrame, reports: DataFrame,
                          months: int = WINDOW_MONTHS, forms: Sequence[str] = RELATED_FORMS) -> DataFrame:
    """Related filing rows per distinct (category, publication date) of the documents.

    Every document of that category and date has exactly these filing rows, so reports
    built on them need not multiply filings by documents first.
    """
    pairs = (docs.where(F.col("regulatory_category").isNotNull() & F.col("publication_date").isNotNull())
             .select("regulatory_category", "publication_date").distinct())
    m = member_rows.select("regulatory_category", "primary_ticker", F.col("cik").alias("_mcik"))
    anchors = few_key_join(pairs, m, ["regulatory_category"], salt_of="_mcik")
    return window_join(anchors, reports, "_mcik", "publication_date", months, forms).drop("_mcik")


# Document-filing pairs that a task goes through, about.
PAIRS_PER_TASK = 50_000_000


def _join_around_publication(docs: DataFrame, filings: DataFrame, months: int) -> DataFrame:
    """Pair documents with the filings of their category filed within +/- ``months`` of publication.

    Both sides meet by category and publication month, and filings of a large month are dealt
    over several parts, so that the number of tasks grows with the pairs and no task does.
    """
    keys = ["regulatory_category", "_month"]
    published = docs.where(F.col("regulatory_category").isNotNull() & F.col("publication_date").isNotNull()).select(
        "*", _month_index("publication_date").alias("_month"), F.add_months("publication_date", -months).alias("_first_day"),
        F.add_months("publication_date", months).alias("_last_day"))
    offered = filings.withColumn("_month", F.explode(F.sequence(_month_index("filed_date") - months,
                                                                _month_index("filed_date") + months)))
    pairs = published.groupBy(*keys).agg(F.count("*").alias("_docs")).join(
        offered.groupBy(*keys).agg(F.count("*").alias("_filings")), keys).select(
        (F.col("_docs") * F.col("_filings")).alias("n"))
    total, largest = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    parts = largest // PAIRS_PER_TASK + 1
    tasks = max(write_parallelism(docs.sparkSession), total // PAIRS_PER_TASK)
    offered = offered.withColumn("_part", F.pmod(F.xxhash64("cik", "filed_date"), F.lit(parts)))
    published = published.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    keys.append("_part")
    return published.repartition(tasks, *keys).join(offered.repartition(tasks, *keys), keys).where(
        "filed_date between _first_day and _last_day").drop(*keys[1:], "_first_day", "_last_day")


def related_filings_by_month(docs: DataFrame, member_rows: DataFrame, reports: DataFrame, months: int = WINDOW_MONTHS,
                             forms: Sequence[str] = RELATED_FORMS) -> DataFrame:
    """``related_filings`` without building exposure: filings get their category first, then meet its documents."""
    m, _ = broadcast_if_bounded(member_rows.select("regulatory_category", "primary_ticker", F.col("cik").alias("_cik10")))
    filings = related_reports(reports, forms).join(m, "_cik10").drop("_cik10")
    d = docs.select("document_number", F.col("title").alias("regulation_title"), "regulatory_category", "publication_date")
    return _join_around_publication(d, filings, months).withColumnRenamed("publication_date", "regulation_date").select(
        *FILING_COLUMNS)


def company_stats(exposure: DataFrame) -> DataFrame:
    """Per document: distinct companies and the sorted distinct tickers."""
    return exposure.groupBy("document_number").agg(
        F.count_distinct("company_id").alias("affected_company_count"),
        F.sort_array(F.collect_set("primary_ticker")).alias("top_tickers"),
    )


def filing_stats(filings: DataFrame) -> DataFrame:
    """Per document: related filing rows, repeats included."""
    return filings.groupBy("document_number").agg(F.count(F.lit(1)).alias("related_filing_count"))


def category_company_stats(member_rows: DataFrame) -> DataFrame:
    """Per category: distinct companies and sorted distinct tickers (a document's share)."""
    return member_rows.groupBy("regulatory_category").agg(
        F.count_distinct("company_id").alias("affected_company_count"),
        F.sort_array(F.collect_set("primary_ticker")).alias("top_tickers"),
    )


def company_stats_by_category(docs: DataFrame, member_rows: DataFrame) -> DataFrame:
    """``company_stats`` computed without building exposure: documents join category stats."""
    stats = F.broadcast(category_company_stats(member_rows))  # one row per category: at most ten
    return docs.select("document_number", "regulatory_category").join(stats, "regulatory_category").select(
        "document_number", "affected_company_count", "top_tickers")


def documents_near(docs: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Per category and calendar day: documents whose filing window holds that day.

    A filing of a company in the category made on ``filed_date`` is related to exactly
    ``document_count`` documents. The table grows with the calendar, not with the feed.
    """
    published = (docs.where(F.col("regulatory_category").isNotNull() & F.col("publication_date").isNotNull())
                 .groupBy("regulatory_category", "publication_date").agg(F.count(F.lit(1)).alias("_docs")))
    return (published.select("regulatory_category", "_docs", _window_days("publication_date", months).alias("filed_date"))
            .groupBy("regulatory_category", "filed_date").agg(F.sum("_docs").alias("document_count")))


def _window_days(date: str, months: int) -> Column:
    """One row per day on which a filing is related to a document published on ``date``."""
    return F.explode(F.sequence(F.add_months(date, -months), F.add_months(date, months)))


def weighted_filings(docs: DataFrame, member_rows: DataFrame, reports: DataFrame, months: int = WINDOW_MONTHS,
                     forms: Sequence[str] = RELATED_FORMS) -> DataFrame:
    """Each filing of each category's companies with the number of documents it is related to.

    ``related_filings`` holds every row of this table ``document_count`` times, so sums of that
    column replace row counts there, and distinct values are the same.
    """
    m, _ = broadcast_if_bounded(member_rows.select("regulatory_category", "primary_ticker", F.col("cik").alias("_cik10")))
    near, _ = broadcast_if_bounded(documents_near(docs, months))
    return (related_reports(reports, forms).join(m, "_cik10").drop("_cik10")
            .join(near, ["regulatory_category", "filed_date"]))


def daily_filings(member_rows: DataFrame, reports: DataFrame, by: Sequence[str] = (),
                  forms: Sequence[str] = RELATED_FORMS) -> DataFrame:
    """Filings per category and day, and per value of the report columns ``by``.

    Reports are counted per filer and day before they meet the companies, so a filer with a
    large share of all reports sends one row a day.
    """
    per_filer = related_reports(reports, forms).groupBy("_cik10", "filed_date", *by).agg(F.count(F.lit(1)).alias("_n"))
    m = member_rows.select("regulatory_category", F.col("cik").alias("_cik10"))
    return per_filer.join(m, "_cik10").groupBy("regulatory_category", "filed_date", *by).agg(
        F.sum("_n").alias("filing_count"))


def filing_counts_by_category_date(docs: DataFrame, daily: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Related filings of a document, per category and publication date that has any."""
    dates = docs.select("regulatory_category", "publication_date").distinct()
    days = dates.select("regulatory_category", "publication_date", _window_days("publication_date", months).alias("filed_date"))
    return days.join(daily, ["regulatory_category", "filed_date"]).groupBy("regulatory_category", "publication_date").agg(
        F.sum("filing_count").alias("related_filing_count"))


def filing_stats_by_category_date(docs: DataFrame, filing_counts: DataFrame) -> DataFrame:
    """``filing_stats`` computed without building related filings."""
    counts, _ = broadcast_if_bounded(filing_counts)  # a row per category and day
    return docs.select("document_number", "regulatory_category", "publication_date").join(
        counts, ["regulatory_category", "publication_date"]).select("document_number", "related_filing_count")


def document_impact(view: DataFrame, cstats: DataFrame, fstats: DataFrame, tickers: int = 10) -> DataFrame:
    """Every document with company and filing counts (0 when none) and up to ten tickers."""
    return (
        view.join(cstats, "document_number", "left")
        .join(fstats, "document_number", "left")
        .select(
            *[c for c in view.columns if not c.startswith("_")],
            F.coalesce("affected_company_count", F.lit(0)).cast("bigint").alias("affected_company_count"),
            F.coalesce("related_filing_count", F.lit(0)).cast("bigint").alias("related_filing_count"),
            F.slice("top_tickers", 1, tickers).alias("top_affected_tickers"),
        )
    )


def document_impact_by_category(view: DataFrame, member_rows: DataFrame, filing_counts: DataFrame,
                                tickers: int = 10) -> DataFrame:
    """``document_impact`` from two small tables instead of rows per document.

    A document's companies depend only on its category and its filings only on category and
    date. Both tables are joined straight to the documents, with the tickers already cut.
    """
    companies = category_company_stats(member_rows).withColumn("top_tickers", F.slice("top_tickers", 1, tickers))
    filings, _ = broadcast_if_bounded(filing_counts)  # a row per category and day
    return (
        view.join(F.broadcast(companies), "regulatory_category", "left")
        .join(filings, ["regulatory_category", "publication_date"], "left")
        .select(
            *[c for c in view.columns if not c.startswith("_")],
            F.coalesce("affected_company_count", F.lit(0)).cast("bigint").alias("affected_company_count"),
            F.coalesce("related_filing_count", F.lit(0)).cast("bigint").alias("related_filing_count"),
            F.col("top_tickers").alias("top_affected_tickers"),
        )
    )


def filing_activity(docs: DataFrame, daily: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Related filings per form type and month offset from publication, and how many came before or after.

    ``daily`` counts filings per category, day and form type. Filings are the same for all
    documents of a category and date, so each count is multiplied by those documents.
    """
    published = docs.groupBy("regulatory_category", "publication_date").agg(F.count("document_number").alias("_docs"))
    days = published.select("*", _window_days("publication_date", months).alias("filed_date"))
    rows = days.join(daily, ["regulatory_category", "filed_date"]).withColumn("_rows", F.col("_docs") * F.col("filing_count"))
    offset = (_month_index(F.col("filed_date")) - _month_index(F.col("publication_date"))).cast("int")

    def counted(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0)).cast("bigint")

    return rows.groupBy("form_type", offset.alias("month_offset")).agg(
        F.sum("_rows").cast("bigint").alias("filing_count"),
        counted(F.col("filed_date") < F.col("publication_date")).alias("before_count"),
        counted(F.col("filed_date") > F.col("publication_date")).alias("after_count"))


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every value of a declared key held by more than one row, with its row count."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def exposure_key_violations(docs: DataFrame, member_rows: DataFrame) -> DataFrame:
    """(document, company) keys held by more than one exposure row.

    A company repeats in a document exactly as often as in the document's category, so
    repeats are found there, and only those meet the documents.
    """
    repeated = key_violations(member_rows, ["regulatory_category", "company_id"])
    return few_key_join(docs.select("document_number", "regulatory_category"), repeated, ["regulatory_category"],
                        salt_of="company_id").select("document_number", "company_id", "row_count")


def filing_key_violations(docs: DataFrame, member_rows: DataFrame, reports: DataFrame, months: int = WINDOW_MONTHS,
                          forms: Sequence[str] = RELATED_FORMS) -> DataFrame:
    """(document, filer, filing date) keys held by more than one related-filing row.

    Repeats are found per category, filer and day; only those meet the documents of the category.
    """
    m = member_rows.select("regulatory_category", F.col("cik").alias("_cik10"))
    per_filer = related_reports(reports, forms).groupBy("_cik10", "cik", "filed_date").agg(F.count(F.lit(1)).alias("_n"))
    repeated = (per_filer.join(m, "_cik10").groupBy("regulatory_category", "cik", "filed_date")
                .agg(F.sum("_n").alias("row_count")).where("row_count > 1"))
    published = docs.select("document_number", "regulatory_category", "publication_date")
    return _join_around_publication(published, repeated, months).select("document_number", "cik", "filed_date", "row_count")
