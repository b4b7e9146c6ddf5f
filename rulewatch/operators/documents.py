"""The document layers: landed pages to bronze rows, quarantine, audits and the current view.

Landed rows (``raw``) carry ``raw_json`` text, ``_ingested_at`` and ``_source_file``.
Bronze holds one row per element of a page's ``results`` array. All steps are narrow
(``Generate`` plus ``Project``) until ``document_view``, which keeps the latest delivery
per document with a partial aggregate (``max_by``) rather than a full-row window sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.functions import json_fields as J
from rulewatch.functions.text import map_topic

BRONZE_COLUMNS = [
    "document_number", "title", "abstract", "regulation_type", "publication_date",
    "agencies_json", "html_url", "pdf_url", "_ingested_at",
]
# Lineage kept beside bronze and silver rows so that the latest delivery can be chosen.
LINEAGE_COLUMNS = ["_source_file", "_result_pos"]

DOCUMENT_VIEW_COLUMNS = [
    "document_number", "title", "document_type", "primary_agency", "publication_date",
    "regulatory_category", "ai_summary", "html_url", "abstract",
]

# Quarantine reasons, in the order they are tested.
REASON_INVALID_JSON = "invalid_json"
REASON_BARE_DOCUMENT = "bare_document"
REASON_NO_RESULTS = "no_results"
REASON_EMPTY_RESULTS = "empty_results"


def _element_fields(e: Column) -> list[Column]:
    return [
        J.field(e, "document_number").alias("document_number"),
        J.field(e, "title").alias("title"),
        J.field(e, "abstract").alias("abstract"),
        J.field(e, "type").alias("regulation_type"),
        J.strict_date(J.field(e, "publication_date")).alias("publication_date"),
        J.json_text(e, "agencies").alias("agencies_json"),
        J.field(e, "html_url").alias("html_url"),
        J.field(e, "pdf_url").alias("pdf_url"),
    ]


def _docket_ids(e: Column) -> Column:
    """The distinct text elements of a document's ``docket_ids`` array; NULL when it is not an array."""
    texts = F.filter(J.array_field(e, "docket_ids"), lambda d: F.schema_of_variant(d) == "STRING")
    return F.array_distinct(F.transform(texts, lambda d: F.try_variant_get(d, "$", "string")))


def bronze_with_lineage(raw: DataFrame, wrap_bare: bool = False, with_date_flag: bool = False,
                        with_dockets: bool = False) -> DataFrame:
    """Bronze rows plus ``_source_file`` and ``_result_pos`` (position in the page).

    ``wrap_bare`` also reads a bare document object as a one-element page.
    ``with_date_flag`` adds ``_bad_date`` for rows whose date text was set aside;
    ``with_dockets`` adds ``_docket_ids``.
    """
    v = raw.withColumn("_v", F.try_parse_json("raw_json"))
    elements = J.array_field("_v", "results")
    if wrap_bare:
        bare = J.is_object("_v") & J.has_key("_v", "document_number") & ~J.has_key("_v", "results")
        elements = F.when(bare, F.array(F.col("_v"))).otherwise(elements)
    exploded = v.select(
        "_ingested_at", "_source_file",
        F.posexplode(elements).alias("_result_pos", "_e"),
    )
    cols = _element_fields(F.col("_e")) + [F.col("_ingested_at"), F.col("_source_file"), F.col("_result_pos")]
    if with_date_flag:
        date_text = J.field(F.col("_e"), "publication_date")
        cols += [J.is_bad_date(date_text).alias("_bad_date"), date_text.alias("_date_text")]
    if with_dockets:
        cols.append(_docket_ids(F.col("_e")).alias("_docket_ids"))
    return exploded.select(*cols)


def require_valid_pages(raw: DataFrame) -> None:
    """Raise if any landed row is not valid JSON or holds an invalid publication date."""
    broken = raw.where(F.col("raw_json").isNotNull() & F.try_parse_json("raw_json").isNull()).select("_source_file").take(1)
    if broken:
        raise ValueError(f"invalid JSON in {broken[0][0]}")
    dates = invalid_dates(bronze_with_lineage(raw, with_date_flag=True)).select("publication_date_text", "_source_file").take(1)
    if dates:
        raise ValueError(f"invalid publication_date {dates[0][0]!r} in {dates[0][1]}")


def parse_documents(raw: DataFrame, strict: bool = False, wrap_bare: bool = False) -> DataFrame:
    """Flatten landed pages into one typed row per delivered document (the bronze layer).

    Lenient by default: an invalid date becomes NULL and pages without documents give no
    rows (see ``quarantine_pages``). With ``strict=True`` all pages are checked first, and
    invalid JSON or an invalid publication date raises an error before any row is delivered.
    """
    if strict:
        require_valid_pages(raw)
    return bronze_with_lineage(raw, wrap_bare=wrap_bare).select(*BRONZE_COLUMNS)


def quarantine_reason(v: Column) -> Column:
    """Why a landed row yields no documents; NULL when it yields some."""
    results = J.array_field(v, "results")
    return (
        F.when(v.isNull(), F.lit(REASON_INVALID_JSON))
        .when(J.is_object(v) & J.has_key(v, "document_number") & ~J.has_key(v, "results"), F.lit(REASON_BARE_DOCUMENT))
        .when(results.isNull(), F.lit(REASON_NO_RESULTS))
        .when(F.size(results) == 0, F.lit(REASON_EMPTY_RESULTS))
    )


def quarantine_pages(raw: DataFrame, wrap_bare: bool = False) -> DataFrame:
    """Landed rows that give no bronze rows, with the first reason that applies.

    With ``wrap_bare=True`` bare documents are read as pages and so are not listed.
    """
    reason = quarantine_reason(F.try_parse_json(F.col("raw_json")))
    out = raw.select("_source_file", "_ingested_at", reason.alias("reason")).where(F.col("reason").isNotNull())
    if wrap_bare:
        out = out.where(F.col("reason") != REASON_BARE_DOCUMENT)
    return out


def invalid_dates(bronze_flagged: DataFrame) -> DataFrame:
    """Bronze rows whose publication date text was present but invalid (kept with NULL),
    with that text as ``publication_date_text``."""
    return bronze_flagged.where("_bad_date").drop("_bad_date").withColumnRenamed("_date_text", "publication_date_text")


def repeated_deliveries(bronze: DataFrame) -> DataFrame:
    """Documents delivered more than once: count, first and last landing, distinct versions.

    A version is a distinct combination of the payload fields, NULL equal to NULL, with
    ``agencies_json`` compared as a JSON value (normalised through VARIANT).
    """
    agencies_norm = F.to_json(F.try_parse_json("agencies_json"))
    per_version = (
        bronze.where(F.col("document_number").isNotNull())
        .select("document_number", "_ingested_at",
                F.to_json(F.struct(
                    F.col("title"), F.col("abstract"), F.col("regulation_type"), F.col("publication_date"),
                    agencies_norm.alias("agencies"), F.col("html_url"), F.col("pdf_url"),
                ), {"ignoreNullFields": "false"}).alias("_payload"))
    )
    return (
        per_version.groupBy("document_number")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
            F.count_distinct("_payload").alias("versions"),
        )
        .where(F.col("deliveries") >= 2)
    )


def latest_per_document(rows: DataFrame, key: str = "document_number") -> DataFrame:
    """Keep one row per key: greatest ``_ingested_at``, then ``_source_file``, then position.

    Uses ``max_by`` over a struct so Spark combines map-side before the shuffle; a hot
    document never ships more than one row per task.
    """
    payload = [c for c in rows.columns if c != key]
    order = F.struct(F.col("_ingested_at"), F.col("_source_file"), F.col("_result_pos"))
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*payload), order).alias("_row"))
        .select(key, "_row.*")
    )


def document_view(silver_lineage: DataFrame, crosswalk: dict[str, str] | None = None) -> DataFrame:
    """One current row per document, under the dashboard's column names.

    ``silver_lineage`` is silver with ``_source_file`` and ``_result_pos``. The topic is
    mapped to a regulatory category through ``crosswalk`` (topic label to category).
    """
    # Project first: columns packed into the max_by struct cannot be pruned later.
    needed = ["document_number", "title", "regulation_type", "agency_name", "publication_date", "primary_topic",
              "summary", "html_url", "abstract", "pdf_url", "_ingested_at", "_source_file", "_result_pos"]
    latest = latest_per_document(silver_lineage.select(*needed))
    category = map_topic("primary_topic", crosswalk) if crosswalk else map_topic("primary_topic")
    return latest.select(
        "document_number",
        "title",
        F.col("regulation_type").alias("document_type"),
        F.col("agency_name").alias("primary_agency"),
        "publication_date",
        category.alias("regulatory_category"),
        F.col("summary").alias("ai_summary"),
        "html_url",
        "abstract",
        # Kept for jobs that need the same delivery's PDF link (not a view column).
        F.col("pdf_url").alias("_pdf_url"),
    )


def gold_rollup(silver: DataFrame) -> DataFrame:
    """Roll silver up by date, type, topic and agency with a count and the document list.

    NULL keys form groups of their own; the sum of ``regulation_count`` equals the silver
    row count. The list holds every row of the group, so the grain includes the date to
    bound the size of any one group.
    """
    return silver.groupBy("publication_date", "regulation_type", "primary_topic", "agency_name").agg(
        F.count(F.lit(1)).alias("regulation_count"),
        F.collect_list(F.struct("document_number", "title", "summary", "pdf_url")).alias("regulations"),
    )


def layer_counts(raw: DataFrame, bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Row counts of the four layers, one row per layer."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")

    return one(raw, "raw").unionByName(one(bronze, "bronze")).unionByName(one(silver, "silver")).unionByName(one(gold, "gold"))
