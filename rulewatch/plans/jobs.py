"""Named jobs: each takes ``(spark, root)``, reads the stored tables under ``root`` and
returns the job's result as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``rulewatch.operators`` and is reusable on any DataFrame with the same columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.operators import agent as A
from rulewatch.operators import companies as C
from rulewatch.operators import documents as D
from rulewatch.operators import enrich as E
from rulewatch.operators import keyword_index as KI
from rulewatch.operators import metrics as M
from rulewatch.operators import models as MD
from rulewatch.operators import questions as Q
from rulewatch.operators import reports as R
from rulewatch.operators import search as S
from rulewatch.operators import statistics as SA
from rulewatch.operators import tracking as TR
from rulewatch.plans import layers as L
from rulewatch.plans import refresh as RF
from rulewatch.session import job_dir, run_dir
from rulewatch.streaming import incremental as ST
from rulewatch.sources import files as FS
from rulewatch.sources import pages as PG
from rulewatch.sources.tables import (
    ABSTRACT_EMBEDDINGS,
    FEED_PAGES,
    PDF_FILES,
    QUESTIONS,
    SEARCH_REQUESTS,
    read_company_tables,
    read_feed_pages,
    read_table,
    table_path,
)


# ---------------------------------------------------------------- document layers

def parse_documents_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Bronze: one typed row per delivered document; invalid dates become NULL.

    The job's lasting folder gets the rows without documents (``quarantine``) and the documents
    whose date was invalid (``quarantine_dates``).
    """
    raw = read_feed_pages(spark, root)
    out = job_dir(spark, "bronze", root)
    RF.materialize(D.quarantine_pages(raw), f"{out}/quarantine")
    RF.materialize(D.invalid_dates(D.bronze_with_lineage(raw, with_date_flag=True)), f"{out}/quarantine_dates")
    return D.parse_documents(raw)


def parse_documents(spark: SparkSession, root: str) -> DataFrame:
    """Bronze with strict casts: fails on invalid JSON or an invalid publication date."""
    return D.parse_documents(read_feed_pages(spark, root), strict=True)


def parse_documents_with_bare(spark: SparkSession, root: str) -> DataFrame:
    """Bronze that also reads bare documents (no ``results`` wrapper) as one-element pages."""
    return D.parse_documents(read_feed_pages(spark, root), wrap_bare=True)


def quarantine_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that yield no documents, with the reason."""
    return D.quarantine_pages(read_feed_pages(spark, root))


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Documents delivered more than once, with landing times and distinct versions."""
    return D.repeated_deliveries(D.parse_documents(read_feed_pages(spark, root)))


def summarize_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """Two-sentence default summary of every delivered abstract."""
    b = D.parse_documents(read_feed_pages(spark, root))
    return E.summarize(b).select("document_number", "_ingested_at", "abstract", "summary")


def classify_topic(spark: SparkSession, root: str) -> DataFrame:
    """Default topic of every delivered abstract, by counting topic stems."""
    b = D.parse_documents(read_feed_pages(spark, root))
    return E.classify_topic(b).select("document_number", "_ingested_at", "abstract", "primary_topic")


def enrich_documents(spark: SparkSession, root: str) -> DataFrame:
    """Silver: bronze plus primary agency, summary, entities and topic."""
    return L.silver_columns(L.silver(spark, root))


def gold_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Gold: counts and document lists by date, type, topic and agency."""
    return L.gold(spark, root)


def document_view(spark: SparkSession, root: str) -> DataFrame:
    """One current row per document under the dashboard's column names."""
    return L.public_view(L.document_view(spark, root))


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of raw, bronze, silver and gold."""
    raw = read_feed_pages(spark, root)
    b = D.parse_documents(raw)
    s = E.enrich_documents(b)
    return D.layer_counts(raw, b, s, D.gold_rollup(s))


def regulation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Total regulations and distinct agencies of 2025, by type and topic."""
    in_2025 = F.col("publication_date").between(F.lit(dt.date(2025, 1, 1)), F.lit(dt.date(2025, 12, 31)))
    return M.regulation_metrics(L.gold(spark, root), ["regulation_type", "primary_topic"], where=in_2025)


def regulations_per_topic_agency(spark: SparkSession, root: str) -> DataFrame:
    """How many regulations there are per topic and agency: pages to rollup to metric."""
    return M.regulation_metrics(L.gold(spark, root), ["primary_topic", "agency_name"])


# ---------------------------------------------------------------- company half

def categorize_industry(spark: SparkSession, root: str) -> DataFrame:
    """Every industry-group value with its regulatory category."""
    _, characteristics, _ = read_company_tables(spark, root)
    return C.categorize_industry(characteristics)


def industry_reference(spark: SparkSession, root: str) -> DataFrame:
    """Distinct companies per category and industry group, Other dropped."""
    _, characteristics, _ = read_company_tables(spark, root)
    return C.sorted_industry_reference(C.industry_reference(characteristics))


def company_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Document x company x industry group rows for each current document."""
    return L.CompanyInputs(spark, root).exposure()


def related_filings(spark: SparkSession, root: str) -> DataFrame:
    """Exposure rows paired with the company's 8-K/10-K/10-Q filings within +/-3 months."""
    return L.CompanyInputs(spark, root).related_filings()


def company_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: distinct affected companies and their sorted tickers."""
    return L.CompanyInputs(spark, root).company_stats()


def filing_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: related filing rows."""
    return L.CompanyInputs(spark, root).filing_stats()


def document_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every current document with company and filing counts and up to ten tickers."""
    return L.CompanyInputs(spark, root).document_impact()


def exposure_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """(document, company) keys held by more than one exposure row."""
    ci = L.CompanyInputs(spark, root)
    return C.exposure_key_violations(ci.docs, ci.members)


def filing_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """(document, filer, filing date) keys held by more than one related-filing row."""
    ci = L.CompanyInputs(spark, root)
    return C.filing_key_violations(ci.docs, ci.members, ci.reports)


def exposure_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Distinct companies and documents by category and industry group."""
    ci = L.CompanyInputs(spark, root)
    return M.exposure_metrics_by_group(ci.docs, ci.members)


def filing_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Filing rows and distinct filers by form type and fiscal year."""
    return M.filing_metrics_by_form(L.CompanyInputs(spark, root).weighted_filings())


def approx_exposure_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct companies and documents per category (HyperLogLog++)."""
    ci = L.CompanyInputs(spark, root)
    return M.approx_exposure_metrics(ci.docs, ci.members).select(
        "regulatory_category", "approx_company_count", "approx_regulation_count")


def approx_filing_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Exact filing rows and estimated distinct filers per form type."""
    return M.approx_filing_metrics(L.CompanyInputs(spark, root).weighted_filings())


# ---------------------------------------------------------------- reports

def _impact(spark: SparkSession, root: str) -> DataFrame:
    return L.CompanyInputs(spark, root).document_impact()


def category_stats(spark: SparkSession, root: str) -> DataFrame:
    """Documents and summed company exposure per category."""
    return R.category_stats(_impact(spark, root))


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures for Financial Services rules with at least one company."""
    filtered = R.filter_documents(_impact(spark, root), category="Financial Services", doc_type="Rule",
                                  min_companies=1)
    return R.overview_kpis(filtered)


def documents_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Documents per regulatory category."""
    return R.counts_by(L.document_view(spark, root), "regulatory_category")


def documents_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Documents per document type."""
    return R.counts_by(L.document_view(spark, root), "document_type")


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Choices for the category and type filters."""
    return R.facet_values(L.document_view(spark, root))


def company_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Exposure rows and related filing rows per ticker, uncapped."""
    ci = L.CompanyInputs(spark, root)
    return R.company_kpis(ci.docs, ci.members, ci.weighted_filings())


def filter_documents(spark: SparkSession, root: str) -> DataFrame:
    """Healthcare documents of any type with two or more companies."""
    return R.filter_documents(_impact(spark, root), category="Healthcare", doc_type=None, min_companies=2)


def document_detail(spark: SparkSession, root: str) -> DataFrame:
    """All columns of each document a question names, exact match only."""
    questions = read_table(spark, root, QUESTIONS, ["doc_number"])
    return R.document_detail(_impact(spark, root), questions)


def list_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched document newest first, numbered, without a limit."""
    return R.list_documents(_impact(spark, root))


def affected_companies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's first 100 affected companies by name."""
    ci = L.CompanyInputs(spark, root)
    return R.affected_companies_by_category(ci.docs, ci.members)


def document_filings(spark: SparkSession, root: str) -> DataFrame:
    """Each document's 50 latest related filings."""
    ci = L.CompanyInputs(spark, root)
    return R.document_filings_by_category_date(ci.docs, ci.pair_filings())


def company_list(spark: SparkSession, root: str) -> DataFrame:
    """First 1,000 distinct affected (name, ticker) pairs."""
    ci = L.CompanyInputs(spark, root)
    return R.company_list(ci.docs, ci.members)


def company_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, all exposing documents newest first."""
    ci = L.CompanyInputs(spark, root)
    return R.company_documents_by_category(ci.docs, ci.members)


def company_filings(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, its 50 latest related filings."""
    ci = L.CompanyInputs(spark, root)
    return R.company_filings_by_day(ci.docs, ci.weighted_filings())


def high_impact_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents affecting the most companies."""
    return R.high_impact_documents(_impact(spark, root))


def top_companies(spark: SparkSession, root: str) -> DataFrame:
    """The 15 companies exposed to the most distinct documents."""
    ci = L.CompanyInputs(spark, root)
    return R.top_companies_by_category(ci.docs, ci.members)


# ---------------------------------------------------------------- search

def _stored_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The search corpus, written once for the several steps of a search job."""
    path = f"{run_dir(spark, 'search-corpus')}/corpus"
    L.corpus(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def build_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Term counts of each current abstract (the keyword index), over the stored corpus."""
    return S.term_counts(_stored_corpus(spark, root))


def keyword_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best BM25 documents for each logged search."""
    index = KI.build_index(_stored_corpus(spark, root), run_dir(spark, "keyword-index"))
    return KI.keyword_search(index, read_table(spark, root, SEARCH_REQUESTS, ["request_id", "query_text"]))


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten most cosine-similar abstracts for each logged search with a vector."""
    corpus = (L.bronze(spark, root).where(F.col("document_number").isNotNull())
              .select("document_number").distinct())
    vectors = S.latest_vectors(read_table(spark, root, ABSTRACT_EMBEDDINGS), corpus)
    requests = read_table(spark, root, SEARCH_REQUESTS, ["request_id", "query_embedding"])
    return S.vector_search(vectors, requests)


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """Filtered, fused keyword and vector search: at most ten hits per request."""
    corpus = _stored_corpus(spark, root)
    index = KI.build_index(corpus, run_dir(spark, "keyword-index"))
    vectors = S.latest_vectors(read_table(spark, root, ABSTRACT_EMBEDDINGS), corpus)
    requests = read_table(spark, root, SEARCH_REQUESTS)
    return S.fused_search(corpus, index, vectors, requests)


def embed_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """A vector per current abstract from a supplied embedding model (here a local stand-in); each text is sent once."""
    corpus = L.corpus(spark, root).select("document_number", "abstract")
    return E.embed_texts(corpus, backend=MD.letter_group_model, replies=_replies(spark, root)).select(
        "document_number", F.lit(MD.LETTER_GROUP_MODEL).alias("model"), "embedding")


# ---------------------------------------------------------------- questions and files

def _questions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, QUESTIONS, ["question_id", "doc_number", "question"])


def _pdf_files(spark: SparkSession, root: str) -> DataFrame:
    return FS.tie_to_documents(read_table(spark, root, PDF_FILES))


def read_pdf_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored PDF files tied to their document numbers by file name."""
    return _pdf_files(spark, root)


def route_questions(spark: SparkSession, root: str) -> DataFrame:
    """The tool each question is routed to and the document number it names."""
    return Q.route_questions(_questions(spark, root))


def attach_question_files(spark: SparkSession, root: str) -> DataFrame:
    """Each question with its document's stored PDF, or status missing_file."""
    return Q.attach_files(_questions(spark, root), _pdf_files(spark, root))


def answer_pdf_questions(spark: SparkSession, root: str) -> DataFrame:
    """Each question answered from its document's stored file (default: best sentence)."""
    files = _pdf_files(spark, root)
    return Q.answer_questions(Q.attach_files(_questions(spark, root), files), files)


def answer_pdf_questions_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Each question answered by a supplied model from its document's whole stored PDF (here a local stand-in)."""
    files = _pdf_files(spark, root)
    return Q.answer_questions(Q.attach_files(_questions(spark, root), files), files, backend=MD.first_text_model)


def fetch_missing_pdfs(spark: SparkSession, root: str) -> DataFrame:
    """Current documents with a PDF link but no non-empty stored file."""
    return FS.missing_files(L.document_view(spark, root), _pdf_files(spark, root))


def answer_agent_questions(spark: SparkSession, root: str) -> DataFrame:
    """Route each question to search, metrics, company impact, filings or the PDF tool
    and write a reply citing document numbers."""
    ci = L.CompanyInputs(spark, root)
    corpus = _stored_corpus(spark, root)
    questions = read_table(spark, root, QUESTIONS, ["question_id", "doc_number", "question", "asked_at"])
    return A.answer_agent_questions(questions, ci.document_impact(), corpus, KI.build_index(
        corpus, run_dir(spark, "keyword-index")), _pdf_files(spark, root), L.gold(spark, root))


# ---------------------------------------------------------------- model-backed enrichment

def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return D.parse_documents(read_feed_pages(spark, root)).select("document_number", "_ingested_at", "abstract")


def _replies(spark: SparkSession, root: str) -> str:
    """Where the models' replies to the texts of ``root`` are kept for later jobs."""
    return job_dir(spark, "model-replies", root)


def summarize_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Summaries from a supplied model (here the local lead-sentence stand-in); each text is sent once."""
    return E.summarize(_bronze(spark, root), backend=MD.lead_sentence_model, replies=_replies(spark, root))


def extract_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entities as JSON from a supplied model (here the local keyword stand-in); each text is sent once."""
    return E.extract_entities(_bronze(spark, root), backend=MD.keyword_entity_model, replies=_replies(spark, root))


def classify_topic_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Topics from a supplied zero-shot classifier (here the local stem stand-in); each text is sent once."""
    return E.classify_topic(_bronze(spark, root), backend=MD.stem_topic_model, replies=_replies(spark, root))


# ---------------------------------------------------------------- refresh jobs

def refresh_regulation_layers(spark: SparkSession, root: str) -> DataFrame:
    """Write bronze, silver and gold (with quarantines) to their lasting folder, replacing the last refresh; returns gold."""
    return RF.refresh_regulation_layers(spark, root, job_dir(spark, "regulation-layers", root))


def refresh_company_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the company tables and enriched documents to their lasting folder, replacing the last refresh; returns them."""
    return RF.refresh_company_tables(spark, root, L.silver(spark, root), job_dir(spark, "company-tables", root))


def refresh_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the search corpus and term table to their lasting folder, replacing the last refresh; returns the terms."""
    return RF.refresh_search_index(spark, L.silver(spark, root), job_dir(spark, "search-index", root))


# ---------------------------------------------------------------- streaming

def _pages_source(spark: SparkSession, root: str) -> DataFrame:
    path = table_path(root, FEED_PAGES)
    return ST.read_landed_stream(spark, path, spark.read.parquet(path).schema)


def ingest_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land pages as a stream into the append-only landing table; returns it."""
    paths = ST.StreamPaths(job_dir(spark, "landing", root))
    ST.ingest_stream(_pages_source(spark, root), paths).awaitTermination()
    return ST.read_batches(spark, paths.landing).select("raw_json", "_ingested_at", "_source_file")


def stream_silver(spark: SparkSession, root: str) -> DataFrame:
    """Bronze and silver kept current from the page stream; returns silver."""
    paths = ST.StreamPaths(job_dir(spark, "silver-stream", root))
    ST.pages_stream(_pages_source(spark, root), paths, update_gold=False, update_view=False).awaitTermination()
    return ST.read_silver(spark, paths)


def stream_gold_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Gold kept current from the page stream by recomputing touched dates; returns gold."""
    paths = ST.StreamPaths(job_dir(spark, "gold-stream", root))
    ST.pages_stream(_pages_source(spark, root), paths, update_view=False).awaitTermination()
    return ST.read_gold(spark, paths)


def upsert_document_view(spark: SparkSession, root: str) -> DataFrame:
    """The document view upserted from the page stream; returns the stored view."""
    paths = ST.StreamPaths(job_dir(spark, "view-stream", root))
    ST.pages_stream(_pages_source(spark, root), paths, update_gold=False).awaitTermination()
    return ST.read_view(spark, paths)


def rows_to_pages(spark: SparkSession, root: str) -> DataFrame:
    """The current document view as API-shaped pages of 100 documents."""
    return PG.rows_to_pages(L.public_view(L.document_view(spark, root)))


def invalid_publication_dates(spark: SparkSession, root: str) -> DataFrame:
    """Delivered documents whose publication date was present but not a valid yyyy-mm-dd
    date: kept in bronze with a NULL date, listed here with the text that arrived."""
    flagged = D.bronze_with_lineage(read_feed_pages(spark, root), with_date_flag=True)
    return D.invalid_dates(flagged).select("document_number", "title", "publication_date_text", "_ingested_at",
                                           "_source_file")


def filing_activity_around_publication(spark: SparkSession, root: str) -> DataFrame:
    """Related filings per form type and month offset from publication: do companies file before or after a rule?"""
    ci = L.CompanyInputs(spark, root)
    return C.filing_activity(ci.docs, C.daily_filings(ci.members, ci.reports, ["form_type"]))


def agency_activity(spark: SparkSession, root: str) -> DataFrame:
    """Regulations per agency and publication month, with distinct types and topics."""
    return M.agency_activity(L.gold(spark, root))


def ticker_exposure_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and category: documents exposing it and its related filing rows."""
    ci = L.CompanyInputs(spark, root)
    return R.ticker_exposure_by_category(ci.docs, ci.members, ci.weighted_filings())


# ---------------------------------------------------------------- following documents over time

def document_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each document, how long it was valid and what changed: traces corrections."""
    return TR.document_history(L.bronze(spark, root))


def rulemaking_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per docket, when a rule was proposed and when it became final; open proposals have no final date."""
    return TR.rulemaking_progress(D.bronze_with_lineage(read_feed_pages(spark, root), with_dockets=True))


def compliance_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Compliance and comment deadlines that current documents state in their abstract or stored PDF."""
    return TR.compliance_calendar(L.document_view(spark, root), _pdf_files(spark, root))


def answer_statistics_questions(spark: SparkSession, root: str) -> DataFrame:
    """Logged statistics questions answered from the rollup, under the conditions they name."""
    questions = read_table(spark, root, QUESTIONS, ["question_id", "question", "asked_at"])
    return SA.answer_statistics_questions(questions, L.gold(spark, root))


def alert_saved_searches(spark: SparkSession, root: str) -> DataFrame:
    """Watch the page stream for saved searches; one alert per search and new matching document."""
    paths = ST.StreamPaths(job_dir(spark, "search-alerts", root))
    ST.alert_stream(_pages_source(spark, root), read_table(spark, root, SEARCH_REQUESTS), paths).awaitTermination()
    return ST.read_alerts(spark, paths)
