"""Batch refresh jobs: written tables, quarantines and their laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rulewatch.plans import jobs
from rulewatch.plans import layers as L
from rulewatch.plans import refresh as RF
from rulewatch.session import job_dir


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_regulation_layers_laws_and_rerun(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "layers")
    gold = RF.refresh_regulation_layers(spark, sf001, out)
    bronze = RF.read_stored(spark, f"{out}/bronze")
    silver = RF.read_stored(spark, f"{out}/silver")
    assert silver.count() == bronze.count()
    assert gold.agg(F.sum("regulation_count")).first()[0] == silver.count()
    assert RF.read_stored(spark, f"{out}/quarantine").count() > 0
    assert any(n.startswith("publication_date=") for n in os.listdir(f"{out}/gold/copy-a"))
    cols = ["publication_date", "regulation_type", "primary_topic", "agency_name", "regulation_count"]
    first = _rows(gold.select(*cols))
    again = RF.refresh_regulation_layers(spark, sf001, out)
    assert _rows(again.select(*cols)) == first


def test_a_failed_refresh_leaves_the_last_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    with pytest.raises(FileNotFoundError):
        RF.read_stored(spark, path)
    for last in (3, 4, 5):
        written = RF.materialize(spark.range(last), path)
        with pytest.raises(Exception, match="stopped here"):
            RF.materialize(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped here")).cast("long"))
                                                 .otherwise(F.col("id")).alias("id")), path)
        assert written.count() == RF.read_stored(spark, path).count() == last


def test_company_tables_counts_equal_written_tables(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "company")
    silver = RF.materialize(L.silver(spark, sf001), f"{out}/silver")
    enriched = RF.refresh_company_tables(spark, sf001, silver, out)
    exposure = RF.read_stored(spark, f"{out}/company_exposure")
    filings = RF.read_stored(spark, f"{out}/related_filings")
    companies = {r.document_number: r.n for r in
                 exposure.groupBy("document_number").agg(F.count_distinct("company_id").alias("n")).collect()}
    filing_rows = {r.document_number: r["count"] for r in filings.groupBy("document_number").count().collect()}
    for r in enriched.collect():
        assert r.affected_company_count == companies.get(r.document_number, 0)
        assert r.related_filing_count == filing_rows.get(r.document_number, 0)
        if r.document_number not in companies:
            assert r.top_affected_tickers is None
    for name in ("industry_reference", "document_view", "enriched_documents"):
        assert RF.read_stored(spark, f"{out}/{name}").count() > 0


def test_lenient_parse_sets_bad_input_aside(spark, sf001):
    bronze = jobs.parse_documents_lenient(spark, sf001)
    out = job_dir(spark, "bronze", sf001)
    assert _rows(RF.read_stored(spark, f"{out}/quarantine")) == _rows(jobs.quarantine_feed_pages(spark, sf001)) != []
    assert 0 < RF.read_stored(spark, f"{out}/quarantine_dates").count() <= bronze.where("publication_date is null").count()
