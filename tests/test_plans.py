"""Physical plans: no cartesian joins, no Python workers on default paths, pruned scans."""

from __future__ import annotations

import pytest

from rulewatch.operators.documents import document_view
from rulewatch.operators.enrich import enrich_documents
from rulewatch.plans import jobs, layers

NO_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["company_exposure", "related_filings", "document_impact", "document_filings",
                                  "affected_companies", "top_companies", "company_kpis"])
def test_company_jobs_never_pair_all_rows(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(op in plan for op in NO_PAIRS), plan


@pytest.mark.parametrize("name", ["enrich_documents", "gold_rollup", "regulations_per_topic_agency",
                                  "document_view", "classify_topic", "summarize_abstracts", "keyword_search"])
def test_default_paths_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(op in plan for op in PYTHON), plan


def test_layers_are_built_in_the_jvm(spark, sf001):
    silver = enrich_documents(layers.bronze(spark, sf001))
    assert not any(op in _plan(document_view(silver)) for op in PYTHON)


@pytest.mark.parametrize("name", ["gold_rollup", "document_view", "company_exposure", "keyword_search"])
def test_jobs_read_stored_layers(spark, sf001, name):
    assert "parse_json" not in _plan(getattr(jobs, name)(spark, sf001)).lower()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.related_filings(spark, sf001))
    assert "ReadSchema: struct<cik:string,company_name:string,form_type:string,filed_date:date" in plan
    assert "adsh" not in plan
    assert "PushedFilters: [In(form_type" in plan or "form_type IN" in plan or "In(form_type" in plan
