"""Reports and ordering helpers."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from rulewatch.operators import companies as C
from rulewatch.operators import reports as R
from rulewatch.operators.ranking import asc, desc, number_rows, top_k_per_group
from rulewatch.plans import layers as L


def test_number_rows_matches_row_number(spark):
    # A hot group holding most rows, small groups, NULL keys and ties.
    rows = [("hot", i % 97, f"d{i:05d}") for i in range(3000)]
    rows += [("a", 1, "x"), ("a", 1, "y"), (None, 2, "z"), ("b", None, "w")]
    df = spark.createDataFrame(rows, "g string, v int, d string").repartition(7)
    got = {(r.g, r.d): r.position for r in number_rows(df, ["g"], [desc("v"), asc("d")]).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("d").asc_nulls_last())
    want = {(r.g, r.d): r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == want
    overall = {r.d: r.position for r in number_rows(df, [], [asc("d")]).collect()}
    assert sorted(overall.values()) == list(range(1, len(rows) + 1))
    assert overall["d00000"] == 1


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", i) for i in range(10)] + [("b", 1)], "g string, v int")
    got = sorted((r.g, r.v, r.position) for r in top_k_per_group(df, ["g"], [desc("v")], 3).collect())
    assert got == [("a", 7, 3), ("a", 8, 2), ("a", 9, 1), ("b", 1, 1)]


def _impact_rows(spark):
    schema = ("document_number string, title string, document_type string, primary_agency string, "
              "publication_date date, regulatory_category string, ai_summary string, html_url string, "
              "abstract string, affected_company_count bigint, related_filing_count bigint, "
              "top_affected_tickers array<string>")
    d = dt.date
    rows = [
        ("1", "t1", "Rule", None, d(2024, 1, 1), "Healthcare", None, None, None, 3, 10, ["A"]),
        ("2", "t2", "Notice", None, d(2024, 2, 1), "Healthcare", None, None, None, 1, 0, ["A"]),
        ("3", "t3", None, None, None, None, None, None, None, 0, 0, None),
        ("4'5", "t4", "Rule", None, d(2023, 1, 1), "Financial Services", None, None, None, 3, 2, ["B"]),
    ]
    return spark.createDataFrame(rows, schema)


def test_filters_kpis_and_detail(spark):
    enriched = _impact_rows(spark)
    hc = R.filter_documents(enriched, category="Healthcare", min_companies=2)
    assert [r.document_number for r in hc.collect()] == ["1"]
    empty = R.overview_kpis(R.filter_documents(enriched, category="Nothing"))
    assert [tuple(r) for r in empty.collect()] == [(0, 0, 0, 0)]
    kpis = R.overview_kpis(enriched).first()
    assert tuple(kpis) == (4, 2, 7, 12)
    asked = spark.createDataFrame([("4'5",), ("1 ",), (None,), ("4'5",)], "doc_number string")
    assert [r.document_number for r in R.document_detail(enriched, asked).collect()] == ["4'5"]
    by_type = {r.document_type: r.document_count for r in R.counts_by(enriched, "document_type").collect()}
    assert by_type == {"Rule": 2, "Notice": 1}
    top = [r.document_number for r in R.high_impact_documents(enriched, 2).orderBy("position").collect()]
    assert top == ["1", "4'5"]
    stats = [(r.regulatory_category, r.reg_count, r.total_exposure) for r in R.category_stats(enriched).collect()]
    assert stats == [("Healthcare", 2, 4), ("Financial Services", 1, 3), (None, 1, 0)]


def test_category_short_cuts_equal_exposure_forms(spark, sf01):
    ci = L.CompanyInputs(spark, sf01)
    exposure = ci.exposure()
    cols = ["document_number", "position", "company_name", "primary_ticker", "sec_industry_group"]

    def norm(df):
        return sorted(tuple(r[c] for c in cols) for r in df.collect())

    assert norm(R.affected_companies(exposure)) == norm(R.affected_companies_by_category(ci.docs, ci.members))
    a = sorted(tuple(r) for r in R.top_companies(exposure).collect())
    b = sorted(tuple(r) for r in R.top_companies_by_category(ci.docs, ci.members).collect())
    assert a == b
    filings = ci.related_filings()
    fcols = ["document_number", "position", "filing_company", "form_type", "filed_date", "primary_ticker"]
    direct = sorted(tuple(r[c] for c in fcols) for r in R.document_filings(filings).collect())
    short = sorted(tuple(r[c] for c in fcols) for r in
                   R.document_filings_by_category_date(ci.docs, ci.pair_filings()).collect())
    assert direct == short


def test_company_reports_counts(spark, sf01):
    ci = L.CompanyInputs(spark, sf01)
    exposure, filings = ci.exposure(), ci.related_filings()
    kpis = {r.primary_ticker: (r.exposure_rows, r.filing_rows) for r in R.company_kpis(ci.docs, ci.members, ci.weighted_filings()).collect()}
    exp_counts = {r.primary_ticker: r["count"] for r in exposure.groupBy("primary_ticker").count().collect()}
    fil_counts = {r.primary_ticker: r["count"] for r in filings.groupBy("primary_ticker").count().collect()}
    assert kpis == {t: (n, fil_counts.get(t, 0)) for t, n in exp_counts.items()}
    docs = R.company_documents(exposure)
    per = {r.primary_ticker: r["m"] for r in docs.groupBy("primary_ticker").agg(F.max("position").alias("m")).collect()}
    assert per == exp_counts
    ordered = ["primary_ticker", "position", "document_number", "regulation_title", "form_type", "filed_date", "filing_company"]
    short = R.company_filings_by_day(ci.docs, ci.weighted_filings()).select(*ordered)
    assert Counter(short.collect()) == Counter(R.company_filings(filings).select(*ordered).collect())
    capped = R.company_filings(filings).groupBy("primary_ticker").agg(F.max("position").alias("m")).collect()
    assert all(r.m == min(50, fil_counts[r.primary_ticker]) for r in capped)


def test_company_documents_are_numbered_without_moving_exposure(spark, monkeypatch):
    monkeypatch.setattr(R, "COUNTED_TOGETHER", 3)
    categories = ["Energy", "Health", "Finance", None]
    docs = spark.createDataFrame(
        [(f"2024-{i:05d}", f"t{i % 3}", categories[i % 4], dt.date(2024, 1, 1 + i % 5) if i % 7 else None) for i in range(40)],
        "document_number string, title string, regulatory_category string, publication_date date")
    # Ticker A is shared by two companies and listed in three groups of two categories, once twice.
    members = spark.createDataFrame(
        [("Energy", "Oil", "1", "A"), ("Energy", "Gas", "1", "A"), ("Health", "Labs", "2", "A"), ("Health", "Labs", "2", "A"),
         ("Health", "Labs", "3", "B"), ("Finance", "Banks", "4", "C")],
        "regulatory_category string, sec_industry_group string, company_id string, primary_ticker string").selectExpr(
        "*", "'n' as company_name", "'XNAS' as primary_exchange_code", "'0000000001' as cik")
    direct = R.company_documents(C.company_exposure(docs, members))
    short = R.company_documents_by_category(docs, members)
    assert short.dtypes == direct.dtypes
    assert Counter(short.collect()) == Counter(direct.collect())
