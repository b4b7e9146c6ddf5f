"""Company half: categories, exposure, the filing interval join and the short cuts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from rulewatch.operators import companies as C
from rulewatch.operators import metrics as M
from rulewatch.plans import layers as L


def test_categorize_side_effects(spark):
    values = ["Soap and Toiletries", "Gas Transportation", "Retail Drug Stores", "Water Utilities", None,
              "COMMERCIAL BANKS", "Vegas Style Casinos", "Investigative Services", "Livestock Feed", "Metal Mining"]
    rows = [("c%d" % i, "sec_industry_group", v) for i, v in enumerate(values)]
    rows.append(("x", "SEC_INDUSTRY_GROUP", "Commercial Banks"))  # wrong case: ignored
    chars = spark.createDataFrame(rows, "company_id string, relationship_type string, value string")
    got = {r.sec_industry_group: r.regulatory_category for r in C.categorize_industry(chars).collect()}
    assert got == {
        "Soap and Toiletries": "Energy", "Gas Transportation": "Energy", "Retail Drug Stores": "Healthcare",
        "Water Utilities": "Other", None: "Other", "COMMERCIAL BANKS": "Financial Services",
        "Vegas Style Casinos": "Energy", "Investigative Services": "Financial Services",
        "Livestock Feed": "Agriculture", "Metal Mining": "Environmental Regulation",
    }


def test_window_join_month_ends_padding_and_forms(spark):
    anchors = spark.createDataFrame([("D1", dt.date(2024, 5, 31), "0000000123")],
                                    "document_number string, publication_date date, anchor_cik string")
    reports = spark.createDataFrame([
        ("123", "Co", "8-K", dt.date(2024, 2, 28), None, None),
        ("123", "Co", "8-K", dt.date(2024, 2, 29), None, None),
        ("123", "Co", "10-Q", dt.date(2024, 8, 31), 2024, "Q2"),
        ("123", "Co", "10-Q", dt.date(2024, 9, 1), 2024, "Q3"),
        ("0000000123", "Co", "10-K", dt.date(2024, 5, 1), 2023, "FY"),
        ("123", "Co", "10-K/A", dt.date(2024, 5, 1), 2023, "FY"),
        ("123", "Co", "8-K ", dt.date(2024, 5, 1), None, None),
        (None, "Co", "8-K", dt.date(2024, 5, 1), None, None),
    ], "cik string, company_name string, form_type string, filed_date date, fiscal_year int, fiscal_period string")
    got = sorted((str(r.filed_date), r.form_type, r.cik) for r in
                 C.window_join(anchors, reports, "anchor_cik", "publication_date").collect())
    assert got == [("2024-02-29", "8-K", "123"), ("2024-05-01", "10-K", "0000000123"),
                   ("2024-08-31", "10-Q", "123")]


def _brute_exposure(docs, refs, chars, comps):
    out = []
    for d in docs:
        for g in refs:
            if g["regulatory_category"] != d["regulatory_category"]:
                continue
            for c in chars:
                if c["relationship_type"] != "sec_industry_group" or c["value"] != g["sec_industry_group"]:
                    continue
                for i in comps:
                    if i["company_id"] == c["company_id"] and i["primary_ticker"] is not None:
                        out.append((d["document_number"], i["company_id"], g["sec_industry_group"]))
    return Counter(out)


def test_exposure_and_filings_match_row_by_row(spark, sf001):
    ci = L.CompanyInputs(spark, sf001)
    docs = [r.asDict() for r in ci.docs.collect()]
    refs = [r.asDict() for r in ci.reference.collect()]
    chars = [r.asDict() for r in ci.characteristics.collect()]
    comps = [r.asDict() for r in ci.companies.collect()]
    expected = _brute_exposure(docs, refs, chars, comps)
    exposure = ci.exposure()
    got = Counter((r.document_number, r.company_id, r.sec_industry_group) for r in exposure.collect())
    assert got == expected and sum(got.values()) > 0

    # Related filings: short cut through (category, date) equals the direct interval join.
    direct = C.related_filings(exposure, ci.reports)
    short = ci.related_filings()
    def key(r):
        return tuple(r[c] for c in C.FILING_COLUMNS)

    assert Counter(map(key, direct.collect())) == Counter(map(key, short.collect()))

    # Row-by-row check of the window on a sample of exposure rows.
    reports = [r.asDict() for r in ci.reports.collect()]
    exp_rows = exposure.collect()
    per_doc = Counter()
    for e in exp_rows:
        if e.cik is None or e.publication_date is None:
            continue
        lo, hi = _add_months(e.publication_date, -3), _add_months(e.publication_date, 3)
        for f in reports:
            if (f["cik"] is not None and f["cik"].rjust(10, "0")[:10] == e.cik and f["form_type"] in ("8-K", "10-K", "10-Q")
                    and f["filed_date"] is not None and lo <= f["filed_date"] <= hi):
                per_doc[e.document_number] += 1
    stats = {r.document_number: r.related_filing_count for r in ci.filing_stats().collect()}
    assert stats == dict(per_doc)


def _add_months(d: dt.date, n: int) -> dt.date:
    import calendar

    m = d.month - 1 + n
    y, m = d.year + m // 12, m % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def test_short_cut_stats_equal_direct(spark, sf01):
    ci = L.CompanyInputs(spark, sf01)
    exposure = ci.exposure()
    direct = {r.document_number: (r.affected_company_count, tuple(r.top_tickers))
              for r in C.company_stats(exposure).collect()}
    short = {r.document_number: (r.affected_company_count, tuple(r.top_tickers))
             for r in ci.company_stats().collect()}
    assert direct == short
    impact = {r.document_number: r for r in ci.document_impact().collect()}
    assert len(impact) == ci.docs.count()
    for number, r in impact.items():
        if number not in direct:
            assert r.affected_company_count == 0 and r.top_affected_tickers is None
        else:
            assert r.affected_company_count == direct[number][0]
            assert tuple(r.top_affected_tickers) == direct[number][1][:10]


def test_metrics_distinct_at_grain_and_approx_bounds(spark, sf01):
    ci = L.CompanyInputs(spark, sf01)
    exposure = ci.exposure()
    exact = {r.regulatory_category: r for r in M.exposure_metrics(exposure, ["regulatory_category"]).collect()}
    approx = {r.regulatory_category: r for r in M.approx_exposure_metrics(ci.docs, ci.members).collect()}
    assert set(exact) == set(approx)
    for cat, r in exact.items():
        assert abs(approx[cat].approx_company_count - r.company_count) <= 0.05 * r.company_count
        assert abs(approx[cat].approx_regulation_count - r.regulation_count) <= 0.05 * r.regulation_count
    by_two = M.exposure_metrics(exposure, ["regulatory_category", "sec_industry_group"])
    summed = by_two.groupBy("regulatory_category").agg(F.sum("company_count").alias("s")).collect()
    for r in summed:  # distinct counts never shrink when summed over finer groups
        assert r.s >= exact[r.regulatory_category].company_count


def test_industry_reference_against_duckdb(spark, sf01):
    import duckdb

    from rulewatch.operators.companies import INDUSTRY_REFERENCE_SQL

    con = duckdb.connect()
    con.execute(f"create view company_characteristics as select * from read_parquet('{sf01}/company_characteristics.parquet')")
    expected = sorted(tuple(r) for r in con.execute(INDUSTRY_REFERENCE_SQL).fetchall())
    got = sorted(tuple(r) for r in C.industry_reference(ci_chars(spark, sf01)).collect())
    assert got == expected


def ci_chars(spark, root):
    return spark.read.parquet(f"{root}/company_characteristics.parquet")


def test_salted_fallback_equals_broadcast(spark, sf001):
    ci = L.CompanyInputs(spark, sf001)
    broadcast = ci.exposure()
    salted = C.company_exposure(ci.docs, ci.members, max_broadcast_rows=5)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert Counter(tuple(r) for r in salted.collect()) == Counter(tuple(r) for r in broadcast.collect())


def test_filing_activity_counts_related_filings(spark, sf001):
    ci = L.CompanyInputs(spark, sf001)
    want = Counter()
    for r in ci.related_filings().select("form_type", "filed_date", "regulation_date").collect():
        offset = (r.filed_date.year - r.regulation_date.year) * 12 + r.filed_date.month - r.regulation_date.month
        want[r.form_type, offset, "all"] += 1
        want[r.form_type, offset, "before"] += r.filed_date < r.regulation_date
        want[r.form_type, offset, "after"] += r.filed_date > r.regulation_date
    got = C.filing_activity(ci.docs, C.daily_filings(ci.members, ci.reports, ["form_type"])).collect()
    assert got and len(got) == len({k[:2] for k in want})
    for r in got:
        assert -3 <= r.month_offset <= 3
        assert (r.filing_count, r.before_count, r.after_count) == tuple(
            want[r.form_type, r.month_offset, which] for which in ("all", "before", "after"))


def test_approx_filing_metrics_against_related_filings(spark, sf001):
    ci = L.CompanyInputs(spark, sf001)
    want = {}
    for r in ci.related_filings().select("form_type", "cik").collect():
        rows, filers = want.setdefault(r.form_type, [0, set()])
        want[r.form_type][0] = rows + 1
        filers.add(r.cik)
    got = {r.form_type: r for r in M.approx_filing_metrics(ci.weighted_filings()).collect()}
    assert got and set(got) == set(want)
    for form, (rows, filers) in want.items():
        assert got[form].filing_count == rows
        assert abs(got[form].approx_company_count - len(filers)) <= 0.05 * len(filers)


def test_aggregates_do_not_build_document_company_rows(spark, sf001):
    """Counting jobs join documents only after they are grouped by category."""
    ci = L.CompanyInputs(spark, sf001)
    for df in (M.exposure_metrics_by_group(ci.docs, ci.members), M.filing_metrics_by_form(ci.weighted_filings())):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        joined_above = [line for line in plan.splitlines() if "Join" in line and "document_number" in line]
        assert not joined_above, plan


def test_large_months_are_dealt_over_more_tasks(spark, sf01, monkeypatch):
    monkeypatch.setattr(C, "PAIRS_PER_TASK", 500)
    ci = L.CompanyInputs(spark, sf01)
    filings = ci.related_filings()
    assert filings.rdd.getNumPartitions() > 8 * 4
    assert Counter(filings.collect()) == Counter(C.related_filings(ci.exposure(), ci.reports).collect())
    keys = ["document_number", "cik", "filed_date"]
    monkeypatch.setattr(C, "PAIRS_PER_TASK", 10)
    repeated = C.filing_key_violations(ci.docs, ci.members, ci.reports)
    assert repeated.rdd.getNumPartitions() > 8
    assert Counter(repeated.collect()) == Counter(C.key_violations(filings, keys).collect())
