"""Document layers: parsing, quarantine, enrichment defaults, view and rollup."""

from __future__ import annotations

import json

import pytest
from landing_rows import landed
from pyspark.sql import functions as F

from rulewatch.operators import documents as D
from rulewatch.operators import enrich as E


def doc(number, **kw):
    d = {"document_number": number, "title": f"Title {number}", "type": "Rule", "abstract": "One. Two. Three.",
         "publication_date": "2024-05-31", "agencies": [{"name": "Agency A", "slug": "a", "id": 1}],
         "html_url": f"https://example.invalid/{number}", "pdf_url": None}
    d.update(kw)
    return d


def page(*docs):
    return json.dumps({"count": len(docs), "results": list(docs)})


def test_parse_fields_exact_keys_and_values(spark):
    raw = landed(spark, [page(
        doc("2024-00001"),
        {"document_number": " 2024-00002 ", "Type": "Rule", "Abstract": "x", "title": None,
         "publication_date": "2024-02-30", "agencies": []},
        "not an object",
        doc("2024-00003", publication_date="nope", agencies=[{"name": None}, {"name": "Second"}]),
        doc("2024-00004", publication_date=20240101, title=12),
    )])
    rows = {r.document_number: r for r in D.parse_documents(raw).collect()}
    assert len(D.parse_documents(raw).collect()) == 5
    a = rows["2024-00001"]
    assert a.regulation_type == "Rule" and str(a.publication_date) == "2024-05-31"
    assert json.loads(a.agencies_json) == [{"name": "Agency A", "slug": "a", "id": 1}]
    b = rows[" 2024-00002 "]
    assert b.regulation_type is None and b.abstract is None and b.title is None and b.publication_date is None
    assert rows[None].title is None  # a non-object element gives a row of NULL fields
    assert rows["2024-00003"].publication_date is None
    e = rows["2024-00004"]
    assert e.title == "12" and e.publication_date is None


def test_strict_parse_fails_on_bad_date_and_bad_json(spark):
    bad_date = landed(spark, [page(doc("2024-00001", publication_date="2023-13-01"))])
    with pytest.raises(ValueError, match="2023-13-01"):
        D.parse_documents(bad_date, strict=True)
    bad_json = landed(spark, ['{"results": [', page(doc("2024-00002"))])
    with pytest.raises(ValueError, match="invalid JSON"):
        D.parse_documents(bad_json, strict=True)
    ok = landed(spark, [page(doc("2024-00003"), doc("2024-00004", publication_date=None))])
    assert D.parse_documents(ok, strict=True).count() == 2


def test_quarantine_reasons_and_bare_documents(spark):
    raw = landed(spark, [
        '{"results": [',                      # invalid
        json.dumps(doc("2024-00009")),         # bare
        json.dumps({"errors": ["boom"]}),      # no results
        json.dumps({"results": {"a": 1}}),     # results not an array
        json.dumps({"results": []}),           # empty
        "[1, 2]",                              # not an object
        page(doc("2024-00001")),
    ])
    reasons = sorted(r.reason for r in D.quarantine_pages(raw).collect())
    assert reasons == ["bare_document", "empty_results", "invalid_json", "no_results", "no_results", "no_results"]
    lenient = D.parse_documents(raw).count()
    bare = D.parse_documents(raw, wrap_bare=True)
    assert bare.count() == lenient + 1
    assert "2024-00009" in [r.document_number for r in bare.collect()]


def test_summary_rules(spark):
    cases = {
        "a": ("First one. Second two. Third.", "First one. Second two."),
        "b": ("See 5 U.S.C. 552 for more. Done", "See 5 U.S.C. 552 for more."),
        "c": ("No stop at all", "No stop at all"),
        "d": ("", ""),
        "e": ("   \n ", ""),
        "f": (None, "No abstract available"),
        "g": ("Wait!  Really?   Yes.", "Wait! Really?"),
        "h": ("Ends here.\n\nTail words  ", "Ends here. Tail words"),
        "i": ("Version 1.5 is out. Next", "Version 1.5 is out. Next"),
    }
    df = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "k string, abstract string")
    got = {r.k: r.summary for r in E.summarize(df).collect()}
    assert got == {k: v[1] for k, v in cases.items()}


def test_topic_rules(spark):
    cases = {
        "a": ("Laboratory rules for labor markets", "labor"),
        "b": ("Biotechnology and health", "healthcare"),  # tie: health before technolog
        "c": ("FINANCIAL finance refinance", "finance"),
        "d": (None, "other"),
        "e": ("nothing relevant", "other"),
        "f": ("transport transport environment", "transportation"),
    }
    df = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "k string, abstract string")
    got = {r.k: r.primary_topic for r in E.classify_topic(df).collect()}
    assert got == {k: v[1] for k, v in cases.items()}


def test_enrich_keeps_rows_and_agency_rule(spark):
    raw = landed(spark, [page(
        doc("1", agencies=[{"name": "First"}, {"name": "Second"}]),
        doc("2", agencies=[]),
        doc("3", agencies=[{"name": None}]),
        doc("4", agencies=None),
        doc("1"),
    )])
    silver = E.enrich_documents(D.parse_documents(raw))
    rows = silver.collect()
    assert len(rows) == 5
    names = sorted((r.document_number, r.agency_name or "") for r in rows)
    assert names == [("1", "Agency A"), ("1", "First"), ("2", ""), ("3", ""), ("4", "")]
    for r in rows:
        ent = json.loads(r.extracted_entities)
        assert set(ent) == {"industry", "affected_parties", "compliance_deadline"}


def test_entity_backend_bad_reply_gives_null(spark):
    df = spark.createDataFrame([("1", "text"), ("2", None)], "document_number string, abstract string")
    # Made-up model replies for the test: prose, fenced JSON, and a valid object.
    replies = iter([["Sure! Here it is", '```json\n{"industry": null}\n```']])

    def backend(prompts):
        return next(replies)[: len(prompts)]

    out = E.extract_entities(df.coalesce(1), backend=backend).collect()
    assert [r.extracted_entities for r in out] == [None, None]


def test_document_view_latest_delivery_and_gold_counts(spark):
    raw = landed(spark, [
        (page(doc("A", title="old")), "2024-01-01 00:00:00", "landing/1.json"),
        (page(doc("A", title="new")), "2024-01-05 00:00:00", "landing/2.json"),
        (page(doc("B", title="b1"), doc("B", title="b2")), "2024-01-01 00:00:00", "landing/3.json"),
        (page(doc("C", title="c-low")), "2024-01-02 00:00:00", "landing/a.json"),
        (page(doc("C", title="c-high")), "2024-01-02 00:00:00", "landing/b.json"),
        (page(doc(None, title="none")), "2024-01-02 00:00:00", "landing/c.json"),
    ])
    silver = E.enrich_documents(D.bronze_with_lineage(raw))
    view = {r.document_number: r for r in D.document_view(silver).collect()}
    assert set(view) == {"A", "B", "C"}
    assert view["A"].title == "new" and view["B"].title == "b2" and view["C"].title == "c-high"
    gold = D.gold_rollup(silver)
    assert gold.agg(F.sum("regulation_count")).first()[0] == silver.count() == 7


def test_repeated_deliveries_versions(spark):
    raw = landed(spark, [
        (page(doc("A")), "2024-01-01 00:00:00", "landing/1.json"),
        (page(doc("A")), "2024-01-01 00:00:00", "landing/1.json"),
        (page(doc("A", title="changed")), "2024-02-01 00:00:00", "landing/2.json"),
        (page(doc("B")), "2024-01-01 00:00:00", "landing/3.json"),
        (page(doc("a")), "2024-01-01 00:00:00", "landing/4.json"),
    ])
    rows = D.repeated_deliveries(D.parse_documents(raw)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.document_number, r.deliveries, r.versions) == ("A", 3, 2)
    assert str(r.first_ingested_at).startswith("2024-01-01") and str(r.last_ingested_at).startswith("2024-02-01")


def test_layer_laws_on_shared_tables(spark, sf001):
    from rulewatch.plans import jobs

    counts = {r.layer: r.row_count for r in jobs.layer_counts(spark, sf001).collect()}
    assert counts["silver"] == counts["bronze"] and counts["gold"] <= counts["silver"]
    gold = jobs.gold_rollup(spark, sf001)
    assert gold.agg(F.sum("regulation_count")).first()[0] == counts["silver"]


def test_invalid_publication_dates_match_python(spark, sf01):
    import datetime as dt
    import re

    from rulewatch.plans import jobs

    want = []
    for r in spark.read.parquet(f"{sf01}/feed_pages.parquet").collect():
        try:
            page = json.loads(r.raw_json)
        except ValueError:
            continue
        results = page.get("results") if isinstance(page, dict) else None
        if not isinstance(results, list):
            continue
        for e in results:
            if not isinstance(e, dict) or e.get("publication_date") is None:
                continue
            text = e["publication_date"]
            text = text if isinstance(text, str) else json.dumps(text)
            ok = False
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
                try:
                    dt.date.fromisoformat(text)
                    ok = True
                except ValueError:
                    ok = False
            if not ok:
                want.append(text)
    got = [r.publication_date_text for r in jobs.invalid_publication_dates(spark, sf01).collect()]
    assert sorted(got) == sorted(want) and want
