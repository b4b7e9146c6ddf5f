"""Question routing, file lookup, answers, file fetching and page round trips."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from rulewatch.operators import documents as D
from rulewatch.operators import enrich as E
from rulewatch.sources import pages as PG


def test_rows_to_pages_round_trip(spark):
    schema = ("document_number string, title string, document_type string, primary_agency string, "
              "publication_date date, regulatory_category string, ai_summary string, html_url string, "
              "abstract string")
    rows = [(f"2024-{i:05d}", f"T{i}", "Rule" if i % 2 else None, None if i % 3 == 0 else f"Agency {i}",
             dt.date(2024, 1, 1) + dt.timedelta(days=i), "Other", "s", None, "Ab. été.") for i in range(250)]
    view = spark.createDataFrame(rows, schema)
    pages = PG.rows_to_pages(view)
    assert sorted((r.page, r.n) for r in pages.collect()) == [(0, 100), (1, 100), (2, 50)]
    raw = pages.select("raw_json", F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("_ingested_at"),
                       F.col("page").cast("string").alias("_source_file"))
    parsed = E.enrich_documents(D.parse_documents(raw))
    got = sorted((r.document_number, r.title, r.abstract, r.regulation_type, r.publication_date, r.agency_name,
                  r.html_url) for r in parsed.collect())
    want = sorted((r[0], r[1], r[8], r[2], r[4], r[3], r[7]) for r in rows)
    assert got == want


def test_read_json_pages_quarantines_invalid(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(os.path.join(folder, "2024", "01"))
    with open(os.path.join(folder, "2024", "01", "a.json"), "w", encoding="utf-8") as fh:
        fh.write('{"results": [{"title": "caf\\u00e9"}]}')
    with open(os.path.join(folder, "2024", "01", "b.json"), "w", encoding="utf-8") as fh:
        fh.write('{"results": [')
    load = dt.datetime(2027, 1, 1)
    landed_rows, quarantine = PG.read_json_pages(spark, folder, load)
    rows = landed_rows.collect()
    assert [(r._source_file, r._ingested_at) for r in rows] == [("2024/01/a.json", load)]
    assert [r._source_file for r in quarantine.collect()] == ["2024/01/b.json"]
    parsed = D.parse_documents(landed_rows).collect()
    assert parsed[0].title == "café"


def test_land_raw_appends_with_default_time(spark, scratch_dir):
    path = os.path.join(scratch_dir, "landing")
    first = spark.createDataFrame([('{"results": []}',)], "raw_json string")
    when = dt.datetime(2026, 1, 2, 3, 4, 5)
    PG.land_raw(first, path, ingested_at=when)
    PG.land_raw(first, path, ingested_at=when)
    rows = spark.read.parquet(path).collect()
    assert [(r._ingested_at, r._source_file) for r in rows] == [(when, None), (when, None)]
