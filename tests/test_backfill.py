"""History backfill by month: failures are told, and a rerun completes the landing table."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

from rulewatch.operators.documents import parse_documents
from rulewatch.sources.backfill import backfill, failed_months, landed_pages, months_between


def test_backfill_reports_failed_months_and_completes_them(spark, scratch_dir):
    folder, calls, repaired = (os.path.join(scratch_dir, name) for name in ("landing", "calls", "repaired"))
    os.makedirs(calls)

    def fetch(url, params):
        # A made-up API: two pages in January and March; February's second page is broken at first.
        month, page = params["conditions[publication_date][gte]"], params["page"]
        with open(os.path.join(calls, f"{month}-{page}"), "a", encoding="utf-8") as log:
            log.write("x")
        if month == "2024-02-01":
            assert params["conditions[publication_date][lte]"] == "2024-02-29"
            if page == 2 and not os.path.exists(repaired):
                return '{"results": []}'
        documents = [{"document_number": f"{month}-{page}", "publication_date": month}]
        return json.dumps({"total_pages": 2, "results": documents})

    months = months_between(spark, dt.date(2024, 1, 20), dt.date(2024, 3, 2))
    failed = backfill(months, fetch, folder).collect()
    assert [(r.slice_start, r.page) for r in failed] == [(dt.date(2024, 2, 1), 2)] and "total_pages" in failed[0].error
    assert landed_pages(spark, folder).count() == 4
    open(repaired, "w").close()
    assert backfill(months, fetch, folder).count() == 0 == failed_months(spark, folder).count()
    numbers = Counter(r.document_number for r in parse_documents(landed_pages(spark, folder)).collect())
    assert numbers == Counter({f"2024-0{m}-01-{p}": 1 for m in (1, 2, 3) for p in (1, 2)})
    assert os.path.getsize(os.path.join(calls, "2024-01-01-1")) == 1  # finished months are not pulled again
