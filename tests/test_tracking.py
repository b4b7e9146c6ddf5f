"""Document versions, dockets, deadlines, statistics answers and search alerts against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from rulewatch.plans import jobs

from landing_rows import landed

TOKEN = re.compile(r"[^\W_]+")


def _doc(number, **fields):
    return {"document_number": number, "title": "T", "type": "Rule", "publication_date": "2024-01-01", "agencies": [], **fields}


def _pages(*batches):
    """Made-up landed pages, one a day."""
    return [(json.dumps({"results": docs}), f"2024-01-{day:02d} 00:00:00", f"p{day}.json") for day, docs in enumerate(batches, 1)]


def test_history_ends_with_the_current_view(spark, sf001):
    last = {r.document_number: (r.title, r.abstract) for r in jobs.document_history(spark, sf001).where("valid_to IS NULL").collect()}
    view = {r.document_number: (r.title, r.abstract) for r in jobs.document_view(spark, sf001).collect()}
    assert last == view
