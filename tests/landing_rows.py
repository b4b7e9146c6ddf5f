"""Landing rows for tests that make up their own pages."""

from __future__ import annotations

import datetime as dt


def landed(spark, pages, when="2024-01-01 00:00:00", source="landing/p.json"):
    """Landing rows from JSON texts: (raw_json, _ingested_at, _source_file)."""
    rows = []
    for i, p in enumerate(pages):
        if isinstance(p, tuple):
            text, ts, src = p
        else:
            text, ts, src = p, when, f"{source}.{i}"
        rows.append((text, dt.datetime.fromisoformat(ts), src))
    return spark.createDataFrame(rows, "raw_json string, _ingested_at timestamp_ntz, _source_file string")
