"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def sample_rows(rows: DataFrame, by: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of ``rows``, or all if there are fewer.

    A row is chosen by the hash of column ``by``, so reruns agree; sampled by text, copies of a
    text are chosen together.
    """
    count = rows.count()
    if count <= max_rows:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(by)), F.lit(_STEPS)) < int(_STEPS * max_rows / count))


def sample_each_class(rows: DataFrame, by: str, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of ``rows``, with an equal part for each value of ``label``.

    Values with fewer rows than their part keep all of them, so rare ones are never lost. The values
    themselves are counted on the driver: they are the classes that a model tells apart.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    part = max_rows / max(1, len(counts))
    for value, count in counts.items():
        if count > part:
            chosen = F.pmod(F.xxhash64(F.col(by)), F.lit(_STEPS)) < int(_STEPS * part / count)
            rows = rows.where((F.col(label) != value) | chosen)
    return rows


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 20_000) -> DataFrame:
    """``text`` and ``label`` of about ``max_rows`` documents that ``labels`` covers.

    The labels are sampled before they meet the texts: what is left is small enough to go to
    every task, so no text is shuffled.
    """
    known = sample_rows(labels.select("doc_id", label).where(F.col(label).isNotNull()), "doc_id", max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", label)
