"""Text enrichment of bronze rows: summary, entities, topic, and optional model backends.

Defaults are deterministic column expressions that run in the JVM. A caller may supply
a model as a ``backend``: a plain Python callable over a pandas Series of texts that
returns a Series (or list) of replies. Backends run in ``mapInPandas`` over Arrow
batches. Task retries may repeat calls, so backends should be idempotent. ``replies``
names a folder that keeps a model's replies: each distinct text is then sent once, over
all deliveries and jobs that use the folder (see ``replies.ask_once``).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulewatch.functions import json_fields as J
from rulewatch.functions.text import (
    INDUSTRY_RULES,
    MISSING_ABSTRACT_ENTITIES,
    MISSING_ABSTRACT_SUMMARY,
    MISSING_ABSTRACT_TOPIC,
    OTHER_CATEGORY,
    TOPIC_LABELS,
    TOPIC_STEMS,
    categorize,
    summary_default,
    tokens,
    topic_default,
)
from rulewatch.operators.replies import ask, ask_once
from rulewatch.session import ship_package

TextBackend = Callable[[pd.Series], "pd.Series | Sequence[str | None]"]
LabelBackend = Callable[[pd.Series, Sequence[str]], "pd.Series | Sequence[str | None]"]
VectorBackend = Callable[[pd.Series], "Sequence[Sequence[float] | None]"]

ENTITY_KEYS = ("industry", "affected_parties", "compliance_deadline")

# Words naming the parties a rule is addressed to, for the default entity extractor.
AFFECTED_PARTY_PATTERN = (
    r"(?i)\b(operators|applicants|entities|facilities|manufacturers|carriers|lenders|employers|"
    r"hospitals|airlines|banks|utilities|producers|importers|exporters|dealers|brokers|issuers)\b"
)
# A deadline written as an ISO date or as "Month d, yyyy" after a compliance phrase.
DEADLINE_PATTERN = (
    r"(?i)(?:comply by|compliance date of|no later than|effective(?: on)?|deadline of|by)\s+"
    r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[A-Z][a-z]+ [0-9]{1,2}, [0-9]{4})"
)

SUMMARY_PROMPT = (
    "You write briefs for compliance officers. Say in at most two plain sentences what changes and for "
    "whom. Use only the text below.\n\n"
)
ENTITY_PROMPT = (
    'Reply with one JSON object and nothing else. Its keys are "industry" (the sector that must act), '
    '"affected_parties" (who has to comply) and "compliance_deadline" (a date as written). Give null for '
    "anything the text below leaves open.\n\n"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _replies(df: DataFrame, text: Column, out: str, backend: Callable[[pd.Series], object], store: str | None,
             step: str, reply_type: T.DataType = T.StringType(), context: str = "") -> DataFrame:
    """The backend's replies to ``text``; with a ``store``, from the step's folder there as far as it has them."""
    if store is None:
        return ask(df, text, out, backend, reply_type)
    return ask_once(df, text, out, backend, f"{store}/{step}", reply_type, context)


def summarize(df: DataFrame, col: str = "abstract", out: str = "summary", sentences: int = 2,
              backend: TextBackend | None = None, replies: str | None = None) -> DataFrame:
    """Add a short summary of ``col``; a NULL text reads as "No abstract available".

    Default: the leading ``sentences`` sentences. With a backend, the model gets the
    prompt plus the text and its reply is kept as it is.
    """
    if backend is None:
        return df.withColumn(out, summary_default(col, sentences))
    text = F.concat(F.lit(SUMMARY_PROMPT), F.coalesce(_col(col), F.lit(MISSING_ABSTRACT_SUMMARY)))
    return _replies(df, text, out, backend, replies, "summaries")


def _default_entities(col: Column) -> Column:
    text = F.coalesce(col, F.lit(MISSING_ABSTRACT_ENTITIES))
    industry = categorize(text, INDUSTRY_RULES)
    industry = F.when(industry != F.lit(OTHER_CATEGORY), industry)
    parties = F.nullif(F.lower(F.regexp_extract(text, AFFECTED_PARTY_PATTERN, 1)), F.lit(""))
    deadline = F.nullif(F.regexp_extract(text, DEADLINE_PATTERN, 1), F.lit(""))
    obj = F.struct(industry.alias("industry"), parties.alias("affected_parties"), deadline.alias("compliance_deadline"))
    return F.to_json(obj, {"ignoreNullFields": "false"})


def parse_entities_reply(reply: Column) -> Column:
    """Keep a model reply only if it is a JSON object; normalised JSON text, else NULL."""
    v = F.try_parse_json(reply)
    return F.when(J.is_object(v), F.to_json(v))


def extract_entities(df: DataFrame, col: str = "abstract", out: str = "extracted_entities",
                     backend: TextBackend | None = None, replies: str | None = None) -> DataFrame:
    """Add a JSON object with industry, affected parties and compliance deadline.

    Missing values are JSON null. A model reply that is not a JSON object gives NULL and
    the row is kept. A NULL text reads as "No abstract".
    """
    if backend is None:
        return df.withColumn(out, _default_entities(_col(col)))
    text = F.concat(F.lit(ENTITY_PROMPT), F.coalesce(_col(col), F.lit(MISSING_ABSTRACT_ENTITIES)))
    return _replies(df, text, "_entities_reply", backend, replies, "entities").withColumn(
        out, parse_entities_reply(F.col("_entities_reply"))).drop("_entities_reply")


def classify_topic(df: DataFrame, col: str = "abstract", out: str = "primary_topic",
                   labels: Sequence[str] = TOPIC_LABELS, backend: LabelBackend | None = None,
                   stems: Sequence[tuple[str, str]] = TOPIC_STEMS, replies: str | None = None) -> DataFrame:
    """Add one topic label per row; a NULL text reads as "general".

    Default: count each label's stem in the lower-cased text, highest wins, ties to the
    earlier label, no hit gives "other". With a zero-shot backend, a reply outside
    ``labels`` becomes "other".
    """
    if backend is None:
        return df.withColumn(out, topic_default(col, stems))
    labels = list(labels)
    text = F.coalesce(_col(col), F.lit(MISSING_ABSTRACT_TOPIC))
    replied = _replies(df, text, "_topic_reply", lambda s: backend(s, labels), replies, "topics",
                       context="\n".join(labels))
    return replied.withColumn(
        out, F.when(F.col("_topic_reply").isin(labels), F.col("_topic_reply")).otherwise(F.lit("other"))
    ).drop("_topic_reply")


def enrich_documents(bronze: DataFrame, summary_backend: TextBackend | None = None,
                     entity_backend: TextBackend | None = None,
                     topic_backend: LabelBackend | None = None, replies: str | None = None) -> DataFrame:
    """Silver: bronze columns plus agency_name, summary, extracted_entities and primary_topic.

    The row count is unchanged. Extra bronze columns (such as lineage) are carried along.
    """
    df = bronze.withColumn("agency_name", J.first_array_name("agencies_json"))
    df = summarize(df, backend=summary_backend, replies=replies)
    df = extract_entities(df, backend=entity_backend, replies=replies)
    return classify_topic(df, backend=topic_backend, replies=replies)


def _hash_vectors(token_lists: pd.Series, dims: int) -> pd.Series:
    """Signed feature hashing of token lists into unit vectors (NumPy, one batch at a time)."""
    out = []
    for toks in token_lists:
        if toks is None or len(toks) == 0:
            out.append(None)
            continue
        vec = np.zeros(dims, dtype=np.float64)
        for tok in toks:
            h = zlib.crc32(tok.encode("utf-8"))
            vec[h % dims] += 1.0 if (h >> 16) & 1 else -1.0
        norm = np.linalg.norm(vec)
        out.append((vec / norm).astype(np.float32) if norm > 0 else None)
    return pd.Series(out, index=token_lists.index, dtype=object)


def hashed_embedding(text: Column | str, dims: int = 64) -> Column:
    """A deterministic bag-of-words vector: signed feature hashing of tokens, unit length.

    A stand-in for an embedding model that keeps the vector side of search runnable;
    NULL for a text without tokens. Tokens are cut in the JVM; hashing runs per Arrow
    batch in a pandas UDF.
    """
    ship_package(SparkSession.getActiveSession())

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(token_lists: pd.Series) -> pd.Series:
        return _hash_vectors(token_lists, dims)

    return embed(tokens(text))


def embed_texts(df: DataFrame, col: str = "abstract", out: str = "embedding",
                backend: VectorBackend | None = None, dims: int = 64, replies: str | None = None) -> DataFrame:
    """Add a vector per row: a supplied embedding model, or the hashed default."""
    if backend is None:
        return df.withColumn(out, hashed_embedding(col, dims))
    return _replies(df, _col(col), out, backend, replies, "embeddings", T.ArrayType(T.FloatType()))
