"""Deterministic text rules: sentence summaries, topic stems, tokens and industry rules.

Every rule is a JVM-side column expression, so it runs inside whole-stage code
generation with no Python worker involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder the summarizer reads when an abstract is missing.
MISSING_ABSTRACT_SUMMARY = "No abstract available"
# Placeholder the entity extractor reads when an abstract is missing.
MISSING_ABSTRACT_ENTITIES = "No abstract"
# Placeholder the topic classifier reads when an abstract is missing.
MISSING_ABSTRACT_TOPIC = "general"

# Topic labels with the stem counted for each, in tie-break order; "other" when none occurs.
TOPIC_STEMS: tuple[tuple[str, str], ...] = (
    ("environment", "environment"),
    ("finance", "financ"),
    ("healthcare", "health"),
    ("transportation", "transport"),
    ("technology", "technolog"),
    ("labor", "labor"),
)
TOPIC_LABELS: tuple[str, ...] = tuple(label for label, _ in TOPIC_STEMS) + ("other",)

# Regulatory categories with their lower-case substrings, in priority order; else "Other".
INDUSTRY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Financial Services", ("bank", "financ", "insurance", "invest", "credit", "loan", "securities")),
    ("Healthcare", ("health", "pharma", "medical", "hospital", "drug", "biotech")),
    ("Energy", ("oil", "gas", "petrol", "energy", "electric", "utility", "power")),
    ("Transportation", ("transport", "airline", "railroad", "trucking", "shipping", "aviation")),
    ("Environmental Regulation", ("waste", "environmental", "chemical", "mining")),
    ("Technology & Communications", ("software", "computer", "telecom", "electronic", "semiconductor")),
    ("Trade & Commerce", ("retail", "wholesale", "merchant")),
    ("Labor & Employment", ("employment", "staffing", "personnel")),
    ("Agriculture", ("agricult", "farm", "food", "livestock")),
)
OTHER_CATEGORY = "Other"

# Topic label to regulatory category, so documents meet the industry groups.
TOPIC_TO_CATEGORY: dict[str, str] = {
    "environment": "Environmental Regulation",
    "finance": "Financial Services",
    "healthcare": "Healthcare",
    "transportation": "Transportation",
    "technology": "Technology & Communications",
    "labor": "Labor & Employment",
    "other": "Other",
}

# A sentence runs to the first ".", "!" or "?" followed by white space or the end of the
# text; whatever follows the last such end is a final sentence.
SENTENCE_PATTERN = r"(?sU).*?[.!?](?=\s|\z)|(?sU).+\z"
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"
# Tokens are maximal runs of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def sentences(text: Column | str) -> Column:
    """The trimmed, non-blank sentences of a text, in order."""
    parts = F.regexp_extract_all(_col(text), F.lit(SENTENCE_PATTERN), 0)
    trimmed = F.transform(parts, lambda s: F.regexp_replace(s, EDGE_SPACE_PATTERN, ""))
    return F.filter(trimmed, lambda s: s != "")


def leading_sentences(text: Column | str, n: int = 2) -> Column:
    """The first ``n`` sentences joined by one space; "" for an empty or blank text."""
    return F.array_join(F.slice(sentences(text), 1, n), " ")


def summary_default(abstract: Column | str, n: int = 2) -> Column:
    """Two-sentence summary with the placeholder for a missing abstract."""
    return leading_sentences(F.coalesce(_col(abstract), F.lit(MISSING_ABSTRACT_SUMMARY)), n)


def count_substring(text: Column, stem: str) -> Column:
    """Non-overlapping occurrences of a literal substring."""
    removed = F.length(F.replace(text, F.lit(stem), F.lit("")))
    return ((F.length(text) - removed) / F.lit(len(stem))).cast("int")


def topic_default(abstract: Column | str, stems: Sequence[tuple[str, str]] = TOPIC_STEMS) -> Column:
    """The label whose stem occurs most often, ties to the earlier label; "other" if none."""
    t = F.lower(F.coalesce(_col(abstract), F.lit(MISSING_ABSTRACT_TOPIC)))
    scored = [
        F.struct(count_substring(t, stem).alias("n"), F.lit(-i).alias("order"), F.lit(label).alias("label"))
        for i, (label, stem) in enumerate(stems)
    ]
    best = F.greatest(*scored) if len(scored) > 1 else scored[0]
    return F.when(best["n"] > 0, best["label"]).otherwise(F.lit("other"))


def tokens(text: Column | str) -> Column:
    """Lower-cased letter-or-digit runs; an empty array for NULL or empty text."""
    return F.coalesce(F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def categorize(value: Column | str, rules: Sequence[tuple[str, Sequence[str]]] = INDUSTRY_RULES) -> Column:
    """First category one of whose substrings occurs in the lower-cased value, else Other."""
    low = F.lower(_col(value))
    expr = None
    for category, needles in rules:
        hit = None
        for needle in needles:
            c = low.contains(needle)
            hit = c if hit is None else (hit | c)
        expr = F.when(hit, F.lit(category)) if expr is None else expr.when(hit, F.lit(category))
    return expr.otherwise(F.lit(OTHER_CATEGORY)) if expr is not None else F.lit(OTHER_CATEGORY)


def map_topic(topic: Column | str, crosswalk: dict[str, str] = TOPIC_TO_CATEGORY) -> Column:
    """Regulatory category of a topic label; NULL for an unknown label."""
    pairs = []
    for k, v in crosswalk.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(topic)) if pairs else F.lit(None).cast("string")
