"""Small local stand-ins for the language models the enrichment steps accept.

They follow the backend interfaces of ``enrich`` and ``questions`` (a pandas Series in,
replies out) so the model path can run end to end without a model service. A
deployment passes its own callables instead.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
import regex

from rulewatch.functions.text import INDUSTRY_RULES, TOPIC_STEMS

_SENTENCE = regex.compile(r"(?s).*?[.!?](?=\s|\Z)|(?s).+\Z")
_PARTIES = regex.compile(r"(?i)\b(operators|applicants|entities|facilities|manufacturers|carriers|lenders|employers)\b")


def _after_colon(prompt: str) -> str:
    """The text a prompt carries after its instruction (after the first ": ")."""
    return prompt.split(": ", 1)[1] if ": " in prompt else prompt


def lead_sentence_model(prompts: pd.Series) -> list[str]:
    """Replies with the first two sentences of the text in each prompt."""
    out = []
    for p in prompts:
        parts = [s.strip() for s in _SENTENCE.findall(_after_colon(p)) if s.strip()]
        out.append(" ".join(parts[:2]))
    return out


def keyword_entity_model(prompts: pd.Series) -> list[str]:
    """Replies with a JSON object of industry, affected parties and a deadline (null)."""
    out = []
    for p in prompts:
        text = _after_colon(_after_colon(p)).lower()
        industry = next((cat for cat, words in INDUSTRY_RULES if any(w in text for w in words)), None)
        m = _PARTIES.search(text)
        out.append(json.dumps({"industry": industry, "affected_parties": m.group(1) if m else None,
                               "compliance_deadline": None}))
    return out


def stem_topic_model(texts: pd.Series, labels: Sequence[str]) -> list[str]:
    """A zero-shot stand-in: the label whose stem occurs most often, else "other"."""
    stems = dict(TOPIC_STEMS)
    out = []
    for t in texts:
        low = (t or "").lower()
        best, best_n = "other", 0
        for label in labels:
            n = low.count(stems.get(label, label))
            if n > best_n:
                best, best_n = label, n
        out.append(best)
    return out


LETTER_GROUP_MODEL = "letter-groups-64"


def letter_group_model(texts: pd.Series) -> list[list[float] | None]:
    """Unit vectors of 64 numbers that count each text's hashed groups of three letters; None without any."""
    out = []
    for t in texts:
        low = (t or "").lower().encode()
        counts = np.bincount([zlib.crc32(low[i:i + 3]) % 64 for i in range(len(low) - 2)] or [0], minlength=64)
        out.append((counts / np.linalg.norm(counts)).tolist() if len(low) > 2 else None)
    return out


def first_text_model(prompts: pd.Series, contents: pd.Series) -> list[str | None]:
    """Answers from the file bytes: their first sentence, decoded as UTF-8."""
    out = []
    for body in contents:
        if body is None:
            out.append(None)
            continue
        text = bytes(body).decode("utf-8", errors="replace")
        parts = [s.strip() for s in _SENTENCE.findall(text) if s.strip()]
        out.append(parts[0] if parts else "")
    return out
