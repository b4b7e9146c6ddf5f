"""Score texts for toxicity, without blaming them for the groups they mention.

A logistic model over the presence of telling words. In training, identity terms of each
labelled text are swapped for others of their kind, and the change this makes to the score is
penalised. A word that occurs in toxic texts only because a group is often attacked
therefore gains little weight, and neutral mentions of the group stay clean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.llm.labelled_sample import sample_rows
from rulewatch.llm.word_arrays import NOT_LETTERS, sliced, span_hashes, split_words, word_hashes
from rulewatch.session import ship_package

# Terms that can stand for one another in a sentence; the first of each group is neutral.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("people", "women", "men", "girls", "boys", "gays", "lesbians", "immigrants", "refugees", "foreigners"),
    ("believers", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("local", "black", "white", "asian", "african", "european", "american", "arab", "latino"),
    ("religious", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("person", "woman", "man", "girl", "boy", "gay", "lesbian", "immigrant", "refugee", "foreigner"),
)


@dataclass
class ToxicityModel:
    """Weights of word hashes (sorted) and the score of a text without any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _hash_words(terms: Sequence[str]) -> np.ndarray:
    ends = np.cumsum([len(t.encode()) for t in terms]).astype(np.int64)
    return span_hashes(np.frombuffer("".join(terms).encode(), np.uint8), np.append(0, ends[:-1]).astype(np.int64), ends)


def _telling_words(rows: DataFrame, min_texts: int, max_words: int) -> list[str]:
    """Words whose presence says most about the label, by their z-score."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n, toxic = rows.agg(F.count("label"), F.sum("label")).first()
    if not n or not toxic or toxic == n:
        return []
    share = toxic / n
    seen = F.col("texts").cast("double")
    score = F.abs(F.col("toxic") - seen * share) / F.sqrt(seen * share * (1 - share))
    words = rows.select("label", F.explode(F.array_distinct(F.split(lower, "[\\x00-\\x60\\x7B-\\x7F]+"))).alias("word"))
    return [r.word for r in words.where("word != ''").groupBy("word").agg(
        F.count("label").alias("texts"), F.sum("label").alias("toxic")).where(F.col("texts") >= min_texts).withColumn(
        "score", score).where("score > 3").orderBy(F.desc("score"), "word").limit(max_words).select("word").collect()]


def _present(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, word) pairs of the given words that occur in the texts."""
    spans = split_words(texts, NOT_LETTERS)
    hashes = word_hashes(spans, fold_case=True)
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[words & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
    row = np.minimum(np.searchsorted(words, hashes[at]), len(words) - 1)
    there = words[row] == hashes[at]
    pairs = np.unique(spans.text_of_word()[at[there]] * len(words) + row[there])
    return pairs // len(words), pairs % len(words)


def _swaps(texts: np.ndarray, words: np.ndarray, groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Score changes as weight differences: word ``i`` leaves a text and ``j`` enters it."""
    out = [np.zeros((0, 2), np.int64)]
    have = set(zip(texts.tolist(), words.tolist()))
    group_of = {int(w): g for g in groups for w in g}
    for text, word in have:
        for other in group_of.get(word, ()):
            if other != word and (text, int(other)) not in have:
                out.append([[word, int(other)]])
    pairs = np.concatenate(out)
    return np.unique(pairs, axis=0, return_counts=True)


def train(texts: np.ndarray, words: np.ndarray, labels: np.ndarray, n_words: int, groups: list[np.ndarray],
          swap_penalty: float = 1.0, ridge: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss, swap penalty and ridge penalty.

    ``texts`` and ``words`` are the positions of words that occur in a text; ``groups`` holds the
    positions of identity terms of one kind. Uses accelerated gradient steps.
    """
    pairs, times = _swaps(texts, words, groups)
    n = len(labels)
    positive = max(labels.mean(), 1e-6)
    importance = np.where(labels == 1, 0.5 / positive, 0.5 / max(1 - positive, 1e-6)) / n
    weights, bias, speed, bias_speed = np.zeros(n_words), 0.0, np.zeros(n_words), 0.0
    square = np.full(n_words + 1, 1e-8)
    for _ in range(steps):
        ahead, bias_ahead = weights + 0.9 * speed, bias + 0.9 * bias_speed
        score = bias_ahead + np.bincount(texts, ahead[words], n)
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) * importance
        gradient = np.bincount(words, error[texts], n_words) + ridge * ahead
        change = 2 * swap_penalty * times / n * (ahead[pairs[:, 0]] - ahead[pairs[:, 1]])
        gradient += np.bincount(pairs[:, 0], change, n_words) - np.bincount(pairs[:, 1], change, n_words)
        full = np.append(gradient, error.sum())
        square = np.maximum(0.99 * square, full * full)
        step = 0.02 * full / (np.sqrt(square) + 1e-6)
        speed, bias_speed = 0.9 * speed - step[:-1], 0.9 * bias_speed - step[-1]
        weights, bias = weights + speed, bias + bias_speed
    return weights, float(bias)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000,
        max_words: int = 2_000, min_texts: int = 5, swap_penalty: float = 1.0,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Learn from labelled texts (label 1 for toxic), at most about ``max_rows`` of them.

    Rows without text or label are left out. Without both labels in the sample the model scores
    every text as not toxic.
    """
    ship_package(labelled.sparkSession)
    rows = sample_rows(labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where(
        "text is not null and label in (0, 1)"), "text", max_rows)
    telling = _telling_words(rows, min_texts, max_words)
    if not telling:
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), -5.0)
    keys = np.unique(np.concatenate([_hash_words(telling), *[_hash_words(g) for g in identity_terms]]))
    groups = [np.searchsorted(keys, _hash_words(g)) for g in identity_terms]

    def present(texts: pa.Array) -> pa.Array:
        text, word = _present(texts, keys)
        cuts = np.searchsorted(text, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(word, pa.int32()))

    # The sample is bounded by max_rows, and each row by the number of telling words.
    sample = rows.select("label", F.arrow_udf(sliced(present), "array<int>")("text").alias("words")).toArrow()
    words = sample.column("words").combine_chunks()
    words = words if isinstance(words, pa.Array) else words.chunk(0)
    sizes = np.array([len(w) for w in words])
    weights, bias = train(np.repeat(np.arange(len(sizes)), sizes), words.flatten().to_numpy(zero_copy_only=False),
                          sample.column("label").to_numpy().astype(float), len(keys), groups, swap_penalty)
    return ToxicityModel(keys, weights, bias)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", result_col: str = "toxicity") -> DataFrame:
    """``docs`` with ``result_col``, from 0 to 1: how likely a text is toxic.

    The whole text counts, and nothing else does. A null or empty text gets the score of a text
    without any telling word. Words are runs of letters, A-Z read as a-z.
    """
    ship_package(docs.sparkSession)

    def work(texts: pa.Array) -> pa.Array:
        text, word = _present(texts, model.words)
        total = model.bias + np.bincount(text, model.weights[word], len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.withColumn(result_col, F.arrow_udf(sliced(work), "double")(F.col(text_col)))
