"""Score texts for quality with an additive model of simple text statistics.

Each statistic is cut into bins, and the model is one lookup table per statistic plus tables
for a few pairs. They are learned by cyclic boosting: in turn, each statistic gets a shallow
tree fitted to what is still unexplained, and the tree's leaves are added to its table. A
score is a sum of table entries, which shows what each statistic contributes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.llm.labelled_sample import sample_rows
from rulewatch.llm.word_arrays import sliced, split_words, window_hashes, word_hashes
from rulewatch.session import ship_package

BINS = 32
PAIR_BINS = 8
FEATURES = ("words", "word_bytes", "symbols", "exclamations", "pipes", "digits", "capitals", "lines", "distinct_words",
            "repeated_neighbours", "distinct_windows", "short_words")

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&<>@^~=+_\\{}[]"))


@dataclass
class QualityModel:
    """Bin edges and score tables of single statistics and of pairs."""

    bias: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)


def _distinct(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of each text."""
    order = np.lexsort((hashes, text))
    new = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1]))[:len(text)]
    return np.bincount(text[order][new], minlength=n)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; counts are shares of words, or of bytes for capitals."""
    words = split_words(texts)
    n, count, data = len(texts), words.counts, words.data
    text, hashes = words.text_of_word(), word_hashes(words, fold_case=True)
    per_word, length = np.maximum(count, 1), words.ends - words.starts

    def share(found: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, found.cumsum(dtype=np.int64))[words.offsets]) / per_word

    same = np.zeros(len(text), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    windows = np.flatnonzero(words.has_window(3))
    capital = ((data >= 65) & (data <= 90))
    return np.column_stack([
        np.log1p(count), np.bincount(text, length, n) / per_word, share(_SYMBOLS[data]), share(data == 33),
        share(data == 124), share((data >= 48) & (data <= 57)),
        share(capital) / np.maximum(share((data | 32) - 97 < 26), 1e-9), share(data == 10),
        _distinct(hashes, text, n) / per_word, np.bincount(text, same, n) / per_word,
        _distinct(window_hashes(hashes, 3)[windows], text[windows], n) / np.maximum(count - 2, 1),
        np.bincount(text, length <= 3, n) / per_word])


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int, smooth: float) -> np.ndarray:
    """Value of each bin in a tree of the given depth, split where the fit gains most."""
    g, h = gradient.cumsum(), weight.cumsum()
    value = np.full(len(gradient), g[-1] / (h[-1] + smooth))
    if depth and len(gradient) > 1:
        left, right = g[:-1] ** 2 / (h[:-1] + smooth), (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + smooth)
        gain = left + right - g[-1] ** 2 / (h[-1] + smooth)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > 1e-6:
            return np.append(_leaves(gradient[:cut], weight[:cut], depth - 1, smooth),
                             _leaves(gradient[cut:], weight[cut:], depth - 1, smooth))
    return value


def _bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, v, "right") for e, v in zip(edges, values.T)])


def train(values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.2, depth: int = 2,
          n_pairs: int = 4, smooth: float = 5.0) -> QualityModel:
    """Fit the tables to labels of 0 and 1: first single statistics, then the most useful pairs."""
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
    bins = _bins(values, edges)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    total = np.full(len(labels), bias)
    tables = [np.zeros(len(e) + 1) for e in edges]

    def rest() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return labels - chance, np.maximum(chance * (1 - chance), 1e-6)

    for _ in range(rounds):
        for k, table in enumerate(tables):
            gradient, weight = rest()
            step = rate * _leaves(np.bincount(bins[:, k], gradient, len(table)),
                                  np.bincount(bins[:, k], weight, len(table)), depth, smooth)
            table += step
            total += step[bins[:, k]]

    coarse = [bins[:, k] * PAIR_BINS // len(t) for k, t in enumerate(tables)]

    def cells(a: int, b: int) -> np.ndarray:
        return coarse[a] * PAIR_BINS + coarse[b]

    gradient, weight = rest()
    size = PAIR_BINS * PAIR_BINS
    gain = {(a, b): (np.bincount(cells(a, b), gradient, size) ** 2 / (
        np.bincount(cells(a, b), weight, size) + smooth)).sum() for a, b in combinations(range(len(tables)), 2)}
    pairs = {pair: np.zeros(size) for pair in sorted(gain, key=lambda p: (-gain[p], p))[:n_pairs]}
    for _ in range(rounds // 5):
        for pair, table in pairs.items():
            gradient, weight = rest()
            g = np.bincount(cells(*pair), gradient, size).reshape(PAIR_BINS, -1)
            h = np.bincount(cells(*pair), weight, size).reshape(PAIR_BINS, -1)
            # One cut along the first statistic, then a small tree along the second on each side.
            cut = 1 + int(np.argmax([(g[:c].sum(0) ** 2 / (h[:c].sum(0) + smooth)).sum() + (
                g[c:].sum(0) ** 2 / (h[c:].sum(0) + smooth)).sum() for c in range(1, PAIR_BINS)]))
            step = rate * np.concatenate([np.tile(_leaves(g[s].sum(0), h[s].sum(0), 1, smooth), n) for s, n in (
                (slice(None, cut), cut), (slice(cut, None), PAIR_BINS - cut))])
            table += step
            total += step[cells(*pair)]
    return QualityModel(bias, edges, tables, pairs)


def add_up(values: np.ndarray, model: QualityModel) -> np.ndarray:
    """The probability of good quality for rows of statistics."""
    bins = _bins(values, model.edges)
    total = model.bias + sum(table[bins[:, k]] for k, table in enumerate(model.tables))
    for (a, b), table in model.pairs.items():
        total = total + table[bins[:, a] * PAIR_BINS // len(model.tables[a]) * PAIR_BINS
                              + bins[:, b] * PAIR_BINS // len(model.tables[b])]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", max_rows: int = 20_000) -> QualityModel:
    """Learn from labelled texts (label 1 for good ones), at most about ``max_rows`` of them.

    Rows without text or label are left out. Without any row the model gives every text 0.5.
    """
    ship_package(labelled.sparkSession)
    rows = sample_rows(labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where(
        "text is not null and label in (0, 1)"), "text", max_rows)
    statistics = F.arrow_udf(sliced(lambda texts: pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))),
                             "array<double>")
    sample = rows.select("label", statistics("text").alias("values")).toPandas()
    if sample.empty:
        return QualityModel(0.0, [np.zeros(0)] * len(FEATURES), [np.zeros(1)] * len(FEATURES))
    return train(np.array(sample["values"].tolist()), sample["label"].to_numpy(float))


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", result_col: str = "quality") -> DataFrame:
    """``docs`` with ``result_col``, from 0 to 1: how likely a text is of good quality.

    The whole text counts, and nothing else does. Null and empty texts are scored as texts of
    zero words.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(result_col, F.arrow_udf(sliced(lambda texts: pa.array(add_up(
        text_statistics(texts), model))), "double")(F.col(text_col)))
