"""Predict the language of texts from word frequencies, with character n-grams for unseen words.

A word seen in training is scored by its frequency in each language. For any other word the
model backs off: at each of its characters it takes the longest known n-gram that starts
there, of four characters down to one.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.llm.labelled_sample import sample_each_class
from rulewatch.llm.word_arrays import NOT_LETTERS, Words, sliced, span_hashes, split_words, word_hashes
from rulewatch.session import ship_package

UNKNOWN = "und"
LONGEST_GRAM = 4
# Words whose evidence counts towards the score; more text makes no prediction surer.
SCORED_WORDS = 20

_RESULT = "struct<lang:string,score:double>"


@dataclass
class LanguageModel:
    """Log frequencies by language (columns) of word and n-gram hashes (rows, sorted by hash)."""

    languages: list[str]
    words: tuple[np.ndarray, np.ndarray]
    grams: list[tuple[np.ndarray, np.ndarray]]  # of 1 to LONGEST_GRAM characters


def _table(counts: dict[str, Counter], languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of strings and their smoothed log frequencies, relative to the languages' mean."""
    texts = sorted(counts)
    table = np.array([[counts[t][lang] for lang in languages] for t in texts], float).reshape(-1, len(languages)) + 0.5
    table = np.log(table / table.sum(axis=0))
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) for t in texts])
    keys = span_hashes(data, np.append(0, ends[:-1]), ends)
    order = np.argsort(keys)
    return keys[order], (table - table.mean(axis=1, keepdims=True))[order]


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 20_000,
        max_words: int = 100_000) -> LanguageModel:
    """Learn from the texts with a language in ``labelled``.

    At most about ``max_rows`` texts are read, equally many of each language as far as it has them. The ``max_words`` most frequent words, split
    evenly between the languages, are kept.
    """
    rows = sample_each_class(labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null"), "text", "lang", max_rows)
    counts = rows.select("lang", F.explode(F.split(F.lower("text"), "[\\x00-\\x60\\x7B-\\x7F]+")).alias("word")).where(
        "word != ''").groupBy("lang", "word").count()
    languages = sorted(r[0] for r in rows.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], (np.zeros(0, np.uint64), np.zeros((0, 0))), [])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    kept = counts.withColumn("rank", rank).where(F.col("rank") <= max_words // max(1, len(languages)))
    words: dict[str, Counter] = defaultdict(Counter)
    grams: list[dict[str, Counter]] = [defaultdict(Counter) for _ in range(LONGEST_GRAM)]
    for lang, word, count in kept.select("lang", "word", "count").toPandas().itertuples(index=False):
        if count > 1:
            words[word][lang] += count
        weight = 1 + math.log(count)
        for n, table in enumerate(grams, 1):
            for i in range(len(word) - n + 1):
                table[word[i:i + n]][lang] += weight
    return LanguageModel(languages, _table(words, languages), [_table(g, languages) for g in grams])


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted hash, its row among ``keys`` and whether it is there."""
    row = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return row, keys[row] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _back_off(words: Words, which: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Scores of the words at the ascending positions ``which``, from their characters."""
    chars = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    first, last = np.searchsorted(chars, words.starts[which]), np.searchsorted(chars, words.ends[which])
    length = last - first
    at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(first, length)
    left = np.repeat(last, length) - at
    scores = np.zeros((len(at), len(model.languages)))
    open_ = np.ones(len(at), bool)
    for n in range(LONGEST_GRAM, 0, -1):
        keys, table = model.grams[n - 1]
        tried = np.flatnonzero(open_ & (left >= n))
        row, there = _found(keys, span_hashes(words.data, chars[at[tried]], chars[at[tried] + n]))
        scores[tried[there]] = table[row[there]]
        open_[tried[there]] = False
    sums = np.vstack([np.zeros(scores.shape[1]), scores.cumsum(axis=0)])
    ends = length.cumsum()
    return (sums[ends] - sums[ends - length]) / length[:, None]


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words = split_words(pc.utf8_lower(texts), NOT_LETTERS)
    hashes = word_hashes(words)
    distinct, where, back = np.unique(hashes, return_index=True, return_inverse=True)
    row, known = _found(model.words[0], distinct)
    scores = np.zeros((len(distinct), len(model.languages)))
    scores[known] = model.words[1][row[known]]
    unseen = np.flatnonzero(~known)
    if len(unseen):
        unseen = unseen[np.argsort(where[unseen])]
        scores[unseen] = _back_off(words, where[unseen], model)
    counts = words.counts
    total = np.column_stack([np.bincount(words.text_of_word(), column[back], len(texts)) for column in scores.T]).astype(float)
    total *= np.minimum(1, SCORED_WORDS / np.maximum(counts, 1))[:, None]
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    best = total.argmax(axis=1)
    certain = 1 / odds.sum(axis=1)
    # Only ASCII letters are letters for certain; texts without any are looked at one by one.
    ascii_letters = np.append(0, ((words.data | 32) - 97 < 26).cumsum())
    no_ascii = np.flatnonzero(np.diff(ascii_letters[words.offsets]) == 0)
    unknown = np.zeros(len(texts), bool)
    unknown[no_ascii] = [not any(c.isalpha() for c in texts[int(i)].as_py() or "") for i in no_ascii]
    return pa.StructArray.from_arrays([
        pa.array([UNKNOWN if u else model.languages[b] for u, b in zip(unknown, best)], pa.string()),
        pa.array(np.where(unknown, 0.0, certain))], ["lang", "score"])


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", result_col: str = "language") -> DataFrame:
    """``docs`` with ``result_col``: the likeliest ``lang`` and its probability ``score``.

    A text that is null or has no letter gets ``und`` with score 0, and so does every text if the
    model has learned no language. Only the text is used, so copies get equal results.
    """
    ship_package(docs.sparkSession)
    if not model.languages:
        return docs.withColumn(result_col, F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))
    return docs.withColumn(result_col, F.arrow_udf(sliced(lambda texts: _predict(texts, model)), _RESULT)(
        F.col(text_col)))
