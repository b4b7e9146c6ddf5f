"""Remove word passages that an earlier document already holds.

Every window of ``window`` consecutive words whose sequence also occurs in a document with
a smaller id is removed; the first document keeps it. Difference-cover anchors find the
windows that repeat at all: of every 7 word positions only those with residue 0, 1 or 3
are hashed. Whatever the distance between two places, these residues contain a pair with
that difference, so two equal passages of ``anchor + 6`` words always hold an equal anchor
at sampled positions of both. Only windows around anchors that occur in several documents
are then extended to their full length, hashed and traded for the smallest document id.

Nothing is compared pair by pair: a passage that many documents share costs each chunk of
the corpus one key (see ``key_exchange``).
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.llm import key_exchange
from rulewatch.llm.word_arrays import Words, split_words, window_hashes, word_hashes
from rulewatch.session import ship_package

PERIOD = 7
COVER = (0, 1, 3)  # every difference modulo 7 is a difference of two of these

_KEPT = "id long, n_words long, n_removed long, text string"


def _anchors(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled word positions that start an anchor, and the anchors' hashes."""
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
    at = np.flatnonzero(np.isin(place % PERIOD, COVER) & words.has_window(width))
    return at, window_hashes(hashes, width)[at]


def _held_by_several(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The distinct keys that come with more than one id."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    return np.unique(keys[1:][(keys[1:] == keys[:-1]) & (ids[1:] != ids[:-1])])


def _word_ids(table: pa.Table, words: Words) -> np.ndarray:
    return np.repeat(table.column("id").to_numpy(), words.counts)


def _repeated_windows(table: pa.Table, shared: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and ids of all windows that hold an anchor known to several documents."""
    words = split_words(table.column("text"))
    hashes = word_hashes(words)
    ids = _word_ids(table, words)
    width = window - PERIOD + 1
    at, anchors = _anchors(words, hashes, width)
    known = np.union1d(shared, _held_by_several(anchors, ids[at]))
    marks = np.zeros(len(hashes) + PERIOD + 1, np.int64)
    marks[at[np.isin(anchors, known)] + 1] = 1
    marks = marks.cumsum()
    begins = np.flatnonzero((marks[PERIOD:PERIOD + len(hashes)] > marks[:len(hashes)]) & words.has_window(window))
    return window_hashes(hashes, window)[begins], ids[begins]


def _remove(table: pa.Table, earlier: np.ndarray, window: int) -> pa.Table:
    """Drop the words under windows in ``earlier`` or in a document of this chunk with a smaller id."""
    words = split_words(table.column("text"))
    ids = _word_ids(table, words)
    begins = np.flatnonzero(words.has_window(window))
    keys = window_hashes(word_hashes(words), window)[begins]
    order = np.argsort(keys, kind="stable")
    group = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else np.zeros(0, int)
    own = ids[begins][order]
    smaller = np.zeros(len(keys), dtype=bool)
    if len(keys):
        smaller[order] = np.repeat(np.minimum.reduceat(own, group), np.diff(np.append(group, len(keys)))) < own
    begins = begins[smaller | np.isin(keys, earlier)]
    edges = np.zeros(len(ids) + window + 1, np.int64)
    edges[begins] += 1
    edges[begins + window] -= 1
    kept = edges[:len(ids)].cumsum() == 0
    removed = words.counts - np.diff(np.append(0, kept.cumsum())[words.first])
    texts = []
    for i, n in enumerate(removed):
        parts = words.data[words.offsets[i]:words.offsets[i + 1]].tobytes().split()
        texts.append(b" ".join(compress(parts, kept[words.first[i]:words.first[i + 1]]) if n else parts))
    return pa.table({"id": table.column("id"), "n_words": pa.array(words.counts, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()),
                     "text": pa.array(texts, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                             chunk_bytes: int = key_exchange.CHUNK_BYTES) -> DataFrame:
    """Documents without the passages of ``window`` or more words that an earlier document has.

    Returns one row per input row: the id, ``n_words`` and ``n_removed`` (words before and
    removed) and ``text``, the remaining words joined by single spaces. Words are runs of
    characters other than ASCII white space, compared as they are. Windows are judged on
    the input, not on what is left of it.

    A null or empty text has no words and gives an empty text. Rows with equal ids do not
    remove each other's words. A null id counts as larger than every other id. An empty
    table gives an empty table; further columns of ``docs`` are not read.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    ship_package(docs.sparkSession)
    n = key_exchange.count_chunks(docs, text_col, chunk_bytes)
    last = 2**63 - 1
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("id"), F.col(text_col).alias("text"))
    chunks = rows.select(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("chunk"), "id", "text")
    nothing = np.zeros(0, np.int64)

    def offer_anchors(table: pa.Table) -> pa.Table:
        words = split_words(table.column("text"))
        keys = np.unique(_anchors(words, word_hashes(words), window - PERIOD + 1)[1])
        return key_exchange.ask(table.column("chunk")[0].as_py(), keys, np.zeros(len(keys), np.int64), n)

    def offer_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table):
            return key_exchange.ask(0, nothing.view(np.uint64), nothing, n)
        keys, ids = _repeated_windows(table, key_exchange.unpack(shared, "keys", np.uint64), window)
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        return key_exchange.ask(table.column("chunk")[0].as_py(), keys[first], ids[first], n)

    def remove(table: pa.Table, earlier: pa.Table) -> pa.Table:
        return _remove(table, key_exchange.unpack(earlier, "keys", np.uint64), window)

    shared = key_exchange.answer(chunks.groupBy("chunk").applyInArrow(offer_anchors, key_exchange.ASK_SCHEMA), np.add,
                                 lambda own, total, holders: holders > 1, with_facts=False)
    windows = chunks.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(offer_windows,
                                                                                   key_exchange.ASK_SCHEMA)
    earlier = key_exchange.answer(windows, np.minimum, lambda own, total, holders: total < own, with_facts=False)
    kept = chunks.groupBy("chunk").cogroup(earlier.groupBy("chunk")).applyInArrow(remove, _KEPT)
    return kept.select(F.when(F.col("id") != last, F.col("id")).alias(id_col), "n_words", "n_removed",
                       F.col("text").alias("text"))
