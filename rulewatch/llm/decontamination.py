"""Find documents that hold passages of benchmark items, also with some words replaced.

Spaced seeds look only at some of the words of a window, at fixed offsets, so words in
between may differ. With the two masks below, any 13 words of which at most 2 were replaced
still agree with the original on a seed. Items shorter than that have seeds that leave out one
word each. Documents and items that share a seed are aligned there, and the words around it are
compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.llm.word_arrays import NOT_LETTERS, Words, mix, sliced, text_buffers, word_hashes
from rulewatch.session import ship_package

MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 4, 6, 7, 8))
WINDOW = 13  # words compared at a time
REPLACED = 2  # of which so many may differ
ONE_REPLACED = 5  # words from which on an item shorter than a window may have one replaced
# Benchmark text that one pass over the documents looks for; more text takes more passes.
BLOCK_TEXT = 8 << 20

# What a byte belongs to: nothing, a run of letters, a run of digits, or a sign of its own.
LETTER, DIGIT, SIGN = 1, 2, 3
_KINDS = np.where(NOT_LETTERS, 0, LETTER).astype(np.int8)
_KINDS[list(b"0123456789")] = DIGIT
_KINDS[list(b"+=^-*/<>%")] = SIGN
# Signs that are also hyphens, bullets, quote marks or tags; they count beside a number only.
_AMBIGUOUS = np.isin(np.arange(256), list(b"-*/<>%"))

_HIT = pa.struct([("item_id", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()), ("matches", pa.int32())])
_HITS = "array<struct<item_id:long,begin:int,end:int,matches:int>>"


def _split(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Runs of letters, runs of digits, and single signs of arithmetic."""
    data, offsets = text_buffers(texts)
    kinds = _KINDS[data]
    at = np.flatnonzero(_AMBIGUOUS[data])
    text = np.searchsorted(offsets, at, "right") - 1
    begin, last = offsets[text], offsets[text + 1] - 1
    before, after = np.maximum(at - 1, begin), np.minimum(at + 1, last)
    opens_line = (at == begin) | (data[before] == 0x0A)
    before = np.maximum(before - (data[before] == 0x20), begin)
    after = np.minimum(after + (data[after] == 0x20), last)
    counts = (kinds[before] == DIGIT) | ((kinds[after] == DIGIT) & ~opens_line)
    kinds[at[~counts]] = 0

    edge = np.ones(len(data) + 1, dtype=bool)  # whether a word may begin or end before each byte
    edge[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == SIGN)
    edge[offsets] = True
    starts = np.flatnonzero((kinds > 0) & edge[:-1])
    ends = np.flatnonzero((kinds > 0) & edge[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def _exact(words: Words) -> np.ndarray:
    """For each word: whether it is a number or sign, which no other number or sign may replace."""
    return NOT_LETTERS[words.data[words.starts]]


def _tolerance(width: int) -> int:
    """How many of ``width`` words may be replaced."""
    return REPLACED if width == WINDOW else int(width >= ONE_REPLACED)


def _short_masks() -> list[tuple[int, tuple[int, ...]]]:
    """Item lengths below a window, each with the masks that find such items within the tolerance."""
    whole = [(n, tuple(range(n))) for n in range(1, ONE_REPLACED)]
    return whole + [(n, tuple(k for k in range(n) if k != out)) for n in range(ONE_REPLACED, WINDOW) for out in range(n)]


def _seeds(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The seed hash at each word from which the whole mask fits."""
    n = max(len(hashes) - mask[-1], 0)
    total = np.full(n, len(mask) * 64 + mask[-1], np.uint64)
    for k in mask:
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[k:k + n]
    return mix(total)


def _index(texts: pa.ChunkedArray, ids: np.ndarray) -> dict:
    """Seeds of all items by mask, with the items' word hashes for comparing."""
    words = _split(texts)
    hashes = word_hashes(words, fold_case=True)
    whole = np.repeat(words.counts, words.counts)
    masks = []
    for length, mask in [*((WINDOW, m) for m in MASKS), *_short_masks()]:
        # Items shorter than a window are looked for as a whole.
        fits, span = (whole >= WINDOW, mask[-1] + 1) if length == WINDOW else (whole == length, length)
        at = np.flatnonzero(fits & words.has_window(span))
        if len(at):
            seeds = _seeds(hashes, mask)[at]
            order = np.argsort(seeds, kind="stable")
            maybe = np.zeros(1 << 20, dtype=bool)
            maybe[seeds & np.uint64((1 << 20) - 1)] = True
            masks.append((mask, span, seeds[order], at[order], np.flatnonzero(maybe)))
    return {"masks": masks, "hashes": hashes, "exact": _exact(words), "first": words.first, "ids": ids}


def _aligned(hashes: np.ndarray, words, index: dict) -> np.ndarray:
    """Distinct (text, item, shift) of all places where a text and an item share a seed."""
    text, found = words.text_of_word(), []
    for mask, span, keys, at, low_bits in index["masks"]:
        seeds = _seeds(hashes, mask)
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[low_bits] = True
        places = np.flatnonzero(maybe[seeds & np.uint64((1 << 20) - 1)] & words.has_window(span)[:len(seeds)])
        left, right = np.searchsorted(keys, seeds[places]), np.searchsorted(keys, seeds[places], "right")
        count = right - left
        places = np.repeat(places, count)
        entry = np.arange(len(places)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(left, count)
        item = np.searchsorted(index["first"], at[entry], "right") - 1
        found.append(np.column_stack([text[places], item, places - at[entry]]))
    found = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return np.unique(found, axis=0)


def _overlap(hashes: np.ndarray, exact: np.ndarray, begin: int, end: int, index: dict, item: int,
             shift: int) -> tuple | None:
    """The span of a text that matches an item at this alignment, within the tolerance."""
    first, last = index["first"][item], index["first"][item + 1]
    low, high = max(begin, first + shift), min(end, last + shift)
    width = min(WINDOW, last - first)
    if high - low < width:
        return None
    equal = hashes[low:high] == index["hashes"][low - shift:high - shift]
    other_number = ~equal & exact[low:high] & index["exact"][low - shift:high - shift]
    same = np.append(0, equal.cumsum())
    cost = np.append(0, (~equal + WINDOW * other_number).cumsum())
    good = np.flatnonzero(cost[width:] - cost[:-width] <= _tolerance(width))
    if not len(good):
        return None
    a, b = good[0], good[-1] + width
    return low + a - begin, low + b - begin, same[b] - same[a]


def _find(texts: pa.Array, index: dict) -> pa.Array:
    words = _split(texts)
    hashes, exact = word_hashes(words, fold_case=True), _exact(words)
    hits: list[list[dict]] = [[] for _ in range(len(texts))]
    for text, item, shift in _aligned(hashes, words, index).tolist():
        span = _overlap(hashes, exact, words.first[text], words.first[text + 1], index, item, shift)
        if span:
            hits[text].append({"item_id": int(index["ids"][item]), "begin": int(span[0]), "end": int(span[1]),
                               "matches": int(span[2])})
    return pa.array(hits, pa.list_(_HIT))


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", hits_col: str = "benchmark_hits") -> DataFrame:
    """``docs`` with ``hits_col``: each place where a document repeats a benchmark item.

    A hit names the item, the first and last word (``begin`` included, ``end`` not) and how many
    words between agree. It needs 13 consecutive words of the item with at most 2 replaced.
    Items of 5 to 12 words must occur whole with at most 1 replaced, and shorter ones unchanged,
    so an item of one word is found wherever that word occurs.

    Words are runs of letters, A-Z read as a-z, runs of digits, and the signs ``+ = ^``, beside a
    number also ``- * / < > %``; other punctuation and layout do not matter. A number or sign in
    place of another one is never tolerated: it makes a different exercise.

    Null and empty texts have no hits, repeated rows have the same ones, and an empty benchmark
    gives none. The benchmark is searched in blocks of ``BLOCK_TEXT``, whatever its size.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where(
        "id is not null and text is not null")
    blocks = (items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // BLOCK_TEXT + 1
    found = []
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        index = _index(table.column("text"), table.column("id").to_numpy())
        work = F.arrow_udf(sliced(lambda texts, index=index: _find(texts, index)), _HITS)
        found.append(work(F.col(text_col)))
    return docs.withColumn(hits_col, F.concat(*found) if len(found) > 1 else found[0])
