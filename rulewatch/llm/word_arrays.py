"""Words of a whole Arrow text column as NumPy arrays, with 64-bit hashes of words and word windows.

Tasks that compare word sequences work on these arrays instead of Python strings: a
column is split and hashed in a few passes over its bytes. Hashes depend only on the
words, so every task and every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time; bounds the temporary arrays, whatever the length of a text.
BLOCK_BYTES = 1 << 20
# Text handed to one round of array work by ``text_slices``.
SLICE_BYTES = 4 << 20

_ODD = 0x9E3779B97F4A7C15  # an odd 64-bit constant, so it has an inverse modulo 2^64


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Separators of ``[^\x20\x09-\x0D]+`` words.
WHITESPACE = _byte_set((0x20, 0x20), (0x09, 0x0D))
# Separators of words made of ASCII letters and all non-ASCII characters.
NOT_LETTERS = _byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass
class Words:
    """Word spans of several texts: word ``k`` is ``data[starts[k]:ends[k]]``."""

    data: np.ndarray
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def has_window(self, width: int) -> np.ndarray:
        """For each word: whether ``width`` words from it on lie in its own text."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts)) >= width


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offset of each text; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks]) if texts.num_chunks else pa.array(
            [], pa.large_string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(
        1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITESPACE) -> Words:
    """Spans of the maximal runs of non-separator bytes; no word crosses a text's end."""
    data, offsets = text_buffers(texts)
    solid = ~separators[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = solid[1:]
    after[inner - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible finalizer)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    code = np.arange(256, dtype=np.uint64)
    if fold_case:
        code[65:91] += np.uint64(32)
    return mix((code + np.uint64(1)) * np.uint64(_ODD))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of byte spans with ascending starts; ``fold_case`` reads A-Z as a-z."""
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    values = _byte_values(fold_case)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data) + 1, BLOCK_BYTES)), len(starts)))
    size = 0
    for low, high in zip(cuts[:-1], cuts[1:]):
        base, end = starts[low], ends[low:high].max()
        if end - base > size:
            size = int(max(end - base, BLOCK_BYTES))
            power = np.full(size, _ODD, np.uint64).cumprod()
            inverse = np.full(size, pow(_ODD, -1, 1 << 64), np.uint64).cumprod()
        total = np.zeros(end - base + 1, np.uint64)
        np.cumsum(values[data[base:end]] * power[:end - base], out=total[1:])
        at = starts[low:high] - base
        out[low:high] = (total[ends[low:high] - base] - total[at]) * inverse[at]
    return mix(out)


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(words.data, words.starts, words.ends, fold_case)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on; the last ``width - 1`` entries are 0."""
    out = np.zeros(len(hashes), np.uint64)
    n = len(hashes) - width + 1
    if n > 0:
        total = np.full(n, width, np.uint64)
        for k in range(width):
            total *= np.uint64(_ODD)
            total += hashes[k:k + n]
        out[:n] = mix(total)
    return out


def text_slices(batch: pa.RecordBatch | pa.Table, column: str, max_bytes: int = SLICE_BYTES) -> Iterator:
    """Consecutive row slices with about ``max_bytes`` of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False) if isinstance(
        batch, pa.RecordBatch) else pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    for low, high in zip(cuts[:-1], cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def sliced(work):
    """Make a function of a text array run over slices of bounded size and join its results."""

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [work(part.column("text")) for part in text_slices(batch, "text")]
        return pa.concat_arrays(parts) if parts else work(texts)

    return run
