"""Find out, for 64-bit keys held by many chunks of a corpus, what all chunks together know of each key.

Each chunk sends its distinct keys once, packed as sorted arrays split by key range, so a
key that fills a third of the corpus still arrives only once per chunk. One task per key
range combines the chunks' values and answers every chunk that needs to know. Spark
shuffles a few binary rows per chunk and range instead of one row for each key.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes that one chunk of a corpus holds; also sets how many keys a range task sees.
CHUNK_BYTES = 8 << 20

ASK_SCHEMA = "bucket int, chunk int, keys binary, facts binary"
ANSWER_SCHEMA = "chunk int, keys binary, facts binary"

_ASK = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("facts", pa.binary())])
_ANSWER = pa.schema([("chunk", pa.int32()), ("keys", pa.binary()), ("facts", pa.binary())])


def count_chunks(docs: DataFrame, text: str, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Chunks needed so that each holds about ``chunk_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length(F.col(text)).cast("long"))).first()[0] or 0
    return int(total // chunk_bytes) + 1


def ask(chunk: int, keys: np.ndarray, facts: np.ndarray, buckets: int) -> pa.Table:
    """Rows that carry a chunk's sorted distinct ``keys`` with one int64 fact each to their key ranges."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(keys)] if len(keys) else [0]
    spans = list(zip(cuts[:-1], cuts[1:]))
    return pa.table({
        "bucket": pa.array([int(bucket[a]) for a, _ in spans], pa.int32()),
        "chunk": pa.array([chunk] * len(spans), pa.int32()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
        "facts": pa.array([facts[a:b].tobytes() for a, b in spans], pa.binary()),
    }, schema=_ASK)


def unpack(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """The concatenated arrays of a binary column."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def answer(asked: DataFrame, combine: np.ufunc, tell: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
           with_facts: bool = True) -> DataFrame:
    """Combine each key's facts over all chunks and send the result back where it matters.

    ``combine`` is a ufunc such as ``np.minimum`` or ``np.add``. ``tell(own, total, holders)``
    says, for each chunk's key, whether that chunk is to hear of it, given its own fact,
    the combined one and the number of chunks that hold the key.
    """

    def work(table: pa.Table) -> pa.Table:
        keys = unpack(table, "keys", np.uint64)
        facts = unpack(table, "facts", np.int64)
        sizes = np.array([len(k) // 8 for k in table.column("keys").to_pylist()])
        chunk = np.repeat(table.column("chunk").to_numpy(), sizes)
        order = np.argsort(keys, kind="stable")
        keys, facts, chunk = keys[order], facts[order], chunk[order]
        group = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        holders = np.diff(np.append(group, len(keys)))
        total = np.repeat(combine.reduceat(facts, group), holders)
        heard = tell(facts, total, np.repeat(holders, holders))
        keys, total, chunk = keys[heard], total[heard], chunk[heard]
        order = np.argsort(chunk, kind="stable")
        keys, total, chunk = keys[order], total[order], chunk[order]
        cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1), len(chunk)] if len(chunk) else [0]
        spans = list(zip(cuts[:-1], cuts[1:]))
        return pa.table({
            "chunk": pa.array([int(chunk[a]) for a, _ in spans], pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "facts": pa.array([total[a:b].tobytes() if with_facts else b"" for a, b in spans], pa.binary()),
        }, schema=_ANSWER)

    return asked.groupBy("bucket").applyInArrow(work, ANSWER_SCHEMA)
