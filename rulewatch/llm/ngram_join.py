"""Group documents whose sets of word n-grams have a high Jaccard similarity.

The join is exact and runs as a threshold-occurrence search: two sets of similarity ``s``
share at least ``T`` elements, so a document's partners appear in at least ``T`` of the
inverted lists of its n-grams. As in DivideSkip, the longest lists are set aside; the short
ones are merged, and what occurs often enough there is probed in the long ones by binary
search (``link_sets``).

To spread this over a cluster, documents are first brought together that could be
partners at all:

1. Texts with equal sets form one class, and one document stands for it.
2. From each set the n-grams with the smallest hashes are kept, as many as similar sets need
   to have some in common. Their document frequencies are counted over all documents.
3. Of those, each document offers its rarest, again as many as any partner must share one of.
   N-grams that no other document has need not be offered, so most documents drop out.
4. Documents connected through offered n-grams form neighbourhoods, whose texts meet in one
   task. In ordinary prose, chains of shared phrases make neighbourhoods that grow with the corpus.
   Only documents that offer the same n-gram meet there, so the work follows the number of
   documents that share a rare phrase.
5. What is still large, such as thousands of near copies of one text, is cut by set size and into
   blocks, and each pair of blocks of comparable size is searched.

No step emits the pairs of a group; a search returns only links that connect new documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.llm import key_exchange
from rulewatch.llm.components import connected_components
from rulewatch.llm.word_arrays import mix, split_words, text_slices, window_hashes, word_hashes
from rulewatch.session import run_dir, ship_package

# Share of a set, beyond what may differ, that two similar sets keep in common in step 2.
SHARED_PART = 0.15
# Weight of list lengths when choosing how many lists to set aside.
SKIP_FACTOR = 0.01
# Text bytes in one block of a search; a task holds two blocks at most.
BLOCK_TEXT = 4 << 20


def ngram_sets(texts: pa.ChunkedArray | pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, concatenated, and where each text's begin.

    Words are compared with A-Z read as a-z. A text with fewer than ``width`` words has its
    whole word sequence as the only element, and one without words the empty set.
    """
    words = split_words(texts)
    hashes = word_hashes(words, fold_case=True)
    text = words.text_of_word()
    begins = np.flatnonzero(words.has_window(width))
    keys, owner = [window_hashes(hashes, width)[begins]], [text[begins]]
    for n in range(1, width):
        short = np.flatnonzero(words.counts == n)
        keys.append(window_hashes(hashes, n)[words.first[:-1][short]])
        owner.append(short)
    keys, owner = np.concatenate(keys), np.concatenate(owner)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[:len(keys)]
    return keys[new], np.searchsorted(owner[new], np.arange(len(words.offsets)))


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Elements that a set of ``size`` shares at least with any set of that similarity."""
    return -(-size * percent // 100)


def _common(size: np.ndarray | int) -> np.ndarray | int:
    return np.maximum(1, (size * SHARED_PART).astype(np.int64) if isinstance(size, np.ndarray) else int(
        size * SHARED_PART))


def _profiles(batches, width: int, percent: int):
    """For each document: its set's size, a 128-bit key of the set, and its smallest hashes."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            keys, first = ngram_sets(part.column("text"), width)
            size = np.diff(first)
            keep = np.minimum(size, size - least_overlap(size, percent) + _common(size))
            sums = np.append(np.uint64(0), keys.cumsum(dtype=np.uint64))
            mixed = np.append(np.uint64(0), mix(keys ^ np.uint64(0x5851F42D4C957F2D)).cumsum(dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(size, pa.int64()),
                pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                pa.array((mixed[first[1:]] - mixed[first[:-1]]).view(np.int64)),
                pa.array([keys[a:a + k].tobytes() for a, k in zip(first[:-1], keep)], pa.binary()),
                pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()),
            ], ["id", "size", "key1", "key2", "low", "bytes"])


def link_sets(keys: np.ndarray, first: np.ndarray, percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """Links that connect all sets of the given similarity, found with inverted lists.

    Set ``i`` is ``keys[first[i]:first[i + 1]]``, sorted. With ``side``, only sets of different
    sides are compared. Returns pairs of positions: enough links to connect whatever any
    similar pairs connect, not every such pair.
    """
    size = np.diff(first)
    owner = np.repeat(np.arange(len(size)), size)
    order = np.argsort(keys, kind="stable")
    holders = owner[order]
    begin = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else np.zeros(0, int)
    length = np.diff(np.append(begin, len(keys)))
    list_of = np.empty(len(keys), np.int64)
    list_of[order] = np.repeat(np.arange(len(begin)), length)
    root = np.arange(len(size))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i in np.argsort(size, kind="stable"):
        lists = list_of[first[i]:first[i + 1]]
        need = least_overlap(int(size[i]), percent)
        lists = lists[np.argsort(length[lists], kind="stable")]
        if len(lists) == 0 or np.count_nonzero(length[lists] > 1) < need:
            continue
        longest = int(length[lists[-1]])
        aside = min(need - 1, int(need / (SKIP_FACTOR * np.log2(longest) + 1)))
        short = lists[:len(lists) - aside]
        found, seen = np.unique(np.concatenate([holders[begin[k]:begin[k] + length[k]] for k in short]),
                                return_counts=True)
        # Smaller sets only, or equally large ones that come first: each pair is seen from one end.
        good = (seen >= need - aside) & ((size[found] < size[i]) | ((size[found] == size[i]) & (found < i))) & (
            size[found] * 100 >= size[i] * percent)
        if side is not None:
            good &= side[found] != side[i]
        found, seen = found[good], seen[good]
        order_seen = np.argsort(-seen, kind="stable")
        found, seen = found[order_seen], seen[order_seen]
        probes = np.sort(keys[first[i]:first[i + 1]][np.isin(list_of[first[i]:first[i + 1]], lists[len(lists) - aside:])])
        at = 0
        while at < len(found):
            j = found[at]
            if top(j) == top(i):
                at += 1
                continue
            own = keys[first[j]:first[j + 1]]
            place = np.minimum(np.searchsorted(own, probes), len(own) - 1)
            both = int(seen[at]) + int(np.count_nonzero(own[place] == probes))
            if 100 * both >= percent * (int(size[i]) + int(size[j]) - both):
                root[max(top(i), top(j))] = min(top(i), top(j))
                links.append((i, j))
            at += 1
    return np.array(links, np.int64).reshape(-1, 2)


def _search(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between the documents of one search task."""
    ids, side = table.column("node").to_numpy(), table.column("side").to_numpy()
    keys, first = ngram_sets(table.column("text"), width)
    links = link_sets(keys, first, percent, side if len(np.unique(side)) > 1 else None)
    return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})


def _size_bands(percent: int) -> Column:
    """The two bands of a set: similar sizes have at least one band in common."""
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100.0 / percent + 1e-6))).cast("int")
    return F.array(band, band + 1)


def _offered(classes: DataFrame, chunks: int, percent: int) -> DataFrame:
    """Rows ``key, band, id``: any two partners have a key and band in common (steps 2 and 3)."""
    rows = classes.select(F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), "id", "size", "low")

    def offer(table: pa.Table) -> pa.Table:
        keys, count = np.unique(key_exchange.unpack(table, "low", np.uint64), return_counts=True)
        return key_exchange.ask(table.column("chunk")[0].as_py(), keys, count.astype(np.int64), chunks)

    def rarest(table: pa.Table, known: pa.Table) -> pa.Table:
        frequent = key_exchange.unpack(known, "keys", np.uint64)
        count = key_exchange.unpack(known, "facts", np.int64)
        order = np.argsort(frequent)
        frequent, count = frequent[order], count[order]
        keys = key_exchange.unpack(table, "low", np.uint64)
        size = table.column("size").to_numpy()
        kept = np.array([len(k) // 8 for k in table.column("low").to_pylist()], np.int64)
        owner = np.repeat(np.arange(len(size)), kept)
        place = np.minimum(np.searchsorted(frequent, keys), max(len(frequent) - 1, 0))
        found = frequent[place] == keys if len(frequent) else np.zeros(len(keys), bool)
        often = np.where(found, count[place] if len(count) else 1, 1)
        order = np.lexsort((keys, often, owner))
        rank = np.arange(len(keys)) - np.repeat(np.cumsum(kept) - kept, kept)
        offered = kept - np.minimum(kept, _common(least_overlap(size, percent))) + 1
        chosen = order[(rank < np.repeat(offered, kept)) & (often[order] > 1)]
        owner = owner[chosen]
        return pa.table({"key": keys[chosen].view(np.int64), "id": table.column("id").to_numpy()[owner],
                         "size": size[owner]})

    counts = key_exchange.answer(rows.groupBy("chunk").applyInArrow(offer, key_exchange.ASK_SCHEMA), np.add,
                                 lambda own, total, holders: total > 1)
    return rows.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        rarest, "key long, id long, size long").select("key", "id", F.explode(_size_bands(percent)).alias("band"))


def _neighbour_links(offered: DataFrame) -> DataFrame:
    """Edges that connect all documents which could be partners."""
    lowest = offered.groupBy("key", "band").agg(F.min("id").alias("b"))
    return offered.join(lowest, ["key", "band"]).where("id != b").select(F.col("id").alias("a"), "b").distinct()


def _by_shared_ngram(members: DataFrame, offered: DataFrame) -> DataFrame:
    """Regroup ``members`` of large neighbourhoods by the n-grams they offer, where that moves less text.

    A neighbourhood cut into blocks sends each text to every block. Grouped by n-gram, a text goes
    to each n-gram that it shares; n-grams with the same holders count once. Near copies share most
    of theirs and stay together, while texts chained by phrases come apart.
    """
    blocks = F.floor(F.col("bytes") / BLOCK_TEXT) + 1
    large = members.groupBy("component").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") >= BLOCK_TEXT).select(
        "component", (F.col("bytes") * blocks).alias("in_blocks"))
    if large.isEmpty():
        return members
    stored = run_dir(members.sparkSession, "ngram-groups")
    held = offered.join(members.join(large, "component"), offered["id"] == members["node"])
    groups = held.groupBy("component", "in_blocks", "key", "band").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("who"), F.sum("bytes").alias("bytes"))
    groups.where("holders > 1").groupBy("component", "in_blocks", "holders", "who").agg(
        F.min(F.struct("key", "band")).alias("first"), F.min("bytes").alias("bytes")).write.parquet(stored)
    groups = members.sparkSession.read.parquet(stored)
    apart = groups.groupBy("component", "in_blocks").agg(F.sum(F.col("bytes") * blocks).alias("by_ngram")).where(
        "by_ngram < in_blocks").select("component")
    chosen = groups.join(apart, "component", "left_semi").select("first.*")
    regrouped = offered.join(chosen, ["key", "band"]).join(members, F.col("id") == F.col("node")).select(
        "node", F.xxhash64("key", "band").alias("component"), "size", "bytes")
    return members.join(apart, "component", "left_anti").select("node", "component", "size", "bytes").unionByName(regrouped)


def _search_tasks(members: DataFrame, percent: int) -> DataFrame:
    """Deal ``members(node, component, size, bytes)`` to search tasks: ``node, task, side``.

    Small neighbourhoods share tasks. A large one is dealt by size band and block, and a
    document goes to one task for each block it has to be compared with.
    """
    total = members.agg(F.sum("bytes")).first()[0] or 0
    whole = members.groupBy("component").agg((F.sum("bytes") >= BLOCK_TEXT).alias("large"))
    banded = members.join(whole, "component").select("node", "component", "large", "bytes", F.explode(
        F.when(F.col("large"), _size_bands(percent)).otherwise(F.array(F.lit(-1)))).alias("band"))
    blocks = banded.groupBy("component", "band").agg(
        (F.sum("bytes") / BLOCK_TEXT).cast("int").alias("last"))
    dealt = (banded.join(blocks, ["component", "band"])
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("last") + 1).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last")))))
    shared = F.pmod(F.xxhash64("component"), F.lit(int(total // BLOCK_TEXT) + 1))
    own = F.xxhash64("component", "band", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.select("node", F.when(F.col("large"), own).otherwise(shared).alias("task"),
                        F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("side"))


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                  chunk_bytes: int = key_exchange.CHUNK_BYTES) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Returns one row per input row: the id, ``n_shingles`` (distinct word n-grams of ``width``
    words) and ``component_id``, the smallest id that links lead to, the own id included.

    Words are runs of characters other than ASCII white space, with A-Z read as a-z. A text
    of fewer words counts as one n-gram; a text that is null or has no words is linked with
    nothing. Rows with the same id belong together. Rows with a null id have no component
    and link with nothing. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chunks = key_exchange.count_chunks(docs, text_col, chunk_bytes)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    stored = run_dir(spark, "ngram-profiles")
    texts.mapInArrow(lambda batches: _profiles(batches, width, percent),
                     "id long, size long, key1 long, key2 long, low binary, bytes long").write.parquet(stored)
    profiles = spark.read.parquet(stored)

    sets = ["size", "key1", "key2"]
    classes = profiles.where("size > 0 and id is not null").groupBy(*sets).agg(
        F.min("id").alias("id"), F.max("bytes").alias("bytes"))
    one_each = profiles.join(classes.select("id", *sets), ["id", *sets], "left_semi")
    _offered(one_each, chunks, percent).write.parquet(f"{stored}-offered")
    offered = spark.read.parquet(f"{stored}-offered")
    near = connected_components(_neighbour_links(offered))
    members = near.join(classes, near["node"] == classes["id"]).select("node", "component", "size", "bytes")
    tasks = _search_tasks(_by_shared_ngram(members, offered), percent).distinct()
    gathered = texts.join(tasks, texts["id"] == tasks["node"]).select("task", "node", "side", "text")
    links = gathered.groupBy("task").applyInArrow(lambda table: _search(table, width, percent), "a long, b long")
    found = connected_components(links)

    classes = classes.join(found, classes["id"] == found["node"], "left").select(
        *sets, F.coalesce("component", "id").alias("component"))
    return profiles.join(classes, sets, "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
