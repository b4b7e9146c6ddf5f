"""Find word sequences that occur together more often than their parts suggest.

Phrases are counted by dynamic itemset counting. The texts are dealt into shards that are
scanned in turn, over and over. Single words are counted from the start; a longer phrase
becomes active as soon as both phrases without its last and without its first word have
reached the threshold, and is then counted until it has seen every shard once. Different
lengths are thus counted in the same scan, and phrases that cannot be frequent not at all.

What has reached the threshold is told to the scanning tasks in bitmaps of bounded size. A phrase
that slips through because of a shared bit is only counted in more scans than it needs to be.
Totals are taken over one cycle of scans, in which each shard occurs once, so they stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.llm.word_arrays import (mix, span_hashes, split_words, text_buffers, text_slices, window_hashes,
                                       word_hashes)
from rulewatch.session import run_dir, ship_package

# Bytes that end a piece of text; no phrase goes beyond one.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\f\r"))
SEPARATORS = BREAKS | np.isin(np.arange(256), list(b" \t"))
# Parts of the texts that are scanned in turn.
SHARDS = 2
# Bits of the maps that tell which phrases have reached the threshold: so many for each phrase, up to a limit.
MAP_SHARE = 64
LARGEST_MAP = 1 << 27
# Text bytes whose sequences are counted together in a task.
COUNTED_BYTES = 16 << 20
# One in so many texts is searched first for the strings of frequent phrases.
FIRST_NAMED = 16
NO_LANGUAGE = "und"

_COUNTS = "key long, n long"
_NAMES = "lang string, phrase string, key long, words long"


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as strings."""
    sizes = ends - starts
    offsets = np.append(0, sizes.cumsum())
    chosen = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(chosen))


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key has its bit set."""
    at = (keys >> np.uint64(3)) & np.uint64(len(bits) * 8 - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 != 0


class Sequences:
    """The word sequences of some texts: a key for each, and how many words follow in the same piece."""

    def __init__(self, part: pa.RecordBatch) -> None:
        self.words = split_words(part.column("text"), SEPARATORS)
        self.text = self.words.text_of_word()
        self.langs = pc.fill_null(part.column("lang"), NO_LANGUAGE).dictionary_encode()
        self.lang = self.langs.indices.to_numpy()[self.text]
        # With a letter before the name, since an empty name has no bytes to hash.
        names, offsets = text_buffers(pc.binary_join_element_wise("l", self.langs.dictionary, ""))
        self.seeds = span_hashes(names, offsets[:-1], offsets[1:])[self.lang]
        self.hashes = word_hashes(self.words, fold_case=True)
        n = len(self.text)
        breaks = BREAKS[self.words.data].cumsum()[self.words.starts]
        first = np.flatnonzero(np.append(True, (breaks[1:] != breaks[:-1]) | (self.text[1:] != self.text[:-1]))[:n])
        ends = np.append(first, n)[1:]
        self.room = np.repeat(ends, ends - first) - np.arange(n)  # words from this one to the end of its piece

    def keys(self, length: int) -> np.ndarray:
        """A key for the sequence from each word on; its last three bits are the length."""
        return mix(window_hashes(self.hashes, length) ^ self.seeds) & ~np.uint64(7) | np.uint64(length)

    def strings(self, at: np.ndarray, length: int) -> pa.Array:
        """The sequences from the given words on, in lower case and joined by single spaces."""
        data = self.words.data
        data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        parts = [_spans(data, self.words.starts[at + k], self.words.ends[at + k]) for k in range(length)]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())


def _count(part: pa.RecordBatch, with_words: bool, reached: np.ndarray, recent: np.ndarray,
           lengths: list[int]) -> Iterator[pa.RecordBatch]:
    """How often each active sequence occurs; ``lengths`` are those of sequences in ``recent``."""
    found = Sequences(part)

    def counts(keys: np.ndarray) -> pa.RecordBatch:
        keys, n = np.unique(keys, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["key", "n"])

    if with_words:
        yield counts(found.keys(1))
    for length in lengths:
        keys = found.keys(length)
        known = _marked(reached, keys)
        active = np.flatnonzero((found.room[:-1] > length) & known[:-1] & known[1:])
        active = active[_marked(recent, keys[active]) | _marked(recent, keys[active + 1])]
        if len(active):
            yield counts(found.keys(length + 1)[active])


def _label(part: pa.RecordBatch, longest: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The strings of sequences that may have reached the threshold, and the words of each language."""
    found = Sequences(part)
    names = found.langs.dictionary.cast(pa.string())
    total = np.bincount(found.lang, minlength=len(names))
    yield pa.RecordBatch.from_arrays([names, pa.nulls(len(names), pa.string()), pa.nulls(len(names), pa.int64()),
                                      pa.array(total, pa.int64())], ["lang", "phrase", "key", "words"])
    for length in range(1, longest + 1):
        keys = found.keys(length)
        at = np.flatnonzero(_marked(wanted, keys) & (found.room >= length))
        keys, index = np.unique(keys[at], return_index=True)
        at = at[index]
        yield pa.RecordBatch.from_arrays([
            names.take(pa.array(found.lang[at])), found.strings(at, length), pa.array(keys.view(np.int64)),
            pa.nulls(len(at), pa.int64())], ["lang", "phrase", "key", "words"])


def _bits(phrases: DataFrame, bits: int) -> np.ndarray:
    """A bit for the key of each phrase; ``bits`` bounds what reaches the driver."""
    place = F.shiftright("key", 3).bitwiseAND(F.lit(bits - 1).cast("long")) + 1
    rows = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros(max(bits, 1 << 15) // 8, np.uint8)
    for row in rows:
        out[(row.bucket - 1) << 12:row.bucket << 12] = np.frombuffer(row.bits, np.uint8)
    return out[:bits // 8]


def _map_size(phrases: int, largest: int) -> int:
    return min(largest, 1 << max(10, (phrases * MAP_SHARE).bit_length()))


def _by_slice(work, *options):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", COUNTED_BYTES):
                yield from work(part, *options)

    return run


def count_phrases(docs: DataFrame, longest: int = 5, threshold: int = 100, shards: int = SHARDS,
                  largest_map: int = LARGEST_MAP, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Count the phrases of up to ``longest`` (at most 7) words that occur ``threshold`` times in their language.

    Returns the phrases (``lang``, ``phrase``, ``length``, ``n``), single words included, and the
    number of all words by ``lang``. Words are separated by spaces and tabs, phrases do not
    cross punctuation marks or line ends, and A-Z count as a-z. Overlapping occurrences count.
    A null text has no words and a null language is ``und``; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = run_dir(spark, "phrases")
    docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                (F.monotonically_increasing_id() % shards).alias("shard")).where("text is not null").write.partitionBy(
        "shard").option("compression", "zstd").parquet(f"{path}/texts")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{path}/texts")
    known = spark.createDataFrame([], "key long, reached int, n long")
    step, latest = 0, 0
    while step < shards or step <= latest + shards:
        # A longer phrase is active while it has not seen all shards since the later of its parts got there.
        new = (F.col("reached") >= step - shards) & (F.col("key").bitwiseAND(7) < longest)
        sizes = known.groupBy(new.alias("new"), F.col("key").bitwiseAND(7).alias("length")).count().collect()
        size = _map_size(sum(r["count"] for r in sizes), largest_map)
        scan = _by_slice(_count, step < shards, _bits(known, size), _bits(known.where(new), size),
                         sorted(r.length for r in sizes if r.new))
        texts.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(scan, _COUNTS).groupBy("key").agg(
            F.sum("n").alias("n")).write.parquet(f"{path}/counts/{step}")
        # The last scans cover every shard once, so their sum is never too high, and right after a full cycle.
        cycle = [f"{path}/counts/{s}" for s in range(max(0, step - shards + 1), step + 1)]
        spark.read.schema(_COUNTS).parquet(*cycle).groupBy("key").agg(F.sum("n").alias("n")).where(
            F.col("n") >= threshold).write.parquet(f"{path}/frequent/step={step}")
        known = spark.read.schema(f"{_COUNTS}, step int").parquet(f"{path}/frequent").groupBy("key").agg(
            F.min("step").alias("reached"), F.max("n").alias("n"))
        if not known.where((F.col("reached") == step) & (F.col("key").bitwiseAND(7) < longest)).isEmpty():
            latest = step
        step += 1
    frequent = missing = known.select("key", "n")
    # Nearly all phrases occur in a small part of the texts; only the missing ones are looked for in the rest.
    early = F.xxhash64("text") % FIRST_NAMED == 0
    for name, docs in (("early", texts.where(early)), ("late", texts.where(~early))):
        scan = _by_slice(_label, longest, _bits(missing, _map_size(missing.count(), largest_map)))
        docs.select("lang", "text").mapInArrow(scan, _NAMES).groupBy("lang", "phrase", "key").agg(
            F.sum("words").alias("words")).write.parquet(f"{path}/names/part={name}")
        names = spark.read.schema(f"{_NAMES}, part string").parquet(f"{path}/names")
        missing = missing.join(names, "key", "left_anti")
    # Names found through a shared bit may come twice, or belong to phrases that are not frequent.
    names.where("key is not null").select("lang", "phrase", "key").distinct().join(frequent, "key").select(
        "lang", "phrase", F.col("key").bitwiseAND(7).cast("int").alias("length"), "n").write.parquet(f"{path}/phrases")
    words = names.where("key is null and words > 0").groupBy("lang").agg(F.sum("words").alias("n"))
    return spark.read.parquet(f"{path}/phrases"), words


def _part(first: Column | int, length: Column) -> Column:
    """Some words of a phrase."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(docs: DataFrame, top: int = 2000, longest: int = 5, threshold: int = 100, covered: int = 100,
                 **options) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    A phrase of ``a`` occurrences is cut in two in every way. With ``l`` and ``r`` occurrences of the
    parts and ``n`` words in the language, a cut scores ``1000 * a * n / (l * r)``, rounded down; the
    lowest score counts, with the shorter first part among equals. A phrase is left out if a longer
    one that contains it has at least ``covered`` percent of its occurrences. ``options`` go to
    ``count_phrases``, which also says how nulls are treated. An empty table has no phrases.
    """
    counts, words = count_phrases(docs, longest, threshold, **options)
    phrases = counts.where("length > 1")
    # Whatever contains a phrase contains it with one word more, at least as often.
    one_less = F.col("length") - 1
    inner = phrases.where("length > 2").select(
        "lang", F.explode(F.array(_part(1, one_less), _part(2, one_less))).alias("phrase"), F.col("n").alias("longer"))
    phrases = phrases.join(inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"],
                           "left").where(f"longer is null or 100 * longer < {covered} * n")
    cuts = phrases.select("lang", "phrase", "length", F.col("n").alias("a"),
                          F.explode(F.sequence(F.lit(1), one_less)).alias("cut"))
    cuts = cuts.withColumn("first", _part(1, F.col("cut"))).withColumn("rest", _part(F.col("cut") + 1, F.col("length")))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(words, "lang")
    exact = {name: f"cast({name} as decimal(19, 0))" for name in "anlr"}
    score = F.expr("1000 * {a} * {n} div ({l} * {r})".format(**exact))
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn(
        "rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
