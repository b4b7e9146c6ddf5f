"""Token ids of documents in compressed, searchable files.

Each file holds the ids of a range of documents in ascending id order as wavelet matrices:
one bit plane for each bit of the ids, each plane ordered by the bits above it. Counts of set
bits along the planes are stored beside them, so single tokens (``tokens_at``), numbers of
occurrences (``count_tokens``) and their places (``find_token``) are read without decoding.

A file is Parquet, so that Spark can write it to and read it from any store; each row is one
matrix over whole documents.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulewatch.llm import key_exchange
from rulewatch.llm.word_arrays import text_slices
from rulewatch.session import ship_package

END_ID = 2
# Tokens after which a matrix is closed; a longer document still gets one of its own.
MATRIX_TOKENS = 2 << 20
# Distinct text pieces whose ids a worker keeps at hand for the next texts, about a million words.
KNOWN_BYTES = 24 << 20
# Text whose distinct pieces are encoded once, and text of such pieces that goes to the tokenizer at a time.
COLUMN_BYTES = 8 << 20
PIECES_BYTES = 256 << 10

_FILE_SCHEMA = ("shard int, matrix int, n_tokens long, doc_ids binary, doc_tokens binary, "
                "planes array<binary>, zeros array<long>, ones array<binary>")
_RANK_WORDS = 8  # 64-bit words between stored counts


@dataclass
class WaveletMatrix:
    """A sequence of ids as bit planes, highest bit first."""

    size: int
    planes: list[np.ndarray]  # packed bits as 64-bit words
    zeros: list[int]  # clear bits of each plane
    ones: list[np.ndarray]  # set bits of each plane before every group of words, and in all

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, zeros, counts = [], [], []
        for bit in reversed(range(int(ids.max()).bit_length() if len(ids) else 0)):
            ones = (ids >> ids.dtype.type(bit)) & ids.dtype.type(1) != 0
            packed = np.packbits(ones, bitorder="little")
            plane = np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view(np.uint64)
            per_group = np.add.reduceat(np.bitwise_count(plane).astype(np.uint32), np.arange(0, len(plane), _RANK_WORDS))
            planes.append(plane)
            counts.append(np.append(0, per_group.cumsum()).astype(np.uint32))
            rest = ids.compress(~ones)
            zeros.append(len(rest))
            ids = np.concatenate([rest, ids.compress(ones)])
        return cls(len(ids), planes, zeros, counts)

    def decode(self) -> np.ndarray:
        """All ids in order: the planes are undone from the lowest to the highest."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane.view(np.uint8), count=self.size, bitorder="little").view(bool)
            before = np.empty_like(ids)
            before[~ones] = ids[:zeros]
            before[ones] = ids[zeros:] | kind(1 << level)
            ids = before
        return ids.astype(np.uint32)

    def _ones(self, level: int, position: int) -> int:
        """Set bits of a plane before ``position``."""
        plane = self.planes[level]
        word, bit = divmod(position, 64)
        group = word // _RANK_WORDS
        count = int(self.ones[level][group]) + int(np.bitwise_count(plane[group * _RANK_WORDS:word]).sum())
        return count + (int(plane[word]) & ((1 << bit) - 1)).bit_count() if bit else count

    def __getitem__(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            ones = self._ones(level, position)
            bit = int(plane[position // 64]) >> (position % 64) & 1
            value = value * 2 + bit
            position = self.zeros[level] + ones if bit else position - ones
        return value

    def _range_of(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        begin = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, begin), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                begin, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                begin, end = begin - a, end - b
        return begin, end

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before ``end``."""
        begin, end = self._range_of(token, end)
        return end - begin

    def _places_of_bits(self, level: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Where the set or clear bits of a plane with these ascending numbers are."""
        before = self.ones[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * (64 * _RANK_WORDS) - before
        first = np.searchsorted(before, numbers[0], "right") - 1
        last = np.searchsorted(before, numbers[-1], "right")
        words = self.planes[level][first * _RANK_WORDS:last * _RANK_WORDS]
        places = np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little") == bit)
        return places[numbers - before[first]] + first * (64 * _RANK_WORDS)

    def select(self, token: int, numbers: slice = slice(None)) -> np.ndarray:
        """The positions of the occurrences of ``token``, or of those with the given numbers."""
        at = np.arange(*self._range_of(token, self.size))[numbers]
        for level in reversed(range(len(self.planes) if len(at) else 0)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._places_of_bits(level, bit, at - self.zeros[level] if bit else at)
        return at


# A Latin word and the ASCII signs behind it, perhaps on a new line. An apostrophe can join letters, so it is
# not among these.
_SIGNS = re.escape(string.punctuation.replace("'", ""))
_PLAIN_WORD = f"^\n?[A-Za-zÀ-ÖØ-öø-ÿ]+[{_SIGNS}]*$"
_WORDS_A_LINE = 32  # plain words that the model gets at once
_SPANS = 1 << 16  # spans of ids that are joined at a time


def _byte_letters() -> str:
    """The characters by which byte-level tokenizers write the 256 bytes, except for the zero byte."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    letters = [chr(byte if byte in own else next(others)) for byte in range(256)]
    letters[0] = "\0"
    return "".join(letters)


def _joined(ids: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The spans ``ids[first:first + sizes]`` in a row."""
    joined, at = np.empty(sizes.sum(), ids.dtype), 0
    for low in range(0, len(sizes), _SPANS):
        count = sizes[low:low + _SPANS]
        places = np.repeat(first[low:low + _SPANS] - count.cumsum() + count, count)
        places += np.arange(len(places))
        joined[at:at + len(places)] = ids[places]
        at += len(places)
    return joined


def _cut(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts in a row and where each text's begin."""
    # Each text gets a line break in front, so that all pieces begin with one or follow a space.
    line, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    lines = pc.binary_join_element_wise(line, pc.replace_substring(texts, "\n", " \n"), nothing)
    cut = pc.split_pattern(lines, " ")
    return cut.flatten().dictionary_encode(), cut.offsets.to_numpy()[:-1]


def _places_among(known: pa.Array, pieces: pa.Array) -> np.ndarray:
    """Where the distinct ``pieces`` are among the distinct ``known`` ones; -1 for new ones."""
    # A table is made of the values searched in, so the many known pieces are searched for among the few.
    found = pc.index_in(known, pieces)
    places = np.full(len(pieces), -1)
    places[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
    return places


class PieceEncoder:
    """Encode texts with a ``tokenizers`` file, each distinct piece of a column once.

    A byte-level tokenizer never joins what lies before a single space or line break to what
    comes after, so texts are cut there and the ids of their pieces joined. Texts with more
    than two white-space characters in a row, with others than these two at a cut, or with strings
    that stand for special tokens, are encoded in one go, as are all texts if the tokenizer
    splits differently.

    Most pieces are plain words, perhaps with signs behind them. If no merge of the tokenizer's
    model reaches over the places where they would be cut, the model gets many such words at once,
    without cutting them first.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        self.special = [token["content"] for token in parts["added_tokens"]]
        self.line_break, self.space = self._ids("\n"), self._ids(" ")
        self.in_pieces = (parts["normalizer"] is None and split.get("type") == "ByteLevel" and split.get(
            "use_regex", True) and not split["add_prefix_space"] and len(self.line_break) == 1)
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\0")
        self.byte_letters = _byte_letters()
        vocabulary = self.tokenizer.get_vocab()
        space, line = self.byte_letters[ord(" ")], self.byte_letters[ord("\n")]
        self.begins_piece = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.begins_piece[[number for token, number in vocabulary.items() if token[0:1] in (space, line)]] = True
        # Pieces whose ids are known, at first an empty line and nothing between two spaces. Those of piece k are
        # ``ids[first[k]:first[k] + sizes[k]]``; the size is -1 if its texts have to be encoded in one go.
        self.known = pa.array(["\n", ""], pa.large_string())
        self.ids = np.append(self.line_break, self.space)
        self.first, self.sizes = np.array([0, 1]), np.array([1, len(self.space)])
        self.knows_words = {space, line} <= vocabulary.keys() and self._merges_words_alone(parts["model"], space, line)

    def _merges_words_alone(self, model: dict, space: str, line: str) -> bool:
        """Whether the model gives plain words in a row the ids that it gives each part of them alone."""
        changed = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        if model.get("type") != "BPE" or any(map(model.get, changed)):
            return False
        second = re.escape(self.byte_letters[0x80:0xC0])  # of the two bytes of a letter that is not ASCII
        letter = f"(?:[A-Za-z]|(?:^|{self.byte_letters[0xC3]})[{second}])"
        over = re.compile(f"{letter}[{_SIGNS}{space}{line}]|[{_SIGNS}][{space}{line}]|{line}[A-Za-z{self.byte_letters[0xC3]}]")
        merged = (pair.replace(" ", "") if isinstance(pair, str) else "".join(pair) for pair in model["merges"])
        return not any(map(over.search, merged))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _ids_of_words(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words and where each word begins; those not on a new line follow a space."""
        cuts = pa.array([*range(0, len(pieces), _WORDS_A_LINE), len(pieces)], pa.int64())
        lines = pc.binary_join(pa.LargeListArray.from_arrays(cuts, pieces), pa.scalar(" ", pa.large_string()))
        text = " " + "\0 ".join(lines.to_pylist())
        written = codecs.charmap_decode(text.replace(" \n", "\n").encode(), "strict", self.byte_letters)[0]
        ids = np.array(self.words.encode_batch_fast([written], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.flatnonzero(self.begins_piece[ids])

    def _ids_of_others(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for other pieces, each encoded as a line of one text."""
        on_line = pc.starts_with(pieces, "\n").to_numpy(zero_copy_only=False)
        ids = self._ids("".join([piece if line else f"\n {piece}" for piece, line in zip(pieces.to_pylist(), on_line)]))
        begins = np.flatnonzero(ids == self.line_break[0])
        kept = np.ones(len(ids), bool)
        kept[begins[~on_line]] = False
        return ids[kept], begins - (~on_line).cumsum() + ~on_line

    def _learn(self, pieces: pa.Array) -> None:
        """Add distinct new pieces to the known ones."""
        plain = pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(zero_copy_only=False) & self.knows_words
        first, sizes = np.zeros((2, len(pieces)), np.int64)
        others = np.flatnonzero(~plain)
        bare = [piece.removeprefix("\n") for piece in pieces.take(pa.array(others)).to_pylist()]
        sizes[others[[not piece or piece[0].isspace() or piece[-1].isspace() for piece in bare]]] = -1
        found, at = [self.ids], len(self.ids)
        for places, encode in ((np.flatnonzero(plain), self._ids_of_words),
                               (others[sizes[others] == 0], self._ids_of_others)):
            chosen = pa.RecordBatch.from_arrays([pieces.take(pa.array(places)), pa.array(places)], ["piece", "place"])
            for part in text_slices(chosen, "piece", PIECES_BYTES):
                ids, begins = encode(part.column("piece"))
                place = part.column("place").to_numpy()
                first[place] = at + begins
                sizes[place] = np.diff(begins, append=len(ids))
                found.append(ids)
                at += len(ids)
        self.known = pa.concat_arrays([self.known, pieces])
        self.ids = np.concatenate(found)
        self.first, self.sizes = np.append(self.first, first), np.append(self.sizes, sizes)

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """The numbers of distinct pieces among the known ones."""
        places = _places_among(self.known, pieces)
        if self.known.nbytes > KNOWN_BYTES:  # go on with the blank pieces and those that these texts have
            kept = np.union1d([0, 1], places[places >= 0])
            self.ids = _joined(self.ids, self.first[kept], self.sizes[kept].clip(0))
            self.known, self.sizes = self.known.take(pa.array(kept)), self.sizes[kept]
            self.first = self.sizes.clip(0).cumsum() - self.sizes.clip(0)
            places[places >= 0] = np.searchsorted(kept, places[places >= 0])
        new = places < 0
        if learned := np.count_nonzero(new):
            places[new] = len(self.known) + np.arange(learned)
            self._learn(pieces.filter(pa.array(new)))
        return places

    def encode_column(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text followed by ``end_id``, and their number for each text.

        A null counts as empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.in_pieces or not len(texts):
            ids = [np.append(self._ids(text), np.uint32(end_id)) for text in texts.to_pylist()]
            return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array([len(i) for i in ids], np.int64)
        pieces, begin = _cut(texts)
        which = self._look_up(pieces.dictionary)[pieces.indices.to_numpy()]
        del pieces
        pa.default_memory_pool().release_unused()  # cutting takes most memory; joining the ids needs room of its own
        found, first, sizes, blank = self.ids, self.first[which], self.sizes[which], which < 2
        in_one_go = sizes < 0
        in_one_go[1:] |= blank[1:] & blank[:-1]
        in_one_go[begin] = sizes[begin] < 0  # the piece before belongs to another text
        in_one_go = np.logical_or.reduceat(in_one_go, begin)
        for token in self.special:
            in_one_go |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if in_one_go.any():
            sizes[np.repeat(in_one_go, np.diff(begin, append=len(which)))] = 0
            whole = [np.append(self.line_break, self._ids(text)) for text in texts.filter(pa.array(in_one_go)).to_pylist()]
            lengths = np.array([len(ids) for ids in whole])
            first[begin[in_one_go]] = len(found) + lengths.cumsum() - lengths
            sizes[begin[in_one_go]] = lengths
            found = np.concatenate([found, *whole])
        ids = _joined(found, first, sizes)
        counts = np.add.reduceat(sizes, begin)
        # The line break in front of each text makes room for the end id of the text before.
        ids = np.append(ids[1:], ids[:1])
        ids[counts.cumsum() - 1] = end_id
        return ids, counts

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        ids, counts = self.encode_column(pa.array(texts, pa.large_string()), END_ID)
        return [ids[end - n:end - 1].tobytes() for end, n in zip(counts.cumsum(), counts)]


_ENCODERS: dict[str, PieceEncoder] = {}  # one for each tokenizer that this worker has used


def _matrix_row(shard: int, matrix: int, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    doc_ids, counts, ids = map(np.concatenate, zip(*parts))
    built = WaveletMatrix.build(ids.astype(np.uint16) if ids.max() < 1 << 16 else ids)
    return pa.RecordBatch.from_pylist([{
        "shard": shard, "matrix": matrix, "n_tokens": len(ids), "doc_ids": doc_ids.tobytes(),
        "doc_tokens": counts.tobytes(), "planes": [p.tobytes() for p in built.planes], "zeros": built.zeros,
        "ones": [c.tobytes() for c in built.ones]}], _ARROW_FILE)


_ARROW_FILE = pa.schema([("shard", pa.int32()), ("matrix", pa.int32()), ("n_tokens", pa.int64()),
                         ("doc_ids", pa.binary()), ("doc_tokens", pa.binary()), ("planes", pa.list_(pa.binary())),
                         ("zeros", pa.list_(pa.int64())), ("ones", pa.list_(pa.binary()))])


def _encode_partition(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    if definition not in _ENCODERS:
        _ENCODERS[definition] = PieceEncoder(definition)
    encoder = _ENCODERS[definition]
    shard, matrix, parts, size = TaskContext.get().partitionId(), 0, [], 0
    for batch in batches:
        for part in text_slices(batch, "text", COLUMN_BYTES):
            ids, counts = encoder.encode_column(part.column("text"), end_id)
            doc_ids = pc.fill_null(part.column("id"), -(2**63)).to_numpy()
            ends = counts.cumsum()
            doc, token = 0, 0  # the first ones that are not in a matrix yet
            while (last := int(np.searchsorted(ends, token + MATRIX_TOKENS - size))) < len(ends):
                parts.append((doc_ids[doc:last + 1], counts[doc:last + 1], ids[token:ends[last]]))
                yield _matrix_row(shard, matrix, parts)
                doc, token, matrix, parts, size = last + 1, int(ends[last]), matrix + 1, [], 0
            if doc < len(ends):
                parts.append((doc_ids[doc:], counts[doc:], ids[token:]))
                size += len(ids) - token
    if parts:
        yield _matrix_row(shard, matrix, parts)
    # Workers wait for their next task with what they hold, beside those that are at work.
    pa.default_memory_pool().release_unused()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text", shard_text: int = key_exchange.CHUNK_BYTES) -> None:
    """Write the token ids of all documents to a new folder ``path``, one file per shard.

    Documents are encoded whole, without special tokens, and followed by ``end_id``. They are
    ordered by id, null first, over all files; rows with equal ids stand side by side. A null
    or empty text has only the end id. ``shard_text`` is the text, in bytes, that goes into one file.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shards = key_exchange.count_chunks(docs, text_col, shard_text)
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange(
        shards, "id").sortWithinPartitions("id")
    ordered.mapInArrow(lambda batches: _encode_partition(batches, definition, end_id), _FILE_SCHEMA).write.option(
        "compression", "zstd").parquet(path)


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], [np.frombuffer(p, np.uint64) for p in row["planes"]], row["zeros"],
                         [np.frombuffer(c, np.uint32) for c in row.get("ones", ())])


def _decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = _matrix(row).decode()
            counts = np.frombuffer(row["doc_tokens"], np.int64)
            doc_ids = np.frombuffer(row["doc_ids"], np.int64)
            ends = counts.cumsum()
            data = ids.tobytes()
            for low in range(0, len(counts), 1000):
                part = slice(low, low + 1000)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids[part], pa.int64(), mask=doc_ids[part] == -(2**63)),
                    pa.array(row["first"] + ends[part] - counts[part]), pa.array(counts[part]),
                    pa.array([data[4 * (e - n):4 * e] for e, n in zip(ends[part], counts[part])], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])


def _offsets(files: DataFrame) -> DataFrame:
    """One narrow row per matrix: ``first`` counts the ids of all matrices before it."""
    before = Window.orderBy("shard", "matrix").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("shard", "matrix", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents back: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one in all files; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    files = spark.read.schema(_FILE_SCHEMA).parquet(path)
    return files.drop("ones").join(_offsets(files), ["shard", "matrix"]).mapInArrow(
        _decode_rows, "doc_id long, start long, n_tokens long, ids binary")


def count_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """How often each of a few ``tokens`` occurs in all files: ``token`` and ``n``, 0 included."""
    ship_package(spark)
    asked = sorted(set(tokens))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = _matrix(row)
                yield pa.RecordBatch.from_pydict({"token": asked, "n": [matrix.rank(t, matrix.size) for t in asked]})

    files = spark.read.schema(_FILE_SCHEMA).parquet(path).drop("doc_ids", "doc_tokens")
    none = spark.createDataFrame([(t, 0) for t in asked], "token long, n long")
    return files.mapInArrow(count, "token long, n long").unionByName(none).groupBy("token").agg(F.sum("n").alias("n"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """All occurrences of ``token``: ``doc_id`` and ``position``, counted from 0 in the document."""
    ship_package(spark)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = _matrix(row).select(token)
                counts = np.frombuffer(row["doc_tokens"], np.int64)
                ends = counts.cumsum()
                doc = np.searchsorted(ends, at, "right")
                doc_ids = np.frombuffer(row["doc_ids"], np.int64)[doc]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64(), mask=doc_ids == -(2**63)),
                                                  pa.array(at - (ends - counts)[doc])], ["doc_id", "position"])

    return spark.read.schema(_FILE_SCHEMA).parquet(path).mapInArrow(find, "doc_id long, position long")


def tokens_at(spark: SparkSession, path: str, positions: Sequence[int]) -> DataFrame:
    """The ids at a few ``positions``, counted from 0 over all files: ``position`` and ``token``.

    Only the files that hold a position are opened; positions behind the last id give no row.
    """
    ship_package(spark)
    files = spark.read.schema(_FILE_SCHEMA).parquet(path).drop("doc_ids", "doc_tokens")
    asked = spark.createDataFrame([(p,) for p in set(positions)], "position long")
    spans = _offsets(files).join(files.select("shard", "matrix", "n_tokens"), ["shard", "matrix"])
    inside = F.col("position").between(F.col("first"), F.col("first") + F.col("n_tokens") - 1)
    places = spans.join(F.broadcast(asked), inside).groupBy("shard", "matrix", "first").agg(
        F.collect_list("position").alias("positions")).collect()  # at most one row per position asked for

    def get(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {(p["shard"], p["matrix"]): p for p in found}
        for batch in batches:
            for row in batch.to_pylist():
                if place := wanted.get((row["shard"], row["matrix"])):
                    matrix = _matrix(row)
                    yield pa.RecordBatch.from_pydict({"position": place["positions"], "token": [
                        matrix[p - place["first"]] for p in place["positions"]]})

    found = [p.asDict() for p in places]
    return files.where(F.col("shard").isin([p["shard"] for p in found])).mapInArrow(get, "position long, token long")
