"""Count the tokens that texts have under a given tokenizer, without encoding most of their words.

A byte-level tokenizer first splits a text into pre-tokens and then merges the bytes of each
one by itself. ``prove`` finds out once, before any text is read, which strings of the
vocabulary come out as a single token when encoded alone. Such a pre-token always counts one,
so it only has to be looked up; the library merges the rest, each distinct one once.

Texts are split here by the same rule as in the tokenizer. The two may know different versions
of Unicode, so ``prove`` also compares how they class every character, and texts with a
character on which they differ are encoded whole, as are texts that hold special strings.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.llm.word_arrays import sliced
from rulewatch.session import ship_package

# How byte-level tokenizers split texts into pre-tokens.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Merged pre-tokens whose counts a worker keeps at hand.
KNOWN_PIECES = 400_000
# Pre-tokens of one text held at a time.
PIECES_AT_ONCE = 1 << 20
# Characters from here on are unassigned or rare; texts with them are encoded whole.
_LAST_COMPARED = 0x40000


@dataclass(frozen=True)
class TokenRules:
    """A tokenizer and what has been proven about it."""

    kind: str  # file ending: "json" or "model"
    definition: bytes
    single: frozenset[str] = frozenset()  # strings that are one token when encoded alone
    special: tuple[str, ...] = ()  # texts that hold one of these strings are encoded whole
    unsure: frozenset[str] | None = None  # so are texts with such a character; None: all texts are


def _library(kind: str, definition: bytes):
    """A function that gives the number of tokens of each text, as the tokenizer's library counts them."""
    if kind == "model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=definition)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _differing(characters: tuple[str, ...], split) -> set[str]:
    """Characters that ``split`` and ``SPLIT`` class differently, seen between a letter, a digit and a sign."""
    text = "".join(f"a{c}1{c}." for c in characters)
    ends = {end for _, (_, end) in split(text)} ^ {m.end() for m in SPLIT.finditer(text)}
    return {characters[(end - 1) // 5] for end in ends}


def prove(tokenizer_file: str) -> TokenRules:
    """Read a tokenizer and find the strings that it always gives one token.

    The file is one of the ``tokenizers`` library (.json) or of ``sentencepiece`` (.model). The
    proof is for byte-level tokenizers that change nothing before they split; for all others
    no string is proven and every text is encoded by the library.
    """
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    if tokenizer_file.endswith(".model"):
        return TokenRules("model", definition)
    parts = json.loads(definition)
    split = parts["pre_tokenizer"] or {}
    if (parts["normalizer"] is not None or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True)):
        return TokenRules("json", definition)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    single = frozenset(s for s, n in zip(strings, _library("json", definition)(strings)) if n == 1)
    characters = [chr(c) for c in range(_LAST_COMPARED) if not 0xD800 <= c < 0xE000]
    unsure = set().union(*(_differing(block, tokenizer.pre_tokenizer.pre_tokenize_str)
                           for block in batched(characters, 64)))
    return TokenRules("json", definition, single, tuple(t["content"] for t in parts["added_tokens"]), frozenset(unsure))


class TokenCounter:
    """Counts the tokens of texts in one worker."""

    def __init__(self, rules: TokenRules) -> None:
        self.encode = _library(rules.kind, rules.definition)
        self.rules = rules
        self.merged: dict[str, int] = {}

    def _count_pieces(self, pieces: list[str]) -> int:
        single = self.rules.single
        rest = [p for p in pieces if p not in single]
        new = list(set(rest).difference(self.merged))
        if len(self.merged) + len(new) > KNOWN_PIECES:
            self.merged.clear()
            new = list(set(rest))
        self.merged.update(zip(new, self.encode(new)))
        return len(pieces) - len(rest) + sum(map(self.merged.__getitem__, rest))

    def _encoded_whole(self, text: str) -> bool:
        if self.rules.unsure is None or any(token in text for token in self.rules.special):
            return True
        if text.isascii():
            return False
        characters = set(text)
        return max(characters) >= chr(_LAST_COMPARED) or not self.rules.unsure.isdisjoint(characters)

    def count(self, text: str) -> int:
        """The number of tokens of a text."""
        if self._encoded_whole(text):
            return self.encode([text])[0]
        if len(text) <= PIECES_AT_ONCE:
            return self._count_pieces(SPLIT.findall(text))
        found: Iterable[str] = (m.group() for m in SPLIT.finditer(text))
        return sum(self._count_pieces(list(part)) for part in batched(found, PIECES_AT_ONCE))


_COUNTERS: dict[bytes, TokenCounter] = {}  # one for each tokenizer that this worker has used


def with_token_counts(docs: DataFrame, rules: TokenRules, text_col: str = "text",
                      result_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, without begin, end or other added tokens.

    A null text counts as empty and has none. Special strings inside a text count as the library
    counts them by default. Equal rows get equal counts; a column named ``result_col`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(rules)  # as large as the tokenizer's file

    def count(texts: pa.Array) -> pa.Array:
        rules = shared.value
        if rules.definition not in _COUNTERS:
            _COUNTERS[rules.definition] = TokenCounter(rules)
        counter = _COUNTERS[rules.definition]
        return pa.array([counter.count(t) if t else 0 for t in texts.to_pylist()], pa.int64())

    return docs.withColumn(result_col, F.arrow_udf(sliced(count), "long")(F.col(text_col)))
