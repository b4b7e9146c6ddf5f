"""Token counts against the tokenizers' own encoding of whole texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rulewatch.llm import token_counts
from rulewatch.llm.token_counts import TokenCounter, prove, with_token_counts


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rules(folder):
    return prove(f"{folder}/byte_bpe_50k.json")


def made_texts(seed, n):
    """Made-up texts of words, white space, signs, rare characters and special strings."""
    rng = random.Random(seed)
    parts = ["word", "Words", "it's", "WE'LL", "Été,", " ", "  ", "\n", "\r\n", "\t", " ", "　", "12", "½", "漢字", "...",
             "x​", "\x1c", "\x85", "🙂", "qzxvk", "՘", "࢏", "\U000323b0", "\U000e0101", "é"]
    rare = ["<|endoftext|>", "<|endoftext"]
    return ["".join(rng.choice(parts if rng.random() < 0.99 else rare) + " " * rng.randint(0, 1)
                    for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_equals_the_encoding_of_whole_texts(folder, rules):
    texts = [*made_texts(1, 3000), "", " ", "a ", " a", "\n\n a", "<|endoftext|>"]
    encoded = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode_batch(texts, add_special_tokens=False)
    counter = TokenCounter(rules)
    assert [counter.count(t) for t in texts] == [len(e.ids) for e in encoded]


def test_proven_strings_are_single_tokens(folder, rules):
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    assert len(rules.single) > 49_000
    for string in random.Random(2).sample(sorted(rules.single), 500):
        assert len(plain.encode(string, add_special_tokens=False).ids) == 1


def test_long_texts_and_a_full_memory(rules, monkeypatch):
    text = " ".join(made_texts(3, 300)).replace("<", "").translate({0x558: None, 0x88F: None, 0x323B0: None, 0xE0101: None})
    whole = TokenCounter(rules).count(text)
    monkeypatch.setattr(token_counts, "PIECES_AT_ONCE", 100)
    monkeypatch.setattr(token_counts, "KNOWN_PIECES", 3)
    assert TokenCounter(rules).count(text) == whole == TokenCounter(rules).encode([text])[0]


def test_other_tokenizers_count_with_their_library(folder):
    texts = ["Hello there,  world", "", "Ünïcode 漢字"]
    words = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    counter = TokenCounter(prove(f"{folder}/word_bpe_49k.json"))
    assert [counter.count(t) for t in texts] == [len(words.encode(t, add_special_tokens=False).ids) for t in texts]
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    counter = TokenCounter(prove(f"{folder}/piece_bpe_32k.model"))
    assert [counter.count(t) for t in texts] == [len(pieces.encode(t)) for t in texts]


def test_odd_rows(spark, rules):
    rows = [(1, None, 5), (2, "", 5), (3, "one two", None), (3, "one two", None), (None, "word " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    got = with_token_counts(docs, rules).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 50_001), (1, 0), (2, 0), (3, 2), (3, 2)]
    assert with_token_counts(docs.where("false"), rules).collect() == []
