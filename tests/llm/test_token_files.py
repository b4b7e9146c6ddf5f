"""Token files: exact round trips and searches against the plain ids."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rulewatch.llm import token_files
from rulewatch.llm.token_files import (PieceEncoder, WaveletMatrix, count_tokens, find_token, read_token_files,
                                       tokens_at, write_token_files)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_texts():
    """Made-up texts with white space, scripts and special strings next to spaces."""
    rng = random.Random(3)
    parts = ["word", "Été,", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "'s", "12", "<|endoftext|>", "漢字", "...", "x\u200b", "\x1c", "🙂"]
    return ["".join(rng.choice(parts) + " " * rng.randint(0, 1) for _ in range(rng.randint(0, 60))) for _ in range(400)]


def test_pieces_give_the_ids_of_whole_texts(tokenizer_file):
    texts = [*made_texts(), "", " ", " a", "a ", "a", "\na b"]
    plain = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        got = PieceEncoder(file.read()).encode(texts)
    assert [np.frombuffer(x, np.uint32).tolist() for x in got] == [
        e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_plain_words_are_not_cut_again(tokenizer_file, monkeypatch):
    words = ["rule", "Verkehr,", "Übermaß.", "naïveté!?", "don't", "x_y", "word_%%", "a", "ÿ;", "ab12"]
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    cut, ids_of = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: cut.append(text) or ids_of(text))
    text = " ".join(["start", *words, *words])
    assert np.frombuffer(encoder.encode([text])[0], np.uint32).tolist() == encoder.tokenizer.encode(text).ids
    sent = " ".join(cut)
    assert not [w for w in ("rule", "Verkehr", "Übermaß", "naïveté", "ÿ") if w in sent]


def test_lines_are_encoded_in_pieces(tokenizer_file, monkeypatch):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    cut, ids_of = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: cut.append(text) or ids_of(text))
    texts = ["Rule one.\n\nNext  rule\nends here\n", " Rule", "\nRule", "", "Rule "]
    assert [np.frombuffer(x, np.uint32).tolist() for x in encoder.encode(texts)] == [
        encoder.tokenizer.encode(text).ids for text in texts]
    assert cut == []


def test_known_pieces_stay_bounded(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_BYTES", 2000)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    for k in range(30):
        texts = [*made_texts()[k * 10:k * 10 + 10], " ".join(f"rule {'abcdefghij'[k % 10]}{'xyz'[k // 10]}{c}" for c in "klmnopqrst")]
        assert [np.frombuffer(x, np.uint32).tolist() for x in encoder.encode(texts)] == [
            encoder.tokenizer.encode(text).ids for text in texts]
        assert encoder.known.nbytes < 12_000


def test_a_lookup_takes_less_memory_than_the_known_pieces(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    letters = "abcdefghijklmnopqrstuvwxyz"
    encoder.encode([" ".join(a + b + c + d for a in letters[:6] for b in letters for c in letters for d in letters)])
    usual = pa.default_memory_pool()
    counted = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(counted)
    try:
        places = encoder._look_up(pa.array(["fzzz", "", "aaab"], pa.large_string()))
    finally:
        pa.set_memory_pool(usual)
    assert encoder.known.take(pa.array(places)).to_pylist() == ["fzzz", "", "aaab"]
    assert counted.max_memory() < encoder.known.nbytes


def test_ids_are_joined_across_blocks(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "_SPANS", 7)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    texts = made_texts()
    assert [np.frombuffer(x, np.uint32).tolist() for x in encoder.encode(texts)] == [
        encoder.tokenizer.encode(text).ids for text in texts]


def test_matrix_searches():
    ids = np.random.default_rng(1).zipf(1.3, 5000).clip(0, 60000).astype(np.uint32)
    matrix = WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all()
    for position in (0, 1, 63, 64, 511, 512, 4999):
        assert matrix[position] == ids[position]
        assert matrix.rank(1, position) == (ids[:position] == 1).sum()
    for token in [*range(40), *ids[-50:].tolist(), 59_999, 2**20]:
        assert matrix.select(token).tolist() == np.flatnonzero(ids == token).tolist()
    assert matrix.select(2, slice(5, 6)).tolist() == np.flatnonzero(ids == 2)[5:6].tolist()
    assert matrix.select(2, slice(10**6, None)).tolist() == []
    assert matrix.rank(2**20, 5000) == 0
    assert WaveletMatrix.build(ids[:0]).decode().tolist() == []


def test_round_trip(spark, tokenizer_file, scratch_dir):
    texts = made_texts()[:150]
    rows = [(i * 7 - 50, t, "x", 1) for i, t in enumerate(texts)] + [(5000, None, "x", 1), (5001, "", None, None)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, start int")
    write_token_files(docs, f"{scratch_dir}/files", tokenizer_file, shard_text=2000)
    got = read_token_files(spark, f"{scratch_dir}/files").orderBy("start").collect()
    plain, start = Tokenizer.from_file(tokenizer_file), 0
    for row, (doc_id, text, *_) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_searches_in_written_files(spark, tokenizer_file, scratch_dir):
    rows = [*enumerate(made_texts()[:150]), (None, "word word")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch_dir}/files", tokenizer_file,
                      shard_text=2000)
    plain = [(r.doc_id, np.frombuffer(r.ids, np.uint32).tolist())
             for r in read_token_files(spark, f"{scratch_dir}/files").orderBy("start").collect()]
    ids = [i for _, doc in plain for i in doc]
    word = plain[0][1][0]
    tokens = [2, word, ids[77], 49_999, 10**6]
    counted = count_tokens(spark, f"{scratch_dir}/files", tokens).collect()
    assert {r.token: r.n for r in counted} == {t: ids.count(t) for t in tokens}
    for token in (2, word, 10**6):
        found = [(r.doc_id, r.position) for r in find_token(spark, f"{scratch_dir}/files", token).collect()]
        assert sorted(found, key=str) == sorted(((d, k) for d, doc in plain for k, i in enumerate(doc) if i == token), key=str)
    asked = [0, 1, len(ids) // 2, len(ids) - 1, len(ids)]
    got = {r.position: r.token for r in tokens_at(spark, f"{scratch_dir}/files", asked).collect()}
    assert got == {p: ids[p] for p in asked[:-1]}


def test_null_ids_and_empty_table(spark, tokenizer_file, scratch_dir):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (None, None)], "doc_id long, text string")
    write_token_files(docs, f"{scratch_dir}/nulls", tokenizer_file)
    assert [r.doc_id for r in read_token_files(spark, f"{scratch_dir}/nulls").orderBy("start").collect()] == [None, None, 1]
    write_token_files(docs.where("false"), f"{scratch_dir}/none", tokenizer_file)
    assert read_token_files(spark, f"{scratch_dir}/none").collect() == []
    assert [r.n for r in count_tokens(spark, f"{scratch_dir}/none", [2]).collect()] == [0]
    assert tokens_at(spark, f"{scratch_dir}/none", [0]).collect() == find_token(spark, f"{scratch_dir}/none", 2).collect() == []
