"""The pipeline's stages one after another, over stored tables and over odd rows."""

import os

import pytest

import corpus_pipeline


def staged(spark, docs, folder, scratch):
    """Results of all stages, each stored and read again; all but the last keep the columns."""
    out = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        result.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        out.append(docs)
    return out


def test_decisions_take_effect(spark, sf001, scratch_dir):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    calm, single, clean, mixed, tokens = staged(spark, docs, sf001, scratch_dir)
    assert docs.count() >= calm.count() > single.count() >= clean.count() > docs.count() / 2
    assert tokens.count() == mixed.count() > 0
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 3


@pytest.mark.parametrize("empty", [True, False])
def test_odd_rows(spark, sf001, scratch_dir, empty):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, None, None, "a", None), (3, "word " * 50_000, "en", None, 1),
            (4, "one two three four five six", "en", "b", 1), (4, "one two three four five six", "en", "b", 1),
            (5, "one two three four five six", "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    *_, single, clean, mixed, tokens = staged(spark, docs.where("false") if empty else docs, sf001, scratch_dir)
    assert sorted(r.doc_id or 0 for r in single.collect()) == ([] if empty else [0, 1, 2, 3, 4])
    assert tokens.count() == mixed.count()


def test_near_copies_with_missing_and_repeated_ids(spark, sf001):
    first, second, third = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(None, first), (None, first), (2, second), (2, second), (3, second), (3, third), (None, third), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.drop_near_copies(spark, docs, sf001).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, first), (2, second), (3, third), (None, None)], key=str)


def test_a_column_named_mix_stays(spark, sf001):
    docs = spark.createDataFrame([(1, "one two three", "a", "x")], "doc_id long, text string, source string, mix string")
    assert [tuple(r) for r in corpus_pipeline.mix_sources(spark, docs, sf001).distinct().collect()] == [(1, "one two three", "a", "x")]


def test_one_word_items_do_not_empty_the_corpus(spark, scratch_dir):
    leak = " ".join(f"q{i}" for i in range(15))
    items = spark.createDataFrame([(1, "in"), (2, "of the"), (3, leak)], "item_id long, text string")
    items.write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "made in one of the towns"), (2, f"see {leak} in"), (3, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir).collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]
