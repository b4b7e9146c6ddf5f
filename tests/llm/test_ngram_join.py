"""Similarity groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from rulewatch.llm import ngram_join
from rulewatch.llm.components import connected_components
from rulewatch.llm.ngram_join import group_similar


def shingles(text, width):
    """The set of n-grams of a text, with A-Z read as a-z."""
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def all_pairs(rows, width, percent):
    """Expected groups, by comparing every two documents."""
    sets = {i: shingles(t, width) for i, t in rows}
    low = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return sorted((i, len(sets[i]), low[i]) for i in sets)


def made_rows(seed):
    """Made-up documents: chains of near copies, exact copies, short and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"v{i}" for i in range(60)]
    rows = []
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([2, 5, 40, 150, 400]))]
        for _ in range(rng.randint(1, 14)):
            rows.append((len(rows), " ".join(words)))
            for _ in range(rng.randint(0, max(1, len(words) // 60))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return [*rows, *((len(rows) + i, t) for i, t in enumerate(["", None, "one", "ONE", "two words", " \n", "é É"]))]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, width, percent):
    rows = made_rows(width)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    got = group_similar(docs, width, percent, chunk_bytes=20_000).collect()
    assert sorted(tuple(r) for r in got) == all_pairs(rows, width, percent)


def test_neighbourhood_of_one_block_does_not_split_shared_tasks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXT", 3000)
    members = [(i, 0, 50, 300) for i in range(10)] + [(i, i // 2, 50, 10) for i in range(10, 50)]
    tasks = ngram_join._search_tasks(spark.createDataFrame(members, "node long, component long, size long, bytes long"), 80)
    component, found = {m[0]: m[1] for m in members}, {}
    for r in tasks.collect():
        found.setdefault(r.task, []).append((component[r.node], r.side))
    assert all(len({c for c, _ in rows}) == 1 or {side for _, side in rows} == {0} for rows in found.values())


def test_large_neighbourhoods_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXT", 3000)
    rows = made_rows(8)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = group_similar(docs, 3, 90).collect()
    assert sorted(tuple(r) for r in got) == all_pairs(rows, 3, 90)


def chained_texts(count):
    """Made-up prose: texts of six phrases, each of which a few other texts use; some have a near copy."""
    rng = random.Random(count)
    texts = []
    for i in range(count):
        used = [rng.randrange(2 * count) for _ in range(6)]
        texts.append(" ".join(f"p{p}x{k}" for p in used for k in range(20)))
        if i % 10 == 0:
            texts.append(texts[-1] + " end")
    return list(enumerate(texts))


def test_texts_chained_by_phrases_are_not_all_compared(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXT", 5000)
    moved = {}
    plan = ngram_join._search_tasks

    def watched(members, percent):
        tasks = plan(members, percent).distinct()
        moved[count] = tasks.count()
        return tasks

    monkeypatch.setattr(ngram_join, "_search_tasks", watched)
    for count in (100, 400):
        rows = chained_texts(count)
        got = group_similar(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
        assert sorted(tuple(r) for r in got) == all_pairs(rows, 5, 80)
    assert moved[400] < 5 * moved[100]


def test_empty_table_and_null_ids(spark):
    assert group_similar(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "a b c"), (2, "a b c"), (None, None)]
    got = group_similar(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got if r.doc_id) == [(2, 2)]
    assert all(r.component_id is None for r in got if r.doc_id is None)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 100), (7, 7), (200, 200), (None, 5)]
    random.Random(1).shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(tuple(r) for r in got) == [(i, 1) for i in range(1, 61)] + [(90, 90), (100, 90)]


def test_no_empty_input_to_the_search():
    assert len(ngram_join.link_sets(np.zeros(0, np.uint64), np.zeros(1, np.int64), 90)) == 0
