"""Phrases against counting every word sequence in plain Python."""

import random
import re
from collections import Counter

import pytest

from rulewatch.llm.phrases import collocations, count_phrases


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def all_counts(rows, longest):
    """Occurrences of every phrase and the words of every language."""
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, longest + 1):
                counts.update((lang, tuple(found[i:i + n])) for i in range(len(found) - n + 1))
    return counts, words


def expected(rows, top, longest, threshold, covered):
    counts, words = all_counts(rows, longest)
    frequent = {k: n for k, n in counts.items() if n >= threshold and len(k[1]) > 1}
    out = []
    for (lang, phrase), a in frequent.items():
        size = len(phrase)
        if any(other == lang and len(longer) > size and 100 * n >= covered * a and any(
                longer[i:i + size] == phrase for i in range(len(longer) - size + 1))
               for (other, longer), n in frequent.items()):
            continue
        scores = [(1000 * a * words[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k)
                  for k in range(1, size)]
        score, k = min(scores)
        out.append((lang, -score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, words[lang], -score))
    return ranked


def made_rows(seed, n):
    """Made-up texts with fixed phrases, punctuation between words, and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "ärger", "x", "y", "long\x0bline", "tab\tbed", "in New York City today", "a a a a",
                  "end. Start", "semi;colon", " ", "z" * 50]
    rows = [(rng.choice(["en", "de", None, "und", ""]), " ".join(
        rng.choice(vocabulary) for _ in range(rng.choice([0, 1, 5, 60])))) for _ in range(n)]
    return [*rows, ("en", None), (None, None), ("fr", ""), ("fr", " .. "), *[("en", "same text here again")] * 30]


COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


@pytest.mark.parametrize("threshold, covered, top, shards", [(20, 100, 2000, 3), (12, 60, 7, 1)])
def test_equals_counting_everything(spark, threshold, covered, top, shards):
    rows = made_rows(threshold, 250)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(3)
    got = collocations(docs, top, 5, threshold, covered, shards=shards).select(*COLUMNS).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, top, 5, threshold, covered)


def test_shared_bits_do_not_change_counts(spark):
    rows = made_rows(5, 150)
    phrases, words = count_phrases(spark.createDataFrame(rows, "lang string, text string"), 3, 15, shards=2, largest_map=64)
    counts, total = all_counts(rows, 3)
    assert {(r.lang, tuple(r.phrase.split(" "))): r.n for r in phrases.collect()} == {
        k: n for k, n in counts.items() if n >= 15}
    assert {r.lang: r.n for r in words.collect()} == {k: n for k, n in total.items() if n}


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string"), shards=2).collect() == []
