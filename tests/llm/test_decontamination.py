"""Benchmark passages in made-up documents: whole, partial and with replaced words."""

import random

from rulewatch.llm import decontamination
from rulewatch.llm.decontamination import with_benchmark_hits


def filler(rng, n):
    return [f"f{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}" for _ in range(n)]


def made_case():
    """Items, documents and for each document the items it holds."""
    rng = random.Random(9)
    items = {i: [f"b{chr(97 + i)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(n)]
             for i, n in enumerate([40, 30, 13, 8, 5, 3])}
    docs, expected = [], []

    def add(words, found):
        docs.append((len(docs), " ".join([*filler(rng, rng.randint(0, 50)), *words, *filler(rng, 20)])))
        expected.append(found)

    for i, words in items.items():
        add(words, {i})
        add([w.upper() + "," for w in words], {i})
    for _ in range(60):  # any 13 words with any two of them replaced
        start, part = rng.randint(0, 27), None
        part = items[0][start:start + 13]
        for k in rng.sample(range(13), 2):
            part[k] = "other"
        add(part, {0})
    for _ in range(20):
        add(items[1][:10], set())
    add([*items[0], *items[1]], {0, 1})
    add([], set())
    return items, docs, expected


def test_finds_passages_and_leaves_others(spark, monkeypatch):
    items, docs, expected = made_case()
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, "")],
                                      "item_id long, text string")
    frame = spark.createDataFrame([(*d, "x") for d in docs] + [(900, None, "x"), (901, "", "x")],
                                  "doc_id long, text string, item_id string")
    for block in (decontamination.BLOCK_TEXT, 200):
        monkeypatch.setattr(decontamination, "BLOCK_TEXT", block)
        got = with_benchmark_hits(frame, benchmark).orderBy("doc_id").collect()
        assert [{h.item_id for h in r.benchmark_hits} for r in got] == [*expected, set(), set()]
    hit = got[0].benchmark_hits[0]
    assert docs[0][1].split()[hit.begin:hit.end] == items[0] and hit.matches == 40


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.benchmark_hits for r in with_benchmark_hits(docs, none).collect()] == [[]]
    assert with_benchmark_hits(docs.where("false"), none).collect() == []


# Items and documents made up for this test.
SHORT_ITEMS = {
    1: "12 + 30 = 42", 2: "x^2 - 9 = 0", 3: "Which planet is nearest to the sun?", 4: "Crimson otters",
    5: "Tom has 5 red pears and buys 7 more, then he eats 2. How many pears are left?",
}
SHORT_CASES = [
    ("It follows that 12+30=42.", {1}), ("It follows that 12 + 31 = 43, or 12 - 30 = 42.", set()), ("12 30 42", set()),
    ("Solve x^2-9 = 0 now", {2}), ("Solve x^2 + 9 = 0 now", set()),
    ("Say which planet lies nearest to the sun", {3}), ("Say which planet lies nearest to a sun", set()),
    ("which planet is nearest to the", set()),
    ("* Which planet\n* is nearest - to the sun", {3}), ("Two crimson, otters", {4}), ("Two crimson sea otters", set()),
    ("Tom has 5 green pears and buys 7 more, then he eats 2. How many plums are left?", {5}),
    ("Tom has 6 red pears and buys 8 more, then he eats 3. How many pears are left?", set()),
    ("7 -", set()), ("- 7", set()), ("%", set()),
]


def test_short_items_numbers_and_signs(spark):
    benchmark = spark.createDataFrame(list(SHORT_ITEMS.items()), "item_id long, text string")
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(SHORT_CASES)], "doc_id long, text string")
    got = with_benchmark_hits(docs.coalesce(1), benchmark).orderBy("doc_id").collect()
    assert [(r.text, {h.item_id for h in r.benchmark_hits}) for r in got] == SHORT_CASES


def test_one_replaced_word_in_items_of_every_length(spark):
    items = {n: [f"w{chr(97 + n)}{chr(97 + k)}" for k in range(n)] for n in range(5, 13)}
    cases = [(n, " ".join([*words[:k], "other", *words[k + 1:]])) for n, words in items.items() for k in range(n)]
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    got = with_benchmark_hits(spark.createDataFrame(cases, "n long, text string"), benchmark).collect()
    assert all([h.item_id for h in r.benchmark_hits] == [r.n] for r in got) and len(got) == len(cases)
