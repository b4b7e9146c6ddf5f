"""Passage removal against a direct search of every window."""

import random

from rulewatch.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, chunk string"


def direct(rows, window):
    """Expected output, by looking each window up among all windows of smaller ids."""
    places = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            places.setdefault(tuple(words[i:i + window]), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and min(places[tuple(words[i:i + window])]) < doc_id:
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def made_rows(n, seed=5):
    """Made-up documents that share passages at all alignments, with copies and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "ß,", "W1"]
    passages = [[rng.choice(vocabulary) for _ in range(length)] for length in (12, 13, 14, 25, 60)]
    rows = []
    for doc_id in range(n):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [rng.choice(vocabulary) for _ in range(rng.randint(0, 30))] + rng.choice(passages)
        rows.append((doc_id, rng.choice([" ", "\n", "\t "]).join(words)))
    return [*rows, (n, rows[3][1]), (n, rows[3][1]), (n + 1, None), (n + 2, ""), (n + 3, " \n "), (n + 4, "a " * 40)]


def test_equals_direct_search(spark):
    rows = made_rows(150)
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    for chunk_bytes in (1 << 20, 3000):
        got = remove_repeated_passages(docs, chunk_bytes=chunk_bytes).collect()
        assert sorted([tuple(r) for r in got], key=str) == direct(rows, 13)


def test_null_id_counts_as_largest(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = spark.createDataFrame([(None, passage), (None, passage), (4, passage)], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(-1, 20), (-1, 20), (4, 0)]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_long_text(spark):
    long_text = " ".join(f"w{i % 5000}" for i in range(300_000))
    rows = [(1, " ".join(f"w{i}" for i in range(100, 130))), (2, long_text)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_removed for r in got] == [0, 30 * 60]
