"""Rule measurements against plain Python, and policies over the ledger."""

import random
import re

from rulewatch.llm import quality_rules as q

SPACE = " \t\n\x0b\f\r"


def direct(text):
    """Expected measurements of one text."""
    text = text or ""
    words = [w for w in re.split(f"[{SPACE}]+", text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), sum(map(len, words)), sum(c in q.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered))


def made_texts():
    """Made-up texts: repeated phrases and lines, symbols, white space of all kinds."""
    rng = random.Random(2)
    words = ["a", "b", "cc", "é", "#", "d|", "<x>", "𝒳", "\u00a0"]
    texts = ["".join(rng.choice(words) + rng.choice(SPACE + " " * 6) for _ in range(rng.randint(0, 120)))
             for _ in range(120)]
    return [*texts, None, "", " ", "\n\n", "a b c", "a a a a", "a b c a b c", "x " * 3000, "\r\nw\r\nw\r\nw"]


def test_measurements(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, words string, n_words int")
    got = q.measure(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == [
        direct(t) for t in texts]


def test_policies_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (2, "too short"), (3, good.replace(" ", " $ ")), (4, "$ " * 60), (None, None)]
    ledger = q.measure(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = {name: sorted(r[0] for r in ledger.where(~q.fails(p)).select("doc_id").collect())
            for name, p in q.POLICIES.items()}
    assert kept == {"base": [1, 3], "v1": [1]}
    counts = {r.rule: (r.failed, r.only) for r in q.ablation(ledger, q.POLICIES["v1"]).collect()}
    assert counts["few_words"] == (2, 2) and counts["symbols"] == (2, 1) and counts["exclamations"] == (0, 0)


def test_runs_without_python(spark):
    plan = q.measure(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan.split("Physical Plan")[1] and "Arrow" not in plan.split("Physical Plan")[1]
    assert q.measure(spark.createDataFrame([], "doc_id long, text string")).collect() == []
