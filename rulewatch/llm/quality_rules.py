"""Rule-based quality filtering through a ledger of rule results.

Every rule is evaluated once per document. The ledger keeps the measurements and a bit mask
of the rules a document fails, so policies (which rules count) can be changed, versioned and
compared later without reading the texts again: a policy is a mask, and an ablation counts
documents by bitwise comparison. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\f\r"
_WORD_BREAK = "[\\x20\\x09-\\x0D]+"

# Rule name -> condition under which a document fails it. A rule's bit is its position here,
# so new rules are only ever added at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "exclamations": "10 * n_exclamations > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

# Policy version -> the rules that decide.
POLICIES: dict[str, Sequence[str]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _removed(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are in ``characters``."""
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _WORD_BREAK), "")


def _repeated_words(words: Column) -> Column:
    """Words covered by 3-word windows that occur at least twice.

    Each window becomes one number, its hash above its position, so that sorting puts equal
    windows side by side. Neighbours with equal hashes are compared word by word.
    """

    def covered(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w).cast("long")))
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def same(x: Column, y: Column) -> Column:
            alike = F.call_function("shiftright", x, bits) == F.call_function("shiftright", y, bits)
            return F.coalesce(alike & (F.slice(w, x.bitwiseAND(low).cast("int") + 1, 3)
                                       == F.slice(w, y.bitwiseAND(low).cast("int") + 1, 3)), F.lit(False))

        windows = F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(w[i], w[i + 1], w[i + 2]), bits).bitwiseOR(
                i.cast("long"))))
        repeated = _let(windows, lambda s: F.filter(
            s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))))
        places = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    return F.when(F.size(words) >= 3, _let(words, covered)).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            rules: Mapping[str, str] = RULES) -> DataFrame:
    """The ledger: one row per document with its measurements and ``failures``, a bit per failed rule.

    A null text counts as empty, which has no words and fails the rule on few words. Repeated
    rows are measured alike, and further columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.char_length(F.translate(line, _SPACES, "")) > 0)
    words = split_words(text)
    counted = _let(F.struct(words.alias("words"), lines.alias("lines")), lambda x: F.struct(
        F.size(x["words"]).cast("long").alias("n_words"),
        _repeated_words(x["words"]).alias("n_repeat_words"),
        F.size(x["lines"]).cast("long").alias("n_lines"),
        (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines")))
    ledger = docs.select(
        F.col(id_col).alias(id_col), counted.alias("counted"),
        (F.char_length(text) - _removed(text, _SPACES)).cast("long").alias("word_chars"),
        _removed(text, SYMBOLS).alias("n_symbols"), _removed(text, "!").alias("n_exclamations"),
    ).select(id_col, "counted.*", "word_chars", "n_symbols", "n_exclamations")
    failures = F.lit(0).cast("long")
    for bit, condition in enumerate(rules.values()):
        failures = failures.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return ledger.withColumn("failures", failures)


def mask_of(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the rules that a policy uses."""
    names = list(rules)
    return sum(1 << names.index(name) for name in policy)


def fails(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(policy, rules)).cast("long")) != 0


def ablation(ledger: DataFrame, policy: Sequence[str], rules: Mapping[str, str] = RULES) -> DataFrame:
    """For each rule of a policy: ``failed`` documents, and those that ``only`` this rule rejects.

    ``only`` is how many more documents the policy would keep without the rule.
    """
    used = F.col("failures").bitwiseAND(F.lit(mask_of(policy, rules)).cast("long"))
    bits = {name: F.lit(1 << list(rules).index(name)).cast("long") for name in policy}
    counts = ledger.agg(*[f for name, bit in bits.items() for f in (
        F.count_if(used.bitwiseAND(bit) != 0).alias(f"{name}_failed"), F.count_if(used == bit).alias(f"{name}_only"))])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"{name}_failed").alias("failed"), F.col(f"{name}_only").alias("only"))
        for name in bits])).alias("row")).select("row.*")
