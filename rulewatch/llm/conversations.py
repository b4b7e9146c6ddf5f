"""Find the faults of chat conversations and repair their structure with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user turn and
an assistant turn. Reading it takes four states: nothing read yet, after the system turn, after
a user turn, and after an assistant turn. Edits are written as one letter each:

* ``K`` keeps a turn; free.
* ``R`` gives it the role that is due, user or assistant; costs 3.
* ``D`` deletes it; costs 4, and is a must for blank turns and repeated ones.
* ``I`` inserts an empty turn of the role that is due; costs 3.

A truncated turn that stays costs 3 more. Of the cheapest edits those are taken whose letters
come first in the alphabet. They are found as in Hirschberg's alignment: costs of reaching each
state are carried forward to the middle and costs of finishing from it backward, the best state to
cross in is chosen, and both halves are solved in the same way. This needs no table of all
turns and states, so a task keeps one byte for each turn of the conversation it works on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rulewatch.session import ship_package

SPACES = " \t\n\x0b\f\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # what was read last
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
RESET, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs
SOUND, BLANK, DUPLICATE, CUT = range(4)  # faults
# A turn is coded as its role, as above with 0 for any other, plus 4 times its fault.
END = 16  # the code after the last turn
_LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_NEVER = 1 << 40
# Turns of conversations whose edits are remembered, because many look alike.
_SHORT = 32


@cache
def _moves(code: int) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and letters of the best way from one state to another over one turn.

    Insertions count with the turn that follows them. All letters thus end with the turn's own,
    and none are the beginning of others, so that parts can be compared before they are joined.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    role, fault = code % 4, code // 4
    for start in range(4):
        state, paid, letters = start, 0, ""
        for _ in range(3):
            ways = []
            if code == END:
                ways += [(state, 0, "")] if state in (NOTHING, ASSISTANT) else []
            else:
                ways.append((state, DELETE, "D"))
                if fault not in (BLANK, DUPLICATE):
                    stays = TRUNCATED if fault == CUT else 0
                    ways.append((DUE[state], RESET + stays, "R"))
                    if role == DUE[state] or role == SYSTEM and state == NOTHING:
                        ways.append((role, stays, "K"))
            for end, cost, letter in ways:
                way = (paid + cost, letters + letter)
                best[start, end] = min(best.get((start, end), way), way)
            state, paid, letters = DUE[state], paid + INSERT, letters + "I"
    return best


@cache
def _forward(reached: tuple, code: int) -> tuple:
    """For each state after one more turn: cost beyond the cheapest, and the place of its letters among all."""
    ways = [min(((reached[start][0] + cost, reached[start][1], letters) for (start, end), (cost, letters) in _moves(
        code).items() if end == state and reached[start]), default=None) for state in range(4)]
    least = min(way[0] for way in ways if way)
    order = sorted(way[1:] for way in ways if way)
    return tuple(way and (way[0] - least, order.index(way[1:])) for way in ways)


@cache
def _backward(finish: tuple, code: int) -> tuple:
    """For each state before one more turn: cost of finishing beyond the cheapest."""
    costs = [min((cost + finish[end] for (start, end), (cost, _) in _moves(code).items() if start == state),
                 default=_NEVER) for state in range(4)]
    return tuple(min(cost - min(costs), _NEVER) for cost in costs)


def _between(codes: bytes, start: int, finish: tuple) -> str:
    """The best letters from a state to one with the cost ``finish`` of going on."""
    if len(codes) == 1:
        return min((cost + finish[end], letters) for (begin, end), (cost, letters) in _moves(codes[0]).items()
                   if begin == start)[1]
    middle = len(codes) // 2
    reached = tuple((0, 0) if state == start else None for state in range(4))
    for code in codes[:middle]:
        reached = _forward(reached, code)
    back = finish
    for code in reversed(codes[middle:]):
        back = _backward(back, code)
    cross = min((reached[state][0] + back[state], reached[state][1], state) for state in range(4) if reached[state])[2]
    return _between(codes[:middle], start, tuple(0 if state == cross else _NEVER for state in range(4))) + _between(
        codes[middle:], cross, finish)


def find_edits(codes: bytes) -> str:
    """The letters of the cheapest edits of a conversation, first in the alphabet among equals."""
    return _between(codes + bytes([END]), NOTHING, (0, 0, 0, 0))


_remembered = lru_cache(1 << 16)(find_edits)


def _cost(codes: bytes, audit: str) -> int:
    cut = sum(code // 4 == CUT and letter != "D" for code, letter in zip(codes, audit.replace("I", "")))
    return RESET * audit.count("R") + DELETE * audit.count("D") + INSERT * audit.count("I") + TRUNCATED * cut


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, max_text: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most 1000 rows and little more than ``max_text`` characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == 1000 or size > max_text:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _diagnose(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, turns in groupby(rows, itemgetter(0)):
        codes, first, last, distinct = bytearray(), None, None, 0
        for _, turn, code in turns:
            codes.append(code)
            if turn is not None and turn != last:  # turns come in order
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        faults = [sum(codes.count(4 * fault + role) for role in range(4)) for fault in (BLANK, DUPLICATE, CUT)]
        illegal = sum((a % 4, b % 4) not in _LEGAL for a, b in zip(codes, codes[1:]))
        audit = (_remembered if len(codes) <= _SHORT else find_edits)(bytes(codes))
        yield (conversation, 0 if first is None else last - first + 1 - distinct, *faults, illegal,
               _cost(codes, audit), audit)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with nulls read as one space; ``text_id`` settles the order of turns with one number and role."""
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("text_id"))


def _code() -> Column:
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    fault = F.when(F.col("last") == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(
        ~F.col("last").isin(*".!?"), CUT).otherwise(SOUND)
    return role + 4 * fault


def diagnose(turns: DataFrame) -> DataFrame:
    """Count the faults of each conversation and find the edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns are taken
    in order of ``turn``, null first, and then by role. Returns one row per conversation: ``gaps``
    (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault),
    ``illegal`` (neighbours whose roles cannot follow each other), ``cost`` and ``audit`` (the edits).
    A null role or text counts as one space, so such a turn gets a role or is deleted. An empty
    table gives no rows.
    """
    ship_package(turns.sparkSession)
    # Only these short rows are shuffled, once: the window and the final order share the partitions.
    short = _ordered(turns).select("conv_id", "turn", "role", "text_id", F.right(F.rtrim("text", F.lit(SPACES)), F.lit(
        1)).alias("last")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text_id").orderBy(F.asc_nulls_first("turn"))
    coded = short.withColumn("copy", F.row_number().over(copies)).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text_id", "copy").select("conv_id", "turn", _code().alias("code"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = StructType([turns.schema["conv_id"], *(StructField(name, LongType()) for name in counts),
                         StructField("audit", StringType())])
    arrow = to_arrow_schema(schema)
    return coded.mapInArrow(lambda batches: _batches(_diagnose(_rows(batches)), arrow), schema)


def _repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, turns in groupby(rows, itemgetter(0)):
        state, step = NOTHING, 0
        for letter in next(turns)[1]:
            role, text = (_ROLES[DUE[state]], "") if letter == "I" else next(turns)[2:]
            if letter == "D":
                continue
            if letter == "R":
                role = _ROLES[DUE[state]]
            state = SYSTEM if role[0] == "s" else DUE[state]
            yield conversation, step, role, text
            step += 1


def repaired_turns(turns: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits in ``diagnosis``: ``conv_id``, ``step``, ``role``, ``text``.

    Each partition holds whole conversations, one after the other and in order, so that a reader
    can go through them as a stream. A conversation without sound turns has no rows.
    """
    ship_package(turns.sparkSession)
    edits = diagnosis.select("conv_id", "audit")
    # The edits of a conversation arrive before its turns.
    rows = edits.unionByName(_ordered(turns), allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "text_id")
    schema = StructType([turns.schema["conv_id"], StructField("step", LongType()), StructField("role", StringType()),
                         StructField("text", StringType())])
    arrow = to_arrow_schema(schema)
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(
        lambda batches: _batches(_repair(_rows(batches)), arrow), schema)


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, turns in groupby(rows, itemgetter(0)):
        digest, before = hashlib.sha256(), ""
        for _, _, role, text in turns:
            digest.update(f"{before}{role}:{text}".encode())
            before = "\n"
        yield conversation, digest.hexdigest()


def digest_turns(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation as lines of ``role:text``, from ``repaired_turns``.

    Texts are hashed as they stream by, in the partitions they are in.
    """
    schema = StructType([repaired.schema["conv_id"], StructField("sha256", StringType())])
    arrow = to_arrow_schema(schema)
    return repaired.mapInArrow(lambda batches: _batches(_digest(_rows(batches)), arrow), schema)
