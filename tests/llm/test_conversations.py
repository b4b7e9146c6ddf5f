"""Conversation repair against trying all edits."""

import hashlib
import heapq
import random

import regex

from rulewatch.llm import conversations
from rulewatch.llm.conversations import diagnose, digest_turns, find_edits, repaired_turns

SOUND = regex.compile("(s?(ua)+)?")


def faults_of(turns):
    """First fault of each turn, given as (role, text)."""
    seen, out = set(), []
    for role, text in turns:
        solid = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not solid else "duplicate" if (role, text) in seen else
                   "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def best_edits(turns):
    """The cheapest edits, first in the alphabet, by trying all in order of cost: (cost, letters, turns)."""
    faults = faults_of(turns)
    heap = [(0, "", 0, ())]
    while heap:
        cost, letters, at, made = heapq.heappop(heap)
        roles = "".join(role[:1] or "?" for role, _ in made)
        if not SOUND.fullmatch(roles, partial=True):
            continue
        if at > len(turns):
            return cost, letters, list(made)
        if at == len(turns):
            if SOUND.fullmatch(roles):
                heapq.heappush(heap, (cost, letters, at + 1, made))
        else:
            role, text = turns[at]
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, made))
            if faults[at] not in ("blank", "duplicate"):
                stays = cost + 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (stays, letters + "K", at + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (stays + 3, letters + "R", at + 1, (*made, (new, text))))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, letters + "I", at, (*made, (new, ""))))


def made_turns(rng, n):
    """Made-up turns with faults."""
    return [(rng.choice(["user", "user", "assistant", "assistant", "system", " ", "tool", ""]),
             rng.choice(["Hi.", "Yes!", "Why?\n", "cut", "", " \t", "Ok. ", f"{rng.random()}."])) for _ in range(n)]


def test_equals_trying_all_edits(spark):
    rng = random.Random(4)
    made = {i: made_turns(rng, rng.randint(1, 6)) for i in range(150)}
    rows = [(i, 3 * n, role, text, "x", 1) for i, turns in made.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string, code int")
    found = diagnose(turns).cache()
    texts = {}
    for r in repaired_turns(turns, found).collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in digest_turns(repaired_turns(turns, found)).collect()}
    assert found.count() == len(made)
    for row in found.collect():
        cost, letters, repaired = best_edits(made[row.conv_id])
        faults, size = faults_of(made[row.conv_id]), len(made[row.conv_id])
        roles = "".join(role[:1] or "?" for role, _ in made[row.conv_id])
        assert (row.cost, row.audit) == (cost, letters)
        assert texts.get(row.conv_id, []) == repaired
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        assert row.gaps == 2 * (size - 1)
        if repaired:
            lines = "\n".join(f"{role}:{text}" for role, text in repaired)
            assert digests[row.conv_id] == hashlib.sha256(lines.encode()).hexdigest()


def test_long_conversations_equal_a_full_table():
    """The same best edits from a table of all turns and states."""
    rng = random.Random(9)
    for size in (0, 1, 2, 33, 400, 1500):
        codes = bytes(rng.randrange(16) for _ in range(size))
        best = {state: (0, "") for state in range(4)}
        for code in reversed(codes + bytes([conversations.END])):
            best = {start: min((cost + best[end][0], letters + best[end][1]) for (begin, end), (
                cost, letters) in conversations._moves(code).items() if begin == start and end in best)
                for start in range(4)}
        assert find_edits(codes) == best[conversations.NOTHING][1]


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, "user", "A."), (1, 4, "assistant", "B."), (1, 4, "assistant", "B."),
            (2, None, None, "No role."), (3, 7, "system", "Alone."), (None, 1, "user", "x" * 3_000_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = diagnose(turns)
    assert sorted((r.conv_id or 0, r.gaps, r.blank, r.duplicate, r.truncated, r.cost, r.audit) for r in found.collect()) == [
        (0, 0, 0, 0, 1, 4, "D"), (1, 0, 1, 1, 0, 8, "DKKD"), (2, 0, 0, 0, 0, 4, "D"), (3, 0, 0, 0, 0, 4, "D")]
    assert [(r.conv_id, r.step, r.role) for r in repaired_turns(turns, found).orderBy("step").collect()] == [
        (1, 0, "user"), (1, 1, "assistant")]
    assert diagnose(turns.where("false")).collect() == []
