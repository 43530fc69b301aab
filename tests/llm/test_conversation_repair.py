"""Conversation repair against a plain search over all edits. All turns are made up for the test."""

import hashlib
import heapq
import random

from acceltide.llm import conversation_repair
from acceltide.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, conv string, kind int"
LEGAL = ("su", "ua", "au")


def sound(initials, ended):
    """Whether role initials can start or, if ``ended``, make a whole conversation."""
    rest = initials[1:] if initials.startswith("s") else initials
    if rest != ("ua" * len(rest))[:len(rest)]:
        return False
    return not ended or (len(rest) % 2 == 0 and (rest or not initials))


def cheapest(turns):
    """Least cost, then least audit string, from a search in that order."""
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, audit, at, initials, lines = heapq.heappop(queue)
        if at == len(turns) and sound(initials, ended=True):
            return cost, audit, "\n".join(lines)
        steps = [("I", 2, at, role, "") for role in ("user", "assistant") if len(audit) < 3 * len(turns) + 2]
        if at < len(turns):
            role, text, fault = turns[at]
            more = fault == "truncated"
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, initials, lines))
            if fault not in ("blank", "duplicate"):
                steps += [("K", more, at + 1, role, text)]
                steps += [("R", 2 + more, at + 1, other, text) for other in ("user", "assistant")]
        for edit, price, then, role, text in steps:
            if sound(initials + role[:1], ended=False) and role[:1] in ("s", "u", "a"):
                heapq.heappush(queue, (cost + price, audit + edit, then, initials + role[:1], (*lines, f"{role}:{text}")))


def expected(turns):
    """Every column for the turns of one conversation, given in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        visible = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False))
    cost, audit, text = cheapest([(role, text, fault) for (_, role, text), fault in zip(turns, faults, strict=True)])
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def check(spark, conversations, ids=None):
    rows = [(conv, turn, role, text, "x", 9) for conv, turns in conversations.items() for turn, role, text in turns]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(r["conv_id"] for r in found) == sorted(conversations)
    for row in found:
        turns = conversations[row["conv_id"]]
        assert (turns, *tuple(row)[1:]) == (turns, *expected(turns))


def test_equals_a_search_over_all_edits(spark):
    pick = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", " \t", "", "Well. \n", "so…"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " ", ""]

    def turns():
        number = 0
        for k in range(pick.randrange(1, 8)):
            number += pick.choice([1, 1, 1, 2])
            yield from [(number, pick.choice(roles), pick.choice([*texts, f"{k}.", f"{k}?"]))] * pick.choice([1, 1, 1, 2])

    check(spark, {conv: list(turns())[:8] for conv in range(300)})


def test_nulls_repeats_and_lost_conversations(spark):
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "conv_id long")
    rows = [(1, None, "user", "Hm.", "x", 9), (1, 4, None, None, "x", 9), (1, 4, "user", "Hm.", "x", 9),
            (1, 4, "user", "Hm.", "x", 9), (1, 7, "assistant", "Oh.", "x", 9), (None, None, "system", "Be kind.", "x", 9)]
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert found[2] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert found[None] == (0, 0, 0, 0, 0, 3, "D", nothing)
    assert found[1][:4] == (2, 1, 2, 0) and found[1][5:7] == (9, "KDDDK")
    assert found[1][7] == hashlib.sha256(b"user:Hm.\nassistant:Oh.").hexdigest()


def test_long_conversations_are_planned_in_parts(spark, monkeypatch):
    pick = random.Random(3)
    turns = [(k, pick.choice(["user", "assistant", "tool"]), pick.choice([f"{k}.", f"{k}", ""])) for k in range(9000)]
    rows = spark.createDataFrame([(1, *t, "x", 9) for t in turns], SCHEMA)
    found = repair_conversations(rows).first()
    monkeypatch.setattr(conversation_repair, "PART", 100_000)
    planned = conversation_repair.PLANNER
    symbols = bytes(conversation_repair.symbol(
        conversation_repair.ROLES.get(role[0], 0), 1 if not text else 0 if text.endswith(".") else 3) for _, role, text in turns)
    edits, state = planned.edits(0, symbols, planned.tables.end)
    assert found["audit"] == "".join(edits) + planned.closing(state)
    price = {"K": 0, "R": 2, "D": 3, "I": 2}
    unfinished = sum(s % 2 == 0 and s > 0 and e[-1] != "D" for s, e in zip(symbols, edits, strict=True))
    assert found["cost"] == sum(price[e] for e in found["audit"]) + unfinished


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
