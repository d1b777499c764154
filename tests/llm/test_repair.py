"""Conversation repair against a search of all edits, on chats made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tidemark.llm import repair

RIGHT = re.compile(r"(s?(ua)+)?\Z")
BEGINNING = re.compile(r"s?(ua)*u?\Z")


def cheapest(roles: list[str], faults: list[str | None]) -> tuple[int, str]:
    """The cheapest edits, first in ASCII order, by trying them in order of cost."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        state = cost, audit, at, out = heapq.heappop(heap)
        if at == len(roles) and RIGHT.match(out):
            return cost, audit
        if state in seen:
            continue
        seen.add(state)
        ways = [(cost + 2, audit + "I", at, out + role) for role in "ua"] if len(audit) <= at + len(roles) + 2 else []
        if at < len(roles):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, out))
            if faults[at] in (None, "truncated"):
                kept = cost + (faults[at] is not None)
                ways += [(kept, audit + "K", at + 1, out + roles[at])]
                ways += [(kept + 2, audit + "R", at + 1, out + role) for role in "ua"]
        for way in ways:
            if BEGINNING.match(way[3]):
                heapq.heappush(heap, way)


def test_edits_are_the_cheapest():
    draw = random.Random(13)
    for _ in range(1500):
        roles = draw.choices("ssuuuaaat", k=draw.randint(0, 6))
        faults = draw.choices([None, None, None, "blank", "duplicate", "truncated"], k=len(roles))
        parse = repair.Parse()
        for role, fault in zip(roles, faults, strict=True):
            parse.read(role, fault)
        assert parse.result() == cheapest(roles, faults)


def model(rows: list[tuple]) -> tuple:
    """One conversation's report and digest from its rows (turn, role, text)."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    roles = [role[:1] or "-" for _, _, role, _ in rows]
    turns = {t for known, t, _, _ in rows if known}
    cost, audit = cheapest(roles, faults)
    out, left = [], list(rows)
    for edit in audit:
        text = "" if edit == "I" else left.pop(0)
        if edit != "D":
            role = "assistant" if out and out[-1].startswith("user:") else "user"
            out.append(f"{role}:" if edit == "I" else f"{text[2] if edit == 'K' else role}:{text[3]}")
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *[faults.count(fault) for fault in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_conversations_equal_a_plain_model(spark):
    draw = random.Random(14)
    texts = ["Yes.", "No?\n", "cut off", "", " \t", None, "Ünd so!", "a\x1c"]
    rows = [(conv, draw.choice([None, *range(9)]), draw.choice(["system", "user", "assistant", "tool", None]), draw.choice(texts))
            for conv in range(60) for _ in range(draw.randint(1, 6))]
    rows += [(None, 1, "user", "No id."), (None, 2, "assistant", "None.")]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, place string")
    ids = spark.createDataFrame([(0,), (0,), (500,)], "conv_id int")
    got = {row[0]: tuple(row)[1:] for row in repair.repair_digests(repair.repaired_turns(table, ids)).collect()}
    want = {conv: model([row[1:] for row in rows if row[0] == conv]) for conv in {row[0] for row in rows}}
    assert got == want | {500: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert repair.repair_digests(repair.repaired_turns(table.limit(0))).count() == 0
    repaired = repair.repaired_turns(table).where("place >= 0").groupBy("conv_id").agg({"place": "max"}).collect()
    assert all(most % 2 == 1 or most > 0 for _, most in repaired)


def test_a_long_conversation_streams():
    parse = repair.Parse()
    for k in range(200_000):
        parse.read("ua"[k % 2] if k % 1000 else "t", None)
    cost, audit = parse.result()
    assert (cost, len(audit)) == (400, 200_000)
