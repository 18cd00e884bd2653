"""Repairs equal the cheapest found by trying all edits.  The chat turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from lodestone.llm import conversations as c

SPACE = " \t\n\x0b\x0c\r"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        left = text.rstrip(SPACE)
        found.append("blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, edits and outcome, by search over all edits in order of cost, then letters."""
    found, queue, done = faults(turns), [(0, "", 0, ())], set()
    while queue:
        cost, edits, i, out = heapq.heappop(queue)
        roles = "".join(r[:1] or "-" for r, _ in out)
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        state = (i, roles[-1:], len(out) > 0)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, out
        if state in done:
            continue
        done.add(state)
        steps = [("I", 3, i, (r, "")) for r in ("user", "assistant")]
        if i < len(turns):
            steps.append(("D", 4, i + 1, None))
            if found[i] not in ("blank", "duplicate"):
                extra = 3 * (found[i] == "truncated")
                steps += [("K", extra, i + 1, turns[i])] + [("R", 3 + extra, i + 1, (r, turns[i][1])) for r in ("user", "assistant")]
        for letter, price, then, turn in steps:
            heapq.heappush(queue, (cost + price, edits + letter, then, out + ((turn,) if turn else ())))


def conversation(r):
    roles = r.choices(["user", "assistant", "system", "tool", "", "User"], [6, 6, 2, 1, 1, 1], k=r.randrange(14))
    return [(role, r.choice(["Hi.", "Hi.", "What?", "Well", "Yes!  ", " \n", "", "So…", "a.", "b.", "c.", "d."])) for role in roles]


@pytest.mark.parametrize("segment", [3, 4096])
def test_repairs_are_the_cheapest(spark, monkeypatch, segment):
    monkeypatch.setattr(c, "SEGMENT", segment)
    r = random.Random(segment)
    chats = [conversation(r) for _ in range(400)]
    rows = [(i, 2 * t + (t > 2), role, text, "x") for i, chat in enumerate(chats) for t, (role, text) in enumerate(chat)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string").repartition(6)
    ids = spark.createDataFrame([(i,) for i in range(len(chats))], "conv_id long")
    got = {row.conv_id: row for row in c.repair_report(df, ids).collect()}
    for i, chat in enumerate(chats):
        row, found = got[i], faults(chat)
        cost, edits, out = cheapest(chat)
        assert (row.cost, row.audit) == (cost, edits), chat
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))
        assert row.gaps == (2 * len(chat) - 1 + (len(chat) > 3) - len(chat) if chat else 0)


def test_nulls_repeated_rows_and_long_conversations(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (1, None, "user", "Hi."), (1, None, "user", "Hi."), (2, 1, "user", "a" * 3_000_000)]
    rows += [(3, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(10_001)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in c.repair_report(df, df).collect()}
    assert {i: (r.audit, r.cost, r.gaps) for i, r in got.items() if i != 3} == {None: ("DKI", 7, 0), 1: ("KDI", 7, 0), 2: ("D", 4, 0)}
    assert (got[3].cost, got[3].audit) == (3, "K" * 10_001 + "I")
    assert c.repair_report(df.limit(0), df.limit(0)).count() == 0
    assert [r.cost for r in c.repair_report(df.limit(0), df.where("conv_id = 2")).collect()] == [0]
