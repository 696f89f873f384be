"""Repair of conversations; all turns are made up for the test."""

import hashlib
import random
import re
from heapq import heappop, heappush

from meteoflow.llm.conversations import repair_conversations, summarize_repairs

SOUND = re.compile(r"(s?(ua)+)?")


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows, faults):
    """The first of all edit sequences by (cost, letters) that ends in a sound conversation."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heappop(queue)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, edits
        if (at, roles) in done or len(roles) > len(rows) + 3:
            continue
        done.add((at, roles))
        for role in "ua":
            heappush(queue, (cost + 3, edits + "I", at, roles + role))
        if at < len(rows):
            heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] else 0
                heappush(queue, (cost + extra, edits + "K", at + 1, roles + (rows[at][1][:1] or "-")))
                for role in "ua":
                    heappush(queue, (cost + extra + 3, edits + "R", at + 1, roles + role))


def summary(rows):
    """gaps, the three faults, illegal, cost, audit, checksum of one conversation by trying everything."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    faults = faults_of(rows)
    cost, edits = cheapest(rows, faults)
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    lines, at = [], 0
    for edit in edits:
        last = lines[-1].split(":")[0] if lines else ""
        given = "assistant" if last == "user" else "user"
        if edit == "I":
            lines.append(f"{given}:")
            continue
        if edit != "D":
            lines.append(f"{rows[at][1] if edit == 'K' else given}:{rows[at][2]}")
        at += 1
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_the_best_of_all(spark):
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Why?\n", "cut", " ", "", "Là.", None]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    conversations = {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts[:4] * 2 + texts) if rng.random() < 0.5 else f"Number {n}.") for n in range(rng.randrange(1, 7))] for i in range(250)}
    conversations[None] = [(2**60 + 1, "user", "Hello."), (2**60 + 5, "assistant", "Bye."), (None, "system", "Be kind.")]
    rows = [(i, *row, 1) for i, own in conversations.items() for row in own]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step int")
    edits = repair_conversations(turns)
    got = {r[0]: tuple(r)[1:] for r in summarize_repairs(edits).collect()}
    assert got == {i: summary(own) for i, own in conversations.items()}
    kept = edits.where("conv_id is null and edit <> 'D'").orderBy("step").collect()
    assert [(r.turn, r.role) for r in kept] == [(None, "system"), (2**60 + 1, "user"), (2**60 + 5, "assistant")]


def test_long_conversations_cross_batches(spark):
    turns = spark.range(30_000).selectExpr("id div 29990 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    found = {r.conv_id: r for r in summarize_repairs(repair_conversations(turns.where("turn <> 15000"))).collect()}
    assert (found[0].cost, found[0].gaps, found[0].illegal) == (3, 1, 1) and found[0].audit.count("I") == 1 and len(found[0].audit) == 29_990
    assert found[1].audit == "K" * 10
    assert repair_conversations(turns.limit(0)).count() == 0
    assert summarize_repairs(repair_conversations(turns.limit(0))).count() == 0
