"""Repair of conversations whose turns are missing, doubled, cut off or out of order.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word. The cheapest edits that lead there are
found by dynamic programming over each conversation's turns, with four states: the
role of the turn before, or none yet.

Conversations are streamed, never held. One shuffle brings the turns of each one
together. They are read from the last to the first, while the costs of the four
states are carried from batch to batch; each turn leaves with the best edit for each
state, packed into one number. Read from the first to the last, these numbers then
tell the edits. In between Spark sorts the turns, and spills those of giant conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Edits in their order of preference at equal cost, and what they cost.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = 4, 3, 0, 3
#: What a turn costs that stays although its end is missing.
CUT_OFF = 3

#: States: nothing yet, after a system, a user, an assistant turn. The role that
#: comes next in each of them, the state it leads to, and the inserts that end it.
_NEXT_ROLE = ("user", "user", "assistant", "user")
_NEXT = (2, 2, 3, 2)
_ENDING = (0, 2, 1, 0)

_SPACE = " \t\n\x0b\x0c\r"


def _edits_by_state(after: list[int], role: str, fault: str | None) -> tuple[list[int], int]:
    """The least cost from a turn on for each state, given that from the next turn on, and the edits packed."""
    best = []
    for state in range(4):
        options = [(DELETE + after[state], 0)]
        if fault not in ("blank", "duplicate"):
            extra = CUT_OFF if fault == "truncated" else 0
            options.append((REROLE + extra + after[_NEXT[state]], 3))
            if role[:1] == _NEXT_ROLE[state][0]:
                options.append((KEEP + extra + after[_NEXT[state]], 2))
            elif role[:1] == "s" and state == 0:
                options.append((KEEP + extra + after[1], 2))
        best.append(min(options))
    # An insert comes before the turn; two at most, as three lead back.
    for state in (2, 3, 2, 0, 1):
        best[state] = min(best[state], (INSERT + best[_NEXT[state]][0], 1))
    return [cost for cost, _ in best], sum(edit << 2 * state for state, (_, edit) in enumerate(best))


def _backward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns from last to first, each with its place from the end and the best edit for each state."""
    own, place, costs = None, 0, []
    for batch in batches:
        places, edits = [], []
        for conversation, role, fault in zip(batch["conversation"], batch["role"], batch["fault"]):
            if conversation != own or not place:
                own, place, costs = conversation, 0, [INSERT * count for count in _ENDING]
            costs, packed = _edits_by_state(costs, role, fault)
            place += 1
            places.append(place)
            edits.append(packed)
        yield batch.assign(left=places, edits=edits)


def _forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits in order; `left` counts down to a conversation's last turn."""
    state = step = 0
    columns = ["conversation", "step", "edit", "turn", "old_role", "role", "text", "fault"]
    for batch in batches:
        rows = []
        for conversation, turn, role, text, fault, left, edits in zip(*(batch[c] for c in ("conversation", "turn", "role", "text", "fault", "left", "edits"))):

            def insert():
                nonlocal state, step
                rows.append((conversation, step, "I", None, None, _NEXT_ROLE[state], "", None))
                state, step = _NEXT[state], step + 1

            while EDITS[edits >> 2 * state & 3] == "I":
                insert()
            edit = EDITS[edits >> 2 * state & 3]
            new = {"D": None, "K": role, "R": _NEXT_ROLE[state]}[edit]
            rows.append((conversation, step, edit, turn, role, new, text, fault))
            step += 1
            if edit != "D":
                state = 1 if edit == "K" and role[:1] == "s" else _NEXT[state]
            if left == 1:
                for _ in range(_ENDING[state]):
                    insert()
                state = step = 0
        yield pd.DataFrame(rows, columns=columns)


def repair_conversations(turns: DataFrame, *, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation sound, in order.

    One row for each turn and each inserted turn: the conversation's id, `step` from
    0, `edit` (K keep, R give another role, D delete, I insert), `turn`, `old_role`,
    `role` (NULL if deleted), `text` and `fault`. The rows that aren't deleted are the
    repaired conversation. Of equally cheap repairs the first in the order of their
    letters is taken.

    A turn's fault is `blank` (white space alone), `duplicate` (role and text came
    before) or `truncated` (doesn't end in . ! or ?), the first that holds. The first
    two must go, the third makes it costlier to keep. Roles go by their first letter.

    Turns are ordered by number, NULL first, then by role and text. A NULL role or
    text counts as one space, and turns without an id are one conversation. Other
    columns aren't read.
    """
    kind, turn_kind = turns.schema[id].dataType, turns.schema[turn].dataType
    filled = lambda column: F.coalesce(F.col(column), F.lit(" "))
    # Numbers travel as text, as pandas would round those beside a NULL.
    rows = turns.select(F.col(id).cast("string").alias("conversation"), F.col(turn).alias("turn"), filled(role).alias("role"), filled(text).alias("text"))
    rows = rows.repartition("conversation")
    copies = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    rows = rows.withColumn("copy", F.row_number().over(copies))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    last_first = [F.col("conversation"), F.col("turn").desc_nulls_last(), *(F.col(c).desc() for c in ("role", "text", "copy"))]
    rows = rows.withColumn("fault", fault).sortWithinPartitions(*last_first).withColumn("turn", F.col("turn").cast("string")).drop("copy")

    # All that follows stays in the partitions of the one shuffle.
    planned = rows.mapInPandas(_backward, "conversation string, turn string, role string, text string, fault string, left long, edits int")
    edited = planned.sortWithinPartitions("conversation", F.col("left").desc()).mapInPandas(
        _forward, "conversation string, step long, edit string, turn string, old_role string, role string, text string, fault string"
    )
    return edited.select(F.col("conversation").cast(kind).alias(id), "step", "edit", F.col("turn").cast(turn_kind).alias("turn"), "old_role", "role", "text", "fault")


class _Summary:
    """What one conversation's edits add up to."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.edits, self.lines, self.empty = bytearray(), hashlib.sha256(), True

    def add(self, edit, turn, old_role, role, text, fault):
        self.edits += edit.encode()
        self.cost += {"D": DELETE, "I": INSERT, "K": KEEP, "R": REROLE}[edit]
        if edit != "I":
            if fault:
                self.faults[fault] += 1
                self.cost += CUT_OFF if fault == "truncated" and edit != "D" else 0
            if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if edit != "D":
            self.lines.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self, conversation):
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return (conversation, gaps, *self.faults.values(), self.illegal, self.cost, self.edits.decode(), self.lines.hexdigest())


def _summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    own, summary = None, None
    for batch in batches:
        rows = []
        for conversation, step, *edit in zip(*(batch[c] for c in ("conversation", "step", "edit", "turn", "old_role", "role", "text", "fault"))):
            if step == 0:
                if summary:
                    rows.append(summary.row(own))
                own, summary = conversation, _Summary()
            summary.add(*edit)
        yield pd.DataFrame(rows, columns=columns)
    if summary:
        yield pd.DataFrame([summary.row(own)], columns=columns)


def summarize_repairs(edits: DataFrame, *, id: str = "conv_id") -> DataFrame:
    """One row for each conversation that `repair_conversations` gave edits for.

    `gaps` counts the missing numbers between the first and the last turn, `blank`,
    `duplicate` and `truncated` the faults, `illegal` the pairs of neighbours before
    the repair whose roles can't follow each other. `cost` and `audit` are the price
    and the letters of the edits, and `repaired_sha256` is a checksum of the
    repaired conversation, a line `role:text` for each turn.
    """
    rows = edits.withColumns({"conversation": F.col(id).cast("string"), "turn": F.col("turn").cast("string")}).drop(id)
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "step")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    found = rows.mapInPandas(_summarize, f"conversation string, {counts}, audit string, repaired_sha256 string")
    return found.select(F.col("conversation").cast(edits.schema[id].dataType).alias(id), *found.columns[1:])
