"""Conversations with missing, repeated, cut-off or misattributed turns made whole.

A repaired conversation is an optional system turn followed by pairs of a user
and an assistant turn, or nothing. Each turn is kept, given another role or
deleted, and empty turns are inserted, at the least total cost.

What matters of a conversation so far is only which role came last. So the
cheapest repair follows from four costs at each turn: those of repairing the
rest after each of the roles. They are computed from the last turn to the first.
Turns lie sorted in partitions, and a long conversation spans several:

1. The part of a conversation in each partition starts from guessed costs. It
   runs again for other costs only until these differ from the guess by a
   constant, since from there on the same edits are cheapest.
2. What each part does to the costs fits in 16 numbers. The few parts at the
   edges of partitions are put together from these.
3. Knowing the costs after its part, each partition picks its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from math import inf

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import cut

DELETE, RELABEL, INSERT, TRUNCATED = 3, 2, 2, 1
SPACES = " \t\n\x0b\f\r"
ROLES, FAULTS = "sua-", "-tbd"  # initials, other roles; no fault, truncated, blank, duplicate
#: A turn is one letter for its role and first fault.
TURNS = {chr(65 + 4 * r + f): (role, fault) for r, role in enumerate(ROLES) for f, fault in enumerate(FAULTS)}

# What came last: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What an inserted or relabelled turn becomes, and what a kept one needs before it.
FOLLOWS = (USER, USER, ASSISTANT, USER)
MAY_FOLLOW = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "-": {}}
AT_END = (0, 2 * INSERT, INSERT, 0)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

Costs = tuple[float, ...]


class Repairs:
    """Cheapest edits, remembered for each turn and the costs after it (up to a constant)."""

    def __init__(self):
        self.before: dict[tuple[Costs, str], tuple[Costs, float]] = {}
        self.edits: dict[tuple[Costs, str, int], tuple[str, int, int]] = {}

    def _options(self, after: Costs, turn: str, last: int) -> list[tuple[float, str, int, int]]:
        """(total cost, edit, what then came last, own cost) of every edit of a turn."""
        role, fault = TURNS[turn]
        edits = [("D", last, DELETE)]
        if fault in "-t":
            extra = TRUNCATED * (fault == "t")
            edits += [("K", to, extra) for since, to in MAY_FOLLOW[role].items() if since == last]
            edits.append(("R", FOLLOWS[last], RELABEL + extra))
        return [(cost + after[to], edit, to, cost) for edit, to, cost in edits]

    def costs_before(self, after: Costs, turn: str) -> tuple[Costs, float]:
        """Costs with one more turn, less the smallest of them, and that smallest."""
        found = self.before.get((after, turn))
        if found is None:
            costs = [min(self._options(after, turn, last))[0] for last in range(4)]
            for _ in range(2):
                costs = [min(c, INSERT + costs[FOLLOWS[last]]) for last, c in enumerate(costs)]
            least = min(costs)
            found = self.before[after, turn] = tuple(c - least for c in costs), least
        return found

    def edit(self, after: Costs, turn: str, last: int) -> tuple[str, int, int]:
        """Edits up to and with this turn, what then came last, and their cost: of the cheapest the first by ASCII."""
        found = self.edits.get((after, turn, last))
        if found is None:
            costs, least = self.costs_before(after, turn)
            edits, now, total = "", last, 0
            while edits[-1:] in ("", "I"):
                best = [o for o in self._options(after, turn, now) if o[0] == costs[now] + least]
                if INSERT + costs[FOLLOWS[now]] == costs[now]:
                    best.append((0, "I", FOLLOWS[now], INSERT))
                _, edit, now, cost = min(best, key=lambda o: o[1])
                edits, total = edits + edit, total + cost
            found = self.edits[after, turn, last] = edits, now, total
        return found

    def effect(self, turns: str) -> list[list[float]]:
        """Costs before the turns if what follows costs nothing after one role and can't follow the others."""
        guess = [(AT_END, 0.0)]
        for turn in reversed(turns):
            costs, least = self.costs_before(guess[-1][0], turn)
            guess.append((costs, guess[-1][1] + least))
        out = []
        for role in range(4):
            costs, total = tuple(0.0 if r == role else inf for r in range(4)), 0.0
            for (guessed, so_far), turn in zip(guess[1:], reversed(turns)):
                costs, least = self.costs_before(costs, turn)
                total += least
                if costs == guessed:
                    costs, total = guess[-1][0], total + guess[-1][1] - so_far
                    break
            out.append([c + total for c in costs])
        return out

    def trace(self, turns: str, after: Costs | None, last: int) -> tuple[str, int, int]:
        """Edits of all turns, what then came last, and the cost; ``after`` is None where the conversation ends."""
        following = [after or AT_END]
        for turn in reversed(turns[1:]):
            following.append(self.costs_before(following[-1], turn)[0])
        edits, total = [], 0
        for turn in turns:
            edit, last, cost = self.edit(following.pop(), turn, last)
            edits.append(edit)
            total += cost
        while after is None and AT_END[last]:
            edits.append("I")
            last, total = FOLLOWS[last], total + INSERT
        return "".join(edits), last, total


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, str]]:
    """Each conversation of a partition with the letters of its turns there."""
    rows = (row for batch in batches for row in zip(batch["conv"], batch["turns"]))
    for conv, found in groupby(rows, key=lambda row: row[0]):
        yield conv, "".join(turns for _, turns in found)


def _edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first and the last conversation of a partition, and what their turns there do to costs."""
    first = last = None
    for part in _parts(batches):
        first, last = first or part, part
    if first:
        repairs, ends = Repairs(), [first] if first == last else [first, last]
        yield pd.DataFrame({"part": TaskContext.get().partitionId(), "nth": range(len(ends)), "conv": [c for c, _ in ends],
                            "effect": [sum(repairs.effect(turns), []) for _, turns in ends]})


def _joined(edges: list) -> tuple[dict[int, tuple[str, Costs]], dict[int, str]]:
    """For each partition, costs after its last conversation if that goes on, and its first one if it has begun before."""
    after, begun = {}, {}
    costs: Costs | None = None
    for edge, following in reversed(list(zip(edges, [*edges[1:], None]))):
        if following is None or following["conv"] != edge["conv"]:
            costs = None
        else:
            after[edge["part"]], begun[following["part"]] = (edge["conv"], costs), edge["conv"]
        then = AT_END if costs is None else costs
        reached = [min(edge["effect"][4 * role + last] + then[role] for role in range(4)) for last in range(4)]
        costs = tuple(c - min(reached) for c in reached)
    return after, begun


def _traces(after: dict[int, tuple[str, Costs]], begun: dict[int, str]) -> Callable:
    """The edits of each conversation in a partition; for one that has begun before, after each possible role."""
    to_role, to_fault = (str.maketrans({letter: turn[i] for letter, turn in TURNS.items()}) for i in (0, 1))

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, repairs, rows = TaskContext.get().partitionId(), Repairs(), []
        going_on, costs = after.get(part, (None, None))
        for conv, turns in _parts(batches):
            roles, faults = turns.translate(to_role), turns.translate(to_fault)
            illegal = len(roles) - 1 - sum(map(roles.count, ("su", "ua", "au")))
            for last in range(4) if begun.get(part) == conv else [START]:
                rows.append((conv, part, last, *repairs.trace(turns, costs if conv == going_on else None, last), roles[0], roles[-1],
                             *map(faults.count, "bdt"), illegal))
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=PART)
                rows = []
        yield pd.DataFrame(rows, columns=PART)
    return of


PART = ["conv", "part", "since", "edits", "last", "cost", "first_role", "last_role", "blank", "duplicate", "truncated", "illegal"]
PARTS = ("conv string, part int, since int, edits string, last int, cost long, first_role string, last_role string, "
         "blank long, duplicate long, truncated long, illegal long")
AUDITS = "conv string, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its parts in order."""
    parts = (row for batch in batches for row in batch.itertuples(index=False))
    out = []
    for conv, found in groupby(parts, key=lambda p: p.conv):
        sums, edits, last, role = [0] * 5, [], START, ""
        for p in found:
            if p.since == last and (not edits or p.part != before):
                crossing = bool(edits) and role + p.first_role not in ("su", "ua", "au")
                sums = [a + b for a, b in zip(sums, (p.blank, p.duplicate, p.truncated, p.illegal + crossing, p.cost))]
                edits.append(p.edits)
                last, role, before = p.last, p.last_role, p.part
        out.append((conv, *sums, "".join(edits)))
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=["conv", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])
            out = []
    yield pd.DataFrame(out, columns=["conv", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _name(conv: Column) -> Column:
    """A conversation's id as text, so that pandas leaves it as it is; empty for null."""
    return F.coalesce(F.concat(F.lit("="), conv.cast("string")), F.lit(""))


def _id(conv: str, kind) -> Column:
    return F.when(F.col(conv) != "", F.substr(F.col(conv), F.lit(2))).cast(kind)


def _turns(turns: DataFrame, id_column: str) -> DataFrame:
    """Turns with a digest of role and text. They are ordered by turn (null first), role and digest."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(_name(F.col(id_column)).alias("conv"), F.col("turn"), role.alias("role"), text.alias("text"),
                        F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("same"))


ORDER = ["turn", "role", "same"]


def audit_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that make it whole.

    ``turns`` has an id, ``turn`` (a whole number), ``role`` and ``text``.
    Returns the id and

    - ``gaps``: turn numbers missing between the lowest and the highest
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no
      text, role and text seen earlier, no full stop, question or exclamation
      mark at the end
    - ``illegal``: turns whose role can't follow the one before
    - ``cost`` of the repair and ``audit``, its edits: K keeps a turn, R gives
      it another role, D deletes it and I inserts an empty one

    Null roles and texts count as empty, a null turn comes first and a null id
    is one conversation. Turns of equal number follow by role, then in an order
    of their texts that stays the same. Repeated rows are duplicates. Any number
    of turns may belong to one conversation.
    """
    kind = turns.schema[id_column].dataType
    rest = F.rtrim("text", F.lit(SPACES))
    fault = F.when(rest == "", 2).when(F.right(rest, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    role = F.coalesce(F.nullif(F.position(F.left("role", F.lit(1)), F.lit("sua")), F.lit(0)), F.lit(4)) - 1
    role = F.when(F.col("role") == "", 3).otherwise(role)
    small = (_turns(turns, id_column).groupBy("conv", *ORDER, role.alias("by"), fault.alias("fault"))
             .agg(F.count(F.lit(1)).alias("copies")))
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    first = small.groupBy("conv", "same").agg(F.min(place).alias("first"))
    letter = lambda fault: F.char(65 + 4 * F.col("by") + fault)
    again = letter(F.when(F.col("fault") == 2, 2).otherwise(3))
    letters = F.concat(F.when(place == F.col("first"), letter(F.col("fault"))).otherwise(again),
                       F.repeat(again, (F.col("copies") - 1).cast("int")))
    marked = small.join(first, ["conv", "same"]).select("conv", *ORDER, letters.alias("turns"))
    lying = cut(marked.repartitionByRange("conv", *ORDER).sortWithinPartitions("conv", *ORDER).select("conv", "turns"))

    # Two rows a partition, however many turns there are.
    edges = lying.mapInPandas(_edges, "part int, nth int, conv string, effect array<double>").orderBy("part", "nth").collect()
    parts = lying.mapInPandas(_traces(*_joined(edges)), PARTS)
    audits = parts.repartition("conv").sortWithinPartitions("conv", "part", "since").mapInPandas(_audits, AUDITS)

    numbers = turns.select(_name(F.col(id_column)).alias("conv"), "turn").distinct().groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    return audits.join(numbers, "conv").select(
        _id("conv", kind).alias(id_column), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns after the edits, which come first in each conversation."""
    rows = (row for batch in batches for row in zip(batch["conv"], batch["audit"], batch["role"], batch["text"]))
    out, size = [], 0
    for conv, found in groupby(rows, key=lambda row: row[0]):
        last, place = START, 0
        for edit in next(found)[1]:
            role, text = (None, "") if edit == "I" else next(found)[2:]
            if edit == "D":
                continue
            last = MAY_FOLLOW[role[0]][last] if edit == "K" else FOLLOWS[last]
            out.append((conv, place, role if edit == "K" else ROLE_NAMES[last], text, edit))
            place, size = place + 1, size + len(text)
            if len(out) >= 10_000 or size > 16_000_000:
                yield pd.DataFrame(out, columns=["conv", "place", "role", "text", "edit"])
                out, size = [], 0
    yield pd.DataFrame(out, columns=["conv", "place", "role", "text", "edit"])


def repair_conversations(turns: DataFrame, audits: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns of every conversation after the edits of :func:`audit_conversations`.

    Returns the id, ``place`` (from 0), ``role``, ``text`` and ``edit``. The
    turns of a conversation lie in order in one partition, and pass through
    memory a few at a time.
    """
    edits = audits.select(_name(F.col(id_column)).alias("conv"), "audit")
    rows = edits.unionByName(_turns(turns, id_column), allowMissingColumns=True)
    lying = rows.repartition("conv").sortWithinPartitions("conv", F.col("audit").asc_nulls_last(), *ORDER)
    repaired = lying.select("conv", "audit", "role", "text").mapInPandas(
        _repaired, "conv string, place long, role string, text string, edit string")
    return repaired.select(_id("conv", turns.schema[id_column].dataType).alias(id_column), "place", "role", "text", "edit")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in zip(batch["conv"], batch["role"], batch["text"]))
    out = []
    for conv, found in groupby(rows, key=lambda row: row[0]):
        digest, between = hashlib.sha256(), ""
        for _, role, text in found:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        out.append((conv, digest.hexdigest()))
    yield pd.DataFrame(out, columns=["conv", "sha256"])


def conversation_digests(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """SHA-256 of the lines ``role:text`` of each conversation that :func:`repair_conversations` has returned."""
    found = repaired.select(_name(F.col(id_column)).alias("conv"), "role", "text").mapInPandas(_digests, "conv string, sha256 string")
    return found.select(_id("conv", repaired.schema[id_column].dataType).alias(id_column), "sha256")
