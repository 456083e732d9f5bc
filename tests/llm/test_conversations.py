"""Repair of conversations against a plain search for the cheapest edits, on made-up turns."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from contrail.llm.conversations import audit_conversations, conversation_digests, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, audit string"
SPACE = " \t\n\x0b\f\r"


def order(row):
    role, text = row[2] or "", row[3] or ""
    return row[1] is not None, row[1] or 0, role, hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()


def plainly(rows):
    """Faults, cost, edits and repaired text of one conversation, by trying all edits at each turn."""
    rows = [(r[2] or "", r[3] or "") for r in sorted(rows, key=order)]
    faults, seen = [], set()
    for role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, roles):
        """(cost, edits, roles and texts) from turn i on; roles is how the conversation so far ends."""
        after = {"": "u", "s": "u", "u": "a", "a": "u"}[roles]
        return min([*plain(i, roles, after), *inserted(i, roles, after)], key=lambda o: o[:2])

    @lru_cache(None)
    def inserted(i, roles, after):
        """The same with one or two turns inserted first."""
        out, made, cost, edits = [], (), 0, ""
        for _ in range(2):
            made, cost, edits, roles = (*made, ({"u": "user", "a": "assistant"}[after], "")), cost + 2, edits + "I", after
            after = {"u": "a", "a": "u"}[roles]
            then = plain(i, roles, after)
            out += [(cost + t[0], edits + t[1], made + t[2]) for t in then]
        return out

    def plain(i, roles, after):
        """What can be done without an insertion first."""
        if i == len(rows):
            return [(0, "", ())] if roles in ("", "a") else []
        role, text = rows[i]
        out = [(3 + t[0], "D" + t[1], t[2]) for t in [best(i + 1, roles)]]
        if faults[i] in ("", "truncated"):
            extra = faults[i] == "truncated"
            if role[:1] == after or (role[:1] == "s" and not roles):
                out += [(extra + t[0], "K" + t[1], ((role, text), *t[2])) for t in [best(i + 1, role[:1])]]
            named = {"u": "user", "a": "assistant"}[after]
            out += [(2 + extra + t[0], "R" + t[1], ((named, text), *t[2])) for t in [best(i + 1, after)]]
        return out

    cost, edits, turns = best(0, "")
    initials = "".join((r[:1] or "-") for r, _ in rows)
    illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(rows) - 1))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest())


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_repairs_are_the_cheapest(spark, partitions):
    r = random.Random(8)
    # Made-up turns: few texts, so that many repeat, odd and missing roles, no texts, ties, and long conversations.
    rows = []
    for conv in [None, *range(150)]:
        size = 60 if conv in (3, 4, 5) else r.randrange(1, 9)
        for turn in range(size):
            rows.append((conv, r.choice([turn, turn, turn, None, 2]), r.choice(["user", "assistant", "user", "assistant", "system", None, "bot"]),
                         r.choice(["a.", "b!", "c", "", None, " \t", "d? ", f"{turn}.", f"{turn}x", f"{turn}é."]), "x"))
    rows += [(900, None, "user", "same.", "x")] * 40 + [(901, t, "user", "", "x") for t in range(50)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame(rows, TURNS).repartition(4)
        audits = audit_conversations(turns)
        repaired = repair_conversations(turns, audits)
        digests = {x.conv_id: x.sha256 for x in conversation_digests(repaired).collect()}
        found = {x.conv_id: tuple(x)[1:] for x in audits.collect()}
        roles = {}
        for x in repaired.orderBy("place").collect():
            roles[x.conv_id] = roles.get(x.conv_id, "") + x.role[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert set(found) == {row[0] for row in rows}
    for conv, (gaps, *got) in found.items():
        own = [row for row in rows if row[0] == conv]
        numbers = {row[1] for row in own} - {None}
        assert gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (*got, digests.get(conv, hashlib.sha256().hexdigest())) == plainly(own), conv
        assert re.fullmatch("(s?(ua)+)?", roles.get(conv, ""))


def test_no_turns(spark):
    turns = spark.createDataFrame([], TURNS)
    audits = audit_conversations(turns)
    assert audits.count() == repair_conversations(turns, audits).count() == 0
