"""Conversation repair against a search through all edits."""

import hashlib
import heapq
import itertools
import random
import re

from lakeshore.llm.conversations import repaired_turns, repairs

SCHEMA = "conv_id long, turn int, role string, text string, audit string"


def cheapest(turns):
    """Cost and edits of the cheapest repair, trying edits in order of cost, then spelling."""
    waiting = [(0, "", 0, "")]
    while waiting:
        cost, audit, i, roles = heapq.heappop(waiting)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        for role in "ua":
            if re.match("^s?(ua)*u?$", roles + role):
                heapq.heappush(waiting, (cost + 2, audit + "I", i, roles + role))
        if i < len(turns):
            role, unusable, cut_off = turns[i]
            heapq.heappush(waiting, (cost + 3, audit + "D", i + 1, roles))
            if not unusable:
                for edit, price, now in (("K", 0, role[:1]), ("R", 2, "u"), ("R", 2, "a")):
                    if now and re.match("^s?(ua)*u?$", roles + now):
                        heapq.heappush(waiting, (cost + price + cut_off, audit + edit, i + 1, roles + now))


def faults(rows):
    """(role, must go, cut off) of rows in order."""
    seen, out = set(), []
    for _, role, text in rows:
        role, text = role if role is not None else " ", text if text is not None else " "
        last = text.strip(" \t\n\v\f\r")[-1:]
        gone = not last or (role, text) in seen
        out.append((role, gone, not gone and last not in ".!?"))
        seen.add((role, text))
    return out


def test_repairs_are_the_cheapest(spark):
    # Made-up conversations.
    draw = random.Random(5)
    texts = ["Yes.", "No!", "And then", " ", "", None, "Why?\n", "A", "é。", "ok. "]
    rows = {}
    for conv in range(150):
        rows[conv] = [(turn, draw.choice(["user", "assistant", "system", "tool", None, "", "user", "assistant"]),
                       draw.choice(texts) if draw.random() < 0.5 else f"Line {turn}.")
                      for turn in range(draw.randrange(1, 7))]
    table = spark.createDataFrame([(c, *row, "x") for c, rs in rows.items() for row in rs], SCHEMA)
    found = {r.conv_id: r for r in repairs(table).collect()}
    assert found.keys() == rows.keys()
    for conv, turns in rows.items():
        judged = faults(turns)
        assert (found[conv].cost, found[conv].audit) == cheapest(judged), turns
        assert found[conv].truncated == sum(cut for _, _, cut in judged)
        assert found[conv].blank + found[conv].duplicate == sum(gone for _, gone, _ in judged)
        roles = [role[:1] for role, _, _ in judged]
        assert found[conv].illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
    kept = {}
    for r in sorted(repaired_turns(table, repairs(table)).collect(), key=lambda r: (r.conv_id, r.place)):
        kept.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv in rows:
        lines = "\n".join(kept.get(conv, []))
        assert hashlib.sha256(lines.encode()).hexdigest() == found[conv].repaired_sha256


def test_numbers_nulls_and_repeats(spark):
    # Made-up turns: no number, gaps, repeated rows, no conversation, a very long text.
    rows = [(1, 9, "assistant", "B."), (1, 5, "user", "A."), (1, 5, "user", "A."), (1, None, "system", "S."),
            (None, 1, "user", "x" * 3_000_000 + "."), (None, 2, "assistant", "Fine."), (2, None, None, None)]
    found = {r.conv_id: r for r in repairs(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()}
    assert (found[1].gaps, found[1].duplicate, found[1].audit, found[1].cost) == (3, 1, "KKDK", 3)
    assert (found[None].gaps, found[None].audit) == (0, "KK")
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].repaired_sha256) == (
        0, 1, "D", hashlib.sha256(b"").hexdigest())


def test_long_conversation_and_no_conversation(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Line {i}." if i % 3 else "") for i in range(9_000)]
    found = repairs(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).first()
    assert found.blank == 3_000 and len(found.audit.replace("I", "")) == 9_000
    assert repairs(spark.createDataFrame([], SCHEMA)).collect() == []
