"""Repair of conversations whose turns are missing, empty, repeated, cut off or in a wrong role.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn, or nothing. The repair is a generalised LR parse of the roles that may also edit: every
turn can be kept, given another role or deleted, and turns without text can be inserted, each at
its cost. Each finished pair is reduced at once, so the top of a stack tells all that may follow.
Stacks with equal tops are merged; of their histories the cheapest stays, among equally cheap
ones the first by its edits. At most four stacks are alive, however long the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.text import in_small_batches

# What may follow each top, by the role's first letter: the top after it.
START, SYSTEM, USER, PAIRS = range(4)
FOLLOWING = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIRS}, PAIRS: {"u": USER}}
COMPLETE = (START, PAIRS)
NEIGHBOURS = {"su", "ua", "au"}
SPEAKERS = ("user", "assistant")
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
SPACE = " \t\n\x0b\x0c\r"
# Edits are kept in pieces of this many letters, so that a long history is not copied at each turn.
PIECE = 4096

REPAIR = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


@dataclass
class Stack:
    """One way to read the turns so far: its cost, its edits in pieces, and the digest of what it
    keeps, of which ``lines`` are still to be added."""

    cost: int
    audit: tuple[str, ...]
    digest: object
    lines: tuple[str, ...] = ()

    def then(self, cost: int, edit: str, *lines: str) -> Stack:
        last = self.audit[-1]
        audit = (*self.audit[:-1], last + edit) if len(last) < PIECE else (*self.audit, edit)
        return Stack(self.cost + cost, audit, self.digest, self.lines + lines)

    def settled(self) -> Stack:
        """With all lines in the digest; histories that share one get their own copy."""
        if not self.lines:
            return self
        digest = self.digest.copy()
        digest.update("".join(self.lines).encode("utf-8", "surrogatepass"))
        return Stack(self.cost, self.audit, digest)


def keep_best(stacks: dict[int, Stack], top: int, stack: Stack) -> bool:
    """Merge ``stack`` into those with its top; whether it is the best of them."""
    old = stacks.get(top)
    if old is not None and (old.cost, old.audit) <= (stack.cost, stack.audit):
        return False
    stacks[top] = stack
    return True


def line(top: int, role: str, text: str) -> str:
    """A repaired turn as it is added to the digest after a stack with this top."""
    return f"{'' if top == START else chr(10)}{role}:{text}"


def with_insertions(stacks: dict[int, Stack]) -> dict[int, Stack]:
    """All stacks that insertions after the given ones lead to."""
    waiting = list(stacks)
    while waiting:
        top = waiting.pop()
        for role in SPEAKERS:
            after = FOLLOWING[top].get(role[0])
            if after is not None and keep_best(
                    stacks, after, stacks[top].then(INSERT, "I", line(top, role, ""))):
                waiting.append(after)
    return {top: stack.settled() for top, stack in stacks.items()}


def parsed(stacks: dict[int, Stack], role: str, text: str, unusable: bool, cut_off: bool) -> dict[int, Stack]:
    """The stacks after one more turn; an ``unusable`` turn must go."""
    found: dict[int, Stack] = {}
    for top, stack in stacks.items():
        keep_best(found, top, stack.then(DELETE, "D"))
        if unusable:
            continue
        choices = [("K", 0, role), *(("R", REROLE, speaker) for speaker in SPEAKERS)]
        for edit, cost, now in choices:
            after = FOLLOWING[top].get(now[:1])
            if after is not None:
                keep_best(found, after, stack.then(cost + CUT_OFF * cut_off, edit, line(top, now, text)))
    return with_insertions(found)


@dataclass
class Conversation:
    """A conversation as read so far, turn by turn."""

    conv_id: object
    stacks: dict[int, Stack] = field(default_factory=lambda: with_insertions(
        {START: Stack(0, ("",), hashlib.sha256())}))
    first: int | None = None
    last: int | None = None
    turns: int = 0
    role: str | None = None
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        self.illegal += self.role is not None and self.role[:1] + role[:1] not in NEIGHBOURS
        self.role = role
        end = text.rstrip(SPACE)[-1:]
        blank, cut_off = not end, end not in (".", "!", "?")
        self.blank += blank
        self.duplicate += not blank and seen
        cut_off = cut_off and not blank and not seen
        self.truncated += cut_off
        self.stacks = parsed(self.stacks, role, text, blank or seen, cut_off)

    def result(self) -> tuple:
        best = min((self.stacks[top] for top in COMPLETE if top in self.stacks),
                   key=lambda stack: (stack.cost, stack.audit))
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal,
                best.cost, "".join(best.audit), best.digest.hexdigest())


def in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation together and in order, with ``seen``: whether an earlier one
    has the same role and text. Turns of one number go by role, then text; NULL comes first."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (rows.repartition("conv_id").withColumn("seen", F.row_number().over(alike) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "seen"))


def repairs(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text): its faults and its repair.

    ``gaps``: turn numbers missing between the first and the last; ``blank``, ``duplicate``,
    ``truncated``: turns whose first fault is to have no text, to repeat an earlier turn's role and
    text, or to end without a full stop, exclamation or question mark; ``illegal``: neighbours whose
    roles can't follow each other. ``audit`` has a letter for each edit in order: Keep, Rerole,
    Delete, Insert. ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    A null role or text counts as one space. Repeated rows are duplicates of the first. Turns
    without a number come first. Turns with a null ``conv_id`` form one conversation. A
    conversation is read as a stream: only its edits are held, never its texts.
    """
    turns = in_small_batches(turns)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []

        def flushed() -> pa.RecordBatch:
            columns = [pa.array(column, field.type) for column, field in zip(zip(*done), schema)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        schema = None
        for batch in batches:
            if schema is None:
                counts = [pa.field(name, pa.int64()) for name in
                          ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                schema = pa.schema([batch.schema.field(0), *counts, pa.field("audit", pa.string()),
                                    pa.field("repaired_sha256", pa.string())])
            for conv_id, turn, role, text, seen in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        done.append(now.result())
                    now = Conversation(conv_id)
                now.add(turn, role, text, seen)
            if len(done) >= 1000:
                yield flushed()
        if now is not None:
            done.append(now.result())
            yield flushed()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return in_order(turns).mapInArrow(repaired, f"conv_id {kind}, {REPAIR}")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, role, text), ``place`` from 1.

    ``plans`` holds ``conv_id`` and ``audit`` of :func:`repairs` for the same turns. A conversation
    of which nothing is left has no rows.
    """
    conversation = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "seen")
    rows = in_order(turns).withColumn("row", F.row_number().over(conversation))
    so_far = Window.partitionBy("conv_id").orderBy("at")
    edits = (plans.select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit"))
             .where(F.col("edit") != "")
             .select("conv_id", "at", "edit", F.count_if(F.col("edit") != "I").over(so_far).alias("row"),
                     F.count_if(F.col("edit") != "D").over(so_far).alias("place"))
             .where(F.col("edit") != "D"))
    source = rows.select(F.col("conv_id").alias("from"), "row", "role", "text")
    joined = edits.join(source, edits.conv_id.eqNullSafe(source["from"]) & (edits.row == source.row)
                        & (edits.edit != "I"), "left")
    opened = (F.col("place") == 1) & (F.col("edit") == "K") & F.startswith(F.col("role"), F.lit("s"))
    lead = F.coalesce(F.max(opened.cast("int")).over(Window.partitionBy("conv_id")), F.lit(0))
    speaker = F.when((F.col("place") - lead) % 2 == 1, SPEAKERS[0]).otherwise(SPEAKERS[1])
    return joined.select("conv_id", "place", F.when(F.col("edit") == "K", F.col("role")).otherwise(speaker)
                         .alias("role"), F.coalesce("text", F.lit("")).alias("text"))
