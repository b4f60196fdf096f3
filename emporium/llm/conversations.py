"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation starts with at most one system turn, then user and assistant take turns and the
assistant has the last word. Every turn is kept, given another role or deleted, and empty turns can be
inserted. The cheapest way is found by Viterbi over the role that came last.

Turns stream through a task in order, one conversation after another. The best way to reach each state is
a path in a tree of edits. As soon as all paths still in the race share their first edits, these are
decided and written out, so only the undecided end of a conversation is held, however long it is.
Between equally cheap paths the one whose edits come first in the alphabet wins, which takes comparing
all that is undecided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: The state is the role that came last: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The only state that a new user or assistant turn can lead to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: Whatever can follow the first state can follow the second at this extra cost at most.
STANDS_IN = [
    (START, ASSISTANT, DELETE_COST),
    (START, USER, DELETE_COST + INSERT_COST),
    (SYSTEM, ASSISTANT, 0),
    (SYSTEM, USER, INSERT_COST),
]
LEGAL = {"su", "ua", "au"}
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "place long, edit string, role string, text string"
#: Turns handed back to Spark together.
TOGETHER = 4096


class Edit:
    """A node in the tree of undecided edits; ``followers`` are the edits that build on it."""

    __slots__ = ("before", "depth", "followers", "letter", "role", "text")

    def __init__(self, before: Edit | None, letter: str, role: str | None = None, text: bytes | None = None):
        self.before, self.letter, self.role, self.text = before, letter, role, text
        self.depth = before.depth + 1 if before else 0
        self.followers: set[Edit] = set()
        if before:
            before.followers.add(self)


def comes_first(a: tuple[Edit, str], b: tuple[Edit, str]) -> bool:
    """Whether the letters of path ``a``, an edit and the next letter, sort before those of ``b``."""
    (x, last_x), (y, last_y) = a, b
    of_a, of_b = [last_x], [last_y]
    while x is not y:
        if x.depth >= y.depth:
            of_a.append(x.letter)
            x = x.before
        else:
            of_b.append(y.letter)
            y = y.before
    return of_a[::-1] < of_b[::-1]


class Repair:
    """The edits of one conversation, fed turn by turn."""

    def __init__(self):
        self.root = Edit(None, "")
        self.best: dict[int, tuple[int, Edit]] = {START: (0, self.root)}

    def _step(self, options: list[tuple]) -> None:
        """Replace the survivors by the best of the options for each state."""
        chosen: dict[int, tuple] = {}
        for option in options:
            state, cost, edit, letter = option[:4]
            rival = chosen.get(state)
            if rival is None or cost < rival[1] or (cost == rival[1] and comes_first((edit, letter), rival[2:4])):
                chosen[state] = option
        before = [edit for _, edit in self.best.values()]
        self.best = {
            # An option without a letter keeps a survivor as it is.
            state: (cost, Edit(edit, letter, *more) if letter else edit)
            for state, cost, edit, letter, *more in chosen.values()
        }
        for state, other, extra in STANDS_IN:
            if state in self.best and other in self.best and self.best[state][0] > self.best[other][0] + extra:
                before.append(self.best.pop(state)[1])
        self._forget(before)

    def _forget(self, edits: list[Edit]) -> None:
        """Cut off the branches that no survivor builds on."""
        alive = {id(edit) for _, edit in self.best.values()}
        for edit in edits:
            while edit is not self.root and edit.before and not edit.followers and id(edit) not in alive:
                above = edit.before
                above.followers.discard(edit)
                edit.before = None
                edit = above

    def _insert(self) -> None:
        """Consider inserted turns: first users, then assistants, who may follow an inserted user."""
        for target in (USER, ASSISTANT):
            options = [(state, cost, edit, "") for state, (cost, edit) in self.best.items()]
            options += [
                (target, cost + INSERT_COST, edit, INSERT, ROLES[target], b"")
                for state, (cost, edit) in self.best.items()
                if NEXT[state] == target
            ]
            self._step(options)

    def turn(self, role: str, text: bytes, must_go: bool, truncated: bool) -> Iterator[Edit]:
        """Take the next turn; yields the edits that are decided by now."""
        self._insert()
        options: list[tuple] = []
        for state, (cost, edit) in self.best.items():
            options.append((state, cost + DELETE_COST, edit, DELETE))
            if must_go:
                continue
            cost += TRUNCATED_COST * truncated
            kept = KEPT.get((role[:1], state))
            if kept is not None:
                options.append((kept, cost, edit, KEEP, role, text))
            options.append((NEXT[state], cost + REROLE_COST, edit, REROLE, ROLES[NEXT[state]], text))
        self._step(options)
        yield from self._decided()

    def _decided(self) -> Iterator[Edit]:
        ends = {id(edit) for _, edit in self.best.values()}
        while len(self.root.followers) == 1 and id(self.root) not in ends:
            (self.root,) = self.root.followers
            self.root.before.followers.clear()
            self.root.before = None
            yield self.root

    def end(self) -> tuple[int, Iterator[Edit]]:
        """The total cost and the remaining edits."""
        self._insert()
        last = [(state, *self.best[state], "") for state in (START, ASSISTANT) if state in self.best]
        if len(last) == 2:  # nothing is left of the conversation, or it ends with an assistant
            (_, cost, edit, _), (_, other_cost, other, _) = last
            first = cost < other_cost or (cost == other_cost and comes_first((edit, ""), (other, "")))
            last = last[:1] if first else last[1:]
        _, cost, edit, _ = last[0]
        dropped = [e for _, e in self.best.values()]
        self.best = {START: (cost, edit)}
        self._forget(dropped)
        return cost, self._decided()


class Conversation:
    """Counts faults and gathers the repaired turns of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair = conv_id, Repair()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self.last_role = None
        self.letters: list[str] = []
        self.digest, self.kept = hashlib.sha256(), 0

    def add(self, turn: int | None, role: str, text: bytes, again: bool) -> Iterator[dict]:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if self.last_role is not None:
            self.illegal += self.last_role[:1] + role[:1] not in LEGAL
        self.last_role = role
        words = text.strip()
        blank, again = not words, again and bool(words)
        truncated = not blank and not again and words[-1:] not in (b".", b"!", b"?")
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + again, self.truncated + truncated
        yield from self.written(self.repair.turn(role, text, blank or again, truncated))

    def written(self, edits: Iterator[Edit]) -> Iterator[dict]:
        for edit in edits:
            place = len(self.letters)
            self.letters.append(edit.letter)
            if edit.role is not None:
                self.digest.update(b"\n" * (self.kept > 0) + edit.role.encode() + b":" + edit.text)
                self.kept += 1
            yield {"conv_id": self.conv_id, "place": place, "edit": edit.letter, "role": edit.role, "text": edit.text}

    def end(self) -> Iterator[dict]:
        cost, edits = self.repair.end()
        yield from self.written(edits)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        report = {name: getattr(self, name) for name in ("blank", "duplicate", "truncated", "illegal")}
        report |= {"gaps": gaps, "cost": cost, "audit": "".join(self.letters), "repaired_sha256": self.digest.hexdigest()}
        yield {"conv_id": self.conv_id, **report}


def _repaired(turns: DataFrame, columns: tuple[str, str, str, str], schema: str, wanted: str) -> DataFrame:
    """Stream every conversation through ``Conversation``; keep the records that have the field ``wanted``."""
    conv_id, turn, role, text = (F.col(f"`{c}`") for c in columns)
    rows = turns.select(
        conv_id.cast("long").alias("conv_id"),
        turn.cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).cast("binary").alias("text"),
    ).repartition("conv_id")
    in_order = ["turn", "role", "text"]
    # Rows of a conversation lie in one partition already, so this and the next step only sort.
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("again", F.row_number().over(earlier) > 1).sortWithinPartitions("conv_id", *in_order, "again")
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [pair.split() for pair in schema.split(", ")]
    # Texts stay as they are, also where they are no valid Unicode.
    arrow = pa.schema([(name, pa.binary() if name == "text" else kinds[kind]) for name, kind in fields])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[dict]:
            current = None
            for batch in batches:
                for conv, *row in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                    if current is None or current.conv_id != conv:
                        if current:
                            yield from current.end()
                        current = Conversation(conv)
                    yield from current.add(*row)
            if current:
                yield from current.end()

        held: list[dict] = []
        for record in records():
            if wanted in record:
                held.append(record)
            if len(held) == TOGETHER:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, arrow)

    return rows.mapInArrow(stream, schema.replace("text string", "text binary"))


def repaired_turns(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The edits of all conversations in order: ``conv_id``, ``place``, ``edit``, ``role``, ``text``.

    ``edit`` is K (kept), R (given another role), I (inserted) or D (deleted, without role and text);
    without the deleted ones, the rows are the repaired conversations. Turns come by number, those without
    one first, and equal numbers by role and text. A null text is blank, a null role is none; blank turns
    and those that repeat an earlier one always go. Rows with a null ``conv_id`` are one conversation.
    """
    found = _repaired(turns, (conv_id, turn, role, text), f"conv_id long, {TURNS}", "place")
    return found.withColumn("text", F.col("text").cast("string"))


def conversation_report(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """A row per conversation: faults found, the cost of repairing it, its edits and a digest of the result.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their
    first fault, ``illegal`` neighbours in a wrong order. ``audit`` has a letter per edit and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. Odd rows are treated as in
    ``repaired_turns``; an empty table has no conversations.
    """
    return _repaired(turns, (conv_id, turn, role, text), f"conv_id long, {REPORT}", "audit")


def with_silent_conversations(report: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Add conversations that have no turns left: all counts 0 and nothing to repair.

    ``conv_ids`` has one column with every conversation's id, repeated or not.
    """
    name = conv_ids.columns[0]
    every = conv_ids.select(F.col(name).cast("long").alias("of")).distinct()
    nothing = {c: F.lit(0).cast("long") for c, kind in report.dtypes if kind == "bigint"}
    nothing |= {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    rows = every.join(report, F.col("of").eqNullSafe(F.col("conv_id")), "left")
    return rows.select(F.col("of").alias("conv_id"), *[F.coalesce(c, nothing[c]).alias(c) for c in report.columns[1:]])
