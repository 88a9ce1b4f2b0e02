"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns may be kept (cost 0), given the role user or assistant (2) or deleted (3), and
empty user or assistant turns may be inserted (2). Blank and repeated turns must go; a truncated turn
that stays costs 1 more. Of all cheapest repairs the one whose audit letters (D, I, K, R for delete,
insert, keep, rerole, in order) come first in ASCII order is chosen.

Both rules are one minimum over integers. An edge of the search graph leads from one turn and
structure state to the next; its weight is a single integer whose high digits hold the cost and whose
low digits hold the letters of the turn at a place of their own:

    cost * 8**(3n + 1)  +  letters of turn i, as three digits, * 8**(3 (n - 1 - i))

A turn's letters are up to two inserts, then its own edit, then zeros. No such group is the beginning
of another, so comparing the padded digits is comparing the letters. The smallest sum of weights from
start to end is the answer, and its digits spell the repair.

Turns are read in order as a stream, PART_TURNS at a time. Between parts only the best sum for each of
the four states goes on, its digits replaced by their rank, so the integers stay short however long a
conversation is. Turns are handed on as soon as all remaining candidates agree on them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs
PART_TURNS = 256  # turns searched at a time
SPACE = " \t\n\x0b\x0c\r"

LETTERS = "DIKR"  # digits 1 to 4
START, SYSTEM, USER, ASSISTANT = range(4)  # what the last kept turn was
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the role that an added turn needs
ROLES = {"u": "user", "a": "assistant"}

REPAIRS = (
    "conv_id {id}, step bigint, edit string, turn bigint, fault string, role_before string, role string, text string")


def _digits(letters: str) -> int:
    """Up to three letters as octal digits, zeros after the last."""
    return sum((LETTERS.index(c) + 1) << (6 - 3 * i) for i, c in enumerate(letters))


def _edges(initial: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """(from, to, cost, digits) of every way to treat a turn with this role initial and fault."""
    edges = []
    for start in range(4):
        state, added = start, ""
        for _ in range(3):
            cost = INSERT * len(added)
            edges.append((start, state, cost + DELETE, _digits(added + "D")))
            if fault not in ("blank", "duplicate"):
                stay = cost + (TRUNCATED if fault else 0)
                edges.append((start, AFTER[NEXT[state]][state], stay + REROLE, _digits(added + "R")))
                if state in AFTER.get(initial, ()):
                    edges.append((start, AFTER[initial][state], stay + KEEP, _digits(added + "K")))
            state, added = AFTER[NEXT[state]][state], added + "I"
    return edges


EDGES = {
    (initial, fault): _edges(initial, fault)
    for initial in "sua-" for fault in (None, "blank", "duplicate", "truncated")
}
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # inserts that complete a conversation


class _Repair:
    """The search over one conversation. `turns` waiting for a decision are (turn, role, text, fault)."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.best = {START: (0, 0)}  # state: (cost, rank of the letters so far)
        self.letters = {START: []}  # state: letters of each waiting turn that was searched
        self.turns: list[tuple] = []
        self.searched = 0
        self.state, self.step = START, 0  # of the turns handed on

    def add(self, turn: tuple) -> Iterator[tuple]:
        self.turns.append(turn)
        if len(self.turns) - self.searched == PART_TURNS:
            yield from self._search()

    def _search(self) -> Iterator[tuple]:
        part = self.turns[self.searched :]
        self.searched = len(self.turns)
        low = 9 * len(part)
        top = low + 3
        reached = {s: (cost << top) + (rank << low) for s, (cost, rank) in self.best.items()}
        for i, (_, role, _, fault) in enumerate(part):
            place = 9 * (len(part) - 1 - i)
            initial = role[:1] if role and role[0] in AFTER else "-"
            after: dict[int, int] = {}
            for start, end, cost, digits in EDGES[initial, fault]:
                if start in reached:
                    total = reached[start] + (cost << top) + (digits << place)
                    if end not in after or total < after[end]:
                        after[end] = total
            reached = after
        # Equal letters lead to equal states, so the rank of the letters also tells where a sum began.
        began = {rank: s for s, (_, rank) in self.best.items()}
        order = sorted(total & ((1 << top) - 1) for total in reached.values())
        letters, origins = {}, {}
        for state, total in reached.items():
            origins[state] = began[(total >> low) & 7]
            spelled = [(total >> 9 * (len(part) - 1 - i)) & 511 for i in range(len(part))]
            letters[state] = ["".join(LETTERS[d - 1] for k in (6, 3, 0) if (d := (x >> k) & 7)) for x in spelled]
        self.best = {s: (total >> top, order.index(total & ((1 << top) - 1))) for s, total in reached.items()}
        if len(set(origins.values())) == 1:
            yield from self._hand_on(self.letters[next(iter(origins.values()))])
            self.letters = letters
        else:
            self.letters = {s: self.letters[origins[s]] + letters[s] for s in letters}

    def _hand_on(self, letters: list[str]) -> Iterator[tuple]:
        for turn, edits in zip(self.turns, letters):
            yield from self._apply(edits, turn)
        del self.turns[: len(letters)]
        self.searched -= len(letters)

    def _apply(self, edits: str, turn: tuple | None = None) -> Iterator[tuple]:
        for edit in edits:
            number, before, text, fault = turn if turn and edit != "I" else (None, None, "", None)
            role = before
            if edit in "IR":
                role = ROLES[NEXT[self.state]]
            if edit != "D":
                self.state = AFTER[role[0]][self.state]
            names = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
            yield self.conv_id, self.step, names[edit], number, fault, before, role, text
            self.step += 1

    def finish(self) -> Iterator[tuple]:
        """The rest of the rows; a conversation without turns gives one row that only names it."""
        if not self.turns and not self.step:
            yield self.conv_id, *[None] * 7
            return
        yield from self._search()
        ends = [(cost + INSERT * len(CLOSING[s]), rank, s) for s, (cost, rank) in self.best.items()]
        # The letters before the closing inserts differ for every state, so their rank decides ties.
        state = min(ends)[2]
        yield from self._hand_on(self.letters[state])
        yield from self._apply(CLOSING[state])


def _fault(text: str, copy: int) -> str | None:
    text = text.strip(SPACE)
    if not text:
        return "blank"
    if copy > 1:
        return "duplicate"
    return None if text[-1] in ".!?" else "truncated"


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, step, edit, turn, fault, role_before, role, text): each conversation's repair.

    `turns` has conv_id, turn, role and text; other columns aren't read. There is one row for every turn
    and every inserted one, numbered by `step`. `edit` is keep, rerole, delete or insert; `role` is the role
    after the edit, and deleted turns keep theirs. `fault` is a turn's first fault: blank (no character but
    ASCII white space), duplicate (role and text seen earlier) or truncated (doesn't end in . ! or ?).

    Turns are taken by number, nulls first; those with equal numbers by role and text. A null role or text
    reads as one space. Conversations of the table `conversations` (conv_id) that have no turn get one row
    with only conv_id.

    All turns of a conversation are streamed through one task, since each result depends on all turns
    before it, but only a part of them is held at a time. They are shuffled and sorted once.
    """
    turns = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"), F.lit(True).alias("real"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    if conversations is not None:
        listed = conversations.select("conv_id").distinct().select(
            "conv_id", F.lit(None).cast("long").alias("turn"), F.lit(" ").alias("role"), F.lit(" ").alias("text"), F.lit(False).alias("real"))
        turns = turns.unionByName(listed)
    earlier = Window.partitionBy("conv_id", "role", "text", "real").orderBy(F.asc_nulls_first("turn"))
    ordered = turns.repartition("conv_id").withColumn("copy", F.row_number().over(earlier)).sortWithinPartitions(
        "conv_id", "real", F.asc_nulls_first("turn"), "role", "text", "copy")
    schema = REPAIRS.format(id=kind)
    names = [part.split()[0] for part in schema.split(", ")]
    text, number = pa.string(), pa.int64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, id_type = None, None

        def pack(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, number, text, number, text, text, text, text]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            id_type, done = batch.schema.field(0).type, []
            for conv_id, turn, role, body, real, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    done.extend(current.finish() if current else ())
                    current = _Repair(conv_id)
                if real:
                    done.extend(current.add((turn, role, body, _fault(body, copy))))
            if done:
                yield pack(done)
        if current:
            yield pack(list(current.finish()))

    return ordered.select("conv_id", "turn", "role", "text", "real", "copy").mapInArrow(run, schema)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
EDIT_COSTS = {"keep": KEEP, "rerole": REROLE, "delete": DELETE, "insert": INSERT}


class _Digest:
    """What `repair_digests` tells of one conversation, gathered row by row."""

    def __init__(self, conv_id):
        self.conv_id, self.counts = conv_id, dict.fromkeys(COUNTS, 0)
        self.audit, self.repaired, self.kept = [], hashlib.sha256(), 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns = 0

    def add(self, edit: str | None, turn: int | None, fault: str | None, role_before: str, role: str, text: str) -> None:
        if edit is None:
            return
        counts = self.counts
        self.audit.append(edit[0].upper())
        counts["cost"] += EDIT_COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "delete" else 0)
        if fault:
            counts[fault] += 1
        if edit != "delete":
            self.repaired.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
            self.kept += 1
        if edit == "insert":
            return
        initial = role_before[:1]
        counts["illegal"] += self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au")
        self.last_initial = initial
        if turn is not None and turn != self.last_turn:  # turns come in ascending order
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
            counts["gaps"] = turn - self.first_turn + 1 - self.turns

    def row(self) -> dict:
        return {"conv_id": self.conv_id, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.repaired.hexdigest()}


def repair_digests(repairs: DataFrame) -> DataFrame:
    """One row for each conversation of `repairs`, as `repair_conversations` returns them.

    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256): missing turn
    numbers, turns by first fault, neighbouring turns whose roles can't follow each other, the cost and
    letters of the repair, and the SHA-256 of the repaired conversation, written as role:text lines.

    The rows must come straight from `repair_conversations`, which leaves each conversation's rows
    together and in order, so that texts are hashed as they pass.
    """
    kind = repairs.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, audit string, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(*row)
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()])

    columns = ["conv_id", "edit", "turn", "fault", "role_before", "role", "text"]
    return repairs.select(*columns).mapInArrow(run, schema)
