"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing.  The turns are aligned to that alternating
sequence of roles by edit distance.  Each turn is kept (K), given another role (R)
or deleted (D), and turns without text may be inserted (I).  Of the cheapest
repairs the one whose letters come first in ASCII order is taken.

The turns of one conversation follow each other through one task, since its
digest depends on their order.  A batch of them is in memory at a time, and one
character for each turn.

Defined results: a null role or text counts as one space; turns with a null
number come first; turns of equal number are ordered by role, then text.
Repeated rows are duplicates like any other.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; a turn that is cut off costs its part unless deleted
BLOCK = 64  # turns that are aligned in one table
NEVER = 1 << 60
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {"su", "ua", "au"}
SOUND_END = r"[.!?][\x20\x09-\x0D]*\z"
VISIBLE = r"[^\x20\x09-\x0D]"

AUDIT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
         "audit string, repaired_sha256 string")
TURN = "conv_id bigint, position bigint, edit string, role string, text string"


def _target(place: int) -> str:
    """The role at a place of the alternating sequence ``suauaua...``."""
    return "s" if place == 0 else "au"[place % 2]


def _state(place: int) -> int:
    """What may follow: 0 anything, 1 a first pair, 2 an assistant turn, 3 a further pair or the end."""
    return place if place < 2 else 2 + place % 2


def _moves(code: str, place: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits of a turn at a place: letter, cost, turns used up and next place.

    ``code`` is the first letter of the turn's role (``x`` for one that is not
    in the sequence, ``-`` for none), in upper case (``_`` for none) if the text
    is cut off, or ``!`` if the turn must go.
    """
    yield "D", DELETE, 1, place
    for at in (0, 1) if place == 0 else (place,):  # a conversation may do without a system turn
        if at:
            yield "I", INSERT, 0, at + 1
        if code == "!":
            continue
        extra = CUT_OFF * (code.isupper() or code == "_")
        if code.lower() == _target(at):
            yield "K", extra, 1, at + 1
        if at:
            yield "R", REROLE + extra, 1, at + 1
    if code == "-":
        yield "K", 0, 1, place
    elif code == "_":
        yield "K", CUT_OFF, 1, place


def _table(codes: str, entry: int, rest: list[int], deletes: int, inserts: int) -> list[dict[int, int]]:
    """For each turn and place, the cost of all that follows; the last row holds every feasible length.

    Only places in the band that so many deletions and insertions can reach are filled.
    """
    n = len(codes)
    rows: list[dict[int, int]] = [{} for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row = rows[i]
        for place in range(entry + i + inserts + 1, max(entry, entry + i - deletes) - 1, -1):
            if i == n:
                best = rest[_state(place)]
                if place + 1 in row and place:
                    best = min(best, INSERT + row[place + 1])
            else:
                best = min(
                    cost + (rows[i + used].get(to, NEVER)) for _, cost, used, to in _moves(codes[i], place)
                )
            row[place] = min(best, NEVER)
    return rows


def _aligned(codes: str, entry: int, rest: list[int]) -> list[dict[int, int]]:
    """The table in a band wide enough for every repair as cheap as the best one known."""
    least, silent = min(rest), codes.count("-") + codes.count("_")  # turns without a role may stay where they are
    known = _table(codes, entry, rest, 4 + silent, 1)[0][entry]
    if known >= NEVER:  # such a repair may need more edits than the narrow band allows
        known = least + DELETE * (len(codes) + 2) + 2 * INSERT
    return _table(codes, entry, rest, (known - least) // DELETE + 1 + silent, (known - least) // INSERT + 1)


@lru_cache(maxsize=20_000)
def repair(codes: str) -> tuple[int, str, str]:
    """The least cost, the letters of the edits, and for each edit the role that results (``-`` for none)."""
    blocks = [codes[start : start + BLOCK] for start in range(0, len(codes), BLOCK)]
    rests = [[0, NEVER, NEVER, 0]]
    for block in reversed(blocks):
        rests.append([_aligned(block, entry, rests[-1])[0][entry] for entry in range(4)])
    rests.reverse()
    place, letters, roles = 0, [], []
    for block, rest in zip(blocks, rests[1:], strict=True):
        place, i = _state(place), 0
        rows = _aligned(block, place, rest)
        while i < len(block) or rows[i][place] < rest[_state(place)]:
            moves = _moves(block[i], place) if i < len(block) else [("I", INSERT, 0, place + 1)]
            letter, _, used, to = min(
                move for move in moves if move[1] + rows[i + move[2]].get(move[3], NEVER) == rows[i][place]
            )
            letters.append(letter)
            roles.append("-" if letter == "D" or to == place else _target(to - 1))
            i, place = i + used, to
    return rests[0][0], "".join(letters), "".join(roles)


class _Conversation:
    """What is known of a conversation while its turns pass by: first their codes, then their texts."""

    def __init__(self, conv_id: int):
        self.conv_id, self.codes, self.edits = conv_id, [], None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.first, self.last, self.initial, self.illegal = 0, None, None, None, 0

    def see(self, turn: int | None, role: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in FOLLOWS
        self.initial = initial
        if fault:
            self.faults[fault] += 1
        code = (initial if initial in "sua" else "x") if initial else "-"
        if fault == "truncated":
            code = code.upper() if initial else "_"
        self.codes.append("!" if fault in ("blank", "duplicate") else code)

    def _start(self) -> None:
        self.cost, self.audit, roles = repair("".join(self.codes))
        self.edits = iter(zip(self.audit, roles, strict=True))

    def apply(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """The edits up to the one of this turn: letter, role and text."""
        if self.edits is None:
            self._start()
        for letter, target in self.edits:
            if letter == "I":
                yield letter, ROLES[target], ""
                continue
            yield letter, ROLES[target] if letter == "R" else role, text
            return

    def finish(self) -> Iterator[tuple[str, str, str]]:
        for letter, target in self.edits or ():
            yield letter, ROLES[target], ""

    def summary(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, tuple[str, str, str] | None]]:
    """Each conversation with each of its edits in order, then once with None."""
    current = None
    for batch in batches:
        for conv_id, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield from ((current, edit) for edit in current.finish())
                    yield current, None
                current = _Conversation(conv_id)
            if text is None:
                current.see(turn, role, fault)
            else:
                yield from ((current, edit) for edit in current.apply(role, text))
    if current:
        yield from ((current, edit) for edit in current.finish())
        yield current, None


def _in_batches(rows: Iterator[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def flushed() -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for row in rows:
        held.append(row)
        if len(held) == 1000:
            yield flushed()
            held.clear()
    if held:
        yield flushed()


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with their first fault, by conversation: all of them without text, then all with it."""
    rows = turns.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = rows.withColumns({
        "number": F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)),
        "seen": F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())),
    })
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("seen") > 1, "duplicate")
        .when(~F.col("text").rlike(SOUND_END), "truncated")
    )
    passes = F.explode(F.array(*[
        F.struct(F.lit(step).alias("step"), text.alias("text")) for step, text in enumerate([F.lit(None), F.col("text")])
    ]))
    rows = rows.select("conv_id", "turn", "role", fault.alias("fault"), "number", passes.alias("pass"))
    rows = rows.sortWithinPartitions("conv_id", "pass.step", "number")
    return rows.select("conv_id", "turn", "role", "pass.text", "fault")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, with the edit that each comes from (K, R or I)."""

    def rows(batches):
        position, last = 0, None
        for conversation, edit in _repaired(batches):
            position, last = (position if conversation is last else 0), conversation
            if edit and edit[0] != "D":
                yield conversation.conv_id, position, *edit
                position += 1

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    names = ["conv_id", "position", "edit", "role", "text"]
    return _in_order(turns).mapInArrow(lambda batches: _in_batches(rows(batches), types, names), TURN)


def conversation_audits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` of ``conversations``: its faults, the cheapest repair and the digest of the repaired turns.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``illegal`` the neighbouring turns whose roles cannot follow each other.  A
    conversation without turns has no faults and needs no repair.
    """

    def rows(batches):
        digest, lines = hashlib.sha256(), 0
        for conversation, edit in _repaired(batches):
            if edit is None:
                yield *conversation.summary(), digest.hexdigest()
                digest, lines = hashlib.sha256(), 0
            elif edit[0] != "D":
                digest.update(f"{chr(10) * bool(lines)}{edit[1]}:{edit[2]}".encode())
                lines += 1

    types = [pa.int64()] * 7 + [pa.string()] * 2
    names = [column.split()[0] for column in AUDIT.split(", ")]
    found = _in_order(turns).mapInArrow(lambda batches: _in_batches(rows(batches), types, names), AUDIT)
    nothing = {name: 0 for name in names[1:7]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select(F.col("conv_id").cast("bigint")).distinct().join(found, "conv_id", "left").fillna(nothing)
