"""Repair of conversations: the cheapest edits that give turns in the right order.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. A turn may be kept (free), given the role user or assistant (2) or deleted (3),
and an empty user or assistant turn may be inserted anywhere (2). Blank and repeated turns have to
go; a truncated one costs 1 if it stays. Of equally cheap repairs the one whose edits' initials
(Delete, Insert, Keep, Rerole) come first in ASCII order is taken.

Rows are dealt by conversation, once. Each task reads its rows sorted by conversation and turn, as
a stream of Arrow batches, and holds one batch and a few numbers: the cheapest repair of the turns
from here to the end, for each of the four places that a sound conversation can have reached. It
reads every conversation backwards and adds to each turn one byte with the best edit at each
place. Spark sorts the rows forwards again, on disk where memory is short, and a second stream
follows those bytes. A conversation of any length is repaired that way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Places: 0 nothing yet, 1 after the system turn, 2 after a user's turn, 3 after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where the next user's or assistant's turn leads from each place, and that turn's role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = ("user", "user", "assistant", "user")
KEPT = {("s", START): SYSTEM} | {(ROLE[place][0], place): NEXT[place] for place in range(4)}
EDITS = "DIKR"
#: What the turns still missing at the end cost: none, a user's and an assistant's, or the latter.
END = (0, 2 * INSERT, INSERT, 0)
GO = sum(EDITS.index("D") << 2 * place for place in range(4))

BLOCK_BYTES = 4 << 20
TURNS = "conversation bigint, turn bigint, role string, text string"
EDITED = "conversation bigint, position bigint, turn bigint, fault string, old_role string, edit string, role string, text string"
REPORT = "conversation bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def best_edits(ahead: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs from before this turn on, given those from after it (``ahead``), and the best edits.

    The byte holds, for each place, two bits with the index of the edit in ``EDITS``.
    """
    if fault in ("blank", "duplicate"):
        return tuple(cost + DELETE for cost in ahead), GO
    extra = TRUNCATED if fault else 0
    options = []
    for place in range(4):
        kept = KEPT.get((initial, place))
        options.append((ahead[place] + DELETE, None if kept is None else ahead[kept] + extra, ahead[NEXT[place]] + REROLE + extra))
    least = [min(cost for cost in own if cost is not None) for own in options]
    costs = tuple(min(least[place], INSERT + least[NEXT[place]]) for place in range(4))
    byte = 0
    for place, (gone, kept, changed) in enumerate(options):
        cost = costs[place]
        edit = 0 if gone == cost else 1 if INSERT + costs[NEXT[place]] == cost else 2 if kept == cost else 3
        byte |= edit << 2 * place
    return costs, byte


def _backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``edits`` and ``cost`` (from this turn to the end, from an empty start) to rows read from the last turn on."""
    current, ahead, known = object(), END, {}
    for batch in batches:
        edits, costs = [], []
        for conversation, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conversation", "initial", "fault")), strict=True):
            if conversation != current:
                current, ahead = conversation, END
            # Only differences between places matter for the edits, and those take few values.
            base = ahead[0]
            key = (ahead[1] - base, ahead[2] - base, ahead[3] - base, initial if initial in "sua" else "", fault)
            if key not in known:
                known[key] = best_edits((0, *key[:3]), *key[3:])
            later, byte = known[key]
            ahead = tuple(base + cost for cost in later)
            edits.append(byte)
            costs.append(ahead[0])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.int32()), pa.array(costs, pa.int64())], names=[*batch.schema.names, "edits", "cost"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, dict | None, str | None, str | None, str | None]]:
    """The edited turns in order: ``(conversation, turn found, edit, role, text)``.

    An insertion has no turn found. A tuple without an edit ends each conversation.
    """
    current, place = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if place is None or row["conversation"] != current:
                if place is not None:
                    yield from _end(current, place)
                current, place = row["conversation"], START
            while (edit := EDITS[row["edits"] >> 2 * place & 3]) == "I":
                yield current, None, "I", ROLE[place], ""
                place = NEXT[place]
            if edit == "D":
                yield current, row, "D", None, None
            elif edit == "K":
                yield current, row, "K", row["role"], row["text"]
                place = KEPT[row["initial"], place]
            else:
                yield current, row, "R", ROLE[place], row["text"]
                place = NEXT[place]
    if place is not None:
        yield from _end(current, place)


def _end(conversation: int | None, place: int) -> Iterator[tuple]:
    """Insert what is missing after the last turn, and close the conversation."""
    while END[place]:
        yield conversation, None, "I", ROLE[place], ""
        place = NEXT[place]
    yield conversation, None, None, None, None


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    fields = [part.split() for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)], names=[name for name, _ in fields])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edited turns as rows, in blocks of a few megabytes."""
    held, size, place = [], 0, 0
    for conversation, row, edit, role, text in _edited(batches):
        if edit is None:
            place = 0
            continue
        place += 1
        found = row or {}
        held.append((conversation, place, found.get("turn"), found.get("fault"), found.get("role"), edit, role, text))
        size += len(text or "") + 64
        if size > BLOCK_BYTES:
            yield _batch(held, EDITED)
            held, size = [], 0
    if held:
        yield _batch(held, EDITED)


class _Report:
    """What is counted while a conversation passes by."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.before, self.illegal, self.cost = None, 0, None
        self.first, self.last, self.turns = None, None, 0
        self.audit, self.hash, self.mark = bytearray(), hashlib.sha256(), ""

    def add(self, row: dict | None, edit: str, role: str | None, text: str | None) -> None:
        self.audit += edit.encode()
        if role is not None:
            self.hash.update(f"{self.mark}{role}:{text}".encode())
            self.mark = "\n"
        if row is None:
            return
        if self.cost is None:
            self.cost = row["cost"]
        if self.before is not None:
            self.illegal += self.before + row["initial"] not in ("su", "ua", "au")
        self.before = row["initial"]
        if row["fault"]:
            self.faults[row["fault"]] += 1
        if row["turn"] is not None and row["turn"] != self.last:
            self.first = row["turn"] if self.first is None else self.first
            self.last, self.turns = row["turn"], self.turns + 1

    def row(self, conversation: int | None) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return conversation, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.hash.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation."""
    done, report = [], _Report()
    for conversation, row, edit, role, text in _edited(batches):
        if edit is not None:
            report.add(row, edit, role, text)
            continue
        done.append(report.row(conversation))
        report = _Report()
        if len(done) >= 4096:
            yield _batch(done, REPORT)
            done = []
    if done:
        yield _batch(done, REPORT)


def _streamed(turns: DataFrame, consumer: Callable, schema: str, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Run ``consumer`` over each conversation's turns, in order and with the best edits."""
    rows = turns.select(
        F.col(id_col).cast("bigint").alias("conversation"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"),
    )
    # Dealt by conversation, which serves every window and sort that follows.
    dealt = rows.repartition("conversation")
    same = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    marked = dealt.withColumn("again", F.row_number().over(same) > 1).withColumn("last", last)
    fault = F.when(F.col("last") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    placed = marked.select("conversation", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), F.row_number().over(order).cast("bigint").alias("position"))
    schema_in = f"{TURNS}, initial string, fault string, position bigint, edits int, cost bigint"
    chosen = placed.sortWithinPartitions("conversation", F.desc("position")).mapInArrow(_backwards, schema_in)
    return chosen.sortWithinPartitions("conversation", "position").mapInArrow(consumer, schema)


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn with its edit, and the turns inserted between them.

    ``conversation`` and ``position`` (from 1) give the order; ``turn``, ``fault`` (``blank``,
    ``duplicate``, ``truncated`` or null) and ``old_role`` describe the turn found, null for
    inserted ones; ``edit`` is the edit's initial; ``role`` and ``text`` are the repaired turn,
    null where it was deleted. Null roles and texts count as one space. Turns without a number
    come first, and turns of one number in the order of role and text. Rows without a conversation
    are one conversation of their own. An empty table gives no rows.
    """
    return _streamed(turns, _rows, EDITED, id_col, turn_col, role_col, text_col)


def repair_report(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation how many turns are at fault, what the repair costs, and its outcome.

    ``gaps`` counts the numbers missing between the first and the last turn, ``illegal`` the
    neighbours whose roles can't follow each other before the repair. ``audit`` holds the edits'
    initials and ``repaired_sha256`` the hash of the repaired turns, written ``role:text`` on a
    line each. Rows are taken as in :func:`repaired_turns`.
    """
    return _streamed(turns, _reports, REPORT, id_col, turn_col, role_col, text_col)
