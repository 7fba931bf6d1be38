"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from rxsupply.llm import turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string"


def plain_repair(turns: list[tuple]) -> tuple:
    """The report's columns after ``conversation``, by trying every edit of every turn."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda row: (row[0] is not None, row))
    faults, seen = [], set()
    for _, role, text in rows:
        end = re.sub("[\x20\x09-\x0d]+$", "", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    found = []

    def search(i: int, kept: tuple, cost: int, audit: str, inserted: int) -> None:
        initials = "".join(role[:1] for role, _ in kept)
        if not re.fullmatch("(s?(ua)*u?)?", initials) or cost > 3 * len(rows):
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            found.append((cost, audit, "\n".join(f"{role}:{text}" for role, text in kept)))
        if inserted < 2:
            for role in ("user", "assistant"):
                search(i, (*kept, (role, "")), cost + 2, audit + "I", inserted + 1)
        if i < len(rows):
            _, role, text = rows[i]
            search(i + 1, kept, cost + 3, audit + "D", 0)
            if faults[i] in (None, "truncated"):
                more = int(faults[i] is not None)
                search(i + 1, (*kept, (role, text)), cost + more, audit + "K", 0)
                for new in ("user", "assistant"):
                    search(i + 1, (*kept, (new, text)), cost + 2 + more, audit + "R", 0)

    search(0, (), 0, "", 0)
    cost, audit, text = min(found)
    numbers = {t for t, *_ in turns if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple]]:
    r = random.Random(4)
    texts = ["So it is.", "Why?", "no end", " \n", "", None, "Yes! \t", "a"]
    made = {i: [(r.choice([None, *range(9)]), r.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), r.choice(texts)) for _ in range(r.randrange(1, 6))] for i in range(250)}
    return made | {None: [(0, "user", "Hm?"), (1, "assistant", "Ah.")]}


def test_reports_equal_a_full_search(spark, conversations):
    rows = [(i, *turn, "clash") for i, turns in conversations.items() for turn in turns]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in turn_repair.repair_report(frame).collect()}
    assert got == {i: plain_repair(turns) for i, turns in conversations.items()}
    assert turn_repair.repair_report(frame.limit(0)).count() == 0
    edited = turn_repair.repaired_turns(frame).orderBy("conversation", "position").collect()
    for i, report in got.items():
        own = [r for r in edited if r.conversation == i]
        assert "".join(r.edit for r in own) == report[6] and [r.position for r in own] == list(range(1, len(own) + 1))
        assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in own if r.edit != "D").encode()).hexdigest() == report[7]


def test_a_long_conversation_passes_in_small_batches(spark):
    """Roles are unknown for most of the way, so that the best edits are open until the end."""
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        turns = spark.range(0, 20001, 1, 16).selectExpr("7L conv_id", "id turn", "if(id = 20000, 'assistant', 'tool') role", "concat('Number ', id, '.') text")
        report = turn_repair.repair_report(turns).collect()[0]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert (report.cost, report.audit) == (40001, "D" + "R" * 19999 + "K")
    assert (report.gaps, report.illegal) == (0, 20000)
