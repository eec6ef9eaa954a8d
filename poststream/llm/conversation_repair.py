"""Repair conversations whose turns are broken or out of order.

A repaired conversation is an optional system turn followed by exchanges, each
a user turn and an assistant turn. Generalised LR parsing finds the cheapest
edits: all ways to keep, rerole, delete or insert turns are followed at once on
a graph-structured stack, whose branches share what they have in common and are
merged wherever their tops are equal, the cheaper one staying.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL_PAIRS = {"su", "ua", "au"}
#: Stack tops. A stack is a pair of its top and the stack below it.
_START, _SYSTEM, _USER, _EXCHANGES = range(4)
_EMPTY = (_START, None)
#: Undecided turns are looked over for a common history at this rate.
_PENDING = 64
_BATCH_ROWS, _BATCH_CHARS = 2000, 1 << 22

Stack = tuple
Branches = dict[int, tuple[int, str, Stack]]


def _shift(stack: Stack, initial: str) -> Stack | None:
    """Push a turn with this role initial, or None where the grammar forbids it.

    An assistant turn completes an exchange: it is reduced with the user turn
    below it, and joined to the exchanges below that.
    """
    top, below = stack
    if top == _USER:
        if initial != "a":
            return None
        return below if below[0] == _EXCHANGES else (_EXCHANGES, below)
    if initial == "u":
        return (_USER, stack)
    return (_SYSTEM, stack) if initial == "s" and top == _START else None


def _offer(branches: Branches, cost: int, audit: str, stack: Stack | None) -> None:
    """Add a branch, or merge it with the one that has the same stack top."""
    if stack is not None:
        have = branches.get(stack[0])
        if have is None or (cost, audit) < have[:2]:
            branches[stack[0]] = (cost, audit, stack)


def _insert(branches: Branches) -> Branches:
    """Follow inserted turns too; two reach every stack top from any other."""
    for _ in range(2):
        for cost, audit, stack in list(branches.values()):
            for initial in _ROLES:
                _offer(branches, cost + INSERT, audit + "I", _shift(stack, initial))
    return branches


def _read(branches: Branches, initial: str, fault: str | None) -> Branches:
    """Follow every edit of the next turn, with insertions before it."""
    found: Branches = {}
    for cost, audit, stack in _insert(branches).values():
        _offer(found, cost + DELETE, audit + "D", stack)
        if fault in (None, "truncated"):
            cost += TRUNCATED if fault else 0
            _offer(found, cost, audit + "K", _shift(stack, initial))
            for other in _ROLES:
                _offer(found, cost + REROLE, audit + "R", _shift(stack, other))
    return found


def _edits(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of one conversation, given its turns as (turn, role, text,
    fault, misplaced).

    An edit is final, and its turn let go, once all branches share it, so only
    the few turns still in dispute are held however long the conversation is.
    """
    branches: Branches = {_START: (0, "", _EMPTY)}
    base, waiting, look = _EMPTY, [], _PENDING

    def settle(audit: str) -> Iterator[tuple]:
        nonlocal base
        at = 0
        for edit in audit:
            own = "u" if _shift(base, "u") else "a"
            if edit == "I":
                base = _shift(base, own)
                yield None, edit, None, False, INSERT, None, _ROLES[own], ""
                continue
            turn, role, text, fault, misplaced = waiting[at]
            at += 1
            cost = TRUNCATED if fault and edit != "D" else 0
            if edit == "D":
                yield turn, edit, fault, misplaced, DELETE, role, role, text
            elif edit == "K":
                base = _shift(base, role[:1])
                yield turn, edit, fault, misplaced, cost, role, role, text
            else:
                base = _shift(base, own)
                yield turn, edit, fault, misplaced, cost + REROLE, role, _ROLES[own], text
        del waiting[:at]

    for turn in turns:
        waiting.append(turn)
        branches = _read(branches, (turn[1] or "")[:1], turn[3])
        if len(waiting) >= look:
            shared = commonprefix([b[1] for b in branches.values()])
            yield from settle(shared)
            branches = {top: (cost, audit[len(shared):], stack)
                        for top, (cost, audit, stack) in branches.items()}
            look = 2 * len(waiting) + _PENDING
    _insert(branches)
    yield from settle(min(branches[top][:2] for top in (_START, _EXCHANGES) if top in branches)[1])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Edits of all conversations of a partition, whose rows come in order."""
    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    for conversation, found in groupby(rows(), key=itemgetter(0)):
        def judged():
            before = None
            for _, turn, role, text, fault in found:
                initial = (role or "")[:1]
                yield (turn, role, text, fault,
                       before is not None and before + initial not in _LEGAL_PAIRS)
                before = initial
        for place, edit in enumerate(_edits(judged())):
            yield conversation, place, *edit


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) >= _BATCH_ROWS or chars >= _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _schema(first: pa.Schema, fields: str, turn: bool) -> pa.Schema:
    """Output columns; ids and turn numbers keep their types."""
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    own = [("conv_id", first.field("conv_id").type)]
    for name, kind in (f.split() for f in fields.split(", ")):
        own.append((name, first.field("turn").type if turn and name == "turn" else types[kind]))
    return pa.schema(own)


_EDIT_FIELDS = ("place long, turn long, edit string, fault string, misplaced boolean, cost long, "
                "old_role string, role string, text string")
_REPORT_FIELDS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                  "audit string, repaired_sha256 string")


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first in batches:
        schema = _schema(first.schema, _EDIT_FIELDS, True)
        yield from _batches(_repaired(_chain(first, batches)), schema)


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _reports(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, edits in groupby(rows, key=itemgetter(0)):
        faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
        illegal = cost = turns = 0
        first = last = None
        audit, digest = [], hashlib.sha256()
        lines = 0
        for _, _, turn, edit, fault, misplaced, price, _, role, text in edits:
            faults[fault] += 1
            illegal += misplaced
            cost += price
            audit.append(edit)
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
            if edit != "D":
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        gaps = 0 if first is None else last - first + 1 - turns
        yield (conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"],
               illegal, cost, "".join(audit), digest.hexdigest())


def _report_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first in batches:
        schema = _schema(first.schema, _REPORT_FIELDS, False)
        yield from _batches(_reports(_repaired(_chain(first, batches))), schema)


def _judged(turns: DataFrame) -> DataFrame:
    """Every turn with its first fault, conversations whole and in order.

    Both the search for repeats and the order within a conversation use one
    shuffle by conversation; sorting spills, so a conversation of any length
    passes through its task as a stream.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True)), "blank")
             .when(F.col("_copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return (rows.withColumn("_copy", F.row_number().over(same)).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "_copy").drop("_copy"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation well formed.

    ``turns`` needs ``conv_id, turn, role, text``. A turn's first fault is
    ``blank`` (no text but white space), ``duplicate`` (role and text occur
    earlier in the conversation) or ``truncated`` (the text does not end in
    ``.``, ``!`` or ``?``). Blank and duplicate turns must go; keeping a
    truncated one costs. Of equally cheap repairs the one whose edit letters come
    first in ASCII order is taken.

    Returns one row per edit in order, ``conv_id, place, turn, edit`` (K keep,
    R rerole, D delete, I insert)``, fault, misplaced`` (the turn's role may not
    follow the turn before)``, cost, old_role, role, text``. Rows other than D
    are the repaired conversation; inserted turns have an empty text and no turn number.

    Turns are ordered by number, null first, equal ones by role and text. Rows
    without a conversation id are one conversation. A null role is unknown, a null
    text blank. Conversations without rows do not appear.
    """
    rows = _judged(turns)
    kinds = dict(rows.dtypes)
    fields = _EDIT_FIELDS.replace("turn long", f"turn {kinds['turn']}")
    return rows.mapInArrow(_edit_batches, f"conv_id {kinds['conv_id']}, {fields}")


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation on its faults and its repair.

    ``conv_id, gaps`` (numbers missing between its first and last turn)``,
    blank, duplicate, truncated`` (turns by first fault)``, illegal`` (turns
    whose role may not follow the one before)``, cost, audit`` (the edit letters
    of :func:`repair_conversations` in order) and ``repaired_sha256`` of the
    repaired turns as ``role:text`` lines.
    """
    rows = _judged(turns)
    return rows.mapInArrow(_report_batches, f"conv_id {dict(rows.dtypes)['conv_id']}, {_REPORT_FIELDS}")
