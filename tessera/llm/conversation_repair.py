"""Repairing the structure of conversations by depth-first branch and bound.

A repaired conversation is empty, or an optional system turn followed by whole exchanges of
one user and one assistant turn.  Turns can be kept, given another role, deleted, and empty
turns inserted.  The search for the cheapest edits walks an explicit stack; a lower bound for
the rest of the turns, the incumbent's cost and a table of the least cost known per
(turn, state) cut off every branch that can't lead to a better repair.

Only a few bytes per turn enter the search.  Texts are sorted once behind their conversation's
edits and repaired as they stream by, so a very long conversation never stands in memory whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

SPACE = r"\x20\x09-\x0D"
# Costs of the edits; a truncated turn that stays costs one more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# What has been written so far: nothing, a system turn, a user turn, a whole exchange.
NOTHING, SYSTEM, ASKED, ANSWERED = range(4)
# Codes of one turn: its role's initial (or another character), plus what is wrong with it.
SOUND, CUT_OFF, UNUSABLE = 0, 1, 2
_CODES = {code: (initial, fault) for code, (initial, fault) in enumerate((i, f) for i in "sua-" for f in (SOUND, CUT_OFF, UNUSABLE))}


def _bounds(codes: bytes) -> tuple[list[int], list[int], list[int]]:
    """Least costs of the turns from each place on, when a user or an assistant turn is due, and the system turns left.

    They leave out that a system turn may stand at the start; :func:`cheapest_repair` allows for that.
    """
    user, assistant, systems = [0], [INSERT], [0]
    for code in reversed(codes):
        initial, fault = _CODES[code]
        u, a = user[-1], assistant[-1]
        if fault == UNUSABLE:
            next_u, next_a = u + DELETE, a + DELETE
        else:
            extra = TRUNCATED if fault == CUT_OFF else 0
            next_u = min(u + DELETE, a + extra + (0 if initial == "u" else REROLE))
            next_a = min(a + DELETE, u + extra + (0 if initial == "a" else REROLE))
        user.append(min(next_u, next_a + INSERT))
        assistant.append(min(next_a, next_u + INSERT))
        systems.append(systems[-1] + (initial == "s" and fault != UNUSABLE))
    return user[::-1], assistant[::-1], systems[::-1]


def _moves(codes: bytes, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible at a node, as (letter, cost, next place, next state), in ASCII order of their letters."""
    due, then = ("a", ANSWERED) if state == ASKED else ("u", ASKED)
    initial, fault = _CODES[codes[at]] if at < len(codes) else ("", UNUSABLE)
    extra = TRUNCATED if fault == CUT_OFF else 0
    if at < len(codes):
        yield "D", DELETE, at + 1, state
    yield "I", INSERT, at, then
    if fault != UNUSABLE:
        if initial == due:
            yield "K", extra, at + 1, then
        elif initial == "s" and state == NOTHING:
            yield "K", extra, at + 1, SYSTEM
        yield "R", REROLE + extra, at + 1, then


@lru_cache(maxsize=1 << 14)
def cheapest_repair(codes: bytes) -> tuple[int, str]:
    """Cost and audit (the edits' initials in order) of the cheapest repair; the ASCII-least audit where several are.

    Branches are taken in ASCII order, so of two prefixes that lead to the same node at the
    same cost the first one wins, and the same holds for whole repairs.
    """
    n = len(codes)
    user, assistant, systems = _bounds(codes)

    def likely(at: int, state: int) -> int:
        return assistant[at] if state == ASKED else user[at]

    def bound(at: int, state: int) -> int:
        # One system turn may still stand at the start, which saves deleting it.
        return likely(at, state) - (DELETE if state == NOTHING and systems[at] else 0)

    # A first dive, always to the likely cheapest rest, gives the cost to beat.
    at, state, limit = 0, NOTHING, 0
    while at < n or state in (SYSTEM, ASKED):
        _, cost, at, state = min(_moves(codes, at, state), key=lambda m: (m[1] + likely(m[2], m[3]), -m[2]))
        limit += cost
    incumbent = None
    least = [limit + 1] * (4 * (n + 1))  # dominance table: least cost known per (turn, state)
    path: list[str] = []
    stack = [(0, NOTHING, 0, 0, "")]
    while stack:
        at, state, cost, depth, letter = stack.pop()
        node = 4 * at + state
        if cost >= least[node] or cost + bound(at, state) > limit:
            continue
        least[node] = cost
        del path[depth:]
        path.append(letter)
        if at == n and state in (NOTHING, ANSWERED):
            incumbent, limit = (cost, "".join(path)), cost - 1
            continue
        moves = [(to, then, cost + c, depth + 1, name) for name, c, to, then in _moves(codes, at, state)]
        stack.extend(m for m in reversed(moves) if m[2] < least[4 * m[0] + m[1]] and m[2] + bound(m[0], m[1]) <= limit)
    return incumbent


def _initial(role: Column) -> Column:
    return F.substr(role, F.lit(1), F.lit(1))


def _coded(turns: DataFrame) -> DataFrame:
    """Per turn, without its text: order, digest, and its code for the search."""
    rows = turns.select(
        "conv_id", "turn", "role", F.unhex(F.sha2("text", 256)).alias("digest"),
        (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("cut_off"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = F.when(F.col("blank"), 1).when(F.row_number().over(same) > 1, 2).when(F.col("cut_off"), 3).otherwise(0)
    rows = rows.select("conv_id", "turn", "role", "digest", fault.cast("int").alias("fault"))
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "digest")
    initial = F.position(_initial(F.col("role")), F.lit("sua"))
    return rows.select("conv_id", "turn", F.when(F.col("role") == "", 0).otherwise(initial).cast("int").alias("initial"), "fault")


_PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_LEGAL = {(1, 2), (2, 3), (3, 2)}  # places in "sua" of neighbouring initials: su, ua, au


class _Turns:
    """What is known of the conversation that is streaming by."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.codes, self.faults = conv_id, bytearray(), [0, 0, 0, 0]
        self.first = self.last = self.before = None
        self.distinct = self.illegal = 0

    def add(self, turn: int | None, initial: int, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.distinct += 1
        if self.before is not None and (self.before, initial) not in _LEGAL:
            self.illegal += 1
        self.before = initial
        self.faults[fault] += 1
        self.codes.append(3 * ((initial - 1) % 4) + (0, UNUSABLE, UNUSABLE, CUT_OFF)[fault])

    def plan(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, *cheapest_repair(bytes(self.codes)))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _PLAN.split(", ")]
    types = [pa.string() if name == "audit" else pa.int64() for name in names]

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

    now = None
    for batch in batches:
        done = []
        for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    done.append(now.plan())
                now = _Turns(conv_id)
            now.add(turn, initial, fault)
        if done:
            yield batch_of(done)
    if now is not None:
        yield batch_of([now.plan()])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest repair's cost and audit.

    ``turns`` needs conv_id, turn, role and text.  Turns follow one another by turn, nulls first,
    then by role and by their text's digest.  Each turn counts for its first fault: blank (nothing
    but white space), duplicate (role and text seen earlier) or truncated (no ``.``, ``!`` or ``?`` at
    the end).  ``gaps`` counts the numbers missing between the first and the last turn, ``illegal`` the
    neighbours whose roles can't follow one another.  A null role or text counts as one space, and
    rows without conv_id form one conversation.
    """
    return _coded(_filled(turns)).mapInArrow(_plan, _PLAN)


def _filled(turns: DataFrame) -> DataFrame:
    space = F.lit(" ")
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    )


_REPAIRED = "conv_id long, position long, edit string, role string, text string"


class _Repair:
    """Applies one conversation's audit to its turns, one after the other."""

    def __init__(self, conv_id: int | None, audit: str):
        self.conv_id, self.edits, self.state, self.position = conv_id, iter(audit), NOTHING, 0

    def _write(self, edit: str, role: str, text: str) -> tuple:
        self.state = SYSTEM if role[:1] == "s" else ASKED if role[:1] == "u" else ANSWERED
        self.position += 1
        return self.conv_id, self.position - 1, edit, role, text

    def turns(self, role: str | None, text: str) -> Iterator[tuple]:
        """What is written for the next turn; without a role, what still follows the last one."""
        for edit in self.edits:
            due = "assistant" if self.state == ASKED else "user"
            if edit == "I":
                yield self._write(edit, due, "")
                continue
            if edit != "D":
                yield self._write(edit, role if edit == "K" else due, text)
            return


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _REPAIRED.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    now = None
    for batch in batches:
        rows = []
        for conv_id, audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:  # a conversation's edits come before its turns
                rows.extend(now.turns(None, "") if now else ())
                now = _Repair(conv_id, audit)
            else:
                rows.extend(now.turns(role, text))
        if rows:
            yield batch_of(rows)
    rows = list(now.turns(None, "")) if now else []
    if rows:
        yield batch_of(rows)


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns, from the plans that :func:`plan_repairs` made for the same turns.

    Returns conv_id, position (from 0), edit (K, R or I), role and text; a conversation's turns
    lie together in order.  One whose turns are all deleted has no rows.
    """
    turns = _filled(turns).select(
        "conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", F.unhex(F.sha2("text", 256)).alias("digest"), "text"
    )
    none = F.lit(None)
    edits = plans.select(
        "conv_id", "audit", none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("binary").alias("digest"), none.cast("string").alias("text")
    )
    rows = edits.unionByName(turns).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(_apply, _REPAIRED)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, now, sha = ["conv_id", "repaired_sha256"], (), None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now != (conv_id,):
                if now:
                    done.append((now[0], sha.hexdigest()))
                now, sha = (conv_id,), hashlib.sha256()
            else:
                sha.update(b"\n")
            sha.update(f"{role}:{text}".encode())
        if done:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.string()))], names=names)
    if now:
        yield pa.record_batch([pa.array([now[0]], pa.int64()), pa.array([sha.hexdigest()])], names=names)


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`plan_repairs` with repaired_sha256, the digest of the repaired ``role:text`` lines.

    Each digest is taken as the repaired turns stream by, since SHA-256 can't be split.
    """
    checkpoint_root(turns.sparkSession)
    plans = plan_repairs(turns).checkpoint()
    sums = repair_conversations(turns, plans).select("conv_id", "role", "text").mapInArrow(_hash, "of long, repaired_sha256 string")
    report = plans.join(sums, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return report.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
