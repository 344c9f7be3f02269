"""Repairs conversations whose turns are lost, repeated, emptied, cut off or given the wrong role.

A sound conversation is ``(s?(ua)+)?``: pairs of user and assistant turns, after one system
turn at most.  The turns are aligned to that pattern by edit distance:

* K keeps a turn, for nothing; R gives it the role user or assistant, for 1.
* D deletes a turn, for 2.  Blank and repeated turns have to go.
* I inserts an empty user or assistant turn, for 5.
* A truncated turn that stays costs 5 more.

The cheapest repair of every length is traced back, and the alphabetically first of the
cheapest ones is taken.  Spark sorts the turns of a conversation into one task, which reads
them one by one: it holds a few bytes a turn, never the texts of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
ROLES = {"u": "user", "a": "assistant"}
FOLLOW = ("su", "ua", "au")
# Longer conversations are aligned in one column for each role instead of one for each length.
LONG = 200
NEVER = 1 << 60
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = ", ".join(f"{c} long" for c in COUNTS) + ", audit string"
SPACE = " \t\n\x0b\x0c\r"


def _stay(code: str, role: str) -> tuple[int, str]:
    """Cost and edit that put a turn where ``role`` is due.

    A turn's code is its role's initial, in upper case if truncated, or ``-`` if it must go.
    """
    if code == "-":
        return NEVER, ""
    late = TRUNCATED if code.isupper() else 0
    return (late, "K") if code.lower() == role else (late + REROLE, "R")


def _due(left: int) -> str:
    """The role that comes when ``left`` turns of the pattern are still to fill."""
    return "ua"[left % 2]


def _plain_cost(codes: str) -> int:
    """Cost of a repair that inserts nothing: pairs of the sound turns as they come."""
    sound = [code for code in codes if code.islower()]
    sound = sound[:len(sound) // 2 * 2]
    return DELETE * (len(codes) - len(sound)) + sum(_stay(code, "ua"[i % 2])[0] for i, code in enumerate(sound))


def _align(codes: str) -> tuple[int, str]:
    """Cheapest repair by a table of costs: turns still to read against turns still to fill.

    A dearer repair than the plain one need not be looked for, so only a band of the table is filled.
    """
    n, most = len(codes), _plain_cost(codes)
    gone, added = most // DELETE, most // INSERT
    table = [[NEVER] * (n + added + 2) for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row, below = table[i], table[i + 1] if i < n else None
        for left in range(max(0, n - i - gone), n - i + added + 1):
            best = 0 if i == n and not left else NEVER
            if i < n:
                best = DELETE + below[left]
                if left:
                    best = min(best, _stay(codes[i], _due(left))[0] + below[left - 1])
            if left:
                best = min(best, INSERT + row[left - 1])
            row[left] = best

    def trace(i: int, left: int) -> str:
        out = ""
        while i < n or left:
            cost = table[i][left]
            if i < n and DELETE + table[i + 1][left] == cost:
                out, i = out + "D", i + 1
            elif left and INSERT + table[i][left - 1] == cost:
                out, left = out + "I", left - 1
            else:
                out, i, left = out + _stay(codes[i], _due(left))[1], i + 1, left - 1
        return out

    found = [(table[0][left], 0, left, "") for left in range(0, n + added + 1, 2)]
    found += [(DELETE * i + _stay(code, "s")[0] + table[i + 1][left], i + 1, left, "D" * i + "K")
              for i, code in enumerate(codes) if code in "sS" for left in range(2, n + added + 1, 2)]
    cost = min(f[0] for f in found)
    return cost, min(start + trace(i, left) for c, i, left, start in found if c == cost)


def _fold(codes: str) -> tuple[int, str]:
    """The same repair for any length: turns to fill that differ by whole pairs have the same choices ahead."""
    # costs of the rest when the pattern may end or a user turn is due, an assistant turn is, and a user turn must follow
    ends = [(0, INSERT, 2 * INSERT)]
    for code in reversed(codes):
        pair, answer, first = ends[-1]
        user, assistant = _stay(code, "u")[0], _stay(code, "a")[0]
        reads = (min(DELETE + pair, user + answer), min(DELETE + answer, assistant + pair), min(DELETE + first, user + answer))
        ends.append((min(reads[0], INSERT + reads[1]), min(reads[1], INSERT + reads[0]), min(reads[2], INSERT + reads[1])))
    ends.reverse()
    starts = [0] * (len(codes) + 1)       # the same while only deletions came before, so that a system turn may be kept
    starts[-1] = ends[-1][0]
    for i in range(len(codes) - 1, -1, -1):
        system = _stay(codes[i], "s")[0] + ends[i + 1][2] if codes[i] in "sS" else NEVER
        used = min(_stay(codes[i], "u")[0] + ends[i + 1][1], INSERT + ends[i][1])
        starts[i] = min(DELETE + starts[i + 1], system, used)

    out, i, state = [], 0, None           # state: None at the start, else a column of ``ends``
    while i < len(codes) or state in (1, 2):
        cost = starts[i] if state is None else ends[i][state]
        after = starts if state is None else [e[state] for e in ends[i:i + 2]]
        if i < len(codes) and DELETE + (after[i + 1] if state is None else after[1]) == cost:
            out.append("D")
            i += 1
        elif INSERT + ends[i][0 if state == 1 else 1] == cost:
            out.append("I")
            state = 0 if state == 1 else 1
        elif state is None and codes[i] in "sS" and _stay(codes[i], "s")[0] + ends[i + 1][2] == cost:
            out.append("K")
            i, state = i + 1, 2
        else:
            out.append(_stay(codes[i], "a" if state == 1 else "u")[1])
            i, state = i + 1, 0 if state == 1 else 1
    return starts[0], "".join(out)


@lru_cache(1 << 15)
def _align_short(codes: str) -> tuple[int, str]:
    return _align(codes)


def cheapest_repair(codes: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; ``codes`` has a letter for each turn, see ``_stay``."""
    return _align_short(codes) if len(codes) <= LONG else _fold(codes)


def judge_turns(turns: Iterator[tuple]) -> tuple:
    """Counts, cost and edits of one conversation, read turn by turn: number, role's initial, fault."""
    codes, found = [], dict.fromkeys(COUNTS, 0)
    first = last = before = None
    numbers = 0
    for turn, initial, fault in turns:
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        if before is not None and before + initial not in FOLLOW:
            found["illegal"] += 1
        before = initial
        if fault:
            found[fault] += 1
        code = initial if initial in ("s", "u", "a") else "x"
        codes.append("-" if fault in ("blank", "duplicate") else code.upper() if fault else code)
    found["gaps"] = 0 if first is None else last - first + 1 - numbers
    found["cost"], edits = cheapest_repair("".join(codes))
    return *found.values(), edits


def apply_edits(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of the repaired conversation."""
    due = "u"
    for edit in edits:
        role, text = (ROLES[due], "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        yield ROLES[due] if edit == "R" else role, text
        if edit != "K" or role[0] != "s":
            due = "a" if due == "u" else "u"


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with ``mark``, a hash of role and text; NULLs are empty."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    mark = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), mark.alias("mark"))


def _judged(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id and the report of each conversation."""
    end = F.rtrim("text", F.lit(SPACE))
    faults = turns.select("conv_id", "turn", "mark", F.substring("role", 1, 1).alias("initial"), F.when(end == "", "blank").when(
        ~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"))
    if conversations is not None:
        faults = faults.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    copy = F.row_number().over(Window.partitionBy("conv_id", "mark").orderBy("turn"))
    ordered = faults.repartition("conv_id").withColumn("copy", copy).sortWithinPartitions("conv_id", "turn", "mark", "copy")
    fault = F.when((F.col("copy") > 1) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
        groups = groupby(_rows(batches), lambda row: row[0])
        return _in_batches(((conv, *judge_turns(row[1:] for row in rows if row[2] is not None)) for conv, rows in groups), schema)

    return ordered.select("conv_id", "turn", "initial", fault.alias("fault")).mapInArrow(judge, f"conv_id long, {REPORT}")


def _planned(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's report, followed by its turns in order."""
    turns = _marked(turns)
    report = _judged(turns, conversations)
    plans = report.select("conv_id", F.struct(*report.columns[1:]).alias("report"))
    return turns.unionByName(plans, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "mark").select("conv_id", "role", "text", "report")


def repair_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 0), role and text of the turns of all repaired conversations.

    ``turns`` has conv_id, turn, role and text; other columns are left out.  Turns are taken by turn
    (NULL first), those with the same one in a fixed order of their contents.  A NULL text is
    blank; a NULL role fits none.  Turns without conv_id are one conversation.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        groups = groupby(_rows(batches), lambda row: row[0])
        return _in_batches(((conv, place, role, text) for conv, rows in groups for place, (role, text) in enumerate(
            apply_edits(next(rows)[3]["audit"], (row[1:3] for row in rows)))), schema)

    return _planned(turns, None).mapInArrow(write, "conv_id long, place long, role string, text string")


def report_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation, see ``repair_turns`` for the input.

    gaps counts missing turn numbers; blank, duplicate and truncated count turns by their first
    fault; illegal counts turns whose role cannot follow the one before.  audit has the edits,
    repaired_sha256 the hash of the repaired turns, ``role:text`` joined by newlines.
    Conversations of ``conversations`` (a column conv_id) without any turn are reported as empty.
    """
    def digest(rows: Iterator[tuple]) -> tuple:
        report, out, start = next(rows)[3], sha256(), ""
        for role, text in apply_edits(report["audit"], (row[1:3] for row in rows)):
            out.update(f"{start}{role}:{text}".encode())
            start = "\n"
        return *report.values(), out.hexdigest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()),
                            ("repaired_sha256", pa.string())])
        return _in_batches(((conv, *digest(rows)) for conv, rows in groupby(_rows(batches), lambda row: row[0])), schema)

    return _planned(turns, conversations).mapInArrow(write, f"conv_id long, {REPORT}, repaired_sha256 string")
