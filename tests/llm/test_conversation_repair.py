"""Conversation repair against a search of all edits.  All chat turns are made up for the tests."""

import heapq
import itertools
import random
import re
from hashlib import sha256

from wxframe.llm import conversation_repair as repair


def plain_repair(codes):
    """The cheapest edits, first in byte order, by trying all."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, i, out = heapq.heappop(heap)
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", out):
            return cost, edits
        options = [(5, "I", i, role) for role in "ua"]
        if i < len(codes):
            late = 5 if codes[i].isupper() else 0
            options.append((2, "D", i + 1, ""))
            if codes[i] != "-":
                options += [(late, "K", i + 1, codes[i].lower()), *((late + 1, "R", i + 1, role) for role in "ua")]
        for more, edit, at, role in options:
            if re.fullmatch("s?(ua)*u?", out + role):
                heapq.heappush(heap, (cost + more, edits + edit, at, out + role))


def test_repairs_are_cheapest_and_first_in_byte_order():
    rng = random.Random(2)
    short = ["".join(c) for n in range(4) for c in itertools.product("suaxUA-S", repeat=n)]
    for codes in short + ["".join(rng.choices("suaxUA-S", k=rng.randint(4, 7))) for _ in range(150)]:
        assert repair._align(codes) == repair._fold(codes) == plain_repair(codes), codes


def test_long_conversations_get_the_same_repair():
    rng = random.Random(7)
    for _ in range(60):
        codes = "".join(rng.choices("suaxUA-", [1, 9, 9, 1, 1, 1, 2], k=rng.randint(20, 150)))
        assert repair._align(codes) == repair._fold(codes)
    assert repair.cheapest_repair("ua" * 5000) == (0, "K" * 10000)


TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "What is Spark?"), (1, 2, "assistant", "An engine."),
    (2, 4, "user", "Hello."), (2, 7, "user", "Hello."), (2, 8, "assistant", "Hi!"), (2, 9, "assistant", " \n"),
    (3, 0, "assistant", "I am late."), (3, 1, "user", "cut of"), (3, None, "user", "First?"),
    (4, 0, None, "Who am I?"), (4, 1, "assistant", None),
    (None, 0, "user", "Yes?"), (None, 1, "assistant", "No."),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_reports_count_faults_and_hash_the_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).repartition(3)
    listed = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:8] for r in repair.report_repairs(turns, listed).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 2, 4, "KDKD"), 3: (0, 0, 0, 1, 0, 2, "KKD"),
        4: (0, 1, 0, 0, 1, 4, "DD"), 9: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, "KK")}


def test_repaired_turns_are_what_the_report_hashes(spark):
    rng = random.Random(5)
    rows = [(c, rng.randint(0, 12), rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "no", "", f"Turn {t}!"]))
            for c in range(60) for t in range(rng.randint(1, 9))]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {}
    for r in repair.repair_turns(turns).orderBy("conv_id", "place").collect():
        found.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    for r in repair.report_repairs(turns).collect():
        kept = found.get(r["conv_id"], [])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in kept))
        assert r["repaired_sha256"] == sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.report_repairs(empty, empty.select("conv_id")).collect() == []
    assert repair.repair_turns(empty).collect() == []
