"""Repairs against a search through all edits, on conversations made up for the tests."""

import heapq
from hashlib import sha256
from itertools import product

from turnstile.llm.conversation_repair import REPAIRED, plan_repairs, repair_report, repaired_turns, repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(signature):
    """Cheapest edits by a search over (turns done, roles given), cheapest and ASCII-least first."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(waiting)
        if at == len(signature) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = [(2, "I", at, role) for role in after[last] if role != "s"]
        if at < len(signature):
            letter = signature[at]
            steps.append((3, "D", at + 1, last))
            if letter != "x":
                late = letter.isupper()
                steps += [(2 + late, "R", at + 1, role) for role in after[last] if role != "s"]
                steps += [(0 + late, "K", at + 1, role) for role in after[last] if role == letter.lower()]
        for more, edit, then, role in steps:
            heapq.heappush(waiting, (cost + more, audit + edit, then, role))


def test_repairs_equal_a_search_through_all_edits(spark):
    signatures = ["".join(s) for n in range(5) for s in product("suaoUAx", repeat=n)] + ["uaSxuoaAuuaa" * 3, "ua" * 500]
    found = repairs(spark.createDataFrame([(s,) for s in signatures + signatures[:50]], "signature string")).collect()
    assert len(found) == len(signatures)
    assert {r.signature: (r.cost, r.audit) for r in found} == {s: cheapest(s) for s in signatures}


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there!"), (1, 1, "user", "Hi there!"), (1, 3, "assistant", "Hello"),
        (1, 4, "user", "\t \n"), (1, 7, "user", "Bye."),
        (2, None, None, None), (2, None, "tool", "Look."), (3, 5, "assistant", "Well. \n"), (None, 1, "user", "No one."),
    ]
    talks = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(talks)
    assert {tuple(r) for r in plans.collect()} == {
        (1, 3, 1, 1, 1, 2, 9, "KKDKDKI"), (2, 0, 1, 0, 0, 1, 6, "DD"), (3, 0, 0, 0, 0, 0, 2, "IK")}
    turns = [tuple(r) for r in repaired_turns(talks, plans).orderBy("conv_id", "place").collect()]
    assert turns == [
        (1, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Hi there!"), (1, 2, "K", "assistant", "Hello"), (1, 3, "K", "user", "Bye."),
        (1, 4, "I", "assistant", ""), (3, 0, "I", "user", ""), (3, 1, "K", "assistant", "Well. \n")]
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(talks.withColumn("place", talks.turn)).collect()}
    assert digests == {conv: sha256("\n".join(f"{t[3]}:{t[4]}" for t in turns if t[0] == conv).encode()).hexdigest() for conv in (1, 2, 3)}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).collect() == []
    assert repaired_turns(empty, plan_repairs(empty)).columns == REPAIRED
