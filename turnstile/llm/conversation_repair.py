"""Mending the order of turns in damaged conversations at the least cost.

A sound conversation may begin with a system turn, and then alternates between
user and assistant, who has the last word. Turns can be kept, given the other
role, deleted or inserted; the cheapest edits win.

What a conversation needs depends only on its signature: one letter per turn
for role and fault. Signatures that end alike share an automaton's nodes from
the end on. Sorting the distinct signatures by their reversed letters walks
this automaton depth first, so that each node is worked out once, for every
state of the grammar, and only the nodes of one signature are held at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count, groupby, islice
from operator import attrgetter
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import saved

RETAG, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: States of the grammar: nothing yet, after the system, user and assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which state the next user or assistant turn leads to; it always has the other role.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: States in which a turn may be kept, by the initial of its role.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Letter of a turn that must go. Other turns have their role's initial, or ``o``, in capitals if truncated.
LOST = "x"

BLANKS = " \t\n\v\f\r"

Choice = tuple[float, str, int]  # cost to go, edits up to the next turn (that of the turn included), state after it


def node(letter: str, after: list[Choice]) -> list[Choice]:
    """Best choice in every state before a turn, given those before the next turn."""
    late = TRUNCATED if letter.isupper() else 0
    turn: list[Choice] = []
    for state in range(4):
        options = [(DELETE + after[state][0], "D", state)]
        if letter != LOST:
            options.append((RETAG + late + after[NEXT[state]][0], "R", NEXT[state]))
            kept = KEPT.get(letter.lower(), {}).get(state)
            if kept is not None:
                options.append((late + after[kept][0], "K", kept))
        turn.append(min(options))
    return [min(_inserted(turn, state)) for state in range(4)]


def _inserted(turn: list[Choice], state: int) -> Iterator[Choice]:
    """The choices for a turn after none, one or two new turns; three lead where one does."""
    for new in range(3):
        cost, edits, then = turn[state]
        yield cost + new * INSERT, "I" * new + edits, then
        state = NEXT[state]


#: After the last turn, all that can be done is to insert turns until the assistant has spoken.
END: list[Choice] = [(0, "", START), (2 * INSERT, "II", ASSISTANT), (INSERT, "I", ASSISTANT), (0, "", ASSISTANT)]


def _audits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cost and edits of signatures that come sorted by their reversed letters."""
    nodes, before = [END], ""
    for frame in frames:
        out = []
        for path in frame["path"]:
            shared = len(commonprefix([before, path]))
            del nodes[shared + 1:]
            for letter in path[shared:]:
                nodes.append(node(letter, nodes[-1]))
            before, state, edits = path, START, []
            for choices in reversed(nodes):
                _, edit, state = choices[state]
                edits.append(edit)
            out.append((path[::-1], nodes[-1][START][0], "".join(edits)))
        yield pd.DataFrame(out, columns=["signature", "cost", "audit"])


def repairs(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit) of every distinct value of the column ``signature``.

    ``audit`` has a letter per edit: keep, retag (give the role that is due), delete, insert. Of equally
    cheap repairs it is the first in ASCII order.
    """
    paths = signatures.select(F.reverse("signature").alias("path")).distinct()
    paths = paths.repartitionByRange("path").sortWithinPartitions("path")
    return paths.mapInPandas(_audits, "signature string, cost long, audit string")


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with all that decides their order, so that each pass meets them alike."""
    text = F.coalesce("text", F.lit(""))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.unhex(F.md5(text)).alias("text_hash"), text.alias("text"))


ORDER = ["turn", "role", "text_hash"]


def _rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    return (row for frame in frames for row in frame.itertuples(index=False))


def _frames(records: Iterator[tuple], columns: list[str], most: int = 2000) -> Iterator[pd.DataFrame]:
    while batch := list(islice(records, most)):
        yield pd.DataFrame(batch, columns=columns)


def _faults(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Count the faults of each conversation and write its signature; turns come in order."""
    for conv, turns in groupby(_rows(frames), attrgetter("conv_id")):
        first = last = initial = None
        numbers = blank = duplicate = truncated = illegal = 0
        seen, letters = set(), []
        for turn in turns:
            if turn.numbered and turn.turn != last:
                first, last, numbers = turn.turn if first is None else first, turn.turn, numbers + 1
            illegal += initial is not None and initial + turn.role[:1] not in ("su", "ua", "au")
            initial = turn.role[:1]
            letter = initial if initial in KEPT else "o"
            said = turn.role, turn.text_hash
            if not turn.ending:
                blank, letter = blank + 1, LOST
            elif said in seen:
                duplicate, letter = duplicate + 1, LOST
            elif turn.ending not in ".!?":
                truncated, letter = truncated + 1, letter.upper()
            seen.add(said)
            letters.append(letter)
        yield conv, last - first + 1 - numbers if numbers else 0, blank, duplicate, truncated, illegal, "".join(letters)


FAULTS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "signature"]


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, and cost and audit of its cheapest repair.

    ``conversations`` has conv_id, turn, role and text, one row per turn; other
    columns are ignored. Turns stand in order of ``turn``, nulls first, ties by
    role and a digest of the text. A null role or text is empty; rows without
    conv_id are left out. A turn's first fault counts: ``blank``, ``duplicate``
    (role and text came before) or ``truncated`` (the last character ends no
    sentence). Blank and duplicate turns have to go, a truncated one that stays
    costs extra. ``gaps`` counts the missing turn numbers between first and
    last, ``illegal`` the neighbours whose roles can't follow each other.
    """
    ending = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    rows = _turns(conversations).select(
        "conv_id", F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), "role", ending.alias("ending"), "text_hash")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "numbered", *ORDER)
    schema = ", ".join(f"{c} {'string' if c == 'signature' else 'long'}" for c in FAULTS)
    found = saved(rows.mapInPandas(lambda frames: _frames(_faults(frames), FAULTS), schema), "conversation-faults")
    return found.join(saved(repairs(found), "repairs"), "signature").drop("signature")


def _repaired(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Apply each conversation's audit, which comes as its first row, to the turns after it."""
    for conv, turns in groupby(_rows(frames), attrgetter("conv_id")):
        place, state = count(), START
        for edit in next(turns).audit:
            turn = None if edit == "I" else next(turns)
            if edit == "D":
                continue
            state = KEPT[turn.role[0]][state] if edit == "K" else NEXT[state]
            yield conv, next(place), edit, turn.role if edit == "K" else ROLES[state], turn.text if turn else ""


REPAIRED = ["conv_id", "place", "edit", "role", "text"]


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after the repairs that ``plan_repairs`` found, in order.

    Returns conv_id, ``place`` (from 0), ``edit`` (K, R or I), role and text. Each
    conversation stands in one partition, its turns one after the other. They
    stream past, so that a long conversation needs no more memory than a short one.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", "audit")
    rows = turns.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "role", "text", "audit")
    return rows.mapInPandas(lambda frames: _frames(_repaired(frames), REPAIRED), "conv_id long, place long, edit string, role string, text string")


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for conv, turns in groupby(_rows(frames), attrgetter("conv_id")):
        digest = sha256()
        for turn in turns:
            digest.update(("\n" * (turn.place > 0) + f"{turn.role}:{turn.text}").encode("utf-8", "replace"))
        yield conv, digest.hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """What ``plan_repairs`` finds, with a digest of each repaired conversation (``role:text``, a line per turn)."""
    plans = saved(plan_repairs(conversations), "repair-plans")
    digests = repaired_turns(conversations, plans).mapInPandas(
        lambda frames: _frames(_digests(frames), ["conv_id", "repaired_sha256"]), "conv_id long, repaired_sha256 string")
    return plans.join(digests, "conv_id", "left").fillna({"repaired_sha256": sha256().hexdigest()})
