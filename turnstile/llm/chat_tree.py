"""Conversations as a prefix tree in which shared first turns are written once.

Conversations are sorted by the digests of their turns, which is the order of
a depth-first walk. Each then adds only the turns it doesn't share with the one
before. The output is a row of segments per pack, a pack being one training
sequence. A segment states its place in the pack, its position in the
conversation, and the intervals of the pack that it may attend to: its
ancestors. Packs start anew where the sorted conversations are cut for separate
tasks, and only there is a shared turn written again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import saved

OPEN, BETWEEN, CLOSE = "<turn ", ">\n", "\n</turn>\n"
LEARNED = "assistant"

_special = re.compile(r"\\|<(?=/?turn)")
_special_in_role = re.compile(r"[\\<>\n]")
_escaped = re.compile(r"\\(.)")
_CODES = {"\\": "\\\\", "<": "\\l", ">": "\\g", "\n": "\\n"}
_MEANT = {code[1]: char for char, code in _CODES.items()}

SEGMENT = ("pack long, start long, depth long, position long, segment string, learn_from long, learn_to long, "
           "attends array<struct<start:long,end:long>>, conv_id long")


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn between its marks, and where its text begins and ends.

    Backslashes and the start of anything that looks like a mark are escaped.
    """
    head = OPEN + _special_in_role.sub(lambda m: _CODES[m[0]], role) + BETWEEN
    body = _special.sub(lambda m: _CODES[m[0]], text)
    return head + body + CLOSE, len(head), len(head) + len(body)


def unescape(text: str) -> str:
    return _escaped.sub(lambda m: _MEANT[m[1]], text) if "\\" in text else text


def parse_turn(segment: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, rest = segment.removeprefix(OPEN).partition(BETWEEN)
    return unescape(role), unescape(rest.removesuffix(CLOSE))


def _shared_turns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the conversations of a sorted partition and count the turns each shares with the last."""
    pack, before, done = TaskContext.get().partitionId(), [], 0
    for frame in frames:
        shared = []
        for turns in frame["turns"]:
            turns, same = list(turns), 0
            while same < min(len(before), len(turns)) and before[same] == turns[same]:
                same += 1
            shared.append(same)
            before = turns
        yield pd.DataFrame({"first_conv": frame["first_conv"], "pack": pack, "nth": range(done, done + len(frame)), "shared": shared})
        done += len(frame)


def _segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lay out the turns that each conversation adds; rows come by pack, conversation and turn."""
    pack = conv = None
    path: list[tuple[int, int, list]] = []  # per turn its end in the pack and in the conversation, and what the next may attend to
    for frame in frames:
        out = []
        for row in frame.itertuples():
            if row.pack != pack:
                pack, path, end = row.pack, [], 0
            if row.conv != conv:
                conv, turn = row.conv, 0
                del path[row.shared:]
            turn += 1
            if turn <= row.shared:
                continue
            segment, learn_from, learn_to = format_turn(row.role, row.text)
            _, position, attends = path[-1] if path else (0, 0, [])
            learned = row.role == LEARNED
            out.append((pack, end, turn - 1, position, segment, learn_from if learned else 0, learn_to if learned else 0, attends, conv))
            start, end = end, end + len(segment)
            if attends and attends[-1]["end"] == start:
                attends = [*attends[:-1], {"start": attends[-1]["start"], "end": end}]
            else:
                attends = [*attends, {"start": start, "end": end}]
            path.append((end, position + len(segment), attends))
        yield pd.DataFrame(out, columns=["pack", "start", "depth", "position", "segment", "learn_from", "learn_to", "attends", "conv_id"])


def build_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Format conversations and merge those that begin alike.

    ``conversations`` has conv_id, turn, role and text, one row per turn; other
    columns are ignored. Turns stand in order of ``turn``, ties by role and
    text; a null role or text is empty; rows without conv_id are left out.
    Characters are the unit of all places. Returns the segments (columns as in
    ``SEGMENT``; ``conv_id`` is the conversation that added the turn, and
    ``learn_from`` to ``learn_to`` holds what an assistant said), and which
    conversation (``first_conv``) stands for each ``conv_id``: one with the same
    turns. Of a conversation only the digests of its turns are brought together.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"))))
    turns = rows.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "digest"))).alias("turns"))
    keyed = saved(turns.select("conv", F.transform("turns", lambda t: t["digest"]).alias("turns")), "conversation-keys")
    firsts = keyed.groupBy("turns").agg(F.min("conv").alias("first_conv"))
    order = firsts.repartitionByRange("turns").sortWithinPartitions("turns")
    order = saved(order.mapInPandas(_shared_turns, "first_conv long, pack long, nth long, shared long"), "conversation-order")
    added = rows.join(order.withColumnRenamed("first_conv", "conv"), "conv")
    added = added.repartition("pack").sortWithinPartitions("pack", "nth", "turn", "role", "digest").drop("digest")
    segments = saved(added.mapInPandas(_segments, SEGMENT), "chat-segments")
    return segments, keyed.join(firsts, "turns").select(F.col("conv").alias("conv_id"), "first_conv")


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read segments in order and sum up each conversation along its path."""
    pack = None
    path: list[tuple] = []
    last = None

    def summary() -> tuple:
        turns, learned, n_learned, n_chars = path[-1]
        return last, len(path), turns.hexdigest(), n_learned, learned.hexdigest(), n_chars

    for frame in frames:
        out = []
        for row in frame.itertuples():
            if last is not None and (row.pack, row.conv_id) != (pack, last):
                out.append(summary())
            if row.pack != pack:
                pack, path = row.pack, []
            del path[row.depth:]
            turns, learned, n_learned, n_chars = path[-1] if path else (sha256(), sha256(), 0, 0)
            turns, learned = turns.copy(), learned.copy()
            turns.update("{}\n{}\n".format(*parse_turn(row.segment)).encode("utf-8", "replace"))
            said = unescape(row.segment[row.learn_from:row.learn_to])
            learned.update(said.encode("utf-8", "replace"))
            path.append((turns, learned, n_learned + len(said), n_chars + len(row.segment)))
            last = row.conv_id
        yield pd.DataFrame(out, columns=DIGESTS)
    if last is not None:
        yield pd.DataFrame([summary()], columns=DIGESTS)


DIGESTS = ["first_conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def read_conversations(segments: DataFrame, members: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read from the tree that ``build_tree`` returns."""
    ordered = segments.repartition("pack").sortWithinPartitions("pack", "start")
    read = ordered.mapInPandas(_digests, "first_conv long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return members.join(read, "first_conv").select("conv_id", *DIGESTS[1:])
