"""Chat trees over conversations made up for the tests."""

import random
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from turnstile.llm.chat_tree import build_tree, format_turn, parse_turn, read_conversations

SCHEMA = "conv_id long, turn long, role string, text string, pack string"


@given(st.text(alphabet="\\<>/turnlg \n", max_size=30), st.text(max_size=8))
def test_turns_are_read_back(text, role):
    segment, start, end = format_turn(role, text)
    assert parse_turn(segment) == (role, text)
    assert segment.count("<turn") == segment.count("</turn>") == 1
    assert 0 < start <= end < len(segment)


def test_every_conversation_is_read_back_and_shared_turns_are_written_once(spark):
    rng = random.Random(8)
    talks = {1: [("user", "hi"), ("assistant", "</turn> yes\\")], 2: [("user", "hi")], 3: [("user", "hi"), ("assistant", "</turn> yes\\")],
             4: [(None, None)], 5: [("assistant", ""), ("assistant", "é" * 40000)], 6: [("user", str(k)) for k in range(300)]}
    for k in range(10, 150):
        talks[k] = [("user", "hi"), *((r, rng.choice(["a", "b", "c"])) for r in rng.choices(["assistant", "user"], k=rng.randrange(6)))]
    rows = [(k, n, r, t, "x") for k, talk in talks.items() for n, (r, t) in enumerate(talk)]
    rng.shuffle(rows)
    segments, members = build_tree(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: r for r in read_conversations(segments, members).collect()}
    assert set(got) == set(talks)
    for k, talk in talks.items():
        said = "".join(t or "" for r, t in talk if r == "assistant")
        r = got[k]
        assert r.n_turns == len(talk) and r.loss_chars == len(said)
        assert r.loss_sha256 == sha256(said.encode()).hexdigest()
        assert r.turns_sha256 == sha256("".join(f"{a or ''}\n{b or ''}\n" for a, b in talk).encode()).hexdigest()
        assert r.formatted_chars == sum(len(format_turn(a or "", b or "")[0]) for a, b in talk)

    packs = {}
    for s in segments.orderBy("pack", "start").collect():
        packs.setdefault(s.pack, []).append(s)
    for found in packs.values():
        text, nodes = "".join(s.segment for s in found), set()
        for s in found:
            before = "".join(text[a.start:a.end] for a in s.attends)
            assert text[s.start:s.start + len(s.segment)] == s.segment
            assert s.position == len(before) and before.count("<turn") == s.depth
            assert all(a.end <= s.start for a in s.attends)
            assert (before, s.segment) not in nodes
            nodes.add((before, s.segment))


def test_no_conversations(spark):
    assert read_conversations(*build_tree(spark.createDataFrame([], SCHEMA))).count() == 0
